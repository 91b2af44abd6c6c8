"""Session versions: re-sent and updated rows of the same session collapse to one survivor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def session_survivor(df: DataFrame) -> DataFrame:
    """Per session_id the surviving version: largest duration, then largest pages (NULL lowest).

    The remaining columns break any further tie so that the result does not
    depend on arrival order; exact copies collapse to one row.
    """
    best = F.max(
        F.struct("session_duration_minutes", "pages_viewed", "user_id", "session_start", "device_type")
    ).alias("best")
    return df.groupBy("session_id").agg(best).select(
        "session_id",
        "best.user_id",
        "best.session_start",
        "best.device_type",
        "best.session_duration_minutes",
        "best.pages_viewed",
    )



SESSION_DEDUP_MERGE_SQL = """
SELECT session_id, user_id, session_start, device_type, session_duration_minutes, pages_viewed
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY session_id
    ORDER BY session_duration_minutes DESC NULLS LAST, pages_viewed DESC NULLS LAST,
             user_id DESC NULLS LAST, session_start DESC NULLS LAST, device_type DESC NULLS LAST) AS rn
  FROM user_sessions)
WHERE rn = 1
"""
