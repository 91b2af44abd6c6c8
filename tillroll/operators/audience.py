"""Active users of any period from small stored summaries.

A summary is a theta sketch of user ids: at most half a megabyte however many
users it stands for, and exact up to 65,536 of them. Summaries of several
dates combine into one of the whole period, and two periods into their union
and overlap. Combining is idempotent, so loading sessions twice changes
nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exact import month_start

#: Base-2 logarithm of the ids that a summary keeps; the standard error is 0.4 %.
SKETCH_SIZE = 16


def daily_summaries(sessions: DataFrame) -> DataFrame:
    """One summary of active users per date: ``day``, ``users``."""
    return sessions.groupBy(F.to_date("session_start").alias("day")).agg(F.theta_sketch_agg("user_id", SKETCH_SIZE).alias("users"))


def signup_summaries(users: DataFrame) -> DataFrame:
    """One summary of the users registered on each date: ``day``, ``users``."""
    signed_up = users.where("registration_date IS NOT NULL").groupBy(F.col("registration_date").alias("day"))
    return signed_up.agg(F.theta_sketch_agg("user_id", SKETCH_SIZE).alias("users"))


def with_new_summaries(stored: DataFrame, new: DataFrame) -> DataFrame:
    """``stored`` summaries with those of ``new`` merged in; dates that ``new`` lacks stay as they are."""
    return stored.unionByName(new).groupBy("day").agg(F.theta_union_agg("users", SKETCH_SIZE).alias("users"))


def _overlap(a: str, b: str) -> list:
    either = F.theta_sketch_estimate(F.theta_union(a, b, SKETCH_SIZE))
    # Both are estimates; the overlap never exceeds the union.
    return [either.alias("users_either"), F.least(F.theta_sketch_estimate(F.theta_intersection(a, b)), either).alias("users_both")]


def shared_users(a: DataFrame, b: DataFrame, period_a: tuple[dt.date, dt.date], period_b: tuple[dt.date, dt.date]) -> DataFrame:
    """``users_either`` and ``users_both`` of two periods, first and last date included.

    ``a`` and ``b`` are summaries by date, of activity or of sign-ups: a
    cohort's activity in a period is the overlap of the two kinds.
    """
    whole = lambda days, period, name: days.where(F.col("day").between(*map(F.lit, period))).agg(F.theta_union_agg("users", SKETCH_SIZE).alias(name))
    return whole(a, period_a, "a").join(whole(b, period_b, "b")).select(*_overlap("a", "b"))


def month_overlaps(days: DataFrame) -> DataFrame:
    """Users active in either and in both of each two calendar months, a month paired with itself included."""
    months = days.groupBy(month_start(F.col("day")).alias("month")).agg(F.theta_union_agg("users", SKETCH_SIZE).alias("users"))
    a = months.select(F.col("month").alias("month_a"), F.col("users").alias("a"))
    b = months.select(F.col("month").alias("month_b"), F.col("users").alias("b"))
    return a.join(b, F.col("month_a") <= F.col("month_b")).select("month_a", "month_b", *_overlap("a", "b"))
