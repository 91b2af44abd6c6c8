"""Names for helper columns beside those of a caller."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused(rows: DataFrame, *names: str) -> list[str]:
    """``names``, each with as many underscores in front as it takes to differ from all columns of ``rows``."""
    taken = {column.lower() for column in rows.columns}
    longest = max((len(column) - len(column.lstrip("_")) for column in taken), default=0)
    return [name if name not in taken else "_" * (longest + 1) + name for name in names]
