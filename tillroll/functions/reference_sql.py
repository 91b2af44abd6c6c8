"""Fragments for the DuckDB reference SQL that sits beside each query.

DuckDB divides decimals in floating point, so a plain ``round(a / b, 2)`` can
miss the exact half-away-from-zero digit. These helpers spell the same
rounding with 128-bit integer arithmetic so that the reference SQL states the
exact answer.
"""

from __future__ import annotations


def exact_ratio_sql(num: str, den: str, digits: int, num_scale: int = 2, den_scale: int = 0) -> str:
    """DuckDB expression: round(num / den, digits) half away from zero as DECIMAL(38, digits).

    ``num`` and ``den`` are SQL expressions with at most ``num_scale`` and
    ``den_scale`` fraction digits. NULL when ``den`` is 0 or NULL.
    """
    x = f"(CAST(({num}) * {10 ** num_scale} AS HUGEINT) * {10 ** (den_scale + digits)})"
    y = f"(CAST(({den}) * {10 ** den_scale} AS HUGEINT) * {10 ** num_scale})"
    q = f"(sign({x}) * sign({y}) * ((2 * abs({x}) + abs({y})) // nullif(2 * abs({y}), 0)))"
    if digits == 0:
        return f"CAST({q} AS DECIMAL(38,0))"
    return f"(CAST({q} AS DECIMAL(36,0)) * {1 / 10 ** digits:.{digits}f})"


def exact_percent_sql(part: str, whole: str, digits: int) -> str:
    """DuckDB expression: 100 x part / whole for counts, rounded half away from zero."""
    return exact_ratio_sql(f"100 * ({part})", whole, digits, num_scale=0)
