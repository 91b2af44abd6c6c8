"""Small hand-built shop tables for edge-case tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb

from tillroll.sources.tables import EVENT_SCHEMAS, TABLE_SCHEMAS, declared_schema

D = dt.date
T = dt.datetime


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def write_shop(spark, folder, **rows) -> str:
    """Write all six tables under ``folder``; tables not given are empty."""
    for name in TABLE_SCHEMAS:
        df = spark.createDataFrame(rows.get(name, []), declared_schema(name))
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the six tables of ``folder`` as views, and the site events if they are there."""
    con = duckdb.connect()
    for name in [*TABLE_SCHEMAS, *(n for n in EVENT_SCHEMAS if os.path.exists(f"{folder}/{n}.parquet"))]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{_glob(folder, name)}')")
    return con


def _glob(folder: str, name: str) -> str:
    path = f"{folder}/{name}.parquet"
    return f"{path}/*.parquet" if os.path.isdir(path) else path


def order(order_id, user_id, day, amount, status="completed", ts=None):
    stamp = ts if ts is not None else (T(day.year, day.month, day.day, 12) if day else None)
    return (order_id, user_id, day, stamp, status, money(amount))


def session(session_id, user_id, start, device="desktop", minutes=10, pages=3):
    return (session_id, user_id, start, device, minutes, pages)
