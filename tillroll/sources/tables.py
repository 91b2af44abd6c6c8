"""Typed access to the six shop tables.

Each table has a declared schema. A file whose columns or types differ from
the declaration fails on load instead of silently producing wrong numbers.
Reads are lazy: only the Parquet footers are touched until an action runs, so
column pruning and predicate pushdown reach the scan.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Declared column types of the shop tables, in storage order.
TABLE_SCHEMAS: dict[str, str] = {
    "campaigns": "campaign_id BIGINT, campaign_name STRING, spent DECIMAL(18,2)",
    "shop_users": "user_id BIGINT, registration_date DATE, campaign_id BIGINT",
    "shop_orders": (
        "order_id BIGINT, user_id BIGINT, order_date DATE, order_timestamp TIMESTAMP_NTZ, "
        "status STRING, total_amount DECIMAL(18,2)"
    ),
    "order_items": "order_id BIGINT, product_id BIGINT, quantity INT, total_price DECIMAL(18,2)",
    "products": "product_id BIGINT, category STRING, cost DECIMAL(18,2)",
    "user_sessions": (
        "session_id BIGINT, user_id BIGINT, session_start TIMESTAMP_NTZ, device_type STRING, "
        "session_duration_minutes INT, pages_viewed INT"
    ),
}

# Declared column types of the site tracker's raw events, which only the visit reports read.
EVENT_SCHEMAS: dict[str, str] = {
    "site_events": (
        "event_id BIGINT, visitor_id BIGINT, event_time TIMESTAMP_NTZ, event_type STRING, user_id BIGINT, "
        "device_type STRING, campaign_id BIGINT, product_id BIGINT, order_id BIGINT"
    ),
}

# Unique, non-null key column of each keyed table.
TABLE_KEYS: dict[str, str] = {
    "campaigns": "campaign_id",
    "shop_users": "user_id",
    "shop_orders": "order_id",
    "products": "product_id",
}


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def declared_schema(name: str) -> StructType:
    return StructType.fromDDL({**TABLE_SCHEMAS, **EVENT_SCHEMAS}[name])


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one shop table and verify it against its declared schema."""
    df = spark.read.parquet(table_path(source, name))
    expected = [(f.name, f.dataType) for f in declared_schema(name).fields]
    found = {f.name: f.dataType for f in df.schema.fields}
    missing = [(n, t.simpleString()) for n, t in expected if found.get(n) != t]
    extra = sorted(set(found) - {n for n, _ in expected})
    if missing or extra:
        raise SchemaMismatch(
            f"{name}: columns differ from the declaration; "
            f"expected but absent or mistyped {missing}, unexpected {extra}"
        )
    return df.select(*[n for n, _ in expected])


def check_files(spark: SparkSession, source: str, name: str) -> None:
    """Fail unless every file of a table folder has exactly the declared columns.

    A read takes one schema for the whole folder: a column that a file lacks
    would come back as NULL, and one that only some files have might be
    dropped. Spark compares the files' columns while merging their schemas; a
    missing column then shows as one without any value in its file, and only
    the footers of such files are looked at one by one.
    """
    path, declared = table_path(source, name), declared_schema(name)
    types = lambda schema: {f.name: f.dataType for f in schema.fields}
    try:
        merged = spark.read.option("mergeSchema", True).parquet(path)
    except Exception as error:
        if "CANNOT_MERGE" in str(error):
            raise SchemaMismatch(f"{name}: its files have different column types") from error
        raise
    if types(merged.schema) != types(declared):
        raise SchemaMismatch(f"{name}: some files have columns other than {declared.simpleString()}")
    filled = merged.groupBy(F.col("_metadata.file_path").alias("file")).agg(*[F.count(c).alias(c) for c in declared.names])
    for row in filled.where(F.least(*declared.names) == 0).toLocalIterator():
        if types(spark.read.parquet(row["file"]).schema) != types(declared):
            raise SchemaMismatch(f"{name}: {row['file']} lacks declared columns")


def read_table_with_row_ids(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Like :func:`read_table`, plus ``row_file`` and ``row_index``: where each row is stored.

    The pair identifies a stored row across retries, so jobs that must tell
    identical rows apart (keep one copy, quarantine the rest) stay
    deterministic when tasks are re-run.
    """
    read_table(spark, source, name)
    df = spark.read.parquet(table_path(source, name))
    return df.select(
        *[f.name for f in declared_schema(name).fields],
        F.col("_metadata.file_path").alias("row_file"),
        F.col("_metadata.row_index").alias("row_index"),
    )


class ShopTables:
    """The six shop tables as lazy DataFrames, each read (and checked) on first use.

    Built from a folder (``shop_tables(spark, folder)``) or from DataFrames
    already at hand (``ShopTables(spark, frames={"user_sessions": df, ...})``).
    """

    def __init__(self, spark: SparkSession, source: str | None = None, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.source = source
        self._frames = dict(frames or {})
        # Jobs may use one binding from several driver threads at once.
        self._lock = threading.Lock()

    def table(self, name: str) -> DataFrame:
        with self._lock:
            if name not in self._frames:
                if self.source is None:
                    raise KeyError(f"table {name} was not given")
                self._frames[name] = read_table(self.spark, self.source, name)
            return self._frames[name]

    campaigns = property(lambda self: self.table("campaigns"))
    users = property(lambda self: self.table("shop_users"))
    orders = property(lambda self: self.table("shop_orders"))
    order_items = property(lambda self: self.table("order_items"))
    products = property(lambda self: self.table("products"))
    sessions = property(lambda self: self.table("user_sessions"))
    site_events = property(lambda self: self.table("site_events"))

    def by_name(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TABLE_SCHEMAS}


def shop_tables(spark: SparkSession, source: str | ShopTables) -> ShopTables:
    """Bind the shop tables found under ``source`` (or pass loaded ones through)."""
    if isinstance(source, ShopTables):
        return source
    return ShopTables(spark, source)
