"""Continuously maintained reports over append-only table streams.

Each stream reads a shop table as a file stream (new files are new rows, in
file order), keeps exact state without a watermark, because every row counts
however late it arrives, and emits the new value of every key it changed in
each micro-batch (``update`` mode). ``foreachBatch`` commits those rows as
one batch of a :class:`~tillroll.plans.storage.KeyedTable`; a replayed
micro-batch finds its batch already committed and writes nothing, so a
restart from the checkpoint neither loses nor double-counts rows.

The state is one keyed aggregate per stream, combined before each shuffle, so
an account with a tenth of all rows reaches the state as a few. It lies on
disk (RocksDB). Distinct users are counted from the maintained table, which
has a row per user and period.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.exact import MONEY, is_completed, month_start
from tillroll.operators.engagement import DAILY_ACTIVE_USERS_SQL, DEVICE_USAGE_SQL
from tillroll.operators.monetization import PURCHASE_TIME_PATTERNS_SQL, time_pattern_buckets
from tillroll.operators.orders import MONTHLY_REVENUE_SQL
from tillroll.operators.sessions import SESSION_DEDUP_MERGE_SQL, session_survivor
from tillroll.plans.storage import KeyedTable, is_dir, output_root
from tillroll.sources.tables import TABLE_SCHEMAS, declared_schema, table_path


def stream_table(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A shop table as a streaming DataFrame with its declared schema.

    ``<source>/<name>.parquet`` may be a folder that receives new files or a
    single file (read through a file-name filter on its folder).
    """
    path = table_path(source, name)
    reader = spark.readStream.schema(declared_schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source.rstrip("/"))


def stream_session(spark: SparkSession) -> SparkSession:
    """A session for streams beside ``spark``: state on the executors' disks, the caller's settings untouched."""
    session = spark.newSession()
    for setting in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        session.conf.set(setting, spark.conf.get(setting))
    session.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )
    # Else every state partition reserves some megabytes of disk before it holds a row.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    return session


def _sessions_to_user_days(s: DataFrame) -> DataFrame:
    return s.groupBy(F.to_date("session_start").alias("day"), "user_id").agg(F.count(F.lit(1)).alias("rows"))


def _user_days_to_daily_active(t: DataFrame) -> DataFrame:
    return t.groupBy("day").agg(F.count("user_id").alias("active_users"))


def _orders_to_user_months(s: DataFrame) -> DataFrame:
    sold = s.where(is_completed() & F.col("order_date").isNotNull())
    return sold.groupBy(month_start(F.col("order_date")).alias("month"), "user_id").agg(
        F.sum("total_amount").cast(MONEY).alias("revenue")
    )


def _user_months_to_monthly_revenue(t: DataFrame) -> DataFrame:
    return t.groupBy("month").agg(F.count("user_id").alias("paying_users"), F.sum("revenue").cast(MONEY).alias("revenue"))


def _orders_to_time_patterns(s: DataFrame) -> DataFrame:
    return time_pattern_buckets(s.where(is_completed())).groupBy("period_type", "time_unit").agg(
        F.count(F.lit(1)).alias("orders_count")
    )


def _sessions_to_device_minutes(s: DataFrame) -> DataFrame:
    return s.where(F.col("session_duration_minutes") > 0).groupBy("user_id", "device_type").agg(
        F.sum("session_duration_minutes").alias("total_minutes")
    )


def _orders_to_buying_dates(s: DataFrame) -> DataFrame:
    sold = s.where(is_completed() & F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
    return sold.groupBy("user_id", "order_date").agg(F.count(F.lit(1)).alias("orders"))


def _users_to_signups(s: DataFrame) -> DataFrame:
    return s.groupBy("campaign_id", "registration_date").agg(F.count(F.lit(1)).alias("new_users"))


# name -> (input table, transformation, keys, schema of the maintained table)
STREAMS: dict[str, tuple[str, Callable[[DataFrame], DataFrame], list[str], str]] = {
    "stream_session_dedup": ("user_sessions", session_survivor, ["session_id"], TABLE_SCHEMAS["user_sessions"]),
    "stream_daily_active_users": (
        "user_sessions", _sessions_to_user_days, ["day", "user_id"], "day DATE, user_id BIGINT, rows BIGINT"
    ),
    "stream_monthly_revenue": (
        "shop_orders", _orders_to_user_months, ["month", "user_id"],
        "month DATE, user_id BIGINT, revenue DECIMAL(38,2)",
    ),
    "stream_purchase_time_patterns": (
        "shop_orders", _orders_to_time_patterns, ["period_type", "time_unit"],
        "period_type STRING, time_unit INT, orders_count BIGINT",
    ),
    "stream_device_minutes": (
        "user_sessions", _sessions_to_device_minutes, ["user_id", "device_type"],
        "user_id BIGINT, device_type STRING, total_minutes BIGINT",
    ),
    "stream_campaign_signups": (
        "shop_users", _users_to_signups, ["campaign_id", "registration_date"],
        "campaign_id BIGINT, registration_date DATE, new_users BIGINT",
    ),
    "buying_dates": (
        "shop_orders", _orders_to_buying_dates, ["user_id", "order_date"], "user_id BIGINT, order_date DATE, orders BIGINT"
    ),
}

# Reports that are counted from the maintained table; the others are that table.
REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "stream_daily_active_users": _user_days_to_daily_active,
    "stream_monthly_revenue": _user_months_to_monthly_revenue,
}


def start_stream(
    spark: SparkSession,
    name: str,
    source: str,
    location: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
    compact_every: int = 20,
):
    """Start the named stream over ``source``; returns (StreamingQuery, KeyedTable).

    ``available_now`` processes everything present and stops; otherwise the
    query keeps running on ``processing_time`` triggers. Every
    ``compact_every`` micro-batches the maintained table is compacted.
    """
    table_name, transform, keys, _schema = STREAMS[name]
    root = output_root(spark, name, source, location)
    spark = stream_session(spark)
    table = KeyedTable(spark, f"{root}/table", keys)

    def commit(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            table.compact(_schema)

    updates = transform(stream_table(spark, source, table_name, max_files_per_trigger))
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(commit)
        .option("checkpointLocation", f"{root}/checkpoint")
        .queryName(f"{name}_{root.rsplit('/', 1)[-1]}".replace("-", "_").replace(".", "_"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start(), table


def run_stream(spark: SparkSession, name: str, source: str, location: str | None = None, **options) -> DataFrame:
    """Bring the named stream up to date with its input and return its report."""
    query, table = start_stream(spark, name, source, location, available_now=True, **options)
    query.awaitTermination()
    _, _, keys, schema = STREAMS[name]
    current = KeyedTable(spark, table.path, keys).read(schema)
    if current is None:
        current = spark.createDataFrame([], schema)
    return REPORTS.get(name, lambda t: t)(current)


def stream_session_dedup(spark: SparkSession, source: str, location: str | None = None) -> DataFrame:
    """Streaming upsert of session rows into a session table keyed by session_id."""
    return run_stream(spark, "stream_session_dedup", source, location)


def stream_daily_active_users(spark: SparkSession, source: str, location: str | None = None) -> DataFrame:
    """Daily active users maintained from the session stream."""
    return run_stream(spark, "stream_daily_active_users", source, location)


def stream_monthly_revenue(spark: SparkSession, source: str, location: str | None = None) -> DataFrame:
    """Monthly paying users and completed revenue maintained from the order stream."""
    return run_stream(spark, "stream_monthly_revenue", source, location)


def stream_purchase_time_patterns(spark: SparkSession, source: str, location: str | None = None) -> DataFrame:
    """Weekday and hour order counts maintained from the order stream."""
    return run_stream(spark, "stream_purchase_time_patterns", source, location)


def stream_device_minutes(spark: SparkSession, source: str, location: str | None = None) -> DataFrame:
    """Minutes per user and device maintained from the session stream."""
    return run_stream(spark, "stream_device_minutes", source, location)


def stream_campaign_signups(spark: SparkSession, source: str, location: str | None = None) -> DataFrame:
    """New registrations per campaign and registration date maintained from the user stream."""
    return run_stream(spark, "stream_campaign_signups", source, location)


def buying_dates(spark: SparkSession, source: str, location: str | None = None) -> DataFrame:
    """Completed orders per buyer and order date maintained from the order stream."""
    return run_stream(spark, "buying_dates", source, location)


# Reference SQL (DuckDB): once the whole input has been read, each stream equals its batch report.
STREAM_SESSION_DEDUP_SQL = SESSION_DEDUP_MERGE_SQL
STREAM_DAILY_ACTIVE_USERS_SQL = DAILY_ACTIVE_USERS_SQL
STREAM_MONTHLY_REVENUE_SQL = MONTHLY_REVENUE_SQL
STREAM_PURCHASE_TIME_PATTERNS_SQL = PURCHASE_TIME_PATTERNS_SQL
STREAM_DEVICE_MINUTES_SQL = DEVICE_USAGE_SQL
STREAM_CAMPAIGN_SIGNUPS_SQL = """
SELECT campaign_id, registration_date, count(*) AS new_users FROM shop_users GROUP BY 1, 2
"""
