"""Incrementally maintained daily key figures.

Instead of recomputing history, each new batch of orders and sessions is
merged into a stored daily table, and only the days the batch touches change.
Exact distinct counts need to know what earlier batches brought, so one log
keeps every fact once: a user active on a day, a buyer on a day, and an order.
A batch appends the facts that the log lacks; their counts and amounts are
then simply added to the daily table.

A batch writes its facts first and its daily rows last, each as the same batch
number. A batch whose daily rows are committed is finished and is skipped when
merged again, so a restart resumes at the next batch. Facts that come again
under another batch number are already in the log and add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.exact import MONEY, is_completed
from tillroll.operators.kpis import KPI_COLUMNS, combine_days, kpi_row, registrations_by_day
from tillroll.plans.storage import KeyedTable

FACT_SCHEMA = "day DATE, kind STRING, id BIGINT, amount DECIMAL(18,2)"
DAILY_SCHEMA = (
    "day DATE, new_users BIGINT, active_users BIGINT, orders BIGINT, revenue DECIMAL(38,2), paying_users BIGINT"
)

KPI_TYPES = {c: MONEY if c == "revenue" else "bigint" for c in KPI_COLUMNS}


def facts_of(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """The distinct facts of a batch: ``active`` and ``buyer`` per day and user, ``order`` per order."""
    sold = orders.where(is_completed() & F.col("order_date").isNotNull())
    kinds = F.array(
        F.struct(F.lit("order").alias("kind"), F.col("order_id").alias("id"), F.col("total_amount").alias("amount")),
        F.struct(F.lit("buyer").alias("kind"), F.col("user_id").alias("id"), F.lit(None).cast("decimal(18,2)").alias("amount")),
    )
    of_orders = sold.select(F.col("order_date").alias("day"), F.inline(kinds)).where(F.col("id").isNotNull())
    of_sessions = sessions.select(
        F.to_date("session_start").alias("day"), F.lit("active").alias("kind"), F.col("user_id").alias("id"),
        F.lit(None).cast("decimal(18,2)").alias("amount"),
    )
    return of_orders.unionByName(of_sessions).groupBy("day", "kind", "id").agg(F.max("amount").alias("amount"))


class DailyKpiStore:
    def __init__(self, spark: SparkSession, path: str, compact_every: int = 10):
        self.spark = spark
        root = path.rstrip("/")
        self.daily = KeyedTable(spark, f"{root}/daily", ["day"])
        self.facts = KeyedTable(spark, f"{root}/facts", ["day", "kind", "id"])
        self.compact_every = compact_every

    def load_users(self, users: DataFrame) -> None:
        """Batch 0: registrations per day from the whole user table."""
        self.daily.write_batch(combine_days(registrations_by_day(users)), 0)

    def merge(self, batch_id: int, orders: DataFrame, sessions: DataFrame) -> bool:
        """Merge one batch (``batch_id`` >= 1); returns False if it was already merged."""
        if batch_id < 1:
            raise ValueError("batch 0 holds the registrations; order and session batches start at 1")
        if self.daily.has_batch(batch_id):
            return False
        if not self.facts.has_batch(batch_id):
            new = facts_of(orders, sessions)
            known = self.facts.read_log(FACT_SCHEMA)
            self.facts.write_batch(new.join(known, ["day", "kind", "id"], "left_anti").select("day", "kind", "id", "amount"), batch_id)

        kind = F.col("kind")
        added = self.facts.read_log(FACT_SCHEMA, batch_id).groupBy("day").agg(*kpi_row(
            active_users=F.count_if(kind == "active"), orders=F.count_if(kind == "order"),
            revenue=F.sum("amount").cast("decimal(38,2)"), paying_users=F.count_if(kind == "buyer"),
        ))
        before = self.daily.read(DAILY_SCHEMA)
        if before is None:
            added = combine_days(added)
        else:
            before = before.select("day", *[F.col(c).alias(f"{c}_before") for c in KPI_COLUMNS])
            total = {c: F.coalesce(c, F.lit(0)) + F.coalesce(f"{c}_before", F.lit(0)) for c in KPI_COLUMNS}
            added = added.join(before, "day", "left").select("day", *[v.cast(KPI_TYPES[c]).alias(c) for c, v in total.items()])
        self.daily.write_batch(added, batch_id)
        if batch_id % self.compact_every == 0:
            self.daily.compact(DAILY_SCHEMA)
        return True

    def read(self) -> DataFrame:
        current = self.daily.read(DAILY_SCHEMA)
        if current is None:
            return self.spark.createDataFrame([], DAILY_SCHEMA)
        return current.select("day", *KPI_COLUMNS)
