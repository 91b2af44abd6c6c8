"""Follow-up reminders for first-time buyers, kept right as orders stream in.

The order stream maintains the dates on which each user bought. After each
run, the reminders that are due are compared with those sent before, and only
the differences are written as messages: ``send`` for a new or moved reminder,
``withdraw`` for one that a late order made wrong. The messages are the only
record of what was sent, and a run publishes its own in one step, so a stopped
run repeats and loses none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.plans.storage import children, output_root, publish
from tillroll.streaming.streams import buying_dates

MESSAGES_SCHEMA = "user_id BIGINT, first_order_date DATE, reminder_date DATE, action STRING, run INT"


def due_reminders(dates: DataFrame, after_days: int = 7) -> DataFrame:
    """Reminders due by the latest date of ``dates`` (``user_id``, ``order_date``, once each).

    A user is reminded ``after_days`` after the first purchase unless they
    bought again by then.
    """
    by_date = Window.partitionBy("user_id").orderBy("order_date")
    firsts = dates.withColumn("next", F.lead("order_date").over(by_date)).withColumn("place", F.row_number().over(by_date)).where("place = 1")
    firsts = firsts.select("user_id", F.col("order_date").alias("first_order_date"), F.date_add("order_date", after_days).alias("reminder_date"), "next")
    today = dates.agg(F.max("order_date")).first()[0]
    return firsts.where((F.col("reminder_date") <= F.lit(today)) & (F.col("next").isNull() | (F.col("next") > F.col("reminder_date")))).drop("next")


def standing_reminders(messages: DataFrame) -> DataFrame:
    """Reminders sent and not withdrawn since."""
    last = F.max_by(F.struct("first_order_date", "reminder_date", "action"), F.struct("run", "action")).alias("last")
    return messages.groupBy("user_id").agg(last).select("user_id", "last.*").where("action = 'send'").drop("action")


def stream_followup_reminders(spark: SparkSession, source: str, location: str | None = None) -> DataFrame:
    """Bring the reminders up to date with the order stream; returns those that stand.

    Messages lie under ``messages/run=<n>``, one folder per run with changes.
    """
    root = output_root(spark, "stream_followup_reminders", source, location)
    due = due_reminders(buying_dates(spark, source, f"{root}/orders").select("user_id", "order_date"))
    folder = f"{root}/messages"
    runs = [int(name.split("=")[1]) for name in children(spark, folder, "run=")]
    read = lambda: spark.read.schema(MESSAGES_SCHEMA).parquet(folder)
    sent = standing_reminders(read()) if runs else spark.createDataFrame([], due.schema)

    new = due.exceptAll(sent).withColumn("action", F.lit("send"))
    # A moved reminder needs no withdrawal: the new message takes its place.
    gone = sent.join(due, "user_id", "left_anti").withColumn("action", F.lit("withdraw"))
    changes = new.unionByName(gone)
    if not runs or not changes.isEmpty():
        publish(changes, f"{folder}/run={max(runs, default=-1) + 1}")
    return standing_reminders(read())
