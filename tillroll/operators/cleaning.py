"""A cleaned shop model, and how far cleaning moves the monthly key figures.

Orders need a known buyer and a date, and their status loses outer spaces and
capitals. Lines need an order of the clean model and a known product, and
identical lines count once. Sessions need a known user, and one version of each
session stays. Rows that fail are kept aside with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exact import MONEY, month_start
from tillroll.operators.orders import completed
from tillroll.operators.quality import label_orders, with_known_users
from tillroll.plans.storage import checkpointed, in_small_tasks
from tillroll.sources.tables import TABLE_SCHEMAS, ShopTables, declared_schema

MEASURES = ("orders", "revenue", "units", "active_users", "minutes")


def split_orders(t: ShopTables) -> DataFrame:
    """Orders with a standard status and the ``reason`` for which they are removed, or 'clean'."""
    return label_orders(t.orders, t.users).withColumn("status", F.lower(F.trim("status")))


def split_order_items(t: ShopTables, clean_orders: DataFrame) -> DataFrame:
    """Order lines with ``reason``; of identical lines one is clean and the others are 'repeated_row'."""
    lines = in_small_tasks(t.order_items, t.order_items.count(), "order_id").groupBy(*declared_schema("order_items").names).agg(F.count(F.lit(1)).alias("copies"))
    known = lines.join(clean_orders.select("order_id", F.lit(True).alias("has_order")), "order_id", "left")
    known = known.join(t.products.select("product_id", F.lit(True).alias("has_product")), "product_id", "left")
    reason = F.when(F.col("has_order").isNull(), "unknown_order").when(F.col("has_product").isNull(), "unknown_product")
    rest = F.when(reason.isNotNull(), F.array_repeat(reason, F.col("copies").cast("int"))).otherwise(
        F.concat(F.array(F.lit("clean")), F.array_repeat(F.lit("repeated_row"), (F.col("copies") - 1).cast("int")))
    )
    return known.select(*declared_schema("order_items").names, F.explode(rest).alias("reason"))


def split_sessions(t: ShopTables) -> DataFrame:
    """Session rows with ``reason``: one version per session is clean, the others are 'superseded'.

    The version with the longest duration stays, then the one with most pages,
    the latest start, the largest user id and the last device name. Versions
    are reduced to distinct rows first, so re-sent rows meet no window.
    """
    names = declared_schema("user_sessions").names
    rows = in_small_tasks(with_known_users(t.sessions, t.users), t.sessions.count(), "session_id").groupBy(*names, "user_unknown").agg(F.count(F.lit(1)).alias("copies"))
    order = F.struct("session_duration_minutes", "pages_viewed", "session_start", "user_id", "device_type")
    best = rows.where("user_unknown is null").groupBy("session_id").agg(F.max(order).alias("best"))
    joined = rows.join(best, "session_id", "left")
    kept = F.col("user_unknown").isNull() & order.eqNullSafe(F.col("best"))
    rest = F.when(kept, F.concat(F.array(F.lit("clean")), F.array_repeat(F.lit("superseded"), (F.col("copies") - 1).cast("int")))).otherwise(
        F.array_repeat(F.when(F.col("user_unknown"), "unknown_user").otherwise("superseded"), F.col("copies").cast("int"))
    )
    return joined.select(*names, F.explode(rest).alias("reason"))


def split_model(t: ShopTables) -> dict[str, DataFrame]:
    """The six tables, each with the ``reason`` why a row is removed; 'clean' rows form the clean model."""
    orders = checkpointed(split_orders(t))
    split = {"shop_orders": orders, "order_items": split_order_items(t, orders.where("reason = 'clean'")), "user_sessions": split_sessions(t)}
    return {name: split.get(name, t.table(name).withColumn("reason", F.lit("clean"))) for name in TABLE_SCHEMAS}


def monthly_measures(t: ShopTables) -> DataFrame:
    """``month``, ``measure`` and ``value``: completed orders, their revenue and units, active users and minutes per month."""
    dated = completed(t).where(F.col("order_date").isNotNull()).select("order_id", month_start("order_date").alias("month"), "total_amount")
    orders = dated.groupBy("month").agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"))
    units = t.order_items.select("order_id", "quantity").join(dated.select("order_id", "month"), "order_id").groupBy("month").agg(F.sum("quantity").alias("units"))
    started = t.sessions.select("user_id", month_start("session_start").alias("month"), "session_duration_minutes").where(F.col("month").isNotNull())
    per_user = started.groupBy("month", "user_id").agg(F.sum(F.when(F.col("session_duration_minutes") > 0, F.col("session_duration_minutes"))).alias("minutes"))
    activity = per_user.groupBy("month").agg(F.count("user_id").alias("active_users"), F.sum("minutes").alias("minutes"))

    def long(wide: DataFrame) -> DataFrame:
        return wide.unpivot("month", [F.col(c).cast(MONEY).alias(c) for c in wide.columns if c != "month"], "measure", "value")

    return long(orders).unionByName(long(units)).unionByName(long(activity))


def cleaning_effect(raw: ShopTables, clean: ShopTables) -> DataFrame:
    """Monthly key figures of the given and of the cleaned tables side by side, all five for every month."""
    both = monthly_measures(raw).withColumn("side", F.lit("raw")).unionByName(monthly_measures(clean).withColumn("side", F.lit("clean")))
    months = both.where(F.col("measure").isin("orders", "active_users")).select("month").distinct()
    every = months.select("month", F.explode(F.array(*map(F.lit, MEASURES))).alias("measure"))
    values = both.groupBy("month", "measure").pivot("side", ["raw", "clean"]).agg(F.first("value"))
    zero = F.lit(0).cast(MONEY)
    return every.join(values, ["month", "measure"], "left").select(
        "month", "measure", F.coalesce("raw", zero).alias("raw_value"), F.coalesce("clean", zero).alias("clean_value")
    )


CLEAN_MODEL_REFRESH_SQL = """
WITH co AS (
  SELECT order_id, order_date, lower(trim(status, ' ')) AS status, total_amount
  FROM shop_orders WHERE user_id IN (SELECT user_id FROM shop_users) AND order_date IS NOT NULL
), ci AS (
  SELECT DISTINCT * FROM order_items WHERE order_id IN (SELECT order_id FROM co) AND product_id IN (SELECT product_id FROM products)
), cs AS (
  SELECT * FROM user_sessions WHERE user_id IN (SELECT user_id FROM shop_users)
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY session_duration_minutes DESC NULLS LAST, pages_viewed DESC NULLS LAST,
                             session_start DESC NULLS LAST, user_id DESC NULLS LAST, device_type DESC NULLS LAST) = 1
), facts AS (
  SELECT 'raw' AS side, date_trunc('month', order_date) AS month, 'orders' AS measure, 1::DECIMAL(38,2) AS v FROM shop_orders WHERE status = 'completed'
  UNION ALL SELECT 'raw', date_trunc('month', order_date), 'revenue', total_amount FROM shop_orders WHERE status = 'completed'
  UNION ALL SELECT 'raw', date_trunc('month', order_date), 'units', quantity FROM order_items JOIN shop_orders USING (order_id) WHERE status = 'completed'
  UNION ALL SELECT 'raw', date_trunc('month', session_start), 'minutes', session_duration_minutes FROM user_sessions WHERE session_duration_minutes > 0
  UNION ALL SELECT 'raw', month, 'active_users', 1 FROM (SELECT DISTINCT date_trunc('month', session_start) AS month, user_id FROM user_sessions)
  UNION ALL SELECT 'clean', date_trunc('month', order_date), 'orders', 1 FROM co WHERE status = 'completed'
  UNION ALL SELECT 'clean', date_trunc('month', order_date), 'revenue', total_amount FROM co WHERE status = 'completed'
  UNION ALL SELECT 'clean', date_trunc('month', order_date), 'units', quantity FROM ci JOIN co USING (order_id) WHERE status = 'completed'
  UNION ALL SELECT 'clean', date_trunc('month', session_start), 'minutes', session_duration_minutes FROM cs WHERE session_duration_minutes > 0
  UNION ALL SELECT 'clean', month, 'active_users', 1 FROM (SELECT DISTINCT date_trunc('month', session_start) AS month, user_id FROM cs)
), months AS (SELECT DISTINCT month FROM facts WHERE month IS NOT NULL AND measure IN ('orders', 'active_users'))
SELECT m.month::DATE AS month, k.measure,
       coalesce(sum(v) FILTER (WHERE side = 'raw'), 0)::DECIMAL(38,2) AS raw_value,
       coalesce(sum(v) FILTER (WHERE side = 'clean'), 0)::DECIMAL(38,2) AS clean_value
FROM months m CROSS JOIN (SELECT unnest(['orders', 'revenue', 'units', 'active_users', 'minutes']) AS measure) k
LEFT JOIN facts f ON f.month = m.month AND f.measure = k.measure GROUP BY ALL
"""
