"""Monetization: revenue per user, order value, category profit, repeat purchases and timing.

Two revenue sources are kept apart on purpose: ``total_amount`` of the order
header (ARPU, repeat and revenue splits) and summed line totals (average
order value and category profit).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.exact import MONEY, iso_weekday, money_or_zero, month_start, percent, ratio
from tillroll.functions.reference_sql import exact_percent_sql, exact_ratio_sql
from tillroll.operators.engagement import monthly_active, primary_devices
from tillroll.operators.orders import (
    completed,
    completed_buyer_orders,
    first_and_repeat_dates,
    known_product_lines,
    monthly_revenue_of,
    order_line_totals,
)
from tillroll.plans.storage import checkpointed
from tillroll.sources.tables import shop_tables


def category_profit() -> F.Column:
    """Line gross profit for the category view: NULL when price or quantity is NULL (then skipped)."""
    return F.col("total_price") - F.col("quantity") * F.col("cost")


# --- queries -----------------------------------------------------------------


def monthly_arpu(spark: SparkSession, source) -> DataFrame:
    """Per month with sessions and completed orders: ARPU, ARPPU and the paying share of actives."""
    t = shop_tables(spark, source)
    revenue = monthly_revenue_of(completed(t))
    active = monthly_active(t)
    joined = revenue.join(active, "month")
    return joined.select(
        F.col("month").alias("order_month"),
        ratio(F.col("revenue"), F.col("active_users"), 2).alias("arpu"),
        ratio(F.col("revenue"), F.col("paying_users"), 2).alias("arppu"),
        percent(F.col("paying_users"), F.col("active_users"), 2).alias("share_of_paying_users_percent"),
    ).orderBy("order_month")


def category_metrics(spark: SparkSession, source) -> DataFrame:
    """Units and gross profit per category, plus the overall average order value from line totals."""
    t = shop_tables(spark, source)
    lines = known_product_lines(t)
    per_category = lines.groupBy("category").agg(
        F.sum("quantity").cast("decimal(38,0)").alias("sales_volume"),
        F.sum(category_profit()).alias("gross_profit"),
    )
    def measure(name: str) -> F.Column:
        exact = F.col(name).cast(MONEY)
        return F.struct(F.lit(name).alias("metric_type"), exact.alias("exact"), F.round(exact, 0).cast("decimal(38,0)").alias("value"))

    stacked = per_category.select("category", F.inline(F.array(measure("sales_volume"), measure("gross_profit"))))
    totals = order_line_totals(t).where(F.col("order_total").isNotNull())
    aov = totals.agg(
        F.lit("aov").alias("metric_type"),
        F.lit("all").alias("category"),
        F.lit(None).cast(MONEY).alias("exact"),
        ratio(F.sum("order_total"), F.count("order_total"), 0).alias("value"),
    ).where(F.col("value").isNotNull())
    rows = stacked.select("metric_type", "category", "exact", "value").unionByName(aov)
    return rows.orderBy("metric_type", F.desc_nulls_last("exact")).select("metric_type", "category", "value")


def device_monetization(spark: SparkSession, source) -> DataFrame:
    """Per primary device over all time: conversion to a completed order and revenue per payer."""
    t = shop_tables(spark, source)
    buyers = (
        completed(t)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.sum("total_amount").cast(MONEY).alias("revenue"))
        .withColumn("payer", F.lit(1))
    )
    users = primary_devices(t).join(buyers, "user_id", "left")
    per_device = users.groupBy(F.col("primary_device").alias("device_type")).agg(
        F.count(F.lit(1)).alias("users"),
        F.count("payer").alias("payers"),
        F.sum("revenue").alias("revenue"),
    )
    return per_device.select(
        "device_type",
        percent(F.col("payers"), F.col("users"), 2).alias("conversion_rate_percent"),
        ratio(money_or_zero(F.col("revenue")), F.col("payers"), 2).alias("arppu"),
    ).orderBy(F.desc_nulls_first("conversion_rate_percent"))


def session_conversion_by_device(spark: SparkSession, source, max_hours: int = 24) -> DataFrame:
    """On which devices sessions end in a purchase: each order is tied to the session it followed.

    An order belongs to its user's latest session that began at most
    ``max_hours`` before it. Orders look for sessions by user and day, so only
    the few days before an order are compared, whatever a user's history.
    Orders without such a session form the row 'no session'.
    """
    t = shop_tables(spark, source)
    sessions = t.sessions.select("session_id", "user_id", "session_start", "device_type").distinct()
    # Order times are stored in UTC, session times in local time.
    local = F.col("order_timestamp") + F.expr("INTERVAL 3 HOURS")
    orders = completed(t).where(F.col("user_id").isNotNull() & F.col("order_timestamp").isNotNull()).select(
        "order_id", "user_id", "total_amount", local.alias("ordered_at")
    )
    earliest = F.col("ordered_at") - F.expr(f"INTERVAL {int(max_hours)} HOURS")
    days = F.sequence(F.to_date(earliest), F.to_date("ordered_at"))
    wanted = orders.select("order_id", "user_id", "ordered_at", F.explode(days).alias("day"))
    near = wanted.join(sessions.withColumn("day", F.to_date("session_start")), ["user_id", "day"]).where(
        (F.col("session_start") <= F.col("ordered_at")) & (F.col("session_start") >= earliest)
    )
    latest = Window.partitionBy("order_id").orderBy(
        F.desc("session_start"), F.asc("session_id"), F.asc_nulls_last("device_type")
    )
    matched = near.withColumn("rank", F.row_number().over(latest)).where("rank = 1").select(
        "order_id", "session_id", "session_start", "device_type", F.lit(1).alias("matched")
    )
    tied = orders.join(matched, "order_id", "left")
    device = F.when(F.col("matched").isNull(), "no session").otherwise(F.col("device_type"))
    bought = tied.groupBy("matched", device.alias("device_type"), "session_id", "user_id", "session_start").agg(
        F.count("order_id").alias("orders"), F.sum("total_amount").alias("revenue")
    )
    sold = bought.groupBy("matched", "device_type").agg(
        F.count("matched").alias("converted_sessions"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    )
    seen = sessions.groupBy("device_type").agg(F.count(F.lit(1)).alias("sessions"))
    nothing = F.lit(0).cast("bigint")
    rows = seen.select("device_type", "sessions", nothing.alias("converted_sessions"), nothing.alias("orders"), F.lit(None).cast(MONEY).alias("revenue"), F.lit(1).alias("matched")).unionByName(
        sold.select("device_type", nothing.alias("sessions"), "converted_sessions", "orders", F.col("revenue").cast(MONEY).alias("revenue"), "matched")
    )
    return rows.groupBy("matched", "device_type").agg(*[F.sum(c).alias(c) for c in ("sessions", "converted_sessions", "orders", "revenue")]).select(
        "device_type", "sessions", "converted_sessions",
        percent(F.col("converted_sessions"), F.col("sessions"), 2).alias("conversion_pct"),
        "orders", money_or_zero(F.col("revenue")).alias("revenue"),
    )


def repeat_purchase_rate(spark: SparkSession, source, days: int = 30) -> DataFrame:
    """One row: share of first-time buyers who buy again within ``days`` days and the mean gap."""
    t = shop_tables(spark, source)
    firsts = first_and_repeat_dates(t, days)
    gap = F.datediff("second_order_date", "first_order_date")
    return firsts.agg(
        percent(F.count("second_order_date"), F.count(F.lit(1)), 1).alias(f"repeat_purchase_{days}d_percent"),
        F.count(F.lit(1)).alias("total_first_time_buyers"),
        F.count("second_order_date").alias(f"repeated_in_{days}d"),
        ratio(F.sum(gap), F.count(gap), 1, numerator_scale=0).alias("avg_days_to_repeat"),
    )


def days_between_purchases(spark: SparkSession, source) -> DataFrame:
    """Distribution of days between a buyer's consecutive purchase dates.

    ``first_gaps`` are those between the first and the second date. Helps to
    choose the repeat-purchase window and to time a follow-up e-mail. The
    shares run over one row per gap length, whose number the calendar bounds.
    """
    t = shop_tables(spark, source)
    dates = completed_buyer_orders(t).where(F.col("order_date").isNotNull()).select("user_id", "order_date").distinct()
    by_user = Window.partitionBy("user_id").orderBy("order_date")
    gaps = dates.select(
        F.datediff("order_date", F.lag("order_date").over(by_user)).alias("gap_days"), F.row_number().over(by_user).alias("n")
    ).where(F.col("gap_days").isNotNull())
    counted = gaps.groupBy("gap_days").agg(F.count(F.lit(1)).alias("gaps"), F.count_if(F.col("n") == 2).alias("first_gaps"))
    everything = Window.partitionBy()
    up_to = everything.orderBy("gap_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("gaps").over(everything)
    return counted.select(
        "gap_days", "gaps", "first_gaps",
        percent(F.col("gaps"), total, 2).alias("share_pct"),
        percent(F.sum("gaps").over(up_to), total, 2).alias("cumulative_pct"),
    )


def repeat_rate_by_first_month(spark: SparkSession, source, days: int = 30) -> DataFrame:
    """Repeat purchase rate within ``days`` days per month of the first purchase."""
    t = shop_tables(spark, source)
    firsts = first_and_repeat_dates(t, days)
    gap = F.datediff("second_order_date", "first_order_date")
    return firsts.groupBy(month_start(F.col("first_order_date")).alias("first_month")).agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count("second_order_date").alias(f"repeated_in_{days}d"),
        percent(F.count("second_order_date"), F.count(F.lit(1)), 1).alias(f"repeat_purchase_{days}d_percent"),
        ratio(F.sum(gap), F.count(gap), 1, numerator_scale=0).alias("avg_days_to_repeat"),
    )


def category_cohort_retention(spark: SparkSession, source, days: int = 30) -> DataFrame:
    """Repeat purchase rate within ``days`` days per category of the first purchase.

    A buyer's first categories are those of the known-product lines of every
    completed order dated on the first purchase day; a buyer counts once in
    each of them, and under a NULL category when none of those lines has one,
    so no first-time buyer is lost. Repeats follow :func:`repeat_purchase_rate`.
    First-day orders are found by joining on (user, date), which spreads a
    heavy buyer's orders over many keys, and lines meet them on the unique
    order key.
    """
    t = shop_tables(spark, source)
    firsts = first_and_repeat_dates(t, days)
    first_day_orders = completed_buyer_orders(t).select(
        "order_id", "user_id", F.col("order_date").alias("first_order_date")
    ).join(firsts.select("user_id", "first_order_date"), ["user_id", "first_order_date"])
    products = t.products.where(F.col("category").isNotNull()).select("product_id", "category")
    user_categories = (
        t.order_items.select("order_id", "product_id")
        .join(products, "product_id")
        .join(first_day_orders.select("order_id", "user_id"), "order_id")
        .select("user_id", "category")
        .distinct()
    )
    tagged = firsts.join(user_categories, "user_id", "left")
    gap = F.datediff("second_order_date", "first_order_date")
    return tagged.groupBy(F.col("category").alias("first_category")).agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count("second_order_date").alias(f"repeated_in_{days}d"),
        percent(F.count("second_order_date"), F.count(F.lit(1)), 1).alias(f"repeat_purchase_{days}d_percent"),
        ratio(F.sum(gap), F.count(gap), 1, numerator_scale=0).alias("avg_days_to_repeat"),
    )


def basket_size_mix(spark: SparkSession, source) -> DataFrame:
    """Completed orders per month of order_date by number of order lines, with each size's share of the month.

    Every line of the order counts, repeated lines and lines of unknown
    products included; an order without lines has size 0, so the sizes of a
    month add up to all its completed, dated orders. Lines are counted per
    order with a partial aggregate before they meet the order headers on the
    unique order key, so one very large order costs no skewed join. The share
    uses a window over the few (month, size) rows of each month.
    """
    t = shop_tables(spark, source)
    lines = t.order_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    dated = completed(t).where(F.col("order_date").isNotNull()).select("order_id", "order_date")
    sized = dated.join(lines, "order_id", "left").select(
        month_start(F.col("order_date")).alias("month"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines_per_order"),
    )
    counted = sized.groupBy("month", "lines_per_order").agg(F.count(F.lit(1)).alias("orders"))
    month_total = F.sum("orders").over(Window.partitionBy("month"))
    return counted.select(
        "month", "lines_per_order", "orders", percent(F.col("orders"), month_total, 2).alias("orders_share_pct")
    )


def second_purchase_curve(spark: SparkSession, source) -> DataFrame:
    """Share of first-time buyers who have bought again by each day, per month of the first purchase.

    Recent buyers count for as long as they could be observed: a day's rate is
    taken among the buyers who were still waiting on it, and the rates of all
    days up to it are multiplied.
    """
    t = shop_tables(spark, source)
    last_day = completed_buyer_orders(t).agg(F.max("order_date")).first()[0]
    buyers = first_and_repeat_dates(t, days=1_000_000)
    seen = F.datediff(F.coalesce("second_order_date", F.lit(last_day).cast("date")), "first_order_date")
    per_day = buyers.groupBy(month_start(F.col("first_order_date")).alias("first_month"), seen.alias("day")).agg(
        F.count(F.lit(1)).alias("buyers"), F.count("second_order_date").alias("second_purchases")
    )
    month = Window.partitionBy("first_month")
    waiting = per_day.withColumn("at_risk", F.sum("buyers").over(month.orderBy(F.desc("day"))))
    stayed = F.product(1 - F.col("second_purchases") / F.col("at_risk")).over(month.orderBy("day"))
    curve = waiting.withColumn("bought_again", 1 - stayed).where("second_purchases > 0")
    return curve.select("first_month", "day", "at_risk", "second_purchases", "bought_again")


def purchase_time_patterns(spark: SparkSession, source) -> DataFrame:
    """Completed orders by ISO weekday of order_date and by hour of order_timestamp (weekday/weekend)."""
    return time_pattern_counts(completed(shop_tables(spark, source))).orderBy("period_type", "time_unit")


def time_pattern_buckets(orders: DataFrame) -> DataFrame:
    """One (period_type, time_unit) row per bucket an order falls in: its weekday and one hour series."""
    wd = iso_weekday("order_date")
    hour = F.hour("order_timestamp")
    hour_series = F.when(wd <= 5, F.lit("hour_weekday")).when(wd >= 6, F.lit("hour_weekend"))
    buckets = F.array(
        F.struct(F.lit("day_of_week").alias("period_type"), wd.alias("time_unit")),
        F.struct(hour_series.alias("period_type"), hour.alias("time_unit")),
    )
    return orders.select(F.inline(buckets)).where(F.col("period_type").isNotNull())


def time_pattern_counts(orders: DataFrame) -> DataFrame:
    return time_pattern_buckets(orders).groupBy("period_type", "time_unit").agg(
        F.count(F.lit(1)).alias("orders_count")
    )


def weekday_hour_heatmap(spark: SparkSession, source) -> DataFrame:
    """Completed orders per ISO weekday (from order_date) and hour (from order_timestamp)."""
    t = shop_tables(spark, source)
    orders = completed(t).where(F.col("order_date").isNotNull() & F.col("order_timestamp").isNotNull())
    return orders.groupBy(
        iso_weekday("order_date").alias("day_of_week"), F.hour("order_timestamp").alias("hour")
    ).agg(F.count(F.lit(1)).alias("orders_count"))


def aov_by_month(spark: SparkSession, source) -> DataFrame:
    """Average order value per month of order_date, from summed line totals."""
    t = shop_tables(spark, source)
    totals = order_line_totals(t, "order_date").where(
        F.col("order_date").isNotNull() & F.col("order_total").isNotNull()
    )
    return totals.groupBy(month_start(F.col("order_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), ratio(F.sum("order_total"), F.count(F.lit(1)), 2).alias("aov")
    )


def category_monthly_sales(spark: SparkSession, source) -> DataFrame:
    """Units sold and gross profit per category and month of order_date."""
    t = shop_tables(spark, source)
    lines = known_product_lines(t, "order_date").where(F.col("order_date").isNotNull())
    return lines.groupBy("category", month_start(F.col("order_date")).alias("month")).agg(
        F.sum("quantity").cast("bigint").alias("sales_volume"),
        F.sum(category_profit()).cast(MONEY).alias("gross_profit"),
    )


def category_pair_affinity(spark: SparkSession, source) -> DataFrame:
    """How often two categories are bought in the same completed order.

    Orders are first reduced to their set of categories, and identical sets
    are counted together. Pairs are generated once per distinct basket (not
    once per order) and weighted by how many orders share that basket. The
    number of orders with a categorised line is one scalar, used as a literal.
    """
    t = shop_tables(spark, source)
    lines = known_product_lines(t).where(F.col("category").isNotNull())
    baskets = lines.groupBy("order_id").agg(F.array_sort(F.collect_set("category")).alias("basket"))
    counted = checkpointed(baskets.groupBy("basket").agg(F.count(F.lit(1)).alias("orders")))
    all_orders = counted.agg(F.sum("orders").alias("n")).first()["n"] or 0
    pairs = counted.select(
        "orders",
        F.inline(
            F.flatten(
                F.transform(
                    F.col("basket"),
                    lambda a, i: F.transform(
                        F.slice(F.col("basket"), i + 2, F.size(F.col("basket"))),
                        lambda b: F.struct(a.alias("category_a"), b.alias("category_b")),
                    ),
                )
            )
        ),
    )
    together = pairs.groupBy("category_a", "category_b").agg(F.sum("orders").alias("orders_together"))
    return together.select(
        "category_a",
        "category_b",
        "orders_together",
        percent(F.col("orders_together"), F.lit(all_orders), 2).alias("support_pct"),
    )


def top_products_by_category(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products by units in each category (ties by product_id)."""
    t = shop_tables(spark, source)
    units = known_product_lines(t).groupBy("category", "product_id").agg(
        F.sum("quantity").cast("bigint").alias("units")
    )
    rank = F.row_number().over(
        Window.partitionBy("category").orderBy(F.desc_nulls_last("units"), F.asc("product_id"))
    )
    return units.withColumn("rank", rank).where(F.col("rank") <= k)


def new_vs_returning_revenue(spark: SparkSession, source) -> DataFrame:
    """Monthly completed revenue split between users' first orders and their later orders.

    The first order per user (earliest date, then smallest id) is found with
    a per-user minimum; orders are then tagged by joining on order_id, a
    unique key, so heavy buyers cause no skew in the tagging join.
    """
    t = shop_tables(spark, source)
    orders = completed_buyer_orders(t).select("order_id", "user_id", "order_date", "total_amount")
    firsts = orders.groupBy("user_id").agg(
        F.min(F.struct("order_date", "order_id")).getField("order_id").alias("order_id")
    ).select("order_id", F.lit(True).alias("is_first"))
    tagged = orders.join(firsts, "order_id", "left")
    first = F.col("is_first").isNotNull()
    return tagged.groupBy(month_start(F.col("order_date")).alias("month")).agg(
        F.count_if(first).alias("first_orders"),
        money_or_zero(F.sum(F.when(first, F.col("total_amount")))).alias("first_revenue"),
        F.count_if(~first).alias("repeat_orders"),
        money_or_zero(F.sum(F.when(~first, F.col("total_amount")))).alias("repeat_revenue"),
    )


def approx_order_value_quantiles(spark: SparkSession, source, accuracy: int = 10000) -> DataFrame:
    """Per month: exact order count and approximate median, 90th and 99th percentile amounts.

    ``percentile_approx`` returns amounts that occur in the data with rank
    error at most 1 / accuracy.
    """
    t = shop_tables(spark, source)
    orders = completed(t).where(F.col("order_date").isNotNull() & F.col("total_amount").isNotNull())
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    per_month = orders.groupBy(month_start(F.col("order_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("q")
    )
    return per_month.select(
        "month",
        "orders",
        F.col("q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("q")[1].cast("decimal(18,2)").alias("p90"),
        F.col("q")[2].cast("decimal(18,2)").alias("p99"),
    )


# --- reference SQL (DuckDB) ----------------------------------------------------

MONTHLY_ARPU_SQL = f"""
WITH r AS (
  SELECT date_trunc('month', order_date)::DATE AS month, count(DISTINCT user_id) AS paying,
         sum(total_amount) AS revenue
  FROM shop_orders WHERE status = 'completed' AND order_date IS NOT NULL GROUP BY 1
), a AS (
  SELECT date_trunc('month', session_start)::DATE AS month, count(DISTINCT user_id) AS active
  FROM user_sessions GROUP BY 1
)
SELECT month AS order_month,
       {exact_ratio_sql('revenue', 'active', 2)} AS arpu,
       {exact_ratio_sql('revenue', 'paying', 2)} AS arppu,
       {exact_percent_sql('paying', 'active', 2)} AS share_of_paying_users_percent
FROM r JOIN a USING (month)
"""

_LINES_CTE = """
lines AS (
  SELECT i.order_id, i.product_id, o.order_date, p.category, i.quantity, i.total_price,
         coalesce(p.cost, 0) AS cost
  FROM order_items i
  JOIN products p ON p.product_id = i.product_id
  JOIN shop_orders o ON o.order_id = i.order_id AND o.status = 'completed'
)"""

CATEGORY_METRICS_SQL = f"""
WITH {_LINES_CTE}, t AS (
  SELECT order_id, sum(total_price) AS total FROM lines GROUP BY order_id
)
SELECT 'sales_volume' AS metric_type, category, sum(quantity)::DECIMAL(38,0) AS value
FROM lines GROUP BY category
UNION ALL
SELECT 'gross_profit', category, round(sum(total_price - quantity * cost), 0)::DECIMAL(38,0)
FROM lines GROUP BY category
UNION ALL
SELECT 'aov', 'all', {exact_ratio_sql('sum(total)', 'count(total)', 0)}
FROM t HAVING count(total) > 0
"""

DEVICE_MONETIZATION_SQL = f"""
WITH usage AS (
  SELECT user_id, device_type, sum(session_duration_minutes) AS m
  FROM user_sessions WHERE session_duration_minutes > 0 GROUP BY 1, 2
), pd AS (
  SELECT user_id, device_type FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY m DESC, device_type ASC NULLS LAST) AS rn
    FROM usage) WHERE rn = 1
), b AS (
  SELECT user_id, sum(total_amount) AS revenue FROM shop_orders
  WHERE status = 'completed' AND user_id IS NOT NULL GROUP BY user_id
), g AS (
  SELECT pd.device_type, count(*) AS users, count(b.user_id) AS payers,
         coalesce(sum(b.revenue), 0) AS revenue
  FROM pd LEFT JOIN b USING (user_id) GROUP BY pd.device_type
)
SELECT device_type, {exact_percent_sql('payers', 'users', 2)} AS conversion_rate_percent,
       {exact_ratio_sql('revenue', 'payers', 2)} AS arppu
FROM g
"""

_FIRST_REPEAT_CTE = """
o AS (
  SELECT user_id, order_date FROM shop_orders
  WHERE status = 'completed' AND user_id IS NOT NULL AND order_date IS NOT NULL
), f AS (SELECT user_id, min(order_date) AS first_order_date FROM o GROUP BY user_id),
fr AS (
  SELECT f.user_id, f.first_order_date,
         min(CASE WHEN o.order_date > f.first_order_date
                   AND o.order_date <= f.first_order_date + 30 THEN o.order_date END) AS second_order_date
  FROM f JOIN o USING (user_id) GROUP BY f.user_id, f.first_order_date
)"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH {_FIRST_REPEAT_CTE}
SELECT {exact_percent_sql('count(second_order_date)', 'count(*)', 1)} AS repeat_purchase_30d_percent,
       count(*) AS total_first_time_buyers, count(second_order_date) AS repeated_in_30d,
       {exact_ratio_sql('sum(second_order_date - first_order_date)', 'count(second_order_date)', 1, num_scale=0)}
         AS avg_days_to_repeat
FROM fr
"""

REPEAT_RATE_BY_FIRST_MONTH_SQL = f"""
WITH {_FIRST_REPEAT_CTE}
SELECT date_trunc('month', first_order_date)::DATE AS first_month, count(*) AS buyers,
       count(second_order_date) AS repeated_in_30d,
       {exact_percent_sql('count(second_order_date)', 'count(*)', 1)} AS repeat_purchase_30d_percent,
       {exact_ratio_sql('sum(second_order_date - first_order_date)', 'count(second_order_date)', 1, num_scale=0)}
         AS avg_days_to_repeat
FROM fr GROUP BY 1
"""

CATEGORY_COHORT_RETENTION_SQL = f"""
WITH {_FIRST_REPEAT_CTE},
fo AS (
  SELECT DISTINCT so.order_id, fr.user_id FROM shop_orders so
  JOIN fr ON so.user_id = fr.user_id AND so.order_date = fr.first_order_date
  WHERE so.status = 'completed'
), uc AS (
  SELECT DISTINCT fo.user_id, p.category FROM fo
  JOIN order_items i ON i.order_id = fo.order_id
  JOIN products p ON p.product_id = i.product_id
  WHERE p.category IS NOT NULL
), x AS (SELECT fr.*, uc.category FROM fr LEFT JOIN uc USING (user_id))
SELECT category AS first_category, count(*) AS buyers, count(second_order_date) AS repeated_in_30d,
       {exact_percent_sql('count(second_order_date)', 'count(*)', 1)} AS repeat_purchase_30d_percent,
       {exact_ratio_sql('sum(second_order_date - first_order_date)', 'count(second_order_date)', 1, num_scale=0)}
         AS avg_days_to_repeat
FROM x GROUP BY 1
"""

BASKET_SIZE_MIX_SQL = f"""
WITH c AS (
  SELECT order_id, order_date FROM shop_orders WHERE status = 'completed' AND order_date IS NOT NULL
), l AS (SELECT order_id, count(*) AS n FROM order_items GROUP BY 1),
x AS (
  SELECT date_trunc('month', c.order_date)::DATE AS month, coalesce(l.n, 0)::BIGINT AS lines_per_order
  FROM c LEFT JOIN l USING (order_id)
), g AS (SELECT month, lines_per_order, count(*) AS orders FROM x GROUP BY 1, 2)
SELECT month, lines_per_order, orders,
       {exact_percent_sql('orders', 'sum(orders) OVER (PARTITION BY month)', 2)} AS orders_share_pct
FROM g
"""

PURCHASE_TIME_PATTERNS_SQL = """
WITH c AS (SELECT * FROM shop_orders WHERE status = 'completed')
SELECT 'day_of_week' AS period_type, isodow(order_date)::INT AS time_unit, count(*) AS orders_count
FROM c GROUP BY 2
UNION ALL
SELECT 'hour_weekday', hour(order_timestamp)::INT, count(*) FROM c
WHERE isodow(order_date) BETWEEN 1 AND 5 GROUP BY 2
UNION ALL
SELECT 'hour_weekend', hour(order_timestamp)::INT, count(*) FROM c
WHERE isodow(order_date) IN (6, 7) GROUP BY 2
"""

WEEKDAY_HOUR_HEATMAP_SQL = """
SELECT isodow(order_date)::INT AS day_of_week, hour(order_timestamp)::INT AS hour, count(*) AS orders_count
FROM shop_orders
WHERE status = 'completed' AND order_date IS NOT NULL AND order_timestamp IS NOT NULL
GROUP BY 1, 2
"""

AOV_BY_MONTH_SQL = f"""
WITH {_LINES_CTE}, t AS (
  SELECT order_id, order_date, sum(total_price) AS total FROM lines GROUP BY order_id, order_date
)
SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS orders,
       {exact_ratio_sql('sum(total)', 'count(*)', 2)} AS aov
FROM t WHERE order_date IS NOT NULL AND total IS NOT NULL GROUP BY 1
"""

CATEGORY_MONTHLY_SALES_SQL = f"""
WITH {_LINES_CTE}
SELECT category, date_trunc('month', order_date)::DATE AS month,
       sum(quantity)::BIGINT AS sales_volume,
       sum(total_price - quantity * cost)::DECIMAL(38,2) AS gross_profit
FROM lines WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

CATEGORY_PAIR_AFFINITY_SQL = f"""
WITH {_LINES_CTE}, oc AS (
  SELECT DISTINCT order_id, category FROM lines WHERE category IS NOT NULL
), n AS (SELECT count(DISTINCT order_id) AS all_orders FROM oc)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS orders_together,
       {exact_percent_sql('count(*)', 'max(n.all_orders)', 2)} AS support_pct
FROM oc a JOIN oc b ON a.order_id = b.order_id AND a.category < b.category, n
GROUP BY 1, 2
"""

TOP_PRODUCTS_BY_CATEGORY_SQL = f"""
WITH {_LINES_CTE}, u AS (
  SELECT category, product_id, sum(quantity)::BIGINT AS units FROM lines GROUP BY 1, 2
)
SELECT * FROM (
  SELECT category, product_id, units,
         row_number() OVER (PARTITION BY category ORDER BY units DESC NULLS LAST, product_id)::INT AS rank
  FROM u) WHERE rank <= 10
"""

NEW_VS_RETURNING_REVENUE_SQL = """
WITH o AS (
  SELECT * FROM shop_orders
  WHERE status = 'completed' AND user_id IS NOT NULL AND order_date IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY order_date, order_id) = 1 AS is_first FROM o
)
SELECT date_trunc('month', order_date)::DATE AS month,
       count(*) FILTER (WHERE is_first) AS first_orders,
       coalesce(sum(total_amount) FILTER (WHERE is_first), 0)::DECIMAL(38,2) AS first_revenue,
       count(*) FILTER (WHERE NOT is_first) AS repeat_orders,
       coalesce(sum(total_amount) FILTER (WHERE NOT is_first), 0)::DECIMAL(38,2) AS repeat_revenue
FROM r GROUP BY 1
"""

DAYS_BETWEEN_PURCHASES_SQL = f"""
WITH d AS (
  SELECT DISTINCT user_id, order_date FROM shop_orders
  WHERE status = 'completed' AND user_id IS NOT NULL AND order_date IS NOT NULL
), g AS (
  SELECT order_date - lag(order_date) OVER w AS gap_days, row_number() OVER w AS n
  FROM d WINDOW w AS (PARTITION BY user_id ORDER BY order_date)
), c AS (
  SELECT gap_days, count(*) AS gaps, count(*) FILTER (WHERE n = 2) AS first_gaps
  FROM g WHERE gap_days IS NOT NULL GROUP BY 1
)
SELECT gap_days::INT AS gap_days, gaps, first_gaps,
       {exact_percent_sql('gaps', 'sum(gaps) OVER ()', 2)} AS share_pct,
       {exact_percent_sql('sum(gaps) OVER (ORDER BY gap_days)', 'sum(gaps) OVER ()', 2)} AS cumulative_pct
FROM c
"""

SESSION_CONVERSION_BY_DEVICE_SQL = f"""
WITH s AS (
  SELECT DISTINCT session_id, user_id, session_start, device_type FROM user_sessions
), o AS (
  SELECT order_id, user_id, total_amount, order_timestamp + INTERVAL 3 HOUR AS at FROM shop_orders
  WHERE status = 'completed' AND user_id IS NOT NULL AND order_timestamp IS NOT NULL
), m AS (
  SELECT o.order_id, o.total_amount, s.*, s.session_id IS NOT NULL AS matched,
         row_number() OVER (PARTITION BY o.order_id ORDER BY s.session_start DESC NULLS LAST, s.session_id,
                            s.device_type NULLS LAST) AS rn
  FROM o LEFT JOIN s ON s.user_id = o.user_id AND s.session_start <= o.at AND s.session_start >= o.at - INTERVAL 24 HOUR
), sold AS (
  SELECT device_type, count(DISTINCT (session_id, user_id, session_start)) AS converted, count(*) AS orders,
         sum(total_amount) AS revenue
  FROM m WHERE rn = 1 AND matched GROUP BY 1
), seen AS (
  SELECT device_type, count(*) AS sessions FROM s GROUP BY 1
)
SELECT seen.device_type, sessions, coalesce(converted, 0) AS converted_sessions,
       {exact_percent_sql('coalesce(converted, 0)', 'sessions', 2)} AS conversion_pct,
       coalesce(orders, 0) AS orders, coalesce(revenue, 0)::DECIMAL(38,2) AS revenue
FROM seen LEFT JOIN sold ON sold.device_type IS NOT DISTINCT FROM seen.device_type
UNION ALL
SELECT 'no session', 0, 0, NULL, count(*), coalesce(sum(total_amount), 0)::DECIMAL(38,2)
FROM m WHERE rn = 1 AND NOT matched HAVING count(*) > 0
"""
