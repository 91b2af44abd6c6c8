"""Order building blocks: completed orders, priced order lines and per-user order summaries.

Every report that reads orders starts from :func:`completed`, the filter on the
exact status value, which Spark pushes into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.exact import COMPLETED, MONEY, is_completed, month_start
from tillroll.sources.tables import ShopTables, shop_tables


def completed(t: ShopTables, status: str = COMPLETED) -> DataFrame:
    """Orders whose status equals ``status`` exactly."""
    return t.orders.where(is_completed(status))


def completed_buyer_orders(t: ShopTables) -> DataFrame:
    """Completed orders that have both a buyer and an order date."""
    return completed(t).where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())


def known_product_lines(t: ShopTables, *order_columns: str) -> DataFrame:
    """Lines of completed orders whose product is in the catalogue.

    Repeated lines are kept. ``cost`` is the product's unit cost with NULL as 0;
    extra ``order_columns`` of the order header ride along. The catalogue and
    the order headers are joined by key; Spark broadcasts the catalogue when
    its measured size is under the broadcast threshold and shuffles otherwise.
    """
    orders = completed(t).select("order_id", *order_columns)
    products = t.products.select(
        "product_id", "category", F.coalesce("cost", F.lit(0).cast("decimal(18,2)")).alias("cost")
    )
    return t.order_items.join(products, "product_id").join(orders, "order_id")


def order_line_totals(t: ShopTables, *order_columns: str) -> DataFrame:
    """Sum of non-null line totals per completed order with at least one known-product line."""
    return (
        known_product_lines(t, *order_columns)
        .groupBy("order_id", *order_columns)
        .agg(F.sum("total_price").cast(MONEY).alias("order_total"))
    )


def analysis_date(t: ShopTables) -> dt.date | None:
    """Latest completed order date: the default analysis date of the segment reports.

    One global aggregate over a single pruned column; the scalar comes back to
    the driver so that later filters use it as a literal and reach the scan.
    """
    row = completed(t).agg(F.max("order_date").alias("d")).first()
    return row["d"] if row else None


def buyer_summary(t: ShopTables, as_of: dt.date | None = None) -> DataFrame:
    """Per buyer: distinct completed orders, their revenue and the latest order date."""
    orders = completed(t).where(F.col("user_id").isNotNull())
    if as_of is not None:
        orders = orders.where(F.col("order_date") <= F.lit(as_of))
    return orders.groupBy("user_id").agg(
        F.count("order_id").alias("orders_count"),
        F.sum("total_amount").cast(MONEY).alias("revenue"),
        F.max("order_date").alias("last_order_date"),
    )


def first_and_repeat_dates(t: ShopTables, days: int = 30) -> DataFrame:
    """Per buyer: first completed order date and the earliest date in (first, first + days].

    Orders are first reduced to distinct (user, date) pairs, so a user with a
    huge number of orders holds at most one row per calendar day before the
    per-user window runs.
    """
    user_dates = completed_buyer_orders(t).select("user_id", "order_date").distinct()
    first = F.min("order_date").over(_by_user())
    with_first = user_dates.withColumn("first_order_date", first)
    repeat = F.when(
        (F.col("order_date") > F.col("first_order_date"))
        & (F.col("order_date") <= F.date_add("first_order_date", days)),
        F.col("order_date"),
    )
    return with_first.groupBy("user_id").agg(
        F.min("first_order_date").alias("first_order_date"),
        F.min(repeat).alias("second_order_date"),
    )


def _by_user():
    return Window.partitionBy("user_id")


# --- queries -----------------------------------------------------------------


def completed_orders(spark: SparkSession, source) -> DataFrame:
    """The completed orders, all six columns as stored."""
    return completed(shop_tables(spark, source))


def completed_order_lines(spark: SparkSession, source) -> DataFrame:
    """Lines of completed orders with a known product, with category and unit cost (NULL cost as 0)."""
    return known_product_lines(shop_tables(spark, source)).select(
        "order_id", "category", "quantity", "total_price", "cost"
    )


def order_totals(spark: SparkSession, source) -> DataFrame:
    """Sum of line totals per completed order: the basis of average order value."""
    return order_line_totals(shop_tables(spark, source))


def monthly_revenue(spark: SparkSession, source) -> DataFrame:
    """Paying users and completed revenue per calendar month of order_date."""
    t = shop_tables(spark, source)
    return monthly_revenue_of(completed(t))


def monthly_revenue_of(completed_orders_df: DataFrame) -> DataFrame:
    return (
        completed_orders_df.where(F.col("order_date").isNotNull())
        .groupBy(month_start(F.col("order_date")).alias("month"))
        .agg(
            F.count_distinct("user_id").alias("paying_users"),
            F.sum("total_amount").cast(MONEY).alias("revenue"),
        )
    )


def user_order_summary(spark: SparkSession, source, as_of: dt.date | None = None) -> DataFrame:
    """Per buyer: completed orders, revenue and latest order date, optionally up to ``as_of``."""
    return buyer_summary(shop_tables(spark, source), as_of)


def first_repeat_purchase(spark: SparkSession, source, days: int = 30) -> DataFrame:
    """Per buyer: first completed order date and first repeat within ``days`` days."""
    return first_and_repeat_dates(shop_tables(spark, source), days)


COMPLETED_ORDERS_SQL = """
SELECT * FROM shop_orders WHERE status = 'completed'
"""

COMPLETED_ORDER_LINES_SQL = """
SELECT i.order_id, p.category, i.quantity, i.total_price, coalesce(p.cost, 0)::DECIMAL(18,2) AS cost
FROM order_items i
JOIN products p ON p.product_id = i.product_id
JOIN shop_orders o ON o.order_id = i.order_id AND o.status = 'completed'
"""

ORDER_TOTALS_SQL = """
SELECT i.order_id, sum(i.total_price)::DECIMAL(38,2) AS order_total
FROM order_items i
JOIN products p ON p.product_id = i.product_id
JOIN shop_orders o ON o.order_id = i.order_id AND o.status = 'completed'
GROUP BY i.order_id
"""

MONTHLY_REVENUE_SQL = """
SELECT date_trunc('month', order_date)::DATE AS month,
       count(DISTINCT user_id) AS paying_users,
       sum(total_amount)::DECIMAL(38,2) AS revenue
FROM shop_orders
WHERE status = 'completed' AND order_date IS NOT NULL
GROUP BY 1
"""

USER_ORDER_SUMMARY_SQL = """
SELECT user_id, count(DISTINCT order_id) AS orders_count,
       sum(total_amount)::DECIMAL(38,2) AS revenue, max(order_date) AS last_order_date
FROM shop_orders
WHERE status = 'completed' AND user_id IS NOT NULL
GROUP BY user_id
"""

FIRST_REPEAT_PURCHASE_SQL = """
WITH o AS (
  SELECT user_id, order_date FROM shop_orders
  WHERE status = 'completed' AND user_id IS NOT NULL AND order_date IS NOT NULL
), f AS (SELECT user_id, min(order_date) AS first_order_date FROM o GROUP BY user_id)
SELECT f.user_id, f.first_order_date,
       min(CASE WHEN o.order_date > f.first_order_date
                 AND o.order_date <= f.first_order_date + 30 THEN o.order_date END) AS second_order_date
FROM f JOIN o USING (user_id)
GROUP BY f.user_id, f.first_order_date
"""


def order_status_mix(spark: SparkSession, source) -> DataFrame:
    """Orders and amount per month by raw status and its normalised form (trimmed, lower case).

    Sizes the status-cleaning problem: every report counts only the exact
    value 'completed', so variants such as 'Completed ' are visible here.
    NULL order dates form their own month (NULL).
    """
    t = shop_tables(spark, source)
    return t.orders.groupBy(
        month_start(F.col("order_date")).alias("month"),
        F.lower(F.trim("status")).alias("normalised_status"),
        F.col("status").alias("raw_status"),
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast(MONEY).alias("amount"),
    )


ORDER_STATUS_MIX_SQL = """
SELECT date_trunc('month', order_date)::DATE AS month, lower(trim(status)) AS normalised_status,
       status AS raw_status, count(*) AS orders, sum(total_amount)::DECIMAL(38,2) AS amount
FROM shop_orders GROUP BY 1, 2, 3
"""
