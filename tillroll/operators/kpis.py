"""Daily key figures: registrations, active users, completed orders, revenue and payers.

The three sources are aggregated to one row per day each and stacked with
``unionByName`` before one final group-by, instead of full outer joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.exact import MONEY, money_or_zero
from tillroll.operators.orders import completed
from tillroll.sources.tables import ShopTables, shop_tables

KPI_COLUMNS = ("new_users", "active_users", "orders", "revenue", "paying_users")


def kpi_row(**present: F.Column) -> list[F.Column]:
    """The five KPI columns in order: the given ones, zeros (NULL revenue) for the rest."""
    cols = []
    for name in KPI_COLUMNS:
        if name in present:
            cols.append(present[name].alias(name))
        elif name == "revenue":
            cols.append(F.lit(None).cast(MONEY).alias(name))
        else:
            cols.append(F.lit(0).cast("bigint").alias(name))
    return cols


def registrations_by_day(users: DataFrame) -> DataFrame:
    return users.where(F.col("registration_date").isNotNull()).groupBy(
        F.col("registration_date").alias("day")
    ).agg(*kpi_row(new_users=F.count(F.lit(1))))


def activity_by_day(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy(F.to_date("session_start").alias("day")).agg(
        *kpi_row(active_users=F.count_distinct("user_id"))
    )


def orders_by_day(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_date").isNotNull()).groupBy(F.col("order_date").alias("day")).agg(
        *kpi_row(
            orders=F.count(F.lit(1)),
            revenue=F.sum("total_amount").cast(MONEY),
            paying_users=F.count_distinct("user_id"),
        )
    )


def combine_days(*parts: DataFrame) -> DataFrame:
    """Stack per-day parts and keep days where any count is non-zero."""
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    daily = stacked.groupBy("day").agg(
        F.sum("new_users").cast("bigint").alias("new_users"),
        F.sum("active_users").cast("bigint").alias("active_users"),
        F.sum("orders").cast("bigint").alias("orders"),
        money_or_zero(F.sum("revenue")).alias("revenue"),
        F.sum("paying_users").cast("bigint").alias("paying_users"),
    )
    return daily.where(
        (F.col("new_users") > 0) | (F.col("active_users") > 0) | (F.col("orders") > 0) | (F.col("paying_users") > 0)
    )


def daily_kpis_of(t: ShopTables) -> DataFrame:
    return combine_days(
        registrations_by_day(t.users), activity_by_day(t.sessions), orders_by_day(completed(t))
    )


def daily_kpis(spark: SparkSession, source) -> DataFrame:
    """Per day with any activity: new users, active users, completed orders, revenue and payers."""
    return daily_kpis_of(shop_tables(spark, source))


DAILY_KPIS_SQL = """
WITH n AS (SELECT registration_date AS day, count(*) AS new_users FROM shop_users
           WHERE registration_date IS NOT NULL GROUP BY 1),
a AS (SELECT session_start::DATE AS day, count(DISTINCT user_id) AS active_users FROM user_sessions GROUP BY 1),
o AS (SELECT order_date AS day, count(*) AS orders, sum(total_amount) AS revenue,
             count(DISTINCT user_id) AS paying_users
      FROM shop_orders WHERE status = 'completed' AND order_date IS NOT NULL GROUP BY 1),
d AS (SELECT day FROM n UNION SELECT day FROM a UNION SELECT day FROM o)
SELECT d.day, coalesce(n.new_users, 0) AS new_users, coalesce(a.active_users, 0) AS active_users,
       coalesce(o.orders, 0) AS orders, coalesce(o.revenue, 0)::DECIMAL(38,2) AS revenue,
       coalesce(o.paying_users, 0) AS paying_users
FROM d LEFT JOIN n USING (day) LEFT JOIN a USING (day) LEFT JOIN o USING (day)
"""
