"""Marketing economics per acquisition campaign.

Acquisition cost (CAC), thirty-day lifetime value (LTV), return on marketing
investment (ROMI) and conversion, plus side-by-side and multi-horizon views.

A user's sign-up window is ``order_date`` in [registration_date,
registration_date + days). Order values are reduced to one row per buyer and
day before they meet the users, so a buyer with a huge number of orders brings
a row per day to the join, not all orders. Where single orders are needed for
their lines, the join's result moves on to another key, which lets adaptive
execution split such a buyer. Users without window orders keep zeros.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.exact import MONEY, in_signup_window, money_or_zero, percent, ratio
from tillroll.functions.reference_sql import exact_percent_sql, exact_ratio_sql
from tillroll.operators.orders import completed
from tillroll.sources.tables import ShopTables, shop_tables


def attributed_users(t: ShopTables) -> DataFrame:
    return t.users.where(F.col("campaign_id").isNotNull()).select(
        "user_id", "campaign_id", "registration_date"
    )


def window_orders(t: ShopTables, days: int) -> DataFrame:
    """Completed orders inside their buyer's sign-up window, tagged with the buyer's campaign.

    Only users with a campaign take part. Carries ``days_since_signup`` so
    that several horizons can be evaluated over one join.
    """
    users = attributed_users(t)
    orders = completed(t).select("order_id", "user_id", "order_date", "total_amount")
    return orders.join(users, "user_id").where(
        in_signup_window(F.col("order_date"), F.col("registration_date"), days)
    ).withColumn("days_since_signup", F.datediff("order_date", "registration_date"))


def buyer_days(t: ShopTables) -> DataFrame:
    """Per buyer and date of their completed orders: ``orders`` and ``amount``."""
    dated = completed(t).where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
    return dated.groupBy("user_id", "order_date").agg(
        F.count("order_id").alias("orders"), F.sum("total_amount").cast(MONEY).alias("amount")
    )


def window_value(t: ShopTables, days: int) -> DataFrame:
    """Per attributed user with completed orders in the sign-up window: their number and revenue."""
    in_window = buyer_days(t).join(attributed_users(t), "user_id").where(
        in_signup_window(F.col("order_date"), F.col("registration_date"), days)
    )
    return in_window.groupBy("user_id").agg(
        F.sum("orders").alias("orders_count"), F.sum("amount").cast(MONEY).alias("revenue")
    )


def signup_value(t: ShopTables, days: int = 30) -> DataFrame:
    """Per attributed user: completed orders and revenue in the sign-up window (zeros without)."""
    per_user = window_value(t, days)
    return attributed_users(t).join(per_user, "user_id", "left").select(
        "user_id",
        "campaign_id",
        F.coalesce("orders_count", F.lit(0).cast("bigint")).alias("orders_count"),
        money_or_zero(F.col("revenue")).alias("revenue"),
    )


def campaign_value(t: ShopTables, days: int = 30) -> DataFrame:
    """Per campaign id of the users: users, converted users and window revenue."""
    return signup_value(t, days).groupBy("campaign_id").agg(
        F.count("user_id").alias("users"),
        F.count_if(F.col("orders_count") > 0).alias("converted"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
    )


def acquisitions(t: ShopTables) -> DataFrame:
    """Distinct registered users per non-null campaign id (ids unknown to campaigns included)."""
    return (
        t.users.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(F.count("user_id").alias("users_count"))
    )


def line_profit() -> F.Column:
    """Gross profit of one line for the marketing view: NULL price and NULL quantity x cost count 0."""
    return F.coalesce(F.col("total_price"), F.lit(0)) - F.coalesce(
        F.col("quantity") * F.col("cost"), F.lit(0)
    )


def window_profit(t: ShopTables, horizons: Sequence[int]) -> DataFrame:
    """Per campaign id: gross profit of window-order lines for each horizon, one column per horizon.

    One join at the longest horizon; each horizon is a conditional sum.
    Lines of unknown products stay (their quantity x cost counts 0).
    """
    longest = max(horizons)
    orders = window_orders(t, longest).select("order_id", "campaign_id", "days_since_signup")
    lines = t.order_items.select("order_id", "product_id", "quantity", "total_price")
    products = t.products.select("product_id", "cost")
    priced = lines.join(orders, "order_id").join(products, "product_id", "left")
    profit = line_profit()
    return priced.groupBy("campaign_id").agg(
        *[
            F.sum(F.when(F.col("days_since_signup") < h, profit).otherwise(F.lit(0)))
            .cast(MONEY)
            .alias(f"gross_profit_{h}")
            for h in horizons
        ]
    )


def romi_by_horizon(t: ShopTables, horizons: Sequence[int]) -> DataFrame:
    """ROMI for campaigns with at least one user and positive spend, one column per horizon."""
    spenders = t.campaigns.where(F.col("spent") > 0).join(
        acquisitions(t).where(F.col("users_count") > 0).select("campaign_id"), "campaign_id"
    )
    profit = window_profit(t, horizons)
    joined = spenders.join(profit, "campaign_id", "left")
    return joined.select(
        "campaign_id",
        "campaign_name",
        *[
            ratio(money_or_zero(F.col(f"gross_profit_{h}")) - F.col("spent"), F.col("spent"), 2,
                  denominator_scale=2).alias(f"romi_{h}")
            for h in horizons
        ],
    )


def cac_of(t: ShopTables) -> DataFrame:
    users = acquisitions(t)
    joined = t.campaigns.join(users, "campaign_id", "left")
    n = F.coalesce(F.col("users_count"), F.lit(0))
    return joined.select(
        "campaign_id",
        "campaign_name",
        F.when(n == 0, F.lit(0).cast("decimal(38,0)"))
        .otherwise(ratio(F.col("spent"), n, 0))
        .alias("cac"),
    )


# --- queries -----------------------------------------------------------------


def campaign_acquisitions(spark: SparkSession, source) -> DataFrame:
    """Number of distinct registered users per campaign id."""
    return acquisitions(shop_tables(spark, source))


def signup_window_value(spark: SparkSession, source, days: int = 30) -> DataFrame:
    """Per attributed user: completed orders and revenue in the ``days`` days after registration."""
    return signup_value(shop_tables(spark, source), days)


def campaign_gross_profit(spark: SparkSession, source, days: int = 30) -> DataFrame:
    """Gross profit of sign-up-window orders per campaign id of the users (0.00 without lines)."""
    t = shop_tables(spark, source)
    profit = window_profit(t, [days])
    return acquisitions(t).select("campaign_id").join(profit, "campaign_id", "left").select(
        "campaign_id", money_or_zero(F.col(f"gross_profit_{days}")).alias("gross_profit")
    )


def campaign_cac(spark: SparkSession, source) -> DataFrame:
    """Acquisition cost per campaign id: spend / users, 0 without users. Sorted by cac descending."""
    return cac_of(shop_tables(spark, source)).orderBy(F.desc_nulls_first("cac"))


def campaign_ltv(spark: SparkSession, source, days: int = 30) -> DataFrame:
    """Sign-up-window revenue per user, per campaign name (namesakes merge). Sorted descending."""
    t = shop_tables(spark, source)
    per_id = campaign_value(t, days)
    per_name = per_id.join(t.campaigns.select("campaign_id", "campaign_name"), "campaign_id").groupBy(
        "campaign_name"
    ).agg(F.sum("revenue").alias("revenue"), F.sum("users").alias("users"))
    return per_name.select(
        "campaign_name", ratio(F.col("revenue"), F.col("users"), 0).alias(f"ltv_{days}d")
    ).orderBy(F.desc_nulls_first(f"ltv_{days}d"))


def campaign_conversion(spark: SparkSession, source, days: int = 30) -> DataFrame:
    """Share of users with a completed sign-up-window order, per campaign name. Sorted descending."""
    t = shop_tables(spark, source)
    per_id = campaign_value(t, days)
    per_name = per_id.join(t.campaigns.select("campaign_id", "campaign_name"), "campaign_id").groupBy(
        "campaign_name"
    ).agg(F.sum("converted").alias("converted"), F.sum("users").alias("users"))
    return per_name.select(
        "campaign_name", percent(F.col("converted"), F.col("users"), 0).alias("conversion_rate")
    ).orderBy(F.desc_nulls_first("conversion_rate"))


def campaign_romi(spark: SparkSession, source, days: int = 30) -> DataFrame:
    """(window gross profit - spend) / spend per campaign id with users and positive spend."""
    t = shop_tables(spark, source)
    return romi_by_horizon(t, [days]).select(
        "campaign_id", "campaign_name", F.col(f"romi_{days}").alias("romi")
    ).orderBy(F.desc_nulls_first("romi"))


def campaign_romi_horizons(spark: SparkSession, source, horizons: Sequence[int] = (30, 90)) -> DataFrame:
    """ROMI per campaign id at several sign-up horizons, one row per (campaign, horizon)."""
    t = shop_tables(spark, source)
    wide = romi_by_horizon(t, list(horizons))
    stacked = F.inline(
        F.array(*[
            F.struct(F.lit(h).cast("int").alias("horizon_days"), F.col(f"romi_{h}").alias("romi"))
            for h in horizons
        ])
    )
    return wide.select("campaign_id", "campaign_name", stacked)


def campaign_scorecard(spark: SparkSession, source, days: int = 30) -> DataFrame:
    """CAC, LTV, ROMI and conversion per campaign id (namesakes kept apart). Sorted by ROMI."""
    t = shop_tables(spark, source)
    value = campaign_value(t, days)
    romi = romi_by_horizon(t, [days]).select("campaign_id", F.col(f"romi_{days}").alias("romi"))
    out = (
        cac_of(t)
        .join(value, "campaign_id", "left")
        .join(romi, "campaign_id", "left")
        .select(
            "campaign_id",
            "campaign_name",
            "cac",
            ratio(F.col("revenue"), F.col("users"), 0).alias(f"ltv_{days}d"),
            "romi",
            percent(F.col("converted"), F.col("users"), 0).alias("conversion_rate"),
        )
    )
    return out.orderBy(F.desc_nulls_last("romi"))


def campaign_signup_cohorts(spark: SparkSession, source, days: int = 30) -> DataFrame:
    """Per campaign id and registration month: users, window converters and window revenue."""
    t = shop_tables(spark, source)
    users = attributed_users(t).where(F.col("registration_date").isNotNull())
    per_user = window_value(t, days).withColumn("converted", F.lit(1))
    joined = users.join(per_user, "user_id", "left")
    return joined.groupBy(
        "campaign_id", F.trunc("registration_date", "month").alias("cohort_month")
    ).agg(
        F.count("user_id").alias("users"),
        F.count("converted").alias(f"converted_{days}d"),
        money_or_zero(F.sum("revenue")).alias(f"revenue_{days}d"),
    )


def campaign_revenue_attribution(spark: SparkSession, source) -> DataFrame:
    """Completed revenue, buyers and orders per acquisition campaign over all time (NULL = organic)."""
    t = shop_tables(spark, source)
    per_user = (
        completed(t)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count("order_id").alias("orders"), F.sum("total_amount").cast(MONEY).alias("revenue"))
    )
    joined = t.users.select("user_id", "campaign_id").join(per_user, "user_id", "left")
    per_campaign = joined.groupBy("campaign_id").agg(
        F.count("user_id").alias("users"),
        F.count("orders").alias("buyers"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
        money_or_zero(F.sum("revenue")).alias("revenue"),
    )
    names = t.campaigns.select("campaign_id", "campaign_name")
    return per_campaign.join(names, "campaign_id", "left").select(
        "campaign_id", "campaign_name", "users", "buyers", "orders", "revenue"
    )


def days_to_first_purchase(spark: SparkSession, source) -> DataFrame:
    """Per campaign id group: users, buyers after registration and mean days to the first purchase."""
    t = shop_tables(spark, source)
    users = t.users.where(F.col("registration_date").isNotNull()).select(
        "user_id", "campaign_id", "registration_date"
    )
    first = (
        buyer_days(t).select("user_id", "order_date").join(users.select("user_id", "registration_date"), "user_id")
        .where(F.col("order_date") >= F.col("registration_date"))
        .groupBy("user_id")
        .agg(F.min("order_date").alias("first_purchase"))
    )
    joined = users.join(first, "user_id", "left").withColumn(
        "wait", F.datediff("first_purchase", "registration_date")
    )
    return joined.groupBy("campaign_id").agg(
        F.count("user_id").alias("users"),
        F.count("first_purchase").alias("buyers"),
        ratio(F.sum("wait"), F.count("wait"), 1, numerator_scale=0).alias("avg_days_to_first_purchase"),
    )


def campaign_payback_days(spark: SparkSession, source) -> DataFrame:
    """Days from a campaign's first sign-up until its users' gross profit covers the spend.

    For campaigns with users and positive spend: gross profit (marketing rule)
    of completed orders its users placed on or after their own registration
    date, accumulated by order date. payback_days is the number of days from
    the campaign's first registration to the first order date on which the
    running profit reaches the spend; NULL if it never does.
    """
    t = shop_tables(spark, source)
    users = attributed_users(t)
    orders = completed(t).select("order_id", "user_id", "order_date")
    post_signup = orders.join(users, "user_id").where(F.col("order_date") >= F.col("registration_date"))
    lines = t.order_items.select("order_id", "product_id", "quantity", "total_price")
    products = t.products.select("product_id", "cost")
    daily = (
        lines.join(post_signup.select("order_id", "campaign_id", "order_date"), "order_id")
        .join(products, "product_id", "left")
        .groupBy("campaign_id", "order_date")
        .agg(F.sum(line_profit()).alias("profit"))
    )
    running = Window.partitionBy("campaign_id").orderBy("order_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    spenders = t.campaigns.where(F.col("spent") > 0).select("campaign_id", "campaign_name", "spent")
    # Later losses can take the running profit below its peak again.
    cumulative = daily.withColumn("cum_profit", F.sum("profit").over(running)).join(
        spenders.select("campaign_id", "spent"), "campaign_id"
    )
    per_campaign = cumulative.groupBy("campaign_id").agg(
        F.min(F.when(F.col("cum_profit") >= F.col("spent"), F.col("order_date"))).alias("paid_back_on"),
        F.sum("profit").cast(MONEY).alias("gross_profit"),
    )
    starts = users.groupBy("campaign_id").agg(F.min("registration_date").alias("first_signup"))
    return (
        spenders.join(starts, "campaign_id")
        .join(per_campaign, "campaign_id", "left")
        .select(
            "campaign_id",
            "campaign_name",
            "spent",
            "first_signup",
            money_or_zero(F.col("gross_profit")).alias("gross_profit"),
            F.datediff("paid_back_on", "first_signup").alias("payback_days"),
        )
    )


def campaign_category_margin(spark: SparkSession, source, days: int = 30) -> DataFrame:
    """Revenue, gross profit and margin per campaign id and product category in users' sign-up window.

    Shows which goods make a campaign unprofitable, such as deep discounts in
    one category. Lines of unknown products and of products without a
    category form category NULL.
    """
    t = shop_tables(spark, source)
    orders = window_orders(t, days).select("order_id", "campaign_id")
    lines = t.order_items.select("order_id", "product_id", "quantity", "total_price").join(orders, "order_id")
    priced = lines.join(t.products.select("product_id", "category", "cost"), "product_id", "left")
    per_category = priced.groupBy("campaign_id", "category").agg(
        money_or_zero(F.sum("total_price")).alias("revenue"), F.sum(line_profit()).cast(MONEY).alias("gross_profit")
    )
    names = t.campaigns.select("campaign_id", "campaign_name")
    return per_category.join(names, "campaign_id", "left").select(
        "campaign_id", "campaign_name", "category", "revenue", "gross_profit",
        ratio(100 * F.col("gross_profit"), F.col("revenue"), 1, denominator_scale=2).alias("margin_pct"),
    )


def campaign_weekly_ltv_curve(spark: SparkSession, source) -> DataFrame:
    """Cumulative completed revenue per user by campaign id and week since registration.

    A user counts in a week once that week has ended by the latest completed
    order date, so recent sign-ups do not flatten the curve. Users and revenue
    are first summed per campaign and registration date; the weeks are then
    laid out per date, whose number the calendar bounds.
    """
    t = shop_tables(spark, source)
    last_day = completed(t).agg(F.max("order_date")).first()[0]
    last = F.lit(last_day).cast("date")
    users = attributed_users(t).where(F.col("registration_date").isNotNull())
    full_weeks = F.floor((F.datediff(last, "registration_date") + 1) / 7).cast("int")
    signups = users.groupBy("campaign_id", "registration_date").agg(F.count("user_id").alias("users"))
    signups = signups.withColumn("weeks", full_weeks).where("weeks > 0")
    laid_out = signups.select("campaign_id", "users", F.explode(F.sequence(F.lit(0), F.col("weeks") - 1)).alias("week"))
    sizes = laid_out.groupBy("campaign_id", "week").agg(F.sum("users").alias("users"))

    week = F.floor(F.datediff("order_date", "registration_date") / 7).cast("int")
    sold = buyer_days(t).join(users, "user_id").where(F.col("order_date") >= F.col("registration_date"))
    sold = sold.groupBy("campaign_id", "registration_date", week.alias("week")).agg(F.sum("amount").alias("amount"))
    # A sale counts from its week to the last full week of its sign-up date.
    sold = sold.withColumn("weeks", full_weeks).where("week < weeks")
    counted = sold.select("campaign_id", "amount", F.explode(F.sequence("week", F.col("weeks") - 1)).alias("week"))
    revenue = counted.groupBy("campaign_id", "week").agg(F.sum("amount").alias("revenue"))
    names = t.campaigns.select("campaign_id", "campaign_name")
    return sizes.join(names, "campaign_id").join(revenue, ["campaign_id", "week"], "left").select(
        "campaign_id", "campaign_name", "week", "users",
        money_or_zero(F.col("revenue")).alias("cum_revenue"),
        ratio(money_or_zero(F.col("revenue")), F.col("users"), 2).alias("cum_ltv"),
    )


# --- reference SQL (DuckDB) ----------------------------------------------------

_SIGNUP_VALUE_CTE = """
attributed AS (
  SELECT user_id, campaign_id, registration_date FROM shop_users WHERE campaign_id IS NOT NULL
), per_user AS (
  SELECT u.user_id, u.campaign_id,
         count(DISTINCT o.order_id) AS orders_count,
         coalesce(sum(o.total_amount), 0)::DECIMAL(38,2) AS revenue
  FROM attributed u
  LEFT JOIN shop_orders o ON o.user_id = u.user_id AND o.status = 'completed'
   AND o.order_date >= u.registration_date AND o.order_date < u.registration_date + 30
  GROUP BY u.user_id, u.campaign_id
)"""

SIGNUP_WINDOW_VALUE_SQL = f"""
WITH {_SIGNUP_VALUE_CTE}
SELECT user_id, campaign_id, orders_count, revenue FROM per_user
"""

CAMPAIGN_ACQUISITIONS_SQL = """
SELECT campaign_id, count(DISTINCT user_id) AS users_count
FROM shop_users WHERE campaign_id IS NOT NULL GROUP BY campaign_id
"""

CAMPAIGN_CAC_SQL = f"""
WITH n AS (
  SELECT campaign_id, count(DISTINCT user_id) AS users FROM shop_users
  WHERE campaign_id IS NOT NULL GROUP BY campaign_id
)
SELECT c.campaign_id, c.campaign_name,
       CASE WHEN coalesce(n.users, 0) = 0 THEN 0::DECIMAL(38,0)
            ELSE {exact_ratio_sql('c.spent', 'n.users', 0)} END AS cac
FROM campaigns c LEFT JOIN n USING (campaign_id)
"""

CAMPAIGN_LTV_SQL = f"""
WITH {_SIGNUP_VALUE_CTE}
SELECT c.campaign_name, {exact_ratio_sql('sum(p.revenue)', 'count(*)', 0)} AS ltv_30d
FROM per_user p JOIN campaigns c USING (campaign_id)
GROUP BY c.campaign_name
"""

CAMPAIGN_CONVERSION_SQL = f"""
WITH {_SIGNUP_VALUE_CTE}
SELECT c.campaign_name,
       {exact_percent_sql('count(*) FILTER (WHERE p.orders_count > 0)', 'count(*)', 0)} AS conversion_rate
FROM per_user p JOIN campaigns c USING (campaign_id)
GROUP BY c.campaign_name
"""

def _profit_cte(name: str, days: int) -> str:
    return f"""
{name} AS (
  SELECT u.campaign_id,
         sum(coalesce(i.total_price, 0) - coalesce(i.quantity * p.cost, 0)) AS gross_profit
  FROM shop_users u
  JOIN shop_orders o ON o.user_id = u.user_id AND o.status = 'completed'
   AND o.order_date >= u.registration_date AND o.order_date < u.registration_date + {days}
  JOIN order_items i ON i.order_id = o.order_id
  LEFT JOIN products p ON p.product_id = i.product_id
  WHERE u.campaign_id IS NOT NULL
  GROUP BY u.campaign_id
)"""


_WITH_USERS_CTE = """
with_users AS (SELECT DISTINCT campaign_id FROM shop_users WHERE campaign_id IS NOT NULL)"""

CAMPAIGN_GROSS_PROFIT_SQL = f"""
WITH {_profit_cte('profit', 30)}, {_WITH_USERS_CTE}
SELECT w.campaign_id, coalesce(p.gross_profit, 0)::DECIMAL(38,2) AS gross_profit
FROM with_users w LEFT JOIN profit p USING (campaign_id)
"""

_ROMI_EXPR = exact_ratio_sql("coalesce(p.gross_profit, 0) - c.spent", "c.spent", 2, den_scale=2)

CAMPAIGN_ROMI_SQL = f"""
WITH {_profit_cte('profit', 30)}, {_WITH_USERS_CTE}
SELECT c.campaign_id, c.campaign_name, {_ROMI_EXPR} AS romi
FROM campaigns c JOIN with_users USING (campaign_id)
LEFT JOIN profit p USING (campaign_id)
WHERE c.spent > 0
"""

CAMPAIGN_ROMI_HORIZONS_SQL = f"""
WITH {_profit_cte('profit30', 30)}, {_profit_cte('profit90', 90)}, {_WITH_USERS_CTE}
SELECT c.campaign_id, c.campaign_name, 30 AS horizon_days,
       {_ROMI_EXPR.replace('p.gross_profit', 'p30.gross_profit')} AS romi
FROM campaigns c JOIN with_users USING (campaign_id)
LEFT JOIN profit30 p30 USING (campaign_id) WHERE c.spent > 0
UNION ALL
SELECT c.campaign_id, c.campaign_name, 90 AS horizon_days,
       {_ROMI_EXPR.replace('p.gross_profit', 'p90.gross_profit')} AS romi
FROM campaigns c JOIN with_users USING (campaign_id)
LEFT JOIN profit90 p90 USING (campaign_id) WHERE c.spent > 0
"""

CAMPAIGN_SCORECARD_SQL = f"""
WITH {_SIGNUP_VALUE_CTE},
{_profit_cte('profit', 30)},
v AS (
  SELECT campaign_id, count(*) AS users, count(*) FILTER (WHERE orders_count > 0) AS converted,
         sum(revenue) AS revenue
  FROM per_user GROUP BY campaign_id
)
SELECT c.campaign_id, c.campaign_name,
       CASE WHEN coalesce(v.users, 0) = 0 THEN 0::DECIMAL(38,0)
            ELSE {exact_ratio_sql('c.spent', 'v.users', 0)} END AS cac,
       {exact_ratio_sql('v.revenue', 'v.users', 0)} AS ltv_30d,
       CASE WHEN c.spent > 0 AND v.users > 0 THEN {_ROMI_EXPR} END AS romi,
       {exact_percent_sql('v.converted', 'v.users', 0)} AS conversion_rate
FROM campaigns c LEFT JOIN v USING (campaign_id) LEFT JOIN profit p USING (campaign_id)
"""

CAMPAIGN_SIGNUP_COHORTS_SQL = """
SELECT u.campaign_id, date_trunc('month', u.registration_date)::DATE AS cohort_month,
       count(*) AS users,
       count(*) FILTER (WHERE w.n > 0) AS converted_30d,
       coalesce(sum(w.revenue), 0)::DECIMAL(38,2) AS revenue_30d
FROM shop_users u
LEFT JOIN (
  SELECT u2.user_id, count(*) AS n, sum(o.total_amount) AS revenue
  FROM shop_users u2 JOIN shop_orders o ON o.user_id = u2.user_id AND o.status = 'completed'
   AND o.order_date >= u2.registration_date AND o.order_date < u2.registration_date + 30
  GROUP BY u2.user_id
) w ON w.user_id = u.user_id
WHERE u.campaign_id IS NOT NULL AND u.registration_date IS NOT NULL
GROUP BY 1, 2
"""

CAMPAIGN_REVENUE_ATTRIBUTION_SQL = """
WITH per_user AS (
  SELECT user_id, count(*) AS orders, sum(total_amount) AS revenue
  FROM shop_orders WHERE status = 'completed' AND user_id IS NOT NULL GROUP BY user_id
)
SELECT u.campaign_id, c.campaign_name, count(*) AS users, count(p.user_id) AS buyers,
       coalesce(sum(p.orders), 0)::BIGINT AS orders,
       coalesce(sum(p.revenue), 0)::DECIMAL(38,2) AS revenue
FROM shop_users u LEFT JOIN per_user p USING (user_id)
LEFT JOIN campaigns c ON c.campaign_id = u.campaign_id
GROUP BY u.campaign_id, c.campaign_name
"""

DAYS_TO_FIRST_PURCHASE_SQL = f"""
WITH first AS (
  SELECT u.user_id, min(o.order_date) AS first_purchase
  FROM shop_users u JOIN shop_orders o ON o.user_id = u.user_id AND o.status = 'completed'
   AND o.order_date >= u.registration_date
  GROUP BY u.user_id
)
SELECT u.campaign_id, count(*) AS users, count(f.first_purchase) AS buyers,
       {exact_ratio_sql('sum(f.first_purchase - u.registration_date)', 'count(f.first_purchase)', 1, num_scale=0)}
         AS avg_days_to_first_purchase
FROM shop_users u LEFT JOIN first f USING (user_id)
WHERE u.registration_date IS NOT NULL
GROUP BY u.campaign_id
"""

CAMPAIGN_PAYBACK_DAYS_SQL = """
WITH daily AS (
  SELECT u.campaign_id, o.order_date,
         sum(coalesce(i.total_price, 0) - coalesce(i.quantity * p.cost, 0)) AS profit
  FROM shop_users u
  JOIN shop_orders o ON o.user_id = u.user_id AND o.status = 'completed' AND o.order_date >= u.registration_date
  JOIN order_items i ON i.order_id = o.order_id
  LEFT JOIN products p ON p.product_id = i.product_id
  WHERE u.campaign_id IS NOT NULL
  GROUP BY 1, 2
), cum AS (
  SELECT campaign_id, order_date, profit,
         sum(profit) OVER (PARTITION BY campaign_id ORDER BY order_date
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_profit
  FROM daily
), starts AS (
  SELECT campaign_id, min(registration_date) AS first_signup FROM shop_users
  WHERE campaign_id IS NOT NULL GROUP BY campaign_id
)
SELECT c.campaign_id, c.campaign_name, c.spent, s.first_signup,
       coalesce(sum(cum.profit), 0)::DECIMAL(38,2) AS gross_profit,
       (min(cum.order_date) FILTER (WHERE cum.cum_profit >= c.spent) - s.first_signup)::INT AS payback_days
FROM campaigns c JOIN starts s USING (campaign_id)
LEFT JOIN cum USING (campaign_id)
WHERE c.spent > 0
GROUP BY c.campaign_id, c.campaign_name, c.spent, s.first_signup
"""

CAMPAIGN_CATEGORY_MARGIN_SQL = f"""
WITH g AS (
  SELECT u.campaign_id, p.category, coalesce(sum(i.total_price), 0) AS revenue,
         sum(coalesce(i.total_price, 0) - coalesce(i.quantity * p.cost, 0)) AS gross_profit
  FROM shop_users u
  JOIN shop_orders o ON o.user_id = u.user_id AND o.status = 'completed'
   AND o.order_date >= u.registration_date AND o.order_date < u.registration_date + 30
  JOIN order_items i ON i.order_id = o.order_id
  LEFT JOIN products p ON p.product_id = i.product_id
  WHERE u.campaign_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT g.campaign_id, c.campaign_name, g.category, g.revenue::DECIMAL(38,2) AS revenue,
       g.gross_profit::DECIMAL(38,2) AS gross_profit,
       {exact_ratio_sql('100 * g.gross_profit', 'g.revenue', 1, den_scale=2)} AS margin_pct
FROM g LEFT JOIN campaigns c USING (campaign_id)
"""

CAMPAIGN_WEEKLY_LTV_CURVE_SQL = f"""
WITH last AS (
  SELECT max(order_date) AS day FROM shop_orders WHERE status = 'completed'
), weeks AS (
  SELECT u.user_id, u.campaign_id, u.registration_date, k.week
  FROM shop_users u JOIN campaigns c USING (campaign_id), last, range(0, 60) AS k(week)
  WHERE u.registration_date + (7 * (k.week + 1))::INT <= last.day + 1
), sales AS (
  SELECT user_id, order_date, sum(total_amount) AS amount FROM shop_orders
  WHERE status = 'completed' GROUP BY 1, 2
), g AS (
  SELECT w.campaign_id, w.week, count(DISTINCT w.user_id) AS users, coalesce(sum(s.amount), 0) AS revenue
  FROM weeks w LEFT JOIN sales s ON s.user_id = w.user_id AND s.order_date >= w.registration_date
   AND s.order_date < w.registration_date + (7 * (w.week + 1))::INT
  GROUP BY 1, 2
)
SELECT g.campaign_id, c.campaign_name, g.week::INT AS week, g.users, g.revenue::DECIMAL(38,2) AS cum_revenue,
       {exact_ratio_sql('g.revenue', 'g.users', 2)} AS cum_ltv
FROM g JOIN campaigns c USING (campaign_id)
"""
