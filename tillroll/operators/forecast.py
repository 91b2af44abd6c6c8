"""Forecast of users' ninety-day revenue from what is known thirty days after they registered.

The forecast adds to the revenue so far what is still to come, learned from
users whose ninety days are long over. Users whose ninety days ended more
recently take no part in the fit and measure its error.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exact import MONEY, in_signup_window, money_or_zero
from tillroll.operators.engagement import user_days
from tillroll.operators.marketing import buyer_days
from tillroll.plans.storage import checkpointed
from tillroll.sources.tables import ShopTables

KNOWN_DAYS, HORIZON_DAYS = 30, 90
#: Users older than this many days are learned from; those younger, but past the horizon, are the test.
TRAIN_AGE = 118
#: Straight lines bend where a few very active users would else decide the fit.
_MOST = {"order_days": 10, "orders": 10, "orders_before": 5, "active_days": 30}
FEATURES = [*_MOST, "log_revenue", "bought", "since_last"]


def user_values(t: ShopTables, as_of: dt.date) -> DataFrame:
    """Per user whose first thirty days are over: revenue after 30 and 90 days, group and features.

    Features only use orders and sessions of the days up to the thirtieth.
    """
    age = F.datediff(F.lit(as_of), "registration_date")
    users = t.users.select("user_id", "campaign_id", "registration_date", age.alias("age")).where(F.col("age") >= KNOWN_DAYS - 1)
    start = users.select("user_id", "registration_date")
    reg, day = F.col("registration_date"), F.col("order_date")
    early, late = (in_signup_window(day, reg, days) for days in (KNOWN_DAYS, HORIZON_DAYS))
    orders = buyer_days(t).join(start, "user_id").groupBy("user_id").agg(
        F.sum(F.when(early, F.col("amount"))).cast(MONEY).alias("revenue_30d"), F.sum(F.when(late, F.col("amount"))).cast(MONEY).alias("revenue_90d"),
        F.sum(F.when(early, F.col("orders"))).alias("orders"), F.count_if(early).alias("order_days"), F.sum(F.when(day < reg, F.col("orders"))).alias("orders_before"),
        F.max(F.when(early, F.datediff(day, reg))).alias("last_day"),
    )
    active = user_days(t).join(start, "user_id").where(in_signup_window(F.col("day"), reg, KNOWN_DAYS)).groupBy("user_id").agg(F.count(F.lit(1)).alias("active_days"))
    joined = users.join(orders, "user_id", "left").join(active, "user_id", "left")
    revenue = money_or_zero(F.col("revenue_30d"))
    return joined.select(
        "user_id", "campaign_id",
        F.when(F.col("age") < HORIZON_DAYS - 1, "forecast").when(F.col("age") <= TRAIN_AGE, "test").otherwise("train").alias("user_group"),
        revenue.alias("revenue_30d"), F.when(F.col("age") >= HORIZON_DAYS - 1, money_or_zero(F.col("revenue_90d"))).alias("revenue_90d"),
        *(F.least(F.coalesce(name, F.lit(0)), F.lit(most)).cast("double").alias(name) for name, most in _MOST.items()),
        F.log1p(F.greatest(revenue.cast("double"), F.lit(0.0))).alias("log_revenue"), F.col("last_day").isNotNull().cast("double").alias("bought"),
        F.coalesce(F.lit(KNOWN_DAYS) - F.col("last_day"), F.lit(0)).cast("double").alias("since_last"),
    )


def value_forecast(t: ShopTables, as_of: dt.date) -> DataFrame:
    """:func:`user_values` with ``predicted_90d``, which is never below ``revenue_30d``.

    Without users to learn from, no further revenue is expected.
    """
    to_come = (F.col("revenue_90d") - F.col("revenue_30d")).cast("double")
    users = checkpointed(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(user_values(t, as_of)).withColumn("to_come", to_come).drop(*FEATURES))
    train = users.where("user_group = 'train'")
    if train.isEmpty():
        expected, scored = F.lit(0.0), users
    else:
        model = LinearRegression(featuresCol="features", labelCol="to_come", predictionCol="expected", regParam=10.0, elasticNetParam=0.0).fit(train)
        expected, scored = F.greatest("expected", F.lit(0.0)), model.transform(users)
    return scored.select("user_id", "campaign_id", "user_group", "revenue_30d", "revenue_90d", (F.col("revenue_30d").cast("double") + expected).alias("predicted_90d"))


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """One row: test users, the mean squared error on them, and that of adding the same amount for everyone."""
    gain = (F.col("revenue_90d") - F.col("revenue_30d")).cast("double")
    mean = forecast.where("user_group = 'train'").agg(F.avg(gain)).first()[0] or 0.0
    error = lambda expected: F.avg(F.pow(F.col("revenue_90d").cast("double") - expected, 2))
    return forecast.where("user_group = 'test'").agg(
        F.count(F.lit(1)).alias("test_users"), error(F.col("predicted_90d")).alias("mean_squared_error"),
        error(F.col("revenue_30d").cast("double") + mean).alias("baseline_squared_error"),
    )


def campaign_forecast(forecast: DataFrame) -> DataFrame:
    """Users, revenue so far and predicted ninety-day revenue per campaign id (NULL for organic users)."""
    return forecast.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("users"), F.sum("revenue_30d").cast(MONEY).alias("revenue_30d"), F.sum("predicted_90d").alias("predicted_90d")
    )
