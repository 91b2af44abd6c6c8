"""What stands out: days that break the usual pattern, and accounts driven by software."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.exact import iso_weekday
from tillroll.operators.kpis import daily_kpis
from tillroll.plans.storage import checkpointed
from tillroll.sources.tables import ShopTables

DAILY_MEASURES = ("active_users", "orders", "revenue")


def _median_around(values: Column, at: Column, reach: int) -> Column:
    """Median of the values up to ``reach`` places before and after ``at`` (from 0), as many on either side; NULL without any."""
    n = F.least(F.lit(reach), at, F.size(values) - 1 - at)
    around = F.array_sort(F.concat(F.slice(values, at - n + 1, n), F.slice(values, at + 2, n)))
    return F.when(n > 0, (F.element_at(around, n) + F.element_at(around, n + 1)) / 2)


def seasonal_baseline(spark: SparkSession, source, reach: int = 14, limit: float = 6.0) -> DataFrame:
    """Daily activity, orders and revenue with what trend and weekday let expect, and the days that break the pattern.

    The trend is the median of the days around, the weekday factor the median
    ratio of value to trend on that weekday. All series are as short as the
    calendar, so each is held as one array.
    """
    days = daily_kpis(spark, source).select("day", *(F.col(m).cast("double").alias(m) for m in DAILY_MEASURES))
    values = days.unpivot("day", list(DAILY_MEASURES), "measure", "value").where("value != 0")
    series = values.groupBy("measure").agg(F.min("day").alias("first"), F.max("day").alias("last"), F.map_from_entries(F.collect_list(F.struct("day", "value"))).alias("known"))
    calendar = F.sequence("first", "last")
    series = series.select("measure", calendar.alias("days"), F.transform(calendar, lambda d: F.coalesce(F.try_element_at("known", d), F.lit(0.0))).alias("values"))
    daily = series.select("measure", "values", F.posexplode("days").alias("at", "day"))
    daily = daily.select("measure", "day", F.get("values", F.col("at")).alias("value"), _median_around(F.col("values"), F.col("at"), reach).alias("trend"))

    weekday = Window.partitionBy("measure", iso_weekday("day"))
    factor = F.median(F.when(F.col("trend") > 0, F.col("value") / F.col("trend"))).over(weekday)
    expected = daily.withColumn("expected", F.col("trend") * factor)
    scored = expected.withColumn("score", F.when(F.col("expected") > 0, (F.col("value") - F.col("expected")) / F.sqrt("expected")))
    usual = F.median(F.abs("score")).over(Window.partitionBy("measure"))
    return scored.select(
        "measure", "day", "value", F.round("expected", 4).alias("expected"), F.round("score", 4).alias("score"),
        F.coalesce(F.abs("score") > limit * usual, F.lit(False)).alias("outlier"),
    )


def exact_median(rows: DataFrame, column: str) -> float | None:
    """The median of a column of doubles, the mean of the middle two if their number is even.

    An estimate brackets the middle; only the values in between are sorted.
    """
    n = rows.where(F.col(column).isNotNull()).count()
    if not n:
        return None
    low, high = rows.approxQuantile(column, [0.499, 0.501], 0.0005)
    below = rows.where(F.col(column) < low).count()
    middle = rows.where(F.col(column).between(low, high)).groupBy(column).count()
    ranked = middle.withColumn("upto", F.sum("count").over(Window.orderBy(column)) + below)
    ranks = (n + 1) // 2, n // 2 + 1
    found = ranked.agg(*(F.min(F.when(F.col("upto") >= rank, F.col(column))) for rank in ranks)).first()
    return (found[0] + found[1]) / 2


def account_activity(t: ShopTables) -> DataFrame:
    """Per account: sessions, pages and minutes; of a session's rows the largest numbers count, and only those above 0."""
    sessions = t.sessions.groupBy("user_id", "session_id").agg(F.max("pages_viewed").alias("pages"), F.max("session_duration_minutes").alias("minutes"))
    above_zero = lambda name: F.coalesce(F.sum(F.when(F.col(name) > 0, F.col(name))), F.lit(0)).alias(name)
    return sessions.groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions"), above_zero("pages"), above_zero("minutes"))


def scored_accounts(t: ShopTables, limit: float = 2.5) -> DataFrame:
    """Each account with ``score`` and ``automated``: unlike people, software has many sessions and many pages a minute.

    A sign's deviation is measured in spreads around the median account, which
    a few extreme accounts do not move. The smaller of both deviations counts.
    """
    signs = {"_often": F.log("sessions"), "_fast": F.log((F.col("pages") + 1) / (F.col("minutes") + 1))}
    accounts = checkpointed(account_activity(t).withColumns(signs))
    deviations = []
    for sign in signs:
        centre = exact_median(accounts, sign)
        spread = None if centre is None else exact_median(accounts.select(F.abs(F.col(sign) - centre).alias("off")), "off")
        deviations.append((F.col(sign) - centre) / (1.4826 * spread) if spread else None)
    score = F.lit(None).cast("double") if any(d is None for d in deviations) else F.least(*deviations)
    return accounts.select("user_id", "sessions", "pages", "minutes", F.round(score, 4).alias("score"), F.coalesce(score > limit, F.lit(False)).alias("automated"))
