"""Engagement: active users, stickiness and device behaviour.

Session rows arrive already formed. Active-user counts use every row; the
device views keep only rows with a positive duration. Per-user work first
collapses sessions to (user, day) or (user, device) level with map-side
partial aggregation, so an automated client holding a large share of the
rows never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.exact import month_start, percent, ratio
from tillroll.functions.reference_sql import exact_percent_sql, exact_ratio_sql
from tillroll.sources.tables import ShopTables, shop_tables

# Fraction digits kept for per-user means before they are averaged again, and
# for that average before its final rounding. The second cut removes what the
# first one lost, so that a mean of exactly 0.125 is rounded up.
PER_USER_SCALE = 16
MEAN_SCALE = 12


def user_days(t: ShopTables) -> DataFrame:
    """Distinct (user_id, day) pairs with a session, day = calendar date of session_start."""
    return t.sessions.select("user_id", F.to_date("session_start").alias("day")).distinct()


def daily_active(t: ShopTables) -> DataFrame:
    return t.sessions.groupBy(F.to_date("session_start").alias("day")).agg(
        F.count_distinct("user_id").alias("active_users")
    )


def monthly_active(t: ShopTables) -> DataFrame:
    return t.sessions.groupBy(month_start(F.col("session_start")).alias("month")).agg(
        F.count_distinct("user_id").alias("active_users")
    )


def positive_sessions(t: ShopTables) -> DataFrame:
    """Session rows with session_duration_minutes > 0; re-sent copies stay."""
    return t.sessions.where(F.col("session_duration_minutes") > 0)


def minutes_by_device(t: ShopTables) -> DataFrame:
    """Summed minutes per (user_id, device_type) over positive-length rows; NULL device is a value."""
    return positive_sessions(t).groupBy("user_id", "device_type").agg(
        F.sum("session_duration_minutes").alias("total_minutes")
    )


def primary_devices(t: ShopTables) -> DataFrame:
    """Per user: the device with the most minutes (ties: smallest device_type, NULL last).

    The window runs on (user, device) aggregates, a handful of rows per user.
    """
    usage = minutes_by_device(t)
    by_user = Window.partitionBy("user_id")
    ranked = usage.withColumn(
        "rank",
        F.row_number().over(by_user.orderBy(F.desc("total_minutes"), F.asc_nulls_last("device_type"))),
    )
    return ranked.where(F.col("rank") == 1).select(
        "user_id",
        F.col("device_type").alias("primary_device"),
        F.col("total_minutes").alias("primary_minutes"),
    )


def engagement_per_user(t: ShopTables) -> DataFrame:
    """Per user over positive-length rows on all devices: minutes, pages and distinct sessions."""
    return positive_sessions(t).groupBy("user_id").agg(
        F.sum("session_duration_minutes").alias("total_minutes"),
        F.sum("pages_viewed").alias("pages_sum"),
        F.count("pages_viewed").alias("pages_rows"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("session_id").alias("sessions"),
    )


def sticky_rows(t: ShopTables) -> DataFrame:
    days = daily_active(t)
    per_month = days.groupBy(F.date_format("day", "yyyy-MM").alias("months")).agg(
        ratio(F.sum("active_users"), F.count("day"), 0, numerator_scale=0).alias("dau")
    )
    mau = monthly_active(t).select(
        F.date_format("month", "yyyy-MM").alias("months"), F.col("active_users").alias("mau")
    )
    return per_month.join(mau, "months").select(
        "months", "dau", "mau", ratio(F.col("dau"), F.col("mau"), 2, numerator_scale=0).alias("sticky_factor")
    )


# --- queries -----------------------------------------------------------------


def daily_active_users(spark: SparkSession, source) -> DataFrame:
    """Distinct active users per calendar day of session_start."""
    return daily_active(shop_tables(spark, source))


def monthly_active_users(spark: SparkSession, source) -> DataFrame:
    """Distinct active users per calendar month (first day of the month)."""
    return monthly_active(shop_tables(spark, source))


def approx_daily_active_users(spark: SparkSession, source, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct active users per day, for very large session volumes."""
    t = shop_tables(spark, source)
    return t.sessions.groupBy(F.to_date("session_start").alias("day")).agg(
        F.approx_count_distinct("user_id", relative_sd).alias("active_users")
    )


def approx_monthly_active_users(spark: SparkSession, source, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct active users per calendar month."""
    t = shop_tables(spark, source)
    return t.sessions.groupBy(month_start(F.col("session_start")).alias("month")).agg(
        F.approx_count_distinct("user_id", relative_sd).alias("active_users")
    )


def sticky_factor(spark: SparkSession, source) -> DataFrame:
    """Per month: mean DAU over days with sessions (rounded), MAU and rounded DAU / MAU."""
    return sticky_rows(shop_tables(spark, source)).orderBy("months")


def stickiness_bands(spark: SparkSession, source, low: float = 0.10, high: float = 0.20) -> DataFrame:
    """sticky_factor plus a band: high above ``high``, low below ``low``, else medium."""
    rows = sticky_rows(shop_tables(spark, source))
    f = F.col("sticky_factor")
    band = F.when(f > F.lit(high), "high").when(f < F.lit(low), "low").otherwise("medium")
    return rows.withColumn("band", band).orderBy("months")


def device_usage(spark: SparkSession, source) -> DataFrame:
    """Minutes per user and device over sessions of positive length."""
    return minutes_by_device(shop_tables(spark, source))


def primary_device(spark: SparkSession, source) -> DataFrame:
    """Each user's primary device and the minutes spent on it."""
    return primary_devices(shop_tables(spark, source))


def user_engagement(spark: SparkSession, source) -> DataFrame:
    """Per-user totals and means over sessions of positive length on all devices."""
    per_user = engagement_per_user(shop_tables(spark, source))
    return per_user.select(
        "user_id",
        "total_minutes",
        (F.col("pages_sum") / F.col("pages_rows")).cast("double").alias("avg_pages"),
        (F.col("total_minutes") / F.col("rows")).cast("double").alias("avg_minutes"),
        "sessions",
    )


def device_engagement(spark: SparkSession, source) -> DataFrame:
    """Per primary device: users, their share and unweighted means of per-user behaviour.

    Per-user means keep 16 fraction digits and are summed exactly.
    """
    t = shop_tables(spark, source)
    s = PER_USER_SCALE
    users = primary_devices(t).join(engagement_per_user(t), "user_id").select(
        "primary_device",
        ratio(F.col("pages_sum"), F.col("pages_rows"), s, numerator_scale=0).alias("mean_pages"),
        ratio(F.col("total_minutes"), F.col("rows"), s, numerator_scale=0).alias("mean_minutes"),
        "sessions",
        ratio(F.lit(100) * F.col("primary_minutes"), F.col("total_minutes"), s, numerator_scale=0).alias(
            "time_share"
        ),
    )
    per_device = users.groupBy(F.col("primary_device").alias("device_type")).agg(
        F.count(F.lit(1)).alias("users_count"),
        F.sum("mean_pages").alias("pages_total"),
        F.count("mean_pages").alias("pages_users"),
        F.sum("mean_minutes").alias("minutes_total"),
        F.sum("sessions").alias("sessions_total"),
        F.sum("time_share").alias("share_total"),
    )
    everyone = F.sum("users_count").over(Window.partitionBy())

    def mean(total: str, users: str, digits: int) -> F.Column:
        value = ratio(F.col(total), F.col(users), MEAN_SCALE, numerator_scale=s)
        return F.round(value, digits).cast(f"decimal(38,{digits})")

    return per_device.select(
        "device_type",
        "users_count",
        percent(F.col("users_count"), everyone, 2).alias("device_share_percent"),
        mean("pages_total", "pages_users", 2).alias("avg_pages_per_session"),
        mean("minutes_total", "users_count", 2).alias("avg_session_minutes"),
        ratio(F.col("sessions_total"), F.col("users_count"), 2, numerator_scale=0).alias("avg_sessions_per_user"),
        mean("share_total", "users_count", 1).alias(
            "avg_primary_device_time_share_percent"
        ),
    ).orderBy(F.desc("users_count"))


def multi_device_share(spark: SparkSession, source) -> DataFrame:
    """Users on exactly one device against users on several, over positive-length sessions."""
    t = shop_tables(spark, source)
    devices = minutes_by_device(t).groupBy("user_id").agg(F.count(F.lit(1)).alias("devices"))
    labelled = devices.groupBy(
        F.when(F.col("devices") == 1, "single").otherwise("multi").alias("device_usage")
    ).agg(F.count(F.lit(1)).alias("users_count"))
    everyone = F.sum("users_count").over(Window.partitionBy())
    return labelled.select(
        "device_usage", "users_count", percent(F.col("users_count"), everyone, 2).alias("users_share_pct")
    )


def monthly_device_trend(spark: SparkSession, source) -> DataFrame:
    """Active users, distinct sessions and positive minutes per month and device type.

    Two single-distinct aggregates joined on (month, device) instead of one
    aggregate with two distinct counts, which would expand every row.
    """
    t = shop_tables(spark, source)
    keyed = t.sessions.select(
        month_start(F.col("session_start")).alias("month"),
        "device_type",
        "user_id",
        "session_id",
        "session_duration_minutes",
    )
    users = keyed.groupBy("month", "device_type").agg(F.count_distinct("user_id").alias("active_users"))
    minutes = F.when(F.col("session_duration_minutes") > 0, F.col("session_duration_minutes")).otherwise(0)
    sessions = keyed.groupBy("month", "device_type").agg(
        F.count_distinct("session_id").alias("sessions"), F.sum(minutes).cast("bigint").alias("minutes")
    )
    cond = (users["month"] == sessions["month"]) & users["device_type"].eqNullSafe(sessions["device_type"])
    return users.join(sessions, cond).select(
        users["month"], users["device_type"], "active_users", "sessions", "minutes"
    )


def rolling_active_users(spark: SparkSession, source) -> DataFrame:
    """Per day with sessions: distinct users that day, over the trailing 7 and 30 days.

    Exact without expanding user-days into every window they touch: each
    user-day only adds the part of its window not already covered by the
    user's previous active day, as a +1 at the start of that part and a -1
    after its end. A running sum of these deltas over the (small) calendar
    gives the distinct count for every day.
    """
    t = shop_tables(spark, source)
    days = user_days(t)
    prev = F.lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    with_prev = days.withColumn("prev_day", prev)

    def events(width: int):
        start = F.when(
            F.col("prev_day").isNull() | (F.datediff("day", "prev_day") >= width), F.col("day")
        ).otherwise(F.date_add("prev_day", width))
        return [
            F.struct(start.alias("at"), F.lit(width).alias("width"), F.lit(1).alias("delta")),
            F.struct(F.date_add("day", width).alias("at"), F.lit(width).alias("width"), F.lit(-1).alias("delta")),
        ]

    # A zero delta on the active day itself keeps every active day on the calendar.
    present = F.struct(F.col("day").alias("at"), F.lit(7).alias("width"), F.lit(0).alias("delta"))
    deltas = with_prev.select(F.inline(F.array(present, *events(7), *events(30))))
    per_day = deltas.groupBy("at").agg(
        F.sum(F.when(F.col("width") == 7, F.col("delta")).otherwise(0)).alias("d7"),
        F.sum(F.when(F.col("width") == 30, F.col("delta")).otherwise(0)).alias("d30"),
    )
    calendar = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_day.select(
        F.col("at").alias("day"),
        F.sum("d7").over(calendar).cast("bigint").alias("wau"),
        F.sum("d30").over(calendar).cast("bigint").alias("mau_30d"),
    )
    dau = days.groupBy("day").agg(F.count(F.lit(1)).alias("dau"))
    return dau.join(running, "day").select("day", "dau", "wau", "mau_30d")


# --- reference SQL (DuckDB) ----------------------------------------------------

DAILY_ACTIVE_USERS_SQL = """
SELECT session_start::DATE AS day, count(DISTINCT user_id) AS active_users
FROM user_sessions GROUP BY 1
"""

MONTHLY_ACTIVE_USERS_SQL = """
SELECT date_trunc('month', session_start)::DATE AS month, count(DISTINCT user_id) AS active_users
FROM user_sessions GROUP BY 1
"""

_STICKY_SELECT = f"""
WITH d AS (
  SELECT session_start::DATE AS day, count(DISTINCT user_id) AS n FROM user_sessions GROUP BY 1
), m AS (
  SELECT strftime(day, '%Y-%m') AS months, {exact_ratio_sql('sum(n)', 'count(*)', 0, num_scale=0)} AS dau
  FROM d GROUP BY 1
), a AS (
  SELECT strftime(session_start, '%Y-%m') AS months, count(DISTINCT user_id) AS mau
  FROM user_sessions GROUP BY 1
), s AS (
  SELECT months, dau, mau, {exact_ratio_sql('dau', 'mau', 2, num_scale=0)} AS sticky_factor
  FROM m JOIN a USING (months)
)"""

STICKY_FACTOR_SQL = _STICKY_SELECT + "\nSELECT * FROM s\n"

STICKINESS_BANDS_SQL = _STICKY_SELECT + """
SELECT *, CASE WHEN sticky_factor > 0.20 THEN 'high' WHEN sticky_factor < 0.10 THEN 'low'
               ELSE 'medium' END AS band
FROM s
"""

DEVICE_USAGE_SQL = """
SELECT user_id, device_type, sum(session_duration_minutes) AS total_minutes
FROM user_sessions WHERE session_duration_minutes > 0 GROUP BY 1, 2
"""

_PRIMARY_CTE = """
usage AS (
  SELECT user_id, device_type, sum(session_duration_minutes) AS total_minutes
  FROM user_sessions WHERE session_duration_minutes > 0 GROUP BY 1, 2
), primary_dev AS (
  SELECT user_id, device_type AS primary_device, total_minutes AS primary_minutes
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id
                   ORDER BY total_minutes DESC, device_type ASC NULLS LAST) AS rn FROM usage)
  WHERE rn = 1
)"""

PRIMARY_DEVICE_SQL = f"WITH {_PRIMARY_CTE}\nSELECT * FROM primary_dev\n"

USER_ENGAGEMENT_SQL = """
SELECT user_id, sum(session_duration_minutes) AS total_minutes,
       avg(pages_viewed)::DOUBLE AS avg_pages, avg(session_duration_minutes)::DOUBLE AS avg_minutes,
       count(DISTINCT session_id) AS sessions
FROM user_sessions WHERE session_duration_minutes > 0 GROUP BY user_id
"""

def _fraction(num: str, den: str) -> str:
    """num / den as a whole number of 1e-16ths, rounded half up."""
    return f"(2 * CAST({num} AS HUGEINT) * {10**16} + {den}) // (2 * {den})"


def _mean(total: str, users: str, digits: int) -> str:
    """Mean of such numbers, rounded to 12 digits and then half up to ``digits``."""
    mean = f"((2 * CAST({total} AS HUGEINT) + {users} * {10**4}) // (2 * {users} * {10**4}))"
    return exact_ratio_sql(mean, str(10**12), digits, num_scale=0)


DEVICE_ENGAGEMENT_SQL = f"""
WITH {_PRIMARY_CTE}, per_user AS (
  SELECT user_id, sum(session_duration_minutes) AS total_minutes,
         sum(pages_viewed) AS pages_sum, count(pages_viewed) AS pages_rows, count(*) AS n_rows,
         count(DISTINCT session_id) AS sessions
  FROM user_sessions WHERE session_duration_minutes > 0 GROUP BY user_id
), u AS (
  SELECT p.primary_device,
         ({_fraction('e.pages_sum', 'e.pages_rows')}) AS mean_pages,
         ({_fraction('e.total_minutes', 'e.n_rows')}) AS mean_minutes,
         e.sessions,
         ({_fraction('100 * p.primary_minutes', 'e.total_minutes')}) AS time_share
  FROM primary_dev p JOIN per_user e USING (user_id)
), g AS (
  SELECT primary_device AS device_type, count(*) AS users_count,
         sum(mean_pages) AS pages_total, count(mean_pages) AS pages_users,
         sum(mean_minutes) AS minutes_total, sum(sessions) AS sessions_total, sum(time_share) AS share_total
  FROM u GROUP BY 1
)
SELECT device_type, users_count,
       {exact_percent_sql('users_count', 'sum(users_count) OVER ()', 2)} AS device_share_percent,
       {_mean('pages_total', 'pages_users', 2)} AS avg_pages_per_session,
       {_mean('minutes_total', 'users_count', 2)} AS avg_session_minutes,
       {exact_ratio_sql('sessions_total', 'users_count', 2, num_scale=0)} AS avg_sessions_per_user,
       {_mean('share_total', 'users_count', 1)} AS avg_primary_device_time_share_percent
FROM g
"""

MULTI_DEVICE_SHARE_SQL = f"""
WITH d AS (
  SELECT user_id, count(*) AS devices FROM (
    SELECT DISTINCT user_id, device_type FROM user_sessions WHERE session_duration_minutes > 0
  ) GROUP BY user_id
), g AS (
  SELECT CASE WHEN devices = 1 THEN 'single' ELSE 'multi' END AS device_usage, count(*) AS users_count
  FROM d GROUP BY 1
)
SELECT device_usage, users_count,
       {exact_percent_sql('users_count', 'sum(users_count) OVER ()', 2)} AS users_share_pct
FROM g
"""

MONTHLY_DEVICE_TREND_SQL = """
SELECT date_trunc('month', session_start)::DATE AS month, device_type,
       count(DISTINCT user_id) AS active_users, count(DISTINCT session_id) AS sessions,
       coalesce(sum(session_duration_minutes) FILTER (WHERE session_duration_minutes > 0), 0)::BIGINT AS minutes
FROM user_sessions GROUP BY 1, 2
"""

ROLLING_ACTIVE_USERS_SQL = """
WITH ud AS (SELECT DISTINCT user_id, session_start::DATE AS day FROM user_sessions),
days AS (SELECT DISTINCT day FROM ud)
SELECT d.day,
       count(DISTINCT ud.user_id) FILTER (WHERE ud.day = d.day) AS dau,
       count(DISTINCT ud.user_id) FILTER (WHERE ud.day >= d.day - 6) AS wau,
       count(DISTINCT ud.user_id) AS mau_30d
FROM days d JOIN ud ON ud.day BETWEEN d.day - 29 AND d.day
GROUP BY d.day
"""
