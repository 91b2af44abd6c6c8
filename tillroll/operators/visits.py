"""Visits, built from the raw events of the site tracker, and the reports on them.

A visit is a run of one visitor's events without a long pause. A shared
device can hold a large share of all events under one visitor, so events are
ordered within an hour of a visitor, and only a row per visitor and hour is
compared across hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.exact import MONEY, is_completed, money_or_zero, percent
from tillroll.functions.reference_sql import exact_percent_sql
from tillroll.plans.storage import in_small_tasks
from tillroll.sources.tables import ShopTables, shop_tables

GAP_MINUTES = 30
FUNNEL = {"viewed": "product_view", "carted": "add_to_cart", "checked_out": "checkout_start", "ordered": "order_placed"}


def events_in_visits(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """``events`` with ``visit_start``: the first event time of the visit that each belongs to."""
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    hour = ["visitor_id", "event_day", "event_hour"]
    dated = events.withColumns({"event_day": F.to_date("event_time"), "event_hour": F.hour("event_time")})
    events = in_small_tasks(dated, events.count(), *hour)
    in_hour = Window.partitionBy(*hour).orderBy("event_time")
    opens = F.when(F.col("event_time") > F.lag("event_time").over(in_hour) + gap, F.col("event_time"))
    events = events.withColumn("opened", opens)

    hours = events.groupBy(*hour).agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.max("opened").alias("opened"))
    in_order = Window.partitionBy("visitor_id").orderBy("event_day", "event_hour")
    before = F.lag("last").over(in_order)
    hours = hours.withColumn("new", F.when(before.isNull() | (F.col("first") > before + gap), F.col("first")))
    # An hour that begins within a visit takes the latest start of the hours before it.
    earlier = F.max(F.coalesce("opened", "new")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    carried = hours.select(*hour, F.coalesce("new", earlier).alias("carried"))

    start = F.coalesce(F.max("opened").over(in_hour), "carried")
    return events.join(carried, hour).withColumn("visit_start", start).drop("event_day", "event_hour", "opened", "carried")


def _earliest(column: str) -> Column:
    """The earliest non-null value of a group of events; of several at once, the smallest."""
    return F.min(F.when(F.col(column).isNotNull(), F.struct("event_time", column)))[column].alias(column)


def visits(t: ShopTables, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per visit: its bounds, what happened in it, and its user, device and entry campaign."""
    seen = lambda kind, column: F.count_distinct(F.when(F.col("event_type") == kind, F.col(column)))
    return events_in_visits(t.site_events, gap_minutes).groupBy("visitor_id", "visit_start").agg(
        F.max("event_time").alias("visit_end"),
        F.count_distinct("event_id").alias("events"),
        seen("product_view", "product_id").alias("products_viewed"),
        seen("order_placed", "order_id").alias("orders"),
        _earliest("user_id"), _earliest("device_type"), _earliest("campaign_id"),
    )


def visit_steps(t: ShopTables, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per visit with its user and device, and whether it reached each step of the funnel in order."""
    events = events_in_visits(t.site_events, gap_minutes).select("visitor_id", "visit_start", "event_time", "event_type", "user_id", "device_type")
    visit = Window.partitionBy("visitor_id", "visit_start")
    before = F.col("visit_start")
    for step, kind in FUNNEL.items():
        reached = (F.col("event_type") == kind) & (F.col("event_time") >= before)
        events = events.withColumn(step, F.min(F.when(reached, F.col("event_time"))).over(visit))
        before = F.col(step)
    return events.groupBy("visitor_id", "visit_start").agg(
        _earliest("user_id"), _earliest("device_type"), *[F.max(step).isNotNull().alias(step) for step in FUNNEL]
    )


def checkout_funnel(spark: SparkSession, source: str, elsewhere_days: int = 7) -> DataFrame:
    """Where visits drop out between product view and order, per device.

    ``ordered_elsewhere`` counts abandoned carts whose user orders on another
    device within ``elsewhere_days``. Visits are compared with those of the
    same stretch of days and the next one only, so a user with a long history
    costs no more than its visits.
    """
    steps = visit_steps(shop_tables(spark, source))
    stretch = F.floor(F.unix_date(F.to_date("visit_start")) / elsewhere_days)
    later = steps.where("ordered AND user_id IS NOT NULL").select(
        F.col("user_id").alias("buyer"), F.col("visit_start").alias("order_start"), F.col("device_type").alias("order_device"),
        F.explode(F.array(stretch, stretch - 1)).alias("order_stretch"),
    )
    in_time = (F.col("order_start") > F.col("visit_start")) & (F.col("order_start") <= F.col("visit_start") + F.make_dt_interval(days=F.lit(elsewhere_days)))
    other_device = ~F.col("order_device").eqNullSafe(F.col("device_type"))
    same_user = (F.col("buyer") == F.col("user_id")) & (F.col("order_stretch") == stretch)
    left = steps.where("carted AND NOT ordered AND user_id IS NOT NULL").join(later, same_user & in_time & other_device, "left_semi")
    rows = steps.select("device_type", *FUNNEL, F.lit(1).alias("visit"), F.lit(0).alias("elsewhere")).unionByName(
        left.select("device_type", *[F.lit(False).alias(step) for step in FUNNEL], F.lit(0).alias("visit"), F.lit(1).alias("elsewhere"))
    )
    totals = rows.groupBy("device_type").agg(
        F.sum("visit").alias("visits"), *[F.count_if(step).alias(step) for step in FUNNEL], F.sum("elsewhere").alias("ordered_elsewhere")
    )
    return totals.select("device_type", "visits", *FUNNEL, percent(F.col("ordered"), F.col("carted"), 1).alias("cart_to_order_pct"), "ordered_elsewhere")


def campaign_touches(t: ShopTables, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Visits that a campaign's link began, with their user: ``user_id``, ``campaign_id``, ``visit_start``.

    A visit before the sign-in belongs to the user of the visitor's next visit
    that has one.
    """
    found = events_in_visits(t.site_events, gap_minutes).groupBy("visitor_id", "visit_start").agg(_earliest("user_id"), _earliest("campaign_id"))
    from_last = Window.partitionBy("visitor_id").orderBy(F.desc("visit_start")).rowsBetween(Window.unboundedPreceding, 0)
    found = found.withColumn("user_id", F.last("user_id", ignorenulls=True).over(from_last))
    return found.where("user_id IS NOT NULL AND campaign_id IS NOT NULL").select("user_id", "campaign_id", "visit_start")


def campaign_touch_attribution(spark: SparkSession, source: str, window_days: int = 30, utc_offset_hours: int = 3) -> DataFrame:
    """Revenue per campaign whose links buyers followed in the ``window_days`` before an order.

    ``shared_revenue`` splits an order evenly over its touches;
    ``last_touch_revenue`` gives it to the latest. Orders without a touch stand
    under a NULL campaign. Events are in local time, orders in UTC.
    """
    t = shop_tables(spark, source)
    tracked_since = t.site_events.agg(F.min("event_time")).first()[0]
    placed = F.col("order_timestamp") + F.make_dt_interval(hours=F.lit(utc_offset_hours))
    sold = t.orders.where(is_completed() & F.col("user_id").isNotNull()).select("order_id", "user_id", placed.alias("placed"), money_or_zero(F.col("total_amount")).alias("amount"))
    sold = sold.where(F.col("placed") >= F.lit(tracked_since).cast("timestamp_ntz"))

    # A touch can only count for orders of its own stretch of days and the next one.
    stretch = lambda time: F.floor(F.unix_date(F.to_date(time)) / window_days)
    touches = campaign_touches(t).withColumn("stretch", F.explode(F.array(stretch("visit_start"), stretch("visit_start") + 1)))
    touches = touches.withColumnRenamed("user_id", "visitor")
    in_time = (F.col("visit_start") <= F.col("placed")) & (F.col("visit_start") >= F.col("placed") - F.make_dt_interval(days=F.lit(window_days)))
    pairs = sold.join(touches, (F.col("user_id") == F.col("visitor")) & (F.col("stretch") == stretch("placed")) & in_time, "left")
    credits = pairs.groupBy("order_id", "amount", "campaign_id").agg(F.count(F.lit(1)).alias("touches"), F.max("visit_start").alias("latest"))
    order = Window.partitionBy("order_id")
    is_last = F.row_number().over(order.orderBy(F.desc("latest"), "campaign_id")) == 1
    share = (F.col("amount") * F.col("touches")).cast("decimal(26,2)") / F.sum("touches").over(order).cast("decimal(12,0)")
    credits = credits.select("order_id", "campaign_id", share.cast("decimal(38,12)").alias("share"), F.when(is_last, F.col("amount")).otherwise(0).cast(MONEY).alias("last"))
    totals = credits.groupBy("campaign_id").agg(
        F.count("order_id").alias("orders"), F.sum("share").cast("double").alias("shared_revenue"), F.sum("last").cast(MONEY).alias("last_touch_revenue")
    )
    return totals.join(t.campaigns, "campaign_id", "left").select("campaign_id", "campaign_name", "orders", "shared_revenue", "last_touch_revenue")


# --- reference SQL (DuckDB) ----------------------------------------------------

_VISITS_CTE = """
WITH paused AS (
  SELECT *, coalesce(event_time > lag(event_time) OVER (PARTITION BY visitor_id ORDER BY event_time) + INTERVAL 30 MINUTE, true) AS opens
  FROM site_events
), in_visit AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY visitor_id ORDER BY event_time) AS visit FROM paused
), visits AS (
  SELECT visitor_id, visit, min(event_time) AS visit_start, max(event_time) AS visit_end, count(DISTINCT event_id) AS events,
         count(DISTINCT product_id) FILTER (WHERE event_type = 'product_view') AS products_viewed,
         count(DISTINCT order_id) FILTER (WHERE event_type = 'order_placed') AS orders,
         (min({'t': event_time, 'v': user_id}) FILTER (WHERE user_id IS NOT NULL)).v AS user_id,
         (min({'t': event_time, 'v': device_type}) FILTER (WHERE device_type IS NOT NULL)).v AS device_type,
         (min({'t': event_time, 'v': campaign_id}) FILTER (WHERE campaign_id IS NOT NULL)).v AS campaign_id
  FROM in_visit GROUP BY visitor_id, visit
)"""

SITE_VISITS_SQL = _VISITS_CTE + " SELECT * EXCLUDE (visit) FROM visits"

CHECKOUT_FUNNEL_SQL = _VISITS_CTE + f""", v AS (
  SELECT visitor_id, visit, min(event_time) AS since FROM in_visit WHERE event_type = 'product_view' GROUP BY ALL
), c AS (
  SELECT visitor_id, visit, min(event_time) AS since FROM in_visit JOIN v USING (visitor_id, visit) WHERE event_type = 'add_to_cart' AND event_time >= since GROUP BY ALL
), k AS (
  SELECT visitor_id, visit, min(event_time) AS since FROM in_visit JOIN c USING (visitor_id, visit) WHERE event_type = 'checkout_start' AND event_time >= since GROUP BY ALL
), o AS (
  SELECT DISTINCT visitor_id, visit FROM in_visit JOIN k USING (visitor_id, visit) WHERE event_type = 'order_placed' AND event_time >= since
), s AS (
  SELECT visits.*, v.visit IS NOT NULL AS viewed, c.visit IS NOT NULL AS carted, k.visit IS NOT NULL AS checked_out, o.visit IS NOT NULL AS ordered
  FROM visits LEFT JOIN v USING (visitor_id, visit) LEFT JOIN c USING (visitor_id, visit)
  LEFT JOIN k USING (visitor_id, visit) LEFT JOIN o USING (visitor_id, visit)
), e AS (
  SELECT *, carted AND NOT ordered AND EXISTS (
    SELECT 1 FROM s b WHERE b.user_id = s.user_id AND b.ordered AND b.device_type IS DISTINCT FROM s.device_type
      AND b.visit_start > s.visit_start AND b.visit_start <= s.visit_start + INTERVAL 7 DAY) AS elsewhere
  FROM s
)
SELECT device_type, count(*) AS visits, count(*) FILTER (WHERE viewed) AS viewed, count(*) FILTER (WHERE carted) AS carted,
       count(*) FILTER (WHERE checked_out) AS checked_out, count(*) FILTER (WHERE ordered) AS ordered,
       {exact_percent_sql("count(*) FILTER (WHERE ordered)", "count(*) FILTER (WHERE carted)", 1)} AS cart_to_order_pct,
       count(*) FILTER (WHERE elsewhere) AS ordered_elsewhere
FROM e GROUP BY device_type
"""

CAMPAIGN_TOUCH_ATTRIBUTION_SQL = _VISITS_CTE + """, owned AS (
  SELECT a.campaign_id, a.visit_start, coalesce(a.user_id, (
    SELECT arg_min(b.user_id, b.visit_start) FROM visits b
    WHERE b.visitor_id = a.visitor_id AND b.visit_start > a.visit_start AND b.user_id IS NOT NULL)) AS user_id
  FROM visits a WHERE a.campaign_id IS NOT NULL
), sold AS (
  SELECT order_id, user_id, order_timestamp + INTERVAL 3 HOUR AS placed, coalesce(total_amount, 0) AS amount FROM shop_orders
  WHERE status = 'completed' AND user_id IS NOT NULL AND order_timestamp + INTERVAL 3 HOUR >= (SELECT min(event_time) FROM site_events)
), touched AS (
  SELECT s.order_id, s.amount, o.campaign_id, count(*) OVER (PARTITION BY s.order_id) AS touches,
         row_number() OVER (PARTITION BY s.order_id ORDER BY o.visit_start DESC, o.campaign_id) AS place
  FROM sold s LEFT JOIN owned o ON o.user_id = s.user_id AND o.visit_start BETWEEN s.placed - INTERVAL 30 DAY AND s.placed
)
SELECT campaign_id, any_value(campaign_name) AS campaign_name, count(DISTINCT order_id) AS orders,
       sum(amount::DOUBLE / touches) AS shared_revenue, coalesce(sum(amount) FILTER (WHERE place = 1), 0) AS last_touch_revenue
FROM touched LEFT JOIN campaigns USING (campaign_id) GROUP BY campaign_id
"""
