"""Visits and the reports on them, against reference SQL and on hand-built events."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from shop import duck
from tillroll.operators import visits
from tillroll.plans import jobs, storage
from tillroll.sources.tables import ShopTables, declared_schema


def rounded(rows):
    return [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_reports_match_reference_sql(spark, data_dir, tmp_path, data):
    source = f"{data_dir}/{data}"
    con = duck(source)
    assert_same_rows(jobs.site_visits(spark, source, str(tmp_path)).collect(), con.execute(visits.SITE_VISITS_SQL).fetchall())
    assert_same_rows(visits.checkout_funnel(spark, source).collect(), con.execute(visits.CHECKOUT_FUNNEL_SQL).fetchall())
    found = visits.campaign_touch_attribution(spark, source).collect()
    assert_same_rows(rounded(found), rounded(con.execute(visits.CAMPAIGN_TOUCH_ATTRIBUTION_SQL).fetchall()))


def at(minute, second=0):
    return dt.datetime(2024, 6, 1, 22, 0) + dt.timedelta(minutes=minute, seconds=second)


def shop_with(spark, events):
    rows = [(i, 1, time, kind, user, device, None, None, None) for i, (time, kind, user, device) in enumerate(events)]
    return ShopTables(spark, frames={"site_events": spark.createDataFrame(rows, declared_schema("site_events"))})


def test_a_visit_goes_on_over_hours_and_midnight_until_a_long_pause(spark):
    # Made-up times: pauses of exactly 30 minutes keep a visit, one second more ends it.
    minutes = [0, 30, 60, 90, 120, 150]
    t = shop_with(spark, [(at(m), "page_view", None, None) for m in minutes] + [(at(180, 1), "page_view", 5, "mobile"), (at(185), "page_view", 4, "desktop"), (at(300), None, None, None)])
    found = sorted((r.visit_start, r.visit_end, r.events, r.user_id, r.device_type) for r in visits.visits(t).collect())
    assert found == [(at(0), at(150), 6, None, None), (at(180, 1), at(185), 2, 5, "mobile"), (at(300), at(300), 1, None, None)]


def test_steps_count_only_in_order(spark):
    t = shop_with(spark, [(at(0), "add_to_cart", 1, "mobile"), (at(1), "product_view", 1, "mobile"), (at(2), "checkout_start", 1, "mobile"), (at(3), "order_placed", 1, "mobile")])
    (row,) = visits.visit_steps(t).collect()
    assert (row.viewed, row.carted, row.checked_out, row.ordered) == (True, False, False, False)


def test_the_events_that_a_task_orders_do_not_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(storage, "TASK_ROWS", 100, raising=False)
    events = spark.range(5000).select(F.col("id").alias("event_id"), (F.col("id") % 1000).alias("visitor_id"), F.lit(at(0)).cast("timestamp_ntz").alias("event_time"))
    found = visits.events_in_visits(events).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in found) == 5000 and max(r["count"] for r in found) <= 300


def test_no_events(spark):
    t = shop_with(spark, [])
    assert visits.visits(t).collect() == visits.checkout_funnel(spark, t).collect() == []
