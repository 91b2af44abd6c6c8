"""Audience counts from stored summaries against exact sets of users."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plain import DAY, Shop, month
from shop import write_shop
from tillroll.operators import audience
from tillroll.plans import jobs
from tillroll.sources.tables import shop_tables


def months_of(shop):
    active = {}
    for s in shop.sessions:
        active.setdefault(month(s.session_start.date()), set()).add(s.user_id)
    return active


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_months_cohorts_and_new_sessions(spark, data_dir, tmp_path, data):
    source, out = f"{data_dir}/{data}", str(tmp_path / "out")
    shop = Shop(spark, source)
    active = months_of(shop)
    # So few users are counted exactly.
    expected = sorted((a, b, len(active[a] | active[b]), len(active[a] & active[b])) for a in active for b in active if a <= b)
    assert sorted(map(tuple, jobs.audience_overlap(spark, source, out).collect())) == expected

    days, signups = spark.read.parquet(f"{out}/days"), spark.read.parquet(f"{out}/signups")
    cohort, period = (dt.date(2024, 1, 5), dt.date(2024, 2, 20)), (dt.date(2024, 3, 3), dt.date(2024, 3, 9))
    joined = {u.user_id for u in shop.users if u.registration_date and cohort[0] <= u.registration_date <= cohort[1]}
    came = {s.user_id for s in shop.sessions if period[0] <= s.session_start.date() <= period[1]}
    assert tuple(audience.shared_users(signups, days, cohort, period).first()) == (len(joined | came), len(joined & came))
    never = (period[0] - 5000 * DAY, period[0] - 4000 * DAY)
    assert tuple(audience.shared_users(days, days, never, period).first()) == (len(came), 0)

    stored = {r.day: r.users for r in days.collect()}
    sessions = shop_tables(spark, source).sessions
    assert {r.day: r.users for r in jobs.add_to_audience(sessions, out).collect()} == stored
    one_day = sessions.where("date(session_start) = '2024-03-03'").withColumn("user_id", F.col("user_id") + 10**9)
    changed = {r.day for r in jobs.add_to_audience(one_day, out).collect() if r.users != stored[r.day]}
    assert changed == {dt.date(2024, 3, 3)}


def test_many_users_stay_within_two_percent(spark):
    users = lambda low, high: spark.range(low, high).withColumnRenamed("id", "user_id")
    sessions = users(0, 600_000).withColumn("session_start", F.lit("2024-01-05").cast("timestamp_ntz"))
    sessions = sessions.unionByName(users(500_000, 1_000_000).withColumn("session_start", F.lit("2024-02-05").cast("timestamp_ntz")))
    found = {(r.month_a.month, r.month_b.month): r for r in audience.month_overlaps(audience.daily_summaries(sessions)).collect()}
    for months, either, both in (((1, 1), 600_000, 600_000), ((1, 2), 1_000_000, 100_000), ((2, 2), 500_000, 500_000)):
        assert abs(found[months].users_either - either) <= 0.02 * either and abs(found[months].users_both - both) <= 0.02 * either
    assert found[1, 1].users_either == found[1, 1].users_both


def test_no_sessions(spark, tmp_path):
    assert jobs.audience_overlap(spark, write_shop(spark, tmp_path / "shop"), str(tmp_path / "out")).collect() == []
