"""Estimates and models: checked against brute force and held-out data."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shop import order, session, write_shop
from tillroll.operators import engagement, forecast, monetization
from tillroll.plans import jobs
from tillroll.sources.tables import shop_tables


@pytest.mark.parametrize("grain", ["day", "month"])
def test_approximate_active_users_within_five_percent(spark, data_dir, grain):
    src = f"{data_dir}/sf0.01"
    if grain == "day":
        approx, exact = engagement.approx_daily_active_users(spark, src), engagement.daily_active_users(spark, src)
    else:
        approx, exact = engagement.approx_monthly_active_users(spark, src), engagement.monthly_active_users(spark, src)
    a = {r[0]: r[1] for r in approx.collect()}
    e = {r[0]: r[1] for r in exact.collect()}
    assert a.keys() == e.keys()
    assert all(abs(a[k] - e[k]) <= 0.05 * e[k] for k in e)


def test_order_value_quantiles_have_small_rank_error(spark, data_dir):
    src = f"{data_dir}/odd"
    est = {r.month: r for r in monetization.approx_order_value_quantiles(spark, src).collect()}
    orders = (
        shop_tables(spark, src).orders.where("status = 'completed' AND order_date IS NOT NULL AND total_amount IS NOT NULL")
        .select(F.trunc("order_date", "month").alias("month"), "total_amount").collect()
    )
    by_month = {}
    for r in orders:
        by_month.setdefault(r.month, []).append(r.total_amount)
    assert est.keys() == by_month.keys()
    for month, amounts in by_month.items():
        n = len(amounts)
        assert est[month].orders == n
        for q, v in ((0.5, est[month].p50), (0.9, est[month].p90), (0.99, est[month].p99)):
            assert v in amounts
            assert sum(a <= v for a in amounts) / n >= q - 0.01
            assert sum(a < v for a in amounts) / n <= q + 0.01


def held_out(df):
    bucket = F.abs(F.xxhash64("user_id")) % 4
    return df.where(bucket != 0), df.where(bucket == 0)


def test_value_forecast_beats_a_flat_rate_on_unseen_users(spark, data_dir, tmp_path):
    rows = jobs.user_value_forecast(spark, f"{data_dir}/sf0.1", location=str(tmp_path))
    (folder,) = tmp_path.glob("as_of=*")
    errors = spark.read.parquet(f"{folder}/errors").first()
    assert errors.test_users > 1000 and errors.mean_squared_error < 0.9 * errors.baseline_squared_error
    assert rows.where("predicted_90d is null or predicted_90d < revenue_30d or (revenue_90d is null) != (user_group = 'forecast')").isEmpty()
    campaigns = spark.read.parquet(f"{folder}/campaigns").agg(F.sum("users"), F.sum("revenue_30d")).first()
    assert tuple(campaigns) == tuple(rows.agg(F.count(F.lit(1)), F.sum("revenue_30d")).first())


def test_value_forecast_uses_nothing_later_than_the_first_month(spark, tmp_path):
    first, last = dt.date(2024, 1, 1), dt.date(2024, 6, 1)
    day = lambda n: first + dt.timedelta(days=n)
    orders = [order(1, 1, day(29), 5), order(2, 1, day(30), 7), order(3, 1, day(89), 11), order(4, 1, day(90), 13), order(5, 9, last, 1)]
    src = write_shop(spark, tmp_path, shop_users=[(1, first, 4), (2, last - dt.timedelta(days=29), None), (3, last, None)], shop_orders=orders,
                     user_sessions=[session(1, 1, dt.datetime(2024, 1, 30, 9)), session(2, 1, dt.datetime(2024, 1, 31, 9))])
    rows = {r.user_id: r for r in forecast.user_values(shop_tables(spark, src), last).collect()}
    assert set(rows) == {1, 2} and (rows[1].user_group, rows[2].user_group) == ("train", "forecast")
    assert (float(rows[1].revenue_30d), float(rows[1].revenue_90d), rows[2].revenue_90d) == (5, 23, None)
    assert (rows[1].orders, rows[1].active_days, rows[1].since_last) == (1, 1, 1)
