"""One hand-built case per semantic trap of the reports, with hand-computed answers.

Each case writes a tiny shop (made-up rows) and checks the values a careless
reading would get wrong.
"""

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shop import D, T, money, order, session, write_shop
from tillroll.functions.exact import ratio
from tillroll.operators import engagement, marketing, monetization
from tillroll.sources.tables import shop_tables


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def one(df):
    out = df.collect()
    assert len(out) == 1
    return out[0]


def test_three_different_thirty_day_windows(spark, tmp_path):
    src = write_shop(
        spark, tmp_path,
        campaigns=[(1, "A", money(10))],
        shop_users=[(1, D(2024, 1, 1), 1)],
        shop_orders=[order(1, 1, D(2024, 1, 1), 100), order(2, 1, D(2024, 1, 31), 50)],
    )
    assert rows(marketing.campaign_ltv(spark, src), "campaign_name", "ltv_30d") == [("A", Decimal("100"))]
    r = one(monetization.repeat_purchase_rate(spark, src))
    assert (r.repeat_purchase_30d_percent, r.avg_days_to_repeat) == (Decimal("100.0"), Decimal("30.0"))


def test_status_filter_keeps_non_buyers_in_denominator(spark, tmp_path):
    src = write_shop(
        spark, tmp_path,
        campaigns=[(1, "A", money(10))],
        shop_users=[(1, D(2024, 1, 1), 1), (2, D(2024, 1, 1), 1)],
        shop_orders=[order(1, 1, D(2024, 1, 2), 100), order(2, 2, D(2024, 1, 2), 70, status="cancelled")],
    )
    assert rows(marketing.campaign_ltv(spark, src), "ltv_30d") == [(Decimal("50"),)]
    assert rows(marketing.campaign_conversion(spark, src), "conversion_rate") == [(Decimal("50"),)]


def test_campaigns_without_users_or_spend(spark, tmp_path):
    src = write_shop(
        spark, tmp_path,
        campaigns=[(1, "A", money(100)), (2, "B", money(100)), (3, "C", money(0))],
        shop_users=[(1, D(2024, 1, 1), 2), (2, D(2024, 1, 1), 3)],
    )
    assert sorted(rows(marketing.campaign_cac(spark, src), "campaign_name", "cac")) == [
        ("A", Decimal("0")), ("B", Decimal("100")), ("C", Decimal("0"))]
    assert sorted(rows(marketing.campaign_ltv(spark, src), "campaign_name", "ltv_30d")) == [
        ("B", Decimal("0")), ("C", Decimal("0"))]
    assert rows(marketing.campaign_romi(spark, src), "campaign_name", "romi") == [("B", Decimal("-1.00"))]


def test_namesakes_merge_only_for_ltv_and_conversion(spark, tmp_path):
    src = write_shop(
        spark, tmp_path,
        campaigns=[(1, "X", money(10)), (2, "X", money(10))],
        shop_users=[(1, D(2024, 1, 1), 1), (2, D(2024, 1, 1), 2)],
        shop_orders=[order(1, 1, D(2024, 1, 2), 100), order(2, 2, D(2024, 1, 2), 300)],
    )
    assert marketing.campaign_cac(spark, src).count() == 2
    assert marketing.campaign_romi(spark, src).count() == 2
    assert rows(marketing.campaign_ltv(spark, src), "campaign_name", "ltv_30d") == [("X", Decimal("200"))]


def test_mean_dau_skips_empty_days_and_is_rounded_first(spark, tmp_path):
    src = write_shop(
        spark, tmp_path,
        user_sessions=[session(1, 1, T(2024, 1, 1, 8)), session(2, 2, T(2024, 1, 1, 9)),
                       session(3, 1, T(2024, 1, 10, 9))],
    )
    r = one(engagement.sticky_factor(spark, src))
    assert (r.dau, r.mau, r.sticky_factor) == (Decimal("2"), 2, Decimal("1.00"))


def test_primary_device_tie_goes_to_smallest_name(spark, tmp_path):
    src = write_shop(
        spark, tmp_path,
        user_sessions=[session(1, 1, T(2024, 1, 1, 8), "mobile", 10), session(2, 1, T(2024, 1, 2, 8), "desktop", 10)],
    )
    assert rows(engagement.primary_device(spark, src), "primary_device") == [("desktop",)]


def test_zero_minute_sessions_only_leave_device_reports(spark, tmp_path):
    src = write_shop(
        spark, tmp_path,
        shop_users=[(1, D(2024, 1, 1), None)],
        shop_orders=[order(1, 1, D(2024, 1, 2), 100)],
        user_sessions=[session(1, 1, T(2024, 1, 2, 8), "mobile", 0)],
    )
    assert rows(engagement.sticky_factor(spark, src), "mau") == [(1,)]
    assert engagement.device_engagement(spark, src).count() == 0
    assert monetization.device_monetization(spark, src).count() == 0


def test_device_metrics_are_means_of_user_means(spark, tmp_path):
    src = write_shop(
        spark, tmp_path,
        user_sessions=[
            session(1, 1, T(2024, 1, 1, 8), "desktop", 10),
            session(2, 2, T(2024, 1, 1, 8), "desktop", 50),
            session(3, 2, T(2024, 1, 2, 8), "desktop", 30),
            session(4, 2, T(2024, 1, 3, 8), "mobile", 10),
        ],
    )
    r = one(engagement.device_engagement(spark, src))
    assert (r.device_type, r.users_count) == ("desktop", 2)
    assert r.avg_session_minutes == Decimal("20.00")
    assert r.avg_sessions_per_user == Decimal("2.00")
    assert r.avg_primary_device_time_share_percent == Decimal("94.4")


def test_payers_need_not_be_active(spark, tmp_path):
    src = write_shop(
        spark, tmp_path,
        shop_orders=[order(1, 1, D(2024, 1, 5), 100), order(2, 2, D(2024, 1, 6), 100)],
        user_sessions=[session(1, 3, T(2024, 1, 7, 8)), session(2, 3, T(2024, 2, 7, 8))],
    )
    r = one(monetization.monthly_arpu(spark, src))
    assert (r.order_month, r.arpu, r.arppu, r.share_of_paying_users_percent) == (
        D(2024, 1, 1), money(200), money(100), money(200))


def test_aov_uses_line_totals_and_skips_orders_without_lines(spark, tmp_path):
    src = write_shop(
        spark, tmp_path,
        shop_orders=[order(1, 1, D(2024, 1, 5), 999), order(2, 1, D(2024, 1, 6), 500)],
        order_items=[(1, 10, 1, money(60)), (1, 11, 1, money(40))],
        products=[(10, "c", money(1)), (11, "c", money(1))],
    )
    aov = [r.value for r in monetization.category_metrics(spark, src).collect() if r.metric_type == "aov"]
    assert aov == [Decimal("100")]


def test_two_profit_rules(spark, tmp_path):
    src = write_shop(
        spark, tmp_path,
        campaigns=[(1, "A", money(100))],
        shop_users=[(1, D(2024, 1, 1), 1)],
        shop_orders=[order(1, 1, D(2024, 1, 2), 500)],
        order_items=[(1, 10, 1, money(100)), (1, 99, 1, money(50)), (1, 11, 1, None)],
        products=[(10, "c", money(30)), (11, "c", money(30))],
    )
    assert rows(marketing.campaign_gross_profit(spark, src), "gross_profit") == [(money(90),)]
    assert rows(marketing.campaign_romi(spark, src), "romi") == [(Decimal("-0.10"),)]
    metrics = {(r.metric_type, r.category): r.value for r in monetization.category_metrics(spark, src).collect()}
    assert metrics == {("gross_profit", "c"): Decimal("70"), ("sales_volume", "c"): Decimal("2"),
                       ("aov", "all"): Decimal("100")}


def test_same_day_second_order_is_not_a_repeat(spark, tmp_path):
    src = write_shop(
        spark, tmp_path,
        shop_orders=[order(1, 1, D(2024, 1, 1), 10), order(2, 1, D(2024, 1, 1), 10),
                     order(3, 2, D(2024, 1, 1), 10), order(4, 2, D(2024, 1, 11), 10)],
    )
    r = one(monetization.repeat_purchase_rate(spark, src))
    assert tuple(r) == (Decimal("50.0"), 2, 1, Decimal("10.0"))


def test_weekday_from_date_hour_from_timestamp(spark, tmp_path):
    src = write_shop(
        spark, tmp_path,
        shop_orders=[order(1, 1, D(2024, 1, 7), 10, ts=T(2024, 1, 8, 0, 30)), order(2, 1, None, 10)],
    )
    got = set(rows(monetization.purchase_time_patterns(spark, src), "period_type", "time_unit", "orders_count"))
    assert got == {("day_of_week", 7, 1), ("day_of_week", None, 1), ("hour_weekend", 0, 1)}


def test_rounding_is_half_away_from_zero_and_exact(spark):
    df = spark.createDataFrame([(Decimal("2.01"), 2), (Decimal("-2.01"), 2)], "n decimal(18,2), d bigint")
    got = [r[0] for r in df.select(ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01")]
    five = spark.range(1).select(ratio(F.lit(5), F.lit(2), 0, numerator_scale=0)).first()[0]
    assert five == Decimal("3")


def test_average_order_value_is_rounded_once(spark, tmp_path):
    day = D(2024, 1, 2)
    src = write_shop(
        spark, tmp_path,
        products=[(1, "a", money(0))],
        shop_orders=[order(i, i, day, 1) for i in (1, 2, 3)],
        order_items=[(1, 1, 1, money("100.49")), (2, 1, 1, money("100.50")), (3, 1, 1, money("100.50"))],
    )
    values = {r.metric_type: r.value for r in monetization.category_metrics(spark, src).collect()}
    # The mean is 100.4967; through 100.50 it would become 101.
    assert values["aov"] == Decimal("100")


def test_mean_of_repeating_fractions_is_exact(spark, tmp_path):
    start = T(2024, 1, 2, 9)
    visits = [(user, 12) for user in (1, 2, 3)] + [(4, 4)]
    src = write_shop(
        spark, tmp_path,
        user_sessions=[session(100 * u + i, u, start, pages=int(i == 0)) for u, n in visits for i in range(n)],
    )
    # Three users see 1/12 page per session and one sees 1/4: 0.125 on average.
    assert one(engagement.device_engagement(spark, src)).avg_pages_per_session == Decimal("0.13")


def test_payback_reports_the_total_profit_after_later_losses(spark, tmp_path):
    src = write_shop(
        spark, tmp_path,
        campaigns=[(1, "A", money(90))],
        shop_users=[(1, D(2024, 1, 1), 1)],
        products=[(1, "a", money(60))],
        shop_orders=[order(1, 1, D(2024, 1, 5), 1), order(2, 1, D(2024, 1, 9), 1)],
        order_items=[(1, 1, 0, money(100)), (2, 1, 1, money(0))],
    )
    r = one(marketing.campaign_payback_days(spark, src))
    assert (r.gross_profit, r.payback_days) == (money(40), 4)


def test_gaps_between_purchase_dates(spark, tmp_path):
    days = {1: (1, 1, 4, 34), 2: (2, 5), 3: (9,)}
    src = write_shop(spark, tmp_path, shop_orders=[
        order(10 * u + i, u, D(2024, 1, 1) + timedelta(days=d - 1), 1) for u, ds in days.items() for i, d in enumerate(ds)])
    got = rows(monetization.days_between_purchases(spark, src).orderBy("gap_days"),
               "gap_days", "gaps", "first_gaps", "share_pct", "cumulative_pct")
    assert got == [(3, 2, 2, Decimal("66.67"), Decimal("66.67")), (30, 1, 0, Decimal("33.33"), Decimal("100.00"))]
    assert one(monetization.repeat_purchase_rate(spark, src)).repeated_in_30d == 2


def test_margin_per_campaign_and_category(spark, tmp_path):
    src = write_shop(
        spark, tmp_path,
        campaigns=[(1, "A", money(10))],
        shop_users=[(1, D(2024, 1, 1), 1), (2, D(2024, 1, 1), 2)],
        products=[(1, "tea", money(4)), (2, "cups", money(9))],
        shop_orders=[order(1, 1, D(2024, 1, 30), 1), order(2, 1, D(2024, 1, 31), 1), order(3, 2, D(2024, 1, 1), 1)],
        order_items=[(1, 1, 2, money(10)), (1, 2, 1, money(6)), (1, 99, 1, money(5)), (2, 1, 1, money(50)), (3, 1, 1, None)],
    )
    got = {(r.campaign_id, r.category): (r.campaign_name, r.revenue, r.gross_profit, r.margin_pct)
           for r in marketing.campaign_category_margin(spark, src).collect()}
    assert got == {
        (1, "tea"): ("A", money(10), money(2), Decimal("20.0")),
        (1, "cups"): ("A", money(6), money(-3), Decimal("-50.0")),
        (1, None): ("A", money(5), money(5), Decimal("100.0")),
        (2, "tea"): (None, money(0), money(-4), None),
    }


def test_weekly_value_curve_counts_only_finished_weeks(spark, tmp_path):
    src = write_shop(
        spark, tmp_path,
        campaigns=[(1, "A", money(10))],
        shop_users=[(1, D(2024, 1, 1), 1), (2, D(2024, 1, 8), 1), (3, D(2024, 1, 9), 1)],
        shop_orders=[order(1, 1, D(2024, 1, 7), 10), order(2, 1, D(2024, 1, 8), 5), order(3, 2, D(2024, 1, 14), 3)],
    )
    got = rows(marketing.campaign_weekly_ltv_curve(spark, src).orderBy("week"), "week", "users", "cum_revenue", "cum_ltv")
    # The last day is 14 January: user 2's first week has just ended, user 3's has not.
    assert got == [(0, 2, money(13), Decimal("6.50")), (1, 1, money(15), Decimal("15.00"))]


@pytest.mark.parametrize("report", [marketing.signup_window_value, marketing.campaign_signup_cohorts, marketing.days_to_first_purchase])
def test_a_heavy_buyer_joins_users_as_one_row_per_day(spark, tmp_path, report):
    day = D(2024, 1, 2)
    src = write_shop(
        spark, tmp_path,
        shop_users=[(u, day, 1) for u in range(20)],
        shop_orders=[order(i, 0 if i % 2 else i % 20, day, 1) for i in range(2000)],
    )
    with_orders = report(spark, src)
    plan = with_orders._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    (scan,) = [i for i, line in enumerate(plan) if "Relation" in line and "order_id" in line]
    above = [plan[i] for i in range(scan) if all(depth(plan[k]) > depth(plan[i]) for k in range(i + 1, scan + 1))]
    kinds = [line.lstrip(" :+-").split()[0] for line in above if "Join" in line or "Aggregate" in line]
    assert kinds[-1] == "Aggregate", "orders must be summed per buyer and day before any join"


def test_an_order_belongs_to_the_latest_session_before_it(spark, tmp_path):
    # Order times are UTC, three hours behind the sessions' local time.
    src = write_shop(
        spark, tmp_path,
        shop_orders=[order(1, 1, D(2024, 1, 2), 10, ts=T(2024, 1, 2, 9)), order(2, 1, D(2024, 1, 2), 5, ts=T(2024, 1, 2, 9, 30)),
                     order(3, 1, D(2024, 1, 5), 7, ts=T(2024, 1, 5, 9)), order(4, 2, D(2024, 1, 2), None, ts=T(2024, 1, 1, 22))],
        user_sessions=[session(1, 1, T(2024, 1, 2, 11), "mobile"), session(1, 1, T(2024, 1, 2, 11), "mobile", minutes=50),
                       session(2, 1, T(2024, 1, 2, 12), None), session(3, 1, T(2024, 1, 2, 13), "mobile"),
                       session(4, 2, T(2024, 1, 1, 1), "mobile")],
    )
    got = {r.device_type: (r.sessions, r.converted_sessions, r.conversion_pct, r.orders, r.revenue)
           for r in monetization.session_conversion_by_device(spark, src).collect()}
    assert got == {
        None: (1, 1, Decimal("100.00"), 2, money(15)),
        "mobile": (3, 1, Decimal("33.33"), 1, money(0)),
        "no session": (0, 0, None, 1, money(7)),
    }
