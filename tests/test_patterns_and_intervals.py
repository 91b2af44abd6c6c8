"""Intervals, repeat purchase curves, daily patterns and automated accounts against plain Python."""

import datetime as dt
import math
from collections import Counter, defaultdict
from statistics import median

import numpy as np
import pytest

from plain import DAY, Shop, month
from shop import D, money, order, session, write_shop
from tillroll.operators import anomalies, engagement, kpis, marketing, monetization, uncertainty
from tillroll.plans import jobs


def test_intervals_hold_the_middle_of_all_redraws(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    # Small blocks, so that the draws of a campaign are split over many tasks.
    rows, again = ({r.campaign_id: r for r in uncertainty.campaign_confidence_intervals(spark, source, block_users=16).collect()} for _ in range(2))
    assert rows == again
    profit = {r.campaign_id: float(r.gross_profit) for r in marketing.campaign_gross_profit(spark, source).collect()}
    shop, users = Shop(spark, source), defaultdict(list)
    outcomes = {r.user_id: r for r in uncertainty.user_outcomes(marketing.shop_tables(spark, source)).collect()}
    for u in shop.users:
        users[u.campaign_id].append(u.user_id)
    assert set(rows) == {c.campaign_id for c in shop.campaigns if users[c.campaign_id]}
    rng = np.random.default_rng(1)
    for c in shop.campaigns:
        if c.campaign_id not in rows:
            continue
        r, n = rows[c.campaign_id], len(users[c.campaign_id])
        each = np.array([(outcomes[u].converted, outcomes[u].profit) for u in users[c.campaign_id]], float)
        redraws = rng.multinomial(n, np.full(n, 1 / n), 20_000) @ each
        measures = [(redraws[:, 0] * 100 / n, r.conversion_pct, r.conversion_low, r.conversion_high)]
        assert r.users == n and r.conversion_pct == pytest.approx(100 * each[:, 0].mean())
        if c.spent and c.spent > 0:
            spent = float(c.spent)
            assert r.romi == pytest.approx((profit.get(c.campaign_id, 0) - spent) / spent)
            measures.append((redraws[:, 1] / 100 / spent - 1, r.romi, r.romi_low, r.romi_high))
        else:
            assert r.romi is r.romi_low is r.romi_high is None
        for values, measure, low, high in measures:
            near = 1e-9 * max(1, abs(low), abs(high))
            assert (values < low - near).mean() <= 0.04 and (values <= low + near).mean() >= 0.01
            assert (values > high + near).mean() <= 0.04 and (values >= high - near).mean() >= 0.01
            assert n > 1 or low == high == measure


def test_blocks_share_out_all_draws():
    sizes = np.array([5, 0, 900, 40, 3])
    draws = [uncertainty.draws_for_block(-7, b, sizes, 500) for b in range(5)]
    assert (sum(draws) == sizes.sum()).all() and (draws[1] == 0).all()
    assert np.allclose(np.mean(draws, axis=1), sizes, atol=3)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_second_purchase_curve(spark, data_dir, data):
    source = f"{data_dir}/{data}"
    days = defaultdict(set)
    for o in Shop(spark, source).paid:
        if o.user_id is not None and o.order_date:
            days[o.user_id].add(o.order_date)
    last, groups = max(max(d) for d in days.values()), defaultdict(list)
    for d in days.values():
        first, *more = sorted(d)
        groups[month(first)].append(((more[0] if more else last) - first, bool(more)))
    expected = {}
    for start, buyers in groups.items():
        stayed = 1.0
        for t in range(1, 400):
            at_risk, again = sum(w.days >= t for w, _ in buyers), sum(w.days == t and b for w, b in buyers)
            if again:
                stayed *= 1 - again / at_risk
                expected[start, t] = (at_risk, again, pytest.approx(1 - stayed))
    found = {(r.first_month, r.day): (r.at_risk, r.second_purchases, r.bought_again) for r in monetization.second_purchase_curve(spark, source).collect()}
    assert found == expected


def test_seasonal_baseline(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    found = {(r.measure, r.day): r for r in anomalies.seasonal_baseline(spark, source).collect()}
    daily, n_rows = kpis.daily_kpis(spark, source).collect(), 0
    for measure in ("active_users", "orders", "revenue"):
        known = {r.day: float(r[measure] or 0) for r in daily if r[measure]}
        days = [min(known) + i * DAY for i in range((max(known) - min(known)).days + 1)]
        values, trend = [known.get(d, 0.0) for d in days], []
        for i in range(len(days)):
            n = min(14, i, len(days) - 1 - i)
            trend.append(median(values[i - n : i] + values[i + 1 : i + n + 1]) if n else None)
        ratios = defaultdict(list)
        for d, v, t in zip(days, values, trend):
            if t:
                ratios[d.weekday()].append(v / t)
        expected = [t is not None and t * median(ratios[d.weekday()]) for d, t in zip(days, trend)]
        score = [(v - e) / math.sqrt(e) if e else None for v, e in zip(values, expected)]
        limit = 6 * median(abs(s) for s in score if s is not None)
        for d, v, t, e, s in zip(days, values, trend, expected, score):
            r, n_rows = found[measure, d], n_rows + 1
            assert r.value == v and r.outlier == (s is not None and abs(s) > limit)
            assert r.expected == (None if t is None else pytest.approx(e, abs=1e-4)) and r.score == (None if s is None else pytest.approx(s, abs=1e-4))
    assert len(found) == n_rows


def test_planted_breaks_are_outliers(spark, tmp_path):
    start = D(2024, 1, 1)
    per_day = [20 + (i % 7 == 5) * 15 + i % 3 for i in range(90)]
    per_day[40], per_day[60] = 90, 0
    orders = [order(1000 * i + k, k, start + i * DAY, 1) for i, n in enumerate(per_day) for k in range(n)]
    rows = anomalies.seasonal_baseline(spark, write_shop(spark, tmp_path, shop_orders=orders)).where("measure = 'orders' and outlier").collect()
    # Trends near the ends rest on few days.
    assert {r.day for r in rows if start + 14 * DAY <= r.day < start + 76 * DAY} == {start + 40 * DAY, start + 60 * DAY}


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_automated_accounts(spark, data_dir, tmp_path, data):
    source = f"{data_dir}/{data}"
    best = {}
    for s in Shop(spark, source).sessions:
        pages, minutes = best.get((s.user_id, s.session_id), (0, 0))
        best[s.user_id, s.session_id] = max(pages, s.pages_viewed or 0), max(minutes, s.session_duration_minutes or 0)
    totals = defaultdict(lambda: [0, 0, 0])
    for (user, _), (pages, minutes) in best.items():
        totals[user] = [totals[user][0] + 1, totals[user][1] + pages, totals[user][2] + minutes]
    signs = [{u: math.log(n) for u, (n, _, _) in totals.items()}, {u: math.log((p + 1) / (m + 1)) for u, (_, p, m) in totals.items()}]
    scores = []
    for sign in signs:
        middle = median(sign.values())
        spread = median(abs(x - middle) for x in sign.values())
        scores.append({u: (x - middle) / (1.4826 * spread) for u, x in sign.items()})
    rows = jobs.automated_accounts(spark, source, location=str(tmp_path)).collect()
    assert {r.user_id: [r.sessions, r.pages, r.minutes] for r in rows} == dict(totals)
    for r in rows:
        score = min(s[r.user_id] for s in scores)
        assert r.score == pytest.approx(score, abs=1e-4) and r.automated == (score > 2.5)
    # The busiest account is the automated client; without it the report covers fewer users.
    assert max(rows, key=lambda r: r.sessions).automated
    users = {name: sum(r.users_count for r in spark.read.parquet(f"{tmp_path}/device_engagement/{name}").collect()) for name in ("all_accounts", "people_only")}
    assert users["people_only"] < users["all_accounts"] == sum(r.users_count for r in engagement.device_engagement(spark, source).collect())


def test_no_spread_means_no_score(spark, tmp_path):
    rows = [session(i, i, dt.datetime(2024, 1, 1)) for i in range(5)]
    found = jobs.automated_accounts(spark, write_shop(spark, tmp_path / "src", user_sessions=rows), location=str(tmp_path / "out")).collect()
    assert Counter((r.score, r.automated) for r in found) == {(None, False): 5}
    assert jobs.automated_accounts(spark, write_shop(spark, tmp_path / "none"), location=str(tmp_path / "none_out")).collect() == []
    one = write_shop(spark, tmp_path / "one", campaigns=[(1, "a", money(10)), (2, "b", None)], shop_users=[(1, D(2024, 1, 1), 1)], shop_orders=[order(1, 1, D(2024, 1, 2), 5)])
    (r,) = uncertainty.campaign_confidence_intervals(spark, one).collect()
    assert (r.conversion_pct, r.conversion_low, r.conversion_high, r.romi, r.romi_low, r.romi_high) == (100, 100, 100, -1, -1, -1)
