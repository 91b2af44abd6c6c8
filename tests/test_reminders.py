"""Reminders are sent once, and corrected when a late order arrives."""

from collections import defaultdict

import pytest

from plain import DAY, Shop
from shop import D, order
from tillroll.sources.tables import declared_schema
from tillroll.streaming.reminders import stream_followup_reminders


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_reminders_equal_brute_force(spark, data_dir, tmp_path, data):
    shop, dates = Shop(spark, f"{data_dir}/{data}"), defaultdict(set)
    for o in shop.paid:
        if o.user_id is not None and o.order_date:
            dates[o.user_id].add(o.order_date)
    expected = {(u, min(d), min(d) + 7 * DAY) for u, d in dates.items() if min(d) + 7 * DAY <= shop.last_day and not any(min(d) < x <= min(d) + 7 * DAY for x in d)}
    found = stream_followup_reminders(spark, f"{data_dir}/{data}", str(tmp_path)).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_late_orders_correct_what_was_sent(spark, tmp_path):
    source, out = tmp_path / "shop", str(tmp_path / "out")

    def run(*orders):
        if orders:
            spark.createDataFrame(orders, declared_schema("shop_orders")).coalesce(1).write.mode("append").parquet(f"{source}/shop_orders.parquet")
        standing = stream_followup_reminders(spark, str(source), out).collect()
        messages = sorted(map(tuple, spark.read.parquet(f"{out}/messages").select("run", "user_id", "action", "reminder_date").collect()))
        return sorted((r.user_id, r.reminder_date) for r in standing), messages

    # Day 8 is reached for user 1 only; user 2 bought again in time.
    standing, first = run(order(1, 1, D(2024, 1, 1), 5), order(2, 2, D(2024, 1, 1), 5), order(3, 2, D(2024, 1, 8), 5), order(4, 3, D(2024, 1, 2), 5))
    assert standing == [(1, D(2024, 1, 8))] and first == [(0, 1, "send", D(2024, 1, 8))]
    assert run() == (standing, first)
    # A late order moves the reminder of user 1; user 3 becomes due.
    standing, second = run(order(5, 1, D(2023, 12, 20), 5), order(6, 4, D(2024, 1, 9), 5))
    assert standing == [(1, D(2023, 12, 27)), (3, D(2024, 1, 9))]
    assert second == first + [(1, 1, "send", D(2023, 12, 27)), (1, 3, "send", D(2024, 1, 9))]
    # Another one withdraws that of user 3.
    standing, third = run(order(7, 3, D(2024, 1, 5), 5))
    assert standing == [(1, D(2023, 12, 27))] and third == second + [(2, 3, "withdraw", D(2024, 1, 9))]
