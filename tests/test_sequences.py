"""Category sequences against counting every buyer's history in plain Python."""

from collections import defaultdict

import pytest

from plain import Shop, rounded
from shop import D, money, order, write_shop
from tillroll.operators.sequences import category_sequences


def follows(history, sequence):
    """Whether the categories occur in this order, each on a later date; taking the first date that fits is enough."""
    dates = iter(history)
    return all(any(category in bought for bought in dates) for category in sequence)


def expected(shop, min_share):
    paid = {o.order_id: o for o in shop.paid if o.user_id is not None and o.order_date}
    category = {p.product_id: p.category for p in shop.products if p.category is not None}
    days = defaultdict(lambda: defaultdict(set))
    for i in shop.items:
        if i.order_id in paid and i.product_id in category:
            days[paid[i.order_id].user_id][paid[i.order_id].order_date].add(category[i.product_id])
    histories = [[d[date] for date in sorted(d)] for d in days.values()]
    rows, longer = {}, [()]
    while longer:
        found = {s: sum(follows(h, s) for h in histories) for p in longer for s in (p + (c,) for c in set(category.values()))}
        longer = [s for s, n in found.items() if n and n * 100 >= min_share * len(histories)]
        rows.update({s: (found[s], rounded(100 * found[s], len(histories), 2)) for s in longer if len(s) > 1})
    return rows


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_sequences_equal_brute_force(spark, data_dir, data):
    source = f"{data_dir}/{data}"
    found = {tuple(r.categories): (r.buyers, r.share_pct) for r in category_sequences(spark, source).collect()}
    assert found == expected(Shop(spark, source), 2)


def test_the_limit_is_exact_and_one_date_is_no_sequence(spark, tmp_path):
    # 350 buyers: 2 % are exactly 7, which follow a, b; the others buy both on one date.
    orders = [order(2 * u, u, D(2024, 1, 1), 5) for u in range(350)] + [order(2 * u + 1, u, D(2024, 1, 2 if u < 7 else 1), 5) for u in range(350)]
    items = [(o[0], 1 + o[0] % 2, 1, money(5)) for o in orders]
    source = write_shop(spark, tmp_path, shop_orders=orders, order_items=items + items[:50], products=[(1, "a", money(1)), (2, "b", money(1))])
    assert [(r.categories, r.buyers, str(r.share_pct)) for r in category_sequences(spark, source).collect()] == [(["a", "b"], 7, "2.00")]
    assert category_sequences(spark, write_shop(spark, tmp_path / "empty")).collect() == []
