"""Segments and cohorts computed with plain Python loops, to compare the queries with."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

from tillroll.sources.tables import TABLE_SCHEMAS, shop_tables

DAY = dt.timedelta(days=1)


def rounded(part, whole, digits):
    """part / whole, half away from zero; None if there is nothing to divide by."""
    if part is None or not whole:
        return None
    return (Decimal(part) / Decimal(whole)).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP)


def month(day):
    return day.replace(day=1)


def later(first_day, months):
    months += first_day.month - 1
    return dt.date(first_day.year + months // 12, months % 12 + 1, 1)


class Shop:
    """The rows of all tables."""

    def __init__(self, spark, source):
        tables = shop_tables(spark, source)
        self.campaigns, self.users, self.orders, self.items, self.products, self.sessions = (tables.table(name).collect() for name in TABLE_SCHEMAS)
        self.paid = [o for o in self.orders if o.status == "completed"]
        self.last_day = max((o.order_date for o in self.paid if o.order_date), default=None)
        self.active = defaultdict(set)
        for s in self.sessions:
            self.active[s.user_id].add(s.session_start.date())


def segment_rows(shop, as_of=None):
    """(user, recency, frequency, monetary, recent sessions, segment) of every row of an established user."""
    as_of = as_of or shop.last_day
    orders, value, last, recent = defaultdict(set), Counter(), {}, defaultdict(set)
    for o in shop.paid:
        if o.user_id is not None and o.order_date and o.order_date <= as_of:
            orders[o.user_id].add(o.order_id)
            value[o.user_id] += o.total_amount or 0
            last[o.user_id] = max(o.order_date, last.get(o.user_id, o.order_date))
    midnight = dt.datetime(as_of.year, as_of.month, as_of.day)
    for s in shop.sessions:
        if midnight - 30 * DAY <= s.session_start <= midnight:
            recent[s.user_id].add(s.session_id)
    rows = []
    for u in shop.users:
        if u.registration_date and u.registration_date <= as_of - 30 * DAY:
            f, m, s = len(orders[u.user_id]), Decimal(value[u.user_id]).quantize(Decimal("0.01")), len(recent[u.user_id])
            r = (as_of - last[u.user_id]).days if u.user_id in last else 999
            if f > 2 and m >= 1000 and r <= 60:
                name = "champions"
            elif f > 1 and r <= 90:
                name = "loyal"
            else:
                name = {1: "one_time"}.get(f) or ("regular" if s else "inactive")
            rows.append((u.user_id, r, f, m, s, name))
    return rows


def segment_shares(rows):
    users, value = Counter(r[5] for r in rows), Counter()
    for r in rows:
        value[r[5]] += r[3]
    total = sum(value.values())
    return [(s, n, rounded(100 * n, len(rows), 2), rounded(value[s], n, 2), value[s], rounded(100 * value[s], total, 2)) for s, n in users.items()]


def cohort_members(shop):
    members = defaultdict(list)
    for u in shop.users:
        if u.registration_date:
            members[month(u.registration_date)].append(u)
    return members


def monthly_spending(shop):
    """Completed revenue by user and month; a month with orders of no known amount has 0."""
    spent = defaultdict(Counter)
    for o in shop.paid:
        if o.order_date and o.user_id is not None:
            spent[o.user_id][month(o.order_date)] += o.total_amount or 0
    return spent


def cohort_report(shop):
    spent, rows = monthly_spending(shop), []
    for start, users in cohort_members(shop).items():
        n = len(users)
        on_day = lambda k: sum(start + k * DAY in shop.active[u.user_id] for u in users)
        in_month = lambda k: sum(later(start, k) in map(month, shop.active[u.user_id]) for u in users)
        revenue = [sum(spent[u.user_id][later(start, k)] for u in users) for k in range(3)]
        payers = [sum(later(start, k) in spent[u.user_id] for u in users) for k in range(3)]
        shares = [rounded(100 * x, n, 1) for x in (on_day(1), on_day(7), on_day(30), in_month(1), in_month(2))]
        rows.append((start, n, *shares, *(rounded(x, n, 2) for x in revenue), *(rounded(100 * x, n, 1) for x in payers)))
    return rows
