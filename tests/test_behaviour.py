"""Repeat purchases, discount depth and staff crossover against brute-force Python versions.

The tables are small and made up for the tests, with repeated rows, null keys, a second order on
the first day and orders exactly on and just past the repeat window.
"""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from spokewise.plans.behaviour import discount_depth_by_brand, repeat_purchase_rate, staff_store_crossover
from spokewise.schema import SCHEMAS
from spokewise.tables import Tables

D0 = date(2017, 1, 10)


def _tables(spark, **rows) -> Tables:
    frames = {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in SCHEMAS}
    return Tables(spark, frames)


def _order(order_id, customer_id, status, day, store_id=1, staff_id=1):
    return (order_id, customer_id, status, day, None, None, store_id, staff_id)


HEADERS = [
    # Customer 1: a second completed order exactly 90 days after the first.
    _order(1, 1, 4, D0),
    _order(2, 1, 4, D0 + timedelta(days=90)),
    # Customer 2: the next completed order is 91 days later; a pending one in between is ignored.
    _order(3, 2, 4, D0),
    _order(4, 2, 1, D0 + timedelta(days=5)),
    _order(5, 2, 4, D0 + timedelta(days=91)),
    # Customer 3: two completed orders on the first day, the first one delivered twice.
    _order(6, 3, 4, date(2017, 2, 1)),
    _order(6, 3, 4, date(2017, 2, 1)),
    _order(7, 3, 4, date(2017, 2, 1)),
    # Customer 4: one order, repeated; no repeat purchase.
    _order(8, 4, 4, date(2017, 2, 28)),
    _order(8, 4, 4, date(2017, 2, 28)),
    # Null customer and null date drop out.
    _order(9, None, 4, D0),
    _order(10, 5, 4, None),
]


def _brute_repeat(headers, within=90):
    done = {(o, c, d) for o, c, s, d, *_ in headers if s == 4 and c is not None and d is not None}
    per_customer: dict[int, list[date]] = {}
    for _, c, d in done:
        per_customer.setdefault(c, []).append(d)
    months: dict[str, list[int]] = {}
    for days in per_customer.values():
        first = min(days)
        early = sum(1 for d in days if d <= first + timedelta(days=within))
        m = months.setdefault(first.strftime("%Y-%m"), [0, 0])
        m[0] += 1
        m[1] += early >= 2
    return sorted((k, n, r) for k, (n, r) in months.items())


def test_repeat_purchase_rate_matches_brute_force(spark):
    t = _tables(spark, order_headers=HEADERS)
    rows = repeat_purchase_rate(t).collect()
    assert [(r["first_order_month"], r["new_customers"], r["repeat_customers"]) for r in rows] == _brute_repeat(
        HEADERS
    )
    assert [(r["first_order_month"], r["repeat_rate_pct"]) for r in rows] == [
        ("2017-01", Decimal("50.0")),
        ("2017-02", Decimal("50.0")),
    ]


def test_crossover_needs_both_stores_known(spark):
    staffs = [
        (1, "Ann", "Lee", None, None, 1, 1, None),
        (2, "Bo", "Ray", None, None, 1, None, None),
        (3, "Cy", "Fox", None, None, 1, 2, None),
    ]
    stores = [(1, "North", None, None, None, None, None, None), (2, "South", None, None, None, None, None, None)]
    headers = [
        _order(1, 1, 4, D0, store_id=1, staff_id=1),
        _order(2, 1, 4, D0, store_id=2, staff_id=1),
        _order(2, 1, 4, D0, store_id=2, staff_id=1),
        _order(3, 1, 4, D0, store_id=None, staff_id=1),
        _order(4, 1, 4, D0, store_id=2, staff_id=2),
        _order(5, 1, 4, D0, store_id=1, staff_id=None),
        _order(6, 1, 4, D0, store_id=1, staff_id=99),
    ]
    t = _tables(spark, staffs=staffs, stores=stores, order_headers=headers)
    rows = {r["staff_id"]: r for r in staff_store_crossover(t).collect()}
    assert set(rows) == {1, 2}
    assert (rows[1]["home_store"], rows[1]["orders_handled"], rows[1]["crossover_orders"]) == ("North", 3, 1)
    assert rows[1]["crossover_pct"] == Decimal("33.3")
    assert (rows[2]["home_store"], rows[2]["orders_handled"], rows[2]["crossover_orders"]) == (None, 1, 0)


def test_discount_depth_shares_and_orders(spark):
    brands = [(1, "Acme"), (2, "Zed")]
    categories = [(1, "Road")]
    products = [(10, "P10", 1, 1, 2017, Decimal("10.00")), (20, "P20", 2, 1, 2017, Decimal("5.00"))]
    headers = [_order(1, 1, 4, D0), _order(2, 1, 1, D0)]
    lines = [
        (1, 1, 10, 3, Decimal("10.00"), Decimal("0.10")),
        (1, 1, 10, 3, Decimal("10.00"), Decimal("0.10")),
        (1, 2, 10, 1, Decimal("10.00"), Decimal("0.20")),
        (2, 1, 10, 1, Decimal("10.00"), Decimal("0.10")),
        (2, 2, 20, 2, Decimal("5.00"), None),
        # An orphan line: its order does not exist.
        (3, 1, 10, 7, Decimal("10.00"), Decimal("0.10")),
    ]
    t = _tables(spark, brands=brands, categories=categories, products=products, order_headers=headers, order_lines=lines)
    got = [
        (r["brand_name"], r["discount_pct"], r["orders"], r["units_sold"], r["net_revenue"], r["unit_share_pct"])
        for r in discount_depth_by_brand(t).collect()
    ]
    assert got == [
        ("Acme", 10, 2, 4, Decimal("36.00"), Decimal("80.0")),
        ("Acme", 20, 1, 1, Decimal("8.00"), Decimal("20.0")),
        ("Zed", None, 1, 2, None, Decimal("100.0")),
    ]
