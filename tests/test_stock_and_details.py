"""Stock rows and order details against rows worked out by hand.

The shop below is made up: repeated rows, null keys and quantities, and ids that match nothing.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from spokewise.plans.inventory import low_stock
from spokewise.plans.reports import stock_levels
from spokewise.plans.views import vw_inventory_health, vw_order_details
from spokewise.schema import SCHEMAS
from spokewise.tables import Tables

D = Decimal
ROWS = {
    "brands": [(1, "Volt"), (2, "Rapid")],
    "categories": [(1, "Road"), (2, "Kids")],
    "stores": [(1, "North", None, None, None, "Erie", "PA", 1), (2, "South", None, None, None, None, None, None)],
    "staffs": [(1, "Ann", "Lee", None, None, 1, 1, 0), (2, "Bo", None, None, None, 1, 2, 1)],
    "products": [
        (10, "R1", 1, 1, 2018, D("100.00")), (11, "K1", 2, 2, 2018, None), (12, "no brand", None, 1, 2018, D("5.00")), (13, "lost category", 1, 9, 2018, D("5.00")),
    ],
    "stocks": [
        (1, 10, 0), (1, 11, 4), (1, 11, 4), (2, 10, -1), (2, 11, None), (1, 12, 3), (2, 13, 3), (9, 10, 1), (None, 10, 1),
    ],
    "customers": [(1, "Cy", "Poe", None, None, None, None, "TX", None)] * 2 + [(2, None, "Roe", None, None, None, None, None, None)],
    "order_headers": [
        (1, 1, 4, date(2018, 1, 1), date(2018, 1, 3), date(2018, 1, 4), 1, 1),
        (1, 1, 4, date(2018, 1, 1), date(2018, 1, 3), date(2018, 1, 4), 1, 1),
        (2, 2, 9, None, None, date(2018, 1, 4), 2, 2),
        (3, 1, None, date(2018, 2, 1), date(2018, 2, 3), None, 1, 1),
        (4, None, 4, date(2018, 2, 1), None, None, 1, 1),  # no customer
        (5, 7, 4, date(2018, 2, 1), None, None, 1, 1),  # unknown customer
    ],
    "order_lines": [
        (1, 1, 10, 2, D("100.00"), D("0.05")), (1, 1, 10, 2, D("100.00"), D("0.05")), (1, 2, 11, 1, D("0.90"), D("0.05")),
        (2, 1, 10, None, D("1.00"), D("0.00")), (3, 1, 11, 1, D("1.10"), D("0.05")), (3, 2, 12, 1, D("1.00"), D("0.00")),
        (4, 1, 10, 1, D("1.00"), D("0.00")), (5, 1, 10, 1, D("1.00"), D("0.00")), (6, 1, 10, 1, D("1.00"), D("0.00")),
    ],
}


@pytest.fixture(scope="module")
def shop(spark):
    return Tables(spark, {name: spark.createDataFrame(ROWS[name], SCHEMAS[name]) for name in SCHEMAS})


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_stock_levels(shop):
    found = stock_levels(shop).collect()
    assert _sorted(found) == _sorted([
        ("North", "R1", "Road", "Volt", 0, "Out of Stock"),
        ("North", "K1", "Kids", "Rapid", 4, "Critical"),
        ("South", "R1", "Road", "Volt", -1, "Critical"),
        ("South", "K1", "Kids", "Rapid", None, "Adequate"),
    ])
    assert [r.quantity for r in found if r.quantity is not None] == [-1, 0, 4]


def test_inventory_health(shop):
    assert _sorted(vw_inventory_health(shop).collect()) == _sorted([
        ("North", "R1", "Volt", "Road", 0, "Out of Stock"),
        ("North", "K1", "Rapid", "Kids", 4, "Critical"),
        ("South", "R1", "Volt", "Road", -1, "Critical"),
        ("South", "K1", "Rapid", "Kids", None, "Adequate"),
    ])


def test_low_stock_counts_rows_before_the_cut(shop):
    # Brands play no part here, so the product without one counts.
    found = [tuple(r) for r in low_stock(shop, n=3).collect()]
    assert found == [("South", "R1", "Road", -1, 4), ("North", "R1", "Road", 0, 4), ("North", "no brand", "Road", 3, 4)]
    assert low_stock(shop, below=-5).collect() == []


def test_order_details(shop):
    late = (date(2018, 1, 1), date(2018, 1, 3), date(2018, 1, 4), "Completed", "Delayed", "Cy Poe", "TX", "North", "PA", "Ann Lee")
    assert _sorted(vw_order_details(shop).collect()) == _sorted([
        (1, *late, "R1", "Volt", "Road", 2, D("100.00"), D("0.05"), D("190.00")),
        (1, *late, "K1", "Rapid", "Kids", 1, D("0.90"), D("0.05"), D("0.86")),  # 0.855
        (2, None, None, date(2018, 1, 4), None, "On Time", None, None, "South", None, None, "R1", "Volt", "Road", None, D("1.00"), D("0.00"), None),
        (3, date(2018, 2, 1), date(2018, 2, 3), None, None, "Not Shipped", "Cy Poe", "TX", "North", "PA", "Ann Lee", "K1", "Rapid", "Kids", 1, D("1.10"), D("0.05"), D("1.05")),  # 1.045
    ])
