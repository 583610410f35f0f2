"""Basket rules, reorders and the daily backlog against plain Python over made-up orders."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest

from spokewise.plans.baskets import basket_rules_job, baskets, frequent_sets
from spokewise.plans.replenishment import replenishment_job
from spokewise.plans.shipping import fulfilment_backlog
from spokewise.schema import SCHEMAS
from spokewise.tables import Tables

DAY = date(2018, 3, 1)


@pytest.fixture(scope="module")
def rows():
    """Orders with repeated rows, nulls in every column but the keys, and dates out of order; products 1 and 2 go together."""
    rng = random.Random(8)
    maybe = lambda value, chance=0.9: value if rng.random() < chance else None
    orders, lines = [], []
    for k in range(400):
        day = DAY + timedelta(days=rng.randrange(150))
        orders.append((k, 1, maybe(rng.choice([1, 3, 4, 4, 4])), maybe(day), maybe(day + timedelta(days=3)), maybe(day + timedelta(days=rng.randrange(-1, 8)), 0.7), maybe(rng.randrange(1, 5)), 1))
        bought = [1, 2] if rng.random() < 0.5 else []
        for item, product in enumerate(bought + [maybe(rng.randrange(1, 9)) for _ in range(rng.randrange(4))]):
            lines.append((k, item, product, maybe(rng.randrange(1, 4)), Decimal(1), Decimal(0)))
    lines.append((999, 1, 1, 5, Decimal(1), Decimal(0)))  # its order is missing
    stocks = [(store, product, maybe(rng.choice([-1, 0, 2, 4, 5, 30, 90]))) for store in range(1, 7) for product in range(1, 12)]
    again = lambda table: table + rng.sample(table, 30)
    return {"order_headers": again(orders), "order_lines": again(lines), "stocks": again(stocks)}


@pytest.fixture(scope="module")
def shop(spark, rows):
    return Tables(spark, {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in SCHEMAS})


def test_basket_rules(shop, rows):
    completed = {o[0] for o in rows["order_headers"] if o[2] == 4}
    held = defaultdict(set)
    for order, _, product, *_ in rows["order_lines"]:
        if order in completed and product is not None:
            held[order].add(product)
    counts = Counter(s for items in held.values() for n in range(1, len(items) + 1) for s in itertools.combinations(sorted(items), n))
    total, expected = len(held), {}
    for items, n in counts.items():
        for k in range(len(items) if len(items) > 1 else 0):
            rest = items[:k] + items[k + 1 :]
            expected[rest, items[k]] = (n, n / total, n / counts[rest], n / counts[rest] / (counts[(items[k],)] / total))
    found = {(tuple(r.antecedent), r.consequent): tuple(r)[2:] for r in basket_rules_job(shop).collect()}
    assert found.keys() == expected.keys() and max(len(a) for a, _ in found) > 2
    assert all(found[k] == pytest.approx(expected[k]) for k in found)
    # At a tenth of all baskets, exactly that number is enough.
    for per_mille in (100, 250):
        _, sets = frequent_sets(baskets(shop), per_mille)
        assert {tuple(r["items"]): r["baskets"] for r in sets.collect()} == {s: n for s, n in counts.items() if 1000 * n >= per_mille * total}


def test_replenishment(spark, shop, rows, tmp_path):
    orders = {o[0]: o for o in rows["order_headers"]}
    last = max(o[3] for o in orders.values() if o[3])
    demand = Counter()
    for order, _, product, quantity, *_ in set(rows["order_lines"]):
        o = orders.get(order)
        if o and o[3] and o[6] and o[3] > last - timedelta(days=90) and product and quantity:
            demand[o[6], product] += quantity
    needed, spare, expected = Counter(), Counter(), {}
    for store, product, quantity in set(rows["stocks"]):
        if quantity is not None:
            over = max(quantity, 0) - demand[store, product]
            spare[product, store] = max(over, 0)
            if quantity < 5:
                needed[product, store] = max(-over, 0)
                expected[store, product] = (max(quantity, 0), demand[store, product], max(-over, 0))
    found = {(r.store_id, r.product_id): r for r in replenishment_job(shop, str(tmp_path)).collect()}
    assert {k: (r.on_hand, r.demand, r.needed) for k, r in found.items()} == expected
    assert all(0 <= r.transfer_in <= r.needed and r.purchase == r.needed - r.transfer_in for r in found.values())
    given, taken = Counter(), Counter()
    for r in spark.read.parquet(f"{tmp_path}/transfers").collect():
        assert r.units > 0 and r.from_store != r.to_store
        given[r.product_id, r.from_store] += r.units
        taken[r.to_store, r.product_id] += r.units
    assert all(units <= spare[k] for k, units in given.items())
    assert taken == Counter({k: r.transfer_in for k, r in found.items() if r.transfer_in})
    sums = []
    for product in range(1, 12):
        of = lambda table: sum(n for (p, _), n in table.items() if p == product)
        sums.append((min(of(needed), of(spare)), sum(n for (_, p), n in taken.items() if p == product)))
    assert all(a == b for a, b in sums) and sum(a for a, _ in sums) > 0


def test_backlog(shop, rows):
    orders = {o for o in rows["order_headers"] if o[6] is not None and o[3] is not None and o[2] != 3}
    first, last = min(o[3] for o in orders), max(o[3] for o in orders)
    expected = []
    for store in {o[6] for o in orders}:
        own = [o[3:6] for o in orders if o[6] == store]
        for day in (first + timedelta(days=k) for k in range((last - first).days + 1)):
            unshipped = [o for o in own if o[0] <= day and (o[2] is None or o[2] > day)]
            late = sum(o[1] is not None and o[1] < day for o in unshipped)
            expected.append((store, day, sum(o[0] == day for o in own), sum(o[2] == day for o in own), len(unshipped), late))
    assert sorted(map(tuple, fulfilment_backlog(shop).collect())) == sorted(expected)


def test_no_orders(spark, tmp_path):
    nothing = Tables(spark, {name: spark.createDataFrame([], SCHEMAS[name]) for name in SCHEMAS})
    assert fulfilment_backlog(nothing).count() == 0
    assert basket_rules_job(nothing).count() == 0
    assert replenishment_job(nothing, str(tmp_path)).count() == 0
