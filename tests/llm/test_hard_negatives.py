"""Mined negatives against a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokewise.llm import hard_negatives
from spokewise.llm.hard_negatives import mine, upper_bounds

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def _all_pairs(rows, every):
    sound = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, v, label in sound:
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other == label) for i, w, other in sound if i != a)
        for positive, p, _ in [s for s in scored if s[2]][:5]:
            band = [(-s, i) for s, i, same in scored if not same and 50 * -positive <= 100 * -s <= 95 * -positive]
            out += [(a, p, rank, i, -positive, s) for rank, (s, i) in enumerate(band[:3], 1)]
    return sorted(out)


def _rows(n, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 12))
    rows = []
    for k in range(n):
        v = (centres[rng.integers(6)] + 0.7 * rng.normal(size=12)).round(2)
        rows.append((k, (v / 4).tolist(), int(rng.integers(5)), "x"))
    return rows


@pytest.mark.parametrize("block_bytes", [hard_negatives.BLOCK_BYTES, 3000])
def test_equals_all_pairs(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(hard_negatives, "CLUSTERED", 4)
    monkeypatch.setattr(hard_negatives, "LIST_STEP", 16)
    rows = _rows(400, 1)
    copy = rows[17][1]
    rows = [(k, copy if k % 3 == 0 else v, label, x) for k, v, label, x in rows]  # a third of all vectors are one
    rows = [(k, v, 4 if k % 50 else 1, x) if k < 60 else (k, v, label, x) for k, v, label, x in rows]
    rows += [
        (1000, [0.0] * 12, 1, "zeros"), (1001, [0.5, 0.5], 2, "short"), (1050, [], 2, "empty"), (1002, [1.0] * 20, 2, "long"), (1003, None, 1, ""), (1004, [None] * 12, 1, ""),
        (1005, [float("nan")] * 12, 1, ""), (1010, [float("inf")] * 12, 1, ""), (1020, [0.1] * 12, None, ""), (1100, [0.3] * 12, 77, "alone"),
    ]
    found = mine(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 10 == 0).collect()
    expected = _all_pairs(rows, 10)
    assert sorted(map(tuple, found)) == expected and len(expected) > 300


def test_no_rows(spark):
    table = spark.createDataFrame(_rows(20, 2), SCHEMA)
    assert mine(table.limit(0), F.lit(True)).count() == 0
    assert mine(table, F.col("vec_id") < 0).count() == 0


def test_bounds_hold():
    rng = np.random.default_rng(3)
    for spread in (0.01, 0.5, 5.0):
        members = rng.normal(size=8) + spread * rng.normal(size=(20, 8))
        candidates = rng.normal(size=(500, 8)) * rng.exponential(size=(500, 1))
        units = members / np.linalg.norm(members, axis=1, keepdims=True)
        assert (upper_bounds(members, candidates) >= (units @ candidates.T).max(axis=0)).all()
