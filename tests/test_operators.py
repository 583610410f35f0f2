"""Histogram and exact quartiles against brute-force versions.

The inputs are small tables made up for the tests, with repeats, nulls and edge cases.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spokewise.operators.describe import describe, numeric
from spokewise.operators.histogram import histogram


def test_histogram_keeps_empty_bins_and_closes_the_last(spark):
    df = spark.createDataFrame([(v,) for v in [1, 1, 2, 5, 10, None]], "v int")
    rows = histogram(df, "v", 3).collect()
    assert [r["bin"] for r in rows] == [0, 1, 2]
    assert [r["count"] for r in rows] == [3, 1, 1]
    assert rows[0]["lower"] == 1.0 and rows[2]["upper"] == 10.0


def test_histogram_widens_a_constant_column(spark):
    df = spark.createDataFrame([(4,), (4,)], "v int")
    rows = histogram(df, "v", 4).collect()
    assert rows[0]["lower"] == 3.5 and rows[-1]["upper"] == 4.5
    assert sum(r["count"] for r in rows) == 2


def test_histogram_of_nothing_is_empty(spark):
    df = spark.createDataFrame([(None,)], "v int")
    assert histogram(df, "v", 5).count() == 0


@pytest.mark.parametrize("buckets", [1024, 3])
def test_exact_quartiles_match_numpy(spark, monkeypatch, buckets):
    """Few buckets take many passes; values are repeated, close together, far apart, huge or alone."""
    monkeypatch.setattr("spokewise.operators.describe.BUCKETS", buckets)
    rng = np.random.default_rng(7)
    columns = {
        "mixed": np.concatenate([rng.integers(0, 40, 3000), rng.normal(100, 30, 2000).round(2)]),
        "repeated": np.concatenate([np.full(3000, 2.0), rng.choice([0.0, 0.05, 0.1, 0.2], 1999), [7.5]]),
        "outliers": np.concatenate([rng.normal(size=4998), [-1e12, 1e12]]),
        "huge": rng.choice([-1.7e308, 1.7e308, 1.0], 5000),
        "sparse": np.where(np.arange(5000) % 1000 == 1, np.arange(5000), np.nan),
        "one": np.where(np.arange(5000) == 77, 3.0, np.nan),
    }
    columns["odd"] = np.where(columns["sparse"] == 1, np.inf, columns["mixed"])
    df = spark.createDataFrame(pd.DataFrame(columns)).repartition(6)
    found = describe(df, [numeric(c) for c in columns]).collect()
    for row, (name, values) in zip(found, columns.items()):
        x = values[np.isfinite(values)]
        assert (row["column_name"], row["count"], row["min"], row["max"]) == (name, len(x), x.min(), x.max())
        if name != "huge":  # numpy overflows between the two ends
            assert [row["p25"], row["p50"], row["p75"]] == pytest.approx(np.quantile(x, [0.25, 0.5, 0.75]).tolist(), rel=1e-12, abs=1e-12)
            assert row["std"] is None if len(x) < 2 else row["std"] == pytest.approx(x.std(ddof=1))


def test_describe_of_an_empty_column_is_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "v double")
    row = describe(df, [numeric("v")]).first()
    assert row["count"] == 0 and row["mean"] is None and row["p50"] is None


def test_values_on_a_bin_edge_start_the_next_bin(spark):
    days = spark.createDataFrame([(k,) for k in range(1, 46)], "days int")
    rows = histogram(days, "days", 20).collect()
    for r in rows:
        last = r.bin == 19
        assert r["count"] == sum(r.lower <= k < r.upper or (last and k == 45) for k in range(1, 46))
