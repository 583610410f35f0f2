"""Summary statistics of numeric and date columns, with exact or approximate quartiles.

``describe`` returns one row per column: ``count, mean, std, min, p25, p50, p75, max`` over the
non-null values. Count, mean, sample deviation, minimum and maximum come from one aggregation.

Exact quartiles are interpolated between the order statistics at position ``q x (count - 1)``.
They are found by repeated histograms, without sorting or gathering a column. The first one divides a column's
range into ``BUCKETS`` equal parts and takes each part's count, minimum and maximum. The counts tell which
part holds a wanted rank, and the next pass divides only that part, from its own minimum to its maximum. A
rank is settled when it is its part's first or last one, or when the part holds a single value.

Every pass divides what is left by ``BUCKETS``, so two or three are enough for most columns; all columns
and ranks share them. Only bucket counts reach the driver, at most ``BUCKETS`` for each rank.
The approximate mode needs no histogram and reports ``percentile_approx`` values directly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUARTILES = (0.25, 0.5, 0.75)
DEFAULT_ACCURACY = 10_000
BUCKETS = 1024

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("std", T.DoubleType()),
        T.StructField("min", T.DoubleType()),
        T.StructField("p25", T.DoubleType()),
        T.StructField("p50", T.DoubleType()),
        T.StructField("p75", T.DoubleType()),
        T.StructField("max", T.DoubleType()),
    ]
)


@dataclass(frozen=True)
class Measure:
    """A column to describe: its output name, a numeric expression and whether it is a date."""

    name: str
    expr: Column
    is_date: bool = False


def numeric(name: str) -> Measure:
    return Measure(name, F.col(name).cast("double"))


def date_days(name: str) -> Measure:
    """A date column measured in days since 1970-01-01."""
    return Measure(name, F.unix_date(F.col(name)).cast("double"), is_date=True)


@dataclass
class _Range:
    """A stretch of a measure's values that holds wanted ranks; ``below`` values are smaller than ``low``."""

    measure: int
    low: float
    high: float
    below: int
    ranks: list[int]


def describe(df: DataFrame, measures: list[Measure], exact: bool = True, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Summary statistics of ``measures`` over ``df``; see the module docstring.

    NaN and infinite values are left out like nulls.
    """
    spark = df.sparkSession
    values = df.select(*[F.when(F.abs(m.expr) < float("inf"), m.expr).alias(f"m{i}") for i, m in enumerate(measures)])
    aggs = []
    for i, m in enumerate(measures):
        c = F.col(f"m{i}")
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.avg(c).alias(f"mean{i}"),
            F.stddev_samp(c).alias(f"std{i}"),
            F.min(c).alias(f"min{i}"),
            F.max(c).alias(f"max{i}"),
        ]
        if not exact:
            aggs.append(F.percentile_approx(c, list(QUARTILES), accuracy).alias(f"pa{i}"))
    first = values.agg(*aggs).first()

    positions = {i: [q * (first[f"n{i}"] - 1) for q in QUARTILES] for i in range(len(measures)) if first[f"n{i}"]}
    found = {}
    if exact:
        ranks = {i: sorted({r for p in own for r in (math.floor(p), math.ceil(p))}) for i, own in positions.items()}
        found = _order_statistics(values, [_Range(i, first[f"min{i}"], first[f"max{i}"], 0, own) for i, own in ranks.items()])
    rows = []
    for i, m in enumerate(measures):
        if i not in positions:
            rows.append((m.name, 0, None, None, None, None, None, None, None))
            continue
        if exact:
            ends = [(found[i, math.floor(p)], found[i, math.ceil(p)], p % 1) for p in positions[i]]
            quartiles = [low + part * (high - low) for low, high, part in ends]
        else:
            quartiles = [float(v) for v in first[f"pa{i}"]]
        std = None if m.is_date else first[f"std{i}"]
        rows.append((m.name, first[f"n{i}"], first[f"mean{i}"], std, first[f"min{i}"], *quartiles, first[f"max{i}"]))
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def _order_statistics(values: DataFrame, ranges: list[_Range]) -> dict[tuple[int, int], float]:
    """The value at each wanted rank, counted from 0, by (measure, rank)."""
    found: dict[tuple[int, int], float] = {}
    while ranges:
        narrower = []
        for r, buckets in zip(ranges, _histograms(values, ranges)):
            below = r.below
            for count, low, high in buckets:
                inside = [k for k in r.ranks if below <= k < below + count]
                ends = {below: low, below + count - 1: high}
                found |= {(r.measure, k): ends.get(k, low) for k in inside if k in ends or low == high}
                left = [k for k in inside if (r.measure, k) not in found]
                if left:
                    narrower.append(_Range(r.measure, low, high, below, left))
                below += count
        ranges = narrower
    return found


def _histograms(values: DataFrame, ranges: list[_Range]) -> list[list[tuple[int, float, float]]]:
    """For each range its buckets in order, as (count, lowest value, highest value); one pass for all."""
    size = len(ranges) * BUCKETS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, lows, highs = np.zeros(size, np.int64), np.full(size, np.inf), np.full(size, -np.inf)
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            for k, r in enumerate(ranges):
                x = columns[place[r.measure]]
                x = x[(x >= r.low) & (x <= r.high)]
                # Halves keep the width finite; a range of one value has one bucket.
                part = (x / 2 - r.low / 2) / ((r.high / 2 - r.low / 2) or 1)
                key = k * buckets + np.minimum(part * buckets, buckets - 1).astype(np.int64)
                counts += np.bincount(key, minlength=size)
                np.minimum.at(lows, key, x)
                np.maximum.at(highs, key, x)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(c[some]) for c in (np.arange(size), counts, lows, highs)], ["key", "n", "low", "high"])

    buckets, used = BUCKETS, sorted({r.measure for r in ranges})
    place = {measure: k for k, measure in enumerate(used)}
    parts = values.select(*(f"m{measure}" for measure in used)).mapInArrow(run, "key long, n long, low double, high double")
    found = parts.groupBy("key").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
    out: list[list[tuple[int, float, float]]] = [[] for _ in ranges]
    for r in sorted(found.collect()):
        out[r.key // BUCKETS].append((r.n, r.low, r.high))
    return out
