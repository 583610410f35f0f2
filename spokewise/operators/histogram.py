"""Equal-width histograms as data.

Bins run from the minimum to the maximum of the values; a constant column is widened by 0.5 on
each side. Every bin is returned, empty ones included, and the last bin is closed on the right.
The two bounds are computed first (one small aggregation whose two scalars reach the driver);
values are then binned with literal bounds and counted with a partial aggregation, so no value
row meets another table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def histogram(values: DataFrame, column: str, bins: int) -> DataFrame:
    """``bin, lower, upper, count`` over the non-null values of ``column``; no rows without values."""
    if bins < 1:
        raise ValueError("bins must be positive")
    spark = values.sparkSession
    v = F.col(column).cast("double")
    lo, hi = values.agg(F.min(v), F.max(v)).first()
    schema = "bin int, lower double, upper double, count bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    near = F.floor((v - F.lit(lo)) / F.lit(width)).cast("int")
    # The division can land beside an edge; the edges as they are returned decide.
    edge = lambda k: F.lit(lo) + k * F.lit(width)
    near = F.when(v >= edge(near + 1), near + 1).when(v < edge(near), near - 1).otherwise(near)
    index = F.least(near, F.lit(bins - 1))
    counts = (
        values.filter(F.col(column).isNotNull())
        .groupBy(index.alias("bin"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    edges = spark.range(bins).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + F.col("id") * F.lit(width)).alias("lower"),
        (F.lit(lo) + (F.col("id") + 1) * F.lit(width)).alias("upper"),
    )
    return (
        edges.join(F.broadcast(counts), "bin", "left")
        .select("bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("long").alias("count"))
        .orderBy("bin")
    )
