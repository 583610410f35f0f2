"""Approximate aggregates for inputs too large for exact distinct counts or quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.plans.common import order_rollup
from spokewise.tables import Tables

# Relative standard deviation of the distinct-count sketch; estimates stay well within 5%.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/10000 of the count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_buyers_by_month(t: Tables, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers per calendar month of order date, from HyperLogLog sketches
    merged across partitions."""
    o = t.orders.filter(F.col("order_date").isNotNull())
    return (
        o.groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("buyers"))
        .orderBy("month")
    )


def approx_order_value_quartiles(t: Tables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact number of orders with lines and estimated quartiles of their net value.

    Orders are valued by rolling their lines up per order with a map-side partial step (0 when
    no line has all terms), then a semi join drops orders that do not exist.
    """
    lines_of_orders = order_rollup(t).join(t.orders.select("order_id"), "order_id", "left_semi")
    value = F.coalesce(F.col("net"), F.lit(0)).cast("double")
    q = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    return lines_of_orders.agg(F.count(F.lit(1)).alias("orders"), q.alias("q")).select(
        "orders", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")
    )


__all__ = ["approx_distinct_buyers_by_month", "approx_order_value_quartiles"]
