"""Data-quality audits and profiles of the raw extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.measures import net, status_label
from spokewise.operators.describe import date_days, describe, numeric
from spokewise.schema import FOREIGN_KEYS, NOT_NULL, PRIMARY_KEYS, TABLE_NAMES, WIDTHS
from spokewise.tables import Tables

CHECK_NAMES = (
    "Orphan order_items",
    "Staffs without valid store",
    "Products without valid brand",
    "Delayed shipments",
    "Orders not yet shipped",
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _check(name: str, counted: DataFrame) -> DataFrame:
    return counted.agg(F.count(F.lit(1)).alias("issues")).select(F.lit(name).alias("check_name"), "issues")


def integrity_checks(t: Tables) -> DataFrame:
    """Five rows of ``check_name, issues``, zeros included, repeated rows counted once.

    Orphan lines, staff whose store is null or unknown, products whose brand is null or unknown,
    orders shipped strictly after their required date, and orders not yet shipped. The anti joins
    keep rows with a null key, which counts a missing reference as an issue.
    """
    stores = t.dim("stores", t.clean("stores").select("store_id"))
    brands = t.dim("brands", t.clean("brands").select("brand_id"))
    orphans = t.lines.join(t.orders.select("order_id"), "order_id", "left_anti")
    staff = t.clean("staffs").join(stores, "store_id", "left_anti")
    products = t.clean("products").join(brands, "brand_id", "left_anti")
    orders = t.orders.agg(
        F.count_if(F.col("shipped_date") > F.col("required_date")).alias("late"),
        F.count_if(F.col("shipped_date").isNull()).alias("unshipped"),
    )
    late = orders.select(F.lit(CHECK_NAMES[3]).alias("check_name"), F.col("late").alias("issues"))
    unshipped = orders.select(F.lit(CHECK_NAMES[4]).alias("check_name"), F.col("unshipped").alias("issues"))
    return _union(
        [
            _check(CHECK_NAMES[0], orphans),
            _check(CHECK_NAMES[1], staff),
            _check(CHECK_NAMES[2], products),
            late,
            unshipped,
        ]
    )


def _rows(table: str, kind: str, columns: str, violations) -> object:
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(kind).alias("constraint_type"),
        F.lit(columns).alias("columns"),
        violations.cast("long").alias("violations"),
    )


def constraint_audit(t: Tables) -> DataFrame:
    """Every declared key, reference, not-null and width rule with its violating raw rows.

    Per table, one aggregation computes its primary-key, not-null and width counts together; each
    reference is one anti join of the child's non-null values against the parent's keys.
    """
    frames = []
    for table in TABLE_NAMES:
        raw = t.raw(table)
        keys = PRIMARY_KEYS[table]
        checks = [
            _rows(
                table,
                "PRIMARY KEY",
                ",".join(keys),
                F.count(F.lit(1)) - F.countDistinct(*[F.col(k) for k in keys]),
            )
        ]
        for tbl, col in NOT_NULL:
            if tbl == table:
                checks.append(_rows(table, "NOT NULL", col, F.count_if(F.col(col).isNull())))
        for col, width in WIDTHS.get(table, {}).items():
            checks.append(_rows(table, "WIDTH", col, F.count_if(F.char_length(col) > width)))
        frames.append(raw.agg(F.array(*checks).alias("r")).select(F.inline("r")))
    for child, col, parent, pcol in FOREIGN_KEYS:
        parent_keys = t.dim(parent, t.raw(parent).select(F.col(pcol).alias(col)).distinct())
        orphan = t.raw(child).filter(F.col(col).isNotNull()).join(parent_keys, col, "left_anti")
        frames.append(
            orphan.agg(F.count(F.lit(1)).alias("violations")).select(
                F.lit(child).alias("table_name"),
                F.lit("FOREIGN KEY").alias("constraint_type"),
                F.lit(col).alias("columns"),
                "violations",
            )
        )
    return _union(frames)


def table_profile(t: Tables) -> DataFrame:
    """Per raw table: rows as read, number of columns and null cells over all columns."""
    frames = []
    for table in TABLE_NAMES:
        raw = t.raw(table)
        nulls = reduce(lambda a, b: a + b, [F.count_if(F.col(c).isNull()) for c in raw.columns])
        frames.append(
            raw.agg(F.count(F.lit(1)).alias("row_count"), nulls.cast("long").alias("null_cells")).select(
                F.lit(table).alias("table_name"),
                "row_count",
                F.lit(len(raw.columns)).cast("int").alias("column_count"),
                "null_cells",
            )
        )
    return _union(frames)


ORDER_MEASURES = ("order_id", "customer_id", "order_status", "store_id", "staff_id")
ORDER_DATES = ("order_date", "required_date", "shipped_date")
LINE_MEASURES = ("order_id", "item_id", "product_id", "quantity", "list_price", "discount")


def describe_orders(t: Tables, exact: bool = True) -> DataFrame:
    """Summary statistics of each numeric and date column of the raw order headers.

    Dates are measured in days since 1970-01-01 and get no standard deviation. ``exact=False``
    reports approximate quartiles for inputs too large for exact ones.
    """
    measures = [numeric(c) for c in ORDER_MEASURES] + [date_days(c) for c in ORDER_DATES]
    return describe(t.raw("order_headers"), measures, exact=exact)


def describe_order_items(t: Tables, exact: bool = True) -> DataFrame:
    """Summary statistics of each numeric column of the raw order lines and their revenue."""
    lines = t.raw("order_lines").withColumn("revenue", net())
    measures = [numeric(c) for c in LINE_MEASURES] + [numeric("revenue")]
    return describe(lines, measures, exact=exact)


def approx_describe_order_lines(t: Tables) -> DataFrame:
    """Order-line statistics with approximate quartiles (rank error far below 1% of the count)."""
    return describe_order_items(t, exact=False)


def status_distribution(t: Tables) -> DataFrame:
    """Orders per status label, most frequent first; unknown codes keep their digits, nulls drop."""
    o = t.orders.filter(F.col("order_status").isNotNull())
    label = F.coalesce(status_label("order_status"), F.col("order_status").cast("string"))
    return o.groupBy(label.alias("status")).agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"))


def order_date_range(t: Tables) -> DataFrame:
    """Earliest and latest order date over orders of every status."""
    return t.raw("order_headers").agg(
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date")
    )


__all__ = [
    "approx_describe_order_lines",
    "constraint_audit",
    "describe_order_items",
    "describe_orders",
    "integrity_checks",
    "order_date_range",
    "status_distribution",
    "table_profile",
]
