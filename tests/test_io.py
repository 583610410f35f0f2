"""Round trips and reruns of the sources and sinks: CSV, catalog tables, merges and exports."""

from __future__ import annotations

import os
import random
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spokewise.operators.merge import merge_into, read_table, write_version
from spokewise.sources.catalog import create_typed_tables, table_row_counts
from spokewise.sources.raw_load import raw_extract_load
from spokewise.tables import read_tables


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"spokewise-{prefix}-")


def test_merge_upserts_keeps_nulls_and_is_idempotent(spark):
    root = os.path.join(_fresh("merge"), "lines")
    schema = "order_id long, item_id long, quantity int"
    write_version(spark.createDataFrame([(1, 1, 5), (2, 1, 3)], schema), root)
    batch = spark.createDataFrame([(1, 1, None), (1, 1, None), (3, 1, 2)], schema)
    first = sorted(map(tuple, merge_into(spark, root, batch, ["order_id", "item_id"]).collect()))
    assert first == [(1, 1, None), (2, 1, 3), (3, 1, 2)]
    again = sorted(map(tuple, merge_into(spark, root, batch, ["order_id", "item_id"]).collect()))
    assert again == first
    os.makedirs(os.path.join(root, "v00000009"))  # an uncommitted attempt is never read
    assert sorted(map(tuple, read_table(spark, root).collect())) == first


def test_typed_tables_are_created_once(spark, odd_dir):
    t = read_tables(spark, odd_dir)
    location = _fresh("db")
    create_typed_tables(t, "spokewise_test_db", location)
    create_typed_tables(t, "spokewise_test_db", location)
    counts = {r["table_name"]: r["row_count"] for r in table_row_counts(spark, "spokewise_test_db").collect()}
    assert counts["order_lines"] == t.raw("order_lines").distinct().count()
    assert spark.table("spokewise_test_db.order_headers").schema["order_status"].dataType.simpleString() == "tinyint"


def test_raw_load_rerun_leaves_the_same_tables(spark, odd_dir):
    t = read_tables(spark, odd_dir)
    out = _fresh("raw")
    first = sorted(map(tuple, raw_extract_load(t, out).collect()))
    second = sorted(map(tuple, raw_extract_load(t, out).collect()))
    assert first == second
    for row in first:
        assert row[1] - row[2] - row[3] == row[4]
    rules = spark.read.parquet(f"{out}/quarantine/order_lines").select("rule").distinct().collect()
    assert all(r["rule"] for r in rules)


def test_raw_load_quarantines_each_row_without_a_key(spark, small_dir):
    t = read_tables(spark, small_dir)
    # Made-up orders: two different ones without an id, one of them sent twice.
    odd = t.raw("order_headers").limit(1).withColumn("order_id", F.lit(None).cast("long"))
    odd = odd.crossJoin(spark.createDataFrame([(1,), (4,), (4,)], "s tinyint")).withColumn("order_status", F.col("s"))
    t.frames["order_headers"] = t.raw("order_headers").unionByName(odd.drop("s"))
    out = _fresh("raw")
    counts = {r["table_name"]: r for r in raw_extract_load(t, out).collect()}
    assert spark.read.parquet(f"{out}/quarantine/order_headers").where("order_id is null").count() == 2
    row = counts["order_headers"]
    assert row["rows_read"] - row["duplicates_dropped"] - row["rows_quarantined"] == row["rows_written"]


def sales_with_dates(t):
    from spokewise.functions.measures import money_sum
    from spokewise.plans.sales import completed_sales

    return completed_sales(t).filter(F.col("order_date").isNotNull()).agg(money_sum("revenue")).first()[0]
