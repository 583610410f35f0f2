"""Physical-plan checks: no Python UDF in the reports, dimensions broadcast, filters and column
pruning reach the scans, and order lines are combined on the map side before every shuffle."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spokewise.plans import behaviour, extracts, inventory, reports, sales, shipping, views
from spokewise.schema import SCHEMAS
from spokewise.sources.catalog import catalog_tables, create_typed_tables
from spokewise.tables import FILE_PART_BYTES, FILE_PART_CONF, Tables, read_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [reports.revenue_by_store, reports.revenue_by_brand, reports.category_revenue, sales.completed_store_revenue,
     extracts.bi_product],
)
def test_reports_stay_in_the_jvm_and_broadcast_dimensions(spark, small_dir, build):
    plan = _plan(build(read_tables(spark, small_dir)))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "CartesianProduct" not in plan


def _exchange_inputs(df) -> list[str]:
    """For each shuffle exchange of a plan, the name of the operator feeding it."""
    plan = df._jdf.queryExecution().executedPlan()
    out = []

    def walk(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return walk(node.initialPlan())
        children = node.children()
        kids = [children.apply(i) for i in range(children.size())]
        if node.nodeName() == "Exchange" and node.outputPartitioning().toString().startswith("hashpartitioning"):
            out.append(kids[0].nodeName())
        for k in kids:
            walk(k)

    walk(plan)
    return out


@pytest.mark.parametrize("build", [reports.revenue_by_store, reports.revenue_by_brand, sales.completed_store_revenue])
def test_lines_are_combined_before_every_shuffle(spark, small_dir, build):
    df = build(read_tables(spark, small_dir))
    plan = _plan(df)
    assert plan.count("order_lines.parquet") == 1
    assert "REPARTITION_BY_COL" not in plan
    # Every hash exchange is fed by a partial aggregate, so repeated rows, large orders and hot
    # groups are reduced per map task before they move.
    assert _exchange_inputs(df) and all(name == "HashAggregate" for name in _exchange_inputs(df))


def test_completed_filter_and_pruning_reach_the_order_scan(spark, small_dir):
    plan = _plan(sales.completed_brand_revenue(read_tables(spark, small_dir)))
    scan = [l for l in plan.splitlines() if "order_headers.parquet" in l][0]
    assert "EqualTo(order_status,4)" in scan
    assert "required_date" not in scan


@pytest.mark.parametrize("build", [behaviour.repeat_purchase_rate, behaviour.staff_store_crossover])
def test_order_headers_are_combined_before_every_shuffle(spark, small_dir, build):
    # A customer or employee with a large share of all orders moves one row per map task.
    df = build(read_tables(spark, small_dir))
    inputs = _exchange_inputs(df)
    assert inputs and all(name == "HashAggregate" for name in inputs)


def test_late_orders_are_filtered_at_the_scan(spark, small_dir):
    for build in (shipping.delay_summary, shipping.delays_by_store):
        plan = _plan(build(read_tables(spark, small_dir)))
        scan = [l for l in plan.splitlines() if "order_headers.parquet" in l][0]
        assert "IsNotNull(shipped_date)" in scan and "IsNotNull(required_date)" in scan


def _shuffled_joins(df, key: str) -> list[list[str]]:
    """For each sort-merge join on ``key``, what lies under the sorts of its two sides."""
    out = []

    def walk(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return walk(node.initialPlan())
        kids = [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "SortMergeJoin" and key in node.leftKeys().toString():
            out.append([k.children().apply(0).nodeName() for k in kids])
        for k in kids:
            walk(k)

    walk(df._jdf.queryExecution().executedPlan())
    return out


@pytest.mark.parametrize(
    "build, key",
    [
        (sales.completed_sales, "customer_id"),
        (sales.completed_store_revenue, "customer_id"),
        (reports.shipment_exceptions, "customer_id"),
        (shipping.bi_delayed_shipments, "customer_id"),
        (views.vw_order_details, "customer_id"),
        (sales.category_profitability, "order_id"),
    ],
)
def test_joins_on_hot_keys_can_be_split(spark, small_dir, build, key):
    # Adaptive execution splits a join only if both sides come straight from a shuffle.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spokewise.broadcastMaxBytes": "0"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joins = _shuffled_joins(build(read_tables(spark, small_dir)), key)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert joins and all(side == "Exchange" for join in joins for side in join)


@pytest.mark.parametrize("build", [sales.completed_sales, sales.sales_master, views.vw_order_details])
def test_names_of_small_tables_are_not_shuffled(spark, small_dir, build):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = _shuffled_columns(build(read_tables(spark, small_dir)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "order_id" in shuffled
    assert not shuffled & {"product_name", "brand_name", "category_name", "store_name", "staff_name"}


def _shuffled_columns(df) -> set[str]:
    out = set()

    def walk(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return walk(node.initialPlan())
        if node.nodeName() == "Exchange":
            out.update(node.output().apply(i).name() for i in range(node.output().size()))
        for i in range(node.children().size()):
            walk(node.children().apply(i))

    walk(df._jdf.queryExecution().executedPlan())
    return out


def test_low_stock_gathers_no_detail_rows(spark, small_dir):
    # Single-partition exchanges carry partial counts only; the lowest rows are picked in every task first.
    plan = _plan(inventory.low_stock(read_tables(spark, small_dir)))
    assert "Window" not in plan and "TakeOrderedAndProject" in plan


def test_stored_tables_are_not_searched_for_repeats_again(spark, tmp_path):
    # The lines of the second order are made up to come twice.
    rows = {"order_lines": [(1, 1, 1, 2, Decimal(5), Decimal(0))] + 2 * [(2, 1, 1, None, Decimal(7), None)]}
    t = Tables(spark, {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in SCHEMAS})
    assert sorted(map(tuple, t.lines.collect())) == sorted(set(rows["order_lines"]))
    create_typed_tables(t, "no_repeats", str(tmp_path / "no_repeats"))
    lines = catalog_tables(spark, "no_repeats").lines
    assert "Aggregate" not in _plan(lines) and lines.count() == 2


def test_removing_repeats_keeps_no_flags(spark, small_dir):
    t = read_tables(spark, small_dir)
    for rows in (t.lines, t.orders, t.stocks):
        assert "valueSet" not in _shuffled_columns(rows)


@pytest.mark.parametrize("build", [sales.completed_sales, sales.category_profitability, extracts.bi_brand])
def test_lines_are_shuffled_before_amounts_are_added(spark, small_dir, build):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "list_price" in (shuffled := _shuffled_columns(build(read_tables(spark, small_dir))))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert not shuffled & {"revenue", "net", "gross"}


def test_tasks_read_small_parts_of_files(spark, small_dir):
    # A task keeps the rows of its part in memory while it combines repeats.
    before = spark.conf.get(FILE_PART_CONF, None)
    try:
        spark.conf.unset(FILE_PART_CONF)
        read_tables(spark, small_dir)
        assert int(spark.conf.get(FILE_PART_CONF)) == FILE_PART_BYTES
        spark.conf.set(FILE_PART_CONF, "64m")
        read_tables(spark, small_dir)
        assert spark.conf.get(FILE_PART_CONF) == "64m"
    finally:
        spark.conf.unset(FILE_PART_CONF) if before is None else spark.conf.set(FILE_PART_CONF, before)


def test_unshipped_orders_are_sorted_in_several_tasks(spark, small_dir):
    t = read_tables(spark, small_dir)
    frames = t.frames | {"order_headers": t.raw("order_headers").withColumn("shipped_date", F.lit(None).cast("date"))}
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = reports.shipment_exceptions(Tables(spark, frames)).rdd.glom().map(len).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert 0 < max(sizes) < sum(sizes) / 2


def test_ids_without_an_order_are_counted_before_rollups_are_shuffled(spark, small_dir):
    # Adaptive execution can then leave the rollups, which may be as many as the lines, where they are.
    plan = _plan(behaviour.discount_depth_by_brand(read_tables(spark, small_dir)))
    assert "LeftAnti" in plan and "REBALANCE_PARTITIONS_BY_NONE" in plan
