"""Buying and staffing behaviour: repeat purchases, discount depth per brand and staff who serve
stores other than their own.

Each plan aggregates before it shuffles wide data: order headers are collapsed per (customer,
day) or per employee on the map side, and order lines per (order, brand, discount) before
they are grouped per brand, so a customer, employee or brand holding a large share of the rows
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.measures import full_name, money_sum, pct_of, rounded_money
from spokewise.plans.common import line_rollup_aggs, measured_lines, product_dim, stores_dim, with_known_order
from spokewise.schema import COMPLETED
from spokewise.tables import Tables

REPEAT_WINDOW_DAYS = 90


def repeat_purchase_rate(t: Tables, within_days: int = REPEAT_WINDOW_DAYS) -> DataFrame:
    """Per month of a customer's first completed order: new customers, how many placed another
    completed order within ``within_days`` days of the first (same day included), and that share.

    Completed orders count once each and need a customer id and an order date. Orders are first
    counted per (customer, day), a map-side combined aggregate whose size is bounded by customers
    times days, so the window that finds each customer's first day sorts small rows even for a
    customer with a very large number of orders. Months are ``yyyy-MM``, chronological.
    """
    per_day = (
        t.raw("order_headers")
        .filter(
            (F.col("order_status") == COMPLETED)
            & F.col("customer_id").isNotNull()
            & F.col("order_date").isNotNull()
        )
        .groupBy("customer_id", "order_date")
        .agg(F.countDistinct("order_id").alias("n"))
    )
    first_day = F.min("order_date").over(Window.partitionBy("customer_id"))
    per_customer = (
        per_day.withColumn("first_date", first_day)
        .groupBy("customer_id", "first_date")
        .agg(F.sum(F.when(F.col("order_date") <= F.date_add("first_date", within_days), F.col("n"))).alias("early"))
    )
    return (
        per_customer.groupBy(F.date_format("first_date", "yyyy-MM").alias("first_order_month"))
        .agg(
            F.count(F.lit(1)).alias("new_customers"),
            F.count_if(F.col("early") >= 2).alias("repeat_customers"),
        )
        .withColumn("repeat_rate_pct", pct_of("repeat_customers", "new_customers", 1))
        .orderBy("first_order_month")
    )


def discount_depth_by_brand(t: Tables) -> DataFrame:
    """Per brand and discount level (in whole percent; an unknown discount is its own level):
    orders, units and net revenue over lines of every status whose order exists, and the level's
    share of the brand's units.

    Lines are rolled up per (order, brand, level) with a map-side partial step, and only then
    checked against the orders, so the order count is a plain count and no shuffle carries raw
    lines past deduplication. The share is taken over the final small table.
    """
    brands = product_dim(t, brand=True, category=False).select("product_id", "brand_name")
    level = (F.col("discount") * F.lit(100)).cast("int").alias("discount_pct")
    per_order = (
        measured_lines(t)
        .join(brands, "product_id")
        .groupBy("order_id", "brand_name", level)
        .agg(*line_rollup_aggs())
    )
    per_level = with_known_order(t, per_order).groupBy("brand_name", "discount_pct").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").cast("long").alias("units_sold"),
        money_sum("net").alias("net"),
    )
    brand_units = F.sum("units_sold").over(Window.partitionBy("brand_name"))
    return (
        per_level.select(
            "brand_name",
            "discount_pct",
            "orders",
            "units_sold",
            rounded_money("net").alias("net_revenue"),
            pct_of("units_sold", brand_units, 1).alias("unit_share_pct"),
        )
        .orderBy(F.asc("brand_name"), F.asc_nulls_first("discount_pct"))
    )


def staff_store_crossover(t: Tables) -> DataFrame:
    """Per employee who handled orders: home store, orders handled, orders placed at a store other
    than the home store, and that share; most crossover orders first.

    An order counts as crossover only when both its store and the employee's store are known and
    differ. Orders are counted once each and reduced per (employee, store) on the map side before
    meeting the size-checked employee list, so a busy employee costs one row per map task.
    """
    per_staff_store = (
        t.orders.filter(F.col("staff_id").isNotNull())
        .groupBy("staff_id", F.col("store_id").alias("order_store_id"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    home = stores_dim(t).select(F.col("store_id").alias("home_store_id"), F.col("store_name").alias("home_store"))
    staff = t.dim(
        "staffs",
        t.clean("staffs")
        .select("staff_id", full_name().alias("staff_name"), F.col("store_id").alias("home_store_id"))
        .join(home, "home_store_id", "left"),
    )
    crossover = (
        F.col("order_store_id").isNotNull()
        & F.col("home_store_id").isNotNull()
        & (F.col("order_store_id") != F.col("home_store_id"))
    )
    return (
        per_staff_store.join(staff, "staff_id")
        .groupBy("staff_id", "staff_name", "home_store")
        .agg(
            F.sum("n").cast("long").alias("orders_handled"),
            F.coalesce(F.sum(F.when(crossover, F.col("n"))), F.lit(0)).cast("long").alias("crossover_orders"),
        )
        .withColumn("crossover_pct", pct_of("crossover_orders", "orders_handled", 1))
        .orderBy(F.desc("crossover_orders"), F.asc("staff_id"))
    )
