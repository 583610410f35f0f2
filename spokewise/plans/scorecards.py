"""Cross-cutting scorecards per store and per product, and the derived clean columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.measures import SUM_MONEY, full_name, money_sum, net, rounded_ratio
from spokewise.plans.common import order_rollup
from spokewise.schema import COMPLETED
from spokewise.tables import Tables


def store_scorecard(t: Tables) -> DataFrame:
    """One row per store, active or not: revenue of all and of completed orders, late and
    unshipped orders, units on hand and out-of-stock rows.

    Lines are rolled up per order, orders per store; stock per store. Each side is aggregated to
    one row per store before it meets the store list, so the joins are between small tables.
    """
    orders = t.orders.select("order_id", "store_id", "order_status", "shipped_date", "required_date")
    per_store_sales = (
        order_rollup(t)
        .join(orders, "order_id")
        .groupBy("store_id")
        .agg(
            money_sum("net").alias("all_revenue"),
            money_sum(F.when(F.col("order_status") == COMPLETED, F.col("net"))).alias("completed_revenue"),
        )
    )
    per_store_orders = t.orders.groupBy("store_id").agg(
        F.count_if(F.col("required_date").isNotNull() & (F.col("shipped_date") > F.col("required_date"))).alias(
            "late_orders"
        ),
        F.count_if(F.col("shipped_date").isNull()).alias("unshipped_orders"),
    )
    per_store_stock = t.stocks.groupBy("store_id").agg(
        F.sum("quantity").cast("long").alias("stock_units"),
        F.count_if(F.col("quantity") == 0).alias("out_of_stock"),
    )
    zero_money = F.lit(0).cast(SUM_MONEY)
    zero = F.lit(0).cast("long")
    return (
        t.clean("stores")
        .select("store_id", "store_name")
        .join(per_store_sales, "store_id", "left")
        .join(per_store_orders, "store_id", "left")
        .join(per_store_stock, "store_id", "left")
        .select(
            "store_id",
            "store_name",
            F.coalesce("all_revenue", zero_money).alias("all_revenue"),
            F.coalesce("completed_revenue", zero_money).alias("completed_revenue"),
            F.coalesce("late_orders", zero).alias("late_orders"),
            F.coalesce("unshipped_orders", zero).alias("unshipped_orders"),
            F.coalesce("stock_units", zero).alias("stock_units"),
            F.coalesce("out_of_stock", zero).alias("out_of_stock"),
        )
    )


def product_performance(t: Tables) -> DataFrame:
    """One row per catalogue product, sold or not: units and net revenue over all its lines,
    units on hand, stores carrying it and the true sell-through ratio (each sale counted once)."""
    sold = t.lines.withColumn("net", net()).groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("units_sold"), money_sum("net").alias("net_revenue")
    )
    stock = t.stocks.groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("stock_units"), F.count(F.lit(1)).alias("stores_carrying")
    )
    zero = F.lit(0).cast("long")
    units = F.coalesce("units_sold", zero)
    stock_units = F.coalesce("stock_units", zero)
    return (
        t.clean("products")
        .select("product_id", "product_name")
        .join(sold, "product_id", "left")
        .join(stock, "product_id", "left")
        .select(
            "product_id",
            "product_name",
            units.alias("units_sold"),
            F.coalesce("net_revenue", F.lit(0).cast(SUM_MONEY)).alias("net_revenue"),
            stock_units.alias("stock_units"),
            F.coalesce("stores_carrying", zero).alias("stores_carrying"),
            rounded_ratio(units, F.nullif(stock_units, F.lit(0)), 2).alias("sell_through_ratio"),
        )
    )


def derive_clean_columns(t: Tables) -> dict[str, DataFrame]:
    """The derived columns analyses expect.

    ``order_lines`` gains the exact, unrounded ``revenue`` (null when a term is null); ``staffs``
    gains ``full_name`` and a ``manager_id`` of 0 where it was missing; ``customers`` gains
    ``full_name``. Names are kept exactly as stored.
    """
    return {
        "order_lines": t.lines.withColumn("revenue", net()),
        "staffs": t.clean("staffs").withColumns(
            {"full_name": full_name(), "manager_id": F.coalesce("manager_id", F.lit(0).cast("long"))}
        ),
        "customers": t.customers.withColumn("full_name", full_name()),
    }


def clean_order_lines(t: Tables) -> DataFrame:
    """Distinct order lines with their exact, unrounded line revenue."""
    return derive_clean_columns(t)["order_lines"]
