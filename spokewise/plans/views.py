"""The six reusable views, and their publication by name for ad-hoc SQL.

Every view counts repeated rows once, joins on ids (null or unmatched ids drop out) and covers
orders of every status. ``register_views`` publishes them as temporary views, replacing earlier
definitions of the same names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.measures import (
    full_name,
    money_sum,
    net,
    rounded_money,
    rounded_ratio,
    shipment_status,
    status_label,
    stock_band,
)
from spokewise.plans.common import customers_with, order_rollup, product_dim, staff_dim
from spokewise.plans.reports import _monthly, _month_label, _rolled_up_totals, _staff_store_rollup, _stock_rows
from spokewise.tables import Tables

VIEW_NAMES = (
    "vw_order_details",
    "vw_store_kpis",
    "vw_monthly_revenue",
    "vw_staff_leaderboard",
    "vw_inventory_health",
    "vw_customer_ltv",
)


def vw_order_details(t: Tables) -> DataFrame:
    """One wide row per order line with order, shipment status, customer, store, staff, product,
    brand and category, and the line's net revenue rounded to cents."""
    cust = customers_with(t, full_name().alias("customer_name"), F.col("state").alias("customer_state"))
    stores = t.dim(
        "stores", t.clean("stores").select("store_id", "store_name", F.col("state").alias("store_state"))
    )
    orders = t.orders.join(cust, "customer_id")
    products = product_dim(t).select("product_id", "product_name", "brand_name", "category_name")
    # The small tables come last, so their names are not shuffled.
    lines = t.lines.join(orders, "order_id").join(products, "product_id")
    return lines.join(stores, "store_id").join(staff_dim(t), "staff_id").select(
        "order_id",
        "order_date",
        "required_date",
        "shipped_date",
        status_label("order_status").alias("status"),
        shipment_status().alias("shipment_status"),
        "customer_name",
        "customer_state",
        "store_name",
        "store_state",
        "staff_name",
        "product_name",
        "brand_name",
        "category_name",
        "quantity",
        "list_price",
        "discount",
        rounded_money(net(), 2).alias("net_revenue"),
    )


def vw_store_kpis(t: Tables) -> DataFrame:
    """Per store with sales: orders, distinct buyers, units, net revenue and mean discount."""
    orders = t.orders.select("order_id", "store_id", "customer_id")
    stores = t.dim("stores", t.clean("stores").select("store_id", "store_name", "state"))
    return (
        order_rollup(t)
        .join(orders, "order_id")
        .join(stores, "store_id")
        .groupBy("store_id", "store_name", "state")
        .agg(*_rolled_up_totals(), F.countDistinct("customer_id").alias("unique_customers"))
        .select(
            "store_name",
            "state",
            F.col("n_orders").alias("total_orders"),
            "unique_customers",
            "units_sold",
            rounded_money("net").alias("net_revenue"),
            rounded_ratio("disc_cents", "disc_n", 1).alias("avg_discount_pct"),
        )
    )


def vw_monthly_revenue(t: Tables) -> DataFrame:
    """Monthly orders and net revenue with a yyyy-MM period key."""
    return _monthly(t).select(
        "year",
        "month",
        _month_label().alias("period"),
        "orders",
        rounded_money("net").alias("net_revenue"),
    )


def vw_staff_leaderboard(t: Tables) -> DataFrame:
    """Company-wide ranking of (employee, order store) by unrounded net revenue handled.

    Ties share a rank and leave gaps. The ranking window runs over the grouped rows only.
    """
    rank = F.rank().over(Window.partitionBy().orderBy(F.desc_nulls_last("net")))
    return _staff_store_rollup(t).select(
        "staff_name",
        "store_name",
        F.col("n_orders").alias("orders_handled"),
        rounded_money("net").alias("total_revenue"),
        rank.alias("revenue_rank"),
    )


def vw_inventory_health(t: Tables) -> DataFrame:
    """Every stock row with store, product, brand, category and the four-band SQL stock status."""
    return _stock_rows(t).select(
        "store_name",
        "product_name",
        "brand_name",
        "category_name",
        "quantity",
        stock_band("quantity", "sql").alias("stock_status"),
    )


def vw_customer_ltv(t: Tables) -> DataFrame:
    """Per buying customer: orders, net lifetime value, first and last order date."""
    from spokewise.plans.reports import _customer_rollup

    cust = t.customers.select("customer_id", full_name().alias("customer_name"), "state")
    return (
        _customer_rollup(t)
        .join(t.dim("customers", cust), "customer_id")
        .select(
            "customer_id",
            "customer_name",
            "state",
            "total_orders",
            rounded_money("value").alias("lifetime_value"),
            "first_order",
            "last_order",
        )
    )


VIEW_BUILDERS = {
    "vw_order_details": vw_order_details,
    "vw_store_kpis": vw_store_kpis,
    "vw_monthly_revenue": vw_monthly_revenue,
    "vw_staff_leaderboard": vw_staff_leaderboard,
    "vw_inventory_health": vw_inventory_health,
    "vw_customer_ltv": vw_customer_ltv,
}


def register_views(t: Tables) -> DataFrame:
    """Publish the six views by name, replacing older definitions, and count each view's rows.

    Returns ``view_name, row_count``, where the count is taken by querying the published name.
    """
    for name in VIEW_NAMES:
        VIEW_BUILDERS[name](t).createOrReplaceTempView(name)
    counts = [
        t.spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("view_name"), "row_count"
        )
        for name in VIEW_NAMES
    ]
    return reduce(DataFrame.unionByName, counts)
