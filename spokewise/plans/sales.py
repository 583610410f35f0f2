"""Notebook-style sales analytics over completed sales.

Completed sales are the distinct order lines of completed orders (status 4) that join, on ids,
their order, the order's customer, store and staff, their product, and the product's brand and
category. Money sums are exact and unrounded (``decimal(38,4)``). The wide table is built once as
a lazy plan; Catalyst prunes the columns each breakdown does not read, while the inner joins keep
their filtering effect.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.measures import SUM_MONEY, avg_discount_pct, discount_pct_of, gross, money_sum, net, pct_of
from spokewise.plans.common import sales_facts, sales_lines, sales_order_rollup, sales_product_lines
from spokewise.schema import COMPLETED
from spokewise.tables import Tables


def sales_master(t: Tables) -> DataFrame:
    """Every order line with its order, customer, store, staff, product, brand and category."""
    return sales_lines(t, completed=False)


def completed_sales(t: Tables) -> DataFrame:
    """The wide sales table restricted to completed orders (the filter reaches the order scan)."""
    return sales_lines(t, completed=True)


def completed_orders(t: Tables) -> DataFrame:
    """One row per order of completed sales, with its order-side columns and line totals."""
    return sales_order_rollup(t, completed=True)


def completed_products(t: Tables) -> DataFrame:
    """Lines of completed sales with their product, brand and category."""
    return sales_product_lines(t, completed=True)


def sales_row_counts(t: Tables) -> DataFrame:
    """Rows of the wide sales table, rows of its completed part and distinct completed orders."""
    s = sales_facts(t)
    done = F.col("order_status") == COMPLETED
    return s.agg(
        F.count(F.lit(1)).alias("sales_rows"),
        F.count_if(done).alias("completed_rows"),
        F.countDistinct(F.when(done, F.col("order_id"))).alias("completed_orders"),
    )


def _one_row(df: DataFrame) -> DataFrame:
    """Merge one-row aggregates that each fill different columns into a single row."""
    return df.agg(*[F.max(c).alias(c) for c in df.columns])


def kpi_dashboard(t: Tables) -> DataFrame:
    """One row of headline figures.

    From completed sales: revenue (0 if none), orders, units (0 if none) and 100 x the mean
    discount. From whole tables: distinct customers, units on hand, late shipments and the number
    of active staff. Each figure is its own one-row aggregate; the rows are stacked and merged,
    so no row of one source meets a row of another. The sales figures are sums over the per-order
    rollup of completed sales, so orders are a plain count and no line meets an order row.
    """
    sales = completed_orders(t).agg(
        F.coalesce(money_sum("revenue"), F.lit(0).cast(SUM_MONEY)).alias("total_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(F.sum("units").cast("long"), F.lit(0).cast("long")).alias("total_units_sold"),
        discount_pct_of(F.sum("disc_cents"), F.sum("disc_n"), None).alias("avg_discount"),
    )
    customers = t.customers.agg(F.count(F.lit(1)).alias("total_customers"))
    stock = t.stocks.agg(F.coalesce(F.sum("quantity").cast("long"), F.lit(0).cast("long")).alias("total_stock"))
    late = t.orders.agg(F.count_if(F.col("shipped_date") > F.col("required_date")).alias("delayed_ships"))
    staff = t.clean("staffs").agg(
        F.coalesce(F.sum("active").cast("long"), F.lit(0).cast("long")).alias("active_staff_count")
    )
    parts = [sales, customers, stock, late, staff]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    order = [
        "total_revenue",
        "total_orders",
        "total_units_sold",
        "avg_discount",
        "total_customers",
        "total_stock",
        "delayed_ships",
        "active_staff_count",
    ]
    return _one_row(stacked.select(*order))


def totals_by(s: DataFrame, keys: list[str]) -> DataFrame:
    """Revenue, orders, units and discount sums of sales rows per group of ``keys``.

    For keys from the product side (brand, category). Rows are first summed per (order, keys)
    inside the ``order_id`` partitioning the line-to-order join leaves; each such row is one order
    of the group, so orders are a plain count after one shuffle of (order, key) rows, not a
    distinct count over lines. Keys from the order side go through ``order_totals`` instead.
    Columns: keys, ``revenue`` (exact), ``orders``, ``units``, ``disc_cents`` and ``disc_n``
    (the additive parts of the mean discount, see ``discount_pct_of``).
    """
    per_order = s.groupBy("order_id", *keys).agg(
        money_sum("revenue").alias("revenue"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum(F.col("discount") * F.lit(100)).cast("long").alias("disc_cents"),
        F.count("discount").alias("disc_n"),
    )
    return per_order.groupBy(*keys).agg(
        money_sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").cast("long").alias("units"),
        F.sum("disc_cents").cast("long").alias("disc_cents"),
        F.sum("disc_n").cast("long").alias("disc_n"),
    )


def order_totals(per_order: DataFrame, keys: list) -> DataFrame:
    """Revenue, orders, units and discount sums per group of order-side ``keys``, from order-grain
    rows (``completed_orders``); the same columns as ``totals_by``, with orders a plain count."""
    return per_order.groupBy(*keys).agg(
        money_sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").cast("long").alias("units"),
        F.sum("disc_cents").cast("long").alias("disc_cents"),
        F.sum("disc_n").cast("long").alias("disc_n"),
    )


def _completed_by(t: Tables, keys: list[str], with_units: bool = True) -> DataFrame:
    """Revenue (and units) of completed sales per group of product-side ``keys``, at line grain."""
    aggs = [money_sum("revenue").alias("revenue")]
    if with_units:
        aggs.append(F.sum("quantity").cast("long").alias("units"))
    return completed_products(t).groupBy(*keys).agg(*aggs)


def completed_store_revenue(t: Tables) -> DataFrame:
    """Completed revenue, orders and units per store name (stores sharing a name merge)."""
    return (
        order_totals(completed_orders(t), ["store_name"])
        .select(
            "store_name",
            F.col("revenue").alias("total_revenue"),
            F.col("orders").alias("total_orders"),
            F.col("units").alias("units_sold"),
        )
        .orderBy(F.desc("total_revenue"))
    )


def completed_monthly_trend(t: Tables) -> DataFrame:
    """Completed revenue and orders per month, keyed by the month's first day; chronological."""
    s = completed_orders(t).filter(F.col("order_date").isNotNull())
    s = s.withColumn("month", F.trunc("order_date", "month"))
    return order_totals(s, ["month"]).select("month", "revenue", "orders").orderBy("month")


def completed_brand_revenue(t: Tables) -> DataFrame:
    """Completed revenue and units per brand name; revenue descending."""
    return (
        _completed_by(t, ["brand_name"])
        .select("brand_name", "revenue", "units")
        .orderBy(F.desc("revenue"))
    )


def brand_unit_share(t: Tables) -> DataFrame:
    """Each brand's completed units and its share of all completed units, to one place.

    The total is a window over the per-brand rows only.
    """
    per_brand = completed_products(t).groupBy("brand_name").agg(F.sum("quantity").cast("long").alias("units"))
    total = F.sum("units").over(Window.partitionBy())
    return per_brand.select("brand_name", "units", pct_of("units", total, 1).alias("share_pct"))


def category_profitability(t: Tables) -> DataFrame:
    """Gross and net revenue, units, mean discount and discount lost per category, completed orders.

    Only lines, their completed order, product and category are joined, so lines whose customer,
    store, staff or brand is missing still count.
    """
    cats = t.dim(
        "products",
        t.clean("products").join(t.dim("categories"), "category_id").select("product_id", "category_name"),
    )
    # Repeated orders don't matter to a semi join; as they are, adaptive execution can split a hot order.
    done = t.raw("order_headers").filter(F.col("order_status") == COMPLETED).select("order_id")
    # Amounts are wider than the columns they come from, so they are worked out after the shuffle.
    lines = t.lines.join(done, "order_id", "left_semi").join(cats, "product_id").withColumns({"net": net(), "gross": gross()})
    return (
        lines.groupBy("category_name")
        .agg(
            money_sum("gross").alias("gross_revenue"),
            money_sum("net").alias("net_revenue"),
            F.sum("quantity").cast("long").alias("units_sold"),
            avg_discount_pct(None).alias("avg_discount_pct"),
        )
        .withColumn("discount_lost", (F.col("gross_revenue") - F.col("net_revenue")).cast(SUM_MONEY))
        .orderBy(F.desc("net_revenue"))
    )


def completed_staff_performance(t: Tables) -> DataFrame:
    """Completed orders and revenue per employee name and order store; namesakes merge."""
    s = completed_orders(t).filter(F.col("staff_name").isNotNull())
    return (
        order_totals(s, ["staff_name", "store_name"])
        .select("staff_name", "store_name", F.col("orders").alias("orders_handled"), "revenue")
        .orderBy(F.desc("revenue"))
    )


def model_year_revenue(t: Tables) -> DataFrame:
    """Completed revenue and units per product model year; year ascending."""
    s = completed_products(t).filter(F.col("model_year").isNotNull())
    return (
        s.groupBy("model_year")
        .agg(money_sum("revenue").alias("revenue"), F.sum("quantity").cast("long").alias("units"))
        .orderBy("model_year")
    )


def top_products_by_revenue(t: Tables, n: int = 10) -> DataFrame:
    """The n (product name, brand, category) groups with the highest completed revenue."""
    keys = ["product_name", "brand_name", "category_name"]
    return (
        completed_products(t)
        .groupBy(*keys)
        .agg(money_sum("revenue").alias("revenue"), F.sum("quantity").cast("long").alias("units"))
        .orderBy(F.desc_nulls_last("revenue"), *[F.asc(k) for k in keys])
        .limit(n)
    )


__all__ = [
    "brand_unit_share",
    "category_profitability",
    "completed_brand_revenue",
    "completed_monthly_trend",
    "completed_sales",
    "completed_staff_performance",
    "completed_store_revenue",
    "kpi_dashboard",
    "model_year_revenue",
    "sales_master",
    "sales_row_counts",
    "top_products_by_revenue",
]
