"""The fifteen store reports, over orders of every status.

Each report counts repeated rows once and joins on ids with inner joins, so null or unmatched ids
drop out, except where a report says otherwise. Money sums are exact and rounded half away from
zero once, at the end. Lines are rolled up per order (or per order and dimension), with a
map-side partial step, before any join at order grain, which replaces distinct-order counts by
plain counts of order rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.measures import (
    full_name,
    money_sum,
    pct_of,
    rounded_money,
    rounded_ratio,
    status_label,
    stock_band,
)
from spokewise.plans.common import customers_with, line_rollup_aggs, measured_lines, order_rollup, product_dim
from spokewise.tables import Tables


def _rolled_up_totals(units: str = "units_sold") -> list:
    """Aggregates over per-order rollups: orders, units, exact net and discount counts."""
    return [
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("units").cast("long").alias(units),
        money_sum("net").alias("net"),
        F.sum("disc_cents").alias("disc_cents"),
        F.sum("disc_n").alias("disc_n"),
    ]


def revenue_by_store(t: Tables) -> DataFrame:
    """Orders, units and net revenue per store (name, state, city), all statuses.

    Lines are rolled up per order, joined to their order and its store; revenue descending.
    """
    per_order = order_rollup(t).join(t.orders.select("order_id", "store_id"), "order_id")
    stores = t.dim("stores", t.clean("stores").select("store_id", "store_name", "state", "city"))
    return (
        per_order.join(stores, "store_id")
        .groupBy("store_name", "state", "city")
        .agg(*_rolled_up_totals())
        .select(
            "store_name",
            "state",
            "city",
            F.col("n_orders").alias("total_orders"),
            "units_sold",
            rounded_money("net").alias("total_revenue"),
        )
        .orderBy(F.desc("total_revenue"))
    )


def revenue_by_brand(t: Tables) -> DataFrame:
    """Orders, units and net revenue per brand name, all statuses; orphan lines are lost.

    Lines are rolled up per (order, brand) with a map-side partial step, the rollups of orders
    that exist are kept (a semi join at rollup grain), then summed per brand.
    """
    brands = product_dim(t, brand=True, category=False).select("product_id", "brand_name")
    per_order_brand = (
        measured_lines(t)
        .join(brands, "product_id")
        .groupBy("order_id", "brand_name")
        .agg(*line_rollup_aggs())
        .join(t.orders.select("order_id"), "order_id", "left_semi")
    )
    return (
        per_order_brand.groupBy("brand_name")
        .agg(*_rolled_up_totals())
        .select(
            "brand_name",
            F.col("n_orders").alias("orders"),
            "units_sold",
            rounded_money("net").alias("total_revenue"),
        )
        .orderBy(F.desc("total_revenue"))
    )


def brand_revenue_by_store(t: Tables) -> DataFrame:
    """Net revenue of every (store, brand) pair with sales, all statuses.

    Store ascending, then revenue descending; every pair is kept. Lines are summed per (order,
    brand) with a map-side partial step before they meet their order's store.
    """
    brands = product_dim(t, brand=True, category=False).select("product_id", "brand_name")
    stores = t.dim("stores", t.clean("stores").select("store_id", "store_name"))
    per_order_brand = (
        measured_lines(t).join(brands, "product_id").groupBy("order_id", "brand_name").agg(F.sum("net").alias("net"))
    )
    with_store = per_order_brand.join(t.orders.select("order_id", "store_id"), "order_id").join(stores, "store_id")
    return (
        with_store.groupBy("store_name", "brand_name")
        .agg(money_sum("net").alias("net"))
        .select("store_name", "brand_name", rounded_money("net").alias("revenue"))
        .orderBy(F.asc("store_name"), F.desc("revenue"))
    )


def category_revenue(t: Tables) -> DataFrame:
    """Units, net revenue, discount given and mean discount per category; orphan lines count."""
    cats = product_dim(t, brand=False, category=True).select("product_id", "category_name")
    return (
        measured_lines(t)
        .join(cats, "product_id")
        .groupBy("category_name")
        .agg(*line_rollup_aggs())
        .select(
            "category_name",
            F.col("units").cast("long").alias("units_sold"),
            rounded_money("net").alias("net_revenue"),
            rounded_money("disc").alias("total_discount_given"),
            rounded_ratio("disc_cents", "disc_n", 1).alias("avg_discount_pct"),
        )
        .orderBy(F.desc("net_revenue"))
    )


def _staff_store_rollup(t: Tables) -> DataFrame:
    """Per (staff, order store): orders, units, exact net and discount counts, all statuses."""
    orders = t.orders.select("order_id", "staff_id", "store_id")
    staff = t.dim("staffs", t.clean("staffs").select("staff_id", full_name().alias("staff_name")))
    stores = t.dim("stores", t.clean("stores").select("store_id", "store_name"))
    return (
        order_rollup(t)
        .join(orders, "order_id")
        .join(staff, "staff_id")
        .join(stores, "store_id")
        .groupBy("staff_id", "store_id", "staff_name", "store_name")
        .agg(*_rolled_up_totals())
    )


def staff_performance(t: Tables) -> DataFrame:
    """Orders, units, net revenue and mean discount per employee and the store of the orders.

    Grouped by staff id, so namesakes stay apart; the order's store, not the employee's, counts.
    """
    return _staff_store_rollup(t).select(
        "staff_name",
        "store_name",
        F.col("n_orders").alias("orders_handled"),
        "units_sold",
        rounded_money("net").alias("total_revenue"),
        rounded_ratio("disc_cents", "disc_n", 1).alias("avg_discount_pct"),
    ).orderBy(F.desc("total_revenue"))


def _customer_rollup(t: Tables) -> DataFrame:
    """Per customer with lines: orders, exact value, first and last order date, all statuses.

    Lines are rolled up per order first; customers are joined at order grain.
    """
    orders = t.orders.select("order_id", "customer_id", "order_date")
    return (
        order_rollup(t)
        .join(orders, "order_id")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            money_sum("net").alias("value"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
    )


def top_customers(t: Tables, n: int = 50) -> DataFrame:
    """The n customers with the highest net purchases over orders of every status.

    Ties on the unrounded value are broken by customer id ascending.
    """
    cust = t.customers.select("customer_id", full_name().alias("customer_name"), "state", "city")
    return (
        _customer_rollup(t)
        .join(t.dim("customers", cust), "customer_id")
        .orderBy(F.desc_nulls_last("value"), F.asc("customer_id"))
        .limit(n)
        .select(
            "customer_id",
            "customer_name",
            "state",
            "city",
            "total_orders",
            rounded_money("value").alias("lifetime_value"),
            F.col("last_order").alias("last_order_date"),
        )
    )


def _monthly(t: Tables) -> DataFrame:
    """Per calendar month of order date: distinct orders and exact net; all statuses."""
    orders = t.orders.select("order_id", "order_date").filter(F.col("order_date").isNotNull())
    return (
        order_rollup(t)
        .join(orders, "order_id")
        .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), money_sum("net").alias("net"))
    )


def _month_label(year: str = "year", month: str = "month"):
    return F.format_string("%04d-%02d", F.col(year), F.col(month))


def monthly_revenue(t: Tables) -> DataFrame:
    """Orders and net revenue per calendar month of order date, all statuses; chronological."""
    return (
        _monthly(t)
        .select(
            "year",
            "month",
            _month_label().alias("month_label"),
            "orders",
            rounded_money("net").alias("revenue"),
        )
        .orderBy("year", "month")
    )


def shipment_exceptions(t: Tables) -> DataFrame:
    """Orders shipped after their required date or not shipped at all, with customer and store.

    Delay descending, unshipped (null delay) last. Equal delays are sorted by order, so that the many unshipped orders
    are shared out among tasks.
    """
    o = t.clean_where(
        "order_headers", F.col("shipped_date").isNull() | (F.col("shipped_date") > F.col("required_date"))
    )
    stores = t.dim("stores", t.clean("stores").select("store_id", "store_name"))
    return (
        o.join(customers_with(t, full_name().alias("customer_name")), "customer_id")
        .join(stores, "store_id")
        .select(
            "order_id",
            "customer_name",
            "store_name",
            "order_date",
            "required_date",
            "shipped_date",
            F.datediff("shipped_date", "required_date").alias("days_delayed"),
            F.when(F.col("shipped_date").isNull(), "Not Shipped").otherwise("Delayed").alias("shipment_status"),
        )
        .orderBy(F.desc_nulls_last("days_delayed"), "order_id")
    )


def _stock_rows(t: Tables) -> DataFrame:
    """Clean stock rows joined to store, product, category and brand names."""
    stores = t.dim("stores", t.clean("stores").select("store_id", "store_name"))
    products = product_dim(t).select("product_id", "product_name", "category_name", "brand_name")
    return t.stocks.join(stores, "store_id").join(products, "product_id")


def stock_levels(t: Tables) -> DataFrame:
    """Every stock row with store, product, category, brand and the four-band SQL stock status."""
    return (
        _stock_rows(t)
        .select(
            "store_name",
            "product_name",
            "category_name",
            "brand_name",
            "quantity",
            stock_band("quantity", "sql").alias("stock_status"),
        )
        .orderBy(F.asc("quantity"))
    )


def best_selling_products(t: Tables, n: int = 20) -> DataFrame:
    """The n products with the most units sold over every line (orphans included).

    Ties by product id ascending.
    """
    products = product_dim(t).select("product_id", "product_name", "brand_name", "category_name")
    per_product = measured_lines(t).groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("units_sold"), money_sum("net").alias("net")
    )
    return (
        per_product.join(products, "product_id")
        .orderBy(F.desc_nulls_last("units_sold"), F.asc("product_id"))
        .limit(n)
        .select(
            "product_id",
            "product_name",
            "brand_name",
            "category_name",
            "units_sold",
            rounded_money("net").alias("revenue"),
        )
    )


def customers_by_state(t: Tables) -> DataFrame:
    """Customers per state exactly as stored, with how many gave a phone number."""
    return (
        t.customers.groupBy("state")
        .agg(F.count(F.lit(1)).alias("customer_count"), F.count("phone").alias("has_phone"))
        .select(
            "state",
            "customer_count",
            "has_phone",
            pct_of("has_phone", "customer_count", 1).alias("phone_coverage_pct"),
        )
        .orderBy(F.desc("customer_count"))
    )


def order_status_summary(t: Tables) -> DataFrame:
    """Orders per status code with its label and percentage of all orders; code ascending.

    The grand total is a window over the handful of grouped rows, not a second scan.
    """
    grouped = t.orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("order_count"))
    total = F.sum("order_count").over(Window.partitionBy())
    return (
        grouped.select(
            "order_status",
            status_label("order_status").alias("status_label"),
            "order_count",
            pct_of("order_count", total, 1).alias("percentage"),
        )
        .orderBy(F.asc("order_status"))
        .drop("order_status")
    )


def discount_analysis(t: Tables) -> DataFrame:
    """Gross sales, discounts, net sales, mean discount and effective discount rate, all lines."""
    totals = measured_lines(t).agg(*line_rollup_aggs())
    return totals.select(
        rounded_money("gross").alias("gross_revenue"),
        rounded_money("disc").alias("total_discounts"),
        rounded_money("net").alias("net_revenue"),
        rounded_ratio("disc_cents", "disc_n", 2).alias("avg_discount_pct"),
        # 100 x DISC / GROSS = (DISC x 10^4) / (GROSS x 10^2), both whole numbers.
        rounded_ratio(
            (F.col("disc") * F.lit(10_000)).cast("decimal(38,0)"),
            (F.col("gross") * F.lit(100)).cast("decimal(38,0)"),
            2,
        ).alias("effective_discount_rate"),
    )


def yoy_growth(t: Tables) -> DataFrame:
    """Net revenue per order year, the previous year present, and growth in percent.

    Growth uses the rounded revenues and no allowance for partial years. The window runs over
    one row per year.
    """
    orders = t.orders.select("order_id", F.year("order_date").alias("year")).filter(F.col("year").isNotNull())
    yearly = (
        order_rollup(t)
        .join(orders, "order_id")
        .groupBy("year")
        .agg(money_sum("net").alias("net"))
        .select("year", rounded_money("net").alias("revenue"))
    )
    prev = F.lag("revenue").over(Window.partitionBy().orderBy("year"))
    with_prev = yearly.withColumn("prev_year_revenue", prev)
    change_cents = ((F.col("revenue") - F.col("prev_year_revenue")) * F.lit(100)).cast("decimal(38,0)")
    prev_cents = (F.col("prev_year_revenue") * F.lit(100)).cast("decimal(38,0)")
    return with_prev.select(
        "year",
        "revenue",
        "prev_year_revenue",
        rounded_ratio(change_cents * F.lit(100), prev_cents, 1).alias("yoy_growth_pct"),
    ).orderBy("year")


def sell_through(t: Tables, n: int = 25, count_sales_once: bool = False) -> DataFrame:
    """The n stocked products with the highest ratio of units sold to units on hand.

    By default units sold are multiplied by the product's number of stock rows, the way a join of
    per-product sales to per-store stock rows followed by a sum counts them; pass
    ``count_sales_once=True`` for the true ratio. Both sides are aggregated per product before
    the join. Ratio descending, nulls last, ties by product id.
    """
    stock = t.stocks.groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("total_stock"), F.count(F.lit(1)).alias("stock_rows")
    )
    sold = t.lines.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("sold"))
    products = t.dim(
        "products",
        t.clean("products").join(t.dim("brands"), "brand_id").select("product_id", "product_name", "brand_name"),
    )
    factor = F.lit(1) if count_sales_once else F.col("stock_rows")
    joined = (
        stock.join(products, "product_id")
        .join(sold, "product_id", "left")
        .withColumn("units_sold_total", (F.coalesce("sold", F.lit(0)) * factor).cast("long"))
        .withColumn("sell_through_ratio", rounded_ratio("units_sold_total", F.nullif("total_stock", F.lit(0)), 2))
    )
    return (
        joined.orderBy(F.desc_nulls_last("sell_through_ratio"), F.asc("product_id"))
        .limit(n)
        .select("product_name", "brand_name", "total_stock", "units_sold_total", "sell_through_ratio")
    )
