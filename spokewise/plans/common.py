"""Building blocks shared by the reports: measured lines, per-order rollups and dimension joins.

Order lines reach every report through ``Tables.lines``, deduplicated with a map-side
combine. Rolling lines up per order (or per order and one dimension) combines again on the map
side before the shuffle on ``order_id``, and the rollup then meets the deduplicated orders in a
co-partitioned join. Dimension tables are joined through ``Tables.dim``, which broadcasts them
only when their size is bounded.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.measures import SUM_MONEY, disc, full_name, gross, net
from spokewise.schema import COMPLETED
from spokewise.tables import Tables


def measured_lines(t: Tables) -> DataFrame:
    """Clean order lines with their exact ``net``, ``gross`` and ``disc`` amounts."""
    return t.lines.withColumns({"net": net(), "gross": gross(), "disc": disc()})


def line_rollup_aggs() -> list[Column]:
    """Additive per-group line measures, so a rollup can be rolled up again exactly."""
    return [
        F.sum("quantity").alias("units"),
        F.sum("net").alias("net"),
        F.sum("gross").alias("gross"),
        F.sum("disc").alias("disc"),
        F.sum(F.col("discount") * F.lit(100)).cast("long").alias("disc_cents"),
        F.count("discount").alias("disc_n"),
    ]


def order_rollup(t: Tables) -> DataFrame:
    """One row per order with lines: units, net, gross, discount and discount counts.

    Partial sums are taken per map task before the shuffle on ``order_id``, so an order with
    very many lines moves one row per map task.
    """
    return measured_lines(t).groupBy("order_id").agg(*line_rollup_aggs())


def orders_of(t: Tables, completed: bool = False) -> DataFrame:
    """Clean order headers, optionally only completed ones."""
    if completed:
        return t.clean_where("order_headers", F.col("order_status") == COMPLETED)
    return t.orders


def with_known_order(t: Tables, per_order: DataFrame) -> DataFrame:
    """Rollups of lines, several for an order, whose order exists.

    Lines without an order are the exception, so their ids are looked up and left out. While these are few, adaptive
    execution sends them to every task, and the rollups, which may be as many as the lines, are not shuffled again.
    """
    ids = t.raw("order_lines").select("order_id").distinct()
    missing = ids.join(t.raw("order_headers").select("order_id"), "order_id", "left_anti")
    # With a shuffle of their own, their number is known before the rollups would be shuffled.
    return per_order.where("order_id is not null").join(missing.hint("rebalance"), "order_id", "left_anti")


def stores_dim(t: Tables, prefix: str = "") -> DataFrame:
    """Store id with name, city and state, the latter two optionally prefixed."""
    s = t.clean("stores").select(
        "store_id",
        "store_name",
        F.col("city").alias(f"{prefix}city"),
        F.col("state").alias(f"{prefix}state"),
    )
    return t.dim("stores", s)


def staff_dim(t: Tables) -> DataFrame:
    """Staff id with the employee's full name."""
    s = t.clean("staffs").select("staff_id", full_name().alias("staff_name"))
    return t.dim("staffs", s)


def customer_dim(t: Tables) -> DataFrame:
    """Customer id with full name, city and state (broadcast only while bounded)."""
    return customers_with(
        t,
        full_name().alias("customer_name"),
        F.col("city").alias("customer_city"),
        F.col("state").alias("customer_state"),
    )


def customers_with(t: Tables, *columns: Column) -> DataFrame:
    """Customer id with the given columns, one row per customer, broadcast only while bounded.

    Repeats are removed over all selected columns, not by id. So a join on the id has a shuffle of
    its own on this side too, which adaptive execution needs to split a customer with very many orders.
    """
    return t.dim("customers", t.raw("customers").select("customer_id", *columns).distinct())


def product_dim(t: Tables, brand: bool = True, category: bool = True) -> DataFrame:
    """Products joined to their brand and/or category; products whose ids do not match drop out."""
    p = t.clean("products")
    if brand:
        p = p.join(t.dim("brands"), "brand_id")
    if category:
        p = p.join(t.dim("categories"), "category_id")
    return t.dim("products", p)


def _sales_orders(t: Tables, completed: bool) -> DataFrame:
    """Orders of a known customer, without the customer's columns. Null or unmatched ids drop out."""
    # Repeated customers don't matter to a semi join, so only their ids are shuffled.
    return orders_of(t, completed).join(t.dim("customers", t.raw("customers").select("customer_id")), "customer_id", "left_semi")


def _with_store_and_staff(t: Tables, rows: DataFrame) -> DataFrame:
    """Rows of orders with their store's and employee's columns. Comes after the last shuffle, which then carries ids only."""
    return rows.join(stores_dim(t, prefix="store_"), "store_id").join(staff_dim(t), "staff_id")


def sales_products(t: Tables) -> DataFrame:
    """The product side of the wide sales table: products with a matching brand and category."""
    return t.dim(
        "products",
        t.clean("products")
        .join(t.dim("brands"), "brand_id")
        .join(t.dim("categories"), "category_id")
        .select("product_id", "product_name", "brand_id", "category_id", "model_year", "brand_name", "category_name"),
    )


def sales_facts(t: Tables, completed: bool = False) -> DataFrame:
    """The wide sales table before its names: lines with their exact ``revenue`` and the order's date and ids."""
    if completed and t.completed_facts is not None:
        return t.completed_facts
    return _with_revenue(_priced_lines(t, completed))


def _with_revenue(lines: DataFrame) -> DataFrame:
    return lines.withColumn("revenue", net()).drop("list_price")


def _priced_lines(t: Tables, completed: bool) -> DataFrame:
    """Lines of the wide sales table with the order's date and ids. A price is narrower than a revenue, so the latter
    is worked out after lines are shuffled or stored."""
    orders = _sales_orders(t, completed).select("order_id", "customer_id", "order_status", "order_date", "store_id", "staff_id")
    orders = _with_store_and_staff(t, orders).select(orders.columns)
    ids = t.dim("products", sales_products(t).select("product_id"))
    return t.lines.join(orders, "order_id").join(ids, "product_id", "left_semi")


def sales_product_lines(t: Tables, completed: bool = False) -> DataFrame:
    """Lines of the wide sales table with their product, brand and category, for results without order-side names."""
    return sales_facts(t, completed).join(sales_products(t), "product_id")


def sales_order_rollup(t: Tables, completed: bool = False, known_customers: bool = True) -> DataFrame:
    """One row per order of the wide sales table: its date, ids, store and employee, and the totals of its
    lines whose product has a brand and category (``revenue`` exact, ``units``, and the additive
    discount parts ``disc_cents`` and ``disc_n``).

    Lines are summed per order with a map-side partial step before they shuffle, so what meets
    the orders is one row per order; results grouped by order-side keys (store, staff, customer,
    month) need nothing at line grain after that. A caller that joins the customers itself can
    leave out the check for them.
    """
    if completed and t.completed_orders is not None:
        return _with_store_and_staff(t, t.completed_orders)
    ids = t.dim("products", sales_products(t).select("product_id"))
    lines = t.lines.join(ids, "product_id", "left_semi").withColumn("revenue", net())
    per_order = lines.groupBy("order_id").agg(*_order_sums())
    orders = _sales_orders(t, completed) if known_customers else orders_of(t, completed)
    return _with_store_and_staff(t, per_order.join(orders, "order_id"))


def _order_sums() -> list[Column]:
    return [
        F.sum("revenue").cast(SUM_MONEY).alias("revenue"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum(F.col("discount") * F.lit(100)).cast("long").alias("disc_cents"),
        F.count("discount").alias("disc_n"),
    ]


def store_completed_sales(t: Tables, folder: str) -> Tables:
    """The same tables, with completed sales worked out once and written under ``folder``.

    Reports of completed sales over the returned bundle read the written lines and orders, so a run of many
    reports removes repeats and joins lines to orders only once.
    """
    _priced_lines(t, completed=True).drop("item_id", "order_status").write.parquet(f"{folder}/lines")
    facts = _with_revenue(t.spark.read.parquet(f"{folder}/lines"))
    keys = ["order_id", "customer_id", "order_date", "store_id", "staff_id"]
    facts.groupBy(*keys).agg(*_order_sums()).write.parquet(f"{folder}/orders")
    return replace(t, completed_facts=facts, completed_orders=t.spark.read.parquet(f"{folder}/orders"))


def sales_lines(t: Tables, completed: bool = False) -> DataFrame:
    """The wide sales table: lines joined to their order, customer, store, staff, product, brand
    and category on ids. Null or unmatched ids drop out.

    Orders meet their customers at order grain, before the lines are attached, so the large customer
    join moves one row per order rather than one per line. The small tables come last, so their names are not shuffled.
    """
    orders = orders_of(t, completed).join(customer_dim(t), "customer_id")
    lines = t.lines.join(orders, "order_id").join(sales_products(t), "product_id")
    return _with_store_and_staff(t, lines).withColumn("revenue", net()).select(
        "order_id",
        "customer_id",
        "order_status",
        "order_date",
        "required_date",
        "shipped_date",
        "store_id",
        "staff_id",
        "item_id",
        "product_id",
        "quantity",
        "list_price",
        "discount",
        "revenue",
        "customer_name",
        "customer_city",
        "customer_state",
        "store_name",
        "store_city",
        "store_state",
        "staff_name",
        "product_name",
        "brand_id",
        "category_id",
        "model_year",
        "brand_name",
        "category_name",
    )
