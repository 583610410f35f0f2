"""Stock analyses on the notebook's four-band scale (Out of Stock, Low Stock, Moderate,
Well Stocked). Stock rows join their store, product and the product's category; brands are not
consulted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.measures import pct_of, stock_band
from spokewise.tables import Tables


def stock_detail(t: Tables) -> DataFrame:
    """Stock rows with store, product and category names and the notebook stock status."""
    stores = t.dim("stores", t.clean("stores").select("store_id", "store_name"))
    products = t.dim(
        "products",
        t.clean("products")
        .join(t.dim("categories"), "category_id")
        .select("product_id", "product_name", "category_id", "category_name"),
    )
    return (
        t.stocks.join(stores, "store_id")
        .join(products, "product_id")
        .select(
            "store_id",
            "product_id",
            "quantity",
            "store_name",
            "product_name",
            "category_id",
            "category_name",
            stock_band("quantity", "notebook").alias("status"),
        )
    )


def stock_by_store(t: Tables) -> DataFrame:
    """Units on hand per store name (negatives included; 0 when every quantity is null)."""
    return stock_detail(t).groupBy("store_name").agg(
        F.coalesce(F.sum("quantity").cast("long"), F.lit(0).cast("long")).alias("quantity")
    )


def stock_status_distribution(t: Tables) -> DataFrame:
    """Rows and share of rows per stock band, most frequent first."""
    per_band = stock_detail(t).groupBy("status").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return per_band.select("status", "count", pct_of("count", total, 1).alias("share_pct")).orderBy(
        F.desc("count")
    )


def low_stock(t: Tables, below: int = 5, n: int = 15) -> DataFrame:
    """The n lowest stock rows under ``below`` units, with the number of such rows before the cut.

    Ties by store id, then product id. The total is an aggregate of its own, so qualifying rows are counted
    and ranked where they are and never gathered.
    """
    low = stock_detail(t).filter(F.col("quantity").isNotNull() & (F.col("quantity") < below))
    total = low.agg(F.count(F.lit(1))).scalar()
    return (
        low.orderBy("quantity", "store_id", "product_id")
        .limit(n)
        .select("store_name", "product_name", "category_name", "quantity", total.alias("low_stock_total"))
    )
