"""Dashboard extracts over completed sales, with the column names a reporting tool expects.

All money extracts share one population, so their ``Net_Revenue`` totals agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.measures import discount_pct_of, money_sum
from spokewise.plans.sales import completed_orders, completed_products, order_totals, totals_by
from spokewise.plans.shipping import bi_delayed_shipments
from spokewise.tables import Tables


def bi_brand(t: Tables) -> DataFrame:
    """Units and net revenue per brand name; revenue descending."""
    return (
        completed_products(t)
        .groupBy("brand_name")
        .agg(F.sum("quantity").cast("long").alias("Units_Sold"), money_sum("revenue").alias("Net_Revenue"))
        .orderBy(F.desc("Net_Revenue"))
    )


def bi_category(t: Tables) -> DataFrame:
    """Orders (an order spanning categories counts in each), units, net revenue and mean discount
    per category; revenue descending."""
    return (
        totals_by(completed_products(t), ["category_name"])
        .select(
            "category_name",
            F.col("orders").alias("Orders"),
            F.col("units").alias("Units"),
            F.col("revenue").alias("Net_Revenue"),
            discount_pct_of("disc_cents", "disc_n", 2).alias("Avg_Discount"),
        )
        .orderBy(F.desc("Net_Revenue"))
    )


def bi_monthly_trend(t: Tables) -> DataFrame:
    """Revenue, orders and units per yyyy-MM month, the key last; chronological."""
    s = completed_orders(t).filter(F.col("order_date").isNotNull())
    s = s.withColumn("Month", F.date_format("order_date", "yyyy-MM"))
    return (
        order_totals(s, ["Month"])
        .select(F.col("revenue").alias("Revenue"), F.col("orders").alias("Orders"), F.col("units").alias("Units"), "Month")
        .orderBy("Month")
    )


def bi_product(t: Tables) -> DataFrame:
    """Units and net revenue for every sold (product, brand, category, model year); revenue
    descending."""
    return (
        completed_products(t)
        .groupBy("product_name", "brand_name", "category_name", "model_year")
        .agg(F.sum("quantity").cast("long").alias("Units_Sold"), money_sum("revenue").alias("Net_Revenue"))
        .orderBy(F.desc("Net_Revenue"))
    )


def bi_staff(t: Tables) -> DataFrame:
    """Orders handled and net revenue per employee name and order store; namesakes merge."""
    s = completed_orders(t).filter(F.col("staff_name").isNotNull())
    return (
        order_totals(s, ["staff_name", "store_name"])
        .select(
            "staff_name", "store_name", F.col("orders").alias("Orders_Handled"), F.col("revenue").alias("Net_Revenue")
        )
        .orderBy(F.desc("Net_Revenue"))
    )


def bi_store(t: Tables) -> DataFrame:
    """Orders, units, net revenue and mean discount per store (name, city, state); name ascending."""
    return (
        order_totals(completed_orders(t), ["store_name", "store_city", "store_state"])
        .select(
            "store_name",
            "store_city",
            "store_state",
            F.col("orders").alias("Total_Orders"),
            F.col("units").alias("Units_Sold"),
            F.col("revenue").alias("Net_Revenue"),
            discount_pct_of("disc_cents", "disc_n", 2).alias("Avg_Discount"),
        )
        .orderBy("store_name")
    )


EXTRACTS = {
    "brand": bi_brand,
    "category": bi_category,
    "monthly_trend": bi_monthly_trend,
    "product": bi_product,
    "staff": bi_staff,
    "store": bi_store,
    "delayed_shipments": bi_delayed_shipments,
}
