"""Late-shipment analyses: orders of any status shipped after their required date, and the daily backlog of open orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.measures import full_name
from spokewise.operators.histogram import histogram
from spokewise.plans.common import customers_with
from spokewise.schema import REJECTED
from spokewise.tables import Tables


def delayed_orders(t: Tables) -> DataFrame:
    """Orders with a positive delay (shipped minus required, in days) at a known store.

    Orders without a ship date, a required date or a known store drop out.
    """
    stores = t.dim("stores", t.clean("stores").select("store_id", "store_name"))
    late = t.clean_where("order_headers", F.col("shipped_date") > F.col("required_date")).withColumn(
        "delay_days", F.datediff("shipped_date", "required_date")
    )
    return late.join(stores, "store_id").select(
        "order_id",
        "customer_id",
        "order_status",
        "order_date",
        "required_date",
        "shipped_date",
        "store_id",
        "staff_id",
        "delay_days",
        "store_name",
    )


def delay_summary(t: Tables) -> DataFrame:
    """Number, longest and mean delay of late shipments."""
    return delayed_orders(t).agg(
        F.count(F.lit(1)).alias("delayed_count"),
        F.max("delay_days").alias("max_delay_days"),
        F.avg("delay_days").alias("avg_delay_days"),
    )


def delay_histogram(t: Tables, bins: int = 20) -> DataFrame:
    """Equal-width histogram of shipment delays, empty bins included."""
    return histogram(delayed_orders(t).select("delay_days"), "delay_days", bins)


def delays_by_store(t: Tables) -> DataFrame:
    """Number and mean delay of late shipments per store name."""
    return delayed_orders(t).groupBy("store_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("delay_days").alias("mean")
    )


def bi_delayed_shipments(t: Tables) -> DataFrame:
    """Dashboard extract: every late-shipped order with the customer's name; order id ascending."""
    return (
        delayed_orders(t)
        .join(customers_with(t, full_name().alias("full_name")), "customer_id")
        .select("order_id", "full_name", "order_date", "required_date", "shipped_date", "delay_days", "store_name")
        .orderBy("order_id")
    )


def fulfilment_backlog(t: Tables) -> DataFrame:
    """Per store and day: orders placed and shipped, and those open or overdue at its end.

    Rejected orders and those without a store or order date are left out. An order is open from its order date until the
    day before it ships, and overdue from the day after its required date, so each order adds at most two starts
    and two ends; running totals of these per store give the open orders of every day, without a row for each order and day.
    """
    known = F.col("store_id").isNotNull() & F.col("order_date").isNotNull() & (F.coalesce("order_status", F.lit(0)) != REJECTED)
    orders = t.clean_where("order_headers", known).select("store_id", "order_date", "required_date", "shipped_date")
    late = F.greatest(F.col("order_date"), F.date_add("required_date", 1))
    changes = ("placed", "shipped", "opened", "overdue")
    event = lambda day, when=F.lit(True), **change: F.when(when, F.struct(day.alias("day"), *(F.lit(change.get(c, 0)).alias(c) for c in changes)))
    overdue = F.col("required_date").isNotNull() & (F.col("shipped_date").isNull() | (F.col("shipped_date") > late))
    shipped = F.col("shipped_date").isNotNull()
    events = F.array(
        event(F.col("order_date"), placed=1, opened=1),
        event(F.col("shipped_date"), shipped, shipped=1),
        event(F.greatest("shipped_date", "order_date"), shipped, opened=-1),
        event(late, overdue, overdue=1),
        event(F.col("shipped_date"), shipped & overdue, overdue=-1),
    )
    daily = orders.select("store_id", F.inline(F.filter(events, lambda e: e.isNotNull()))).groupBy("store_id", "day").agg(*(F.sum(c).alias(c) for c in changes))
    # The calendar has one row per store and day, whatever the number of orders.
    placed = daily.where("placed > 0")
    first, last = placed.agg(F.min("day")).scalar(), placed.agg(F.max("day")).scalar()
    days = placed.select("store_id").distinct().select("store_id", F.explode(F.sequence(first, last)).alias("day"))
    rows = days.join(daily, ["store_id", "day"], "left").fillna(0, list(changes))
    so_far = Window.partitionBy("store_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select("store_id", "day", "placed", "shipped", F.sum("opened").over(so_far).alias("open_orders"), F.sum("overdue").over(so_far).alias("overdue_orders"))
