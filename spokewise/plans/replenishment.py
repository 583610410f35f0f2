"""Reorders: what low stock rows need, what other stores can spare and what must be bought.

A store's demand for a product is what it sold in the 90 days up to the latest order. What it has beyond that is spare, and
what it lacks is needed. To divide a product's spare units, the stores that give are laid one after
another along a line, each as long as its spare units, and the stores that need are laid along the same line. Where
two lie over each other, one sends to the other. So a product takes at most one transfer for each of its stores,
and no store is compared with every other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.session import ensure_checkpoint_dir
from spokewise.tables import Tables

DEMAND_DAYS = 90
LOW_STOCK = 5


def recent_demand(t: Tables, days: int = DEMAND_DAYS) -> DataFrame:
    """``store_id, product_id, demand``: units sold in the ``days`` days that end with the latest order date."""
    last = t.raw("order_headers").agg(F.max("order_date")).scalar()
    recent = t.clean_where("order_headers", F.col("store_id").isNotNull() & (F.col("order_date") > F.date_sub(last, days))).select("order_id", "store_id")
    sold = t.lines.join(recent, "order_id").groupBy("store_id", "product_id").agg(F.sum("quantity").cast("long").alias("demand"))
    return sold.withColumn("demand", F.greatest(F.coalesce("demand", F.lit(0)), F.lit(0)))


def stock_balance(t: Tables) -> DataFrame:
    """Stock rows with a quantity: ``on_hand, demand, needed`` and ``spare`` units."""
    on_hand = F.greatest(F.col("quantity"), F.lit(0)).cast("long")
    rows = t.stocks.where(F.col("quantity").isNotNull()).withColumn("on_hand", on_hand)
    rows = rows.join(recent_demand(t), ["store_id", "product_id"], "left").fillna(0, ["demand"])
    over = F.col("on_hand") - F.col("demand")
    return rows.withColumns({"needed": F.greatest(-over, F.lit(0)), "spare": F.greatest(over, F.lit(0))})


def transfers(balance: DataFrame, below: int = LOW_STOCK) -> DataFrame:
    """``product_id, from_store, to_store, units``: spare units sent to low stock rows that need them.

    Together a product's transfers reach the smaller of its total need and total spare.
    """
    giving, taking = F.col("spare") > 0, (F.col("needed") > 0) & (F.col("quantity") < below)
    sides = balance.where(giving | taking).withColumn("gives", giving).withColumn("units", F.when(giving, F.col("spare")).otherwise(F.col("needed")))
    laid = Window.partitionBy("product_id", "gives").orderBy("store_id")
    start = F.sum("units").over(laid) - F.col("units")
    total = F.sum("units").over(Window.partitionBy("product_id", "gives"))
    ends = sides.withColumns({"start": start, "total": total})
    product = Window.partitionBy("product_id").orderBy("start", "gives")
    so_far, all_rows = product.rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy("product_id")
    reach = F.least(F.max(F.when(F.col("gives"), F.col("total"))).over(all_rows), F.max(F.when(~F.col("gives"), F.col("total"))).over(all_rows))
    both = F.count_if("gives").over(all_rows) * F.count_if(~F.col("gives")).over(all_rows) > 0
    pieces = ends.select(
        "product_id",
        F.last(F.when(F.col("gives"), F.col("store_id")), ignorenulls=True).over(so_far).alias("from_store"),
        F.last(F.when(~F.col("gives"), F.col("store_id")), ignorenulls=True).over(so_far).alias("to_store"),
        (F.least(F.coalesce(F.lead("start").over(product), reach), reach) - F.col("start")).alias("units"),
        both.alias("both"),
    )
    return pieces.where(F.col("both") & (F.col("units") > 0)).drop("both")


def replenishment_job(t: Tables, out_dir: str, below: int = LOW_STOCK) -> DataFrame:
    """Write the transfers to ``<out_dir>/transfers`` and return every low stock row with what it gets and what must be bought.

    Columns: ``store_id, product_id, on_hand, demand, needed, transfer_in, purchase``.
    """
    ensure_checkpoint_dir(t.spark)
    balance = stock_balance(t).checkpoint()
    path = f"{out_dir.rstrip('/')}/transfers"
    transfers(balance, below).write.mode("overwrite").parquet(path)
    sent = t.spark.read.parquet(path).groupBy("product_id", F.col("to_store").alias("store_id")).agg(F.sum("units").alias("transfer_in"))
    low = balance.where(F.col("quantity") < below).join(sent, ["store_id", "product_id"], "left").fillna(0, ["transfer_in"])
    return low.select("store_id", "product_id", "on_hand", "demand", "needed", "transfer_in", (F.col("needed") - F.col("transfer_in")).alias("purchase"))
