"""Which products are bought together: association rules over completed orders."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.plans.common import orders_of
from spokewise.session import ensure_checkpoint_dir
from spokewise.tables import Tables

PER_MILLE = 1  # baskets in a thousand that must hold a set of products


def baskets(t: Tables) -> DataFrame:
    """``items``, the distinct products of each completed order that has any."""
    lines = t.raw("order_lines").where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    completed = orders_of(t, completed=True).select("order_id")
    return lines.join(completed, "order_id", "left_semi").groupBy("order_id").agg(F.collect_list("product_id").alias("items")).select("items")


def frequent_sets(items: DataFrame, per_mille: int = PER_MILLE) -> tuple[int, DataFrame]:
    """The number of baskets, and (items, baskets) for every product set in at least ``per_mille`` thousandths of them.

    Sets of every size are found by parallel FP-growth: baskets are sent to groups of products in a compressed form, and each
    group grows its frequent sets alone. ``items`` are in ascending order.
    """
    total = items.count()
    least = -(-total * per_mille // 1000)
    # Half a basket less keeps rounding from turning the least number into the next one.
    found = FPGrowth(itemsCol="items", minSupport=max(least - 0.5, 0) / max(total, 1)).fit(items).freqItemsets
    return total, found.select(F.array_sort("items").alias("items"), F.col("freq").alias("baskets"))


def rules_of(total: int, sets: DataFrame) -> DataFrame:
    """(antecedent, consequent, baskets, support, confidence, lift) for every set of two or more and each product in it.

    Every part of a frequent set is frequent itself, so its count is among the sets.
    """
    consequent = F.explode("items").alias("consequent")
    rules = sets.where(F.size("items") > 1).select("items", "baskets", consequent).withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    given = sets.select(F.col("items").alias("antecedent"), F.col("baskets").alias("given"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("baskets").alias("single"))
    confidence = F.col("baskets") / F.col("given")
    return rules.join(given, "antecedent").join(single, "consequent").select(
        "antecedent", "consequent", "baskets", (F.col("baskets") / total).alias("support"), confidence.alias("confidence"), (confidence / (F.col("single") / total)).alias("lift")
    )


def basket_rules_job(t: Tables) -> DataFrame:
    """Rules between products that are bought together, for bundles and recommendations; none is dropped for being weak."""
    ensure_checkpoint_dir(t.spark)
    total, sets = frequent_sets(baskets(t).checkpoint())
    return rules_of(total, sets.checkpoint())
