"""Connected components of a graph held as a table of links."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def release(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps whose results are checkpointed.

    It does so once the session's JVM has collected their plans as garbage, which on an idle heap
    can take half an hour; meanwhile every step's files would add up on the executors' disks.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def stars(members: DataFrame, group: str, node: str) -> DataFrame:
    """Links (a, b), b < a, from each member of a group to the group's smallest: as few as join it. Checkpointed."""
    lowest = F.expr(f"min({node}) over (partition by {group})")
    return members.select(F.col(node).alias("a"), lowest.alias("b")).where("a > b").distinct().checkpoint()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its smallest node.

    Each round links every node to the smallest neighbour of its smaller neighbours, so paths shrink
    to stars in a number of rounds that grows with the logarithm of their length. Links never grow
    in number. Each round is checkpointed; that also lets the next joins split a busy node.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        release(links.sparkSession)
        lowest = edges.groupBy("a").agg(F.min("b").alias("low")).checkpoint()
        joined = edges.join(lowest, "a")
        direct = lowest.select("a", F.col("low").alias("b"))
        edges = direct.unionByName(joined.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct().checkpoint()
        lowest = edges.groupBy("a").agg(F.min("b").alias("low")).checkpoint().withColumnRenamed("a", "b")
        edges = edges.join(lowest, "b", "left").select("a", F.coalesce("low", "b").alias("b")).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots.select(F.col("b").alias("node"), F.col("b").alias("component")))
