"""The store database: typed catalog tables created once and filled without duplicates."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.schema import SCHEMAS, TABLE_NAMES
from spokewise.tables import Tables


def create_typed_tables(t: Tables, database: str, location: str | None = None) -> None:
    """Create ``database`` and its nine typed tables if absent, each filled with distinct rows.

    A table that exists is left untouched, so a rerun adds nothing. Each table is created and
    filled in one statement (create-as-select), so a failed run leaves no half-filled table behind.
    """
    spark = t.spark
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    for name in TABLE_NAMES:
        qualified = f"`{database}`.`{name}`"
        if spark.catalog.tableExists(f"{database}.{name}"):
            continue
        rows = t.clean(name).select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])
        rows.write.mode("ignore").format("parquet").saveAsTable(qualified)


def table_row_counts(spark: SparkSession, database: str) -> DataFrame:
    """``table_name, row_count`` for the nine tables of ``database``."""
    counts = [
        spark.table(f"`{database}`.`{name}`").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in TABLE_NAMES
    ]
    return reduce(DataFrame.unionByName, counts)


def catalog_tables(spark: SparkSession, database: str) -> Tables:
    """The nine tables of the store database as a bundle. They were filled without repeated rows, so none are removed again."""
    from spokewise.tables import tables_from_frames

    stored = tables_from_frames(spark, {name: spark.table(f"`{database}`.`{name}`") for name in TABLE_NAMES})
    return replace(stored, distinct=True)
