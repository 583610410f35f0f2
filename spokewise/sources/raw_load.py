"""Loading raw extracts into typed tables with duplicates dropped and bad rows quarantined.

For each of the nine extracts: repeated rows are dropped, and of the distinct rows those with a
null key column or with a non-null reference that matches no row of its parent are set aside
with the rule they broke. Parents are matched on all their distinct rows, before their own
quarantine. The typed tables and the quarantine are written with overwrite, so a rerun on the
same input leaves the same tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.schema import FOREIGN_KEYS, PRIMARY_KEYS, TABLE_NAMES
from spokewise.session import ensure_checkpoint_dir
from spokewise.tables import Tables


def _broken_rules(t: Tables, table: str) -> tuple[DataFrame, Column]:
    """Distinct rows of ``table`` with one marker column per reference, and the first rule broken."""
    df = t.raw(table).distinct()
    rules: list[Column] = []
    keys = PRIMARY_KEYS[table]
    key_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    rules.append(F.when(key_null, F.lit(f"null key {','.join(keys)}")))
    for i, (child, col, parent, pcol) in enumerate(FOREIGN_KEYS):
        if child != table:
            continue
        marker = f"_ref{i}"
        parent_keys = t.clean(parent).select(F.col(pcol).alias(col)).distinct().withColumn(marker, F.lit(True))
        df = df.join(t.dim(parent, parent_keys), col, "left")
        rules.append(
            F.when(F.col(col).isNotNull() & F.col(marker).isNull(), F.lit(f"unknown {col} in {parent}"))
        )
    return df, F.coalesce(*rules)


def raw_extract_load(t: Tables, out_dir: str) -> DataFrame:
    """Write ``<out_dir>/tables/<table>`` and ``<out_dir>/quarantine/<table>`` for every extract.

    Returns ``table_name, rows_read, duplicates_dropped, rows_quarantined, rows_written``, counted
    from the raw input and from the tables as written.
    """
    spark = t.spark
    ensure_checkpoint_dir(spark)
    base = out_dir.rstrip("/")
    summaries = []
    for table in TABLE_NAMES:
        flagged, rule = _broken_rules(t, table)
        columns = t.raw(table).columns
        flagged = flagged.select(*columns, rule.alias("rule")).checkpoint()
        flagged.filter(F.col("rule").isNull()).select(*columns).write.mode("overwrite").parquet(f"{base}/tables/{table}")
        flagged.filter(F.col("rule").isNotNull()).write.mode("overwrite").parquet(f"{base}/quarantine/{table}")
        read = t.raw(table).agg(F.count(F.lit(1)).alias("rows_read"))
        distinct = t.raw(table).distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
        written = spark.read.parquet(f"{base}/tables/{table}").agg(F.count(F.lit(1)).alias("rows_written"))
        quarantined = spark.read.parquet(f"{base}/quarantine/{table}").agg(
            F.count(F.lit(1)).alias("rows_quarantined")
        )
        stacked = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), [read, distinct, written, quarantined]
        )
        merged = stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])
        summaries.append(
            merged.select(
                F.lit(table).alias("table_name"),
                "rows_read",
                (F.col("rows_read") - F.col("distinct_rows")).alias("duplicates_dropped"),
                "rows_quarantined",
                "rows_written",
            )
        )
    return reduce(DataFrame.unionByName, summaries)
