"""Upserting a batch into a stored table by key, with versioned, all-or-nothing commits.

A stored table is a folder of versions ``v00000001``, ``v00000002``, ... Each version is a complete
Parquet copy written by one Spark job; Spark writes ``_SUCCESS`` only after the job commits, so a
version without it belongs to a failed run and is never read. A retried version is written to a
fresh folder (``v00000002_<attempt>``), so no run ever overwrites another run's files. A merge reads the newest committed
version, combines it with the batch in one full outer join on the key, and writes the result as
the next version. A failed merge leaves the table as it was; rerunning it, or merging the same
batch twice, gives the same content.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PREFIX = "v"


def _fs(spark: SparkSession, root: str):
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _listing(spark: SparkSession, root: str) -> dict[int, list[tuple[str, bool]]]:
    """Version number -> [(folder path, committed)] for every version folder under ``root``."""
    fs, path = _fs(spark, root)
    found: dict[int, list[tuple[str, bool]]] = {}
    if not fs.exists(path):
        return found
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        digits = name[len(_PREFIX):].split("_")[0]
        if status.isDirectory() and name.startswith(_PREFIX) and digits.isdigit():
            marker = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            found.setdefault(int(digits), []).append((status.getPath().toString(), bool(fs.exists(marker))))
    return found


def _versions(spark: SparkSession, root: str) -> tuple[list[int], list[int]]:
    """(all version numbers present, committed version numbers), ascending."""
    found = _listing(spark, root)
    committed = [n for n, folders in found.items() if any(ok for _, ok in folders)]
    return sorted(found), sorted(committed)


def _committed_path(spark: SparkSession, root: str, n: int) -> str:
    folders = sorted(p for p, ok in _listing(spark, root).get(n, []) if ok)
    return folders[0]


def _version_path(root: str, n: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{n:08d}"


def new_version_path(spark: SparkSession, root: str, n: int) -> str:
    """A folder for version ``n`` that no earlier attempt has used."""
    if n in _listing(spark, root):
        return f"{_version_path(root, n)}_{uuid.uuid4().hex[:12]}"
    return _version_path(root, n)


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version of the table at ``root``, or None."""
    _, committed = _versions(spark, root)
    return _committed_path(spark, root, committed[-1]) if committed else None


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed version of the table at ``root``."""
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(path)


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version of the table at ``root`` and return its path."""
    present, _ = _versions(df.sparkSession, root)
    path = new_version_path(df.sparkSession, root, (present[-1] + 1) if present else 1)
    df.write.mode("errorifexists").parquet(path)
    return path


def merge_into(spark: SparkSession, root: str, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert ``batch`` into the table at ``root`` on ``keys`` and return the merged table.

    A key present in the batch takes the batch row's values, nulls included; a new key is
    inserted; nothing is deleted. Rows of the batch that agree on the key must be copies of one
    another (repeated deliveries); one of them is kept. Without a committed version the batch
    alone becomes the first version.
    """
    columns = batch.columns
    incoming = batch.dropDuplicates(keys).withColumn("_from_batch", F.lit(True))
    path = current_version(spark, root)
    if path is None:
        merged = incoming.drop("_from_batch")
    else:
        existing = spark.read.parquet(path).select(*columns)
        values = [c for c in columns if c not in keys]
        joined = existing.alias("e").join(incoming.alias("b"), keys, "full_outer")
        merged = joined.select(
            *keys,
            *[
                F.when(F.col("b._from_batch"), F.col(f"b.{c}")).otherwise(F.col(f"e.{c}")).alias(c)
                for c in values
            ],
        )
    written = write_version(merged.select(*columns), root)
    return spark.read.parquet(written)
