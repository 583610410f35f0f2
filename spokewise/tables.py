"""The table bundle every report works on.

``Tables`` holds the nine raw retail tables of one data set and hands out their cleaned forms:

* ``raw(name)``: the table as read, bound to its declared schema by column name.
* ``clean(name)``: the table with repeated rows removed. Rows that agree on the primary key are
  whole-row copies, so deduplicating on the key equals a whole-row distinct and hashes fewer
  columns. Copies are combined on the map side before the exchange on the full key, so a group
  of copies or one very large order never lands whole in one task; per-order rollups combine
  map-side again before they shuffle on ``order_id``.
* ``dim(name)``: a clean dimension, marked for broadcast only when the stored size of its raw
  table, as Spark's plan statistics report it, is under a limit; above it the join stays a
  shuffle join (and adaptive execution may still choose a broadcast at run time).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.schema import PRIMARY_KEYS, SCHEMAS, TABLE_NAMES

# Largest dimension, in bytes of stored data as Spark's statistics report them, that is sent to
# every task instead of shuffling the fact side.
BROADCAST_BYTE_LIMIT = 32 * 1024 * 1024
BROADCAST_LIMIT_CONF = "spokewise.broadcastMaxBytes"

# A task combines repeated rows before it shuffles them, so it keeps its different rows in memory. A few bytes of a
# compressed file hold a row that takes a hundred there; with Spark's default of 128 MB for each task, they spill.
FILE_PART_BYTES = 16 * 1024 * 1024
FILE_PART_CONF = "spark.sql.files.maxPartitionBytes"


def bind_schema(df: DataFrame, table: str) -> DataFrame:
    """Select a table's declared columns by name and cast them to the declared types."""
    schema = SCHEMAS[table]
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"table {table} lacks columns {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if df.schema[f.name].dataType != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def without_copies(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each key, where rows of equal keys are copies.

    The largest value of a column is then its value. It takes half the memory of ``dropDuplicates`` for each
    column, which keeps a flag beside every value, so far fewer rows spill on the way to the shuffle.
    """
    rest = [F.max(f.name).alias(f.name) for f in df.schema.fields if f.name not in keys]
    return df.groupBy(*keys).agg(*rest).select(*df.columns) if rest else df.distinct()


@dataclass
class Tables:
    """The nine retail tables of one data set, as lazy DataFrames."""

    spark: SparkSession
    frames: dict[str, DataFrame]
    _sizes: dict[str, int] = field(default_factory=dict)
    _clean: dict[str, DataFrame] = field(default_factory=dict)
    # Completed sales that were worked out before, at line and at order grain.
    completed_facts: DataFrame | None = None
    completed_orders: DataFrame | None = None
    # Whether the tables were stored without repeated rows.
    distinct: bool = False

    def raw(self, name: str) -> DataFrame:
        """The table as read, repeats and dirty rows included."""
        return self.frames[name]

    def clean(self, name: str) -> DataFrame:
        """The table with repeated rows counted once."""
        if name not in self._clean:
            df = self.raw(name)
            keys = list(PRIMARY_KEYS[name])
            if self.distinct:
                pass
            elif name == "customers":
                df = df.dropDuplicates(keys)
            elif name in ("order_lines", "order_headers", "stocks"):
                # Planned as an aggregate with a map-side partial step: copies collapse before
                # the exchange, and the exchange hashes the whole key, so neither a heavily
                # repeated row nor an order with very many lines lands whole in one task.
                df = without_copies(df, keys)
            # brands, categories, stores, staffs and products are keyed uniquely as delivered.
            self._clean[name] = df
        return self._clean[name]

    def clean_where(self, name: str, condition) -> DataFrame:
        """Clean rows of a table that satisfy ``condition``, filtered before deduplication.

        Repeated rows are whole-row copies, so filtering first gives the same rows while letting
        the condition reach the file scan.
        """
        rows = self.raw(name).filter(condition)
        return rows if self.distinct else without_copies(rows, list(PRIMARY_KEYS[name]))

    def stored_bytes(self, name: str) -> int:
        """Size of the raw table as Spark's plan statistics estimate it (no job is run).

        For file sources this is the size of the files read, an upper bound of what a filtered
        or projected derivative holds on disk. Cached per bundle.
        """
        if name not in self._sizes:
            stats = self.raw(name)._jdf.queryExecution().optimizedPlan().stats()
            self._sizes[name] = int(str(stats.sizeInBytes()))
        return self._sizes[name]

    def broadcast_limit(self) -> int:
        return int(self.spark.conf.get(BROADCAST_LIMIT_CONF, str(BROADCAST_BYTE_LIMIT)))

    def dim(self, name: str, df: DataFrame | None = None) -> DataFrame:
        """A clean table (or ``df`` derived from it) hinted for broadcast when provably small.

        The size check uses the raw table, so what is broadcast is bounded by a known size;
        a larger table stays a shuffle join that adaptive execution may still convert.
        """
        out = self.clean(name) if df is None else df
        if self.stored_bytes(name) <= self.broadcast_limit():
            return F.broadcast(out)
        return out

    # Shorthands for the clean tables.
    @property
    def lines(self) -> DataFrame:
        return self.clean("order_lines")

    @property
    def orders(self) -> DataFrame:
        return self.clean("order_headers")

    @property
    def customers(self) -> DataFrame:
        return self.clean("customers")

    @property
    def stocks(self) -> DataFrame:
        return self.clean("stocks")


def read_tables(spark: SparkSession, path: str, fmt: str = "parquet") -> Tables:
    """Read the nine tables stored as ``<path>/<table>.<fmt>`` with their declared schemas.

    Parquet columns are matched by name, so the files' column order does not matter; giving the
    schema up front spares reading every file footer while the plan is built.

    Unless the session has a limit of its own for the part of a file that one task reads, it gets ``FILE_PART_BYTES``.
    """
    if spark.conf.get(FILE_PART_CONF, None) is None:
        spark.conf.set(FILE_PART_CONF, str(FILE_PART_BYTES))
    frames = {}
    for name in TABLE_NAMES:
        frames[name] = spark.read.schema(SCHEMAS[name]).format(fmt).load(f"{path.rstrip('/')}/{name}.{fmt}")
    return Tables(spark, frames)


def tables_from_frames(spark: SparkSession, frames: dict[str, DataFrame]) -> Tables:
    """A bundle over DataFrames already loaded, for example from a catalog or CSV files."""
    return Tables(spark, {name: bind_schema(frames[name], name) for name in TABLE_NAMES})
