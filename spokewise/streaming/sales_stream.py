"""Streaming sales totals and shipment alerts with Structured Streaming.

Order lines arrive as a file stream. Repeated deliveries of a line are recognised with keyed
state (Spark's streaming deduplication, kept in the state store), so each micro-batch passes only
lines never seen before, plus a marker for each order seen for the first time. These deltas are
joined to the (static) order headers and rolled up per store or per order date inside
``foreachBatch``.

The running totals form a versioned table: batch ``n`` writes version ``n + 1`` as the previous
totals plus its deltas, and only if that version is not yet committed. Together with the query
checkpoint (offsets and state) this makes every batch count exactly once across stops, restarts
and replays. Late-entered orders simply add to the total of their own, earlier, day.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.measures import net
from spokewise.operators.merge import _committed_path, _versions, new_version_path
from spokewise.schema import SCHEMAS
from spokewise.tables import Tables

STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Each batch reads the order headers once more, so it should be worth it.
FILES_PER_BATCH = 1000


def file_glob(folder: str, name: str) -> str:
    """A glob naming one file (or folder) ``name`` in ``folder``; a file stream source needs a
    folder or a pattern rather than a plain file path."""
    return f"{folder.rstrip('/')}/{{{name}}}"


def line_stream(spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Order lines read as a stream of Parquet files at ``path`` (a folder or a glob)."""
    return (
        spark.readStream.schema(SCHEMAS["order_lines"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def order_deltas(lines: DataFrame) -> DataFrame:
    """Per micro-batch: lines never counted before, and one marker row per order seen first.

    Two deduplications keep their keys in the state store: one on ``(order_id, item_id)`` passes
    each line once, one on ``order_id`` passes the first line of each order. Their union carries
    ``new_order`` (true on the marker rows) with the line's quantity and net in 1/10000.
    """
    base = lines.select(
        "order_id",
        "item_id",
        F.col("quantity").cast("long").alias("quantity"),
        (net() * F.lit(10_000)).cast("long").alias("net_e4"),
    )
    fresh = base.dropDuplicates(["order_id", "item_id"]).select(
        "order_id", F.lit(False).alias("new_order"), "quantity", "net_e4"
    )
    first = base.dropDuplicates(["order_id"]).select(
        "order_id",
        F.lit(True).alias("new_order"),
        F.lit(None).cast("long").alias("quantity"),
        F.lit(None).cast("long").alias("net_e4"),
    )
    return fresh.unionByName(first)


def _line_totals() -> list:
    """Aggregates of delta rows: new orders, units, net and the counts of known terms."""
    return [
        F.sum(F.col("new_order").cast("long")).alias("orders"),
        F.sum("quantity").alias("units"),
        F.count("quantity").alias("units_n"),
        F.sum(F.col("net_e4").cast("decimal(38,0)")).alias("net_e4"),
        F.count("net_e4").alias("net_n"),
    ]


def _totals() -> list:
    """Aggregates that add running totals together."""
    counts = [F.sum(c).alias(c) for c in ("orders", "units", "units_n", "net_n")]
    return [*counts, F.sum(F.col("net_e4").cast("decimal(38,0)")).alias("net_e4")]


def _latest_before(spark: SparkSession, root: str, version: int) -> str | None:
    _, committed = _versions(spark, root)
    earlier = [v for v in committed if v < version]
    return _committed_path(spark, root, earlier[-1]) if earlier else None


def _totals_writer(orders: DataFrame, keys: list[str], root: str):
    """``foreachBatch`` function adding a batch's deltas to the versioned totals at ``root``."""

    def write(deltas: DataFrame, batch_id: int) -> None:
        spark = deltas.sparkSession
        version = batch_id + 1
        _, committed = _versions(spark, root)
        if version in committed:
            # A replay of a batch whose totals are already written. Reading it all commits its state.
            deltas.write.format("noop").mode("overwrite").save()
            return
        grouped = deltas.join(orders, "order_id").groupBy(*keys).agg(*_line_totals())
        prev = _latest_before(spark, root, version)
        if prev is not None:
            grouped = spark.read.parquet(prev).unionByName(grouped).groupBy(*keys).agg(*_totals())
        grouped.write.mode("errorifexists").parquet(new_version_path(spark, root, version))

    return write


def read_totals(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """The newest committed totals with units and net revenue in their reporting types."""
    _, committed = _versions(spark, root)
    if committed:
        df = spark.read.parquet(_committed_path(spark, root, committed[-1]))
    else:
        types = {f.name: f.dataType.simpleString() for table in ("stores", "order_headers") for f in SCHEMAS[table]}
        empty = ", ".join(f"{k} {types[k]}" for k in keys)
        df = spark.createDataFrame([], f"{empty}, orders long, units long, units_n long, net_e4 decimal(38,0), net_n long")
    return df.select(
        *keys,
        F.col("orders").alias("orders"),
        F.when(F.col("units_n") > 0, F.col("units")).alias("units"),
        F.when(F.col("net_n") > 0, (F.col("net_e4").cast("decimal(38,0)") / F.lit(10_000)).cast("decimal(38,4)")).alias(
            "net_revenue"
        ),
    )


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None):
        spark.conf.set(key, STATE_PROVIDER)


def run_store_revenue(t: Tables, lines: DataFrame, state_dir: str) -> DataFrame:
    """Consume ``lines`` up to now, keeping per-store totals current under ``state_dir``.

    Returns ``store_id, store_name, total_orders, units_sold, net_revenue`` as of the last batch.
    Run again with the same ``state_dir`` to resume where the previous run stopped.
    """
    spark = t.spark
    _use_rocksdb(spark)
    base = state_dir.rstrip("/")
    stores = t.dim("stores", t.clean("stores").select("store_id", "store_name"))
    orders = t.orders.select("order_id", "store_id").join(stores, "store_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        writer = order_deltas(lines).writeStream.foreachBatch(
            _totals_writer(orders, ["store_id", "store_name"], f"{base}/totals")
        )
        _run(writer, f"{base}/checkpoint")
    finally:
        orders.unpersist()
    return read_totals(spark, f"{base}/totals", ["store_id", "store_name"]).select(
        "store_id",
        "store_name",
        F.col("orders").alias("total_orders"),
        F.col("units").alias("units_sold"),
        "net_revenue",
    )


def run_daily_sales(t: Tables, lines: DataFrame, state_dir: str) -> DataFrame:
    """Consume ``lines`` up to now, keeping per-day totals current under ``state_dir``.

    Returns ``order_date, orders, units, net_revenue``; a late-entered order updates its own day.
    """
    spark = t.spark
    _use_rocksdb(spark)
    base = state_dir.rstrip("/")
    orders = t.orders.select("order_id", "order_date").filter(F.col("order_date").isNotNull()).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        writer = order_deltas(lines).writeStream.foreachBatch(
            _totals_writer(orders, ["order_date"], f"{base}/totals")
        )
        _run(writer, f"{base}/checkpoint")
    finally:
        orders.unpersist()
    return read_totals(spark, f"{base}/totals", ["order_date"])


def header_stream(spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Order headers read as a stream of Parquet files at ``path``."""
    return (
        spark.readStream.schema(SCHEMAS["order_headers"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def run_shipment_alerts(spark: SparkSession, headers: DataFrame, state_dir: str) -> DataFrame:
    """One alert per distinct order shipped after its required date, written exactly once.

    Repeats of late headers are dropped with keyed state, which holds late orders only; alerts go to a Parquet sink whose commit log
    makes each batch's output appear once across restarts. Returns all alerts written so far.
    """
    _use_rocksdb(spark)
    base = state_dir.rstrip("/")
    alerts = (
        headers.filter(F.col("shipped_date") > F.col("required_date"))
        .dropDuplicates(["order_id"])
        .select(
            "order_id",
            "store_id",
            "staff_id",
            "required_date",
            "shipped_date",
            F.datediff("shipped_date", "required_date").alias("delay_days"),
        )
    )
    writer = alerts.writeStream.format("parquet").option("path", f"{base}/alerts").outputMode("append")
    _run(writer, f"{base}/checkpoint")
    return spark.read.schema(
        "order_id long, store_id long, staff_id long, required_date date, shipped_date date, delay_days int"
    ).parquet(f"{base}/alerts")
