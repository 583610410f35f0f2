"""Streaming totals equal the batch result whatever the batch boundaries and restarts."""

from __future__ import annotations

import os
import tempfile

from conftest import assert_same_rows, duck_frame
from spokewise.plans import reference_sql
from spokewise.streaming import sales_stream
from spokewise.tables import read_tables


def _feed(spark, folder: str, parts: int) -> list:
    """The order lines cut into ``parts`` arrivals, each written later as its own files."""
    lines = spark.read.parquet(f"{folder}/order_lines.parquet")
    return lines.randomSplit([1.0] * parts, seed=11)


def test_store_revenue_survives_restarts(spark, odd_dir):
    t = read_tables(spark, odd_dir)
    src = tempfile.mkdtemp(prefix="spokewise-stream-src-") + "/order_lines"
    state = tempfile.mkdtemp(prefix="spokewise-stream-state-")
    arrivals = _feed(spark, odd_dir, 3)
    # The first run sees one arrival; after a stop, two more arrive and a second run resumes.
    arrivals[0].write.mode("append").parquet(src)
    sales_stream.run_store_revenue(t, sales_stream.line_stream(spark, src), state)
    for part in arrivals[1:]:
        part.write.mode("append").parquet(src)
    result = sales_stream.run_store_revenue(t, sales_stream.line_stream(spark, src), state)
    assert_same_rows(result, duck_frame(odd_dir, reference_sql("streaming_store_revenue")))


def test_daily_sales_match_batch(spark, odd_dir):
    t = read_tables(spark, odd_dir)
    src = tempfile.mkdtemp(prefix="spokewise-stream-src-") + "/order_lines"
    for part in _feed(spark, odd_dir, 3):
        part.repartition(2).write.mode("append").parquet(src)
    state = tempfile.mkdtemp(prefix="spokewise-stream-state-")
    result = sales_stream.run_daily_sales(t, sales_stream.line_stream(spark, src, files_per_batch=1), state)
    assert_same_rows(result, duck_frame(odd_dir, reference_sql("streaming_daily_sales")))


def test_a_run_resumes_after_a_stop_between_totals_and_commit(spark, odd_dir):
    t = read_tables(spark, odd_dir)
    src = tempfile.mkdtemp(prefix="spokewise-stream-src-") + "/order_lines"
    state = tempfile.mkdtemp(prefix="spokewise-stream-state-")
    first, second = _feed(spark, odd_dir, 2)
    first.write.mode("append").parquet(src)
    sales_stream.run_store_revenue(t, sales_stream.line_stream(spark, src), state)
    commits = f"{state}/checkpoint/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    second.write.mode("append").parquet(src)
    result = sales_stream.run_store_revenue(t, sales_stream.line_stream(spark, src), state)
    assert_same_rows(result, duck_frame(odd_dir, reference_sql("streaming_store_revenue")))


def test_totals_beyond_a_long_stay_exact(spark):
    part = spark.createDataFrame([(1, 1, 1, 9 * 10**18, 1)] * 3, "orders long, units long, units_n long, net_e4 long, net_n long")
    assert part.agg(*sales_stream._totals()).first()["net_e4"] == 27 * 10**18
