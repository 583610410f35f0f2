"""Delimited-file exports: the five insight tables and the seven dashboard extracts."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.plans import extracts, sales
from spokewise.plans.common import store_completed_sales
from spokewise.plans.segmentation import segmented_customers
from spokewise.session import ensure_checkpoint_dir, scratch_path
from spokewise.sources.csv import read_csv_text, write_csv
from spokewise.tables import Tables

INSIGHT_FILES = (
    "insights_store_revenue",
    "insights_category_profit",
    "insights_staff_performance",
    "insights_customer_ltv_segments",
    "insights_top_products",
)
EXTRACT_FILES = ("brand", "category", "monthly_trend", "product", "staff", "store", "delayed_shipments")


def with_stored_sales(t: Tables) -> Tables:
    """The tables with completed sales worked out once for all files; a bundle that has them stays as it is."""
    if t.completed_facts is not None:
        return t
    ensure_checkpoint_dir(t.spark)
    return store_completed_sales(t, scratch_path(t.spark, "spokewise", f"completed-sales-{uuid.uuid4().hex}"))


def _write_and_count(t: Tables, frames: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each frame as ``<folder>/<name>`` and count the data rows read back from it."""
    base = folder.rstrip("/")
    for name, df in frames.items():
        write_csv(df, f"{base}/{name}")
    counts = [
        read_csv_text(t.spark, f"{base}/{name}")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("file_name"), "row_count")
        for name in frames
    ]
    return reduce(DataFrame.unionByName, counts)


def insight_tables(t: Tables, k: int = 4, seed: int = 42, n_init: int = 10, max_iter: int = 300) -> dict[str, DataFrame]:
    """The five insight tables by file name."""
    return {
        "insights_store_revenue": sales.completed_store_revenue(t),
        "insights_category_profit": sales.category_profitability(t).drop("gross_revenue"),
        "insights_staff_performance": sales.completed_staff_performance(t),
        "insights_customer_ltv_segments": segmented_customers(t, k, seed, n_init, max_iter),
        "insights_top_products": sales.top_products_by_revenue(t),
    }


def export_insights(t: Tables, folder: str, **kmeans) -> DataFrame:
    """Write the five insight tables as delimited files with headers; ``file_name, row_count``."""
    return _write_and_count(t, insight_tables(with_stored_sales(t), **kmeans), folder)


def export_bi_extracts(t: Tables, folder: str) -> DataFrame:
    """Write the seven dashboard extracts as delimited files with headers; ``file_name, row_count``."""
    t = with_stored_sales(t)
    frames = {name: extracts.EXTRACTS[name](t) for name in EXTRACT_FILES}
    return _write_and_count(t, frames, folder)
