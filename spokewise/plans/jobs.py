"""End-to-end jobs: the SQL reporting run, the notebook insights run, the dashboard extract run
and the customer segmentation run. Each takes the table bundle and folders to write to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.plans import quality, reports, views
from spokewise.plans.extracts import bi_store
from spokewise.plans.sales import kpi_dashboard
from spokewise.plans.segmentation import segment_summary, segmented_customers
from spokewise.sources.catalog import catalog_tables, create_typed_tables
from spokewise.sources.csv import write_csv
from spokewise.sources.exports import export_bi_extracts, export_insights, with_stored_sales
from spokewise.tables import Tables

SQL_REPORTS = (
    "revenue_by_store",
    "revenue_by_brand",
    "brand_revenue_by_store",
    "category_revenue",
    "staff_performance",
    "top_customers",
    "monthly_revenue",
    "shipment_exceptions",
    "stock_levels",
    "best_selling_products",
    "customers_by_state",
    "order_status_summary",
    "discount_analysis",
    "yoy_growth",
    "sell_through",
)


def sql_reporting_job(t: Tables, database: str, report_dir: str, location: str | None = None) -> DataFrame:
    """Create and fill the typed store database, run the checks, write the fifteen reports to
    ``report_dir`` and publish the six views. Returns the five integrity-check rows.

    The checks never block the reports. The reports and views read the catalog tables, which hold
    each distinct input row once.
    """
    create_typed_tables(t, database, location)
    stored = catalog_tables(t.spark, database)
    base = report_dir.rstrip("/")
    for name in SQL_REPORTS:
        getattr(reports, name)(stored).write.mode("overwrite").parquet(f"{base}/{name}")
    views.register_views(stored)
    return quality.integrity_checks(stored)


def notebook_insights_job(t: Tables, export_dir: str, **kmeans) -> DataFrame:
    """Compute the headline KPIs and write the five insight files; returns the KPI row."""
    t = with_stored_sales(t)
    export_insights(t, export_dir, **kmeans)
    return kpi_dashboard(t)


def bi_extract_job(t: Tables, export_dir: str) -> DataFrame:
    """Write the seven dashboard extracts and return the store extract."""
    t = with_stored_sales(t)
    export_bi_extracts(t, export_dir)
    return bi_store(t)


def customer_segmentation_job(t: Tables, out_dir: str, k: int = 4, seed: int = 42, n_init: int = 10,
                              max_iter: int = 300) -> DataFrame:
    """Segment completed-order customers, label the segments, and write the results.

    Writes ``<out_dir>/customer_segments`` (Parquet, the durable result), the same rows as a
    delimited file with a header at ``<out_dir>/customer_segments_csv`` and the per-segment summary
    at ``<out_dir>/segment_summary``, which is also published as the view ``segment_summary``.
    Returns the written segments: ``customer_id, total_orders, lifetime_value, lifespan_days,
    segment_label``.
    """
    spark = t.spark
    base = out_dir.rstrip("/")
    segmented = segmented_customers(t, k, seed, n_init, max_iter)
    result = segmented.select("customer_id", "total_orders", "lifetime_value", "lifespan_days", "segment_label")
    result.write.mode("overwrite").parquet(f"{base}/customer_segments")
    written = spark.read.parquet(f"{base}/customer_segments")
    write_csv(written, f"{base}/customer_segments_csv")
    segment_summary(written).write.mode("overwrite").parquet(f"{base}/segment_summary")
    spark.read.parquet(f"{base}/segment_summary").createOrReplaceTempView("segment_summary")
    return written.select(
        "customer_id",
        "total_orders",
        F.col("lifetime_value").cast("decimal(38,4)").alias("lifetime_value"),
        "lifespan_days",
        "segment_label",
    )
