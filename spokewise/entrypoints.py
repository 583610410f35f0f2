"""Runnable queries: each function takes a Spark session and a folder of Parquet tables
(``<folder>/<table>.parquet``) and returns the query's result as a DataFrame.

The functions read the tables lazily; nothing runs until the result is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewise.plans import customers, extracts, inventory, quality, reports, sales, shipping, views
from spokewise.tables import read_tables


def revenue_by_store(spark: SparkSession, path: str) -> DataFrame:
    return reports.revenue_by_store(read_tables(spark, path))


def revenue_by_brand(spark: SparkSession, path: str) -> DataFrame:
    return reports.revenue_by_brand(read_tables(spark, path))


def brand_revenue_by_store(spark: SparkSession, path: str) -> DataFrame:
    return reports.brand_revenue_by_store(read_tables(spark, path))


def category_revenue(spark: SparkSession, path: str) -> DataFrame:
    return reports.category_revenue(read_tables(spark, path))


def staff_performance(spark: SparkSession, path: str) -> DataFrame:
    return reports.staff_performance(read_tables(spark, path))


def top_customers(spark: SparkSession, path: str) -> DataFrame:
    return reports.top_customers(read_tables(spark, path))


def monthly_revenue(spark: SparkSession, path: str) -> DataFrame:
    return reports.monthly_revenue(read_tables(spark, path))


def shipment_exceptions(spark: SparkSession, path: str) -> DataFrame:
    return reports.shipment_exceptions(read_tables(spark, path))


def stock_levels(spark: SparkSession, path: str) -> DataFrame:
    return reports.stock_levels(read_tables(spark, path))


def best_selling_products(spark: SparkSession, path: str) -> DataFrame:
    return reports.best_selling_products(read_tables(spark, path))


def customers_by_state(spark: SparkSession, path: str) -> DataFrame:
    return reports.customers_by_state(read_tables(spark, path))


def order_status_summary(spark: SparkSession, path: str) -> DataFrame:
    return reports.order_status_summary(read_tables(spark, path))


def discount_analysis(spark: SparkSession, path: str) -> DataFrame:
    return reports.discount_analysis(read_tables(spark, path))


def yoy_growth(spark: SparkSession, path: str) -> DataFrame:
    return reports.yoy_growth(read_tables(spark, path))


def sell_through(spark: SparkSession, path: str) -> DataFrame:
    return reports.sell_through(read_tables(spark, path))


def vw_order_details(spark: SparkSession, path: str) -> DataFrame:
    return views.vw_order_details(read_tables(spark, path))


def vw_store_kpis(spark: SparkSession, path: str) -> DataFrame:
    return views.vw_store_kpis(read_tables(spark, path))


def vw_monthly_revenue(spark: SparkSession, path: str) -> DataFrame:
    return views.vw_monthly_revenue(read_tables(spark, path))


def vw_staff_leaderboard(spark: SparkSession, path: str) -> DataFrame:
    return views.vw_staff_leaderboard(read_tables(spark, path))


def vw_inventory_health(spark: SparkSession, path: str) -> DataFrame:
    return views.vw_inventory_health(read_tables(spark, path))


def vw_customer_ltv(spark: SparkSession, path: str) -> DataFrame:
    return views.vw_customer_ltv(read_tables(spark, path))


def register_views(spark: SparkSession, path: str) -> DataFrame:
    return views.register_views(read_tables(spark, path))


def sales_master(spark: SparkSession, path: str) -> DataFrame:
    return sales.sales_master(read_tables(spark, path))


def completed_sales(spark: SparkSession, path: str) -> DataFrame:
    return sales.completed_sales(read_tables(spark, path))


def sales_row_counts(spark: SparkSession, path: str) -> DataFrame:
    return sales.sales_row_counts(read_tables(spark, path))


def kpi_dashboard(spark: SparkSession, path: str) -> DataFrame:
    return sales.kpi_dashboard(read_tables(spark, path))


def completed_store_revenue(spark: SparkSession, path: str) -> DataFrame:
    return sales.completed_store_revenue(read_tables(spark, path))


def completed_monthly_trend(spark: SparkSession, path: str) -> DataFrame:
    return sales.completed_monthly_trend(read_tables(spark, path))


def completed_brand_revenue(spark: SparkSession, path: str) -> DataFrame:
    return sales.completed_brand_revenue(read_tables(spark, path))


def brand_unit_share(spark: SparkSession, path: str) -> DataFrame:
    return sales.brand_unit_share(read_tables(spark, path))


def category_profitability(spark: SparkSession, path: str) -> DataFrame:
    return sales.category_profitability(read_tables(spark, path))


def completed_staff_performance(spark: SparkSession, path: str) -> DataFrame:
    return sales.completed_staff_performance(read_tables(spark, path))


def model_year_revenue(spark: SparkSession, path: str) -> DataFrame:
    return sales.model_year_revenue(read_tables(spark, path))


def top_products_by_revenue(spark: SparkSession, path: str) -> DataFrame:
    return sales.top_products_by_revenue(read_tables(spark, path))


def delayed_orders(spark: SparkSession, path: str) -> DataFrame:
    return shipping.delayed_orders(read_tables(spark, path))


def delay_summary(spark: SparkSession, path: str) -> DataFrame:
    return shipping.delay_summary(read_tables(spark, path))


def delay_histogram(spark: SparkSession, path: str) -> DataFrame:
    return shipping.delay_histogram(read_tables(spark, path))


def delays_by_store(spark: SparkSession, path: str) -> DataFrame:
    return shipping.delays_by_store(read_tables(spark, path))


def bi_delayed_shipments(spark: SparkSession, path: str) -> DataFrame:
    return shipping.bi_delayed_shipments(read_tables(spark, path))


def stock_detail(spark: SparkSession, path: str) -> DataFrame:
    return inventory.stock_detail(read_tables(spark, path))


def stock_by_store(spark: SparkSession, path: str) -> DataFrame:
    return inventory.stock_by_store(read_tables(spark, path))


def stock_status_distribution(spark: SparkSession, path: str) -> DataFrame:
    return inventory.stock_status_distribution(read_tables(spark, path))


def low_stock(spark: SparkSession, path: str) -> DataFrame:
    return inventory.low_stock(read_tables(spark, path))


def top_customer_states(spark: SparkSession, path: str) -> DataFrame:
    return customers.top_customer_states(read_tables(spark, path))


def top_customer_cities(spark: SparkSession, path: str) -> DataFrame:
    return customers.top_customer_cities(read_tables(spark, path))


def customer_ltv(spark: SparkSession, path: str) -> DataFrame:
    return customers.customer_ltv(read_tables(spark, path))


def top_customers_by_ltv(spark: SparkSession, path: str) -> DataFrame:
    return customers.top_customers_by_ltv(read_tables(spark, path))


def ltv_histogram(spark: SparkSession, path: str) -> DataFrame:
    return customers.ltv_histogram(read_tables(spark, path))


def bi_brand(spark: SparkSession, path: str) -> DataFrame:
    return extracts.bi_brand(read_tables(spark, path))


def bi_category(spark: SparkSession, path: str) -> DataFrame:
    return extracts.bi_category(read_tables(spark, path))


def bi_monthly_trend(spark: SparkSession, path: str) -> DataFrame:
    return extracts.bi_monthly_trend(read_tables(spark, path))


def bi_product(spark: SparkSession, path: str) -> DataFrame:
    return extracts.bi_product(read_tables(spark, path))


def bi_staff(spark: SparkSession, path: str) -> DataFrame:
    return extracts.bi_staff(read_tables(spark, path))


def bi_store(spark: SparkSession, path: str) -> DataFrame:
    return extracts.bi_store(read_tables(spark, path))


def integrity_checks(spark: SparkSession, path: str) -> DataFrame:
    return quality.integrity_checks(read_tables(spark, path))


def constraint_audit(spark: SparkSession, path: str) -> DataFrame:
    return quality.constraint_audit(read_tables(spark, path))


def table_profile(spark: SparkSession, path: str) -> DataFrame:
    return quality.table_profile(read_tables(spark, path))


def describe_orders(spark: SparkSession, path: str) -> DataFrame:
    return quality.describe_orders(read_tables(spark, path))


def describe_order_items(spark: SparkSession, path: str) -> DataFrame:
    return quality.describe_order_items(read_tables(spark, path))


def approx_describe_order_lines(spark: SparkSession, path: str) -> DataFrame:
    return quality.approx_describe_order_lines(read_tables(spark, path))


def status_distribution(spark: SparkSession, path: str) -> DataFrame:
    return quality.status_distribution(read_tables(spark, path))


def order_date_range(spark: SparkSession, path: str) -> DataFrame:
    return quality.order_date_range(read_tables(spark, path))


def _fresh_state_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run's job state, under the shared checkpoint folder."""
    import uuid

    from spokewise.session import scratch_path

    return scratch_path(spark, "spokewise", f"{job}-{uuid.uuid4().hex[:12]}")


def streaming_store_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Per-store totals kept current from order lines read as a file stream (whole table)."""
    from spokewise.streaming import sales_stream

    t = read_tables(spark, path)
    lines = sales_stream.line_stream(spark, sales_stream.file_glob(path, "order_lines.parquet"))
    return sales_stream.run_store_revenue(t, lines, _fresh_state_dir(spark, "store_revenue"))


def streaming_daily_sales(spark: SparkSession, path: str) -> DataFrame:
    """Per-day totals kept current from order lines read as a file stream (whole table)."""
    from spokewise.streaming import sales_stream

    t = read_tables(spark, path)
    lines = sales_stream.line_stream(spark, sales_stream.file_glob(path, "order_lines.parquet"))
    return sales_stream.run_daily_sales(t, lines, _fresh_state_dir(spark, "daily_sales"))


def streaming_shipment_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Late-shipment alerts from order headers read as a file stream (whole table)."""
    from spokewise.streaming import sales_stream

    headers = sales_stream.header_stream(spark, sales_stream.file_glob(path, "order_headers.parquet"))
    return sales_stream.run_shipment_alerts(spark, headers, _fresh_state_dir(spark, "shipment_alerts"))


def derive_clean_columns(spark: SparkSession, path: str) -> DataFrame:
    """Distinct order lines with exact line revenue (staff and customer names are derived alike)."""
    from spokewise.plans import scorecards

    return scorecards.clean_order_lines(read_tables(spark, path))


def store_scorecard(spark: SparkSession, path: str) -> DataFrame:
    from spokewise.plans import scorecards

    return scorecards.store_scorecard(read_tables(spark, path))


def product_performance(spark: SparkSession, path: str) -> DataFrame:
    from spokewise.plans import scorecards

    return scorecards.product_performance(read_tables(spark, path))


def repeat_purchase_rate(spark: SparkSession, path: str) -> DataFrame:
    from spokewise.plans import behaviour

    return behaviour.repeat_purchase_rate(read_tables(spark, path))


def discount_depth_by_brand(spark: SparkSession, path: str) -> DataFrame:
    from spokewise.plans import behaviour

    return behaviour.discount_depth_by_brand(read_tables(spark, path))


def staff_store_crossover(spark: SparkSession, path: str) -> DataFrame:
    from spokewise.plans import behaviour

    return behaviour.staff_store_crossover(read_tables(spark, path))


def approx_distinct_buyers_by_month(spark: SparkSession, path: str) -> DataFrame:
    from spokewise.plans import approximate

    return approximate.approx_distinct_buyers_by_month(read_tables(spark, path))


def approx_order_value_quartiles(spark: SparkSession, path: str) -> DataFrame:
    from spokewise.plans import approximate

    return approximate.approx_order_value_quartiles(read_tables(spark, path))


def segment_features(spark: SparkSession, path: str) -> DataFrame:
    from spokewise.plans import segmentation

    return segmentation.segment_features_of(read_tables(spark, path))


def kmeans_sweep(spark: SparkSession, path: str) -> DataFrame:
    """Cost and silhouette for k = 2..7, best of ten seeded starts each."""
    from spokewise.plans import segmentation

    return segmentation.kmeans_sweep_of(read_tables(spark, path))


def customer_segments(spark: SparkSession, path: str) -> DataFrame:
    from spokewise.plans import segmentation

    return segmentation.customer_segments_of(read_tables(spark, path))


def raw_extract_load(spark: SparkSession, path: str) -> DataFrame:
    """Load the raw extracts into typed and quarantine tables in a fresh folder."""
    from spokewise.sources.raw_load import raw_extract_load as load

    return load(read_tables(spark, path), _fresh_state_dir(spark, "raw_extract_load"))


def create_typed_tables(spark: SparkSession, path: str) -> DataFrame:
    """Create and fill a fresh store database twice; the second run must add nothing.

    Returns ``table_name, row_count`` after the second run. The database lives in a new folder
    under the shared checkpoint folder.
    """
    import uuid

    from spokewise.sources.catalog import create_typed_tables as create
    from spokewise.sources.catalog import table_row_counts

    t = read_tables(spark, path)
    database = f"store_{uuid.uuid4().hex[:12]}"
    location = _fresh_state_dir(spark, "store_database")
    create(t, database, location)
    create(t, database, location)
    return table_row_counts(spark, database)


def export_insights(spark: SparkSession, path: str) -> DataFrame:
    from spokewise.sources.exports import export_insights as export

    return export(read_tables(spark, path), _fresh_state_dir(spark, "insights"))


def export_bi_extracts(spark: SparkSession, path: str) -> DataFrame:
    from spokewise.sources.exports import export_bi_extracts as export

    return export(read_tables(spark, path), _fresh_state_dir(spark, "bi_extracts"))


def sql_reporting_job(spark: SparkSession, path: str) -> DataFrame:
    """The SQL reporting run against a fresh store database; returns the integrity checks."""
    import uuid

    from spokewise.plans import jobs

    t = read_tables(spark, path)
    base = _fresh_state_dir(spark, "sql_reporting")
    return jobs.sql_reporting_job(t, f"store_{uuid.uuid4().hex[:12]}", f"{base}/reports", f"{base}/database")


def notebook_insights_job(spark: SparkSession, path: str) -> DataFrame:
    from spokewise.plans import jobs

    return jobs.notebook_insights_job(read_tables(spark, path), _fresh_state_dir(spark, "notebook_insights"))


def bi_extract_job(spark: SparkSession, path: str) -> DataFrame:
    from spokewise.plans import jobs

    return jobs.bi_extract_job(read_tables(spark, path), _fresh_state_dir(spark, "bi_extract_job"))


def customer_segmentation_job(spark: SparkSession, path: str) -> DataFrame:
    from spokewise.plans import jobs

    return jobs.customer_segmentation_job(read_tables(spark, path), _fresh_state_dir(spark, "segmentation"))


def basket_rules_job(spark: SparkSession, path: str) -> DataFrame:
    from spokewise.plans import baskets

    return baskets.basket_rules_job(read_tables(spark, path))


def replenishment_job(spark: SparkSession, path: str) -> DataFrame:
    """Low stock rows with their transfers and purchases; the transfer list goes to a fresh folder."""
    from spokewise.plans import replenishment

    return replenishment.replenishment_job(read_tables(spark, path), _fresh_state_dir(spark, "replenishment"))


def fulfilment_backlog(spark: SparkSession, path: str) -> DataFrame:
    from spokewise.plans import shipping

    return shipping.fulfilment_backlog(read_tables(spark, path))
