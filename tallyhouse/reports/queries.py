"""Predefined report queries, each run against a source location."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_size, col, lit

from tallyhouse.functions.calendar import QUARTERLY, SEMI
from tallyhouse.functions.money import total
from tallyhouse.jobs.refresh import refresh
from tallyhouse.model.operational import REPORT_REQUESTS
from tallyhouse.model.table import TOTAL
from tallyhouse.plans.warehouse import LiveWarehouse
from tallyhouse.reports import sections
from tallyhouse.reports.adhoc import query_warehouse
from tallyhouse.reports.dashboard import (
    META,
    STOCK,
    Sections,
    query_stored_dashboard,
    union_sections,
    write_dashboard,
    write_saved_dashboards,
)
from tallyhouse.reports.request import Request
from tallyhouse.reports.saved import run_report_for_requests
from tallyhouse.sources.scratch import scratch_location

SAMPLE_REQUEST = Request(QUARTERLY, "2024-02-15", "2025-08-20", "Kharunet")

MONTHLY_LINE_SALES_SQL = """
    SELECT month(date_key) AS month, date_format(min(date_key), 'MMMM') AS month_name, product_line,
           CAST(sum(quantity_ordered * price_each) AS DECIMAL(38, 2)) AS revenue,
           sum(quantity_ordered) AS units, count(DISTINCT order_number) AS orders
    FROM dim_order_details
    JOIN dim_customer USING (customer_key)
    JOIN dim_product USING (product_key)
    WHERE country = :country AND date_key BETWEEN :date_from AND :date_to
    GROUP BY month(date_key), product_line
"""


def report_stock_health(spark: SparkSession, location: str) -> DataFrame:
    """Return all products ranked by remaining stock."""
    return sections.stock_health(LiveWarehouse.at(spark, location))


def report_city_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return the top 15 (city, year) pairs by revenue."""
    return sections.CITY_SALES.run(LiveWarehouse.at(spark, location))


def report_productline_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return quarterly product line sales over a date range. The country filter has no effect."""
    request = Request(QUARTERLY, "2023-02-15", "2025-05-15", "Velmarra")
    return sections.PRODUCTLINE_SALES.run(LiveWarehouse.at(spark, location), request)


def report_product_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return the top 8 (product, half-year) pairs by revenue, January 2024 to September 2025."""
    request = Request(SEMI, "2024-01-01", "2025-09-30")
    return sections.PRODUCT_SALES.run(LiveWarehouse.at(spark, location), request)


def report_office_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return quarterly office sales for one country, February 2024 to November 2025."""
    request = Request(QUARTERLY, "2024-02-01", "2025-11-30", "Velmarra")
    return sections.OFFICE_SALES.run(LiveWarehouse.at(spark, location), request)


def report_office_sales_named_period(spark: SparkSession, location: str) -> DataFrame:
    """Return quarterly sales for all offices in a named period, H2 2024."""
    request = Request.for_period(2024, "H2", view=QUARTERLY)
    return sections.OFFICE_SALES.run(LiveWarehouse.at(spark, location), request)


def report_city_sales_loose_text(spark: SparkSession, location: str) -> DataFrame:
    """Return one country's top (city, year) pairs, matching on normalized place names."""
    request = Request(country="BREVANNE", loose_text=True)
    return sections.CITY_SALES.run(LiveWarehouse.at(spark, location), request)


def report_filter_options(spark: SparkSession, location: str) -> DataFrame:
    """Return the countries and date range available in the dashboard filters."""
    return sections.filter_options(LiveWarehouse.at(spark, location))


def report_named_periods(spark: SparkSession, location: str) -> DataFrame:
    """Return sales per country for every named period."""
    return sections.sales_by_named_period(LiveWarehouse.at(spark, location))


def query_warehouse_bound(spark: SparkSession, location: str) -> DataFrame:
    """Return one country's monthly sales per product line in 2024, using parameterized SQL."""
    parameters = {
        "country": "Tal'Moresh",
        "date_from": date(2024, 1, 1),
        "date_to": date(2024, 12, 31),
    }
    return query_warehouse(
        LiveWarehouse.at(spark, location), MONTHLY_LINE_SALES_SQL, parameters
    )


def dashboard_document(spark: SparkSession, location: str) -> DataFrame:
    """Write the default dashboard as JSON and return each section's entry count and revenue."""
    warehouse = LiveWarehouse.at(spark, location)
    written_sections = write_dashboard(warehouse, scratch_location(spark, "dashboard"))
    countries = written_sections.pop(META).select(col("countries").alias("entries"))
    return _summarize_sections(written_sections | {"countries": countries})


def publish_dashboards_loose_text(spark: SparkSession, location: str) -> DataFrame:
    """Write every saved request's dashboard with ``loose_text`` on, and summarize the output."""
    warehouse = LiveWarehouse.at(spark, location)
    requests = warehouse.source.read(REPORT_REQUESTS)
    output_dir = scratch_location(spark, "dashboards")
    written_sections = write_saved_dashboards(
        warehouse, output_dir, requests, loose_text=True
    )
    del written_sections[STOCK]
    countries = written_sections.pop(META).select("countries").scalar().alias("entries")
    written_sections["countries"] = requests.select("request_id", countries)
    return _summarize_sections(written_sections, "request_id")


def dashboard_from_stored_facts(spark: SparkSession, location: str) -> DataFrame:
    """Write the warehouse, then run one country's quarterly request from its fact tables alone."""
    warehouse_location = scratch_location(spark, "warehouse")
    refresh(spark, location, warehouse_location)
    reports = query_stored_dashboard(spark, warehouse_location, SAMPLE_REQUEST)
    sales_df = union_sections(
        {report.name: reports[report.name] for report in sections.SALES_REPORTS}
    )
    keys = ("product_name", "product_line", "office_key", "city", "country", "period")
    return sales_df.select(
        "section", "place", *keys, "revenue", "orders", "units", "customers"
    )


def requests_city_sales(spark: SparkSession, location: str) -> DataFrame:
    """Run the city report for every saved request."""
    return _run_saved_requests(spark, location, sections.CITY_SALES)


def requests_productline_sales(spark: SparkSession, location: str) -> DataFrame:
    """Run the product line report for every saved request."""
    return _run_saved_requests(spark, location, sections.PRODUCTLINE_SALES)


def requests_product_sales(spark: SparkSession, location: str) -> DataFrame:
    """Run the product report for every saved request."""
    return _run_saved_requests(spark, location, sections.PRODUCT_SALES)


def requests_office_sales(spark: SparkSession, location: str) -> DataFrame:
    """Run the office report for every saved request, omitting the rank column."""
    return _run_saved_requests(spark, location, sections.OFFICE_SALES).drop("place")


def _summarize_sections(section_dfs: Sections, *keys: str) -> DataFrame:
    """Return the entry count and revenue (null if not applicable) per ``keys`` and section."""
    revenue = aggregate("entries.revenue", lit(0).cast(TOTAL), lambda acc, x: acc + x)
    revenue_exprs = {report.name: revenue for report in sections.SALES_REPORTS}
    page_stats = {
        name: df.select(
            *keys,
            array_size("entries").alias("entries"),
            revenue_exprs.get(name, lit(None).cast(TOTAL)).alias("revenue"),
        )
        for name, df in section_dfs.items()
    }
    grouped = union_sections(page_stats).groupBy(*keys, "section")
    return grouped.agg(
        F.sum("entries").alias("entries"), total("revenue").alias("revenue")
    )


def _run_saved_requests(
    spark: SparkSession, location: str, report: sections.SalesReport
) -> DataFrame:
    warehouse = LiveWarehouse.at(spark, location)
    return run_report_for_requests(
        warehouse, report, warehouse.source.read(REPORT_REQUESTS)
    )
