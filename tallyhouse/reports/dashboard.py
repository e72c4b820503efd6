"""Build dashboards for one or many requests, as DataFrames, a single unioned table, or JSON.

A JSON dashboard is a directory with the same layout regardless of data volume::

    meta/            one line: {"countries": [...], "date_min": ..., "date_max": ...}
    <each report>/   lines of {"page": 1, "entries": [...]}

Pages and entries are in report order when the files are read in filename order. Every report has
a page 1, with an empty list if the report has no rows. Pagination prevents a report covering every
product from being collected into one huge array in a single task.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from tallyhouse.operators.joins import union_all
from tallyhouse.plans.warehouse import StoredWarehouse, Warehouse
from tallyhouse.reports.request import DEFAULT_REQUEST, Request
from tallyhouse.reports.saved import run_report_for_requests, date_bucket_start
from tallyhouse.reports.sections import SALES_REPORTS, filter_options, stock_health
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import temporary_tables

STOCK, META = "stock_health", "meta"
PAGE_SIZE = 1_000

Sections = dict[str, DataFrame]


def dashboard(warehouse: Warehouse, request: Request = DEFAULT_REQUEST) -> Sections:
    """Return the five reports keyed by name, followed by the filter options under ``meta``."""
    builders = {
        STOCK: stock_health,
        **{
            report.name: partial(report.run, request=request)
            for report in SALES_REPORTS
        },
        META: partial(filter_options, loose_text=request.loose_text),
    }
    shared_warehouse = warehouse.for_reports(request.dates)
    results = run_concurrently(
        warehouse.spark, lambda build: build(shared_warehouse), builders.values()
    )
    return dict(zip(builders, results, strict=True))


def query_stored_dashboard(
    spark: SparkSession, location: str, request: Request
) -> Sections:
    """Build the dashboard for ``request`` from the stored warehouse at ``location``.

    This is read-only and scans neither the source nor the order lines.
    """
    return dashboard(StoredWarehouse.at(spark, location), request)


def union_sections(sections: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``sections`` with a leading ``section`` column, filling missing columns with null."""
    return union_all(
        df.select(lit(name).alias("section"), "*") for name, df in sections.items()
    )


def build_dashboard_table(
    warehouse: Warehouse, request: Request = DEFAULT_REQUEST
) -> DataFrame:
    """Return the dashboard as one table with ``section``, ``place`` and all report columns.

    The filter options become the sections ``countries`` (one row per country) and ``date_range``.
    """
    sections = dashboard(warehouse, request)
    options = sections.pop(META)
    countries = options.select(posexplode("countries").alias("index", "country"))
    sections["countries"] = countries.select(
        (col("index") + 1).alias("place"), "country"
    )
    sections["date_range"] = options.select(
        lit(1).alias("place"), "date_min", "date_max"
    )
    return union_sections(sections)


def write_dashboard(
    warehouse: Warehouse,
    location: str,
    request: Request = DEFAULT_REQUEST,
    page_size: int = PAGE_SIZE,
) -> Sections:
    """Write one request's dashboard to a new directory and return each section as read back."""
    with temporary_tables():
        reports = dashboard(warehouse, request)
        options = reports.pop(META)
        pages = {name: _paginate(df, page_size) for name, df in reports.items()}
        return _write_json(pages | {META: options}, location)


def write_saved_dashboards(
    warehouse: Warehouse,
    location: str,
    requests: DataFrame,
    loose_text: bool = False,
    page_size: int = PAGE_SIZE,
) -> Sections:
    """Write the dashboards for a table of saved requests, scanning each fact table once.

    The output matches ``write_dashboard``, except that sales report pages start with their
    ``request_id``. Filters don't affect the stock report or ``meta``, so all requests share them.
    """
    with temporary_tables():
        warehouse = warehouse.for_days(date_bucket_start(requests))
        pages = {STOCK: _paginate(stock_health(warehouse), page_size)}
        for report in SALES_REPORTS:
            report_df = run_report_for_requests(warehouse, report, requests, loose_text)
            pages[report.name] = _paginate(
                report_df, page_size, requests.select("request_id")
            )
        return _write_json(
            pages | {META: filter_options(warehouse, loose_text)}, location
        )


def _paginate(
    df: DataFrame, page_size: int, requests: DataFrame | None = None
) -> DataFrame:
    """Group report rows into sorted ``entries`` by ``page``, and by request if given."""
    if requests is None:
        requests = df.sparkSession.range(1, numPartitions=1).select()
    keys = [*requests.columns, "page"]
    entry = struct(*(name for name in df.columns if name not in keys)).alias("entry")
    paged_df = df.withColumn("page", ceil(col("place") / page_size)).select(
        *keys, entry
    )
    paged_df = union_all(
        [paged_df, requests.withColumn("page", lit(1))]
    ).repartitionByRange(*keys)
    # Structs sort by their first field, which here is the rank column, "place".
    entries = transform(
        sort_array(collect_list("entry")), lambda e: e.dropFields("place")
    )
    return (
        paged_df.groupBy(*keys)
        .agg(entries.alias("entries"))
        .sortWithinPartitions(*keys)
    )


def _write_json(sections: Sections, location: str) -> Sections:
    spark = sections[META].sparkSession

    def write_section(name: str) -> DataFrame:
        sections[name].write.json(f"{location}/{name}")
        return spark.read.json(
            f"{location}/{name}", sections[name].schema, mode="FAILFAST"
        )

    return dict(
        zip(sections, run_concurrently(spark, write_section, sections), strict=True)
    )
