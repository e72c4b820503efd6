"""Tests for shuffle volume and partition counts when no table is small enough to broadcast."""

from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, inline, lit

from tallyhouse import LiveWarehouse
from tallyhouse.analytics.products import find_frequent_product_pairs
from tallyhouse.analytics.sales import build_sales_cube
from tallyhouse.model import operational as op
from tallyhouse.model import star
from tallyhouse.operators import joins
from tallyhouse.operators.constraints import flag_orphans
from tallyhouse.operators.ranking import add_row_numbers_by_key
from tallyhouse.plans import facts
from tallyhouse.quality.audits import find_payment_date_mismatches
from tallyhouse.quality.checks import count_key_violations
from tallyhouse.reports.dashboard import write_saved_dashboards
from tallyhouse.reports.saved import run_report_for_requests
from tallyhouse.reports.sections import PRODUCT_SALES
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import OverlaySource
from tests.shop import make_order_change
from tests.support import (
    NO_BROADCAST,
    make_dataframe,
    settings,
    collect_shuffle_metrics,
    collect_sorted_tuples,
    watching_writes,
)

NUM_LINES = 12_000
NUM_ORDERS = NUM_LINES // 4
# Uncompressed shuffle size of all lines: 8 bytes each for null flags, four columns and a short key.
NARROW_LINES_BYTES = NUM_LINES * 6 * 8


@pytest.fixture(autouse=True)
def large_tables(spark):
    with settings(spark, NO_BROADCAST):
        yield


@pytest.fixture(scope="module")
def business(spark, shop):
    """Generate orders of four products from four product lines. No product sells twice in a day."""

    def generate_table(table, num_rows, **columns):
        df = spark.range(num_rows, numPartitions=2)
        df = df.select(*(F.expr(expr).alias(name) for name, expr in columns.items()))
        return {table: materialize(table.conform(df))}

    date_expr = "date_add(DATE '2024-12-01', int(id DIV 50))"
    order_exprs = {
        "order_number": "id",
        "customer_number": "1",
        "order_date": date_expr,
    }
    line_exprs = {"order_number": "id DIV 4", "product_code": "id % 400"}
    product_exprs = {
        "product_code": "id",
        "product_name": "id",
        "product_line": "id % 4",
    }
    payment_exprs = {
        "customer_number": "id",
        "check_number": "'CHK-' || string(id)",
        "payment_date": date_expr,
    }
    return OverlaySource(
        shop,
        generate_table(op.ORDER_HEADERS, NUM_ORDERS, **order_exprs)
        | generate_table(
            op.ORDERDETAILS,
            NUM_LINES,
            **line_exprs,
            quantity_ordered="1",
            price_each="2",
        )
        | generate_table(
            op.PRODUCTS,
            400,
            **product_exprs,
            quantity_in_stock="9",
            buy_price="1",
            msrp="3",
        )
        | generate_table(op.PAYMENTS, NUM_ORDERS - 1, **payment_exprs),
    )


@pytest.fixture
def session_tasks(spark, monkeypatch):
    """Return the session's shuffle partition count; lower the task size so the data needs more."""
    monkeypatch.setattr(joins, "_TASK_BYTES", 1000, raising=False)
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def written_shuffles(metric="shuffleRecordsWritten"):
    shuffles = []
    with watching_writes(
        lambda df: shuffles.extend(collect_shuffle_metrics(df, metric))
    ):
        yield shuffles


def large(shuffles, min_rows=NUM_LINES // 2) -> list[int]:
    """Return the partition count of each shuffle that wrote at least ``min_rows`` rows."""
    return [
        num_partitions for num_rows, num_partitions in shuffles if num_rows >= min_rows
    ]


def make_scattered_changes(spark):
    deletes = [make_order_change(n, 9, n) for n in range(1, NUM_ORDERS, 30)]
    update = make_order_change(0, 9, 0, "2025-01-05", 1, [("7", 3, 2)])
    return make_dataframe(spark, op.ORDER_CHANGES, [*deletes, update])


@pytest.mark.parametrize("kind", ["bigint", "int"])
def test_semi_join_handles_null_duplicate_and_narrower_keys(spark, kind):
    df = spark.range(20_000).selectExpr("nullif(id DIV 2, 3) AS key", "id")
    keys_df = spark.range(2000).selectExpr(
        f"CAST(nullif(id DIV 2 * 3, 6) AS {kind}) AS key"
    )
    assert collect_sorted_tuples(joins.semi_join(df, keys_df)) == collect_sorted_tuples(
        df.join(keys_df, "key", "left_semi")
    )


def test_row_numbering_includes_null_keys(spark):
    df = spark.range(500).selectExpr(
        "id DIV 50 AS day", "nullif(id % 50, 7) AS product"
    )
    numbered = add_row_numbers_by_key(df, "number", ["day", "product"])
    assert collect_sorted_tuples(numbered, "number") == [(n + 1,) for n in range(500)]


def test_sum_sparse_preaggregates_skewed_key_before_shuffle(spark):
    product_expr = "if(id % 4 = 0, id, NULL) AS product"
    sales = spark.range(20_000).selectExpr(product_expr, "id % 3 AS day", "1 AS units")
    totals = joins.sum_sparse(sales, ["product"], ["day"], ["units"])
    assert not large(collect_shuffle_metrics(totals), 5100)
    assert collect_sorted_tuples(totals) == collect_sorted_tuples(
        joins.sum_by(sales, ["product", "day"], ["units"])
    )


def test_saved_product_reports_scale_partitions_with_sales_volume(
    spark, business, session_tasks
):
    requests = make_dataframe(spark, op.REPORT_REQUESTS, [{"request_id": 1}])
    results = run_report_for_requests(LiveWarehouse(business), PRODUCT_SALES, requests)
    num_product_years = 2 * 400
    partition_counts = [
        num_partitions
        for num_rows, num_partitions in collect_shuffle_metrics(results)
        if num_rows == num_product_years
    ]
    assert max(partition_counts) > session_tasks
    assert collect_sorted_tuples(results.drop("request_id")) == collect_sorted_tuples(
        PRODUCT_SALES.run(LiveWarehouse(business))
    )


def test_saved_dashboard_writes_do_not_rescan_order_lines(
    spark, business, tmp_path, monkeypatch
):
    original_json = DataFrameWriter.json
    input_files = set()

    def spy_json(writer, path):
        input_files.update(writer._df.inputFiles())
        original_json(writer, path)

    monkeypatch.setattr(DataFrameWriter, "json", spy_json)
    ten_day_request = {
        "request_id": 1,
        "date_from": "2025-01-03",
        "date_to": "2025-01-12",
    }
    requests = make_dataframe(spark, op.REPORT_REQUESTS, [ten_day_request])
    written = write_saved_dashboards(
        LiveWarehouse(business), str(tmp_path / "out"), requests
    )
    assert input_files and input_files.isdisjoint(
        business.read(op.ORDERDETAILS).inputFiles()
    )
    assert (
        collect_sorted_tuples(
            written["productline_sales"].select(inline("entries")), "units"
        )
        == [(500,)] * 4
    )


def test_product_pairs_scale_partitions_with_order_count(business, session_tasks):
    with written_shuffles() as shuffles:
        pairs = find_frequent_product_pairs(LiveWarehouse(business))
    assert min(large(shuffles)) > session_tasks
    assert collect_sorted_tuples(pairs.groupBy("orders_together").count()) == [
        (30, 600)
    ]


def test_date_audit_scales_partitions_with_payment_count(business, session_tasks):
    mismatches = find_payment_date_mismatches(
        business.read(op.ORDER_HEADERS), business.read(op.PAYMENTS)
    )
    assert (
        min(large(collect_shuffle_metrics(mismatches), NUM_ORDERS // 2)) > session_tasks
    )
    assert collect_sorted_tuples(mismatches, "order_number", "finding") == [
        (NUM_ORDERS - 1, "unpaid")
    ]


def test_sales_cube_shuffles_lines_once_by_product_and_once_by_order(business):
    cube = build_sales_cube(LiveWarehouse(business))
    assert [
        num_rows
        for num_rows, _ in collect_shuffle_metrics(cube)
        if num_rows >= NUM_LINES // 2
    ] == [NUM_LINES, NUM_LINES]
    grand_total = cube.filter("coalesce(period, country, product_line) IS NULL")
    assert collect_sorted_tuples(grand_total, "units", "orders") == [
        (NUM_LINES, NUM_ORDERS)
    ]


def test_foreign_key_checks_scale_partitions_with_row_count(business, session_tasks):
    lines = flag_orphans(business.read(op.ORDERDETAILS), op.ORDERDETAILS, business)
    assert min(large(collect_shuffle_metrics(lines))) > session_tasks
    assert collect_sorted_tuples(lines.groupBy("rejection").count()) == [
        (None, NUM_LINES)
    ]


def test_live_daily_sales_are_shuffled_once_by_order_and_once_by_product(business):
    daily_sales = LiveWarehouse(business).read(star.FACT_PRODUCTLINE_SALES)
    assert len(large(collect_shuffle_metrics(daily_sales))) == 2
    assert collect_sorted_tuples(daily_sales, "units_sold") == [(50,)] * (
        NUM_LINES // 50
    )


def test_key_check_scales_partitions_with_key_count(business, session_tasks):
    counts = count_key_violations(business.read, [op.ORDERDETAILS])
    assert min(large(collect_shuffle_metrics(counts))) > session_tasks
    assert collect_sorted_tuples(counts) == [("orderdetails", NUM_LINES, 0, 0)]


@pytest.mark.parametrize("product", ["id DIV 2", "if(id % 4 = 0, id DIV 8, 0)"])
def test_revenue_stays_exact_when_multiplied_after_the_shuffle(spark, product):
    lines = spark.range(20_000).selectExpr(
        f"string({product}) AS product_key",
        "id DIV 5000 AS day",
        "int(array(2147483647, -2147483648, 0, 3, NULL)[id % 5]) AS quantity_ordered",
        "CAST(array(99999999.99, -0.01, NULL)[id % 3] AS DECIMAL(10, 2)) AS price_each",
    )
    sales = facts.compute_line_sales(lines)
    group_keys = ["product_key", "day"]
    totals = facts.aggregate_product_sales(
        sales, lines.select("product_key").distinct(), group_keys, usage=lines
    )
    expected = joins.sum_by(sales, group_keys, ["total_revenue", "units_sold"])
    assert totals.dtypes == expected.dtypes
    assert collect_sorted_tuples(totals) == collect_sorted_tuples(expected)


def get_compression_codecs(df) -> set[str]:
    """Return the compression codecs used by the input files of ``df``."""
    return {url.split(".")[-2] for url in df.inputFiles()}


def with_one_customer_per_order(source) -> OverlaySource:
    """Overlay ``source`` with one customer per order, all assigned to customer 1's sales rep."""
    orders = source.read(op.ORDER_HEADERS).withColumn(
        "customer_number", col("order_number")
    )
    template_customer = (
        source.read(op.CUSTOMERS).filter("customer_number = 1").drop("customer_number")
    )
    customers = op.CUSTOMERS.conform(
        orders.select("customer_number").crossJoin(template_customer)
    )
    return OverlaySource(
        source, {op.ORDER_HEADERS: orders, op.CUSTOMERS: materialize(customers)}
    )


@pytest.mark.parametrize("key", ["id DIV 2", "if(id % 4 = 0, id DIV 8, NULL)"])
def test_sum_sparse_is_exact_for_decimals_of_any_magnitude(spark, key):
    amounts = [
        "9" * 16 + ".99",
        "1" + "0" * 16,
        "-" + "9" * 30 + ".01",
        "-0.01",
        "0",
        None,
        None,
    ]
    amount = get(lit(amounts), (col("id") % 7).cast("int")).cast("decimal(38, 2)")
    df = spark.range(20_000).select(F.expr(key).alias("key"), amount.alias("amount"))
    totals = joins.sum_sparse(df, ["key"], [], ["amount"])
    expected = joins.sum_by(df, ["key"], ["amount"])
    assert totals.dtypes == expected.dtypes
    assert collect_sorted_tuples(totals) == collect_sorted_tuples(expected)
