"""Compare sketch estimates with exact results from SQL."""

from bisect import bisect_left, bisect_right

import pytest

from tallyhouse import LiveWarehouse
from tallyhouse.analytics import queries, sketches
from tallyhouse.model import operational as op
from tallyhouse.plain_sql import with_warehouse_ctes
from tallyhouse.sources.tables import OverlaySource
from tests.support import run_sql, collect_sorted_tuples

# These columns must be non-null for a sale to be included; their values are irrelevant.
FILLER_COLUMNS = ["quantity_ordered", "price_each", "customer_name", "city", "country"]
FILLER_COLUMNS += ["sales_rep_employee_number"]


@pytest.fixture(params=["large", "awkward"])
def folder(request, data_dir, extracts):
    return str(data_dir / "sf0.1") if request.param == "large" else extracts["awkward"]


def index_by_key(table) -> dict:
    """Map the first two columns of each row to its remaining values."""
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return {row[:2]: row[2:] for row in rows}


def query_exact_results(extract_dir: str, statement: str) -> dict:
    return index_by_key(run_sql(extract_dir, with_warehouse_ctes(statement)))


def test_order_value_quantiles_are_within_rank_error_bounds(spark, folder):
    exact = query_exact_results(
        folder,
        """SELECT country, year, list(value ORDER BY value)
           FROM (SELECT country, year, order_number, sum(amount) AS value
                 FROM customer_sales GROUP BY ALL)
           GROUP BY ALL""",
    )
    estimates = index_by_key(
        queries.approx_order_value_quantiles(spark, folder).toArrow()
    )
    assert estimates.keys() == exact.keys()
    for key, (values,) in exact.items():
        order_count, *quantiles = estimates[key]
        assert order_count == len(values)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in values
            assert bisect_right(values, value) >= (probability - 0.005) * order_count
            assert bisect_left(values, value) <= (probability + 0.005) * order_count


def test_frequent_product_estimates_are_within_error_bounds(spark, folder):
    exact = query_exact_results(
        folder,
        """SELECT year, product_key, sum(count(*)) OVER (PARTITION BY year)::BIGINT, count(*)
           FROM sales GROUP BY year, product_key""",
    )
    estimates = index_by_key(queries.approx_frequent_products(spark, folder).toArrow())
    assert estimates.keys() >= {
        key
        for key, (total_sales, count) in exact.items()
        if count >= 0.005 * total_sales
    }
    for key, estimate in estimates.items():
        total_sales, count = exact[key]
        assert count >= 0.003 * total_sales
        assert estimate == (total_sales, pytest.approx(count, abs=0.001 * total_sales))


def test_estimates_stay_accurate_when_cardinality_exceeds_sketch_capacity(spark, shop):
    sales_df = spark.range(200_000, numPartitions=4).selectExpr(
        "id AS order_number",
        "id % 70000 AS customer_number",
        "date_add(DATE '2025-01-01', int(id % 90)) AS order_date",
        "CASE WHEN id % 200 = 0 THEN 'often' WHEN id % 400 = 1 THEN 'less' ELSE string(id) END"
        " AS product_code",
        *(f"1 AS {name}" for name in FILLER_COLUMNS),
    )
    tables = {
        table: table.conform(sales_df) for table in (op.ORDER_HEADERS, op.ORDERDETAILS)
    }
    tables[op.CUSTOMERS] = op.CUSTOMERS.conform(sales_df).distinct()
    warehouse = LiveWarehouse(OverlaySource(shop, tables))

    frequent_products = collect_sorted_tuples(
        sketches.estimate_frequent_products(warehouse)
    )
    assert frequent_products == [(2025, "often", 200_000, pytest.approx(1000, abs=200))]
    estimates_df = sketches.estimate_office_customers(
        sketches.sketch_office_customers(warehouse)
    )
    assert collect_sorted_tuples(estimates_df)[0] == (
        "O1",
        "2025",
        90,
        pytest.approx(70_000, rel=0.05),
    )
