import json
from datetime import date, timedelta
from pathlib import Path

import pytest

from tallyhouse import (
    LiveWarehouse,
    Request,
    create_warehouse,
)
from tallyhouse.model import operational as op
from tallyhouse.plain_sql import load_query_sql
from tallyhouse.reports import queries
from tallyhouse.reports.sections import (
    CITY_SALES,
    OFFICE_SALES,
    PRODUCT_SALES,
    PRODUCTLINE_SALES,
    SALES_REPORTS,
    filter_options,
    stock_health,
)
from tests.shop import SHOP, with_filtered_table, with_extra_rows
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    make_records,
    run_sql,
    collect_sorted_tuples,
    write_extract,
)


def revenue(report, warehouse, **request) -> float:
    return sum(
        row.revenue for row in report.run(warehouse, Request(**request)).collect()
    )


def documents(output_dir: Path) -> list[dict]:
    """Read JSON Lines records in file order, keeping decimals as strings to preserve their format."""
    file_contents = (path.read_text() for path in sorted(output_dir.glob("*.json")))
    return [
        json.loads(line, parse_float=str)
        for text in file_contents
        for line in text.splitlines()
    ]


def test_named_periods_resolve_to_date_ranges():
    assert Request.for_period(2024, "Q1").dates == (date(2024, 1, 1), date(2024, 3, 31))
    assert Request.for_period(2024, "H1").dates == (date(2024, 1, 1), date(2024, 6, 30))
    assert Request.for_period(2024, "Y").dates == (date(2024, 1, 1), date(2024, 12, 31))
    with pytest.raises(ValueError, match="Q5"):
        Request.for_period(2024, "Q5")


def test_normalized_text_matching_is_opt_in(shop):
    source = with_filtered_table(shop, op.CUSTOMERS, "customer_number <> 2")
    customer = {
        "customer_number": 2,
        "customer_name": "Birch",
        "sales_rep_employee_number": 2,
    }
    customer |= {"city": "BÉRGEN ", "country": "norway"}
    warehouse = LiveWarehouse(with_extra_rows(source, op.CUSTOMERS, customer))
    assert revenue(CITY_SALES, warehouse, country="norway") == 32
    assert collect_sorted_tuples(
        CITY_SALES.run(warehouse, Request(country="NORWAY ", loose_text=True))
    ) == [(1, "Bergen", "Norway", "2025", "466.00", 4)]


def test_handles_thousands_of_requests_with_distinct_date_ranges(spark, tmp_path):
    anchor_date = date(2025, 5, 1)
    requests = make_records(
        "request_id date_from date_to",
        *(
            (n, str(anchor_date - timedelta(n)), str(anchor_date + timedelta(2500 - n)))
            for n in range(2500)
        ),
    )
    extract_dir = write_extract(tmp_path, SHOP | {op.REPORT_REQUESTS: requests})
    result_df = queries.requests_city_sales(spark, extract_dir)
    assert_same_rows(
        result_df.toArrow(),
        run_sql(extract_dir, load_query_sql(queries.requests_city_sales)),
    )
    assert "SortMergeJoin [cell" in get_physical_plan(result_df)
