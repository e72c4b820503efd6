"""Check each catalog query against its reference SQL on three datasets."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.catalog import get_all_queries
from tallyhouse.model.star import FACT_ID
from tallyhouse.plain_sql import get_sql_path, load_query_sql
from tests.support import assert_same_rows, get_physical_plan, run_sql, watching_writes

QUERIES = get_all_queries()
# Plan nodes that indicate a Cartesian product, a nested loop join or Python serialization.
UNSCALABLE_PLAN_PATTERN = "Cartesian|NestedLoop|Python|Pandas|ExistingRDD"


@pytest.fixture(scope="module")
def results(request, spark, extracts):
    """Run the selected cases concurrently, since one query on small tables leaves most cores idle."""

    def assert_scalable(df):
        assert not re.search(UNSCALABLE_PLAN_PATTERN, get_physical_plan(df))

    def run_query(name, dataset):
        df = QUERIES[name](spark, extracts[dataset])
        assert_scalable(df)
        return df.toArrow()

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    )
    cases = [(params["name"], params["business"]) for params in selected_params]
    pool = ThreadPoolExecutor(4)
    with watching_writes(assert_scalable):
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("business", ["sample", "awkward", "empty"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if get_sql_path(QUERIES[name]).exists()]
)
def test_query_matches_reference_sql(results, extracts, name, business):
    actual = results[name, business].result()
    if FACT_ID in actual.column_names:
        assert sorted(actual[FACT_ID].to_pylist()) == list(
            range(1, actual.num_rows + 1)
        )
        actual = actual.drop_columns(FACT_ID)
    assert actual.num_rows > 0 or business == "empty"
    assert_same_rows(actual, run_sql(extracts[business], load_query_sql(QUERIES[name])))


@pytest.mark.parametrize("business", ["awkward", "empty"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not get_sql_path(QUERIES[name]).exists()]
)
def test_query_without_sql_handles_edge_cases_and_empty_input(results, name, business):
    """Smoke test only; the results are verified in each feature's test module."""
    assert results[name, business].result().num_rows > 0 or business == "empty"
