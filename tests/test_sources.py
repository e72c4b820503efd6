from uuid import uuid4

import pytest

from tallyhouse import open_source
from tallyhouse.model import operational as op
from tallyhouse.sources.csv import CsvExtract
from tallyhouse.sources.jdbc import JdbcDatabase
from tests.awkward import TEXTS
from tests.support import (
    assert_same_rows,
    make_dataframe,
    get_physical_plan,
    settings,
    collect_sorted_tuples,
)


@pytest.fixture
def database_url():
    """Return the JDBC URL of an in-memory Derby database private to this process."""
    return f"jdbc:derby:memory:test{uuid4().hex};create=true"


@pytest.mark.parametrize("table", op.OPERATIONAL_TABLES, ids=lambda table: table.name)
def test_csv_round_trip_preserves_rows(spark, extracts, tmp_path, table):
    df = open_source(spark, extracts["awkward"]).read(table)
    CsvExtract(spark, str(tmp_path)).write(table, df)
    assert_same_rows(
        open_source(spark, f"csv:{tmp_path}").read(table).toArrow(), df.toArrow()
    )


def test_single_csv_file_is_splittable(spark, tmp_path):
    texts = [None, *(a + b for a in TEXTS[:-1] for b in TEXTS[:-1])]
    df = make_dataframe(
        spark, op.OFFICES, [dict.fromkeys(op.OFFICES.columns, text) for text in texts]
    )
    extract = CsvExtract(spark, str(tmp_path))
    extract.write(op.OFFICES, df.coalesce(1))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        result_df = extract.read(op.OFFICES)
        assert result_df.rdd.getNumPartitions() > 10
        assert_same_rows(result_df.toArrow(), df.toArrow())


def test_jdbc_partitioned_read_returns_each_row_once(spark, database_url):
    order_numbers = [None, -(2**63), -5, 0, *range(1, 50), 2**40, 2**63 - 1]
    df = make_dataframe(
        spark,
        op.ORDER_HEADERS,
        [{"order_number": n, "status": "é "} for n in order_numbers],
    )
    column_mapping = {"order_number": "orderNumber", "order_date": "ORDERDATE"}
    df.withColumnsRenamed(column_mapping).write.jdbc(database_url, "orders")
    database = JdbcDatabase(
        spark, database_url, slices=5, table_names={"order_headers": "orders"}
    )
    result_df = database.read(op.ORDER_HEADERS)
    assert result_df.rdd.getNumPartitions() == 5
    assert_same_rows(result_df.toArrow(), df.toArrow())
    assert "comments" not in get_physical_plan(
        result_df.select("order_number", "order_date")
    )


def test_jdbc_partitions_evenly_on_string_key(spark, database_url):
    codes = [f"{prefix}{n}" for prefix in ("A", "it's", "z\\", "é") for n in range(50)]
    products = op.PRODUCTS.only("product_code", "quantity_in_stock")
    stock_rows = [(code, 30_000 if code == "A0" else 1) for code in codes]
    df = spark.createDataFrame(stock_rows, products.schema)
    database = JdbcDatabase(spark, database_url, slices=4)
    database.write(products, df)
    result_df = database.read(products)
    assert collect_sorted_tuples(result_df) == sorted(stock_rows)
    assert sorted(result_df.rdd.glom().map(len).collect()) == [47, 51, 51, 51]


def test_jdbc_reads_empty_table(spark, database_url):
    make_dataframe(spark, op.PAYMENTS, []).write.jdbc(database_url, "payments")
    assert open_source(spark, database_url).read(op.PAYMENTS).isEmpty()
