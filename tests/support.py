"""Helpers for building small tables and comparing results."""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.model import operational
from tallyhouse.model.table import Table

# Disable automatic broadcast joins so that Spark plans as it would for large tables.
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

INPUT_TABLES = (
    *operational.OPERATIONAL_TABLES,
    operational.ORDER_CHANGES,
    operational.CUSTOMER_CHANGES,
    operational.STAGED_ROWS,
    operational.REPORT_REQUESTS,
)


def make_records(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dictionaries keyed by the space-separated names in ``columns``."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table. Omitted columns are null; dates, timestamps and decimals may be strings."""
    typed_rows = [_coerce_value(row, table.schema) for row in rows]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(table.schema))


def make_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_extract(extract_dir: Path, tables: Mapping[Table, list[dict]]) -> str:
    """Write a Parquet extract and return its path. Omitted tables are written empty."""
    extract_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            extract_dir / f"{table.name}.parquet",
        )
    return str(extract_dir)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with dates and decimals as strings for readable assertions."""
    records = (df.select(*columns) if columns else df).toArrow().to_pylist()
    formatted_rows = [tuple(map(_format_value, row.values())) for row in records]
    return sorted(
        formatted_rows, key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(extract_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL against a Parquet extract."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{extract_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return pa.table(connection.sql(statement))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names and rows, ignoring row order. Floats match to ten significant digits."""
    assert actual.column_names == expected.column_names
    actual_counts, expected_counts = (
        Counter(
            tuple(map(_normalize_for_comparison, row.values()))
            for row in table.to_pylist()
        )
        for table in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)[:5]
    missing = list(expected_counts - actual_counts)[:5]
    assert not unexpected and not missing, f"unexpected {unexpected}, missing {missing}"


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]):
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on ``df``, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_shuffle_metrics(
    df: DataFrame, metric: str = "shuffleRecordsWritten"
) -> list[tuple[int, int]]:
    """Execute ``df`` and return the ``metric`` value and partition count of each shuffle."""
    df.toArrow()
    metrics_by_shuffle = {}
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        node_name = node.nodeName()
        if node_name == "Exchange":
            metric_value = node.metrics().apply(metric).value()
            metrics_by_shuffle[node.shuffleId()] = metric_value, node.numPartitions()
        if node_name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node_name.endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            nodes += [node.children().apply(i) for i in range(node.children().size())]
    return list(metrics_by_shuffle.values())


@contextmanager
def watching_writes(callback: Callable[[DataFrame], None]):
    """Invoke ``callback`` on each DataFrame before it is written as Parquet."""
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        callback(writer._df)
        return original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", parquet_spy)
        yield


@contextmanager
def written_scans(spark: SparkSession):
    """Capture the FileScan plan nodes of each Parquet write, with automatic broadcast joins disabled."""
    scans = []
    with (
        settings(spark, NO_BROADCAST | {"spark.sql.maxMetadataStringLength": "5000"}),
        watching_writes(
            lambda df: scans.extend(re.findall("FileScan.*", get_physical_plan(df)))
        ),
    ):
        yield scans


def _coerce_value(value, data_type: DataType):
    if value is None:
        return None
    if isinstance(data_type, StructType):
        return {f.name: _coerce_value(value.get(f.name), f.dataType) for f in data_type}
    if isinstance(data_type, ArrayType):
        return [_coerce_value(element, data_type.elementType) for element in value]
    if isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if isinstance(data_type, DateType):
        return date.fromisoformat(str(value))
    if isinstance(data_type, TimestampNTZType):
        return datetime.fromisoformat(str(value))
    return value


def _format_value(value):
    return str(value) if isinstance(value, date | Decimal) else value


def _normalize_for_comparison(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    return tuple(value) if isinstance(value, list) else value
