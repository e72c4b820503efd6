"""Parse staged text rows into the schema of an operational table."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from tallyhouse.functions.text import parse_value
from tallyhouse.model.table import Table
from tallyhouse.operators.constraints import any_null

# Row-level validation errors, detected before any cross-table checks, in order of precedence.
INVALID_SHAPE = "shape"
VALUE = "value"
NULL_KEY = "null_key"


def get_staged_rows(staged: DataFrame, table: Table) -> DataFrame:
    """Return the staged rows for ``table``, with their values' column names in ``names``."""
    df = staged.filter(col("target_table") == table.name)
    return df.withColumn("names", coalesce("column_list", lit(table.columns)))


def get_staged_value(column: str) -> Column:
    """Return the value for the first occurrence of ``column`` in ``names``, or null if absent."""
    return get("field_values", (array_position("names", column) - 1).cast("int"))


def cast_staged_rows(staged: DataFrame, table: Table) -> DataFrame:
    """Cast the staged rows for ``table``, returning ``row_id``, typed columns and any ``fault``."""
    # The intersection drops unknown, null and duplicate names, so only a valid list keeps its size.
    known_count = size(array_intersect("names", lit(table.columns)))
    has_valid_shape = isnotnull("field_values") & (known_count == size("names"))
    has_valid_shape &= known_count == size("field_values")
    raw_df = get_staged_rows(staged, table).select(
        "row_id",
        has_valid_shape.alias("well_shaped"),
        *(get_staged_value(name).alias(f"{name}_text") for name in table.columns),
    )
    typed_df = raw_df.withColumns(
        {f.name: parse_value(f"{f.name}_text", f) for f in table.fields}
    )
    parse_failures = (
        isnotnull(f"{name}_text") & isnull(name) for name in table.columns
    )
    error_code = (
        when(~col("well_shaped"), INVALID_SHAPE)
        .when(reduce(or_, parse_failures), VALUE)
        .when(any_null(table.key), NULL_KEY)
    )
    return typed_df.select("row_id", *table.columns, error_code.alias("fault"))
