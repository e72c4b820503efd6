"""Pre-load validation of staged text rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    isnotnull,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import DataType, NumericType

from tallyhouse.functions.text import out_of_range, too_long, extract_integer_part
from tallyhouse.model.operational import STAGING_TARGETS
from tallyhouse.model.table import TEXT, Table
from tallyhouse.operators.constraints import any_null
from tallyhouse.operators.joins import prefilter_by_keys, union_all
from tallyhouse.plans.staging import get_staged_rows, get_staged_value
from tallyhouse.sources.tables import Tables

_KEY_PARTS = ("key_1", "key_2")


def find_key_conflicts(staged_df: DataFrame, source: Tables) -> DataFrame:
    """Return staged primary keys that contain a null, are duplicated, or are already stored.

    Keys are compared as raw strings, so the rows don't need to be otherwise valid.
    """

    def check_table(table: Table) -> DataFrame:
        key_columns = dict(zip(_KEY_PARTS, table.key, strict=False))
        key_exprs = {part: lit(None).cast(TEXT) for part in _KEY_PARTS}
        key_exprs |= {
            part: get_staged_value(name) for part, name in key_columns.items()
        }
        staged_keys = (
            get_staged_rows(staged_df, table)
            .withColumns(key_exprs)
            .groupBy(*_KEY_PARTS)
            .count()
        )
        staged_keys = staged_keys.withColumns(
            {
                name: _cast_if_canonical(part, table.schema[name].dataType)
                for part, name in key_columns.items()
            }
        )
        existing_keys = prefilter_by_keys(
            source.read(table).select(*table.key), staged_keys.select(*table.key)
        )
        joined_df = staged_keys.join(
            existing_keys.withColumn("found", lit(True)), list(table.key), "left"
        )
        return joined_df.filter(
            any_null(key_columns) | (col("count") > 1) | col("found")
        ).select(
            lit(table.name).alias("table_name"),
            *_KEY_PARTS,
            col("count").alias("staged_count"),
            isnotnull("found").alias("already_stored"),
        )

    return union_all(map(check_table, STAGING_TARGETS))


def find_values_over_limits(staged_df: DataFrame) -> DataFrame:
    """Find staged strings too long, and plain numbers out of range, for their target column."""

    def check_table(table: Table) -> DataFrame:
        name_value_pairs = arrays_zip(
            col("names").alias("name"), col("field_values").alias("text")
        )
        exploded_df = get_staged_rows(staged_df, table).select(
            "row_id", posexplode(name_value_pairs).alias("at", "pair")
        )
        return exploded_df.select(
            "row_id",
            (col("at") + 1).alias("field_number"),
            lit(table.name).alias("table_name"),
            col("pair.name").alias("column_name"),
            _detect_limit_violation(table, col("pair.name"), col("pair.text")).alias(
                "problem"
            ),
        )

    return union_all(map(check_table, STAGING_TARGETS)).filter(isnotnull("problem"))


def _cast_if_canonical(column_name: str, data_type: DataType) -> Column:
    """Cast a string column if the value round-trips exactly: "7" gives 7, "007" gives null."""
    value = col(column_name).try_cast(data_type)
    return when(value.cast(TEXT) == col(column_name), value)


def _detect_limit_violation(
    table: Table, field_name: Column, raw_value: Column
) -> Column:
    violations = [
        (
            when(
                (field_name == f.name)
                & out_of_range(extract_integer_part(raw_value), f),
                "out_of_range",
            )
            if isinstance(f.type, NumericType)
            else when((field_name == f.name) & too_long(raw_value, f), "too_long")
        )
        for f in table.fields
    ]
    return coalesce(*violations)
