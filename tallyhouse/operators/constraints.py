"""Validate incoming rows against NOT NULL, string length and key constraints."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    row_number,
    substring_index,
    when,
    xxhash64,
)

from tallyhouse.functions.text import too_long
from tallyhouse.model.table import REJECTION_COLUMN, Table
from tallyhouse.operators.joins import look_up, prefilter_by_keys
from tallyhouse.sources.tables import Tables

# Rejection types. A reason may also list the offending columns: "null_value: city, country".
NULL_VALUE = "null_value"
TOO_LONG = "too_long"
ORPHAN = "orphan"
NO_ORDER = "no_order"
DUPLICATE = "duplicate"


def get_rejection_type() -> Column:
    return substring_index(REJECTION_COLUMN, ":", 1)


def any_null(columns: Iterable[str]) -> Column:
    return reduce(or_, map(isnull, columns))


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Drop rows that contain any null. Unlike ``dropna``, this supports predicate pushdown."""
    return df.filter(~any_null(df.columns))


def null_rejection_reason(columns: Sequence[str]) -> Column:
    """Return a rejection reason listing the null ``columns``, or null if there are none."""
    return _build_rejection_reason(NULL_VALUE, {name: isnull(name) for name in columns})


def value_rejection_reason(table: Table) -> Column:
    """Return a rejection reason for NOT NULL violations, else length violations, else null."""
    length_violations = {
        f.name: too_long(f.name, f) for f in table.fields if f.max_length
    }
    return coalesce(
        null_rejection_reason(table.columns),
        _build_rejection_reason(TOO_LONG, length_violations),
    )


def flag_invalid_values(df: DataFrame, table: Table) -> DataFrame:
    """Add the rejection column, flagging rows with a null or a string over its maximum length."""
    return df.withColumn(REJECTION_COLUMN, value_rejection_reason(table))


def flag_duplicate_keys(df: DataFrame, table: Table) -> DataFrame:
    """Among rows that passed validation, flag all but the first per key, ordered by all columns."""
    # Salt already rejected rows, such as those with null keys, so they don't skew a single task.
    salt = when(isnotnull(REJECTION_COLUMN), xxhash64(*table.columns))
    row_num = row_number().over(
        Window.partitionBy(*table.key, salt).orderBy(*table.columns)
    )
    return df.withColumn(
        REJECTION_COLUMN, coalesce(REJECTION_COLUMN, when(row_num > 1, DUPLICATE))
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per ``key``, taking the minimum non-null value of each other column."""
    return df.groupBy(key).agg(
        *(F.min(name).alias(name) for name in df.columns if name != key)
    )


def flag_orphans(
    df: DataFrame, table: Table, parents: Tables, identity: Sequence[str] = ()
) -> DataFrame:
    """Add the rejection column, flagging rows where a non-null foreign key has no parent row.

    ``identity`` lists the columns that uniquely identify a row, if the table's key does not.
    """
    joined, violations = df, {}
    for column, parent in table.foreign_keys.items():
        parent_keys = parents.read(parent).select(col(parent.key[0]).alias(column))
        parent_keys = prefilter_by_keys(parent_keys, df.select(column)).withColumn(
            f"has_{column}", lit(True)
        )
        joined = look_up(
            joined, parent_keys, column, identity or table.key, "left", df, sized=True
        )
        violations[column] = isnotnull(column) & isnull(f"has_{column}")
    return joined.select(
        *df.columns, _build_rejection_reason(ORPHAN, violations).alias(REJECTION_COLUMN)
    )


def _build_rejection_reason(
    rejection_type: str, violations: Mapping[str, Column]
) -> Column:
    invalid_columns = concat_ws(
        ", ", *(when(condition, name) for name, condition in violations.items())
    )
    has_violation = reduce(or_, violations.values(), lit(False))
    return when(has_violation, concat(lit(f"{rejection_type}: "), invalid_columns))
