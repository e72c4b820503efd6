"""Table-level checks of the declared constraints. Each check reports its violations."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from tallyhouse.functions.money import zero_if_null
from tallyhouse.functions.text import too_long
from tallyhouse.model.operational import OPERATIONAL_TABLES
from tallyhouse.model.table import TEXT, Table
from tallyhouse.operators.constraints import any_null
from tallyhouse.operators.joins import sum_sparse, union_all
from tallyhouse.sources.tables import Tables

Reader = Callable[[Table], DataFrame]


def count_key_violations(read_table: Reader, tables: Iterable[Table]) -> DataFrame:
    """Count each table's rows, rows with a null key column, and duplicates of a non-null key."""

    def check_table(table: Table) -> DataFrame:
        key_counts = sum_sparse(
            read_table(table).withColumn("copies", lit(1)), table.key, [], ["copies"]
        )
        has_null = any_null(table.key)
        count_exprs = {
            "row_count": col("copies"),
            "null_keys": when(has_null, col("copies")),
            "repeated_keys": when(~has_null, col("copies") - 1),
        }
        agg_exprs = (
            zero_if_null(F.sum(expr)).alias(name) for name, expr in count_exprs.items()
        )
        return key_counts.select(lit(table.name).alias("table_name"), *agg_exprs)

    return union_all(check_table(table) for table in tables if table.key)


def find_foreign_key_violations(source: Tables) -> DataFrame:
    """Return each non-null foreign key value missing from its parent table, with its row count.

    Child rows are aggregated by value before the join, so a hot key contributes only one row.
    """

    def check_foreign_key(child: Table, column: str, parent: Table) -> DataFrame:
        child_counts = (
            source.read(child).filter(isnotnull(column)).groupBy(column).count()
        )
        parent_keys = source.read(parent).select(col(parent.key[0]).alias(column))
        return child_counts.join(parent_keys, column, "left_anti").select(
            lit(child.name).alias("child_table"),
            lit(column).alias("child_column"),
            col(column).cast(TEXT).alias("missing_value"),
            col("count").alias("row_count"),
        )

    return union_all(
        check_foreign_key(child, column, parent)
        for child in OPERATIONAL_TABLES
        for column, parent in child.foreign_keys.items()
    )


def count_nulls(read_table: Reader, tables: Iterable[Table]) -> DataFrame:
    """Return the row count and null count for each column, scanning each table once."""
    return union_all(
        _aggregate_per_column(
            read_table(table),
            table,
            {
                name: [count_if(isnull(name)).alias("null_count")]
                for name in table.columns
            },
        )
        for table in tables
    )


def profile_text_lengths(read_table: Reader, tables: Iterable[Table]) -> DataFrame:
    """Return the limit, longest length and violation count of each length-limited text column."""

    def profile_table(table: Table) -> DataFrame:
        metrics = {
            f.name: [
                lit(f.max_length).alias("max_length"),
                F.max(length(f.name)).alias("longest"),
                count_if(too_long(f.name, f)).alias("too_long"),
            ]
            for f in table.fields
            if f.max_length
        }
        return _aggregate_per_column(read_table(table), table, metrics)

    return union_all(map(profile_table, tables))


def _aggregate_per_column(
    df: DataFrame, table: Table, metrics: dict[str, list]
) -> DataFrame:
    """Compute ``metrics`` for all columns in one aggregation and return one row per column."""
    column_stats = (
        struct(
            lit(name).alias("column_name"), count("*").alias("row_count"), *agg_exprs
        )
        for name, agg_exprs in metrics.items()
    )
    summary_df = df.agg(array(*column_stats).alias("columns"))
    return summary_df.select(lit(table.name).alias("table_name"), inline("columns"))
