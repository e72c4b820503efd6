"""Count the rows of multiple tables in a single Spark job."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, get, lit

from tallyhouse.model.table import Table
from tallyhouse.operators.joins import union_all


def count_rows_per_table(
    tables: Sequence[Table], **readers: Callable[[Table], DataFrame]
) -> DataFrame:
    """Return ``table_name`` and one row count per reader for each table, including empty tables."""
    tagged = union_all(
        read(table).select(
            lit(table_index).alias("table"), lit(reader_index).alias("reader")
        )
        for table_index, table in enumerate(tables)
        for reader_index, read in enumerate(readers.values())
    )
    table_indices = tagged.sparkSession.range(len(tables), numPartitions=1).toDF(
        "table"
    )
    count_exprs = (
        count_if(col("reader") == i).alias(name) for i, name in enumerate(readers)
    )
    table_name = get(lit([table.name for table in tables]), col("table").cast("int"))
    row_counts = union_all([tagged, table_indices]).groupBy("table").agg(*count_exprs)
    return row_counts.select(table_name.alias("table_name"), *readers)
