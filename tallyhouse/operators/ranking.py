"""Row numbering, top-N selection and running totals without sorting a whole table in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.functions.lookup import integer_array
from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators.joins import sum_by
from tallyhouse.sources.scratch import materialize

# monotonically_increasing_id() stores the row index in this many low bits, below the partition ID.
_ROW_BITS = 33
# Buckets are hash-partitioned. With only one per task, some tasks would get several and others none.
_BUCKETS_PER_TASK = 16


def add_row_numbers(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[ColumnOrName] = (),
    start: int = 1,
) -> DataFrame:
    """Prepend ``output_col`` with consecutive row numbers from ``start``, ordered by ``order_by``.

    Rows are numbered within each partition, then offset by the row counts of earlier partitions.
    The local numbers are materialized before counting, so a task retry can't change them.
    Without ``order_by`` the order is arbitrary and the rows are not shuffled.
    """
    return add_row_numbers_with_count(df, output_col, order_by, start)[0]


def add_row_numbers_with_count(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[ColumnOrName] = (),
    start: int = 1,
) -> tuple[DataFrame, int]:
    """Return the result of ``add_row_numbers`` and its row count."""
    ordered = df.orderBy(*order_by) if order_by else df
    with_ids = materialize(
        ordered.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    counts = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (counts.get(i, 0) for i in range(max(counts, default=0))), initial=start
    )
    partition_offset = get(integer_array(offsets), partition_id)
    local_index = col(output_col).bitwiseAND(2**_ROW_BITS - 1)
    return with_ids.select(
        (partition_offset + local_index).alias(output_col), *df.columns
    ), sum(counts.values())


def add_row_numbers_by_key(
    df: DataFrame, output_col: str, key: Sequence[str]
) -> DataFrame:
    """Prepend ``output_col`` with consecutive row numbers from 1. ``key`` must be unique.

    Rows are numbered within each value of the last key column, such as the days of one product, so
    input already partitioned by it isn't shuffled. Group offsets come from row counts accumulated
    by hash bucket. The numbers depend only on the keys and the session's shuffle partition count,
    so they are deterministic across task retries and reruns and need no materialization.
    """
    group_col = key[-1]
    num_buckets = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * _BUCKETS_PER_TASK
    )
    # Null keys don't match in the join below, so they sort first and need no offset.
    bucket = when(isnull(group_col), -1).otherwise(
        pmod(xxhash64(group_col), lit(num_buckets))
    )
    # Reference every column so the count reuses the input's shuffles instead of running its own.
    always_true = F.hash(*df.columns) >= -(2**31)
    counts = df.groupBy(group_col).agg(count_if(always_true).alias("size"))
    counts = counts.withColumn("bucket", bucket)

    def count_preceding(window: WindowSpec) -> Column:
        return F.sum("size").over(window) - col("size")

    counts = counts.withColumn(
        "in_bucket", count_preceding(Window.partitionBy("bucket").orderBy(group_col))
    )
    bucket_counts = counts.groupBy("bucket").agg(
        F.max(col("in_bucket") + col("size")).alias("size")
    )
    bucket_offsets = bucket_counts.select(
        "bucket", count_preceding(Window.orderBy("bucket")).alias("start")
    )
    offset = (col("start") + col("in_bucket")).alias("rows_before")
    group_offsets = counts.join(broadcast(bucket_offsets), "bucket", "left").select(
        group_col, offset
    )
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*key))
    with_offsets = df.join(group_offsets, group_col, "left")
    return with_offsets.select(
        (zero_if_null("rows_before") + row_number).alias(output_col), *df.columns
    )


def get_top_n(
    df: DataFrame, limit: int, order_by: Sequence[ColumnOrName], per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``limit`` rows, overall or ``per`` group, with a leading ``place`` rank column.

    In both cases Spark keeps only ``limit`` rows per group in each task before the shuffle.
    """
    rank = (
        F.row_number().over(Window.partitionBy(*per).orderBy(*order_by)).alias("place")
    )
    if per:
        return df.select(rank, "*").filter(col("place") <= limit)
    return df.orderBy(*order_by).limit(limit).select(rank, "*")


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    per: Sequence[str] = (),
    **totals: ColumnOrName,
) -> DataFrame:
    """Add a cumulative sum per group, including the current row, for each entry in ``totals``.

    Null values count as zero. ``order_by`` must be unique within a group, and ``per`` columns must
    not be null. Rows are range-partitioned, so a skewed group is split across many tasks. Each
    partition is summed independently, then offset by the group's total from earlier partitions.
    """
    partitioned = df.withColumns(
        {name: as_column(value) for name, value in totals.items()}
    )
    partitioned = partitioned.repartitionByRange(*per, *order_by).withColumn(
        "range", spark_partition_id()
    )
    partitioned = materialize(partitioned)

    preceding_window = (
        Window.partitionBy(*per)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = sum_by(partitioned, [*per, "range"], list(totals)).select(
        *per,
        "range",
        count("*").over(preceding_window).alias("earlier_ranges"),
        *(
            F.sum(name).over(preceding_window).alias(f"carried_{name}")
            for name in totals
        ),
    )
    # Only a partition's first group can start earlier, so at most one row per partition remains.
    offsets = broadcast(offsets.filter(col("earlier_ranges") > 0))

    running_window = Window.partitionBy(*per, "range").orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sums = {
        name: zero_if_null(F.sum(name).over(running_window))
        + zero_if_null(f"carried_{name}")
        for name in totals
    }
    with_totals = partitioned.join(offsets, [*per, "range"], "left").withColumns(sums)
    return with_totals.select(*df.columns, *totals)
