"""Join and aggregation helpers that choose a strategy based on input size and key skew."""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    expr,
    floor,
    get,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, DecimalType, IntegralType

from tallyhouse.operators.bloom import BloomFilter

# A key is hot if it accounts for at least 1 / max(tasks, _MIN_TASKS) of the sampled rows.
_MIN_TASKS = 50
_MIN_SAMPLED_ROWS = 4
_SAMPLE_FRACTION = 0.01
# Salts are hash-partitioned. With only one per task, some tasks would get several and others none.
_SALTS_PER_TASK = 16
_MAX_RANGES = 32
# Target on-disk input bytes per task when sizing a shuffle: about half a million order lines.
_TASK_BYTES = 4 * 2**20
_MAX_TASKS = 2**15
# Decimals up to this precision take 8 bytes in a shuffle; wider ones take 24.
_NARROW_PRECISION = 18
# 5 to 14 October 1582. Spark rebases these dates to the 15th in pushed-down filter bounds.
_GREGORIAN_CUTOVER_DAYS = range(-141_437, -141_427)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the session's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def estimate_task_count(*inputs: DataFrame, growth: int = 1) -> int:
    """Estimate a task count from the source table sizes, given ``growth`` rows per input row.

    Spark sizes tasks by compressed bytes and never adds partitions, so a task that sorts or groups
    narrow rows can receive many millions of them. Tables of unknown size are ignored.
    """
    unknown_size = (
        inputs[0].sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    sizes = []
    for df in inputs:
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        sizes += (
            int(str(leaves.apply(i).stats().sizeInBytes()))
            for i in range(leaves.size())
        )
    total_bytes = sum(size for size in sizes if size < unknown_size)
    return min(total_bytes * growth // _TASK_BYTES + 1, _MAX_TASKS)


def repartition_by_keys(rows: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """Repartition by ``keys`` into at least ``tasks`` partitions, or let Spark decide if it is 1."""
    if tasks == 1:
        return rows.repartition(*keys)
    return rows.repartition(max(tasks, _default_task_count(rows)), *keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def sum_by(rows: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum ``measures`` grouped by ``keys``, preserving the column names."""
    return rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))


def sum_sparse(
    rows: DataFrame,
    partition_by: Sequence[str],
    keys: Sequence[str],
    measures: Sequence[str],
    usage: DataFrame | None = None,
    tasks: int | None = None,
    factors: Mapping[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Sum ``measures`` by ``partition_by`` and ``keys`` when most groups have only a row or two.

    Partial aggregation of such rows uses a lot of memory for little gain, so it is applied only to
    hot values of ``partition_by``, detected as in ``look_up``. The result is partitioned by
    ``partition_by``, so a join or window on those columns needs no further shuffle.

    ``factors`` maps a measure computed by multiplication to its two input columns. These are
    shuffled instead, because a quantity and a price take fewer bytes than their exact product.
    """
    group_keys, factors = [*partition_by, *keys], factors or {}
    columns = dict.fromkeys(
        column for name in measures for column in factors.get(name, [name])
    )
    projected = rows.select(*group_keys, *columns)
    derived_measures = {name: col(a) * col(b) for name, (a, b) in factors.items()}
    result_types = dict(sum_by(rows, group_keys, measures).dtypes)
    tasks = tasks or estimate_task_count(rows)
    key_hash = xxhash64(*partition_by)
    hashed_keys = (rows if usage is None else usage).select(key_hash)
    if hot_keys := (
        {} if fits_broadcast(hashed_keys) else _find_hot_keys(hashed_keys, tasks)
    ):
        is_hot = key_hash.isin([key for tier in hot_keys.values() for key in tier])
        # Shuffle hot-key sums separately so the other rows don't need the wider sum type. A union
        # preserves partitioning if both sides have the same fixed number of partitions.
        tasks = tasks if tasks > 1 else _get_shuffle_partitions(rows)
        hot_totals = repartition_by_keys(
            sum_by(rows.filter(is_hot), group_keys, measures), partition_by, tasks
        )
        other_rows = _repartition_with_narrow_decimals(
            projected.filter(~is_hot), partition_by, tasks
        ).withColumns(derived_measures)
        shuffled = union_all([other_rows, hot_totals])
    else:
        shuffled = _repartition_with_narrow_decimals(
            projected, partition_by, tasks
        ).withColumns(derived_measures)
    totals = sum_by(shuffled, group_keys, measures)
    return totals.withColumns(
        {name: col(name).cast(result_types[name]) for name in measures}
    )


def sum_by_attributes(
    rows: DataFrame,
    dimension: DataFrame,
    join_key: str,
    keys: Sequence[str],
    measures: Sequence[str],
    how: str = "inner",
    usage: DataFrame | None = None,
    factors: Mapping[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Sum ``measures`` grouped by ``keys``, some of which are columns of ``dimension``.

    ``join_key`` must be unique in ``dimension``. Unmatched rows are dropped unless ``how`` is
    ``left``. A small dimension is broadcast, so only the final totals are shuffled. Otherwise the
    rows are pre-aggregated by ``join_key``, so a best seller or key account enters the join as a
    few rows instead of millions. If that barely reduces the other rows, pass ``usage`` as for
    ``look_up``; the aggregation and join then share one shuffle, whose size ``factors`` can reduce
    (see ``sum_sparse``).
    """
    attributes = [key for key in keys if key != join_key and key in dimension.columns]
    fact_keys = [key for key in keys if key != join_key and key not in attributes]
    dimension = dimension.select(join_key, *attributes)
    if join_key not in keys and fits_broadcast(dimension):
        return sum_by(rows.join(broadcast(dimension), join_key, how), keys, measures)
    if usage is None:
        totals = sum_by(rows, [join_key, *fact_keys], measures)
    else:
        tasks = estimate_task_count(rows, dimension)
        totals = sum_sparse(
            rows, [join_key], fact_keys, measures, usage, tasks, factors
        )
    totals = totals.join(dimension, join_key, how)
    return (
        totals.select(*keys, *measures)
        if join_key in keys
        else sum_by(totals, keys, measures)
    )


def look_up(
    rows: DataFrame,
    dimension: DataFrame,
    join_key: str,
    salt_by: Sequence[str],
    how: str = "inner",
    usage: DataFrame | None = None,
    sized: bool = False,
) -> DataFrame:
    """Inner- or left-join rows that can't be pre-aggregated to ``dimension``, handling key skew.

    Unless one side is small, hot keys are salted: their rows are distributed by a hash of
    ``salt_by`` over a number of tasks proportional to their frequency, and their dimension rows are
    replicated to each. Hot keys are detected by sampling ``usage``, a cheaper table with the same
    ``join_key`` distribution as ``rows``. Sampling affects only partitioning, never the result.
    Without hot keys the join is unsalted, so later steps can reuse its partitioning. ``sized``
    derives the task count from input size (see ``estimate_task_count``), which suits narrow rows.
    """
    keys_df = (rows if usage is None else usage).select(join_key)
    if fits_broadcast(dimension) or fits_broadcast(keys_df):
        return rows.join(dimension, join_key, how)
    tasks = estimate_task_count(rows, dimension) if sized else 1

    def join(left: DataFrame, right: DataFrame, *columns: str) -> DataFrame:
        if tasks > _default_task_count(rows):
            left, right = (
                repartition_by_keys(side, columns, tasks) for side in (left, right)
            )
        return left.join(right, list(columns), how)

    hot_keys = _find_hot_keys(keys_df, tasks)
    if not hot_keys:
        return join(rows, dimension, join_key)
    salt_cases = (
        when(_null_safe_isin(col(join_key), values), num_salts)
        for num_salts, values in hot_keys.items()
    )
    num_salts = coalesce(*salt_cases, lit(1))
    replicated = dimension.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    salted = rows.withColumn("salt", pmod(F.hash(*salt_by), num_salts))
    return join(salted, replicated, join_key, "salt").drop("salt")


def copartition_dimension(
    dimension: DataFrame, rows: DataFrame, join_key: str
) -> DataFrame:
    """Repartition ``dimension`` to match a later ``look_up`` from ``rows`` with ``sized=True``.

    Grouping it by ``join_key`` before the lookup then needs no extra shuffle. A dimension with a
    hot key is returned unchanged, so Spark can partially aggregate that key before the shuffle.
    """
    if fits_broadcast(dimension) or fits_broadcast(rows.select(join_key)):
        return dimension
    tasks = estimate_task_count(rows, dimension)
    if tasks <= _default_task_count(rows) or _find_hot_keys(
        dimension.select(join_key), tasks
    ):
        return dimension
    return repartition_by_keys(dimension, [join_key], tasks)


def filter_by_key_ranges(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``table`` to a few ranges covering all values in the first column of ``keys_df``.

    Unlike a join, integer and date ranges are pushed down to the scan, where Parquet statistics or
    a database index skip most of the data for a small batch. String keys are not filtered.
    """
    name = keys_df.columns[0]
    data_type = keys_df.schema[0].dataType
    if not isinstance(data_type, IntegralType | DateType) or fits_broadcast(table):
        return table
    is_date = isinstance(data_type, DateType)
    numeric_key = unix_date(name) if is_date else col(name)
    min_key, max_key = keys_df.agg(F.min(numeric_key), F.max(numeric_key)).first()
    if min_key is None:
        return table.limit(0)
    bucket = floor(numeric_key / float((max_key - min_key) // _MAX_RANGES + 1))
    ranges = (
        keys_df.filter(isnotnull(name))
        .groupBy(bucket)
        .agg(F.min(numeric_key), F.max(numeric_key))
    )

    def between(low: int, high: int) -> Column:
        if not is_date:
            return col(name).between(low, high)
        low -= 10 * (low in _GREGORIAN_CUTOVER_DAYS)
        return col(name).between(
            *(date_from_unix_date(lit(day)) for day in (low, high))
        )

    return table.filter(
        reduce(or_, (between(low, high) for _, low, high in ranges.collect()))
    )


def semi_join(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``table`` that match ``keys_df``, pruning the scan by key range.

    If there are too many keys to broadcast, only rows that pass their Bloom filter are shuffled.
    """
    pruned = filter_by_key_ranges(table, keys_df)
    if fits_broadcast(keys_df) or fits_broadcast(table):
        return pruned.join(keys_df, keys_df.columns, "left_semi").select(*table.columns)
    _, candidates = BloomFilter(keys_df).divide(pruned)
    # Use an inner join because Spark would push a semi join below the Bloom filter.
    return candidates.join(
        prepare_for_skew_join(keys_df.distinct()), keys_df.columns
    ).select(*table.columns)


def anti_join(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti-join using a left join, which Spark won't push below a Bloom filter in ``table``."""
    flagged = table.join(
        keys_df.withColumn("is_listed", lit(True)), keys_df.columns, "left"
    )
    return flagged.filter(isnull("is_listed")).select(*table.columns)


def prefilter_by_keys(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter a large ``table`` to rows matching ``keys_df`` if this is possible without a shuffle.

    An outer or anti join can't broadcast its preserved side, so looking up a small batch in a huge
    table would shuffle the table. Prefiltering reduces that cost to a scan.
    """
    if fits_broadcast(table) or not fits_broadcast(keys_df):
        return table
    return table.join(broadcast(keys_df), keys_df.columns, "left_semi")


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it back to potentially skewed rows.

    Spark splits a skewed join only when both sides come directly from a shuffle. An aggregate is
    already partitioned by its key and is not reshuffled, so this forces a shuffle of the small side.
    """
    return aggregated.hint("rebalance")


def _repartition_with_narrow_decimals(
    rows: DataFrame, keys: Sequence[str], tasks: int
) -> DataFrame:
    """Repartition like ``repartition_by_keys``, but shuffle fewer bytes.

    Sums have wide types but rarely large values, so they are downcast for the shuffle. A value that
    overflows is shuffled at full precision in an array column that is null for all other rows.
    """
    narrow_cols = {}
    overflow_cols = {}
    restored_cols = {}
    for name in (name for name in rows.columns if name not in keys):
        data_type = rows.schema[name].dataType
        if (
            isinstance(data_type, DecimalType)
            and data_type.scale < _NARROW_PRECISION < data_type.precision
        ):
            narrow_cols[name] = col(name).try_cast(
                DecimalType(_NARROW_PRECISION, data_type.scale)
            )
            overflows = isnotnull(name) & isnull(narrow_cols[name])
            overflow_cols[f"oversized_{name}"] = when(overflows, array(name))
            restored_cols[name] = coalesce(
                col(name).cast(data_type), get(f"oversized_{name}", 0)
            )
    # Small counts repeat most often. Placed early in the row, they compress with its null bitmap.
    count_cols = [
        name
        for name, data_type in rows.dtypes
        if data_type == "int" and name not in keys
    ]
    column_order = dict.fromkeys([*overflow_cols, *count_cols, *rows.columns])
    narrowed = rows.withColumns(overflow_cols | narrow_cols).select(*column_order)
    return (
        repartition_by_keys(narrowed, keys, tasks)
        .withColumns(restored_cols)
        .select(*rows.columns)
    )


def _default_task_count(rows: DataFrame) -> int:
    """Return the number of tasks Spark uses for a moderately sized shuffle."""
    return min(
        _get_shuffle_partitions(rows), rows.sparkSession.sparkContext.defaultParallelism
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _find_hot_keys(keys_df: DataFrame, tasks: int) -> dict[int, list]:
    """Return the hot keys in single-column ``keys_df``, grouped by salt count. Null can be hot."""
    tasks = max(tasks, _get_shuffle_partitions(keys_df))
    max_hot_keys = max(tasks, _MIN_TASKS)
    # The sketch must track several times as many values as it reports, up to its limit of a million.
    sketch = f"approx_top_k(key, {min(max_hot_keys, 10**6)}, {min(max(10 * max_hot_keys, 10**4), 10**6)})"
    sample = keys_df.toDF("key").sample(_SAMPLE_FRACTION, seed=0)
    sample_size, top_keys = sample.select(F.count("*"), expr(sketch)).first()
    hot_keys = defaultdict(list)
    for key, count in top_keys:
        if count * max_hot_keys >= sample_size and count >= _MIN_SAMPLED_ROWS:
            num_salts = math.ceil(_SALTS_PER_TASK * tasks * count / sample_size)
            hot_keys[1 << num_salts.bit_length()].append(key)
    return hot_keys


def _null_safe_isin(column: Column, values: list) -> Column:
    is_match = column.isin([value for value in values if value is not None])
    return is_match | column.isNull() if None in values else is_match
