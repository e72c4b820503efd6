"""Range-partition a corpus into shards of roughly equal byte size, using sampled split points.

Each record gets a hash key. Keys are sampled with probability weighted by record size, so the
sample quantiles split the key space into ranges of similar byte size. Exact sizes are then
computed, and oversized ranges are resampled and split again. Consecutive ranges form the shards.

Only the sample and one row per range are collected to the driver, and both are bounded.
"""

from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.lookup import integer_array
from tallyhouse.llm.columns import count_at_most, uniform
from tallyhouse.sources.scratch import materialize, temporary_tables

RECORD_OVERHEAD = 16
# A key's low bits hash the ID and its high bits hash the text, so identical texts sort together.
_ID_BITS = 24
_RANGES_PER_SHARD = 64
_MAX_RANGES = 1 << 19
_SAMPLES_PER_RANGE = 16


class _KeyRange(NamedTuple):
    first_key: int
    last_key: int
    rows: int
    size: int


def record_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 for null) plus a fixed overhead."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + RECORD_OVERHEAD


def assign_shards(
    docs: DataFrame, n_shards: int, task_bytes: int = 256 << 20
) -> DataFrame:
    """Add ``shard`` (0-based) and ``slot`` (consecutive from 0 within each shard) to ``docs``.

    Each shard's size deviates from the mean by at most 1/32 of the mean or the largest record size,
    whichever is greater. Identical texts share a shard unless their total size exceeds that
    tolerance. Rows are shuffled once, into partitions of about ``task_bytes`` regardless of shard
    size, and are returned in slot order.

    Null IDs and texts are assigned like any other value. Duplicate rows each get a slot. With fewer
    rows than shards, some shards are empty. The result depends only on the IDs and texts, unless
    the duplicates of a row exceed ``task_bytes``, in which case they are salted by input position.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    df = docs.select(
        _shard_key().alias("key"), record_size().alias("size"), struct("*").alias("row")
    )
    df, ranges = _partition_with_salting(df, n_shards, task_bytes)
    row_offsets = list(accumulate((r.rows for r in ranges), initial=0))
    shard_starts = _compute_split_offsets(ranges, n_shards)

    tasks_per_shard = sum(r.size for r in ranges) // (n_shards * task_bytes) + 1
    task_offsets = _compute_split_offsets(ranges, n_shards * tasks_per_shard)
    boundary_indices = sorted(
        {bisect_right(row_offsets, offset) - 1 for offset in task_offsets}
        - {0, len(ranges)}
    )
    task_id = count_at_most([ranges[i].first_key for i in boundary_indices], col("key"))
    df = df.withColumn("task", task_id).repartitionById(
        len(boundary_indices) + 1, "task"
    )

    task_window = Window.partitionBy("task").orderBy("key", "row.doc_id", "row.text")
    task_start = _lookup_constant(
        [0, *(row_offsets[i] for i in boundary_indices)], col("task")
    )
    df = df.withColumn("position", task_start + row_number().over(task_window) - 1)
    df = df.withColumn("shard", count_at_most(shard_starts, col("position")))
    slot = col("position") - _lookup_constant([0, *shard_starts], col("shard"))
    output_row = col("row").withField("shard", col("shard")).withField("slot", slot)
    return df.select(output_row.alias("row")).select("row.*")


def write_shards(docs: DataFrame, output_path: str, n_shards: int) -> DataFrame:
    """Write ``assign_shards`` output to a new shard-partitioned Parquet table and read it back."""
    sharded_df = assign_shards(docs, n_shards).sortWithinPartitions("shard", "slot")
    sharded_df.write.partitionBy("shard").parquet(output_path, compression="zstd")
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(output_path)


def _shard_key() -> Column:
    text_bits = shiftleft(shiftrightunsigned(xxhash64("text"), _ID_BITS + 2), _ID_BITS)
    return text_bits + _hash_id(col("doc_id"))


def _hash_id(id_column: Column) -> Column:
    return pmod(xxhash64(id_column), lit(1 << _ID_BITS))


def _lookup_constant(values: list[int], index: Column) -> Column:
    return get(integer_array(values), index)


def _partition_with_salting(
    df: DataFrame, n_shards: int, task_bytes: int
) -> tuple[DataFrame, list[_KeyRange]]:
    """Return ``df`` and its key ranges, salting the ID bits of hot keys over ``task_bytes``."""

    def compute_ranges(keyed_df: DataFrame) -> list[_KeyRange]:
        with temporary_tables():
            return _compute_balanced_ranges(
                materialize(keyed_df.select("key", "size")), n_shards, task_bytes
            )

    ranges = compute_ranges(df)
    skewed_ranges = [
        r
        for r in ranges
        if r.first_key == r.last_key and r.rows > 1 and r.size > task_bytes
    ]
    if not skewed_ranges:
        return df, ranges
    salt = when(
        _is_in_ranges(skewed_ranges), _hash_id(monotonically_increasing_id())
    ).otherwise(0)
    # Materialize the salted keys so a task retry cannot reassign a row after it has been counted.
    salted_df = materialize(df.withColumn("key", col("key").bitwiseXOR(salt)))
    return salted_df, compute_ranges(salted_df)


def _compute_balanced_ranges(
    keys: DataFrame, n_shards: int, task_bytes: int
) -> list[_KeyRange]:
    """Return the non-empty ranges in key order. Only single-key ranges can remain oversized."""
    total_size, max_record_size = keys.agg(F.sum("size"), F.max("size")).first()
    if total_size is None:
        return []
    n_ranges = min(
        max(n_shards * _RANGES_PER_SHARD, 2 * total_size // task_bytes), _MAX_RANGES
    )
    target_size = total_size / n_ranges
    size_limit = max(2 * target_size, max_record_size)

    sample = _sample_keys(keys, target_size, attempt=0)
    split_points = {
        _min_key_for_text(key) for key in _compute_weighted_quantiles(sample, n_ranges)
    }
    attempt = 0
    while True:
        ranges = _compute_range_stats(keys, sorted(split_points))
        oversized = [
            r for r in ranges if r.size > size_limit and r.first_key < r.last_key
        ]
        if not oversized:
            return ranges
        attempt += 1
        sample = _sample_keys(
            keys.filter(_is_in_ranges(oversized)), target_size, attempt
        )
        sample_bounds = np.searchsorted(
            sample[0], _get_range_boundaries(oversized)
        ).reshape(-1, 2)
        for key_range, (start, end) in zip(oversized, sample_bounds, strict=True):
            split_points |= _split_range(key_range, sample[:, start:end], target_size)


def _get_range_boundaries(ranges: list[_KeyRange]) -> list[int]:
    return [boundary for r in ranges for boundary in (r.first_key, r.last_key + 1)]


def _is_in_ranges(ranges: list[_KeyRange]) -> Column:
    return count_at_most(_get_range_boundaries(ranges), col("key")) % 2 == 1


def _split_range(
    key_range: _KeyRange, sample: np.ndarray, target_size: float
) -> set[int]:
    """Return new split points for a range, by text hash or, if it has only one, by ID hash."""
    quantiles = _compute_weighted_quantiles(
        sample, int(key_range.size / target_size) + 1
    )
    if _min_key_for_text(key_range.first_key) == _min_key_for_text(key_range.last_key):
        return {
            *quantiles,
            *(quantile + 1 for quantile in quantiles),
            key_range.last_key,
        }
    text_keys = {_min_key_for_text(key) for key in (*quantiles, key_range.last_key)}
    return text_keys | {text_key + (1 << _ID_BITS) for text_key in text_keys}


def _min_key_for_text(key: int) -> int:
    return key >> _ID_BITS << _ID_BITS


def _sample_keys(keys: DataFrame, target_size: float, attempt: int) -> np.ndarray:
    """Return a two-row array: sampled keys in ascending order and their weights in bytes."""
    stride = int(target_size / _SAMPLES_PER_RANGE) + 1
    key_sizes = keys.groupBy("key").agg(F.sum("size").alias("size"))
    sample = key_sizes.filter(uniform(lit(attempt), "key") * stride < col("size"))
    table = sample.toArrow().sort_by("key")
    return np.stack(
        [table["key"].to_numpy(), np.maximum(table["size"].to_numpy(), stride)]
    )


def _compute_weighted_quantiles(sample: np.ndarray, n_parts: int) -> list[int]:
    keys, sizes = sample
    if not len(keys):
        return []
    cumulative_sizes = np.cumsum(sizes)
    return keys[
        np.searchsorted(
            cumulative_sizes, np.arange(1, n_parts) / n_parts * cumulative_sizes[-1]
        )
    ].tolist()


def _compute_range_stats(keys: DataFrame, split_points: list[int]) -> list[_KeyRange]:
    ranges = keys.groupBy(count_at_most(split_points, col("key")).alias("range"))
    stats = ranges.agg(F.min("key"), F.max("key"), count("*"), F.sum("size"))
    return sorted(_KeyRange(*row) for row in stats.drop("range").collect())


def _compute_split_offsets(ranges: list[_KeyRange], n_parts: int) -> list[int]:
    """Return the row offsets that split the data into ``n_parts`` parts of roughly equal byte size.

    Each split is rounded to the nearest range boundary. Rows that share a key are duplicates of
    equal size, so a single-key range can be split at any row.
    """
    byte_offsets = list(accumulate((r.size for r in ranges), initial=0))
    row_offsets = list(accumulate((r.rows for r in ranges), initial=0))
    split_offsets = []
    for part in range(1, n_parts if ranges else 0):
        target_offset = byte_offsets[-1] * part // n_parts
        index = bisect_right(byte_offsets, target_offset) - 1
        key_range = ranges[index]
        fraction = (target_offset - byte_offsets[index]) / key_range.size
        fraction = (
            fraction if key_range.first_key == key_range.last_key else round(fraction)
        )
        split_offsets.append(row_offsets[index] + round(fraction * key_range.rows))
    return split_offsets
