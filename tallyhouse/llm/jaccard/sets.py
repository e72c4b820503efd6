"""Build shingle sets and group them so that similar sets always share a neighbourhood.

This uses prefix filtering: with shingles sorted by ascending frequency, the prefixes of two similar
sets must overlap (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", WWW 2008).
Most texts have only unique shingles in their prefix and need no comparison. Boilerplate sorts last,
so it generates no candidate pairs.

Frequencies are exact at any corpus size. Each block of texts pre-aggregates its shingle counts and
shuffles them, packed, to hash buckets, which return the global counts of shared shingles. Even a
shingle that occurs in a third of all texts is therefore shuffled only once per block.
"""

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, posexplode
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.workers import (
    from_binary,
    lengths_to_offsets,
    ship_library,
    split_words,
    to_binary,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import look_up, prepare_for_skew_join

_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Shingles are counted by fingerprint (``mark``): the hash's bucket bits plus this many more.
# A fingerprint collision only overestimates the frequency of the shingles involved.
_FINGERPRINT_BITS = 32

_COUNTS_SCHEMA = "block long, bucket long, marks binary, counts binary"
_SETS_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "size": pa.int64(),
        "shingles": pa.binary(),
        "rarest": pa.list_(pa.int64()),
        "n_leading": pa.int64(),
        "largest_partner": pa.int64(),
        "commonness": pa.float64(),
    }
)


def build_shingle_sets(
    texts: DataFrame, num_blocks: int, words: int, threshold: Fraction
) -> DataFrame:
    """Compute the shingle set ``size`` of each ``node`` from (block, node, text) rows.

    Sets that may have a match also get their sorted ``shingles`` and ``rarest``, a prefix of shared
    fingerprints. Any match contains at least one of these, and a match of equal or greater size
    contains one of the first ``n_leading``. ``largest_partner`` is the upper bound on a match's size
    implied by the set's unique shingles, and ``commonness`` is its mean log shingle frequency.
    """
    ship_library(texts.sparkSession)
    shift = 64 - _FINGERPRINT_BITS - (num_blocks - 1).bit_length()

    def count_fingerprints(block: pa.Table) -> pa.Table:
        return _count_block_fingerprints(block, words, shift)

    def build_sets(block: pa.Table, global_counts: pa.Table) -> pa.Table:
        return _build_block_shingle_sets(block, global_counts, words, shift, threshold)

    block_counts = texts.groupBy("block").applyInArrow(
        count_fingerprints, _COUNTS_SCHEMA
    )
    shared_counts = block_counts.groupBy("bucket").applyInArrow(
        _sum_shared_fingerprint_counts, _COUNTS_SCHEMA
    )
    cogrouped = texts.groupBy("block").cogroup(shared_counts.groupBy("block"))
    return cogrouped.applyInArrow(build_sets, from_arrow_schema(_SETS_SCHEMA))


def compute_neighbourhoods(shingle_sets: DataFrame) -> DataFrame:
    """Assign a ``neighbourhood`` to each set that may have a match, dropping its shingles."""
    prefixes = shingle_sets.select(
        "node", "n_leading", posexplode("rarest").alias("place", "mark")
    )
    index_prefixes = prefixes.where(col("place") < col("n_leading"))
    anchors = prepare_for_skew_join(
        index_prefixes.groupBy("mark").agg(F.min("node").alias("anchor"))
    )
    edges = look_up(prefixes.select("mark", "node"), anchors, "mark", ["node"])
    components = connected_components(edges.select("node", "anchor"))
    candidates = shingle_sets.where(col("n_leading").isNotNull()).join(
        components, "node", "left"
    )
    neighbourhood = coalesce("component", "node").alias("neighbourhood")
    return candidates.select(
        "node", "size", "largest_partner", "commonness", neighbourhood
    )


def hash_shingles(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text under ``words`` words is one shingle."""
    tokenized = split_words(pc.ascii_lower(texts))
    vocabulary = tokenized.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
        tokenized.codes
    ]
    shingle_sets = []
    for start, end in pairwise(tokenized.offsets.tolist()):
        width = max(min(words, end - start), 1)
        hashes = word_hashes[start : end - width + 1].copy()
        for offset in range(1, width):
            hashes *= _HASH_FACTOR
            hashes += word_hashes[start + offset : end - width + 1 + offset]
        hashes.sort()
        shingle_sets.append(
            np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))
        )
    return shingle_sets


def _count_block_fingerprints(block: pa.Table, words: int, shift: int) -> pa.Table:
    """Count the block's fingerprints, returning one row of packed fingerprints and counts per bucket."""
    hashes = np.concatenate(hash_shingles(block["text"].combine_chunks(), words))
    fingerprints, counts = np.unique(
        (hashes >> shift).astype(np.int64), return_counts=True
    )
    buckets = fingerprints >> _FINGERPRINT_BITS
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    offsets = np.append(starts, len(fingerprints))
    return pa.table(
        {
            "block": np.full(len(starts), block["block"][0].as_py()),
            "bucket": buckets[starts],
            "marks": to_binary(fingerprints.astype(np.uint32), offsets),
            "counts": to_binary(counts.astype(np.uint32), offsets),
        }
    )


def _sum_shared_fingerprint_counts(bucket: pa.Table) -> pa.Table:
    """Replace per-block counts with global counts, dropping fingerprints that occur only once."""
    fingerprints, offsets = from_binary(bucket["marks"], np.uint32)
    counts, _ = from_binary(bucket["counts"], np.uint32)
    group_ids = np.unique(fingerprints, return_inverse=True)[1]
    global_counts = np.bincount(group_ids, counts)[group_ids].clip(
        max=np.iinfo(np.uint32).max
    )
    is_shared = global_counts > 1
    offsets = lengths_to_offsets(is_shared)[offsets]
    output_cols = {
        "block": bucket["block"],
        "bucket": bucket["bucket"],
        "marks": to_binary(fingerprints[is_shared], offsets),
        "counts": to_binary(global_counts[is_shared].astype(np.uint32), offsets),
    }
    return pa.table(output_cols).filter(np.diff(offsets) > 0)


def _build_block_shingle_sets(
    block: pa.Table,
    global_counts: pa.Table,
    words: int,
    shift: int,
    threshold: Fraction,
) -> pa.Table:
    global_counts = global_counts.sort_by("bucket")
    low_bits, offsets = from_binary(global_counts["marks"], np.uint32)
    shared_fingerprints = (
        np.repeat(global_counts["bucket"].to_numpy(), np.diff(offsets))
        << _FINGERPRINT_BITS
        | low_bits
    )
    # Append a sentinel above every fingerprint to keep searchsorted results in bounds.
    shared_fingerprints = np.append(shared_fingerprints, np.iinfo(np.int64).max)
    counts = np.append(from_binary(global_counts["counts"], np.uint32)[0], 1)
    equal_size_overlap_ratio = 2 * threshold / (1 + threshold)

    rows = []
    shingle_sets = hash_shingles(block["text"].combine_chunks(), words)
    for node, shingles in zip(block["node"].to_pylist(), shingle_sets, strict=True):
        size = len(shingles)
        fingerprints = (shingles >> shift).astype(np.int64)
        indices = shared_fingerprints.searchsorted(fingerprints)
        indices = indices[shared_fingerprints[indices] == fingerprints]
        # To reach the minimum overlap, a match can lack at most ``max_missing`` shared shingles.
        max_missing = len(indices) - math.ceil(threshold * size)
        row = {"node": node, "size": size}
        if size and max_missing >= 0:
            row["shingles"] = shingles.tobytes()
            row["rarest"] = shared_fingerprints[
                indices[counts[indices].argsort(kind="stable")[: max_missing + 1]]
            ]
            row["n_leading"] = (
                len(indices) - math.ceil(equal_size_overlap_ratio * size) + 1
            )
            row["largest_partner"] = (
                math.floor(len(indices) / threshold) + len(indices) - size
            )
            row["commonness"] = np.log(counts[indices]).sum() / size
        rows.append(row)
    return pa.Table.from_pylist(rows, _SETS_SCHEMA)
