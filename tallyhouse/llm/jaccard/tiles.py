"""Compares shingle sets in size-banded tiles, with a bitmap filter before each exact intersection.

Similar sets have similar sizes, so a matching pair falls in the same or adjacent size bands. A
bucket (the ``lane`` column) holds one band of one neighbourhood, plus replicas of the next band.
Each bucket is split into slices of bounded size, and a tile is a pair of slices.

Within a tile, every set is hashed to a bitmap in which each shingle flips one bit. Shared shingles
cancel out under XOR, so the Hamming distance is at most the size of the symmetric difference, which
gives an upper bound on the overlap (Sandes et al., "Bitmap Filter: Speeding up Exact Set Similarity
Joins with Bitwise Operations", 2017).
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.workers import from_binary
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import look_up, prepare_for_skew_join
from tallyhouse.sources.scratch import materialize

_BITS_PER_SHINGLE = 4
# Fixed load per set on top of its shingle count. This also bounds the number of sets per slice.
_SET_OVERHEAD = 256
# Size of the pivot sample, and the minimum target slice size, as a fraction of a full slice.
_SMALL_SLICE_FRACTION = 1 / 24
_LINKS_SCHEMA = "left long, right long, overlap long, combined long"


@dataclass(frozen=True)
class TiledSimilarityJoin:
    """Finds similar pairs in ``sets`` (node, shingles), in slices of about ``slice_shingles``."""

    sets: DataFrame
    threshold: Fraction
    slice_shingles: int

    def links(self, members: DataFrame) -> DataFrame:
        """Returns each pair once: ``left``, ``right``, ``overlap`` and ``combined`` (union) size."""
        assignments = self._seats(members).withColumns(
            {"open": lit(True), "component": col("node")}
        )
        return self._compare(assignments, spanning=False)

    def components(self, members: DataFrame) -> DataFrame:
        """Maps each linked ``node`` to the minimum node of its ``component``, omitting that minimum.

        Sets that are already connected are never compared. A large bucket is first compared with
        its pivots: a small sample, and the set with the most common shingles, which is the original
        if the others are edits of it. This connects most of a near-duplicate cluster in linear
        time. Only sets still outside the bucket's largest component are then compared with the rest.
        """
        assignments = self._seats(members)
        first_pass = assignments.withColumns(
            {"open": col("pivot"), "component": col("node")}
        )
        labels = connected_components(self._compare(first_pass).select("left", "right"))

        non_pivots = assignments.filter(~col("pivot"))
        if non_pivots.isEmpty():
            return labels
        non_pivots = non_pivots.join(labels, "node", "left")
        non_pivots = materialize(
            non_pivots.withColumn("component", coalesce("component", "node"))
        )
        sizes = non_pivots.groupBy("lane", "component").count()
        largest = F.max(struct("count", "component"))["component"].alias("largest")
        non_pivots = look_up(
            non_pivots,
            prepare_for_skew_join(sizes.groupBy("lane").agg(largest)),
            "lane",
            ["node"],
        )
        second_pass = materialize(
            non_pivots.withColumn("open", col("component") != col("largest"))
        )
        new_edges = materialize(self._compare(second_pass).select("left", "right"))
        return (
            labels
            if new_edges.isEmpty()
            else connected_components(labels.union(new_edges))
        )

    def _seats(self, members: DataFrame) -> DataFrame:
        """Assigns members to buckets, with ``home`` (not a replica) and ``pivot`` flags."""
        # Bands are slightly wider than needed, so rounding can't put a match two bands apart.
        band = floor(log("size") / (1e-6 - math.log(self.threshold)))
        assignments = members.withColumn("home", explode(lit([True, False])))
        bucket_key = concat_ws(
            "/", "neighbourhood", when(col("home"), band).otherwise(band - 1)
        )
        assignments = materialize(assignments.withColumn("lane", bucket_key))
        bucket_stats = assignments.groupBy("lane").agg(
            _count_slices(
                lit(True), lit(self.slice_shingles * _SMALL_SLICE_FRACTION)
            ).alias("slices"),
            max_by("node", "commonness").alias("hub"),
            F.min("size").alias("smallest"),
            (bool_or("home") & (count("*") > 1)).alias("has_pairs"),
        )
        assignments = look_up(
            assignments,
            prepare_for_skew_join(bucket_stats.filter("has_pairs")),
            "lane",
            ["node"],
        )
        assignments = assignments.filter(col("largest_partner") >= col("smallest"))
        is_pivot = (pmod(xxhash64("lane", "node"), "slices") == 0) | (
            assignments.node == assignments.hub
        )
        return materialize(
            assignments.select("lane", "node", "size", "home", is_pivot.alias("pivot"))
        )

    def _compare(self, assignments: DataFrame, spanning: bool = True) -> DataFrame:
        """Finds similar pairs within each bucket where at least one set is flagged ``open``.

        The fewer open sets there are, the smaller the slices of the other sets. This spreads a
        skewed bucket over many tasks, and at most doubles the shuffle size.
        """
        is_open = col("open")
        n_open = col("n_open")
        n_closed = col("n_closed")
        full_capacity = lit(self.slice_shingles)
        closed_capacity = least(
            greatest(_estimate_load(is_open), full_capacity * _SMALL_SLICE_FRACTION),
            full_capacity,
        )
        slice_counts = assignments.groupBy("lane").agg(
            _count_slices(is_open, full_capacity).alias("n_open"),
            _count_slices(~is_open, closed_capacity).alias("n_closed"),
        )
        assignments = look_up(
            assignments,
            prepare_for_skew_join(slice_counts.filter(n_open > 0)),
            "lane",
            ["node"],
        )
        shingle_sets = self.sets.filter(col("shingles").isNotNull()).select(
            "node", "shingles"
        )
        node_hash = xxhash64("node")
        slice_id = when(is_open, pmod(node_hash, n_open)).otherwise(
            n_open + pmod(node_hash, n_closed)
        )
        paired_slice_ids = sequence(
            lit(0), when(is_open, n_open + n_closed).otherwise(n_open) - 1
        )
        replicated = assignments.join(shingle_sets, "node").select(
            "lane",
            "node",
            "home",
            "component",
            "shingles",
            slice_id.alias("slice"),
            explode(paired_slice_ids).alias("facing"),
        )
        tile_keys = {
            "low": least("slice", "facing"),
            "high": greatest("slice", "facing"),
        }
        threshold = self.threshold

        def compare(tile: pa.Table) -> pa.Table:
            return _compare_tile(tile, threshold, spanning)

        return (
            replicated.withColumns(tile_keys)
            .groupBy("lane", *tile_keys)
            .applyInArrow(compare, _LINKS_SCHEMA)
        )


def build_bitmaps(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Builds one bitmap row of 64-bit words per set, from concatenated sets of given ``sizes``."""
    bits = 64 * math.ceil(sizes.max() * _BITS_PER_SHINGLE / 64)
    positions = np.repeat(np.arange(len(sizes)) * bits, sizes) + (
        shingles % bits
    ).astype(np.int64)
    parity = np.zeros(len(sizes) * bits, np.uint8)
    np.bitwise_xor.at(parity, positions, np.uint8(1))
    return np.packbits(parity).view(np.uint64).reshape(len(sizes), -1)


def compute_overlap_upper_bounds(
    bitmaps: np.ndarray, sizes: np.ndarray, probe: int, candidates: np.ndarray
) -> np.ndarray:
    """Returns an upper bound on the overlap of set ``probe`` with each of ``candidates``."""
    hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[probe]).sum(
        axis=1, dtype=np.int64
    )
    bitmap_bounds = (sizes[candidates] + sizes[probe] - hamming_distances) // 2
    return np.minimum(bitmap_bounds, np.minimum(sizes[candidates], sizes[probe]))


def _estimate_load(condition: Column) -> Column:
    return F.sum(when(condition, col("size") + _SET_OVERHEAD).otherwise(0))


def _count_slices(condition: Column, slice_capacity: Column) -> Column:
    return least(ceil(_estimate_load(condition) / slice_capacity), count_if(condition))


def _compare_tile(tile: pa.Table, threshold: Fraction, spanning: bool) -> pa.Table:
    """Returns all similar pairs in a tile or, if ``spanning``, only a spanning forest of them."""
    shingles, offsets = from_binary(tile["shingles"], np.uint64)
    sets = np.split(shingles, offsets[1:-1])
    sizes = np.diff(offsets)
    bitmaps = build_bitmaps(shingles, sizes)
    nodes, is_primary, slice_ids, paired_slice_ids = (
        tile[c].to_numpy() for c in ("node", "home", "slice", "facing")
    )
    components = tile["component"].to_numpy().copy()
    # overlap / (a + b - overlap) >= threshold, as overlap * denominator >= numerator * (a + b).
    numerator, denominator = (threshold / (1 + threshold)).as_integer_ratio()

    edges = []
    right_rows = np.flatnonzero(slice_ids >= paired_slice_ids)
    for probe in np.flatnonzero(slice_ids <= paired_slice_ids):
        candidates = (
            right_rows[probe + 1 :]
            if slice_ids[probe] == paired_slice_ids[probe]
            else right_rows
        )
        candidates = candidates[
            (components[candidates] != components[probe])
            & (is_primary[candidates] | is_primary[probe])
        ]
        if not len(candidates):
            continue
        min_scaled_overlaps = numerator * (sizes[candidates] + sizes[probe])
        margins = (
            denominator
            * compute_overlap_upper_bounds(bitmaps, sizes, probe, candidates)
            - min_scaled_overlaps
        )
        candidate_order = np.argsort(-margins)[: np.count_nonzero(margins >= 0)]
        for candidate in candidates[candidate_order]:
            if components[candidate] == components[probe]:
                continue
            overlap = _intersection_size(sets[probe], sets[candidate])
            size_sum = sizes[probe] + sizes[candidate]
            if denominator * overlap >= numerator * size_sum:
                edges.append(
                    (nodes[probe], nodes[candidate], overlap, size_sum - overlap)
                )
                if spanning:
                    components[components == components[candidate]] = components[probe]
    columns = np.array(edges, np.int64).reshape(-1, 4).T
    return pa.table(list(columns), names=["left", "right", "overlap", "combined"])


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Returns the intersection size of two arrays sorted in ascending order."""
    return np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
