"""Finds approximate nearest neighbours by cosine similarity, using binary quantization.

The codes are from Gao and Long, "RaBitQ: Quantizing High-Dimensional Vectors with a Theoretical
Error Bound for Approximate Nearest Neighbor Search" (SIGMOD 2024). Each vector is mean-centred,
randomly rotated and quantized to its signs. The packed signs and a few scalars give an unbiased
estimate of any inner product, with a known error bound. Only vectors whose upper bound reaches the
best exact scores so far are reranked exactly.

The index and queries are hash-partitioned into blocks by id and vector, so duplicate vectors don't
cause skew. A task compares one block of each and emits only each query's top k.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    avg,
    col,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    sqrt,
    xxhash64,
)

from tallyhouse.llm.workers import from_binary, ship_library, to_binary
from tallyhouse.operators.ranking import get_top_n

_QUERY_BATCH_SIZE = 128
# Estimates are computed in single precision.
_ROUNDING_TOLERANCE = 1e-5
_MATCHES_SCHEMA = "query_id long, query_hash long, vec_id long, score double"


class BinaryQuantizer(NamedTuple):
    """Quantization parameters: the mean of the unit vectors and a seeded random rotation."""

    centre: np.ndarray
    bits: int
    seed: int

    def rotated_offsets(self, vectors: np.ndarray) -> np.ndarray:
        rotation = _build_random_rotation(len(self.centre), self.bits, self.seed)
        return (_normalize(vectors) - self.centre) @ rotation


@dataclass(frozen=True)
class BitIndex:
    codec: BinaryQuantizer
    size: int
    # One row per vector: vec_id, vector, packed ``signs``, and the scalars scale, shift and error.
    codes: DataFrame


def build_index(vectors: DataFrame, min_bits: int = 256, seed: int = 0) -> BitIndex:
    """Encodes (``vec_id``, ``embedding``) rows with one bit per dimension, at least ``min_bits``.

    Rows are skipped if the id is null, or if the vector is null, is zero, has a null or non-finite
    component, or doesn't have the most common dimension. Duplicate rows are indexed once.
    """
    ship_library(vectors.sparkSession)
    valid_vectors = _filter_valid_vectors(vectors)
    dim_counts = valid_vectors.groupBy(F.size("vector").alias("length")).count()
    dim, n_vectors = dim_counts.orderBy(desc("count"), "length").first() or (1, 0)
    valid_vectors = valid_vectors.filter(F.size("vector") == dim)

    components = valid_vectors.select("norm", posexplode("vector"))
    means = dict(components.groupBy("pos").agg(avg(col("col") / col("norm"))).collect())
    # Any centre gives valid codes. Round it so that it doesn't depend on summation order.
    centre = np.round([means.get(position, 0.0) for position in range(dim)], 6)
    quantizer = BinaryQuantizer(centre, 8 * math.ceil(max(dim, min_bits) / 8), seed)

    @arrow_udf("signs binary, scale double, shift double, error double")
    def encode(column: pa.Array) -> pa.Array:
        return _encode(_to_matrix(column, dim), quantizer)

    codes = (
        valid_vectors.select("vec_id", "vector")
        .distinct()
        .withColumn("code", encode("vector"))
    )
    return BitIndex(quantizer, n_vectors, codes.select("vec_id", "vector", "code.*"))


def find_nearest_neighbours(
    index: BitIndex,
    queries: DataFrame,
    k: int,
    confidence: float = 3.0,
    block_bits: int = 1 << 22,
) -> DataFrame:
    """Returns each query's top ``k``, excluding its own id: query_id, rank (from 1), vec_id, score.

    The score is the exact cosine similarity in double precision, and ties go to the smaller id. A
    true neighbour is missed only if its estimate is more than ``confidence`` standard errors too
    low. Blocks hold about ``block_bits`` bits of codes.

    ``queries`` has the same schema and validity rules as the indexed rows. Queries with the same id
    but different vectors are ranked separately. A query with fewer than ``k`` candidates returns
    all of them, and a query with none returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    quantizer = index.codec
    valid_queries = _filter_valid_vectors(queries).filter(
        F.size("vector") == len(quantizer.centre)
    )
    n_query_blocks, n_index_blocks = (
        n_rows * quantizer.bits // block_bits + 1
        for n_rows in (valid_queries.count(), index.size)
    )

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        n_blocks: int,
        other_block_col: str,
        n_other_blocks: int,
    ):
        block_id = pmod(xxhash64("vec_id", "vector"), lit(n_blocks)).cast("int")
        other_block_ids = explode(sequence(lit(0), lit(n_other_blocks - 1)))
        replicated = df.withColumn(block_col, block_id).withColumn(
            other_block_col, other_block_ids
        )
        return replicated.groupBy("query_block", "index_block")

    def search(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
        return _search_tile(query_block, index_block, quantizer, k, confidence)

    valid_queries = valid_queries.select(
        "vec_id", "vector", xxhash64("vector").alias("query_hash")
    ).distinct()
    query_groups = group_by_tile(
        valid_queries, "query_block", n_query_blocks, "index_block", n_index_blocks
    )
    index_groups = group_by_tile(
        index.codes, "index_block", n_index_blocks, "query_block", n_query_blocks
    )
    matches = query_groups.cogroup(index_groups).applyInArrow(search, _MATCHES_SCHEMA)
    top_k = get_top_n(
        matches, k, [desc("score"), "vec_id"], per=["query_id", "query_hash"]
    )
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(col("vec_id").cast("long"), col("embedding").alias("vector"))
    norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    df = df.withColumn("norm", norm).filter(col("vec_id").isNotNull())
    # A null component makes the norm null, and NaN sorts above infinity.
    return df.filter((col("norm") > 0) & (col("norm") < math.inf))


def _encode(vectors: np.ndarray, quantizer: BinaryQuantizer) -> pa.StructArray:
    """Encodes vectors so that ``cosine = scale * (signs . q') + shift + centre . q``, with standard
    error ``error * |q'|``. Here q is a unit query and q' is its rotated offset from the centre.
    """
    rotated = quantizer.rotated_offsets(vectors)
    squared_norms = np.square(rotated).sum(axis=1)
    scale = squared_norms / np.abs(rotated).sum(axis=1).clip(min=np.finfo(float).tiny)
    shift = (_normalize(vectors) - quantizer.centre) @ quantizer.centre
    error = np.sqrt(
        (quantizer.bits * scale**2 - squared_norms).clip(min=0) / (quantizer.bits - 1)
    )
    packed = np.packbits(rotated > 0, axis=1)
    signs = to_binary(packed.ravel(), np.arange(len(vectors) + 1) * packed.shape[1])
    names = ["signs", "scale", "shift", "error"]
    return pa.StructArray.from_arrays([signs, scale, shift, error], names)


def _search_tile(
    query_block: pa.Table,
    index_block: pa.Table,
    quantizer: BinaryQuantizer,
    k: int,
    confidence: float,
) -> pa.Table:
    ids = index_block["vec_id"].to_numpy()
    query_ids = query_block["vec_id"].to_numpy()
    vectors = _to_matrix(index_block["vector"].combine_chunks(), len(quantizer.centre))
    queries = _to_matrix(query_block["vector"].combine_chunks(), len(quantizer.centre))
    norms = _norms(vectors)
    query_norms = _norms(queries)

    def compute_similarities(query_row: int, rows: np.ndarray) -> np.ndarray:
        # Sum row by row instead of using a matrix product, so that equal vectors tie exactly.
        return (vectors[rows] * queries[query_row]).sum(axis=1) / (
            norms[rows] * query_norms[query_row]
        )

    query_rows, neighbour_ids, scores = [], [], []
    for query_row, upper_bounds in enumerate(
        compute_cosine_upper_bounds(queries, index_block, quantizer, confidence)
    ):
        candidates = np.flatnonzero(ids != query_ids[query_row])
        upper_bounds = upper_bounds[candidates]
        if len(candidates) > 4 * k:
            shortlist = candidates[np.argpartition(upper_bounds, -4 * k)[-4 * k :]]
            kth_score = np.sort(compute_similarities(query_row, shortlist))[-k]
            candidates = np.union1d(shortlist, candidates[upper_bounds >= kth_score])
        exact_scores = compute_similarities(query_row, candidates)
        top_k = np.lexsort((ids[candidates], -exact_scores))[:k]
        query_rows += [query_row] * len(top_k)
        neighbour_ids += ids[candidates[top_k]].tolist()
        scores += exact_scores[top_k].tolist()
    keys = query_block.select(["vec_id", "query_hash"]).take(
        pa.array(query_rows, pa.int64())
    )
    columns = [
        *keys.columns,
        pa.array(neighbour_ids, pa.int64()),
        pa.array(scores, pa.float64()),
    ]
    return pa.table(columns, names=["query_id", "query_hash", "vec_id", "score"])


def compute_cosine_upper_bounds(
    queries: np.ndarray,
    index_block: pa.Table,
    quantizer: BinaryQuantizer,
    confidence: float,
) -> Iterator[np.ndarray]:
    """Yields, per query, upper confidence bounds on its cosine similarity to each indexed vector."""
    packed, _ = from_binary(index_block["signs"], np.uint8)
    signs = np.unpackbits(packed).reshape(-1, quantizer.bits).astype(np.float32) * 2 - 1
    scale, shift, error = (
        index_block[name].to_numpy() for name in ("scale", "shift", "error")
    )
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries[start : start + _QUERY_BATCH_SIZE]
        rotated = quantizer.rotated_offsets(batch)
        products = rotated.astype(np.float32) @ signs.T
        for product, offset_norm, centre_dot in zip(
            products, _norms(rotated), _normalize(batch) @ quantizer.centre
        ):
            yield product * scale + shift + centre_dot + confidence * offset_norm * error + _ROUNDING_TOLERANCE


@lru_cache(maxsize=2)
def _build_random_rotation(dim: int, bits: int, seed: int) -> np.ndarray:
    """Builds a random matrix with orthonormal rows that maps vectors into ``bits`` dimensions."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, dim)))
    return (q * np.sign(np.diag(r))).T


def _to_matrix(column: pa.Array, dim: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(-1, dim)


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors).sum(axis=1))


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / _norms(vectors)[:, None]
