import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm.neighbours import (
    build_index,
    find_nearest_neighbours,
    compute_cosine_upper_bounds,
)
from tallyhouse.llm.queries import nearest_embeddings
from tests.llm.corpus import with_clashing_columns
from tests.support import collect_sorted_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(rows: list[tuple], query_ids: list[int], k: int) -> list[tuple]:
    vectors = {n: np.array(vector, np.float32).astype(float) for n, vector in rows}
    unit_vectors = {n: vector / np.linalg.norm(vector) for n, vector in vectors.items()}
    neighbours = []
    for query_id in query_ids:
        ranked = sorted(
            (-math.fsum(u * unit_vectors[query_id]), n)
            for n, u in unit_vectors.items()
            if n != query_id
        )
        neighbours += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(ranked[:k], 1)
        ]
    return neighbours


def assert_recall(
    actual: list[tuple], expected: list[tuple], min_recall: float
) -> None:
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    scores = {(query_id, n): score for query_id, _, n, score in expected}
    hits = [row for row in actual if (row[0], row[2]) in scores]
    assert len(hits) >= min_recall * len(expected)
    assert all(
        score == pytest.approx(scores[query_id, n], abs=1e-12)
        for query_id, _, n, score in hits
    )


def test_recall_on_sample(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.1" / "embeddings.parquet")
    rows = list(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    expected = brute_force_knn(rows, sorted(n for n, _ in rows if n % 50 == 0), 5)
    assert_recall(
        collect_sorted_tuples(nearest_embeddings(spark, str(data_dir / "sf0.1"))),
        expected,
        0.99,
    )


def test_recall_across_blocks_with_uncentred_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(900, 20)) + 2) * rng.uniform(0.1, 50, (900, 1))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    queries_df = vectors_df.filter("vec_id % 5 = 0")
    actual = collect_sorted_tuples(
        find_nearest_neighbours(
            build_index(vectors_df), queries_df, 5, block_bits=256 * 100
        )
    )
    assert_recall(actual, brute_force_knn(rows, list(range(0, 900, 5)), 5), 0.99)
    assert [row[2] for row in actual if row[0] == 15] == [0, 3, 6, 9, 12]


def test_cosine_upper_bounds_hold_and_prune_most_vectors(spark):
    vectors = (
        np.random.default_rng(1)
        .normal(size=(2000, 64))
        .astype(np.float32)
        .astype(float)
    )
    index = build_index(
        spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    )
    codes = index.codes.toArrow().sort_by("vec_id")
    assert {len(signs) for signs in codes["signs"].to_pylist()} == {32}
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    exact_scores = unit_vectors[:50] @ unit_vectors.T
    upper_bounds = np.array(
        list(
            compute_cosine_upper_bounds(vectors[:50], codes, index.codec, confidence=3)
        )
    )
    assert np.mean(upper_bounds < exact_scores) < 0.003
    assert np.mean(upper_bounds >= np.sort(exact_scores)[:, [-6]]) < 0.08


def test_handles_edge_cases_and_column_name_collisions(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [3e30, 3e30]),
        (2, [-1e-30, 0.0]),
        (-50, [0.0, 2.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = with_clashing_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))
    actual = collect_sorted_tuples(
        find_nearest_neighbours(build_index(vectors_df), vectors_df, 5)
    )
    assert [row[:3] for row in actual] == [
        row[:3] for row in brute_force_knn(valid_rows, [-50, 0, 1, 2], 5)
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_no_candidates_returns_empty_result(spark, rows):
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    assert find_nearest_neighbours(build_index(vectors_df), vectors_df, 5).isEmpty()
