import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm.jaccard import (
    drop_near_duplicates,
    similar_pairs,
    similarity_components,
)
from tallyhouse.llm.jaccard.tiles import (
    TiledSimilarityJoin,
    build_bitmaps,
    compute_overlap_upper_bounds,
)
from tallyhouse.llm.queries import near_duplicate_components
from tallyhouse.plain_sql import get_sql_path
from tests.llm.corpus import make_edge_case_rows, documents, query_sample, split_words
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    settings,
    collect_sorted_tuples,
)


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_similar_pairs(
    rows: list[tuple], width: int, threshold: str
) -> dict[tuple[int, int], Fraction]:
    """Return the Jaccard similarity of every pair meeting the threshold, keyed by indices into ``rows``."""
    shingle_sets = [
        (n, shingles)
        for n, row in enumerate(rows)
        if (shingles := get_shingles(row[1], width))
    ]
    scores = {
        (m, n): Fraction(len(a & b), len(a | b))
        for (m, a), (n, b) in combinations(shingle_sets, 2)
    }
    return {
        pair: score for pair, score in scores.items() if score >= Fraction(threshold)
    }


def brute_force_components(
    rows: list[tuple], width: int = 5, threshold: str = "0.8"
) -> Counter:
    components = [{n} for n in range(len(rows))]
    for m, n in brute_force_similar_pairs(rows, width, threshold):
        merged = components[m] | components[n]
        for member in merged:
            components[member] = merged
    component_ids = (
        min({rows[n][0] for n in component} - {None}, default=None)
        for component in components
    )
    shingle_counts = (len(get_shingles(row[1], width)) for row in rows)
    return Counter(zip((row[0] for row in rows), shingle_counts, component_ids))


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate document clusters by cumulative random edits, so many pairs are near the threshold."""
    rng = random.Random(seed)
    footer = "all of these pages end in the very same footer line".split()
    texts = []
    for length, num_variants in ((3, 4), (9, 12), (40, 25), (90, 120), (300, 20)):
        cluster = [[f"w{rng.randrange(5000)}" for _ in range(length)] + footer]
        for _ in range(num_variants):
            words = list(rng.choice(cluster))
            for _ in range(rng.randint(1, 3)):
                position = rng.randrange(len(words))
                replacement = [f"w{rng.randrange(5000)}"] * rng.randint(0, 1)
                words[position : position + rng.choice((0, 1, 1, length // 8))] = (
                    replacement
                )
            cluster.append(words)
        texts += {" ".join(words) for words in cluster}
    return list(enumerate(rng.sample(sorted(set(texts)), len(set(texts)))))


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = query_sample(
        sample_dir, get_sql_path(near_duplicate_components).read_text()
    )
    assert_same_rows(
        near_duplicate_components(spark, str(sample_dir)).toArrow(), expected
    )


def test_components_match_brute_force_across_blocks_and_slices(spark):
    rows = generate_near_duplicates(seed=1)
    with settings(spark, NO_BROADCAST):
        components_df = similarity_components(documents(spark, rows), task_bytes=30_000)
        assert Counter(collect_sorted_tuples(components_df)) == brute_force_components(
            rows
        )


@pytest.mark.parametrize(("width", "threshold"), [(5, "0.8"), (2, "0.55")])
def test_similar_pairs_match_brute_force(spark, width, threshold):
    rows = generate_near_duplicates(seed=width)
    duplicate = (len(rows), rows[0][1])
    pairs_df = similar_pairs(
        documents(spark, [*rows, duplicate]), width, float(threshold), 100_000
    )
    expected = brute_force_similar_pairs(rows, width, threshold) | {
        (0, duplicate[0]): 1
    }
    assert collect_sorted_tuples(pairs_df) == sorted(
        (*pair, float(score)) for pair, score in expected.items()
    )


def test_large_near_duplicate_cluster_takes_linear_work(spark, monkeypatch):
    rng = random.Random(0)
    original = [f"w{n}" for n in range(150)]
    rows = [(0, " ".join(original))]
    for doc_id in range(1, 3000):
        edit_positions = rng.sample(range(150), 3)
        words = (
            f"edit{doc_id}" if n in edit_positions else word
            for n, word in enumerate(original)
        )
        rows.append((doc_id, " ".join(words)))

    original_compare = TiledSimilarityJoin._compare
    open_counts = []

    def compare_spy(similarity_join, assignments_df):
        open_counts.append(assignments_df.filter("open").count())
        return original_compare(similarity_join, assignments_df)

    monkeypatch.setattr(TiledSimilarityJoin, "_compare", compare_spy)
    components_df = similarity_components(documents(spark, rows), task_bytes=600_000)
    assert collect_sorted_tuples(components_df.groupBy("component_id").count()) == [
        (0, 3000)
    ]
    assert open_counts[0] < 150 and open_counts[1] == 0


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(num_shingles + 4))

    sizes = [(4, 5), (80, 100), (79, 100), (1000, 1250), (999, 1250)]
    texts = [
        make_text(prefix, size) for prefix, pair in zip("abcde", sizes) for size in pair
    ]
    components_df = similarity_components(documents(spark, list(enumerate(texts))))
    assert [row[2] for row in collect_sorted_tuples(components_df)] == [
        0,
        0,
        2,
        2,
        4,
        5,
        6,
        6,
        8,
        9,
    ]


def test_handles_edge_cases_and_column_name_collisions(awkward):
    assert Counter(
        collect_sorted_tuples(similarity_components(awkward))
    ) == brute_force_components(make_edge_case_rows())


def test_deduplication_keeps_one_row_per_component(awkward):
    deduplicated_df = drop_near_duplicates(awkward)
    assert deduplicated_df.columns == awkward.columns
    input_counts = Counter(row[:2] for row in make_edge_case_rows())
    texts = [row[1] for row in make_edge_case_rows()]
    dropped_counts = Counter(
        [(0, texts[0]), (0, texts[0]), (1, texts[1]), (None, texts[2])]
    )
    assert (
        Counter(collect_sorted_tuples(deduplicated_df, "doc_id", "text"))
        == input_counts - dropped_counts
    )


def test_empty_input_returns_no_components(no_documents):
    assert similarity_components(no_documents).isEmpty()


def test_bitmaps_give_tight_overlap_upper_bounds():
    rng = np.random.default_rng(0)
    hash_pool = rng.integers(0, 2**64, 400, np.uint64)
    hash_sets = [
        np.sort(rng.choice(hash_pool, size, replace=False))
        for size in range(150, 400, 5)
    ]
    sizes = np.array([len(hashes) for hashes in hash_sets])
    bitmaps = build_bitmaps(np.concatenate(hash_sets), sizes)
    for i, hashes in enumerate(hash_sets):
        exact_overlaps = np.array(
            [len(np.intersect1d(hashes, other)) for other in hash_sets]
        )
        slack = (
            compute_overlap_upper_bounds(bitmaps, sizes, i, np.arange(len(hash_sets)))
            - exact_overlaps
        )
        assert slack.min() == 0 and slack.max() < 30
