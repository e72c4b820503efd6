import random
from collections import Counter

import pytest

from tallyhouse.llm.mixing import round_robin_weights, weights_by_source, plan_mix
from tallyhouse.llm.queries import source_mix
from tests.llm.corpus import (
    make_edge_case_rows,
    make_document_table,
    documents,
    split_words,
)
from tests.support import (
    NO_BROADCAST,
    get_physical_plan,
    settings,
    collect_sorted_tuples,
)


def compute_reference_targets(source_sizes: Counter) -> dict:
    """Compute target word counts by iteratively capping sources and redistributing the excess."""
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: n % 3 + 1 for n, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        scale = (source_sizes.total() - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if scale * weight > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


def assert_near_targets(usage: list, rows: list[dict]) -> None:
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        source_sizes[row["source"]] += len(split_words(row["text"]))
    targets = compute_reference_targets(source_sizes)
    input_counts = Counter(
        (row["doc_id"], len(split_words(row["text"]))) for row in rows
    )
    assert Counter((row.doc_id, row.size) for row in usage) == input_counts
    for row in usage:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3
        sampled_sizes[row.source] += row.taken
    max_doc_size = max(row.size for row in usage)
    assert 0 <= source_sizes.total() - sampled_sizes.total() < max_doc_size
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_size
        for source in source_sizes
    )


def test_sample_mix_meets_source_targets(spark, sample_dir, sample_rows):
    assert_near_targets(
        source_mix(spark, str(sample_dir)).collect(), list(sample_rows.values())
    )


def test_handles_edge_cases_and_column_name_collisions(awkward):
    mix = plan_mix(awkward, round_robin_weights(1, 2, 3))
    usage = mix.usage().collect()
    assert_near_targets(usage, make_document_table(make_edge_case_rows()).to_pylist())
    mixed_df = mix.documents()
    assert mixed_df.columns == awkward.columns
    expected_counts = Counter(row.doc_id for row in usage for _ in range(row.copies))
    assert (
        Counter(row.doc_id for row in mixed_df.select("doc_id").collect())
        == expected_counts
    )
    assert "Python" not in get_physical_plan(
        mixed_df
    ) and "Arrow" not in get_physical_plan(mixed_df)


def test_small_sources_are_capped_and_mix_is_deterministic(spark):
    rng = random.Random(1)
    counts = {"Z": 400, "a": 2, "b": 25, "é": 60, "\U00010000": 1, "￿": 90, None: 12}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, "w " * rng.randint(4, 9), None, source) for n, source in enumerate(sources)
    ]
    usage_df = plan_mix(documents(spark, rows), round_robin_weights(1, 2, 3)).usage()
    assert_near_targets(usage_df.collect(), make_document_table(rows).to_pylist())
    assert collect_sorted_tuples(usage_df.filter("source = 'a'"), "copies") == [
        (3,),
        (3,),
    ]
    with settings(spark, NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}):
        rerun_df = plan_mix(
            documents(spark, rows[::-1], 7), round_robin_weights(1, 2, 3)
        ).usage()
        assert collect_sorted_tuples(rerun_df) == collect_sorted_tuples(usage_df)


def test_every_sliding_window_has_target_source_proportions(spark):
    rows = [(n, "five words in a row", None, "abc"[n % 3]) for n in range(300)]
    mix = plan_mix(
        documents(spark, rows), weights_by_source({"a": 3, "b": 1}), share=0.5
    )
    source_order = [row.source for row in mix.documents().collect()]
    assert len(source_order) == 150 and "c" not in source_order
    assert all(abs(source_order[n : n + 20].count("a") - 15) <= 1 for n in range(130))


def test_empty_input_returns_empty_mix(no_documents):
    mix = plan_mix(no_documents, round_robin_weights(1, 2, 3))
    assert mix.usage().isEmpty() and mix.documents().isEmpty()


def test_partitioning_is_deterministic_and_balanced(spark, monkeypatch):
    monkeypatch.setattr("tallyhouse.llm.mixing._LEAST_TASK_WORDS", 100)
    rows = [(n, "word " * (n % 9 + 1), None, f"src{n % 3}") for n in range(6000)]
    mix = plan_mix(documents(spark, rows), round_robin_weights(1, 2, 3))
    first_run, second_run = (
        mix.documents().selectExpr("doc_id", "spark_partition_id()").collect()
        for _ in range(2)
    )
    assert first_run == second_run
    words_per_partition = Counter()
    for doc_id, partition_id in first_run:
        words_per_partition[partition_id] += doc_id % 9 + 1
    assert list(words_per_partition) == list(range(8))
    assert max(words_per_partition.values()) < 1.01 * min(words_per_partition.values())
