import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tallyhouse.llm.crf import LinearChainCRF, build_log_loss
from tallyhouse.llm.quality import fit_line_model, assess_quality, strip_boilerplate
from tallyhouse.llm.queries import document_quality
from tallyhouse.llm.recipe import read_table
from tests.llm.corpus import make_edge_case_rows, documents, generate_prose, split_words

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
RATINGS_SCHEMA = "doc_id long, quality int"


def compute_reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_indices = {
        n + i
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_indices),
        len(words) < 50 or 100 * len(repeated_indices) > 50 * len(words),
    )


def score_labels(labels: tuple, features: np.ndarray, parameters: np.ndarray) -> float:
    num_self_transitions = sum(a == b for a, b in pairwise(labels))
    return (
        np.array(labels) @ features @ parameters[:-1]
        + num_self_transitions * parameters[-1]
    )


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    for length in [1, 2, 3, 8] * 10:
        features, parameters = rng.normal(size=(length, 3)), rng.normal(size=4)
        label_sequences = product([False, True], repeat=length)
        best_labels = max(
            label_sequences,
            key=lambda labels: score_labels(labels, features, parameters),
        )
        assert LinearChainCRF(parameters[:-1], parameters[-1]).decode(features) == list(
            best_labels
        )


def test_log_loss_and_gradient_match_brute_force():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(10, 3))
    labels = rng.random(10) < 0.5

    def compute_reference_loss(parameters: np.ndarray) -> float:
        total = 0.0
        for feature_rows, true_labels in zip(
            np.split(features, [1, 7]), np.split(labels, [1, 7])
        ):
            label_sequences = product([0, 1], repeat=len(feature_rows))
            scores = [
                score_labels(candidate, feature_rows, parameters)
                for candidate in label_sequences
            ]
            total += np.logaddexp.reduce(scores) - score_labels(
                tuple(true_labels), feature_rows, parameters
            )
        return total

    point = rng.normal(size=4)
    loss, gradient = build_log_loss(features, labels, [1, 6, 3], penalty=0)(point)
    numerical_gradient = [
        (compute_reference_loss(point + d) - compute_reference_loss(point - d)) / 2e-6
        for d in np.eye(4) * 1e-6
    ]
    assert loss == pytest.approx(compute_reference_loss(point))
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)


def test_sample_counts_match_reference(spark, sample_dir, sample_rows):
    rows = document_quality(spark, str(sample_dir)).collect()
    assert len(rows) == len(sample_rows)
    for row in rows:
        assert tuple(row[name] for name in COUNT_COLUMNS) == compute_reference_counts(
            sample_rows[row.doc_id]["text"]
        )
        assert not (row.base_failed and row.kept)


def test_accuracy_on_held_out_sample_ratings(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, str(sample_dir), name) for name in ("documents", "labels")
    )
    assessed_df = assess_quality(
        docs_df, fit_line_model(docs_df, labels_df.filter("doc_id % 2 = 0"))
    )
    held_out_df = assessed_df.filter(~col("base_failed")).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1


def test_labels_lines_and_keeps_documents_by_content_ratio(spark):
    rng = random.Random(0)
    footer = "Thanks for your visit."
    menu = "home | shop | news | about | contact | login"
    rows = [(n, f"{generate_prose(rng, 80)}\n{footer}") for n in range(40)]
    rows += [(n, generate_prose(rng, 80).replace(" ", " | ")) for n in range(40, 60)]
    ratings_df = spark.createDataFrame(
        [(n, int(n < 40)) for n in range(60)], RATINGS_SCHEMA
    )
    model = fit_line_model(documents(spark, rows), ratings_df)

    body = generate_prose(rng, 90)
    links = generate_prose(rng, 200).replace(" ", " | ")
    unseen_df = documents(
        spark, [(1, f"{menu}\n{body}\n\n{footer}"), (2, f"{body}\n{links}")]
    )
    assessed_df = assess_quality(unseen_df, model).withColumn(
        "content", strip_boilerplate()
    )
    article, index_page = assessed_df.orderBy("doc_id").collect()
    assert article.kept and article.content == f"{body}\n"
    assert article.is_content[-3:] == [True, None, False]
    assert (
        not index_page.kept
        and not index_page.base_failed
        and index_page.content == body
    )


def test_handles_edge_cases_and_column_name_collisions(spark, awkward):
    edge_case_ratings = [
        (0, 1),
        (0, 1),
        (3, 1),
        (3, 0),
        (100, 0),
        (110, 0),
        (200, 1),
        (None, 1),
        (5, None),
    ]
    model = fit_line_model(
        awkward, spark.createDataFrame(edge_case_ratings, RATINGS_SCHEMA)
    )
    rows = assess_quality(awkward, model).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(
        tuple(row[name] for name in COUNT_COLUMNS) == compute_reference_counts(row.text)
        for row in rows
    )


def test_empty_training_set_labels_every_line_as_content(spark, no_documents):
    model = fit_line_model(no_documents, spark.createDataFrame([], RATINGS_SCHEMA))
    assert assess_quality(no_documents, model).isEmpty()
    assert (
        assess_quality(
            documents(spark, [(1, generate_prose(random.Random(0), 60))]), model
        )
        .first()
        .kept
    )
