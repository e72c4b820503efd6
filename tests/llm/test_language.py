import random
import zlib

import pytest
from pyspark.sql.functions import when

from tallyhouse.llm import recipe
from tallyhouse.llm.language import (
    drop_rejected,
    fit_language_model,
    identify_languages,
)
from tallyhouse.llm.queries import document_languages
from tests.llm.corpus import LANGUAGES, make_edge_case_rows, documents, generate_prose
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on two languages, one of which is written in two scripts."""
    rng = random.Random(0)
    lang_by_style = {"north": "north", "south": "twofold", "east": "twofold"}
    styles = enumerate(LANGUAGES * 100)
    rows = [
        (n, generate_prose(rng, rng.randint(5, 200), style), lang_by_style[style])
        for n, style in styles
    ]
    return fit_language_model(documents(spark, rows))


def test_accuracy_on_held_out_sample_documents(spark, sample_dir, sample_rows):
    rows = document_languages(spark, str(sample_dir)).collect()
    assert len(rows) == len(sample_rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [
        row.lang_pred == sample_rows[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
    assert 0 < sum(row.rejected for row in rows) < 0.05 * len(rows)


def test_held_out_labels_do_not_leak_into_training(spark):
    docs_df = documents(spark, make_edge_case_rows())
    relabelled_df = docs_df.withColumn(
        "lang", when(~recipe.is_held_out(), docs_df.lang).otherwise("leak")
    )
    assert set(recipe.train_language_model(relabelled_df).languages) == set(LANGUAGES)


def test_each_script_of_a_language_gets_its_own_centroid(spark, model):
    rng = random.Random(1)
    rows = [(n, generate_prose(rng, 300, style)) for n, style in enumerate(LANGUAGES)]
    predictions = (
        identify_languages(documents(spark, rows), model).orderBy("doc_id").collect()
    )
    assert [row.lang_pred for row in predictions] == ["north", "twofold", "twofold"]
    assert all(row.score > 0.95 and not row.rejected for row in predictions)


def test_rejects_out_of_distribution_texts_but_keeps_short_texts(spark, model):
    rng = random.Random(2)
    texts = [
        "Ελληνικά γράμματα " * 30,
        "which quiz jumps " * 30,
        generate_prose(rng, 4),
        "12 34",
        None,
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    assert collect_sorted_tuples(drop_rejected(docs_df, model), "doc_id") == [(2,)]


def test_prediction_uses_full_text_of_long_document(spark, model):
    rng = random.Random(3)
    text = (
        generate_prose(rng, 20_000, "south")
        + " "
        + generate_prose(rng, 200_000, "north")
    )
    predictions_df = identify_languages(documents(spark, [(1, text)]), model)
    assert collect_sorted_tuples(predictions_df, "lang_pred") == [("north",)]


def test_handles_edge_cases_and_column_name_collisions(awkward):
    fitted_model = fit_language_model(awkward)
    rows = identify_languages(awkward, fitted_model).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred == row.lang or (
                row.lang is None and row.lang_pred in LANGUAGES
            )
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
    assert set(
        collect_sorted_tuples(drop_rejected(awkward, fitted_model), "score", "rejected")
    ) == {("mine", "mine")}


def test_empty_training_set_predicts_undetermined_language(spark, no_documents):
    empty_model = fit_language_model(no_documents)
    predictions_df = identify_languages(documents(spark, [(1, "words")]), empty_model)
    assert collect_sorted_tuples(predictions_df, "lang_pred", "score", "rejected") == [
        ("und", 0, False)
    ]
    assert identify_languages(no_documents, empty_model).isEmpty()
