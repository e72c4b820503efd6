"""All credentials in these tests are synthetic, generated from random characters."""

import random
import string
from collections import Counter

import pytest

from tallyhouse.llm.secret_scan import (
    find_candidate_spans,
    find_common_words,
    fit_secret_model,
    scan_for_secrets,
)
from tests.llm.corpus import make_edge_case_rows, documents, generate_prose
from tests.support import collect_sorted_tuples

FINDINGS_SCHEMA = "text string, start int, length int, path string, is_secret boolean"
DICTIONARY = frozenset("northern harbour station winter garden market".split())


def generate_findings(seed: int, count: int) -> list[tuple]:
    """Generate labelled findings. Each false positive type differs from a secret in only one feature group."""
    rng = random.Random(seed)

    def generate_string(alphabet: str) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(18, 32)))

    findings = []
    for _ in range(count):
        key = generate_string(string.ascii_letters + string.digits)
        password = generate_string(string.ascii_lowercase)
        phrase = "".join(rng.sample(sorted(DICTIONARY), 4))
        assignment, value, path, is_secret = rng.choice(
            [
                ('api_key = "', key, "app/main.py", True),
                ('password: "', password, "deploy/prod.env", True),
                ('commit = "', key, "app/main.py", False),
                ('api_key = "', key, "tests/fixtures/client.py", False),
                ('password: "', phrase, "deploy/prod.env", False),
                ('password: "', "x" * len(password), "deploy/prod.env", False),
            ]
        )
        prefix = f"{generate_prose(rng, 20, 'east')} {assignment}"
        text = f'{prefix}{value}" {generate_prose(rng, 5, "east")}'
        findings.append((text, len(prefix), len(value), path, is_secret))
    return findings


@pytest.fixture(scope="module")
def model(spark):
    invalid_findings = [
        (None, 0, 5, "a", True),
        ("short", 3, 9, None, True),
        ("text", 0, 4, "a", None),
    ]
    findings_df = spark.createDataFrame(
        generate_findings(0, 1500) + invalid_findings, FINDINGS_SCHEMA
    )
    return fit_secret_model(findings_df, DICTIONARY, sample_findings=1200)


def test_detects_and_classifies_held_out_findings(spark, model):
    expected = generate_findings(1, 400)
    docs_df = documents(
        spark, [(n, row[0], None, row[3]) for n, row in enumerate(expected)]
    )
    findings = scan_for_secrets(docs_df, model).orderBy("doc_id").collect()
    assert [(row.start, row.length) for row in findings] == [
        row[1:3] for row in expected
    ]
    assert sum(
        row.is_secret == expected[row.doc_id][4] for row in findings
    ) >= 0.97 * len(expected)
    assert all(len(row.preview.rstrip("*")) <= 4 for row in findings)


def test_candidate_spans_cover_whole_values():
    text = "pwd=hunter2!x, AUTH_TOKEN_FOR_ALL=abcDEF0123456789xyz== short=1 id: 'q7.q7.q7.q7'"
    values = [text[start:end] for start, end in find_candidate_spans(text)]
    assert values == [
        "hunter2!x",
        "AUTH_TOKEN_FOR_ALL",
        "abcDEF0123456789xyz==",
        "q7.q7.q7.q7",
    ]


def test_common_words_are_counted_across_all_documents(spark, no_documents):
    docs_df = documents(
        spark, [(1, "Oak oak elm ash 123 123"), (2, "fir fir\nelm a a"), (3, None)]
    )
    assert find_common_words(docs_df, one_in=4) == {"oak", "elm", "fir"}
    assert find_common_words(no_documents) == frozenset()


def test_handles_edge_cases_and_column_name_collisions(awkward, no_documents, model):
    expected_spans = [
        (row[0], *span)
        for row in make_edge_case_rows()
        for span in find_candidate_spans(row[1] or "")
    ]
    findings = scan_for_secrets(awkward, model).collect()
    assert Counter(
        (r.doc_id, r.start, r.start + r.length) for r in findings
    ) == Counter(expected_spans)
    assert (
        find_common_words(awkward) and scan_for_secrets(no_documents, model).isEmpty()
    )


def test_empty_training_set_flags_every_candidate_as_secret(spark):
    untrained_model = fit_secret_model(
        spark.createDataFrame([], FINDINGS_SCHEMA), frozenset()
    )
    findings_df = scan_for_secrets(
        documents(spark, [(1, "see abcdefgh12345678")]), untrained_model
    )
    assert collect_sorted_tuples(findings_df, "start", "length", "is_secret") == [
        (4, 16, True)
    ]
