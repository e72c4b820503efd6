import random

import pytest

from tallyhouse.llm.line_dedup import (
    remove_repeated_lines,
    remove_repeated_lines_and_drop_emptied,
)
from tallyhouse.llm.queries import deduplicated_lines
from tallyhouse.plain_sql import get_sql_path
from tests.llm.corpus import make_edge_case_rows, documents, query_sample, split_words
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_tuples


def deduplicate_sequentially(texts: list[str], window: int) -> list[str]:
    seen, results = set(), []
    for text in texts:
        lines = text.split("\n")
        nonblank_indices = [n for n, line in enumerate(lines) if split_words(line)]
        removed_indices = set()
        for start in range(len(nonblank_indices) - window + 1):
            window_indices = nonblank_indices[start : start + window]
            key = tuple(lines[n] for n in window_indices)
            removed_indices.update(window_indices if key in seen else ())
            seen.add(key)
        for left, right in zip(nonblank_indices, nonblank_indices[1:]):
            removed_indices.update(
                range(left, right) if {left, right} <= removed_indices else ()
            )
        results.append(
            "\n".join(line for n, line in enumerate(lines) if n not in removed_indices)
        )
    return results


def test_sample_matches_reference_sql(spark, sample_dir):
    result_df = deduplicated_lines(spark, str(sample_dir))
    expected = query_sample(sample_dir, get_sql_path(deduplicated_lines).read_text())
    assert_same_rows(result_df.toArrow(), expected)
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)


@pytest.mark.parametrize("window", [1, 3])
def test_random_lines_match_sequential_deduplication(spark, window):
    rng = random.Random(window)
    lines = ["", " ", "a", "b", "ab", "c", "d ", "d", "é", "f", "g"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 25))) for _ in range(120)]
    result_df = remove_repeated_lines(documents(spark, list(enumerate(texts))), window)
    assert collect_sorted_tuples(result_df, "doc_id", "text") == list(
        enumerate(deduplicate_sequentially(texts, window))
    )


def test_overlapping_windows_merge_into_spans(spark):
    rows = [
        (None, "a\nb\nc"),
        (1, "a\nb\nc\nd"),
        (2, "x\na\nb\n\nc\nd\ny\nb\nc\nd"),
        (3, None),
    ]
    results_by_id = {
        row.doc_id: row
        for row in remove_repeated_lines(documents(spark, rows)).collect()
    }
    assert [results_by_id[n].text for n in (None, 1, 2, 3)] == [
        "",
        "a\nb\nc\nd",
        "x\ny",
        None,
    ]
    assert [tuple(span) for span in results_by_id[2].removed_spans] == [(1, 5), (7, 9)]
    assert (results_by_id[2].n_lines, results_by_id[2].n_removed_lines) == (10, 8)
    assert (results_by_id[3].n_lines, results_by_id[3].removed_spans) == (0, [])
    assert collect_sorted_tuples(
        remove_repeated_lines_and_drop_emptied(documents(spark, rows)), "doc_id"
    ) == [(1,), (2,), (3,)]


def test_deduplicates_document_with_many_lines(spark):
    unique_text = "\n".join(map(str, range(60_000)))
    (row,) = remove_repeated_lines(
        documents(spark, [(1, f"{unique_text}\n{unique_text}")])
    ).collect()
    assert row.text == unique_text


def test_handles_edge_cases_and_column_name_collisions(awkward, no_documents):
    result_df = remove_repeated_lines(awkward)
    assert result_df.count() == len(make_edge_case_rows())
    expected_row = (make_edge_case_rows()[0][1], 0, "mine")
    assert (
        collect_sorted_tuples(
            result_df.filter("doc_id = 0"), "text", "n_removed_lines", "row"
        )
        == [expected_row] * 3
    )
    assert remove_repeated_lines_and_drop_emptied(awkward).columns == awkward.columns
    assert remove_repeated_lines(no_documents).isEmpty()
