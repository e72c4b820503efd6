"""Deduplicates runs of lines across the corpus, using only built-in functions.

Lines are grouped into sliding windows. One aggregation finds the first occurrence of each distinct
window, and only those are joined back to their documents; all other windows are duplicates. This
avoids skew: a footer on a third of all pages is partially aggregated to one row per task before
the shuffle, and is never a join key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    inline,
    isnull,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.columns import WORD_PATTERN, bind, hash_key, wrap_rows_with_key
from tallyhouse.operators.joins import prepare_for_skew_join


def remove_repeated_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Removes from ``text`` each run of ``window_size`` lines that occurs earlier in the corpus.

    Occurrences are ordered by doc_id (nulls last, ties broken by text hash), then by line number.
    Lines must match exactly. Lines with no words are excluded from windows, and are removed only
    inside a removed span. A duplicate is removed in full, even if it overlaps the first occurrence.

    Every row is returned, with ``n_lines`` (before removal), ``n_removed_lines`` and
    ``removed_spans``, the merged, zero-based (first_line, last_line) ranges. Texts shorter than a
    window are unchanged, a null text stays null and has no lines, and a fully removed text becomes
    empty. Rows with the same id and text count as one document and get the same result.
    """
    results = _with_dedup_results(docs, window_size)
    empty_spans = array().cast(results.schema["removed_spans"].dataType)
    row = (
        col("row")
        .withField("text", col("text"))
        .withField("n_lines", coalesce("n_lines", lit(0)))
        .withField("n_removed_lines", coalesce("n_removed_lines", lit(0)))
        .withField("removed_spans", coalesce("removed_spans", empty_spans))
    )
    return results.select(row.alias("row")).select("row.*")


def remove_repeated_lines_and_drop_emptied(
    docs: DataFrame, window_size: int = 3
) -> DataFrame:
    """Like ``remove_repeated_lines``, but adds no columns and drops rows that lose every word."""
    results = _with_dedup_results(docs, window_size)
    is_emptied = (col("n_removed_lines") > 0) & ~col("text").rlike(WORD_PATTERN)
    results = results.filter(~coalesce(is_emptied, lit(False)))
    return results.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _with_dedup_results(docs: DataFrame, window_size: int) -> DataFrame:
    """Returns each input ``row`` as a struct, with its deduplicated text and removal statistics."""
    if window_size < 1:
        raise ValueError("a window has at least one line")
    keyed_docs = wrap_rows_with_key(docs, hash_key("doc_id", xxhash64("text")))
    # Rows with the same id and text share a join key, and have no column to salt it with.
    keyed_docs = keyed_docs.join(
        prepare_for_skew_join(_find_first_occurrences(docs, window_size)),
        "row_key",
        "left",
    )
    first_positions = coalesce("firsts", array())
    result = bind(
        split("row.text", "\n"),
        lambda lines: _remove_duplicate_windows(lines, first_positions, window_size),
    )
    # A generator evaluates the struct once, however many of its fields are used downstream.
    return keyed_docs.select("row", inline(array(result)))


def _find_first_occurrences(docs: DataFrame, window_size: int) -> DataFrame:
    """Returns, per document, the positions of windows that are first occurrences in the corpus."""

    def hash_windows(lines: Column) -> Column:
        def hash_window_at(start: Column) -> Column:
            window_lines = [get(lines, start + offset) for offset in range(window_size)]
            high, low = (xxhash64(lit(seed), *window_lines) for seed in (1, 2))
            return struct(start.alias("position"), high.alias("high"), low.alias("low"))

        return transform(_window_starts(lines, window_size), hash_window_at)

    content_lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    hashed = docs.select("doc_id", "text", xxhash64("text").alias("text_hash"))
    occurrences = hashed.select(
        "doc_id", "text_hash", inline(bind(content_lines, hash_windows))
    )
    earliest = F.min(struct(isnull("doc_id"), "doc_id", "text_hash", "position"))
    first_occurrences = occurrences.groupBy("high", "low").agg(earliest.alias("first"))
    row_key = hash_key("first.doc_id", "first.text_hash").alias("row_key")
    return first_occurrences.groupBy(row_key).agg(
        collect_list("first.position").alias("firsts")
    )


def _remove_duplicate_windows(
    lines: Column, first_positions: Column, window_size: int
) -> Column:
    """Returns a struct of the remaining text and removal statistics, or null for a null text."""

    def find_duplicate_spans(content_indices: Column) -> Column:
        duplicate_starts = array_except(
            _window_starts(content_indices, window_size), first_positions
        )
        return bind(
            duplicate_starts,
            lambda starts: _merge_spans(starts, content_indices, window_size),
        )

    def remove_spans(spans: Column) -> Column:
        removed_indices = flatten(
            transform(spans, lambda s: sequence(s.first_line, s.last_line))
        )
        remaining_lines = transform(
            array_except(_positions(lines), removed_indices), lambda i: get(lines, i)
        )
        return struct(
            array_join(remaining_lines, "\n").alias("text"),
            size(lines).cast("long").alias("n_lines"),
            size(removed_indices).cast("long").alias("n_removed_lines"),
            spans.alias("removed_spans"),
        )

    content_indices = F.filter(
        _positions(lines), lambda i: get(lines, i).rlike(WORD_PATTERN)
    )
    return when(
        lines.isNotNull(),
        bind(bind(content_indices, find_duplicate_spans), remove_spans),
    )


def _merge_spans(starts: Column, content_indices: Column, window_size: int) -> Column:
    """Merges overlapping or adjacent windows into line ranges. ``starts`` must be ascending."""

    def has_gap(start: Column, neighbour_index: Column) -> Column:
        return coalesce(
            F.abs(start - get(starts, neighbour_index)) > window_size, lit(True)
        )

    return zip_with(
        F.filter(starts, lambda start, i: has_gap(start, i - 1)),
        F.filter(starts, lambda start, i: has_gap(start, i + 1)),
        lambda first_start, last_start: struct(
            get(content_indices, first_start).alias("first_line"),
            get(content_indices, last_start + window_size - 1).alias("last_line"),
        ),
    )


def _positions(items: Column) -> Column:
    return transform(items, lambda _, position: position)


def _window_starts(items: Column, window_size: int) -> Column:
    return F.filter(
        _positions(items), lambda position: position + window_size <= size(items)
    )
