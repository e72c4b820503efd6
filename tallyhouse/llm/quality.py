"""Assess document quality using exact counts and line-level boilerplate classification.

A linear-chain conditional random field (CRF) scores each line from its features and its neighbours,
and Viterbi decoding labels it as content or boilerplate. A document is kept if its content share is
high enough. The CRF is trained on a bounded sample. Scoring requires no shuffle.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    octet_length,
    split,
    substring_index,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm.columns import WORD_PATTERN, bounded_sample, sanitize_text
from tallyhouse.llm.crf import LinearChainCRF, fit_crf
from tallyhouse.llm.workers import (
    DictionaryEncodedWords,
    from_binary,
    lengths_to_offsets,
    ship_library,
    split_words,
    iter_text_slices,
)

SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_DIGITS = string.digits.encode()
_SENTENCE_ENDS = tuple(end.encode() for end in (".", "?", "!", '"', "”", "。"))

_LINE_FEATURES = (
    "constant",
    "length",
    "word_length",
    "symbols",
    "exclamations",
    "capitals",
    "digits",
    "repeated_words",
    "ends_sentence",
    "is_repeat",
    "is_stock",
    "is_first",
    "is_last",
)
_IS_REPEAT = _LINE_FEATURES.index("is_repeat")
_IS_STOCK = _LINE_FEATURES.index("is_stock")
_IS_FIRST = _LINE_FEATURES.index("is_first")
_IS_LAST = _LINE_FEATURES.index("is_last")

# A short first or last line is common boilerplate if its distinct text count meets both the minimum
# count and the minimum share. At most 2 / share lines can qualify, which bounds the model size.
_BOILERPLATE_MIN_TEXTS = 5
_BOILERPLATE_MIN_SHARE = 0.0005
_BOILERPLATE_MAX_BYTES = 200

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_TYPE = pa.struct(
    dict.fromkeys(_COUNT_COLUMNS, pa.int64())
    | {"content_share": pa.float64(), "is_content": pa.list_(pa.bool_())}
)


@dataclass(frozen=True)
class LineModel:
    chain: LinearChainCRF
    stock_lines: frozenset[bytes]


def fit_line_model(
    docs: DataFrame, ratings: DataFrame, max_documents: int = 4000, max_lines: int = 200
) -> LineModel:
    """Train a line classifier from document-level ``ratings`` (doc_id, quality 0 or 1).

    All lines in low-quality documents are labelled boilerplate. Lines in high-quality documents are
    labelled content, except for duplicates of earlier lines in the same document and for headers
    and footers that are common across ``docs``.

    Training uses up to ``max_documents`` documents, sampled by hash, and skips those with more than
    ``max_lines`` lines. Ratings containing nulls are ignored, and conflicting ratings resolve to
    the lowest. With no training examples, the model labels every line as content.
    """
    ship_library(docs.sparkSession)
    boilerplate_lines = _find_boilerplate_lines(docs)

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, is_good in zip(
                batch["text"], batch["good"].to_pylist(), strict=True
            ):
                lines = [
                    line for line in text.as_py().encode().split(b"\n") if line.strip()
                ]
                if 0 < len(lines) <= max_lines:
                    features = _extract_line_features(lines, boilerplate_lines)
                    labels = ~features[:, [_IS_REPEAT, _IS_STOCK]].any(axis=1) & is_good
                    yield pa.record_batch(
                        {"features": [features.tobytes()], "labels": [labels.tobytes()]}
                    )

    doc_labels = ratings.select("doc_id", "quality").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg((F.min("quality") > 0).alias("good"))
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    texts = texts.join(broadcast(bounded_sample(doc_labels, max_documents)), "doc_id")
    # Deduplicate by doc_id.
    texts = texts.groupBy("doc_id", "good").agg(F.max("text").alias("text"))
    sample = texts.mapInArrow(
        build_examples, "features binary, labels binary"
    ).toArrow()
    sample = sample.sort_by([(name, "ascending") for name in sample.column_names])
    features, _ = from_binary(sample["features"], np.float64)
    labels, offsets = from_binary(sample["labels"], np.bool_)
    features = features.reshape(-1, len(_LINE_FEATURES))
    crf = fit_crf(*_augment_with_negative_lines(features, labels, offsets))
    return LineModel(crf, boilerplate_lines)


def assess_quality(
    docs: DataFrame,
    model: LineModel,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_content_share: float = 0.5,
) -> DataFrame:
    """Add quality columns derived only from ``text``, so duplicate rows get identical results.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in trigrams that occur more than once in the text;
    - ``is_content``: the label of each line, null for blank lines;
    - ``content_share``: bytes in content lines as a fraction of bytes in non-blank lines;
    - ``base_failed``: the document has too few words or too many repeated words;
    - ``kept``: the document passes the base checks and meets ``min_content_share``.

    Null or empty text gets zero counts and a zero content share, and is not kept.
    """
    ship_library(docs.sparkSession)

    @arrow_udf(from_arrow_type(_METRICS_TYPE))
    def compute_metrics(texts: pa.Array) -> pa.Array:
        chunks = (
            _compute_quality_metrics(texts[row_slice], model)
            for row_slice in iter_text_slices(texts)
        )
        return pa.array([record for chunk in chunks for record in chunk], _METRICS_TYPE)

    metrics = compute_metrics(sanitize_text())
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    return (
        docs.withColumns({field.name: metrics[field.name] for field in _METRICS_TYPE})
        .withColumn("base_failed", (col("n_words") < min_words) | is_repetitive)
        .withColumn(
            "kept", ~col("base_failed") & (col("content_share") >= min_content_share)
        )
    )


def strip_boilerplate() -> Column:
    """Remove boilerplate lines from ``text`` in ``assess_quality`` output, preserving nulls."""
    lines = zip_with(
        split("text", "\n"),
        "is_content",
        lambda line, is_content: when(coalesce(is_content, lit(True)), line),
    )
    return array_join(lines, "\n")


def _augment_with_negative_lines(
    features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add a negative line to odd-indexed positive examples and return features, labels and lengths.

    With only document-level labels, the CRF would learn that adjacent lines always share a label.
    """
    rng = np.random.default_rng(0)
    examples = [np.arange(start, end) for start, end in pairwise(offsets)]
    negative_lines = [
        line for lines in examples if not labels[lines].any() for line in lines
    ]
    for index, lines in enumerate(examples):
        if negative_lines and index % 2 and labels[lines].any():
            negative_line = negative_lines[rng.integers(len(negative_lines))]
            examples[index] = np.insert(
                lines, rng.integers(len(lines) + 1), negative_line
            )
    lengths = np.array([len(lines) for lines in examples], np.int64)
    order = np.concatenate([lengths[:0], *examples])
    features = features[order]
    ends = np.cumsum(lengths)
    features[:, [_IS_FIRST, _IS_LAST]] = 0
    features[ends - lengths, _IS_FIRST] = features[ends - 1, _IS_LAST] = 1
    return features, labels[order], lengths


def _find_boilerplate_lines(docs: DataFrame) -> frozenset[bytes]:
    boundary_lines = array(*(substring_index("text", "\n", side) for side in (1, -1)))
    lines = docs.select(
        xxhash64("text").alias("text_hash"), explode(boundary_lines).alias("line")
    )
    lines = lines.where(
        (octet_length("line") <= _BOILERPLATE_MAX_BYTES)
        & col("line").rlike(WORD_PATTERN)
    )
    line_counts = lines.groupBy("line").agg(count_distinct("text_hash").alias("texts"))
    common_lines = line_counts.where(
        col("texts")
        >= max(_BOILERPLATE_MIN_TEXTS, _BOILERPLATE_MIN_SHARE * docs.count())
    )
    return frozenset(row.line.encode() for row in common_lines.collect())


def _compute_quality_metrics(texts: pa.Array, model: LineModel) -> Iterator[dict]:
    words = split_words(texts)

    def sum_per_text(word_values: np.ndarray) -> list[int]:
        return np.diff(lengths_to_offsets(word_values)[words.offsets]).tolist()

    n_words = np.diff(words.offsets).tolist()
    word_chars = sum_per_text(pc.utf8_length(words.vocabulary).to_numpy()[words.codes])
    n_repeat_words = sum_per_text(_in_repeated_window(words))
    for index, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        lines = text.split(b"\n")
        nonblank_lines = [line for line in lines if line.strip()]
        features = _extract_line_features(nonblank_lines, model.stock_lines)
        labels = model.chain.decode(features)
        content_bytes = sum(
            len(line)
            for line, label in zip(nonblank_lines, labels, strict=True)
            if label
        )
        label_iter = iter(labels)
        yield {
            "n_words": n_words[index],
            "word_chars": word_chars[index],
            "n_symbols": _count_characters(SYMBOLS, text),
            "n_dup_lines": len(nonblank_lines) - len(set(nonblank_lines)),
            "n_repeat_words": n_repeat_words[index],
            "content_share": content_bytes / max(sum(map(len, nonblank_lines)), 1),
            "is_content": [
                next(label_iter) if line.strip() else None for line in lines
            ],
        }


def _in_repeated_window(words: DictionaryEncodedWords) -> np.ndarray:
    """Return a mask of the words covered by a trigram that repeats within the same text."""
    mask = np.zeros(len(words.codes), bool)
    vocab_size = len(words.vocabulary)
    for start, end in pairwise(words.offsets.tolist()):
        codes = words.codes[start:end].astype(np.int64)
        bigrams = codes[:-2] * vocab_size + codes[1:-1]
        if vocab_size**3 >= 2**63:
            bigrams = np.unique(bigrams, return_inverse=True)[1]
        trigrams = bigrams * vocab_size + codes[2:]
        order = trigrams.argsort()
        sorted_trigrams = trigrams[order]
        matches = np.flatnonzero(sorted_trigrams[1:] == sorted_trigrams[:-1])
        repeat_starts = start + np.concatenate((order[matches], order[matches + 1]))
        for offset in range(3):
            mask[repeat_starts + offset] = True
    return mask


def _extract_line_features(
    lines: list[bytes], boilerplate_lines: frozenset[bytes]
) -> np.ndarray:
    """Return one row of ``_LINE_FEATURES`` per line. All lines must be non-blank."""
    rows, seen = [], set()
    for position, line in enumerate(lines):
        words = line.split()
        rows.append(
            (
                1.0,
                min(math.log(len(words)) / 5, 1),
                min(len(line) / len(words) / 20, 1),
                min(_count_characters(SYMBOLS, line) / len(words), 1),
                min(line.count(b"!") / len(words), 1),
                _count_characters(_CAPITALS, line) / len(line),
                _count_characters(_DIGITS, line) / len(line),
                # Vocabulary grows as a power of length, so the exponent is length-independent.
                1 - math.log1p(len(set(words))) / math.log1p(len(words)),
                words[-1].endswith(_SENTENCE_ENDS),
                line in seen,
                line in boilerplate_lines,
                position == 0,
                position == len(lines) - 1,
            )
        )
        seen.add(line)
    return np.array(rows, np.float64).reshape(-1, len(_LINE_FEATURES))


def _count_characters(characters: bytes, text: bytes) -> int:
    return len(text) - len(text.translate(None, characters))
