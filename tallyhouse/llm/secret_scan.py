"""Detect credentials in text and filter out false positives with a random forest.

Permissive regexes extract candidates: long runs of key-like characters and assigned values. A
random forest trained on labelled findings then scores each candidate by its length, character
transitions, dictionary word coverage, source path and neighbouring words.

Scanning requires no shuffle. Findings contain positions and a masked preview, never the raw value.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, least, lit
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.columns import bounded_sample, sanitize_text
from tallyhouse.llm.workers import ship_library, split_words, iter_text_slices
from tallyhouse.sources.scratch import materialize, temporary_tables

_LONG_TOKEN_PATTERN = re.compile(
    r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}(?:={1,2}(?![\w\"']))?"
)
_ASSIGNMENT_PATTERN = re.compile(
    r"""[:=][ \t]{0,8}["']?([^\s"',;:=]{8,}(?:={1,2}(?![\w"']))?)"""
)
_IDENTIFIER_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Keywords that precede a credential, and keywords that precede similar-looking harmless strings.
_SECRET_WORDS = frozenset(
    "access api apikey auth authorization bearer credential credentials key pass passphrase passwd "
    "password private pwd secret signing token".split()
)
_HARMLESS_WORDS = frozenset(
    "build checksum commit digest etag file guid hash http https id integrity md name path public "
    "request revision sha trace url uuid version".split()
)
# Words used as credential placeholders in documentation.
_PLACEHOLDER_WORDS = frozenset(
    "change changeme dummy env environ example fake here insert none placeholder redacted replace "
    "sample test todo your".split()
)
_TECHNICAL_WORDS = _SECRET_WORDS | _HARMLESS_WORDS | _PLACEHOLDER_WORDS
# Path keywords that usually indicate fake credentials, and those that usually indicate real ones.
_SAMPLE_PATH_WORDS = frozenset(
    "doc docs example examples fixture fixtures lock mock readme sample spec test tests".split()
)
_CONFIG_PATH_WORDS = frozenset(
    "conf config credentials deploy env ini prod properties secrets settings yaml yml".split()
)

_CONTEXT_CHARACTERS = 60
_NEIGHBOURING_WORDS = 3
_SHORTEST_WORD, _LONGEST_WORD = 3, 10
_TRANSITIONS = list(product(("lower", "upper", "digit", "other"), repeat=2))

_CANDIDATES_PER_BATCH = 10_000
_CANDIDATES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "preview": pa.string(),
        "features": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class SecretModel:
    dictionary: frozenset[str]
    forest: RandomForestClassificationModel | None


def find_common_words(docs: DataFrame, one_in: int = 500_000) -> frozenset[str]:
    """Return the short ASCII words in ``text`` whose relative frequency is at least ``1 / one_in``.

    The result has at most ``one_in`` words, which bounds the data sent to each task.
    """
    ship_library(docs.sparkSession)
    counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        _count_words, "word string, n long"
    )
    with temporary_tables():
        totals = materialize(counts.groupBy("word").agg(F.sum("n").alias("n")))
        min_count = (totals.agg(F.sum("n")).first()[0] or 0) / one_in
        return frozenset(
            totals.where(col("n") >= min_count).toArrow()["word"].to_pylist()
        )


def fit_secret_model(
    findings: DataFrame,
    dictionary: frozenset[str],
    sample_findings: int = 20_000,
    n_trees: int = 40,
    seed: int = 0,
) -> SecretModel:
    """Train a classifier on labelled ``findings``: text, start (0-based), length, path, is_secret.

    Training uses up to ``sample_findings`` rows, sampled by hash. Null paths are treated as empty.
    Findings with any other null or an out-of-bounds span are ignored. Unless both classes remain,
    no forest is trained and the model flags every candidate as a secret.
    """
    ship_library(findings.sparkSession)
    start, length = col("start"), col("length")
    valid_findings = findings.where(
        (start >= 0) & (length > 0) & (start + length <= F.length("text"))
    )
    prefix_length = least(start, lit(_CONTEXT_CHARACTERS))
    examples = valid_findings.where(col("is_secret").isNotNull()).select(
        sanitize_text().substr(start + 1, length).alias("value"),
        sanitize_text()
        .substr(start + 1 - prefix_length, prefix_length)
        .alias("before"),
        sanitize_text()
        .substr(start + 1 + length, lit(_CONTEXT_CHARACTERS))
        .alias("after"),
        sanitize_text("path").alias("path"),
        col("is_secret").cast("double").alias("label"),
    )
    sample = bounded_sample(examples, sample_findings)

    @arrow_udf("array<double>")
    def featurize(
        value: pa.Array, before: pa.Array, after: pa.Array, path: pa.Array
    ) -> pa.Array:
        rows = zip(
            *(column.to_pylist() for column in (value, before, after, path)),
            strict=True,
        )
        return pa.array(
            [_extract_features(*row, dictionary) for row in rows],
            pa.list_(pa.float64()),
        )

    with temporary_tables():
        features = featurize("value", "before", "after", "path").alias("features")
        features_df = materialize(sample.select(features, "label"))
        if features_df.select("label").distinct().count() < 2:
            return SecretModel(dictionary, None)
        # Coalesce the bounded sample to one partition so bootstrapping is cluster-independent.
        training_df = features_df.coalesce(1).withColumn(
            "features", array_to_vector("features")
        )
        classifier = RandomForestClassifier(
            numTrees=n_trees, maxDepth=10, featureSubsetStrategy="onethird", seed=seed
        )
        return SecretModel(dictionary, classifier.fit(training_df))


def scan_for_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_column: str = "source",
    min_probability: float = 0.5,
) -> DataFrame:
    """Scan the full ``text`` and return one row per candidate: doc_id, start (0-based, in code
    points), length, preview, probability and is_secret. ``path_column`` holds the source path.

    Candidates within a document never overlap. Null or empty text yields no candidates. Null paths
    are treated as empty, null doc_ids are preserved, and duplicate rows produce duplicate findings.
    """
    ship_library(docs.sparkSession)
    dictionary = docs.sparkSession.sparkContext.broadcast(model.dictionary)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidates = (
            candidate
            for batch in batches
            for row in zip(*batch.columns, strict=True)
            for candidate in _extract_candidates(
                *(value.as_py() for value in row), dictionary.value
            )
        )
        while chunk := list(islice(candidates, _CANDIDATES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, _CANDIDATES_SCHEMA)

    texts = docs.select(
        col("doc_id").cast("long"),
        sanitize_text().alias("text"),
        sanitize_text(path_column).alias("path"),
    )
    findings = texts.mapInArrow(scan_partition, from_arrow_schema(_CANDIDATES_SCHEMA))
    if model.forest is None:
        findings = findings.withColumn("probability", lit(1.0))
    else:
        findings = model.forest.transform(
            findings.withColumn("features", array_to_vector("features"))
        )
        findings = findings.withColumn("probability", vector_to_array("probability")[1])
    is_secret = (col("probability") >= min_probability).alias("is_secret")
    return findings.select(
        "doc_id", "start", "length", "preview", "probability", is_secret
    )


def find_candidate_spans(text: str) -> list[tuple[int, int]]:
    """Return the (start, end) span of each candidate, merging overlapping matches."""
    matches = [match.span() for match in _LONG_TOKEN_PATTERN.finditer(text)]
    matches += [match.span(1) for match in _ASSIGNMENT_PATTERN.finditer(text)]
    spans = []
    for start, end in sorted(matches):
        if spans and start < spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans


def _extract_candidates(
    doc_id: int, text: str, path: str, dictionary: frozenset[str]
) -> Iterator[dict]:
    for start, end in find_candidate_spans(text):
        value = text[start:end]
        before = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
        after = text[end : end + _CONTEXT_CHARACTERS]
        yield {
            "doc_id": doc_id,
            "start": start,
            "length": len(value),
            "preview": value[: min(len(value) // 8, 4)] + "****",
            "features": _extract_features(value, before, after, path, dictionary),
        }


def _extract_features(
    value: str, before: str, after: str, path: str, dictionary: frozenset[str]
) -> list[float]:
    path_words = set(_split_identifiers(path))
    features = (
        len(value),
        *_extract_transition_features(value),
        _word_coverage(value, dictionary),
        _word_coverage(value, _TECHNICAL_WORDS),
        bool(path_words & _SAMPLE_PATH_WORDS),
        bool(path_words & _CONFIG_PATH_WORDS),
        *_extract_context_features(
            before.rpartition("\n")[2], after.partition("\n")[0]
        ),
    )
    return list(map(float, features))


def _extract_transition_features(value: str) -> Iterator[float]:
    """Yield character-class transition rates, the rate of pairs like "xx" or "12", and entropy."""
    n_pairs = max(len(value) - 1, 1)
    transition_counts = Counter(pairwise(map(_classify_character, value)))
    yield from (transition_counts[transition] / n_pairs for transition in _TRANSITIONS)
    yield sum(
        ord(second) - ord(first) in (0, 1) for first, second in pairwise(value)
    ) / n_pairs
    yield -sum(
        n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()
    )


def _classify_character(character: str) -> str:
    if character.isalpha():
        return "upper" if character.isupper() else "lower"
    return "digit" if character.isdigit() else "other"


def _word_coverage(value: str, words: frozenset[str]) -> float:
    """Return the fraction of characters in ``value`` covered by any of ``words``."""
    lowercase = value.lower()
    n_covered = 0
    covered_end = 0
    for start in range(len(lowercase)):
        max_end = min(start + _LONGEST_WORD, len(lowercase))
        for end in range(max_end, max(start + _SHORTEST_WORD - 1, covered_end), -1):
            if lowercase[start:end] in words:
                n_covered += end - max(start, covered_end)
                covered_end = end
                break
    return n_covered / max(len(lowercase), 1)


def _extract_context_features(before: str, after: str) -> Iterator[float]:
    leading = _split_identifiers(before)[-_NEIGHBOURING_WORDS:]
    trailing = _split_identifiers(after)[:_NEIGHBOURING_WORDS]
    for words in (_SECRET_WORDS, _HARMLESS_WORDS, _PLACEHOLDER_WORDS):
        yield from (
            len(words.intersection(context))
            for context in (leading[-1:], leading, trailing)
        )
    yield before.rstrip(" \t\"'").endswith(("=", ":"))
    yield before.endswith(('"', "'"))
    yield after.startswith(("(", "["))


def _split_identifiers(text: str) -> list[str]:
    """Split text into lowercase words, including identifiers like ``apiKey`` and ``API_KEY``."""
    return [part.lower() for part in _IDENTIFIER_PART_PATTERN.findall(text)]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            words = split_words(pc.ascii_lower(batch["text"][row_slice]))
            counts = pa.record_batch(
                {"word": words.vocabulary, "n": np.bincount(words.codes)}
            )
            word_pattern = f"^[a-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}$"
            yield counts.filter(
                pc.match_substring_regex(words.vocabulary, word_pattern)
            )
