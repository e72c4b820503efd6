"""Identifies languages by the nearest centroid of TF-IDF character n-gram vectors.

Each language has several centroids, fitted by spherical k-means, to represent different scripts or
registers separately. A text is rejected if it is much farther from its nearest centroid than that
language's training texts of the same length.

Document frequencies and rejection thresholds come from all training rows. Only the clustering uses
a bounded sample. Prediction needs no shuffle.
"""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_distinct,
    lit,
    log2,
    map_from_arrays,
    median,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm.columns import uniform, sanitize_text
from tallyhouse.llm.workers import ship_library
from tallyhouse.operators.ranking import get_top_n

UNDETERMINED = "und"
TOLERANCE = 0.6

_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_FACTOR = np.uint32(0x9E3779B1)
_CHUNK_CHARACTERS = 1 << 20
_SPACE = ord(" ")
# Limits the size of the broadcast model, at 256 KB per centroid.
_MAX_CENTROIDS = 1024
_TEXTS_PER_CENTROID = 25
_KMEANS_ITERATIONS = 8
_TEXTS_PER_LENGTH_BUCKET = 5

_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "rejected": pa.bool_(),
        "n_grams": pa.int64(),
    }
)


class _SparseVector(NamedTuple):
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    idf: np.ndarray
    # One unit-norm column per centroid, and each centroid's language label.
    centroids: np.ndarray
    languages: tuple[str, ...]
    # Two rows per language: ascending n-gram counts, and the median training score at each count.
    usual_scores: Mapping[str, np.ndarray] = field(default_factory=dict)

    def guess(self, text: str, tolerance: float) -> tuple[str, float, bool, int]:
        counts = _count_ngrams(text)
        n_grams = int(counts.values.sum())
        if not n_grams or not self.languages:
            return UNDETERMINED, 0.0, not n_grams, n_grams
        similarities = _cosine_similarities(
            _build_tfidf_vector(counts, self.idf), self.centroids
        )
        language = self.languages[similarities.argmax()]
        score = min(float(similarities.max()), 1.0)
        return (
            language,
            score,
            score < tolerance * self._usual_score(language, n_grams),
            n_grams,
        )

    def _usual_score(self, language: str, n_grams: int) -> float:
        if language not in self.usual_scores:
            return 0.0
        lengths, scores = self.usual_scores[language]
        # For very short texts, cosine similarity scales with the square root of the length.
        return float(
            np.interp(n_grams, lengths, scores) * min(1, n_grams / lengths[0]) ** 0.5
        )


def fit_language_model(
    labelled_docs: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
) -> LanguageModel:
    """Fits a model on ``text`` and ``lang``, skipping rows with a null lang or no letters.

    Centroids are fitted to at most ``sample_per_language`` distinct texts per language, sampled
    by hash. A language with few texts gets fewer centroids. Empty input gives an empty model.
    """
    spark = labelled_docs.sparkSession
    ship_library(spark)
    train_df = labelled_docs.where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    train_df = train_df.select("lang", sanitize_text().alias("text"))
    max_languages = _MAX_CENTROIDS // centroids_per_language
    distinct_counts = train_df.groupBy("lang").agg(count_distinct(xxhash64("text")))
    text_counts = dict(distinct_counts.limit(max_languages + 1).collect())
    if len(text_counts) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    if not text_counts:
        return LanguageModel(
            np.ones(_NUM_FEATURES, np.float32), np.zeros((_NUM_FEATURES, 0)), ()
        )

    idf = _compute_idf(train_df)

    def fit_centroids(texts: pa.Table) -> pa.Table:
        counts = (
            _count_ngrams(text.as_py()) for text in texts.sort_by("place")["text"]
        )
        centroids = _fit_spherical_kmeans(
            [_build_tfidf_vector(c, idf) for c in counts], centroids_per_language
        )
        return pa.table(
            {"lang": [texts["lang"][0].as_py()], "centroids": [centroids.tobytes()]}
        )

    sample = _sample_by_language(train_df, text_counts, sample_per_language).groupBy(
        "lang"
    )
    fitted = sorted(
        sample.applyInArrow(fit_centroids, "lang string, centroids binary").collect()
    )
    centroids_by_lang = {
        lang: np.frombuffer(raw, np.float32).reshape(_NUM_FEATURES, -1)
        for lang, raw in fitted
    }
    languages = tuple(
        lang
        for lang, matrix in centroids_by_lang.items()
        for _ in range(matrix.shape[1])
    )
    model = LanguageModel(idf, np.hstack(list(centroids_by_lang.values())), languages)
    return replace(model, usual_scores=_compute_median_scores(train_df, model))


def identify_languages(
    docs: DataFrame, model: LanguageModel, tolerance: float = TOLERANCE
) -> DataFrame:
    """Adds ``lang_pred``, ``score`` (cosine similarity, 0 to 1) and ``rejected`` from ``text`` only.

    A text is rejected if its score is below ``tolerance`` times the median for its language and
    length; ``lang_pred`` still holds the nearest language, with ties broken by name. A text that is
    null or has no letters is ``und`` with score 0, and is rejected. No other text is rejected for a
    language with too little training data for a median. An empty model labels every text ``und``.
    """
    prediction = _predict_language(docs.sparkSession, model, tolerance)
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "rejected")}
    )


def drop_rejected(
    docs: DataFrame, model: LanguageModel, tolerance: float = TOLERANCE
) -> DataFrame:
    """Filters out the rows that ``identify_languages`` rejects, leaving the columns unchanged."""
    return docs.where(
        ~_predict_language(docs.sparkSession, model, tolerance)["rejected"]
    )


def _predict_language(
    spark: SparkSession, model: LanguageModel, tolerance: float
) -> Column:
    ship_library(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [broadcast_model.value.guess(text.as_py(), tolerance) for text in texts],
            _PREDICTION_TYPE,
        )

    return predict_batch(sanitize_text())


def _compute_idf(docs: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yields each feature's document frequency, with the document count at the last index."""
        doc_freqs = np.zeros(_NUM_FEATURES + 1, np.int64)
        for batch in batches:
            doc_freqs[-1] += batch.num_rows
            for text in batch["text"]:
                doc_freqs[_count_ngrams(text.as_py()).features] += 1
        seen = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"feature": seen, "texts": doc_freqs[seen]})

    partial_counts = docs.select("text").mapInArrow(
        count_doc_freqs, "feature long, texts long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    smoothed = np.ones(_NUM_FEATURES + 1)
    smoothed[totals["feature"].to_numpy()] += totals["texts"].to_numpy()
    return (1 + np.log(smoothed[-1] / smoothed[:-1])).astype(np.float32)


def _sample_by_language(
    docs: DataFrame, text_counts: Mapping[str, int], limit: int
) -> DataFrame:
    """Samples the ``limit`` lowest-hash texts per language, shuffling only about twice as many."""
    text_count = map_from_arrays(
        lit(list(text_counts)), lit(list(text_counts.values()))
    )[col("lang")]
    candidates = docs.withColumn("draw", uniform("text")).where(
        col("draw") * text_count < 2 * limit + 20
    )
    return get_top_n(
        candidates.dropDuplicates(["lang", "draw"]), limit, ["draw"], per=["lang"]
    )


def _compute_median_scores(
    docs: DataFrame, model: LanguageModel
) -> dict[str, np.ndarray]:
    """Computes the median score of all correct predictions per language and log2 length bucket."""
    scored = docs.select(
        "lang", _predict_language(docs.sparkSession, model, 0.0).alias("guess")
    )
    length_bucket = F.pow(2.0, F.round(log2("guess.n_grams"))).alias("length")
    is_correct = (col("lang") == col("guess.lang_pred")) & (col("guess.n_grams") > 0)
    correct_score = when(is_correct, F.round("guess.score", 3))
    bucket_stats = scored.groupBy("lang", length_bucket).agg(
        median(correct_score), count(correct_score).alias("texts")
    )
    points_by_lang = defaultdict(list)
    for lang, *point, _ in bucket_stats.where(
        col("texts") >= _TEXTS_PER_LENGTH_BUCKET
    ).collect():
        points_by_lang[lang].append(point)
    return {lang: np.array(sorted(points)).T for lang, points in points_by_lang.items()}


def _fit_spherical_kmeans(
    vectors: list[_SparseVector], max_clusters: int
) -> np.ndarray:
    """Returns unit-norm centroids as columns. Drops small clusters to avoid fitting outliers."""
    n_clusters = min(max_clusters, max(1, len(vectors) // _TEXTS_PER_CENTROID))
    assignments = np.arange(len(vectors)) % n_clusters
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros((n_clusters, _NUM_FEATURES), np.float32)
        for vector, cluster in zip(vectors, assignments, strict=True):
            sums[cluster, vector.features] += vector.values
        sizes = np.bincount(assignments, minlength=n_clusters)
        sums = sums[sizes >= min(_TEXTS_PER_CENTROID, sizes.max())]
        norms = np.linalg.norm(sums, axis=1).clip(min=np.finfo(np.float32).tiny)
        centroids = np.ascontiguousarray(sums.T / norms)
        assignments = np.array(
            [_cosine_similarities(vector, centroids).argmax() for vector in vectors]
        )
    return centroids


def _cosine_similarities(vector: _SparseVector, centroids: np.ndarray) -> np.ndarray:
    return vector.values @ centroids.take(vector.features, axis=0)


def _build_tfidf_vector(counts: _SparseVector, idf: np.ndarray) -> _SparseVector:
    """Builds a unit TF-IDF vector, using square-root counts so a repeated word can't dominate."""
    weights = np.sqrt(counts.values, dtype=np.float32) * idf[counts.features]
    return _SparseVector(counts.features, weights / (np.sqrt(weights @ weights) or 1))


def _count_ngrams(text: str) -> _SparseVector:
    """Counts hashed, lowercased character bigrams and trigrams. Empty if there are no letters."""
    if not any(map(str.isalpha, text)):
        return _SparseVector(np.zeros(0, np.intp), np.zeros(0, np.int64))
    padded = f" {unicodedata.normalize('NFC', text).lower()} "
    code_points = _build_letter_lookup().take(
        np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    )
    is_letter = code_points != _SPACE
    code_points = code_points[np.append(is_letter[:-1] | is_letter[1:], True)]
    if len(code_points) <= _CHUNK_CHARACTERS:
        features, counts = np.unique(_hash_ngrams(code_points), return_counts=True)
        return _SparseVector(features.astype(np.intp), counts)
    starts = range(0, len(code_points), _CHUNK_CHARACTERS)
    chunks = (code_points[start : start + _CHUNK_CHARACTERS + 2] for start in starts)
    counts = sum(
        np.bincount(_hash_ngrams(chunk), minlength=_NUM_FEATURES) for chunk in chunks
    )
    return _SparseVector(np.flatnonzero(counts), counts[counts > 0])


def _hash_ngrams(code_points: np.ndarray) -> np.ndarray:
    bigrams = (code_points[:-2] * _HASH_FACTOR + code_points[1:-1]) * _HASH_FACTOR
    trigrams = (bigrams + code_points[2:]) * _HASH_FACTOR
    return np.concatenate((bigrams, trigrams)) >> (32 - _FEATURE_BITS)


@cache
def _build_letter_lookup() -> np.ndarray:
    """Maps letters and combining marks to themselves, and every other code point to a space."""
    code_points = range(sys.maxunicode + 1)
    mapped = (
        p if unicodedata.category(chr(p))[0] in "LM" else _SPACE for p in code_points
    )
    return np.fromiter(mapped, np.uint32, len(code_points))
