"""Similarity join API: similar pairs, connected components and near-duplicate removal.

A document's shingle set contains its distinct n-grams of ``words`` words, with A-Z lowercased. A
shorter text forms a single shingle. A text that is null or has no words has an empty set and matches
nothing, not even its duplicates. Two sets match if their Jaccard similarity is at least
``threshold``, using exact arithmetic. Empty input produces empty output.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    count,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.columns import hash_key, deduplicate_by_key, sanitize_text
from tallyhouse.llm.jaccard.sets import compute_neighbourhoods, build_shingle_sets
from tallyhouse.llm.jaccard.tiles import TiledSimilarityJoin
from tallyhouse.operators.joins import look_up, prepare_for_skew_join, union_all
from tallyhouse.sources.scratch import materialize

# Bytes of text that a task shingles at once. Memory usage is about twenty times this size.
TASK_BYTES = 6 << 20
# Per-row shuffle overhead in bytes, excluding the text.
_ROW_BYTES = 64


def similar_pairs(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Return matches as ``left_id``, ``right_id`` and ``similarity``, collapsing exact duplicates.

    Identical texts are represented by their minimum doc_id. The output has one row per matching
    pair of representatives, and one row pairing each other id (right) with its representative (left).
    """
    corpus = _Corpus(docs, words, threshold, task_bytes)
    pairs = materialize(corpus.tiling.links(compute_neighbourhoods(corpus.sets)))
    for side, other_side in (("left", "right"), ("right", "left")):
        doc_ids = corpus.texts.select(
            col("node").alias(side), col("doc_id").alias(f"{side}_id")
        )
        pairs = look_up(pairs, doc_ids, side, [other_side])
    sorted_ids = array_sort(array("left_id", "right_id"))
    near_pairs = pairs.select(
        sorted_ids[0], sorted_ids[1], col("overlap") / col("combined")
    )

    non_empty_texts = corpus.texts.join(corpus.sets.filter(col("size") > 0), "node")
    representatives = non_empty_texts.select("text_key", col("doc_id").alias("head"))
    duplicates = look_up(corpus.rows, representatives, "text_key", ["ticket"])
    duplicates = duplicates.filter(~col("head").eqNullSafe(col("doc_id")))
    exact_pairs = duplicates.select("head", "doc_id", lit(1.0)).distinct()
    return near_pairs.union(exact_pairs).toDF("left_id", "right_id", "similarity")


def similarity_components(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    Rows match on text only, so duplicate rows get the same result, and sharing an id does not
    connect rows. ``component_id`` is the minimum doc_id in the connected component, and is null
    only if all of the component's ids are null.
    """
    labelled = _Corpus(docs, words, threshold, task_bytes).labelled_rows()
    return labelled.select(
        "doc_id", "n_shingles", col("head.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Keep exactly one row per component, choosing the minimum doc_id and breaking ties by text hash.

    Documents without words are deduplicated only on id and text.
    """
    labelled = _Corpus(docs, words, threshold, task_bytes).labelled_rows()
    row_key = hash_key("doc_id", "text_key").alias("row_key")
    representatives = labelled.filter(
        row_key == hash_key("head.doc_id", "head.text_key")
    ).select(row_key)
    deduplicated = deduplicate_by_key(docs, hash_key("doc_id", hash_key("text")))
    return deduplicated.join(representatives.distinct(), "row_key", "left_semi").select(
        "row.*"
    )


class _Corpus:
    """Materialized intermediate tables used by all similarity operators.

    ``rows`` holds each input row's doc_id, text_key and unique row id (``ticket``). ``texts`` holds
    each distinct text's minimum doc_id and ``node`` id, and ``sets`` holds each node's shingles.
    """

    def __init__(self, docs: DataFrame, words: int, threshold: float, task_bytes: int):
        exact_threshold = Fraction(threshold).limit_denominator(10**6)
        if words < 1 or not 0 < exact_threshold <= 1:
            raise ValueError(
                "words must be at least 1, and threshold above 0 and at most 1"
            )
        keyed_docs = docs.select("doc_id", hash_key("text").alias("text_key"), "text")
        metadata_cols = {
            "bytes": octet_length("text"),
            "ticket": monotonically_increasing_id(),
        }
        self.rows = materialize(keyed_docs.withColumns(metadata_cols).drop("text"))
        texts = self.rows.groupBy("text_key", "bytes").agg(
            F.min("doc_id").alias("doc_id")
        )
        self.texts = materialize(
            texts.withColumn("node", monotonically_increasing_id())
        )
        num_blocks = (self.texts.agg(F.sum("bytes")).first()[0] or 0) // task_bytes + 1

        # Duplicates of a row all hash to one block, causing skew. Deduplicating costs an extra shuffle.
        if self._most_repeated_bytes() > task_bytes:
            keyed_docs = deduplicate_by_key(
                keyed_docs, hash_key("doc_id", "text_key")
            ).select("row.*")

        # A single shuffle both builds the blocks and identifies each text's representative row.
        # Partitioning by id as well as text spreads a heavily duplicated text across all tasks.
        block_id = pmod(xxhash64("doc_id", "text_key"), lit(num_blocks))
        with_block = union_all([keyed_docs, self.texts.drop("bytes")]).withColumn(
            "block", block_id
        )
        grouped = with_block.repartition("block").groupBy("block", "doc_id", "text_key")
        grouped = grouped.agg(
            F.max("node").alias("node"), first("text", ignorenulls=True).alias("text")
        )
        distinct_texts = grouped.filter(col("node").isNotNull())
        distinct_texts = distinct_texts.select(
            "block", "node", sanitize_text().alias("text")
        )
        self.sets = materialize(
            build_shingle_sets(distinct_texts, num_blocks, words, exact_threshold)
        )
        # A tile holds two slices, at eight bytes per shingle.
        self.tiling = TiledSimilarityJoin(
            self.sets, exact_threshold, task_bytes // 16 + 1
        )

    def labelled_rows(self) -> DataFrame:
        """Label ``rows`` with ``n_shingles`` and the component representative ``head`` (doc_id, text_key)."""
        components = self.tiling.components(compute_neighbourhoods(self.sets))
        texts = self.texts.join(self.sets.select("node", "size"), "node")
        texts = materialize(
            texts.join(components, "node", "left").select(
                "doc_id",
                "text_key",
                col("size").alias("n_shingles"),
                coalesce("component", "node").alias("component"),
            )
        )
        doc_key = struct(isnull("doc_id").alias("nameless"), "doc_id", "text_key")
        representatives = prepare_for_skew_join(
            texts.groupBy("component").agg(F.min(doc_key).alias("head"))
        )
        texts = look_up(
            texts.drop("doc_id"), representatives, "component", ["text_key"]
        )
        rows = look_up(self.rows, texts, "text_key", ["ticket"])
        representative = when(col("n_shingles") > 0, col("head")).otherwise(doc_key)
        return rows.select(
            "doc_id", "text_key", "n_shingles", representative.alias("head")
        )

    def _most_repeated_bytes(self) -> int:
        """Estimate the maximum shuffle bytes added by duplicates of any one (id, text) pair."""
        duplicate_bytes = (count("*") - 1) * (zeroifnull(F.max("bytes")) + _ROW_BYTES)
        groups = self.rows.groupBy("doc_id", "text_key").agg(
            duplicate_bytes.alias("repeated")
        )
        return groups.agg(F.max("repeated")).first()[0] or 0
