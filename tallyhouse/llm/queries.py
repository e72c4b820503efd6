"""Queries that run the corpus operators with production settings on a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, size

from tallyhouse.llm import recipe
from tallyhouse.llm.jaccard import similarity_components
from tallyhouse.llm.language import identify_languages
from tallyhouse.llm.line_dedup import remove_repeated_lines
from tallyhouse.llm.neighbours import build_index, find_nearest_neighbours
from tallyhouse.llm.quality import fit_line_model, assess_quality
from tallyhouse.llm.recipe import read_table
from tallyhouse.llm.sharding import record_size, write_shards
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.tokenizer_files import read_tokenizer
from tallyhouse.sources.scratch import scratch_location


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the mix, with its source's size and target."""
    return recipe.plan_weighted_mix(read_table(spark, data_dir, "documents")).usage()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, recipe.train_language_model(docs))
    held_out = coalesce(recipe.is_held_out(), lit(False)).alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and its quality filter result."""
    docs = read_table(spark, data_dir, "documents")
    scored_docs = assess_quality(
        docs, fit_line_model(docs, read_table(spark, data_dir, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored_docs.select(
        "doc_id", *count_columns, "base_failed", "kept", "content_share"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (five-word shingles, similarity >= 0.8)."""
    return similarity_components(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and byte-level BPE tokens per document, and flag documents over 512 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, read_tokenizer(spark, "byte_bpe_50k.json")).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > 512).alias("over_limit"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 40 shards of roughly equal byte size and return their manifest."""
    docs = read_table(spark, data_dir, "documents")
    return write_shards(docs, scratch_location(spark, "shards"), 40).select(
        "doc_id",
        record_size().alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token windows and return the position of each piece."""
    return recipe.build_packed_pieces(read_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without three-line windows that occur earlier in the corpus."""
    deduplicated = remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_spans = size("removed_spans").cast("long").alias("n_removed_spans")
    return deduplicated.select("doc_id", "n_lines", "n_removed_lines", n_spans, "text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each ``vec_id`` divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.filter(col("vec_id") % 50 == 0), k=5
    )
