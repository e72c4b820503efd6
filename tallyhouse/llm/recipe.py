"""Production settings shared by the standalone queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, inline, substring

from tallyhouse.llm.language import LanguageModel, fit_language_model
from tallyhouse.llm.mixing import MixPlan, round_robin_weights, plan_mix
from tallyhouse.llm.packing import ID_BYTES, pack_documents
from tallyhouse.llm.tokenizer_files import read_tokenizer


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag a deterministic 20% of document IDs as the evaluation holdout. Null IDs yield null."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train the language classifier, excluding held-out documents and those with a null ID."""
    return fit_language_model(docs.filter(~is_held_out()))


def plan_weighted_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with as many words as ``docs``, using round-robin source weights of 1, 2 and 3."""
    return plan_mix(docs, round_robin_weights(1, 2, 3), share=1.0, max_copies=3)


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents and return one row per piece, with its token ``ids`` and their CRC32."""
    tokenizer = read_tokenizer(docs.sparkSession, "word_bpe_49k.json", tokenizer_dir)
    windows = pack_documents(docs, tokenizer, end_id=1, capacity=2048)
    ids = substring("ids", col("offset") * ID_BYTES + 1, col("length") * ID_BYTES)
    return windows.select("sequence_id", "ids", inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        crc32(ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        ids.alias("ids"),
    )
