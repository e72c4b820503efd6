"""Five-stage pipeline that turns raw documents into packed training windows.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the document columns.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyhouse import build_session
from tallyhouse.llm import recipe
from tallyhouse.llm.jaccard import drop_near_duplicates
from tallyhouse.llm.language import drop_rejected
from tallyhouse.llm.line_dedup import remove_repeated_lines_and_drop_emptied
from tallyhouse.sources.scratch import replace_materialized, temporary_tables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus languages."""
    return drop_rejected(docs, recipe.train_language_model(docs))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line windows, keeping the first, and drop documents left with no words."""
    deduplicated = remove_repeated_lines_and_drop_emptied(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Upsampled copies keep their ID."""
    return recipe.plan_weighted_mix(docs).documents()


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including upsampled copies, and return each window's pieces with token IDs."""
    return recipe.build_packed_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("mixing", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with temporary_tables() as retained_tables:
            docs = replace_materialized(docs, stage(spark, docs, sf_dir))
            retained_tables.append(docs)
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Pack a folder's documents into training windows."
    )
    parser.add_argument("source", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    with temporary_tables():
        run(build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
