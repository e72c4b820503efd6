"""Small synthetic corpora and reference definitions of words and shingles."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
_SYLLABLES = {
    "north": "sk vor ryn hald gri tor ulf ny kva sten fjo rd".split(),
    "south": "la mio sa be lu na pi do ci ame zu ño".split(),
    "east": "жи ка мо ры ще ту ня го ве ль цы ба".split(),
}
LANGUAGES = tuple(_SYLLABLES)

# Synthetic texts that exercise edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "One  TWO\tthree\n",
    "12 34 -- 56",
    "no break em\u0085next\x1csep line",
    "café café İSTANBUL ΟΔΟΣ ß 😀😀 漢字かな \x00 \U000323b0",
    "it's <|endoftext|> we'll<|endoftext|><|startoftext|> ~ a~ <|endoftext",
    "a\n\na\n \na\na\r\na\na\na",
    "#*$%&|<> " * 60,
    "x" * 30_000,
]

# Column names that the operators use internally.
_INTERNAL_COLUMN_NAMES = (
    "row row_key key size node block lane range place position task count ticket queue weight "
    "target taken score rejected lang_pred kept n_words n_lines n_tokens shard slot firsts start "
    "length ids features probability path label vector norm rank text_key component bytes good"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(
    rng: random.Random, num_words: int, lang: str = "north", per_line: int = 12
) -> str:
    syllables = _SYLLABLES[lang]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    lines = (" ".join(words[i : i + per_line]) for i in range(0, num_words, per_line))
    return "\n".join(f"{line.capitalize()}." for line in lines)


def make_document_table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from (doc_id, text[, lang[, source]]) tuples."""
    records = (dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows)
    records_with_length = [
        row | {"n_chars": None if row["text"] is None else len(row["text"])}
        for row in records
    ]
    return pa.Table.from_pylist(records_with_length, DOCUMENT_SCHEMA)


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(make_document_table(rows)).repartition(num_partitions)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with normal, unusual and very long texts, nulls in each column, and duplicate rows and IDs."""
    rng = random.Random(5)
    rows = [
        (n, generate_prose(rng, rng.randint(20, 150), lang), lang, f"src{n % 4}")
        for n, lang in enumerate(LANGUAGES * 15)
    ]
    rows += [(100 + n, text, None, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (200, generate_prose(rng, 30_000), "north", "long"),
        (-(2**63), rows[1][1], "south", None),
    ]
    rows += [
        (None, generate_prose(rng, 70), "north", None),
        (None, None, None, None),
        (None, rows[2][1]),
    ]
    return [*rows, rows[0], rows[0], (3, generate_prose(rng, 60), "north", "src0")]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    clashing_columns = dict.fromkeys(_INTERNAL_COLUMN_NAMES, lit("mine"))
    return df.withColumns({**clashing_columns, "odd.name": create_map(lit(1), lit(2))})


def query_sample(sample_dir: Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the documents in ``sample_dir``."""
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(sample_dir / "documents.parquet")
        )
        return pa.table(connection.sql(sql))
