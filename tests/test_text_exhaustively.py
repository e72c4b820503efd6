"""Test text handling on all short strings over an edge-case alphabet. All inputs are synthetic."""

from itertools import product

import pytest
from pyspark.sql.functions import collect_list, sort_array

from tallyhouse.functions.text import loosely, parse_value
from tallyhouse.model.table import BIGINT, DATE, PRICE, SMALLINT, TEXT, Field, Table
from tallyhouse.sources.csv import CsvExtract
from tests.row_by_row import parse_field_value
from tests.support import assert_same_rows, make_dataframe, collect_sorted_tuples

ONE_COLUMN = Table("texts", (Field("text", TEXT),))
TWO_COLUMNS = Table("pairs", (Field("text", TEXT), Field("again", TEXT)))


def generate_all_strings(alphabet, max_tokens: int) -> list[str]:
    return [
        "".join(tokens)
        for n in range(max_tokens + 1)
        for tokens in product(alphabet, repeat=n)
    ]


def make_text_dataframe(spark, table, texts):
    return make_dataframe(
        spark, table, [dict.fromkeys(table.columns, text) for text in texts]
    )


@pytest.mark.parametrize(
    "table", [ONE_COLUMN, TWO_COLUMNS], ids=lambda table: table.name
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path, table):
    texts = [None, *generate_all_strings('\\Nn0",\n\r\0 #\N{BYTE ORDER MARK}', 4)]
    header_like_df = make_dataframe(
        spark, table, [{name: name for name in table.columns}]
    )
    df = make_text_dataframe(spark, table, texts).union(header_like_df)
    extract = CsvExtract(spark, str(tmp_path))
    extract.write(table, df)
    assert_same_rows(extract.read(table).toArrow(), df.toArrow())


@pytest.mark.parametrize(
    ("kind", "alphabet"),
    [
        (SMALLINT, ["-", "+", "0", "3276", "7", "8", "9", ".", " "]),
        (BIGINT, ["-", "0", "922337203685477580", "7", "8", "9", "\n"]),
        (PRICE, ["-", "0", "9999", "5", ".", "e", "\t"]),
        (DATE, ["1900-", "2000-", "0999-", "02-", "2-", "29", "28", "00", " "]),
    ],
    ids=["smallint", "bigint", "price", "date"],
)
def test_parse_value_accepts_same_inputs_as_python_reference(spark, kind, alphabet):
    field = Field("value", kind)
    texts = generate_all_strings(alphabet, 4)

    def is_valid(text):
        try:
            parse_field_value(text, field)
        except ValueError:
            return False
        return True

    valid_df = make_text_dataframe(spark, ONE_COLUMN, texts).filter(
        parse_value("text", field).isNotNull()
    )
    assert collect_sorted_tuples(valid_df) == sorted(
        (text,) for text in texts if is_valid(text)
    )


def test_normalization_ignores_only_case_accents_and_trailing_spaces(spark):
    normalization_map = {
        "e": "e",
        "É": "e",
        "e\N{COMBINING GRAVE ACCENT}": "e",
        "Ж": "ж",
        "ж": "ж",
    }
    normalization_map |= {char: char for char in " -'"}
    expected = {}
    for tokens in (
        tokens for n in range(4) for tokens in product(normalization_map, repeat=n)
    ):
        expected.setdefault(
            "".join(map(normalization_map.get, tokens)).rstrip(" "), []
        ).append("".join(tokens))
    df = make_text_dataframe(
        spark, ONE_COLUMN, [text for group in expected.values() for text in group]
    )
    groups_df = df.groupBy(loosely("text")).agg(
        sort_array(collect_list("text")).alias("texts")
    )
    assert collect_sorted_tuples(groups_df, "texts") == sorted(
        (sorted(group),) for group in expected.values()
    )


def test_normalization_preserves_other_differences(spark):
    distinct_texts = ["Caen", "Cæn", "Ｃaen", "Zone2", "Zone²", "Ca\x01en", "Caen\t"]
    distinct_texts += ["Ca\N{ZERO WIDTH SPACE}en", "Ca\N{SOFT HYPHEN}en"]
    equivalent_pairs = [
        ("Straße", "STRASSE"),
        ("Οδός", "ΟΔΟΣ"),
        ("İzmir", "izmir"),
        ("Huế", "HUE"),
    ]
    df = make_text_dataframe(
        spark,
        ONE_COLUMN,
        [*distinct_texts, *(text for pair in equivalent_pairs for text in pair)],
    )
    assert df.select(loosely("text")).distinct().count() == len(distinct_texts) + len(
        equivalent_pairs
    )
