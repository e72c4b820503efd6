import pytest
from pyspark.sql.functions import explode, lit

from tallyhouse import create_source_database
from tallyhouse.functions.text import extract_order_number, parse_value
from tallyhouse.jobs.bulk_load import load_batch
from tallyhouse.model.table import DATE, PRICE, SMALLINT, TEXT, Field
from tallyhouse.quality.checks import (
    find_foreign_key_violations,
    count_key_violations,
    profile_text_lengths,
)
from tests.support import collect_sorted_tuples

# Malformed values in this module are synthetic test data.
CONVERSIONS = {
    Field("number", SMALLINT): (
        {"-32768": -32768, "007": 7, "-0": 0},
        ["32768", "+1", " 1", "1\n", "1.0", "", "١"],
    ),
    Field("money", PRICE): (
        {"99999999.99": "99999999.99", "-1.5": "-1.50", "3": "3.00"},
        ["000000001", "1.005", ".5", "1.", "1e2"],
    ),
    Field("day", DATE): (
        {"2024-02-29": "2024-02-29", "1582-10-10": "1582-10-10"},
        ["2023-02-29", "0999-12-31", "2024-1-05", "2024-01-01T00"],
    ),
    Field("text", TEXT, 2): ({"📦📦": "📦📦", "": "", " a": " a"}, ["ab "]),
}


@pytest.mark.parametrize("field", CONVERSIONS, ids=lambda field: field.name)
def test_parse_value_accepts_only_valid_input(spark, field):
    valid, invalid = CONVERSIONS[field]
    input_df = spark.range(1).select(explode(lit([*valid, *invalid])).alias("text"))
    parsed = dict(
        collect_sorted_tuples(input_df.withColumn("value", parse_value("text", field)))
    )
    assert parsed == valid | dict.fromkeys(invalid)


def test_extract_order_number_requires_exact_check_number_format(spark):
    expected = {"CHK-12": 12, "CHK-0012": 12, "CHK-" + "9" * 18: 10**18 - 1}
    expected |= dict.fromkeys(
        ["CHK-" + "0" * 19, "chk-1", "CHK-1\n", "CHK-", "CHK-1/2", "xCHK-1"]
    )
    checks_df = spark.range(1).select(explode(lit(list(expected))).alias("check"))
    assert (
        dict(
            collect_sorted_tuples(
                checks_df.withColumn("order", extract_order_number("check"))
            )
        )
        == expected
    )
