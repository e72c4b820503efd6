r"""Lossless, splittable CSV extracts.

The files are UTF-8 with a header line, and quotes inside a value are doubled. As in common
database dumps, ``\N`` is null, and strings escape the backslash (``\\``), line feed (``\n``),
carriage return (``\r``) and NUL (``\0``). A record is therefore always one line, so Spark can split
a file of any size across tasks, which it can't do with multi-line records. Binary values are
hex-encoded.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    lit,
    replace,
    split,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import StructField, StructType

from tallyhouse.model.table import BINARY, TEXT, Field, Table

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_BACKSLASH = "\\"
_ESCAPES = {"\n": r"\n", "\r": r"\r", "\0": r"\0"}


@dataclass(frozen=True)
class CsvExtract:
    """A directory with one subdirectory of CSV files per table."""

    spark: SparkSession
    folder: str

    def read(self, table: Table) -> DataFrame:
        """Read with the declared schema. A header mismatch or malformed value fails the job."""
        csv_schema = StructType(
            [
                StructField(f.name, TEXT if f.type == BINARY else f.type)
                for f in table.fields
            ]
        )
        raw_df = self.spark.read.csv(
            self._location(table),
            csv_schema,
            mode="FAILFAST",
            enforceSchema=False,
            **_DIALECT,
        )
        return raw_df.select(*(_decode_field(f).alias(f.name) for f in table.fields))

    def write(self, table: Table, rows: DataFrame) -> None:
        """Export ``rows`` as CSV. Fails rather than overwriting an existing export of the table."""
        encoded_df = rows.select(
            *(_encode_field(f).alias(f.name) for f in table.fields)
        )
        # Quote all values: an unquoted byte order mark at the start of a line is dropped on read.
        encoded_df.write.csv(self._location(table), quoteAll=True, **_DIALECT)

    def _location(self, table: Table) -> str:
        return f"{self.folder}/{table.name}"


def _encode_field(field: Field) -> Column:
    value = col(field.name)
    if field.type == BINARY:
        return F.hex(value)
    if field.type == TEXT:
        return _replace_all(value, {_BACKSLASH: 2 * _BACKSLASH, **_ESCAPES})
    return value


def _decode_field(field: Field) -> Column:
    value = col(field.name)
    if field.type == BINARY:
        return unhex(value)
    if field.type != TEXT:
        return value
    # Split on escaped backslashes first, so an "n" following one isn't decoded as a line feed.
    unescape_map = {escape: character for character, escape in _ESCAPES.items()}
    segments = transform(
        split(value, r"\\\\"), lambda segment: _replace_all(segment, unescape_map)
    )
    return when(value.contains(_BACKSLASH), array_join(segments, _BACKSLASH)).otherwise(
        value
    )


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    return reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)), replacements.items(), text
    )
