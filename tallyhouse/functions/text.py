"""Strict parsing of strings into column types, and text normalization for matching names.

Spark's casts trim spaces and accept forms such as ``1e3`` or ``2024-1-5``. Loads must not coerce
such input, so each parser first requires a full regex match and returns null otherwise.
"""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    ltrim,
    regexp_extract,
    regexp_replace,
    rtrim,
    substring_index,
    translate,
    upper,
    when,
)
from pyspark.sql.types import DateType, DecimalType, IntegralType

from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.model.table import Field

ISO_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Earliest year supported by the operational database.
FIRST_STORABLE_YEAR = 1000
# Combining diacritical marks used in the Latin, Greek and Cyrillic scripts.
_ACCENT_PATTERN = r"[\u0300-\u036f]"


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_date(text: ColumnOrName, min_year: int = 1) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if it is invalid or before ``min_year``."""
    text = as_column(text)
    return when(
        _is_full_match(text, ISO_DATE) & (text >= f"{min_year:04d}"),
        text.try_cast("date"),
    )


def parse_value(text: ColumnOrName, field: Field) -> Column:
    """Parse ``text`` as the type of ``field``, returning null if it is malformed or doesn't fit."""
    text, dtype = as_column(text), field.type
    if isinstance(dtype, DateType):
        return parse_date(text, FIRST_STORABLE_YEAR)
    if isinstance(dtype, IntegralType):
        return when(_is_full_match(text, "-?[0-9]+"), text.try_cast(dtype))
    if isinstance(dtype, DecimalType):
        pattern = rf"-?[0-9]{{1,{dtype.precision - dtype.scale}}}(\.[0-9]{{1,{dtype.scale}}})?"
        return when(_is_full_match(text, pattern), text.try_cast(dtype))
    return when(~too_long(text, field), text.cast(dtype))


def too_long(text: ColumnOrName, field: Field) -> Column:
    """Check whether ``text`` exceeds the maximum length of ``field``, in code points."""
    return lit(False) if field.max_length is None else length(text) > field.max_length


def extract_integer_part(text: ColumnOrName) -> Column:
    """Return the signed integer part of a plain decimal string, or null for any other text."""
    text = as_column(text)
    return when(
        _is_full_match(text, r"-?[0-9]+(\.[0-9]+)?"), substring_index(text, ".", 1)
    )


def out_of_range(digits: ColumnOrName, field: Field) -> Column:
    """Check whether an integer string of any length would overflow a numeric field."""
    digits, dtype = as_column(digits), field.type
    if isinstance(dtype, DecimalType):
        return length(ltrim(digits, lit("-0"))) > dtype.precision - dtype.scale
    return digits.isNotNull() & digits.try_cast(dtype).isNull()


def extract_order_number(check_number: ColumnOrName) -> Column:
    """Extract the order number from ``CHK-<order number>``, returning null for other formats.

    This is the only join key between payments and orders. Up to 18 digits always fit in a bigint.
    """
    return regexp_extract(check_number, r"\ACHK-([0-9]{1,18})\z", 1).try_cast("bigint")


def loosely(text: ColumnOrName) -> Column:
    """Normalize ``text`` into a comparison key that ignores case, accents and trailing spaces.

    Spark's collations are too permissive: they also equate ligatures, character widths and
    superscripts, and ignore invisible characters.
    """
    unaccented = regexp_replace(
        translate(text, *_build_accent_translation()), _ACCENT_PATTERN, ""
    )
    return rtrim(lower(upper(lower(unaccented))))


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Return the accented letters and their base letters as arguments for ``F.translate``."""
    letters = filter(str.isalpha, map(chr, range(0x3000)))
    base_letters = {
        c: re.sub(_ACCENT_PATTERN, "", unicodedata.normalize("NFD", c)) for c in letters
    }
    base_letters = {
        c: base for c, base in base_letters.items() if base != c and len(base) == 1
    }
    return "".join(base_letters), "".join(base_letters.values())
