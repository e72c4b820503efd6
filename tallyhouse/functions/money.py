"""Exact money arithmetic. Amounts stay decimal; only ratios use floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, try_divide

from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.model.table import TOTAL


def line_revenue() -> Column:
    """Return order line revenue. No tax or discount applies, and returned items are negative."""
    return col("quantity_ordered") * col("price_each")


def total(amount: ColumnOrName) -> Column:
    """Sum a group's amounts, returning null if it has no non-null values."""
    return F.sum(amount).cast(TOTAL)


def zero_if_null(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is zero.

    Dividing two high-precision decimals directly would keep only six decimal places.
    """
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def desc_sort_keys(amount_col: str) -> list[Column]:
    """Return descending sort keys for a decimal total.

    High-precision decimals are slow to compare. Casting to double preserves order and resolves
    nearly every comparison, so the exact amount is only needed as a tiebreaker.
    """
    return [col(amount_col).cast("double").desc(), desc(amount_col)]
