"""Entry points that run each data quality check or audit against a source location."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model.operational import (
    OPERATIONAL_TABLES,
    ORDER_HEADERS,
    ORDERDETAILS,
    PAYMENTS,
    PRODUCTS,
    STAGED_ROWS,
)
from tallyhouse.model.star import RELOADED_DIMENSIONS
from tallyhouse.plans.dimensions import candidates
from tallyhouse.plans.warehouse import LiveWarehouse
from tallyhouse.quality import audits, checks, staged
from tallyhouse.sources.locations import open_source


def check_primary_keys(spark: SparkSession, location: str) -> DataFrame:
    """Find staged primary keys that are null, duplicated in the batch or already stored."""
    source = open_source(spark, location)
    return staged.find_key_conflicts(source.read(STAGED_ROWS), source)


def check_value_limits(spark: SparkSession, location: str) -> DataFrame:
    """Find staged values that exceed their column's length limit or numeric range."""
    return staged.find_values_over_limits(
        open_source(spark, location).read(STAGED_ROWS)
    )


def check_foreign_keys(spark: SparkSession, location: str) -> DataFrame:
    """Find values that violate any of the seven foreign key constraints."""
    return checks.find_foreign_key_violations(open_source(spark, location))


def check_not_null(spark: SparkSession, location: str) -> DataFrame:
    """Count the nulls that a refresh would try to write to each dimension column."""
    source = open_source(spark, location)
    return checks.count_nulls(partial(candidates, source), RELOADED_DIMENSIONS)


def check_table_keys(spark: SparkSession, location: str) -> DataFrame:
    """Count null and duplicate primary keys in each operational table."""
    return checks.count_key_violations(
        open_source(spark, location).read, OPERATIONAL_TABLES
    )


def check_text_lengths(spark: SparkSession, location: str) -> DataFrame:
    """Compare the longest value in each operational text column with its length limit."""
    return checks.profile_text_lengths(
        open_source(spark, location).read, OPERATIONAL_TABLES
    )


def audit_payment_dates(spark: SparkSession, location: str) -> DataFrame:
    """Find payments not made on their order date, plus unmatched payments and orders."""
    source = open_source(spark, location)
    return audits.find_payment_date_mismatches(
        source.read(ORDER_HEADERS), source.read(PAYMENTS)
    )


def audit_payment_amounts(spark: SparkSession, location: str) -> DataFrame:
    """Find orders whose payment total differs from their line total."""
    source = open_source(spark, location)
    return audits.find_payment_amount_mismatches(
        source.read(ORDERDETAILS), source.read(PAYMENTS)
    )


def audit_price_band(spark: SparkSession, location: str) -> DataFrame:
    """Find order lines priced below cost or above list price."""
    source = open_source(spark, location)
    return audits.find_out_of_range_prices(
        source.read(ORDERDETAILS), source.read(PRODUCTS)
    )


def audit_uniform_price(spark: SparkSession, location: str) -> DataFrame:
    """Find products sold at more than one price."""
    return audits.find_inconsistent_prices(
        open_source(spark, location).read(ORDERDETAILS)
    )
