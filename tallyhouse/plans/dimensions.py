"""Build dimension rows from operational tables.

These functions return candidate rows, which may contain nulls. The caller decides whether to drop
an incomplete row, quarantine it, or fail the whole load.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from tallyhouse.functions.calendar import calendar_attributes
from tallyhouse.model import operational, star
from tallyhouse.model.table import REJECTION_COLUMN, Table
from tallyhouse.operators.constraints import (
    NO_ORDER,
    drop_null_rows,
    deduplicate_by_key,
    flag_duplicate_keys,
    flag_invalid_values,
    value_rejection_reason,
)
from tallyhouse.operators.joins import copartition_dimension, look_up, prefilter_by_keys
from tallyhouse.sources.tables import OverlaySource, Tables

# Maps operational column names to warehouse column names.
WAREHOUSE_COLUMN_MAPPING = {
    "product_code": "product_key",
    "customer_number": "customer_key",
    "office_code": "office_key",
    "order_date": "date_key",
}


def get_business_dates(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return all order and payment dates, including duplicates. Supports streaming DataFrames."""
    return (
        orders.select("order_date")
        .union(payments.select("payment_date"))
        .toDF("date_key")
    )


def calendar(dates: DataFrame) -> DataFrame:
    """Build one date dimension row per distinct date. Gaps between dates are not filled."""
    distinct_dates = drop_null_rows(dates).distinct()
    return star.DIM_DATE.conform(
        distinct_dates.withColumns(calendar_attributes("date_key"))
    )


def with_rep_office(customers: DataFrame, employees: DataFrame) -> DataFrame:
    """Add the ``office_code`` of each customer's sales rep, or null if there is no matching rep."""
    join_key = "sales_rep_employee_number"
    rep_offices = employees.select(
        col("employee_number").alias(join_key), "office_code"
    )
    return look_up(customers, rep_offices, join_key, ["customer_number"], "left")


def deduplicate_employees(employees: DataFrame) -> DataFrame:
    """Deduplicate by employee number, keeping the lowest office code."""
    return deduplicate_by_key(
        employees.select("employee_number", "office_code"), "employee_number"
    )


def join_orders(lines: DataFrame, orders: DataFrame, how: str = "inner") -> DataFrame:
    """Join order lines to their orders, salting very large orders to avoid skew."""
    return look_up(lines, orders, "order_number", ["product_code"], how, sized=True)


def conform_to_dimension(
    df: DataFrame, dimension: Table, *extra_cols: str
) -> DataFrame:
    """Rename, select and cast operational columns to match the schema of ``dimension``."""
    return dimension.conform(
        df.withColumnsRenamed(WAREHOUSE_COLUMN_MAPPING), *extra_cols
    )


def candidates(source: Tables, dimension: Table) -> DataFrame:
    """Return the unvalidated rows that a refresh would try to load into ``dimension``."""
    read = source.read
    match dimension:
        case star.DIM_DATE:
            dates = get_business_dates(
                read(operational.ORDER_HEADERS), read(operational.PAYMENTS)
            )
            return calendar(dates)
        case star.DIM_PRODUCT:
            df = read(operational.PRODUCTS)
        case star.DIM_CUSTOMER:
            df = with_rep_office(
                read(operational.CUSTOMERS), read(operational.EMPLOYEES)
            )
        case star.DIM_OFFICE:
            df = read(operational.OFFICES)
        case star.DIM_ORDER_DETAILS:
            df = join_orders(
                read(operational.ORDERDETAILS), get_order_attributes(source)
            )
        case _:
            raise ValueError(f"{dimension.name} is not a dimension")
    return conform_to_dimension(df, dimension)


def validate_dimension_rows(source: Tables, dimension: Table) -> DataFrame:
    """Return candidate rows with a rejection column that separates valid from quarantined rows.

    A row is rejected for a null, an overlong string, or a duplicate key. Lines with no matching
    order are included as rejects, so that every input row is accounted for. Source orders and
    employees are deduplicated to prevent join fan-out.
    """
    if dimension is star.DIM_CUSTOMER:
        employees = deduplicate_employees(source.read(operational.EMPLOYEES))
        source = OverlaySource(source, {operational.EMPLOYEES: employees})
    if dimension is not star.DIM_ORDER_DETAILS:
        flagged = flag_invalid_values(candidates(source, dimension), dimension)
        return flag_duplicate_keys(flagged, dimension)
    lines = source.read(operational.ORDERDETAILS)
    orders = prefilter_by_keys(
        get_order_attributes(source), lines.select("order_number")
    )
    orders = copartition_dimension(orders, lines, "order_number")
    orders = deduplicate_by_key(orders, "order_number").withColumn(
        "has_order", lit(True)
    )
    joined = join_orders(lines, orders, "left")
    rejection = when(isnull("has_order"), NO_ORDER).otherwise(
        value_rejection_reason(dimension)
    )
    return conform_to_dimension(joined, dimension, "has_order").select(
        *dimension.columns, rejection.alias(REJECTION_COLUMN)
    )


def get_order_attributes(source: Tables) -> DataFrame:
    """Return the header columns added to each line. Status is ignored: all orders count as sold."""
    orders = source.read(operational.ORDER_HEADERS)
    return orders.select("order_number", "customer_number", "order_date")
