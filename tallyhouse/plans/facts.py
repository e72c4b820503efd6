"""Compute the measures of the five fact tables from order lines and dimensions.

The sales aggregations take their grouping ``keys`` as an argument. Grouping by a fact's attributes
produces that daily fact; grouping by a period produces report totals without the daily step.
Daily aggregation barely reduces the row count, so they accept ``usage`` (see ``sum_by_attributes``).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.functions.money import line_revenue, zero_if_null
from tallyhouse.functions.stock import stock_status
from tallyhouse.model import star
from tallyhouse.model.table import Table
from tallyhouse.operators.joins import sum_by, sum_by_attributes
from tallyhouse.sources.tables import Tables

# The main stored input of each fact. The two coarse-grained facts roll up a finer-grained one,
# which gives the same result as the order lines and avoids shuffling those two more times.
FACT_SOURCES = {
    star.FACT_STOCK_HEALTH: star.DIM_ORDER_DETAILS,
    star.FACT_CITY_SALES: star.DIM_ORDER_DETAILS,
    star.FACT_PRODUCT_SALES: star.DIM_ORDER_DETAILS,
    star.FACT_OFFICE_SALES: star.FACT_CITY_SALES,
    star.FACT_PRODUCTLINE_SALES: star.FACT_PRODUCT_SALES,
}

# Independent build sequences. Within each, a fact comes after any fact it can be rolled up from.
BUILD_SEQUENCES = (
    (star.FACT_PRODUCT_SALES, star.FACT_PRODUCTLINE_SALES, star.FACT_STOCK_HEALTH),
    (star.FACT_CITY_SALES, star.FACT_OFFICE_SALES),
)

_PRODUCT_MEASURES = star.get_measure_columns(star.FACT_PRODUCT_SALES)
_CUSTOMER_MEASURES = star.get_measure_columns(star.FACT_CITY_SALES)
_OFFICE_MEASURES = star.get_measure_columns(star.FACT_OFFICE_SALES)


def compute_line_sales(lines: DataFrame) -> DataFrame:
    """Add the product fact measures, ``total_revenue`` and ``units_sold``, to order lines."""
    measures = {"total_revenue": line_revenue(), "units_sold": col("quantity_ordered")}
    return lines.withColumns(measures)


def aggregate_orders(lines: DataFrame, *header_cols: str) -> DataFrame:
    """Return one row per order with ``header_cols``, ``total_revenue`` and an ``order_count`` of 1.

    An order has one customer and one date, so later steps can count distinct orders with a sum.
    """
    orders = lines.groupBy("order_number", *header_cols)
    return orders.agg(
        F.sum(line_revenue()).alias("total_revenue"),
        lit(1).cast("bigint").alias("order_count"),
    )


def customer_days(orders: DataFrame) -> DataFrame:
    """Sum revenue and order counts per customer and day."""
    return sum_by(orders, ["date_key", "customer_key"], _CUSTOMER_MEASURES)


def serving_offices(customers: DataFrame, offices: DataFrame) -> DataFrame:
    """Return each customer key with the key, city and country of the customer's office."""
    return customers.select("customer_key", "office_key").join(offices, "office_key")


def aggregate_product_sales(
    sales: DataFrame,
    products: DataFrame,
    keys: Sequence[str],
    usage: DataFrame | None = None,
) -> DataFrame:
    """Sum revenue and units of known products from ``compute_line_sales`` rows or their rollups."""
    is_line_level = "price_each" in sales.columns
    factors = {"total_revenue": ("units_sold", "price_each")} if is_line_level else None
    return sum_by_attributes(
        sales,
        products,
        "product_key",
        keys,
        _PRODUCT_MEASURES,
        usage=usage,
        factors=factors,
    )


def aggregate_customer_sales(
    orders: DataFrame,
    customers: DataFrame,
    keys: Sequence[str],
    usage: DataFrame | None = None,
) -> DataFrame:
    """Sum revenue and order counts of known customers, grouped by ``keys``."""
    return sum_by_attributes(
        orders, customers, "customer_key", keys, _CUSTOMER_MEASURES, usage=usage
    )


def aggregate_office_sales(
    daily_sales: DataFrame,
    offices: DataFrame,
    keys: Sequence[str],
    usage: DataFrame | None = None,
) -> DataFrame:
    """Aggregate revenue, orders and customers from ``customer_days`` and each customer's office.

    For a single day, ``customer_count`` is the number of distinct customers. Over a longer period
    it counts customer-days: a customer who buys on three days counts three times.
    """
    sales = daily_sales.withColumn("customer_count", lit(1))
    return sum_by_attributes(
        sales, offices, "customer_key", keys, _OFFICE_MEASURES, usage=usage
    )


def stock_health(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute each product's stock position net of ``units_sold``, including unsold products."""
    inventory = products.join(
        sum_by(sales, ["product_key"], ["units_sold"]), "product_key", "left"
    )
    remaining = col("quantity_in_stock") - zero_if_null("units_sold")
    return star.FACT_STOCK_HEALTH.conform(
        inventory.withColumns(
            {
                "total_ordered": zero_if_null("units_sold"),
                "remaining_stock": remaining,
                "remaining_value": remaining * col("buy_price"),
                "status": stock_status(remaining, "quantity_in_stock"),
            }
        )
    )


def build_fact_from_warehouse(warehouse: Tables, fact: Table) -> DataFrame:
    """Build the rows of ``fact``, without ``fact_id``, using only warehouse tables."""
    df = warehouse.read(FACT_SOURCES[fact])
    keys = star.get_attribute_columns(fact)
    match fact:
        case star.FACT_STOCK_HEALTH:
            return stock_health(
                warehouse.read(star.DIM_PRODUCT), compute_line_sales(df)
            )
        case star.FACT_CITY_SALES:
            orders = aggregate_orders(df, "customer_key", "date_key")
            return aggregate_customer_sales(
                orders, warehouse.read(star.DIM_CUSTOMER), keys, usage=df
            )
        case star.FACT_PRODUCT_SALES:
            return aggregate_product_sales(
                compute_line_sales(df), warehouse.read(star.DIM_PRODUCT), keys, usage=df
            )
        case star.FACT_OFFICE_SALES:
            # Join the office's city and country after aggregating, rather than once per customer.
            totals = aggregate_office_sales(
                df, warehouse.read(star.DIM_CUSTOMER), fact.key, usage=df
            )
            enriched = totals.join(warehouse.read(star.DIM_OFFICE), "office_key")
            return enriched.select(*keys, *_OFFICE_MEASURES)
        case star.FACT_PRODUCTLINE_SALES:
            return sum_by(df, keys, _PRODUCT_MEASURES)
