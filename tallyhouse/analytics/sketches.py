"""Approximate aggregations that use bounded-size sketches to avoid shuffling every sale."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    min_by,
    percentile_approx,
    year,
)

from tallyhouse.functions.calendar import period_labels, quarter_start
from tallyhouse.model.table import BINARY, DATE, TEXT, TOTAL, Field, Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.scratch import materialize

OFFICE_CUSTOMER_SKETCHES = Table(
    "office_customer_sketches",
    (Field("date_key", DATE), Field("office_key", TEXT), Field("customers", BINARY)),
    key=("date_key", "office_key"),
)

# 2^14 HyperLogLog registers give a standard error of 0.8% and use at most 16 KiB.
_HLL_PRECISION_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_DOUBLE_PRECISION_LIMIT = 10**13
# This many counters keeps each product's count error below 0.03% of all sales.
_MAX_TRACKED_PRODUCTS = 10_000


def sketch_office_customers(warehouse: Warehouse) -> DataFrame:
    """Build a HyperLogLog sketch of customers per office and day."""
    customer_days = warehouse.customer_days().join(
        warehouse.serving_offices(), "customer_key"
    )
    sketch = hll_sketch_agg("customer_key", _HLL_PRECISION_BITS)
    return customer_days.groupBy("date_key", "office_key").agg(
        sketch.alias("customers")
    )


def estimate_office_customers(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct customers per office by quarter, half and year."""
    quarterly_sketches = sketches.groupBy(
        "office_key", quarter_start("date_key").alias("quarter")
    ).agg(count("*").alias("sale_days"), hll_union_agg("customers").alias("customers"))
    period_sketches = quarterly_sketches.withColumn(
        "period", explode(period_labels("quarter"))
    )
    return period_sketches.groupBy("office_key", "period").agg(
        F.sum("sale_days").alias("sale_days"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("customers_estimate"),
    )


def estimate_order_value_quantiles(warehouse: Warehouse) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per customer country and year.

    Each estimate is the value of an actual order whose rank is close to the percentile.
    """
    group_cols = ["country", "year"]
    orders = warehouse.with_customer(warehouse.orders()).withColumn(
        "year", year("date_key")
    )
    quantile_array = percentile_approx(
        "total_revenue", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantiles = [
        quantile_array[index].cast(TOTAL).alias(name)
        for index, name in enumerate(_QUANTILES)
    ]
    estimates = materialize(
        orders.groupBy(*group_cols).agg(count("*").alias("orders"), *quantiles)
    )
    if estimates.filter(
        greatest(*map(F.abs, _QUANTILES)) >= _DOUBLE_PRECISION_LIMIT
    ).isEmpty():
        return estimates

    # The sketch stores doubles, which lose cent precision for very large values.
    # Recover the exact amounts from the nearest orders.
    order_value = col("total_revenue").cast(TOTAL)
    nearest_values = (
        min_by(order_value, F.abs(order_value - col(name))).alias(name)
        for name in _QUANTILES
    )
    return (
        orders.join(estimates, group_cols)
        .groupBy(*group_cols, "orders")
        .agg(*nearest_values)
    )


def estimate_frequent_products(
    warehouse: Warehouse, min_share: float = 0.004
) -> DataFrame:
    """Return products estimated to account for at least ``min_share`` of a year's order lines."""
    k = ceil(1 / min_share)
    top_k = expr(f"approx_top_k(product_key, {k}, {max(k, _MAX_TRACKED_PRODUCTS)})")
    by_year = warehouse.lines().groupBy(year("date_key").alias("year"))
    by_year = by_year.agg(count("*").alias("year_sales"), top_k.alias("top"))
    candidates = by_year.select(
        "*", inline("top").alias("product_key", "sales_estimate")
    )
    frequent_products = candidates.filter(
        col("sales_estimate") >= col("year_sales") * min_share
    )
    return frequent_products.select(
        "year", "product_key", "year_sales", "sales_estimate"
    )
