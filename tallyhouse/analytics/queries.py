"""Analytics query entry points. Each takes a Spark session and a source location."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import (
    customers,
    offices,
    products,
    receivables,
    sales,
    sketches,
    staff,
)
from tallyhouse.model.operational import (
    CUSTOMER_CHANGES,
    CUSTOMERS,
    EMPLOYEES,
    PAYMENTS,
)
from tallyhouse.plans.warehouse import LiveWarehouse
from tallyhouse.sources.locations import open_source


def sales_cube(spark: SparkSession, location: str) -> DataFrame:
    """Return revenue, units and orders by period, country and product line, with all rollups."""
    return sales.build_sales_cube(LiveWarehouse.at(spark, location))


def top_products_per_period(spark: SparkSession, location: str) -> DataFrame:
    """Return the top 8 products by revenue per country and quarter."""
    return sales.get_top_products(LiveWarehouse.at(spark, location))


def productline_share_and_growth(spark: SparkSession, location: str) -> DataFrame:
    """Return each product line's quarterly revenue share and year-over-year growth."""
    return sales.compute_line_share_and_growth(LiveWarehouse.at(spark, location))


def productline_margin(spark: SparkSession, location: str) -> DataFrame:
    """Return each product line's yearly margin and discount."""
    return sales.compute_line_margins(LiveWarehouse.at(spark, location))


def rolling_city_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Return each city's daily, trailing 28-day and year-to-date revenue."""
    return sales.compute_rolling_revenue(LiveWarehouse.at(spark, location))


def office_distinct_customers(spark: SparkSession, location: str) -> DataFrame:
    """Count exact distinct customers and the dashboard's customer-days per office and period."""
    return offices.distinct_customers(LiveWarehouse.at(spark, location))


def cross_border_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return yearly sales by customer country and office country."""
    return offices.aggregate_cross_border_sales(LiveWarehouse.at(spark, location))


def office_shipping_performance(spark: SparkSession, location: str) -> DataFrame:
    """Return shipped and late order counts and median days to ship per office and quarter."""
    return offices.compute_shipping_performance(open_source(spark, location))


def stock_value_by_line(spark: SparkSession, location: str) -> DataFrame:
    """Return product count, units and value at cost per product line and stock status."""
    return products.summarize_stock_by_line(LiveWarehouse.at(spark, location))


def stock_threshold_dates(spark: SparkSession, location: str) -> DataFrame:
    """Return the dates each product's stock first fell below 50%, below 20% and to zero."""
    return products.find_stock_threshold_dates(LiveWarehouse.at(spark, location))


def stock_days_of_cover(spark: SparkSession, location: str) -> DataFrame:
    """Return each product's days of cover and reorder quantity based on trailing 90-day demand."""
    return products.compute_stock_cover(LiveWarehouse.at(spark, location))


def product_revenue_concentration(spark: SparkSession, location: str) -> DataFrame:
    """Rank all sold products by revenue, with a running total and share."""
    return products.compute_revenue_concentration(LiveWarehouse.at(spark, location))


def products_bought_together(spark: SparkSession, location: str) -> DataFrame:
    """Return product pairs that co-occur in at least five orders, with their lift."""
    return products.find_frequent_product_pairs(LiveWarehouse.at(spark, location))


def customer_cohorts(spark: SparkSession, location: str) -> DataFrame:
    """Return retention and revenue by first purchase quarter."""
    return customers.build_customer_cohorts(LiveWarehouse.at(spark, location))


def link_duplicate_customers(spark: SparkSession, location: str) -> DataFrame:
    """Assign each account to a group of accounts that belong to the same company."""
    return customers.find_duplicate_accounts(
        open_source(spark, location).read(CUSTOMERS)
    )


def customer_balances(spark: SparkSession, location: str) -> DataFrame:
    """Compare each customer's outstanding balance with their credit limit."""
    source = open_source(spark, location)
    accounts = source.read(CUSTOMERS)
    payments = source.read(PAYMENTS)
    return receivables.compute_balances(LiveWarehouse(source), accounts, payments)


def settle_orders_oldest_first(spark: SparkSession, location: str) -> DataFrame:
    """Return each order's open amount after allocating payments to the oldest orders first."""
    source = open_source(spark, location)
    return receivables.allocate_payments_fifo(
        LiveWarehouse(source), source.read(PAYMENTS)
    )


def receivables_ageing(spark: SparkSession, location: str) -> DataFrame:
    """Return each debtor's open amount by order age: 0-30, 31-60, 61-90 and over 90 days."""
    source = open_source(spark, location)
    return receivables.compute_ageing(LiveWarehouse(source), source.read(PAYMENTS))


def reporting_chains(spark: SparkSession, location: str) -> DataFrame:
    """Resolve each employee's management chain to its root, if it has one."""
    return staff.resolve_management_chains(open_source(spark, location).read(EMPLOYEES))


def team_revenue_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Return each employee's own revenue and rolled-up team revenue."""
    source = open_source(spark, location)
    return staff.team_revenue(
        LiveWarehouse(source), source.read(CUSTOMERS), source.read(EMPLOYEES)
    )


def approx_order_value_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate order value percentiles per country and year."""
    return sketches.estimate_order_value_quantiles(LiveWarehouse.at(spark, location))


def approx_frequent_products(spark: SparkSession, location: str) -> DataFrame:
    """Return each year's most frequently ordered products, with estimated counts."""
    return sketches.estimate_frequent_products(LiveWarehouse.at(spark, location))
