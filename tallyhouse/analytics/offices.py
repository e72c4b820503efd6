"""Customer, revenue and shipping metrics by sales office."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    isnotnull,
    lit,
    percentile,
    when,
    year,
)

from tallyhouse.functions.calendar import (
    QUARTERLY,
    period_label,
    period_labels,
    quarter_start,
)
from tallyhouse.functions.money import zero_if_null, total
from tallyhouse.model import operational, star
from tallyhouse.operators.constraints import drop_null_rows
from tallyhouse.operators.joins import sum_by, sum_by_attributes, union_all
from tallyhouse.plans import dimensions
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.tables import Tables


def distinct_customers(warehouse: Warehouse) -> DataFrame:
    """Count exact distinct customers and customer-days per office by quarter, half and year.

    Each customer has one office, so counting rows at customer-period grain gives a distinct count.
    """
    customer_days = warehouse.customer_days().select(
        "customer_key",
        explode(period_labels("date_key")).alias("period"),
        lit(1).alias("customer_days"),
        col("order_count").alias("orders"),
    )
    customer_periods = sum_by(
        customer_days, ["customer_key", "period"], ["customer_days", "orders"]
    )
    with_office = customer_periods.join(warehouse.serving_offices(), "customer_key")
    return sum_by(
        with_office.withColumn("distinct_customers", lit(1)),
        ["office_key", "period"],
        ["distinct_customers", "customer_days", "orders"],
    )


def aggregate_cross_border_sales(warehouse: Warehouse) -> DataFrame:
    """Aggregate yearly sales by customer country and serving office country."""
    offices = warehouse.read(star.DIM_OFFICE).withColumnRenamed(
        "country", "office_country"
    )
    customers = warehouse.customers().withColumnRenamed("country", "customer_country")
    sales = _aggregate_by_customer_year(warehouse).join(
        customers.join(offices, "office_key"), "customer_key"
    )
    return sales.groupBy("year", "customer_country", "office_country").agg(
        total("total_revenue").alias("revenue"),
        F.sum("order_count").alias("orders"),
        count("*").alias("distinct_customers"),
        (col("customer_country") == col("office_country")).alias("domestic"),
    )


def compute_reattributed_revenue(before: Warehouse, after: Warehouse) -> DataFrame:
    """Compute how office revenue in ``before`` changes under the customer assignments in ``after``.

    The warehouse keeps no assignment history, so changing a customer's sales rep reattributes all
    of that customer's past revenue.
    """
    assignments = union_all(
        snapshot.serving_offices().withColumn("is_after", lit(is_after))
        for is_after, snapshot in ((False, before), (True, after))
    )
    grouped_sales = (
        _aggregate_by_customer_year(before)
        .join(assignments, "customer_key")
        .groupBy("office_key", "year")
    )
    old_revenue = zero_if_null(total(when(~col("is_after"), col("total_revenue"))))
    new_revenue = zero_if_null(total(when(col("is_after"), col("total_revenue"))))
    return grouped_sales.agg(
        old_revenue.alias("revenue_before"),
        new_revenue.alias("revenue_after"),
        (new_revenue - old_revenue).alias("difference"),
    )


def compute_shipping_performance(source: Tables) -> DataFrame:
    """Compute total, shipped and late orders and exact median days to ship per office and quarter.

    The median is taken from a histogram of whole days, which stays small for any number of orders.
    """
    orders = source.read(operational.ORDER_HEADERS).filter(isnotnull("order_date"))
    orders = orders.select(
        "customer_number",
        quarter_start("order_date").alias("quarter"),
        datediff("shipped_date", "order_date").alias("days"),
        lit(1).alias("orders"),
        when(col("shipped_date") > col("required_date"), 1).otherwise(0).alias("late"),
    )
    customers = dimensions.with_rep_office(
        source.read(operational.CUSTOMERS), source.read(operational.EMPLOYEES)
    )
    customer_offices = drop_null_rows(
        customers.select("customer_number", "office_code")
    )
    histogram = sum_by_attributes(
        orders,
        customer_offices,
        "customer_number",
        ["office_code", "quarter", "days"],
        ["orders", "late"],
    )
    period = period_label("quarter", QUARTERLY).alias("period")
    return histogram.groupBy(col("office_code").alias("office_key"), period).agg(
        F.sum("orders").alias("orders"),
        F.sum(when(isnotnull("days"), col("orders")).otherwise(0)).alias(
            "shipped_orders"
        ),
        F.sum("late").alias("late_orders"),
        percentile("days", 0.5, col("orders")).alias("median_days"),
    )


def _aggregate_by_customer_year(warehouse: Warehouse) -> DataFrame:
    orders = warehouse.orders().withColumn("year", year("date_key"))
    return sum_by(orders, ["customer_key", "year"], ["total_revenue", "order_count"])
