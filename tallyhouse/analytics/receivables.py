"""Accounts receivable: balances, payment allocation and ageing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    when,
)

from tallyhouse.functions.money import zero_if_null, safe_divide, total
from tallyhouse.model.table import TOTAL
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.ranking import add_running_totals
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.scratch import materialize

# Inclusive (min, max) age in days for each ageing column. The last bucket is unbounded.
_AGEING_BUCKETS = {
    "days_0_30": (0, 30),
    "days_31_60": (31, 60),
    "days_61_90": (61, 90),
    "days_over_90": (91, None),
}


def compute_balances(
    warehouse: Warehouse, customers: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute ordered, paid and outstanding totals per account and flag credit limit breaches."""
    customer_number = col("customer_key").alias("customer_number")
    order_totals = (
        warehouse.orders()
        .groupBy(customer_number)
        .agg(total("total_revenue").alias("ordered"))
    )
    payment_totals = payments.groupBy("customer_number").agg(
        total("amount").alias("paid")
    )
    accounts = customers.join(order_totals, "customer_number", "left")
    balance = zero_if_null("ordered") - zero_if_null("paid")
    return accounts.join(payment_totals, "customer_number", "left").select(
        "customer_number",
        zero_if_null("ordered").alias("ordered_total"),
        zero_if_null("paid").alias("paid_total"),
        balance.alias("balance"),
        "credit_limit",
        (balance > col("credit_limit")).alias("over_limit"),
    )


def allocate_payments_fifo(warehouse: Warehouse, payments: DataFrame) -> DataFrame:
    """Allocate each customer's payments to their oldest orders first.

    Return the open amount and settlement date of each order with a positive total.
    Refunds and undated payments are ignored.

    Each payment date covers an interval of the customer's cumulative amount owed, and an order is
    settled by the interval containing its running total. To avoid comparing every order with every
    payment, the range join uses as many equal-width buckets as the customer has payment dates.
    """
    daily_payments = _aggregate_daily_payments(payments)
    join_condition = (
        (col("payer") == col("customer_number"))
        & (col("bucket") == _amount_bucket("owed"))
        & (col("paid_before") < col("owed"))
        & (col("owed") <= col("paid_by"))
    )
    allocations = _compute_order_balances(warehouse, daily_payments).join(
        _build_payment_intervals(daily_payments), join_condition, "left"
    )
    return allocations.select(
        "order_number",
        "customer_number",
        "order_total",
        "open_amount",
        col("payment_date").alias("settled_date"),
    )


def compute_ageing(warehouse: Warehouse, payments: DataFrame) -> DataFrame:
    """Split each debtor's open amount into ageing buckets after FIFO payment allocation.

    Order age is measured as of the date of the latest order with a positive total.
    """
    balances = _compute_order_balances(warehouse, _aggregate_daily_payments(payments))
    balances = materialize(
        balances.select("customer_number", "date_key", "open_amount")
    )
    age = datediff(balances.select(F.max("date_key")).scalar(), "date_key")

    def sum_open_amount(min_age: int, max_age: int | None) -> Column:
        in_bucket = (
            col("age") >= min_age
            if max_age is None
            else col("age").between(min_age, max_age)
        )
        return zero_if_null(total(when(in_bucket, col("open_amount"))))

    open_orders = balances.filter(col("open_amount") > 0).withColumn("age", age)
    return open_orders.groupBy("customer_number").agg(
        count("*").alias("open_orders"),
        F.min("date_key").alias("oldest_open_date"),
        total("open_amount").alias("open_total"),
        *(
            sum_open_amount(*bounds).alias(name)
            for name, bounds in _AGEING_BUCKETS.items()
        ),
    )


def _aggregate_daily_payments(payments: DataFrame) -> DataFrame:
    receipts = payments.filter((col("amount") > 0) & isnotnull("payment_date"))
    return receipts.groupBy("customer_number", "payment_date").agg(
        total("amount").alias("paid")
    )


def _compute_order_balances(
    warehouse: Warehouse, daily_payments: DataFrame
) -> DataFrame:
    """Compute the cumulative ``owed`` and the ``open_amount`` for orders with a positive total."""
    orders = warehouse.orders().filter(col("total_revenue") > 0)
    orders = orders.select(
        "order_number",
        "date_key",
        col("customer_key").alias("customer_number"),
        col("total_revenue").cast(TOTAL).alias("order_total"),
    )

    # Each customer's payment summary row has a null date, so it sorts first. The running totals
    # carry its values forward to all their orders, avoiding a join on a potentially skewed key.
    payment_totals = daily_payments.groupBy("customer_number").agg(
        total("paid").alias("paid"), count("*").alias("days")
    )
    balances = add_running_totals(
        union_all([orders, payment_totals]),
        ["date_key", "order_number"],
        per=["customer_number"],
        owed="order_total",
        paid_in_all="paid",
        payment_days="days",
    ).filter(isnotnull("order_number"))
    cumulative_unpaid = greatest(col("owed") - col("paid_in_all"), lit(0))
    return balances.withColumn("open_amount", least(cumulative_unpaid, "order_total"))


def _build_payment_intervals(daily_payments: DataFrame) -> DataFrame:
    """Build the cumulative payment interval per payer and date, with one row per bucket spanned."""
    running_window = Window.partitionBy("customer_number").orderBy("payment_date")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_payments = daily_payments.withColumns(
        {
            "paid_by": F.sum("paid").over(running_window),
            "paid_in_all": F.sum("paid").over(full_window),
            "payment_days": count("*").over(full_window),
        }
    )
    return cumulative_payments.withColumn(
        "paid_before", col("paid_by") - col("paid")
    ).select(
        col("customer_number").alias("payer"),
        "payment_date",
        "paid_before",
        "paid_by",
        explode(
            sequence(_amount_bucket("paid_before"), _amount_bucket("paid_by"))
        ).alias("bucket"),
    )


def _amount_bucket(amount_col: str) -> Column:
    """Map an amount to its range join bucket. The mapping must be monotonic but not exact."""
    return floor(safe_divide(amount_col, "paid_in_all") * col("payment_days"))
