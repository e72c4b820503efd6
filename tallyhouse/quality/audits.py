"""Audits of four business rules. Each audit returns the violations of its rule.

1. An order is paid on its order date.
2. An order's payment total equals the sum of quantity times unit price over its lines.
3. A unit price lies between the product's buy price and list price.
4. A product always sells at the same price.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from tallyhouse.functions.money import line_revenue, zero_if_null, total
from tallyhouse.functions.text import extract_order_number
from tallyhouse.operators.joins import (
    look_up,
    sum_sparse,
    estimate_task_count,
    union_all,
)


def find_payment_date_mismatches(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return payments that don't match their order's date, and orders with no payment.

    Payments are flagged ``early``, ``late``, ``no_date`` or ``no_order``, and orders ``unpaid``.

    Each direction is a separate join because Spark can't split a skewed partition in a full outer
    join, and all payments without an order number share the null join key.
    """
    keyed_payments = payments.withColumn("named", extract_order_number("check_number"))
    order_dates = orders.select("order_number", "order_date")
    order_dates = order_dates.withColumn("named", col("order_number"))

    days_diff = datediff("payment_date", "order_date")
    finding = (
        when(isnull("order_number"), "no_order")
        .when(days_diff.isNull(), "no_date")
        .when(days_diff < 0, "early")
        .when(days_diff > 0, "late")
    )
    payment_key = ["customer_number", "check_number"]
    audited_df = look_up(
        keyed_payments, order_dates, "named", payment_key, "left", sized=True
    ).select(
        "order_number",
        col("customer_number").alias("payer_number"),
        "check_number",
        finding.alias("finding"),
        days_diff.alias("days_off"),
    )
    paid_df = keyed_payments.filter(isnotnull("named")).withColumn("payments", lit(1))
    paid_df = sum_sparse(
        paid_df,
        ["named"],
        [],
        ["payments"],
        tasks=estimate_task_count(orders, payments),
    )
    unpaid_df = order_dates.join(paid_df, "named", "left_anti")
    unpaid_df = unpaid_df.select("order_number", lit("unpaid").alias("finding"))
    return union_all([audited_df.filter(isnotnull("finding")), unpaid_df])


def find_payment_amount_mismatches(
    order_lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return orders that are ``unpaid``, paid ``short`` or ``over``, or paid with ``no_lines``.

    A null amount counts as zero; a total is null only if its input has no rows for the order. Both
    inputs are unioned and aggregated together, so there is a single shuffle and no join.
    """
    owed_df = order_lines.select(
        "order_number", zero_if_null(line_revenue()).alias("owed")
    )
    paid_df = payments.select(
        extract_order_number("check_number").alias("order_number"),
        zero_if_null("amount").alias("paid"),
    )
    amounts_df = union_all([owed_df, paid_df.filter(isnotnull("order_number"))])
    order_totals = amounts_df.groupBy("order_number").agg(
        total("owed").alias("line_total"), total("paid").alias("paid_total")
    )
    difference = col("paid_total") - col("line_total")
    finding = (
        when(isnull("paid_total"), "unpaid")
        .when(isnull("line_total"), "no_lines")
        .when(difference < 0, "short")
        .when(difference > 0, "over")
    )
    audited_df = order_totals.withColumns(
        {"difference": difference, "finding": finding}
    )
    return audited_df.filter(isnotnull("finding"))


def find_out_of_range_prices(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return order lines priced ``below_cost`` or ``above_list``.

    The valid range is inclusive. Lines with no matching product are ignored.
    """
    price = col("price_each")
    finding = when(price < col("buy_price"), "below_cost")
    finding = finding.when(price > col("msrp"), "above_list")
    price_ranges = products.select("product_code", "buy_price", "msrp")
    audited_df = look_up(
        order_lines, price_ranges, "product_code", ["order_number"]
    ).select(
        "order_number",
        "product_code",
        price,
        "buy_price",
        "msrp",
        finding.alias("finding"),
    )
    return audited_df.filter(isnotnull("finding"))


def find_inconsistent_prices(order_lines: DataFrame) -> DataFrame:
    """Return products sold at more than one price.

    ``usual_price`` is the most frequent price, with ties broken by the lowest.
    """
    priced_lines = order_lines.filter(isnotnull("price_each"))
    price_counts = priced_lines.groupBy("product_code", "price_each").agg(
        count("*").alias("lines")
    )
    price_stats = price_counts.groupBy("product_code").agg(
        count("*").alias("price_count"),
        F.min("price_each").alias("min_price"),
        F.max("price_each").alias("max_price"),
        F.sum("lines").alias("line_count"),
        min_by("price_each", struct(-col("lines"), "price_each")).alias("usual_price"),
        (F.sum("lines") - F.max("lines")).alias("other_lines"),
    )
    return price_stats.filter(col("price_count") > 1)
