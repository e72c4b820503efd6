"""Customer cohort retention and duplicate account detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    forall,
    isnotnull,
    quarter,
    to_json,
    when,
    year,
)

from tallyhouse.functions.calendar import QUARTERLY, period_label, quarter_start
from tallyhouse.functions.money import safe_divide, total
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import look_up, prepare_for_skew_join, sum_by
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.scratch import materialize


def build_customer_cohorts(warehouse: Warehouse) -> DataFrame:
    """Compute quarterly retention and revenue for cohorts defined by first purchase quarter."""
    orders = warehouse.orders().withColumn("quarter", quarter_start("date_key"))
    activity = sum_by(orders, ["customer_key", "quarter"], ["total_revenue"])
    activity = activity.withColumn(
        "first", F.min("quarter").over(Window.partitionBy("customer_key"))
    )
    cohort_totals = activity.groupBy("first", "quarter").agg(
        count("*").alias("active_customers"), total("total_revenue").alias("revenue")
    )
    # Every cohort member is active in the first quarter, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("first"))
    return cohort_totals.select(
        period_label("first", QUARTERLY).alias("cohort"),
        (_quarter_number("quarter") - _quarter_number("first")).alias("quarters_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        safe_divide("active_customers", cohort_size).alias("retention"),
        "revenue",
    )


def find_duplicate_accounts(customers: DataFrame) -> DataFrame:
    """Group accounts that match on phone, or on name and postal code, directly or transitively.

    To avoid pairwise comparisons, each shared match key is represented by its lowest customer
    number. An account with both keys shared forms an edge between two representatives. Connected
    components runs on only those few edges, even with a hot key such as a placeholder phone number.
    """

    def join_lookup(
        df: DataFrame, lookup: DataFrame, join_key: str, usage: DataFrame
    ) -> DataFrame:
        return look_up(
            df,
            prepare_for_skew_join(lookup),
            join_key,
            ["customer_number"],
            "left",
            usage,
        )

    match_keys = {
        "phone": _build_match_key("phone"),
        "name": _build_match_key("customer_name", "postal_code"),
    }
    accounts = keyed_accounts = customers.withColumns(match_keys)
    for key_col in match_keys:
        accounts = join_lookup(
            accounts,
            _find_shared_match_keys(keyed_accounts, key_col),
            key_col,
            usage=keyed_accounts,
        )
    accounts = materialize(accounts.select("customer_number", "by_phone", "by_name"))
    components = connected_components(accounts.select("by_phone", "by_name"))

    account_nodes = accounts.withColumn(
        "node", coalesce("by_phone", "by_name", "customer_number")
    )
    nodes = account_nodes.groupBy("node").count().join(components, "node", "left")
    nodes = materialize(nodes.withColumn("group_number", coalesce("component", "node")))
    group_sizes = nodes.groupBy("group_number").agg(F.sum("count").alias("group_size"))
    nodes = materialize(
        look_up(nodes, prepare_for_skew_join(group_sizes), "group_number", ["node"])
    )
    grouped = look_up(account_nodes, nodes, "node", ["customer_number"], "left")
    return grouped.select("customer_number", "group_number", "group_size")


def _build_match_key(*columns: str) -> Column:
    """Build a collision-free composite key from ``columns``, or null if any is null or empty."""
    values = array(*columns)
    return when(forall(values, lambda value: value != ""), to_json(values))


def _find_shared_match_keys(customers: DataFrame, key_col: str) -> DataFrame:
    """Return shared ``key_col`` values with their lowest customer number as ``by_<key_col>``."""
    groups = customers.filter(isnotnull(key_col)).groupBy(key_col)
    groups = groups.agg(
        F.min("customer_number").alias(f"by_{key_col}"), count("*").alias("accounts")
    )
    return groups.filter(col("accounts") > 1).drop("accounts")


def _quarter_number(date_col: str) -> Column:
    return year(date_col) * 4 + quarter(date_col)
