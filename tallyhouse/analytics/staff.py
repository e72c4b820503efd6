"""Management hierarchy and team revenue rollups for the sales staff."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.functions.money import zero_if_null
from tallyhouse.model.table import TOTAL
from tallyhouse.operators.hierarchy import resolve_roots, aggregate_subtrees
from tallyhouse.operators.joins import sum_by_attributes
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.scratch import materialize


def resolve_management_chains(employees: DataFrame) -> DataFrame:
    """Resolve each employee's management chain and label it ``top``, ``broken`` or ``loop``."""
    return resolve_roots(_get_hierarchy_edges(employees)).select(
        col("node").alias("employee_number"),
        "outcome",
        col("end").alias("top_employee_number"),
        col("depth").cast("int"),
    )


def team_revenue(
    warehouse: Warehouse, customers: DataFrame, employees: DataFrame
) -> DataFrame:
    """Compute own revenue, team size and team revenue per employee, including indirect reports."""
    customer_reps = customers.select("customer_number", "sales_rep_employee_number")
    customer_reps = customer_reps.toDF("customer_key", "node")
    rep_revenue = sum_by_attributes(
        warehouse.orders(), customer_reps, "customer_key", ["node"], ["total_revenue"]
    )
    staff = _get_hierarchy_edges(employees).join(rep_revenue, "node", "left")
    staff = materialize(
        staff.withColumn("total_revenue", zero_if_null("total_revenue").cast(TOTAL))
    )

    members = staff.withColumns(
        {"team_size": lit(1), "team_revenue": col("total_revenue")}
    )
    team_totals = aggregate_subtrees(members, ["team_size", "team_revenue"])
    return staff.join(team_totals, "node").select(
        col("node").alias("employee_number"),
        col("total_revenue").alias("own_revenue"),
        "team_size",
        "team_revenue",
    )


def _get_hierarchy_edges(employees: DataFrame) -> DataFrame:
    return employees.select("employee_number", "reports_to").toDF("node", "parent")
