"""Sales metrics by period, geography and product line."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    explode,
    lit,
    unix_date,
    year,
)

from tallyhouse.functions.calendar import (
    QUARTERLY,
    period_label,
    period_labels,
    quarter_start,
)
from tallyhouse.functions.money import desc_sort_keys, safe_divide, total
from tallyhouse.model import star
from tallyhouse.model.table import TOTAL
from tallyhouse.operators.joins import sum_by
from tallyhouse.operators.ranking import get_top_n
from tallyhouse.plans import facts
from tallyhouse.plans.warehouse import Warehouse


def build_sales_cube(warehouse: Warehouse) -> DataFrame:
    """Aggregate revenue, units and orders by period, country and product line; null means "all".

    An order has one date and country but can span several product lines. Counting it once per
    product line and once for the rollup makes every measure additive, so the cube can be built
    from quarterly totals instead of expanding each order line into sixteen rows.
    """
    sales = warehouse.orders_by_line().withColumn("quarter", quarter_start("date_key"))
    group_cols = ["quarter", "country", "product_line"]
    orders = (
        sales.withColumn("product_line", _explode_with_rollup("product_line"))
        .groupBy("order_number", *group_cols)
        .agg(
            F.sum("total_revenue").alias("revenue"), F.sum("units_sold").alias("units")
        )
    )
    quarterly_totals = sum_by(
        orders.withColumn("orders", lit(1)), group_cols, ["revenue", "units", "orders"]
    )
    return (
        quarterly_totals.withColumn(
            "period", explode(array_append(period_labels("quarter"), None))
        )
        .withColumn("country", _explode_with_rollup("country"))
        .groupBy("period", "country", "product_line")
        .agg(
            total("revenue").alias("revenue"),
            *(F.sum(m).alias(m) for m in ("units", "orders"))
        )
    )


def get_top_products(warehouse: Warehouse, limit: int = 8) -> DataFrame:
    """Return the top products by revenue per customer country and quarter.

    Products with the same name and product line are aggregated together.
    """
    sales = facts.compute_line_sales(warehouse.lines_with_customer())
    totals = facts.aggregate_product_sales(
        sales.withColumn("quarter", quarter_start("date_key")),
        warehouse.products(),
        ["country", "quarter", "product_name", "product_line"],
    )
    sort_keys = [*desc_sort_keys("total_revenue"), "product_name", "product_line"]
    return get_top_n(totals, limit, sort_keys, per=["country", "quarter"]).select(
        "country",
        period_label("quarter", QUARTERLY).alias("period"),
        "place",
        "product_name",
        "product_line",
        col("total_revenue").cast(TOTAL).alias("revenue"),
        col("units_sold").alias("units"),
    )


def compute_line_share_and_growth(warehouse: Warehouse) -> DataFrame:
    """Compute each product line's quarterly revenue share and year-over-year growth."""
    quarter = quarter_start("date_key")
    totals = warehouse.totals(
        star.FACT_PRODUCTLINE_SALES, ["product_line"], quarter=quarter
    )
    same_quarter_window = Window.partitionBy("product_line", F.quarter("quarter"))
    prior_year_window = same_quarter_window.orderBy(year("quarter")).rangeBetween(
        -1, -1
    )
    revenue = col("total_revenue").cast(TOTAL)
    prior_year_revenue = F.sum(revenue).over(prior_year_window)
    return totals.select(
        "product_line",
        period_label("quarter", QUARTERLY).alias("period"),
        revenue.alias("revenue"),
        safe_divide(revenue, F.sum(revenue).over(Window.partitionBy("quarter"))).alias(
            "share"
        ),
        prior_year_revenue.alias("previous_revenue"),
        safe_divide(revenue - prior_year_revenue, prior_year_revenue).alias("growth"),
    )


def compute_line_margins(warehouse: Warehouse) -> DataFrame:
    """Compute each product line's yearly margin over buy price and discount off list price."""
    product_sales = facts.aggregate_product_sales(
        facts.compute_line_sales(warehouse.lines()).withColumn(
            "year", year("date_key")
        ),
        warehouse.products(),
        ["product_key", "year", "product_line", "buy_price", "msrp"],
    )
    product_line_totals = product_sales.groupBy("product_line", "year").agg(
        total("total_revenue").alias("revenue"),
        total(col("units_sold") * col("buy_price")).alias("cost"),
        total(col("units_sold") * col("msrp")).alias("list_value"),
    )
    margin = col("revenue") - col("cost")
    return product_line_totals.withColumns(
        {
            "margin": margin,
            "margin_rate": safe_divide(margin, "revenue"),
            "discount_rate": safe_divide(
                col("list_value") - col("revenue"), "list_value"
            ),
        }
    )


def compute_rolling_revenue(warehouse: Warehouse) -> DataFrame:
    """Compute each city's daily, trailing 28-day and year-to-date revenue.

    The windows run over daily totals, so even the largest city has at most one row per day.
    """
    daily_totals = warehouse.totals(
        star.FACT_CITY_SALES, ["city", "country", "date_key"]
    )
    epoch_day = unix_date("date_key")
    trailing_window = (
        Window.partitionBy("city", "country").orderBy(epoch_day).rangeBetween(-27, 0)
    )
    ytd_window = Window.partitionBy("city", "country", year("date_key")).orderBy(
        epoch_day
    )
    revenue = col("total_revenue").cast(TOTAL)
    return daily_totals.select(
        "city",
        "country",
        "date_key",
        revenue.alias("revenue"),
        F.sum(revenue).over(trailing_window).alias("revenue_28_days"),
        F.sum(revenue).over(ytd_window).alias("revenue_year_to_date"),
    )


def _explode_with_rollup(column: str) -> Column:
    """Explode each row into two: one with its ``column`` value and one with null for the rollup."""
    return explode(array(col(column), lit(None)))
