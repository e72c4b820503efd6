"""Inventory metrics, product revenue concentration and market basket analysis."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, desc, greatest, lit, when

from tallyhouse.functions.money import zero_if_null, safe_divide, total
from tallyhouse.functions.stock import LOW_STOCK, OUT_OF_STOCK, WATCH_OUT, stock_status
from tallyhouse.model import star
from tallyhouse.model.table import TOTAL
from tallyhouse.operators.baskets import Baskets
from tallyhouse.operators.joins import look_up, sum_by
from tallyhouse.operators.ranking import add_running_totals
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.scratch import materialize


def summarize_stock_by_line(warehouse: Warehouse) -> DataFrame:
    """Aggregate product count, remaining units and value at cost by product line and status."""
    groups = warehouse.read(star.FACT_STOCK_HEALTH).groupBy("product_line", "status")
    return groups.agg(
        count("*").alias("product_count"),
        F.sum("remaining_stock").alias("remaining_units"),
        total("remaining_value").alias("remaining_value"),
    )


def find_stock_threshold_dates(warehouse: Warehouse) -> DataFrame:
    """Find the first date each stocked product's closing stock reached each status or worse.

    Later product returns don't reset a date. The running sum is over daily totals, so window
    partitions hold at most one row per day, even for best sellers.
    """
    stocked_products = warehouse.products().filter(col("quantity_in_stock") > 0)
    daily_sales = sum_by(
        warehouse.lines(), ["product_key", "date_key"], ["quantity_ordered"]
    )
    cumulative_sold = F.sum("quantity_ordered").over(
        Window.partitionBy("product_key").orderBy("date_key")
    )
    history = stocked_products.join(
        daily_sales.withColumn("sold", cumulative_sold), "product_key", "left"
    )
    status = stock_status(col("quantity_in_stock") - col("sold"), "quantity_in_stock")

    def get_first_date(*statuses: str) -> Column:
        return F.min(when(status.isin(*statuses), col("date_key")))

    return history.groupBy("product_key").agg(
        get_first_date(WATCH_OUT, LOW_STOCK, OUT_OF_STOCK).alias("watch_date"),
        get_first_date(LOW_STOCK, OUT_OF_STOCK).alias("low_date"),
        get_first_date(OUT_OF_STOCK).alias("out_date"),
    )


def compute_stock_cover(warehouse: Warehouse, horizon_days: int = 90) -> DataFrame:
    """Compute each product's days of cover and reorder quantity from recent demand.

    Demand is measured over the ``horizon_days`` ending at the latest sale, net of returns.
    ``reorder_units`` covers any oversold units plus another ``horizon_days`` of demand.
    ``days_of_cover`` is null without recent demand. Stock status alone ignores sales velocity:
    a best seller with a healthy status may have only a week of cover.
    """
    daily_sales = materialize(
        sum_by(warehouse.lines(), ["product_key", "date_key"], ["quantity_ordered"])
    )
    daily_sales = daily_sales.withColumn(
        "age", datediff(daily_sales.select(F.max("date_key")).scalar(), "date_key")
    )
    demand = daily_sales.groupBy("product_key").agg(
        F.sum("quantity_ordered").alias("sold"),
        F.sum(when(col("age") < horizon_days, col("quantity_ordered"))).alias("recent"),
    )
    remaining_stock = col("quantity_in_stock") - zero_if_null("sold")
    recent_units = zero_if_null("recent")
    on_hand = greatest(remaining_stock, lit(0))
    expected_demand = greatest(recent_units, lit(0))
    inventory = warehouse.products().join(demand, "product_key", "left")
    return inventory.select(
        "product_key",
        remaining_stock.alias("remaining_stock"),
        recent_units.alias("recent_units"),
        safe_divide(on_hand * horizon_days, expected_demand).alias("days_of_cover"),
        greatest(expected_demand - remaining_stock, lit(0)).alias("reorder_units"),
    )


def compute_revenue_concentration(warehouse: Warehouse) -> DataFrame:
    """Rank all sold products by descending revenue, with cumulative revenue and share."""
    totals = warehouse.totals(star.FACT_PRODUCT_SALES, ["product_key"])
    revenue = col("total_revenue").cast(TOTAL).alias("revenue")
    products = materialize(totals.select("product_key", revenue))
    sort_keys = [desc("revenue"), "product_key"]
    ranked = add_running_totals(
        products, sort_keys, place=lit(1), running_revenue="revenue"
    )
    grand_total = products.select(F.sum("revenue")).scalar()
    return ranked.withColumn(
        "running_share", safe_divide("running_revenue", grand_total)
    )


def find_frequent_product_pairs(warehouse: Warehouse, min_orders: int = 5) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    baskets = Baskets(
        warehouse.lines().select("order_number", "product_key").toDF("basket", "item")
    )
    pair_cols = ["product_a", "product_b"]
    frequent_pairs = pairs = baskets.frequent_pairs(min_orders).toDF(
        *pair_cols, "orders_together"
    )
    for side in "ab":
        order_counts = baskets.item_counts().toDF(f"product_{side}", f"orders_{side}")
        pairs = look_up(
            pairs, order_counts, f"product_{side}", pair_cols, usage=frequent_pairs
        )
    lift_numerator = col("orders_together").cast("double") * baskets.count()
    lift = lift_numerator / (col("orders_a").cast("double") * col("orders_b"))
    return pairs.select(
        "product_a",
        "product_b",
        "orders_together",
        "orders_a",
        "orders_b",
        lift.alias("lift"),
    )
