"""Incremental updates to fact tables and rankings from streams of new order lines or orders.

Each micro-batch is overlaid on ``static_source`` to compute its facts, which are merged into the
stored tables. The batch's order numbers are pushed down into every scan of orders or order lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, every, isnotnull, lit

from tallyhouse.functions.calendar import QUARTERLY, period_label
from tallyhouse.functions.stock import HEALTHY
from tallyhouse.jobs.merge import DELETE, update_stock
from tallyhouse.jobs.refresh import REFRESHED
from tallyhouse.jobs.writes import (
    upsert_aggregates,
    get_affected_partitions,
    replace_matching,
)
from tallyhouse.model import star
from tallyhouse.model.operational import ORDER_HEADERS, ORDERDETAILS
from tallyhouse.model.table import (
    BIGINT,
    DATE,
    INT,
    TEXT,
    TOTAL,
    Field,
    Partitioning,
    Table,
)
from tallyhouse.operators.joins import (
    semi_join,
    prefilter_by_keys,
    sum_by_attributes,
    union_all,
    filter_by_key_ranges,
)
from tallyhouse.operators.ranking import get_top_n
from tallyhouse.plans import facts
from tallyhouse.plans.warehouse import LiveWarehouse, StoredWarehouse, Warehouse
from tallyhouse.reports.sections import CITY_SALES
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Draft
from tallyhouse.sources.tables import OverlaySource, Tables
from tallyhouse.streaming.dimensions import overlay_order_lines
from tallyhouse.streaming.runner import StreamJob

# Orders already counted in the office sales fact, with one row per batch containing their lines.
COUNTED_ORDERS = Table(
    "counted_orders",
    (
        Field("order_number", BIGINT),
        Field("customer_key", BIGINT),
        Field("date_key", DATE),
    ),
    partitioning=Partitioning.by_year("date_key"),
)

STOCK_ALERTS = Table(
    "stock_alerts",
    (
        Field("product_key", TEXT),
        Field("total_ordered", BIGINT),
        Field("remaining_stock", BIGINT),
        Field("status", TEXT),
    ),
    key=("product_key",),
)

# Retain all city-quarter totals, because returns can move a lower-ranked one back into the top N.
CITY_QUARTERS = Table(
    "city_quarters",
    (
        Field("city", TEXT),
        Field("country", TEXT),
        Field("period", TEXT),
        Field("revenue", TOTAL),
        Field("orders", BIGINT),
    ),
    key=("city", "country", "period"),
)
TOP_CITIES = Table(
    "top_cities", (Field("place", INT), *CITY_QUARTERS.fields), key=("place",)
)


def productline_sales(lines: DataFrame, static_source: Tables) -> StreamJob:
    """Aggregate incoming lines into the daily product-line fact, however late they arrive."""
    fact = star.FACT_PRODUCTLINE_SALES

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        deltas = _build_batch_warehouse(static_source, batch_df).read(fact)
        upsert_aggregates(draft, fact, deltas, star.get_measure_columns(fact))

    return StreamJob("productline_sales", lines, (fact,), apply_batch)


def office_sales(lines: DataFrame, static_source: Tables) -> StreamJob:
    """Aggregate incoming lines into the daily office sales fact.

    An order's lines can span batches, so counted orders are tracked to avoid double counting. Each
    order is counted once, and each customer once per day.
    """
    fact = star.FACT_OFFICE_SALES
    measures = star.get_measure_columns(fact)

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        batch_warehouse = _build_batch_warehouse(static_source, batch_df)
        orders = materialize(batch_warehouse.orders())
        counted_orders = draft.read(
            COUNTED_ORDERS, get_affected_partitions(COUNTED_ORDERS, orders)
        )
        customer_deltas = _compute_customer_day_deltas(orders, counted_orders)
        office_deltas = sum_by_attributes(
            customer_deltas,
            batch_warehouse.serving_offices(),
            "customer_key",
            star.get_attribute_columns(fact),
            measures,
        )
        upsert_aggregates(draft, fact, office_deltas, measures)
        draft.append(COUNTED_ORDERS, orders)

    def seed_state(draft: Draft) -> None:
        # Lines that another stream has appended since the refresh are not in the fact table yet.
        refresh_snapshot = draft.store.as_of(draft.marks.get(REFRESHED, 0))
        if star.DIM_ORDER_DETAILS in refresh_snapshot:
            loaded_orders = refresh_snapshot.read(star.DIM_ORDER_DETAILS).select(
                *COUNTED_ORDERS.columns
            )
            draft.replace(COUNTED_ORDERS, loaded_orders.distinct())

    return StreamJob(
        "office_sales", lines, (fact, COUNTED_ORDERS), apply_batch, seed_state
    )


def stock_health(lines: DataFrame, static_source: Tables) -> StreamJob:
    """Apply incoming sales and returns to the stock fact, and maintain alerts for unhealthy stock.

    Each batch rewrites only the files that contain its products.
    """
    fact = star.FACT_STOCK_HEALTH
    is_alert = col("status") != HEALTHY

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        batch_warehouse = _build_batch_warehouse(static_source, batch_df)
        changes = update_stock(
            draft,
            batch_warehouse.products(),
            facts.compute_line_sales(batch_warehouse.lines()),
        )
        alerts = changes.filter(is_alert & (col("action") != DELETE))
        replace_matching(draft, STOCK_ALERTS, changes.select(*fact.key), alerts)

    def seed_state(draft: Draft) -> None:
        sales_to_date = draft.read(fact).select(
            "product_key", col("total_ordered").alias("units_sold")
        )
        draft.replace(
            fact,
            facts.stock_health(LiveWarehouse(static_source).products(), sales_to_date),
        )
        draft.replace(STOCK_ALERTS, draft.read(fact).filter(is_alert))

    return StreamJob(
        "stock_health", lines, (fact, STOCK_ALERTS), apply_batch, seed_state
    )


def top_cities(orders: DataFrame, static_source: Tables) -> StreamJob:
    """Publish the dashboard's top city-quarters by revenue after each batch of new orders."""

    def update_ranking(draft: Draft, warehouse: Warehouse) -> None:
        period = period_label("date_key", QUARTERLY)
        totals = warehouse.totals(CITY_SALES.fact, CITY_SALES.keys, period=period)
        measures = CITY_SALES.measures
        upsert_aggregates(
            draft, CITY_QUARTERS, totals.withColumns(measures), list(measures)
        )
        sort_order = [desc("revenue"), *CITY_QUARTERS.key]
        draft.replace(
            TOP_CITIES,
            get_top_n(draft.read(CITY_QUARTERS), CITY_SALES.limit, sort_order),
        )

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        order_keys = batch_df.select("order_number")
        lines = prefilter_by_keys(
            filter_by_key_ranges(static_source.read(ORDERDETAILS), order_keys),
            order_keys,
        )
        update_ranking(
            draft,
            LiveWarehouse(
                OverlaySource(
                    static_source, {ORDER_HEADERS: batch_df, ORDERDETAILS: lines}
                )
            ),
        )

    def seed_state(draft: Draft) -> None:
        if CITY_SALES.fact in draft:
            draft.drop(CITY_QUARTERS)
            update_ranking(draft, StoredWarehouse(draft))

    return StreamJob(
        "top_cities", orders, (CITY_QUARTERS, TOP_CITIES), apply_batch, seed_state
    )


def _build_batch_warehouse(static_source: Tables, lines: DataFrame) -> Warehouse:
    return LiveWarehouse(overlay_order_lines(static_source, lines))


def _compute_customer_day_deltas(
    orders: DataFrame, counted_orders: DataFrame
) -> DataFrame:
    """Compute revenue, order count and customer count deltas per customer and day."""
    group_keys = ["date_key", "customer_key"]
    counted_orders = semi_join(counted_orders, orders.select(*group_keys)).withColumn(
        "is_new", lit(False)
    )
    all_orders = union_all([counted_orders, orders.withColumn("is_new", lit(True))])
    revenue = F.sum("total_revenue").alias("total_revenue")
    per_order = all_orders.groupBy(*group_keys, "order_number").agg(
        revenue, every("is_new").alias("is_new")
    )
    per_customer_day = per_order.groupBy(*group_keys).agg(
        revenue,
        count_if("is_new").alias("order_count"),
        every("is_new").cast("int").alias("customer_count"),
    )
    return per_customer_day.filter(isnotnull("total_revenue"))
