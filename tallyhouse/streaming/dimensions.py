"""Streaming loads for the date and order line dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnull, lit, unix_date

from tallyhouse.jobs.writes import insert_if_absent
from tallyhouse.model.operational import ORDER_HEADERS, ORDERDETAILS
from tallyhouse.model.star import DIM_DATE, DIM_ORDER_DETAILS
from tallyhouse.model.table import REJECTION_COLUMN
from tallyhouse.operators.constraints import get_rejection_type
from tallyhouse.operators.joins import union_all, filter_by_key_ranges
from tallyhouse.plans import dimensions
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Draft, Snapshot
from tallyhouse.sources.tables import OverlaySource, Tables
from tallyhouse.streaming.runner import StreamJob


def calendar(orders: DataFrame, payments: DataFrame) -> StreamJob:
    """Insert new dates from either stream into the date dimension."""

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        insert_if_absent(draft, DIM_DATE, dimensions.calendar(batch_df))

    dates = dimensions.get_business_dates(orders, payments)
    return StreamJob("calendar", dates, (DIM_DATE,), apply_batch)


def order_lines(lines: DataFrame, static_source: Tables) -> StreamJob:
    """Enrich incoming lines with the order's customer and date, then append or quarantine them."""
    table = DIM_ORDER_DETAILS

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        date_span = draft.date_span(table)
        enriched_lines = materialize(
            dimensions.validate_dimension_rows(
                overlay_order_lines(static_source, batch_df), table
            )
        )
        draft.append(table, enriched_lines)
        epoch_days = (
            enriched_lines.filter(isnull(REJECTION_COLUMN))
            .select(unix_date("date_key"))
            .distinct()
        )
        draft.note_span(table, date_span + [day for (day,) in epoch_days.collect()])

    return StreamJob("order_lines", lines, (table,), apply_batch)


def overlay_order_lines(static_source: Tables, lines: DataFrame) -> Tables:
    """Override the source's order lines with a batch, and filter orders to its key ranges."""
    orders = filter_by_key_ranges(
        static_source.read(ORDER_HEADERS), lines.select("order_number")
    )
    return OverlaySource(static_source, {ORDERDETAILS: lines, ORDER_HEADERS: orders})


def get_line_statuses(snapshot: Snapshot) -> DataFrame:
    """Return every received line with its outcome: ``loaded``, ``no_order`` or ``null_value``."""
    lines = union_all(
        [snapshot.read(DIM_ORDER_DETAILS), snapshot.rejects(DIM_ORDER_DETAILS)]
    )
    return lines.select(
        "order_number",
        "product_key",
        "customer_key",
        "date_key",
        "quantity_ordered",
        "price_each",
        coalesce(get_rejection_type(), lit("loaded")).alias("outcome"),
    )
