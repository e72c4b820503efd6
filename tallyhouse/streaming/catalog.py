"""Registry of streaming jobs, which read from an inbox with one directory per table."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from tallyhouse.model.operational import (
    ORDER_CHANGES,
    ORDER_HEADERS,
    ORDERDETAILS,
    PAYMENTS,
)
from tallyhouse.model.table import Table
from tallyhouse.sources.tables import Tables
from tallyhouse.streaming import changes, dimensions, facts, payments
from tallyhouse.streaming.runner import StreamJob, read_inbox


class StreamJobSpec(NamedTuple):
    """A job's factory, its streaming input tables, and whether it also reads static tables."""

    build: Callable[..., StreamJob]
    streamed: Sequence[Table]
    looks_up: bool = False


STREAMS = {
    "calendar": StreamJobSpec(dimensions.calendar, [ORDER_HEADERS, PAYMENTS]),
    "order_lines": StreamJobSpec(dimensions.order_lines, [ORDERDETAILS], looks_up=True),
    "productline_sales": StreamJobSpec(
        facts.productline_sales, [ORDERDETAILS], looks_up=True
    ),
    "office_sales": StreamJobSpec(facts.office_sales, [ORDERDETAILS], looks_up=True),
    "stock_health": StreamJobSpec(facts.stock_health, [ORDERDETAILS], looks_up=True),
    "top_cities": StreamJobSpec(facts.top_cities, [ORDER_HEADERS], looks_up=True),
    "order_states": StreamJobSpec(changes.order_states, [ORDER_CHANGES]),
    "change_hours": StreamJobSpec(changes.change_hours, [ORDER_CHANGES]),
    "payment_matching": StreamJobSpec(
        payments.payment_matching, [ORDER_HEADERS, PAYMENTS]
    ),
}


def create_stream_job(
    name: str,
    inbox_dir: str,
    static_source: Tables,
    max_bytes_per_trigger: int | None = None,
) -> StreamJob:
    """Create the job ``name``, reading each streaming input from ``<inbox_dir>/<table>``."""
    build_job, input_tables, needs_static_source = STREAMS[name]
    streams = [
        read_inbox(
            static_source.spark,
            table,
            f"{inbox_dir}/{table.name}",
            max_bytes_per_trigger,
        )
        for table in input_tables
    ]
    return (
        build_job(*streams, static_source)
        if needs_static_source
        else build_job(*streams)
    )
