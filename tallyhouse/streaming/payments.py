"""Match a stream of payments to a stream of orders.

Spark's stream-stream outer join requires a watermark and would emit an unpaid order only after the
watermark had passed. This job writes each order as soon as it arrives, and buffers payments that
arrive before their order in a separate table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, isnotnull, lit

from tallyhouse.functions.money import zero_if_null
from tallyhouse.functions.text import extract_order_number
from tallyhouse.jobs.writes import get_affected_partitions
from tallyhouse.model.table import BIGINT, DATE, TOTAL, Field, Partitioning, Table
from tallyhouse.operators.constraints import drop_null_rows
from tallyhouse.operators.joins import sum_by, union_all
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Draft
from tallyhouse.streaming.runner import StreamJob

_ORDER_PARTITIONING = Partitioning.by_number_block("order_number")
_ORDER_NUMBER = Field("order_number", BIGINT)
_PAYMENT_FIELDS = (Field("payment_count", BIGINT), Field("paid_total", TOTAL))
_MEASURES = [field.name for field in _PAYMENT_FIELDS]

ORDER_PAYMENTS = Table(
    "order_payments",
    (
        _ORDER_NUMBER,
        Field("order_date", DATE),
        *_PAYMENT_FIELDS,
        Field("first_payment_date", DATE),
    ),
    key=("order_number",),
    partitioning=_ORDER_PARTITIONING,
)
WAITING_PAYMENTS = Table(
    "waiting_payments",
    (_ORDER_NUMBER, Field("payment_date", DATE), *_PAYMENT_FIELDS),
    key=("order_number", "payment_date"),
    partitioning=_ORDER_PARTITIONING,
)


def payment_matching(
    orders: DataFrame, payments: DataFrame, window_days: int = 30
) -> StreamJob:
    """Maintain each dated order's totals for payments within ``window_days`` of the order date."""
    keyed_payments = payments.select(
        extract_order_number("check_number").alias("order_number"),
        "payment_date",
        lit(1).alias("payment_count"),
        zero_if_null("amount").alias("paid_total"),
    )
    events = union_all(
        [
            drop_null_rows(orders.select("order_number", "order_date")),
            drop_null_rows(keyed_payments),
        ]
    )

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        partitions = get_affected_partitions(ORDER_PAYMENTS, batch_df)
        has_order_date = isnotnull("order_date")
        known_orders = union_all(
            [draft.read(ORDER_PAYMENTS, partitions), batch_df.filter(has_order_date)]
        )
        pending_payments = union_all(
            [draft.read(WAITING_PAYMENTS, partitions), batch_df.filter(~has_order_date)]
        )
        pending_payments = sum_by(pending_payments, WAITING_PAYMENTS.key, _MEASURES)
        order_dates = known_orders.select("order_number", "order_date")
        pending_payments = materialize(
            pending_payments.join(order_dates, "order_number", "left")
        )

        on_time_payments = pending_payments.filter(
            datediff("payment_date", "order_date").between(0, window_days)
        )
        on_time_payments = on_time_payments.withColumnRenamed(
            "payment_date", "first_payment_date"
        )
        totals = union_all([known_orders, on_time_payments]).groupBy(
            "order_number", "order_date"
        )
        totals = totals.agg(
            *(zero_if_null(F.sum(measure)).alias(measure) for measure in _MEASURES),
            F.min("first_payment_date").alias("first_payment_date"),
        )
        draft.replace_partitions(ORDER_PAYMENTS, totals, partitions)
        draft.replace_partitions(
            WAITING_PAYMENTS, pending_payments.filter(~has_order_date), partitions
        )

    return StreamJob(
        "payment_matching", events, (ORDER_PAYMENTS, WAITING_PAYMENTS), apply_batch
    )
