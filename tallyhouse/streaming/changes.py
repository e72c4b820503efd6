"""Jobs on the order CDC stream, which contains duplicate and out-of-order events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    col,
    count,
    count_if,
    floor,
    lit,
    transform,
    when,
    window,
)

from tallyhouse.functions.money import zero_if_null
from tallyhouse.jobs.writes import upsert_aggregates, get_affected_partitions
from tallyhouse.model.table import (
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    TIMESTAMP,
    TOTAL,
    Field,
    Partitioning,
    Table,
)
from tallyhouse.operators.changes import latest_changes
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Draft
from tallyhouse.streaming.runner import StreamJob

# Deleted orders are kept as tombstones, so a late-arriving older change can't reinsert them.
ORDER_STATES = Table(
    "order_states",
    (
        Field("order_number", BIGINT),
        Field("change_id", BIGINT),
        Field("changed_at", TIMESTAMP),
        Field("is_deleted", BOOLEAN),
        Field("order_date", DATE),
        Field("customer_number", BIGINT),
        Field("line_count", INT),
        Field("order_total", TOTAL),
    ),
    key=("order_number",),
    partitioning=Partitioning.by_number_block("order_number"),
)

CHANGE_HOURS = Table(
    "change_hours",
    (
        Field("hour_start", TIMESTAMP),
        Field("change_count", BIGINT),
        Field("deletions", BIGINT),
        Field("late_changes", BIGINT),
        Field("max_delay_seconds", BIGINT),
    ),
    key=("hour_start",),
)

# Duplicates can arrive at any time, so every counted change ID is retained for deduplication.
COUNTED_CHANGES = Table(
    "counted_changes",
    (Field("change_id", BIGINT),),
    key=("change_id",),
    partitioning=Partitioning.by_number_block("change_id"),
)

LATE_AFTER_SECONDS = 3600


def order_states(change_log: DataFrame) -> StreamJob:
    """Maintain the latest state of each changed order, including its line count and total."""

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        partitions = get_affected_partitions(ORDER_STATES, batch_df)
        versions = draft.read(ORDER_STATES, partitions).union(
            _to_order_states(batch_df)
        )
        draft.replace_partitions(
            ORDER_STATES, latest_changes(versions, "order_number"), partitions
        )

    return StreamJob("order_states", change_log, (ORDER_STATES,), apply_batch)


def change_hours(change_log: DataFrame) -> StreamJob:
    """Count distinct changes, deletions and late arrivals per hourly event-time window."""
    delay = (col("logged_at") - col("changed_at")).cast("decimal(20,6)")
    changes = change_log.select(
        "change_id", "changed_at", "is_deleted", delay.alias("delay")
    )

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        counted_ids = draft.read(
            COUNTED_CHANGES, get_affected_partitions(COUNTED_CHANGES, batch_df)
        )
        new_changes = materialize(
            batch_df.distinct().join(counted_ids, "change_id", "left_anti")
        )
        hourly_stats = new_changes.groupBy(
            window("changed_at", "1 hour")["start"].alias("hour_start")
        ).agg(
            count("*").alias("change_count"),
            count_if("is_deleted").alias("deletions"),
            count_if(col("delay") > LATE_AFTER_SECONDS).alias("late_changes"),
            floor(F.max("delay")).alias("max_delay_seconds"),
        )
        count_columns = ["change_count", "deletions", "late_changes"]
        upsert_aggregates(
            draft,
            CHANGE_HOURS,
            hourly_stats,
            count_columns,
            maxima=["max_delay_seconds"],
        )
        draft.append(COUNTED_CHANGES, new_changes)

    return StreamJob(
        "change_hours", changes, (CHANGE_HOURS, COUNTED_CHANGES), apply_batch
    )


def _to_order_states(changes: DataFrame) -> DataFrame:
    """Aggregate each change's order lines into a count and total, skipping incomplete lines."""
    lines = when(~col("is_deleted"), col("order_lines"))
    line_amounts = array_compact(
        transform(
            F.filter(lines, lambda line: line["product_code"].isNotNull()),
            lambda line: line["quantity_ordered"] * line["price_each"],
        )
    )
    order_total = aggregate(
        line_amounts, lit(0).cast(TOTAL), lambda acc, amount: acc + amount
    )
    measures = {
        "line_count": zero_if_null(array_size(line_amounts)),
        "order_total": zero_if_null(order_total),
    }
    return ORDER_STATES.conform(changes.withColumns(measures))
