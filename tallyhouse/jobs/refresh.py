"""Full refresh: load five dimensions from the operational tables, then build five fact tables."""

from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.jobs.writes import insert_if_absent, overwrite_fact
from tallyhouse.model import star
from tallyhouse.model.table import Table
from tallyhouse.operators.constraints import NO_ORDER, get_rejection_type
from tallyhouse.operators.counting import count_rows_per_table
from tallyhouse.plans import dimensions, facts
from tallyhouse.session import run_concurrently
from tallyhouse.sources.locations import open_source
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Draft, Snapshot, Store
from tallyhouse.sources.tables import Tables

# Store marker that records the version of the latest full refresh.
REFRESHED = "refreshed"


def load_dimension(draft: Draft, source: Tables, dimension: Table) -> None:
    """Overwrite a dimension and its quarantine, or insert missing dates for the date dimension."""
    if dimension is star.DIM_DATE:
        insert_if_absent(draft, dimension, dimensions.candidates(source, dimension))
    else:
        draft.replace(dimension, dimensions.validate_dimension_rows(source, dimension))


class Refresh:
    """A warehouse refresh run. Readers see no changes until ``finish`` publishes them atomically.

    With a ``run_id``, each table is checkpointed once written. If the run is interrupted, a new
    refresh with the same ID reuses the completed tables and writes the rest, unless another
    version has been published in the meantime.
    """

    def __init__(self, source: Tables, store: Store, run_id: str | None = None):
        self.source = source
        self.draft = store.draft(run_id)

    def load(self, *tables: Table) -> None:
        """Load any of ``tables`` that aren't complete yet: dimensions first, then facts."""
        pending = [table for table in tables if table.name not in self.draft.kept]
        for phase in ([(table,) for table in star.DIMENSIONS], facts.BUILD_SEQUENCES):
            sequences = (
                [table for table in sequence if table in pending] for sequence in phase
            )
            run_concurrently(
                self.draft.spark, self._load_in_turn, filter(None, sequences)
            )

    def finish(self) -> Snapshot:
        self.load(*star.DIMENSIONS)
        steps = (partial(self.load, *star.FACTS), self._note_sales_span)
        run_concurrently(self.draft.spark, lambda step: step(), steps)
        self.draft.drop(star.APPLIED_ORDER_CHANGES, star.APPLIED_CUSTOMER_CHANGES)
        return self.draft.publish(mark=REFRESHED)

    def _note_sales_span(self) -> None:
        self.draft.note_span(
            star.DIM_ORDER_DETAILS, self.draft.date_span(star.DIM_ORDER_DETAILS)
        )

    def _load_in_turn(self, tables: Iterable[Table]) -> None:
        for table in tables:
            if table in star.DIMENSIONS:
                load_dimension(self.draft, self.source, table)
            else:
                overwrite_fact(self.draft, table, self._rows_of(table))
            self.draft.keep(table)

    def _rows_of(self, fact: Table) -> DataFrame:
        daily_sales = star.FACT_PRODUCT_SALES
        if fact is star.FACT_STOCK_HEALTH and daily_sales.name in self.draft.kept:
            # Reuse this run's daily aggregates, where each product is in one file per year. Its
            # order lines span all files, so every task would shuffle its own partial sum.
            return facts.stock_health(
                self.draft.read(star.DIM_PRODUCT), self.draft.read(daily_sales)
            )
        return facts.build_fact_from_warehouse(self.draft, fact)


def refresh(
    spark: SparkSession, source: str, warehouse: str, run_id: str | None = None
) -> Snapshot:
    """Run a full refresh from the ``source`` location into the ``warehouse`` location.

    Dimension rows with nulls, oversized strings or duplicate keys are quarantined. The warehouse
    keeps current state only (SCD Type 1), so all history is attributed to each customer's current
    city and office.
    """
    return Refresh(open_source(spark, source), Store(spark, warehouse), run_id).finish()


class StrictRefreshResult(NamedTuple):
    """``counts`` holds table_name, candidate_rows and bad_rows for each reloaded dimension."""

    published: bool
    counts: DataFrame


def refresh_strictly(source: Tables, store: Store) -> StrictRefreshResult:
    """Refresh only if no dimension row has a null, an oversized string or a duplicate key.

    Otherwise the warehouse is left unchanged. Validation runs on the unpublished dimensions, so
    the source is read once and can't change between validation and load.
    """
    run = Refresh(source, store)
    run.load(*star.RELOADED_DIMENSIONS)

    def get_bad_rows(table: Table) -> DataFrame:
        return run.draft.rejects(table).filter(get_rejection_type() != NO_ORDER)

    counts_df = count_rows_per_table(
        star.RELOADED_DIMENSIONS, good_rows=run.draft.read, bad_rows=get_bad_rows
    )
    candidate_rows = (col("good_rows") + col("bad_rows")).alias("candidate_rows")
    counts_df = materialize(counts_df.select("table_name", candidate_rows, "bad_rows"))
    is_valid = counts_df.filter(col("bad_rows") > 0).isEmpty()
    if is_valid:
        run.finish()
    else:
        run.draft.discard()
    return StrictRefreshResult(is_valid, counts_df)
