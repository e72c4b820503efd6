"""Load staged text rows into the operational tables, enforcing database-style constraints.

Each staged row is assigned the first outcome that applies:

``target``     the target table is unknown or doesn't accept staged rows
``shape``      column names and values don't pair up, or a name is unknown or duplicated
``value``      a value is malformed, too long or out of range for its column
``null_key``   part of the primary key is null
``orphan``     a non-null foreign key matches no parent row
``duplicate``  the key already exists in the table or was loaded by an earlier row
``loaded``     the row was inserted
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from tallyhouse.model.operational import LOAD_TIERS, STAGED_ROWS, STAGING_TARGETS
from tallyhouse.model.table import REJECTION_COLUMN, TEXT, Field, Table
from tallyhouse.operators.constraints import DUPLICATE, get_rejection_type, flag_orphans
from tallyhouse.operators.joins import prefilter_by_keys, union_all
from tallyhouse.plans.staging import cast_staged_rows
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Draft
from tallyhouse.sources.tables import OverlaySource, Tables

TARGET = "target"
LOADED = "loaded"

# Rejected rows are stored in raw form so that they can be corrected and staged again.
REFUSED_ROWS = Table("refused_rows", (*STAGED_ROWS.fields, Field("outcome", TEXT)))


def load_table(
    draft: Draft, staged_df: DataFrame, table: Table, fallback: Tables | None = None
) -> DataFrame:
    """Load the staged rows that target ``table`` and quarantine any that are rejected.

    Parent tables missing from the draft are read from ``fallback``. Returns each row's
    ``row_id``, ``outcome`` and, if it was loaded, its typed values.
    """
    outcomes_df = _insert_valid_rows(draft, staged_df, table, fallback)
    _quarantine_rejected_rows(draft, staged_df, outcomes_df)
    is_loaded = col("outcome") == LOADED
    value_cols = (when(is_loaded, col(name)).alias(name) for name in table.columns)
    return outcomes_df.select("row_id", "outcome", *value_cols)


def load_batch(
    draft: Draft, staged_df: DataFrame, fallback: Tables | None = None
) -> DataFrame:
    """Load a multi-table batch, parents first, so that a new order can reference a new customer.

    Returns ``row_id``, ``target_table`` and ``outcome`` for every staged row.
    """

    def load_target(table: Table) -> DataFrame:
        outcomes_df = _insert_valid_rows(draft, staged_df, table, fallback)
        return outcomes_df.select(
            "row_id", lit(table.name).alias("target_table"), "outcome"
        )

    is_valid_target = col("target_table").isin(
        [table.name for table in STAGING_TARGETS]
    )
    invalid_target_df = staged_df.filter(~is_valid_target.eqNullSafe(True))
    result_dfs = [
        invalid_target_df.select("row_id", "target_table", lit(TARGET).alias("outcome"))
    ]
    for tier in LOAD_TIERS:
        result_dfs += run_concurrently(
            draft.spark, load_target, (t for t in tier if t in STAGING_TARGETS)
        )
    outcomes_df = union_all(result_dfs)
    _quarantine_rejected_rows(draft, staged_df, outcomes_df)
    return outcomes_df


def _insert_valid_rows(
    draft: Draft, staged_df: DataFrame, table: Table, fallback: Tables | None
) -> DataFrame:
    """Append valid rows to ``table`` and return all its staged rows, typed, with ``outcome``."""
    parents = _resolve_tables_with_fallback(
        draft, table.foreign_keys.values(), fallback
    )
    checked_df = flag_orphans(
        cast_staged_rows(staged_df, table), table, parents, identity=["row_id"]
    )
    checked_df = materialize(
        checked_df.withColumn("fault", coalesce("fault", get_rejection_type())).drop(
            REJECTION_COLUMN
        )
    )

    # Deduplicate by keeping the first valid row per key. Aggregating and joining back on the
    # unique row_id avoids skew: a key with millions of duplicates never lands in a single task.
    valid_df = checked_df.filter(isnull("fault"))
    existing_keys_df = prefilter_by_keys(
        draft.read(table).select(*table.key), valid_df.select(*table.key)
    )
    first_per_key_df = valid_df.groupBy(*table.key).agg(F.min("row_id").alias("row_id"))
    new_keys_df = first_per_key_df.join(existing_keys_df, list(table.key), "left_anti")
    # Duplicates are usually few enough to broadcast, so typed rows aren't shuffled or rewritten.
    duplicates_df = materialize(
        valid_df.select("row_id").join(new_keys_df, "row_id", "left_anti")
    )
    outcomes_df = checked_df.join(
        duplicates_df.withColumn("lost", lit(DUPLICATE)), "row_id", "left"
    )
    outcome = coalesce("fault", "lost", lit(LOADED)).alias("outcome")
    outcomes_df = outcomes_df.select("row_id", outcome, *table.columns)

    draft.append(table, outcomes_df.filter(col("outcome") == LOADED))
    return outcomes_df


def _quarantine_rejected_rows(
    draft: Draft, staged_df: DataFrame, outcomes_df: DataFrame
) -> None:
    rejected_df = outcomes_df.filter(col("outcome") != LOADED).select(
        "row_id", "outcome"
    )
    draft.append(REFUSED_ROWS, staged_df.join(rejected_df, "row_id"))


def _resolve_tables_with_fallback(
    draft: Draft, tables: Iterable[Table], fallback: Tables | None
) -> Tables:
    return OverlaySource(
        fallback or draft, {t: draft.read(t) for t in tables if t in draft}
    )
