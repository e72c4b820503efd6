"""Inserts, upserts and incremental aggregation. Only affected files or partitions are rewritten."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, max_by, when

from tallyhouse.model.star import FACT_ID, FACT_OFFICE_SALES, FACT_PRODUCTLINE_SALES
from tallyhouse.model.table import REJECTION_COLUMN, Table
from tallyhouse.operators.bloom import BloomFilter
from tallyhouse.operators.constraints import DUPLICATE, null_rejection_reason
from tallyhouse.operators.joins import (
    fits_broadcast,
    semi_join,
    prefilter_by_keys,
    union_all,
    anti_join,
)
from tallyhouse.operators.ranking import (
    add_row_numbers_with_count,
    add_row_numbers_by_key,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Draft

# Each small write adds a folder of small files. Partitions above this folder count are compacted.
MAX_FOLDERS = 200


def overwrite_fact(draft: Draft, fact: Table, df: DataFrame) -> None:
    """Overwrite a fact table in a single write. Daily facts get consecutive IDs starting at 1."""
    if FACT_ID not in fact.columns:
        draft.replace(fact, df)
    elif fact in (FACT_OFFICE_SALES, FACT_PRODUCTLINE_SALES):
        # A global window is safe: one row per day and office or product line at any sales volume.
        row_number = F.row_number().over(Window.orderBy(*fact.key))
        draft.replace(fact, df.withColumn(FACT_ID, row_number))
    else:
        draft.replace(fact, add_row_numbers_by_key(df, FACT_ID, fact.key))
        draft.note_highest_id(fact, draft.read(fact).count())


def insert(draft: Draft, table: Table, df: DataFrame) -> None:
    """Insert into a warehouse table, quarantining constraint violations instead of failing.

    Omitted columns take their defaults. A row is rejected if it contains a null, or if its key
    already exists in the table or is duplicated in ``df``.
    """
    draft.create_missing(table)
    df = table.conform(
        assign_fact_ids(draft, table, df) if FACT_ID in table.columns else df
    )
    rejection_reason = null_rejection_reason(table.columns)
    if table.key:
        incoming_keys_df = df.select(*table.key)
        all_keys_df = incoming_keys_df.union(
            prefilter_by_keys(draft.read(table).select(*table.key), incoming_keys_df)
        )
        duplicate_keys_df = (
            all_keys_df.groupBy(*table.key)
            .agg(F.count("*").alias("copies"))
            .filter("copies > 1")
        )
        df = df.join(materialize(duplicate_keys_df), list(table.key), "left")
        rejection_reason = coalesce(
            rejection_reason, when(isnotnull("copies"), DUPLICATE)
        )
    draft.append(table, df.withColumn(REJECTION_COLUMN, rejection_reason))


def insert_if_absent(draft: Draft, table: Table, df: DataFrame) -> None:
    """Insert the rows whose key is not yet in ``table``. Keys must be unique within ``df``."""
    draft.create_missing(table)
    draft.append(table, df.join(draft.read(table), list(table.key), "left_anti"))


def replace_matching(
    draft: Draft,
    table: Table,
    keys_df: DataFrame,
    new_df: DataFrame,
    matched_df: DataFrame | None = None,
) -> None:
    """Delete the stored and quarantined rows that match ``keys_df``, then insert ``new_df``.

    Only files containing a match are rewritten, and nearly all other rows in large files are
    copied without a shuffle or sort. Pass ``matched_df`` to reuse a precomputed result of
    ``find_matching``.
    """
    draft.create_missing(table)
    matched_df = (
        find_matching(draft, table, keys_df) if matched_df is None else matched_df
    )
    affected_files = [url for (url,) in matched_df.select("file").distinct().collect()]
    get_bloom_filter = cache(lambda: BloomFilter(keys_df))

    def split_candidates(existing_df: DataFrame) -> tuple[DataFrame | None, DataFrame]:
        return (
            (None, existing_df)
            if fits_broadcast(existing_df)
            else get_bloom_filter().divide(existing_df)
        )

    def replace_rows(existing_df: DataFrame) -> DataFrame:
        return union_all([anti_join(existing_df, keys_df), new_df])

    draft.edit_files(table, affected_files, split_candidates, replace_rows)
    compact(draft, table, MAX_FOLDERS)


def find_matching(draft: Draft, table: Table, keys_df: DataFrame) -> DataFrame:
    """Return the stored and quarantined rows that match ``keys_df``, with their ``file`` path."""

    def add_file_path(df: DataFrame) -> DataFrame:
        path = col("_metadata.file_path") if df.inputFiles() else lit("")
        return df.withColumn("file", path)

    existing_dfs = (
        draft.read(table, get_affected_partitions(table, keys_df)),
        draft.rejects(table),
    )
    return semi_join(union_all(map(add_file_path, existing_dfs)), keys_df)


def upsert_aggregates(
    draft: Draft,
    table: Table,
    updates_df: DataFrame,
    sums: Sequence[str],
    maxima: Sequence[str] = (),
) -> None:
    """Upsert ``updates_df``, aggregating it into existing rows by key and inserting new keys.

    Updated rows keep their ``fact_id``. Columns listed in neither ``sums`` nor ``maxima`` take the
    incoming value.
    """
    draft.create_missing(table)
    has_fact_id = FACT_ID in table.columns
    updates_df = (
        assign_fact_ids(draft, table, updates_df)
        if has_fact_id
        else materialize(updates_df)
    )
    partitions = get_affected_partitions(table, updates_df)
    existing_df = draft.read(table, partitions).withColumn("is_new", lit(False))
    combined_df = existing_df.unionByName(
        table.conform(updates_df).withColumn("is_new", lit(True))
    )

    agg_exprs = {
        name: max_by(name, "is_new") for name in table.columns if name not in table.key
    }
    agg_exprs |= {name: F.sum(name) for name in sums} | {
        name: F.max(name) for name in maxima
    }
    agg_exprs |= {FACT_ID: F.min(FACT_ID)} if has_fact_id else {}
    merged_df = combined_df.groupBy(*table.key).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    draft.replace_partitions(table, merged_df, partitions)


def compact(draft: Draft, table: Table, max_folders: int) -> None:
    """Compact the partitions that appends have split into more than ``max_folders`` folders."""
    fragmented = {
        part
        for part, count in draft.folder_counts(table).items()
        if count > max_folders
    }
    if fragmented:
        draft.replace_partitions(table, draft.read(table, fragmented), fragmented)


def assign_fact_ids(draft: Draft, fact: Table, df: DataFrame) -> DataFrame:
    """Materialize ``df`` with new ``fact_id`` values above the current maximum in ``fact``."""
    max_id = draft.files[fact.name].highest_id
    if max_id is None:
        max_id = draft.read(fact).agg(F.max(FACT_ID)).first()[0] or 0
    numbered_df, row_count = add_row_numbers_with_count(
        df.drop(FACT_ID), FACT_ID, start=max_id + 1
    )
    draft.note_highest_id(fact, max_id + row_count)
    return numbered_df


def get_affected_partitions(table: Table, df: DataFrame) -> set[int] | None:
    """Return the table partitions ``df`` touches, or None (all) if they can't be determined."""
    if not table.partitioning or table.partitioning.column not in df.columns:
        return None
    return {
        value for (value,) in df.select(table.partitioning.value()).distinct().collect()
    }
