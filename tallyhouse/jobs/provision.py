"""Provision the operational database and the warehouse from scratch."""

from collections.abc import Iterable

from tallyhouse.model.operational import LOAD_TIERS, OPERATIONAL_TABLES
from tallyhouse.model.star import WAREHOUSE_TABLES
from tallyhouse.model.table import Table
from tallyhouse.operators.constraints import flag_orphans
from tallyhouse.session import run_concurrently
from tallyhouse.sources.store import RECREATED, Draft, Snapshot, Store
from tallyhouse.sources.tables import Tables


def create_warehouse(store: Store) -> Snapshot:
    """Drop every table in ``store`` and create the ten warehouse tables, typed and empty.

    Earlier versions can no longer be opened. Data files of the dropped tables are deleted
    immediately if this run wrote them. Otherwise they are retained for in-flight readers and
    listed by ``Store.unused_folders``.
    """
    with store.change(RECREATED) as draft:
        _recreate_tables(draft, WAREHOUSE_TABLES)
    store.tidy()
    return store.current()


def create_source_database(store: Store, extract: Tables | None = None) -> Snapshot:
    """Drop every table in ``store``, create the eight operational tables and load ``extract``.

    Parent tables load first, and each child is validated against the successfully loaded parent
    rows. Rejections therefore cascade, which preserves referential integrity.
    """

    def load_table(table: Table) -> None:
        draft.replace(table, flag_orphans(extract.read(table), table, parents=draft))

    with store.change(RECREATED) as draft:
        _recreate_tables(draft, OPERATIONAL_TABLES)
        if extract:
            for tier in LOAD_TIERS:
                run_concurrently(store.spark, load_table, tier)
    store.tidy()
    return store.current()


def _recreate_tables(draft: Draft, tables: Iterable[Table]) -> None:
    draft.drop(*draft.tables())
    draft.marks.clear()
    draft.create_missing(*tables)
