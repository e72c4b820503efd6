"""Ad-hoc SQL queries against the warehouse."""

from collections.abc import Mapping
from threading import Lock

from pyspark.sql import DataFrame

from tallyhouse.model.star import WAREHOUSE_TABLES
from tallyhouse.plans.warehouse import Warehouse

# Temp views are session-scoped, so a statement must be resolved before another call replaces them.
_VIEWS_LOCK = Lock()


def register_views(warehouse: Warehouse) -> None:
    """Register each of the ten warehouse tables as a temporary view of the same name."""
    for table in WAREHOUSE_TABLES:
        warehouse.read(table).createOrReplaceTempView(table.name)


def query_warehouse(
    warehouse: Warehouse, statement: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run ``statement`` with its ``:name`` markers bound to ``parameters``.

    Spark binds the values as typed literals, which prevents SQL injection through them.
    """
    with _VIEWS_LOCK:
        register_views(warehouse)
        return warehouse.spark.sql(statement, args=dict(parameters or {}))
