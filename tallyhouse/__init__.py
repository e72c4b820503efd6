"""Tallyhouse: a sales and inventory warehouse on Apache Spark."""

from tallyhouse.jobs.provision import create_source_database, create_warehouse
from tallyhouse.jobs.refresh import Refresh, refresh, refresh_strictly
from tallyhouse.plans.warehouse import LiveWarehouse, StoredWarehouse, Warehouse
from tallyhouse.reports.adhoc import query_warehouse
from tallyhouse.reports.dashboard import dashboard, write_dashboard
from tallyhouse.reports.request import Request
from tallyhouse.session import build_session
from tallyhouse.sources.locations import open_source

__all__ = [
    "LiveWarehouse",
    "Refresh",
    "Request",
    "StoredWarehouse",
    "Warehouse",
    "build_session",
    "create_source_database",
    "create_warehouse",
    "dashboard",
    "open_source",
    "query_warehouse",
    "refresh",
    "refresh_strictly",
    "write_dashboard",
]
