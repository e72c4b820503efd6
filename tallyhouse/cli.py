"""Run the warehouse's jobs from a shell or a scheduler."""

import sys
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import catalog
from tallyhouse.functions.calendar import ANNUAL, VIEWS
from tallyhouse.jobs import bulk_load, merge, provision, transfer
from tallyhouse.jobs.refresh import Refresh, refresh_strictly
from tallyhouse.model import operational
from tallyhouse.model.star import WAREHOUSE_TABLES
from tallyhouse.operators.counting import count_rows_per_table
from tallyhouse.plans.warehouse import StoredWarehouse
from tallyhouse.reports.adhoc import query_warehouse
from tallyhouse.reports.dashboard import write_dashboard
from tallyhouse.reports.request import ALL_COUNTRIES, Request
from tallyhouse.session import build_session
from tallyhouse.sources.jdbc import DEFAULT_NUM_PARTITIONS, JdbcDatabase
from tallyhouse.sources.locations import open_source
from tallyhouse.sources.scratch import temporary_tables
from tallyhouse.sources.store import Snapshot, Store
from tallyhouse.sources.tables import Tables
from tallyhouse.streaming.catalog import STREAMS, create_stream_job

# The exit status of a strict refresh that found bad rows; 1 is a crash and 2 a usage error.
EXIT_REJECTED = 3

_LOCATION_HELP = {
    "source": "a folder of Parquet tables, csv:FOLDER, a jdbc: address, or a stored database",
    "database": "where the database is",
    "warehouse": "the warehouse's folder",
    "store": "the folder of a database or warehouse",
    "inbox": "a folder with a subfolder of arriving Parquet files per table",
    "output": "a new folder for the result",
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Runs one command and returns its exit status."""
    options = _build_parser().parse_args(arguments)
    with temporary_tables():
        return options.run(build_session(), options) or 0


def setup_source(spark: SparkSession, options: Namespace) -> None:
    """Recreate the operational database and load an extract into it."""
    extract = _open_source_tables(spark, options)
    _show_row_counts(
        provision.create_source_database(Store(spark, options.database), extract)
    )


def load_staged(spark: SparkSession, options: Namespace) -> None:
    """Insert the source's staged_rows into the operational database."""
    staged = _open_source_tables(spark, options).read(operational.STAGED_ROWS)
    with Store(spark, options.database).change() as draft:
        outcomes = bulk_load.load_batch(draft, staged).groupBy("outcome").count()
        outcomes.orderBy("outcome").show()


def create_warehouse(spark: SparkSession, options: Namespace) -> None:
    """Drop the warehouse's tables and recreate them empty."""
    _show_row_counts(provision.create_warehouse(Store(spark, options.warehouse)))


def refresh(spark: SparkSession, options: Namespace) -> int:
    """Rebuild the warehouse from the source."""
    source = _open_source_tables(spark, options)
    store = Store(spark, options.warehouse)
    if options.strict:
        published, counts = refresh_strictly(source, store)
        counts.show()
        return 0 if published else EXIT_REJECTED
    _show_row_counts(Refresh(source, store, options.run_id).finish())
    return 0


def refresh_database(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the warehouse, and deliver it to the SQL database at a JDBC address."""
    source = _open_source_tables(spark, options)
    store = Store(spark, options.warehouse)
    _show_row_counts(
        transfer.refresh_database(source, _open_target_database(spark, options), store)
    )


def merge_orders(spark: SparkSession, options: Namespace) -> None:
    """Merge the source's order_changes into the warehouse."""
    source = _open_source_tables(spark, options)
    store = Store(spark, options.warehouse)
    merge.merge_orders(store, source.read(operational.ORDER_CHANGES))


def merge_customers(spark: SparkSession, options: Namespace) -> None:
    """Merge the source's customer_changes into the warehouse."""
    source = _open_source_tables(spark, options)
    store = Store(spark, options.warehouse)
    log = source.read(operational.CUSTOMER_CHANGES)
    employees = source.read(operational.EMPLOYEES)
    merge.merge_customers(store, log, employees)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Apply the files that arrive under INBOX/<table> to the warehouse."""
    at_rest = _open_source_tables(spark, options)
    job = create_stream_job(
        options.name, options.inbox, at_rest, options.bytes_per_batch
    )
    job.start(Store(spark, options.warehouse), options.interval).awaitTermination()


def dashboard(spark: SparkSession, options: Namespace) -> None:
    """Write all reports for one request as JSON."""
    settings = {
        "view": options.view,
        "country": options.country,
        "loose_text": options.loose_text,
    }
    if options.period:
        request = Request.for_period(
            int(options.period[0]), options.period[1], **settings
        )
    else:
        request = Request(
            date_from=options.dates[0], date_to=options.dates[1], **settings
        )
    write_dashboard(
        StoredWarehouse.at(spark, options.warehouse), options.output, request
    )


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL statement over the warehouse tables."""
    warehouse = StoredWarehouse.at(spark, options.warehouse)
    _write_or_show(
        query_warehouse(warehouse, options.statement, dict(options.bind)),
        options.output,
    )


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made report, check, audit, analysis or model on the source."""
    _write_or_show(
        catalog.get_all_queries()[options.name](spark, options.source), options.output
    )


def export(spark: SparkSession, options: Namespace) -> None:
    """Copy warehouse tables into the SQL database at a JDBC address."""
    tables = [table for table in WAREHOUSE_TABLES if table.name in options.table]
    stored = Store(spark, options.warehouse).current()
    transfer.export(stored, _open_target_database(spark, options), *tables)


def unused_folders(spark: SparkSession, options: Namespace) -> None:
    """List the folders of a database or warehouse that its current version doesn't use."""
    sys.stdout.writelines(
        f"{url}\n" for url in Store(spark, options.store).unused_folders()
    )


def _open_source_tables(spark: SparkSession, options: Namespace) -> Tables:
    return open_source(
        spark,
        options.source,
        slices=options.slices,
        options=dict(options.source_option),
        table_names=dict(options.source_table),
    )


def _open_target_database(spark: SparkSession, options: Namespace) -> JdbcDatabase:
    return JdbcDatabase(
        spark, options.database, options.slices, dict(options.database_option)
    )


def _show_row_counts(stored: Snapshot) -> None:
    counts = count_rows_per_table(
        stored.tables(), rows=stored.read, quarantined=stored.rejects
    )
    counts.orderBy("table_name").show(len(stored.tables()), truncate=False)


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    elif "place" in rows.columns:
        rows.orderBy(rows.columns[: rows.columns.index("place") + 1]).show(
            truncate=False
        )
    else:
        rows.show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def pairs(sub: ArgumentParser, flag: str, purpose: str) -> None:
        names = ("NAME", "VALUE")
        sub.add_argument(
            flag, nargs=2, metavar=names, action="append", default=[], help=purpose
        )

    def command(run: Callable, *locations: str) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        for location in locations:
            sub.add_argument(
                f"--{location}", required=True, help=_LOCATION_HELP[location]
            )
        reads_sql = "source" in locations and run is not query
        writes_sql = run in (refresh_database, export)
        if reads_sql:
            pairs(
                sub,
                "--source-table",
                "a SQL source's name for a table: order_headers orders",
            )
            pairs(sub, "--source-option", "a JDBC option of a SQL source, such as user")
        if writes_sql:
            pairs(sub, "--database-option", "a JDBC option of the database written to")
        if reads_sql or writes_sql:
            purpose = "JDBC connections per table"
            sub.add_argument(
                "--slices", type=int, default=DEFAULT_NUM_PARTITIONS, help=purpose
            )
        return sub

    command(setup_source, "source", "database")
    command(load_staged, "source", "database")
    command(create_warehouse, "warehouse")

    mode = command(refresh, "source", "warehouse").add_mutually_exclusive_group()
    mode.add_argument(
        "--run-id", help="a restart under the same id keeps the finished tables"
    )
    mode.add_argument(
        "--strict", action="store_true", help="publish nothing if any row is bad"
    )

    command(refresh_database, "source", "warehouse", "database")
    command(merge_orders, "source", "warehouse")
    command(merge_customers, "source", "warehouse")

    sub = command(stream, "inbox", "source", "warehouse")
    sub.add_argument("name", choices=STREAMS)
    sub.add_argument(
        "--interval", help="keep running, such as '1 minute'; default: catch up, stop"
    )
    sub.add_argument(
        "--bytes-per-batch", type=int, help="work off a backlog in steps of this size"
    )

    sub = command(dashboard, "warehouse", "output")
    sub.add_argument("--view", choices=VIEWS, default=ANNUAL)
    span = sub.add_mutually_exclusive_group()
    span.add_argument("--dates", nargs=2, metavar=("FROM", "TO"), default=(None, None))
    span.add_argument(
        "--period", nargs=2, metavar=("YEAR", "NAME"), help="Q1 to Q4, H1, H2 or Y"
    )
    sub.add_argument("--country", default=ALL_COUNTRIES)
    sub.add_argument(
        "--loose-text", action="store_true", help="ignore case, accents, end spaces"
    )

    to_parquet = (
        "write all rows to this new Parquet folder instead of showing the first"
    )
    sub = command(sql, "warehouse")
    sub.add_argument("statement")
    pairs(sub, "--bind", "a value for the parameter :NAME")
    sub.add_argument("--output", help=to_parquet)

    sub = command(query, "source")
    queries = catalog.get_all_queries()
    sub.epilog = "queries:\n" + "\n".join(
        f"  {n}\n      {q.__doc__}" for n, q in queries.items()
    )
    sub.formatter_class = RawDescriptionHelpFormatter
    sub.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    sub.add_argument("--output", help=to_parquet)

    sub = command(export, "warehouse", "database")
    names = [table.name for table in WAREHOUSE_TABLES]
    sub.add_argument(
        "--table", choices=names, action="append", default=[], help="default: all"
    )

    command(unused_folders, "store")
    return parser
