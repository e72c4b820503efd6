"""Warehouse read interface for reports and analyses, backed by stored tables or source queries."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, lit

from tallyhouse.functions.calendar import DateRange, coarsen_date
from tallyhouse.model import operational, star
from tallyhouse.model.table import Table
from tallyhouse.operators.constraints import drop_null_rows
from tallyhouse.operators.joins import look_up, sum_by, sum_sparse
from tallyhouse.plans import dimensions, facts
from tallyhouse.session import run_concurrently
from tallyhouse.sources.locations import open_source
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Snapshot, Store
from tallyhouse.sources.tables import Tables


class Warehouse(ABC):
    """Read access to the star schema. Stored and live warehouses return the same results."""

    spark: SparkSession

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read a dimension or fact table."""

    @abstractmethod
    def totals(
        self,
        fact: Table,
        keys: Sequence[str],
        dates: DateRange | None = None,
        **periods: Column,
    ) -> DataFrame:
        """Sum a daily fact's measures within ``dates``.

        Rows are grouped by ``keys``, which are columns of the fact, and ``periods``, which are
        expressions over ``date_key``.
        """

    def for_reports(self, dates: DateRange | None) -> Warehouse:
        """Return a warehouse optimized for multiple dashboard reports over the same ``dates``."""
        return self.for_days(coarsen_date("date_key", dates))

    def for_days(self, date_bucket: Column) -> Warehouse:
        """Return a warehouse shared by reports that need dates only at ``date_bucket`` grain."""
        return self

    def lines(self) -> DataFrame:
        return self.read(star.DIM_ORDER_DETAILS)

    def lines_with_customer(self) -> DataFrame:
        """Return the order lines of known customers, with the customer columns."""
        return self.with_customer(self.lines())

    def with_customer(self, sales: DataFrame) -> DataFrame:
        """Join customer columns to orders or lines, dropping rows with no matching customer."""
        return self._look_up(sales, self.customers(), "customer_key")

    def with_product_line(self, lines: DataFrame) -> DataFrame:
        """Join the product line to order lines, dropping rows with no matching product."""
        product_lines = self.products().select("product_key", "product_line")
        return self._look_up(lines, product_lines, "product_key")

    def orders(self) -> DataFrame:
        """Return one row per order with sales: number, customer, date, revenue and a count of 1."""
        return facts.aggregate_orders(self.lines(), "customer_key", "date_key")

    def orders_by_line(self) -> DataFrame:
        """Return revenue and units per order and product line, with the date and known customer."""
        return self.with_customer(
            self._sum_by_line(self.lines(), "customer_key", "date_key")
        )

    def customer_days(self) -> DataFrame:
        return facts.customer_days(self.orders())

    def sales_span(self) -> DataFrame:
        """Return one row with the ``first`` and ``last`` sales dates, null if there are no sales."""
        daily_sales = self.customer_days()
        return daily_sales.agg(
            F.min("date_key").alias("first"), F.max("date_key").alias("last")
        )

    def products(self) -> DataFrame:
        return self.read(star.DIM_PRODUCT)

    def customers(self) -> DataFrame:
        return self.read(star.DIM_CUSTOMER)

    def serving_offices(self) -> DataFrame:
        return facts.serving_offices(self.customers(), self.read(star.DIM_OFFICE))

    def _sum_by_line(self, lines: DataFrame, *header_cols: str) -> DataFrame:
        sales = facts.compute_line_sales(self.with_product_line(lines))
        measures = star.get_measure_columns(star.FACT_PRODUCTLINE_SALES)
        return sum_sparse(
            sales, ["order_number"], [*header_cols, "product_line"], measures, lines
        )

    def _look_up(
        self, sales: DataFrame, dimension: DataFrame, join_key: str
    ) -> DataFrame:
        usage = self._uses_of(join_key)
        return look_up(
            sales, dimension, join_key, ["order_number"], usage=usage, sized=True
        )

    def _uses_of(self, join_key: str) -> DataFrame:
        """Return a table that can be sampled for hot ``join_key`` values without a shuffle."""
        return self.lines()


class StoredWarehouse(Warehouse):
    """A snapshot of a refreshed warehouse. Reports read only its pre-aggregated facts."""

    def __init__(self, snapshot: Snapshot):
        self.spark = snapshot.spark
        self.snapshot = snapshot

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> StoredWarehouse:
        """Open the latest snapshot of the warehouse stored at ``location``."""
        return cls(Store(spark, location).current())

    def read(self, table: Table) -> DataFrame:
        return self.snapshot.read(table)

    def totals(
        self,
        fact: Table,
        keys: Sequence[str],
        dates: DateRange | None = None,
        **periods: Column,
    ) -> DataFrame:
        daily_sales = self.snapshot.read(fact, dates and dates.years)
        return sum_by(
            _filter_and_add_periods(daily_sales, dates, periods),
            [*keys, *periods],
            star.get_measure_columns(fact),
        )

    def sales_span(self) -> DataFrame:
        span = self.snapshot.date_span(star.DIM_ORDER_DETAILS) or [None, None]
        bounds = (date_from_unix_date(lit(day).cast("int")) for day in span)
        return (
            self.spark.range(1, numPartitions=1).select(*bounds).toDF("first", "last")
        )


class LiveWarehouse(Warehouse):
    """The tables a refresh of ``source`` would store, computed on demand and without ``fact_id``.

    Used for ad hoc queries and to compute incremental fact rows from a batch of new source rows.
    Unlike a refresh, it does not validate the source's primary keys or string lengths.
    """

    def __init__(self, source: Tables):
        self.spark = source.spark
        self.source = source
        self._plans: dict[Table, DataFrame] = {}

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> LiveWarehouse:
        """Open a live warehouse over the operational tables at ``location``."""
        return cls(open_source(spark, location))

    def read(self, table: Table) -> DataFrame:
        if table not in self._plans:
            self._plans[table] = self._plan(table)
        return self._plans[table]

    def totals(
        self,
        fact: Table,
        keys: Sequence[str],
        dates: DateRange | None = None,
        **periods: Column,
    ) -> DataFrame:
        def apply_periods(sales: DataFrame) -> DataFrame:
            return _filter_and_add_periods(sales, dates, periods)

        group_keys = [*keys, *periods]
        usage = self._sparse_usage(fact, keys)
        match fact:
            case star.FACT_CITY_SALES:
                sales = apply_periods(self._customer_sales())
                return facts.aggregate_customer_sales(
                    sales, self.customers(), group_keys, usage
                )
            case star.FACT_OFFICE_SALES:
                offices = self.serving_offices()
                return facts.aggregate_office_sales(
                    apply_periods(self.customer_days()), offices, group_keys, usage
                )
            case star.FACT_PRODUCT_SALES | star.FACT_PRODUCTLINE_SALES:
                products = self.products()
                return facts.aggregate_product_sales(
                    apply_periods(self._product_sales()), products, group_keys, usage
                )
        raise ValueError(f"{fact.name} is not a daily fact")

    def for_days(self, date_bucket: Column) -> Warehouse:
        return _PreaggregatedWarehouse(self, date_bucket)

    def lines_with_customer(self) -> DataFrame:
        # Look up customers once per order rather than once per line.
        orders = self.with_customer(self._stamps())
        usage = self.source.read(operational.ORDERDETAILS)
        return look_up(
            self._bare_lines(), orders, "order_number", ["product_key"], usage=usage
        )

    def orders(self) -> DataFrame:
        # Aggregate first so the join processes one row per order instead of one per line.
        return facts.aggregate_orders(self._bare_lines()).join(
            self._stamps(), "order_number"
        )

    def orders_by_line(self) -> DataFrame:
        # Join orders last so the result stays partitioned by order for downstream steps.
        orders = self.with_customer(self._stamps())
        return self._sum_by_line(self._bare_lines()).join(orders, "order_number")

    def _plan(self, table: Table) -> DataFrame:
        if table is star.FACT_STOCK_HEALTH:
            return facts.stock_health(self.products(), self._product_sales())
        if table in star.DAILY_FACTS:
            return table.conform(
                self.totals(table, star.get_attribute_columns(table))
            ).drop(star.FACT_ID)
        return drop_null_rows(dimensions.candidates(self.source, table))

    def _product_sales(self) -> DataFrame:
        return facts.compute_line_sales(self.lines())

    def _customer_sales(self) -> DataFrame:
        return self.orders()

    def _uses_of(self, join_key: str) -> DataFrame:
        return self._stamps() if join_key == "customer_key" else self._bare_lines()

    def _sparse_usage(self, fact: Table, keys: Sequence[str]) -> DataFrame | None:
        """Return a table to sample for hot keys if most ``keys`` groups are tiny, otherwise None."""
        if "date_key" not in keys:
            return None
        return self._uses_of(
            "product_key" if "product_line" in fact.columns else "customer_key"
        )

    def _bare_lines(self) -> DataFrame:
        lines = self.source.read(operational.ORDERDETAILS).drop("order_line_number")
        return drop_null_rows(lines).withColumnsRenamed(
            dimensions.WAREHOUSE_COLUMN_MAPPING
        )

    def _stamps(self) -> DataFrame:
        order_headers = dimensions.get_order_attributes(self.source)
        return drop_null_rows(order_headers).withColumnsRenamed(
            dimensions.WAREHOUSE_COLUMN_MAPPING
        )


class _PreaggregatedWarehouse(LiveWarehouse):
    """Materializes aggregates so all dashboard reports share two scans of the source order lines.

    Product sales are kept only at the date grain defined by ``date_bucket``.
    """

    def __init__(self, live: LiveWarehouse, date_bucket: Column):
        super().__init__(live.source)
        sales = live._product_sales().withColumn("date_key", date_bucket)
        fact = star.FACT_PRODUCT_SALES
        aggregates = (
            sum_by(sales, fact.key, star.get_measure_columns(fact)),
            live.customer_days(),
        )
        self._by_product, self._by_customer = run_concurrently(
            self.spark, materialize, aggregates
        )

    def customer_days(self) -> DataFrame:
        return self._by_customer

    def _customer_sales(self) -> DataFrame:
        return self._by_customer

    def _product_sales(self) -> DataFrame:
        return self._by_product

    def _sparse_usage(self, fact: Table, keys: Sequence[str]) -> DataFrame | None:
        return self._by_product if "product_line" in fact.columns else self._by_customer


def _filter_and_add_periods(
    df: DataFrame, dates: DateRange | None, periods: dict[str, Column]
) -> DataFrame:
    return (df.filter(dates.holds("date_key")) if dates else df).withColumns(periods)
