"""The five reports and the filter options. Each report's ``place`` column holds the row's rank."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    inline,
    lit,
    row_number,
    sort_array,
    year,
)

from tallyhouse.functions import as_column
from tallyhouse.functions.calendar import (
    named_periods,
    period_label,
    period_start,
    quarter_start,
)
from tallyhouse.functions.money import total
from tallyhouse.functions.text import loosely
from tallyhouse.model import star
from tallyhouse.model.table import TOTAL, Table
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.ranking import add_row_numbers, get_top_n
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.reports.request import DEFAULT_REQUEST, Request

# Maps measures in the daily fact tables to their report column names.
_REPORT_COLUMN_MAPPING = {
    "total_revenue": "revenue",
    "units_sold": "units",
    "order_count": "orders",
    "customer_count": "customers",
}


@dataclass(frozen=True)
class SalesReport:
    """A daily fact table summed by ``keys`` and period, ranked by revenue, up to ``limit`` rows.

    The ranking spans all periods, so a city or product can appear more than once. The country
    filter applies only to reports whose keys include ``country``.
    """

    name: str
    fact: Table
    keys: tuple[str, ...]
    limit: int | None = None

    @property
    def measures(self) -> Mapping[str, Column]:
        """The report's measure expressions over the aggregated fact columns, by output name."""
        columns = {
            _REPORT_COLUMN_MAPPING[name]: col(name)
            for name in star.get_measure_columns(self.fact)
        }
        return columns | {"revenue": columns["revenue"].cast(TOTAL)}

    def run(
        self, warehouse: Warehouse, request: Request = DEFAULT_REQUEST
    ) -> DataFrame:
        """Run the report for one request. Revenue ties are broken by the keys, then the period."""
        start = period_start("date_key", request.view)
        totals = warehouse.totals(self.fact, self.keys, request.dates, start=start)
        tiebreakers = list(self.keys)
        if "country" in self.keys and request.only_country:
            normalize = loosely if request.loose_text else as_column
            totals = totals.filter(
                normalize("country") == normalize(lit(request.only_country))
            )
            tiebreakers.remove("country")
        if request.loose_text:
            totals = self.merge_spellings(
                totals.withColumns(self.loose_keys), ["start"]
            )

        report_df = totals.withColumns(
            {"period": period_label("start", request.view), **self.measures}
        )
        report_df = report_df.select(*self.keys, "period", *self.measures)
        sort_keys = [desc("revenue"), *tiebreakers, "period"]
        if self.limit:
            return get_top_n(report_df, self.limit, sort_keys)
        # An unpartitioned window is safe: there is one row per office or product line and period,
        # regardless of sales volume.
        return report_df.select(
            row_number().over(Window.orderBy(*sort_keys)).alias("place"), "*"
        )

    @property
    def loose_keys(self) -> Mapping[str, Column]:
        """Normalized grouping keys for ``loose_text`` matching. ``office_key`` is left as is."""
        return {
            f"any_{k}": col(k) if k == "office_key" else loosely(k) for k in self.keys
        }

    def merge_spellings(
        self, totals: DataFrame, group_columns: Sequence[str]
    ) -> DataFrame:
        """Sum ``totals`` by ``group_columns`` and ``loose_keys``, merging spelling variants.

        Each key keeps the spelling that sorts first. Normalizing keys is expensive and prevents
        data skipping on Parquet statistics, so it is applied to the totals per exact spelling
        rather than to the fact table.
        """
        return totals.groupBy(*group_columns, *self.loose_keys).agg(
            *(F.min(key).alias(key) for key in self.keys),
            *(F.sum(name).alias(name) for name in star.get_measure_columns(self.fact)),
        )


# Here "country" is the customer's country.
CITY_SALES = SalesReport(
    "city_sales", star.FACT_CITY_SALES, ("city", "country"), limit=15
)
PRODUCTLINE_SALES = SalesReport(
    "productline_sales", star.FACT_PRODUCTLINE_SALES, ("product_line",)
)
# Products with the same name and product line are aggregated together.
PRODUCT_SALES = SalesReport(
    "product_sales", star.FACT_PRODUCT_SALES, ("product_name", "product_line"), limit=8
)
# Here "country" is the office's country, and "customers" counts customer-days.
OFFICE_SALES = SalesReport(
    "office_sales", star.FACT_OFFICE_SALES, ("office_key", "city", "country")
)
SALES_REPORTS = (CITY_SALES, PRODUCTLINE_SALES, PRODUCT_SALES, OFFICE_SALES)


def stock_health(warehouse: Warehouse) -> DataFrame:
    """Rank all products by remaining stock, descending. Date and country filters don't apply."""
    sort_keys = [desc("remaining_stock"), "product_key"]
    return add_row_numbers(warehouse.read(star.FACT_STOCK_HEALTH), "place", sort_keys)


def filter_options(warehouse: Warehouse, loose_text: bool = False) -> DataFrame:
    """Return one row with the sorted customer countries and the first and last sales dates.

    The dates are empty strings if there are no sales. With ``loose_text``, countries are
    deduplicated by normalized name, keeping the spelling that sorts first.
    """
    countries = warehouse.customers().select("country").distinct()
    if loose_text:
        countries = countries.groupBy(loosely("country").alias("any_country"))
        countries = countries.agg(F.min("country").alias("country"))
    return union_all([countries, warehouse.sales_span()]).agg(
        sort_array(collect_list("country")).alias("countries"),
        coalesce(F.min("first").cast("string"), lit("")).alias("date_min"),
        coalesce(F.max("last").cast("string"), lit("")).alias("date_max"),
    )


def sales_by_named_period(warehouse: Warehouse) -> DataFrame:
    """Return revenue and orders per customer country for Q1 to Q4, H1, H2 and Y of every year."""
    start = quarter_start("date_key")
    quarterly_totals = warehouse.totals(star.FACT_CITY_SALES, ["country"], start=start)
    periods_df = quarterly_totals.select(
        "*", year("start").alias("year"), inline(named_periods("start"))
    )
    return periods_df.groupBy(
        "year", "period_name", "country", "date_from", "date_to"
    ).agg(total("total_revenue").alias("revenue"), F.sum("order_count").alias("orders"))
