"""Calendar attributes, reporting periods and date ranges."""

from __future__ import annotations

from calendar import monthrange
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    concat,
    date_add,
    date_format,
    format_string,
    greatest,
    last_day,
    lit,
    make_date,
    month,
    quarter,
    struct,
    trunc,
    when,
)

from tallyhouse.functions import ColumnOrName, as_column

ANNUAL = "annual"
SEMI = "semi"
QUARTERLY = "quarterly"
VIEWS = (QUARTERLY, SEMI, ANNUAL)

# Maps each selectable period name to its (first month, last month).
NAMED_PERIODS = {
    "Q1": (1, 3),
    "Q2": (4, 6),
    "Q3": (7, 9),
    "Q4": (10, 12),
    "H1": (1, 6),
    "H2": (7, 12),
    "Y": (1, 12),
}


class DateRange(NamedTuple):
    """An inclusive date range from ``first`` to ``last``. Empty if the bounds are reversed."""

    first: date
    last: date

    @classmethod
    def named(cls, year: int, name: str) -> DateRange:
        if name not in NAMED_PERIODS:
            raise ValueError(
                f"unknown period {name!r}; choose from {', '.join(NAMED_PERIODS)}"
            )
        first_month, last_month = NAMED_PERIODS[name]
        return cls(
            date(year, first_month, 1),
            date(year, last_month, monthrange(year, last_month)[1]),
        )

    @property
    def years(self) -> range:
        return range(self.first.year, self.last.year + 1)

    def bounds(self) -> list[Column]:
        return [lit(bound.isoformat()).cast("date") for bound in self]

    def holds(self, date_col: ColumnOrName) -> Column:
        return as_column(date_col).between(*self.bounds())


def half_year(date_col: ColumnOrName) -> Column:
    return when(quarter(date_col) <= 2, 1).when(quarter(date_col) > 2, 2)


def quarter_start(date_col: ColumnOrName) -> Column:
    return trunc(date_col, "quarter")


def period_start(date_col: ColumnOrName, view: Column | str | None) -> Column:
    """Return the reporting period's start date, a cheaper grouping key than ``period_label``."""
    view = lit(view)
    year_start = trunc(date_col, "year")
    return (
        when(view == QUARTERLY, quarter_start(date_col))
        .when((view == SEMI) & (half_year(date_col) == 2), add_months(year_start, 6))
        .otherwise(year_start)
    )


def coarsen_date(date_col: ColumnOrName, date_range: DateRange | None) -> Column:
    """Truncate a date towards its quarter start without crossing a ``date_range`` boundary."""
    if not date_range:
        return quarter_start(date_col)
    start, end = date_range.bounds()
    lower_bounds = (
        when(as_column(date_col) >= bound, bound) for bound in (start, date_add(end, 1))
    )
    return greatest(quarter_start(date_col), *lower_bounds)


def calendar_attributes(date_col: ColumnOrName) -> dict[str, Column]:
    """Return the date dimension's columns. Labels put the year last, as in ``Q1 2024``."""
    year = F.year(date_col)
    return {
        "year": year,
        "quarter": quarter(date_col),
        "half_year": half_year(date_col),
        "month": month(date_col),
        "month_name": date_format(date_col, "MMMM"),
        "quarter_label": format_string("Q%d %d", quarter(date_col), year),
        "half_label": format_string("H%d %d", half_year(date_col), year),
    }


def period_label(date_col: ColumnOrName, view: Column | str | None) -> Column:
    """Return a date's reporting period label, such as ``2024 Q1``, ``2024 H1`` or ``2024``.

    The year comes first so that labels sort chronologically. ``view`` is a view name or a column
    of view names. Any value other than ``quarterly`` or ``semi`` falls back to the annual view.
    """
    view = lit(view)
    suffix = (
        when(view == QUARTERLY, concat(lit(" Q"), quarter(date_col).cast("string")))
        .when(view == SEMI, concat(lit(" H"), half_year(date_col).cast("string")))
        .otherwise("")
    )
    return concat(F.year(date_col).cast("string"), suffix)


def period_labels(date_col: ColumnOrName) -> Column:
    """Return an array of a date's quarter, half-year and year labels."""
    return array(*(period_label(date_col, view) for view in VIEWS))


def named_periods(date_col: ColumnOrName) -> Column:
    """Return the three periods containing a date as (period_name, date_from, date_to) structs."""
    year = F.year(date_col)
    periods = array(
        *(
            struct(
                lit(name).alias("period_name"),
                make_date(year, lit(first_month), lit(1)).alias("date_from"),
                last_day(make_date(year, lit(last_month), lit(1))).alias("date_to"),
            )
            for name, (first_month, last_month) in NAMED_PERIODS.items()
        )
    )
    return F.filter(
        periods, lambda p: as_column(date_col).between(p["date_from"], p["date_to"])
    )
