"""Forecast monthly demand per product line as annual level * growth * seasonal share.

Each product line's growth and seasonality are shrunk towards the overall estimates. The prior is
weighted as a fixed number of units, so it stabilizes small lines and barely affects large ones.

All history is used, with exponentially decaying weights for older years. Months with no sales in
any product line, or before a line's launch, are treated as missing rather than as zero demand.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    ceil,
    col,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    year,
)

from tallyhouse.functions.lookup import integer_array
from tallyhouse.functions.money import zero_if_null
from tallyhouse.model import star
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.scratch import materialize

PRIOR_UNITS = 20_000
# Weight of each year relative to the following year.
YEARLY_DECAY = 0.7


class TrendSeasonality(NamedTuple):
    """Overall model parameters: observed month offsets, annual growth and seasonal shares."""

    observed: list[int]
    growth: float
    season: list[float]


def forecast_demand(warehouse: Warehouse, cutoff: date, months: int = 6) -> DataFrame:
    """Forecast ``months`` months from ``cutoff`` for every product line with earlier sales.

    Returns ``forecast_units`` along with ``actual_units`` recorded so far and ``baseline_units``,
    a naive benchmark equal to the monthly mean over the year before the cutoff.
    """
    if cutoff.day != 1 or months < 1:
        raise ValueError(
            "forecasts start on the first of a month and cover at least one month"
        )
    month_offset = (
        (year("date_key") - cutoff.year) * 12 + F.month("date_key") - cutoff.month
    )
    totals_df = warehouse.totals(
        star.FACT_PRODUCTLINE_SALES, ["product_line"], offset=month_offset
    )
    monthly_df = materialize(totals_df.select("product_line", "offset", "units_sold"))

    history_df = monthly_df.filter(col("offset") < 0)
    models_df = _fit_product_line_models(history_df, _fit_overall_model(history_df))

    horizon_df = models_df.withColumn(
        "offset", explode(sequence(lit(0), lit(months - 1)))
    )
    compound_growth = F.pow("growth", floor(col("offset") / 12))
    forecast = col("next_year") * compound_growth * get("season", col("offset") % 12)
    return horizon_df.join(monthly_df, ["product_line", "offset"], "left").select(
        "product_line",
        add_months(lit(cutoff), "offset").alias("month_start"),
        zero_if_null("units_sold").alias("actual_units"),
        "baseline_units",
        forecast.alias("forecast_units"),
    )


def _fit_overall_model(history_df: DataFrame) -> TrendSeasonality:
    """Fit growth and seasonality to the monthly totals across all product lines."""
    demand = dict(
        history_df.groupBy("offset").agg(F.sum(_demand())).orderBy("offset").collect()
    )
    yoy_weights = {
        month: YEARLY_DECAY ** -(month // 12)
        for month in demand
        if month - 12 in demand
    }
    current_total = sum(weight * demand[month] for month, weight in yoy_weights.items())
    lagged_total = sum(
        weight * demand[month - 12] for month, weight in yoy_weights.items()
    )
    growth = current_total / lagged_total if lagged_total else 1.0

    weighted_demand, weights = [0.0] * 12, [0.0] * 12
    for month, units in demand.items():
        years_back = -(month // 12)
        weighted_demand[month % 12] += (
            units * (YEARLY_DECAY * min(growth, 1)) ** years_back
        )
        weights[month % 12] += (YEARLY_DECAY / max(growth, 1)) ** years_back
    estimates = {
        month: weighted_demand[month] / weights[month]
        for month in range(12)
        if weights[month]
    }
    mean = sum(estimates.values()) / max(len(estimates), 1)
    seasonal_shares = [
        estimates.get(month, mean) / (12 * mean) if mean else 1 / 12
        for month in range(12)
    ]
    return TrendSeasonality(list(demand), growth, seasonal_shares)


def _fit_product_line_models(
    history_df: DataFrame, overall_model: TrendSeasonality
) -> DataFrame:
    """Return one row per product line with ``growth``, ``season`` and ``next_year`` units."""

    def shrink_to_prior(numerator: Column, denominator: Column, prior: float) -> Column:
        return (zero_if_null(numerator) + PRIOR_UNITS * prior) / (
            zero_if_null(denominator) + PRIOR_UNITS
        )

    launches_df = history_df.groupBy("product_line").agg(
        F.min("offset").alias("launch")
    )
    observed_df = launches_df.withColumn(
        "offset", explode(integer_array(overall_model.observed))
    )
    observed_df = observed_df.filter("offset >= launch").join(
        history_df, ["product_line", "offset"], "left"
    )

    line_window = Window.partitionBy("product_line")
    years_back = ceil(-col("offset") / 12)
    month = pmod("offset", lit(12)).cast("int")
    lagged_demand = F.max(_demand()).over(
        line_window.orderBy("offset").rangeBetween(-12, -12)
    )
    decay = when(isnotnull("a_year_before"), F.pow(YEARLY_DECAY, years_back))
    current_total = F.sum(decay * _demand()).over(line_window)
    lagged_total = F.sum(decay * col("a_year_before")).over(line_window)
    observed_df = observed_df.withColumn("a_year_before", lagged_demand)
    observed_df = observed_df.withColumn(
        "growth", shrink_to_prior(current_total, lagged_total, overall_model.growth)
    )

    # Each past month, adjusted for growth, estimates that month's demand next year. Larger
    # adjustments get lower weights, so both factors stay below 1 however old the observation is.
    weighted_demand = _demand() * F.pow(
        YEARLY_DECAY * least("growth", lit(1)), years_back
    )
    weight = F.pow(YEARLY_DECAY / greatest("growth", lit(1)), years_back)
    effective_years = F.sum(weight * get(lit(overall_model.season), month))
    next_year_units = zero_if_null(try_divide(F.sum(weighted_demand), effective_years))

    def estimate_seasonal_share(month_idx: int, prior: float) -> Column:
        units, total_weight = (
            F.sum(when(month == month_idx, value))
            for value in (weighted_demand, weight)
        )
        return shrink_to_prior(units, next_year_units * total_weight, prior)

    seasonal_shares = (
        estimate_seasonal_share(idx, prior)
        for idx, prior in enumerate(overall_model.season)
    )
    return observed_df.groupBy("product_line", "growth").agg(
        array(*seasonal_shares).alias("season"),
        next_year_units.alias("next_year"),
        (zero_if_null(F.sum(when(years_back == 1, col("units_sold")))) / 12).alias(
            "baseline_units"
        ),
    )


def _demand() -> Column:
    """Return units sold, or zero for a month with no sales or with more returns than sales."""
    return greatest("units_sold", lit(0))
