"""Run a report for a table of saved requests in a single scan of its fact table.

Pairing each request with each fact row would require a cross join. Instead, dates are split into
buckets (the ``stretch`` column) at every request's bounds, so a request covers a bucket either
fully or not at all. The fact table is aggregated once per bucket and quarter, and requests are
matched to their buckets with an equi-join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    explode,
    get,
    greatest,
    lit,
    row_number,
    sequence,
    unix_date,
    when,
)

from tallyhouse.functions import as_column
from tallyhouse.functions.calendar import (
    ANNUAL,
    VIEWS,
    period_label,
    period_start,
    quarter_start,
)
from tallyhouse.functions.lookup import integer_array, build_rank_lookup
from tallyhouse.functions.money import desc_sort_keys
from tallyhouse.functions.text import loosely, parse_date
from tallyhouse.model import star
from tallyhouse.operators.joins import (
    look_up,
    repartition_by_keys,
    sum_by,
    estimate_task_count,
)
from tallyhouse.operators.ranking import get_top_n
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.reports.request import ALL_COUNTRIES
from tallyhouse.reports.sections import SalesReport
from tallyhouse.sources.scratch import materialize

# Sentinel epoch days before and after every date, for requests without a date filter.
_EARLIEST, _LATEST = -(2**31), 2**31
# Scope of a request without a country filter. Country scopes are never empty, so can't collide.
_GLOBAL_SCOPE = ""
# Broadcast up to this many (settings, date bucket) pairs; above it, use a salted join.
_BROADCAST_PAIRS = 100_000
# Roughly this many distinct settings together produce as many groups as there are sales rows.
_SETTINGS_PER_COPY = 8

_SETTING_COLUMNS = ["first_day", "end_day", "view", "scope"]


def run_report_for_requests(
    warehouse: Warehouse,
    report: SalesReport,
    requests: DataFrame,
    loose_text: bool = False,
) -> DataFrame:
    """Run ``report`` for each row of ``requests``, with ``request_id`` as the first column.

    Settings behave as in ``Request``, except that a request with a malformed date range returns
    no rows instead of failing the batch. Identical settings are deduplicated and computed once.
    """
    country = (loosely if loose_text else as_column)("country")
    scope = (
        concat(lit("in "), country) if "country" in report.keys else lit(_GLOBAL_SCOPE)
    )
    parsed_requests = _parse_request_settings(requests, scope)
    settings = parsed_requests.select(*_SETTING_COLUMNS).distinct()
    boundaries, setting_count = _get_date_boundaries(settings)
    get_bucket = build_rank_lookup(boundaries)

    bucket_ids = sequence(get_bucket(col("first_day")), get_bucket(col("end_day") - 1))
    setting_buckets = settings.withColumn("stretch", explode(bucket_ids))
    use_broadcast = setting_count * (len(boundaries) + 1) <= _BROADCAST_PAIRS

    # Few products share a name, so pre-aggregating by name isn't worth an extra shuffle.
    extra_keys = ["product_key"] if "product_name" in report.keys else []
    totals = warehouse.totals(
        report.fact,
        list(dict.fromkeys([*extra_keys, *report.keys])),
        stretch=get_bucket(unix_date("date_key")),
        quarter=quarter_start("date_key"),
    )
    if loose_text:
        totals = totals.withColumns(report.loose_keys)
    # Co-locate each city's or product's totals in one partition, so the join's per-request
    # fan-out is aggregated locally instead of being shuffled.
    # Only top-N reports have a group count that grows with sales volume.
    growth_factor = setting_count // _SETTINGS_PER_COPY + 1
    num_partitions = (
        estimate_task_count(totals, growth=growth_factor)
        if use_broadcast and report.limit
        else 1
    )
    totals = repartition_by_keys(
        totals, list(report.loose_keys if loose_text else report.keys), num_partitions
    )
    scopes = array_distinct(array(lit(_GLOBAL_SCOPE), scope))
    totals = totals.withColumn("scope", explode(scopes))

    if use_broadcast:
        joined_df = totals.join(broadcast(setting_buckets), ["stretch", "scope"])
    else:
        join_key = concat_ws(" ", "stretch", "scope")
        totals, setting_buckets = (
            materialize(df.withColumn("cell", join_key))
            for df in (totals, setting_buckets)
        )
        joined_df = look_up(
            totals.drop("scope"), setting_buckets.hint("merge"), "cell", report.keys
        )
    joined_df = joined_df.withColumn("start", period_start("quarter", col("view")))
    if loose_text:
        report_df = report.merge_spellings(joined_df, [*_SETTING_COLUMNS, "start"])
    else:
        report_df = sum_by(
            joined_df,
            [*_SETTING_COLUMNS, *report.keys, "start"],
            star.get_measure_columns(report.fact),
        )
    report_df = report_df.withColumns(
        {"period": period_label("start", col("view")), **report.measures}
    )
    ranked_df = _rank(report_df, report).join(parsed_requests, _SETTING_COLUMNS)
    return ranked_df.select(
        "request_id", "place", *report.keys, "period", *report.measures
    )


def date_bucket_start(requests: DataFrame) -> Column:
    """Truncate ``date_key`` to the start of its date bucket or quarter, whichever is later.

    Dates with the same result are equivalent for all ``requests``.
    """
    boundaries, _ = _get_date_boundaries(
        _parse_request_settings(requests, lit(_GLOBAL_SCOPE))
    )
    bucket_id = build_rank_lookup(boundaries)(unix_date("date_key")).cast("int")
    lower_bound = get(integer_array(boundaries), bucket_id - 1).cast("int")
    return greatest(quarter_start("date_key"), date_from_unix_date(lower_bound))


def _get_date_boundaries(settings: DataFrame) -> tuple[list[int], int]:
    """Return the sorted epoch days on which buckets start, and the row count of ``settings``."""
    # Safe to collect: there is at most one boundary per calendar day, regardless of request count.
    bounds_df = settings.select(explode(array("first_day", "end_day")).alias("cut"))
    boundary_counts = dict(bounds_df.groupBy("cut").count().collect())
    return (
        sorted(boundary_counts.keys() - {_EARLIEST, _LATEST} or {0}),
        sum(boundary_counts.values()) // 2,
    )


def _parse_request_settings(requests: DataFrame, country_scope: Column) -> DataFrame:
    """Parse each request into a view, scope and half-open range ``[first_day, end_day)``.

    Requests with an empty or malformed date range are dropped.
    """
    has_date_filter = (col("date_from") != "") & (col("date_to") != "")
    has_country_filter = ~col("country").isin("", ALL_COUNTRIES)
    view = col("view_name")
    return requests.select(
        "request_id",
        when(view.isin(*VIEWS), view).otherwise(ANNUAL).alias("view"),
        when(has_date_filter, unix_date(parse_date("date_from")))
        .otherwise(_EARLIEST)
        .alias("first_day"),
        when(has_date_filter, unix_date(parse_date("date_to")) + 1)
        .otherwise(_LATEST)
        .alias("end_day"),
        when(has_country_filter, country_scope).otherwise(_GLOBAL_SCOPE).alias("scope"),
    ).filter(col("first_day") < col("end_day"))


def _rank(df: DataFrame, report: SalesReport) -> DataFrame:
    sort_keys = [*desc_sort_keys("revenue"), *report.keys, "period"]
    if report.limit:
        return get_top_n(df, report.limit, sort_keys, per=_SETTING_COLUMNS)
    # Each window has one row per office or product line and period, regardless of sales volume.
    window = Window.partitionBy(*_SETTING_COLUMNS).orderBy(*sort_keys)
    return df.withColumn("place", row_number().over(window))
