"""Evaluate models on post-cutoff holdout data, which must not leak into training."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from tallyhouse import LiveWarehouse, open_source
from tallyhouse.learning import queries, recommend
from tallyhouse.learning.forecast import forecast_demand
from tallyhouse.learning.queries import SALES_CUTOFF, SHIPPING_CUTOFF
from tallyhouse.learning.segments import cluster_customers
from tallyhouse.learning.shipping import predict_late_probabilities, build_training_set
from tallyhouse.model import operational as op
from tallyhouse.plain_sql import with_warehouse_ctes
from tallyhouse.sources.tables import OverlaySource
from tests.shop import with_filtered_table
from tests.support import (
    assert_same_rows,
    make_dataframe,
    make_records,
    run_sql,
    collect_sorted_tuples,
)


def get_customer_purchases(extract_dir: str, operator: str) -> dict[int, set]:
    """Return the products each customer bought before (<) or on or after (>=) the cutoff."""
    sql = f"SELECT * FROM dim_order_details WHERE date_key {operator} '{SALES_CUTOFF}'"
    purchases = defaultdict(set)
    for row in run_sql(extract_dir, with_warehouse_ctes(sql)).to_pylist():
        purchases[row["customer_key"]].add(row["product_key"])
    return purchases


@pytest.mark.parametrize(("scale", "allowed"), [("sf0.01", 1.0), ("sf0.1", 0.6)])
def test_forecast_outperforms_prior_year_mean(spark, data_dir, scale, allowed):
    rows = queries.forecast_productline_demand(spark, str(data_dir / scale)).collect()
    absolute_error = sum(abs(row.forecast_units - row.actual_units) for row in rows)
    assert absolute_error < allowed * sum(
        abs(row.baseline_units - row.actual_units) for row in rows
    )


def run_forecast(shop, units_by_date: dict[str, int]) -> list[float]:
    """Forecast 14 months from January 2026, given the daily unit sales of a single product."""
    rows = make_records(
        "order_number customer_number product_code price_each order_date quantity_ordered",
        *(
            (order_number, 1, "A", 1, *sale)
            for order_number, sale in enumerate(units_by_date.items())
        ),
    )
    tables = (op.ORDER_HEADERS, op.ORDERDETAILS)
    source = OverlaySource(
        shop, {table: make_dataframe(shop.spark, table, rows) for table in tables}
    )
    forecast_df = forecast_demand(LiveWarehouse(source), date(2026, 1, 1), months=14)
    return [
        units
        for _, units in collect_sorted_tuples(
            forecast_df, "month_start", "forecast_units"
        )
    ]


def test_constant_demand_forecast_ignores_outlier_order_date(shop):
    dates = [
        *(f"2025-{month:02d}-15" for month in range(1, 13)),
        "2023-01-15",
        "1025-03-15",
    ]
    assert run_forecast(shop, dict.fromkeys(dates, 10)) == pytest.approx([10] * 14)


def test_forecast_handles_six_months_of_history(shop):
    dates = [f"2025-{month:02d}-15" for month in range(7, 13)]
    assert run_forecast(shop, dict.fromkeys(dates, 10)) == pytest.approx([10] * 14)


def test_forecast_uses_five_year_old_sales(shop):
    units_by_date = {f"2025-{month:02d}-15": 10 for month in range(1, 13)} | {
        "2021-01-15": 50
    }
    assert 15 < run_forecast(shop, units_by_date)[0] < 25


def test_post_cutoff_sales_do_not_leak_into_forecast(spark, extracts):
    source = open_source(spark, extracts["awkward"])
    pre_cutoff_source = with_filtered_table(
        source, op.ORDER_HEADERS, f"order_date < '{SALES_CUTOFF}'"
    )
    with_holdout, without_holdout = (
        forecast_demand(LiveWarehouse(table_source), SALES_CUTOFF)
        .drop("actual_units")
        .toArrow()
        for table_source in (source, pre_cutoff_source)
    )
    assert_same_rows(with_holdout, without_holdout)
    assert all(
        0 <= units < float("inf")
        for units in without_holdout["forecast_units"].to_pylist()
    )


def test_late_shipment_model_meets_auc_and_calibration_thresholds(spark, extracts):
    predictions = queries.predict_late_shipments(spark, extracts["sample"]).toPandas()
    num_late = predictions.was_late.sum()
    num_on_time = (~predictions.was_late).sum()
    rank_sum = predictions.late_probability.rank()[predictions.was_late].sum()
    assert (rank_sum - num_late * (num_late + 1) / 2) / (num_late * num_on_time) >= 0.85
    assert predictions.late_probability.mean() == pytest.approx(
        predictions.was_late.mean(), abs=0.05
    )


def test_training_set_includes_all_labelled_orders_before_cutoff(spark, extracts):
    source = open_source(spark, extracts["awkward"])
    orders_df = source.read(op.ORDER_HEADERS)
    labelled_df = orders_df.dropna(subset=["required_date", "shipped_date"])
    training_df = build_training_set(
        orders_df, source.read(op.CUSTOMERS), SHIPPING_CUTOFF
    )
    expected = labelled_df.where(col("order_date") < SHIPPING_CUTOFF).count()
    assert collect_sorted_tuples(training_df.agg(F.sum("orders"))) == [(expected,)]


def test_shipped_date_of_scored_order_does_not_leak_into_prediction(spark, extracts):
    source = open_source(spark, extracts["awkward"])
    orders_df = source.read(op.ORDER_HEADERS)
    customers_df = source.read(op.CUSTOMERS)
    is_before_cutoff = col("order_date") < SHIPPING_CUTOFF
    masked_df = orders_df.withColumn(
        "shipped_date", when(is_before_cutoff, col("shipped_date"))
    )
    original_scores, masked_scores = (
        dict(
            collect_sorted_tuples(
                predict_late_probabilities(df, customers_df, SHIPPING_CUTOFF).drop(
                    "was_late"
                )
            )
        )
        for df in (orders_df, masked_df)
    )
    assert (
        len(original_scores)
        == orders_df.where(~is_before_cutoff & isnotnull("required_date")).count()
    )
    assert original_scores == pytest.approx(masked_scores)


@pytest.mark.parametrize(
    ("shipped", "expected"), [("2024-01-02", 0), ("2024-02-01", 1), (None, 0.5)]
)
def test_single_class_or_empty_training_set_predicts_constant(
    spark, shop, shipped, expected
):
    rows = make_records(
        "order_number customer_number order_date required_date shipped_date",
        (1, 1, "2024-01-01", "2024-01-05", shipped),
        (2, None, "2025-01-01", "2025-01-05", None),
    )
    orders_df = make_dataframe(spark, op.ORDER_HEADERS, rows)
    predictions_df = predict_late_probabilities(
        orders_df, shop.read(op.CUSTOMERS), SHIPPING_CUTOFF
    )
    assert collect_sorted_tuples(predictions_df) == [(2, None, expected)]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_customer_segments_form_compact_rfm_clusters(spark, data_dir, scale):
    extract_dir = str(data_dir / scale)
    actual = queries.segment_customers(spark, extract_dir).toArrow()
    rfm_sql = """
        SELECT customer_key AS customer_number,
               (SELECT max(date_key) FROM sales) - max(date_key) AS recency_days,
               count(DISTINCT order_number) AS orders, sum(amount) AS revenue
        FROM sales GROUP BY customer_key"""
    assert_same_rows(
        actual.drop_columns("segment"),
        run_sql(extract_dir, with_warehouse_ctes(rfm_sql)),
    )

    assignments = actual.to_pandas()
    features = np.log1p(
        assignments[["recency_days", "orders", "revenue"]].to_numpy(float).clip(0)
    )
    features = (features - features.mean(0)) / features.std(0)
    centroids = np.array([features[assignments.segment == n].mean(0) for n in range(5)])
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (nearest_centroid == assignments.segment).mean() >= 0.95
    assert ((features - centroids[assignments.segment]) ** 2).sum() <= 0.4 * (
        features**2
    ).sum()
    assert centroids[:, 2].argmax() == 0


def test_single_customer_forms_one_segment(shop):
    warehouse = LiveWarehouse(
        with_filtered_table(shop, op.ORDER_HEADERS, "customer_number = 1")
    )
    assert collect_sorted_tuples(cluster_customers(warehouse)) == [
        (1, 0, 3, "434.00", 0)
    ]


def test_recommendations_outperform_popularity_baseline(spark, extracts):
    extract_dir = extracts["sample"]
    history = get_customer_purchases(extract_dir, "<")
    holdout = get_customer_purchases(extract_dir, ">=")
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        len(
            holdout[customer].intersection(
                [p for p in best_sellers if p not in purchased][:5]
            )
        )
        for customer, purchased in history.items()
    )
    rows = queries.recommend_products(spark, extract_dir).collect()
    assert (
        sum(row.product_key in holdout[row.customer_number] for row in rows)
        > 1.5 * baseline_hits
    )


def test_recommendations_match_brute_force_scoring(spark, extracts, monkeypatch):
    monkeypatch.setattr(recommend, "_PIECE", 4)
    extract_dir = extracts["awkward"]
    history = get_customer_purchases(extract_dir, "<")
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    products = open_source(spark, extract_dir).read(op.PRODUCTS)
    get_product_line = dict(
        collect_sorted_tuples(products, "product_code", "product_line")
    ).get
    line_sales = Counter(map(get_product_line, buyer_counts.elements()))

    recommendations = defaultdict(list)
    for customer, _, product in collect_sorted_tuples(
        queries.recommend_products(spark, extract_dir)
    ):
        recommendations[customer].append(product)

    for customer, purchased in history.items():
        line_counts = Counter(map(get_product_line, purchased))
        affinity = {
            line: line_counts[line] * buyer_counts.total() / sales
            for line, sales in line_sales.items()
        }
        scores = {
            product: buyer_counts[product]
            * (affinity[get_product_line(product)] + recommend.PRIOR_PURCHASES)
            for product in buyer_counts.keys() - purchased
        }
        top_scores = sorted(scores.values(), reverse=True)[:5]
        assert [
            scores[product] for product in recommendations[customer]
        ] == pytest.approx(top_scores)
        assert len(set(recommendations[customer])) == len(top_scores)
