"""Entry points that run each model against the source at a given location.

The cutoff dates are in the past, so that predictions can be backtested against actual outcomes.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tallyhouse.learning.forecast import forecast_demand
from tallyhouse.learning.recommend import generate_recommendations
from tallyhouse.learning.segments import cluster_customers
from tallyhouse.learning.shipping import predict_late_probabilities
from tallyhouse.model.operational import CUSTOMERS, ORDER_HEADERS, PRODUCTS
from tallyhouse.plans.warehouse import LiveWarehouse
from tallyhouse.sources.locations import open_source

SALES_CUTOFF = date(2025, 7, 1)
SHIPPING_CUTOFF = date(2025, 1, 1)


def forecast_productline_demand(spark: SparkSession, location: str) -> DataFrame:
    """Forecast monthly units per product line for the second half of 2025."""
    return forecast_demand(LiveWarehouse.at(spark, location), SALES_CUTOFF)


def predict_late_shipments(spark: SparkSession, location: str) -> DataFrame:
    """Predict the late probability, as of order time, for each shipped order from 2025 onward."""
    source = open_source(spark, location)
    predictions = predict_late_probabilities(
        source.read(ORDER_HEADERS), source.read(CUSTOMERS), SHIPPING_CUTOFF
    )
    return predictions.filter(isnotnull("was_late"))


def segment_customers(spark: SparkSession, location: str) -> DataFrame:
    """Assign each customer with orders to one of five segments."""
    return cluster_customers(LiveWarehouse.at(spark, location))


def recommend_products(spark: SparkSession, location: str) -> DataFrame:
    """Recommend five unpurchased products per customer, as of mid-2025."""
    source = open_source(spark, location)
    return generate_recommendations(
        LiveWarehouse(source), source.read(PRODUCTS), SALES_CUTOFF
    )
