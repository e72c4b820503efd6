"""Predict the probability that an order ships after its required date."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    datediff,
    greatest,
    isnotnull,
    lit,
    log1p,
    lower,
    month,
    trim,
)

from tallyhouse.operators.joins import look_up, sum_by_attributes
from tallyhouse.sources.scratch import materialize

_OUTPUT_COLUMNS = ("order_number", "was_late", "late_probability")


def predict_late_probabilities(
    orders: DataFrame, customers: DataFrame, cutoff: date
) -> DataFrame:
    """Train on shipped orders placed before ``cutoff`` and score orders placed on or after it.

    Orders without a required date are excluded. The model is a logistic regression on features
    known at order time: promised lead time, month and customer country. ``was_late`` is null for
    unshipped orders. Orders with the same features and label are aggregated into one weighted
    training row, so the optimizer never rescans the orders.
    """
    scoring_set = _extract_order_features(orders).filter(col("order_date") >= cutoff)
    scoring_set = look_up(
        scoring_set,
        _get_customer_countries(customers),
        "customer_number",
        ["order_number"],
        "left",
    )
    training_set = materialize(build_training_set(orders, customers, cutoff))

    labels = [label for (label,) in training_set.select("label").distinct().collect()]
    if len(labels) < 2:
        # An empty or single-class training set has no signal, so predict a constant.
        default_probability = labels[0] if labels else 0.5
        return scoring_set.withColumn(
            "late_probability", lit(default_probability)
        ).select(*_OUTPUT_COLUMNS)
    predictions = _build_classifier_pipeline().fit(training_set).transform(scoring_set)
    probability = vector_to_array(col("probability"))[1]
    return predictions.withColumn("late_probability", probability).select(
        *_OUTPUT_COLUMNS
    )


def build_training_set(
    orders: DataFrame, customers: DataFrame, cutoff: date
) -> DataFrame:
    """Count shipped ``orders`` placed before ``cutoff``, grouped by features and ``label``.

    Orders with a null or unmatched customer are included with a null country.
    """
    history = _extract_order_features(orders).filter(
        (col("order_date") < cutoff) & isnotnull("was_late")
    )
    history = history.withColumns(
        {"orders": lit(1), "label": col("was_late").cast("double")}
    )
    group_keys = ["country", "month", "leeway", "label"]
    countries = _get_customer_countries(customers)
    return sum_by_attributes(
        history, countries, "customer_number", group_keys, ["orders"], "left"
    )


def _extract_order_features(orders: DataFrame) -> DataFrame:
    return orders.filter(isnotnull("required_date")).select(
        "order_number",
        "customer_number",
        "order_date",
        month("order_date").alias("month"),
        log1p(greatest(datediff("required_date", "order_date"), lit(0))).alias(
            "leeway"
        ),
        (col("shipped_date") > col("required_date")).alias("was_late"),
    )


def _get_customer_countries(customers: DataFrame) -> DataFrame:
    return customers.select("customer_number", lower(trim("country")).alias("country"))


def _build_classifier_pipeline() -> Pipeline:
    """Build the pipeline. Feature hashing needs no country list; null or unseen values have no effect."""
    categorical_cols = ["country", "month"]
    hasher = FeatureHasher(
        inputCols=categorical_cols,
        categoricalCols=categorical_cols,
        outputCol="hashed",
        numFeatures=2**14,
    )
    assembler = VectorAssembler(inputCols=["leeway", "hashed"], outputCol="features")
    classifier = LogisticRegression(weightCol="orders", regParam=1e-3, tol=1e-4)
    return Pipeline(stages=[hasher, assembler, classifier])
