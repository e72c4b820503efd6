"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    unix_date,
)

from tallyhouse.functions.money import total
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.scratch import materialize

_RFM_COLUMNS = ("recency_days", "orders", "revenue")


def cluster_customers(
    warehouse: Warehouse, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster customers with orders using k-means. Segment 0 has the highest centroid revenue.

    The RFM features are heavy-tailed, so they are log-transformed and then standardised.
    """
    rfm = warehouse.orders().groupBy(F.col("customer_key").alias("customer_number"))
    rfm = materialize(
        rfm.agg(
            unix_date(F.max("date_key")).alias("last_day"),
            F.sum("order_count").alias("orders"),
            total("total_revenue").alias("revenue"),
        )
    )
    (latest_day,) = rfm.select(F.max("last_day")).first()
    recency = (lit(latest_day).cast("int") - F.col("last_day")).alias("recency_days")
    rfm = rfm.select("customer_number", recency, "orders", "revenue")
    if latest_day is None:
        return rfm.withColumn("segment", lit(0))

    log_cols = [
        log1p(greatest(F.col(name).cast("double"), lit(0.0))) for name in _RFM_COLUMNS
    ]
    stats = rfm.select(*(struct(avg(col), stddev_pop(col)) for col in log_cols)).first()
    scaled_cols = (
        (col - mean) / (std or 1.0)
        for col, (mean, std) in zip(log_cols, stats, strict=True)
    )
    features = rfm.withColumn("features", array_to_vector(array(*scaled_cols)))

    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.02, solver="row").fit(
        features
    )
    centroids = model.clusterCenters()
    clusters_by_revenue = sorted(
        range(len(centroids)), key=lambda cluster: -centroids[cluster][-1]
    )
    segment = array_position(lit(clusters_by_revenue), F.col("prediction")) - 1
    return model.transform(features).select(
        *rfm.columns, segment.cast("int").alias("segment")
    )
