"""Segment customers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    lit,
    log,
    stddev_pop,
    struct,
)

from martworks.reports.customers import compute_rfm_metrics
from martworks.session import materialize

RFM_COLUMNS = ("recency_days", "order_rows", "spent_dollars")
# A feature whose standard deviation is at most this is treated as constant, allowing for floating-point error.
MIN_STDDEV = 1e-9
# K-means converges when no centroid moves by more than this many standard deviations.
TOLERANCE = 0.02


def segment_buyers(
    raw_orders: DataFrame, today: date, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster customers with k-means on standardized log RFM metrics. Segment 1 has the highest spend.

    Only sales with a positive amount are used. The log transform keeps a single outlier from forming its own cluster.
    """
    rfm_df = materialize(
        compute_rfm_metrics(raw_orders.where(col("amount_cents") > 0), today)
    )
    log_features = [log(name) for name in RFM_COLUMNS]
    stats = rfm_df.agg(
        *[struct(avg(feature), stddev_pop(feature)) for feature in log_features]
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(log_features, stats)
        if (stddev or 0) > MIN_STDDEV
    ]
    if not scaled_features:
        return rfm_df.withColumn("segment", lit(1))

    train_df = rfm_df.select(array_to_vector(array(*scaled_features)).alias("features"))
    centroids = (
        KMeans(k=num_segments, seed=seed, tol=TOLERANCE, maxIter=50)
        .fit(train_df)
        .clusterCenters()
    )
    distances = array(
        *[
            sum(
                (feature - float(coordinate)) ** 2
                for feature, coordinate in zip(scaled_features, centroid)
            )
            for centroid in sorted(centroids, key=lambda centroid: -centroid[-1])
        ]
    )
    return rfm_df.withColumn(
        "segment", array_position(distances, array_min(distances)).cast("int")
    )
