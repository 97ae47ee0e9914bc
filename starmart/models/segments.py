"""Segment customers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    floor,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
)

from starmart.plans.star import Star
from starmart.reports.customers import compute_customer_activity
from starmart.scratch import materialize
from starmart.session import map_concurrently

CELLS_PER_STDDEV = 10
# K-means can converge to a poor local optimum, so fit once per seed and keep the lowest-cost model.
SEEDS = (1, 2, 3)


def customer_segments(star: Star, segments: int = 5) -> DataFrame:
    """Return each customer's activity and k-means ``segment``, numbered by ascending revenue.

    The model is fitted to the non-empty cells of a fine grid, weighted by customer count, so the
    cost per iteration doesn't grow with the number of customers. Each customer is then assigned to
    the nearest centroid.
    """
    customers = materialize(compute_customer_activity(star))
    features = _scaled_features(customers)
    cell = array(*(floor(feature * CELLS_PER_STDDEV) for feature in features)).alias(
        "cell"
    )
    cell_mean = array_to_vector(array(*map(avg, features))).alias("features")
    # Sort so that initialization is deterministic for a given seed.
    cells = materialize(
        customers.groupBy(cell).agg(cell_mean, count("*").alias("people")).sort("cell")
    )
    if len(cells.take(2)) < 2:
        return customers.withColumn("segment", lit(1))

    def fit_kmeans(seed: int) -> KMeansModel:
        params = {"initMode": "random", "maxIter": 30, "tol": 0.005}
        return KMeans(k=segments, weightCol="people", seed=seed, **params).fit(cells)

    models = map_concurrently(customers.sparkSession, fit_kmeans, SEEDS)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = best_model.clusterCenters()
    clusters_by_revenue = sorted(
        range(len(centroids)), key=lambda index: centroids[index][-1]
    )
    predictions = best_model.transform(
        customers.withColumn("features", array_to_vector(array(*features)))
    )
    segment = array_position(lit(clusters_by_revenue), col("prediction")).cast("int")
    return predictions.select(*customers.columns, segment.alias("segment"))


def _scaled_features(customers: DataFrame) -> list[Column]:
    """Return z-scores of recency, log order count and log revenue. Constant features become 0."""
    features = [
        col("recency_days"),
        log("orders_count"),
        log1p(greatest("revenue", lit(0))),
    ]
    stats = customers.select(
        *(array(avg(feature), stddev_pop(feature)) for feature in features)
    )
    return [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, stats.first(), strict=True)
    ]
