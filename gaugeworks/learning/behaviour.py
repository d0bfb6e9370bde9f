"""Clustering of sensors with similar behaviour, so that they can share quality thresholds."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.numbers import finite_or_null
from gaugeworks.learning.training import SEED, repartition_deterministically
from gaugeworks.series.sampling import distinct_samples, aggregate_per_sensor

MIN_SAMPLES = 10
# Squares of huge values overflow. Dividing by this power of two first is exact and avoids that.
_OVERFLOW_SCALE = 2.0**600


def cluster_sensors(store: DataFrame, n_clusters: int = 8) -> DataFrame:
    """Return each sensor's log-scaled level and spread, with its nearest k-means centroid."""
    sensors, n_sensors = repartition_deterministically(
        _compute_level_and_spread(store), "tag_id"
    )
    centroids = [[0.0, 0.0]]
    if n_sensors:
        # Round off floating-point noise, which varies with the order of summation.
        features = array_to_vector(
            F.array(F.round("log_level", 6), F.round("log_spread", 6))
        )
        k_means = KMeans(k=n_clusters, maxIter=500, seed=SEED)
        model = k_means.fit(sensors.select(features.alias("features")))
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    candidates = [
        F.struct(
            F.hypot(F.col("log_level") - level, F.col("log_spread") - spread).alias(
                "distance"
            ),
            F.lit(cluster_no).alias("cluster_no"),
            F.lit(level).alias("centre_level"),
            F.lit(spread).alias("centre_spread"),
        )
        for cluster_no, (level, spread) in enumerate(centroids)
    ]
    assigned = sensors.withColumn("nearest", F.array_min(F.array(*candidates)))
    return assigned.select(*sensors.columns, "nearest.*").drop("distance")


def _compute_level_and_spread(store: DataFrame) -> DataFrame:
    scaled = F.col("value") / _OVERFLOW_SCALE
    mean = F.coalesce(finite_or_null(F.avg("value")), F.avg(scaled) * _OVERFLOW_SCALE)
    stddev = F.coalesce(
        finite_or_null(F.stddev_pop("value")), F.stddev_pop(scaled) * _OVERFLOW_SCALE
    )

    def compute_stats(readings: DataFrame) -> DataFrame:
        by_sensor = distinct_samples(readings).groupBy("tag_id")
        return by_sensor.agg(
            F.count("*").alias("n_samples"),
            (F.signum(mean) * F.log1p(F.abs(mean))).alias("log_level"),
            F.log1p(stddev).alias("log_spread"),
        )

    return (
        aggregate_per_sensor(store, compute_stats)
        .filter(F.col("n_samples") >= MIN_SAMPLES)
        .drop("n_samples")
    )
