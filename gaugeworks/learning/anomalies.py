"""Multivariate anomaly detection: readings inconsistent with their machine's other sensors.

The sensors of a machine mostly follow one latent factor, its load. A one-factor model estimates
each sensor's loading on that factor. A reading is then predicted from the other sensors in the
same time bucket, and its score is the absolute standardized residual.

The model is fitted by expectation maximisation, following Rubin and Thayer, "EM algorithms for ML
factor analysis" (1982). That needs only sums per sensor and per time bucket, so there is no
pairwise join of sensors. Each machine-month is shuffled once and runs all iterations in one task.
Hot keys that are too large for one task use a distributed fit, which gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeworks.functions.numbers import is_finite
from gaugeworks.functions.times import MICROS_PER_SECOND, utc_month_start
from gaugeworks.learning import one_factor
from gaugeworks.learning.one_factor import INITIAL_NOISE, MIN_NOISE, MIN_SHARED_BUCKETS
from gaugeworks.lineage import materialize
from gaugeworks.metrics import materialize_with_count
from gaugeworks.operators.frames import union_all
from gaugeworks.operators.groups import SkewAwareGroups, HotKeys
from gaugeworks.operators.joins import attach, broadcast_if_small
from gaugeworks.quality.rules import QualityRules
from gaugeworks.schemas import HEALTHY
from gaugeworks.store.maintenance import with_recomputed_labels

# Fit one model per machine and calendar month to account for slow drift.
_SENSOR_KEYS = ("tag_id", "month")
_MACHINE_KEYS = ("equipment_id", "month")
_TIME_BUCKET_KEYS = (*_MACHINE_KEYS, "moment")


def score_readings(
    store: DataFrame,
    tags: DataFrame,
    rules: QualityRules,
    bucket_seconds: int = 10,
    threshold: float = 4.0,
) -> DataFrame:
    """Compute an anomaly score for every machine reading that passes the single-sensor rules.

    Time buckets of ``bucket_seconds`` are aligned to a machine's first reading after a gap, which
    tolerates a few seconds of clock skew. The score is null if no other sensor reported in the
    bucket, or if the month has too few shared buckets to fit a model.
    """
    tag_equipment = tags.select("tag_id", "equipment_id").dropna()
    tag_equipment = broadcast_if_small(tag_equipment, tags.count())
    labelled = with_recomputed_labels(
        store.select("reading_id", "tag_id", "ts", "value"), rules
    )
    healthy = labelled.filter(F.col("new_quality") == HEALTHY).join(
        tag_equipment, "tag_id"
    )
    time_columns = {"month": utc_month_start("ts"), "micros": F.unix_micros("ts")}
    readings = materialize(healthy.drop("new_quality"), "zstd").withColumns(
        time_columns
    )
    hot_keys = HotKeys.find(readings, _MACHINE_KEYS)
    width = bucket_seconds * MICROS_PER_SECOND
    regular_df, hot_df = hot_keys.split(readings)
    scored = _predict_within_tasks(hot_keys.gather(regular_df), width, threshold)
    if hot_df is not None:
        scored = union_all(
            [scored, _predict_across_tasks(hot_df, hot_keys, width, threshold)]
        )
    score = _standardized_residual((F.col("value") - F.col("centre")) / F.col("scale"))
    return scored.select(
        "reading_id",
        "equipment_id",
        "tag_id",
        "ts",
        "value",
        F.zeroifnull("n_peers").cast("int").alias("n_peers"),
        (F.col("centre") + F.col("scale") * F.col("expected")).alias("expected_value"),
        score.alias("score"),
        F.coalesce(score > threshold, F.lit(False)).alias("is_anomaly"),
    )


def _initial_loading() -> Column:
    """Vary the initial loading by sensor so that anti-correlated sensors do not cancel out."""
    return 0.3 + F.pmod(F.xxhash64("tag_id"), 1000) / 2000


def _predict_within_tasks(
    partitioned: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Add the prediction columns, fitting each machine-month locally within its partition."""
    passthrough_schema = partitioned.drop("month", "micros").schema
    schema = StructType(
        [*passthrough_schema, *StructType.fromDDL(one_factor.PREDICTION_SCHEMA)]
    )

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in one_factor.rebatch_by_machine_month(batches):
            predictions = one_factor.predict_readings(batch, width, threshold)
            yield pa.record_batch(
                [*batch.select(passthrough_schema.names).columns, *predictions],
                schema.names,
            )

    ordered = partitioned.sortWithinPartitions(*_MACHINE_KEYS, "micros", "reading_id")
    return ordered.withColumn("loading", _initial_loading()).mapInArrow(
        predict_partition, schema
    )


def _predict_across_tasks(
    readings: DataFrame, hot_keys: HotKeys, width: int, threshold: float
) -> DataFrame:
    """Add predictions for machine-months too large for one task, running one job per iteration."""
    bucketed = _with_time_buckets(readings, hot_keys, width)
    observations = materialize(_get_concurrent_observations(bucketed))
    sensors, n_sensors = materialize_with_count(
        observations.select(*_SENSOR_KEYS).distinct()
    )
    model = sensors.withColumns(
        {"loading": _initial_loading(), "noise": F.lit(INITIAL_NOISE)}
    )
    if n_sensors:
        model = _fit_factor_model(observations, model, n_sensors, one_factor.PASSES)

        # An outlier also inflates the residuals of its peers, so exclude the largest outlier in
        # each time bucket, then refit and rescore all observations.
        scored = _with_prediction(observations, model).withColumn(
            "miss", _standardized_residual(F.col("standard"))
        )
        is_max_residual = F.col("miss") == F.max("miss").over(
            Window.partitionBy(*_TIME_BUCKET_KEYS)
        )
        is_outlier = is_max_residual & (F.col("miss") > threshold)
        observations = materialize(
            scored.withColumn("votes", ~is_outlier).select(*observations.columns)
        )
        model = _fit_factor_model(
            observations.filter("votes"),
            model,
            n_sensors,
            one_factor.PASSES_WITHOUT_OFFENDERS,
        )
    return attach(
        bucketed, _with_prediction(observations, model), [*_TIME_BUCKET_KEYS, "tag_id"]
    )


def _with_time_buckets(readings: DataFrame, hot_keys: HotKeys, width: int) -> DataFrame:
    """Add ``moment``, the time bucket start, aligned to the first reading after the last gap."""
    order_by = ["micros", "reading_id"]
    lagged = (
        SkewAwareGroups.of(readings, hot_keys, order_by)
        .with_max_before("previous", "micros")
        .rows
    )
    is_same_session = F.coalesce(
        F.col("micros") - F.col("previous") < width, F.lit(False)
    )
    lagged = lagged.withColumn("opens", F.when(~is_same_session, F.col("micros")))
    sessionized = (
        SkewAwareGroups.of(lagged, hot_keys, order_by)
        .with_max_before("opened", "opens")
        .rows
    )
    bucket_start = (
        F.col("micros") - (F.col("micros") - F.coalesce("opens", "opened")) % width
    )
    return materialize(
        sessionized.select(
            *readings.drop("micros").columns, bucket_start.alias("moment")
        )
    )


def _get_concurrent_observations(readings: DataFrame) -> DataFrame:
    """Return each non-constant sensor's standardized mean per bucket shared with another sensor."""
    sensor_stats = readings.groupBy(*_SENSOR_KEYS).agg(
        F.avg("value").alias("centre"), F.stddev_pop("value").alias("scale")
    )
    varying_sensors = sensor_stats.filter(is_finite("scale") & (F.col("scale") > 0))
    means = readings.groupBy(*_TIME_BUCKET_KEYS, "tag_id").agg(
        F.avg("value").alias("mean")
    )
    observations = attach(means, varying_sensors, _SENSOR_KEYS, "inner")
    observations = observations.withColumn(
        "company", F.count("*").over(Window.partitionBy(*_TIME_BUCKET_KEYS))
    )
    concurrent = observations.filter(F.col("company") > 1)
    eligible_sensors = (
        concurrent.groupBy(*_SENSOR_KEYS)
        .count()
        .filter(F.col("count") >= MIN_SHARED_BUCKETS)
    )
    standardized = (F.col("mean") - F.col("centre")) / F.col("scale")
    eligible = attach(concurrent, eligible_sensors, _SENSOR_KEYS, "left_semi")
    return eligible.withColumns({"standard": standardized, "votes": F.lit(True)}).drop(
        "mean", "company"
    )


def _fit_factor_model(
    observations: DataFrame, model: DataFrame, n_sensors: int, n_iterations: int
) -> DataFrame:
    """Fit each sensor's ``loading`` and ``noise`` by EM, reusing one shuffle by time bucket."""
    bucket_window = Window.partitionBy(*_TIME_BUCKET_KEYS)
    posterior_var = 1 / (1 + F.sum(_precision()).over(bucket_window))
    posterior_mean = posterior_var * F.sum(_weighted_observation()).over(bucket_window)
    # Rescaling the factor to unit variance each time makes EM converge in a few iterations.
    factor_std = F.sqrt(F.avg(F.col("load") ** 2 + F.col("doubt")))
    loading = F.avg(F.col("standard") * F.col("load")) / factor_std
    noise = F.greatest(F.avg(F.col("standard") ** 2) - loading**2, F.lit(MIN_NOISE))
    by_bucket = (
        observations.select(*_TIME_BUCKET_KEYS, "tag_id", "standard")
        .repartition(*_TIME_BUCKET_KEYS)
        .persist()
    )
    try:
        for _ in range(n_iterations):
            model = broadcast_if_small(model, n_sensors)
            posteriors = attach(by_bucket, model, _SENSOR_KEYS).withColumns(
                {"doubt": posterior_var, "load": posterior_mean}
            )
            by_sensor = posteriors.groupBy(*_SENSOR_KEYS)
            model = materialize(
                by_sensor.agg(loading.alias("loading"), noise.alias("noise"))
            )
    finally:
        by_bucket.unpersist()
    return broadcast_if_small(model, n_sensors)


def _with_prediction(observations: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``expected`` value and ``variance`` predicted from the ``n_peers`` inlier peers."""

    def sum_over_peers(term: Column) -> Column:
        contribution = F.when(F.col("votes"), term).otherwise(0)
        return (
            F.sum(contribution).over(Window.partitionBy(*_TIME_BUCKET_KEYS))
            - contribution
        )

    terms = {
        "n_peers": F.lit(1),
        "precision": _precision(),
        "evidence": _weighted_observation(),
    }
    peer_sums = attach(observations, model, _SENSOR_KEYS).withColumns(
        {n: sum_over_peers(t) for n, t in terms.items()}
    )
    return peer_sums.selectExpr(
        *observations.columns,
        "n_peers",
        "if(n_peers > 0, loading * evidence / (1 + precision), NULL) AS expected",
        "noise + loading * loading / (1 + precision) AS variance",
    )


def _precision() -> Column:
    return F.col("loading") ** 2 / F.col("noise")


def _weighted_observation() -> Column:
    return F.col("loading") / F.col("noise") * F.col("standard")


def _standardized_residual(standard: Column) -> Column:
    return F.abs(standard - F.col("expected")) / F.sqrt("variance")
