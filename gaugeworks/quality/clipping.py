"""Iterative spike removal, which detects spikes masked by larger ones."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.lineage import materialize
from gaugeworks.operators.frames import union_all
from gaugeworks.operators.groups import HotKeys
from gaugeworks.operators.joins import attach
from gaugeworks.operators.quantiles import histogram, compute_median_and_mad
from gaugeworks.quality.rules import SERIES_KEY, QualityRules

_CLIP_RESULT_SCHEMA = "n_rounds int, n_first long, n_removed long, n_kept long, median_value double, mad double"


def clip_spikes(readings: DataFrame, rules: QualityRules) -> DataFrame:
    """Iteratively remove spikes from each series until none are detected.

    Returns the number of passes that removed rows, the rows removed in the first pass and in total,
    and the count, median and median absolute deviation (MAD) of the remaining values.

    A normal series runs all its passes in a single task. A hot series is first aggregated into a
    histogram. If that is still too large, each pass is distributed across the cluster.
    """
    values = readings.where(F.isnotnull("tag_id")).selectExpr(
        *SERIES_KEY, "value", "1L AS weight"
    )
    small, large = HotKeys.find(values, SERIES_KEY).split(values)
    if large is not None:
        counts = histogram(large, SERIES_KEY, "value")
        remaining_hot_keys = HotKeys.find(counts, SERIES_KEY)
        small = small.unionByName(remaining_hot_keys.split(counts)[0])
        large = remaining_hot_keys.split(large)[1]
    clipped = _clip_with_udf(small, rules)
    return (
        clipped
        if large is None
        else clipped.unionByName(_clip_distributed(large, rules))
    )


def _clip_with_udf(counts: DataFrame, rules: QualityRules) -> DataFrame:
    deviations = rules.deviations
    min_rows = rules.min_series_rows

    @F.arrow_udf(_CLIP_RESULT_SCHEMA)
    def clip(histograms: pa.Array, n_nulls: pa.Array) -> pa.Array:
        series_ids = np.repeat(
            np.arange(len(histograms)), histograms.value_lengths().to_numpy()
        )
        values, weights = (field.to_numpy() for field in histograms.flatten().flatten())
        result = _clip_histograms(
            series_ids, values, weights, min_rows - n_nulls.to_numpy(), deviations
        )
        columns = [pa.array(column, from_pandas=True) for column in result.values()]
        return pa.StructArray.from_arrays(columns, list(result))

    is_null = F.isnull("value")
    aggregated = counts.groupBy(*SERIES_KEY).agg(
        F.collect_list(F.when(~is_null, F.struct("value", "weight"))).alias(
            "histogram"
        ),
        F.sum(F.when(is_null, F.col("weight")).otherwise(0)).alias("n_blank"),
    )
    return aggregated.withColumn("outcome", clip("histogram", "n_blank")).select(
        *SERIES_KEY, "outcome.*"
    )


def _clip_histograms(
    series_ids: np.ndarray,
    values: np.ndarray,
    weights: np.ndarray,
    min_counts: np.ndarray,
    deviations: float,
) -> dict[str, np.ndarray]:
    """Clip a batch of histograms at once; ``series_ids`` maps each value to its histogram."""
    n_series = len(min_counts)
    n_kept = np.bincount(series_ids, weights, n_series).astype(np.int64)
    n_passes = np.zeros(n_series, np.int32)
    n_first, n_removed = np.zeros((2, n_series), np.int64)
    median, mad = np.full((2, n_series), np.nan)
    while len(series_ids):
        active = np.unique(series_ids)
        median[active] = _weighted_medians(series_ids, values, weights)
        mad[active] = _weighted_medians(
            series_ids, np.abs(values - median[series_ids]), weights
        )
        testable = (n_kept >= min_counts) & (mad > 0)
        lower = median - deviations * mad
        upper = median + deviations * mad
        is_spike = testable[series_ids] & (
            (values < lower[series_ids]) | (values > upper[series_ids])
        )
        n_spikes = np.bincount(
            series_ids[is_spike], weights[is_spike], n_series
        ).astype(np.int64)
        n_first = np.where(n_passes == 0, n_spikes, n_first)
        n_passes += n_spikes > 0
        n_removed = n_removed + n_spikes
        n_kept = n_kept - n_spikes
        retest_mask = ~is_spike & (n_spikes[series_ids] > 0)
        series_ids = series_ids[retest_mask]
        values = values[retest_mask]
        weights = weights[retest_mask]
    return {
        "n_rounds": n_passes,
        "n_first": n_first,
        "n_removed": n_removed,
        "n_kept": n_kept,
        "median_value": median,
        "mad": mad,
    }


def _weighted_medians(
    series_ids: np.ndarray, values: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    order = np.lexsort((values, series_ids))
    sorted_values = values[order]
    cumulative_weights = np.cumsum(weights[order])
    sizes = np.bincount(series_ids, weights).astype(np.int64)
    sizes = sizes[sizes > 0]
    offsets = np.cumsum(sizes) - sizes
    low = sorted_values[np.searchsorted(cumulative_weights, offsets + (sizes + 1) // 2)]
    high = sorted_values[np.searchsorted(cumulative_weights, offsets + sizes // 2 + 1)]
    return low / 2 + high / 2


def _clip_distributed(remaining: DataFrame, rules: QualityRules) -> DataFrame:
    pass_summaries = []
    for pass_no in count():
        values = materialize(remaining.select(*SERIES_KEY, "value"))
        with_stats = attach(
            values, compute_median_and_mad(values, SERIES_KEY, "value"), SERIES_KEY
        )
        summary = materialize(
            with_stats.groupBy(*SERIES_KEY, "median_value", "mad").agg(
                F.lit(pass_no).alias("pass_no"),
                F.count_if(rules.is_spike()).alias("removed"),
                F.count("value").alias("n_values"),
            )
        )
        pass_summaries.append(summary)
        unconverged = summary.where(F.col("removed") > 0).select(*SERIES_KEY)
        if unconverged.isEmpty():
            break
        remaining = attach(
            with_stats.where(~rules.is_spike()), unconverged, SERIES_KEY, "left_semi"
        )
    return (
        union_all(pass_summaries)
        .groupBy(*SERIES_KEY)
        .agg(
            F.max("pass_no").alias("n_rounds"),
            F.min_by("removed", "pass_no").alias("n_first"),
            F.sum("removed").alias("n_removed"),
            F.min("n_values").alias("n_kept"),
            F.max_by("median_value", "pass_no").alias("median_value"),
            F.max_by("mad", "pass_no").alias("mad"),
        )
    )
