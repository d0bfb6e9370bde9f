"""Per-tenant delivery metrics for late-arriving and duplicate readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.times import SECONDS_PER_DAY, seconds_between, utc_month
from gaugeworks.lineage import checkpoint, materialize
from gaugeworks.operators.frames import add_pushdown_barrier
from gaugeworks.operators.groups import SkewAwareGroups
from gaugeworks.operators.joins import attach
from gaugeworks.operators.quantiles import compute_exact_medians
from gaugeworks.quality.rules import SERIES_KEY, QualityRules, has_key

# 2^14 registers per HyperLogLog sketch give a standard error of 0.8 percent.
_SKETCH_PRECISION = 14


def compute_lateness(readings: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute arrival delay statistics and backfill counts per tenant and month received.

    A reading is a backfill if an earlier batch delivered a later timestamp for the same sensor.
    Readings with an invalid or out-of-range timestamp are excluded.
    """
    group_keys = ["tenant", "received_month"]
    delays = checkpoint(
        add_pushdown_barrier(readings, "ts")
        .filter(rules.in_range())
        .select(
            *SERIES_KEY,
            "ts",
            "tenant",
            utc_month("received_at").alias("received_month"),
            seconds_between("ts", "received_at").alias("delay"),
        )
    )
    series = delays.filter(F.isnotnull("tag_id")).groupBy(*SERIES_KEY)
    latest_timestamps = materialize(series.agg(F.max("ts").alias("newest")))
    high_watermarks = SkewAwareGroups.of(
        latest_timestamps, ["tag_id"], ["batch_id"]
    ).with_max_before("frontier", "newest")
    counts = (
        attach(delays, materialize(high_watermarks.rows), SERIES_KEY)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("ts") < F.col("frontier")).alias("n_backfill"),
            F.count_if(F.col("delay") > SECONDS_PER_DAY).alias("n_over_day"),
            F.max("delay").alias("max_delay"),
        )
    )
    medians = compute_exact_medians(delays, group_keys, F.col("delay"), "median_delay")
    return attach(counts, medians, group_keys).select(
        *group_keys, "n_rows", "n_backfill", "n_over_day", "median_delay", "max_delay"
    )


def estimate_distinct_counts(readings: DataFrame) -> DataFrame:
    """Estimate distinct sensors and readings per tenant, by month received and in total ('all').

    The totals merge the monthly sketches, so the readings are scanned once and never shuffled.
    """
    monthly_sketches = (
        add_pushdown_barrier(readings, "ts")
        .filter(has_key())
        .groupBy("tenant", utc_month("received_at").alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("tag_id", _SKETCH_PRECISION).alias("tags"),
            F.hll_sketch_agg(F.xxhash64("tag_id", "ts"), _SKETCH_PRECISION).alias(
                "keys"
            ),
        )
    )
    periods = monthly_sketches.withColumn(
        "received_month", F.explode(F.array("month", F.lit("all")))
    )
    return periods.groupBy("tenant", "received_month").agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("tags")).alias("approx_tags"),
        F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("approx_keys"),
    )
