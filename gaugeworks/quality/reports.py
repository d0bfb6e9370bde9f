"""Data-quality reports by asset, tenant, sensor and day."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.catalog.lookups import Catalog
from gaugeworks.functions.times import utc_date
from gaugeworks.operators.frames import create_local_df, union_all
from gaugeworks.quality.rules import QualityRules, is_healthy, group_series_with_stats


def count_labels_by_asset(labelled: DataFrame, catalog: Catalog) -> DataFrame:
    """Count rows per asset and label. Sensors with no asset in the catalog are grouped together."""
    tag_counts = labelled.groupBy("tag_id", "quality").count()
    tag_assets = catalog.hierarchy().filter(F.isnotnull("asset_name"))
    joined = tag_counts.join(
        tag_assets.select("tag_id", "asset_id", "asset_name"), "tag_id", "left"
    )
    return joined.groupBy("asset_id", "quality", "asset_name").agg(
        F.sum("count").alias("n_rows")
    )


def rollup_quality_counts(labelled: DataFrame) -> DataFrame:
    """Count each fault type at three rollup levels: 'equipment', 'tenant' and 'all'."""
    conditions = {
        "n_healthy": is_healthy(),
        "n_outlier": "is_outlier",
        "n_spike": "is_spike",
        "n_frozen": "is_frozen",
        "n_known": "is_known",
    }
    # Pre-aggregate per series, because rollups and distinct counts multiply their input rows.
    series_counts = labelled.groupBy("tenant", "equipment_id", "job_id", "tag_id").agg(
        F.count("*").alias("n_rows"),
        *[F.count_if(cond).alias(name) for name, cond in conditions.items()],
    )
    level = (
        F.when(F.grouping("tenant") == 1, "all")
        .when(F.grouping("equipment_id") == 1, "tenant")
        .otherwise("equipment")
    )
    # A zero-count placeholder ensures the grand total row exists even if the input is empty.
    placeholder = create_local_df(labelled.sparkSession, [{"n_rows": 0}], "n_rows long")
    report = (
        union_all([series_counts, placeholder])
        .rollup("tenant", "equipment_id")
        .agg(
            level.alias("level"),
            F.count_distinct("job_id").alias("n_jobs"),
            F.count_distinct("tag_id").alias("n_tags"),
            *[
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("n_rows", *conditions)
            ],
        )
    )
    healthy_share = F.try_divide("n_healthy", "n_rows").alias("healthy_share")
    return report.filter((F.col("n_rows") > 0) | (F.col("level") == "all")).select(
        "level",
        "tenant",
        "equipment_id",
        "n_rows",
        "n_jobs",
        "n_tags",
        *conditions,
        healthy_share,
    )


def compute_daily_trend(readings: DataFrame, rules: QualityRules) -> DataFrame:
    """Count spikes and frozen rows per tenant and UTC day, with their rolling 7-day rates."""
    daily_counts = (
        group_series_with_stats(readings)
        .rows.filter(rules.in_range())
        .groupBy("tenant", utc_date("ts").alias("reading_date"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(rules.is_spike()).alias("n_spike"),
            F.count_if(rules.is_frozen()).alias("n_frozen"),
        )
    )
    # Window partitions stay small: a tenant has at most one row per day of the accepted time range.
    window_7d = (
        Window.partitionBy("tenant")
        .orderBy(F.unix_date("reading_date"))
        .rangeBetween(-6, 0)
    )
    n_rows_7d = F.sum("n_rows").over(window_7d)
    return daily_counts.withColumns(
        {
            "spike_rate_7d": F.sum("n_spike").over(window_7d) / n_rows_7d,
            "frozen_rate_7d": F.sum("n_frozen").over(window_7d) / n_rows_7d,
        }
    )


def find_most_faulty_tags(
    readings: DataFrame, tags: DataFrame, rules: QualityRules, top_n: int = 10
) -> DataFrame:
    """Return each tenant's sensors with the most spikes, frozen rows and invalid values."""
    is_faulty = rules.is_spike() | rules.is_frozen() | F.isnull("value")
    batch_counts = (
        group_series_with_stats(readings.filter(F.isnotnull("tag_id")))
        .rows.groupBy("tenant", "tag_id", "batch_id")
        .agg(F.count("*").alias("n_rows"), F.count_if(is_faulty).alias("n_faulty"))
    )
    tag_counts = batch_counts.groupBy("tenant", "tag_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_faulty").alias("n_faulty"),
        F.count_if(F.col("n_faulty") > 0).alias("n_faulty_batches"),
    )
    # Spark keeps only each task's top N rows per tenant before it shuffles for this window.
    rank_window = Window.partitionBy("tenant").orderBy(F.desc("n_faulty"), "tag_id")
    top_tags = (
        tag_counts.filter(F.col("n_faulty") > 0)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
    )
    joined = top_tags.join(
        tags.select("tag_id", F.col("name").alias("tag_name")), "tag_id", "left"
    )
    faulty_share = (F.col("n_faulty") / F.col("n_rows")).alias("faulty_share")
    return joined.select(
        "tenant",
        "place",
        "tag_id",
        "tag_name",
        "n_rows",
        "n_faulty",
        "n_faulty_batches",
        faulty_share,
    )


def sweep_thresholds(
    readings: DataFrame,
    rules: QualityRules,
    deviations: Sequence[float] = (2, 3, 4, 6),
    run_lengths: Sequence[int] = (3, 5, 10),
) -> DataFrame:
    """Count the rows per tenant that each pair of spike and frozen thresholds would reject.

    Series statistics are computed once. Rows are then pre-aggregated by the thresholds they
    violate, and only that small result is exploded across the threshold pairs.
    """
    spike_cols = [f"spike_{index}" for index in range(len(deviations))]
    frozen_cols = [f"frozen_{index}" for index in range(len(run_lengths))]
    flags = [
        *[
            replace(rules, deviations=k).is_spike().alias(n)
            for k, n in zip(deviations, spike_cols)
        ],
        *[
            replace(rules, frozen_run=k).is_frozen().alias(n)
            for k, n in zip(run_lengths, frozen_cols)
        ],
    ]
    flag_counts = (
        group_series_with_stats(readings).rows.groupBy("tenant", *flags).count()
    )
    threshold_pairs = [
        F.struct(
            F.lit(deviation).alias("deviations"),
            F.lit(run_length).alias("run_length"),
            F.col(spike_col).alias("is_spike"),
            F.col(frozen_col).alias("is_frozen"),
        )
        for (deviation, spike_col), (run_length, frozen_col) in product(
            zip(deviations, spike_cols), zip(run_lengths, frozen_cols)
        )
    ]

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        flag_counts.select("tenant", "count", F.inline(F.array(*threshold_pairs)))
        .groupBy("tenant", "deviations", "run_length")
        .agg(
            F.sum("count").alias("n_rows"),
            count_rows_where(F.col("is_spike")).alias("n_spike"),
            count_rows_where(F.col("is_frozen")).alias("n_frozen"),
            count_rows_where(F.col("is_spike") | F.col("is_frozen")).alias("n_either"),
        )
    )
