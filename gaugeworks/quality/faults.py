"""Find the rows that violate each quality rule, with diagnostic columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.numbers import finite_or_null
from gaugeworks.operators.frames import add_pushdown_barrier, union_all
from gaugeworks.operators.groups import (
    SkewAwareGroups,
    HotKeys,
    aggregate_in_one_shuffle,
)
from gaugeworks.quality.rules import (
    READING_KEY,
    SERIES_KEY,
    QualityRules,
    has_key,
    with_series_runs,
    with_series_median_and_mad,
)
from gaugeworks.store.history import TimeCoverage


def find_unparsed(readings: DataFrame) -> DataFrame:
    """Return readings with an unparseable timestamp (``bad_time``) or value (``bad_value``)."""
    flags = {"bad_time": F.isnull("ts"), "bad_value": F.isnull("value")}
    return readings.withColumns(flags).filter(F.col("bad_time") | F.col("bad_value"))


def find_duplicates(readings: DataFrame, time_key: str) -> DataFrame:
    """Return duplicates by series and timestamp, with ``occurrence`` and ``first_row_seq``."""
    grouped = SkewAwareGroups.of(readings, [*SERIES_KEY, time_key], ["row_seq"])
    ranked = grouped.with_position("occurrence").with_aggregates(
        first_row_seq=F.min("row_seq")
    )
    return ranked.rows.filter(F.col("occurrence") > 1)


def find_out_of_range(readings: DataFrame, rules: QualityRules) -> DataFrame:
    """Return readings with an out-of-range timestamp; ``fault`` is 'too_old' or 'future'."""
    fault = F.when(rules.too_old(), "too_old").when(rules.in_future(), "future")
    return (
        add_pushdown_barrier(readings, "ts")
        .withColumn("fault", fault)
        .filter(F.isnotnull("fault"))
    )


def compute_series_statistics(readings: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the row count, exact median, MAD and spike bounds of each series."""
    with_stats = with_series_median_and_mad(readings.filter(F.isnotnull("tag_id")))
    series_stats = with_stats.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("n_rows"),
        F.count("value").alias("n_values"),
        F.max("median_value").alias("median_value"),
        F.max("mad").alias("mad"),
    )
    lower, upper = rules.bounds()
    return series_stats.withColumns(
        {"lower_bound": lower, "upper_bound": upper, "testable": rules.testable()}
    )


def find_spikes(readings: DataFrame, rules: QualityRules) -> DataFrame:
    """Return readings outside their series' spike bounds; ``side`` is 'low' or 'high'."""
    side = F.when(F.col("value") < F.col("median_value"), "low").otherwise("high")
    return (
        with_series_median_and_mad(readings)
        .filter(rules.is_spike())
        .withColumn("side", side)
    )


def frozen(readings: DataFrame, rules: QualityRules) -> DataFrame:
    """Return frozen sensor readings, with their ``run_position`` and ``run_start_seq``."""
    frozen_readings = with_series_runs(readings).filter(rules.is_frozen())
    return frozen_readings.withColumnRenamed("run_start", "run_start_seq")


def find_frozen_runs(readings: DataFrame, rules: QualityRules) -> DataFrame:
    """Summarise each run that reaches the frozen threshold, including its leading healthy rows."""
    valid_ts = F.when(rules.in_range(), F.col("ts"))
    with_runs = with_series_runs(readings.filter(F.isnotnull("tag_id")))
    runs = with_runs.groupBy(
        "batch_id", F.col("run_start").alias("start_seq"), "tag_id"
    ).agg(
        F.max("row_seq").alias("end_seq"),
        F.count("value").alias("n_rows"),
        F.max("value").alias("value"),
        F.min(valid_ts).alias("first_ts"),
        F.max(valid_ts).alias("last_ts"),
    )
    return runs.filter(F.col("n_rows") >= rules.frozen_run)


def find_already_stored(readings: DataFrame, store: DataFrame) -> DataFrame:
    """Return readings whose key is already stored, with the match count and first reading id.

    Time coverage is computed once and used both to prune the store scan and to rule out hot keys.
    """
    footprint = TimeCoverage.of(readings)
    hot_keys = HotKeys.find(readings, READING_KEY, at_most=footprint.most_rows)
    with_matches = SkewAwareGroups.of(
        add_pushdown_barrier(readings, "ts"), hot_keys
    ).with_aggregates_of(
        footprint.narrow(store),
        n_stored=F.count("*"),
        first_reading_id=F.min("reading_id"),
    )
    return with_matches.rows.filter(F.isnotnull("n_stored"))


def find_conflicts(readings: DataFrame, store: DataFrame) -> DataFrame:
    """Return reading keys delivered with a value that differs from an earlier or stored one.

    Silently dropping these duplicates could hide a correction.
    """
    arrival_order = F.struct("batch_id", "row_seq").alias("arrival")
    staged = readings.select(*READING_KEY, "value", arrival_order)
    history = TimeCoverage.of(readings).narrow(store)
    stored = history.select(
        *READING_KEY, finite_or_null(F.col("value")).alias("value"), "reading_id"
    )
    combined = union_all([staged, stored])
    valid = add_pushdown_barrier(combined, "ts", "value").filter(
        has_key() & F.isnotnull("value")
    )
    key_summary = aggregate_in_one_shuffle(
        valid, HotKeys.find(combined, READING_KEY), _summarise_versions
    )
    return key_summary.filter((F.col("n_staged") > 0) & (F.col("n_values") > 1))


def _summarise_versions(pool: DataFrame) -> DataFrame:
    versions = pool.groupBy(*READING_KEY, "value").agg(
        F.count("arrival").alias("n_staged"),
        F.count("reading_id").alias("n_stored"),
        F.min("reading_id").alias("reading_id"),
        F.max("arrival").alias("arrival"),
    )
    return versions.groupBy(*READING_KEY).agg(
        F.sum("n_staged").alias("n_staged"),
        F.sum("n_stored").alias("n_stored"),
        F.count("*").alias("n_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.min_by("value", "reading_id").alias("stored_value"),
        F.max_by("value", "arrival").alias("latest_value"),
    )
