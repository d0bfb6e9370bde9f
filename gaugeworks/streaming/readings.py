"""Streaming jobs for sensor readings.

Loggers deliver backfills years late, so any watermark would drop valid data. These jobs therefore
store their state in tables, and each micro-batch reads only the part it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugeworks.functions.times import utc_month
from gaugeworks.jobs.messages import build_quality_messages
from gaugeworks.lineage import checkpoint, materialize
from gaugeworks.operators.frames import union_all
from gaugeworks.operators.groups import SkewAwareGroups
from gaugeworks.operators.runs import with_runs
from gaugeworks.quality.findings import build_quality_events
from gaugeworks.quality.rules import (
    READING_KEY,
    QualityRules,
    has_key,
    is_healthy,
    parse_staged,
)
from gaugeworks.quality.validation import flag_and_group_by_key, label_flagged_readings
from gaugeworks.series.sampling import distinct_samples, filter_valid_readings
from gaugeworks.session import run_concurrently
from gaugeworks.store.history import TimeCoverage
from gaugeworks.store.readings import new_readings
from gaugeworks.store.tables import QUALITY_EVENTS, READINGS, Table
from gaugeworks.store.warehouse import Warehouse
from gaugeworks.streaming.sinks import UpsertTable, for_each_micro_batch

NEW_READINGS = Table(
    "new_readings",
    "tag_id long, ts timestamp, batch_id long, row_seq long, value double, month string",
    key=READING_KEY,
    partition_by=("month",),
)
HEALTHY_KEYS = Table(
    "healthy_keys",
    "tag_id long, ts timestamp, version long, month string",
    key=READING_KEY,
    partition_by=("month",),
)
SENSOR_RUNS = UpsertTable(
    "sensor_runs",
    """
    tag_id long, n_rows long, n_episodes long, n_frozen long, longest_run long,
    current_value double, current_run long
    """,
    key=("tag_id",),
)
CURRENT_VALUES = UpsertTable(
    "current_values",
    """
    tag_id long, reading_id long, ts timestamp, value double,
    previous_reading_id long, previous_ts timestamp, previous_value double
    """,
    key=("tag_id",),
)


def publish_quality_events(
    staged: DataFrame, warehouse: Warehouse, rules: QualityRules
) -> DataStreamWriter:
    """Validate staged readings and publish one quality event per job.

    Micro-batches must contain complete jobs and arrive in batch order. The keys of healthy rows
    are stored as history for later micro-batches; a retried micro-batch ignores its own keys.
    """

    def validate_batch(batch_df: DataFrame, version: int) -> None:
        parsed = checkpoint(parse_staged(batch_df).drop("value_text"))
        readings = parsed.drop("file_name")
        coverage = TimeCoverage.of(readings)
        prior_keys = warehouse.read_near(HEALTHY_KEYS, coverage).filter(
            F.col("version") < version
        )
        history = union_all([warehouse.read_near(READINGS, coverage), prior_keys])
        key_groups = flag_and_group_by_key(readings, rules, "ts_text")
        labelled = checkpoint(
            label_flagged_readings(key_groups, history).drop("ts_text")
        )
        healthy = labelled.filter(is_healthy() & has_key()).withColumn(
            "version", F.lit(version)
        )
        events = build_quality_messages(build_quality_events(labelled, parsed))
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.append(HEALTHY_KEYS, _partition_by_month(healthy)),
            lambda: warehouse.append_missing(QUALITY_EVENTS, events),
        )

    projected = staged.drop("received_at", "asset_id", "equipment_id")
    return for_each_micro_batch(
        projected, warehouse, QUALITY_EVENTS.name, validate_batch
    )


def append_new_readings(
    staged: DataFrame, warehouse: Warehouse, rules: QualityRules
) -> DataStreamWriter:
    """Append the first valid reading per sensor and timestamp not already stored or streamed."""

    def deduplicate_batch(batch_df: DataFrame, _: int) -> None:
        valid = checkpoint(batch_df).filter(
            has_key() & F.isnotnull("value") & rules.in_range()
        )
        coverage = TimeCoverage.of(valid)
        seen = union_all(
            warehouse.read_near(table, coverage) for table in (READINGS, NEW_READINGS)
        )
        warehouse.append(
            NEW_READINGS,
            _partition_by_month(new_readings(valid, seen, "batch_id", "row_seq")),
        )

    readings = parse_staged(staged).select(*READING_KEY, "batch_id", "row_seq", "value")
    return for_each_micro_batch(
        readings, warehouse, NEW_READINGS.name, deduplicate_batch
    )


def track_frozen_sensors(
    staged: DataFrame, warehouse: Warehouse, rules: QualityRules
) -> DataStreamWriter:
    """Track each sensor's runs of consecutive equal values across files and restarts.

    Each micro-batch is aggregated to one summary per sensor, in parallel even for skewed sensors,
    and the summary is merged with the sensor's open run. Micro-batches must arrive in row order.
    """

    def upsert_batch(batch_df: DataFrame, version: int) -> None:
        summaries = materialize(_summarise_runs(checkpoint(batch_df), rules))
        state = SENSOR_RUNS.read_before(warehouse, version, summaries)
        SENSOR_RUNS.upsert(
            warehouse, _merge_run_summaries(state, summaries, rules), version
        )

    readings = parse_staged(staged.filter(F.isnotnull("tag_id")))
    arrivals = readings.select(
        "tag_id", "value", F.struct("batch_id", "row_seq").alias("arrival")
    )
    return for_each_micro_batch(arrivals, warehouse, SENSOR_RUNS.name, upsert_batch)


def track_current_values(readings: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Track each sensor's two latest healthy readings, regardless of arrival order."""
    fields = ("reading_id", "ts", "value")

    def upsert_batch(batch_df: DataFrame, version: int) -> None:
        state = CURRENT_VALUES.read_before(warehouse, version, batch_df)
        previous = state.selectExpr(
            "tag_id", *[f"previous_{name} AS {name}" for name in fields]
        )
        candidates = distinct_samples(union_all([batch_df, state, previous]))
        # Spark limits each task to its two latest rows per sensor before the window shuffle.
        recency_rank = F.row_number().over(
            Window.partitionBy("tag_id").orderBy(F.desc("ts"))
        )
        latest = candidates.withColumn("age", recency_rank).filter(F.col("age") <= 2)
        agg_exprs = [
            F.max(F.when(F.col("age") == rank, F.col(name))).alias(prefix + name)
            for rank, prefix in ((1, ""), (2, "previous_"))
            for name in fields
        ]
        CURRENT_VALUES.upsert(
            warehouse, latest.groupBy("tag_id").agg(*agg_exprs), version
        )

    healthy = (
        filter_valid_readings(readings)
        .filter(is_healthy())
        .select("tag_id", *fields, "quality")
    )
    return for_each_micro_batch(healthy, warehouse, CURRENT_VALUES.name, upsert_batch)


def _partition_by_month(df: DataFrame) -> DataFrame:
    with_month = df.withColumn("month", utc_month("ts"))
    return with_month.hint("rebalance", "month").sortWithinPartitions(
        "month", *READING_KEY
    )


def _count_frozen_rows(length: Column, rules: QualityRules) -> Column:
    return F.greatest(length - rules.frozen_run + 1, F.lit(0))


def _count_episodes(length: Column, rules: QualityRules) -> Column:
    return (length >= rules.frozen_run).cast("long")


def _summarise_runs(readings: DataFrame, rules: QualityRules) -> DataFrame:
    run_rows = with_runs(
        SkewAwareGroups.of(readings, ["tag_id"], ["arrival"]), "value", "arrival"
    ).rows
    runs = run_rows.groupBy("tag_id", "run_start").agg(
        F.count("*").alias("n_rows"),
        F.count("value").alias("length"),
        F.max("value").alias("value"),
    )
    return runs.groupBy("tag_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(_count_episodes(F.col("length"), rules)).alias("n_episodes"),
        F.sum(_count_frozen_rows(F.col("length"), rules)).alias("n_frozen"),
        F.max("length").alias("longest_run"),
        F.count("*").alias("n_runs"),
        F.min_by(F.struct("value", "length"), "run_start").alias("head"),
        F.max_by(F.struct("value", "length"), "run_start").alias("tail"),
    )


def _merge_run_summaries(
    state: DataFrame, summaries: DataFrame, rules: QualityRules
) -> DataFrame:
    """Merge batch summaries into the previous totals, counting a run that spans both once."""
    previous = state.select("tag_id", F.struct(*state.columns).alias("old"))
    open_len = F.expr("if(old.current_value = head.value, old.current_run, 0)")
    head_len = F.col("head.length")
    merged_len = open_len + head_len

    def total(name: str) -> Column:
        return F.zeroifnull(f"old.{name}") + F.col(name)

    adjusted_counts = {
        name: total(name)
        + count(merged_len, rules)
        - count(open_len, rules)
        - count(head_len, rules)
        for name, count in (
            ("n_episodes", _count_episodes),
            ("n_frozen", _count_frozen_rows),
        )
    }
    return summaries.join(previous, "tag_id", "left").select(
        "tag_id",
        total("n_rows").alias("n_rows"),
        *[column.alias(name) for name, column in adjusted_counts.items()],
        F.greatest("old.longest_run", "longest_run", merged_len).alias("longest_run"),
        F.col("tail.value").alias("current_value"),
        F.when(F.col("n_runs") == 1, merged_len)
        .otherwise(F.col("tail.length"))
        .alias("current_run"),
    )
