"""Validation of readings against all quality rules."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampType

from gaugeworks.functions.numbers import finite_or_null, parse_number
from gaugeworks.functions.times import parse_time
from gaugeworks.lineage import checkpoint, materialize
from gaugeworks.operators.frames import union_all
from gaugeworks.operators.groups import (
    SkewAwareGroups,
    HotKeys,
    Transform,
    get_target_task_rows,
)
from gaugeworks.quality.findings import (
    REQUIRED_COLUMNS,
    get_batch_metadata,
    build_rule_findings,
)
from gaugeworks.quality.rules import (
    READING_KEY,
    SERIES_KEY,
    QualityRules,
    has_key,
    group_series_with_stats,
    quality_label,
)
from gaugeworks.session import run_concurrently
from gaugeworks.store.history import TimeCoverage


@dataclass(frozen=True)
class ValidationResult:
    """Labelled rows, plus one human-readable finding per batch and missing column or failed rule."""

    rows: DataFrame
    findings: DataFrame
    missing_columns: tuple[str, ...]


def validate(
    df: DataFrame, rules: QualityRules, store: DataFrame | None = None
) -> ValidationResult:
    """Label every row of a DataFrame with ``timestamp``, ``tag_id`` and ``value`` columns.

    Timestamps and values may be typed or strings. ``row_seq`` defines the row order and is
    required, since DataFrames are unordered. Without ``batch_id`` the whole input is one batch.

    A missing ``timestamp`` or ``value`` is reported and treated as null. A missing ``tag_id`` is
    reported and disables the rules that compare a sensor's rows. Rows are checked against
    historical readings only if a ``store`` is given.

    In the result, ``timestamp`` and ``value`` are parsed, and ``file_name`` is that of the batch.
    """
    input_columns = set(df.columns)
    if "row_seq" not in input_columns:
        raise ValueError("Readings need a row_seq column that gives their order.")
    defaults = {
        "timestamp": F.lit(None).cast("timestamp"),
        "value": F.lit(None).cast("double"),
        "tag_id": F.lit(None).cast("long"),
        "file_name": F.lit(None).cast("string"),
        "batch_id": F.lit(0).cast("long"),
    }
    df = df.withColumns(
        {n: column for n, column in defaults.items() if n not in input_columns}
    )
    parsed = df.withColumns(
        {"ts": _parse_timestamp_column(df), "value": _parse_value_column(df)}
    )
    time_key = "timestamp" if {"timestamp", "tag_id"} <= input_columns else None
    missing_columns = tuple(
        name for name in REQUIRED_COLUMNS if name not in input_columns
    )

    def label_and_materialize() -> DataFrame:
        labelled = label_readings(parsed.drop("file_name"), rules, store, time_key)
        return materialize(labelled.drop("timestamp"))

    labelled, batch_metadata = run_concurrently(
        df.sparkSession,
        label_and_materialize,
        lambda: materialize(get_batch_metadata(df, "file_name")),
    )
    # Aggregating tells the optimizer batch_id is unique, so it prunes the join if file_name is unused.
    file_names = batch_metadata.groupBy("batch_id").agg(
        F.max("file_name").alias("file_name")
    )
    rows = labelled.withColumn("timestamp", F.col("ts")).join(
        file_names, "batch_id", "left"
    )
    return ValidationResult(
        rows,
        build_rule_findings(labelled, batch_metadata, rules, missing_columns),
        missing_columns,
    )


def label_readings(
    readings: DataFrame,
    rules: QualityRules,
    store: DataFrame | None,
    time_key: str | None,
) -> DataFrame:
    """Add every rule's flag and the ``quality`` label to parsed readings.

    The ``store`` scan is pruned to the time ranges and sensors covered by the readings.
    """
    if store is None:
        return label_flagged_readings(
            flag_and_group_by_key(readings, rules, time_key), None
        )
    hot_series, coverage = run_concurrently(
        readings.sparkSession,
        lambda: HotKeys.find(readings, SERIES_KEY),
        lambda: TimeCoverage.of(readings),
    )
    if should_label_by_sensor(readings, store, coverage):
        return label_by_sensor(readings, coverage.narrow(store), rules, time_key)
    key_groups = flag_and_group_by_key(
        readings, rules, time_key, hot_series, at_most=coverage.most_rows
    )
    return label_flagged_readings(key_groups, coverage.narrow(store))


def should_label_by_sensor(
    readings: DataFrame, history: DataFrame, coverage: TimeCoverage
) -> bool:
    """Check whether to use :func:`label_by_sensor`.

    The key types must match for the union, and the input must be large enough to justify the
    hot key scan.
    """
    key_cols = list(READING_KEY)
    is_large = coverage.n_rows > get_target_task_rows(readings.sparkSession)
    return is_large and readings[key_cols].dtypes == history[key_cols].dtypes


def label_by_sensor(
    readings: DataFrame,
    history: DataFrame,
    rules: QualityRules,
    time_key: str | None,
    **aggregates: Column,
) -> DataFrame:
    """Flag and label readings in one shuffle, adding ``aggregates`` per sensor and timestamp.

    Partitioning by sensor co-locates rows for both the series key and the reading key. The sensor's
    history is included as a separate series. Only hot sensors, which are too large for one task,
    are shuffled once for each key.
    """
    stored_keys = materialize(history.select(*READING_KEY).dropna())
    combined = union_all([readings, stored_keys.withColumn("_is_history", F.lit(True))])
    hot_sensors = HotKeys.find(combined, ["tag_id"])
    partitioned = hot_sensors.gather(hot_sensors.split(combined)[0])
    key_groups = flag_and_group_by_key(
        partitioned, rules, time_key, [*SERIES_KEY, "_is_history"], at_most=0
    )
    aggregated = key_groups.with_aggregates(
        _stored=F.bool_or("_is_history"), **aggregates
    ).rows
    non_key_cols = [
        F.col(f"`{name}`")
        for name in aggregated.drop(*READING_KEY, "_is_history").columns
    ]
    incoming = aggregated.filter(F.isnull("_is_history")).select(
        *READING_KEY, *non_key_cols
    )
    labelled = _with_quality_label(incoming, is_redelivered() | F.col("_stored"))
    if not hot_sensors.n_groups:
        return labelled
    hot_groups = flag_and_group_by_key(hot_sensors.split(readings)[1], rules, time_key)
    hot_groups = hot_groups.with_aggregates(**aggregates) if aggregates else hot_groups
    return labelled.unionByName(
        label_flagged_readings(hot_groups, hot_sensors.split(stored_keys)[1])
    )


def flag_within_batches(
    readings: DataFrame,
    rules: QualityRules,
    time_key: str | None = "ts",
    series_keys: Sequence[str] | HotKeys = SERIES_KEY,
) -> DataFrame:
    """Add a flag column for each rule that is evaluated within a single batch.

    Duplicates are rows of a series with the same ``time_key`` value; None skips that rule.
    ``is_outlier`` is the logical OR of all flags except ``is_spike`` and ``is_frozen``.
    """
    series = group_series_with_stats(readings, series_keys)
    if time_key:
        series = series.with_repeats("repeats", time_key, "row_seq")
    outlier_flags = {
        "bad_time": F.isnull("ts"),
        "bad_value": F.isnull("value"),
        "is_duplicate": F.col("repeats") if time_key else F.lit(False),
        "too_old": rules.too_old(),
        "in_future": rules.in_future(),
    }
    flags = {
        **outlier_flags,
        "is_spike": rules.is_spike(),
        "is_frozen": rules.is_frozen(),
    }
    flagged = series.rows.select(
        *readings.columns, *[f.alias(name) for name, f in flags.items()]
    )
    return flagged.withColumn("is_outlier", F.greatest(*outlier_flags))


def flag_and_group_by_key(
    readings: DataFrame,
    rules: QualityRules,
    time_key: str | None = "ts",
    series_keys: Sequence[str] | HotKeys = SERIES_KEY,
    is_storable: Column | bool = True,
    add_keys: Transform | None = None,
    at_most: float = math.inf,
) -> SkewAwareGroups:
    """Flag the readings within their batches, then group them by sensor and timestamp.

    Adds ``first_batch_id``, the first batch with a valid row for the key. If only some valid rows
    get stored, ``is_storable`` selects them. ``add_keys`` optionally adds the sensor and batch keys.
    ``at_most`` is a known upper bound on the row count of groups not yet checked for skew.
    """

    def resolve_hot_keys(keys: Sequence[str] | HotKeys) -> HotKeys:
        is_resolved = isinstance(keys, HotKeys)
        return keys if is_resolved else HotKeys.find(readings, keys, add_keys, at_most)

    hot_series, hot_reading_keys = run_concurrently(
        readings.sparkSession,
        lambda: resolve_hot_keys(series_keys),
        lambda: resolve_hot_keys(READING_KEY),
    )
    keyed = add_keys(readings) if add_keys else readings
    flagged = flag_within_batches(keyed, rules, time_key, hot_series)
    key_groups = SkewAwareGroups.of(
        checkpoint(flagged) if hot_reading_keys.n_groups else flagged, hot_reading_keys
    )
    valid_batch_id = F.when(
        passes_batch_rules() & has_key() & is_storable, F.col("batch_id")
    )
    return key_groups.with_aggregates(first_batch_id=F.min(valid_batch_id))


def label_flagged_readings(
    key_groups: SkewAwareGroups, history: DataFrame | None
) -> DataFrame:
    """Add ``is_known`` and the ``quality`` label to flagged readings grouped by reading key.

    A key is known if it exists in ``history`` or an earlier batch had a valid row for it.
    This is equivalent to validating and storing the batches sequentially.
    """
    is_known = is_redelivered()
    if history is not None:
        key_groups = key_groups.with_aggregates_of(history, _stored=F.count("*") > 0)
        is_known = is_known | F.col("_stored")
    return _with_quality_label(key_groups.rows, is_known)


def with_batch_quality(
    labelled: DataFrame, is_storable: Column | bool = True
) -> DataFrame:
    """Add the columns needed to relabel a row if the earlier row it duplicates is retracted.

    ``own_quality`` is its label within its batch, and ``blocks`` is whether it causes later rows
    with the same key to be flagged as known.
    """
    batch_quality = {
        "own_quality": quality_label(is_known=F.lit(False)),
        "blocks": passes_batch_rules() & is_storable,
    }
    return labelled.withColumns(batch_quality)


def passes_batch_rules() -> Column:
    """Check whether the row passes all within-batch rules."""
    return ~F.greatest("is_outlier", "is_spike", "is_frozen")


def is_redelivered() -> Column:
    """Check whether an earlier batch had a valid row with the same key."""
    return F.col("batch_id") > F.col("first_batch_id")


def _with_quality_label(flagged: DataFrame, is_known: Column) -> DataFrame:
    with_known_flag = flagged.withColumn("is_known", F.coalesce(is_known, F.lit(False)))
    return with_known_flag.drop("first_batch_id", "_stored").withColumn(
        "quality", quality_label()
    )


def _parse_timestamp_column(df: DataFrame) -> Column:
    if isinstance(df.schema["timestamp"].dataType, TimestampType):
        return F.col("timestamp")
    return parse_time(F.col("timestamp").cast("string"))


def _parse_value_column(df: DataFrame) -> Column:
    if isinstance(df.schema["value"].dataType, NumericType):
        return finite_or_null(F.col("value").cast("double"))
    return parse_number(F.col("value").cast("string"))
