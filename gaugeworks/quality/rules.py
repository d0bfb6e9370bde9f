"""Data-quality rules, their thresholds and the labels they assign.

Readings have the columns ``tag_id``, ``ts``, ``value`` (null where the text was invalid),
``batch_id`` (groups the rows validated together and increases in arrival order) and ``row_seq``
(row order within the batch). Rules are independent of each other and never drop rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks import schemas
from gaugeworks.functions.numbers import parse_number
from gaugeworks.functions.times import as_utc, timestamp_literal, parse_time
from gaugeworks.operators.groups import SkewAwareGroups, HotKeys
from gaugeworks.operators.quantiles import with_median_and_mad
from gaugeworks.operators.runs import with_runs

# A series is one sensor's rows within one batch.
SERIES_KEY = ("batch_id", "tag_id")
# The natural key of a reading, across batches and in the store.
READING_KEY = ("tag_id", "ts")


@dataclass(frozen=True)
class QualityRules:
    """Rule thresholds and the row-level predicates that apply them.

    Without ``as_of``, the accepted time range is relative to the current time, as required for
    long-running streams.
    """

    as_of: datetime | None = None
    max_age: timedelta = timedelta(days=3650)
    max_lead: timedelta = timedelta(days=1)
    deviations: float = 3.0
    min_series_rows: int = 4
    frozen_run: int = 5

    @property
    def earliest(self) -> datetime:
        """The earliest accepted timestamp."""
        return as_utc(self.as_of or datetime.now(UTC)) - self.max_age

    @property
    def latest(self) -> datetime:
        """The latest accepted timestamp."""
        return as_utc(self.as_of or datetime.now(UTC)) + self.max_lead

    def too_old(self) -> Column:
        """Check whether the timestamp is before the accepted range."""
        return _null_as_false(F.col("ts") < timestamp_literal(self.earliest))

    def in_future(self) -> Column:
        """Check whether the timestamp is after the accepted range."""
        return _null_as_false(F.col("ts") > timestamp_literal(self.latest))

    def in_range(self) -> Column:
        """Check whether the timestamp is non-null and within the accepted range."""
        return _null_as_false(
            F.col("ts").between(
                timestamp_literal(self.earliest), timestamp_literal(self.latest)
            )
        )

    def bounds(self) -> tuple[Column, Column]:
        """Return the inclusive bounds of non-spike values. Requires the series median and MAD."""
        max_deviation = self.deviations * F.col("mad")
        return (
            F.col("median_value") - max_deviation,
            F.col("median_value") + max_deviation,
        )

    def testable(self) -> Column:
        """Check whether the series qualifies for the spike test. Requires its row count and MAD."""
        return _null_as_false(
            (F.col("n_rows") >= self.min_series_rows) & (F.col("mad") > 0)
        )

    def is_spike(self) -> Column:
        """Check whether the value is strictly outside the bounds. Requires series statistics."""
        lower, upper = self.bounds()
        out_of_bounds = (F.col("value") < lower) | (F.col("value") > upper)
        return F.isnotnull("tag_id") & self.testable() & _null_as_false(out_of_bounds)

    def is_frozen(self) -> Column:
        """Check whether the value has too many consecutive repeats. Requires ``run_position``."""
        has_reading = F.isnotnull("tag_id") & F.isnotnull("value")
        return has_reading & _null_as_false(F.col("run_position") >= self.frozen_run)


def parse_staged(staged: DataFrame) -> DataFrame:
    """Convert staged rows to readings by parsing ``ts_text`` and ``value_text``."""
    return staged.withColumns(
        {"ts": parse_time(F.col("ts_text")), "value": parse_number(F.col("value_text"))}
    )


def has_key() -> Column:
    """Check whether both ``tag_id`` and ``ts`` are non-null."""
    return F.isnotnull("tag_id") & F.isnotnull("ts")


def with_series_median_and_mad(readings: DataFrame) -> DataFrame:
    """Add the series statistics for the spike rule: ``n_rows``, ``median_value`` and ``mad``."""
    return with_median_and_mad(SkewAwareGroups.of(readings, SERIES_KEY), "value").rows


def with_series_runs(readings: DataFrame) -> DataFrame:
    """Add the per-series run columns for the frozen rule: ``run_position`` and ``run_start``."""
    return with_runs(
        SkewAwareGroups.of(readings, SERIES_KEY, ["row_seq"]), "value", "row_seq"
    ).rows


def group_series_with_stats(
    readings: DataFrame, keys: Sequence[str] | HotKeys = SERIES_KEY
) -> SkewAwareGroups:
    """Group ``readings`` by series and add median, MAD and run columns in a single shuffle."""
    series = SkewAwareGroups.of(readings, keys, ["row_seq"])
    return with_median_and_mad(with_runs(series, "value", "row_seq"), "value")


def quality_label(is_known: Column | None = None) -> Column:
    """Derive the label from ``is_outlier``, ``is_spike``, ``is_frozen`` and ``is_known``.

    None of the seven labels covers all three faults at once; such a row is labelled ``FROZEN``.
    """
    outlier = F.col("is_outlier")
    spike = F.col("is_spike")
    frozen = F.col("is_frozen")
    return (
        F.when(F.col("is_known") if is_known is None else is_known, schemas.OUTLIER)
        .when(frozen & (outlier == spike), schemas.FROZEN)
        .when(frozen & spike, schemas.FROZEN_SPIKE)
        .when(frozen, schemas.OUTLIER_FROZEN)
        .when(outlier & spike, schemas.OUTLIER_SPIKE)
        .when(spike, schemas.SPIKE)
        .when(outlier, schemas.OUTLIER)
        .otherwise(schemas.HEALTHY)
    )


def is_healthy() -> Column:
    """Check whether ``quality`` equals the healthy label, using a null-safe comparison."""
    return F.col("quality").eqNullSafe(schemas.HEALTHY)


def _null_as_false(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))
