"""Range scans over a large store that read only the requested sensors and time ranges.

Filtering has three stages, none of which shuffles the store. Partitions are pruned by month and
shard, and row groups by predicate pushdown on sensor and time. The remaining rows are semi-joined
with the requested ranges or, if there are too many to broadcast, checked against a Bloom filter of
(sensor, month) keys. Keys that exceed one filter's capacity are processed in multiple passes, each
over a subset of the shards.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    utc_date,
    utc_month,
    utc_month_start,
)
from gaugeworks.lineage import checkpoint, materialize
from gaugeworks.metrics import Metrics, write_with_metrics
from gaugeworks.operators.bloom import KEYS_PER_BLOCK, BloomFilter, get_block_count
from gaugeworks.operators.frames import union_all
from gaugeworks.operators.joins import MAX_BROADCAST_ROWS
from gaugeworks.operators.ranges import Range, in_ranges
from gaugeworks.session import run_concurrently
from gaugeworks.store import shards

MAX_RANGES_SETTING = "spark.gaugeworks.maxBroadcastRanges"
MAX_FILTER_KEYS_SETTING = "spark.gaugeworks.maxFilterKeys"

# Powers of two, so each shard maps to one pass when the fan-out is at least the pass count. With a
# lower fan-out shards are re-read, which past the last value costs more than the shuffle it avoids.
_PASSES = (1, 2, 4, 8, 16)
_MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND
# Number of outlier sensors (most extreme time bounds) exempted at each tier of the scan filter.
_OUTLIER_RANKS = (0, 1, 4, 16, 64, 256, 1024)


@dataclass(frozen=True)
class SensorRanges:
    """A table of time ranges to scan: a ``tag_id`` with inclusive ``first`` and ``last`` bounds."""

    table: DataFrame
    n_ranges: int
    n_slots: int
    tag_range: Range

    @classmethod
    def write(
        cls, ranges: DataFrame, **metrics: Column
    ) -> tuple[SensorRanges, Metrics]:
        """Checkpoint the ranges and collect extra ``metrics``. Ranges with nulls match nothing."""
        table, observed = write_with_metrics(
            ranges,
            checkpoint,
            n_ranges=F.count_if(_is_valid_range()),
            n_slots=F.sum(
                F.when(_is_valid_range(), shards.count_slots("first", "last"))
            ),
            least_tag=F.min(F.when(_is_valid_range(), F.col("tag_id"))),
            greatest_tag=F.max(F.when(_is_valid_range(), F.col("tag_id"))),
            **metrics,
        )
        tag_range = observed.least_tag, observed.greatest_tag
        return (
            cls(
                table.filter(_is_valid_range()),
                observed.n_ranges,
                observed.n_slots,
                tag_range,
            ),
            observed,
        )

    @property
    def fit_broadcast(self) -> bool:
        """Whether the number of ranges is within the broadcast limit."""
        limit = self.table.sparkSession.conf.get(
            MAX_RANGES_SETTING, str(MAX_BROADCAST_ROWS)
        )
        return self.n_ranges <= int(limit)

    @property
    def n_passes(self) -> int:
        """The number of passes to split sensors across to avoid overfilling a Bloom filter."""
        default = str(MAX_BROADCAST_ROWS * KEYS_PER_BLOCK)
        limit = int(self.table.sparkSession.conf.get(MAX_FILTER_KEYS_SETTING, default))
        return next((n for n in _PASSES if self.n_slots <= n * limit), _PASSES[-1])

    def screen(self, store: DataFrame) -> DataFrame:
        """Prefilter ``store`` without a shuffle, keeping all matches and a few false positives."""
        if not self.n_ranges:
            return store.limit(0)
        sensor_slots = shards.explode_sensor_slots(self.table)
        store = store.filter(F.col("tag_id").between(*self.tag_range))
        if self.fit_broadcast:
            pruned = shards.prune_shards(store, sensor_slots)
            return _filter_to_ranges(pruned, F.broadcast(self.table)).select(
                *store.columns
            )
        if (n_passes := self.n_passes) == 1:
            return _prefilter_store(store, sensor_slots, self.n_slots)
        # Materialize each pass before starting the next, so no task holds two Bloom filters.
        return union_all(
            materialize(
                _prefilter_store(
                    store.filter(in_bucket),
                    sensor_slots.filter(in_bucket),
                    self.n_slots // n_passes + 1,
                )
            )
            for in_bucket in (
                shards.sensor_bucket(F.lit(n_passes)) == bucket
                for bucket in range(n_passes)
            )
        )

    def select(self, store: DataFrame) -> DataFrame:
        """Return exactly the ``store`` rows in the ranges, shuffling only prefiltered rows."""
        candidates = self.screen(store)
        return (
            candidates
            if self.fit_broadcast
            else _filter_to_ranges(candidates, self.table.hint("merge"))
        )


@dataclass(frozen=True)
class TimeCoverage:
    """The months covered by a set of readings, with each month's day range and per-sensor spans.

    Spans are tracked per month, so one reset clock does not force a scan of the intervening years.
    ``most_rows`` is the maximum row count for any sensor and month; ``n_rows`` is the total.
    """

    months: tuple[str, ...]
    spans: tuple[Range, ...]
    ranges: SensorRanges
    most_rows: int
    n_rows: int

    @classmethod
    def of(cls, readings: DataFrame) -> TimeCoverage:
        """Compute coverage in one pass, collecting only span boundary days to the driver."""
        return cls.of_spans(
            readings.selectExpr("tag_id", "ts first", "ts last", "1 n_rows")
        )

    @classmethod
    def of_spans(cls, spans: DataFrame) -> TimeCoverage:
        """Compute coverage from single-month spans with ``first``, ``last`` and ``n_rows``."""

        def collect_days(end: str) -> Column:
            day = F.struct(
                utc_month(end).alias("month"), F.unix_date(utc_date(end)).alias("day")
            )
            return F.collect_set(F.when(_is_valid_range(), day))

        monthly_spans = spans.groupBy(
            "tag_id", utc_month_start("first").alias("month")
        ).agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("n_rows").alias("n"),
        )
        ranges, observed = SensorRanges.write(
            monthly_spans,
            days=F.array_union(collect_days("first"), collect_days("last")),
            earliest=F.unix_micros(F.min("first")),
            latest=F.unix_micros(F.max("last")),
            most_rows=F.zeroifnull(F.max("n")),
            n_rows=F.zeroifnull(F.sum("n")),
        )
        span_by_month: dict[str, Range] = {}
        for month, day in sorted(observed.days, key=lambda row: row.day):
            start = max(day * _MICROS_PER_DAY, observed.earliest)
            stop = min((day + 1) * _MICROS_PER_DAY - 1, observed.latest)
            span_by_month[month] = (
                span_by_month[month][0] if month in span_by_month else start,
                stop,
            )
        return cls(
            tuple(span_by_month),
            tuple(span_by_month.values()),
            ranges,
            observed.most_rows,
            observed.n_rows,
        )

    def narrow(self, store: DataFrame) -> DataFrame:
        """Prune ``store`` to a superset of the rows matching the readings on sensor and time."""
        pruned = store.filter(in_ranges("ts", self.spans, _timestamp_literal))
        if "month" in store.columns:
            # Inherited rows have no month partition, so keep null months.
            pruned = pruned.filter(
                F.col("month").isin(*self.months) | F.isnull("month")
            )
        return self.ranges.screen(pruned)


def scan_stored_ranges(store: DataFrame, readings: DataFrame) -> DataFrame:
    """Return stored rows between each sensor's first and last incoming timestamp, inclusive.

    A sensor with a reset or runaway clock widens the scan for that sensor only.
    """
    bounds = F.min("ts").alias("first"), F.max("ts").alias("last")
    ranges, _ = SensorRanges.write(readings.groupBy("tag_id").agg(*bounds))
    lower_bound_filter, upper_bound_filter = run_concurrently(
        store.sparkSession,
        lambda: _build_time_filter(ranges, "first", ">="),
        lambda: _build_time_filter(ranges, "last", "<="),
    )
    return ranges.select(store.filter(lower_bound_filter & upper_bound_filter))


def _build_time_filter(ranges: SensorRanges, end: str, comparison: str) -> Column:
    """Build a tiered pushdown filter on ``ts`` from the ``end`` bound of the ranges.

    Each tier exempts the n most extreme sensors and limits the rest to the next most extreme bound.
    """
    extreme_ranges = ranges.table.orderBy(end, ascending=end == "first").limit(
        _OUTLIER_RANKS[-1] + 1
    )
    outliers = extreme_ranges.select(
        F.col("tag_id").cast("long"), F.unix_micros(end)
    ).collect()
    predicates: dict[int, Column] = {}
    for rank in _OUTLIER_RANKS if outliers else ():
        *exempt, (_, micros) = outliers[: rank + 1]
        exempt_clause = (
            f" OR tag_id IN ({', '.join(f'{tag}L' for tag, _ in exempt)})"
            if exempt
            else ""
        )
        predicates.setdefault(
            micros,
            F.expr(f"ts {comparison} timestamp_micros({micros}L){exempt_clause}"),
        )
    return reduce(and_, predicates.values(), F.lit(True))


def _is_valid_range() -> Column:
    return F.isnotnull("tag_id") & F.isnotnull("first")


def _prefilter_store(
    store: DataFrame, sensor_slots: DataFrame, n_slots: int
) -> DataFrame:
    """Prune to the requested sensors' shards, then apply a Bloom filter on sensor and month."""
    tag_id = F.col("tag_id").try_cast(store.schema["tag_id"].dataType)
    bloom_filter = BloomFilter.of(
        sensor_slots, [tag_id, "slot"], get_block_count(n_slots)
    )
    pruned = shards.prune_shards(store, sensor_slots)
    return bloom_filter.screen(pruned, ["tag_id", shards.month_slot("ts")]).select(
        *store.columns
    )


def _filter_to_ranges(store: DataFrame, ranges: DataFrame) -> DataFrame:
    bounds = ranges.selectExpr("tag_id AS _tag_id", "first AS _first", "last AS _last")
    join_condition = F.expr("tag_id = _tag_id AND ts BETWEEN _first AND _last")
    return store.join(bounds, join_condition, "left_semi")


def _timestamp_literal(micros: int) -> Column:
    return F.expr(f"timestamp_micros({micros}L)")
