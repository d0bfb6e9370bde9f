"""Time-series metrics that combine multiple sensors on the same machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.times import utc_date
from gaugeworks.lineage import checkpoint
from gaugeworks.operators.asof import join_nearest
from gaugeworks.operators.groups import HotKeys, aggregate_in_one_shuffle
from gaugeworks.operators.joins import attach
from gaugeworks.series.sampling import filter_valid_readings

PHASES = ("voltage_a", "voltage_b", "voltage_c")
INLET = "pressure_inlet"
OUTLET = "pressure_outlet"


def get_signal_readings(store: DataFrame, tags: DataFrame, *labels: str) -> DataFrame:
    """Return valid readings for the given signal labels, with ``equipment_id`` from the catalog."""
    matching_tags = tags.filter(F.col("signal_label").isin(*labels))
    sensors = matching_tags.select("tag_id", "equipment_id", "signal_label").dropna()
    readings = filter_valid_readings(store).select(
        "reading_id", "tag_id", "ts", "value"
    )
    return attach(readings, sensors, ["tag_id"], "inner")


def compute_daily_imbalance(store: DataFrame, tags: DataFrame) -> DataFrame:
    """Compute phase voltage imbalance, (max - min) / mean, per transformer and UTC day.

    Imbalance is computed only at timestamps where all three phases have a positive voltage.
    """
    voltages = [
        F.min_by(
            "value", F.when(F.col("signal_label") == phase, F.col("reading_id"))
        ).alias(phase)
        for phase in PHASES
    ]
    a, b, c = map(F.col, PHASES)
    imbalance = (F.greatest(a, b, c) - F.least(a, b, c)) / ((a + b + c) / 3)
    group_keys = ["equipment_id", "reading_date"]

    def aggregate_by_day(readings: DataFrame) -> DataFrame:
        pivoted = readings.groupBy(*group_keys, "ts").agg(*voltages)
        with_imbalance = pivoted.withColumn(
            "imbalance", F.when((a > 0) & (b > 0) & (c > 0), imbalance)
        )
        return with_imbalance.groupBy(*group_keys).agg(
            F.count("*").alias("n_instants"),
            F.count("imbalance").alias("n_complete"),
            F.avg("imbalance").alias("mean_imbalance"),
            F.max("imbalance").alias("max_imbalance"),
        )

    readings = checkpoint(get_signal_readings(store, tags, *PHASES)).withColumn(
        "reading_date", utc_date("ts")
    )
    return aggregate_in_one_shuffle(
        readings, HotKeys.find(readings, group_keys), aggregate_by_day
    )


def compute_pressure_drops(
    store: DataFrame, tags: DataFrame, tolerance_seconds: int = 60
) -> DataFrame:
    """Compute pressure drops by as-of joining outlet readings to the machine's nearest inlet reading."""
    outlet_groups = get_signal_readings(store, tags, OUTLET).groupBy(
        "equipment_id", "tag_id", "ts"
    )
    outlets = outlet_groups.agg(
        F.min("reading_id").alias("reading_id"),
        F.min_by("value", "reading_id").alias("value"),
    )
    inlets = get_signal_readings(store, tags, INLET).select(
        "equipment_id", "ts", "reading_id", "value"
    )
    joined = join_nearest(
        outlets,
        inlets,
        ["equipment_id"],
        "ts",
        "reading_id",
        tolerance_seconds,
        tolerance_seconds,
    )
    return joined.selectExpr(
        "reading_id",
        "equipment_id",
        "ts",
        "value AS outlet_value",
        "partner.ts AS inlet_ts",
        "partner.value AS inlet_value",
        "partner.value - value AS pressure_drop",
    )
