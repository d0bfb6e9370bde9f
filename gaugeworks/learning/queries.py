"""Queries that fit models on the stored readings of a snapshot."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.learning.anomalies import score_readings
from gaugeworks.learning.behaviour import cluster_sensors
from gaugeworks.learning.pressure import fit_outlet_models
from gaugeworks.learning.signal_labels import LABEL_ACCURACY, suggest_labels
from gaugeworks.series.machines import compute_pressure_drops
from gaugeworks.snapshot import Snapshot

log = logging.getLogger(__name__)


def learn_signal_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a signal label for every sensor, and report the accuracy on held-out sensors."""
    snapshot = Snapshot(spark, data_dir)
    suggestions = suggest_labels(
        snapshot.table("sensor_readings"), snapshot.table("sensor_tags")
    )
    log.info(
        "Accuracy of signal labels on held-out sensors: %s", suggestions.accuracy()
    )
    snapshot.empty_warehouse().append(LABEL_ACCURACY, suggestions.accuracy_by_label())
    return suggestions.tags


def learn_outlet_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of outlet pressure on inlet pressure for each machine."""
    snapshot = Snapshot(spark, data_dir)
    pressure_drops = compute_pressure_drops(
        snapshot.table("sensor_readings"), snapshot.table("sensor_tags")
    )
    return fit_outlet_models(pressure_drops, snapshot.rules)


def cluster_tag_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sensors by their level and variability."""
    return cluster_sensors(Snapshot(spark, data_dir).table("sensor_readings"))


def learn_equipment_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each healthy reading against the value predicted from its machine's other sensors."""
    snapshot = Snapshot(spark, data_dir)
    return score_readings(
        snapshot.table("sensor_readings"), snapshot.table("sensor_tags"), snapshot.rules
    )
