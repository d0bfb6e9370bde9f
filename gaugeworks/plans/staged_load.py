"""Validate staged readings and route each one to the readings or quarantine table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.catalog.lookups import ID_COLUMNS, Catalog
from gaugeworks.lineage import checkpoint, materialize
from gaugeworks.metrics import materialize_with_count, write_with_metrics
from gaugeworks.operators.frames import conform_to_schema
from gaugeworks.operators.joins import attach, broadcast_if_small
from gaugeworks.quality.rules import QualityRules, is_healthy, parse_staged
from gaugeworks.quality.validation import (
    flag_and_group_by_key,
    should_label_by_sensor,
    passes_batch_rules,
    label_by_sensor,
    label_flagged_readings,
    with_batch_quality,
)
from gaugeworks.schemas import REPEAT, STORED, UNHEALTHY, UNKNOWN_ID, UNKNOWN_TENANT
from gaugeworks.store.history import TimeCoverage
from gaugeworks.store.readings import build_outcome_metrics, route_readings
from gaugeworks.store.tables import BATCH_LOG, QUARANTINE, READINGS
from gaugeworks.store.warehouse import Warehouse
from gaugeworks.tenants import with_segment


def load_staged(
    staged: DataFrame, profiles: DataFrame, warehouse: Warehouse, rules: QualityRules
) -> None:
    """Store the healthy staged readings under their tenant's segment, and quarantine the rest.

    Quarantined rows keep their raw text and quality label, with the reason in ``outcome``.
    Batches are logged on start and on completion, so a rerun skips finished batches and
    resumes interrupted ones.
    """
    batch_log = warehouse.read(BATCH_LOG)
    pending = attach(staged, batch_log.filter("finished"), ["batch_id"], "left_anti")
    batches = checkpoint(pending.select("batch_id", "job_id").distinct())
    is_retry = not batch_log.join(batches, "batch_id", "left_semi").isEmpty()
    warehouse.append(BATCH_LOG, batches.withColumn("finished", F.lit(False)))

    enriched = with_segment(
        parse_staged(_with_id_check(pending, warehouse.catalog)), profiles
    )
    # Several steps read only a few columns or rows, whereas a checkpoint would be decoded in full.
    materialize_zstd = partial(materialize, compression="zstd")
    readings = materialize_zstd(enriched.drop("tenant", "file_name", "received_at"))
    footprint = TimeCoverage.of(readings)
    history = warehouse.read_near(READINGS, footprint)
    if is_retry:
        current_sources = batches.withColumnRenamed("batch_id", "source_id")
        history = history.join(current_sources, ["source_id", "job_id"], "left_anti")
    outcomes = _with_outcome(readings, history, footprint, rules)
    classified, metrics = write_with_metrics(
        outcomes, materialize_zstd, **build_outcome_metrics()
    )
    route_readings(warehouse, classified, metrics, is_retry)
    warehouse.append(BATCH_LOG, batches.withColumn("finished", F.lit(True)))


def routing_outcome(is_repeat: Column) -> Column:
    """Return the first quarantine reason that applies to a labelled row, or ``STORED`` if none."""
    return (
        F.when(F.isnull("segment"), UNKNOWN_TENANT)
        .when(~is_healthy(), UNHEALTHY)
        .when(~F.col("ids_known"), UNKNOWN_ID)
        .when(is_repeat, REPEAT)
        .otherwise(STORED)
    )


def _with_id_check(staged: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``ids_known``. Check each id combination once and join back only the few invalid ones."""
    combinations = catalog.with_id_check(staged.select(*ID_COLUMNS).distinct())
    invalid = broadcast_if_small(
        *materialize_with_count(combinations.filter(~F.col("ids_known")))
    )
    return attach(staged, invalid, ID_COLUMNS).fillna({"ids_known": True})


def _with_outcome(
    readings: DataFrame,
    history: DataFrame,
    footprint: TimeCoverage,
    rules: QualityRules,
) -> DataFrame:
    # The duplicate rule compares raw text, so two formats of one timestamp in a batch both pass it.
    arrival_order = F.struct("batch_id", "row_seq")
    is_storable = passes_batch_rules() & F.isnotnull("segment") & F.col("ids_known")
    first_storable = F.min(F.when(is_storable, arrival_order))
    if should_label_by_sensor(readings, history, footprint):
        labelled = label_by_sensor(
            readings, history, rules, "ts_text", first_storable=first_storable
        )
    else:
        grouped = flag_and_group_by_key(readings, rules, "ts_text").with_aggregates(
            first_storable=first_storable
        )
        labelled = label_flagged_readings(grouped, history)
    labelled = with_batch_quality(labelled)
    classified = labelled.withColumn(
        "outcome", routing_outcome(arrival_order > F.col("first_storable"))
    )
    with_source = classified.selectExpr(
        "*", "batch_id AS source_id", "row_seq AS source_row"
    )
    return conform_to_schema(with_source, QUARANTINE.schema)
