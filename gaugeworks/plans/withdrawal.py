"""Roll back faulty files from a warehouse, as if they had never been ingested.

No data is rewritten, so the cost is proportional to the withdrawn rows and their neighbours. A
withdrawal has two phases. First, a single append to the audit table logically deletes every
affected row and records its destination. The rows are then written to their destinations, and the
withdrawal is logged as finished. If it is interrupted, the next withdrawal completes it first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.lineage import materialize
from gaugeworks.metrics import (
    materialize_with_count,
    compute_metrics,
    write_with_metrics,
)
from gaugeworks.operators.frames import union_all
from gaugeworks.operators.joins import attach, broadcast_if_small
from gaugeworks.operators.ranges import in_ranges, compute_covering_ranges
from gaugeworks.plans.staged_load import routing_outcome
from gaugeworks.quality.rules import READING_KEY
from gaugeworks.schemas import STORED
from gaugeworks.store.history import TimeCoverage
from gaugeworks.store.readings import build_outcome_metrics, route_readings
from gaugeworks.store.tables import (
    BATCH_LOG,
    FINISHED_WITHDRAWALS,
    JOB_RESULTS,
    QUARANTINE,
    READINGS,
    WITHDRAWALS,
)
from gaugeworks.store.warehouse import Warehouse

# A withdrawn row is removed from the store or discarded from quarantine. A duplicate it had blocked
# is restored to the store, or stays quarantined with a new quality label or outcome.
REMOVED = "removed"
DISCARDED = "discarded"
RESTORED = "restored"
RELABELLED = "relabelled"

_SOURCE_COLUMNS = ["source_id", "job_id"]


def withdraw(warehouse: Warehouse, jobs: DataFrame) -> DataFrame:
    """Withdraw every ingested file and every entire staged batch with a ``job_id`` in ``jobs``.

    Returns the new audit rows. Readings quarantined only as duplicates of withdrawn rows are
    reclassified, and stored if now eligible. Inherited readings never change, nor does a reading
    key that another batch has since stored. Unknown, null and duplicate ids are ignored, so
    withdrawing jobs together, individually or twice gives the same result. The jobs remain marked
    as finished, so rerunning their load does not reingest them.
    """
    withdrawal_no = _resume_last_withdrawal(warehouse) + 1
    sources = _get_job_sources(warehouse, jobs)
    withdrawn, metrics = write_with_metrics(
        _read_source_rows(warehouse, sources),
        _materialize_compressed,
        n_rows=F.count("*"),
    )
    if metrics.n_rows:
        changes = union_all(
            [withdrawn, _reclassify_unblocked_rows(warehouse, withdrawn, sources)]
        )
        audit_columns = {
            "withdrawal_no": F.lit(withdrawal_no),
            "withdrawn_at": F.current_timestamp(),
        }
        warehouse.append(WITHDRAWALS, changes.withColumns(audit_columns))
        _complete_withdrawal(warehouse, withdrawal_no, is_retry=False)
    return warehouse.read(WITHDRAWALS).filter(F.col("withdrawal_no") == withdrawal_no)


def _materialize_compressed(rows: DataFrame) -> DataFrame:
    return materialize(rows, "zstd")


def _get_job_sources(warehouse: Warehouse, jobs: DataFrame) -> DataFrame:
    """Look up the jobs' batches and files in the logs, which are far smaller than the data."""
    job_ids = jobs.select("job_id").distinct()
    batches = warehouse.read(BATCH_LOG).selectExpr("batch_id AS source_id", "job_id")
    files = warehouse.read(JOB_RESULTS).selectExpr("upload_id AS source_id", "job_id")
    affected_batches = batches.join(
        batches.join(job_ids, "job_id", "left_semi"), "source_id", "left_semi"
    )
    sources = union_all(
        [affected_batches, files.join(job_ids, "job_id", "left_semi")]
    ).distinct()
    return broadcast_if_small(*materialize_with_count(sources))


def _read_source_rows(warehouse: Warehouse, sources: DataFrame) -> DataFrame:
    """Read the sources' stored and quarantined rows, pruning row groups by source id range."""
    range_predicate = in_ranges(
        "source_id", compute_covering_ranges(sources, "source_id")
    )

    def filter_to_sources(rows: DataFrame) -> DataFrame:
        return rows.filter(range_predicate).join(sources, _SOURCE_COLUMNS, "left_semi")

    return union_all(
        warehouse.written(table, filter_to_sources).withColumns(
            {"taken_from": F.lit(table.name), "change": F.lit(change)}
        )
        for table, change in ((READINGS, REMOVED), (QUARANTINE, DISCARDED))
    )


def _reclassify_unblocked_rows(
    warehouse: Warehouse, withdrawn: DataFrame, sources: DataFrame
) -> DataFrame:
    """Return quarantined rows that duplicated only withdrawn rows, with a new label and outcome."""
    key = list(READING_KEY)
    blockers = withdrawn.filter((F.col("change") == REMOVED) | F.col("blocks"))
    affected_keys = _materialize_compressed(blockers.select(*key).dropna().distinct())
    footprint = TimeCoverage.of(affected_keys)

    def filter_remaining(rows: DataFrame) -> DataFrame:
        return attach(
            rows.join(sources, _SOURCE_COLUMNS, "left_anti"),
            affected_keys,
            key,
            "left_semi",
        )

    quarantined = materialize(
        filter_remaining(footprint.narrow(warehouse.read(QUARANTINE)))
    )
    stored = filter_remaining(warehouse.read_near(READINGS, footprint)).selectExpr(
        *key, "true is_stored"
    )
    arrival_order = F.struct("batch_id", "source_row")
    is_storable = F.col("blocks") & F.isnotnull("segment") & F.col("ids_known")
    key_summary = (
        union_all([quarantined, stored])
        .groupBy(*key)
        .agg(
            F.bool_or("is_stored").alias("is_stored"),
            F.min(F.when(F.col("blocks"), F.col("batch_id"))).alias("first_batch_id"),
            F.min(F.when(is_storable, arrival_order)).alias("first_storable"),
        )
    )
    is_first = F.isnull("first_batch_id") | (
        F.col("batch_id") <= F.col("first_batch_id")
    )
    unblocked = attach(quarantined.filter("is_known"), key_summary, key).filter(
        F.isnull("is_stored") & is_first
    )
    reclassified = unblocked.withColumns(
        {"old_quality": F.col("quality"), "quality": F.col("own_quality")}
    )
    outcome = routing_outcome(is_repeat=arrival_order > F.col("first_storable"))
    return reclassified.withColumns(
        {
            "quality": F.col("old_quality"),
            "new_quality": F.col("own_quality"),
            "new_outcome": outcome,
            "change": F.when(outcome == STORED, RESTORED).otherwise(RELABELLED),
            "taken_from": F.lit(QUARANTINE.name),
        }
    )


def _complete_withdrawal(
    warehouse: Warehouse, withdrawal_no: int, is_retry: bool
) -> None:
    audit = warehouse.read(WITHDRAWALS).filter(F.col("withdrawal_no") == withdrawal_no)
    updates = {name: F.col(f"new_{name}") for name in ("quality", "outcome")}
    to_reroute = audit.dropna(subset="new_outcome").withColumns(
        {**updates, "is_known": F.lit(False)}
    )
    reclassified, metrics = write_with_metrics(
        to_reroute, materialize, **build_outcome_metrics()
    )
    route_readings(warehouse, reclassified, metrics, is_retry)
    completion_marker = warehouse.spark.range(
        withdrawal_no, withdrawal_no + 1, numPartitions=1
    ).toDF("withdrawal_no")
    warehouse.append(FINISHED_WITHDRAWALS, completion_marker)


def _resume_last_withdrawal(warehouse: Warehouse) -> int:
    """Complete the last withdrawal if it was interrupted, and return its number."""
    last_started, last_finished = (
        compute_metrics(warehouse.read(table), last=F.max("withdrawal_no")).last or 0
        for table in (WITHDRAWALS, FINISHED_WITHDRAWALS)
    )
    if last_started > last_finished:
        _complete_withdrawal(warehouse, last_started, is_retry=True)
    return last_started
