"""Enforce upper bounds on Spark job counts, which determine the fixed overhead of a run."""

from __future__ import annotations

from unittest import mock

import pytest
from pyspark.sql import functions as F

from gaugeworks.metrics import materialize_with_count, compute_metrics
from gaugeworks.plans import bulk_load
from gaugeworks.plans.ingest import ingest
from gaugeworks.registry import get_all_queries
from gaugeworks.snapshot import Snapshot
from gaugeworks.store import tables
from tests.support.effort import count_jobs, sum_plan_metric


@pytest.fixture(scope="module")
def data(spark, data_root) -> Snapshot:
    return Snapshot(spark, str(data_root / "sf0.01"))


def test_metrics_trigger_no_extra_jobs(spark):
    results = []
    df = spark.range(100).filter("id % 3 = 0")
    assert count_jobs(spark, lambda: results.append(materialize_with_count(df)[1])) == 1
    assert (
        count_jobs(
            spark, lambda: results.append(compute_metrics(df, top=F.max("id")).top)
        )
        == 1
    )
    assert (
        results == [34, 99]
        and compute_metrics(df.limit(0), top=F.max("id")).top is None
    )


@pytest.mark.parametrize(
    ("name", "most"), [("ingest_uploads", 79), ("load_readings", 21)]
)
def test_full_run_stays_within_job_limit(spark, data, name, most):
    assert (
        10
        < count_jobs(
            spark, lambda: get_all_queries()[name](spark, data.folder).collect()
        )
        <= most
    )


def test_incremental_and_noop_runs_stay_within_job_limits(spark, data):
    warehouse = data.new_warehouse()
    uploads = data.table("uploads")
    resent = uploads.withColumns(
        {"upload_id": -F.col("upload_id"), "job_id": F.md5("job_id")}
    )
    job_counts = [
        count_jobs(spark, lambda: ingest(files, data.tenants, warehouse, data.rules))
        for files in (uploads, resent, resent)
    ]
    assert job_counts[1] < 80 and job_counts[2] < 15


def test_load_diagnoses_only_invalid_lines(spark, data):
    requests = data.table("load_requests")
    profiles = data.table("tenant_profiles")
    rejections = get_all_queries()["load_rejections"](spark, data.folder)
    valid_df = requests.join(rejections, "request_id", "left_anti")
    warehouse = data.new_warehouse()
    with mock.patch.object(bulk_load, "_faults", wraps=bulk_load._faults) as faults_spy:
        assert (
            count_jobs(
                spark, lambda: bulk_load.load_chunks(valid_df, profiles, warehouse)
            )
            <= 16
        )
        assert not faults_spy.called and not warehouse.has_written(
            tables.LOAD_REJECTIONS
        )

        unknown_id_df = rejections.filter("cause = 'unknown_id'")
        remaining_df = requests.join(unknown_id_df, "request_id", "left_anti")
        bulk_load.load_chunks(remaining_df, profiles, warehouse)
    candidates_df = faults_spy.call_args.args[0]
    rejected_lines = (
        warehouse.read(tables.LOAD_REJECTIONS)
        .select("request_id", "line_no")
        .distinct()
    )
    assert 0 < len(candidates_df.collect()) == rejected_lines.count()
    assert sum_plan_metric(candidates_df, "numPartitions", "line_no") == 1
