"""Test loader and catalog upsert output, including idempotency and crash recovery."""

from __future__ import annotations

import shutil
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gaugeworks import schemas
from gaugeworks.catalog import upserts
from gaugeworks.catalog.placement import with_matching_equipment
from gaugeworks.jobs import messages
from gaugeworks.jobs.ledger import submit_jobs
from gaugeworks.plans.bulk_load import load_chunks, merge_chunks
from gaugeworks.plans.ingest import ingest
from gaugeworks.plans.onboarding import onboard_tenant
from gaugeworks.plans.release import release_unknown_ids
from gaugeworks.plans.staged_load import load_staged
from gaugeworks.snapshot import Snapshot
from gaugeworks.store import tables
from gaugeworks.store.warehouse import Warehouse
from gaugeworks.tenants import TenantProfile
from tests.support import plant
from tests.support.crashes import Crash, crash_after_append
from tests.support.frames import make_dataframe, tuples

HEADER = "timestamp,value,asset_id,equipment_id,tag_id\n"
CHUNKS = [
    HEADER + "2024-01-01,1,1,1,1\n2024-01-01,2,1,1,1\nno time,3,1,1,1\n",
    HEADER + "2024-01-02,4,1,1,1\n2024-01-03,5,1,404,1\n",
    HEADER + "2024-01-01,6,1,1,1\n2024-02-01T00:00:00.25,7,1.0,1,1\n",
]


@pytest.fixture
def sample(spark, data_root) -> Snapshot:
    return Snapshot(spark, str(data_root / "sf0.01"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Return a warehouse with every catalog table seeded with ID 1."""
    catalog = {
        table: make_dataframe(spark, f"{table.key[0]} long", [(1,)])
        for table in tables.CATALOG
    }
    return Warehouse(spark, str(tmp_path / "store")).inheriting(catalog)


@pytest.fixture
def requests(spark):
    rows = [
        (request_id, plant.AS_OF, "wells", "part.csv", body)
        for request_id, body in enumerate(CHUNKS)
    ]
    return make_dataframe(spark, schemas.LOAD_REQUESTS, rows)


def test_chunk_load_is_all_or_nothing(spark, warehouse, requests):
    results = load_chunks(requests, plant.tenants(spark).profiles, warehouse)
    assert tuples(results, "request_id", "status") == [
        (0, "loaded"),
        (1, "failed"),
        (2, "loaded"),
    ]
    assert tuples(warehouse.read(tables.READINGS), "reading_id", "value", "month") == [
        (1, 1.0, "2024-01"),
        (2, 2.0, "2024-01"),
        (3, 6.0, "2024-01"),
        (4, 7.0, "2024-02"),
    ]


def test_merge_recovers_from_crash_between_writing_readings_and_results(
    spark, warehouse, requests
):
    profiles = plant.tenants(spark).profiles
    with crash_after_append(tables.READINGS), pytest.raises(Crash):
        merge_chunks(requests.filter("request_id = 0"), profiles, warehouse)
    assert merge_chunks(requests, profiles, warehouse).count() == 3
    assert merge_chunks(requests, profiles, warehouse).count() == 0
    assert tuples(warehouse.read(tables.READINGS), "reading_id", "ts", "value") == [
        (1, datetime(2024, 1, 1), 1.0),
        (2, datetime(2024, 2, 1, 0, 0, 0, 250_000), 7.0),
    ]


def test_append_ignores_orphan_files_from_aborted_write(spark, warehouse):
    warehouse.append(
        tables.READING_IDS, make_dataframe(spark, "last_id long", [(1,)]).coalesce(1)
    )
    table_dir = Path(warehouse.path(tables.READING_IDS.name))
    committed_task_dir = table_dir / "_temporary/0/task_202401010000_0001_m_000000"
    committed_task_dir.mkdir(parents=True)
    shutil.copy(
        next(table_dir.glob("part-*")), committed_task_dir / "part-00000-orphan.parquet"
    )
    warehouse.append_missing(
        tables.READING_IDS, make_dataframe(spark, "last_id long", [(1,), (2,)])
    )
    assert tuples(warehouse.read(tables.READING_IDS)) == [(1,), (2,)]


def test_environments_are_isolated(spark, tmp_path):
    Warehouse(spark, str(tmp_path), "prod").append(tables.READING_IDS, spark.range(1))
    assert Warehouse(spark, str(tmp_path), "dev").read(tables.READING_IDS).isEmpty()
    with pytest.raises(ValueError, match="environment"):
        Warehouse(spark, str(tmp_path), "staging")


def test_staged_load_is_idempotent_after_crash(sample):
    staged = sample.table("staged_readings")
    profiles = sample.table("tenant_profiles")
    baseline = sample.new_warehouse()
    retried = sample.new_warehouse()
    load_staged(staged, profiles, baseline, sample.rules)
    with crash_after_append(tables.READINGS), pytest.raises(Crash):
        load_staged(staged, profiles, retried, sample.rules)
    for _ in range(2):
        load_staged(staged, profiles, retried, sample.rules)
    for table in (tables.READINGS, tables.QUARANTINE):
        assert tuples(retried.written(table)) == tuples(baseline.written(table))
    ids = retried.read(tables.READINGS).select("reading_id")
    assert ids.count() == ids.distinct().count()
    assert not release_unknown_ids(retried).isEmpty()
    assert release_unknown_ids(retried).isEmpty()


def test_upserts_assign_unique_ids_and_are_idempotent(sample):
    warehouse = sample.new_warehouse()
    requests = upserts.build_rule_requests(sample.tenants)

    def read_catalog_state() -> list:
        catalog = warehouse.catalog
        matches = with_matching_equipment(requests, catalog.equipment)
        return [tuples(catalog.assets), tuples(catalog.equipment), tuples(matches)]

    assert not upserts.ensure_equipment(warehouse, requests).isEmpty()
    first_run_state = read_catalog_state()
    assert upserts.ensure_equipment(warehouse, requests).isEmpty()
    assert read_catalog_state() == first_run_state
    for rows in first_run_state[:2]:
        assert len({row[0] for row in rows}) == len(rows)
    new_equipment = warehouse.written(tables.EQUIPMENT)
    assert new_equipment.join(
        warehouse.catalog.assets, "asset_id", "left_anti"
    ).isEmpty()


def test_submit_jobs_creates_one_job_and_notification_per_accepted_file(sample):
    warehouse = sample.empty_warehouse()
    files = sample.admitted_files
    for _ in range(2):
        submit_jobs(warehouse, files)
    jobs = tuples(files, "job_id", "tenant")
    pending = warehouse.read(tables.JOB_EVENTS).filter(F.col("status") == "PENDING")
    assert tuples(pending, "job_id", "tenant") == jobs
    notices = messages.filter_by_kind(warehouse.read(tables.NOTICES), messages.NOTICE)
    assert tuples(notices, "job_id", "queue_name") == [
        (j, f"upload.{t.lower()}") for j, t in jobs
    ]


def test_tenant_onboarding_requires_only_a_profile(spark, warehouse):
    content = b"RPM;logged_at\n1,5;2024-01-01\nstalled;2024-01-02\n"
    uploads = make_dataframe(
        spark, schemas.UPLOADS, [(1, plant.AS_OF, "j", "WELLS", "a.csv", 9, content)]
    )
    profile = TenantProfile(
        "WELLS",
        "wind",
        decimal_mark=",",
        time_columns=["logged_at"],
        default_equipment="Rotor",
    )
    summary = onboard_tenant(
        profile, uploads, plant.tenants(spark), warehouse, plant.RULES
    )
    assert tuples(summary, "quality", "max_value") == [
        ("outlier", None),
        ("saudavel", 1.5),
    ]
    assert tuples(warehouse.read(tables.READINGS), "segment", "value") == [
        ("wind", 1.5)
    ]
    assert tuples(warehouse.written(tables.EQUIPMENT), "segment", "code") == [
        ("wind", "Rotor")
    ]


def test_tag_resolution_is_isolated_per_tenant(spark, warehouse):
    content = b"ts;Y1.TR1.FREQ\n2024-01-0%d;50\n"
    files = [
        (day, plant.AS_OF, f"job {day}", tenant, "a.csv", 9, content % day)
        for day, tenant in enumerate(["POWER", "GUEST", "GUEST", "POWER"], start=1)
    ]
    tenants = plant.tenants(spark).with_profile(
        replace(plant.PROFILES[1], tenant="GUEST")
    )
    for batch in (files[:2], files[2:]):
        ingest(
            make_dataframe(spark, schemas.UPLOADS, batch),
            tenants,
            warehouse,
            plant.RULES,
        )
    assert tuples(warehouse.read(tables.READINGS), "job_id") == [("job 1",), ("job 4",)]
    assert tuples(warehouse.read(tables.UNPLACED_TAGS), "job_id") == [
        ("job 2",),
        ("job 3",),
    ]
    assert warehouse.written(tables.TAGS).count() == 1


def test_profile_rejects_invalid_decimal_mark():
    with pytest.raises(ValueError, match="decimal_mark"):
        TenantProfile("X", "x", decimal_mark="'")
