"""Test ingestion of a landing folder into an empty warehouse and the resulting table contents."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gaugeworks import cli
from gaugeworks.jobs import messages, state
from gaugeworks.jobs.ledger import submit_jobs
from gaugeworks.plans.folders import ingest_folder
from gaugeworks.snapshot import Snapshot
from gaugeworks.sources.admission import MAX_FILE_BYTES
from gaugeworks.sources.landing import LONG_TEXT_SETTING
from gaugeworks.store import tables
from gaugeworks.store.warehouse import Warehouse
from gaugeworks.streaming.ingestion import watch_folder
from gaugeworks.streaming.replay import run_until_caught_up
from tests.support import plant
from tests.support.crashes import Crash, crash_after_append
from tests.support.frames import make_dataframe, settings, tuples


def ingest_all(spark, folder: Path) -> Warehouse:
    landing = plant.land(folder / "landing")
    ingest_folder(
        landing, plant.tenants(spark), str(folder / "store"), "test", plant.AS_OF
    )
    return Warehouse(spark, str(folder / "store"), "test")


def read_table_contents(warehouse: Warehouse) -> dict[str, list[tuple]]:
    """Return rows by table name, excluding generated IDs and processing timestamps."""
    columns_by_table = {
        tables.ASSETS: ["segment", "name"],
        tables.EQUIPMENT: ["segment", "name", "code"],
        tables.TAGS: ["segment", "name", "signal_label"],
        tables.READINGS: ["job_id", "source_row", "ts", "value", "segment", "month"],
        tables.QUARANTINE: ["job_id", "source_row", "quality", "outcome"],
        tables.UNPLACED_TAGS: ["*"],
        tables.FINDINGS: ["*"],
        tables.QUALITY_EVENTS: ["body"],
        tables.JOB_EVENTS: ["job_id", "status"],
        tables.JOB_RESULTS: ["job_id", "records_loaded", "errors", "status"],
    }
    return {
        table.name: tuples(warehouse.read(table), *columns)
        for table, columns in columns_by_table.items()
    }


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("plant")


@pytest.fixture(scope="module")
def warehouse(spark, folder) -> Warehouse:
    return ingest_all(spark, folder)


def test_every_accepted_file_has_a_job_result(warehouse):
    columns = ("file_name", "layout", "records_processed", "records_loaded", "status")
    assert tuples(warehouse.read(tables.JOB_RESULTS), *columns) == [
        ("again.xlsx", "xlsx", 2, 1, "FAILED"),
        ("broken.xlsx", "xlsx", 0, 0, "FAILED"),
        ("empty.csv", "unreadable", 0, 0, "FAILED"),
        ("ids.csv", "resolved", 1, 0, "FAILED"),
        ("may 2024/_wide.csv", "wide", 3, 3, "DONE"),
        ("single.csv", "single_tag", 3, 2, "FAILED"),
        ("well temp%20.txt", "logger", 2, 2, "DONE"),
        ("yard.csv", "prefixed_wide", 1, 1, "DONE"),
    ]


def test_rejected_files_are_logged_with_reason(warehouse):
    rejected_df = warehouse.read(tables.LANDED_FILES).filter("verdict != 'accepted'")
    assert tuples(rejected_df, "file_name", "verdict") == [
        ("data.csv", "unknown_tenant"),
        ("manual.pdf", "bad_extension"),
    ]


def test_catalog_is_built_from_ingested_files(warehouse):
    columns = (
        "tag_name",
        "signal_label",
        "equipment_name",
        "asset_name",
        "industry_name",
    )
    assert tuples(warehouse.catalog.hierarchy(), *columns) == [
        ("A", "A", "Manifold", "North field", "Energy"),
        ("B", "B", "Manifold", "North field", "Energy"),
        ("TEMP_01", "temperature", "Well 2", "South field", "Energy"),
        ("Y1.TR1.freq", "frequency", "Transformer 1", "Yard 1", "Energy"),
    ]
    assert tuples(warehouse.read(tables.UNPLACED_TAGS), "tag_name") == [("Y9.FREQ",)]


def test_readings_are_assigned_to_source_file_equipment(warehouse):
    catalog = warehouse.catalog
    enriched_df = (
        warehouse.read(tables.READINGS)
        .join(catalog.tags.selectExpr("tag_id", "name AS tag"), "tag_id")
        .join(
            catalog.equipment.withColumnRenamed("name", "machine"),
            ["equipment_id", "asset_id"],
        )
    )
    assert tuples(enriched_df, "tag", "ts", "value", "machine") == [
        ("A", datetime(2024, 5, 1), 1.0, "Manifold"),
        ("A", datetime(2024, 5, 1, 0, 1), 3.0, "Manifold"),
        ("B", datetime(2024, 5, 1), 2.0, "Manifold"),
        ("TEMP_01", datetime(2024, 1, 31, 23), 11.0, "Well 2"),
        ("TEMP_01", datetime(2024, 2, 1, 1), 10.5, "Well 2"),
        ("TEMP_01", datetime(2024, 3, 1, 12), 8.0, "Manifold"),
        ("TEMP_01", datetime(2024, 3, 2, 8), 21.5, "Manifold"),
        ("TEMP_01", datetime(2024, 3, 2, 8, 10), 0.0, "Manifold"),
        ("Y1.TR1.freq", datetime(2024, 3, 1), 60.01, "Transformer 1"),
    ]
    assert tuples(enriched_df, "reading_id") == [
        (reading_id,) for reading_id in range(1, 10)
    ]


def test_readings_are_partitioned_by_environment_segment_and_month(warehouse, folder):
    partition_dirs = (folder / "store/test/sensor_readings").glob("segment=*/month=*")
    assert sorted(f"{path.parent.name}/{path.name}" for path in partition_dirs) == [
        *[f"segment=subsea/month=2024-0{month}" for month in (1, 2, 3, 5)],
        "segment=substation/month=2024-03",
    ]


def test_invalid_rows_are_quarantined_and_findings_are_logged(warehouse):
    assert tuples(
        warehouse.read(tables.QUARANTINE), "outcome", "quality", "value_text"
    ) == [
        ("unhealthy", "outlier", None),
        ("unhealthy", "outlier", "abc"),
        ("unknown_id", "saudavel", None),
    ]
    assert tuples(warehouse.read(tables.FINDINGS), "file_name", "stage", "reason") == [
        (
            "again.xlsx",
            "validate",
            "1 rows already exist in database (historical duplicate)",
        ),
        ("broken.xlsx", "parse", "Unreadable workbook: File is not a zip file"),
        ("empty.csv", "parse", "File is empty or not UTF-8 text"),
        ("ids.csv", "upload", "1 rows with ids not in the catalog"),
        ("single.csv", "validate", "1 rows with non-numeric value"),
    ]


def test_event_logs_match_job_results(warehouse):
    results = warehouse.read(tables.JOB_RESULTS)
    job_events = warehouse.read(tables.JOB_EVENTS)
    columns = ("job_id", "tenant", "records_processed", "status", "errors")
    assert tuples(state.current_jobs(job_events), *columns) == tuples(results, *columns)
    assert tuples(state.count_events(job_events).select("n_events").distinct()) == [
        (3,)
    ]
    quality_events = messages.filter_by_kind(
        warehouse.read(tables.QUALITY_EVENTS), messages.QUALITY
    )
    assert tuples(quality_events, *columns[:3]) == tuples(results, *columns[:3])


def test_rerun_writes_no_new_files(spark, warehouse, folder):
    paths_before = sorted((folder / "store").rglob("*"))
    ingest_all(spark, folder)
    assert sorted((folder / "store").rglob("*")) == paths_before


@pytest.mark.parametrize(
    "table", [tables.EQUIPMENT, tables.READINGS], ids=lambda table: table.name
)
def test_rerun_recovers_from_crash(spark, warehouse, tmp_path, table):
    with crash_after_append(table), pytest.raises(Crash):
        ingest_all(spark, tmp_path)
    assert read_table_contents(ingest_all(spark, tmp_path)) == read_table_contents(
        warehouse
    )


def test_streaming_ingest_matches_batch_ingest(spark, warehouse, tmp_path):
    stream_warehouse = Warehouse(spark, str(tmp_path / "store"), "test")
    for new_files in (["WELLS/single.csv"], list(plant.FILES)[1:]):
        landing = plant.land(tmp_path / "landing", *new_files)
        run_until_caught_up(
            watch_folder(landing, plant.tenants(spark), stream_warehouse, plant.RULES)
        )
    assert read_table_contents(stream_warehouse) == read_table_contents(warehouse)

    with open(tmp_path / "landing/WELLS/huge.csv", "wb") as sparse_file:
        sparse_file.truncate(MAX_FILE_BYTES + 1)
    run_until_caught_up(
        watch_folder(landing, plant.tenants(spark), stream_warehouse, plant.RULES)
    )
    logs = (wh.read(tables.LANDED_FILES) for wh in (stream_warehouse, warehouse))
    actual, expected = (tuples(log, "file_name", "verdict") for log in logs)
    assert actual == sorted([*expected, ("huge.csv", "too_large")])


def test_manifest_ingest_with_split_reads_matches_default_ingest(
    spark, warehouse, tmp_path
):
    landing = plant.land(tmp_path / "landing")
    store_path = str(tmp_path / "store")
    manifest = make_dataframe(spark, "path string", [(name,) for name in plant.FILES])
    with settings(spark, {LONG_TEXT_SETTING: "1"}):
        ingest_folder(
            landing,
            plant.tenants(spark),
            store_path,
            as_of=plant.AS_OF,
            manifest=manifest,
        )
    assert read_table_contents(Warehouse(spark, store_path)) == read_table_contents(
        warehouse
    )


def test_cli_ingests_and_lists_jobs(spark, tmp_path, capsys):
    profiles_path = tmp_path / "profiles.json"
    profiles_path.write_text(
        json.dumps([profile.as_record() for profile in plant.PROFILES])
    )
    landing = plant.land(
        tmp_path / "landing", "WELLS/single.csv", "WELLS/well temp%20.txt"
    )
    store_args = ["--store", str(tmp_path / "store")]
    cli.main(
        [
            "ingest",
            landing,
            *store_args,
            f"--profiles={profiles_path}",
            "--as-of=2024-06-01",
        ],
        spark,
    )
    assert "single.csv" in capsys.readouterr().out

    cli.main(
        ["jobs", *store_args, "--status", "DONE", "--output", str(tmp_path / "done")],
        spark,
    )
    done_df = spark.read.parquet(str(tmp_path / "done"))
    assert tuples(done_df, "place", "file_name") == [(1, "well temp%20.txt")]
    cli.main(
        ["jobs", *store_args, "--job-id", done_df.select(F.max("job_id")).first()[0]],
        spark,
    )
    assert "true" in capsys.readouterr().out


def test_cli_consumes_notifications_and_loads_chunks(spark, data_root, tmp_path):
    sample_dir = data_root / "sf0.001"
    common_args = [
        f"--store={tmp_path}/store",
        f"--profiles={sample_dir}/tenant_profiles.parquet",
    ]
    warehouse = Warehouse(spark, f"{tmp_path}/store")
    files = Snapshot(spark, str(sample_dir)).admitted_files
    submit_jobs(warehouse, files)
    queue_path = warehouse.path(tables.NOTICES.name)
    cli.main(["work", queue_path, f"{sample_dir}/uploads.parquet", *common_args], spark)
    jobs = state.current_jobs(warehouse.read(tables.JOB_EVENTS))
    assert tuples(jobs.filter("status IN ('DONE', 'FAILED')"), "job_id") == tuples(
        files, "job_id"
    )

    requests_path = f"{sample_dir}/load_requests.parquet"
    cli.main(["load", requests_path, *common_args, f"--output={tmp_path}/loads"], spark)
    assert (
        spark.read.parquet(f"{tmp_path}/loads").count()
        == spark.read.parquet(requests_path).count()
    )


def test_cli_runs_query(spark, data_root, capsys):
    cli.main(["query", "catalog_scan", str(data_root / "sf0.001")], spark)
    assert "entry_id" in capsys.readouterr().out
