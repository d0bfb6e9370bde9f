"""Batch and streaming ingestion results match, even after a crash. Corrupt files are synthetic."""

from __future__ import annotations

import time
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gaugeworks import schemas
from gaugeworks.jobs import reports, state
from gaugeworks.jobs.messages import build_notice_messages
from gaugeworks.lineage import get_checkpoint_dir
from gaugeworks.plans.ingest import MAX_RUN_BYTES_SETTING, ingest
from gaugeworks.store import tables
from gaugeworks.store.warehouse import Warehouse
from gaugeworks.streaming import ingestion
from gaugeworks.streaming.replay import run_until_caught_up
from tests.support import plant
from tests.support.crashes import crash_after_append
from tests.support.frames import make_dataframe, settings, tuples
from tests.support.workbooks import make_corrupt_lzma_workbook
from tests.test_ingest import read_table_contents

FILES = {
    "first.csv": plant.FILES["WELLS/single.csv"],
    "corrupt.xlsx": make_corrupt_lzma_workbook(),
    "_again.xlsx": plant.FILES["WELLS/again.xlsx"],
    "empty.csv": b"",
}


@pytest.fixture(scope="module")
def uploads(spark):
    rows = [
        (
            upload_id,
            plant.AS_OF,
            f"job {upload_id}",
            "WELLS",
            name,
            len(content),
            content,
        )
        for upload_id, (name, content) in enumerate(FILES.items())
    ]
    return make_dataframe(spark, schemas.UPLOADS, rows)


@pytest.fixture(scope="module")
def batch(spark, uploads, tmp_path_factory) -> tuple[Warehouse, float]:
    """Run one batch ingestion and return the warehouse and elapsed seconds."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("batch")))
    start_time = time.monotonic()
    ingest(uploads, plant.tenants(spark), warehouse, plant.RULES)
    return warehouse, time.monotonic() - start_time


def as_stream(df, folder: Path):
    df.write.parquet(str(folder))
    return df.sparkSession.readStream.schema(df.schema).parquet(str(folder))


def write_spool_files(root: Path) -> str:
    for upload_id, (name, content) in enumerate(FILES.items()):
        (root / f"spool/job {upload_id}").mkdir(parents=True)
        (root / f"spool/job {upload_id}" / name).write_bytes(content)
    return str(root)


def test_corrupt_workbook_fails_only_its_own_job(batch):
    assert tuples(
        batch[0].read(tables.JOB_RESULTS), "job_id", "problem", "records_loaded"
    ) == [
        ("job 0", None, 2),
        ("job 1", "parse", 0),
        ("job 2", None, 1),
        ("job 3", "parse", 0),
    ]


def test_reported_throughput_matches_measured_throughput(batch):
    warehouse, elapsed_seconds = batch
    report = reports.summarize_turnaround(
        state.current_jobs(warehouse.read(tables.JOB_EVENTS))
    )
    assert report.first()["records_per_second"] == pytest.approx(
        5 / elapsed_seconds, rel=0.3
    )


@pytest.mark.parametrize("source", ["rows", "notices", "spool"])
def test_stream_restart_after_crash_matches_batch_and_cleans_up_checkpoints(
    spark, uploads, batch, tmp_path, source
):
    warehouse = Warehouse(spark, str(tmp_path / "store"))
    root = write_spool_files(tmp_path)
    stream = as_stream(
        uploads if source == "rows" else build_notice_messages(uploads), tmp_path / "in"
    )
    common_args = plant.tenants(spark), warehouse, plant.RULES
    job = {
        "rows": lambda: ingestion.ingest_upload_stream(stream, *common_args),
        "notices": lambda: ingestion.ingest_notice_stream(
            stream, lambda: uploads, *common_args
        ),
        "spool": lambda: ingestion.ingest_spool_stream(stream, root, *common_args),
    }[source]
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    checkpoints_before = set(checkpoint_dir.iterdir())
    with settings(spark, {MAX_RUN_BYTES_SETTING: "1000"}), crash_after_append(
        tables.READINGS
    ):
        with pytest.raises(StreamingQueryException, match="Crash"):
            run_until_caught_up(job())
    assert set(tuples(warehouse.read(tables.JOB_EVENTS), "job_id")) == {
        ("job 0",),
        ("job 1",),
    }
    run_until_caught_up(job())
    assert set(checkpoint_dir.iterdir()) <= checkpoints_before
    assert read_table_contents(warehouse) == read_table_contents(batch[0])


def test_notice_cannot_access_files_outside_its_job_directory(spark, tmp_path):
    paths = {
        "other": "/spool/job 0/first.csv",
        "job 1": "/spool/job 1/../job 0/first.csv",
        "job 1/../job 0": "/spool/job 1/../job 0/first.csv",
        "job 2": f"/spool/job 2/{'long' * 99}.csv",
        "job 3": "/spool/job 3/*.csv",
    }
    notices = make_dataframe(
        spark, "job_id string, file_path string", paths.items()
    ).select(
        F.xxhash64("job_id").alias("message_id"),
        F.current_timestamp().alias("published_at"),
        F.lit("upload.wells").alias("queue_name"),
        F.to_json(F.struct("*", F.lit("WELLS").alias("tenant"))).alias("body"),
    )
    warehouse = Warehouse(spark, str(tmp_path / "store"))
    tenants = plant.tenants(spark)
    notice_stream = as_stream(notices, tmp_path / "in")
    run_until_caught_up(
        ingestion.ingest_spool_stream(
            notice_stream, write_spool_files(tmp_path), tenants, warehouse, plant.RULES
        )
    )
    assert tuples(warehouse.read(tables.JOB_RESULTS), "problem") == [
        ("missing",)
    ] * len(paths)
    assert warehouse.read(tables.QUALITY_EVENTS).isEmpty()
