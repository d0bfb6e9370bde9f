"""Test that uploads in a single Parquet file are split into evenly sized files for ingestion."""

from __future__ import annotations

import json
from unittest import mock

import pytest
from pyspark.sql import functions as F

from gaugeworks.streaming import queries
from gaugeworks.tenants import TenantProfile
from tests.support.frames import settings, write_snapshot

UPLOADS = [
    {
        "upload_id": n,
        "job_id": f"j{n}",
        "tenant": "T",
        "file_name": "a.csv",
        "size_bytes": 1,
    }
    for n in range(200)
]


@pytest.fixture
def file_sizes(spark, tmp_path):
    def run_query(query, **tables) -> list[int]:
        profiles = [TenantProfile("T", "s").as_record()]
        row_counts = []
        write_snapshot(
            tmp_path, {"uploads": UPLOADS, "tenant_profiles": profiles, **tables}
        )

        def count_rows_per_file(uploads, *_, **__) -> None:
            row_counts.extend(
                n for _, n in uploads.groupBy(F.input_file_name()).count().collect()
            )

        with (
            settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}),
            mock.patch("gaugeworks.plans.ingest.ingest", count_rows_per_file),
        ):
            query(spark, str(tmp_path))
        return row_counts

    return run_query


def test_stream_ingest_distributes_uploads_evenly(file_sizes):
    row_counts = file_sizes(queries.stream_ingest)
    assert sum(row_counts) == len(UPLOADS) and max(row_counts) < 30


def test_upload_worker_distributes_uploads_evenly(file_sizes):
    # Synthetic upload notifications.
    bodies = [
        json.dumps({**row, "file_path": "/a.csv", "filename": "a.csv"})
        for row in UPLOADS
    ]
    queue = [
        {"message_id": n, "queue_name": "upload.t", "body": b}
        for n, b in enumerate(bodies)
    ]
    row_counts = file_sizes(queries.stream_upload_worker, queue_messages=queue)
    assert sum(row_counts) == len(UPLOADS) and max(row_counts) < 30
