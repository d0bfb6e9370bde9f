"""Test how a staged load materializes its intermediate results."""

from __future__ import annotations

from unittest import mock

from gaugeworks.plans import staged_load
from gaugeworks.snapshot import Snapshot
from gaugeworks.store import tables
from tests.support.frames import tuples, write_snapshot


def test_readings_are_materialized_as_parquet_for_column_pruning(spark, tmp_path):
    row = {
        "batch_id": 0,
        "row_seq": 0,
        "job_id": "j",
        "tenant": "t",
        "ts_text": "2025-01-01",
    }
    snapshot = Snapshot(
        spark, str(write_snapshot(tmp_path, {"staged_readings": [row]}))
    )
    warehouse = snapshot.new_warehouse()
    profiles_df = snapshot.table("tenant_profiles")
    with (
        mock.patch.object(
            staged_load, "_with_outcome", wraps=staged_load._with_outcome
        ) as outcome_spy,
        mock.patch.object(
            staged_load, "route_readings", wraps=staged_load.route_readings
        ) as route_spy,
    ):
        staged_load.load_staged(
            snapshot.table("staged_readings"), profiles_df, warehouse, snapshot.rules
        )
    for materialized_df in (outcome_spy.call_args.args[0], route_spy.call_args.args[1]):
        assert {path.rpartition(".")[2] for path in materialized_df.inputFiles()} == {
            "parquet"
        }
    assert tuples(warehouse.read(tables.QUARANTINE), "job_id", "ts_text") == [
        ("j", "2025-01-01")
    ]
