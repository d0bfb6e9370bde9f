"""Withdrawing jobs produces the same warehouse state as a load that excludes them."""

from __future__ import annotations

from datetime import datetime
from random import Random

import pytest
from pyspark.sql import DataFrame

from gaugeworks import cli, schemas
from gaugeworks.plans.folders import ingest_folder
from gaugeworks.plans.staged_load import load_staged
from gaugeworks.plans.withdrawal import withdraw
from gaugeworks.store import tables
from gaugeworks.store.warehouse import Warehouse
from tests.support import plant
from tests.support.crashes import Crash, crash_after_append
from tests.support.frames import make_dataframe, tuples


def make_staged_rows() -> list[tuple]:
    """Generate synthetic batches with overlapping timestamps, covering every quarantine reason."""
    rng, rows = Random(8), []
    for batch_id in range(8):
        for row_seq in range(25):
            job_id = "stowaway" if (batch_id, row_seq) == (2, 7) else f"job {batch_id}"
            tenant = rng.choice(["WELLS"] * 8 + ["power", "NOBODY"])
            date_template = rng.choice(["2024-01-{:02}", "1/{}/2024"] * 9 + ["junk"])
            raw_fields = date_template.format(rng.randint(1, 20)), rng.choice(
                [*"4567" * 3, "900", "junk"]
            )
            ids = rng.choice([1] * 7 + [404]), 1, rng.choice([1, 2] * 9 + [None])
            rows.append(
                (
                    batch_id,
                    row_seq,
                    job_id,
                    tenant,
                    "a.csv",
                    plant.AS_OF,
                    *raw_fields,
                    *ids,
                )
            )
    return rows


def loaded(spark, folder, without: tuple[int, ...] = ()) -> Warehouse:
    seed_tables = {
        table: make_dataframe(spark, f"{table.key[0]} long", [(1,), (2,)])
        for table in tables.CATALOG
    }
    existing_reading = (1, datetime(2024, 1, 5), 5.0, 1, 1, 1, "saudavel")
    seed_tables[tables.READINGS] = make_dataframe(
        spark, schemas.SENSOR_READINGS, [existing_reading]
    )
    warehouse = Warehouse(spark, str(folder)).inheriting(seed_tables)
    staged_df = make_dataframe(
        spark,
        schemas.STAGED_READINGS,
        [r for r in make_staged_rows() if r[0] not in without],
    )
    load_staged(staged_df, plant.tenants(spark).profiles, warehouse, plant.RULES)
    return warehouse


def state(warehouse: Warehouse) -> list[list[tuple]]:
    output_tables = (tables.READINGS, tables.QUARANTINE)
    return [tuples(warehouse.read(table).drop("reading_id")) for table in output_tables]


def jobs(spark, *ids: str | None) -> DataFrame:
    return make_dataframe(spark, "job_id string", [(job_id,) for job_id in ids])


@pytest.fixture(scope="module")
def ideal(spark, tmp_path_factory) -> list[list[tuple]]:
    return state(loaded(spark, tmp_path_factory.mktemp("ideal"), without=(0, 2, 3)))


def test_withdrawal_matches_load_without_withdrawn_batches(spark, tmp_path, ideal):
    warehouse = loaded(spark, tmp_path)
    state_before = state(warehouse)
    jobs_df = jobs(spark, "job 0", "stowaway", "job 3", "job 3", "no such job", None)
    change_counts = dict(tuples(withdraw(warehouse, jobs_df).groupBy("change").count()))
    assert state(warehouse) == ideal != state_before
    assert (
        change_counts["removed"] + change_counts["discarded"] == 75
        and change_counts["relabelled"]
    )
    assert (
        len(ideal[0])
        == len(state_before[0]) - change_counts["removed"] + change_counts["restored"]
    )

    files_before = sorted(tmp_path.rglob("*"))
    assert (
        withdraw(warehouse, jobs_df).isEmpty()
        and sorted(tmp_path.rglob("*")) == files_before
    )
    assert state(loaded(spark, tmp_path)) == ideal


def test_sequential_withdrawals_recover_from_crashes(spark, tmp_path, ideal):
    warehouse = loaded(spark, tmp_path)
    for job_id, crash_table in (
        ("job 0", tables.WITHDRAWALS),
        ("job 3", tables.READINGS),
    ):
        with crash_after_append(crash_table), pytest.raises(Crash):
            withdraw(warehouse, jobs(spark, job_id))
    for job_id in ("job 3", "job 2"):
        withdraw(warehouse, jobs(spark, job_id))
    assert state(warehouse) == ideal


def test_cli_withdraws_ingested_file(spark, tmp_path, capsys):
    landing_dir = plant.land(
        tmp_path / "landing", "WELLS/single.csv", "WELLS/again.xlsx"
    )
    store_dir = str(tmp_path / "store")
    results = ingest_folder(
        landing_dir, plant.tenants(spark), store_dir, as_of=plant.AS_OF
    ).results
    (_, xlsx_job_id), (_, csv_job_id) = tuples(results, "file_name", "job_id")
    cli.main(["withdraw", "--store", store_dir, csv_job_id], spark)
    assert "restored" in capsys.readouterr().out
    warehouse = Warehouse(spark, store_dir)
    assert tuples(warehouse.read(tables.READINGS), "job_id", "value") == [
        (xlsx_job_id, 8),
        (xlsx_job_id, 9),
    ]
    assert warehouse.read(tables.QUARANTINE).isEmpty()
