"""Tests that consolidation preserves data and compacts it into files that lookups can prune."""

from __future__ import annotations

from datetime import datetime

import pytest

from gaugeworks import cli
from gaugeworks.plans.consolidation import consolidate, describe_store_layout
from gaugeworks.plans.folders import ingest_folder
from gaugeworks.plans.withdrawal import withdraw
from gaugeworks.store import tables
from gaugeworks.store.history import scan_stored_ranges
from gaugeworks.store.readings import store_readings
from gaugeworks.store.shards import SHARD_ROWS_SETTING
from gaugeworks.store.warehouse import Warehouse
from tests.support import plant
from tests.support.crashes import Crash, crash_after_append
from tests.support.effort import sum_plan_metric
from tests.support.frames import make_dataframe, settings, tuples

KEY_SCHEMA = "tag_id long, ts timestamp"
N_LOADS, N_TAGS = 4, 200


def load(warehouse: Warehouse, keys: list[tuple]) -> None:
    df = make_dataframe(warehouse.spark, KEY_SCHEMA, keys).selectExpr(
        "*", "'s' AS segment", "1D AS value"
    )
    store_readings(warehouse, df, len(keys))


@pytest.fixture(scope="module")
def streamed(spark, tmp_path_factory) -> Warehouse:
    """Build a warehouse from small incremental loads.

    Each load has a January reading per sensor and one late-arriving reading for each of the
    two previous months.
    """
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("streamed")))
    for day in range(1, N_LOADS + 1):
        late_keys = [(7, datetime(2023, month, day)) for month in (11, 12)]
        load(
            warehouse,
            [*late_keys, *((tag, datetime(2024, 1, day)) for tag in range(N_TAGS))],
        )
    return warehouse


def test_shards_each_month_by_row_count(spark, streamed, tmp_path):
    target = Warehouse(spark, str(tmp_path))
    columns = ("n_rows", "n_files", "n_shards", "fan_out")
    with settings(spark, {SHARD_ROWS_SETTING: "50"}):
        assert tuples(describe_store_layout(streamed), *columns) == [
            *[(4, 4, 1, 1)] * 2,
            (800, 4, 1, 16),
        ]
        consolidate(streamed, target)
        assert tuples(describe_store_layout(target), *columns) == [
            *[(4, 1, 1, 1)] * 2,
            (800, 16, 16, 16),
        ]
    target_df, source_df = (
        store.read(tables.READINGS).drop("shard") for store in (target, streamed)
    )
    assert tuples(target_df) == tuples(source_df)

    lookup_keys_df = make_dataframe(
        spark, KEY_SCHEMA, [(3, datetime(2024, 1, day)) for day in (1, 31)]
    )
    for warehouse, n_files in ((streamed, N_LOADS), (target, 1)):
        scanned_df = scan_stored_ranges(warehouse.read(tables.READINGS), lookup_keys_df)
        assert len(scanned_df.collect()) == N_LOADS
        assert sum_plan_metric(scanned_df, "numFiles", "value") == n_files


def test_resumes_after_crash_without_duplicates(spark, streamed, tmp_path):
    edge_case_rows = [
        (-1, 7, datetime(2023, 11, 9)),
        (-2, None, datetime(1970, 1, 1)),
        (-3, 7, None),
    ]
    inherited = {
        tables.READINGS: make_dataframe(
            spark, f"reading_id long, {KEY_SCHEMA}", edge_case_rows
        ),
        tables.TAGS: make_dataframe(spark, "tag_id long, segment string", [(7, "s")]),
    }
    source = streamed.inheriting(inherited)
    target = Warehouse(spark, str(tmp_path))
    for crash_table, batch_rows in ((tables.READINGS, 7), (tables.TAGS, 100)):
        with crash_after_append(crash_table), pytest.raises(Crash):
            consolidate(source, target, batch_rows)
    consolidate(source, target)
    target_df = target.read(tables.READINGS)
    columns = ("reading_id", "tag_id", "ts", "value")
    assert tuples(target_df, *columns) == tuples(source.read(tables.READINGS), *columns)
    partition_values = tuples(
        target_df.filter("reading_id < 0"), "reading_id", "segment", "month"
    )
    assert set(partition_values) == {
        (-3, "s", None),
        (-2, None, "1970-01"),
        (-1, "s", "2023-11"),
    }
    assert tuples(target.read(tables.TAGS), "tag_id") == [(7,)]

    paths_before = sorted(tmp_path.rglob("*"))
    consolidate(source, target)
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_rejects_used_target_or_modified_source(spark, streamed, tmp_path):
    source, target = (Warehouse(spark, str(tmp_path / name)) for name in ("old", "new"))
    consolidate(source, target)
    assert describe_store_layout(target).isEmpty()
    assert (
        describe_store_layout(target).dtypes == describe_store_layout(streamed).dtypes
    )
    load(source, [(1, datetime(2024, 1, 1))])
    consolidate(source, target)
    load(source, [(2, datetime(2024, 1, 1))])
    for pair in (
        (source, target),
        (streamed, target),
        (source, source),
        (target, target),
    ):
        with pytest.raises(ValueError):
            consolidate(*pair)


def test_ingestion_continues_in_consolidated_warehouse(spark, tmp_path, capsys):
    landing = plant.land(tmp_path / "landing", "WELLS/single.csv", "WELLS/again.xlsx")
    source, target = (Warehouse(spark, str(tmp_path / name)) for name in ("old", "new"))
    results_df = ingest_folder(
        landing, plant.tenants(spark), source.root, as_of=plant.AS_OF
    ).results
    withdraw(source, results_df.filter("file_name = 'single.csv'"))
    cli.main(["consolidate", "--store", source.root, target.root], spark)
    assert "2024-02" in capsys.readouterr().out
    for table in filter(source.has_written, (tables.READINGS, *tables.SIDE_TABLES)):
        written_df = spark.read.schema(table.schema).parquet(target.path(table.name))
        actual, expected = (
            df.drop("taken_from").collect() for df in (written_df, source.read(table))
        )
        assert sorted(map(repr, actual)) == sorted(map(repr, expected)), table.name

    plant.land(tmp_path / "landing", "POWER/yard.csv")
    results_df = ingest_folder(
        landing, plant.tenants(spark), target.root, as_of=plant.AS_OF
    ).results
    assert tuples(results_df, "file_name", "records_loaded") == [("yard.csv", 1)]
    sorted_readings = target.read(tables.READINGS).orderBy("reading_id").collect()
    assert [row.value for row in sorted_readings] == [8, 9, 60.01]


def test_consolidation_covers_all_declared_tables():
    declared = {
        value for value in vars(tables).values() if isinstance(value, tables.Table)
    }
    assert declared == {tables.READINGS, tables.CONSOLIDATION_LOG, *tables.SIDE_TABLES}
