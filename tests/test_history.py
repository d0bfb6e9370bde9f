"""Test that sensor history lookups scan and shuffle only a small part of a large table."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import DataFrame

from gaugeworks.lineage import materialize
from gaugeworks.operators import bloom
from gaugeworks.quality.faults import find_already_stored
from gaugeworks.store import history, tables
from gaugeworks.store.history import (
    MAX_RANGES_SETTING,
    TimeCoverage,
    scan_stored_ranges,
)
from gaugeworks.store.readings import store_readings
from gaugeworks.store.shards import SHARD_ROWS_SETTING
from gaugeworks.store.warehouse import Warehouse
from tests.support.effort import sum_plan_metric
from tests.support.frames import make_dataframe, settings, tuples

KEY_SCHEMA = "tag_id long, ts timestamp"
N_TAGS, N_MONTHS = 400, 6
STORED_KEYS = [
    (tag, datetime(2024, month, day))
    for tag in range(N_TAGS)
    for month in range(1, N_MONTHS + 1)
    for day in (1, 10, 20)
]
# Every sensor resends its latest reading, and one sensor's clock has been reset to the epoch.
RESENT_KEYS = [(tag, datetime(2024, N_MONTHS, 20)) for tag in range(N_TAGS)]
RESENT_KEYS.append((7, datetime(1970, 1, 1)))

NO_BROADCAST_CONF = {
    MAX_RANGES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
FILTER_STRATEGY_CONFS = {
    "broadcast ranges": {},
    "bloom filter": NO_BROADCAST_CONF,
    "several filters": {**NO_BROADCAST_CONF, history.MAX_FILTER_KEYS_SETTING: "1"},
}


@pytest.fixture(params=["broadcast ranges", "bloom filter"])
def either_sieve(request, spark, monkeypatch) -> Iterator[None]:
    monkeypatch.setattr(history, "_PASSES", (1, 2))
    with settings(spark, FILTER_STRATEGY_CONFS[request.param]):
        yield


def readings(spark, keys: list[tuple]) -> DataFrame:
    return make_dataframe(spark, KEY_SCHEMA, keys).selectExpr(
        "*", "'s' AS segment", "1D AS value"
    )


@pytest.fixture(scope="module")
def sharded(spark, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("sharded")))
    with settings(spark, {SHARD_ROWS_SETTING: str(len(STORED_KEYS) // 16)}):
        store_readings(warehouse, readings(spark, STORED_KEYS))
    return warehouse


def test_clock_reset_scans_only_affected_shard_in_older_months(
    spark, sharded, either_sieve
):
    result_df = scan_stored_ranges(
        sharded.read(tables.READINGS), make_dataframe(spark, KEY_SCHEMA, RESENT_KEYS)
    )
    assert len(result_df.collect()) == N_TAGS - 1 + 3 * N_MONTHS
    assert len(sharded.read(tables.READINGS).inputFiles()) == 16 * N_MONTHS
    assert sum_plan_metric(result_df, "numFiles", "value") == 16 + (N_MONTHS - 1)
    assert sum_plan_metric(result_df, "shuffleRecordsWritten", "value") < 1.1 * N_TAGS


def test_clock_reset_scans_only_affected_row_groups_in_unpartitioned_table(
    spark, tmp_path
):
    sorted_df = readings(
        spark, sorted(STORED_KEYS, key=lambda key: (key[1].month, key))
    ).coalesce(1)
    sorted_df.write.option("maxRecordsPerFile", 120).parquet(str(tmp_path / "plain"))
    result_df = scan_stored_ranges(
        spark.read.parquet(str(tmp_path / "plain")),
        make_dataframe(spark, KEY_SCHEMA, RESENT_KEYS),
    )
    assert len(result_df.collect()) == N_TAGS - 1 + 3 * N_MONTHS
    assert sum_plan_metric(result_df, "numInputBatches", "value") == 10 + (N_MONTHS - 1)


def test_unrelated_sensors_and_months_are_not_shuffled(spark, sharded, either_sieve):
    incoming = [
        (tag, ts)
        for tag, ts in STORED_KEYS
        if tag % 5 == 0 and ts.month == 1 + tag % N_MONTHS
    ]
    result_df = find_already_stored(
        make_dataframe(spark, KEY_SCHEMA, incoming), sharded.read(tables.READINGS)
    )
    assert len(result_df.collect()) == len(incoming)
    assert (
        len(incoming)
        <= sum_plan_metric(result_df, "shuffleRecordsWritten", "min")
        < 1.1 * len(incoming)
    )


def test_filters_in_multiple_passes_when_keys_exceed_bloom_capacity(
    spark, sharded, monkeypatch
):
    lookup_keys = [(tag, ts) for tag, ts in STORED_KEYS if (tag + ts.month) % 3 == 0]
    coverage = TimeCoverage.of(make_dataframe(spark, KEY_SCHEMA, lookup_keys))
    stored_df = sharded.read(tables.READINGS)
    files_by_pass = []

    def record_and_materialize(df: DataFrame) -> DataFrame:
        df.collect()
        files_by_pass.append(sum_plan_metric(df, "numFiles", "value"))
        return materialize(df)

    monkeypatch.setattr(bloom, "MAX_BROADCAST_ROWS", 7)
    monkeypatch.setattr(history, "materialize", record_and_materialize)
    with settings(spark, {MAX_RANGES_SETTING: "0"}):
        assert coverage.narrow(stored_df).count() > 1.3 * len(lookup_keys)
        with settings(
            spark, {history.MAX_FILTER_KEYS_SETTING: str(7 * bloom.KEYS_PER_BLOCK)}
        ):
            candidates = tuples(coverage.narrow(stored_df), "tag_id", "ts")
    assert set(lookup_keys) <= set(candidates) and len(candidates) < 1.02 * len(
        lookup_keys
    )
    assert files_by_pass == [len(stored_df.inputFiles()) // 4] * 4


@pytest.mark.parametrize("either_sieve", FILTER_STRATEGY_CONFS, indirect=True)
def test_range_scan_with_mixed_shard_counts_matches_brute_force(
    spark, tmp_path, either_sieve
):
    rng = Random(3)
    starts = [
        datetime(year, 1, 31, 23, 59)
        for year in (1600, 1969, 2014, 2024, 2024, 2024, 9999)
    ]

    def generate_keys(count: int) -> list[tuple]:
        tags = rng.choices([None, -(2**63), 2**63 - 1, *range(40)], k=count)
        return [
            (tag, rng.choice(starts) + timedelta(minutes=rng.randrange(4) / 2))
            for tag in tags
        ]

    batches = [generate_keys(150) for _ in range(3)]
    lookup_keys = [*generate_keys(90), (41, None)]
    inherited = {tables.READINGS: make_dataframe(spark, KEY_SCHEMA, batches[0])}
    warehouse = Warehouse(spark, str(tmp_path)).inheriting(inherited)
    for batch, shard_rows in zip(batches[1:], ("150", "30")):
        with settings(spark, {SHARD_ROWS_SETTING: shard_rows}):
            store_readings(warehouse, readings(spark, batch))
    stored = sorted(key for batch in batches for key in batch if key[0] is not None)
    times = {
        tag: [ts for lookup_tag, ts in lookup_keys if lookup_tag == tag and ts]
        for tag, _ in stored
    }
    expected = [(tag, ts) for tag, ts in stored if times[tag]]
    expected = [
        (tag, ts) for tag, ts in expected if min(times[tag]) <= ts <= max(times[tag])
    ]
    incoming_df = make_dataframe(spark, KEY_SCHEMA, lookup_keys)
    result_df = scan_stored_ranges(warehouse.read(tables.READINGS), incoming_df)
    assert tuples(result_df, "tag_id", "ts") == expected
    candidates = tuples(
        warehouse.read_near(tables.READINGS, TimeCoverage.of(incoming_df)),
        "tag_id",
        "ts",
    )
    assert [key for key in candidates if key in lookup_keys] == [
        key for key in stored if key in lookup_keys
    ]


def test_null_keys_match_no_stored_readings(spark, sharded):
    null_keys_df = make_dataframe(
        spark, KEY_SCHEMA, [(None, STORED_KEYS[0][1]), (0, None), (0, None)]
    )
    assert scan_stored_ranges(sharded.read(tables.READINGS), null_keys_df).isEmpty()
    coverage = TimeCoverage.of(null_keys_df)
    assert (
        sharded.read_near(tables.READINGS, coverage).isEmpty()
        and coverage.most_rows == 2
    )
