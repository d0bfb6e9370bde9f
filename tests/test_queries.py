"""Test every exact query against its SQL statement or the pure-Python reference model."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gaugeworks import plain_sql
from gaugeworks.operators.groups import MAX_GROUP_ROWS_SETTING
from gaugeworks.registry import get_all_queries
from gaugeworks.store.history import MAX_RANGES_SETTING
from gaugeworks.store.shards import SHARD_ROWS_SETTING
from tests.support.awkward import generate_edge_case_tables
from tests.support.expected import EXPECTED, GENERATED_ID
from tests.support.frames import (
    assert_same_rows,
    read_snapshot,
    records,
    run_sql,
    write_snapshot,
)
from tests.support.service_model import Service

QUERIES = get_all_queries()
EXACT_QUERIES = [
    name for name in QUERIES if name in EXPECTED or plain_sql.has_statement(name)
]
# Checked against their error bounds and held-out accuracy in test_estimates.py.
APPROXIMATE_QUERIES = {
    "approx_distinct_readings",
    "approx_robust_stats",
    "cluster_tag_behaviour",
    "learn_equipment_anomalies",
    "learn_signal_labels",
}
# Simulate a large dataset: treat most groups as skewed and disable automatic broadcast joins.
LARGE_SCALE_CONF = {
    MAX_GROUP_ROWS_SETTING: "12",
    MAX_RANGES_SETTING: "0",
    SHARD_ROWS_SETTING: "12",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@dataclass
class QueryRun:
    folder: Path
    service: Service
    results: dict[str, Future]


@pytest.fixture(scope="module", params=["sample", "awkward"])
def run(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    data_root: Path,
    tmp_path_factory: pytest.TempPathFactory,
) -> Iterator[QueryRun]:
    """Run the selected queries concurrently on one snapshot, since each leaves most cores idle."""
    session = spark.newSession()
    snapshot_dir = data_root / "sf0.01"
    if request.param == "awkward":
        snapshot_dir = write_snapshot(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=24)
        )
        for key, value in LARGE_SCALE_CONF.items():
            session.conf.set(key, value)
    cases = [
        item.callspec.params
        for item in request.session.items
        if "run" in item.fixturenames
    ]
    query_names = [case["name"] for case in cases if case["run"] == request.param]

    def run_query(name: str) -> list[dict]:
        return records(QUERIES[name](session, str(snapshot_dir)))

    pool = ThreadPoolExecutor(4)
    futures = {name: pool.submit(run_query, name) for name in query_names}
    yield QueryRun(snapshot_dir, Service(read_snapshot(snapshot_dir)), futures)
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_returns_expected_rows(run: QueryRun, name: str) -> None:
    if name in EXPECTED:
        expected = EXPECTED[name](run.service)
    else:
        expected = run_sql(run.folder, plain_sql.build_statement(name))
    rows = run.results.pop(name).result()
    for row in rows:
        row.pop(GENERATED_ID.get(name), None)
    assert expected, "the snapshot does not exercise this query"
    assert_same_rows(rows, expected)


def test_all_registered_queries_are_covered() -> None:
    assert set(QUERIES) == set(EXACT_QUERIES) | APPROXIMATE_QUERIES
