"""Test streaming jobs with arbitrary batch boundaries, out-of-order data and mid-batch crashes."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks import plain_sql, schemas
from gaugeworks.jobs import messages
from gaugeworks.lineage import checkpoint, materialize, temporary_tables
from gaugeworks.snapshot import Snapshot
from gaugeworks.store import tables
from gaugeworks.store.warehouse import Warehouse
from gaugeworks.streaming import monitors, readings
from gaugeworks.streaming.replay import run_until_caught_up, split_in_two
from gaugeworks.streaming.sinks import UpsertTable
from tests.support.awkward import generate_edge_case_tables
from tests.support.crashes import crash_after_append
from tests.support.frames import (
    assert_same_rows,
    make_dataframe,
    run_sql,
    tuples,
    write_snapshot,
)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> Snapshot:
    snapshot_dir = write_snapshot(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=4)
    )
    return Snapshot(spark, str(snapshot_dir))


@pytest.fixture
def warehouse(data) -> Warehouse:
    return data.new_warehouse()


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that runs a streaming job over a list of micro-batches.

    The second micro-batch crashes after appending to ``crash_table`` and is then retried.
    """

    def run_micro_batches(
        micro_batches: list[DataFrame], job, crash_table: tables.Table
    ) -> None:
        input_dir = str(tmp_path / "inbox")
        for index, batch_df in enumerate(micro_batches):
            batch_df.write.mode("append").parquet(input_dir)
            stream = spark.readStream.schema(batch_df.schema).parquet(input_dir)
            if index == 1:
                expect_crash = pytest.raises(StreamingQueryException, match="Crash")
                with crash_after_append(crash_table), expect_crash:
                    run_until_caught_up(job(stream))
            run_until_caught_up(job(stream))

    return run_micro_batches


def make_out_of_order_increments(df: DataFrame, key: str) -> list[DataFrame]:
    """Return three out-of-order micro-batches, where the last also redelivers the first."""
    bucket = F.pmod(F.xxhash64(key), F.lit(3))
    return [df.filter(bucket == 0), df.filter(bucket == 1), df.filter(bucket != 1)]


def make_mid_batch_increments(staged_df: DataFrame) -> list[DataFrame]:
    """Return three ordered micro-batches with both boundaries inside the largest staged batch."""
    largest_batch_id = (
        staged_df.groupBy("batch_id").count().orderBy(F.desc("count")).first()[0]
    )
    position = F.when(
        F.col("batch_id") == largest_batch_id, F.col("row_seq") / 1e8
    ).otherwise(F.signum(F.col("batch_id") - largest_batch_id) * 9)
    return [
        staged_df.filter(condition)
        for condition in (position < 1, position.between(1, 1.05), position > 1.05)
    ]


def assert_matches_sql(df: DataFrame, data: Snapshot, query_name: str) -> None:
    assert_same_rows(
        df, run_sql(Path(data.folder), plain_sql.build_statement(query_name))
    )


def test_open_runs_persist_across_micro_batches(data, warehouse, deliver):
    deliver(
        make_mid_batch_increments(data.table("staged_readings")),
        lambda stream: readings.track_frozen_sensors(stream, warehouse, data.rules),
        readings.SENSOR_RUNS.changes,
    )
    assert_matches_sql(
        readings.SENSOR_RUNS.read(warehouse), data, "stream_frozen_sensors"
    )


def test_new_readings_are_appended_exactly_once(data, warehouse, deliver):
    deliver(
        make_mid_batch_increments(data.table("staged_readings")),
        lambda stream: readings.append_new_readings(stream, warehouse, data.rules),
        readings.NEW_READINGS,
    )
    assert_matches_sql(
        warehouse.read(readings.NEW_READINGS).drop("month"), data, "stream_new_readings"
    )


def test_quality_events_are_published_once_and_readable_as_stream(
    data, warehouse, deliver
):
    deliver(
        split_in_two(data.table("staged_readings"), "batch_id", whole="job_id"),
        lambda stream: readings.publish_quality_events(stream, warehouse, data.rules),
        readings.HEALTHY_KEYS,
    )
    events_df = messages.decode(warehouse.read(tables.QUALITY_EVENTS))
    assert_matches_sql(events_df.select(*messages.EVENT_FIELDS), data, "quality_events")

    run_until_caught_up(
        monitors.report_daily_quality(
            warehouse.follow(tables.QUALITY_EVENTS), warehouse
        )
    )
    total_df = monitors.DAILY_QUALITY.read(warehouse).agg(F.sum("records_processed"))
    assert tuples(total_df) == [(data.table("staged_readings").count(),)]


def test_backfill_does_not_overwrite_current_value(data, warehouse, deliver):
    deliver(
        make_out_of_order_increments(data.table("sensor_readings"), "reading_id"),
        lambda stream: readings.track_current_values(stream, warehouse),
        readings.CURRENT_VALUES.changes,
    )
    current_df = readings.CURRENT_VALUES.read(warehouse).drop("previous_reading_id")
    assert_matches_sql(current_df, data, "stream_latest_values")


def test_job_status_is_independent_of_delivery_order(data, warehouse, deliver):
    deliver(
        make_out_of_order_increments(data.table("job_events"), "event_id"),
        lambda stream: monitors.track_jobs(stream, warehouse),
        monitors.JOBS.changes,
    )
    assert_matches_sql(
        monitors.summarise_job_statuses(monitors.JOBS.read(warehouse)),
        data,
        "stream_job_state",
    )


def test_daily_report_counts_each_message_once(data, warehouse, deliver):
    deliver(
        make_out_of_order_increments(data.table("queue_messages"), "message_id"),
        lambda stream: monitors.report_daily_quality(stream, warehouse),
        monitors.DAILY_QUALITY.changes,
    )
    assert_matches_sql(
        monitors.DAILY_QUALITY.read(warehouse), data, "stream_quality_report"
    )


def test_matches_event_that_arrives_before_its_notice(data, warehouse, deliver):
    deliver(
        make_out_of_order_increments(data.table("queue_messages"), "message_id"),
        lambda stream: monitors.match_notices(stream, warehouse),
        monitors.JOB_MESSAGES,
    )
    assert_matches_sql(
        monitors.NOTICE_ANSWERS.read(warehouse), data, "stream_notice_latency"
    )


def test_late_message_does_not_change_matches_of_later_notices(
    spark, warehouse, deliver
):
    counts = dict.fromkeys(messages.EVENT_COUNTS, 0)
    start = datetime(2024, 1, 31, 23)
    body = json.dumps({"job_id": "j", "tenant": "t", "file_path": "f", **counts})

    def make_messages(*minutes_and_queues: tuple[int, str]) -> DataFrame:
        rows = [
            (minute, start + timedelta(minutes=minute), queue, body)
            for minute, queue in minutes_and_queues
        ]
        return make_dataframe(spark, schemas.QUEUE_MESSAGES, rows)

    notice, event = "upload.t", messages.QUALITY_QUEUE
    deliver(
        [
            make_messages((50, notice), (110, event), (200, notice)),
            make_messages((0, notice)),
            make_messages((260, event)),
        ],
        lambda stream: monitors.match_notices(stream, warehouse),
        monitors.NOTICE_ANSWERS.changes,
    )
    matches_df = monitors.NOTICE_ANSWERS.read(warehouse)
    assert tuples(matches_df, "message_id", "event_message_id") == [
        (0, None),
        (50, 110),
        (200, 260),
    ]


def test_alerts_are_raised_exactly_once(data, warehouse, deliver):
    deliver(
        make_out_of_order_increments(data.table("queue_messages"), "message_id"),
        lambda stream: monitors.raise_alerts(
            stream, data.table("tenant_profiles"), warehouse
        ),
        monitors.ALERTS,
    )
    assert_matches_sql(warehouse.read(monitors.ALERTS), data, "stream_quality_alerts")


def test_upsert_preserves_existing_keys_across_generations(spark, warehouse):
    table = UpsertTable(
        "scores", "name string, score long", ("name",), versions_per_generation=2
    )
    expected = {}
    for version, name in enumerate(["a", None, "b", "b", "c", None]):
        for _ in range(2):
            table.upsert(
                warehouse,
                make_dataframe(spark, table.schema, [(name, version)]),
                version,
            )
        assert dict(tuples(table.read_before(warehouse, version))) == expected
        expected[name] = version
        assert dict(tuples(table.read(warehouse))) == expected


def test_split_in_two_keeps_interleaved_jobs_together(spark):
    df = make_dataframe(spark, "place long, job string", enumerate("aabcbcbcbd"))
    earlier_jobs, later_jobs = (
        tuples(part_df, "job") for part_df in split_in_two(df, "place", whole="job")
    )
    assert earlier_jobs and later_jobs and not set(earlier_jobs) & set(later_jobs)


def test_split_in_two_finds_the_only_valid_boundary(spark):
    rows = [
        (0, "alone"),
        (1, "long"),
        *[(n, f"job {n}") for n in range(2, 99)],
        (99, "long"),
    ]
    earlier_df, later_df = split_in_two(
        make_dataframe(spark, "place long, job string", rows), "place", whole="job"
    )
    assert tuples(earlier_df) == rows[:1] and tuples(later_df) == rows[1:]


@pytest.mark.parametrize("keep", [materialize, checkpoint])
def test_temporary_tables_deletes_only_tables_created_in_scope(spark, keep):
    outer_df = materialize(spark.range(3))
    with temporary_tables(spark):
        temp_file = Path(urlparse(keep(spark.range(3)).inputFiles()[0]).path)
        assert temp_file.exists()
    assert not temp_file.exists() and outer_df.count() == 3
