"""Tests that single-task and distributed fits of an equipment-month produce the same scores."""

from __future__ import annotations

from unittest import mock

from gaugeworks.learning import anomalies
from gaugeworks.operators.groups import HotKeys
from tests.support import plant
from tests.support.effort import count_jobs
from tests.support.frames import assert_same_rows, records, settings


def test_single_task_scoring_runs_few_jobs_and_matches_hot_key_scoring(spark):
    # Sensor 4 has no peer readings at the last timestamps, and sensor 8 never has any.
    # Reading 901 is the injected anomaly.
    ids_df = spark.range(1500).filter("id < 1400 OR id % 9 = 4")
    readings_df = ids_df.selectExpr(
        "id AS reading_id",
        "id % 9 AS tag_id",
        "timestamp_seconds(1706500000 + id div 9 * 3600 + id % 3) AS ts",
        "if(id = 901, -1, 1) * sin(id div 9) * (1 + id % 9) + hash(id) / 5e10 AS value",
    )
    tags_df = spark.range(9).selectExpr("id AS tag_id", "id div 4 AS equipment_id")

    def collect_scores() -> list[dict]:
        return records(anomalies.score_readings(readings_df, tags_df, plant.RULES))

    scores = []
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "23"}):
        assert count_jobs(spark, lambda: scores.extend(collect_scores())) < 20
    assert [row["reading_id"] for row in scores if row["is_anomaly"]] == [901]

    def fake_find_hot_keys(df, keys) -> HotKeys:
        return HotKeys(
            keys, df.filter("equipment_id < 2").select(*keys).distinct(), 4, 1300
        )

    with mock.patch.object(anomalies, "HotKeys", mock.Mock(find=fake_find_hot_keys)):
        assert_same_rows(scores, collect_scores())
