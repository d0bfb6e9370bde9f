"""Task size stays bounded as row count grows, even with few configured shuffle partitions."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.operators.groups import MAX_GROUP_ROWS_SETTING, TASK_ROWS_SETTING
from gaugeworks.quality.faults import find_frozen_runs
from gaugeworks.series import sampling
from tests.support import plant
from tests.support.frames import settings, tuples

# This group limit forces exact row counts; sampling such a small table would be unreliable.
TWO_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "2",
    MAX_GROUP_ROWS_SETTING: "400",
}


@pytest.fixture
def readings(spark) -> DataFrame:
    return spark.range(4000).selectExpr(
        *(
            "id AS reading_id",
            "id div 100 AS batch_id",
            "id AS row_seq",
            "id div 10 AS tag_id",
        ),
        "timestamp_seconds(1704067200 + id % 10 * 700) AS ts",
        "double(id div 7) AS value",
        "'saudavel' AS quality",
    )


def assert_small_tasks(
    readings: DataFrame, job: Callable[[DataFrame], DataFrame]
) -> None:
    expected = tuples(job(readings))
    with settings(
        readings.sparkSession, {**TWO_PARTITIONS_CONF, TASK_ROWS_SETTING: "400"}
    ):
        actual = tuples(job(readings).withColumn("task", F.spark_partition_id()))
    partition_ids = [row[-1] for row in actual]
    assert [row[:-1] for row in actual] == expected
    assert max(map(partition_ids.count, set(partition_ids))) < 0.2 * len(partition_ids)


def test_resample_limits_task_size(readings):
    assert_small_tasks(readings, sampling.resample)


def test_find_frozen_runs_limits_task_size(readings):
    assert_small_tasks(readings, lambda df: find_frozen_runs(df, plant.RULES))


def test_rollup_limits_task_size(readings):
    assert_small_tasks(readings, sampling.rollup)


@pytest.mark.parametrize("parallelism_first", ["true", "false"])
@pytest.mark.parametrize(
    "job",
    [sampling.rollup, sampling.resample, lambda df: find_frozen_runs(df, plant.RULES)],
    ids=["rollup", "resample", "frozen runs"],
)
def test_aqe_does_not_coalesce_partitions_into_oversized_tasks(
    spark, job, parallelism_first
):
    n_tasks = 4 * spark.sparkContext.defaultParallelism
    readings = spark.range(1000 * n_tasks).selectExpr(
        *("id AS reading_id", "0 AS batch_id", "id AS row_seq", "id div 10 AS tag_id"),
        "timestamp_seconds(1704067200 + id % 10 * 700) AS ts",
        "double(id div 10) AS value",
        "'saudavel' AS quality",
    )
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": str(4 * n_tasks),
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": parallelism_first,
        MAX_GROUP_ROWS_SETTING: "400",
        TASK_ROWS_SETTING: "1000",
    }
    expected = tuples(job(readings))
    with settings(spark, many_partitions_conf):
        actual = tuples(job(readings).withColumn("task", F.spark_partition_id()))
    assert [row[:-1] for row in actual] == expected
    assert max(Counter(row[-1] for row in actual).values()) < 2 * len(actual) / n_tasks
