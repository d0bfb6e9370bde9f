"""Test that large loads and withdrawals minimise shuffles."""

from __future__ import annotations

import re

import pytest

from gaugeworks.operators.groups import MAX_GROUP_ROWS_SETTING, TASK_ROWS_SETTING
from gaugeworks.plans import withdrawal
from gaugeworks.quality.validation import label_readings
from gaugeworks.store import tables
from gaugeworks.store.warehouse import Warehouse
from tests.support import plant
from tests.support.frames import settings, tuples


@pytest.fixture
def count_shuffles(capsys):
    def count_exchanges(df) -> int:
        df.explain("formatted")
        return len(
            re.findall(r"^\(\d+\) Exchange", capsys.readouterr().out, re.MULTILINE)
        )

    return count_exchanges


def test_large_input_gets_same_labels_with_one_shuffle(spark, count_shuffles):
    readings_df = spark.range(1500).selectExpr(
        "nullif(id div 300, 2) AS batch_id",
        "id AS row_seq",
        "if(id % 2 = 0, 0, nullif(id % 7, 6)) AS tag_id",
        "timestamp_seconds(1704067200 + nullif(pmod(hash(id), 200), 0)) AS ts",
        "double(if(id % 53 = 0, 1000, nullif(id div 70, 3))) AS value",
    )
    store_df = readings_df.filter("row_seq % 11 = 0").select("tag_id", "ts")
    expected = tuples(label_readings(readings_df, plant.RULES, store_df, "ts"))
    with settings(spark, {TASK_ROWS_SETTING: "150"}):
        labelled_df = label_readings(readings_df, plant.RULES, store_df, "ts")
        assert count_shuffles(labelled_df) == 1 and tuples(labelled_df) == expected
    with settings(spark, {TASK_ROWS_SETTING: "90", MAX_GROUP_ROWS_SETTING: "300"}):
        assert (
            tuples(label_readings(readings_df, plant.RULES, store_df, "ts")) == expected
        )


def test_withdrawn_job_rows_are_read_without_shuffle(spark, tmp_path, count_shuffles):
    warehouse = Warehouse(spark, str(tmp_path))
    df = spark.range(4).selectExpr("id batch_id", "id source_id", "string(id) job_id")
    for table in (tables.BATCH_LOG, tables.QUARANTINE):
        warehouse.append(table, df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        sources = withdrawal._get_job_sources(warehouse, df.filter("job_id = '2'"))
        withdrawn_df = withdrawal._read_source_rows(warehouse, sources)
        assert count_shuffles(withdrawn_df) == 0 and tuples(
            withdrawn_df, "source_id"
        ) == [(2,)]
