"""Test detection of new rows against a large existing table."""

from __future__ import annotations

from collections.abc import Iterator

import pytest

from gaugeworks.store.tables import FINDINGS, JOB_RESULTS
from gaugeworks.store.warehouse import LONG_LEDGER_SETTING, Warehouse
from tests.support.effort import sum_plan_metric
from tests.support.frames import make_dataframe, settings, tuples

N_JOBS = 20_000


@pytest.fixture
def warehouse(spark, tmp_path) -> Iterator[Warehouse]:
    """Yield a warehouse that treats every table as large, with auto-broadcast joins disabled."""
    with settings(
        spark, {LONG_LEDGER_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield Warehouse(spark, str(tmp_path))


def test_large_table_history_is_not_shuffled(spark, warehouse):
    warehouse.append(
        JOB_RESULTS, spark.range(N_JOBS).selectExpr("id job_id", "id upload_id")
    )
    incoming_df = spark.range(N_JOBS - 50, N_JOBS + 50).selectExpr(
        "string(id) AS job_id"
    )

    def count_shuffled_rows() -> int:
        missing_df = warehouse.missing_from(JOB_RESULTS, incoming_df, ["job_id"])
        assert sorted(int(row.job_id) - N_JOBS for row in missing_df.collect()) == [
            *range(50)
        ]
        join_keys = ("job_id", "_lookup_job_id")
        return sum(
            sum_plan_metric(missing_df, "shuffleRecordsWritten", key)
            for key in join_keys
        )

    assert count_shuffled_rows() < 200
    with settings(spark, {LONG_LEDGER_SETTING: str(2**30)}):
        assert count_shuffled_rows() > N_JOBS


def test_missing_from_handles_null_duplicate_and_differently_typed_keys(
    spark, warehouse
):
    schema = "job_id string, batch_month date, rule_no long"
    existing_rows = [("a", None, 1), (None, None, 2), (None, None, None)]
    new_rows = [(None, None, 1), ("a", None, 2), ("a", None, 2), ("a", None, 2**40)]
    warehouse.append(FINDINGS, make_dataframe(spark, schema, existing_rows))
    incoming_df = make_dataframe(
        spark, schema, [*existing_rows, *new_rows, *existing_rows]
    )
    assert tuples(warehouse.missing_from(FINDINGS, incoming_df)) == new_rows
    assert warehouse.missing_from(FINDINGS, make_dataframe(spark, schema, [])).isEmpty()
