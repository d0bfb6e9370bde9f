"""Tests that monthly exports written and listed on executors match Spark's layout and content."""

from __future__ import annotations

from unittest import mock

import pytest
from pyspark.errors import AnalysisException

from gaugeworks.store import csv_folders, exports
from tests.support.frames import make_dataframe, settings, tuples

STAGED_SCHEMA = """
    batch_id long, row_seq long, job_id string, ts_text string, value_text string,
    asset_id long, equipment_id long, tag_id long
"""
# Synthetic edge-case job IDs and labels.
JOB_IDS = ["plain", "../a/b=c:%41 é+", "007", "_x", ""]
LABELS = ["", None, ' a,"b" ', "two\nlines", "NA"]


def test_executor_csv_io_matches_spark_without_driver_listing(spark, tmp_path):
    values = ["0.1", "junk", "1e-320", "-1.7976931348623157e308"]
    rows = [
        (
            n // 9,
            n,
            JOB_IDS[n % 5],
            f"2025-0{1 + n % 2}-01 08:00:00",
            values[n % 4],
            None,
            1,
            n % 7,
        )
        for n in range(140)
    ]
    staged_df = make_dataframe(spark, STAGED_SCHEMA, rows)
    tags_df = make_dataframe(
        spark, "tag_id long, signal_label string", enumerate(LABELS)
    )
    arrow_dir = tmp_path / "by tasks"
    spark_dir = tmp_path / "by spark"
    with mock.patch.object(csv_folders, "_arrow_uri", return_value=None):
        exports.write_monthly_csv(staged_df, tags_df, str(spark_dir))
        expected = tuples(exports.read_monthly_csv(spark, str(spark_dir)))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        exports.write_monthly_csv(staged_df, tags_df, str(arrow_dir))

    def read_csv_contents(root):
        return sorted(
            (p.parent.relative_to(root), p.read_bytes()) for p in root.rglob("*.csv")
        )

    assert (
        read_csv_contents(arrow_dir) == read_csv_contents(spark_dir)
        and (arrow_dir / "_SUCCESS").exists()
    )
    actual_df = exports.read_monthly_csv(spark, str(arrow_dir))
    assert tuples(actual_df) == expected and len(expected) == len(rows)
    assert not any(path.endswith(".csv") for path in actual_df.inputFiles())
    with mock.patch.object(csv_folders, "_BLOCK_BYTES", 128):
        assert tuples(exports.read_monthly_csv(spark, str(spark_dir))) == expected
    with pytest.raises(AnalysisException, match="already exists"):
        exports.write_monthly_csv(staged_df, tags_df, str(arrow_dir))
