"""Boundary tests for the data quality rules, run through ``validate``."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from gaugeworks.quality.rules import QualityRules, quality_label
from gaugeworks.quality.validation import validate
from tests.support.frames import make_dataframe, tuples
from tests.support.service_model import LABELS

AS_OF = datetime(2024, 2, 1)
RULES = QualityRules(AS_OF)
SCHEMA = "batch_id long, row_seq long, tag_id long, timestamp string, value string"
OK = "saudavel"
OUT = "outlier"
SPIKE = "spike"
STUCK = "congelado"
STABLE_VALUES = [20.0, 20.1, 19.9, 20.2, 20.0, 19.8, 20.1, 19.9]

# Each case pairs one sensor's values at distinct timestamps with the expected labels.
SERIES_CASES = {
    "stable": (STABLE_VALUES, [OK] * 8),
    "one spike": ([*STABLE_VALUES, 500], [OK] * 8 + [SPIKE]),
    "junk": (["abc", 1], [OUT, OK]),
    "too short for a spike": ([1, 2, 1000], [OK] * 3),
    "a null counts as a row": ([1, 2, 1000, None], [OK, OK, SPIKE, OUT]),
    "no deviation": ([5, 5, 5, 1000], [OK] * 4),
    "on the bound": ([9, 10, 10, 11, 13], [OK] * 5),
    "past the bound": ([9, 10, 10, 11, 13.5], [OK] * 4 + [SPIKE]),
    "four equal": ([7] * 4, [OK] * 4),
    "equal in other spellings": (["7", "7.0", "+7", "7e0", " 7"], [OK] * 4 + [STUCK]),
    "long run": ([7] * 20, [OK] * 4 + [STUCK] * 16),
    "a null ends a run": ([7, 7, 7, None, 7, 7, 7], [OK] * 3 + [OUT] + [OK] * 3),
    "NaN forms no run": (["NaN"] * 6, [OUT] * 6),
}


def timestamp_at_hour(hour: int) -> str:
    return (datetime(2024, 1, 1) + timedelta(hours=hour)).isoformat()


def labels(spark, rows, stored_df=None) -> list[str]:
    """Return quality labels for ``(batch_id, tag_id, timestamp, value)`` rows, in input order."""
    numbered_rows = [
        (batch_id, row_seq, tag_id, ts, None if value is None else str(value))
        for row_seq, (batch_id, tag_id, ts, value) in enumerate(rows)
    ]
    df = make_dataframe(spark, SCHEMA, reversed(numbered_rows)).repartition(3)
    return [
        label
        for _, label in tuples(
            validate(df, RULES, stored_df).rows, "row_seq", "quality"
        )
    ]


def test_series_rules(spark, group_limit):
    rows = [
        (0, tag_id, timestamp_at_hour(hour), value)
        for tag_id, (values, _) in enumerate(SERIES_CASES.values())
        for hour, value in enumerate(values)
    ]
    actual = iter(labels(spark, rows))
    assert {
        name: [next(actual) for _ in expected]
        for name, (_, expected) in SERIES_CASES.items()
    } == {name: expected for name, (_, expected) in SERIES_CASES.items()}


def test_frozen_runs_are_detected_per_sensor_and_batch(spark):
    rows = [
        (0, tag_id, timestamp_at_hour(n), 7 if tag_id == 1 else n)
        for n in range(5)
        for tag_id in (2, 1)
    ]
    assert labels(spark, [*rows, (1, 1, timestamp_at_hour(9), 7)]) == [OK] * 9 + [
        STUCK,
        OK,
    ]


def test_null_tag_id_rows_are_flagged_only_as_duplicates(spark):
    rows = [(0, None, timestamp_at_hour(n), 7) for n in (0, 1, 2, 3, 4, 4)] + [
        (1, None, timestamp_at_hour(0), 7)
    ]
    assert labels(spark, rows) == [OK] * 5 + [OUT, OK]


def test_duplicate_check_compares_raw_timestamp_strings(spark):
    timestamps = [
        "2024-01-01T00:00:00",
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00Z",
        "no time",
    ]
    assert labels(spark, [(0, 1, ts, 7) for ts in timestamps]) == [OK, OUT, OK, OUT]


def test_time_bounds_are_inclusive(spark):
    epsilon = timedelta(microseconds=1)
    min_ts = AS_OF - timedelta(days=3650)
    max_ts = AS_OF + timedelta(days=1)
    timestamps = [min_ts - epsilon, min_ts, max_ts, max_ts + epsilon]
    assert labels(spark, [(0, 1, ts.isoformat(), 7) for ts in timestamps]) == [
        OUT,
        OK,
        OK,
        OUT,
    ]


def test_later_batches_are_deduplicated_only_against_valid_readings(spark):
    first_batch = [
        (0, 1, timestamp_at_hour(n), value)
        for n, value in enumerate([*STABLE_VALUES, 500])
    ]
    later_batches = [
        (1, 1, timestamp_at_hour(0), 20),
        (1, 1, timestamp_at_hour(8), 20),
        (2, 1, timestamp_at_hour(8), 20),
    ]
    assert labels(spark, first_batch + later_batches)[8:] == [SPIKE, OUT, OK, OUT]


def test_already_stored_key_overrides_other_labels(spark):
    stored_df = make_dataframe(
        spark, "tag_id long, ts timestamp", [(1, datetime(2024, 1, 1, 8))] * 2
    )
    rows = [
        (0, 1, timestamp_at_hour(n), value)
        for n, value in enumerate([*STABLE_VALUES, 500])
    ]
    assert labels(spark, [*rows, (0, 2, timestamp_at_hour(8), 1)], stored_df) == [
        OK
    ] * 8 + [OUT, OK]


def test_quality_label_covers_all_flag_combinations(spark):
    flags_df = make_dataframe(
        spark, "is_outlier boolean, is_spike boolean, is_frozen boolean", LABELS
    )
    cases_df = flags_df.withColumn("is_known", F.explode(F.lit([False, True])))
    for *fault_flags, is_known, label in tuples(
        cases_df.withColumn("label", quality_label())
    ):
        assert label == (OUT if is_known else LABELS[tuple(fault_flags)])


def test_accepts_typed_columns(spark):
    rows = [(0, 1, AS_OF, 1.0), (1, 1, AS_OF, 2.0), (2, 2, AS_OF, float("inf"))]
    df = make_dataframe(
        spark, "row_seq int, tag_id int, timestamp timestamp, value double", rows
    )
    result = validate(df, RULES)
    assert tuples(result.rows, "row_seq", "quality") == [(0, OK), (1, OUT), (2, OUT)]
    assert tuples(result.findings, "rule_no", "reason") == [
        (2, "1 rows with non-numeric value"),
        (3, "1 duplicate rows by tag_id + timestamp"),
    ]


@pytest.mark.parametrize(
    ("absent", "label"), [("tag_id", OK), ("timestamp", OUT), ("value", OUT)]
)
def test_missing_column_is_reported(spark, absent, label):
    df = make_dataframe(
        spark,
        SCHEMA,
        [(0, 0, 1, timestamp_at_hour(0), "1"), (0, 1, 2, timestamp_at_hour(0), "2")],
    ).drop(absent)
    result = validate(df, RULES)
    assert result.missing_columns == (absent,)
    assert tuples(result.rows, "quality") == [(label,), (label,)]
    first_finding = tuples(result.findings, "rule_no", "reason")[0]
    assert first_finding == (0, f"Required column missing: '{absent}'")


def test_empty_input_returns_no_findings(spark):
    result = validate(make_dataframe(spark, "row_seq long", []), RULES)
    assert result.rows.isEmpty() and result.findings.isEmpty()


def test_missing_row_seq_raises(spark):
    with pytest.raises(ValueError, match="row_seq"):
        validate(make_dataframe(spark, "value double", [(1.0,)]), RULES)


def test_findings_include_configured_thresholds(spark):
    rules = QualityRules(AS_OF, deviations=6, frozen_run=2)
    rows = [
        (0, n, 1, timestamp_at_hour(n), str(value))
        for n, value in enumerate([1, 2, 3, 3, 4, 8, 99])
    ]
    assert tuples(
        validate(make_dataframe(spark, SCHEMA, rows), rules).findings, "reason"
    ) == [
        ("1 rows with frozen sensor (threshold=2)",),
        ("1 rows with spike detected (6.0 MAD deviations)",),
    ]
