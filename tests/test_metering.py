"""Test daily totals of rate signals on a series small enough to integrate by hand."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from gaugeworks.series.metering import compute_daily_totals
from tests.support.frames import make_dataframe, tuples

MIDNIGHT = datetime(1970, 1, 1)
# (minutes from midnight, rate) pairs, in insertion order.
RATES = [
    (-30, 0.0),
    (30, 120.0),
    (30, 999.0),
    (40, float("nan")),
    (90, -120.0),
    (151, 6.0),
]


@pytest.fixture
def totals(spark):
    rows = [
        (n, 1, MIDNIGHT + timedelta(minutes=offset), rate)
        for n, (offset, rate) in enumerate(RATES * 2)
    ]
    readings_df = make_dataframe(
        spark, "reading_id long, tag_id long, ts timestamp, value double", rows
    )
    tags_df = make_dataframe(
        spark,
        "tag_id long, signal_label string, equipment_id long",
        [(1, "flow", None)],
    )
    columns = "day_start", "covered_seconds", "total", "mean_rate"
    return lambda **options: tuples(
        compute_daily_totals(readings_df, tags_df, **options), *columns
    )


def test_splits_intervals_at_midnight_and_excludes_long_gaps(totals, group_limit):
    assert totals() == [
        (datetime(1969, 12, 31), 1800, 15, 30),
        (MIDNIGHT, 5400, 45, 30),
    ]


def test_max_gap_and_signal_labels_are_configurable(totals):
    assert totals(max_gap_seconds=7200)[1][1:3] == (
        9060,
        pytest.approx(45 - 57 * 61 / 60),
    )
    assert totals(labels=["active_power"]) == []
