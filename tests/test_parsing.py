"""Test parsing of timestamps, numbers, IDs, file names and CSV fields. Bad inputs are synthetic."""

from __future__ import annotations

import csv
import io
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions import numbers, text, times
from tests.support import text_model
from tests.support.awkward import EDGE_CASE_TIMES
from tests.support.frames import make_dataframe, tuples


def evaluate(
    spark: SparkSession, column: Column, inputs, data_type: str = "string"
) -> list:
    """Evaluate ``column`` for each input, supplied as column ``x``, preserving input order."""
    df = make_dataframe(spark, f"place int, x {data_type}", enumerate(inputs))
    return [value for _, value in tuples(df.select("place", column))]


def assert_evaluates_to(
    spark: SparkSession, column: Column, cases: dict, data_type: str = "string"
) -> None:
    assert dict(zip(cases, evaluate(spark, column, cases, data_type))) == cases


def test_parse_time_converts_offsets_to_utc(spark):
    cases = {
        "2024-03-01": datetime(2024, 3, 1),
        " 3/1/2024 8:05\t": datetime(2024, 3, 1, 8, 5),
        "2024-03-01T08:00:00.1234569": datetime(2024, 3, 1, 8, 0, 0, 123456),
        "2024-01-31T22:00-03:30": datetime(2024, 2, 1, 1, 30),
        "2024-01-01T00:00:00+18:00": datetime(2023, 12, 31, 6),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-11-03T04:30:00-00:30": datetime(2024, 11, 3, 5),
    }
    assert_evaluates_to(spark, times.parse_time(F.col("x")), cases)


def test_parse_time_can_ignore_offset(spark):
    wall_clock = times.parse_time(F.col("x"), apply_offset=False)
    assert_evaluates_to(
        spark, wall_clock, {"2024-01-31T22:00:00-03:00": datetime(2024, 1, 31, 22)}
    )


def test_invalid_times_are_null(spark):
    invalid = [
        *(None, "", "today", "12:30:00", "2024", "2024-3-1", "2023-02-29", "31/1/2024"),
        *("2024-03-01T24:00", "2024-03-01Z", "2024-03-01T08:00+18:01", "2024-03-01\n"),
    ]
    assert_evaluates_to(spark, times.parse_time(F.col("x")), dict.fromkeys(invalid))


def test_uses_first_format_that_yields_valid_date(spark):
    cases = {
        "2/3/2024": datetime(2024, 3, 2),
        "2/13/2024 8:05": datetime(2024, 2, 13, 8, 5),
        " 02.03.24T23:30:00.5-01:00\t": datetime(2024, 3, 3, 0, 30, 0, 500_000),
        "20240229": datetime(2024, 2, 29),
        **dict.fromkeys(
            [None, "", "13/13/2024", "2.3.24", "02x03x24", "2024-03-02", "20230229"]
        ),
    }
    formats = ["d/M/yyyy", "M/d/yyyy", "dd.MM.yy", "yyyyMMdd"]
    assert_evaluates_to(
        spark, times.parse_time_with_formats(F.col("x"), formats), cases
    )


def test_standard_date_formats_match_default_parser(spark):
    parsed = times.parse_time_with_formats(F.col("x"), ["yyyy-MM-dd", "M/d/yyyy"])
    assert_evaluates_to(
        spark, parsed, {time: text_model.parse_time(time) for time in EDGE_CASE_TIMES}
    )


@pytest.mark.parametrize(
    "date_format", [None, "", "d/M", "d/d/yyyy", "d/MMM/yyyy", "d(M)yyyy"]
)
def test_rejects_invalid_date_format(date_format):
    with pytest.raises(ValueError, match="no date format"):
        times.date_pattern(date_format)


def test_parses_day_first_dates(spark):
    cases = {
        "02/03/2024": datetime(2024, 3, 2, 8, 10),
        "2/3/99": datetime(2099, 3, 2, 8, 10),
        "31/02/2024": None,
        "2/3/024": None,
    }
    assert_evaluates_to(spark, times.parse_day_first(F.col("x"), F.lit("8:10")), cases)


def test_converts_serial_dates_in_1900_and_1904_systems(spark):
    cases = {
        45352.5: datetime(2024, 3, 1, 12),
        45352.999999999: datetime(2024, 3, 2),
        1e300: None,
    }
    assert_evaluates_to(
        spark, times.from_serial_date(F.col("x"), F.lit(False)), cases, "double"
    )
    from_1904 = times.from_serial_date(F.col("x"), F.lit(True))
    assert_evaluates_to(spark, from_1904, {0.0: datetime(1904, 1, 1)}, "double")


def test_time_buckets_use_utc(spark):
    month_start = datetime(2024, 3, 1, 0, 20)
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 500)
    assert_evaluates_to(
        spark,
        times.utc_month("x"),
        {month_start: "2024-03", pre_epoch: "1969-12"},
        "timestamp",
    )
    hours = {month_start: datetime(2024, 3, 1), pre_epoch: datetime(1969, 12, 31, 23)}
    assert_evaluates_to(spark, times.floor_time("x", 3600), hours, "timestamp")


def test_parse_number_accepts_only_well_formed_finite_values(spark):
    valid = {"5.": 5.0, ".5": 0.5, " +1e3\t": 1000.0, "-0": 0.0}
    invalid = dict.fromkeys(
        [None, "", "NaN", "inf", "1d", "0x1F", "1e999", "7 bar", "1.204,5"]
    )
    assert_evaluates_to(
        spark, numbers.parse_number(F.col("x")), {**valid, **invalid, "13,8": None}
    )
    assert_evaluates_to(
        spark, numbers.parse_number(F.col("x"), ","), {**valid, **invalid, "13,8": 13.8}
    )
    assert repr(evaluate(spark, numbers.parse_number(F.col("x")), ["-0.0"])) == "[0.0]"


def test_parse_id_preserves_64_bit_precision(spark):
    cases = {
        "007": 7,
        f"{2**63 - 1}.0": 2**63 - 1,
        str(2**63): None,
        "-1": None,
        "7.00": None,
    }
    assert_evaluates_to(spark, numbers.parse_id(F.col("x")), cases)


def test_extracts_file_extensions(spark):
    cases = {"a.b.CSV": ".csv", "a.csv/b": "", ".csv": "", "a.": "", "d/..txt": ".txt"}
    assert_evaluates_to(spark, text.file_extension("x"), cases)


def test_stray_quotes_are_treated_as_literals(spark):
    cases = {'5" pipe,"a,b': ['5" pipe', '"a', "b"], '"a"b,""': ['"a"b', ""]}
    assert_evaluates_to(spark, text.split_fields(F.col("x"), F.lit(",")), cases)


def test_large_quoted_field_is_not_truncated(spark):
    cell = 'a";' * 200_000
    line = '1;"' + cell.replace('"', '""') + '"'
    assert evaluate(spark, text.split_fields(F.col("x"), F.lit(";")), [line]) == [
        ["1", cell]
    ]


property_settings = settings(
    max_examples=10, deadline=None, derandomize=True, database=None
)
field_lists = st.lists(st.text('a ,;"é\\ ', max_size=5), min_size=1, max_size=5)
timestamp_like_texts = st.from_regex(
    r" ?(20[0-2]\d-[01]\d-[0-3]\d|1?\d/[0-3]?\d/2024)"
    r"([T ][0-2]?\d:[0-6]\d(:[0-6]\d(\.\d{0,8})?)?)?(Z|[+-][01]\d:[036]0)?".replace(
        r"\d", "[0-9]"
    ),
    fullmatch=True,
)


@property_settings
@given(st.lists(field_lists, min_size=30, max_size=30), st.sampled_from(",;"))
def test_fields_round_trip_through_csv_writer(spark, rows, delimiter):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter, lineterminator="\n").writerows(rows)
    lines = buffer.getvalue().split("\n")[:-1]
    assert (
        evaluate(spark, text.split_fields(F.col("x"), F.lit(delimiter)), lines) == rows
    )


@property_settings
@given(st.lists(timestamp_like_texts, min_size=25, max_size=25))
def test_parse_time_matches_reference_model(spark, texts):
    expected = [text_model.parse_time(item) for item in texts]
    assert evaluate(spark, times.parse_time(F.col("x")), texts) == expected


@property_settings
@given(st.lists(st.text("0019.,eE+- \td", max_size=6), min_size=100, max_size=100))
def test_parse_number_matches_reference_model(spark, texts):
    expected = [text_model.parse_number(item, ",") for item in texts]
    assert evaluate(spark, numbers.parse_number(F.col("x"), ","), texts) == expected
