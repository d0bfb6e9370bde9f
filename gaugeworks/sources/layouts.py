"""Detect the layout of each admitted file from its extension, header and tenant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.text import (
    count_lines,
    extract_header,
    position_of,
    split_fields,
    decode_utf8,
)
from gaugeworks.operators.frames import with_columns_evaluated_once
from gaugeworks.tenants import PREFIX_MODE

# CSV whose rows already contain catalog ids.
RESOLVED = "resolved"
# Single-sensor CSV with the sensor name in a column.
SINGLE_TAG = "single_tag"
# CSV with one column per sensor of the tenant's default equipment.
WIDE = "wide"
# CSV covering multiple machines, with sensor names in a column or in the header.
PREFIXED_LONG = "prefixed_long"
PREFIXED_WIDE = "prefixed_wide"
WORKBOOK = "xlsx"
LOGGER = "logger"
UNREADABLE = "unreadable"

PREFIXED = (PREFIXED_LONG, PREFIXED_WIDE)
MULTI_SENSOR = (WIDE, *PREFIXED)
ONE_SENSOR = (SINGLE_TAG, WORKBOOK, LOGGER)
DELIMITED = (RESOLVED, SINGLE_TAG, *MULTI_SENSOR, UNREADABLE)
ALL = (*DELIMITED, WORKBOOK, LOGGER)

WORKBOOK_EXTENSION = ".xlsx"
LOGGER_EXTENSION = ".txt"


def has_layout(*layouts: str) -> Column:
    """Return whether the row's file has one of the given layouts."""
    return F.col("layout").isin(*layouts)


def is_delimited() -> Column:
    """Return whether the file is read as CSV."""
    return ~F.col("extension").isin(WORKBOOK_EXTENSION, LOGGER_EXTENSION)


def with_decoded_text(files: DataFrame, content: Column) -> DataFrame:
    """Add ``text`` (CSV content decoded as UTF-8) and ``head`` (the text through the header)."""
    return with_columns_evaluated_once(
        with_columns_evaluated_once(files, text=decode_utf8(content)),
        head=extract_header("text"),
    )


def with_header(df: DataFrame, delimiter: Column) -> DataFrame:
    """Add ``delimiter``, the ``header`` parsed from ``head``, and its line number ``header_no``."""
    with_header_line = with_columns_evaluated_once(
        df,
        delimiter=delimiter,
        header_no=count_lines("head"),
        header_line=F.nullif(F.btrim("head", F.lit("\r\n")), F.lit("")),
    )
    return with_columns_evaluated_once(
        with_header_line, header=split_fields(F.col("header_line"), F.col("delimiter"))
    )


def with_layout(df: DataFrame) -> DataFrame:
    """Add ``layout`` to rows with a file's ``head``, plus the header and ``time_col`` for CSV."""
    delimiter = F.when(F.col("head").rlike(r"\A[^;\r\n]*+;"), ";").otherwise(",")
    classified = with_columns_evaluated_once(
        with_header(df, delimiter), layout=_layout()
    )
    return with_columns_evaluated_once(classified, time_col=_time_column())


def detect_layouts(files: DataFrame) -> DataFrame:
    """Return the admitted files with their detected layout."""
    return with_layout(
        with_decoded_text(files, F.when(is_delimited(), F.col("content")))
    )


def _layout() -> Column:
    has_value = F.array_contains("header", "value")
    return (
        F.when(F.col("extension") == WORKBOOK_EXTENSION, WORKBOOK)
        .when(F.col("extension") == LOGGER_EXTENSION, LOGGER)
        .when(F.isnull("header"), UNREADABLE)
        .when(has_value & F.array_contains("header", "tag_id"), RESOLVED)
        .when(has_value & (F.col("tag_mode") == PREFIX_MODE), PREFIXED_LONG)
        .when(F.col("tag_mode") == PREFIX_MODE, PREFIXED_WIDE)
        .when(has_value & F.array_contains("header", "tagName"), SINGLE_TAG)
        .otherwise(WIDE)
    )


def _time_column() -> Column:
    matching_columns = F.filter(
        "time_columns", lambda name: F.array_contains("header", name)
    )
    profile_time_col = F.coalesce(
        position_of("header", F.get(matching_columns, 0)),
        F.when(F.col("first_column_time"), 1),
    )
    return F.when(
        has_layout(RESOLVED, SINGLE_TAG), position_of("header", "timestamp")
    ).when(has_layout(*MULTI_SENSOR), profile_time_col)
