"""Convert admitted files of any layout into a single table of measurement cells.

Each cell has ``upload_id``, ``line_no``, ``col_no``, the parsed ``ts`` and ``value``, and:

``kept``
    Whether the cell becomes a reading. Other cells still carry file metadata, and every file
    has at least one such cell.
``channel``
    Identifies a sensor within a file. Cells in the same channel share catalog ids, so catalog
    operations run once per channel instead of once per cell.
``claims``
    Whether the cell qualifies its sensor for registration.
``failure``
    The file-level conversion error, if it can be detected before the cells are aggregated.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.catalog.lookups import ID_COLUMNS
from gaugeworks.functions.numbers import parse_id, parse_number
from gaugeworks.functions.text import cell_at, position_of
from gaugeworks.functions.times import (
    floor_time,
    from_serial_date,
    parse_day_first,
    parse_time,
    parse_time_with_formats,
    utc_month_start,
)
from gaugeworks.operators.frames import (
    conform_to_schema,
    union_all,
    with_columns_evaluated_once,
)
from gaugeworks.sources import delimited, layouts, logger, workbook
from gaugeworks.sources.layouts import has_layout
from gaugeworks.sources.splits import SplitTexts

CELLS_SCHEMA = """
    upload_id long, layout string, failure string, line_no long, col_no int, too_long boolean,
    channel string, claims boolean, kept boolean, ts timestamp, value double, junk_text string,
    named_tag string, named_alias string,
    asset_id long, equipment_id long, tag_id long, has_label boolean, signal_label string
"""


@dataclass(frozen=True)
class UploadContents:
    """Uploads with their ``content``. Large text files have their lines in ``split`` instead."""

    uploads: DataFrame
    split: SplitTexts | None = None


def convert_to_cells(
    files: DataFrame,
    include_layouts: Collection[str] = layouts.ALL,
    split: SplitTexts | None = None,
    date_formats: Mapping[str, tuple[str, ...]] | None = None,
) -> DataFrame:
    """Convert admitted files with the given layouts to cells, using per-tenant ``date_formats``."""
    cell_dfs = []
    csv_layouts = [layout for layout in include_layouts if layout in layouts.DELIMITED]
    if csv_layouts:
        extra_columns = ("layout", "time_col", "decimal_mark", "tenant")
        lines = delimited.read_file_lines(files, split, csv_layouts, *extra_columns)
        cell_dfs.append(_extract_csv_cells(lines, date_formats or {}))
    if layouts.WORKBOOK in include_layouts:
        cell_dfs.append(_extract_workbook_cells(workbook.read_sheet_rows(files)))
    if layouts.LOGGER in include_layouts:
        cell_dfs.append(_extract_logger_cells(logger.logger_lines(files, split)))
    return union_all(conform_to_schema(df, CELLS_SCHEMA) for df in cell_dfs)


def extract_channels(
    cells: DataFrame, files: DataFrame, *file_columns: str
) -> DataFrame:
    """Return one row per file and channel with ``tag_name``, ``alias``, ``tenant`` and ``segment``.

    All cells of a single-sensor file are assigned to the first sensor and equipment it names.
    ``n_kept`` counts a channel's readings; ``months``, ``first_ts`` and ``last_ts`` give their
    time range. ``is_lead`` flags exactly one channel per file to represent that file.
    """

    def first_non_null(name: str) -> Column:
        return F.min_by(name, F.when(F.isnotnull(name), F.col("line_no")))

    channel_keys = [
        "upload_id",
        "channel",
        "layout",
        "failure",
        "has_label",
        *ID_COLUMNS,
    ]
    # Aggregating strings forces a sort, so pre-aggregate the cells to reduce the rows to sort.
    kept_ts = F.when(F.col("kept"), F.col("ts"))
    month = utc_month_start(kept_ts).alias("month")
    partial_stats = cells.groupBy(*channel_keys, "named_tag", "named_alias", month).agg(
        F.min("line_no").alias("line_no"),
        F.count_if("claims").alias("n_claims"),
        F.count_if("kept").alias("n_kept"),
        F.min(kept_ts).alias("first_ts"),
        F.max(kept_ts).alias("last_ts"),
    )
    channel_stats = partial_stats.groupBy(*channel_keys).agg(
        first_non_null("named_tag").alias("named_tag"),
        first_non_null("named_alias").alias("alias"),
        F.sum("n_claims").alias("n_claims"),
        F.sum("n_kept").alias("n_kept"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sort_array(F.collect_set("month")).alias("months"),
        F.min("line_no").alias("first_line_no"),
    )
    tag_name = F.coalesce(
        F.when(has_layout(*layouts.MULTI_SENSOR), F.col("channel")), "named_tag"
    )
    failure = F.coalesce(
        "failure",
        F.when(has_layout(*layouts.ONE_SENSOR) & tag_name.isNull(), "No tagName found"),
        F.when(has_layout(layouts.LOGGER) & (F.col("n_kept") == 0), "No valid records"),
    )
    channels = channel_stats.select(
        "upload_id",
        "channel",
        "layout",
        failure.alias("failure"),
        tag_name.alias("tag_name"),
        "alias",
        ((F.col("n_claims") > 0) & tag_name.isNotNull()).alias("claims"),
        # Single-sensor files have one channel; in other files, line 1 has no measurements.
        (has_layout(*layouts.ONE_SENSOR) | (F.col("first_line_no") == 1)).alias(
            "is_lead"
        ),
        "has_label",
        *ID_COLUMNS,
        *("n_kept", "months", "first_ts", "last_ts"),
    )
    return channels.join(
        files.select("upload_id", "tenant", "segment", *file_columns), "upload_id"
    )


def _extract_csv_cells(
    lines: DataFrame, date_formats: Mapping[str, tuple[str, ...]]
) -> DataFrame:
    missing_tag_col = has_layout(layouts.PREFIXED_LONG) & ~F.array_contains(
        "header", "tag"
    )
    failure = (
        F.when(has_layout(layouts.UNREADABLE), "File is empty or not UTF-8 text")
        .when(F.isnull("time_col"), "No time column found")
        .when(missing_tag_col, "No tag column found")
    )
    is_resolved = has_layout(layouts.RESOLVED)
    is_single_tag = has_layout(layouts.SINGLE_TAG)

    def get_cell_if(layout_matches: Column, name: str) -> Column:
        return F.when(layout_matches, cell_at("fields", position_of("header", name)))

    extracted = with_columns_evaluated_once(
        lines,
        failure=failure,
        time_text=cell_at("fields", "time_col"),
        **{f"{name}_text": get_cell_if(is_resolved, name) for name in ID_COLUMNS},
    )
    # Only single-sensor exports are converted to UTC; the others keep their wall-clock time.
    parsed = with_columns_evaluated_once(
        extracted,
        ts=floor_time(
            _parse_csv_time(
                F.col("time_text"), date_formats, apply_offset=is_single_tag
            )
        ),
        **{name: parse_id(F.col(f"{name}_text")) for name in ID_COLUMNS},
    )
    cells = with_columns_evaluated_once(
        delimited.unpivot_measurements(parsed),
        value=parse_number(F.col("value_text"), F.col("decimal_mark")),
    )
    has_time = F.isnotnull("col_no") & F.isnotnull("ts")
    is_complete = has_time & F.isnotnull("value_text")
    channel = (
        F.when(is_resolved, F.array(*ID_COLUMNS).cast("string"))
        .when(is_single_tag, "")
        .otherwise(F.col("tag_name"))
    )
    return cells.withColumns(
        {
            "channel": channel,
            "claims": is_complete | ~has_layout(layouts.WIDE),
            "kept": F.when(is_resolved, has_time).otherwise(
                is_complete & _is_not_zero()
            ),
            "junk_text": F.when(F.isnull("value"), F.col("value_text")),
            "named_tag": get_cell_if(is_single_tag, "tagName"),
            "named_alias": get_cell_if(is_single_tag, "equipment_name"),
            "has_label": is_resolved & F.array_contains("header", "signal_label"),
            "signal_label": get_cell_if(is_resolved, "signal_label"),
        }
    )


def _parse_csv_time(
    text: Column, date_formats: Mapping[str, tuple[str, ...]], apply_offset: Column
) -> Column:
    """Parse timestamps, sharing one parse expression among tenants with the same formats."""
    ts = parse_time(text, apply_offset)
    for formats in sorted(set(date_formats.values())):
        uses_formats = F.col("tenant").isin(
            [tenant for tenant, fmts in date_formats.items() if fmts == formats]
        )
        ts = F.when(
            uses_formats, parse_time_with_formats(text, formats, apply_offset)
        ).otherwise(ts)
    return ts


def _extract_workbook_cells(rows: DataFrame) -> DataFrame:
    extracted = with_columns_evaluated_once(
        rows,
        when=workbook.get_cell_by_name("timestamp"),
        reading=workbook.get_cell_by_name("value"),
    )
    ts = F.coalesce(
        from_serial_date(F.col("when.number"), F.col("date1904")),
        parse_time(F.col("when.text")),
    )
    cells = with_columns_evaluated_once(
        extracted,
        ts=floor_time(ts),
        value=F.coalesce("reading.number", parse_number(F.col("reading.text"))),
    )
    return cells.withColumns(
        {
            "layout": F.lit(layouts.WORKBOOK),
            "line_no": F.col("row_no"),
            "col_no": F.lit(1),
            "channel": F.lit(""),
            "claims": F.lit(True),
            "kept": _is_valid() & _is_not_zero(),
            "named_tag": F.when(
                _is_valid(), workbook.get_cell_by_name("tagName")["text"]
            ),
            "named_alias": F.when(
                _is_valid(), workbook.get_cell_by_name("equipment_name")["text"]
            ),
        }
    )


def _extract_logger_cells(lines: DataFrame) -> DataFrame:
    extracted = with_columns_evaluated_once(
        lines,
        date=logger.get_field_by_name(logger.DATE_COLUMN),
        clock=logger.get_field_by_name(logger.CLOCK_COLUMN),
        value_text=logger.get_measurement_field(),
    )
    cells = with_columns_evaluated_once(
        extracted,
        ts=floor_time(parse_day_first(F.col("date"), F.col("clock"))),
        value=parse_number(F.col("value_text"), ","),
    )
    return cells.withColumns(
        {
            "layout": F.lit(layouts.LOGGER),
            "col_no": F.lit(1),
            "channel": F.lit(""),
            "claims": _is_valid(),
            "kept": _is_valid(),
            "named_tag": F.col("file_tag"),
            "named_alias": F.col("alias"),
        }
    )


def _is_valid() -> Column:
    return F.isnotnull("ts") & F.isnotnull("value")


def _is_not_zero() -> Column:
    """Exclude 0, which exports write when a sensor is off. Nulls pass for validation to report."""
    return ~F.col("value").eqNullSafe(0)
