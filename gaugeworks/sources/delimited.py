"""Read many CSV files at once, each with its own header and delimiter.

Spark's CSV source requires one schema for all files and does not expose the line numbers that the
quality rules need. Files are therefore parsed with column expressions, preserving line numbers.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.text import cell_at, position_of, split_fields
from gaugeworks.operators.frames import with_columns_evaluated_once
from gaugeworks.sources import layouts
from gaugeworks.sources.layouts import has_layout
from gaugeworks.sources.lines import explode_lines, split_into_blocks
from gaugeworks.sources.splits import SplitTexts, first_matching_line_no

_HEADER_COLUMNS = ("header", "header_no", "delimiter")


def read_csv_files(files: DataFrame) -> DataFrame:
    """Read admitted CSV files into blocks, each with its file's header and layout."""
    decoded = layouts.with_decoded_text(
        files.filter(layouts.is_delimited()), F.col("content")
    )
    return layouts.with_layout(split_into_blocks(decoded.drop("content")))


def read_chunks(requests: DataFrame) -> DataFrame:
    """Read each load request's comma-separated ``body`` into blocks with the parsed header."""
    decoded = layouts.with_decoded_text(requests, F.col("body"))
    return layouts.with_header(split_into_blocks(decoded.drop("body")), F.lit(","))


def with_chunk_headers(requests: DataFrame) -> DataFrame:
    """Add the ``header`` parsed from each load request's body."""
    return layouts.with_header(
        layouts.with_decoded_text(requests, F.col("body")), F.lit(",")
    )


def parse_csv_lines(
    blocks: DataFrame, file_id_col: str, *extra_columns: str
) -> DataFrame:
    """Parse blocks into one row per line, with its ``line_no`` and its file's ``header``.

    Only data lines have ``fields``. Header lines and lines with more fields than the header
    (``too_long``) are retained with null ``fields`` so that every file appears in the output.
    """
    return _with_fields(
        explode_lines(blocks, file_id_col, *_HEADER_COLUMNS, *extra_columns),
        file_id_col,
        *extra_columns,
    )


def read_file_lines(
    files: DataFrame,
    split: SplitTexts | None,
    include_layouts: Collection[str],
    *extra_columns: str,
) -> DataFrame:
    """Parse whole and split admitted files with the given layouts, like :func:`parse_csv_lines`."""
    columns = ("upload_id", *_HEADER_COLUMNS, *extra_columns)
    whole_files = files if split is None else split.others(files)
    lines = explode_lines(
        read_csv_files(whole_files).filter(has_layout(*include_layouts)), *columns
    )
    if split is not None:
        file_metadata = (
            _with_split_layout(files, split)
            .filter(has_layout(*include_layouts))
            .select(*columns)
        )
        lines = lines.unionByName(
            split.lines_of(file_metadata, F.col("bytes").cast("string"))
        )
    return _with_fields(lines, "upload_id", *extra_columns)


def csv_cells(files: DataFrame, split: SplitTexts | None = None) -> DataFrame:
    """Return one row per data line and header column for every admitted CSV file."""
    lines = read_file_lines(files, split, layouts.DELIMITED)
    column_names = F.when(F.isnotnull("fields"), F.col("header"))
    cells = lines.select("*", F.posexplode(column_names).alias("offset", "column_name"))
    col_no = F.col("offset") + 1
    return cells.select(
        "upload_id",
        "line_no",
        col_no.alias("col_no"),
        "column_name",
        cell_at("fields", col_no).alias("cell"),
    )


def unpivot_measurements(lines: DataFrame) -> DataFrame:
    """Unpivot lines into one row per measurement: ``col_no``, ``tag_name`` and ``value_text``.

    In wide layouts every column except the time column is a measurement; others use ``value``.
    ``tag_name`` is set only for files with multiple named sensors. A line without
    measurements produces one row with a null ``col_no``.
    """
    is_wide = has_layout(layouts.WIDE, layouts.PREFIXED_WIDE)
    is_long = has_layout(layouts.PREFIXED_LONG)
    tag_col = position_of("header", "tag")
    is_unusable = (
        F.isnull("fields") | F.isnull("time_col") | (is_long & tag_col.isNull())
    )
    value_positions = (
        F.when(is_unusable, None)
        .when(
            is_wide,
            F.array_remove(F.sequence(F.lit(1), F.size("header")), F.col("time_col")),
        )
        .otherwise(F.array(position_of("header", "value")))
    )
    tag_name = F.when(is_wide, F.try_element_at("header", "col_no")).when(
        is_long & F.isnotnull("col_no"), cell_at("fields", tag_col)
    )
    return lines.select(
        "*", F.explode_outer(value_positions).alias("col_no")
    ).withColumns({"tag_name": tag_name, "value_text": cell_at("fields", "col_no")})


def unpivot(files: DataFrame) -> DataFrame:
    """Unpivot admitted multi-sensor files into the raw sensor name, time and value of each cell."""
    blocks = read_csv_files(files).filter(has_layout(*layouts.MULTI_SENSOR))
    cells = unpivot_measurements(
        parse_csv_lines(blocks, "upload_id", "layout", "time_col")
    )
    return cells.filter(F.isnotnull("col_no")).select(
        "upload_id",
        "line_no",
        "col_no",
        "tag_name",
        cell_at("fields", "time_col").alias("time_text"),
        "value_text",
    )


def _with_split_layout(files: DataFrame, split: SplitTexts) -> DataFrame:
    """Detect the layout of split CSV files. Any invalid UTF-8 byte makes a file unreadable."""
    text = F.col("bytes").cast("string")
    is_utf8 = F.bool_and(F.is_valid_utf8(text))
    header_positions = split.lines.groupBy("upload_id").agg(
        is_utf8.alias("is_utf8"),
        F.coalesce(first_matching_line_no(text != ""), F.lit(1)).alias("start"),
    )
    head = F.concat(F.repeat(F.lit("\n"), (F.col("start") - 1).cast("int")), "line")
    header_lines = split.lines_of(header_positions, text).filter(
        F.col("line_no") == F.col("start")
    )
    heads = header_lines.select(
        "upload_id", F.when(F.col("is_utf8"), head).alias("head")
    )
    csv_files = (
        files.filter(layouts.is_delimited()).drop("content").join(heads, "upload_id")
    )
    return layouts.with_layout(csv_files)


def _with_fields(lines: DataFrame, file_id_col: str, *extra_columns: str) -> DataFrame:
    is_data = (F.col("line_no") > F.col("header_no")) & (F.col("line") != "")
    parsed = with_columns_evaluated_once(
        lines, found=F.when(is_data, split_fields(F.col("line"), F.col("delimiter")))
    )
    has_extra_fields = F.coalesce(
        F.array_size("found") > F.array_size("header"), F.lit(False)
    )
    return parsed.select(
        file_id_col,
        *extra_columns,
        "header",
        "line_no",
        has_extra_fields.alias("too_long"),
        F.when(~has_extra_fields, F.col("found")).alias("fields"),
    )
