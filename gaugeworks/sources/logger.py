"""Read text dumps from field data loggers.

A dump is Latin-1 text with a free-form preamble, a header, a units line, records and a footer::

    Equipment : WELL-7
    Reg;Status;Data;Hora;Pr;
    ;;dd/mm/aaaa;hh:mm:ss;bar;
    1;OK;02/03/2024;08:00:00;151,2;
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.text import base_name, count_lines, position_of, trim_blanks
from gaugeworks.operators.frames import with_columns_evaluated_once
from gaugeworks.sources.layouts import LOGGER_EXTENSION
from gaugeworks.sources.lines import explode_lines, split_into_blocks
from gaugeworks.sources.splits import SplitTexts, first_matching_line_no

# Header names for the record number, date and time of day, and measurements in priority order.
RECORD_COLUMN = "Reg"
DATE_COLUMN = "Data"
CLOCK_COLUMN = "Hora"
MEASURE_COLUMNS = ("Pr", "Tp")
# Keywords that identify the preamble line containing the equipment name.
EQUIPMENT_KEYWORDS = ("Equipment", "Unit")
# Sensor tag for each file name keyword in priority order, and the fallback if none matches.
TAG_BY_FILE_NAME_KEYWORD = {"TEMP": "TEMP_01", "FLOW": "FLOW_01"}
DEFAULT_TAG = "PRESS_01"

_LINE_START = r"(?<![^\r\n])"
_NON_NEWLINE_CHAR = r"[^\r\n]"
# Matches a line that contains 'Reg;' and has all three required column names as whole fields.
_HEADER_PATTERN = (
    f"{_LINE_START}(?={_NON_NEWLINE_CHAR}*{RECORD_COLUMN};)"
    + "".join(
        rf"(?=(?:{_NON_NEWLINE_CHAR}*;)?[ \t]*+{name}[ \t]*+(?![^;\r\n]))"
        for name in (RECORD_COLUMN, DATE_COLUMN, CLOCK_COLUMN)
    )
    + f"{_NON_NEWLINE_CHAR}*+"
)
_UP_TO_UNITS_PATTERN = rf"(?s)\A.*?{_HEADER_PATTERN}[ \t\r\n]*+{_NON_NEWLINE_CHAR}*+"
_EQUIPMENT_LINE_PATTERN = f"{_LINE_START}{_NON_NEWLINE_CHAR}*?(?:{'|'.join(EQUIPMENT_KEYWORDS)}){_NON_NEWLINE_CHAR}*+"
_RECORD_PATTERN = r"\A[ \t]*+[0-9A-Z-]++;"
_FILE_METADATA_COLUMNS = ("header", "file_tag", "alias")


def logger_lines(
    files: DataFrame, split: SplitTexts | None = None, charset: str = "ISO-8859-1"
) -> DataFrame:
    """Read admitted dumps into lines with their file's ``header``, ``file_tag`` and ``alias``.

    Only records have ``fields``; other lines are retained so that every file appears in the output.
    """
    dumps = files.filter(F.col("extension") == LOGGER_EXTENSION)
    lines = _read_whole_file_lines(
        dumps if split is None else split.others(dumps), charset
    )
    if split is not None:
        lines = lines.unionByName(_read_split_file_lines(dumps, split, charset))
    is_record = (F.col("line_no") > F.col("units_no")) & F.col("line").rlike(
        _RECORD_PATTERN
    )
    records = with_columns_evaluated_once(
        lines, fields=F.when(is_record, _split_fields(F.col("line")))
    )
    return records.select("upload_id", *_FILE_METADATA_COLUMNS, "line_no", "fields")


def logger_cells(files: DataFrame, split: SplitTexts | None = None) -> DataFrame:
    """Return one row per record and header column, with a null ``cell`` for missing fields."""
    column_names = F.when(F.isnotnull("fields"), F.col("header"))
    lines = logger_lines(files, split)
    cells = lines.select("*", F.posexplode(column_names).alias("offset", "column_name"))
    return cells.select(
        "upload_id",
        "line_no",
        (F.col("offset") + 1).alias("col_no"),
        "column_name",
        F.get("fields", "offset").alias("cell"),
    )


def get_field_by_name(name: str) -> Column:
    """Return the record field whose header exactly matches ``name``."""
    return F.try_element_at("fields", position_of("header", name))


def get_measurement_field() -> Column:
    """Return the pressure field, or the temperature field if the dump has no pressure column."""
    lowercase_header = F.transform("header", lambda name: F.lower(name))
    col_no = F.coalesce(
        *[position_of(lowercase_header, name.lower()) for name in MEASURE_COLUMNS]
    )
    return F.try_element_at("fields", col_no)


def _read_whole_file_lines(dumps: DataFrame, charset: str) -> DataFrame:
    extracted = with_columns_evaluated_once(
        with_columns_evaluated_once(dumps, text=F.decode("content", charset)).drop(
            "content"
        ),
        lead=F.regexp_extract("text", _UP_TO_UNITS_PATTERN, 0),
        equipment_line=F.regexp_extract("text", _EQUIPMENT_LINE_PATTERN, 0),
    )
    with_header_line = with_columns_evaluated_once(
        extracted,
        header_line=F.regexp_substr("lead", F.lit(_HEADER_PATTERN)),
        units_no=F.when(F.col("lead") != "", count_lines("lead")),
    )
    blocks = _with_file_metadata(split_into_blocks(with_header_line.drop("lead")))
    return explode_lines(blocks, "upload_id", "units_no", *_FILE_METADATA_COLUMNS)


def _read_split_file_lines(
    dumps: DataFrame, split: SplitTexts, charset: str
) -> DataFrame:
    """Read split dumps. One pass locates the header and equipment lines; a second extracts them."""
    decoded = F.decode("bytes", charset)
    line = F.col("line")
    line_no = F.col("line_no")
    file_keys = ["upload_id", "file_name"]
    line_positions = (
        split.lines_of(dumps.select(*file_keys), decoded)
        .groupBy(*file_keys)
        .agg(
            first_matching_line_no(line.rlike(_HEADER_PATTERN)).alias("header_no"),
            first_matching_line_no(line.rlike(_EQUIPMENT_LINE_PATTERN)).alias(
                "equipment_no"
            ),
        )
    )

    def get_line_at(line_no_col: str) -> Column:
        return F.get(F.collect_list(F.when(line_no == F.col(line_no_col), line)), 0)

    metadata_lines = (
        split.lines_of(line_positions, decoded)
        .groupBy(*file_keys)
        .agg(
            get_line_at("header_no").alias("header_line"),
            get_line_at("equipment_no").alias("equipment_line"),
            first_matching_line_no(
                (line_no > F.col("header_no")) & (trim_blanks(line) != "")
            ).alias("units_no"),
        )
    )
    file_metadata = _with_file_metadata(metadata_lines).select(
        "upload_id", "units_no", *_FILE_METADATA_COLUMNS
    )
    return split.lines_of(file_metadata, decoded)


def _with_file_metadata(df: DataFrame) -> DataFrame:
    alias = F.substring_index(F.nullif("equipment_line", F.lit("")), ":", -1)
    return df.withColumns(
        {
            "header": F.array_remove(_split_fields(F.col("header_line")), ""),
            "file_tag": _tag_from_file_name(),
            "alias": trim_blanks(alias),
        }
    )


def _split_fields(line: Column) -> Column:
    return F.transform(F.split(line, ";"), trim_blanks)


def _tag_from_file_name() -> Column:
    name = F.upper(base_name("file_name"))
    candidate_tags = [
        F.when(name.contains(keyword), tag)
        for keyword, tag in TAG_BY_FILE_NAME_KEYWORD.items()
    ]
    return F.coalesce(*candidate_tags, F.lit(DEFAULT_TAG))
