"""Read the first sheet of XLSX workbooks in bulk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from gaugeworks.functions.text import position_of
from gaugeworks.sources import sheet_xml
from gaugeworks.sources.layouts import WORKBOOK_EXTENSION
from gaugeworks.sources.lines import repartition_if_few_files


def read_sheet_rows(files: DataFrame) -> DataFrame:
    """Parse the accepted workbooks into rows, each with an array of its non-empty ``cells``.

    Every workbook also produces one row with a null ``row_no``. For an unreadable workbook, this
    is the only row, and ``failure`` describes the error.
    """
    workbooks = files.where(F.col("extension") == WORKBOOK_EXTENSION).select(
        "upload_id", "content"
    )
    schema = from_arrow_type(sheet_xml.SHEET_ROW_TYPE)
    return repartition_if_few_files(workbooks, "upload_id").mapInArrow(
        sheet_xml.unpack_workbooks, schema
    )


def explode_sheet_cells(sheet_rows: DataFrame) -> DataFrame:
    """Return one row per numeric or text cell. Dates remain Excel serial numbers."""
    return sheet_rows.select(
        "upload_id", "row_no", "date1904", F.inline("cells")
    ).select(
        "upload_id",
        "row_no",
        "col_no",
        F.col("text").alias("text_value"),
        F.col("number").alias("number_value"),
        "date1904",
    )


def get_cell_by_name(header_name: str) -> Column:
    """Look up a cell by its header in row 1, returning a struct with ``text`` and ``number``."""
    return F.try_element_at("cells", position_of("cells.name", header_name))
