"""Column expressions for splitting file names, lines and CSV fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that exporters write for a missing value.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null", "None")

_BYTE_ORDER_MARK = "\ufeff"
# Possessive quantifiers prevent a stack overflow in the regex engine on long fields.
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'


def base_name(path: Column | str) -> Column:
    """Return the file name without its directory."""
    return F.substring_index(path, "/", -1)


def file_extension(path: Column | str) -> Column:
    """Return the lowercase extension with its dot; empty for names like ``a``, ``.a``, ``a.``."""
    return F.lower(F.regexp_extract(base_name(path), r"(?s).(\.[^.]+)\z", 1))


def trim_blanks(text: Column) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return F.btrim(text, F.lit(" \t"))


def decode_utf8(content: Column) -> Column:
    """Decode bytes or text as UTF-8 and strip a leading BOM. Return null for invalid UTF-8."""
    text = content.cast("string")
    without_bom = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    return F.try_validate_utf8(without_bom)


def split_lines(text: Column | str) -> Column:
    """Split text on CRLF, CR or LF. Matching them with a regex would be several times slower."""
    for line_ending in ("\r\n", "\r"):
        text = F.replace(text, F.lit(line_ending), F.lit("\n"))
    return F.split(text, "\n")


def count_lines(text: Column | str) -> Column:
    """Count the lines in the text, including the empty line after a trailing newline."""
    return F.size(split_lines(text))


def extract_header(text: Column | str) -> Column:
    """Return the text up to the end of its first non-empty line."""
    return F.regexp_extract(text, r"\A[\r\n]*+[^\r\n]*+", 0)


def split_fields(line: Column, delimiter: Column) -> Column:
    """Split a line delimited by ``,`` or ``;`` into fields and unquote them.

    Quotes that do not enclose an entire field are treated as literal characters.
    """
    pattern = F.replace(
        F.lit(rf";({_QUOTED_FIELD_PATTERN}(?=;|\z)|[^;]*+)"), F.lit(";"), delimiter
    )
    unquoted_fields = F.transform(
        F.regexp_extract_all(F.concat(delimiter, line), pattern), _unquote
    )
    return F.when(line.contains('"'), unquoted_fields).otherwise(
        F.split(line, delimiter)
    )


def position_of(names: Column | str, name: Column | str) -> Column:
    """Return the 1-based position of the first occurrence of ``name``, or null if not found."""
    return F.nullifzero(F.array_position(names, name)).cast("int")


def cell_at(fields: Column | str, position: Column | str) -> Column:
    """Return the CSV cell at a 1-based position, or null if it is missing or a null marker."""
    cell = F.try_element_at(fields, position)
    return F.when(~cell.isin(*NULL_MARKERS), cell)


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unescaped).otherwise(
        field
    )
