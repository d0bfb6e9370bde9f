"""Pure-Python reference parsers for timestamps, numbers and files."""

from __future__ import annotations

import csv
import io
import json
import math
import re
import zipfile
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from xml.dom import minidom

MISSING = {"", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null", "None"}
BLANKS = " \t"
_TIME_PATTERN = r"(\d\d?):(\d\d)(?::(\d\d)(?:\.(\d+))?)?"


def _build_datetime(
    year, month, day, hour, minute, second, fraction
) -> datetime | None:
    parts = [int(part or 0) for part in (year, month, day, hour, minute, second)]
    try:
        return datetime(*parts, int((fraction or "").ljust(6, "0")[:6]))
    except ValueError:
        return None


def parse_time(text: str | None, apply_offset: bool = True) -> datetime | None:
    date_pattern = r"(?:(\d{4})-(\d\d)-(\d\d)|(\d\d?)/(\d\d?)/(\d{4}))"
    pattern = rf"{date_pattern}(?:[T ]{_TIME_PATTERN}(?:Z|([+-])(\d\d):([0-5]\d))?)?"
    match = re.fullmatch(pattern, (text or "").strip(BLANKS), re.ASCII)
    if not match:
        return None
    y1, m1, d1, m2, d2, y2, *time_parts, sign, hours, minutes = match.groups()
    local_ts = _build_datetime(y1 or y2, m1 or m2, d1 or d2, *time_parts)
    offset = timedelta(hours=int(hours or 0), minutes=int(minutes or 0))
    if local_ts is None or offset > timedelta(hours=18):
        return None
    return local_ts + (offset if sign == "-" else -offset) if apply_offset else local_ts


def parse_day_first(date_text: str | None, time_text: str | None) -> datetime | None:
    date = re.fullmatch(r"(\d\d?)/(\d\d?)/(\d\d|\d{4})", date_text or "", re.ASCII)
    time = re.fullmatch(_TIME_PATTERN, time_text or "", re.ASCII)
    if not (date and time):
        return None
    return _build_datetime(
        date[3] if len(date[3]) == 4 else "20" + date[3],
        date[2],
        date[1],
        *time.groups(),
    )


def truncate_to_second(ts: datetime | None) -> datetime | None:
    return ts and ts.replace(microsecond=0)


def parse_number(text: str | None, decimal_mark: str = ".") -> float | None:
    text = (text or "").strip(BLANKS).replace(decimal_mark, ".")
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
        return None
    return float(text) + 0.0 if math.isfinite(float(text)) else None


def parse_id(text: str | None) -> int | None:
    match = re.fullmatch(r"([0-9]+)(\.0)?", text or "")
    return int(match[1]) if match and int(match[1]) < 2**63 else None


def parse_json_object(body: str | None) -> dict:
    try:
        parsed = json.loads(body or "")
    except ValueError:
        return {}
    return parsed if isinstance(parsed, dict) else {}


@dataclass
class Grid:
    """A parsed table: its header and its data rows, keyed by line number."""

    header: list[str]
    lines: dict[int, list] = field(default_factory=dict)
    n_long_lines: int = 0

    def cell(self, line_no: int, column: str):
        return (
            self.lines[line_no][self.header.index(column)]
            if column in self.header
            else None
        )


def split_lines(text: str) -> list[str]:
    return text.replace("\r\n", "\n").replace("\r", "\n").split("\n")


def read_csv(content: bytes | None, delimiter: str | None = None) -> Grid | None:
    try:
        lines = split_lines((content or b"").decode("utf-8-sig"))
    except UnicodeDecodeError:
        return None
    delimiter = delimiter or (";" if ";" in lines[0] else ",")
    grid = None
    for line_no, line in enumerate(lines, 1):
        if not line:
            continue
        fields = next(csv.reader([line], delimiter=delimiter))
        if grid is None:
            grid = Grid(fields)
        elif len(fields) > len(grid.header):
            grid.n_long_lines += 1
        else:
            padded = fields + [""] * (len(grid.header) - len(fields))
            grid.lines[line_no] = [None if cell in MISSING else cell for cell in padded]
    return grid


def read_logger(content: bytes | None) -> Grid:
    grid, units_seen = Grid([]), False
    for line_no, line in enumerate(split_lines((content or b"").decode("latin-1")), 1):
        fields = [part.strip(BLANKS) for part in line.split(";")]
        if not line.strip(BLANKS):
            continue
        if not grid.header:
            if "Reg;" in line and {"Reg", "Data", "Hora"} <= set(fields):
                grid.header = [name for name in fields if name]
        elif not units_seen:
            units_seen = True
        elif re.match(r"[0-9A-Z-]+;", line.strip(BLANKS)):
            grid.lines[line_no] = (fields + [None] * len(grid.header))[
                : len(grid.header)
            ]
    return grid


def read_workbook(
    content: bytes | None,
) -> tuple[dict[tuple[int, int], str | float], bool] | None:
    """Return the first sheet's cells keyed by (row, column), and the 1904 date system flag."""
    if not zipfile.is_zipfile(io.BytesIO(content or b"")):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, xml_tag: str) -> list:
        if f"xl/{part}" not in archive.namelist():
            return []
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(
            xml_tag
        )

    def extract_text(node, xml_tag: str) -> str:
        return "".join(
            c.data for t in node.getElementsByTagName(xml_tag) for c in t.childNodes
        )

    sheets = find_elements("workbook.xml", "sheet")
    if not sheets:
        return None
    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    shared_strings = [
        extract_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    cells = {}
    for cell in find_elements(targets[sheets[0].getAttribute("r:id")], "c"):
        letter, row = re.fullmatch(r"([A-Z])(\d+)", cell.getAttribute("r")).groups()
        cell_type = cell.getAttribute("t")
        raw_value = extract_text(cell, "v")
        if cell_type == "s":
            value = shared_strings[int(raw_value)]
        elif cell_type in ("inlineStr", "str"):
            value = extract_text(cell, "t") or raw_value
        else:
            value = (
                float(raw_value) if raw_value and cell_type not in ("e", "b") else ""
            )
        if value != "":
            cells[int(row), ord(letter) - ord("A") + 1] = value
    flags = [
        p.getAttribute("date1904") for p in find_elements("workbook.xml", "workbookPr")
    ]
    return cells, bool({"1", "true"} & set(flags))
