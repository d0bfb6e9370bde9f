"""Pure-Python reference model of the ingestion pipeline, run sequentially by file and batch."""

from __future__ import annotations

import re
import statistics
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from tests.support import text_model as text

EARLIEST = datetime(2016, 1, 4)
LATEST = datetime(2026, 1, 2)
ID_NAMES = ("asset_id", "equipment_id", "tag_id")
# Quality labels keyed by the (outlier, spike, frozen) flags.
LABELS = {
    (False, False, False): "saudavel",
    (True, False, False): "outlier",
    (False, True, False): "spike",
    (False, False, True): "congelado",
    (True, True, False): "outlier_spike",
    (False, True, True): "congelado_spike",
    (True, False, True): "outlier_congelado",
    (True, True, True): "congelado",
}


def group_by_key(items: Iterable, key: Callable) -> dict[Hashable, list]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def median_and_mad(values: list[float | None]) -> tuple[float | None, float | None]:
    """Return the median and median absolute deviation of the non-null ``values``."""
    numbers = [value for value in values if value is not None]
    if not numbers:
        return None, None
    median = statistics.median(numbers)
    return median, statistics.median(abs(number - median) for number in numbers)


def flag_spikes(values: list[float | None]) -> list[bool]:
    median, mad = median_and_mad(values)
    if len(values) < 4 or not mad:
        return [False] * len(values)
    return [
        v is not None and not median - 3 * mad <= v <= median + 3 * mad for v in values
    ]


@dataclass
class Reading:
    line_no: int
    ts: datetime
    value: float | None
    col_no: int = 0
    tag_name: str | None = None
    ids: tuple = (None, None, None)
    sensor: Hashable = None
    loadable: bool = True
    quality: str | None = None

    @property
    def loaded(self) -> bool:
        return self.loadable and self.quality == "saudavel"


@dataclass
class File:
    upload: dict
    profile: dict
    layout: str = "unreadable"
    grid: text.Grid | None = None
    time_col: int | None = None
    tag_name: str | None = None
    alias: str | None = None
    failed: bool = False
    cells: list[tuple] = field(default_factory=list)
    claims: set[str] = field(default_factory=set)
    readings: list[Reading] = field(default_factory=list)

    @property
    def id(self) -> int:
        return self.upload["upload_id"]

    @property
    def is_prefixed(self) -> bool:
        return self.layout.startswith("prefixed")

    def time_of(self, cell: str | None, apply_offset: bool = False) -> datetime | None:
        """Parse a CSV timestamp to whole seconds. Only day-first ``date_formats`` is modelled."""
        candidates = [cell]
        if cell and "d/M/yyyy" in (self.profile.get("date_formats") or ()):
            candidates.insert(0, re.sub(r"(\d+)/(\d+)/", r"\2/\1/", cell, count=1))
        timestamps = (
            text.parse_time(candidate, apply_offset) for candidate in candidates
        )
        return text.truncate_to_second(next(filter(None, timestamps), None))

    def batches(self) -> list[list[Reading]]:
        ordered = sorted(self.readings, key=lambda r: (r.col_no, r.line_no))
        return list(
            group_by_key(
                ordered, lambda r: self.layout == "logger" or f"{r.ts:%Y-%m}"
            ).values()
        )


class Service:
    """Computes the expected results of ingesting the uploads in a snapshot of the tables."""

    def __init__(self, tables: dict[str, list[dict]]) -> None:
        self.tables = tables
        self.profiles = {
            profile["tenant"]: profile for profile in tables["tenant_profiles"]
        }
        self.rules = sorted(tables["context_rules"], key=lambda rule: rule["rule_id"])
        self.assets = {row["asset_id"]: row for row in tables["assets"]}
        self.equipment = {row["equipment_id"]: row for row in tables["equipment"]}
        self.tags = {row["tag_id"]: row for row in tables["sensor_tags"]}
        self.tag_ids = {
            (tag["segment"], tag["name"]): tag["tag_id"] for tag in self.tags.values()
        }
        uploads = sorted(tables["uploads"], key=lambda upload: upload["upload_id"])
        self.files = [
            self._convert(upload) for upload in uploads if self._extension(upload)
        ]

    def of_layout(self, *layouts: str) -> list[File]:
        return [file for file in self.files if file.layout in layouts]

    def stored_id(self, file: File, tag_name: str | None) -> int | None:
        return self.tag_ids.get((file.profile["segment"], tag_name))

    def ids_known(self, ids: tuple) -> bool:
        return all(
            i in table
            for i, table in zip(ids, (self.assets, self.equipment, self.tags))
        )

    def placement(self, file: File, tag_name: str | None = None) -> dict | None:
        """Return the first matching context rule.

        Prefixed layouts match on the tag name prefix. Other layouts match on the file's alias
        and fall back to the profile defaults.
        """
        profile = file.profile
        rules = [rule for rule in self.rules if rule["tenant"] == profile["tenant"]]
        if file.is_prefixed:
            return next(
                (rule for rule in rules if tag_name.startswith(rule["pattern"])), None
            )
        default_rule = {
            "rule_id": None,
            "asset_name": profile["default_asset"],
            "equipment_name": profile["default_equipment"],
            "equipment_code": profile["default_code"],
        }
        return next(
            (rule for rule in rules if rule["pattern"] == file.alias), default_rule
        )

    def is_placed(self, file: File, tag_name: str | None) -> bool:
        if tag_name is None:
            return False
        return (
            self.stored_id(file, tag_name) is not None
            or self.placement(file, tag_name) is not None
        )

    def signal_label(self, file: File, tag_name: str) -> str:
        key = tag_name.split(".")[-1].upper() if file.is_prefixed else tag_name
        labels = [
            entry["label"]
            for entry in file.profile["signal_labels"]
            if entry["tag"] == key
        ]
        return labels[0] if labels and labels[0] is not None else tag_name

    def label(self, files: list[File]) -> list[File]:
        """Assign quality labels in the given file order, storing each batch before the next."""
        stored_keys = {
            (row["tag_id"], row["ts"]) for row in self.tables["sensor_readings"]
        }
        for file in files:
            for batch in file.batches():
                for sensor, series in group_by_key(batch, lambda r: r.sensor).items():
                    _label_series(series, sensor is not None, stored_keys)
                stored_keys |= {(r.sensor, r.ts) for r in batch if r.loaded}
        return files

    def _extension(self, upload: dict) -> str | None:
        """Return the upload's file extension, or None if the upload is rejected."""
        stem, dot, suffix = upload["file_name"].split("/")[-1].rpartition(".")
        extension = (dot + suffix).lower() if stem and suffix else ""
        allowed = self.profiles.get(upload["tenant"], {}).get("extensions", [])
        return (
            extension
            if extension in allowed and upload["size_bytes"] <= 200 * 2**20
            else None
        )

    def _convert(self, upload: dict) -> File:
        file = File(upload, self.profiles[upload["tenant"]])
        readers = {".xlsx": self._from_workbook, ".txt": self._from_logger}
        readers.get(self._extension(upload), self._from_csv)(file, upload["content"])
        for r in file.readings:
            if file.layout != "resolved":
                r.tag_name = file.tag_name if r.tag_name is None else r.tag_name
                tag_id = self.stored_id(file, r.tag_name)
                r.sensor = (
                    (file.profile["segment"], r.tag_name) if tag_id is None else tag_id
                )
        return file

    def _from_csv(self, file: File, content: bytes | None) -> None:
        file.grid = text.read_csv(content)
        if file.grid is None:
            file.failed = True
            return
        header, profile = file.grid.header, file.profile
        if {"tag_id", "value"} <= set(header):
            file.layout = "resolved"
        elif profile["tag_mode"] == "prefix":
            file.layout = "prefixed_long" if "value" in header else "prefixed_wide"
        else:
            file.layout = (
                "single_tag" if {"tagName", "value"} <= set(header) else "wide"
            )
        fixed_schema_readers = {
            "resolved": self._from_resolved,
            "single_tag": self._from_single_tag,
        }
        time_columns = ["timestamp"]
        if file.layout not in fixed_schema_readers:
            time_columns = (
                profile["time_columns"] + header[:1] * profile["first_column_time"]
            )
        file.time_col = next(
            (header.index(name) + 1 for name in time_columns if name in header), None
        )
        file.failed = file.time_col is None
        fixed_schema_readers.get(file.layout, self._from_many_sensors)(
            file, file.grid, profile["decimal_mark"]
        )

    def _from_resolved(self, file: File, grid: text.Grid, decimal_mark: str) -> None:
        for line_no in grid.lines:
            if ts := file.time_of(grid.cell(line_no, "timestamp")):
                ids = tuple(
                    text.parse_id(grid.cell(line_no, name)) for name in ID_NAMES
                )
                value = text.parse_number(grid.cell(line_no, "value"), decimal_mark)
                ids_exist = self.ids_known(ids)
                file.readings.append(
                    Reading(
                        line_no, ts, value, ids=ids, sensor=ids[2], loadable=ids_exist
                    )
                )

    def _from_single_tag(self, file: File, grid: text.Grid, decimal_mark: str) -> None:
        name_pairs = [
            (grid.cell(line_no, "tagName"), grid.cell(line_no, "equipment_name"))
            for line_no in grid.lines
        ]
        _assign_tag_names(file, name_pairs)
        for line_no in () if file.failed else grid.lines:
            ts = file.time_of(grid.cell(line_no, "timestamp"), apply_offset=True)
            value = text.parse_number(grid.cell(line_no, "value"), decimal_mark)
            if ts and grid.cell(line_no, "value") is not None and value != 0:
                file.readings.append(Reading(line_no, ts, value))

    def _from_many_sensors(
        self, file: File, grid: text.Grid, decimal_mark: str
    ) -> None:
        is_long_format = file.layout == "prefixed_long"
        file.failed = file.failed or (is_long_format and "tag" not in grid.header)
        for line_no, line in () if file.failed else grid.lines.items():
            if is_long_format:
                sensors = [(grid.header.index("value") + 1, grid.cell(line_no, "tag"))]
            else:
                sensors = [
                    pair
                    for pair in enumerate(grid.header, 1)
                    if pair[0] != file.time_col
                ]
            for col_no, tag_name in sensors:
                file.cells.append(
                    (
                        line_no,
                        col_no,
                        tag_name,
                        line[file.time_col - 1],
                        line[col_no - 1],
                    )
                )
        for line_no, col_no, tag_name, time_text, value_text in file.cells:
            ts = file.time_of(time_text)
            value = text.parse_number(value_text, decimal_mark)
            is_complete = ts is not None and value_text is not None
            if tag_name is not None and (file.is_prefixed or is_complete):
                file.claims.add(tag_name)
            if is_complete and value != 0 and self.is_placed(file, tag_name):
                file.readings.append(Reading(line_no, ts, value, col_no, tag_name))

    def _from_workbook(self, file: File, content: bytes | None) -> None:
        file.layout = "xlsx"
        cells, date1904 = text.read_workbook(content) or ({}, False)
        columns = {}
        for (row, col), name in sorted(cells.items()):
            if row == 1:
                columns.setdefault(name, col)
        epoch = datetime(1904, 1, 1) if date1904 else datetime(1899, 12, 30)
        name_pairs = []
        for row in sorted({row for row, _ in cells} - {1}):
            raw_ts, value, *name_cells = (
                cells.get((row, columns.get(name)))
                for name in ("timestamp", "value", "tagName", "equipment_name")
            )
            if not isinstance(raw_ts, float):
                ts = text.parse_time(raw_ts)
            elif abs(raw_ts) < 600_000:
                ts = epoch + timedelta(milliseconds=round(raw_ts * 86_400_000))
            else:
                ts = None
            value = value if isinstance(value, float) else text.parse_number(value)
            if ts and value is not None:
                name_pairs.append(
                    [name if isinstance(name, str) else None for name in name_cells]
                )
                file.readings += [Reading(row, text.truncate_to_second(ts), value)] * (
                    value != 0
                )
        _assign_tag_names(file, name_pairs)
        file.readings = [] if file.failed else file.readings

    def _from_logger(self, file: File, content: bytes | None) -> None:
        file.layout, file.grid = "logger", text.read_logger(content)
        basename = file.upload["file_name"].split("/")[-1].upper()
        file.tag_name = (
            "TEMP_01"
            if "TEMP" in basename
            else "FLOW_01" if "FLOW" in basename else "PRESS_01"
        )
        for line in reversed(text.split_lines((content or b"").decode("latin-1"))):
            if "Equipment" in line or "Unit" in line:
                file.alias = line.split(":")[-1].strip(text.BLANKS)
        grid = file.grid
        value_columns = [
            name
            for candidate in ("pr", "tp")
            for name in grid.header
            if name.lower() == candidate
        ]
        for line_no in grid.lines if value_columns else ():
            ts = text.parse_day_first(
                grid.cell(line_no, "Data"), grid.cell(line_no, "Hora")
            )
            value = text.parse_number(grid.cell(line_no, value_columns[0]), ",")
            if ts and value is not None:
                file.readings.append(
                    Reading(line_no, text.truncate_to_second(ts), value)
                )
                file.claims.add(file.tag_name)
        file.failed = not file.readings


def _assign_tag_names(file: File, name_pairs: list) -> None:
    file.tag_name = next((tag for tag, _ in name_pairs if tag is not None), None)
    file.alias = next((alias for _, alias in name_pairs if alias is not None), None)
    file.failed = file.failed or file.tag_name is None
    file.claims = {file.tag_name} - {None}


def _label_series(series: list[Reading], has_sensor: bool, stored_keys: set) -> None:
    values = [r.value for r in series]
    seen_timestamps = set()
    for index, (r, is_spike) in enumerate(zip(series, flag_spikes(values))):
        is_outlier = (
            r.value is None or r.ts in seen_timestamps or not EARLIEST <= r.ts <= LATEST
        )
        is_frozen = (
            r.value is not None
            and values[max(index - 4, 0) : index + 1] == [r.value] * 5
        )
        r.quality = LABELS[
            is_outlier, has_sensor and is_spike, has_sensor and is_frozen
        ]
        if has_sensor and (r.sensor, r.ts) in stored_keys:
            r.quality = "outlier"
        seen_timestamps.add(r.ts)
