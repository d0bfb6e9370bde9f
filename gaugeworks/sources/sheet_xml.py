"""Parse the first sheet of a workbook. This is the only read step that runs Python on executors."""

from __future__ import annotations

import io
import json
import math
import posixpath
import string
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa

_CELL_TYPE = pa.struct(
    {
        "col_no": pa.int32(),
        "name": pa.string(),
        "text": pa.string(),
        "number": pa.float64(),
    }
)
SHEET_ROW_TYPE = pa.struct(
    {
        "upload_id": pa.int64(),
        "failure": pa.string(),
        "date1904": pa.bool_(),
        "row_no": pa.int64(),
        "cells": pa.list_(_CELL_TYPE),
    }
)
_ROWS_PER_BATCH = 10_000
_STRINGS_PER_BLOCK = 256
_MAX_CACHED_BLOCKS = 256


def unpack_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map ``(upload_id, content)`` to sheet rows. Every workbook yields at least one row."""
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        for upload_id, content in zip(batch["upload_id"].to_pylist(), batch["content"]):
            for rows in _parse_workbook(upload_id, content.as_py() or b""):
                buffer.append(rows)
                n_buffered_rows += len(rows)
                if n_buffered_rows >= _ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_struct_array(pa.concat_arrays(buffer))
                    buffer, n_buffered_rows = [], 0
    if buffer:
        yield pa.RecordBatch.from_struct_array(pa.concat_arrays(buffer))


class _SharedStrings:
    """A workbook's shared string table, compressed to keep memory use close to its size on disk."""

    def __init__(self, strings: Iterable[str]) -> None:
        blocks = [
            zlib.compress(json.dumps(b).encode())
            for b in _batched(strings, _STRINGS_PER_BLOCK)
        ]
        self._block = lru_cache(_MAX_CACHED_BLOCKS)(
            lambda i: json.loads(zlib.decompress(blocks[i]))
        )

    def __getitem__(self, index: int) -> str:
        return self._block(index // _STRINGS_PER_BLOCK)[index % _STRINGS_PER_BLOCK]


def _parse_workbook(upload_id: int, content: bytes) -> Iterable[pa.Array]:
    """Return all rows of a workbook, or a single failure row if any part is corrupt.

    Large sheets are read twice to avoid holding all rows in memory during validation.
    """
    try:
        batches = _iter_row_batches(upload_id, content)
        first_batch = next(batches)
        n_remaining = sum(1 for _ in batches)
    except MemoryError:
        raise
    except Exception as error:
        # Catch broadly: each decompressor has its own error type, and none may fail other tenants' files.
        return [
            pa.array(
                [(upload_id, f"Unreadable workbook: {error}", None, None, [])],
                SHEET_ROW_TYPE,
            )
        ]
    return _iter_row_batches(upload_id, content) if n_remaining else [first_batch]


def _iter_row_batches(upload_id: int, content: bytes) -> Iterator[pa.Array]:
    archive = zipfile.ZipFile(io.BytesIO(content))
    sheet_path, shared_strings, date1904 = _open_first_sheet(archive)
    for rows in _batched(
        chain([(None, [])], _iter_sheet_rows(archive, sheet_path, shared_strings)),
        _ROWS_PER_BATCH,
    ):
        yield pa.array(
            [(upload_id, None, date1904, *row) for row in rows], SHEET_ROW_TYPE
        )


def _batched(items: Iterable, size: int) -> Iterator[list]:
    iterator = iter(items)
    return iter(lambda: list(islice(iterator, size)), [])


def _open_first_sheet(archive: zipfile.ZipFile) -> tuple[str, _SharedStrings, bool]:
    """Return the first sheet's path, the shared strings, and the 1904 date system flag."""
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    relationships = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    paths, shared_strings = {}, _SharedStrings([])
    for rel in relationships:
        path = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip(
            "/"
        )
        paths[rel.attrib["Id"]] = path
        if rel.attrib["Type"].endswith("/sharedStrings") and path in archive.namelist():
            shared_strings = _SharedStrings(
                map(_join_text_runs, _iter_elements(archive, path, "si"))
            )
    first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
    rel_id = [value for name, value in first_sheet.items() if name.endswith("}id")][0]
    date1904 = any(
        p.get("date1904") in ("1", "true") for p in workbook.iterfind("{*}workbookPr")
    )
    return paths[rel_id], shared_strings, date1904


def _iter_sheet_rows(
    archive: zipfile.ZipFile, sheet_path: str, shared_strings: _SharedStrings
) -> Iterator[tuple[int, list[tuple]]]:
    """Yield each row's non-empty cells, labeling data cells with the header names from row 1.

    A duplicate header name applies only to its leftmost column.
    """
    column_names: dict[int, str] = {}
    row_no = 0
    for row in _iter_elements(archive, sheet_path, "row"):
        row_no = int(row.get("r", row_no + 1))
        cells, col_no = [], 0
        for cell in row.findall(_qualify_tag(row, "c")):
            col_no = (
                _column_number(cell.get("r", "").rstrip(string.digits)) or col_no + 1
            )
            text, number = _parse_cell(cell, shared_strings)
            if text or number is not None:
                cells.append((col_no, column_names.get(col_no), text, number))
        if row_no == 1:
            first_col_by_name = {
                text: col for col, _, text, _ in reversed(cells) if text
            }
            column_names = {col: text for text, col in first_col_by_name.items()}
        if cells:
            yield row_no, cells


def _parse_cell(
    cell: Element, shared_strings: _SharedStrings
) -> tuple[str | None, float | None]:
    """Return a cell's text or number. Use cached formula results; ignore errors and booleans."""
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext(_qualify_tag(cell, "v"))
    if cell_type == "inlineStr":
        return (
            "".join(map(_join_text_runs, cell.findall(_qualify_tag(cell, "is")))),
            None,
        )
    if not raw_value or cell_type in ("e", "b"):
        return None, None
    if cell_type == "n":
        number = float(raw_value)
        return None, number if math.isfinite(number) else None
    return shared_strings[int(raw_value)] if cell_type == "s" else raw_value, None


def _join_text_runs(item: Element) -> str:
    parts = [item, *item.findall(_qualify_tag(item, "r"))]
    return "".join([part.findtext(_qualify_tag(item, "t"), "") for part in parts])


def _qualify_tag(element: Element, name: str) -> str:
    """Qualify a tag with the element's namespace. Wildcard searches are several times slower."""
    return element.tag[: element.tag.find("}") + 1] + name


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters.upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _iter_elements(
    archive: zipfile.ZipFile, path: str, local_name: str
) -> Iterator[Element]:
    """Stream elements with the given local name, clearing each after use to free memory."""
    with archive.open(path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == local_name:
                yield element
                element.clear()
