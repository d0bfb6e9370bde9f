"""Helpers for building small XLSX workbooks in tests."""

from __future__ import annotations

import io
import string
import zipfile
from collections.abc import Sequence
from dataclasses import dataclass
from xml.sax.saxutils import escape

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


@dataclass(frozen=True)
class RawCell:
    """A cell defined by its type attribute and inner XML."""

    kind: str
    xml: str


def workbook(
    rows: Sequence[Sequence],
    date1904: bool = False,
    shared: bool = True,
    compression: int = zipfile.ZIP_DEFLATED,
) -> bytes:
    """Build a workbook with ``rows`` in its first sheet, which is stored as ``sheet2.xml``."""
    shared_strings: list[str] = []

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, str):
            text_xml = f'<t xml:space="preserve">{escape(value)}</t>'
            shared_strings.append(f"<si>{text_xml}</si>")
            inline_cell = RawCell("inlineStr", f"<is>{text_xml}</is>")
            value = (
                RawCell("s", f"<v>{len(shared_strings) - 1}</v>")
                if shared
                else inline_cell
            )
        elif not isinstance(value, RawCell):
            value = RawCell("n", f"<v>{value!r}</v>")
        return f'<c r="{address}" t="{value.kind}">{value.xml}</c>'

    def render_sheet(sheet_rows: Sequence[Sequence]) -> str:
        xml_rows = []
        for row_no, row in enumerate(sheet_rows, 1):
            non_null = [
                pair for pair in zip(string.ascii_uppercase, row) if pair[1] is not None
            ]
            cells = "".join(
                render_cell(f"{letter}{row_no}", value) for letter, value in non_null
            )
            xml_rows.append(f'<row r="{row_no}">{cells}</row>' if cells else "")
        return f"<worksheet {_MAIN_XMLNS}><sheetData>{''.join(xml_rows)}</sheetData></worksheet>"

    parts = {
        "worksheets/sheet1.xml": render_sheet([["decoy"], [1]]),
        "worksheets/sheet2.xml": render_sheet(rows),
        "sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{''.join(shared_strings)}</sst>",
        "workbook.xml": (
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><workbookPr date1904="{int(date1904)}"/><sheets>'
            '<sheet name="Data" sheetId="2" r:id="b"/><sheet name="Notes" sheetId="1" r:id="a"/>'
            "</sheets></workbook>"
        ),
        "_rels/workbook.xml.rels": (
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="a" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="b" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="worksheets/sheet2.xml"/>'
            f'<Relationship Id="c" Type="{_RELATIONSHIPS_NAMESPACE}/sharedStrings" Target="sharedStrings.xml"/>'
            "</Relationships>"
        ),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()


def make_corrupt_lzma_workbook() -> bytes:
    """Build a synthetic workbook whose invalid LZMA properties make decompression fail."""
    valid_bytes = workbook([["value"], [1]], compression=zipfile.ZIP_LZMA)
    return valid_bytes.replace(b"\x05\x00\x5d", b"\x05\x00\xff")
