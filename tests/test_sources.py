"""Test the file readers on fuzzed and corrupt input. All content is synthetic."""

from __future__ import annotations

from random import Random

import pytest

from gaugeworks.registry import get_all_queries
from gaugeworks.sources.workbook import explode_sheet_cells, read_sheet_rows
from tests.support import plant
from tests.support.expected import EXPECTED
from tests.support.frames import (
    assert_same_rows,
    make_dataframe,
    read_snapshot,
    tuples,
    write_snapshot,
)
from tests.support.service_model import Service
from tests.support.workbooks import RawCell, make_corrupt_lzma_workbook, workbook

LINE_ENDINGS = [b"\n", b"\n", b"\r\n", b"\r"]
# Byte fragments randomly concatenated into fuzzed files, keyed by file extension.
FUZZ_FRAGMENTS = {
    ".csv": [
        *(
            b",",
            b",",
            b";",
            b" ",
            b"ts",
            b"value",
            b"tagName",
            b"tag_id",
            b"NA",
            b"1",
            b"\x00",
        ),
        *(b"\xef\xbb\xbf", b"\xc2\x85", b"\xe2\x80\xa8", *LINE_ENDINGS),
    ],
    ".txt": [
        *(
            b"Reg;Data;Hora;",
            b"\nReg;Hora; Data",
            b"Reg",
            b"Data",
            b"Pr",
            b";",
            b";",
            b" ",
            b"\t",
        ),
        *(
            b"\n1;",
            b"\nA-;",
            b"a",
            b"Unit",
            b"Equipment",
            b":",
            b"\x85",
            b"\xa0",
            *LINE_ENDINGS,
        ),
    ],
}


@pytest.fixture(scope="module")
def scrambled(spark, tmp_path_factory):
    rng = Random(1)
    uploads = [
        {
            "upload_id": upload_id,
            "job_id": str(upload_id),
            "tenant": "WELLS",
            "file_name": f"a{extension}",
            "size_bytes": 1,
            "content": b"".join(
                rng.choices(FUZZ_FRAGMENTS[extension], k=rng.randrange(30))
            ),
        }
        for upload_id, extension in enumerate(list(FUZZ_FRAGMENTS) * 2000)
    ]
    tables = {"uploads": uploads, "tenant_profiles": [plant.PROFILES[0].as_record()]}
    return write_snapshot(tmp_path_factory.mktemp("scrambled"), tables)


@pytest.mark.parametrize(
    "name",
    ["csv_scan", "layout_detect", "unpivot_tags", "logger_txt_scan", "file_identity"],
)
def test_readers_match_reference_model_on_fuzzed_text(spark, scrambled, name):
    expected = EXPECTED[name](Service(read_snapshot(scrambled)))
    assert len(expected) > 30
    assert_same_rows(get_all_queries()[name](spark, str(scrambled)), expected)


def unpacked(spark, contents: list[bytes | None]):
    uploads = [
        (upload_id, ".xlsx", content) for upload_id, content in enumerate(contents)
    ]
    return read_sheet_rows(
        make_dataframe(
            spark, "upload_id long, extension string, content binary", uploads
        )
    )


def test_parses_workbook_cell_types(spark):
    rich_text = (
        "<is><r><t>a </t></r><r><rPr><b/></rPr><t>b</t></r><rPh><t>hint</t></rPh></is>"
    )
    row = [
        " shared ",
        None,
        RawCell("inlineStr", rich_text),
        RawCell("n", "<f>1+1</f><v>2</v>"),
        RawCell("n", "<f>1+1</f>"),
        RawCell("e", "<v>#DIV/0!</v>"),
        RawCell("b", "<v>1</v>"),
        "",
    ]
    cells_df = explode_sheet_cells(
        unpacked(spark, [workbook([[], row], date1904=True)])
    )
    assert tuples(cells_df.drop("upload_id")) == [
        (2, 1, " shared ", None, True),
        (2, 3, "a b", None, True),
        (2, 4, None, 2.0, True),
    ]


def test_corrupt_workbook_returns_all_cells_or_reports_failure(spark):
    rng = Random(2)
    valid_xlsx = workbook([["value"], [1], [2]])
    bad_last_row_xlsx = workbook([["value"], [1], [RawCell("s", "<v>404</v>")]])
    contents = [
        valid_xlsx,
        bad_last_row_xlsx,
        None,
        valid_xlsx[:-30],
        make_corrupt_lzma_workbook(),
    ]
    for _ in range(300):
        offset = rng.randrange(len(valid_xlsx))
        contents.append(
            valid_xlsx[:offset] + rng.randbytes(1) + valid_xlsx[offset + 1 :]
        )
    sheet_rows_df = unpacked(spark, contents)
    failed_ids = {
        upload_id
        for (upload_id,) in tuples(
            sheet_rows_df.filter("failure IS NOT NULL"), "upload_id"
        )
    }
    cell_counts = dict(
        tuples(explode_sheet_cells(sheet_rows_df).groupBy("upload_id").count())
    )
    assert 0 in cell_counts and {1, 2, 3, 4} <= failed_ids
    assert cell_counts == dict.fromkeys(set(range(len(contents))) - failed_ids, 3)


def test_sheet_too_large_to_buffer_returns_all_cells_or_none(spark):
    rows = [[f"text {row_no}"] for row_no in range(1, 25_001)]
    sheet_rows_df = unpacked(
        spark, [workbook(rows), workbook([*rows, [RawCell("n", "<v>junk</v>")]])]
    )
    expected = [(0, row_no, text) for row_no, (text,) in enumerate(rows, 1)]
    assert (
        tuples(explode_sheet_cells(sheet_rows_df), "upload_id", "row_no", "text_value")
        == expected
    )
