"""Generate a small random snapshot covering the edge cases that the schemas allow.

All data is synthetic, including the corrupt files and messages. Values are sampled from
low-cardinality pools, so ties, duplicates and skewed keys are common.
"""

from __future__ import annotations

import csv
import io
import json
from datetime import datetime, timedelta
from random import Random

from gaugeworks.jobs.messages import EVENT_COUNTS
from gaugeworks.tenants import TenantProfile
from tests.support.workbooks import RawCell, workbook

START = datetime(2024, 2, 29, 23, 50)
LARGE_ID = 2**62
TAG_IDS = [1, 1, 1, 2, 3, 4, 5, 6, LARGE_ID, 999, None]
SEGMENTS = ["sea", "grid 2/b=c"]
LABELS = ["voltage_a", "voltage_b", "voltage_c", "pressure_inlet", "pressure_outlet"]
TAG_NAMES = [
    "T1",
    "t1",
    "T1 ",
    "P.A.VOLT",
    "P.AB.freq",
    "P.B.x.FREQ",
    "Q.ü",
    'a,"b"',
    "TEMP_01",
    "",
]
ALIASES = ["U1", "U2", "u1", "U3", "spare", None]
TENANT_NAMES = ["SEA", "SEA", "SEA", "GRID", "GRID", "PIPE", "sea", "NOBODY", None]
EDGE_CASE_TIMES = [
    *(
        None,
        "",
        "junk",
        "12:30:00",
        "2024-02-30",
        "2024-3-1",
        "2024-03-01T24:00:00",
        "0000-01-01",
    ),
    *(
        "2024-03-01T00:00:60",
        "2024-03-01Z",
        "2024-03-01T00:00+18:01",
        "2024-03-01  00:00",
    ),
    *(
        "２０２４-03-01",
        "13/1/2024",
        "2024-03-01T00:00:00.",
        "2024-03-01t00:00",
        "2024-03-01T0:0",
    ),
    *(
        "2024-03-01",
        "3/1/2024",
        " 2024-03-01T0:00\t",
        "2024-03-01T00:00Z",
        "3/1/2024 0:00:00",
    ),
    *(
        "2024-03-01T00:00:00.1234567891",
        "2024-03-01T18:00+18:00",
        "2024-02-29 21:00:00.5-03:00",
    ),
    *(
        "2024-03-10T02:30:00",
        "2016-01-04",
        "2016-01-03T23:59:59.999999",
        "2026-01-02T00:00:00",
    ),
    *(
        "2026-01-02T00:00:00.000001",
        "1969-12-31T23:59:59.5",
        "1500-03-01",
        "9999-12-30 23:59",
    ),
]
EDGE_CASE_VALUES = [
    *(
        None,
        "",
        "NA",
        "NaN",
        "inf",
        "-Infinity",
        "1d",
        "0x1F",
        "1e999",
        "1.2.3",
        "1.204,5",
        "٣",
    ),
    *(
        ".",
        "e5",
        "7 bar",
        "0",
        "-0.0",
        "0e5",
        "1e-999",
        "7.",
        ".5",
        "+7.00",
        " 7\t",
        "7,0",
        "1E3",
    ),
]
# A long-format file with a tag but no timestamp column, and a context rule matching that tag.
_NO_TIMESTAMP_FILE = {
    **{"upload_id": 7, "job_id": "clockless", "submitted_at": START, "tenant": "YARD"},
    **{
        "file_name": "a.csv",
        "size_bytes": 9,
        "content": b"when,tag,value\n2024-03-01,Y.V,1\n",
    },
}
_NO_TIMESTAMP_RULE = {
    **{"rule_id": 1000, "tenant": "YARD", "pattern": "Y."},
    **{"asset_name": "Yard", "equipment_name": "Crane"},
}
_FLOW_METER = {
    "tag_id": 7,
    "segment": SEGMENTS[0],
    "name": "Meter",
    "signal_label": "flow",
}
_VERBOSE_JOB_EVENT = {
    **{"event_id": 1000, "job_id": "wordy", "event_at": START, "status": "PENDING"},
    "file_name": "in/may/b.csv",
    "outcome": {
        "errors": [
            {"reason": r} for r in ("9 SPIKES, frozen", "Duplicate", "Duplicate")
        ]
    },
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every snapshot table, keyed by table name."""
    rnd = Random(seed)
    tables = {
        "tenant_profiles": [profile.as_record() for profile in _make_profiles()],
        **_make_catalog(rnd),
        "sensor_readings": _stored(rnd),
        "staged_readings": _make_staged_rows(rnd),
        "uploads": _make_uploads(rnd),
        "load_requests": _make_load_requests(rnd),
        "job_events": _make_job_events(rnd),
        "queue_messages": _make_messages(rnd),
    }
    # Most sensors belong to the first equipment row, so it must reference a valid asset.
    tables["equipment"][0]["asset_id"] = 1
    for upload in tables["uploads"][-8:]:
        upload["job_id"] = "j0"
    for rows in tables.values():
        rnd.shuffle(rows)
    tables["context_rules"].append(_NO_TIMESTAMP_RULE)
    tables["uploads"].append(_NO_TIMESTAMP_FILE)
    tables["queue_messages"] += _make_json_injection_notices()
    tables["job_events"].append(_VERBOSE_JOB_EVENT)
    tables["sensor_tags"].append(_FLOW_METER)
    tables["sensor_readings"] += [
        {**row, "reading_id": row["reading_id"] + 1, "tag_id": _FLOW_METER["tag_id"]}
        for row in _stored(rnd)[:80]
    ]
    return tables


def _make_json_injection_notices() -> list[dict]:
    """Build a valid notice and malformed bodies that mimic it if interpolated into other JSON."""
    notice = json.dumps(
        {"job_id": "clockless", "tenant": "YARD", "file_path": "/in/a.csv"}
    )
    bodies = [f'{notice},"x":1', f'null,"body":{notice}', f'{notice}],"x":[1', notice]
    return [
        {
            "message_id": 1000 + i,
            "published_at": START,
            "queue_name": "upload.yard",
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]


def _make_profiles() -> list[TenantProfile]:
    all_extensions = [".csv", ".txt", ".xlsx"]
    return [
        TenantProfile(
            *(
                "SEA",
                SEGMENTS[0],
                all_extensions,
                ".",
                "context",
                ["ts", "timestamp"],
                True,
            ),
            *("Site 0", "M0", "c0", "", {"T1": "heat", "t1": None}, 3, 0),
        ),
        TenantProfile(
            *(
                "PIPE",
                SEGMENTS[0],
                [".csv", ".xlsx"],
                ",",
                "context",
                ["timestamp"],
                False,
            ),
            *("New site", "New machine", None, "AUTO", {}, None, 50),
        ),
        TenantProfile(
            *("GRID", SEGMENTS[1], all_extensions, ",", "prefix", ["timestamp"], True),
            *(None, None, None, "MEASURE", {"FREQ": "frequency"}, 10, None),
        ),
        TenantProfile("YARD", SEGMENTS[1], tag_mode="prefix", first_column_time=False),
    ]


def _make_catalog(rnd: Random) -> dict[str, list[dict]]:
    def make_code() -> str | None:
        return rnd.choice(
            [None, f"c{rnd.randrange(14)}", f"c{rnd.randrange(14)}", "M1"]
        )

    tag_keys = rnd.sample(
        [(segment, name) for segment in SEGMENTS for name in TAG_NAMES], 7
    )
    return {
        "industries": [{"industry_id": 2, "name": "Water"}],
        "assets": [
            {
                "asset_id": asset_id,
                "segment": rnd.choice(SEGMENTS),
                "name": f"Site {rnd.randrange(3)}",
                "industry_id": rnd.choice([2, 7, None]),
                "state": rnd.choice(["ACTIVE", None]),
            }
            for asset_id in range(1, 6)
        ],
        "equipment": [
            {
                "equipment_id": equipment_id,
                "segment": rnd.choice(SEGMENTS),
                "name": f"M{rnd.randrange(6)}",
                "code": make_code(),
                "asset_id": rnd.choice([1, 1, 2, 77, None]),
            }
            for equipment_id in range(1, 11)
        ],
        "sensor_tags": [
            {"tag_id": tag_id, "segment": segment, "name": name}
            | {"signal_label": label, "equipment_id": equipment_id}
            for tag_id, (segment, name), label, equipment_id in zip(
                [1, 2, 3, 4, 5, 6, LARGE_ID],
                tag_keys,
                [*LABELS, rnd.choice(LABELS), rnd.choice(LABELS)],
                [1, 1, 1, 1, 1, 1, rnd.choice([2, 88, None])],
            )
        ],
        "context_rules": [
            {
                "rule_id": i * 3 - 20,
                "tenant": rnd.choice(["SEA", "GRID", "PIPE", "NOBODY"]),
                "pattern": rnd.choice(
                    ["U1", "U2", "U3", "P.A", "P.AB", "P.B.x.FREQ!", "T"]
                ),
                "asset_name": f"Site {rnd.randrange(6)}",
                "equipment_name": f"M{rnd.randrange(16)}",
                "equipment_code": make_code(),
            }
            for i in range(60)
        ],
    }


def _make_timestamp(rnd: Random) -> datetime:
    return START + timedelta(
        seconds=rnd.choice([0, 30, 30, 30, 900, 86_400]) * rnd.randrange(40)
    )


def _make_time_text(rnd: Random) -> str | None:
    return (
        rnd.choice(EDGE_CASE_TIMES)
        if rnd.random() < 0.2
        else _make_timestamp(rnd).isoformat()
    )


def _make_value_texts(rnd: Random, count: int) -> list[str | None]:
    texts = []
    while len(texts) < count:
        value_text = rnd.choice(
            ["7", "900", f"{rnd.gauss(8, 1):.1f}", f"{rnd.gauss(8, 3):.2f}"]
        )
        repeated_values = [value_text] * rnd.choice([1, 1, 1, 1, 1, 1, 4, 9, 23])
        texts += (
            [rnd.choice(EDGE_CASE_VALUES)] if rnd.random() < 0.25 else repeated_values
        )
    return texts[:count]


def _stored(rnd: Random) -> list[dict]:
    edge_values = [float("nan"), float("inf"), float("-inf"), 0.0, -0.0, -3.5, 900.0]
    out_of_range_timestamps = [datetime(1969, 12, 31, 23, 50), datetime(2030, 1, 1)]
    rows = []
    for i in range(500):
        tag_id = rnd.choice(TAG_IDS)
        base_value = 7.0 if tag_id == 2 else round(rnd.gauss(8, 1), 1)
        ts = _make_timestamp(rnd) + timedelta(microseconds=rnd.choice([0] * 9 + [1]))
        rows.append(
            {
                "reading_id": i * 10**9 - 5,
                "ts": rnd.choice([ts] * 40 + out_of_range_timestamps),
                "value": rnd.choice(edge_values) if rnd.random() < 0.12 else base_value,
                "asset_id": rnd.choice([1, 1, 2, None]),
                "equipment_id": rnd.choice([1, 1, 2, None]),
                "tag_id": tag_id,
                "quality": rnd.choice(
                    ["saudavel"] * 6 + ["spike", "", None, ' a,"b"\nc']
                ),
            }
        )
    return rows


def _make_staged_rows(rnd: Random) -> list[dict]:
    rows = []
    for i, batch_size in enumerate(
        rnd.sample([1, 3, 4, 9, 20, 40, 40, 60, 80, 300], 10)
    ):
        job = {
            "job_id": f"job/{i // 2}%",
            "tenant": rnd.choice(["SEA", "grid", "NOBODY"]),
        }
        tag_ids = [1] * 30 + [None, 2] if batch_size > 100 else rnd.sample(TAG_IDS, 2)
        received_at = _make_timestamp(rnd) + timedelta(microseconds=250)
        for row_index, value_text in enumerate(_make_value_texts(rnd, batch_size)):
            rows.append(
                {
                    "batch_id": i * 10**12 - 7,
                    "row_seq": row_index * 1_000_003,
                    **(job if rnd.random() < 0.97 else {**job, "tenant": "PIPE"}),
                    "file_name": f"file {rnd.randrange(3)}.csv",
                    "received_at": received_at,
                    "ts_text": _make_time_text(rnd),
                    "value_text": value_text,
                    "asset_id": rnd.choice([1] * 12 + [None, 404]),
                    "equipment_id": rnd.choice([1, 2] * 6 + [None, 404]),
                    "tag_id": rnd.choice(tag_ids),
                }
            )
    return rows + _make_duplicate_timestamp_batch()


def _make_duplicate_timestamp_batch() -> list[dict]:
    """Build healthy rows with duplicate timestamps in mixed formats, some with an unknown asset."""
    ts_formats = ["2025-01-0{}", "1/{}/2025", "2025-01-0{}T00:00Z"]
    day_asset_pairs = [(1, 404), (1, 404), (1, 404), (2, 404), (2, 1), (2, 1)]
    job = {
        "job_id": "respelled",
        "tenant": "SEA",
        "file_name": "a.csv",
        "received_at": START,
    }
    return [
        {
            "batch_id": LARGE_ID,
            "row_seq": i,
            **job,
            "ts_text": ts_formats[i % 3].format(day),
        }
        | {"value_text": str(i), "asset_id": asset_id, "equipment_id": 1, "tag_id": 1}
        for i, (day, asset_id) in enumerate(day_asset_pairs)
    ]


def _make_csv_text(
    rnd: Random, header: list[str], delimiter: str, clean: bool = False
) -> str:
    n_rows = rnd.choice([0, 1, 6, 14, 30])
    invalid_ids = [] if clean else ["404", "-1", "1.5", "x", None, str(2**63)]

    def make_column(name: str) -> list:
        pools = {
            "tag": [*TAG_NAMES, None],
            "tagName": [*rnd.sample(TAG_NAMES, 2), None],
            "equipment_name": ALIASES,
            "signal_label": ["own", None],
            "quality": ["saudavel", "spike", None],
        }
        if name in ("timestamp", "ts", "when"):
            return [_make_time_text(rnd) for _ in range(n_rows)]
        if name.endswith("_id"):
            return rnd.choices(["1", "1.0", "001", "2"] * 10 + invalid_ids, k=n_rows)
        if name in pools or clean:
            return rnd.choices(pools.get(name, ["1.5", "0", "2e1", None]), k=n_rows)
        return _make_value_texts(rnd, n_rows)

    buffer = io.StringIO()
    newline = rnd.choice(["\n", "\r\n", "\r"])
    quoting = rnd.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, delimiter=delimiter, lineterminator=newline, quoting=quoting
    )
    buffer.write(rnd.choice([""] * 8 + ["\ufeff", newline if delimiter == "," else ""]))
    writer.writerow(header)
    for row in zip(*map(make_column, header)):
        writer.writerow(rnd.choice([row] * 20 + [row[:-1], (*row, "9"), ()]))
    return buffer.getvalue()


def _make_header(rnd: Random, required: list[str], optional: list[str]) -> list[str]:
    names = [name for name in required if rnd.random() < 0.93]
    names += rnd.choices(optional, k=rnd.randrange(not names, 4))
    return names if rnd.random() < 0.6 else rnd.sample(names, len(names))


_RESOLVED_COLUMNS = ["timestamp", "value", "asset_id", "equipment_id", "tag_id"]
_SINGLE_TAG_COLUMNS = ["timestamp", "value", "tagName", "equipment_name"]


def _make_csv_file(rnd: Random) -> bytes:
    required, optional = rnd.choice(
        [
            (_RESOLVED_COLUMNS, ["signal_label", "value"]),
            (_SINGLE_TAG_COLUMNS, ["tagName"]),
            (["timestamp", "tag", "value"], ["tag"]),
            ([rnd.choice(["timestamp", "ts", "when"]), "P.A.VOLT"], TAG_NAMES),
        ]
    )
    return _make_csv_text(
        rnd, _make_header(rnd, required, optional), rnd.choice(",;")
    ).encode()


def _make_logger_file(rnd: Random) -> bytes:
    preamble = [
        "Logger nº 4",
        "Equipment : U1",
        "Unit: bay: U2 \t",
        "Unit",
        " \t",
        "Reg;Data;hora",
    ]
    measures = rnd.choice(["Pr", "Tp;PR", " tp ;;", ";Pr;Pr", "Fl"])
    lines = [
        *rnd.sample(preamble, 3),
        f"Reg;Data; Hora;{measures}",
        rnd.choice(["", ";;;°C"]),
    ]
    for i, value in enumerate(_make_value_texts(rnd, rnd.choice([0, 2, 25, 25, 40]))):
        ts = _make_timestamp(rnd)
        dates = [f"{ts:%d/%m/%Y}"] * 9 + [f"{ts.day}/{ts.month}/{ts:%y}"]
        times = [f"{ts:%H:%M:%S}"] * 9 + ["0:05", "1:02:03.9", "24:00", "", "1:00Z"]
        date = rnd.choice([*dates, "31/2/2024", "1/3/024"])
        key = rnd.choice([i] * 9 + [" A-1", "a1", ""])
        lines.append(
            f"{key};{date};{rnd.choice(times)};{value};{value}" if value else f"{key};"
        )
    return (
        rnd.choice(["\n", "\r\n", "\r"])
        .join([*lines, "fim"])
        .encode("latin-1", "replace")
    )


def _make_workbook_file(rnd: Random) -> bytes:
    edge_cells = [
        *(None, 1e300, "", 0, RawCell("e", "<v>#N/A</v>"), RawCell("b", "<v>1</v>")),
        RawCell("n", "<f>A1*2</f><v>45352.25</v>"),
        RawCell("str", "<f>B1</f><v>8.5</v>"),
        RawCell("inlineStr", "<is><r><t>T</t></r><r><t>1</t></r></is>"),
    ]
    header = _make_header(rnd, _SINGLE_TAG_COLUMNS, ["value", "note"])
    date1904 = rnd.random() < 0.3
    epoch = datetime(1904, 1, 1) if date1904 else datetime(1899, 12, 30)
    rows = [header]
    for value in _make_value_texts(rnd, rnd.choice([0, 3, 20])):
        serial = (_make_timestamp(rnd) - epoch) / timedelta(days=1) - rnd.choice(
            [0, 1e-9, 1e-7]
        )
        row = {
            "timestamp": rnd.choice([serial, serial, _make_time_text(rnd)]),
            "value": rnd.choice([value, 7, 7.5]),
            "tagName": rnd.choice(TAG_NAMES),
            "equipment_name": rnd.choice(ALIASES),
        }
        rows.append(
            [
                rnd.choice(edge_cells) if rnd.random() < 0.1 else row.get(n)
                for n in header
            ]
        )
    return workbook(rows, date1904, shared=rnd.random() < 0.5)


def _make_uploads(rnd: Random) -> list[dict]:
    factories = [(".csv", _make_csv_file)] * 4 + [
        (".TXT", _make_logger_file),
        (".xlsx", _make_workbook_file),
    ]
    rows = []
    for i in range(140):
        extension, factory = factories[i % len(factories)]
        content = factory(rnd)
        truncated = content[:200] if factory is _make_workbook_file else b"x"
        corrupt_contents = [None, b"", b"\n\n", b"\xff\xfea\x00", truncated]
        stem = rnd.choice(
            ["a"] * 6 + ["temp/a", "_flow.temp", ".Flow", "", "a.csv/", "a\nb"]
        )
        row = {
            "tenant": rnd.choice(TENANT_NAMES),
            "file_name": stem
            + rnd.choice([extension] * 20 + [".pdf", extension + " ", "."]),
            "size_bytes": rnd.choice(
                [len(content)] * 20 + [200 * 2**20, 200 * 2**20 + 1]
            ),
            "content": rnd.choice([content] * 40 + corrupt_contents),
        }
        upload = rnd.choice(rows[:6]) if rows and rnd.random() < 0.2 else row
        job = {
            "upload_id": LARGE_ID + i,
            "job_id": f"j{i}",
            "submitted_at": _make_timestamp(rnd),
        }
        rows.append(upload | job)
    return rows


def _make_load_requests(rnd: Random) -> list[dict]:
    rows = []
    for i in range(40):
        header = _make_header(rnd, _RESOLVED_COLUMNS, ["quality", "signal_label"])
        body = _make_csv_text(rnd, header, ",", clean=rnd.random() < 0.8)
        rows.append(
            {
                "request_id": i**3,
                "received_at": START,
                "tenant": rnd.choice(TENANT_NAMES),
                "file_name": f"part{i}.csv",
                "body": rnd.choice(
                    [body] * 20 + [None, "", "\r\n", "timestamp;value\n1;2"]
                ),
            }
        )
    return rows


def _make_job_events(rnd: Random) -> list[dict]:
    statuses = ["PENDING", "PENDING", "RUNNING", "DONE", "FAILED", "FAILED", "?"]
    reasons = [
        "12 rows: bad",
        "0012 rows",
        "1234567890123 rows",
        "7",
        "a: b: c",
        ": x",
        "",
        None,
    ]

    def make_error() -> dict | None:
        entry = {"stage": rnd.choice(["parse", None]), "reason": rnd.choice(reasons)}
        return rnd.choice([entry] * 5 + [None])

    def make_outcome() -> dict:
        errors = [make_error() for _ in range(rnd.randrange(4))]
        return {
            "records_processed": rnd.choice([0, 5, 1000, None]),
            "batches_loaded": rnd.choice([0, 1, None]),
            "errors": rnd.choice([errors, errors, None]),
            "duration_seconds": rnd.choice(
                [0.0, 1.5, 4.0, -1.0, float("inf"), float("nan"), None]
            ),
        }

    rows = [
        {
            "event_id": event_id,
            "job_id": rnd.choice(["j0", f"j{rnd.randrange(60)}", rnd.choice("ÿ😀Zｚ")]),
            "event_at": _make_timestamp(rnd)
            + timedelta(microseconds=rnd.choice([0, 0, 7])),
            "status": rnd.choice(statuses),
            "tenant": rnd.choice(["SEA", "SEA", "sea", None]),
            "file_name": rnd.choice(["a.csv", None]),
            "outcome": rnd.choice([make_outcome(), None]),
        }
        for event_id in range(500)
    ]
    return rows + rnd.choices(rows, k=40)


def _make_messages(rnd: Random) -> list[dict]:
    fuzz_values = [None, 1.0, "5", 5, True, ["x"], {"a": 1}, 2**63, 1e2]
    rows = []
    for i in range(420):
        is_notice = rnd.random() < 0.6
        body = {
            "job_id": rnd.choice(
                ["j0", f"j{rnd.randrange(160)}", f"j{rnd.randrange(160)}"]
            ),
            "tenant": rnd.choice(["SEA", "GRID", "PIPE", "sea", ""]),
            "filename": 'é "x"\n😀.csv',
        }
        if is_notice or rnd.random() < 0.2:
            body["file_path"] = "/in/a.csv"
        if not is_notice or rnd.random() < 0.2:
            body |= {
                name: rnd.choice([0, 3, 10, 100, -1, 2**50]) for name in EVENT_COUNTS
            }
        if rnd.random() < 0.15:
            body[rnd.choice([*body, "extra", "JOB_ID"])] = rnd.choice(fuzz_values)
        payload = json.dumps(
            body, ensure_ascii=rnd.random() < 0.5, indent=rnd.choice([None, 1])
        )
        malformed = [
            None,
            "",
            "null",
            payload[:-1],
            f"[{payload}]",
            f"{payload} x",
            f"{payload}}}",
            repr(body),
        ]
        queue = "upload.sea" if is_notice else "quality.events"
        rows.append(
            {
                "message_id": i - 5,
                "published_at": _make_timestamp(rnd),
                "queue_name": rnd.choice([queue] * 30 + ["upload", "quality.events2"]),
                "body": rnd.choice([payload] * 60 + [f" {payload}\n"] + malformed),
            }
        )
    return rows + rnd.choices(rows, k=40)
