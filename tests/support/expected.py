"""Expected results from the pure-Python reference models, for queries that SQL cannot express."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

from tests.support import text_model as text
from tests.support.service_model import (
    ID_NAMES,
    File,
    Reading,
    Service,
    group_by_key,
    flag_spikes,
    median_and_mad,
)

EXPECTED: dict[str, Callable[[Service], list[dict]]] = {}
# Columns holding generated surrogate keys, whose exact values are unspecified.
GENERATED_ID = {
    "upsert_assets": "asset_id",
    "upsert_equipment": "equipment_id",
    "register_tags": "tag_id",
}

_PREFIXED_LAYOUTS = ("prefixed_long", "prefixed_wide")
_TAG_COLUMNS = "tag_name stored_tag_id equipment_name"


def register_expected(columns: str) -> Callable:
    """Register a generator of tuples as the expected result for the query of the same name."""

    def register(generate_rows: Callable[[Service], Iterator[tuple]]) -> Callable:
        EXPECTED[generate_rows.__name__] = lambda service: [
            dict(zip(columns.split(), row, strict=True))
            for row in generate_rows(service)
        ]
        return generate_rows

    return register


def _iter_grid_cells(files: list[File]) -> Iterator[tuple]:
    for file in files:
        for line_no, line in file.grid.lines.items():
            for col_no, (name, cell) in enumerate(zip(file.grid.header, line), 1):
                yield file.id, line_no, col_no, name, cell


@register_expected("upload_id line_no col_no column_name cell")
def csv_scan(service: Service):
    return _iter_grid_cells(
        service.of_layout("resolved", "single_tag", "wide", *_PREFIXED_LAYOUTS)
    )


@register_expected("upload_id line_no col_no column_name cell")
def logger_txt_scan(service: Service):
    return _iter_grid_cells(service.of_layout("logger"))


@register_expected("upload_id row_no col_no text_value number_value date1904")
def xlsx_scan(service: Service):
    for file in service.of_layout("xlsx"):
        cells, date1904 = text.read_workbook(file.upload["content"]) or ({}, None)
        for position, value in cells.items():
            typed_values = (value, None) if isinstance(value, str) else (None, value)
            yield file.id, *position, *typed_values, date1904


@register_expected("upload_id layout time_col n_columns")
def layout_detect(service: Service):
    for file in service.files:
        has_n_columns = file.grid and file.layout != "logger"
        yield file.id, file.layout, file.time_col, (
            len(file.grid.header) if has_n_columns else None
        )


@register_expected("upload_id layout tag_name equipment_alias")
def file_identity(service: Service):
    for file in service.of_layout("single_tag", "xlsx", "logger"):
        yield file.id, file.layout, file.tag_name, file.alias


@register_expected("upload_id line_no col_no tag_name time_text value_text")
def unpivot_tags(service: Service):
    return ((file.id, *cell) for file in service.files for cell in file.cells)


@register_expected(
    "upload_id n_cells n_bad_time n_missing n_zero n_unplaced n_kept n_long_lines"
)
def conversion_losses(service: Service):
    for file in filter(lambda file: file.cells, service.files):
        outcome_counts = Counter(
            [
                text.parse_time(time_text) is None,
                value_text is None,
                text.parse_number(value_text, file.profile["decimal_mark"]) == 0,
                not service.is_placed(file, name),
                True,
            ].index(True)
            for _, _, name, time_text, value_text in file.cells
        )
        yield file.id, len(file.cells), *(
            outcome_counts[i] for i in range(5)
        ), file.grid.n_long_lines


@register_expected(
    "upload_id rule_id asset_name equipment_name equipment_code stored_equipment_id stored_asset_id"
)
def resolve_context(service: Service):
    for file in service.of_layout("single_tag", "wide", "xlsx", "logger"):
        rule = service.placement(file)
        name, code = _get_name_and_code(rule)
        existing = (
            _find_matching_equipment(
                service.equipment, file.profile["segment"], name, code
            )
            or {}
        )
        existing_ids = existing.get("equipment_id"), existing.get("asset_id")
        yield file.id, rule["rule_id"], rule["asset_name"], name, code, *existing_ids


def _get_name_and_code(rule: dict) -> tuple[str, str]:
    name = rule["equipment_name"]
    code = rule["equipment_code"]
    return name, name if code is None else code


def _find_matching_equipment(
    equipment: dict[int, dict], segment: str, name: str, code: str
) -> dict | None:
    for _, row in sorted(equipment.items()):
        code_matches = code is not None and row["code"] == code
        if row["segment"] == segment and (row["name"] == name or code_matches):
            return row
    return None


def _find_unregistered_tags(
    service: Service, files: list[File]
) -> list[tuple[File, str]]:
    return [
        (f, name)
        for f in files
        for name in f.claims
        if service.stored_id(f, name) is None
    ]


@register_expected("tenant tag_name rule_id asset_name equipment_name signal_label")
def resolve_prefix(service: Service):
    rows = set()
    for file, name in _find_unregistered_tags(
        service, service.of_layout(*_PREFIXED_LAYOUTS)
    ):
        rule = service.placement(file, name) or {}
        rule_fields = [
            rule.get(key) for key in ("rule_id", "asset_name", "equipment_name")
        ]
        rows.add(
            (
                file.profile["tenant"],
                name,
                *rule_fields,
                service.signal_label(file, name),
            )
        )
    return rows


@register_expected("segment tag_name first_upload_id n_uploads n_tenants")
def unknown_tags(service: Service):
    refs_by_tag = group_by_key(
        _find_unregistered_tags(service, service.files),
        lambda ref: (ref[0].profile["segment"], ref[1]),
    )
    for key, refs in refs_by_tag.items():
        tenants = {file.profile["tenant"] for file, _ in refs}
        yield *key, refs[0][0].id, len(refs), len(tenants)


@register_expected(
    "segment tag_name first_upload_id n_uploads n_tenants"
    " suggested_tag_id suggested_name n_lookalikes"
)
def suspected_tag_typos(service: Service):
    def normalise_name(name: str) -> str:
        return "".join(filter(str.isalnum, name.lower()))

    tags = [tag for _, tag in sorted(service.tags.items())]
    tags_by_key = group_by_key(
        tags, lambda tag: (tag["segment"], normalise_name(tag["name"]))
    )
    for row in unknown_tags(service):
        if matches := tags_by_key.get((row[0], normalise_name(row[1]))):
            yield *row, matches[0]["tag_id"], matches[0]["name"], len(matches)


@register_expected(
    "segment name upload_id description signal_label tag_type unit equipment_name"
)
def register_tags(service: Service):
    registered = {}
    for file, name in _find_unregistered_tags(service, service.files):
        if rule := service.placement(file, name):
            label = service.signal_label(file, name)
            tag_type = file.profile["new_tag_type"]
            tag = file.id, name, label, tag_type, "", rule["equipment_name"]
            registered.setdefault((file.profile["segment"], name), tag)
    return (key + tag for key, tag in registered.items())


def _get_known_tenant_rules(service: Service) -> list[tuple[str, dict]]:
    profiles = service.profiles
    return [
        (profiles[r["tenant"]]["segment"], r)
        for r in service.rules
        if r["tenant"] in profiles
    ]


@register_expected("segment name stored_id industry_id state")
def upsert_assets(service: Service):
    asset_keys = {
        (segment, rule["asset_name"])
        for segment, rule in _get_known_tenant_rules(service)
    }
    asset_keys |= {
        (p["segment"], p["default_asset"]) for p in service.profiles.values()
    }
    existing = {}
    for asset_id, asset in sorted(service.assets.items()):
        attributes = asset_id, asset["industry_id"], asset["state"]
        existing.setdefault((asset["segment"], asset["name"]), attributes)
    return (
        key + existing.get(key, (None, 1, "ACTIVE"))
        for key in asset_keys
        if key[1] is not None
    )


@register_expected("rule_id action stored_id creator_rule_id name code asset_name")
def upsert_equipment(service: Service):
    created = {}
    for segment, rule in _get_known_tenant_rules(service):
        name, code = _get_name_and_code(rule)
        if row := _find_matching_equipment(service.equipment, segment, name, code):
            outcome = "stored", row["equipment_id"], None
            asset_name = service.assets.get(row["asset_id"], {}).get("name")
        elif row := _find_matching_equipment(created, segment, name, code):
            outcome = ("reused", None, row["rule_id"])
            asset_name = row["asset_name"]
        else:
            row = {**rule, "segment": segment, "name": name, "code": code}
            created[rule["rule_id"]] = row
            outcome = ("created", None, row["rule_id"])
            asset_name = row["asset_name"]
        yield rule["rule_id"], *outcome, row["name"], row["code"], asset_name


def _iter_labelled_readings(service: Service, *layouts: str):
    files = service.label(service.of_layout(*layouts))
    return ((file, reading) for file in files for reading in file.readings)


def _iter_context_rows(service: Service, layout: str):
    for file, r in _iter_labelled_readings(service, layout):
        position = (r.line_no, r.col_no) if layout == "wide" else (r.line_no,)
        equipment_name = service.placement(file)["equipment_name"]
        tag_fields = r.tag_name, service.stored_id(file, r.tag_name), equipment_name
        yield file.id, *position, *tag_fields, r.ts, r.value, r.quality


@register_expected(f"upload_id line_no {_TAG_COLUMNS} ts value quality")
def ingest_single_tag_csv(service: Service):
    return _iter_context_rows(service, "single_tag")


@register_expected(f"upload_id line_no col_no {_TAG_COLUMNS} ts value quality")
def ingest_wide_csv(service: Service):
    return _iter_context_rows(service, "wide")


@register_expected(f"upload_id row_no {_TAG_COLUMNS} ts value quality")
def ingest_xlsx(service: Service):
    return _iter_context_rows(service, "xlsx")


@register_expected(f"upload_id line_no {_TAG_COLUMNS} ts value quality")
def ingest_logger_txt(service: Service):
    return _iter_context_rows(service, "logger")


@register_expected(
    f"upload_id line_no col_no {_TAG_COLUMNS} asset_name ts value quality"
)
def ingest_prefixed_csv(service: Service):
    for file, r in _iter_labelled_readings(service, *_PREFIXED_LAYOUTS):
        tag_id = service.stored_id(file, r.tag_name)
        if tag_id is None:
            rule = service.placement(file, r.tag_name)
            context = rule["equipment_name"], rule["asset_name"]
        else:
            equipment = service.equipment.get(service.tags[tag_id]["equipment_id"], {})
            context = equipment.get("name"), service.assets.get(
                equipment.get("asset_id"), {}
            ).get("name")
        yield file.id, r.line_no, r.col_no, r.tag_name, tag_id, *context, r.ts, r.value, r.quality


@register_expected(
    "upload_id line_no ts value asset_id equipment_id tag_id signal_label quality"
)
def ingest_resolved_csv(service: Service):
    for file, r in _iter_labelled_readings(service, "resolved"):
        label = service.tags.get(r.sensor, {}).get("signal_label")
        if "signal_label" in file.grid.header:
            label = file.grid.cell(r.line_no, "signal_label")
        yield file.id, r.line_no, r.ts, r.value, *r.ids, label, r.quality


def _compute_job_result(file: File) -> tuple[int, int, int, str]:
    n_loaded = sum(r.loaded for r in file.readings)
    n_batches = sum(any(r.loaded for r in batch) for batch in file.batches())
    is_done = not file.failed and n_loaded == len(file.readings)
    return len(file.readings), n_loaded, n_batches, "DONE" if is_done else "FAILED"


@register_expected(
    "upload_id job_id tenant layout parse_failed"
    " records_processed records_loaded batches_loaded status"
)
def ingest_uploads(service: Service):
    for file in service.label(service.files):
        job_fields = file.id, file.upload["job_id"], file.upload["tenant"]
        yield *job_fields, file.layout, file.failed, *_compute_job_result(file)


def get_time_and_value_bounds(readings: list) -> tuple:
    """Return the min and max timestamp, followed by the min and max non-null value."""
    times = [r.ts for r in readings]
    values = [r.value for r in readings if r.value is not None]
    return min(times), max(times), min(values, default=None), max(values, default=None)


def summarise_by_sensor(
    service: Service, tenant: str, transform: Callable
) -> list[dict]:
    """Apply ``transform(tag_name, value)`` to a tenant's values and summarise the ingestion."""

    def get_tag_name(r: Reading) -> str | None:
        return (
            service.tags.get(r.sensor, {}).get("name")
            if r.tag_name is None
            else r.tag_name
        )

    for r in (
        r for f in service.files if f.upload["tenant"] == tenant for r in f.readings
    ):
        r.value = None if r.value is None else transform(get_tag_name(r) or "", r.value)
    columns = "upload_id tag_name quality tenant n_rows n_loaded first_ts last_ts"
    rows = (
        (
            f.id,
            *key,
            f.upload["tenant"],
            len(group),
            sum(r.loaded for r in group),
            *get_time_and_value_bounds(group),
        )
        for f in service.label(service.files)
        for key, group in group_by_key(
            f.readings, lambda r: (get_tag_name(r), r.quality)
        ).items()
    )
    return [
        dict(zip([*columns.split(), "min_value", "max_value"], row)) for row in rows
    ]


@register_expected(
    "segment tag_name month n_readings n_uploads first_ts last_ts min_value max_value"
)
def stream_ingest(service: Service):
    def get_group_key(pair: tuple) -> tuple:
        file, r = pair
        name = service.tags[r.sensor]["name"] if r.tag_name is None else r.tag_name
        return file.profile["segment"], name, f"{r.ts:%Y-%m}"

    loaded = [
        (f, r) for f in service.label(service.files) for r in f.readings if r.loaded
    ]
    for key, pairs in group_by_key(loaded, get_group_key).items():
        yield *key, len(pairs), len(
            {f.id for f, _ in pairs}
        ), *get_time_and_value_bounds([r for _, r in pairs])


@register_expected(
    "job_id message_id upload_id problem records_processed records_loaded status"
)
def stream_upload_worker(service: Service):
    first_message_ids = {}
    for message in sorted(
        service.tables["queue_messages"], key=lambda m: m["message_id"]
    ):
        body = text.parse_json_object(message["body"])
        is_complete = all(
            isinstance(body.get(n), str) for n in ("job_id", "tenant", "file_path")
        )
        if is_complete and message["queue_name"].startswith("upload."):
            first_message_ids.setdefault(body["job_id"], message["message_id"])
    uploads_by_job = group_by_key(
        service.tables["uploads"], lambda upload: upload["job_id"]
    )
    upload_ids = {
        job_id: min(row["upload_id"] for row in rows)
        for job_id, rows in uploads_by_job.items()
    }
    files = {
        f.upload["job_id"]: f
        for f in service.files
        if f.id == upload_ids[f.upload["job_id"]]
    }
    service.label([files[job_id] for job_id in first_message_ids if job_id in files])
    for job_id, message_id in first_message_ids.items():
        if job_id in files:
            n_processed, n_loaded, _, status = _compute_job_result(files[job_id])
            outcome = (
                "parse" if files[job_id].failed else None,
                n_processed,
                n_loaded,
                status,
            )
        else:
            outcome = "refused" if job_id in upload_ids else "missing", 0, 0, "FAILED"
        yield job_id, message_id, upload_ids.get(job_id), *outcome


def _iter_chunks(service: Service) -> Iterator[tuple[dict, text.Grid | None]]:
    for request in sorted(
        service.tables["load_requests"], key=lambda r: r["request_id"]
    ):
        yield request, text.read_csv((request["body"] or "").encode(), ",")


@register_expected("request_id column_name file_name stage reason")
def check_required_columns(service: Service):
    for request, grid in _iter_chunks(service):
        for name in {"timestamp", "tag_id", "value"} - set(grid.header if grid else ()):
            reason = f"Required column missing: '{name}'"
            yield request["request_id"], name, request["file_name"], "validate", reason


def _iter_load_results(
    service: Service,
) -> Iterator[tuple[int, str | None, str, list[tuple], int]]:
    for request, grid in _iter_chunks(service):
        segment = service.profiles.get((request["tenant"] or "").upper(), {}).get(
            "segment"
        )
        rows = []
        for line_no in grid.lines if grid else ():
            ts = text.parse_time(grid.cell(line_no, "timestamp"))
            if ts and None not in (
                grid.cell(line_no, "value"),
                grid.cell(line_no, "tag_id"),
            ):
                ids = tuple(
                    text.parse_id(grid.cell(line_no, name)) for name in ID_NAMES
                )
                quality = (
                    grid.cell(line_no, "quality")
                    if "quality" in grid.header
                    else "saudavel"
                )
                rows.append(
                    (ts, text.parse_number(grid.cell(line_no, "value")), ids, quality)
                )
        if segment is None or grid is None:
            status = "unknown_tenant" if segment is None else "invalid"
        elif not {"timestamp", "value", *ID_NAMES} <= set(grid.header):
            status = "missing_columns"
        elif any(
            value is None or not service.ids_known(ids) for _, value, ids, _ in rows
        ):
            status = "failed"
        else:
            yield request["request_id"], segment, "loaded", rows, len(grid.lines) - len(
                rows
            )
            continue
        yield request["request_id"], segment, status, [], 0


@register_expected("request_id segment status n_loaded n_dropped n_healthy")
def load_readings(service: Service):
    for *request_fields, rows, n_dropped in _iter_load_results(service):
        yield *request_fields, len(rows), n_dropped, sum(
            row[3] == "saudavel" for row in rows
        )


@register_expected("request_id line_no column_name status cause cell")
def load_rejections(service: Service):
    catalog = dict(zip(ID_NAMES, (service.assets, service.equipment, service.tags)))

    def get_rejection_cause(name: str, cell: str | None) -> str | None:
        if name == "value":
            return "bad_value" if text.parse_number(cell) is None else None
        if text.parse_id(cell) is None:
            return "null_id" if cell is None else "malformed_id"
        return None if text.parse_id(cell) in catalog[name] else "unknown_id"

    for (_, grid), (request_id, _, status, *_) in zip(
        _iter_chunks(service), _iter_load_results(service)
    ):
        if status in ("unknown_tenant", "invalid"):
            yield request_id, None, None, status, status.replace(
                "invalid", "no_header"
            ), None
        elif status == "missing_columns":
            for name in {"timestamp", "value", *ID_NAMES} - set(grid.header):
                yield request_id, None, name, status, "missing_column", None
        for line_no in grid.lines if status == "failed" else ():
            cells = {name: grid.cell(line_no, name) for name in ("value", *ID_NAMES)}
            if (
                text.parse_time(grid.cell(line_no, "timestamp"))
                and cells["value"]
                and cells["tag_id"]
            ):
                checks = [
                    (name, status, get_rejection_cause(name, cell), cell)
                    for name, cell in cells.items()
                ]
                yield from (
                    (request_id, line_no, *check) for check in checks if check[2]
                )


@register_expected("tag_id ts value asset_id equipment_id quality request_id")
def resume_load(service: Service):
    existing_keys = {
        (row["tag_id"], row["ts"]) for row in service.tables["sensor_readings"]
    }
    for request_id, _, _, rows, _ in _iter_load_results(service):
        for ts, value, (asset_id, equipment_id, tag_id), quality in rows:
            if (tag_id, ts) not in existing_keys:
                existing_keys.add((tag_id, ts))
                yield tag_id, ts, value, asset_id, equipment_id, quality, request_id


@register_expected("batch_id tag_id n_rounds n_first n_removed n_kept median_value mad")
def iterative_spike_clipping(service: Service):
    staged = [
        row for row in service.tables["staged_readings"] if row["tag_id"] is not None
    ]
    for key, rows in group_by_key(
        staged, lambda row: (row["batch_id"], row["tag_id"])
    ).items():
        values, spike_counts = [
            text.parse_number(row["value_text"]) for row in rows
        ], []
        while any(spike_flags := flag_spikes(values)):
            spike_counts.append(sum(spike_flags))
            values = [
                value for value, is_spike in zip(values, spike_flags) if not is_spike
            ]
        n_kept = sum(value is not None for value in values)
        yield *key, len(spike_counts), sum(spike_counts[:1]), sum(
            spike_counts
        ), n_kept, *median_and_mad(values)
