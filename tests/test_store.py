"""Test store exports, rewrites and pagination on synthetic edge-case data."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from gaugeworks.catalog.merging import EquipmentMerge
from gaugeworks.plans.restore import load_chunk_files
from gaugeworks.snapshot import Snapshot
from gaugeworks.sources import tree
from gaugeworks.store import browse, corrections, exports, maintenance, tables
from tests.support import text_model
from tests.support.awkward import generate_edge_case_tables
from tests.support.crashes import Crash, crash_after_append
from tests.support.frames import assert_same_rows, records, tuples, write_snapshot

TABLES = generate_edge_case_tables(seed=3)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> Snapshot:
    return Snapshot(
        spark, str(write_snapshot(tmp_path_factory.mktemp("awkward"), TABLES))
    )


def test_chunk_export_is_lossless_with_one_file_per_chunk(
    spark, data, tmp_path, group_limit
):
    store_df = data.table("sensor_readings")
    export_dir = tmp_path / "chunks"
    exports.write_chunks(
        store_df, data.table("sensor_tags"), str(export_dir), rows_per_chunk=70
    )
    exported_df = exports.read_chunk_files(spark, str(export_dir)).withColumnRenamed(
        "timestamp", "ts"
    )
    assert repr(tuples(exported_df, *store_df.columns)) == repr(tuples(store_df))

    chunk_sizes = tuples(exported_df.groupBy("segment", "chunk_no").count())
    assert len(list(export_dir.glob("segment=*/chunk_no=*/*.csv"))) == len(chunk_sizes)
    for (segment, _, size), (next_segment, _, _) in zip(chunk_sizes, chunk_sizes[1:]):
        assert size == 70 or segment != next_segment


def test_monthly_export_has_canonical_header_and_all_timestamped_rows(
    spark, data, tmp_path
):
    export_dir = tmp_path / "months"
    exports.write_monthly_csv(
        data.table("staged_readings"), data.table("sensor_tags"), str(export_dir)
    )
    headers = {
        path.read_text().splitlines()[0]
        for path in export_dir.glob("job_id=*/month=*/*.csv")
    }
    assert headers == {"timestamp,value,asset_id,equipment_id,tag_id,signal_label"}
    expected = [
        {
            "job_id": row["job_id"],
            "timestamp": ts.isoformat(timespec="seconds"),
            "value": text_model.parse_number(row["value_text"]),
        }
        for row in TABLES["staged_readings"]
        if (ts := text_model.parse_time(row["ts_text"], apply_offset=False))
    ]
    assert_same_rows(
        exports.read_monthly_csv(spark, str(export_dir)).select(*expected[0]), expected
    )


def test_export_does_not_overwrite_existing_directory(data, tmp_path):
    (tmp_path / "keep.txt").write_text("mine")
    store_df = data.table("sensor_readings")
    tags_df = data.table("sensor_tags")
    with pytest.raises(AnalysisException, match="already exists"):
        exports.write_chunks(store_df, tags_df, str(tmp_path))
    assert (tmp_path / "keep.txt").exists()


def test_compaction_is_idempotent(data, tmp_path):
    first_df = maintenance.compact(
        data.table("sensor_readings"), str(tmp_path / "once")
    )
    second_df = maintenance.compact(first_df.drop("n_copies"), str(tmp_path / "twice"))
    assert_same_rows(second_df, records(first_df.withColumn("n_copies", F.lit(1))))
    assert (tmp_path / "once/month=2024-03").is_dir()


def test_relabelling_changes_only_labels_and_is_idempotent(spark, data, tmp_path):
    store_df = data.table("sensor_readings")
    first_path = str(tmp_path / "first")
    assert not maintenance.relabel(store_df, data.rules, first_path).isEmpty()
    relabelled_df = spark.read.parquet(first_path).select(*store_df.columns)
    assert_same_rows(relabelled_df.drop("quality"), records(store_df.drop("quality")))
    assert maintenance.relabel(
        relabelled_df, data.rules, str(tmp_path / "second")
    ).isEmpty()


def test_cursor_pagination_returns_each_reading_once(data):
    store_df = data.table("sensor_readings")
    index_df = (
        browse.build_page_index(store_df, page_size=40)
        .filter("tag_id = 1")
        .orderBy("page_no")
    )
    seen, cursor = [], None
    for page in records(index_df):
        rows = records(browse.read_page(store_df, 1, cursor, page_size=40))
        assert (len(rows), rows[0]["reading_id"]) == (
            page["n_rows"],
            page["first_reading_id"],
        )
        seen += [(row["ts"], row["reading_id"]) for row in rows]
        cursor = (page["last_ts"], page["last_reading_id"])
    assert seen[::-1] == tuples(store_df.filter("tag_id = 1"), "ts", "reading_id")


def test_restore_is_idempotent_and_records_failure_causes(data, tmp_path):
    store_df = data.table("sensor_readings")
    export_dir = tmp_path / "chunks"
    exports.write_chunks(
        store_df, data.table("sensor_tags"), str(export_dir), rows_per_chunk=100
    )
    header = "tag_id,value,timestamp,reading_id,asset_id,equipment_id\n"
    invalid_files = {
        "a": "reading_id,value\n1,2",
        "b": f"{header}1,2,2024-01-01,8,,\n1,x,2024-01-01,9,,",
    }
    for name, text in invalid_files.items():
        (export_dir / f"segment=sea/chunk_no=1/{name}.csv").write_text(text)
    (export_dir / "stray.csv").write_text(header)
    target = data.empty_warehouse().inheriting(
        {t: data.table(t.name) for t in tables.CATALOG}
    )
    with crash_after_append(tables.READINGS), pytest.raises(Crash):
        load_chunk_files(str(export_dir), target)
    for _ in range(2):
        load_chunk_files(str(export_dir), target)

    expected_df = store_df.filter("tag_id != 999").withColumn(
        "quality", F.expr("nullif(quality, '')")
    )
    assert repr(tuples(target.read(tables.READINGS), *store_df.columns)) == repr(
        tuples(expected_df)
    )
    files_df = target.read(tables.CHUNK_FILES)
    assert tuples(files_df.agg(F.sum("n_loaded"))) == [(expected_df.count(),)]
    assert tuples(files_df.filter("status = 'failed'"), "cause") == [
        ("malformed: value",),
        ("missing_column: timestamp",),
        ("no_segment",),
        ("unknown_id: tag_id 999",),
    ]


def test_second_restore_opens_only_changed_and_failed_files(
    data, tmp_path, monkeypatch
):
    target = data.empty_warehouse().inheriting(
        {t: data.table(t.name) for t in tables.CATALOG}
    )
    segment_dir = tmp_path / "segment=sea"
    opened_files = []
    original_with_bytes = tree.with_bytes
    segment_dir.mkdir()

    def write_chunk(name: str, *lines: str) -> None:
        header = "reading_id,timestamp,value,tag_id,asset_id,equipment_id"
        (segment_dir / name).write_text("\n".join([header, *lines]))

    def with_bytes_spy(files_df, folder):
        opened_files[:] = [name[-1] for (name,) in tuples(files_df, "name")]
        return original_with_bytes(files_df, folder)

    def restore() -> list[tuple]:
        results = tuples(load_chunk_files(str(tmp_path), target), "file", "status")
        return [(file[-1], status) for file, status in results]

    monkeypatch.setattr(tree, "with_bytes", with_bytes_spy)
    for reading_id, name in enumerate("abc"):
        write_chunk(name, f"{reading_id},2024-01-01,2,1,,")
    write_chunk("d", "3,2024-01-01,junk,1,,")
    assert restore() == [
        ("a", "loaded"),
        ("b", "loaded"),
        ("c", "loaded"),
        ("d", "failed"),
    ]

    os.utime(segment_dir / "b", (1, 1))
    write_chunk("c", "2,2024-01-01,2,1,,", "4,2024-01-02,2,1,,")
    assert restore() == [("c", "loaded"), ("d", "failed")] and opened_files == [
        "b",
        "c",
        "d",
    ]
    assert tuples(target.read(tables.READINGS), "reading_id") == [
        (0,),
        (1,),
        (2,),
        (4,),
    ]


def test_corrections_are_audited_and_idempotent(data, tmp_path):
    staged_df = data.table("staged_readings")
    profiles_df = data.table("tenant_profiles")
    updates_df = corrections.get_latest_corrections(staged_df, profiles_df, data.rules)
    audit = data.empty_warehouse()
    store_df = data.table("sensor_readings")
    first_df = corrections.write_corrected_store(
        store_df, updates_df, str(tmp_path / "once"), audit
    )
    second_df = corrections.write_corrected_store(
        first_df, updates_df, str(tmp_path / "twice"), audit
    )
    assert (
        first_df.count() == store_df.count() and second_df.exceptAll(first_df).isEmpty()
    )
    changed_rows = tuples(first_df.exceptAll(store_df), "reading_id", "value")
    assert changed_rows and changed_rows == tuples(
        audit.read(tables.CORRECTIONS), "reading_id", "new_value"
    )


def test_equipment_merge_writes_consistent_tables_and_is_idempotent(
    spark, data, tmp_path
):
    store_df = data.table("sensor_readings")
    catalog = data.catalog
    remapped_df = EquipmentMerge.plan(catalog).write(store_df, str(tmp_path))
    table_names = ("equipment", "sensor_tags", "merged_equipment")
    equipment_df, tags_df, merged_df = (
        spark.read.parquet(str(tmp_path / name)) for name in table_names
    )
    assert (
        remapped_df.count() == store_df.count()
        and tags_df.count() == catalog.tags.count()
    )
    assert 0 < merged_df.count() == catalog.equipment.count() - equipment_df.count()
    assert all(
        df.join(merged_df, "equipment_id").isEmpty() for df in (tags_df, remapped_df)
    )
    second_merge = EquipmentMerge.plan(
        replace(catalog, equipment=equipment_df, tags=tags_df)
    )
    assert (
        second_merge.merged_records.isEmpty()
        and second_merge.rebook(remapped_df).exceptAll(remapped_df).isEmpty()
    )
