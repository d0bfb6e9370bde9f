"""Tests for landing folder discovery: which files are listed, opened, accepted and rejected."""

from __future__ import annotations

import os
import time
import tracemalloc
from dataclasses import dataclass, field, replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyarrow import fs

from gaugeworks import schemas
from gaugeworks.plans.folders import Discovery, ingest_changes
from gaugeworks.plans.ingest import MAX_RUN_BYTES_SETTING
from gaugeworks.sources import landing, tree
from gaugeworks.store import tables
from gaugeworks.store.warehouse import Warehouse
from gaugeworks.streaming.ingestion import watch_manifest
from gaugeworks.streaming.replay import run_until_caught_up
from gaugeworks.tenants import Tenants
from tests.support import plant
from tests.support.crashes import Crash, crash_after_append
from tests.support.frames import make_dataframe, settings, tuples

OLD_MTIME = 1_700_000_000


@dataclass
class WatchedFolder:
    """A watched folder with ingestion stubbed to only mark files as processed."""

    folder: Path
    tenants: Tenants
    warehouse: Warehouse
    listed: list[str] = field(default_factory=list)
    opened: list[list[str]] = field(default_factory=list)
    clock: int = OLD_MTIME

    def land(self, *names: str, modified: float | None = None) -> None:
        """Write files and backdate mtimes so the affected folders are past the quiet period."""
        for path in (self.folder / name for name in names):
            self.clock += 1
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(b"" if "empty" in path.name else b"ts,A\n")
            os.utime(path, (self.clock, modified or self.clock))
        for folder, _, _ in os.walk(self.folder):
            if os.path.getmtime(folder) > self.clock:
                os.utime(folder, (self.clock, self.clock))

    def trigger(
        self, config: Discovery = Discovery()
    ) -> tuple[list[str], list[list[str]]]:
        """Run one trigger and return the files listed and the files opened per ingestion run."""
        self.listed, self.opened = [], []
        ingest_changes(
            str(self.folder), self.tenants, self.warehouse, plant.RULES, config
        )
        return self.listed, self.opened

    def verdicts(self) -> list[tuple]:
        return tuples(self.warehouse.read(tables.LANDED_FILES), "file_name", "verdict")


@pytest.fixture
def watch(spark, tmp_path, monkeypatch) -> WatchedFolder:
    watch = WatchedFolder(
        tmp_path / "in", plant.tenants(spark), Warehouse(spark, str(tmp_path / "store"))
    )
    list_tree = tree.list_tree
    with_bytes = tree.with_bytes

    def get_basenames(files_df) -> list[str]:
        return sorted(name.rpartition("/")[2] for (name,) in tuples(files_df, "name"))

    def spy_list_tree(*args):
        listing = list_tree(*args)
        watch.listed += get_basenames(listing.files)
        return listing

    def spy_with_bytes(files_df, folder):
        watch.opened.append(get_basenames(files_df))
        return with_bytes(files_df, folder)

    def fake_ingest(batch, *_, **__):
        assert all(size == len(data) for size, data in batch.uploads[columns].collect())
        watch.warehouse.append(tables.JOB_RESULTS, batch.uploads)

    columns = ["size_bytes", "content"]
    monkeypatch.setattr(tree, "list_tree", spy_list_tree)
    monkeypatch.setattr(tree, "with_bytes", spy_with_bytes)
    monkeypatch.setattr("gaugeworks.plans.ingest.ingest", fake_ingest)
    return watch


def test_trigger_lists_only_changed_folders(watch, tmp_path):
    watch.land("WELLS/2023/a.csv", "WELLS/2024/05/b.csv", "POWER/c.csv")
    assert watch.trigger() == (
        ["a.csv", "b.csv", "c.csv"],
        [["a.csv", "b.csv", "c.csv"]],
    )
    paths_before = sorted((tmp_path / "store").rglob("*"))
    assert (
        watch.trigger() == ([], [])
        and sorted((tmp_path / "store").rglob("*")) == paths_before
    )

    watch.land("WELLS/2024/05/d.csv", "WELLS/2024/06/01/e.csv")
    assert watch.trigger() == (["b.csv", "d.csv", "e.csv"], [["d.csv", "e.csv"]])

    watch.land("POWER/c.csv")
    assert watch.trigger() == ([], [])
    listed, opened = watch.trigger(Discovery(full_listing=timedelta(seconds=1)))
    assert len(listed) == 5 and opened == [["c.csv"]]


def test_backlog_and_backdated_files_are_opened_once(spark, watch):
    watch.land(*(f"WELLS/{name}.csv" for name in "abcde"))
    with settings(spark, {MAX_RUN_BYTES_SETTING: "10"}):
        with crash_after_append(tables.JOB_RESULTS), pytest.raises(Crash):
            watch.trigger()
        assert watch.opened == [["a.csv", "b.csv"]]
        assert watch.trigger()[1] == [["c.csv", "d.csv"], ["e.csv"]]
        watch.land("WELLS/old.csv", modified=86_400)
        assert watch.trigger()[1] == [["old.csv"]]


def test_folder_is_relisted_while_file_is_growing(watch):
    watch.land("WELLS/a.csv", modified=time.time())
    config = Discovery(quiet_time=timedelta(hours=1))
    assert watch.trigger(config)[1] == [["a.csv"]]
    with open(watch.folder / "WELLS/a.csv", "ab") as file:
        file.write(b"2024-01-01,1\n")
    assert watch.trigger(config)[1] == [["a.csv"]]


def test_records_verdict_per_file_and_retries_rejected_files_on_new_profile(watch):
    watch.land(
        "WELLS/.a.csv", "WELLS/_b/empty.csv", "WELLS/c.pdf", "GUEST/d.csv", "e.csv"
    )
    assert watch.trigger(Discovery(unlisted=False))[1] == []
    assert watch.trigger()[1] == [[".a.csv", "empty.csv"]]
    assert watch.verdicts() == [
        *[
            (".a.csv", "accepted"),
            ("_b/empty.csv", "accepted"),
            ("c.pdf", "bad_extension"),
        ],
        *[("d.csv", "unknown_tenant"), ("e.csv", "unknown_tenant")],
    ]
    watch.tenants = watch.tenants.with_profile(
        replace(plant.PROFILES[0], tenant="GUEST")
    )
    assert watch.trigger()[1] == [["d.csv"]]


def test_manifest_replaces_folder_listing(spark, watch, tmp_path):
    def ingest_via_manifest(*paths: str | None) -> None:
        manifest_df = make_dataframe(
            spark, schemas.MANIFEST, [(path,) for path in paths]
        )
        manifest_df.write.mode("append").parquet(str(tmp_path / "manifest"))
        stream_df = spark.readStream.schema(schemas.MANIFEST).parquet(
            str(tmp_path / "manifest")
        )
        ingest_args = watch.tenants, watch.warehouse, plant.RULES
        run_until_caught_up(watch_manifest(stream_df, str(watch.folder), *ingest_args))

    watch.land("WELLS/_a.csv", "WELLS/empty.csv", "WELLS/unnamed.csv", "../outside.csv")
    traversal_path = "WELLS/../../outside.csv"
    ingest_via_manifest(
        "WELLS/_a.csv",
        "/WELLS/_a.csv",
        "WELLS/empty.csv",
        "WELLS/late.csv",
        traversal_path,
        None,
    )
    watch.land("WELLS/late.csv")
    ingest_via_manifest("WELLS/late.csv", "WELLS/_a.csv", traversal_path)
    assert (watch.listed, watch.opened) == ([], [["_a.csv", "empty.csv"], ["late.csv"]])
    assert watch.verdicts() == [
        *[
            ("../../outside.csv", "missing"),
            ("_a.csv", "accepted"),
            ("empty.csv", "accepted"),
        ],
        *[("late.csv", "accepted"), ("late.csv", "missing")],
    ]


def test_flat_folder_listing_is_paginated_with_bounded_memory(
    spark, tmp_path, monkeypatch
):
    n_files = 25_000
    for i in range(n_files):
        (tmp_path / f"{i}.csv").touch()
    assert tree.list_tree(spark, str(tmp_path)).files.distinct().count() == n_files

    monkeypatch.setattr(tree, "PAGE_ROWS", 100)
    tracemalloc.start()
    page_sizes = [
        *map(
            len, tree.pages(tree._list_entries(fs.LocalFileSystem(), str(tmp_path), ""))
        )
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert page_sizes == [100] * 250 and peak_bytes < 20 * n_files


def test_listing_is_consistent_across_file_systems(tmp_path):
    plant.land(tmp_path)
    local = tree._list_entries(fs.LocalFileSystem(), f"{tmp_path}/WELLS", "")
    remote = tree._list_entries(
        fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()), "WELLS", ""
    )
    listings = [
        sorted((e["name"], e["kind"], e["nanos"]) for e in entries)
        for entries in (local, remote)
    ]
    assert listings[0] == listings[1] and len(listings[0]) == 8


def test_file_deleted_after_listing_has_null_content(spark, tmp_path):
    files_df = make_dataframe(
        spark, "upload_id long, name string, size_bytes long", [(1, "/gone.csv", 9)]
    )
    for split_threshold_bytes in (1, 100):
        batch = landing.fetch(files_df, str(tmp_path), split_threshold_bytes)
        assert tuples(batch.uploads) == [(1, 9, None)] and batch.split is None
    with pytest.raises(FileNotFoundError):
        tree.list_tree(spark, str(tmp_path / "gone"))
