"""Fault injection: simulate a node failure at a chosen point in a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import DataFrame

from gaugeworks.store.tables import Table
from gaugeworks.store.warehouse import Warehouse


class Crash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def crash_after_append(fatal: Table) -> Iterator[None]:
    """Raise ``Crash`` immediately after rows are appended to the ``fatal`` table."""
    original_append = Warehouse.append

    def append_then_fail(warehouse: Warehouse, table: Table, df: DataFrame) -> None:
        original_append(warehouse, table, df)
        if table == fatal:
            raise Crash(table.name)

    with mock.patch.object(Warehouse, "append", append_then_fail):
        yield
