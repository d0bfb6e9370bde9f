"""Identify rows across shuffles by ``(doc_id, text_hash)``, even if ids are null or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.llm.blocks import text_or_empty
from gaugeworks.llm.sieve import filter_by_keys

IDENTITY_COLUMNS = ("doc_id", "text_hash")


def select_with_identity(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the identity columns, ``text`` with nulls as empty strings, and ``extra_cols``."""
    return docs.select(
        "doc_id", _text_hash(), text_or_empty().alias("text"), *extra_cols
    )


def select_one_per_identity(docs: DataFrame, identities: DataFrame) -> DataFrame:
    """Return the full rows of ``docs`` that match ``identities``, deduplicated by identity."""
    matched = filter_by_keys(
        docs, ["doc_id", _text_hash()], identities, keep_listed=True
    )
    keyed_rows = matched.select("doc_id", _text_hash(), F.struct("*").alias("row"))
    return keyed_rows.dropDuplicates(list(IDENTITY_COLUMNS)).select("row.*")


def exclude_identities(docs: DataFrame, identities: DataFrame) -> DataFrame:
    """Return the full rows of ``docs`` whose identity is not in ``identities``."""
    return filter_by_keys(docs, ["doc_id", _text_hash()], identities, keep_listed=False)


def _text_hash() -> Column:
    return F.xxhash64(text_or_empty()).alias("text_hash")
