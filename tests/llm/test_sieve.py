"""Tests for filtering by a key table: all strategies agree, and broadcasting avoids a shuffle."""

from __future__ import annotations

import pytest

from gaugeworks.llm.sieve import filter_by_keys
from tests.llm.support import documents
from tests.support.frames import assert_same_rows, make_dataframe, settings

IDS = [*range(2000), 0, 0, 1, None, None]
LOOKUP_IDS = [*range(0, 2400, 3), 3, None]
# Broadcast row limit that triggers each filtering strategy.
LIMITS = {"keys": 1000, "filter": 20, "too many mistakes": 13, "too many keys": 5}


@pytest.mark.parametrize("keep_listed", [True, False])
@pytest.mark.parametrize("way", LIMITS)
def test_all_strategies_return_same_rows(spark, capsys, way, keep_listed):
    docs_df = documents(
        spark, [(id, f"text {id}", 7, 0) for id in IDS], "block int, lane_0 int"
    )
    keys_df = make_dataframe(spark, "doc_id int", [(id,) for id in LOOKUP_IDS])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = filter_by_keys(
            docs_df,
            ["doc_id"],
            keys_df,
            keep_listed=keep_listed,
            max_broadcast_rows=LIMITS[way],
        )
        result_df.explain()
        expected_ids = [id for id in IDS if (id in LOOKUP_IDS) == keep_listed]
        expected = [
            {"doc_id": id, "text": f"text {id}", "block": 7} for id in expected_ids
        ]
        assert_same_rows(result_df.select("doc_id", "text", "block"), expected)
    assert result_df.columns == docs_df.columns
    assert ("hashpartitioning" in capsys.readouterr().out) == way.startswith("too many")


def test_empty_tables(spark):
    docs_df = documents(spark, [(1, "one"), (2, None), (None, "")])
    assert (
        filter_by_keys(docs_df, ["doc_id"], docs_df.limit(0), keep_listed=False).count()
        == 3
    )
    assert filter_by_keys(
        docs_df, ["doc_id"], docs_df.limit(0), keep_listed=True
    ).isEmpty()
    assert filter_by_keys(
        docs_df.limit(0), ["doc_id"], docs_df, keep_listed=False, max_broadcast_rows=1
    ).isEmpty()
