"""Tests for batching texts into blocks for Spark tasks."""

from __future__ import annotations

import pytest

from gaugeworks.llm.blocks import BATCH_BYTES_SETTING, BLOCK_BYTES, map_blocks
from tests.support.frames import tuples


@pytest.mark.parametrize("own_setting", [None, "32m"])
def test_limits_block_size_and_preserves_configured_batch_size(spark, own_setting):
    session, text_bytes = spark.newSession(), 100_000
    if own_setting:
        session.conf.set(BATCH_BYTES_SETTING, own_setting)
    texts = session.range(60, numPartitions=1).selectExpr(
        f"repeat('x', {text_bytes}) AS text"
    )
    sizes = [
        n
        for (n,) in tuples(
            map_blocks(texts, lambda block: [[len(block.data)]], "n long")
        )
    ]
    assert sum(sizes) == 60 * text_bytes and max(sizes) <= BLOCK_BYTES + text_bytes
    assert session.conf.get(BATCH_BYTES_SETTING) == (own_setting or str(2 * 2**20))
