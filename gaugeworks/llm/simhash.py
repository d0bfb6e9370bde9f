"""Near-duplicate detection by Hamming distance between SimHash fingerprints."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gaugeworks.lineage import materialize
from gaugeworks.llm.blocks import Block, map_texts
from gaugeworks.llm.hamming import find_hamming_edges
from gaugeworks.llm.identity import (
    IDENTITY_COLUMNS,
    select_with_identity,
    select_one_per_identity,
    exclude_identities,
)
from gaugeworks.operators.components import connected_components
from gaugeworks.operators.joins import attach

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_SEED = 42


def compute_simhashes(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each document's ``doc_id``, ``text_hash`` and 64-bit full-text ``fingerprint``.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in more than half of the XXH64 shingle hashes, counting duplicates. A text shorter than
    ``shingle_words`` words forms one shingle. Null or blank text has fingerprint zero.
    """

    def fingerprint_text(text: bytes) -> bytes:
        words = text.lower().split()
        shingles = zip(*[words[i:] for i in range(min(shingle_words, len(words)))])
        hashes = np.array(
            [xxh64_intdigest(s, _SEED) for s in map(b" ".join, shingles)], "<u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def fingerprint_block(block: Block) -> list:
        return [np.frombuffer(b"".join(map(fingerprint_text, block.texts())), "<i8")]

    return map_texts(
        select_with_identity(docs),
        fingerprint_block,
        "fingerprint long",
        IDENTITY_COLUMNS,
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the :func:`compute_simhashes` columns and the near-duplicate group of every row.

    Groups are connected components, with edges between fingerprints at Hamming distance at most
    ``max_distance``. ``group_key`` is the group's minimum fingerprint and ``component_id`` its
    minimum ``doc_id``, which is null only if all its ids are null. Rows with null or duplicate ids
    are grouped normally. Exact duplicates share a fingerprint, so they are searched only once.
    """
    fingerprints = materialize(compute_simhashes(docs, shingle_words))
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        find_hamming_edges(distinct_fingerprints, max_distance), "fingerprint", "linked"
    )

    def with_group_key(df: DataFrame) -> DataFrame:
        joined = attach(
            df, components.withColumnRenamed("node", "fingerprint"), ["fingerprint"]
        )
        return joined.withColumn("group_key", F.coalesce("root", "fingerprint")).drop(
            "root"
        )

    component_ids = (
        with_group_key(distinct_fingerprints)
        .groupBy("group_key")
        .agg(F.min("first_id").alias("component_id"))
    )
    return attach(with_group_key(fingerprints), component_ids, ["group_key"])


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the minimum ``doc_id`` per group, preserving all columns."""
    members = near_duplicate_groups(docs, shingle_words, max_distance)
    members = materialize(
        members.groupBy(*IDENTITY_COLUMNS, "group_key", "component_id").count()
    )
    min_id_members = members.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    representatives = min_id_members.groupBy("group_key", "doc_id").agg(
        F.min("text_hash").alias("text_hash"),
        F.min_by("count", "text_hash").alias("count"),
    )
    representatives = materialize(representatives)
    # Only representatives that occur more than once need a shuffle to deduplicate.
    unique_keys = representatives.filter(F.col("count") == 1).select(*IDENTITY_COLUMNS)
    duplicate_keys = representatives.filter(F.col("count") > 1).select(
        *IDENTITY_COLUMNS
    )
    excluded_keys = materialize(
        attach(
            members.select(*IDENTITY_COLUMNS),
            unique_keys,
            IDENTITY_COLUMNS,
            "left_anti",
        )
    )
    unique_docs = exclude_identities(docs, excluded_keys)
    return (
        unique_docs
        if duplicate_keys.isEmpty()
        else unique_docs.union(select_one_per_identity(docs, duplicate_keys))
    )
