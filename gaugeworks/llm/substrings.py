"""Exact substring deduplication across documents using seed-and-extend matching.

1. Winnowing (Schleimer et al., 2003) assigns each window of ``min_words`` words an anchor: its
   minimum-hash shingle. Identical windows have the same anchor, and adjacent ones usually do too.
   Anchors with identical context within a document are represented by their first occurrence.
2. Documents are joined on anchors. Each occurrence is paired only with the previous one, so a
   document's seed count, as either target or source, is bounded by its anchor count.
3. Seeds are extended in both directions by comparing words. Matches of at least ``min_words``
   words are duplicates.
4. A window not matched by extension may still occur in a third document with the same anchor.
   These few windows are grouped by digest and kept only in their earliest document, which makes
   the result exact.
5. Overlapping or adjacent duplicates are merged into maximal spans.

The texts take part in three joins, which reuse a single shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress, groupby, pairwise
from operator import eq

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from gaugeworks.lineage import materialize
from gaugeworks.llm.blocks import Block, map_blocks, text_or_empty
from gaugeworks.llm.words import TokenizedTexts, find_true_runs, extract_words
from gaugeworks.operators.frames import union_all, with_columns_evaluated_once
from gaugeworks.operators.joins import attach, broadcast_if_small

_SPANS_SCHEMA = "array<struct<start: int, stop: int>>"
# A document's matched and unresolved windows after extension, as ranges of start positions.
_MATCH_RESULT_SCHEMA = f"struct<matched: {_SPANS_SCHEMA}, unsettled: {_SPANS_SCHEMA}>"
# Expected sample count for an anchor at the group size limit. The sampled estimate only sets the
# number of salt groups per anchor; every occurrence is still processed.
_EXPECTED_SAMPLES_AT_LIMIT = 20


@dataclass(frozen=True)
class SubstringDeduplicator:
    """Finds duplicate passages of at least ``min_words`` words using ``anchor_words``-word anchors.

    Shorter anchors are fewer but produce more spurious matches. Anchors with more than
    ``anchor_group_rows`` occurrences are salted. Neither anchor setting affects the result.
    """

    min_words: int = 13
    anchor_words: int = 6
    anchor_group_rows: int = 100_000

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_words <= self.min_words:
            raise ValueError("An anchor must have from 1 to min_words words.")

    def remove_repeats(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_words``, ``n_removed``, ``spans`` and cleaned ``text``.

        A word is removed if it is in a window of ``min_words`` words that also occurs in the input
        text of a document with a smaller ``doc_id``. Words are split on ASCII whitespace and
        rejoined with single spaces. Removed spans are maximal, zero-based, half-open word ranges.
        Duplicates within a document or between rows with the same id are kept. Rows with a null id
        are excluded from matching. Null text is treated as empty.
        """
        window_size = self.min_words
        anchor_words = self.anchor_words

        def deduplicate_block(block: Block) -> list:
            anchors = _Anchors.of(block, window_size, anchor_words)
            words_by_doc = [text.split() for text in block.texts()]
            doc_slices = [slice(*bounds) for bounds in pairwise(anchors.words.bounds)]
            is_duplicate = np.zeros(len(anchors.words.starts), bool)
            result_columns = (
                block.rows[name].to_pylist() for name in ("verdicts", "firsts")
            )
            for words, doc_slice, match_results, first_seen_digests in zip(
                words_by_doc, doc_slices, *result_columns
            ):
                for match_result in match_results or ():
                    _mark_duplicate_windows(
                        is_duplicate[doc_slice],
                        words,
                        match_result,
                        set(first_seen_digests),
                        window_size,
                    )
            for offset in range(window_size - anchor_words + 1):
                is_duplicate[anchors.echoes - offset] |= is_duplicate[
                    anchors.originals - offset
                ]
            cumulative_starts = np.cumsum(np.pad(is_duplicate, (window_size, 0)))
            removal_mask = (
                cumulative_starts[window_size:] > cumulative_starts[:-window_size]
            )
            cleaned_rows = (
                _remove_marked_words(words, removal_mask[doc_slice])
                for words, doc_slice in zip(words_by_doc, doc_slices)
            )
            return [block.rows["doc_id"], *zip(*cleaned_rows)]

        input_df = docs.select("doc_id", text_or_empty().alias("text"))
        texts = docs_with_id = input_df.filter(F.isnotnull("doc_id"))
        key_cols = ["doc_id"]
        # Unique ids avoid a text hash in the largest shuffle and an extra shuffle of the texts.
        if not docs_with_id.groupBy("doc_id").count().filter("count > 1").isEmpty():
            docs_with_id = docs_with_id.withColumn("variant", F.xxhash64("text"))
            key_cols = ["doc_id", "variant"]
            texts = materialize(docs_with_id.distinct())
        passages = self._with_passages(texts, self._seeds(texts, key_cols), key_cols)
        match_results_df = _resolve_pending_windows(
            self._extend(texts, passages, key_cols), key_cols
        )
        annotated_docs = union_all(
            [
                docs_with_id.join(match_results_df, key_cols, "left"),
                input_df.filter(F.isnull("doc_id")),
            ]
        )
        schema = f"doc_id long, n_words long, n_removed long, spans {_SPANS_SCHEMA}, text string"
        return map_blocks(
            annotated_docs, deduplicate_block, schema, ["doc_id", "verdicts", "firsts"]
        )

    def _anchors(self, texts: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        min_words = self.min_words
        anchor_words = self.anchor_words

        def winnow(block: Block) -> list:
            anchors = _Anchors.of(block, min_words, anchor_words)
            doc_indices, positions = anchors.words.places(anchors.places)
            return [anchors.hashes, *block.rows.take(doc_indices).columns, positions]

        return map_blocks(
            texts,
            winnow,
            f"anchor long, {_long_fields_ddl(key_cols)}, position int",
            key_cols,
        )

    def _seeds(self, texts: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Pair each occurrence of a shared anchor with the previous one, or itself if it is first.

        A seed is ``contested`` if its anchor has more than two occurrences. Salted anchors are
        always contested, since they may also occur in other salt groups.
        """
        anchors = self._anchors(texts, key_cols)
        fraction = min(1.0, _EXPECTED_SAMPLES_AT_LIMIT / self.anchor_group_rows)
        n_groups = F.ceil(F.count("*") / fraction / self.anchor_group_rows).alias(
            "n_groups"
        )
        group_counts = anchors.sample(fraction, seed=0).groupBy("anchor").agg(n_groups)
        hot_anchors = materialize(group_counts.filter(F.col("n_groups") > 1))
        anchors = attach(
            anchors, broadcast_if_small(hot_anchors, hot_anchors.count()), ["anchor"]
        )
        # Hash the salt into the group key to keep the largest shuffle narrow. Salted keys are odd.
        salt = F.pmod(F.xxhash64("doc_id", _position_bucket()), "n_groups")
        salted_key = F.xxhash64("anchor", salt).bitwiseOR(1)
        unsalted_key = F.col("anchor").bitwiseAND(-2)
        group_key = (
            F.when(F.isnull("n_groups"), unsalted_key)
            .otherwise(salted_key)
            .alias("group")
        )
        ordered_window = Window.partitionBy("group").orderBy(*key_cols, "position")
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        previous = {
            name: F.coalesce(F.lag(name).over(ordered_window), name)
            for name in (*key_cols, "position")
        }
        is_salted = F.col("group").bitwiseAND(1) == 1
        paired = anchors.select(group_key, *key_cols, "position").withColumns(
            {
                **{f"source_{name}": previous[name] for name in key_cols},
                "shift": F.col("position") - previous["position"],
                "is_shared": F.first("doc_id").over(full_window)
                < F.last("doc_id").over(full_window),
                "contested": is_salted | (F.count("*").over(full_window) > 2),
            }
        )
        is_candidate = F.col("contested") | (F.col("source_doc_id") < F.col("doc_id"))
        return paired.filter(is_salted | (F.col("is_shared") & is_candidate))

    def _with_passages(
        self, texts: DataFrame, seeds: DataFrame, key_cols: Sequence[str]
    ) -> DataFrame:
        """Collect each document's ``matches``: the source passages that cover its seeds' windows.

        Nearby seeds with the same source and alignment share one passage. Each anchor is the source
        of at most two seeds, so the text fetched from a document is at most linear in its length.
        """
        context_words = self.min_words - self.anchor_words
        source_cols = [f"source_{name}" for name in key_cols]
        start = F.greatest(F.min("position") - context_words, "shift", F.lit(0))
        # A chain's seeds are spread across tasks, so partial aggregation would only widen the rows.
        seeds = seeds.repartition(*source_cols, *key_cols)
        chains = seeds.groupBy(
            *source_cols, *key_cols, "shift", _position_bucket()
        ).agg(
            F.struct(
                *key_cols,
                "shift",
                F.greatest(F.min("position") - context_words, F.lit(0)).alias(
                    "first_window"
                ),
                F.max("position").alias("last_window"),
                start.alias("start"),
                F.bool_or("contested").alias("contested"),
            ).alias("chain")
        )
        chains_by_source = chains.groupBy(*source_cols).agg(
            F.collect_list("chain").alias("chains")
        )
        sources = texts.join(
            chains_by_source,
            [
                F.col(key_col) == F.col(source_col)
                for key_col, source_col in zip(key_cols, source_cols)
            ],
        )
        sources = with_columns_evaluated_once(
            sources, words=extract_words(F.col("text"))
        )
        length = F.col("last_window") + self.min_words - F.col("start")
        words = F.array_join(
            F.slice("words", F.col("start") - F.col("shift") + 1, length), " "
        )
        passage = F.when(F.col("source_doc_id") < F.col("doc_id"), words).otherwise("")
        passage = passage.cast("binary").alias("words")
        match = F.struct("first_window", "last_window", "contested", "start", passage)
        matches = sources.select("source_doc_id", "words", F.inline("chains"))
        matches = matches.select(*key_cols, match.alias("match"))
        return matches.groupBy(*key_cols).agg(F.collect_list("match").alias("matches"))

    def _extend(
        self, texts: DataFrame, passages: DataFrame, key_cols: Sequence[str]
    ) -> DataFrame:
        """Extend seeds, emitting a ``verdict`` row per document and a row per unresolved ``digest``."""
        window_size = self.min_words

        def extend_seeds(text: bytes, matches: list[dict]) -> Iterator[tuple]:
            words = text.split()
            matched, contested = np.zeros(
                (2, max(len(words) - window_size + 1, 0)), bool
            )
            for match in matches:
                if match["contested"]:
                    contested[match["first_window"] : match["last_window"] + 1] = True
                pos, source_words = match["start"], match["words"].split()
                for is_equal, run in groupby(
                    map(eq, words[pos : pos + len(source_words)], source_words)
                ):
                    length = len([*run])
                    if is_equal and length >= window_size:
                        matched[pos : pos + length - window_size + 1] = True
                    pos += length
            unresolved = contested & ~matched
            if matched.any() or unresolved.any():
                yield (_mask_to_spans(matched), _mask_to_spans(unresolved)), None
            for digest in {
                _hash_window(words[pos : pos + window_size])
                for pos in np.flatnonzero(unresolved)
            }:
                yield None, digest

        def extend_block_seeds(block: Block) -> list:
            results = map(
                extend_seeds, block.texts(), block.rows["matches"].to_pylist()
            )
            rows = [
                (doc_index, *row)
                for doc_index, doc_rows in enumerate(results)
                for row in doc_rows
            ]
            doc_indices, *columns = zip(*rows) if rows else ([], [], [])
            return [
                *block.rows.select(key_cols).take(np.array(doc_indices, int)).columns,
                *columns,
            ]

        schema = f"{_long_fields_ddl(key_cols)}, verdict {_MATCH_RESULT_SCHEMA}, digest binary"
        return map_blocks(
            texts.join(passages, key_cols),
            extend_block_seeds,
            schema,
            [*key_cols, "matches"],
        )


@dataclass(frozen=True)
class _Anchors:
    """A block's anchors, stored as word indices (``places``) and ``hashes``.

    ``echoes`` are duplicate anchors with the same context as the corresponding ``originals``
    earlier in the same text. They are excluded from the search and reuse the original's result.
    """

    words: TokenizedTexts
    places: np.ndarray
    hashes: np.ndarray
    echoes: np.ndarray
    originals: np.ndarray

    @classmethod
    def of(cls, block: Block, min_words: int, anchor_words: int) -> _Anchors:
        words = TokenizedTexts.find(block.data, block.bounds)
        context_words = min_words - anchor_words
        hashes = words.shingle_hashes(anchor_words).view(np.int64)
        remaining = words.remaining()
        min_offsets = sliding_window_view(
            np.pad(hashes, (0, context_words + 1)), context_words + 1
        ).argmin(axis=1)
        window_starts = np.flatnonzero(remaining >= min_words)
        anchor_indices = window_starts + min_offsets[window_starts]
        anchor_indices = anchor_indices[np.diff(anchor_indices, prepend=-1) > 0]

        doc_indices, positions = words.places(anchor_indices)
        group_ids = np.unique(
            hashes[anchor_indices] ^ doc_indices, return_inverse=True
        )[1]
        has_full_context = (positions >= context_words) & (
            remaining[anchor_indices] >= min_words
        )
        is_candidate = has_full_context & (np.bincount(group_ids)[group_ids] > 1)
        candidates = anchor_indices[is_candidate]
        first_indices = anchor_indices.copy()
        first_index_by_context = {}
        context_bounds = (
            words.starts[candidates - context_words],
            words.stops[candidates + min_words - 1],
        )
        first_indices[is_candidate] = [
            first_index_by_context.setdefault(
                (doc_index, block.data[start:stop]), word_index
            )
            for word_index, doc_index, start, stop in zip(
                candidates, doc_indices[is_candidate], *context_bounds
            )
        ]
        unique_indices = anchor_indices[first_indices == anchor_indices]
        is_duplicate = first_indices != anchor_indices
        return cls(
            words,
            unique_indices,
            hashes[unique_indices],
            anchor_indices[is_duplicate],
            first_indices[is_duplicate],
        )


def _resolve_pending_windows(extended: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Collect each document's ``verdicts`` and the unresolved digests first seen in it (``firsts``)."""
    if len(key_cols) == 1:
        # Match results pass through as single-row groups so that ``extended`` is read only once.
        result_doc_id = F.when(F.isnull("digest"), F.col("doc_id"))
        resolved = extended.groupBy("verdict", "digest", result_doc_id).agg(
            F.min("doc_id").alias("doc_id")
        )
    else:
        extended = materialize(extended)
        first_doc_ids = extended.groupBy("digest").agg(
            F.min("doc_id").alias("first_id")
        )
        resolved = attach(extended, first_doc_ids, ["digest"]).filter(
            "digest IS NULL OR doc_id = first_id"
        )
    aggregations = F.collect_list("verdict").alias("verdicts"), F.collect_list(
        "digest"
    ).alias("firsts")
    return resolved.groupBy(*key_cols).agg(*aggregations)


def _mark_duplicate_windows(
    is_duplicate: np.ndarray,
    words: list[bytes],
    match_result: dict,
    first_seen_digests: set[bytes],
    window_size: int,
) -> None:
    for span in match_result["matched"]:
        is_duplicate[span["start"] : span["stop"]] = True
    for span in match_result["unsettled"]:
        for pos in range(span["start"], span["stop"]):
            is_duplicate[pos] = (
                _hash_window(words[pos : pos + window_size]) not in first_seen_digests
            )


def _remove_marked_words(words: list[bytes], removal_mask: np.ndarray) -> tuple:
    cleaned_text = b" ".join(compress(words, (~removal_mask).tolist())).decode(
        errors="replace"
    )
    return len(words), removal_mask.sum(), _mask_to_spans(removal_mask), cleaned_text


def _position_bucket() -> Column:
    """Return the 128-word position bucket. Seeds in the same bucket may share a passage."""
    return F.shiftright("position", 7)


def _long_fields_ddl(names: Sequence[str]) -> str:
    return ", ".join(f"{name} long" for name in names)


def _hash_window(window: list[bytes]) -> bytes:
    return xxh3_128_digest(b" ".join(window))


def _mask_to_spans(mask: np.ndarray) -> list[tuple[int, int]]:
    return [*zip(*find_true_runs(mask))] if mask.any() else []
