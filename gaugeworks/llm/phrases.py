"""Collocation extraction using SETM-style frequent phrase mining.

Based on Houtsma and Swami, "Set-Oriented Mining for Association Rules" (1995). Per phrase length:

1. Group and count the candidate occurrences, and assign an id to each frequent group.
2. Semi-join the occurrences with the frequent groups.
3. Merge-join the remaining occurrences, sorted by document, segment (``piece``) and position, with
   themselves on the same segment and the adjacent position, and persist the result. Each joined
   pair of ids, a ``head`` and a ``tail``, is a candidate that is one word longer.

A relation stores each document's sorted pairs in one row, with overlapping pairs as one run of ids.
File splits therefore never separate adjacent pairs, so the merge join needs no shuffle or sort.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.lineage import materialize, materialize_alone, temporary_folder
from gaugeworks.llm.blocks import (
    Block,
    to_list_array,
    map_blocks,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from gaugeworks.llm.words import TokenizedTexts, find_true_runs
from gaugeworks.metrics import Metrics, write_with_metrics
from gaugeworks.operators.frames import union_all
from gaugeworks.operators.joins import attach
from gaugeworks.operators.numbering import assign_row_numbers

UNKNOWN_LANGUAGE = "und"

# Lookup table of the bytes that end a segment, and the pattern for a word within a segment.
_IS_SEGMENT_DELIMITER = bytes(byte in b".,;:!?\n\v\f\r" for byte in range(256))
_WORD_PATTERN = r"[^.,;:!?\x0A-\x0D\x20\x09]+"

_WORDS_SCHEMA = "doc long, lang string, piece int, position int, word binary"
_WORD_COUNTS_SCHEMA = "lang string, word binary, count long"
_RUNS_SCHEMA = "doc long, runs array<struct<piece: int, start: int, ids: array<long>>>"
_POSITION_KEYS = ("doc", "piece", "position")
_BYTES_PER_GROUP = 48


@dataclass(frozen=True)
class PhraseMiner:
    """Mines phrases of up to ``max_words`` that occur at least ``min_count`` times in a language.

    Texts are ASCII-lowercased and split into segments at ``.,;:!?`` and line breaks, then into
    words at spaces and tabs. Phrases never span segments, and overlapping occurrences are counted.
    All rows are counted, including duplicates and rows without an id. A null text has no words, a
    null ``lang`` is treated as ``und``, and an empty table yields no phrases.

    ``max_broadcast_bytes`` caps the size of the broadcast groups. It only affects the query plan.
    """

    min_count: int = 100
    max_words: int = 5
    max_broadcast_bytes: int = 2**25

    def __post_init__(self) -> None:
        if self.min_count < 1 or self.max_words < 2:
            raise ValueError("min_count must be at least 1, and max_words at least 2.")

    def collocations(self, docs: DataFrame, top_n: int = 2000) -> DataFrame:
        """Return each language's ``top_n`` multi-word phrases by association score.

        A phrase with ``count`` occurrences among the language's ``n_words`` scores exactly
        ``floor(1000 * count * n_words / (left_count * right_count))``, using its lowest-scoring
        two-way split (the first, on ties). A phrase is excluded if it occurs no more often than a
        longer phrase containing it. ``rank`` orders by score descending, then count descending,
        then the phrase's bytes.
        """
        phrases = self.frequent_phrases(docs)
        closed_phrases = phrases.filter(
            (F.col("length") > 1) & (F.col("longer_count") < F.col("count"))
        )
        splits = F.transform(
            "left_counts",
            lambda left, i: _score_split(i, left, F.get("right_counts", i)),
        )
        scored = closed_phrases.select(
            "lang", "phrase", "count", "n_words", F.array_min(splits).alias("cut")
        )
        scored = scored.select("*", "cut.*").drop("cut", "at")
        # Use a global sort, since a window would put a whole language into a single task.
        sort_keys = ["lang", F.desc("score"), F.desc("count"), "phrase"]
        ranked, _ = assign_row_numbers(scored, sort_keys, "rank")
        rank_offsets = ranked.groupBy("lang").agg((F.min("rank") - 1).alias("before"))
        ranked = attach(ranked, rank_offsets, ["lang"]).withColumn(
            "rank", F.expr("rank - before")
        )
        return ranked.filter(F.col("rank") <= top_n).drop("before")

    def frequent_phrases(self, docs: DataFrame) -> DataFrame:
        """Return each frequent ``phrase`` with its ``lang``, ``length``, ``count`` and ``n_words``.

        ``left_counts`` and ``right_counts`` hold the prefix and suffix counts for a split after one
        word, two words and so on. ``longer_count`` is the highest count of any frequent
        superphrase, or 0. Each occurrence relation is deleted as soon as the next one is written.
        """
        return materialize_alone(docs.sparkSession, lambda: self._mine(docs))

    def _mine(self, docs: DataFrame) -> DataFrame:
        spark = docs.sparkSession
        keys = ["lang", "word"]
        levels = []
        lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias(
            "lang"
        )
        texts = docs.select("text", lang, F.monotonically_increasing_id().alias("doc"))
        occurrences = map_blocks(texts, _locate_words, _WORDS_SCHEMA, ["doc", "lang"])
        partial_counts = map_blocks(
            texts, _count_words, _WORD_COUNTS_SCHEMA, ["lang"]
        ).groupBy(*keys)
        groups = materialize(partial_counts.agg(F.sum("count").alias("count")))
        n_words = groups.groupBy("lang").agg(F.sum("count").alias("n_words"))
        with ExitStack() as cleanup_stack:
            while True:
                frequent, metrics = self._frequent_groups(groups, keys)
                levels.append(frequent)
                if len(levels) == self.max_words or not metrics.n_occurrences:
                    return attach(_reconstruct_phrases(levels), n_words, ["lang"])
                matched = self._semi_join(occurrences, keys, frequent, metrics)
                relation = matched.mapInArrow(_merge_join, _RUNS_SCHEMA)
                with cleanup_stack.pop_all():
                    temp_dir = cleanup_stack.enter_context(temporary_folder(spark))
                    relation.write.parquet(temp_dir, compression="zstd")
                occurrences = _relation_to_pairs(
                    spark.read.schema(_RUNS_SCHEMA).parquet(temp_dir), metrics.n_groups
                )
                keys = ["head", "tail"]
                groups = occurrences.groupBy(*keys).count()

    def _frequent_groups(
        self, groups: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, Metrics]:
        row_bytes = F.lit(_BYTES_PER_GROUP)
        if "word" in keys:
            row_bytes += F.octet_length("lang") + F.octet_length("word")
        sized_groups = groups.filter(F.col("count") >= self.min_count).withColumn(
            "n_bytes", row_bytes
        )
        totals = {"n_occurrences": F.sum("count"), "n_bytes": F.sum("n_bytes")}
        frequent, metrics = write_with_metrics(
            sized_groups, materialize, n_groups=F.count("*"), **totals
        )
        # Give the most frequent groups the smallest ids to shrink the next level's shuffle.
        return (
            materialize(
                assign_row_numbers(frequent, [F.desc("count"), *keys], "id")[0]
            ),
            metrics,
        )

    def _semi_join(
        self,
        occurrences: DataFrame,
        keys: Sequence[str],
        frequent: DataFrame,
        metrics: Metrics,
    ) -> DataFrame:
        """Return the position and group id of each frequent group's occurrences, still sorted."""
        ids = frequent.select(*keys, "id")
        if metrics.n_bytes <= self.max_broadcast_bytes:
            return occurrences.join(F.broadcast(ids), keys).select(
                *_POSITION_KEYS, "id"
            )
        if "word" in keys:
            # Materialize so that both joins see the same generated document ids.
            occurrences = materialize(occurrences, compression="zstd")
        # A key is hot if its share of the occurrences is at least its share of the broadcast limit,
        # so all hot keys fit in the broadcast. No other key is frequent enough to skew the shuffle.
        is_hot = F.col(
            "count"
        ) / metrics.n_occurrences * self.max_broadcast_bytes >= F.col("n_bytes")
        hot_keys = F.broadcast(frequent.filter(is_hot).select(*keys, "id"))
        cold_matches = occurrences.join(hot_keys, keys, "left_anti").join(
            ids.hint("merge"), keys
        )
        matched = (
            occurrences.join(hot_keys, keys)
            .unionByName(cold_matches)
            .select(*_POSITION_KEYS, "id")
        )
        return matched.repartition("doc").sortWithinPartitions(*_POSITION_KEYS)


def _tokenize_block(block: Block) -> tuple[TokenizedTexts, pa.Array]:
    """Lowercase and tokenize a block, returning the word offsets and each word's bytes."""
    data = block.data.lower()
    words = TokenizedTexts.find(data, block.bounds, _WORD_PATTERN)
    offsets = np.append(np.column_stack([words.starts, words.stops]), len(data))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    words_and_gaps = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return words, words_and_gaps.take(2 * np.arange(len(words.starts))).cast(
        pa.binary()
    )


def _locate_words(block: Block) -> list:
    words, word_bytes = _tokenize_block(block)
    doc_idx = offsets_to_segment_ids(words.bounds)
    word_idx = np.arange(len(words.starts))
    segment_ends = np.flatnonzero(
        np.frombuffer(words.data.translate(_IS_SEGMENT_DELIMITER), bool)
    )
    segment = (
        np.searchsorted(segment_ends, words.starts)
        - np.searchsorted(segment_ends, block.bounds)[doc_idx]
    )
    is_segment_start = (np.diff(segment, prepend=-1) != 0) | (
        np.diff(doc_idx, prepend=-1) != 0
    )
    position = word_idx - np.maximum.accumulate(word_idx * is_segment_start)
    return [*block.rows.take(doc_idx).columns, segment, position, word_bytes]


def _count_words(block: Block) -> list:
    """Pre-aggregate a block's word counts, which emits far fewer rows than one per occurrence."""
    words, word_bytes = _tokenize_block(block)
    encoded_langs = block.rows["lang"].dictionary_encode()
    encoded_words = word_bytes.dictionary_encode()
    lang_codes = encoded_langs.indices.to_numpy().astype(np.int64)[
        offsets_to_segment_ids(words.bounds)
    ]
    keys, counts = np.unique(
        lang_codes << 32 | encoded_words.indices.to_numpy(), return_counts=True
    )
    return [
        encoded_langs.dictionary.take(keys >> 32),
        encoded_words.dictionary.take(keys % 2**32),
        counts,
    ]


def _merge_join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join adjacent occurrences. Positions are sorted and unique, so only the next row can match."""
    for table in _rebatch_by_document(batches):
        doc, segment, position, ids = (column.to_numpy() for column in table.columns)
        is_adjacent = (
            (np.diff(doc) == 0) & (np.diff(segment) == 0) & (np.diff(position) == 1)
        )
        run_starts, run_ends = find_true_runs(is_adjacent)
        joined_ids = ids[np.append(is_adjacent, False) | np.append(False, is_adjacent)]
        ids_by_run = to_list_array(
            joined_ids, lengths_to_offsets(run_ends - run_starts + 1)
        )
        runs = _to_struct_array(
            piece=segment[run_starts], start=position[run_starts], ids=ids_by_run
        )
        doc_starts = np.flatnonzero(np.diff(doc[run_starts], prepend=-1))
        runs_by_doc = to_list_array(runs, np.append(doc_starts, len(run_starts)))
        yield pa.record_batch({"doc": doc[run_starts][doc_starts], "runs": runs_by_doc})


def _relation_to_pairs(relation: DataFrame, n_ids: int) -> DataFrame:
    """Explode a relation into one row per pair.

    Ids are cast to int when they fit, since Spark joins faster by packing two ints into one long.
    """
    runs = relation.select("doc", F.inline("runs"))
    slices = (
        F.slice("ids", n, F.size("ids") - 1).alias(s)
        for n, s in ((1, "head"), (2, "tail"))
    )
    pairs = runs.select("doc", "piece", "start", F.posexplode(F.arrays_zip(*slices)))
    id_type = "int" if n_ids < 2**31 else "bigint"
    id_exprs = (f"{id_type}(col.{side}) AS {side}" for side in ("head", "tail"))
    return pairs.selectExpr("doc", "piece", "start + pos AS position", *id_exprs)


def _rebatch_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows so that no document is split across batches."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if len(boundaries := np.flatnonzero(np.diff(batch["doc"].to_numpy()))):
            yield pa.Table.from_batches([*pending[:-1], batch[: boundaries[-1] + 1]])
            pending = [batch[boundaries[-1] + 1 :]]
    if pending:
        yield pa.Table.from_batches(pending)


def _to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _reconstruct_phrases(levels: Sequence[DataFrame]) -> DataFrame:
    """Derive each group's text and its prefix and suffix counts from its head and tail."""
    empty_counts = [
        f"CAST(array() AS array<long>) AS {side}_counts" for side in ("left", "right")
    ]
    unigrams = levels[0].selectExpr(
        "id", "lang", "count", "word phrase", "word last_word", *empty_counts
    )
    phrases_by_level = [unigrams]
    for level in levels[1:]:
        for side in ("head", "tail"):
            subphrases = phrases_by_level[-1].select(
                F.col("id").alias(side), F.struct("*").alias(f"of_{side}")
            )
            level = attach(level, subphrases, [side])
        level_phrases = level.select(
            *("id", "of_head.lang", "count", "of_tail.last_word"),
            F.concat("of_head.phrase", F.lit(b" "), "of_tail.last_word").alias(
                "phrase"
            ),
            F.array_append("of_head.left_counts", F.col("of_head.count")).alias(
                "left_counts"
            ),
            F.array_prepend("of_tail.right_counts", F.col("of_tail.count")).alias(
                "right_counts"
            ),
        )
        phrases_by_level.append(materialize(level_phrases))
    return union_all(
        _with_superphrase_count(phrases, levels[length : length + 1]).select(
            "lang",
            F.col("phrase").cast("string"),
            F.lit(length).alias("length"),
            *("count", "left_counts", "right_counts", "longer_count"),
        )
        for length, phrases in enumerate(phrases_by_level, start=1)
    )


def _with_superphrase_count(
    phrases: DataFrame, next_level: Sequence[DataFrame]
) -> DataFrame:
    """Add ``longer_count``, the highest count of any frequent superphrase.

    Counts never increase with phrase length, so only the next level needs to be checked.
    """
    if not next_level:
        return phrases.withColumn("longer_count", F.lit(0).cast("long"))
    subphrases = next_level[0].select(
        F.explode(F.array("head", "tail")).alias("id"), "count"
    )
    max_counts = subphrases.groupBy("id").agg(F.max("count").alias("longer_count"))
    return phrases.join(max_counts, "id", "left").fillna({"longer_count": 0})


def _score_split(split_idx: Column, left_count: Column, right_count: Column) -> Column:
    """Return a split as a struct that sorts by score. Decimals keep products exact to 38 digits."""
    count, n_words, left, right = (
        column.cast("decimal(19)")
        for column in (F.col("count"), F.col("n_words"), left_count, right_count)
    )
    score = F.call_function("div", count * n_words * 1000, left * right).alias("score")
    count_cols = left_count.alias("left_count"), right_count.alias("right_count")
    return F.struct(score, split_idx.alias("at"), *count_cols)
