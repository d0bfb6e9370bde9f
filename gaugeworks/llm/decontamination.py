"""Detect benchmark contamination in a corpus with a prefix-filtered set join.

Each benchmark item is split into sliding windows, and each window is a set of shingles. A document
can contain a window only if it contains all of its shingles, so with the set ordered by rarity, the
join needs a prefix of just one shingle. Length and position filters prune most candidates, and the
rest are verified word by word. Based on Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection" (2008).

The corpus is scanned once and never shuffled. A fixed-size bitmap of the benchmark's shingles acts
as a prefilter: only spans of matching shingles that are long enough to contain a window enter the
join, after deduplication. A larger benchmark raises the false positive rate, but there are no false
negatives.
"""

from __future__ import annotations

import string

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.lineage import materialize
from gaugeworks.llm.blocks import (
    Block,
    map_blocks,
    map_texts,
    offsets_to_segment_ids,
    text_or_empty,
)
from gaugeworks.llm.identity import (
    IDENTITY_COLUMNS,
    select_with_identity,
    exclude_identities,
)
from gaugeworks.llm.words import TokenizedTexts, find_true_runs, extract_words
from gaugeworks.operators.frames import with_columns_evaluated_once
from gaugeworks.operators.joins import attach

WINDOW_WORDS = 10
# Matches runs of ASCII letters, digits and non-ASCII characters. Assumes A-Z are already lowercased.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_SHINGLE_WORDS = 4
_BITMAP_BITS = 1 << 26


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each row's identity columns, ``n_words``, ``n_hit`` and sorted matching ``item_ids``.

    A window is ``window_words`` consecutive words of an item, or all words of a shorter item.
    ``n_hit`` counts the document's words covered by at least one window match. Null texts have no
    words. Each item id is listed once; items with a null id contribute to ``n_hit`` but are omitted
    from ``item_ids``.
    """
    item_windows = materialize(_extract_benchmark_windows(benchmark, window_words))
    windows = item_windows.select("window").distinct()
    scanned = materialize(_find_candidate_spans(docs, windows))
    spans = scanned.select(*IDENTITY_COLUMNS, F.inline("stretches"))
    spans = spans.withColumn(
        "digest", F.sha2(F.concat_ws(" ", "length", "passage"), 256)
    )
    passages = materialize(spans.select("digest", "length", "passage").distinct())
    matches = materialize(_find_window_matches(passages, windows))

    covered = matches.select(
        "digest", F.explode(F.sequence("first", "last")).alias("word")
    )
    hits = covered.groupBy("digest").agg(F.collect_set("word").alias("hits"))
    items = matches.select("digest", "window").distinct().join(item_windows, "window")
    items = items.groupBy("digest").agg(F.collect_set("item_id").alias("item_ids"))

    def collect_union(arrays: Column) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(arrays)))

    verified = attach(spans, hits.join(items, "digest"), ["digest"], "inner")
    per_doc = verified.groupBy(*IDENTITY_COLUMNS).agg(
        F.size(
            collect_union(F.transform("hits", lambda pos: pos + F.col("start")))
        ).alias("n_hit"),
        F.sort_array(collect_union(F.col("item_ids"))).alias("item_ids"),
    )
    return attach(scanned, per_doc, IDENTITY_COLUMNS).select(
        *IDENTITY_COLUMNS,
        "n_words",
        F.zeroifnull("n_hit").cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows that contain any benchmark window, preserving all columns."""
    contaminated = measure_contamination(docs, benchmark, window_words).filter(
        F.col("n_hit") > 0
    )
    return exclude_identities(docs, materialize(contaminated.select(*IDENTITY_COLUMNS)))


def _extract_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    lowered = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    items = with_columns_evaluated_once(
        benchmark.select("item_id", "text"), words=extract_words(lowered, WORD_PATTERN)
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    exploded = items.filter(F.size("words") > 0).withColumn("start", F.explode(starts))
    return exploded.select(
        "item_id", F.slice("words", "start", window_words).alias("window")
    ).distinct()


def _build_shingle_bitmap(windows: DataFrame) -> np.ndarray:
    """Build a bitmap with a bit set for each hashed (shingle, window length) pair."""

    def compute_bit_indices(block: Block) -> list:
        words = TokenizedTexts.find(block.data, block.bounds)
        lengths = np.diff(words.bounds)[offsets_to_segment_ids(words.bounds)]
        remaining = words.remaining()
        bit_indices = [
            _hash_to_bit_indices(words, length)[
                (lengths == length) & (remaining >= min(length, _SHINGLE_WORDS))
            ]
            for length in np.unique(lengths).tolist()
        ]
        return [np.unique(np.concatenate(bit_indices))]

    texts = windows.select(F.array_join("window", " ").alias("text"))
    by_chunk = map_blocks(texts, compute_bit_indices, "slot int").groupBy(
        F.shiftright("slot", 6)
    )
    chunk_indices, masks = (
        by_chunk.agg(F.expr("bit_or(shiftleft(1L, slot & 63))")).toArrow().columns
    )
    bitmap = np.zeros(_BITMAP_BITS // 64, np.int64)
    bitmap[chunk_indices.to_numpy()] = masks.to_numpy()
    return bitmap


def _hash_to_bit_indices(words: TokenizedTexts, window_length: int) -> np.ndarray:
    hashes = words.shingle_hashes(min(window_length, _SHINGLE_WORDS)) + window_length
    return hashes.view(np.int64) & (_BITMAP_BITS - 1)


def _find_candidate_spans(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each row's ``n_words`` and its candidate spans (``stretches``) per window length."""
    lengths = [
        length for (length,) in windows.select(F.size("window")).distinct().collect()
    ]
    bitmap = docs.sparkSession.sparkContext.broadcast(_build_shingle_bitmap(windows))

    def scan_block(block: Block) -> list:
        words = TokenizedTexts.find(block.data.lower(), block.bounds, WORD_PATTERN)
        spans: list[list] = [[] for _ in range(len(block))]
        remaining = words.remaining()
        for length in lengths:
            shingle_size = min(length, _SHINGLE_WORDS)
            bit_indices = _hash_to_bit_indices(words, length)
            hit_mask = (
                bitmap.value[bit_indices >> 6] >> (bit_indices & 63) & 1 > 0
            ) & (remaining >= shingle_size)
            # Insert a separator before each text so that runs cannot cross document boundaries.
            padded_mask = np.insert(hit_mask, words.bounds[:-1], False)
            starts, stops = find_true_runs(padded_mask)
            n_words = stops - starts + shingle_size - 1
            starts -= np.searchsorted(words.bounds[:-1] + np.arange(len(block)), starts)
            for start, n in zip(starts[n_words >= length], n_words[n_words >= length]):
                passage = words.data[words.starts[start] : words.stops[start + n - 1]]
                text_idx, position = words.places(start)
                spans[text_idx].append(
                    (length, position, passage.decode(errors="replace"))
                )
        return [np.diff(words.bounds), spans]

    schema = "n_words long, stretches array<struct<length: int, start: int, passage: string>>"
    return map_texts(select_with_identity(docs), scan_block, schema, IDENTITY_COLUMNS)


def _find_window_matches(passages: DataFrame, windows: DataFrame) -> DataFrame:
    """Find each ``window`` match, with its ``first`` and ``last`` word positions in the passage."""
    passages = with_columns_evaluated_once(
        passages, words=extract_words(F.col("passage"), WORD_PATTERN)
    )
    # For each shingle, keep only the context words that a window containing it could cover.
    max_context = F.col("length") - _shingle_size()
    n_before = F.least("offset", max_context)
    context = F.slice(
        "words", F.col("offset") - n_before + 1, n_before + F.col("length")
    )
    corpus_shingles = _explode_shingles(passages, "words").select(
        "digest",
        "shingle",
        F.col("offset").alias("position"),
        n_before.alias("before"),
        context.alias("nearby"),
    )
    candidates = corpus_shingles.join(
        materialize(_select_rarest_shingles(windows, corpus_shingles)), "shingle"
    )
    window_start = F.col("before") - F.col("offset")
    in_bounds = (window_start >= 0) & (
        window_start + F.size("window") <= F.size("nearby")
    )
    is_equal = F.slice("nearby", window_start + 1, F.size("window")) == F.col("window")
    first = F.col("position") - F.col("offset")
    return candidates.filter(F.when(in_bounds, is_equal)).select(
        "digest",
        "window",
        first.alias("first"),
        (first + F.size("window") - 1).alias("last"),
    )


def _select_rarest_shingles(
    windows: DataFrame, corpus_shingles: DataFrame
) -> DataFrame:
    """For each window, select the ``shingle`` with the fewest join pairs, and its ``offset``."""
    window_shingles = _explode_shingles(
        windows.withColumn("length", F.size("window")), "window"
    )
    corpus_counts = corpus_shingles.groupBy("shingle").agg(
        F.count("*").alias("in_corpus")
    )
    window_counts = window_shingles.groupBy("shingle").agg(
        F.count("*").alias("in_windows")
    )
    with_counts = attach(
        window_shingles, corpus_counts.join(window_counts, "shingle"), ["shingle"]
    )
    n_pairs = F.zeroifnull(
        F.col("in_corpus").cast("double") * F.col("in_windows")
    ).alias("pairs")
    rarest = with_counts.groupBy("window").agg(
        F.min(F.struct(n_pairs, "shingle", "offset")).alias("min")
    )
    return rarest.filter(F.col("min.pairs") > 0).select(
        "window", "min.shingle", "min.offset"
    )


def _explode_shingles(rows: DataFrame, words: str) -> DataFrame:
    offsets = F.sequence(F.lit(0), F.size(words) - _shingle_size())
    shingle = F.xxhash64("length", F.slice(words, F.col("offset") + 1, _shingle_size()))
    return rows.withColumn("offset", F.explode(offsets)).withColumn("shingle", shingle)


def _shingle_size() -> Column:
    return F.least("length", F.lit(_SHINGLE_WORDS))
