"""Hard negative mining for contrastive training.

Hard negatives are rows with a different label from the anchor that score just below a positive.

The search is exact. Anchors and candidates are hash-partitioned into blocks of bounded size, and
each pair of blocks is cogrouped into one task. The task runs a tiled matrix multiplication and
keeps only top-k heaps, which Spark then merges across blocks. A first pass finds each anchor's
positives, and a second finds the negatives in the score range below each positive.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.lineage import materialize
from gaugeworks.llm.strassen import OVERFLOW, inner_products
from gaugeworks.metrics import Metrics, write_with_metrics

_FULL_SCORE_RANGE = (OVERFLOW + 1, np.iinfo(np.int64).max)
_EMPTY_SCORE_RANGE = (1, 0)
_RESULT_COLUMNS = ("anchor_id", "positive_id", "positive_score", "id", "score")

EmbeddingArrays = tuple[np.ndarray, np.ndarray, np.ndarray]


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return each row's ``id``, ``label`` and integer ``vector`` of ``floor(scale * x)``.

    A row is dropped if its ``vec_id``, ``label`` or ``embedding`` is null, or if a component is
    null, is not finite or overflows 64 bits. Rows are deduplicated by id, keeping the smallest
    ``(label, vector)``.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    fits_int64 = F.forall(scaled, lambda x: F.abs(x) < float(2**63))
    row = F.struct("label", F.transform(scaled, lambda x: F.floor(x)).alias("vector"))
    valid_rows = embeddings.filter(
        fits_int64 & F.isnotnull("vec_id") & F.isnotnull("label")
    )
    by_id = valid_rows.groupBy(F.col("vec_id").cast("long").alias("id"))
    return by_id.agg(F.min(row).alias("row")).select("id", "row.*")


def is_hundredth(vec_id: Column) -> Column:
    """Check whether the id is divisible by 100. This is the standard anchor predicate."""
    return vec_id % 100 == 0


class TopKHeaps:
    """One min-heap per anchor, holding its ``size`` highest-scoring candidates.

    The top k of a union are among the top k of its parts, so heaps can be merged in any order.
    """

    def __init__(self, n_anchors: int, size: int) -> None:
        self.size = size
        self._heaps: list[list[tuple[int, int]]] = [[] for _ in range(n_anchors)]
        self._floors = np.full(n_anchors, OVERFLOW)

    def offer(self, scores: np.ndarray, eligible: np.ndarray, ids: np.ndarray) -> None:
        """Add a tile of scores. Ids must increase within and across tiles so lower ids win ties."""
        remaining = np.where(eligible, scores, OVERFLOW)
        anchors = np.arange(len(remaining))
        for _ in range(self.size):
            best_columns = remaining.argmax(axis=1)
            improved = np.flatnonzero(remaining[anchors, best_columns] > self._floors)
            if not len(improved):
                return
            for anchor_idx, column in zip(
                improved.tolist(), best_columns[improved].tolist()
            ):
                heap = self._heaps[anchor_idx]
                entry = (int(remaining[anchor_idx, column]), -int(ids[column]))
                (heapq.heappush if len(heap) < self.size else heapq.heapreplace)(
                    heap, entry
                )
                if len(heap) == self.size:
                    self._floors[anchor_idx] = heap[0][0]
            remaining[anchors, best_columns] = OVERFLOW

    def __iter__(self) -> Iterator[tuple[int, int, int]]:
        """Yield ``(anchor index, candidate id, score)`` for each heap entry."""
        for anchor_idx, heap in enumerate(self._heaps):
            yield from ((anchor_idx, -negated_id, score) for score, negated_id in heap)


@dataclass(frozen=True)
class HardNegativeMiner:
    """Finds ``n_negatives`` for each of an anchor's ``n_positives``.

    ``window_pct`` is the inclusive range for a negative's score, as percentages of the positive's.
    A block holds about ``block_values`` vector components, and ``tile`` is the tile shape as
    (anchors, candidates). Neither the block size nor the tile shape affects the result.
    """

    n_positives: int = 5
    n_negatives: int = 5
    window_pct: tuple[int, int] = (80, 100)
    scale: int = 256
    block_values: int = 2**21
    tile: tuple[int, int] = (128, 2048)

    def mine(
        self, embeddings: DataFrame, is_anchor: Callable[[Column], Column]
    ) -> DataFrame:
        """Return ``(anchor_id, positive_id, negative_id)`` triplets with their rank and scores.

        ``is_anchor`` selects anchors by id, and all rows from :func:`quantize` are candidates.
        A score is the integer inner product with the anchor. Shorter vectors are zero-padded, and
        pairs whose score overflows 64 bits are skipped. Candidates are ranked by descending score,
        then ascending id. Positives are other rows with the anchor's label. Fewer triplets are
        returned if too few rows qualify, and none if the input is empty.
        """
        rows, metrics = write_with_metrics(
            quantize(embeddings, self.scale).withColumn(
                "is_anchor", is_anchor(F.col("id"))
            ),
            materialize,
            n_rows=F.count("*"),
            n_anchors=F.count_if("is_anchor"),
            width=F.greatest(F.max(F.size("vector")), F.lit(1)),
        )
        anchors = rows.filter("is_anchor")
        positive = F.struct("id", "score")
        self_paired = anchors.withColumn("score", F.lit(0)).withColumn(
            "positives", F.array(positive)
        )
        positive_search = _BlockSearch(self.n_positives, None, metrics.width, self.tile)
        by_anchor = self._search(positive_search, self_paired, rows, metrics).groupBy(
            "anchor_id"
        )
        positives = by_anchor.agg(F.collect_list(positive)).toDF("id", "positives")
        negative_search = _BlockSearch(
            self.n_negatives, self.window_pct, metrics.width, self.tile
        )
        return self._search(
            negative_search, anchors.join(positives, "id"), rows, metrics
        ).selectExpr(
            "anchor_id",
            "positive_id",
            "rank",
            "id AS negative_id",
            "positive_score",
            "score AS negative_score",
        )

    def _search(
        self,
        search: _BlockSearch,
        anchors: DataFrame,
        rows: DataFrame,
        metrics: Metrics,
    ) -> DataFrame:
        """Run the search on every pair of blocks and merge the partial top-k results."""
        rows_per_block = max(self.block_values // metrics.width, 1)
        n_anchor_blocks = max(math.ceil(metrics.n_anchors / rows_per_block), 1)
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        n_candidate_blocks = max(
            math.ceil(metrics.n_rows / rows_per_block), n_cores // n_anchor_blocks, 1
        )
        left = _replicate_blocks(
            anchors, "down", n_anchor_blocks, "across", n_candidate_blocks
        ).groupBy("down", "across")
        right = _replicate_blocks(
            rows, "across", n_candidate_blocks, "down", n_anchor_blocks
        ).groupBy("down", "across")
        schema = ", ".join(f"{name} long" for name in _RESULT_COLUMNS)
        partial_top_k = left.cogroup(right).applyInArrow(
            lambda lhs, rhs: search(lhs, rhs), schema
        )
        rank_window = Window.partitionBy("anchor_id", "positive_id").orderBy(
            F.desc("score"), "id"
        )
        ranked = partial_top_k.withColumn("rank", F.row_number().over(rank_window))
        return ranked.filter(F.col("rank") <= search.size)


@dataclass(frozen=True)
class _BlockSearch:
    """Finds the top ``size`` candidates in one block for each anchor and each of its ``positives``.

    If ``window_pct`` is set, candidates must have a different label from the anchor. Otherwise they
    must have the same label, excluding the anchor itself.
    """

    size: int
    window_pct: tuple[int, int] | None
    width: int
    tile: tuple[int, int]

    def __call__(self, anchors: pa.Table, rows: pa.Table) -> pa.Table:
        unique_labels = pc.unique(rows["label"])
        results = []
        candidate_arrays = _to_embedding_arrays(
            rows.sort_by("id"), unique_labels, self.width
        )
        for start in range(0, len(anchors), self.tile[0]):
            batch = anchors.slice(start, self.tile[0])
            anchor_arrays = _to_embedding_arrays(batch, unique_labels, self.width)
            results += self._best_rows(
                anchor_arrays, batch["positives"].to_pylist(), candidate_arrays
            )
        return pa.table(
            dict(
                zip(
                    _RESULT_COLUMNS,
                    np.array(results, np.int64).reshape(-1, len(_RESULT_COLUMNS)).T,
                )
            )
        )

    def _best_rows(
        self,
        anchor_arrays: EmbeddingArrays,
        positives: list[list[dict]],
        candidate_arrays: EmbeddingArrays,
    ) -> Iterator[tuple[int, ...]]:
        (anchor_ids, anchor_labels, anchor_vectors), (ids, labels, vectors) = (
            anchor_arrays,
            candidate_arrays,
        )
        # Inclusive (min, max) score bounds, indexed by positive and then by anchor.
        score_ranges = np.full(
            (max(map(len, positives)), len(positives), 2), _EMPTY_SCORE_RANGE
        )
        for anchor_idx, anchor_positives in enumerate(positives):
            score_ranges[: len(anchor_positives), anchor_idx] = [
                self._window(positive["score"]) for positive in anchor_positives
            ]
        heaps = [TopKHeaps(len(positives), self.size) for _ in score_ranges]
        for tile in (
            slice(start, start + self.tile[1])
            for start in range(0, len(ids), self.tile[1])
        ):
            scores = inner_products(anchor_vectors, vectors[tile])
            eligible = (anchor_labels[:, None] == labels[tile]) == (
                self.window_pct is None
            )
            eligible &= anchor_ids[:, None] != ids[tile]
            for heap, bounds in zip(heaps, score_ranges):
                in_range = (bounds[:, :1] <= scores) & (scores <= bounds[:, 1:])
                heap.offer(scores, eligible & in_range, ids[tile])
        for positive_idx, heap in enumerate(heaps):
            for anchor_idx, candidate_id, score in heap:
                yield anchor_ids[anchor_idx], *positives[anchor_idx][
                    positive_idx
                ].values(), candidate_id, score

    def _window(self, positive_score: int) -> tuple[int, int]:
        if self.window_pct is None:
            return _FULL_SCORE_RANGE
        low, high = (percent * positive_score for percent in self.window_pct)
        low = max(-(-low // 100), _FULL_SCORE_RANGE[0])
        high = min(high // 100, _FULL_SCORE_RANGE[1])
        return (low, high) if low <= high else _EMPTY_SCORE_RANGE


def _replicate_blocks(
    rows: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
) -> DataFrame:
    """Hash rows into blocks by unique id and replicate them once per block on the other side."""
    block_id = F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int").alias(block_col)
    # Both sides derive from the same DataFrame, so alias the columns to avoid ambiguous references.
    columns = [F.col(name).alias(name) for name in rows.columns]
    return rows.select(
        *columns,
        block_id,
        F.expr(f"explode(sequence(0, {n_replicas - 1})) AS {replica_col}"),
    )


def _to_embedding_arrays(
    rows: pa.Table, unique_labels: pa.Array, width: int
) -> EmbeddingArrays:
    """Return ids, label indices into ``unique_labels``, and vectors zero-padded to ``width``."""
    vectors = np.zeros((len(rows), width), np.int64)
    has_value = (
        np.arange(width) < pc.list_value_length(rows["vector"]).to_numpy()[:, None]
    )
    vectors[has_value] = pc.list_flatten(rows["vector"]).to_numpy()
    labels = pc.index_in(rows["label"], unique_labels).fill_null(-1)
    return rows["id"].to_numpy(), labels.to_numpy(), vectors
