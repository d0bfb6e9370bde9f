"""Hamming distance self-join of 64-bit fingerprints using binary tries.

The join traverses pairs of trie nodes, counts the bits in which their paths differ, and prunes a
pair once that count exceeds ``max_distance``.

Nothing can be pruned near the root, so those levels are skipped. When split into
``max_distance + 2`` segments, two fingerprints within the threshold match in at least two. One trie
is built for each combination of two segments, using them as the prefix, and traversal starts by
pairing each node at the end of that prefix with itself. Spark then splits node pairs that hold too
many fingerprints for one task, and tasks traverse the rest locally. Tasks also prune pairs that are
already connected, so dense clusters do not cause quadratic runtime or edge counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.lineage import materialize
from gaugeworks.operators.frames import union_all
from gaugeworks.operators.joins import attach

MAX_PAIR_FINGERPRINTS = 50_000

# A node is identified by its zero-padded path prefix; ``height`` is the number of padding bits.
_NODE_PAIR_KEYS = ("trie", "height", "low", "high")
_LEVELS_PER_PASS = 4
_PAIRS_PER_STEP = 1 << 16


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    max_pair_fingerprints: int = MAX_PAIR_FINGERPRINTS,
) -> DataFrame:
    """Return ``(fingerprint, linked)`` edges that connect near-duplicate fingerprints.

    The edges form the same connected components as the set of all pairs within ``max_distance``.
    The input must be unique on ``fingerprint``. ``max_pair_fingerprints`` must be at least 2 and
    only affects how the work is partitioned.
    """
    if not 0 <= max_distance <= 62 or max_pair_fingerprints < 2:
        raise ValueError(
            "The budget must be 0 to 62 bits, and the limit at least 2 fingerprints."
        )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_node_pair(batches):
            yield _find_spanning_edges(table, max_distance)

    members = union_all(
        _split_oversized_pairs(
            _build_root_pairs(fingerprints, max_distance),
            max_distance,
            max_pair_fingerprints,
        )
    )
    sorted_members = members.repartition(*_NODE_PAIR_KEYS).sortWithinPartitions(
        *_NODE_PAIR_KEYS, "path"
    )
    return sorted_members.mapInArrow(
        find_partition_edges, "fingerprint long, linked long"
    )


def _build_root_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Compute each fingerprint's ``path`` in each trie and pair its starting node with itself."""
    bounds = [64 * i // (max_distance + 2) for i in range(max_distance + 3)]
    segments = [(start, stop - start) for start, stop in zip(bounds, bounds[1:])]

    def append_segment(path: Column, segment: tuple[int, int]) -> Column:
        start, width = segment
        bits = F.shiftright("fingerprint", start).bitwiseAND((1 << width) - 1)
        return F.shiftleft(path, width).bitwiseOR(bits)

    def build_entry(prefix_segments: tuple) -> Column:
        order = [
            *prefix_segments,
            *[segment for segment in segments if segment not in prefix_segments],
        ]
        height = 64 - sum(width for _, width in prefix_segments)
        path = reduce(append_segment, order, F.lit(0).cast("long"))
        return F.struct(path.alias("path"), F.lit(height).alias("height"))

    entries = F.posexplode(F.array(*map(build_entry, combinations(segments, 2)))).alias(
        "trie", "entry"
    )
    paths = fingerprints.select("fingerprint", entries).select(
        "fingerprint", "trie", "entry.*"
    )
    return paths.withColumns({"low": _node_prefix(), "high": _node_prefix()})


def _split_oversized_pairs(
    members: DataFrame, max_distance: int, max_rows: int
) -> Iterator[DataFrame]:
    """Split oversized node pairs into child pairs until each has at most ``max_rows`` rows."""
    while True:
        has_both_nodes = (F.min(_node_prefix()) == F.col("low")) & (
            F.max(_node_prefix()) == F.col("high")
        )
        sizes = members.groupBy(*_NODE_PAIR_KEYS).agg(
            F.count("*").alias("n"), has_both_nodes.alias("alive")
        )
        oversized = materialize(sizes.filter(F.col("n") > max_rows))
        if oversized.isEmpty():
            yield members
            return
        yield attach(members, oversized, _NODE_PAIR_KEYS, "left_anti")
        members = attach(
            members, oversized.filter("alive"), _NODE_PAIR_KEYS, "left_semi"
        )
        members = materialize(_expand_child_pairs(members, max_distance))


def _expand_child_pairs(members: DataFrame, max_distance: int) -> DataFrame:
    """Pair each fingerprint's child node with the other node's children within ``max_distance``."""
    levels = f"least(height, {_LEVELS_PER_PASS})"
    children = members.selectExpr(
        "fingerprint",
        "trie",
        "path",
        f"height - {levels} AS child_height",
        "low ^ high ^ shiftleft(shiftright(path, height), height) AS opposite",
        f"explode(sequence(0L, shiftleft(1L, {levels}) - 1)) AS branch",
    ).withColumnRenamed("child_height", "height")
    node = _node_prefix()
    other_node = F.expr("opposite | shiftleft(branch, height)")
    candidates = children.filter(
        F.bit_count(node.bitwiseXOR(other_node)) <= max_distance
    )
    paired = candidates.withColumns(
        {"low": F.least(node, other_node), "high": F.greatest(node, other_node)}
    )
    return paired.select(*members.columns)


def _node_prefix() -> Column:
    return F.expr("shiftleft(shiftright(path, height), height)")


@dataclass(frozen=True)
class _TrieForest:
    """Path-compressed tries, stored as leaves followed by an internal node per adjacent pair."""

    path: np.ndarray
    height: np.ndarray
    children: np.ndarray
    end_leaves: np.ndarray

    @classmethod
    def of(cls, paths: np.ndarray, same_trie: np.ndarray) -> _TrieForest:
        """Build the tries bottom-up from sorted paths by merging adjacent subtries."""
        n = len(paths)
        powers = np.uint64(1) << np.arange(64, dtype=np.uint64)
        heights = np.searchsorted(powers, paths[:-1] ^ paths[1:], "right") * same_trie
        children = np.zeros((2, 2 * n - 1), np.int64)
        end_leaves = np.tile(np.arange(2 * n - 1) % n, (2, 1))
        roots, other_end = np.arange(n), np.arange(n)
        for height in np.unique(heights[same_trie]):
            splits = np.flatnonzero(heights == height)
            children[:, n + splits] = roots[splits], roots[splits + 1]
            end_leaves[:, n + splits] = first, last = (
                other_end[splits],
                other_end[splits + 1],
            )
            roots[first] = roots[last] = n + splits
            other_end[first], other_end[last] = last, first
        height = np.concatenate([np.zeros(n), heights]).astype(np.uint64)
        return cls(np.concatenate([paths, paths[:-1]]), height, children, end_leaves)

    def connect(self, branch_nodes: np.ndarray, max_distance: int) -> np.ndarray:
        """Union leaves within ``max_distance`` whose paths diverge at ``branch_nodes``.

        Return the union-find root of each leaf.
        """
        roots = np.arange((len(self.path) + 1) // 2)
        components = self._groups(roots)
        pending = [self.children[:, branch_nodes]]
        while pending:
            pairs = pending.pop()
            if pairs.shape[1] > _PAIRS_PER_STEP:
                pending += np.array_split(pairs, 2, axis=1)
                continue
            higher, lower = np.where(np.less(*self.height[pairs]), pairs[::-1], pairs)
            height = self.height[higher]
            distance = np.bitwise_count(
                (self.path[higher] ^ self.path[lower]) >> height
            )
            is_candidate = (distance <= max_distance) & (
                components[higher] != components[lower]
            )
            if (leaf_mask := is_candidate & (height == 0)).any():
                roots = _union_components(roots, pairs[:, leaf_mask])
                components = self._groups(roots)
            if (internal_mask := is_candidate & (height > 0)).any():
                children = self.children[:, higher[internal_mask]].ravel()
                pending.append(np.stack([children, np.tile(lower[internal_mask], 2)]))
        return roots

    def _groups(self, roots: np.ndarray) -> np.ndarray:
        """Label each node with its leaves' shared union-find root, or a unique id if they differ."""
        first, last = self.end_leaves
        run_ids = np.cumsum(np.diff(roots, prepend=0) != 0)
        return np.where(
            run_ids[first] == run_ids[last], roots[first], ~np.arange(len(first))
        )


def _find_spanning_edges(table: pa.Table, max_distance: int) -> pa.RecordBatch:
    fingerprints, paths, heights, low, high = (
        table[name].to_numpy()
        for name in ("fingerprint", "path", "height", "low", "high")
    )
    n = len(paths)
    same_pair = _next_has_same_node_pair(table)
    forest = _TrieForest.of(paths.view(np.uint64), same_pair)
    # For two distinct nodes, only compare across them; each node's self-pair covers the rest.
    should_traverse = (low == high)[1:] | (forest.height[n:] > heights[1:])
    roots = forest.connect(
        n + np.flatnonzero(same_pair & should_traverse), max_distance
    )
    non_root = roots != np.arange(n)
    return pa.record_batch(
        {"fingerprint": fingerprints[non_root], "linked": fingerprints[roots[non_root]]}
    )


def _union_components(parents: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Union the components of each pair, pointing every member to its component's lowest index."""
    while (pairs := parents[pairs[:, np.not_equal(*parents[pairs])]]).size:
        np.minimum.at(parents, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
    return parents


def _next_has_same_node_pair(table: pa.Table) -> np.ndarray:
    """For each row except the last, check whether the next row belongs to the same node pair."""
    return np.all(
        [np.diff(table[name].to_numpy()) == 0 for name in _NODE_PAIR_KEYS], axis=0
    )


def _rebatch_by_node_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted rows so that no node pair is split across batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        last_start = (
            int(np.flatnonzero(~_next_has_same_node_pair(table)).max(initial=-1)) + 1
        )
        if last_start:
            yield table[:last_start]
        buffered = table[last_start:].to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)
