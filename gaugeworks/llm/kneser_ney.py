"""An interpolated modified Kneser-Ney language model with counts stored in Spark DataFrames.

Based on Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling"
(1998). The model operates on UTF-8 bytes, so it handles all scripts without a tokenizer and has no
out-of-vocabulary symbols. Each n-gram is packed losslessly into a long as a leading 1 bit followed
by its bytes. Dropping the last byte gives its context.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.lineage import materialize
from gaugeworks.llm.blocks import (
    Block,
    to_list_array,
    map_blocks,
    map_texts,
    sum_segments,
)
from gaugeworks.operators.joins import attach

N_SYMBOLS = 256
# Safe to use as sentinels because neither byte occurs in valid UTF-8.
TEXT_START, TEXT_END = b"\xfe", b"\xff"
# Normalize digits and whitespace, since the specific character says nothing about text quality.
NORMALIZATION_TABLE = bytes.maketrans(b"123456789\t\n\v\f\r", b"000000000     ")
# Discounts for counts of 1, 2 and 3+, used when the training data is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class KneserNey:
    """A fitted byte-level Kneser-Ney model.

    ``grams`` holds the ``count`` and ``discount`` of every n-gram up to ``order``, without pruning.
    ``contexts`` holds each context's ``total`` count and the discount mass ``reserved`` for the
    next lower order.
    """

    order: int
    grams: DataFrame
    contexts: DataFrame
    n_symbols: int

    @classmethod
    def fit(cls, train_docs: DataFrame, order: int = 5) -> KneserNey:
        """Fit on the full ``text`` of every row. Empty input gives a uniform byte distribution."""
        if not 2 <= order <= 7:
            raise ValueError("The order must be 2 to 7.")

        def count_ngrams(block: Block) -> list:
            return pc.value_counts(_extract_ngrams(block, order)[0]).flatten()

        block_counts = map_blocks(
            train_docs.where(F.col("text") != ""), count_ngrams, "gram long, count long"
        )
        highest_order = materialize(
            block_counts.groupBy("gram").agg(F.sum("count").alias("count"))
        )
        # Lower-order n-grams use continuation counts: the number of distinct preceding bytes.
        extensions = (
            _explode_ngram_sizes(highest_order, order - 1)
            .select("size", _suffix("size + 1"))
            .distinct()
        )
        lower_orders = extensions.groupBy("size", _suffix("size")).count()
        counts = materialize(lower_orders).unionByName(
            highest_order.withColumn("size", F.lit(order))
        )

        count_stats = counts.groupBy("size").agg(
            F.array(*[F.count_if(F.col("count") == k) for k in (1, 2, 3, 4)]),
            F.sum("count"),
        )
        discounts_by_size = [FALLBACK_DISCOUNTS] * order
        n_symbols = 0
        for size, counts_of_counts, total in count_stats.collect():
            discounts_by_size[size - 1], n_symbols = discounts(counts_of_counts), max(
                n_symbols, total
            )
        discount_table = F.array(*[F.lit(list(values)) for values in discounts_by_size])
        discount = discount_table[F.col("size") - 1][F.least("count", F.lit(3)) - 1]
        grams = counts.select("gram", "count", discount.alias("discount"))
        contexts = grams.groupBy(F.shiftright("gram", 8).alias("context")).agg(
            F.sum("count").alias("total"), F.sum("discount").alias("reserved")
        )
        return cls(order, grams, materialize(contexts), n_symbols)

    def log_probabilities(self, query_grams: DataFrame) -> DataFrame:
        """Return ``log_p``, the log probability of each ``gram``'s last byte given its context.

        Input n-grams must be full-length but may be unseen in training. Their suffixes of every
        order are joined with both count tables, partition by partition.
        """
        suffixes = _explode_ngram_sizes(
            query_grams.select("gram").distinct(), self.order
        ).select(F.col("gram").alias("whole"), "size", _suffix("size"))
        discounted_counts = attach(suffixes, self.grams, ["gram"]).select(
            "whole",
            "size",
            F.shiftright("gram", 8).alias("context"),
            F.zeroifnull(F.col("count") - F.col("discount")).alias("kept"),
        )
        terms = attach(discounted_counts, self.contexts, ["context"])

        def normalize(col_name: str, size: int, default: float) -> Column:
            ratio = F.max(
                F.when(F.col("size") == size, F.col(col_name) / F.col("total"))
            )
            return F.coalesce(ratio, F.lit(default))

        probability = F.lit(1 / N_SYMBOLS)
        for size in range(1, self.order + 1):
            probability = (
                normalize("kept", size, 0.0)
                + normalize("reserved", size, 1.0) * probability
            )
        return terms.groupBy(F.col("whole").alias("gram")).agg(
            F.log(probability).alias("log_p")
        )

    def perplexities(
        self,
        docs: DataFrame,
        carry: Sequence[str] = ("doc_id",),
        hot_share: float = 2.5e-7,
    ) -> DataFrame:
        """Return the ``carry`` columns and per-byte ``perplexity`` (null for null or empty text).

        Documents are joined with the model on their n-grams. Any n-gram that makes up at least
        ``hot_share`` of the training text is treated as a hot key. To avoid join skew, hot keys are
        scored once and sent to every task; there are at most ``1 / hot_share`` of them.
        ``hot_share`` does not affect the result.
        """
        is_highest_order = F.col("gram") >= 1 << 8 * self.order
        hot_keys = self.grams.where(
            is_highest_order & (F.col("count") >= hot_share * self.n_symbols)
        )
        hot_grams, hot_log_probs = (
            c.to_numpy() for c in self.log_probabilities(hot_keys).toArrow().columns
        )
        hot_index, hot_log_probs, order = (
            pd.Index(hot_grams),
            np.append(hot_log_probs, 0),
            self.order,
        )

        def split_hot_and_cold(block: Block) -> list:
            grams, bounds = _extract_ngrams(block, order)
            lookup_indices = hot_index.get_indexer(grams)
            cold_positions = np.flatnonzero(lookup_indices < 0)
            text_indices = np.searchsorted(bounds, cold_positions, "right") - 1
            cold_counts = pa.table(
                {"text": text_indices, "gram": grams[cold_positions]}
            )
            cold_counts = cold_counts.group_by(["text", "gram"], use_threads=False)
            cold_counts = cold_counts.aggregate([([], "count_all")]).sort_by("text")
            text_indices, *columns = (
                column.to_numpy() for column in cold_counts.columns
            )
            offsets = np.searchsorted(text_indices, np.arange(len(bounds)))
            list_arrays = [to_list_array(column, offsets) for column in columns]
            return [
                np.diff(bounds),
                sum_segments(hot_log_probs[lookup_indices], bounds),
                *list_arrays,
            ]

        schema = "n_symbols long, hot_log_p double, gram array<long>, times array<long>"
        rows = map_texts(
            docs.select("text", F.struct(*carry).alias("row")),
            split_hot_and_cold,
            schema,
            ["row"],
        )
        rows = materialize(rows.withColumn("row_id", F.monotonically_increasing_id()))
        cold_grams = rows.select("row_id", F.inline(F.arrays_zip("gram", "times")))
        scored = attach(
            cold_grams,
            materialize(self.log_probabilities(cold_grams)),
            ["gram"],
            "inner",
        )
        cold_sums = scored.groupBy("row_id").agg(
            F.sum(F.col("times") * F.col("log_p")).alias("log_p")
        )
        entropy = -(F.col("hot_log_p") + F.zeroifnull("log_p")) / F.col("n_symbols")
        perplexity = F.when(F.col("n_symbols") > 1, F.round(F.exp(entropy), 6))
        passthrough_cols = [
            F.col("row")[name].alias(name) for name in carry if name != "perplexity"
        ]
        return rows.join(cold_sums, "row_id", "left").select(
            *passthrough_cols, perplexity.alias("perplexity")
        )


def discounts(counts_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate discounts for counts of 1, 2 and 3+ from the number of n-grams seen 1 to 4 times."""
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    estimates = tuple(
        k - (k + 1) * scale * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _explode_ngram_sizes(grams: DataFrame, max_size: int) -> DataFrame:
    return grams.withColumn("size", F.explode(F.lit(list(range(1, max_size + 1)))))


def _suffix(size_expr: str) -> Column:
    marker = f"shiftleft(1L, 8 * ({size_expr}))"
    return F.expr(f"{marker} | (gram & ({marker} - 1))").alias("gram")


def _extract_ngrams(block: Block, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and end-of-text sentinel, plus per-text offsets."""
    padding = TEXT_START * (order - 1)
    padded = b"".join(padding + text + TEXT_END for text in block.texts()).translate(
        NORMALIZATION_TABLE
    )
    byte_windows = np.ndarray(len(padded), ">i8", bytes(7) + padded, strides=(1,))
    text_indices = np.arange(len(block) + 1)
    padding_indices = (block.bounds + order * text_indices)[:-1, None] + np.arange(
        order - 1
    )
    marker = 1 << 8 * order
    return (
        np.delete(byte_windows & (marker - 1) | marker, padding_indices.ravel()),
        block.bounds + text_indices,
    )
