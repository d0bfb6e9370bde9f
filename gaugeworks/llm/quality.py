"""Quality filtering by perplexity under a language model trained on trusted text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.lineage import materialize
from gaugeworks.llm.kneser_ney import KneserNey
from gaugeworks.llm.sieve import filter_by_keys
from gaugeworks.operators.joins import attach

# Log perplexities are quantized in steps of 0.001. Each language then has a few thousand distinct
# values regardless of its document count, which bounds the size of the exact quantile aggregate.
_STEPS_PER_NAT = 1000


def filter_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that are labelled ``quality`` 1 and not labelled ``toxic``."""
    trusted_labels = labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    )
    return filter_by_keys(
        docs, ["doc_id"], trusted_labels.filter(F.isnotnull("doc_id")), keep_listed=True
    )


def classify_quality(
    docs: DataFrame, model: KneserNey, quantile: float = 0.9
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``perplexity``, the language's ``threshold`` and a ``keep`` flag.

    The threshold is the per-language perplexity ``quantile``, rounded up by at most 0.1%, so
    languages with little trusted text are not filtered more aggressively than others. Documents
    tied at the threshold are kept. A null ``lang`` is treated as a separate language. Null or empty
    texts have no perplexity, are excluded from the quantile and are not kept.
    """
    scores = model.perplexities(docs, carry=("doc_id", "lang"))
    scores = materialize(
        scores.withColumn("step", F.ceil(F.log("perplexity") * _STEPS_PER_NAT))
    )
    threshold_step = F.expr(
        f"percentile_disc({float(quantile)}) WITHIN GROUP (ORDER BY step)"
    )
    thresholds = materialize(
        scores.groupBy("lang").agg(threshold_step.alias("last_step"))
    )
    return attach(scores, thresholds, ["lang"]).select(
        "doc_id",
        "lang",
        "perplexity",
        F.exp(F.col("last_step") / _STEPS_PER_NAT).alias("threshold"),
        F.coalesce(F.col("step") <= F.col("last_step"), F.lit(False)).alias("keep"),
    )
