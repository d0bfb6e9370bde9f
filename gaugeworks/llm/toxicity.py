"""Toxicity classification using a sentence-level SVM with a subsequence string kernel.

The kernel between two sentences is the sum of the subsequence kernel over all their word pairs. It
is approximated with Nystroem landmarks: words that indicate toxicity (cues), and the clean words
most easily confused with them (hard negatives). The fitted SVM assigns every word a weight, so a
sentence's margin is a simple sum. A text gets the score of its most toxic sentence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.lineage import materialize, temporary_tables
from gaugeworks.llm.blocks import Block, map_texts, lengths_to_offsets, slice_by_size
from gaugeworks.llm.sentences import EncodedSentences, tokenize_sentences
from gaugeworks.llm.subsequences import LandmarkIndex, SubsequenceKernel
from gaugeworks.metrics import compute_metrics
from gaugeworks.operators.frames import create_local_df, union_all
from gaugeworks.operators.joins import attach, broadcast_if_small

_MAX_CACHED_WORDS = 1_000_000
_MAX_NEWTON_STEPS = 50

Sentence = Sequence[str]


def sample_per_label(
    docs: DataFrame, labels: DataFrame, max_per_label: int = 10_000
) -> DataFrame:
    """Sample up to ``max_per_label`` documents per label by hash; return ``text`` and ``toxic``."""
    valid = labels.select("doc_id", "toxic").dropna().distinct()
    sampled = union_all(
        valid.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_label)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", "text")
    return texts.join(broadcast_if_small(sampled, 2 * max_per_label), "doc_id").drop(
        "doc_id"
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted SVM: a sentence's margin is ``bias`` plus a weighted sum of word-landmark kernels."""

    landmarks: LandmarkIndex
    coefficients: np.ndarray
    bias: float

    def score(self, docs: DataFrame, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the ``carry`` columns plus ``score``, ``predicted`` and ``evidence`` per text.

        The score maps the highest sentence margin in the full text to [0, 1], with 0.5 at the
        decision boundary. At or above 0.5, ``predicted`` is 1 and ``evidence`` is that sentence's
        highest-weighted word. A text that is null or has no words is scored as an empty sentence.
        Each input row produces one output row.
        """
        # Workers reuse their copy of a broadcast variable across tasks, so cached weights persist.
        weight_cache = docs.sparkSession.sparkContext.broadcast({})

        def score_texts(
            sentences: EncodedSentences,
        ) -> Iterator[tuple[float, int, str | None]]:
            weights = weight_cache.value
            sums = sentences.sums(np.fromiter(map(weights.get, sentences.words), float))
            for start, stop in pairwise(sentences.text_bounds.tolist()):
                top_index = start + sums[start:stop].argmax() if start < stop else None
                score = (
                    1
                    + math.tanh(
                        self.bias + (0 if top_index is None else sums[top_index])
                    )
                ) / 2
                flagged = (
                    sentences[top_index]
                    if top_index is not None and score >= 0.5
                    else ()
                )
                yield score, int(score >= 0.5), max(
                    flagged, key=weights.get, default=None
                )

        def score_block(block: Block) -> list:
            sentences = EncodedSentences.of(block.strings())
            weights = weight_cache.value
            if len(weights) > _MAX_CACHED_WORDS:
                weights.clear()
            uncached = [word for word in sentences.words if word not in weights]
            weights.update(
                zip(
                    uncached, self.landmarks.weigh(uncached, self.coefficients).tolist()
                )
            )
            return [*zip(*score_texts(sentences))]

        return map_texts(
            docs, score_block, "score double, predicted int, evidence string", carry
        )


@dataclass(frozen=True)
class ToxicityTrainer:
    """Fits a :class:`ToxicityModel`, using Spark to select landmarks and training sentences.

    Up to ``max_cues`` toxic cue words form the initial landmarks. Each of ``n_passes`` rounds of
    hard negative mining finds the ``n_suspects`` clean words with the highest current weights and
    adds ``n_decoys`` of them as landmarks. The SVM is trained on at most ``sentences_per_word``
    sentences per cue and hard negative, 39,840 in total by default.

    ``cost`` is the penalty for a margin violation. The data is augmented with obfuscated cues:
    one-word examples with a character inserted, penalized at ``disguise_weight`` times ``cost``.
    Hard negatives are also added as one-word examples; otherwise the model would learn that short
    sentences are toxic.
    """

    kernel: SubsequenceKernel = SubsequenceKernel()
    max_cues: int = 320
    n_passes: int = 3
    n_suspects: int = 1000
    n_decoys: int = 64
    sentences_per_word: int = 12
    cost: float = 3.0
    disguise_weight: float = 1.0

    def fit(self, train_df: DataFrame) -> ToxicityModel:
        """Fit a model on ``text`` (one or more sentences) and ``toxic`` (0 or 1).

        All sentences in a clean text are treated as clean. In a toxic text, only sentences with a
        cue are treated as toxic. Rows are deduplicated, near-duplicate toxic texts are
        downweighted, and rows with a null label are dropped. If no cues are found, the model
        predicts clean for every text.
        """
        with temporary_tables(train_df.sparkSession):
            sentences = materialize(_explode_sentences(train_df), compression="zstd")
            toxic_words = materialize(_weighted_toxic_words(sentences))
            vocabulary = materialize(_vocabulary(sentences, toxic_words))
            cues = self._cues(toxic_words, vocabulary)
            model = ToxicityModel(
                LandmarkIndex(self.kernel, cues), np.ones(len(cues)), -1.0
            )
            if not cues:
                return model
            toxic, clean = self._examples(sentences.filter("toxic"), cues), set()
            for _ in range(self.n_passes):
                hard_negatives = self._suspects(vocabulary, model)
                clean |= self._examples(sentences.filter("NOT toxic"), hard_negatives)
                clean |= {(word,) for word in hard_negatives}
                candidates = [
                    word for word in hard_negatives if word not in model.landmarks.words
                ]
                words = [*model.landmarks.words, *candidates[: self.n_decoys]]
                model = self._solve(
                    LandmarkIndex(self.kernel, words), toxic, clean, cues
                )
        return model

    def _cues(self, toxic_words: DataFrame, vocabulary: DataFrame) -> list[str]:
        """Select words whose toxic share is significant or is the highest in some toxic text."""
        scored = vocabulary.filter("n_toxic > 0").withColumn(
            "share", _toxic_share_lower_bound()
        )
        top_word = F.max(F.struct("share", "word")).alias("best")
        top_per_text = (
            attach(toxic_words, scored, ["word"]).groupBy("text_id").agg(top_word)
        )
        significant = scored.filter(_is_significant(vocabulary)).select("share", "word")
        cues = union_all([top_per_text.select("best.*"), significant]).distinct()
        return [
            row.word
            for row in cues.orderBy(F.desc("share"), "word").take(self.max_cues)
        ]

    def _suspects(self, vocabulary: DataFrame, model: ToxicityModel) -> list[str]:
        def compute_weights(block: Block) -> list:
            return [model.landmarks.weigh(block.strings(), model.coefficients).round(4)]

        clean_words = vocabulary.filter("n_clean > 0")
        scored = map_texts(
            clean_words, compute_weights, "weight double", ["word"], text="word"
        )
        return [
            row.word
            for row in scored.orderBy(F.desc("weight"), "word").take(self.n_suspects)
        ]

    def _examples(self, sentences: DataFrame, words: Sequence[str]) -> set[Sentence]:
        lookup = create_local_df(
            sentences.sparkSession, [{"word": w} for w in words], "word string"
        )
        matched = sentences.withColumn("word", F.explode("words")).join(
            F.broadcast(lookup), "word"
        )
        rank = F.row_number().over(
            Window.partitionBy("word").orderBy(F.xxhash64("words"))
        )
        sampled = matched.withColumn("place", rank).filter(
            F.col("place") <= self.sentences_per_word
        )
        return {tuple(row.words) for row in sampled.select("words").collect()}

    def _solve(
        self,
        landmarks: LandmarkIndex,
        toxic: set[Sentence],
        clean: set[Sentence],
        cues: Sequence[str],
    ) -> ToxicityModel:
        obfuscated = [
            (f"{cue[:i]}*{cue[i:]}",) for cue in cues for i in range(1, len(cue))
        ]
        sizes = len(toxic), len(obfuscated), len(clean)
        labels = np.repeat([1.0, 1.0, -1.0], sizes)
        costs = self.cost * np.repeat([1, self.disguise_weight, 1], sizes)
        projection = landmarks.nystroem_map()
        features = _compute_features(
            [*sorted(toxic), *obfuscated, *sorted(clean)], landmarks, projection
        )
        weights, bias = fit_svm(features, labels, costs)
        return ToxicityModel(landmarks, projection @ weights, bias)


def fit_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with squared hinge loss by Newton's method; return its weights and bias.

    Based on Keerthi and DeCoste (2005). The bias is regularized towards -1, the margin of a clean
    example.
    """

    def compute_slack(params: np.ndarray) -> np.ndarray:
        margins = features @ params[1:].astype(features.dtype) + params[0] - 1
        return np.maximum(1 - labels * margins, 0)

    def loss(params: np.ndarray) -> float:
        return params @ params / 2 + costs @ compute_slack(params) ** 2

    params = np.zeros(1 + features.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        slack = compute_slack(params)
        gradient = params.copy()
        hessian = np.eye(len(params))
        for batch in np.array_split(np.flatnonzero(slack), 16):
            support_vectors = np.column_stack([np.ones(len(batch)), features[batch]])
            gradient -= 2 * (costs * labels * slack)[batch] @ support_vectors
            hessian += 2 * (support_vectors.T * costs[batch]) @ support_vectors
        step = np.linalg.solve(hessian, gradient)
        if step @ gradient < 1e-6 * (1 + loss(params)):
            break
        params = min((params - step / 2**halvings for halvings in range(8)), key=loss)
    return params[1:], float(params[0] - 1)


def _compute_features(
    sentences: list[Sentence], landmarks: LandmarkIndex, projection: np.ndarray
) -> np.ndarray:
    sizes = np.array([*map(len, sentences)])
    features = np.empty((len(sentences), projection.shape[1]), np.float32)
    for batch in slice_by_size(sizes, 16_384):
        words, inverse = np.unique(
            [*chain.from_iterable(sentences[batch])], return_inverse=True
        )
        kernels = np.vstack([*landmarks.likeness(words.tolist())])
        features[batch] = (
            np.add.reduceat(kernels[inverse], lengths_to_offsets(sizes[batch])[:-1])
            @ projection
        )
    return features


def _explode_sentences(train_df: DataFrame) -> DataFrame:
    def split_sentences(block: Block) -> list:
        return [[[*tokenize_sentences(text)] for text in block.strings()]]

    toxic = F.col("toxic").cast("boolean").alias("toxic")
    texts = (
        train_df.select("text", toxic, F.xxhash64("text").alias("text_id"))
        .dropna()
        .distinct()
    )
    rows = map_texts(
        texts, split_sentences, "sentences array<array<string>>", ["text_id", "toxic"]
    )
    return rows.select("text_id", "toxic", F.explode("sentences").alias("words"))


def _weighted_toxic_words(sentences: DataFrame) -> DataFrame:
    """Return one row per toxic text and ``word``, with ``n_toxic`` = 1/n for n near-duplicates.

    Without downweighting, near-duplicates would make every rare word in their text look toxic. n is
    estimated as the median document frequency of the text's word trigrams.
    """
    exploded = sentences.filter("toxic").select(
        "*", F.posexplode("words").alias("at", "word")
    )
    trigram_hash = F.xxhash64(
        *(F.get("words", F.col("at") + offset) for offset in (-1, 0, 1))
    )
    text_words = exploded.groupBy("text_id", "word").agg(
        F.min(trigram_hash).alias("triple")
    )
    with_counts = attach(text_words, text_words.groupBy("triple").count(), ["triple"])
    weights = with_counts.groupBy("text_id").agg(
        (1 / F.median("count")).alias("n_toxic")
    )
    return attach(text_words.drop("triple"), weights, ["text_id"])


def _vocabulary(sentences: DataFrame, toxic_words: DataFrame) -> DataFrame:
    """Compute the toxic and clean document frequencies of each ``word``."""
    clean_words = sentences.filter("NOT toxic").select(
        "text_id", F.explode("words").alias("word")
    )
    by_word = union_all([toxic_words, clean_words.distinct()]).groupBy("word")
    return by_word.agg(
        F.zeroifnull(F.round(F.sum("n_toxic"), 6)).alias("n_toxic"),
        F.count_if(F.isnull("n_toxic")).alias("n_clean"),
    )


def _is_significant(vocabulary: DataFrame) -> Column:
    """Check that a word's ``share`` is closer to 1 than to the base rate, and not by chance.

    At a 50% base rate, 1 in 32 words that occur in five texts occurs only in toxic ones. To correct
    for multiple comparisons, a word must occur in enough toxic texts that fewer than one false
    positive is expected across the vocabulary.
    """
    base_rate = F.zeroifnull(
        F.sum("n_toxic") / F.sum(F.col("n_toxic") + F.col("n_clean"))
    )
    metrics = compute_metrics(vocabulary, usual=base_rate, n_words=F.count("*"))
    expected_false_positives = metrics.n_words * F.pow(metrics.usual, "n_toxic")
    return (F.col("share") > (1 + metrics.usual) / 2) & (expected_false_positives < 1)


def _toxic_share_lower_bound() -> Column:
    """Return the Wilson score lower bound (z = 2) on the toxic share of texts containing a word."""
    n_toxic = F.col("n_toxic")
    n_texts = F.col("n_toxic") + F.col("n_clean")
    error_term = 2 * F.sqrt(n_toxic / n_texts * (n_texts - n_toxic) + 1)
    return (n_toxic + 2 - error_term) / (n_texts + 4)
