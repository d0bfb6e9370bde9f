"""Queries that run each corpus operator with production settings on a full corpus table.

Large outputs such as token ids and deduplicated texts are reported as SHA-256 digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.llm.bpe import BytePairCodec
from gaugeworks.llm.corpus import read_table
from gaugeworks.llm.decontamination import measure_contamination
from gaugeworks.llm.hard_negatives import HardNegativeMiner, is_hundredth
from gaugeworks.llm.kneser_ney import KneserNey
from gaugeworks.llm.language import fit_language_model
from gaugeworks.llm.phrases import PhraseMiner
from gaugeworks.llm.quality import classify_quality, filter_trusted_documents
from gaugeworks.llm.secret_scan import PATTERNS, SecretScanner, bootstrap_samples
from gaugeworks.llm.simhash import near_duplicate_groups
from gaugeworks.llm.site_templates import extract_main_text
from gaugeworks.llm.substrings import SubstringDeduplicator
from gaugeworks.llm.token_counts import WordPieceCounter
from gaugeworks.llm.toxicity import ToxicityTrainer, sample_per_label
from gaugeworks.llm.vocabularies import (
    BPE_FILE,
    WORD_PIECE_FILE,
    load_sentencepiece_vocabulary,
    get_tokenizer_path,
)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and keep flag, using a model of all trusted documents."""
    docs = read_table(spark, data_dir, "documents")
    model = KneserNey.fit(
        filter_trusted_documents(docs, read_table(spark, data_dir, "labels"))
    )
    return classify_quality(docs, model)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document of its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return model.identify(docs, carry=("doc_id", "held_out"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, and count and hash the pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    docs = read_table(spark, data_dir, "documents")
    findings = SecretScanner.fit(bootstrap_samples(docs)).scan(docs, whole_matches=True)
    return findings.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ],
        F.sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def bpe_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    codec = BytePairCodec(get_tokenizer_path(BPE_FILE))
    return codec.round_trip(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_template_lines")


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and word pieces in each document."""
    counter = WordPieceCounter(
        load_sentencepiece_vocabulary(get_tokenizer_path(WORD_PIECE_FILE))
    )
    return counter.count(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize matched items."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return measure_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicate passages, and hash the remaining text."""
    deduplicated = SubstringDeduplicator().remove_repeats(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2-5 words that occur at least 100 times."""
    return (
        PhraseMiner()
        .collocations(read_table(spark, data_dir, "documents"))
        .selectExpr(
            "lang",
            "rank",
            "phrase",
            "count a",
            "left_count l",
            "right_count r",
            "n_words n",
            "score",
        )
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the 20% marked ``held_out`` from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(
        0
    )
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = ToxicityTrainer().fit(sample_per_label(docs, labels.filter(~held_out)))
    return model.score(
        docs.withColumn("held_out", held_out), carry=("doc_id", "held_out")
    )


def hard_negative_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine five positives, each with five hard negatives, for every hundredth embedding."""
    return HardNegativeMiner().mine(
        read_table(spark, data_dir, "embeddings"), is_hundredth
    )
