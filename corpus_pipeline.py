"""Convert raw documents to training tokens using the ``gaugeworks.llm`` operators.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes
the full output of the previous stage. All but the last return the ``documents`` columns. Every
stage reads texts without truncation, ignores extra columns and maps empty input to empty output.
"""

from __future__ import annotations

import warnings
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.lineage import new_checkpoint_path, temporary_folder, temporary_tables
from gaugeworks.llm.bpe import BytePairCodec
from gaugeworks.llm.corpus import DOCUMENT_COLUMNS, read_table
from gaugeworks.llm.decontamination import drop_contaminated
from gaugeworks.llm.language import LanguageModel, fit_language_model
from gaugeworks.llm.secret_scan import SecretScanner, bootstrap_samples
from gaugeworks.llm.simhash import drop_near_duplicates
from gaugeworks.llm.vocabularies import BPE_FILE, get_tokenizer_path


def keep_identified_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Drop documents whose text is null, contains no letters or has an ambiguous language.

    If ``model`` is omitted, one is fitted on the documents labelled with a ``lang``. If none are
    labelled, emit a warning and keep every text that contains a letter. Otherwise, fill a null
    ``lang`` with the prediction. Duplicate rows are either all kept or all dropped.
    """
    model = model or fit_language_model(docs)
    if not model.languages:
        warnings.warn(
            "No document has a lang, so none is dropped for its language.", stacklevel=2
        )
        return docs.filter(F.col("text").rlike(r"\p{L}")).select(*DOCUMENT_COLUMNS)
    predictions = model.identify(docs, carry=DOCUMENT_COLUMNS)
    identified_docs = predictions.filter(~F.col("ambiguous")).withColumn(
        "lang", F.coalesce("lang", "lang_pred")
    )
    return identified_docs.select(*DOCUMENT_COLUMNS)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, by lowest ``doc_id``. Texts without words form one group."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a ``benchmark`` passage. Null texts and duplicates are kept."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``.

    Returns one row per input row, including duplicates. Null texts become empty strings.
    """
    redacted = SecretScanner.fit(bootstrap_samples(docs)).redact(
        docs, carry=DOCUMENT_COLUMNS
    )
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ``ids``, token count and decoded text for each row.

    Duplicate rows are preserved, and null texts produce no tokens.
    """
    codec = BytePairCodec(get_tokenizer_path(BPE_FILE))
    encoded = codec.round_trip(docs, carry=("doc_id", "lang", "source"))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


PIPELINE_STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and write the result to the new directory ``output_dir``.

    The output defaults to a path in the shared directory. Intermediate tables are also written
    there, read back, and deleted as soon as the next stage completes.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = output_dir or new_checkpoint_path(spark, "tokens")
    with ExitStack() as cleanup_stack:
        for name, stage in PIPELINE_STAGES:
            with cleanup_stack.pop_all():
                is_last = name == PIPELINE_STAGES[-1][0]
                stage_dir = (
                    output_dir
                    if is_last
                    else cleanup_stack.enter_context(temporary_folder(spark))
                )
                with temporary_tables(spark):
                    result = stage(spark, docs, sf_dir)
                    result.write.parquet(stage_dir)
            docs = spark.read.schema(result.schema).parquet(stage_dir)
    return docs
