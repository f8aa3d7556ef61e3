"""Corpus pipeline: language ID, deduplication, secret redaction, source mixing and tokenization.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the input columns, including any extra ones. Empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct

from paystar.llm.credentials import redact_credentials
from paystar.llm.frames import checkpoint_to_storage
from paystar.llm.language import identify_languages, train_language_model
from paystar.llm.mixing import mix_sources, word_count
from paystar.llm.near_duplicates import drop_near_duplicates
from paystar.llm.queries import read_table, tokens_with_digests


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier, then drop documents that are ambiguous or have no letters.

    A null ``lang`` is filled with the prediction. If there are no labelled documents to train on,
    every document that contains a letter is kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    identified_df = identify_languages(
        _wrap_in_struct(docs), model, text_col="doc.text"
    ).filter("NOT ambiguous")
    labelled_doc = col("doc").withField("lang", coalesce("doc.lang", "lang_pred"))
    return identified_df.select(labelled_doc.alias("doc")).select("doc.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars`` from the redacted text."""
    return redact_credentials(docs).withColumn("n_chars", length("text").cast("long"))


def even_out_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, targeting the same total word count."""
    mixed_df = mix_sources(
        _wrap_in_struct(docs),
        tokens=word_count("doc.text"),
        id_col="doc.doc_id",
        source_col="doc.source",
    )
    return mixed_df.select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded text."""
    return tokens_with_digests(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("source_mix", even_out_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing to Parquet after each one."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir))
    return docs


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Nest all columns in a ``doc`` struct so that operator output columns cannot overwrite them."""
    return docs.select(struct("*").alias("doc"))
