"""Jobs that run each corpus operator on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``embeddings`` (vec_id,
embedding) and ``pages`` (page_id, url, html). When an operator's output is as large as the corpus,
its job reports sizes and digests instead, so that runs can be compared.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from paystar.llm import byte_bpe
from paystar.llm.approximate_search import nearest_by_cosine
from paystar.llm.credentials import RULES, find_credentials
from paystar.llm.exact_search import top_inner_products
from paystar.llm.html_text import extract_main_text
from paystar.llm.language import identify_languages, train_language_model
from paystar.llm.mixing import mix_sources, word_count
from paystar.llm.near_duplicates import group_near_duplicates
from paystar.llm.repeated_passages import remove_repeated_passages
from paystar.llm.warc import read_warc, write_warc
from paystar.sources.folders import materialize, new_scratch_path

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

SQL_FOLDER = Path(__file__).parent / "sql"
"""DuckDB SQL reference implementations used to cross-check some of the jobs."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the one retained."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ bytes seen in an earlier document, and report sizes and digests."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by integer inner product for every 20th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_inner_products(embeddings, embeddings.filter("vec_id % 20 = 0"), 20)


def cosine_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 5 approximate nearest neighbours, found by LSH, for every 50th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_by_cosine(embeddings, embeddings.filter("vec_id % 50 = 0"), 5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of them to measure accuracy."""
    fold = crc32(col("doc_id").cast("string")) % 4
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    model = train_language_model(docs.filter("NOT held_out"))
    predictions = identify_languages(docs.select("doc_id", "held_out", "text"), model)
    return predictions.drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance the sources and report which documents are sampled, how often and in what order."""
    docs = read_table(spark, data_dir, "documents")
    token_counts = docs.select("doc_id", "source", word_count("text").alias("n_tokens"))
    return mix_sources(materialize(token_counts), tokens=col("n_tokens"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    n_chars = length("text").cast("long").alias("n_chars")
    return extract_main_text(pages).select("page_id", "url", "text", n_chars)


def archive_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages as WARC, by default to a new shared folder, and read the records back."""
    folder = folder or new_scratch_path(spark, "archive")
    write_warc(read_table(spark, data_dir, "pages"), folder)
    return read_warc(spark, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the unlinked spans.

    An unlinked span is reported as its full match, so an assignment starts at the variable name.
    """
    kinds = lit([rule.kind for rule in RULES])

    def normalize_span(span: Column) -> Column:
        return struct(
            when(span.linked, span.start).otherwise(span.match_start).alias("start"),
            array_position(kinds, span.kind).alias("precedence"),
            *(span[name].alias(name) for name in ("end", "kind", "linked")),
        )

    spans = sort_array(transform("spans", normalize_span))
    unlinked_spans = F.filter(spans, lambda span: ~span["linked"])

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(unlinked_spans, lambda span: span["kind"] == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    def format_spans(span_array: Column) -> Column:
        labels = transform(
            span_array, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(labels, ",")

    return find_credentials(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        sha2(format_spans(unlinked_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return tokens_with_digests(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def tokens_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize each document and return its token count, verification digests and ``token_ids``."""
    vocabulary = byte_bpe.read_vocabulary(VOCABULARY_FILE, tokenizer_dir)
    return byte_bpe.encode(docs, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        sha2(byte_bpe.decode("token_ids", vocabulary), 256).alias("decoded_sha256"),
        "token_ids",
    )
