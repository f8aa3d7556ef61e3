"""End-to-end tests for the corpus pipeline stages."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from paystar.llm import queries
from tests.llm.support import random_text, with_clashing_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
OTHER_SYLLABLES = ["ug", "ox", "ip", "ews", "yf", "ack", "ümp"]


def run_stages(spark, docs_df, output_dir):
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, str(output_dir)).write.parquet(str(output_dir / name))
        docs_df = spark.read.parquet(str(output_dir / name))
        yield docs_df.collect()


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [(n, random_text(n, 60), "aa", "large", 0) for n in range(90)]
    rows += [
        (n, random_text(n, 60, OTHER_SYLLABLES), "bb", None, 0) for n in range(90, 100)
    ]
    rows += [
        (100, None, "aa", "large", 0),
        (101, "", None, None, None),
        (102, "1 2", "bb", "x", 3),
    ]
    rows += [rows[0], (103, f"{rows[1][1]} more", "aa", "large", 0)]
    # The password is a dummy test value.
    rows += [
        (
            104,
            f"{random_text(104, 60, OTHER_SYLLABLES)} password=madeup1",
            None,
            None,
            0,
        )
    ]
    docs_df = spark.createDataFrame(rows, SCHEMA)
    docs_df = with_clashing_columns(docs_df, "score", "doc", "epoch", "key")
    identified, deduplicated, redacted, mixed, tokenized = run_stages(
        spark, docs_df, tmp_path
    )

    assert sorted(row.doc_id for row in identified) == [0, *range(100), 103, 104]
    assert sorted(row.doc_id for row in deduplicated) == [*range(100), 104]
    redacted_row = max(redacted)
    assert redacted_row.text.endswith(" password=[REDACTED]")
    assert (redacted_row.lang, redacted_row.n_chars, len(redacted)) == (
        "bb",
        len(redacted_row.text),
        101,
    )
    source_counts = Counter(row.source for row in mixed)
    assert source_counts["large"] < 70 and source_counts[None] > 30
    for stage_rows in (identified, deduplicated, redacted, mixed):
        assert list(stage_rows[0].asDict()) == docs_df.columns
        assert {row[5:] for row in stage_rows} == {
            ("my score", "my doc", "my epoch", "my key")
        }
    assert Counter((row.doc_id, row.decoded_sha256) for row in tokenized) == Counter(
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest()) for row in mixed
    )


@pytest.mark.parametrize("rows", [[], [(None, "no id or label", None, None, None)]])
def test_preserves_row_count_for_empty_or_unlabelled_input(spark, tmp_path, rows):
    outputs = run_stages(spark, spark.createDataFrame(rows, SCHEMA), tmp_path)
    assert [len(output) for output in outputs] == [len(rows)] * 5


def test_pipeline_retains_nearly_all_distinct_documents(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    cluster_rows = queries.near_duplicates(spark, data_dir).collect()
    distinct_ids = {row.doc_id for row in cluster_rows if row.kept}
    tokenized_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()
    }
    assert len(tokenized_ids ^ distinct_ids) <= 0.02 * len(distinct_ids)
