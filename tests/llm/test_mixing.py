"""Tests for temperature-based source weighting and document sampling."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from paystar.llm import queries
from paystar.llm.mixing import MixConfig, mix_sources, source_weights
from tests.llm.support import get_physical_plan, with_clashing_columns

SCHEMA = "doc_id long, text string, source string"


def weights(spark, config, **token_counts):
    sources_df = spark.createDataFrame(
        list(token_counts.items()), "source string, tokens long"
    )
    return {row.source: row for row in source_weights(sources_df, config).collect()}


def normalized_entropy(*shares):
    return -sum(share * math.log(share) for share in shares) / math.log(len(shares))


def make_skewed_corpus(spark):
    sources = ["web"] * 900 + ["books"] * 80 + [None] * 20
    rows = [
        (doc_id, "w " * (1 + doc_id % 9), source)
        for doc_id, source in enumerate(sources)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_solves_exponent_for_target_entropy(spark):
    result = weights(
        spark, MixConfig(normalized_entropy(0.75, 0.25)), large=900, small=100, empty=0
    )
    assert result["large"].exponent == pytest.approx(0.5, abs=1e-5)
    assert {name: row.quota for name, row in result.items()} == {
        "large": 750,
        "small": 250,
    }


def test_max_epochs_takes_precedence_over_min_entropy(spark):
    result = weights(
        spark, MixConfig(min_entropy=1, max_epochs=2), large=900, small=100
    )
    assert (result["large"].quota, result["small"].quota) == (800, 200)


def test_weights_for_satisfied_target_max_entropy_and_single_source(spark):
    assert (
        weights(spark, MixConfig(min_entropy=0.3), large=900, small=100)[
            "small"
        ].exponent
        == 1
    )
    assert (
        weights(spark, MixConfig(1, max_epochs=9), large=900, small=100)["small"].quota
        == 500
    )
    assert weights(spark, MixConfig(budget=0.5), only=10)["only"].quota == 5


def test_sources_meet_quotas_and_repeat_only_after_full_epochs(spark):
    docs_df = make_skewed_corpus(spark)
    config = MixConfig(0.9, max_epochs=3.5, block_documents=8)
    mixed_df = mix_sources(docs_df, config)
    sampled_rows = mixed_df.collect()
    total_tokens = sum(1 + doc_id % 9 for doc_id in range(1_000))
    for source, num_docs in {"web": 900, "books": 80, None: 20}.items():
        source_rows = sorted(
            (row for row in sampled_rows if row.source == source),
            key=lambda row: row.position,
        )
        assert sum(row.n_tokens for row in source_rows) == pytest.approx(
            source_rows[0].weight * total_tokens, abs=5
        )
        assert [row.epoch for row in source_rows] == [
            i // num_docs for i in range(len(source_rows))
        ]
        assert len({(row.epoch, row.doc_id) for row in source_rows}) == len(source_rows)
        assert source_rows[0].position == 0 and source_rows[-1].position < 1
    assert source_rows[-1].epoch == 3
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(mixed_df))
    assert Counter(mix_sources(docs_df.repartition(5), config).collect()) == Counter(
        sampled_rows
    )


def test_block_order_differs_per_seed_and_epoch(spark):
    docs_df, orders = make_skewed_corpus(spark).where("source = 'books'"), set()
    for seed in (0, 1):
        mixed_df = mix_sources(
            docs_df, MixConfig(budget=2, block_documents=4, seed=seed)
        )
        ids = [row.doc_id for row in mixed_df.orderBy("position").collect()]
        orders |= {tuple(ids[:80]), tuple(ids[80:])}
    assert len(orders) == 4 and len({frozenset(order) for order in orders}) == 1


def test_samples_edge_case_rows_unless_they_have_no_tokens(spark):
    rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (None, "c", "s"),
        (2, "long " * 200_000, "s"),
    ]
    docs_df = spark.createDataFrame(
        [*rows, (3, None, "s"), (4, " \n", "blank")], SCHEMA
    )
    sampled_rows = mix_sources(
        with_clashing_columns(docs_df, "block", "row", "epoch", "quota")
    ).collect()
    assert Counter(row[:3] for row in sampled_rows) == Counter(rows)
    assert {(row.block, row.row, row.epoch) for row in sampled_rows} == {
        ("my block", "my row", 0)
    }


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []


def test_rejects_budget_above_max_epochs():
    with pytest.raises(ValueError, match="budget"):
        MixConfig(max_epochs=2, budget=3)


def test_job_samples_each_document_once_for_balanced_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    sampled_rows = queries.source_mix(spark, data_dir).select("doc_id").collect()
    input_rows = (
        queries.read_table(spark, data_dir, "documents").select("doc_id").collect()
    )
    assert sorted(sampled_rows) == sorted(input_rows)
