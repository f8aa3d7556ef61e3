"""Tests for language identification, using held-out accuracy on synthetic languages."""

from __future__ import annotations

import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from paystar.llm import language, queries
from tests.llm.support import random_text, with_clashing_columns

SCHEMA = "doc_id long, text string, lang string"


def generate_corpus(num_languages, seeds):
    for lang_id in range(num_languages):
        rng = random.Random(lang_id)
        syllables = [
            rng.choice("bdfgklmnprstжλ") + rng.choice("aeiouéö") for _ in range(14)
        ]
        yield from (
            (seed, random_text(seed, 25, syllables), f"l{lang_id:02}") for seed in seeds
        )


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 7, 40])
def test_codewords_differ_in_at_least_half_their_bits(languages):
    codewords = language.design_codewords(languages)
    assert min((a != b).mean() for a, b in combinations(codewords, 2)) >= 0.5


def test_decode_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codewords = language.design_codewords(4)
    uniform_model = language.LanguageModel(
        "abcd", codewords, np.zeros(0), np.full((4, 7), 1 / 7)
    )
    for bit in range(7):
        assert (
            uniform_model.decode(
                3 * codewords[2] * np.where(np.arange(7) == bit, -1, 1)
            ).argmax()
            == 2
        )
    flipped_bits = np.flatnonzero(codewords[0] != codewords[1])[:3]
    margins = 3 * codewords[0]
    reliability = np.full((4, 7), 1 / 4)
    margins[flipped_bits] *= -1
    reliability[:, flipped_bits] = 0
    weighted_model = language.LanguageModel("abcd", codewords, np.zeros(0), reliability)
    assert (
        uniform_model.decode(margins).argmax(),
        weighted_model.decode(margins).argmax(),
    ) == (1, 0)


@pytest.mark.parametrize("languages", [1, 2, 4, 12])
def test_predicts_language_of_held_out_texts(spark, languages):
    train_df = spark.createDataFrame(generate_corpus(languages, range(30)), SCHEMA)
    model = language.train_language_model(train_df)
    test_df = spark.createDataFrame(generate_corpus(languages, range(100, 120)), SCHEMA)
    rows = language.identify_languages(test_df, model).collect()
    assert all(row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in rows)
    assert not any(row.ambiguous for row in rows)


def test_edge_case_rows_have_defined_predictions(spark):
    rows = list(generate_corpus(2, range(30)))
    edge_cases = [
        (None, rows[0][1], None),
        (1, None, "l00"),
        (1, "", "xx"),
        (1, "12 + 3 = ½ _", "xx"),
    ]
    edge_cases.append((2, f"{rows[0][1]} {rows[-1][1] * 5_000}", None))
    model = language.train_language_model(
        spark.createDataFrame(rows + edge_cases, SCHEMA)
    )
    docs_df = with_clashing_columns(
        spark.createDataFrame(edge_cases, SCHEMA), "lang_pred", "score", "label"
    )
    predictions = (
        language.identify_languages(docs_df, model).orderBy("doc_id").collect()
    )
    assert model.languages == ["l00", "l01"]
    assert [row.lang_pred for row in predictions] == ["l00", "und", "und", "und", "l01"]
    assert {(row.score, row.ambiguous, row.label) for row in predictions[1:4]} == {
        (0, True, "my label")
    }


def test_text_with_conflicting_labels_is_ambiguous(spark):
    rows = [
        (seed, random_text(seed, 30), label)
        for seed in range(40)
        for label in ("aa", "bb")
    ]
    docs_df = spark.createDataFrame(rows, SCHEMA)
    result_df = language.identify_languages(
        docs_df, language.train_language_model(docs_df)
    )
    assert all(row.ambiguous for row in result_df.collect())


def test_capped_training_sample_ignores_row_order_and_duplicates(spark):
    rows = list(generate_corpus(3, range(40)))
    models = [
        language.train_language_model(
            spark.createDataFrame(train_rows, SCHEMA), max_examples=limit
        )
        for train_rows, limit in [(rows, 30), (rows[::-1] * 2, 30), (rows, 33)]
    ]
    assert np.array_equal(models[0].weights, models[1].weights)
    assert not np.array_equal(models[0].weights, models[2].weights)
    with pytest.raises(ValueError, match="more than 2 languages"):
        language.train_language_model(
            spark.createDataFrame(rows, SCHEMA), max_examples=2
        )


def test_predicts_undetermined_without_training_labels(spark):
    empty_df, unlabelled_df = (
        spark.createDataFrame(rows, SCHEMA) for rows in ([], [(1, "word", None)])
    )
    model = language.train_language_model(empty_df)
    assert language.identify_languages(empty_df, model).collect() == []
    assert language.identify_languages(unlabelled_df, model).first().lang_pred == "und"


def test_job_has_high_held_out_accuracy_without_label_leakage(
    spark, data_root, tmp_path
):
    docs_df = queries.read_table(spark, str(data_root / "sf0.01"), "documents")
    masked_lang = when(expr("crc32(string(doc_id)) % 4 = 2"), "leak").otherwise(
        col("lang")
    )
    docs_df.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    true_labels = dict(docs_df.select("doc_id", "lang").collect())
    rows = queries.document_languages(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )
