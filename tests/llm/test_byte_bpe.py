"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from __future__ import annotations

import hashlib
import random
import struct
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken

from paystar.llm import byte_bpe, queries
from paystar.llm.word_splitter import WordSplitter
from tests.llm.support import (
    documents,
    get_physical_plan,
    random_text,
    with_clashing_columns,
)

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "Hello, world! It's 2026; we'll SEE'S.",
    "tabs\t\tand  spaces   \n\n\r\n end  ",
    "\0\x1c\x1f\x85 ᠎ ​　﻿ odd spaces",
    "naïve Ελληνικά 日本語 العربية 👩‍👩‍👧 ½²٣ é",
    "<|endoftext|>",
    "recent\U000323b0's letters \u088f'll 1\U00011de0't",
    "aaa aaaa aaaaa ===== ....... 0000000",
    "a" * 20_001,
    "".join(random.Random(0).choices("etaoinshr", k=2_000)),
    random_text(1, 50_000),
]


def make_reference_tokenizer(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def ids_by_document(encoded_df):
    return dict(encoded_df.select("doc_id", "token_ids").collect())


def test_merges_lowest_rank_first_then_left_to_right(spark):
    vocabulary = byte_bpe.Vocabulary([*SINGLE_BYTES, b"bc", b"ab", b"aa", b"abc"])
    docs_df = documents(spark, enumerate(["abc", "aaa", "abab", "aab"]))
    encoded_df = byte_bpe.encode(docs_df, vocabulary)
    assert ids_by_document(encoded_df) == {
        0: [259],
        1: [258, 97],
        2: [257, 257],
        3: [97, 257],
    }
    assert "aggregate(" in get_physical_plan(encoded_df)


def test_encode_avoids_shuffle_and_adaptive_replanning(spark):
    encoded_df = byte_bpe.encode(
        documents(spark, [(1, "a")]), byte_bpe.Vocabulary(SINGLE_BYTES)
    )
    assert "Exchange" not in get_physical_plan(encoded_df)
    assert "AdaptiveSparkPlan" not in get_physical_plan(encoded_df)


def test_plan_size_does_not_grow_with_vocabulary(spark):
    vocabulary = byte_bpe.read_vocabulary(queries.VOCABULARY_FILE)
    encoded_df = byte_bpe.encode(documents(spark, [(1, "Hello, world")]), vocabulary)
    assert len(get_physical_plan(encoded_df)) < 20_000
    assert ids_by_document(encoded_df) == {
        1: make_reference_tokenizer(vocabulary).encode_ordinary("Hello, world")
    }


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_cases_and_full_vocabulary_match_tiktoken_and_round_trip(spark, name):
    vocabulary = byte_bpe.read_vocabulary(name)
    vocabulary_text = "\n".join(
        piece.decode(errors="ignore") for piece in vocabulary.pieces
    )
    rows = [*enumerate([*EDGE_CASE_TEXTS, vocabulary_text]), (3, "a"), (None, "no id")]
    docs_df = with_clashing_columns(
        documents(spark, rows), "token_ids", "documents", "new_words"
    )
    result_df = byte_bpe.encode(docs_df, vocabulary).select(
        "doc_id", "token_ids", byte_bpe.decode("token_ids", vocabulary)
    )
    encode = make_reference_tokenizer(vocabulary).encode_ordinary
    assert Counter(
        (row[0], tuple(row[1]), bytes(row[2])) for row in result_df.collect()
    ) == Counter(
        (doc_id, tuple(encode(text or "")), (text or "").encode())
        for doc_id, text in rows
    )


@pytest.mark.parametrize("remembered_words", [10, 1_000_000])
def test_encoding_across_blocks_is_independent_of_word_cache_size(
    spark, monkeypatch, remembered_words
):
    monkeypatch.setattr(byte_bpe, "_BLOCK_BYTES", 500)
    vocabulary = byte_bpe.read_vocabulary(queries.VOCABULARY_FILE)
    rows = [(seed, random_text(seed % 150, seed % 50)) for seed in range(300)]
    encoded_df = byte_bpe.encode(
        documents(spark, rows), vocabulary, remembered_words=remembered_words
    )
    encode = make_reference_tokenizer(vocabulary).encode_ordinary
    assert ids_by_document(encoded_df) == {
        doc_id: encode(text) for doc_id, text in rows
    }


def test_long_word_is_merged_in_short_chunks(spark):
    vocabulary = byte_bpe.read_vocabulary(queries.VOCABULARY_FILE)
    word = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyzé語", k=100_000))
    splitter = WordSplitter(vocabulary.split_pattern, vocabulary.pieces)
    (chunks,) = splitter.split(pa.array([word.encode()]))
    assert max(map(len, chunks.to_pylist())) < 500
    encoded_df = byte_bpe.encode(documents(spark, [(1, word)]), vocabulary)
    assert ids_by_document(encoded_df) == {
        1: make_reference_tokenizer(vocabulary).encode_ordinary(word)
    }


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(kind):
    all_code_points = "".join(map(chr, range(0x110000))).encode(errors="ignore")
    ranks = byte_bpe.Vocabulary(SINGLE_BYTES).ranks
    reference = tiktoken.Encoding(
        "test", pat_str=kind, mergeable_ranks=ranks, special_tokens={}
    )
    (matches,) = WordSplitter(kind, SINGLE_BYTES).split(pa.array([all_code_points]))
    assert b"".join(matches.to_pylist()) == bytes(
        reference.encode_ordinary(all_code_points.decode())
    )


def test_decode_returns_null_for_unknown_ids_and_bytes_for_partial_characters(spark):
    rows = [([0xC3],), ([],), (None,), ([97, 256],), ([-1],), ([97, None],)]
    decoded_df = spark.createDataFrame(rows, "ids array<int>").select(
        byte_bpe.decode("ids", byte_bpe.Vocabulary(SINGLE_BYTES))
    )
    assert [row[0] for row in decoded_df.collect()] == [
        b"\xc3",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_encode_handles_empty_input(spark):
    assert (
        byte_bpe.encode(
            documents(spark, []), byte_bpe.Vocabulary(SINGLE_BYTES)
        ).collect()
        == []
    )


def test_rejects_vocabulary_with_missing_bytes_or_unreachable_tokens(spark):
    with pytest.raises(ValueError, match="every byte"):
        byte_bpe.Vocabulary(SINGLE_BYTES[1:])
    with pytest.raises(ValueError, match="abc"):
        byte_bpe.encode(
            documents(spark, []), byte_bpe.Vocabulary([*SINGLE_BYTES, b"abc"])
        )


def test_token_round_trip_digests_match_tiktoken(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    encode = make_reference_tokenizer(
        byte_bpe.read_vocabulary(queries.VOCABULARY_FILE)
    ).encode_ordinary
    expected = set()
    for row in queries.read_table(spark, data_dir, "documents").collect():
        ids = encode(row.text)
        contents = (struct.pack(f"<{len(ids)}I", *ids), row.text.encode())
        expected.add(
            (row.doc_id, len(ids), *(hashlib.sha256(c).hexdigest() for c in contents))
        )
    assert (
        set(map(tuple, queries.token_round_trip(spark, data_dir).collect())) == expected
    )
