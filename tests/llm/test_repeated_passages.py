"""Tests for suffix sorting and repeated passage removal against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paystar.llm import queries
from paystar.llm.repeated_passages import remove_repeated_passages
from paystar.llm.suffix_sort import rank_suffixes
from tests.llm.support import documents, random_text, with_clashing_columns


def brute_force_deduplicate(rows, min_bytes=50):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in rows if row[0] is not None):
        for offset in range(len(text) - min_bytes + 1):
            first_doc_ids.setdefault(text[offset : offset + min_bytes], doc_id)
    for doc_id, text in rows:
        duplicate_mask = bytearray(len(text))
        for offset in range(0 if doc_id is None else len(text) - min_bytes + 1):
            if first_doc_ids[text[offset : offset + min_bytes]] < doc_id:
                duplicate_mask[offset : offset + min_bytes] = b"\1" * min_bytes
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def collect_results(result_df):
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in result_df.collect()
    )


def make_edge_case_corpus():
    passage = random_text(1, 60)
    boilerplate = "all rights to this made-up line are reserved by nobody at all"
    rng = random.Random(2)
    return [
        (5, passage),
        (3, f"{random_text(2, 20)} {passage} {random_text(3, 20)}"),
        (9, passage),
        (9, passage),
        (9, random_text(4, 30)),
        (-(2**63), passage[100:190]),
        (2**63 - 1, random_text(4, 30)),
        (None, passage),
        (None, random_text(5, 30)),
        (20, random_text(5, 30)),
        (21, None),
        (22, ""),
        (23, "short"),
        (24, "short"),
        (25, random_text(6, 20) * 3),
        (26, "a" * 70_000),
        (27, "b" + "a" * 50 + "b" + "a" * 49),
        (28, "\0" * 60),
        (29, "\0" * 55),
        (30, "é" * 40 + "😀"),
        (31, "x" + "é" * 30 + "😁"),
        *(
            (
                100 + n,
                f"{random_text(100 + n, 6)} {boilerplate} {random_text(300 + n, 6)}",
            )
            for n in range(120)
        ),
        *(
            (400 + n, "".join(rng.choices(["ab" * 9, "b" * 17, "c"], k=25)))
            for n in range(40)
        ),
    ]


@given(
    st.text("ab\0", min_size=40, max_size=200),
    st.integers(1, 40),
    st.sampled_from([0, 8, 16]),
)
@settings(deadline=None, max_examples=150)
def test_suffix_ranks_match_sorted_prefixes(text, depth, shallow_depth):
    data = (text + text[5:]).encode()
    starts = np.arange(len(data) - depth + 1)
    prefixes = [data[start : start + depth] for start in starts]
    sorted_prefixes = sorted(prefixes)
    ranks = rank_suffixes(
        np.frombuffer(data, np.uint8), starts, starts * 0, depth, shallow_depth
    )
    assert ranks.tolist() == [
        bisect_left(sorted_prefixes, prefix) for prefix in prefixes
    ]


def test_ranks_suffixes_within_buckets():
    data = np.frombuffer(b"z" * 20 + b"a" * 20, np.uint8)
    ranks = rank_suffixes(data, np.array([0, 20, 0, 20]), np.array([0, 0, 2, 2]), 20)
    assert ranks.tolist() == [1, 0, 3, 2]


def test_match_requires_min_bytes_within_single_document(spark):
    text = "".join(f"{i:02}" for i in range(40))
    rows = [
        (1, text[:60]),
        (2, text[60:]),
        (3, f"<{text[:50]}>"),
        (4, text[:49]),
        (5, text[20:]),
    ]
    result = {
        row.doc_id: row
        for row in remove_repeated_passages(documents(spark, rows)).collect()
    }
    assert [tuple(span) for span in result[3].removed] == [(1, 51)]
    assert result[3].kept == b"<>"
    assert all(not result[doc_id].removed for doc_id in (1, 2, 4, 5))


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"block_bytes": 2_000, "hot_anchor": 10},
        {"min_bytes": 8},
        {"min_bytes": 400},
    ],
    ids=["defaults", "small blocks and hot anchors", "shortest", "longest"],
)
def test_removal_matches_brute_force_on_edge_cases(spark, options):
    rows = make_edge_case_corpus()
    docs_df = with_clashing_columns(
        documents(spark, rows), "block", "digest", "kept", "n_bytes"
    )
    expected = Counter(brute_force_deduplicate(rows, options.get("min_bytes", 50)))
    assert collect_results(remove_repeated_passages(docs_df, **options)) == expected


def test_handles_empty_input_and_null_text(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
    assert collect_results(remove_repeated_passages(documents(spark, [(1, None)]))) == {
        (1, 0, (), b""): 1
    }


def test_job_matches_brute_force_digests(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = {
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_deduplicate(rows)
    }
    assert (
        set(map(tuple, queries.repeated_passages(spark, data_dir).collect()))
        == expected
    )
