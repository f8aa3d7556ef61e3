"""Tests for credential span detection, linking and redaction. All credentials here are fake."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from paystar.llm import queries
from paystar.llm.credentials import CredentialRule, find_credentials, redact_credentials
from tests.llm.support import documents, get_physical_plan, with_clashing_columns

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "madeUP+0" * 5
FAKE_HEX_TOKEN = "0f" * 12
BASE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_detected_spans(spark, texts, **options):
    rows = sorted(
        find_credentials(documents(spark, enumerate(texts)), **options).collect()
    )
    return [
        [(span.kind, texts[row.doc_id][span.start : span.end]) for span in row.spans]
        for row in rows
    ]


def test_weak_matches_require_nearby_complementary_match(spark):
    cases = {
        "user: alice": [],
        f"checksum {FAKE_SECRET_KEY}": [],
        "user: alice at host=db.example.test or 10.0.0.1": [],
        f"pwd=abcd {FAKE_SECRET_KEY}": [],
        "user: alice\n \npwd=abcd": [],
        "user: alice\npwd=abcd": [("identifier", "alice"), ("secret", "abcd")],
        f"{FAKE_ACCESS_KEY_ID} and {FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID),
            ("secret", FAKE_SECRET_KEY),
        ],
        "login=bob password=abc": [("identifier", "bob"), ("assign", "abc")],
        "😀 10.0.0.1 token=abcdef": [("endpoint", "10.0.0.1"), ("assign", "abcdef")],
        "db://bob:x1@db.test:54/hr": [("secret", "x1"), ("endpoint", "db.test:54")],
        "version 1.2.3.4.5 token=abcdef": [("assign", "abcdef")],
        f"user=bob{' ' * 200}{FAKE_HEX_TOKEN}": [
            ("identifier", "bob"),
            ("hex", FAKE_HEX_TOKEN),
        ],
        f"user=bob{' ' * 201}{FAKE_HEX_TOKEN}": [("hex", FAKE_HEX_TOKEN)],
    }
    assert dict(zip(cases, collect_detected_spans(spark, list(cases)))) == cases


def test_binned_join_matches_brute_force_linking(spark):
    rules = [
        CredentialRule("secret", "(s+)", True),
        CredentialRule("name", "(n+)", False, strong_from=9),
    ]
    rng, max_gap = random.Random(0), 4
    fragments = ["s", "n", "s" * 11, "n" * 9, ".", "...", "." * 7, "\n\n"]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(150)]

    def find_expected_spans(text):
        matches = list(re.finditer("s+|n+", text))
        for match in matches:
            gaps = [
                text[min(match.end(), other.end()) : max(match.start(), other.start())]
                for other in matches
                if other[0][0] != match[0][0]
            ]
            if "n" * 9 in match[0] or any(
                len(gap) <= max_gap and "\n\n" not in gap for gap in gaps
            ):
                yield "secret" if match[0][0] == "s" else "name", match[0]

    assert collect_detected_spans(spark, texts, rules=rules, max_gap=max_gap) == [
        list(find_expected_spans(t)) for t in texts
    ]


def test_base_spans_match_reference_regexes(spark, tmp_path):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "\n\n",
        "😀",
        "é",
    ]
    fragments += [
        "abcde",
        "f",
        FAKE_HEX_TOKEN,
        FAKE_HEX_TOKEN[1:],
        FAKE_ACCESS_KEY_ID,
        FAKE_ACCESS_KEY_ID[:-1],
        "user=bob",
    ]
    rng = random.Random(1)
    texts = [
        None,
        "",
        "token: token: abcdefg",
        f"{'x' * 1_000_000} {FAKE_HEX_TOKEN}",
        f"{FAKE_HEX_TOKEN} " * 5_000,
    ]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    rows = [
        *enumerate(texts),
        (None, f"token={FAKE_ACCESS_KEY_ID}"),
        (7, texts[7]),
        (7, FAKE_HEX_TOKEN),
    ]
    docs_df = with_clashing_columns(
        documents(spark, rows), "spans", "key", "matches", "n_hex"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    expected = Counter()
    for doc_id, text in rows:
        spans = find_reference_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_PATTERNS]
        expected[doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest()] += 1
    result_df = queries.credential_spans(spark, str(tmp_path))
    actual = result_df.collect()
    assert Counter(row[:5] for row in actual) == expected
    assert [row.spans for row in actual if row.doc_id is None] == [
        "assign:0:26,access:6:26"
    ]
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(result_df)
    )


def test_credential_spans_reports_assignments_starting_at_key_name(spark, tmp_path):
    texts = [
        f'😀 Token = "{FAKE_HEX_TOKEN}"',
        f"{FAKE_HEX_TOKEN}api_key:abcdef",
        f"{FAKE_ACCESS_KEY_ID}TOKEN=abcdef user=bob",
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = sorted(queries.credential_spans(spark, str(tmp_path)).collect())
    base_spans = [
        "assign:2:35,hex:11:35",
        "hex:0:25,assign:24:38",
        "access:0:25,assign:20:32",
    ]
    assert [row.spans for row in actual] == [
        *base_spans[:2],
        f"{base_spans[2]},identifier:38:41",
    ]
    assert [row.base_sha256 for row in actual] == [
        hashlib.sha256(serialized.encode()).hexdigest() for serialized in base_spans
    ]


def test_redacts_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        None: None,
        "": "",
        "user: alice is clean": "user: alice is clean",
        FAKE_HEX_TOKEN: "#",
        f"{FAKE_HEX_TOKEN}{FAKE_ACCESS_KEY_ID} é {FAKE_HEX_TOKEN}": "# é #",
        f'😀 token = "x{FAKE_HEX_TOKEN}x", user=bob.': '😀 token = "#", user=#',
    }
    rows = [(None, text) for text in cases] * 2
    docs_df = with_clashing_columns(documents(spark, rows), "key", "spans")
    redacted_df = redact_credentials(docs_df, marker="#")
    assert redacted_df.columns == docs_df.columns
    assert Counter(row.text for row in redacted_df.collect()) == Counter(
        [*cases.values()] * 2
    )


def test_find_and_redact_handle_empty_input(spark):
    assert find_credentials(documents(spark, [])).collect() == []
    assert redact_credentials(documents(spark, [])).collect() == []
