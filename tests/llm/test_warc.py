"""Tests for WARC records, archive file layout and write/read round trips."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from paystar.llm import queries, warc_files
from paystar.llm.warc import ArchiveLayout, read_warc, write_warc
from tests.llm.support import random_text, with_clashing_columns

SMALL_FILE_LAYOUT = ArchiveLayout(shard_bytes=60_000, max_file_bytes=8_000)


def make_pages_df(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return with_clashing_columns(df, "shard", "digest", "payload", "first")


def make_pages_with_duplicates():
    """Return page rows, a third of which share the same payload."""
    return [
        (n, f"http://a.test/{n}", random_text(n + 99 if n % 3 else 0, 80))
        for n in range(-50, 350)
    ]


def sha1(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def read_archive_files(archive_dir):
    return {
        path.name: path.read_bytes() for path in Path(archive_dir, "files").iterdir()
    }


def test_edge_case_rows_round_trip_as_responses_and_revisits(spark, tmp_path):
    warc_like_text = "é\r\n\r\nWARC/1.1\r\n\0"
    large_text = random_text(1, 600_000)
    rows = [
        (7, "http://a.test/ é\r\nX: y", warc_like_text),
        (3, "http://b.test/", warc_like_text),
        (3, "http://b.test/", warc_like_text),
        (3, None, large_text),
        (None, "http://c.test/", warc_like_text),
        (0, "", None),
        (2**63 - 1, "http://d.test/", ""),
    ]
    archive_dir = str(tmp_path / "with space")
    write_warc(make_pages_df(spark, rows), archive_dir)
    records = read_warc(spark, archive_dir).drop("file", "offset").collect()
    size = len(warc_like_text.encode())
    payload = warc_like_text.encode()
    assert Counter(map(tuple, records)) == Counter(
        [
            (
                7,
                "http://a.test/%20%C3%A9%0D%0AX:%20y",
                "revisit",
                3,
                size,
                sha1(warc_like_text),
                None,
            ),
            (
                3,
                "http://b.test/",
                "response",
                None,
                size,
                sha1(warc_like_text),
                payload,
            ),
            (3, "http://b.test/", "revisit", 3, size, sha1(warc_like_text), None),
            (
                3,
                "about:blank",
                "response",
                None,
                len(large_text.encode()),
                sha1(large_text),
                large_text.encode(),
            ),
            (
                None,
                "http://c.test/",
                "response",
                None,
                size,
                sha1(warc_like_text),
                payload,
            ),
            (0, "about:blank", "response", None, 0, sha1(""), b""),
            (2**63 - 1, "http://d.test/", "revisit", 0, 0, sha1(""), None),
        ]
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")]
    write_warc(
        make_pages_df(spark, rows), str(tmp_path), ArchiveLayout(min_revisit_bytes=4)
    )
    result = dict(
        read_warc(spark, str(tmp_path)).select("page_id", "refers_to").collect()
    )
    assert result == {1: None, 2: None, 3: None, 4: 3}


def test_writes_sorted_gzipped_warc_files_with_size_rollover(spark, tmp_path):
    manifest = sorted(
        write_warc(
            make_pages_df(spark, make_pages_with_duplicates()),
            str(tmp_path),
            SMALL_FILE_LAYOUT,
        ).collect()
    )
    files = read_archive_files(tmp_path)
    assert sorted(files) == [entry.file for entry in manifest]
    assert len(manifest) > 2 * len({entry.shard for entry in manifest}) > 8
    assert all(len(files[entry.file]) == entry.bytes <= 8_000 for entry in manifest)
    text = b"".join(gzip.decompress(files[entry.file]) for entry in manifest).decode()
    assert list(map(int, re.findall(r"\nWARC-Page-ID: (.*)\r", text))) == list(
        range(-50, 350)
    )
    record_ids = re.findall(r"WARC-Record-ID: (.*)\r", text)
    assert len(set(record_ids)) == 400 + len(manifest)
    (referenced_id,) = set(re.findall(r"WARC-Refers-To: (.*)\r", text))
    assert f"WARC-Type: response\r\nWARC-Record-ID: {referenced_id}" in text
    for row in read_warc(spark, str(tmp_path)).collect():
        record = gzip.decompress(files[row.file][row.offset :]).decode()
        assert re.search(r"WARC-Page-ID: (.*)\r", record)[1] == str(row.page_id)


def test_output_bytes_are_independent_of_row_order_and_partitioning(spark, tmp_path):
    write_warc(
        make_pages_df(spark, make_pages_with_duplicates()),
        str(tmp_path / "a"),
        SMALL_FILE_LAYOUT,
    )
    write_warc(
        make_pages_df(spark, make_pages_with_duplicates()[::-1]).repartition(3),
        str(tmp_path / "b"),
        SMALL_FILE_LAYOUT,
    )
    assert read_archive_files(tmp_path / "a") == read_archive_files(tmp_path / "b")


def test_write_shard_is_idempotent_on_task_retry(tmp_path):
    rows = [
        {
            "page_id": n,
            "copy": 1,
            "url": b"u",
            "payload": random_text(n, 99).encode(),
            "refers_to": None,
        }
        for n in range(20)
    ]

    def yield_rows_then_fail():
        yield from rows[:11]
        raise OSError("made-up loss of an executor")

    def write(name, shard_rows):
        return list(
            warc_files.write_shard(
                f"{tmp_path}/{name}/files", 0, shard_rows, "date", 3_000
            )
        )

    with pytest.raises(OSError):
        write("retried", yield_rows_then_fail())
    assert write("retried", rows) == write("clean", rows)
    assert read_archive_files(tmp_path / "retried") == read_archive_files(
        tmp_path / "clean"
    )


def test_read_requires_complete_uncorrupted_archive(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    pages_df = make_pages_df(spark, make_pages_with_duplicates())
    (entry,) = write_warc(pages_df, str(tmp_path)).collect()
    with pytest.raises(Exception, match="already exists"):
        write_warc(pages_df, str(tmp_path))
    # Simulate an orphan file, then a truncated archive file.
    Path(tmp_path, "files", "stray.warc.gz").write_bytes(b"stray")
    assert read_warc(spark, str(tmp_path)).count() == 400
    archive_path = Path(tmp_path, "files", entry.file)
    archive_path.write_bytes(archive_path.read_bytes()[:-9])
    with pytest.raises(PythonException, match="ends inside a record"):
        read_warc(spark, str(tmp_path)).count()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_warc(make_pages_df(spark, []), str(tmp_path)).collect() == []
    assert read_warc(spark, str(tmp_path)).collect() == []


def test_job_returns_one_record_per_page(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    first_id_by_html = {}
    expected = []
    for page_id, _, html in sorted(
        queries.read_table(spark, data_dir, "pages").collect()
    ):
        first_id = first_id_by_html.setdefault(html, page_id)
        type_and_reference = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append((page_id, len(html.encode()), sha1(html), *type_and_reference))
    assert (
        sorted(map(tuple, queries.archive_round_trip(spark, data_dir).collect()))
        == expected
    )
