"""Exact substring deduplication across documents, using a distributed suffix array.

A single suffix array would be many times the size of the corpus. Instead, suffixes are bucketed by
anchor (see :mod:`~paystar.llm.passage_blocks`), and only buckets that may hold a repeat are built:

1. Documents are packed into compressed blocks, and exact duplicates are excluded from the search.
2. Anchors are counted across the corpus. A suffix with a unique anchor cannot be a repeat.
3. The remaining suffixes are shuffled by anchor and ordered by deep-shallow sorting. In each run of
   equal prefixes, all suffixes except those with the smallest document id are repeats.
4. The repeats are joined back to their blocks and removed from the text.

Hashes only determine partitioning; equality is checked on the actual bytes. Each block emits each
distinct anchor and segment once, regardless of how many of its documents share it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    length,
    monotonically_increasing_id,
    posexplode,
    when,
)

from paystar.llm import arrays
from paystar.llm.frames import prepare_for_arrow, select_id_and_text, text_digest
from paystar.llm.passage_blocks import Segments, TextBlock, max_segment_bytes
from paystar.llm.suffix_sort import rank_suffixes
from paystar.operators.relational import skew_safe_join
from paystar.sources.folders import materialize

_BLOCK_SCHEMA = "n_bytes long, listing array<struct<doc_id: long, digest: binary>>, documents binary"
_MESSAGE_SCHEMA = "bucket long, block long, records binary"
_ANCHOR_COUNT_DTYPE = np.dtype([("key", "<u4"), ("count", "<u4")])
_SHARED_ANCHOR_DTYPE = np.dtype([("key", "<u8"), ("hot", "?")])
_REPEAT_DTYPE = np.dtype([("segment", "<u4"), ("first", "u1"), ("last", "u1")])
_SUFFIXES_PER_SORT = 1 << 16


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_bytes: int = 50,
    block_bytes: int = 4 << 20,
    hot_anchor: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every substring of ``min_bytes`` that also occurs in a document with a smaller id.

    Substrings are compared as UTF-8 bytes, never span documents, and are matched against the
    original input, so a passage is kept in the first document that contains it. Null text is
    treated as empty. Rows with the same id are not deduplicated against each other, and rows with
    a null id are excluded from matching.

    Args:
        docs: The input documents. Columns other than ``id_col`` and ``text_col`` are ignored.
        min_bytes: The minimum passage length in bytes, from 8 to 400.
        block_bytes: How many bytes of text a task processes at a time. Documents are never split.
        hot_anchor: The occurrence count above which an anchor's bucket is split to reduce skew.
        id_col: The name of the integer id column.
        text_col: The name of the text column.

    Returns:
        One row per input row, with ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges as
        half-open ``(start, end)`` intervals, and the ``kept`` bytes. A range may split a multibyte
        character. Neither ``block_bytes`` nor ``hot_anchor`` affects the result.
    """
    if not 8 <= min_bytes <= 400:
        raise ValueError("min_bytes must be between 8 and 400")
    blocks = materialize(
        _pack_blocks(select_id_and_text(docs, id_col, text_col), min_bytes, block_bytes)
    )
    total_bytes = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    num_buckets = max(
        total_bytes // block_bytes, docs.sparkSession.sparkContext.defaultParallelism
    )
    search = _PassageSearch(min_bytes, num_buckets, hot_anchor)

    blocks = blocks.select("block", "documents").join(
        _find_exact_duplicates(blocks), "block", "left"
    )
    blocks = _exchange_with_buckets(
        blocks, search.count_anchors, search.find_shared_anchors, "shared"
    )
    blocks = _exchange_with_buckets(
        blocks, search.send_segments, search.find_repeats, "repeats"
    )
    return blocks.mapInArrow(
        search.cut_repeats,
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )


def _pack_blocks(texts: DataFrame, min_bytes: int, block_bytes: int) -> DataFrame:
    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_size(batches, "text", block_bytes):
            doc_digests = batch.select(["doc_id", "digest"]).to_struct_array()
            yield pa.record_batch(
                {
                    "n_bytes": [batch["text"].nbytes],
                    "listing": pa.ListArray.from_arrays(
                        [0, batch.num_rows], doc_digests
                    ),
                    "documents": [
                        arrays.serialize_batch(batch.select(["doc_id", "text"]), "zstd")
                    ],
                }
            )

    digest = when(length("text") >= min_bytes, text_digest("text"))
    blocks = (
        prepare_for_arrow(texts)
        .withColumn("digest", digest)
        .mapInArrow(pack_batches, _BLOCK_SCHEMA)
    )
    return blocks.withColumn("block", monotonically_increasing_id())


def _find_exact_duplicates(blocks: DataFrame) -> DataFrame:
    """Return, per block, the row indices of exact duplicates of a document with a smaller id."""
    doc_digests = blocks.select(
        "block", posexplode("listing").alias("place", "document")
    )
    doc_digests = doc_digests.select("block", "place", "document.*").dropna()
    id_ranges = doc_digests.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    duplicates = skew_safe_join(
        doc_digests, id_ranges.filter("first_id < last_id"), "digest"
    )
    by_block = duplicates.filter("doc_id > first_id").groupBy("block")
    return by_block.agg(collect_list("place").alias("copies"))


def _exchange_with_buckets(
    blocks: DataFrame, map_fn: Callable, reduce_fn: Callable, output_col: str
) -> DataFrame:
    """Shuffle each block's records to their buckets and join the replies back as ``output_col``.

    A block never receives more records than it sent.
    """
    by_bucket = blocks.mapInArrow(map_fn, _MESSAGE_SCHEMA).groupBy("bucket")
    replies = by_bucket.applyInArrow(
        lambda messages: reduce_fn(messages), _MESSAGE_SCHEMA
    )
    by_block = replies.groupBy("block").agg(collect_list("records").alias(output_col))
    return blocks.join(by_block, "block", "left")


@dataclass(frozen=True)
class _PassageSearch:
    """Executor-side map and reduce steps. Records are shuffled as compressed arrays."""

    window: int
    buckets: int
    hot_anchor: int

    @property
    def _segment(self) -> np.dtype:
        content_field = ("content", "u1", max_segment_bytes(self.window) + 1)
        return np.dtype(
            [("key", "<u4"), ("segment", "<u4"), ("doc_id", "<i8"), content_field]
        )

    def count_anchors(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count the anchors in each block and route the counts to their buckets."""
        for row in arrays.iter_rows(batches):
            keys, counts = np.unique(
                self._open(row).segments().keys, return_counts=True
            )
            yield _route_to_buckets(
                row["block"], keys, _build_records(_ANCHOR_COUNT_DTYPE, keys, counts)
            )

    def find_shared_anchors(self, messages: pa.Table) -> pa.Table:
        """Return, per block, the anchors that occur more than once in the corpus."""
        anchors, block_ids = _unpack_messages(messages, _ANCHOR_COUNT_DTYPE)
        group_ids = np.unique(anchors["key"], return_inverse=True)[1]
        totals = np.bincount(group_ids, anchors["count"])[group_ids]
        keys = anchors["key"].astype(np.uint64) | (messages["bucket"][0].as_py() << 32)
        replies = _build_records(_SHARED_ANCHOR_DTYPE, keys, totals > self.hot_anchor)
        return _route_to_blocks(messages, block_ids[totals > 1], replies[totals > 1])

    def send_segments(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Route each block's distinct segments with shared anchors to their buckets."""
        for row in arrays.iter_rows(batches):
            block, segments, canonical_indices = self._open_shared(row)
            distinct_indices = np.flatnonzero(
                canonical_indices == np.arange(len(canonical_indices))
            )
            distinct = segments.take(distinct_indices)
            fields = (
                distinct.keys,
                distinct_indices,
                block.doc_ids(distinct.starts),
                block.contents(distinct),
            )
            yield _route_to_buckets(
                row["block"], distinct.keys, _build_records(self._segment, *fields)
            )

    def find_repeats(self, messages: pa.Table) -> pa.Table:
        """Return, per block, the windows of each segment that also occur in an earlier document."""
        segments, block_ids = _unpack_messages(messages, self._segment)
        order = np.argsort(segments["key"])
        anchor_starts = arrays.run_starts(segments["key"][order])
        suffix_offsets = arrays.lengths_to_offsets(segments["content"][order, -1])[
            anchor_starts
        ]
        split_points = anchor_starts[
            arrays.run_starts(suffix_offsets // _SUFFIXES_PER_SORT)
        ][1:]
        repeats = np.concatenate(
            [self._sort(segments[chunk]) for chunk in np.split(order, split_points)]
        )
        has_repeat = repeats["first"] <= repeats["last"]
        return _route_to_blocks(
            messages, block_ids[order][has_repeat], repeats[has_repeat]
        )

    def cut_repeats(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each block's documents with their repeated windows removed."""
        for row in arrays.iter_rows(batches):
            block, segments, canonical_indices = self._open_shared(row)
            repeats = _unpack_records(row["repeats"], _REPEAT_DTYPE)
            first = np.ones_like(canonical_indices)
            last = np.zeros_like(canonical_indices)
            first[repeats["segment"]], last[repeats["segment"]] = (
                repeats["first"],
                repeats["last"],
            )
            doc_ids = block.doc_ids(segments.starts)
            is_duplicate = doc_ids > doc_ids[canonical_indices]
            first = segments.starts + np.where(
                is_duplicate, 0, first[canonical_indices]
            )
            last = segments.starts + np.where(
                is_duplicate, segments.windows - 1, last[canonical_indices]
            )
            yield block.without(first[first <= last], last[first <= last] + self.window)

    def _sort(self, segments: np.ndarray) -> np.ndarray:
        """Find the first and last repeated window of each segment. Input must be sorted by key.

        All windows of a segment overlap, so those two cover any repeats between them.
        """
        contents = np.ascontiguousarray(segments["content"])
        window_counts = contents[:, -1].astype(np.int64)
        offsets = arrays.lengths_to_offsets(window_counts)[:-1]
        segment_indices = np.repeat(np.arange(len(segments)), window_counts)
        positions = np.arange(len(segment_indices)) - offsets[segment_indices]
        bucket_ranks = offsets[np.searchsorted(segments["key"], segments["key"])]
        ranks = rank_suffixes(
            contents.ravel(),
            segment_indices * contents.shape[1] + positions,
            bucket_ranks[segment_indices],
            self.window,
        )
        doc_ids = segments["doc_id"][segment_indices]
        min_doc_ids = np.full(len(ranks), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, ranks, doc_ids)
        is_repeat = doc_ids > min_doc_ids[ranks]
        first = np.minimum.reduceat(
            np.where(is_repeat, positions, window_counts[segment_indices]), offsets
        )
        last = np.maximum.reduceat(np.where(is_repeat, positions, 0), offsets)
        return _build_records(_REPEAT_DTYPE, segments["segment"], first, last)

    def _open(self, row: dict) -> TextBlock:
        documents = arrays.deserialize_batch(row["documents"])
        return TextBlock(documents, row["copies"] or [], self.window, self.buckets)

    def _open_shared(self, row: dict) -> tuple[TextBlock, Segments, np.ndarray]:
        block = self._open(row)
        shared_anchors = _unpack_records(row["shared"], _SHARED_ANCHOR_DTYPE)
        segments = block.shared_segments(shared_anchors["key"], shared_anchors["hot"])
        return block, segments, block.earliest_equal(segments)


def _build_records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def _pack_by_destination(
    destinations: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    order = np.argsort(destinations, kind="stable")
    starts = arrays.run_starts(destinations[order])
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(records.take(indices).tobytes())
        for indices in np.split(order, starts)[1:]
    ]
    return destinations[order[starts]], pa.array(payloads, pa.binary())


def _route_to_buckets(
    block_id: int, keys: np.ndarray, records: np.ndarray
) -> pa.RecordBatch:
    bucket_ids, payloads = _pack_by_destination((keys >> 32).astype(np.int64), records)
    block_ids = np.full_like(bucket_ids, block_id)
    return pa.record_batch(
        {"bucket": bucket_ids, "block": block_ids, "records": payloads}
    )


def _route_to_blocks(
    messages: pa.Table, destinations: np.ndarray, records: np.ndarray
) -> pa.Table:
    block_ids, payloads = _pack_by_destination(destinations, records)
    bucket_ids = np.full_like(block_ids, messages["bucket"][0].as_py())
    return pa.table({"bucket": bucket_ids, "block": block_ids, "records": payloads})


def _unpack_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records sent to a bucket and the source block id of each."""
    payloads = messages["records"].to_pylist()
    counts = [
        zstandard.frame_content_size(payload) // dtype.itemsize for payload in payloads
    ]
    return _unpack_records(payloads, dtype), np.repeat(
        messages["block"].to_numpy(), counts
    )


def _unpack_records(payloads: list[bytes] | None, dtype: np.dtype) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    return np.frombuffer(b"".join(map(decompress, payloads or [])), dtype)
