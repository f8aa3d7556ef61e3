"""A block of documents, viewed as fixed-length sliding windows, one per byte offset.

A window's *anchor* is its minimizer: the substring of about half its length with the lowest hash.
Equal windows have equal anchors, so anchors can partition a corpus's suffixes into independent
buckets. Adjacent windows usually share an anchor, and are then shuffled together as one *segment*.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from paystar.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)

_WORD_BYTES = 8
_SLICE_SIZE = 1 << 16
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class Segments(NamedTuple):
    """Runs of consecutive windows, each with a block offset, a window count and a bucket key."""

    starts: np.ndarray
    windows: np.ndarray
    keys: np.ndarray

    def take(self, selector: np.ndarray | slice) -> Segments:
        """Select segments by index array, boolean mask or slice."""
        return Segments(*(field[selector] for field in self))


def anchor_length(window_bytes: int) -> int:
    """Return an anchor length that rarely matches by chance but is shared by many windows."""
    return max(_WORD_BYTES, window_bytes // 2 // _WORD_BYTES * _WORD_BYTES)


def max_segment_bytes(window_bytes: int) -> int:
    """Return the number of bytes spanned by all windows that can contain a given anchor."""
    return 2 * window_bytes - anchor_length(window_bytes)


class TextBlock:
    """Documents concatenated into one contiguous byte buffer.

    Args:
        rows: ``doc_id`` and ``text`` of the documents.
        duplicate_indices: Row indices of exact duplicates of a document with a smaller id.
        window_bytes: The window length in bytes.
        num_buckets: The number of buckets. The upper 32 bits of each key hold its bucket id.
    """

    def __init__(
        self,
        rows: pa.RecordBatch,
        duplicate_indices: Sequence[int],
        window_bytes: int,
        num_buckets: int,
    ) -> None:
        texts = rows["text"].to_pylist()
        self._window = window_bytes
        self._buckets = num_buckets
        self._ids = rows["doc_id"]
        self._offsets = lengths_to_offsets([len(text) for text in texts])
        self._data = np.frombuffer(
            b"".join([*texts, bytes(2 * window_bytes)]), np.uint8
        )
        self._words = np.ndarray(
            len(self._data) - _WORD_BYTES + 1, "<u8", self._data, strides=(1,)
        )
        self._copies = np.array(duplicate_indices, np.int64)
        self._searched = self._ids.is_valid().to_numpy(zero_copy_only=False)
        self._searched[self._copies] = False

    def segments(self) -> Segments:
        """Group the windows that fit within a document into segments keyed by anchor."""
        chunks = [
            Segments(*np.zeros((2, 0), np.int64), np.zeros(0, np.uint64)),
            *self._cut(),
        ]
        return Segments(*map(np.concatenate, zip(*chunks)))

    def shared_segments(self, keys: np.ndarray, hot_mask: np.ndarray) -> Segments:
        """Return the segments whose anchor is in ``keys``.

        For anchors flagged in ``hot_mask``, each window becomes a segment keyed by all its bytes.
        This reduces skew by spreading the contexts of a very common phrase across all buckets.
        """
        segments = self.segments()
        segments = segments.take(np.isin(segments.keys, keys))
        is_hot = np.isin(segments.keys, keys[hot_mask])
        starts = concat_ranges(segments.starts[is_hot], segments.windows[is_hot])
        hot_segments = Segments(
            starts, np.ones_like(starts), self._keys(starts, self._window)
        )
        return Segments(*map(np.concatenate, zip(segments.take(~is_hot), hot_segments)))

    def contents(self, segments: Segments) -> np.ndarray:
        """Return one fixed-width row per segment: its bytes, zero padding and its window count."""
        width = max_segment_bytes(self._window) + 1
        rows = sliding_window_view(self._data, width)[segments.starts]
        rows *= np.arange(width) < (segments.windows + self._window - 1)[:, None]
        rows[:, -1] = segments.windows
        return rows

    def earliest_equal(self, segments: Segments) -> np.ndarray:
        """Map each segment to the index of the identical segment with the smallest document id."""
        num_segments = len(segments.starts)
        if not num_segments:
            return np.zeros(0, np.int64)
        encoded_chunks = []
        for chunk_start in range(0, num_segments, _SLICE_SIZE):
            rows = self.contents(
                segments.take(slice(chunk_start, chunk_start + _SLICE_SIZE))
            )
            values = pa.Array.from_buffers(
                pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(rows)]
            )
            encoded_chunks.append(values.dictionary_encode())
        content_ids = (
            pa.chunked_array(encoded_chunks).combine_chunks().indices.to_numpy()
        )
        order = np.lexsort((self.doc_ids(segments.starts), content_ids))
        return order[run_starts(content_ids[order])][content_ids]

    def doc_ids(self, positions: np.ndarray) -> np.ndarray:
        """Return the id of the document containing each byte position."""
        return self._ids.fill_null(0).to_numpy()[self._documents(positions)]

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
        """Return the documents with these block byte ranges removed and exact duplicates empty."""
        starts = np.sort(np.concatenate([starts, self._offsets[self._copies]]))
        ends = np.sort(np.concatenate([ends, self._offsets[self._copies + 1]]))
        doc_indices = self._documents(starts)
        is_new_span = np.ones(len(starts), bool)
        is_new_span[1:] = (starts[1:] > ends[:-1]) | (
            doc_indices[1:] != doc_indices[:-1]
        )
        starts = starts[is_new_span]
        ends = ends[np.roll(is_new_span, -1)]
        doc_indices = doc_indices[is_new_span]

        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), self._offsets[-1:]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        span_offsets = lengths_to_offsets(
            np.bincount(doc_indices, minlength=len(self._ids))
        )
        kept_offsets = (
            self._offsets - lengths_to_offsets(ends - starts)[span_offsets]
        ).astype(np.int32)
        kept_buffers = [
            None,
            pa.py_buffer(kept_offsets),
            pa.py_buffer(self._data[: len(keep_mask)][keep_mask]),
        ]
        spans = pa.StructArray.from_arrays(
            [starts - self._offsets[doc_indices], ends - self._offsets[doc_indices]],
            ["start", "end"],
        )
        return pa.record_batch(
            {
                "doc_id": self._ids,
                "n_bytes": np.diff(self._offsets),
                "removed": pa.ListArray.from_arrays(
                    span_offsets.astype(np.int32), spans
                ),
                "kept": pa.Array.from_buffers(
                    pa.binary(), len(self._ids), kept_buffers
                ),
            }
        )

    def _cut(self) -> Iterator[Segments]:
        """Yield segments, split at anchor changes and where windows start or stop fitting a doc."""
        start_limits = np.maximum(
            self._offsets[:-1], self._offsets[1:] - self._window + 1
        )
        boundaries = np.union1d(self._offsets, start_limits)
        for chunk_start in range(0, self._offsets[-1], _SLICE_SIZE):
            chunk_end = min(chunk_start + _SLICE_SIZE, self._offsets[-1])
            anchors = self._anchors(chunk_start, chunk_end)
            chunk_boundaries = boundaries[
                slice(*np.searchsorted(boundaries, [chunk_start, chunk_end]))
            ]
            starts = np.sort(
                np.concatenate([chunk_start + run_starts(anchors), chunk_boundaries])
            )
            window_counts = np.diff(starts, append=chunk_end)
            doc_indices = self._documents(starts)
            is_valid = (
                (window_counts > 0)
                & (starts < start_limits[doc_indices])
                & self._searched[doc_indices]
            )
            keys = self._keys(
                anchors[starts[is_valid] - chunk_start], anchor_length(self._window)
            )
            yield Segments(starts[is_valid], window_counts[is_valid], keys)

    def _anchors(self, start: int, end: int) -> np.ndarray:
        """Find the anchor position of each window in a range, using a doubling sliding minimum."""
        num_candidates = self._window - anchor_length(self._window) + 1
        stop = end + num_candidates - 1
        minima = (self._words[start:stop] * GOLDEN_GAMMA) & ~_LOW_32_BITS_MASK
        minima |= np.arange(start, stop, dtype=np.uint64)
        width = 1
        while width < num_candidates:
            step = min(width, num_candidates - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width += step
        return (minima & _LOW_32_BITS_MASK).view(np.int64)

    def _keys(self, starts: np.ndarray, length: int) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in (
            *range(0, length - _WORD_BYTES, _WORD_BYTES),
            length - _WORD_BYTES,
        ):
            hashes = mix64(hashes + self._words[starts + offset])
        return ((hashes >> 32) % self._buckets << 32) | (hashes & _LOW_32_BITS_MASK)

    def _documents(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._offsets, positions, side="right") - 1
