"""Byte-level BPE tokenization and detokenization using Spark expressions.

Encoding runs in a single stage with no shuffle. Each task splits its texts into words and
dictionary-encodes them, applies the ranked merges to each new word with higher-order functions,
and then reassembles the token ids in the original word order.
"""

from __future__ import annotations

import base64
import hashlib
import os
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    get,
    greatest,
    least,
    lit,
    replace,
    sequence,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from paystar.llm import arrays
from paystar.llm.frames import json_literal, select_id_and_text, partition_for_arrow
from paystar.llm.word_splitter import WordSplitter

# Pre-tokenization regex that public byte-level vocabularies use to split text into words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BLOCK_BYTES = 2 << 20
# Larger tasks get a higher hit rate from the per-task word cache.
_TASK_BYTES = 128 << 20
# Byte budget per cached word, so long words use up more of the cache limit.
_WORD_BYTES = 32
_MERGES_PER_MAP = 2


class Vocabulary:
    """A trained BPE vocabulary, with its tokens stored as byte strings in rank order.

    Raises:
        ValueError: If any single-byte token is missing.
    """

    def __init__(
        self, pieces: Sequence[bytes], split_pattern: str = SPLIT_PATTERN
    ) -> None:
        self.pieces = pieces
        self.split_pattern = split_pattern
        self.ranks = {piece: rank for rank, piece in enumerate(pieces)}
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a rank for every byte")

    @cached_property
    def merges(self) -> dict[tuple[int, int], int]:
        """Mapping from a ``(left, right)`` pair of ranks to the rank of the merged token.

        Each pair is recovered by applying all earlier merges to the token's bytes.

        Raises:
            ValueError: If more than two parts remain, which BPE training cannot produce.
        """
        merges, missing_rank = {}, len(self.pieces)
        for rank, piece in enumerate(self.pieces):
            parts = [self.ranks[piece[i : i + 1]] for i in range(len(piece))]
            while len(parts) > 2:
                pair_ranks = [
                    merges.get(pair, missing_rank) for pair in zip(parts, parts[1:])
                ]
                best_idx = pair_ranks.index(min(pair_ranks))
                if pair_ranks[best_idx] == missing_rank:
                    raise ValueError(f"no merge of earlier pieces gives {piece!r}")
                parts[best_idx : best_idx + 2] = [pair_ranks[best_idx]]
            if len(parts) == 2:
                merges[tuple(parts)] = rank
        return merges


@lru_cache(maxsize=4)
def read_vocabulary(name: str, folder: str | None = None) -> Vocabulary:
    """Load a file with one base64 token and rank per line. ``folder`` defaults to TOKENIZER_DIR."""
    lines = Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    pieces = {
        int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, lines)
    }
    return Vocabulary([pieces.get(rank, b"") for rank in range(max(pieces) + 1)])


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    remembered_words: int = 2_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each row's full text and return ``doc_id``, ``token_ids`` and ``ids_sha256``.

    ``ids_sha256`` is the digest of the ids in training file format (four little-endian bytes each).
    Null or empty text yields no tokens, and special token strings are treated as ordinary text.
    Null and duplicate ids are passed through. There is no limit on word length.

    Args:
        docs: Input documents. Columns other than ``id_col`` and ``text_col`` are ignored.
        vocabulary: Token ranks and pre-tokenization pattern.
        remembered_words: Number of distinct words a task caches before resetting its cache. This
            bounds memory usage and does not affect the result.
        id_col: Name of the integer id column.
        text_col: Name of the text column.
    """
    splitter = WordSplitter(vocabulary.split_pattern, vocabulary.pieces)
    merge_expr = _BpeMergeExpression(vocabulary)
    blocks_df = partition_for_arrow(
        select_id_and_text(docs, id_col, text_col), _TASK_BYTES
    ).mapInArrow(
        partial(
            _dictionary_encode_words, splitter, remembered_words, merge_expr.rank_maps
        ),
        "known_words long, new_words array<array<smallint>>, documents binary,"
        " rank_maps array<map<string, string>>",
    )
    tokenized_df = blocks_df.withColumn(
        "new_words", transform("new_words", merge_expr.ids)
    ).drop("rank_maps")
    return tokenized_df.mapInArrow(
        _assemble_token_ids, "doc_id long, token_ids array<int>, ids_sha256 string"
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Return null if it is null or has an unknown id."""
    base64_pieces = [base64.b64encode(piece).decode() for piece in vocabulary.pieces]
    # Only strings can be concatenated in linear time. The casts do not validate or alter the bytes.
    piece_lookup = json_literal(base64_pieces, "array<binary>").cast("array<string>")
    pieces = transform(token_ids, lambda token_id: get(piece_lookup, token_id))
    # array_contains(-1) doubles as a null check: a null id makes it null, so F.when returns null.
    all_ids_valid = (
        ~array_contains(token_ids, -1)
        & (zeroifnull(array_min(token_ids)) >= 0)
        & (zeroifnull(array_max(token_ids)) < len(base64_pieces))
    )
    return when(all_ids_valid, array_join(pieces, "").cast("binary"))


class _BpeMergeExpression:
    """Builder for the Spark expression that converts a word's bytes to token ids.

    During merging, a word is a byte array with one fixed-width symbol per token, e.g. ``00262,``.
    Each step finds the lowest-ranked adjacent pair and replaces all its occurrences from left to
    right, so even a very long word needs only one step per distinct merge.

    Attributes:
        rank_maps: The constant value of the ``rank_maps`` column, used to look up pairs. A literal
            would add megabytes to every query plan description, which Spark retains.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        num_digits = len(str(len(vocabulary.pieces)))
        symbols = [f"{rank:0{num_digits}}," for rank in range(len(vocabulary.pieces))]
        self._width = num_digits + 1
        byte_symbols = [symbols[vocabulary.ranks[bytes([byte])]] for byte in range(256)]
        self._byte_symbols = json_literal(byte_symbols, "array<string>")
        # Spark map lookups are linear scans, so hash the merges into many small buckets.
        buckets = [[] for _ in range(len(vocabulary.merges) // _MERGES_PER_MAP + 1)]
        for (left, right), rank in vocabulary.merges.items():
            pair = symbols[left] + symbols[right]
            buckets[zlib.crc32(pair.encode()) % len(buckets)].append(
                (pair, symbols[rank] + pair)
            )
        self.rank_maps = pa.array(
            [buckets], pa.list_(pa.map_(pa.string(), pa.string()))
        )
        self._maps = col("rank_maps")
        self._map_count = len(buckets)

    def ids(self, word: Column) -> Column:
        """Return the token ids for a word, given as a non-empty array of unsigned bytes."""
        symbols = array_join(transform(word, lambda byte: self._byte_symbols[byte]), "")
        return aggregate(
            word,
            self._state(symbols, lit(False)),
            lambda state, _: when(state["done"], state).otherwise(
                self._step(state["symbols"])
            ),
            lambda state: self._read(state["symbols"]),
        )

    def _step(self, symbols: Column) -> Column:
        def lookup_merge(start: Column) -> Column:
            pair = substring(symbols, start, 2 * self._width)
            return self._maps[(crc32(pair) % self._map_count).cast("int")][
                pair.cast("string")
            ]

        def apply_merge(merge: Column) -> Column:
            merged = substring(merge, 1, self._width)
            pair = substring(merge, self._width + 1, 2 * self._width)
            text = symbols.cast("string")
            return self._state(
                coalesce(replace(text, pair, merged), text), merge.isNull()
            )

        return aggregate(
            self._starts(greatest(F.length(symbols) - self._width, lit(1))),
            lit(None).cast("string"),
            lambda best, start: least(best, lookup_merge(start)),
            apply_merge,
        )

    def _read(self, symbols: Column) -> Column:
        return transform(
            self._starts(F.length(symbols)),
            lambda start: substring(symbols, start, self._width - 1)
            .cast("string")
            .cast("int"),
        )

    def _starts(self, length: Column) -> Column:
        return sequence(lit(1), length, lit(self._width))

    @staticmethod
    def _state(symbols: Column, done: Column) -> Column:
        return struct(symbols.cast("binary").alias("symbols"), done.alias("done"))


def _dictionary_encode_words(
    splitter: WordSplitter,
    remembered_words: int,
    rank_maps: pa.Array,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block of texts, with its uncached words and dictionary-encoded texts."""
    word_cache = pa.array([], pa.large_binary())
    for block in arrays.split_batches_by_size(batches, "text", _BLOCK_BYTES):
        if (
            len(word_cache) > remembered_words
            or word_cache.nbytes > _WORD_BYTES * remembered_words
        ):
            word_cache = word_cache[:0]
        words_per_doc = splitter.split(block["text"])
        words = pa.concat_arrays(words_per_doc).dictionary_encode()
        dict_indices = pc.index_in(word_cache, words.dictionary)
        word_ids = np.full(len(words.dictionary), -1, np.int32)
        word_ids[dict_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            dict_indices.is_valid()
        ).to_numpy()
        new_words = words.dictionary.filter(word_ids < 0)
        word_ids[word_ids < 0] = len(word_cache) + np.arange(len(new_words))
        doc_word_ids = _build_list_array(
            [len(doc) for doc in words_per_doc], word_ids[words.indices.to_numpy()]
        )
        documents = pa.record_batch({"doc_id": block["doc_id"], "words": doc_word_ids})
        yield pa.record_batch(
            {
                "known_words": [len(word_cache)],
                "new_words": _build_list_array(
                    [len(new_words)], _to_byte_arrays(new_words)
                ),
                "documents": [arrays.serialize_batch(documents)],
                "rank_maps": rank_maps,
            }
        )
        word_cache = _concat_and_release(word_cache, new_words)


def _concat_and_release(values: pa.Array, new_values: pa.Array) -> pa.Array:
    """Concatenate two arrays, first releasing memory Arrow would retain from earlier copies."""
    pa.default_memory_pool().release_unused()
    return pa.concat_arrays([values, new_values.cast(values.type)])


def _to_byte_arrays(words: pa.Array) -> pa.ListArray:
    buffer = b"".join(words.to_pylist())
    return _build_list_array(
        pc.binary_length(words).to_numpy(), np.frombuffer(buffer, np.uint8).astype("i2")
    )


def _build_list_array(
    lengths: Sequence[int], values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        arrays.lengths_to_offsets(lengths).astype(np.int32), values
    )


def _assemble_token_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand word ids into token ids. Blocks must come from the same task, in original order."""
    token_cache = pa.array([], pa.list_(pa.int32()))
    for batch in batches:
        for num_cached, new_words, serialized_docs in zip(*batch.columns):
            if num_cached.as_py() not in (0, len(token_cache)):
                raise RuntimeError(
                    "a block of texts came before the words that it refers to"
                )
            token_cache = _concat_and_release(
                token_cache[: num_cached.as_py()], new_words.values
            )
            documents = arrays.deserialize_batch(serialized_docs.as_py())
            word_tokens = token_cache.take(documents["words"].values)
            offsets = word_tokens.offsets.take(documents["words"].offsets)
            token_ids = pa.ListArray.from_arrays(offsets, word_tokens.values)
            doc_tokens = np.split(
                word_tokens.values.to_numpy().astype("<u4"), offsets.to_numpy()[1:-1]
            )
            digests = [hashlib.sha256(ids).hexdigest() for ids in doc_tokens]
            yield pa.record_batch(
                {
                    "doc_id": documents["doc_id"],
                    "token_ids": token_ids,
                    "ids_sha256": digests,
                }
            )
