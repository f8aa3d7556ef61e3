"""Pre-tokenize text into words for byte pair encoding (BPE)."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# Ranges with letters and digits added after Unicode 16.0, which tiktoken treats as neither.
_NEW_UNICODE_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD-A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EEE 11B0A 11DB0-11DF1 1246F-1247F 12550-12686 16EA0-16ED3 16FF2-16FF6
    187F8-187FF 18CD6-18CDA 18D09-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DFFF 1E6C0-1E6FF
    2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-3FC3F
"""
_NEW_UNICODE_PATTERN = "[{}]".format(
    regex.sub(r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEW_UNICODE_RANGES)
)
_NONCHARACTER = "\uffff"
_LONG_WORD_BYTES = 128


class WordSplitter:
    """Regex pre-tokenizer that also splits long words wherever their tokens are unaffected.

    BPE merging is quadratic in word length. No merge can join two bytes that are never adjacent in
    a vocabulary token, so a word can be split between them and each side merged independently.
    """

    def __init__(self, pattern: str, vocabulary: Iterable[bytes]) -> None:
        self._pattern = regex.compile(pattern)
        self._joinable = np.zeros((256, 256), bool)
        for pair in {pair for token in vocabulary for pair in zip(token, token[1:])}:
            self._joinable[pair] = True

    def split(self, texts: pa.Array) -> list[pa.LargeBinaryArray]:
        """Split each binary text into words, replacing invalid UTF-8 with U+FFFD."""
        has_new_unicode = pc.match_substring_regex(
            texts.cast(pa.large_string(), safe=False), _NEW_UNICODE_PATTERN
        )
        matches = map(self._matches, texts.to_pylist(), has_new_unicode.to_pylist())
        return [
            self._shortened(pa.array(words, pa.large_binary())) for words in matches
        ]

    def _matches(self, text_bytes: bytes, has_new_unicode: bool) -> list[str]:
        text = text_bytes.decode(errors="replace")
        if not has_new_unicode:
            return self._pattern.findall(text, concurrent=False)
        masked_text = regex.sub(_NEW_UNICODE_PATTERN, _NONCHARACTER, text)
        return [
            text[slice(*match.span())] for match in self._pattern.finditer(masked_text)
        ]

    def _shortened(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        _, offsets, data = words.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(words) + 1)
        if np.diff(offsets).max(initial=0) <= _LONG_WORD_BYTES:
            return words
        flat_bytes = np.frombuffer(data, np.uint8, offsets[-1])
        split_offsets = np.union1d(
            offsets,
            np.flatnonzero(~self._joinable[flat_bytes[:-1], flat_bytes[1:]]) + 1,
        )
        return pa.Array.from_buffers(
            words.type,
            len(split_offsets) - 1,
            [None, pa.py_buffer(split_offsets), data],
        )
