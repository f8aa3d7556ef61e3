"""Near-duplicate similarity measure, with per-tile candidate screening and verification."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import xxhash

from paystar.llm import set_sketch
from paystar.llm.arrays import GOLDEN_GAMMA, run_starts

_SHINGLES_PER_SKETCH = 1 << 16


@dataclass(frozen=True)
class ShingleSimilarity:
    """Jaccard similarity over word shingles, with LSH banding to find candidate pairs.

    Text is split on ASCII whitespace, and only A to Z are lowercased. With the defaults, the LSH
    false negative rate is 1 in 50,000 at the threshold and 1 in 8 million at a similarity of 0.8.

    Attributes:
        shingle_words: The number of words per shingle. A shorter text forms a single shingle.
        min_percent: The minimum similarity, in percent, for two texts to be near duplicates.
        bands: The number of LSH bands. Texts that match on an entire band are candidates.
        band_registers: The number of registers per band.
        tolerance: Pairs estimated up to this many standard errors below the threshold are verified.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 40
    band_registers: int = 5
    tolerance: float = 5.0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.band_registers) < 1:
            raise ValueError("shingles, sketches and bands must not be empty")
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be between 1 and 100")

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return a 64-bit hash for each distinct shingle in the text."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        shingles = word_hashes
        for offset in range(1, min(self.shingle_words, len(word_hashes))):
            shingles = shingles[:-1] * GOLDEN_GAMMA + word_hashes[offset:]
        shingles.sort()
        return shingles[run_starts(shingles)]

    def sketch(self, text: bytes) -> tuple[int, bytes]:
        """Return the text's distinct shingle count and its serialized sketch registers."""
        shingles = self.shingle_hashes(text)
        registers = np.zeros(
            self.bands * self.band_registers, set_sketch.REGISTER_DTYPE
        )
        for start in range(0, len(shingles), _SHINGLES_PER_SKETCH):
            chunk_sketch = set_sketch.sketch(
                shingles[start : start + _SHINGLES_PER_SKETCH], len(registers)
            )
            registers = set_sketch.merge(registers, chunk_sketch)
        return len(shingles), registers.tobytes()

    def screen(self, tile: list[dict]) -> Iterator[dict]:
        """Yield the rows of a tile that are in a candidate pair, with the ``partners`` to verify.

        Each probe's similarity is estimated against members outside its connected component. Pairs
        that also match on an earlier band are skipped, so each pair is verified only once.
        """
        members = [row for row in tile if not row["probe"]]
        if not members:
            return
        nodes, components, shingle_counts, is_also_probe = (
            np.array([row[name] for row in members])
            for name in ("node", "component", "n_shingles", "outsider")
        )
        register_bytes = b"".join(row["registers"] for row in members)
        registers = np.frombuffer(register_bytes, set_sketch.REGISTER_DTYPE).reshape(
            len(members), -1
        )
        earlier_bands = self._bands(registers)[:, : tile[0]["band"]]
        is_partner = np.zeros(len(members), bool)
        for probe in (row for row in tile if row["probe"]):
            probe_registers = np.frombuffer(
                probe["registers"], set_sketch.REGISTER_DTYPE
            )
            candidates = np.flatnonzero(
                (components != probe["component"])
                & ~(is_also_probe & (nodes < probe["node"]))
            )
            candidates = candidates[
                ~(
                    earlier_bands[candidates]
                    == self._bands(probe_registers)[: probe["band"]]
                ).any(axis=1)
            ]
            estimates = set_sketch.estimate_jaccard(
                probe_registers,
                probe["n_shingles"],
                registers[candidates],
                shingle_counts[candidates],
            )
            candidates = candidates[estimates >= self._lowest_estimate]
            if len(candidates):
                is_partner[candidates] = True
                yield probe | {"partners": nodes[candidates]}
        for index in np.flatnonzero(is_partner):
            yield members[index] | {"partners": []}

    def verify(self, tile: list[dict]) -> Iterator[dict]:
        """Yield edges ``(a, b)`` between a tile's components, verified by exact Jaccard similarity.

        A pair is skipped if earlier edges have already merged its components.
        """
        get_shingle_id = defaultdict(count().__next__).__getitem__
        shingle_sets = {
            row["node"]: set(map(get_shingle_id, self._shingles(row["text"])))
            for row in tile
        }
        components = {row["node"]: row["component"] for row in tile}
        for row in tile:
            shingles = shingle_sets[row["node"]]
            for partner in row["partners"]:
                a, b = components[row["node"]], components[partner]
                if a != b and self._similar(shingles, shingle_sets[partner]):
                    components = {
                        node: a if label == b else label
                        for node, label in components.items()
                    }
                    yield {"a": a, "b": b}

    @property
    def _lowest_estimate(self) -> float:
        threshold = self.min_percent / 100
        num_registers = self.bands * self.band_registers
        return (
            threshold
            - self.tolerance * math.sqrt(threshold * (1 - threshold) / num_registers)
            - 1 / num_registers
        )

    def _bands(self, registers: np.ndarray) -> np.ndarray:
        return registers.view(
            f"S{self.band_registers * set_sketch.REGISTER_DTYPE.itemsize}"
        )

    def _shingles(self, text: bytes) -> Iterator[tuple[bytes, ...]]:
        words = text.lower().split()
        return zip(
            *(words[offset:] for offset in range(min(self.shingle_words, len(words))))
        )

    def _similar(self, left: set[int], right: set[int]) -> bool:
        intersection_size = len(left) - len(left - right)
        return 100 * intersection_size >= self.min_percent * (
            len(left) + len(right) - intersection_size
        )
