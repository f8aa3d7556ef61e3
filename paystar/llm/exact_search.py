"""Exact top-k inner product search using vector-approximation files (Weber et al., 1998)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, floor, lit, transform

from paystar.llm.vector_shards import (
    SHARD_COMPONENTS,
    NamedArrays,
    select_finite_vectors,
    search_shards,
)

_QUERIES_PER_SCAN = 64
# Keeping squared norms below this limit guarantees that inner products fit in a long.
_MAX_SQUARED_LENGTH = 2.0**62
# Relative margin added to each cell, large enough to absorb all rounding error in the bounds.
_ROUNDING_MARGIN = 1e-9


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    scale: float = 64,
    bits: int = 5,
    shard_components: int = SHARD_COMPONENTS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the top ``k`` rows by integer inner product for each query, excluding its own id.

    Each component ``x`` is first quantized to ``floor(scale * x)``. A row is dropped if its id or
    vector is null, if it has a null or non-finite component, or if its norm is large enough (2^31
    after scaling) for scores to overflow. Rows are deduplicated by id, keeping the smallest vector,
    and vectors with fewer dimensions are zero-padded. Other columns are ignored.

    Args:
        vectors: Vectors to search.
        queries: Query vectors, with the same id and vector columns.
        k: Number of results per query. If there are fewer rows, all of them are returned.
        scale: Scale factor for integer quantization.
        bits: Bits per component in the approximation, up to 8. Only affects performance.
        shard_components: Approximate number of components per shard. Only affects performance.
        id_col: Name of the integer id column.
        vector_col: Name of the numeric array column.

    Returns:
        ``query_id``, one-based ``rank``, ``vec_id`` and ``score``. Ties are broken by smaller id.
    """
    if not 1 <= bits <= 8:
        raise ValueError("bits must be between 1 and 8")
    vectors, queries = (
        _quantize_vectors(select_finite_vectors(df, id_col, vector_col), scale)
        for df in (vectors, queries)
    )
    return search_shards(vectors, queries, ApproximationFile(bits), k, shard_components)


def _quantize_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x) * scale**2
    valid_df = vectors.filter(squared_norm < _MAX_SQUARED_LENGTH)
    return valid_df.withColumn(
        "vector", transform("vector", lambda x: floor(x * scale))
    )


@dataclass(frozen=True)
class ApproximationFile:
    """VA-file index that quantizes each dimension into ``2 ** bits`` equal-frequency cells.

    Each vector is approximated by its cell indices. Distance is the negated inner product, so a
    lower bound on the distance gives an upper bound on the score.
    """

    bits: int
    score_type = "long"

    def build(self, vectors: np.ndarray) -> NamedArrays:
        """Build the index: cell indices, each cell's min and max value, and the exact vectors."""
        num_vectors, num_dims = vectors.shape
        boundaries = np.sort(vectors, axis=0)[
            np.arange(1, 2**self.bits) * num_vectors >> self.bits
        ]
        cells = np.empty(vectors.shape, np.uint8)
        lows = np.full((2**self.bits, num_dims), np.inf)
        highs = -lows
        for dim, values in enumerate(vectors.T):
            cells[:, dim] = np.searchsorted(boundaries[:, dim], values, side="right")
            np.minimum.at(lows[:, dim], cells[:, dim], values.astype(float))
            np.maximum.at(highs[:, dim], cells[:, dim], values.astype(float))
        return {"cells": cells, "lows": lows, "highs": highs} | self.prepare(vectors)

    def prepare(self, vectors: np.ndarray) -> NamedArrays:
        """Downcast the exact vectors to the smallest integer dtype that holds them."""
        return {
            "vectors": vectors.astype(np.min_scalar_type(-1 - int(abs(vectors).max())))
        }

    def search(
        self, shard: NamedArrays, queries: NamedArrays, k: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Prune using score bounds from the cells, then score the remaining candidates exactly."""
        lows = np.take_along_axis(shard["lows"], shard["cells"], axis=0)
        highs = np.take_along_axis(shard["highs"], shard["cells"], axis=0)
        centres = (highs + lows) / 2
        radii = (highs - lows) / 2 + _ROUNDING_MARGIN * (abs(highs) + abs(lows))
        for start in range(0, len(queries["ids"]), _QUERIES_PER_SCAN):
            query_ids = queries["ids"][start : start + _QUERIES_PER_SCAN]
            batch = queries["vectors"][start : start + _QUERIES_PER_SCAN].astype(
                np.int64
            )
            estimates = batch.astype(float) @ centres.T
            errors = abs(batch).astype(float) @ radii.T
            estimates[query_ids[:, None] == shard["ids"]] = -np.inf
            for query, lower_bounds, upper_bounds in zip(
                batch, estimates - errors, estimates + errors
            ):
                yield _refine_candidates(
                    shard["vectors"], query, lower_bounds, upper_bounds, k
                )


def _refine_candidates(
    vectors: np.ndarray,
    query: np.ndarray,
    lower_bounds: np.ndarray,
    upper_bounds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Score candidates by descending upper bound until the k-th score exceeds all bounds left."""
    threshold = np.partition(lower_bounds, -k)[-k] if len(lower_bounds) > k else -np.inf
    candidates = np.flatnonzero((upper_bounds >= threshold) & (upper_bounds > -np.inf))
    candidates = candidates[np.argsort(-upper_bounds[candidates])]
    scores = vectors[candidates[:k]] @ query
    while (num_scored := len(scores)) < len(candidates):
        if np.partition(scores, -k)[-k] > upper_bounds[candidates[num_scored]]:
            break
        scores = np.concatenate(
            [scores, vectors[candidates[num_scored : 2 * num_scored]] @ query]
        )
    return candidates[: len(scores)], scores
