"""Approximate nearest neighbour cosine search with cross-polytope LSH (Andoni et al., 2015)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, exists, lit, zeroifnull

from paystar.llm.arrays import lengths_to_offsets, concat_ranges
from paystar.llm.vector_shards import (
    SHARD_COMPONENTS,
    NamedArrays,
    select_finite_vectors,
    search_shards,
)

_SIGN_FLIPS = 3
_VALUES_PER_ROTATION = 1 << 17


@dataclass(frozen=True)
class CrossPolytopeTables:
    """Multi-probe LSH tables whose buckets are the signed axes of a pseudo-randomly rotated space.

    The defaults target the worst case: vectors uniformly distributed on the sphere, whose nearest
    neighbours have cosine similarities of only 0.3 to 0.5. With closer neighbours, far fewer tables
    and probes achieve the same recall; use :func:`recall` to measure it.

    Attributes:
        tables: Number of hash tables, each with an independent rotation.
        probes: Number of buckets probed per query and shard, best first across all tables.
        min_candidates: Minimum candidates per query and shard. Probing continues until this many
            are found or the shard is exhausted.
        seed: Random seed for the rotations.
    """

    tables: int = 48
    probes: int = 64
    min_candidates: int = 300
    seed: int = 0
    score_type = "double"

    def __post_init__(self) -> None:
        if min(self.tables, self.probes) < 1:
            raise ValueError("there must be at least one table and one probe")

    def build(self, vectors: np.ndarray) -> NamedArrays:
        """Build a shard's index by assigning each row to its nearest signed axis in every table."""
        vectors, norms = _rescale_vectors(vectors)
        num_axes = 2 * _padded_dimensions(vectors.shape[1])
        nearest_axes = [
            scores.argmax(axis=2) for scores in self._axis_scores(vectors, norms)
        ]
        bucket_ids = (
            np.concatenate(nearest_axes) + num_axes * np.arange(self.tables)
        ).ravel()
        row_indices = np.argsort(bucket_ids, kind="stable") // self.tables
        return {
            "rows": row_indices.astype(np.min_scalar_type(len(vectors))),
            "offsets": lengths_to_offsets(
                np.bincount(bucket_ids, minlength=num_axes * self.tables)
            ),
            "vectors": vectors,
            "lengths": norms,
        }

    def prepare(self, vectors: np.ndarray) -> NamedArrays:
        """Precompute each query's initial probes, which are the same for all shards."""
        vectors, norms = _rescale_vectors(vectors)
        probes = self._best_buckets(vectors, norms, self.probes)
        return {"probes": probes, "vectors": vectors, "lengths": norms}

    def search(
        self, shard: NamedArrays, queries: NamedArrays, k: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each query's candidates from the probed buckets, with exact cosine similarities."""
        bucket_sizes = np.diff(shard["offsets"])
        vectors = shard["vectors"].astype(float)
        for query_id, probes, query, query_norm in zip(
            queries["ids"], queries["probes"], queries["vectors"], queries["lengths"]
        ):
            while True:
                is_candidate = np.zeros(len(shard["ids"]), bool)
                is_candidate[
                    shard["rows"][
                        concat_ranges(shard["offsets"][probes], bucket_sizes[probes])
                    ]
                ] = True
                candidate_indices = np.flatnonzero(
                    is_candidate & (shard["ids"] != query_id)
                )
                if len(candidate_indices) >= max(k, self.min_candidates) or len(
                    probes
                ) == len(bucket_sizes):
                    break
                probes = self._best_buckets(
                    query[None], query_norm[None], 2 * len(probes)
                )[0]
            # Unlike matmul, einsum sums every row in the same order, so equal vectors tie exactly.
            dot_products = np.einsum(
                "ij,j->i", vectors[candidate_indices], query.astype(float)
            )
            yield candidate_indices, dot_products / (
                shard["lengths"][candidate_indices] * query_norm
            )

    def _best_buckets(
        self, vectors: np.ndarray, norms: np.ndarray, num_probes: int
    ) -> np.ndarray:
        """Return the ``num_probes`` highest-scoring buckets for each query.

        The closer a query is to an axis, the more likely its neighbours are in that bucket.
        """
        top_buckets = []
        for scores in self._axis_scores(vectors, norms):
            scores = scores.reshape(len(scores), -1)
            cutoff = max(scores.shape[1] - num_probes, 0)
            top_buckets.append(
                np.argpartition(scores, cutoff, axis=1)[:, cutoff:].astype(np.int32)
            )
        return np.concatenate(top_buckets)

    def _axis_scores(
        self, vectors: np.ndarray, norms: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield, in batches, each vector's cosine similarity to every signed axis of every table."""
        padded_dim = _padded_dimensions(vectors.shape[1])
        sign_flips = np.random.default_rng(self.seed).choice(
            np.float32([-1, 1]), (_SIGN_FLIPS, padded_dim, self.tables, 1)
        )
        batch_size = _VALUES_PER_ROTATION // (padded_dim * self.tables) + 1
        for start in range(0, len(vectors), batch_size):
            unit_vectors = (
                vectors[start : start + batch_size]
                / norms[start : start + batch_size, None]
            )
            rotated = np.zeros((padded_dim, 1, len(unit_vectors)), np.float32)
            rotated[: unit_vectors.shape[1], 0] = unit_vectors.T
            for signs in sign_flips:
                rotated = hadamard_transform(rotated * signs)
            yield np.concatenate([rotated.T, -rotated.T], axis=2)


def nearest_by_cosine(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    index: CrossPolytopeTables = CrossPolytopeTables(),
    *,
    shard_components: int = SHARD_COMPONENTS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query, excluding its own id.

    Every row is indexed and no training is needed. A row is skipped if its id is null, or its
    vector is null, zero, or contains a null or non-finite component. Rows are deduplicated by id,
    keeping the smallest vector, and shorter vectors are zero-padded. Other columns are ignored.

    Args:
        vectors: The rows to search.
        queries: The queries, with the same id and vector columns.
        k: Number of neighbours per query. All are returned if there are fewer.
        index: Hash table and probing configuration.
        shard_components: Approximate number of vector components per shard.
        id_col: Name of the integer id column.
        vector_col: Name of the numeric array column.

    Returns:
        ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact cosine similarity in
        double precision. Ties are broken by the smaller id.
    """
    vectors, queries = (
        select_finite_vectors(df, id_col, vector_col).filter(
            exists("vector", lambda x: x != 0)
        )
        for df in (vectors, queries)
    )
    return search_shards(vectors, queries, index, k, shard_components)


def recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact ``(query_id, vec_id)`` pairs retrieved; 1 if there are none."""
    hits_df = approx_df.select("query_id", "vec_id", lit(1).alias("hit"))
    joined_df = exact_df.select("query_id", "vec_id").join(
        hits_df, ["query_id", "vec_id"], "left"
    )
    return joined_df.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the fast Walsh-Hadamard transform along the first axis, scaled to preserve norms."""
    shape, stride = values.shape, 1
    while stride < shape[0]:
        pairs = values.reshape(shape[0] // (2 * stride), 2, -1)
        values = np.empty_like(pairs)
        np.add(pairs[:, 0], pairs[:, 1], out=values[:, 0])
        np.subtract(pairs[:, 0], pairs[:, 1], out=values[:, 1])
        stride *= 2
    return values.reshape(shape) * shape[0] ** -0.5


def _padded_dimensions(dimensions: int) -> int:
    """Round up to a power of two, at least 16. Rotations in fewer dimensions are too similar."""
    return max(16, 1 << (dimensions - 1).bit_length())


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scale the vectors by powers of two and return them with their L2 norms.

    Scaling prevents overflow without changing cosine similarities. The vectors are downcast to
    float32 when the conversion is lossless.
    """
    vectors = np.ldexp(vectors, -np.frexp(abs(vectors).max(axis=1, keepdims=True))[1])
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    vectors_f32 = vectors.astype(np.float32)
    return vectors_f32 if np.array_equal(vectors_f32, vectors) else vectors, norms
