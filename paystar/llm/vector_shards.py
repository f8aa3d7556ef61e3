"""Nearest-neighbour search over a vector index split into shards of bounded size.

Rows are hash-partitioned by id, so clusters of similar vectors cannot skew shard sizes. Each shard
is indexed once. Queries are partitioned into blocks the same way. Each task keeps one query block
in memory, streams through a stripe (a subset of the shards), and emits only the top ``k`` rows per
query. Neither side is broadcast or collected.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, forall, lit, pmod, row_number, xxhash64

from paystar.llm.arrays import iter_rows
from paystar.llm.frames import explode_indices

SHARD_COMPONENTS = 1 << 19

# The index is shuffled once per query block, so blocks are as large as task memory allows.
_SHARDS_PER_BLOCK = 8
# Queries are shuffled once per stripe, but longer stripes would make task retries expensive.
_MAX_SHARDS_PER_STRIPE = 64

NamedArrays = dict[str, np.ndarray]


class ShardIndex(Protocol):
    """Interface for indexing and searching the vectors of one shard."""

    score_type: str

    def build(self, vectors: np.ndarray) -> NamedArrays:
        """Build the index for one shard."""

    def prepare(self, vectors: np.ndarray) -> NamedArrays:
        """Precompute the arrays that a query block reuses across shards."""

    def search(
        self, shard: NamedArrays, queries: NamedArrays, k: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each query's candidate row positions and exact scores, excluding self-matches."""


def select_finite_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select ``vec_id`` and ``vector`` (as doubles), dropping null ids and non-finite vectors."""
    typed_df = df.select(
        col(id_col).cast("long").alias("vec_id"),
        col(vector_col).cast("array<double>").alias("vector"),
    )
    return typed_df.filter(col("vec_id").isNotNull() & forall("vector", _is_finite))


def search_shards(
    vectors: DataFrame,
    queries: DataFrame,
    index: ShardIndex,
    k: int,
    shard_components: int,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Ties are broken by the smaller id. Rows are deduplicated by id, keeping the smallest vector.
    Shorter vectors are zero-padded to the length of the longest.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    combined_df = vectors.withColumn("indexed", lit(True)).union(
        queries.withColumn("indexed", lit(False))
    )
    row_count, query_count, dimensions = combined_df.selectExpr(
        "greatest(count_if(indexed), 1)",
        "greatest(count_if(NOT indexed), 1)",
        "greatest(max(size(vector)), 1)",
    ).first()
    num_shards = math.ceil(row_count * dimensions / shard_components)
    num_blocks = math.ceil(
        query_count * (dimensions + 3 * k) / (_SHARDS_PER_BLOCK * shard_components)
    )
    target_stripes = math.ceil(
        vectors.sparkSession.sparkContext.defaultParallelism / num_blocks
    )
    num_stripes = max(
        min(num_shards, target_stripes), math.ceil(num_shards / _MAX_SHARDS_PER_STRIPE)
    )

    blocks_df = _pack_vectors(
        queries, num_blocks, dimensions, index.prepare
    ).withColumn("is_shard", lit(False))
    blocks_df = blocks_df.withColumn("stripe", explode_indices(num_stripes)).withColumn(
        "block", col("part")
    )
    shards_df = _pack_vectors(vectors, num_shards, dimensions, index.build).withColumn(
        "is_shard", lit(True)
    )
    shards_df = shards_df.withColumn("block", explode_indices(num_blocks))
    tasks_df = blocks_df.unionByName(
        shards_df.withColumn("stripe", col("part") % num_stripes)
    ).selectExpr(f"block * {num_stripes} + stripe AS task", "is_shard", "arrays")
    tasks_df = tasks_df.repartitionById(
        num_blocks * num_stripes, "task"
    ).sortWithinPartitions("task", "is_shard")
    candidates_df = tasks_df.mapInArrow(
        partial(_search_partition, index, k),
        f"query_id long, vec_id long, score {index.score_type}",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _is_finite(value: Column) -> Column:
    return F.abs(value) < math.inf


def _pack_vectors(
    vectors: DataFrame,
    num_partitions: int,
    dimensions: int,
    build: Callable[[np.ndarray], NamedArrays],
) -> DataFrame:
    def pack_partition(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        list_array = table["vector"].combine_chunks()
        values = list_array.flatten().to_numpy()
        matrix = np.zeros((table.num_rows, dimensions), values.dtype)
        matrix[
            np.arange(dimensions) < list_array.value_lengths().to_numpy()[:, None]
        ] = values
        buffer = io.BytesIO()
        np.savez(buffer, ids=table["vec_id"].to_numpy(), **build(matrix))
        return pa.table({"part": table["part"][:1], "arrays": [buffer.getvalue()]})

    deduplicated_df = vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    partitioned_df = deduplicated_df.withColumn(
        "part", pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")
    )
    return partitioned_df.groupBy("part").applyInArrow(
        pack_partition, "part int, arrays binary"
    )


def _search_partition(
    index: ShardIndex, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, rows in groupby(iter_rows(batches), itemgetter("task")):
        first_row, top_hits = next(rows), []
        if first_row["is_shard"]:
            continue
        query_block = _unpack_arrays(first_row)
        for shard in map(_unpack_arrays, rows):
            hits = []
            for query_id, (positions, scores) in zip(
                query_block["ids"], index.search(shard, query_block, k)
            ):
                ids = shard["ids"][positions]
                top_indices = _top_k_indices(ids, scores, k)
                hits.append(
                    (
                        np.full(len(top_indices), query_id),
                        ids[top_indices],
                        scores[top_indices],
                    )
                )
            top_hits = [
                _top_k_per_query(*map(np.concatenate, zip(*top_hits, *hits)), k)
            ]
        yield from (
            pa.record_batch(hits, ["query_id", "vec_id", "score"]) for hits in top_hits
        )


def _unpack_arrays(row: dict) -> NamedArrays:
    return dict(np.load(io.BytesIO(row["arrays"])))


def _top_k_indices(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    if len(ids) <= k:
        return np.arange(len(ids))
    candidates = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return candidates[np.lexsort((ids[candidates], -scores[candidates]))[:k]]


def _top_k_per_query(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> list[np.ndarray]:
    order = np.lexsort((ids, -scores, query_ids))
    ranks = np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
    return [column[order[ranks < k]] for column in (query_ids, ids, scores)]
