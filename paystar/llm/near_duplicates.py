"""Group near-duplicate documents using LSH banding over SetSketch registers.

Identical texts are deduplicated into one *node*, and nodes that match on a band of registers share
a *bucket*. The result is the same connected components as an all-pairs comparison within each
bucket, without enumerating those pairs:

1. Each node is compared with the *pivot* (lowest node id) of each of its buckets. This connects a
   cluster of near-duplicates of any size in linear time.
2. In a bucket that still spans several components, the nodes outside the largest component are
   compared with the rest. If there are many, as when a common passage skews a bucket, their
   shingles are counted first, and nodes that share too few with other components to match are
   pruned from those large buckets. They are still compared in all their other buckets.

Both steps split the work into *tiles* of bounded size. Each tile is first filtered using sketches
only. Texts are joined in for the remaining candidates, and every edge is verified against them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paystar.llm.components import connected_components
from paystar.llm.frames import (
    document_key,
    explode_indices,
    prepare_for_arrow,
    checkpoint_to_storage,
    unique_column_name,
    utf8_bytes,
)
from paystar.llm.set_sketch import REGISTER_DTYPE
from paystar.llm.similarity import ShingleSimilarity
from paystar.operators.relational import skew_safe_join
from paystar.sources.folders import materialize

TILE_SHINGLES = 250_000

# Fixed overhead added to each node's shingle count, which bounds the short texts per tile.
_NODE_WEIGHT = 1_000
# If a bucket's outsiders need more splits than this, counting shingles is cheaper than comparing.
_LARGE_BUCKET_SPLITS = 3


def group_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    *,
    tile_shingles: int = TILE_SHINGLES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Label each document with the smallest id in its connected component of similar texts.

    Texts that are null or have no words never match. Rows with a null id never match either; they
    get a null component and are kept. Rows that share an id are each compared by their own text.

    Args:
        docs: The input documents. Only ``id_col`` and ``text_col`` are read.
        similarity: The criteria for two texts to match.
        tile_shingles: Approximate number of shingles per tile side. Does not affect the result.
        id_col: The integer id column.
        text_col: The text column. Texts may be any length.

    Returns:
        One row per input row, with ``doc_id``, ``n_shingles``, ``component_id``, and ``kept``,
        which is true when the two ids are equal.
    """
    return _assign_components(docs, similarity, tile_shingles, id_col, text_col).drop(
        "digest"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    *,
    tile_shingles: int = TILE_SHINGLES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that :func:`group_near_duplicates` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated to one.
    """
    key_col = unique_column_name(docs, "key")
    representatives = _assign_components(
        docs, similarity, tile_shingles, id_col, text_col
    ).where("kept")
    representatives = checkpoint_to_storage(
        representatives.select(struct("doc_id", "digest").alias(key_col))
    )
    keyed_docs = docs.withColumn(key_col, document_key(id_col, text_col))
    return (
        keyed_docs.join(representatives, key_col, "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def _assign_components(
    docs: DataFrame,
    similarity: ShingleSimilarity,
    tile_shingles: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    texts = docs.select(
        document_key(id_col, text_col).alias("key"), utf8_bytes(text_col).alias("text")
    )
    sketches = materialize(_compute_sketches(texts, similarity))
    nodes = materialize(_build_text_nodes(sketches))
    buckets = checkpoint_to_storage(_find_candidate_buckets(nodes, similarity))
    candidates = checkpoint_to_storage(
        _join_text(nodes.join(buckets.select("node").distinct(), "node"), texts)
    )

    star_tiles = _build_star_tiles(buckets, tile_shingles // 8)
    initial_roots = connected_components(
        _verify_candidate_pairs(star_tiles, candidates, similarity)
    )
    # Each pivot has now been compared with every other node in its bucket.
    unresolved = buckets.where("size > 2 AND node != pivot").withColumn(
        "component", col("node")
    )
    mixed_buckets = _find_multi_component_buckets(
        _relabel_components(unresolved, initial_roots), tile_shingles
    )
    is_large = col("probe_shares") > _LARGE_BUCKET_SPLITS
    large_buckets = mixed_buckets.where(is_large)
    if not large_buckets.isEmpty():
        unlinkable = checkpoint_to_storage(
            _find_unlinkable_nodes(large_buckets, candidates, similarity)
        )
        # Shingles were only counted in large buckets, so a pruned node may still match elsewhere.
        remaining = large_buckets.join(unlinkable, "node", "left_anti").unionByName(
            mixed_buckets.where(~is_large)
        )
        mixed_buckets = _find_multi_component_buckets(remaining, tile_shingles)
    merged_roots = connected_components(
        _verify_candidate_pairs(_outsider_tiles(mixed_buckets), candidates, similarity)
    )

    labelled = nodes.select("digest", "doc_id", col("node").alias("component"))
    labelled = materialize(
        _relabel_components(_relabel_components(labelled, initial_roots), merged_roots)
    )
    min_ids = labelled.groupBy("component").agg(F.min("doc_id").alias("first_id"))
    min_ids = skew_safe_join(labelled, min_ids, "component").select(
        "digest", "first_id"
    )
    component_id = when(col("doc_id").isNotNull(), coalesce("first_id", "doc_id"))
    return skew_safe_join(sketches, min_ids, "digest", how="left").select(
        "doc_id",
        "digest",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _compute_sketches(texts: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_counts, registers = zip(
                *(similarity.sketch(text.as_py()) for text in batch["text"])
            )
            keys = {name: batch[name] for name in ("doc_id", "digest")}
            yield pa.record_batch(
                keys | {"n_shingles": shingle_counts, "registers": registers}
            )

    return (
        prepare_for_arrow(texts)
        .select("key.*", "text")
        .mapInArrow(
            sketch_batches,
            "doc_id long, digest binary, n_shingles long, registers binary",
        )
    )


def _build_text_nodes(sketches: DataFrame) -> DataFrame:
    """Assign a node id to each distinct matchable text, keeping its smallest document id."""
    by_digest = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(
        "digest"
    )
    min_aggs = [
        F.min(name).alias(name) for name in ("doc_id", "n_shingles", "registers")
    ]
    return by_digest.agg(*min_aggs).withColumn("node", monotonically_increasing_id())


def _find_candidate_buckets(
    nodes: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return the members of buckets with two or more nodes, with each bucket's size and pivot."""
    band_bytes = similarity.band_registers * REGISTER_DTYPE.itemsize
    banded = nodes.withColumn("band", explode_indices(lit(similarity.bands))).select(
        expr(
            f"xxhash64(band, substring(registers, band * {band_bytes} + 1, {band_bytes})) AS bucket"
        ),
        "band",
        "node",
        (col("n_shingles") + _NODE_WEIGHT).alias("weight"),
    )
    bucket_stats = banded.groupBy("bucket").agg(
        expr("min(node) AS pivot"), expr("count(*) AS size")
    )
    return skew_safe_join(banded, bucket_stats.where("size > 1"), "bucket")


def _join_text(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    joined = texts.join(nodes.withColumn("key", struct("doc_id", "digest")), "key")
    return joined.dropDuplicates(["key"]).select(
        "node", "n_shingles", "registers", "text"
    )


def _build_star_tiles(buckets: DataFrame, capacity: int) -> DataFrame:
    """Build tiles that each compare a pivot with one split of the other members of its buckets."""
    pivot_pairs = (
        buckets.where("node != pivot").select("pivot", "node", "weight").distinct()
    )
    pivots = pivot_pairs.groupBy("pivot").agg(
        _num_splits("weight", capacity).alias("shares")
    )
    members = skew_safe_join(pivot_pairs, pivots, "pivot").select(
        "pivot", _split_index("shares"), "node"
    )
    probes = pivots.select("pivot", explode_indices(col("shares")), "pivot")
    return (
        members.union(probes)
        .toDF("pivot", "share", "node")
        .selectExpr(
            "concat_ws('/', pivot, share) AS tile",
            "0 AS band",
            "node",
            "node AS component",
            "false AS outsider",
            "node = pivot AS probe",
        )
    )


def _find_multi_component_buckets(members: DataFrame, capacity: int) -> DataFrame:
    """Return the members of buckets that span multiple components.

    ``outsider`` flags nodes outside the bucket's largest component. ``shares`` is the number of
    splits needed for all of the bucket's members, and ``probe_shares`` for its outsiders alone.
    """
    members = materialize(
        members.select("bucket", "band", "node", "weight", "component")
    )
    component_weights = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    bucket_stats = component_weights.groupBy("bucket").agg(
        F.max(struct("weight", "component"))["component"].alias("largest"),
        ceil((F.sum("weight") - F.max("weight")) / capacity).alias("probe_shares"),
        _num_splits("weight", capacity).alias("shares"),
    )
    members = skew_safe_join(members, bucket_stats.where("probe_shares > 0"), "bucket")
    return materialize(members.withColumn("outsider", expr("component != largest")))


def _find_unlinkable_nodes(
    members: DataFrame, candidates: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Find outsiders that share too few shingles with all other components combined to match."""

    @arrow_udf("array<long>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        hashes = [
            similarity.shingle_hashes(text.as_py()).view(np.int64) for text in texts
        ]
        return pa.array(hashes, pa.list_(pa.int64()))

    nodes = members.groupBy("node", "component").agg(
        F.max("outsider").alias("outsider")
    )
    shingles = nodes.join(candidates, "node").withColumn(
        "shingle", explode(hash_shingles("text"))
    )
    shared_flags = shingles.groupBy("shingle").agg(
        expr("min(component) < max(component) AS shared")
    )
    flagged = skew_safe_join(
        shingles.where("outsider"), shared_flags.where("shared"), "shingle", how="left"
    )
    below_threshold = expr(
        f"100 * count(shared) < {similarity.min_percent} * count(*) AS too_few"
    )
    return flagged.groupBy("node").agg(below_threshold).where("too_few")


def _outsider_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that each compare a split of a bucket's outsiders with a split of its members."""
    probes = members.where("outsider").withColumns(
        {"probe": lit(True), "row": _split_index("probe_shares")}
    )
    targets = members.withColumns(
        {"probe": lit(False), "share": _split_index("shares")}
    )
    replicated = probes.withColumn("share", explode_indices(col("shares"))).unionByName(
        targets.withColumn("row", explode_indices(col("probe_shares")))
    )
    tile_expr = "concat_ws('/', bucket, band, row, share) AS tile"
    return replicated.selectExpr(
        tile_expr, "band", "node", "component", "outsider", "probe"
    )


def _num_splits(weight: str, capacity: int) -> Column:
    return ceil(F.sum(weight) / capacity)


def _split_index(num_splits_col: str) -> Column:
    return pmod(xxhash64("node"), col(num_splits_col))


def _verify_candidate_pairs(
    tiles: DataFrame, candidates: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    with_sketches = skew_safe_join(tiles, candidates.drop("text"), "node")
    screened = _apply_per_tile(
        with_sketches,
        similarity.screen,
        "tile string, node long, component long, partners array<long>",
    )
    with_text = skew_safe_join(screened, candidates.select("node", "text"), "node")
    return _apply_per_tile(with_text, similarity.verify, "a long, b long")


def _apply_per_tile(
    rows: DataFrame, func: Callable[[list[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` per tile, streaming many tiles per Arrow batch since most have two rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = []
        members = (row for batch in batches for row in batch.to_pylist())
        for _, tile in groupby(members, itemgetter("tile")):
            results.extend(func(list(tile)))
            if len(results) >= 1_000:
                yield pa.RecordBatch.from_pylist(results, arrow_schema)
                results = []
        yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return (
        rows.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(process_partition, schema)
    )


def _relabel_components(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each ``component`` with its root from ``roots``, if it has one."""
    joined = skew_safe_join(
        rows, roots.withColumnRenamed("node", "component"), "component", how="left"
    )
    return joined.withColumn("component", coalesce("root", "component")).drop("root")
