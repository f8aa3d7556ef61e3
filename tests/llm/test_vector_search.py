"""Tests for exact and approximate vector search against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from paystar.llm import queries
from paystar.llm.approximate_search import (
    CrossPolytopeTables,
    hadamard_transform,
    nearest_by_cosine,
    recall,
)
from paystar.llm.exact_search import ApproximationFile, top_inner_products
from tests.llm.support import get_physical_plan, with_clashing_columns

INVALID_EMBEDDINGS = [
    (901, None),
    (902, [1.0, None]),
    (903, [math.nan, 1.0]),
    (904, [-math.inf, 1.0]),
    (None, [1.0, 1.0]),
]


def embeddings(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return with_clashing_columns(df, "vector", "score", "rank", "shard", "query_id")


def random_rows(num_rows, dimensions):
    rng = random.Random(num_rows)
    return [
        (vec_id, [rng.gauss(0, 0.1) for _ in range(dimensions)])
        for vec_id in range(num_rows)
    ]


def inner_product(first, second):
    return sum(math.floor(64 * x) * math.floor(64 * y) for x, y in zip(first, second))


def cosine(first, second):
    return (
        sum(x * y for x, y in zip(first, second))
        / math.hypot(*first)
        / math.hypot(*second)
    )


def brute_force_top_k(rows, query_stride, k, score_fn):
    top_k = []
    for query_id, query in sorted(
        row[:2] for row in rows if row[0] % query_stride == 0
    ):
        scored = sorted(
            (-score_fn(query, row[1]), row[0]) for row in rows if row[0] != query_id
        )
        top_k += [
            (query_id, i + 1, vec_id, -neg_score)
            for i, (neg_score, vec_id) in enumerate(scored[:k])
        ]
    return top_k


def collect_sorted(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize(
    "options", [{}, {"bits": 1, "shard_components": 90}, {"bits": 8}]
)
def test_exact_search_matches_brute_force_on_edge_cases(spark, options):
    edge_cases = [
        (500, [0.0] * 6),
        (501, [-0.001]),
        (520, []),
        (540, [1e7, -1e7, 3.0]),
        (-20, [1e7, 1.0]),
    ]
    ties = [(600 + i, [0.3] * 6) for i in range(45)]
    rows = random_rows(300, 6) + edge_cases + ties
    vectors_df = embeddings(
        spark, [*rows, *INVALID_EMBEDDINGS, rows[0], (1, [9.0] * 6), (905, [1e30])]
    )
    result_df = top_inner_products(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 20, **options
    )
    assert collect_sorted(result_df) == brute_force_top_k(rows, 20, 20, inner_product)
    assert "Broadcast" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)


def test_approximation_file_prunes_nearly_all_candidates():
    vectors = np.random.default_rng(0).normal(0, 8, (5_000, 64)).astype(np.int64)
    index = ApproximationFile(bits=5)
    ids = np.arange(5_000)
    candidates = index.search(
        index.build(vectors) | {"ids": ids},
        index.prepare(vectors[:30]) | {"ids": ids[:30]},
        20,
    )
    assert np.mean([len(indices) for indices, _ in candidates]) < 250


def test_hadamard_transform_yields_orthonormal_hadamard_matrix():
    matrix = hadamard_transform(np.eye(16))
    assert np.allclose(abs(matrix), 0.25)
    assert np.allclose(matrix @ matrix.T, np.eye(16))


def test_returns_all_candidates_when_fewer_than_k_and_breaks_ties_by_id(spark):
    rows = [
        (0, [1.0, 0.0]),
        (7, [2e300, 0.0]),
        (3, [1e-300]),
        (4, [-1.0, 0.0]),
        (5, [3.0, 4.0]),
    ]
    vectors_df = embeddings(
        spark, [*rows, *INVALID_EMBEDDINGS, (50, [0.0, 0.0]), (100, []), rows[4]]
    )
    result_df = nearest_by_cosine(vectors_df, vectors_df.filter("vec_id % 50 = 0"), 5)
    assert collect_sorted(result_df) == [
        (0, 1, 3, 1.0),
        (0, 2, 7, 1.0),
        (0, 3, 5, 0.6),
        (0, 4, 4, -1.0),
    ]


def test_duplicates_of_hot_vector_rank_first_across_shards(spark):
    rows = random_rows(600, 20)
    rows[:200] = [(vec_id, rows[0][1]) for vec_id in range(200)]
    vectors_df = embeddings(spark, rows)
    result_df = nearest_by_cosine(
        vectors_df, vectors_df.filter("vec_id = 2"), 5, shard_components=2_000
    )
    assert [row[2] for row in collect_sorted(result_df)] == [0, 1, 3, 4, 5]


def test_multiprobe_lsh_has_high_recall_with_few_candidates():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4_000, 64))
    index = CrossPolytopeTables(8, 8, min_candidates=0)
    shard = index.build(vectors) | {"ids": np.arange(4_000)}
    query_batch = index.prepare(vectors[:100] + rng.normal(0, 0.4, (100, 64)))
    candidates = [
        indices
        for indices, _ in index.search(
            shard, query_batch | {"ids": np.full(100, -1)}, 1
        )
    ]
    assert np.mean([i in indices for i, indices in enumerate(candidates)]) >= 0.97
    assert max(map(len, candidates)) < 400


@pytest.mark.parametrize("search", [top_inner_products, nearest_by_cosine])
def test_returns_no_rows_without_queries_or_candidates(spark, search):
    empty_df = embeddings(spark, [])
    single_df = embeddings(spark, [(1, [1.0])])
    for vectors_df, queries_df in [
        (empty_df, empty_df),
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ]:
        assert search(vectors_df, queries_df, 3).collect() == []


def test_exact_job_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = queries.read_table(spark, data_dir, "embeddings").collect()
    result_df = queries.exact_top_products(spark, data_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert collect_sorted(result_df) == brute_force_top_k(rows, 20, 20, inner_product)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approximate_job_has_exact_scores_and_high_recall(spark, data_root, scale):
    rows = queries.read_table(spark, str(data_root / scale), "embeddings").collect()
    result_df = queries.cosine_neighbours(spark, str(data_root / scale))
    exact_df = spark.createDataFrame(
        brute_force_top_k(rows, 50, 5, cosine), result_df.schema
    )
    assert recall(result_df, exact_df) >= 0.9
    vectors = {row.vec_id: row.embedding for row in rows}
    for query_id, _, vec_id, score in result_df.collect():
        assert score == pytest.approx(
            cosine(vectors[query_id], vectors[vec_id]), abs=1e-14
        )
