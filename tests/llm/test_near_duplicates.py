"""Tests for set sketches, connected components and near-duplicate clusters against brute force."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from itertools import combinations, islice

import numpy as np
import pytest

from paystar.llm import near_duplicates, queries, set_sketch
from paystar.llm.components import connected_components
from paystar.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from paystar.llm.similarity import ShingleSimilarity
from tests.llm.support import (
    documents,
    random_text,
    with_clashing_columns,
    random_words,
)

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_ASCII))
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def brute_force_clusters(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    valid_indices = [
        i for i, row in enumerate(rows) if shingle_sets[i] and row[0] is not None
    ]
    for a, b in combinations(valid_indices, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    min_ids = [min(rows[member][0] for member in cluster) for cluster in clusters]
    return Counter(
        (row[0], len(shingle_set), min_id, row[0] == min_id)
        for row, shingle_set, min_id in zip(rows, shingle_sets, min_ids)
    )


def apply_random_edits(words, seed, num_edits):
    rng = random.Random(seed)
    edited_words = list(words)
    for i in rng.sample(range(len(edited_words)), num_edits):
        edited_words[i] = f"edit{seed}x{i}"
    return " ".join(edited_words)


def make_edge_case_corpus():
    words = [f"w{i}" for i in range(400)]
    base_words = random_words(1, 120)
    footer = random_text(2, 60)
    return [
        (1, " ".join(words[:104])),
        (2, " ".join(words[:79])),
        (3, " ".join(words[30:104])),
        *(
            (50 - step, " ".join(words[150 + 8 * step : 230 + 8 * step]))
            for step in range(20)
        ),
        *((100 + n, apply_random_edits(base_words, n, n % 7)) for n in range(150)),
        *((300 + n, f"{random_text(300 + n, 5 + n)} {footer}") for n in range(40)),
        (400, "Two\tWORDS\r\n"),
        (401, "two words"),
        (402, "two words"),
        (403, "É"),
        (404, "é"),
        (405, None),
        (406, None),
        (407, ""),
        (408, " \n "),
        (409, "again " * 50),
        (410, "again " * 5),
        (410, "again " * 5),
        (410, "another text under the same id"),
        (None, "two words"),
        (-(2**63), random_text(3, 70_000)),
        (2**63 - 1, random_text(3, 69_000)),
    ]


def get_lsh_buckets(text, similarity=ShingleSimilarity()):
    registers = np.frombuffer(
        similarity.sketch(text.encode())[1], set_sketch.REGISTER_DTYPE
    )
    return set(enumerate(map(bytes, registers.reshape(similarity.bands, -1))))


def make_chain_into_hot_bucket(hot_buckets, passage):
    """Yield chains of three texts in which only adjacent texts are near-duplicates.

    The last text is in a hot LSH bucket, and the first is in every bucket the other two share.
    """
    for seed in range(1_000, 10_000):
        short_text = random_text(seed, 304)
        middle_text = random_text(seed, 310)
        long_text = f"{middle_text} {passage}"
        long_buckets = get_lsh_buckets(long_text)
        if long_buckets & hot_buckets and long_buckets & get_lsh_buckets(
            middle_text
        ) <= get_lsh_buckets(short_text):
            yield short_text, middle_text, long_text


def random_sets(seed, num_first_only, num_shared, num_second_only):
    size = num_first_only + num_shared + num_second_only
    elements = np.random.default_rng(seed).integers(0, 2**64, size, np.uint64)
    return elements[: num_first_only + num_shared], elements[num_first_only:]


@pytest.mark.parametrize("sizes", [(1, 0, 1), (30, 10, 500), (5_000, 0, 0)])
def test_merged_sketches_equal_sketch_of_union(sizes):
    set_a, set_b = random_sets(0, *sizes)
    merged = set_sketch.merge(
        set_sketch.sketch(set_a, 200), set_sketch.sketch(set_b, 200)
    )
    assert merged.tolist() == set_sketch.sketch(np.union1d(set_a, set_b), 200).tolist()


@pytest.mark.parametrize("sizes", [(1, 6, 1), (50, 300, 50), (0, 3_000, 1_000)])
def test_register_match_rate_tracks_jaccard_and_estimator_is_as_accurate(sizes):
    match_rates, estimates = [], []
    for seed in range(300):
        set_a, set_b = random_sets(seed, *sizes)
        sketch_a = set_sketch.sketch(set_a, 200)
        sketch_b = set_sketch.sketch(set_b, 200)
        match_rates.append(np.mean(sketch_a == sketch_b))
        estimates.extend(
            set_sketch.estimate_jaccard(
                sketch_a, len(set_a), sketch_b[None], np.array([len(set_b)])
            )
        )
    assert np.mean(match_rates) == pytest.approx(0.75, abs=0.01)
    assert np.std(match_rates) == pytest.approx((0.75 * 0.25 / 200) ** 0.5, rel=0.15)
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.01)
    assert np.std(estimates) <= 1.02 * np.std(match_rates)


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((2_000, node) for node in range(1_000, 1_200)),
        (7, 7),
    ]
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    star_roots = {node: 1_000 for node in [*range(1_001, 1_200), 2_000]}
    assert roots == {node: 0 for node in range(1, 300)} | star_roots


@pytest.mark.parametrize(
    "options", [{}, {"tile_shingles": 8_000}], ids=["defaults", "small tiles"]
)
def test_clusters_match_brute_force_on_edge_cases(spark, options):
    rows = make_edge_case_corpus()
    docs_df = with_clashing_columns(
        documents(spark, rows), "key", "node", "kept", "component_id"
    )
    result = Counter(map(tuple, group_near_duplicates(docs_df, **options).collect()))
    assert result == brute_force_clusters(rows)
    assert {(2, 75, 1, False), (3, 70, 3, True), (50, 76, 31, False)} <= set(result)


def test_prunes_hot_buckets_before_tiling_without_missing_duplicates(
    spark, monkeypatch
):
    passage = random_text(0, 70)
    tiled_node_counts = []
    rows = [(n, f"{passage} {random_text(n, 30)}") for n in range(1, 600)]
    rows += [(600 + n, f"{passage} {random_text(600 + n, 3 + n)}") for n in range(30)]
    rows += [(700 + n, f"{rows[n][1]} twin") for n in range(50)]
    make_tiles = near_duplicates._outsider_tiles

    def make_tiles_spy(members_df):
        tiled_node_counts.append(members_df.select("node").distinct().count())
        return make_tiles(members_df)

    monkeypatch.setattr(near_duplicates, "_outsider_tiles", make_tiles_spy)
    result_df = group_near_duplicates(documents(spark, rows), tile_shingles=4_000)
    assert Counter(map(tuple, result_df.collect())) == brute_force_clusters(rows)
    assert tiled_node_counts[0] < 150


def test_hot_bucket_text_matches_near_duplicate_without_common_passage(spark):
    passage = random_text(0, 99)
    texts = [f"{passage} {random_text(n, 40)}" for n in range(1, 150)]
    bucket_sizes = Counter(bucket for text in texts for bucket in get_lsh_buckets(text))
    hot_buckets = {bucket for bucket, size in bucket_sizes.items() if size > 20}
    # Any text in a chain may sort first in its buckets. Use 12 so the shortest is first in some.
    chains = list(islice(make_chain_into_hot_bucket(hot_buckets, passage), 12))
    assert len(chains) == 12
    rows = list(enumerate(texts + [text for chain in chains for text in chain]))
    result_df = group_near_duplicates(documents(spark, rows), tile_shingles=4_000)
    assert Counter(map(tuple, result_df.collect())) == brute_force_clusters(rows)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = random_text(1, 100)
    rows = [
        (2, text),
        (2, text),
        (3, f"{text} more"),
        (4, None),
        (5, None),
        (None, text),
    ]
    docs_df = with_clashing_columns(
        documents(spark, rows), "key", "_KEY", "kept", "digest"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
        2: 1,
        4: 1,
        5: 1,
        None: 1,
    }
    assert deduplicated_df.first()["key"] == "my key"


def test_empty_input_returns_no_clusters(spark):
    result_df = group_near_duplicates(documents(spark, []))
    assert result_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert result_df.collect() == []


def test_job_matches_brute_force_clusters(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result = Counter(map(tuple, queries.near_duplicates(spark, data_dir).collect()))
    assert result == brute_force_clusters(rows)
