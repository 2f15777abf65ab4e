"""Test LSH forest nearest-neighbour search against brute force."""

from __future__ import annotations

from os.path import commonprefix

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from arealens.llm import neighbours, prefix_trees, queries
from arealens.llm.neighbours import ForestSettings, find_nearest_neighbours
from tests.comparing import to_pandas, collect_sorted_rows


def exact_neighbours(vectors: np.ndarray, query_id: int, k: int) -> set[int]:
    ranked_ids = np.argsort(-(vectors @ vectors[query_id]), kind="stable")
    return set(ranked_ids[ranked_ids != query_id][:k])


def recall(result: pd.DataFrame, vectors: np.ndarray, k: int) -> float:
    hits = []
    for query_id, rows in result.sort_values("rank").groupby("query_id"):
        assert (
            rows["rank"].tolist() == list(range(1, k + 1))
            and rows.score.is_monotonic_decreasing
        )
        np.testing.assert_allclose(
            rows.score, vectors[rows.vec_id] @ vectors[query_id], rtol=1e-12
        )
        hits.append(len(exact_neighbours(vectors, query_id, k) & set(rows.vec_id)))
    return np.mean(hits) / k


@pytest.mark.parametrize("shape", ["sphere", "uneven_norms", "clusters"])
def test_single_forest_meets_recall_target(frame, shape):
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(8_000, 64))
    vectors = {
        "sphere": noise / np.linalg.norm(noise, axis=1, keepdims=True),
        "uneven_norms": noise * rng.lognormal(size=(8_000, 1)),
        "clusters": noise[np.arange(8_000) % 50] + noise / 10,
    }[shape]
    df = frame(vec_id=range(8_000), embedding=list(vectors))
    settings = ForestSettings(leaf_rows=4_000)
    result = to_pandas(
        find_nearest_neighbours(df, df.where("vec_id < 100"), 20, settings)
    )
    assert result.query_id.nunique() == 100 and recall(result, vectors, 20) >= 0.95


def test_comparisons_scale_linearly_for_clustered_vectors(spark, frame, monkeypatch):
    pairs_scored = spark.sparkContext.accumulator(0)
    pairs_per_query = []
    best_products = prefix_trees.best_products

    def best_products_spy(query_ids, query_vectors, candidate_ids, *args):
        pairs_scored.add(len(query_ids) * len(candidate_ids))
        return best_products(query_ids, query_vectors, candidate_ids, *args)

    monkeypatch.setattr(neighbours, "best_products", best_products_spy)
    for size in (5_000, 40_000):
        rng, pairs_scored.value = np.random.default_rng(3), 0
        vectors = np.repeat(rng.normal(size=(size // 100, 32)), 100, axis=0)
        vectors += rng.normal(size=(size, 32)) / 8
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        df = frame(vec_id=range(size), embedding=list(vectors))
        result = to_pandas(
            find_nearest_neighbours(df, df.where("vec_id % 100 = 0"), 20)
        )
        assert (
            result.query_id.nunique() == size // 100
            and recall(result, vectors, 20) >= 0.95
        )
        pairs_per_query.append(pairs_scored.value / (size // 100))
    assert pairs_per_query[1] < 1.3 * pairs_per_query[0]


def test_prefix_lengths_and_leaf_ranges_match_binary_prefixes():
    points = np.random.default_rng(4).normal(size=(300, 3)) / 10
    hashes = np.sort(prefix_trees.hash_strings(points, 2, 0).ravel())
    bit_strings = [f"{value:064b}" for value in hashes]
    expected_lengths = [
        sorted(len(commonprefix([a, b])) - 8 for b in bit_strings)[-5]
        for a in bit_strings[::20]
    ]
    assert (
        prefix_trees.longest_prefixes(hashes, hashes[::20], 5).tolist()
        == expected_lengths
    )
    starts = prefix_trees.leaf_starts(hashes, 2, 25)
    widths = np.diff(starts, append=2 << prefix_trees.HASH_BITS)
    assert not (widths & widths - 1).any() and not (starts % widths).any()
    assert np.bincount(np.searchsorted(starts, np.unique(hashes), "right")).max() <= 25


def test_search_depth_is_halved_when_far_from_target(frame):
    angles = np.arange(300)
    df = frame(
        id=angles, vector=list(np.column_stack([np.cos(angles), np.sin(angles)]))
    )
    forest = neighbours.LshForest(df, 1, ForestSettings(leaf_rows=1))
    queries_df = frame(query_id=range(5), norm=[1.0] * 5, depth=[20, 40, 40, 14, 7])
    top_k_df = frame(query_id=range(4), rank=[1] * 4, score=[0.99, 0.99, 0.1, 0.1])
    pending_df = forest.unfinished(queries_df, top_k_df).select("query_id", "depth")
    assert collect_sorted_rows(pending_df) == [(1, 25), (2, 9), (3, 7), (4, 0)]


def test_merges_results_across_oversized_leaves_and_query_blocks(frame):
    vectors = np.random.default_rng(1).normal(size=(900, 16))
    df = frame(vec_id=range(900), embedding=list(vectors))
    settings = ForestSettings(leaf_rows=200, block_queries=20, sample_rows=4)
    result = to_pandas(
        find_nearest_neighbours(df, df.where("vec_id % 30 = 0"), 10, settings)
    )
    assert result.query_id.nunique() == 30 and recall(result, vectors, 10) >= 0.95


def test_handles_invalid_vectors_ties_and_duplicate_rows(frame, clashing):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 1],
    ]
    vectors = [
        [1, 0],
        [2, 1],
        [2, 1],
        [2, 1],
        [-1, 0],
        [1, 1, 1],
        [9, 9],
        *invalid_vectors,
    ]
    ids = [0, 7, 3, 3, 5, 6, None, *range(10, 16)]
    df = clashing(
        frame(vec_id=ids, embedding=pa.array(vectors, pa.list_(pa.float32())))
    )
    queries_df = df.where("vec_id IN (0, 6) OR vec_id >= 10")
    result_df = find_nearest_neighbours(df, queries_df, 20)
    assert collect_sorted_rows(result_df) == [(0, 1, 3, 2), (0, 2, 7, 2), (0, 3, 5, -1)]
    assert find_nearest_neighbours(df.limit(0), queries_df, 20).isEmpty()


def test_breaks_ties_by_lowest_id_among_many_duplicates(frame):
    vectors = np.random.default_rng(2).normal(size=(3_000, 8))
    vectors[::3] = 3
    df = frame(vec_id=range(3_000), embedding=list(vectors))
    result_df = find_nearest_neighbours(df, df.where("vec_id = 3"), 4)
    assert collect_sorted_rows(result_df.select("rank", "vec_id")) == [
        (1, 0),
        (2, 6),
        (3, 9),
        (4, 12),
    ]


def test_query_meets_recall_target(spark, small_dir):
    embeddings = pd.read_parquet(f"{small_dir}/embeddings.parquet").sort_values(
        "vec_id"
    )
    result = to_pandas(queries.embedding_neighbours(spark, small_dir))
    assert set(result.query_id) == set(embeddings.vec_id[embeddings.vec_id % 20 == 0])
    assert recall(result, np.stack(embeddings.embedding).astype(float), 20) >= 0.95
