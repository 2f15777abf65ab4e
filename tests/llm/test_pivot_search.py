"""Tests for the pivot-distance index, compared against brute-force search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from arealens.llm import pivot_search, queries
from arealens.llm.annuli import NO_ID, NO_SCORE, TopKResults, Shard
from arealens.llm.pivot_search import IndexSettings, build_index, quantize
from tests.comparing import assert_same_rows, to_pandas, collect_sorted_rows, values

SMALL_SHARDS = IndexSettings(block_values=16 * 200)


def clustered(random, n, width=12):
    centres = random.integers(-1_000, 1_000, (30, width))
    return centres[random.integers(30, size=n)] + random.integers(-30, 30, (n, width))


VECTOR_GENERATORS = {
    "clustered": clustered,
    "uniform": lambda random, n: random.integers(-200, 200, (n, 16)),
    "ties": lambda random, n: random.integers(-1, 2, (n, 3)),
    "hot": lambda random, n: np.where(
        random.random((n, 1)) < 0.5, 900, clustered(random, n)
    ),
    "wild": lambda random, n: random.integers(-9, 9, (n, 5))
    * 10 ** random.integers(0, 9, (n, 1)),
}


def brute_force_neighbours(rows, query_rows, k):
    neighbours = []
    for query_id, query in sorted(query_rows):
        scores = [
            (sum(a * b for a, b in zip(query, row)), i)
            for i, row in rows
            if i != query_id
        ]
        top_k = sorted(
            (-max(min(score, 2**63 - 1), 1 - 2**63), i) for score, i in scores
        )[:k]
        neighbours += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(top_k, start=1)
        ]
    return neighbours


@pytest.fixture
def vectors(frame):
    def build(rows):
        ids, embeddings = zip(*rows) if rows else ((), ())
        int_type = pa.int64()
        return frame(
            vec_id=pa.array(ids, int_type),
            embedding=pa.array(embeddings, pa.list_(int_type)),
        )

    return build


@pytest.mark.parametrize("shape", VECTOR_GENERATORS)
def test_top_k_matches_brute_force_across_shards_and_blocks(vectors, shape):
    rows = list(
        enumerate(VECTOR_GENERATORS[shape](np.random.default_rng(3), 1_200).tolist())
    )
    result = build_index(vectors(rows), SMALL_SHARDS).top_k(vectors(rows[::4]), 7)
    assert collect_sorted_rows(result) == brute_force_neighbours(rows, rows[::4], 7)


@pytest.mark.parametrize("shape", VECTOR_GENERATORS)
def test_scores_do_not_exceed_annulus_upper_bound(shape):
    rows = VECTOR_GENERATORS[shape](np.random.default_rng(4), 3_000)
    pivots = pivot_search._fit_pivots(rows[:300].astype(float), 20)[0]
    shard = Shard(
        np.arange(len(rows)), rows, *pivot_search._nearest(rows.astype(float), pivots)
    )
    max_scores = [
        (rows[:200] @ shard.vectors[annulus].T).max(axis=1) for annulus in shard._rows
    ]
    assert (
        np.column_stack(max_scores) <= shard.annuli.bounds(rows[:200], pivots)
    ).all()


def test_search_prunes_most_shards_and_rows_for_clustered_vectors(vectors):
    rows = clustered(np.random.default_rng(5), 20_000)
    ids = np.arange(len(rows))
    query_vectors = rows[:300]
    df = vectors(list(enumerate(rows.tolist())))
    directory = build_index(df, IndexSettings(block_values=16 * 600)).directory.value
    shard = Shard(
        ids, rows, *pivot_search._nearest(rows.astype(float), directory.pivots)
    )
    top_k = TopKResults(np.full(300, NO_SCORE), np.full(300, NO_ID), 10)
    shard.search(ids[:300], query_vectors, directory.pivots, top_k)
    assert shard.scored < 0.05 * len(rows) * len(query_vectors)
    assert (
        directory.open_shards(
            query_vectors, top_k.scores[:, -1], top_k.ids[:, -1]
        ).mean()
        < 0.2
    )


def test_duplicate_vectors_are_distributed_across_shards(vectors):
    index = build_index(vectors([(1, [5, 5])] * 2_000), SMALL_SHARDS)
    assert max(values(index.rows.groupBy("shard").count(), "count")) < 300


def test_top_k_handles_edge_case_vectors(vectors, clashing):
    valid_rows = [
        (1, [3, 4]),
        (2, [0, 0]),
        (3, []),
        (4, [-1]),
        (5, [2, 1, 7]),
        *[(6, [3, 4])] * 2,
    ]
    valid_rows += [
        (-(2**63), [2**62, 1]),
        (2**63 - 1, [-(2**62), 2**40]),
        (9, [2**27 + 1, 1]),
    ]
    df = clashing(vectors([*valid_rows, (None, [9, 9]), (7, None), (8, [1, None])]))
    index = build_index(df)
    query_rows = dict(valid_rows).items()
    for k in (2, 50):
        assert collect_sorted_rows(index.top_k(df, k)) == brute_force_neighbours(
            valid_rows, query_rows, k
        )
    wide_query = [(20, [1, 1, 1, 1, 1])]
    assert collect_sorted_rows(
        index.top_k(vectors(wide_query), 3)
    ) == brute_force_neighbours(valid_rows, wide_query, 3)


def test_empty_and_single_row_inputs_return_no_neighbours(vectors):
    single_df = vectors([(1, [1, 2])])
    empty_df = vectors([])
    for corpus_df, query_df in (
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        assert build_index(corpus_df).top_k(query_df, 3).collect() == []


def test_float_embeddings_must_be_quantized(frame):
    df = frame(vec_id=[1], embedding=[[0.5, -0.0001, float("nan"), float("inf"), None]])
    assert values(df, quantize("embedding", 1_024)) == [[512, -1, None, None, None]]
    with pytest.raises(TypeError, match="whole numbers"):
        build_index(df)


def test_query_matches_reference_sql(spark, small_dir, by_sql):
    result = to_pandas(queries.exact_embedding_matches(spark, small_dir))
    assert len(result)
    assert_same_rows(result, by_sql(queries.exact_embedding_matches))
