"""Tests for LSH forest nearest neighbour search against exact search."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from airshed.llm import queries
from airshed.llm.neighbours import (
    HASH_BITS,
    LshForest,
    ForestSettings,
    Shard,
    compute_lsh_hashes,
    find_nearest_neighbours,
)
from airshed.session import create_literal_df
from tests.builders import collect_sorted
from tests.llm.corpora import with_conflicting_columns


def make_embeddings(spark, rows):
    return create_literal_df(spark, rows, "vec_id long, embedding array<float>")


def recall(neighbours_df, vectors: np.ndarray, query_ids: range, k: int = 20) -> float:
    """Return recall@k against exact search, asserting that scores and ranks are correct."""
    rows = collect_sorted(neighbours_df)
    vectors = vectors.astype(np.float64)
    hits = 0
    assert [row[:2] for row in rows] == [
        (q, rank + 1) for q in query_ids for rank in range(k)
    ]
    for i, query_id in enumerate(query_ids):
        *_, ids, scores = zip(*rows[i * k : i * k + k], strict=True)
        exact_scores = vectors @ vectors[query_id]
        exact_scores[query_id] = -np.inf
        np.testing.assert_allclose(scores, exact_scores[list(ids)], rtol=1e-12)
        assert list(scores) == sorted(scores, reverse=True)
        hits += np.isin(ids, np.argsort(-exact_scores, kind="stable")[:k]).sum()
    return hits / len(rows)


@pytest.mark.parametrize(
    "spread", [0, 0.1, 1.5], ids=["unit", "similar lengths", "any length"]
)
def test_recall_on_random_vectors_across_shards(spark, spread):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((24_000, 48))
    vectors *= (
        rng.lognormal(0, spread, (24_000, 1)) / np.linalg.norm(vectors, axis=1)[:, None]
    )
    vectors = vectors.astype(np.float32)
    embeddings_df = make_embeddings(spark, list(enumerate(vectors)))
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 200 = 0"), 20
    )
    assert recall(neighbours_df, vectors, range(0, 24_000, 200)) >= 0.9


def test_query_descends_to_longest_prefix_and_ascends_trees_synchronously():
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((3_000, 8))
    planes = rng.standard_normal((8, 4 * HASH_BITS))
    signs = (vectors @ planes > 0).reshape(-1, 4, HASH_BITS)
    hashes = compute_lsh_hashes(vectors, planes)
    forest = LshForest(hashes[50:])
    for query_id in range(50):
        prefix_lengths = (signs[50:] == signs[query_id]).cumprod(axis=2).sum(axis=2)
        max_depth = forest.descend(hashes[query_id], 10)
        assert max_depth == np.sort(prefix_lengths.ravel())[-40]
        first_match_depths = np.minimum(prefix_lengths.max(axis=1), max_depth)
        for depth, candidates in forest.ascend(hashes[query_id], max_depth):
            assert (
                candidates.tolist()
                == np.flatnonzero(first_match_depths == depth).tolist()
            )


def test_query_with_close_neighbours_scans_few_candidates(monkeypatch):
    rng = np.random.default_rng(0)
    original_ascend = LshForest.ascend
    candidates = []
    centres = rng.standard_normal((200, 64)).repeat(40, axis=0)
    vectors = centres + 0.4 * rng.standard_normal(centres.shape)
    ids = np.arange(8_000)

    def record_candidates(*args):
        for depth, rows in original_ascend(*args):
            candidates.extend(rows)
            yield depth, rows

    monkeypatch.setattr(LshForest, "ascend", record_candidates)
    shard = Shard(ids, vectors, ForestSettings())
    for query_id, neighbour_ids, _ in shard.search(ids[::400], vectors[::400], 5):
        assert (neighbour_ids // 40 == query_id // 40).all()
    assert len(candidates) / 20 < 0.3 * len(vectors)


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    vectors = np.random.default_rng(0).standard_normal((1_500, 13)).astype(np.float32)
    vectors[::3] = 9 * vectors[0]
    embeddings_df = make_embeddings(spark, list(enumerate(vectors)))
    small_shards = ForestSettings(shard_vectors=400)
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id = 6"), 4, small_shards
    )
    assert collect_sorted(neighbours_df, "rank", "vec_id") == [
        (1, 0),
        (2, 3),
        (3, 9),
        (4, 12),
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
        [-math.inf, 1],
    ]
    rows = [
        *[
            (0, [1, 0]),
            (1, [2, 1]),
            (1, [2, 1]),
            (1, [3, 0]),
            (2, [-1, 5]),
            (None, [9, 9]),
        ],
        *[(3, [1, 1, 1]), (4, [2, 0, 0]), (5, [7])],
        *enumerate(invalid_vectors, start=10),
    ]
    embeddings_df = with_conflicting_columns(make_embeddings(spark, rows)).selectExpr(
        "*", "1 AS id", "2 AS vector"
    )
    assert collect_sorted(
        find_nearest_neighbours(embeddings_df, embeddings_df.filter("vec_id <> 2"), 2)
    ) == [
        (0, 1, 1, 3.0),
        (0, 2, 2, -1.0),
        (1, 1, 0, 3.0),
        (1, 2, 2, 3.0),
        (3, 1, 4, 2.0),
        (4, 1, 3, 2.0),
    ]


def test_handles_empty_input(spark):
    non_empty_df = make_embeddings(spark, [(0, [1.0])])
    empty_df = make_embeddings(spark, [])
    assert find_nearest_neighbours(non_empty_df, empty_df, 5).isEmpty()
    assert find_nearest_neighbours(empty_df, non_empty_df, 5).isEmpty()


def test_embedding_neighbours_recall(spark, large_dir):
    table = pq.read_table(f"{large_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.stack(table["embedding"].to_numpy())
    neighbours_df = queries.embedding_neighbours(spark, large_dir)
    assert recall(neighbours_df, vectors, range(0, len(vectors), 20)) >= 0.9
