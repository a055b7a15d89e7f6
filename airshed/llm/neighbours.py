"""Approximate nearest neighbour search by inner product, using an LSH forest.

See Bawa, Condie and Ganesan, "LSH Forest: Self-Tuning Indexes for Similarity Search", WWW 2005.
A query descends to its longest matching prefix, then ascends all trees in lockstep until any
vector as good as its k-th best would have been found with high probability (Aumüller et al.,
"PUFFINN", ESA 2019). The recall guarantee therefore holds for any data distribution, and queries
with close neighbours terminate early.

Vectors are hash-partitioned into shards of bounded size, each with its own forest, and every query
block is searched against every shard. Large groups of identical vectors therefore cause no skew.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.batches import concat_ranges
from airshed.operators.ranking import top_n_per_group
from airshed.session import materialize

HASH_BITS = 32
VECTOR_BATCH_SIZE = 512
# Hashes capture only direction, so vectors share a forest only if their norms are within this ratio.
BAND_RATIO = 1.2

_MATCHES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class ForestSettings:
    """LSH forest settings. ``recall`` is the minimum probability of finding each true neighbour."""

    recall: float = 0.9
    trees: int = 128
    shard_vectors: int = 16_384
    block_queries: int = 16_384
    seed: int = 0


DEFAULT_FOREST_SETTINGS = ForestSettings()


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the float32 unit vectors and the original L2 norms."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled_norms = np.linalg.norm(vectors / max_abs, axis=1, keepdims=True)
    return (vectors / max_abs / scaled_norms).astype(np.float32), (
        max_abs * scaled_norms
    ).ravel()


def compute_lsh_hashes(unit_vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Return a hash per vector and tree: the tree index followed by one sign bit per hyperplane."""
    batches = np.split(
        unit_vectors, range(VECTOR_BATCH_SIZE, len(unit_vectors), VECTOR_BATCH_SIZE)
    )
    signs = np.vstack(
        [np.packbits(batch @ planes > 0, axis=1) for batch in batches]
    ).view(">u4")
    return np.arange(signs.shape[1]) << HASH_BITS | signs


class LshForest:
    """An LSH forest stored as one array sorted by tree and hash, so a prefix is a contiguous range."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.size, self.trees = hashes.shape
        order = np.argsort(hashes, axis=None)
        self.sorted, self.owner = hashes.ravel()[order], (order // self.trees).astype(
            np.int32
        )

    def _runs(self, hashes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        width = 1 << HASH_BITS - depth
        starts = self.sorted.searchsorted(hashes & -width)
        return starts, self.sorted.searchsorted((hashes & -width) + width) - starts

    def descend(self, hashes: np.ndarray, min_rows: int) -> int:
        """Return the greatest depth at which a query matches ``min_rows`` rows per tree on average."""

        def has_too_few_rows(depth: int) -> bool:
            return self._runs(hashes, depth)[1].sum() < min_rows * self.trees

        return bisect_left(range(1, HASH_BITS + 1), True, key=has_too_few_rows)

    def ascend(
        self, hashes: np.ndarray, max_depth: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each depth from ``max_depth`` to 0 with the rows newly matched in any tree."""
        visited = np.zeros(self.size, bool)
        for depth in range(max_depth, -1, -1):
            prev_visited = visited.copy()
            visited[self.owner[concat_ranges(*self._runs(hashes, depth))]] = True
            yield depth, np.flatnonzero(visited ^ prev_visited)

    def chance_met(self, cosine: float, depth: int) -> float:
        """Return the probability of a ``depth``-bit prefix collision in any tree, given ``cosine``."""
        bit_collision_prob = 1 - math.acos(max(-1, min(cosine, 1))) / math.pi
        return 1 - (1 - bit_collision_prob**depth) ** self.trees


class Shard:
    """A vector index with one LSH forest per band of similar norms, in descending norm order."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, settings: ForestSettings
    ) -> None:
        self.ids = ids
        self.vectors = vectors
        self.recall = settings.recall
        self.directions, self.lengths = _normalize_vectors(vectors)
        shape = (vectors.shape[1], settings.trees * HASH_BITS)
        self.planes = np.random.default_rng(settings.seed).standard_normal(
            shape, np.float32
        )
        band_ids = (np.log(self.lengths.max()) - np.log(self.lengths)) // np.log(
            BAND_RATIO
        )
        norm_order = np.argsort(self.lengths)
        bands = (
            norm_order[band_ids[norm_order] == band_id]
            for band_id in np.unique(band_ids)
        )
        hashes = compute_lsh_hashes(self.directions, self.planes)
        self.bands = [(rows, LshForest(hashes[rows])) for rows in bands]

    def _best(
        self, query: np.ndarray, rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        # Unlike matmul, einsum rounds equal rows identically at any position, which preserves ties.
        scores = np.einsum("ij,j->i", self.vectors[rows], query)
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return rows[order], scores[order]

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[list[np.ndarray]]:
        """Yield the query id, vector id and score columns of each query's top ``k`` matches."""
        unit_queries, _ = _normalize_vectors(queries)
        tolerance = (queries.shape[1] + 4) * np.finfo(np.float32).eps
        for i, hashes in enumerate(compute_lsh_hashes(unit_queries, self.planes)):
            # The cutoff is a lower bound on the k-th best score, divided by the query's norm.
            candidates = np.zeros(0, np.int64)
            cosines = np.zeros(0)
            cutoff = -np.inf
            for band, forest in self.bands:
                for depth, new_rows in forest.ascend(
                    hashes, forest.descend(hashes, k + 1)
                ):
                    rows = band[new_rows][self.ids[band[new_rows]] != ids[i]]
                    candidates = np.append(candidates, rows)
                    cosines = np.append(
                        cosines, self.directions.take(rows, 0) @ unit_queries[i]
                    )
                    if len(candidates) >= k:
                        cutoff = np.partition(
                            (cosines - tolerance) * self.lengths[candidates], -k
                        )[-k]
                        keep_mask = (cosines + tolerance) * self.lengths[
                            candidates
                        ] >= cutoff
                        candidates = candidates[keep_mask]
                        cosines = cosines[keep_mask]
                    min_cosine = (cutoff / self.lengths[band[[0, -1]]]).min()
                    if forest.chance_met(min_cosine, depth) >= self.recall:
                        break
            rows, scores = self._best(queries[i], candidates, k)
            yield [np.full(len(rows), ids[i]), self.ids[rows], scores]


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
    return table["id"].to_numpy(), values.reshape(table.num_rows, -1)


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, settings: ForestSettings
) -> pa.Table:
    if not (block.num_rows and shard.num_rows):
        return _MATCHES_SCHEMA.empty_table()
    (query_ids, queries), (ids, vectors) = _to_ids_and_matrix(
        block
    ), _to_ids_and_matrix(shard)
    # Over-fetch so that duplicate ids cannot push other ids out of the top k.
    index = Shard(ids, vectors, settings)
    fetch_k = k + len(ids) - len(np.unique(ids))
    matches = []
    for start in range(0, len(queries), VECTOR_BATCH_SIZE):
        batch = slice(start, start + VECTOR_BATCH_SIZE)
        for query_id, vec_ids, scores in index.search(
            query_ids[batch], queries[batch], fetch_k
        ):
            top_indices = np.sort(np.unique(vec_ids, return_index=True)[1])[:k]
            matches.append(
                [query_id[top_indices], vec_ids[top_indices], scores[top_indices]]
            )
    return pa.table(
        [np.concatenate(chunks) for chunks in zip(*matches, strict=True)],
        _MATCHES_SCHEMA.names,
    )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite_sql = "forall(vector, x -> x IS NOT NULL AND abs(x) < DOUBLE('inf'))"
    return materialize(
        df.selectExpr("BIGINT(vec_id) AS id", "embedding AS vector")
        .filter(f"id IS NOT NULL AND {is_finite_sql} AND exists(vector, x -> x <> 0)")
        .distinct()
    )


def _partition_and_replicate(
    df: DataFrame, hash_col: str, replica_col: str, counts: dict[str, int]
) -> DataFrame:
    return df.selectExpr(
        "*",
        "size(vector) AS dimension",
        f"INT(pmod(xxhash64(id, vector), {counts[hash_col]})) AS {hash_col}",
        f"explode(sequence(0, {counts[replica_col] - 1})) AS {replica_col}",
    )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the
    double-precision inner product, with ties broken by the smaller id. A query matches only vectors
    of the same dimension, and never its own id. Rows are dropped if the id is null, or the vector
    is null, empty, zero or has a null or non-finite component. Duplicate ids are deduplicated,
    keeping the highest score. The result is empty if either input is empty.
    """
    vectors = _select_valid_vectors(vectors)
    queries = _select_valid_vectors(queries)
    counts = {
        "shard": vectors.count() // settings.shard_vectors + 1,
        "block": queries.count() // settings.block_queries + 1,
    }

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, settings)

    blocks = _partition_and_replicate(queries, "block", "shard", counts).groupBy(
        "dimension", *counts
    )
    shards = _partition_and_replicate(vectors, "shard", "block", counts).groupBy(
        "dimension", *counts
    )
    matches = (
        blocks.cogroup(shards)
        .applyInArrow(search, "query_id long, vec_id long, score double")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    ranked = top_n_per_group(matches, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.selectExpr("query_id", "position AS rank", "vec_id", "score")
