"""Exact nearest-neighbour join of planar points, for inputs of any size and density.

Each point traverses a block index of the sites, one equi-join per level, pruning blocks whose
bounding box cannot contain one of its nearest sites. As long as the levels can be broadcast, a
point is shuffled once and all its candidates stay in that partition. If the sites fit in a single
block, finding the single nearest site does not shuffle the points at all.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.operators.balance import estimate_input_bytes
from airshed.operators.blocks import (
    MIN_BBOX_DISTANCE,
    BlockIndex,
    distance_sql,
    assign_root_block,
)
from airshed.operators.columns import with_columns_no_pushdown
from airshed.operators.ranking import top_n_per_group

_ROUNDING_TOLERANCE_M = 1e-6
_POINT_BYTES_PER_TASK = 1 << 20


def repartition_points(points: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition points by key so that their candidates can be compared without another shuffle."""
    spark = points.sparkSession
    target_partitions = estimate_input_bytes(points) // _POINT_BYTES_PER_TASK
    num_partitions = min(
        target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return points.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def _bounding_circle_exprs(k: int, span: int) -> list[str]:
    """Return SQL aggregates for the centre and radius of a circle enclosing ``k`` sites of a block."""
    start = (span - k) // 2
    middle_filter = f"FILTER (WHERE _rank % {span} BETWEEN {start} AND {start + k - 1})"
    min_x = f"min(x_m) {middle_filter}"
    max_x = f"max(x_m) {middle_filter}"
    min_y = f"min(y_m) {middle_filter}"
    max_y = f"max(y_m) {middle_filter}"
    return [
        f"({min_x} + {max_x}) / 2 AS _x",
        f"({min_y} + {max_y}) / 2 AS _y",
        f"IF(count(*) {middle_filter} = {k}, hypot({max_x} - {min_x}, {max_y} - {min_y}) / 2, NULL) AS _r",
    ]


def _find_candidate_blocks(
    points: DataFrame, index: BlockIndex, keys: list[str], k: int, tolerance_m: float
) -> DataFrame:
    """Pair each point with the leaf blocks within an upper bound on its ``k``-th nearest distance."""
    upper_bound = (
        "array_min(transform(_entries, b -> hypot(b._x - x_m, b._y - y_m) + b._r))"
    )
    within_bound = (
        f"(_edge > _limit + {tolerance_m + _ROUNDING_TOLERANCE_M!r}D) IS NOT TRUE"
    )
    candidates = assign_root_block(points).withColumn("_limit", F.lit(math.inf))
    for level, span in enumerate(index.spans):
        candidates = (
            index.list_blocks(candidates, level, *_bounding_circle_exprs(k, span))
            .withColumn("_limit", F.expr(f"least(_limit, {upper_bound})"))
            .selectExpr(*points.columns, "_limit", "inline_outer(_entries)")
            .selectExpr(
                *points.columns, "_limit", "_block", f"{MIN_BBOX_DISTANCE} AS _edge"
            )
            .filter(within_bound)
        )
        if level:
            # Prune with the tightest bound across all candidates of a point. The window runs
            # after the entry arrays are dropped, so that they are never shuffled.
            tightest_bound = F.min("_limit").over(Window.partitionBy(*keys))
            candidates = candidates.withColumn("_limit", tightest_bound).filter(
                within_bound
            )
        candidates = candidates.drop("_edge")
    return candidates.select(*points.columns, "_block")


def _select_candidate_sites(
    candidate_blocks: DataFrame, k: int, tolerance_m: float
) -> DataFrame:
    """Prune the sites within each block and return one row per remaining ``_site``, with its distance."""
    distances_sql = (
        f"transform(_entries, s -> {distance_sql('s._x - x_m', 's._y - y_m')})"
    )
    with_distances = with_columns_no_pushdown(
        candidate_blocks, {"_distances": F.expr(distances_sql)}
    )
    min_distance = "array_min(_distances)"
    if k == 1 and not tolerance_m:
        # A block's sites are sorted by id, so taking the first match breaks ties by smallest id.
        nearest_index = f"INT(array_position(_distances, {min_distance})) - 1"
        candidates = with_distances.selectExpr(
            "*", f"{nearest_index} AS _index", f"{min_distance} AS distance_m"
        )
    else:
        kth_distance = (
            min_distance if k == 1 else f"get(sort_array(_distances), {k - 1})"
        )
        candidates = (
            with_distances.withColumn(
                "_limit", F.expr(f"{kth_distance} + {tolerance_m!r}D")
            )
            .selectExpr("*", "posexplode_outer(_distances) AS (_index, distance_m)")
            .filter("(distance_m > _limit) IS NOT TRUE")
        )
    return candidates.withColumn("_site", F.expr("_entries[_index]._site"))


def knn_join(
    points: DataFrame,
    sites: DataFrame,
    point_id: str,
    site_id: str,
    *,
    k: int = 1,
    by: Sequence[str] = (),
    tie_within_m: float = 0.0,
    dealt: bool = False,
) -> DataFrame:
    """Join every point to its ``k`` nearest sites, with no distance limit.

    Both DataFrames must have finite ``x_m`` and ``y_m``. A point only matches sites with the same
    ``by`` values, and its id must be unique within that group. The result has the point's columns,
    the site id, ``distance_m`` and a 1-based ``position``. Ties are broken by the smaller site id.
    An unmatched point keeps one row, with those three columns null.

    For ``k=1``, sites within ``tie_within_m`` of the minimum distance are treated as tied.
    Set ``dealt`` to skip the shuffle for points already partitioned by id (``repartition_points``).
    ``sites`` is read more than once, so pass a materialized DataFrame.
    """
    if tie_within_m and k != 1:
        raise ValueError("a tolerance for ties needs k=1")
    keys = [point_id, *by]
    index = BlockIndex.of(sites, site_id, by, k)
    if index.spans and not dealt:
        points = repartition_points(points, *keys)
    candidate_blocks = index.list_sites(
        _find_candidate_blocks(points, index, keys, k, tie_within_m)
    )
    matches = _select_candidate_sites(candidate_blocks, k, tie_within_m).select(
        *points.columns, "_site", "distance_m"
    )
    if tie_within_m:
        min_distance = F.min("distance_m").over(Window.partitionBy(*keys))
        flagged = matches.withColumn(
            "_beyond", F.col("distance_m") > min_distance + tie_within_m
        )
        matches = top_n_per_group(
            flagged.filter("_beyond IS NOT TRUE"), keys, ["_site"], 1
        )
    elif k > 1 or index.spans:
        matches = top_n_per_group(matches, keys, ["distance_m", "_site"], k)
    else:
        matches = matches.withColumn("position", F.lit(1))
    return matches.selectExpr(
        *points.columns,
        f"_site AS {site_id}",
        "distance_m",
        "IF(_site IS NULL, NULL, position) AS position",
    )


def knn_self_join(
    sites: DataFrame,
    site_id: str,
    neighbour_id: str,
    *,
    k: int = 1,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join every site to its ``k`` nearest other sites, dropping sites that have no neighbour."""
    neighbours = sites.withColumnRenamed(site_id, neighbour_id)
    matches = knn_join(sites, neighbours, site_id, neighbour_id, k=k + 1, by=by)
    return top_n_per_group(
        matches.filter(f"{neighbour_id} <> {site_id}"), [site_id, *by], ["position"], k
    )
