"""A hierarchical index of planar sites that turns spatial joins into equi-joins.

Sites are ranked along a Z-order curve, and each block is a fixed-size range of ranks. Unlike grid
cells, blocks cannot be skewed, and the number of levels is logarithmic in the number of sites.
A query is a row holding a point and the next ``_block`` to search.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.operators.balance import sharded_join
from airshed.operators.ranking import top_n_per_group, with_running_total
from airshed.session import materialize

POINT_COLUMNS = ["x_m", "y_m"]

# Up to this many sites form one block. More are split into blocks of ~BRANCHING_FACTOR entries.
SINGLE_BLOCK_SITES = 256
BRANCHING_FACTOR = 32
# An index level is broadcast if it has at most this many blocks or sites, about 20 MB.
MAX_BROADCAST_ENTRIES = 200_000

_CURVE_STEPS_PER_M = 32
_CURVE_STEPS = 2**31
# Every query starts in block 0. Spark would plan a join on a literal as a nested loop join.
_ROOT_BLOCK = "BIGINT(x_m * 0)"


def distance_sql(dx: str, dy: str) -> str:
    """Return SQL for the Euclidean distance given offsets ``dx`` and ``dy``."""
    return f"sqrt(pow({dx}, 2) + pow({dy}, 2))"


# SQL for the minimum and maximum distance from a point to a block's bounding box.
MIN_BBOX_DISTANCE = distance_sql(
    "greatest(_west - x_m, x_m - _east, 0D)", "greatest(_south - y_m, y_m - _north, 0D)"
)
MAX_BBOX_DISTANCE = distance_sql(
    "greatest(x_m - _west, _east - x_m)", "greatest(y_m - _south, _north - y_m)"
)


def _z_order_index() -> Column:
    """Compute a point's Z-order index. Parsing bits as base 4 interleaves them with zeros."""
    scaled_coords = (
        f"{axis} * {_CURVE_STEPS_PER_M} + {_CURVE_STEPS // 2}" for axis in POINT_COLUMNS
    )
    x_bits, y_bits = (
        f"BIGINT(conv(bin(floor(least(greatest({coord}, 0), {_CURVE_STEPS - 1}))), 4, 10))"
        for coord in scaled_coords
    )
    return F.expr(f"2 * {x_bits} + {y_bits}")


def bucket_by_z_order(points: DataFrame, point_id: str, bucket_size: int) -> DataFrame:
    """Map each point id to a bucket (``_run``) of ``bucket_size`` consecutive points in Z-order."""
    with_z_index = points.select(
        point_id, _z_order_index().alias("_curve"), F.lit(1).alias("_one")
    )
    ranked = with_running_total(with_z_index, "_one", ["_curve", point_id])
    return ranked.selectExpr(point_id, f"before DIV {bucket_size} AS _run")


def assign_root_block(points: DataFrame) -> DataFrame:
    """Initialise each point's ``_block`` to the root of the index."""
    return points.withColumn("_block", F.expr(_ROOT_BLOCK))


@dataclass(frozen=True)
class BlockIndex:
    """Index of ranked ``sites`` grouped by ``by``; ``spans`` are the block sizes below the root."""

    sites: DataFrame
    by: Sequence[str]
    spans: Sequence[int]
    site_count: int
    group_count: int

    @classmethod
    def of(
        cls,
        sites: DataFrame,
        site_id: str,
        by: Sequence[str] = (),
        k: int | None = None,
    ) -> BlockIndex:
        """Build an index from materialized sites, renaming the id column to ``_site``.

        For a ``k``-nearest-neighbour search, the block size is at least ``k``. Among co-located
        sites only the first ``k`` by id are indexed, since the rest can never be selected.
        """
        sites = sites.selectExpr(*by, *POINT_COLUMNS, f"{site_id} AS _site")
        group_stats = (
            sites.groupBy(*by)
            .count()
            .selectExpr("max(count)", "sum(count)", "count(*)")
        )
        max_group_size, site_count, group_count = (
            stat or 0 for stat in group_stats.first()
        )
        if max_group_size <= SINGLE_BLOCK_SITES:
            return cls(sites, by, (), site_count, group_count)
        depth = max(2, math.ceil(math.log(max_group_size, BRANCHING_FACTOR)))
        branching = math.floor(max_group_size ** (1 / depth)) + 1
        spans = [
            max(branching, k or 1) * branching**level
            for level in reversed(range(depth - 1))
        ]
        eligible = (
            top_n_per_group(sites, [*by, *POINT_COLUMNS], ["_site"], k) if k else sites
        )
        with_z_index = eligible.withColumns(
            {"_curve": _z_order_index(), "_one": F.lit(1)}
        )
        ranked = with_running_total(with_z_index, "_one", ["_curve", "_site"], by)
        ranked = materialize(ranked.selectExpr(*sites.columns, "before AS _rank"))
        return cls(ranked, by, spans, site_count, group_count)

    def _open(
        self, queries: DataFrame, entries: DataFrame, entry_count: float
    ) -> DataFrame:
        join_key = [*self.by, "_block"]
        blocks = entries.groupBy(*join_key).agg(
            F.expr("sort_array(collect_list(_entry)) AS _entries")
        )
        if entry_count <= MAX_BROADCAST_ENTRIES:
            return queries.join(F.broadcast(blocks), join_key, "left").drop("_block")
        # Clustered points all query the same block, so salt the join to avoid skew.
        return sharded_join(blocks, materialize(queries), join_key, how="left").drop(
            "_block"
        )

    def _block_above(self, level: int) -> Column:
        return F.expr(f"_rank DIV {self.spans[level - 1]}" if level else _ROOT_BLOCK)

    def list_blocks(self, queries: DataFrame, level: int, *measures: str) -> DataFrame:
        """Replace each query's ``_block`` with ``_entries``, its child blocks at ``level``.

        Each entry holds a ``_block`` id, a bounding box and the SQL ``measures`` over its sites.
        """
        span = self.spans[level]
        bbox_sql = "min(x_m) AS _west, max(x_m) AS _east, min(y_m) AS _south, max(y_m) AS _north"
        entries = (
            self.sites.withColumn("_block", self._block_above(level))
            .withColumn("_inner", F.expr(f"_rank DIV {span}"))
            .groupBy(*self.by, "_block", "_inner")
            .agg(
                F.expr(
                    f"struct(_inner AS _block, {', '.join([bbox_sql, *measures])}) AS _entry"
                )
            )
        )
        return self._open(queries, entries, self.site_count / span + self.group_count)

    def list_sites(self, queries: DataFrame) -> DataFrame:
        """Replace each query's leaf ``_block`` with ``_entries``, its sites sorted by id."""
        entry = F.expr("struct(_site, x_m AS _x, y_m AS _y)")
        leaf_columns = {"_block": self._block_above(len(self.spans)), "_entry": entry}
        return self._open(
            queries, self.sites.withColumns(leaf_columns), self.site_count
        )
