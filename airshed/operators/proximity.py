"""Radius search and distance-based clustering of planar points, without enumerating all pairs."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.operators.balance import lookup_join
from airshed.operators.blocks import (
    MAX_BBOX_DISTANCE,
    MIN_BBOX_DISTANCE,
    POINT_COLUMNS,
    BlockIndex,
    distance_sql,
    assign_root_block,
)
from airshed.operators.components import connected_components
from airshed.operators.nearest import knn_join
from airshed.session import materialize

CELL_KEY = ["cell_x", "cell_y"]
NEIGHBOUR_OFFSETS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def grid_cell(cell_size_m: float, x: str = "x_m", y: str = "y_m") -> dict[str, Column]:
    """Return a point's square grid cell; a point on an edge belongs to the cell east or north of it."""
    return {
        name: F.expr(f"floor({axis} / {float(cell_size_m)!r}D)")
        for name, axis in zip(CELL_KEY, (x, y))
    }


def replicate_to_cells(df: DataFrame, offsets: Iterable[tuple[int, int]]) -> DataFrame:
    """Replicate each row to the cell at each offset from its own, adding ``dx`` and ``dy``."""
    offsets_sql = ", ".join(f"struct({dx} AS dx, {dy} AS dy)" for dx, dy in offsets)
    return df.selectExpr("*", f"inline(array({offsets_sql}))").withColumns(
        {"cell_x": F.expr("cell_x + dx"), "cell_y": F.expr("cell_y + dy")}
    )


def find_sites_within_radius(
    points: DataFrame, sites: DataFrame, site_id: str, radius_m: float
) -> tuple[DataFrame, DataFrame]:
    """Find the sites at most ``radius_m`` from each point, grouped into disjoint bundles.

    Returns the points paired with each ``bundle`` in range, and a bundle-to-site mapping. A bundle
    holds the sites at one location, or in one block that is fully within the radius. Dense inputs
    therefore produce only a few rows per point, and metrics can be pre-aggregated per bundle.
    """
    locations = materialize(
        sites.groupBy(*POINT_COLUMNS).agg(F.min(site_id).alias("_spot"))
    )
    index = BlockIndex.of(locations, "_spot")
    radius_sql = f"{float(radius_m)!r}D"
    candidates = assign_root_block(points)
    block_matches = []
    for level, span in enumerate(index.spans):
        intersecting = materialize(
            index.list_blocks(candidates, level)
            .selectExpr(*points.columns, "inline(_entries)")
            .filter(f"{MIN_BBOX_DISTANCE} <= {radius_sql}")
            .selectExpr(
                *points.columns,
                "_block",
                f"{MAX_BBOX_DISTANCE} <= {radius_sql} AS _whole",
            )
        )
        block_matches.append(
            intersecting.filter("_whole").selectExpr(
                *points.columns, f"'{span}:' || _block"
            )
        )
        candidates = intersecting.filter("NOT _whole")
    location_matches = (
        index.list_sites(candidates)
        .selectExpr(*points.columns, "inline(_entries)")
        .filter(f"{distance_sql('_x - x_m', '_y - y_m')} <= {radius_sql}")
        .selectExpr(*points.columns, "'1:' || _site AS bundle")
    )
    bundle_exprs = [
        "'1:' || _site",
        *(f"'{span}:' || (_rank DIV {span})" for span in index.spans),
    ]
    bundle_sites = lookup_join(
        sites.select(site_id, *POINT_COLUMNS), index.sites, POINT_COLUMNS
    ).selectExpr(f"explode(array({', '.join(bundle_exprs)})) AS bundle", site_id)
    return reduce(DataFrame.union, block_matches, location_matches), bundle_sites


def cluster_by_distance(
    sites: DataFrame, site_id: str, max_distance_m: float
) -> DataFrame:
    """Add ``cluster_id``, the smallest id among sites connected by edges of at most ``max_distance_m``.

    Site pairs are never enumerated. Grid cells are small enough that all sites in a cell are
    connected, so only edges between cells matter. Two cells are connected if a site in one is
    within the threshold of its nearest site in the other.
    """
    gridded_sites = sites.withColumns(grid_cell(max_distance_m / 1.5))
    cells = materialize(
        gridded_sites.groupBy(*CELL_KEY).agg(F.min(site_id).alias("node"))
    )
    locations = gridded_sites.groupBy(*CELL_KEY, "x_m", "y_m").agg(
        F.min(site_id).alias("spot")
    )
    locations = materialize(lookup_join(locations, cells, CELL_KEY))
    # Edges span at most two cells per axis and are undirected, so probe in one direction only.
    forward_offsets = [
        (dx, dy) for dx in range(3) for dy in range(-2, 3) if (dx, dy) > (0, 0)
    ]
    probes = lookup_join(
        replicate_to_cells(locations, forward_offsets).drop("dx", "dy"),
        cells.select(*CELL_KEY),
        CELL_KEY,
    )
    edges = (
        knn_join(
            probes,
            locations.withColumnRenamed("node", "other"),
            "spot",
            "other",
            by=CELL_KEY,
        )
        .filter(F.col("distance_m") <= max_distance_m)
        .select("node", "other")
    )
    labels = cells.join(connected_components(edges), "node", "left").selectExpr(
        *CELL_KEY, "coalesce(component, node) AS cluster_id"
    )
    return lookup_join(gridded_sites, materialize(labels), CELL_KEY).drop(*CELL_KEY)
