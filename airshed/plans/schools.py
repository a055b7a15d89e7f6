"""Derive one point per school in a municipality from the regional school directory.

The directory has both UTM and geographic coordinates. UTM coordinates are used if enough rows
fall within the region's bounds. Otherwise the geographic coordinates are used, with their axes
swapped if most rows fail the bounds check in their original order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.projection import with_lon_lat
from airshed.functions.text import coordinate, folded, identifier, trimmed
from airshed.operators.balance import lookup_join
from airshed.operators.columns import with_columns_no_pushdown
from airshed.operators.dedup import keep_first
from airshed.operators.expectations import first_matching_case
from airshed.rules import (
    DEFAULT_MUNICIPALITY,
    REGION_DEGREES,
    REGION_METRES,
    UTM_ROW_THRESHOLD,
)
from airshed.session import materialize

METRIC = "utm_25831"
DIRECT = "geo_direct"
SWAPPED = "geo_swapped"
_AXES = {
    METRIC: ("utm_x", "utm_y"),
    DIRECT: ("geo_x", "geo_y"),
    SWAPPED: ("geo_y", "geo_x"),
}
PLAUSIBILITY_RULES = {
    source: (REGION_METRES if source == METRIC else REGION_DEGREES).contains(*axes)
    for source, axes in _AXES.items()
}


def with_numeric_coordinates(directory_df: DataFrame) -> DataFrame:
    """Parse the four coordinate columns as numbers; unparseable values become null."""
    parsed_columns = {name: coordinate(name) for name in _AXES[METRIC] + _AXES[DIRECT]}
    return with_columns_no_pushdown(directory_df, parsed_columns)


def in_municipality(municipality: str) -> Column:
    """Return a predicate matching the municipality, ignoring case and surrounding whitespace."""
    return folded("nom_municipi") == municipality.strip().lower()


def choose_coordinate_sources(
    directory_df: DataFrame, by: Sequence[str] = (), measures: Sequence[Column] = ()
) -> DataFrame:
    """Count in-bounds rows for each coordinate source and choose a ``geo_source`` per group."""
    source_conditions = {
        METRIC: f"utm_rows > {UTM_ROW_THRESHOLD}",
        SWAPPED: "direct_share < 0.5",
    }
    return (
        with_numeric_coordinates(directory_df)
        .groupBy(*by)
        .agg(
            F.expr("count(*) AS input_rows"),
            F.expr(f"count_if({PLAUSIBILITY_RULES[METRIC]}) AS utm_rows"),
            F.expr(f"count_if({PLAUSIBILITY_RULES[DIRECT]}) AS direct_rows"),
            F.expr(f"count_if({PLAUSIBILITY_RULES[SWAPPED]}) AS swapped_rows"),
            *measures,
        )
        .withColumn("direct_share", F.try_divide("direct_rows", "input_rows"))
        .withColumn("geo_source", first_matching_case(source_conditions, DIRECT))
    )


def with_geo_source(directory_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``geo_source``, chosen for the whole directory or per group if ``by`` is given."""
    sources_df = choose_coordinate_sources(directory_df, by).select(*by, "geo_source")
    if by:
        return lookup_join(directory_df, materialize(sources_df), by)
    return directory_df.withColumn("geo_source", F.lit(sources_df.first().geo_source))


def with_axes_repaired(directory_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Swap ``geo_x`` and ``geo_y`` in groups with reversed axes, so ``geo_x`` is the longitude."""
    is_swapped = f"geo_source = '{SWAPPED}'"
    corrected_axes = {
        "geo_x": F.expr(f"IF({is_swapped}, geo_y, geo_x)"),
        "geo_y": F.expr(f"IF({is_swapped}, geo_x, geo_y)"),
    }
    return (
        with_geo_source(directory_df, by).withColumns(corrected_axes).drop("geo_source")
    )


def locate_schools(
    directory_df: DataFrame,
    municipality: str = DEFAULT_MUNICIPALITY,
    order_by: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Return each school's first row by ``order_by`` that is in bounds for its ``geo_source``."""
    when_clauses = " ".join(
        f"WHEN geo_source = '{source}' AND {PLAUSIBILITY_RULES[source]} THEN struct({x} AS x, {y} AS y)"
        for source, (x, y) in _AXES.items()
    )
    candidates_df = (
        with_numeric_coordinates(directory_df.filter(in_municipality(municipality)))
        .withColumns(
            {
                "school_id": identifier("codi_centre"),
                "school_name": trimmed("denominacio_completa"),
                "address": trimmed("adreca"),
                "municipality": trimmed("nom_municipi"),
                "point": F.expr(f"CASE {when_clauses} END"),
            }
        )
        .filter("school_id IS NOT NULL AND point IS NOT NULL")
    )
    school_columns = ["school_id", *order_by, "school_name", "address", "municipality"]
    schools_df = keep_first(
        candidates_df.select(*school_columns, "point", "geo_source"),
        ["school_id"],
        order_by,
    )
    return with_lon_lat(schools_df, "point.x", "point.y").selectExpr(
        *school_columns,
        f"IF(geo_source = '{METRIC}', lon, point.x) AS lon",
        f"IF(geo_source = '{METRIC}', lat, point.y) AS lat",
        "geo_source",
    )
