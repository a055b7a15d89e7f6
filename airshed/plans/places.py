"""Encoding and decoding of point layers as WKB geometry with a CRS, for exchange with GIS tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.projection import with_lon_lat
from airshed.functions.text import identifier
from airshed.functions.wkb import is_point, with_coordinates, with_wkb
from airshed.operators.columns import with_columns_no_pushdown
from airshed.operators.expectations import first_matching_case
from airshed.rules import GEOGRAPHIC_CRS, METRIC_CRS, REGION_METRES, WORLD_BOUNDS

POINT_RULES = {"point_in_degrees": WORLD_BOUNDS.contains()}

_IS_METRIC = f"_crs = '{METRIC_CRS}'"
_REJECT_RULES = {
    "missing": "_missing",
    "not_point": "NOT _is_point",
    "empty": "_x IS NULL OR _y IS NULL",
    "unknown_crs": f"_crs NOT IN ('{GEOGRAPHIC_CRS}', '{METRIC_CRS}')",
    "out_of_range": (
        f"NOT IF({_IS_METRIC}, {REGION_METRES.contains('_x', '_y')}, {WORLD_BOUNDS.contains('_x', '_y')})"
    ),
}


def tag_crs(points: DataFrame) -> DataFrame:
    """Tag ``lon`` and ``lat`` as EPSG:4326 in the schema metadata, which persists in written files."""
    metadata = {"crs": GEOGRAPHIC_CRS}
    return points.withMetadata("lon", metadata).withMetadata("lat", metadata)


def encode_layer(points: DataFrame) -> DataFrame:
    """Replace ``lon`` and ``lat`` with a WKB ``geometry`` and its ``crs``."""
    layer = with_wkb(points, "lon", "lat", "geometry")
    return layer.drop("lon", "lat").withColumn("crs", F.lit(GEOGRAPHIC_CRS))


def decode_layer(features: DataFrame, geometry_col: str = "geom_wkb") -> DataFrame:
    """Add each feature's validation ``status`` and, if that is ``ok``, its ``lon`` and ``lat``.

    The declared CRS may be wrong, so coordinates are also checked against its expected bounds.
    """
    decoded = with_coordinates(features, geometry_col, "_x", "_y").withColumns(
        {
            "_missing": F.isnull(geometry_col),
            "_is_point": is_point(geometry_col),
            "_crs": F.coalesce(F.upper(identifier("crs")), F.lit(GEOGRAPHIC_CRS)),
        }
    )
    validated = with_columns_no_pushdown(
        decoded, {"status": first_matching_case(_REJECT_RULES, "ok")}
    )
    return with_lon_lat(validated, "_x", "_y").selectExpr(
        *features.columns,
        "status",
        f"IF(status = 'ok', IF({_IS_METRIC}, lon, _x), NULL) AS lon",
        f"IF(status = 'ok', IF({_IS_METRIC}, lat, _y), NULL) AS lat",
    )
