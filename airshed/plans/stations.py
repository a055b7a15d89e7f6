"""Derive one point per monitoring station from the station catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airshed.functions.projection import with_utm_coordinates
from airshed.functions.text import coordinate, identifier
from airshed.operators.columns import with_columns_no_pushdown
from airshed.operators.dedup import keep_first
from airshed.operators.expectations import split_valid_invalid
from airshed.rules import WORLD_BOUNDS

STATION_REJECT_RULES = {
    "no_station_id": "station_id IS NULL",
    "unreadable_coordinates": "lon IS NULL OR lat IS NULL",
    "out_of_range": f"NOT {WORLD_BOUNDS.contains()}",
}


def validate_stations(catalog_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse ``station_id``, ``lon`` and ``lat``, and return the valid and rejected rows."""
    parsed_columns = {
        "station_id": identifier("estacio"),
        "lon": coordinate("longitud"),
        "lat": coordinate("latitud"),
    }
    return split_valid_invalid(
        with_columns_no_pushdown(catalog_df, parsed_columns), STATION_REJECT_RULES
    )


def deduplicate_stations(stations_df: DataFrame, *columns: str) -> DataFrame:
    """Keep ``columns`` from each station's first row, as the catalog is sorted newest first."""
    selected_df = stations_df.select("station_id", "row_id", *columns)
    return keep_first(selected_df, ["station_id"], ["row_id"]).drop("row_id")


def station_points(stations_df: DataFrame) -> DataFrame:
    """Return each station's geographic (``lon``, ``lat``) and UTM (``x_m``, ``y_m``) position."""
    return with_utm_coordinates(deduplicate_stations(stations_df, "lon", "lat"))
