"""Export tables to external tools and import point layers from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.calendar import (
    parse_epoch_seconds,
    local_to_epoch,
    format_local_time,
)
from airshed.jobs.workspace import Workspace
from airshed.operators.columns import with_columns_no_pushdown
from airshed.operators.hourly import LAST_HOUR, is_packed, value_count
from airshed.plans.places import decode_layer, encode_layer, tag_crs
from airshed.plans.readings import DAY_KEY, SERIES_KEY, to_long_format
from airshed.rules import GEOGRAPHIC_CRS
from airshed.session import materialize, run_concurrently
from airshed.sources.inputs import SCHEMAS, require_columns, write_input
from airshed.sources.tables import csv_compression_options


def _with_datetime_affixes(days_df: DataFrame) -> DataFrame:
    """Add the prefix ``_before`` and suffix ``_after`` around the hour in a day's local timestamps.

    On DST transition days the hours do not share a UTC offset, so ``_after`` is null.
    """
    day_bounds = {
        "_first": local_to_epoch("date", 0),
        "_last": local_to_epoch("date", LAST_HOUR),
    }
    formatted_df = with_columns_no_pushdown(
        with_columns_no_pushdown(days_df, day_bounds),
        {name: format_local_time(name) for name in day_bounds},
    )
    suffix = "':00:00' || substr(_first, 20)"
    has_fixed_offset = f"_first = date || ' 00' || {suffix} AND _last = date || ' {LAST_HOUR}' || {suffix}"
    affixes = {
        "_before": "date || ' '",
        "_after": f"IF({has_fixed_offset}, {suffix}, NULL)",
    }
    return with_columns_no_pushdown(
        formatted_df, {name: F.expr(sql) for name, sql in affixes.items()}
    )


def export_readings(workspace: Workspace, readings_df: DataFrame) -> DataFrame:
    """Export readings with pollutant names as CSV in local time.

    Each file is sorted by station, code and time. Returns the exported data read back, with
    ``datetime`` parsed into ``epoch_s``.
    """
    local_time = format_local_time("epoch_s")
    if is_packed(readings_df):
        days_df = materialize(readings_df)
        row_count = days_df.agg(F.sum(value_count())).first()[0] or 0
        days_df = _with_datetime_affixes(days_df.sortWithinPartitions(*DAY_KEY))
        sorted_df = to_long_format(days_df, "pollutant_name", "_before", "_after")
        time_from_affixes = F.expr("_before || lpad(hour, 2, '0') || _after")
        local_time = F.coalesce(time_from_affixes, local_time)
    else:
        row_count = readings_df.count()
        sorted_df = readings_df.sortWithinPartitions(*DAY_KEY, "hour")
    local_time = local_time.alias("datetime")
    export_df = sorted_df.select(
        *SERIES_KEY, "pollutant_name", local_time, "value", "validity"
    )
    draft = workspace.draft(
        "exports/readings",
        export_df,
        format="csv",
        **csv_compression_options(row_count),
    )
    return workspace.publish(draft).withColumn(
        "epoch_s", parse_epoch_seconds("datetime")
    )


def export_points(workspace: Workspace, name: str, points_df: DataFrame) -> DataFrame:
    """Write points as a Parquet layer with WKB geometry, then read it back and decode it."""
    return decode_layer(
        workspace.write(f"exports/{name}", encode_layer(points_df)), "geometry"
    )


def import_places(workspace: Workspace, features_df: DataFrame) -> DataFrame:
    """Publish valid points from external layers and quarantine the rest; return their union."""
    decoded_df = decode_layer(features_df)
    valid_df = decoded_df.filter("status = 'ok'").drop("crs", "geom_wkb")
    published_df, quarantine = run_concurrently(
        workspace.spark,
        lambda: workspace.write("places", tag_crs(valid_df)),
        lambda: workspace.quarantine("places", decoded_df.filter("status <> 'ok'")),
    )
    return published_df.unionByName(quarantine.rows.select(published_df.columns))


def import_station_layer(
    workspace: Workspace, features_df: DataFrame, id_column: str
) -> None:
    """Import a WKB ``geometry`` layer as the ``station_catalog`` input table in ``workspace``.

    Coordinates are assumed to be in degrees if there is no ``crs`` column. Columns in the catalog
    schema are preserved, and features without a valid point are quarantined.
    """
    require_columns(features_df, [id_column, "geometry"], "the station layer")
    existing_cols = {name.lower() for name in features_df.columns}
    defaults = {
        **{
            name: F.lit(None).cast(data_type)
            for name, data_type in SCHEMAS["station_catalog"].items()
        },
        "row_id": F.monotonically_increasing_id(),
        "list_year": F.lit(0),
        "crs": F.lit(GEOGRAPHIC_CRS),
    }
    missing_cols = {
        name: value for name, value in defaults.items() if name not in existing_cols
    }
    decoded_df = decode_layer(
        features_df.withColumns(missing_cols).drop("lon", "lat", "status"), "geometry"
    )
    workspace.quarantine("station_layer", decoded_df.filter("status <> 'ok'"))
    catalog_cols = {
        "estacio": F.col(id_column),
        "longitud": F.col("lon"),
        "latitud": F.col("lat"),
    }
    write_input(
        decoded_df.filter("status = 'ok'").withColumns(catalog_cols),
        workspace.path,
        "station_catalog",
    )
