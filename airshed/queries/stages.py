"""Queries that run the exposure pipeline, either stage by stage or end to end."""

from __future__ import annotations

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs import maps, stages
from airshed.jobs.run import read_check_results, run_all, run_summary
from airshed.jobs.stages import PLAIN_ID_ENCODING_OPTIONS
from airshed.jobs.validation import validate
from airshed.jobs.workspace import PublishHeld, Workspace
from airshed.plans import exposure, readings
from airshed.plans.quality import with_qc_flag
from airshed.plans.study import Study
from airshed.rules import DEFAULT_POLLUTANT, LATEST_WEEK, week_dates, week_label
from airshed.session import new_temp_path, run_concurrently
from airshed.sources.inputs import read_input
from airshed.sources.layouts import partition_by_month_start

_NAMED_COLUMNS = [*readings.DAY_KEY, "hour", "pollutant_name", "epoch_s", "value"]


def stations_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station catalog rows that have an id and valid coordinates."""
    catalog = read_input(spark, data_dir, "station_catalog")
    return stages.publish_stations(Workspace.fresh(spark, "stations"), catalog).select(
        *(
            "row_id",
            "station_id",
            "lon",
            "lat",
            "nom_cabina",
            "nom_districte",
            "nom_barri",
        ),
        *("clas_2", "codi_contaminant"),
    )


def schools_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one point per school in the municipality, using the best coordinate source."""
    directory = read_input(spark, data_dir, "school_directory")
    return stages.publish_schools(Workspace.fresh(spark, "schools"), directory).drop(
        "row_id"
    )


def readings_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid, non-negative hourly reading, timestamped and deduplicated."""
    wide_df = read_input(spark, data_dir, "air_readings_wide")
    return stages.publish_long_readings(Workspace.fresh(spark, "long"), wide_df)


def readings_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly readings with pollutant names from the code lookup table."""
    study = Study(spark, data_dir)
    workspace = Workspace.fresh(spark, "named")
    long_df = workspace.write(
        "readings_long", readings.to_long_format(study.days), partition_by_month_start()
    )
    return stages.publish_named_readings(workspace, long_df, study.codes).select(
        _NAMED_COLUMNS
    )


def readings_whitelisted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly readings for the eleven supported pollutants."""
    study = Study(spark, data_dir)
    workspace = Workspace.fresh(spark, "supported")
    named_days = readings.with_pollutant_names(study.days, study.codes)
    long_df = readings.to_long_format(named_days, "pollutant_name")
    named_readings = workspace.write(
        "readings_named", long_df, partition_by_month_start()
    )
    return stages.publish_supported_readings(workspace, named_readings).select(
        _NAMED_COLUMNS
    )


def readings_with_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return supported readings from cataloged stations, with the station coordinates."""
    study = Study(spark, data_dir)
    workspace = Workspace.fresh(spark, "located")
    days, stations = run_concurrently(
        spark,
        lambda: workspace.write(
            "supported_days", study.supported_days, partition_by_month_start()
        ),
        lambda: workspace.write("stations_clean", study.stations),
    )
    supported_readings = readings.to_long_format(days, "pollutant_name")
    return stages.publish_located_readings(
        workspace, supported_readings, stations
    ).select(
        *readings.SERIES_KEY, "date", "hour", "pollutant_name", "value", "lon", "lat"
    )


def station_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mean and hourly coverage per station and pollutant."""
    days = Study(spark, data_dir).supported_days
    return stages.publish_station_daily(Workspace.fresh(spark, "daily"), days)


def school_station_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each school's nearest station and the distance to it."""
    study = Study(spark, data_dir)
    workspace = Workspace.fresh(spark, "map")
    school_map = stages.publish_school_map(workspace, study.schools, study.stations)
    return school_map.select("school_id", "station_id", "distance_m")


def school_exposure_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily exposure per school and pollutant from nearest-station days with enough coverage."""
    study = Study(spark, data_dir)
    workspace = Workspace.fresh(spark, "exposure")
    return stages.publish_daily_exposure(workspace, *study.with_school_map(study.daily))


def school_exposure_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily school exposure with a QC flag indicating whether each value is plausible."""
    study = Study(spark, data_dir)
    workspace = Workspace.fresh(spark, "qc")
    days, school_map = study.with_school_map(exposure.filter_by_coverage(study.daily))
    flagged_df = exposure.expand_to_schools(
        with_qc_flag(days, study.bounds), school_map
    )
    exposure_df = flagged_df.drop("qc_flag")
    clean_df, _ = run_concurrently(
        spark,
        lambda: stages.publish_by_flag(workspace, flagged_df),
        lambda: workspace.publish(
            workspace.draft(
                "school_exposure_daily",
                exposure_df,
                layout=partition_by_month_start(),
                **PLAIN_ID_ENCODING_OPTIONS,
            )
        ),
    )
    return clean_df.unionByName(workspace.read("quarantine/school_exposure_qc"))


def qc_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the counts, QC result and exact statistics of daily school exposure."""
    study = Study(spark, data_dir)
    workspace = Workspace.fresh(spark, "qc-report")
    flagged_df = with_qc_flag(exposure.filter_by_coverage(study.daily), study.bounds)
    flagged_df, school_map = study.with_school_map(flagged_df)
    weighted_df = exposure.with_school_weights(flagged_df, school_map)
    return stages.publish_quality_report(workspace, weighted_df, weight="schools")


def weekly_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours-weighted mean of clean daily exposure per school, pollutant and ISO week."""
    study = Study(spark, data_dir)
    return exposure.expand_to_schools(*study.with_school_map(study.station_weeks))


def school_map_features(
    spark: SparkSession,
    data_dir: str,
    pollutant: str = DEFAULT_POLLUTANT,
    week: str = LATEST_WEEK,
) -> DataFrame:
    """Return the school map layer: one week's exposure with marker colour, size and popup."""
    study = Study(spark, data_dir, [pollutant])
    workspace = Workspace.fresh(spark, "school-layer")
    weekly_df = exposure.expand_to_schools(*study.with_school_map(study.station_weeks))
    load_all_weeks = partial(weekly_exposure, spark, data_dir)
    return maps.publish_school_layer(
        workspace, weekly_df, study.school_map, pollutant, week, load_all_weeks
    )


def week_select(
    spark: SparkSession, data_dir: str, pollutant: str = "pm10", week: str = "2025-01"
) -> DataFrame:
    """Return school exposure for one pollutant and ISO week (``YYYY-WW`` or ``latest``)."""
    week_filter = readings.has_date_in(week_dates(week)) if week_label(week) else None
    study = Study(spark, data_dir, [pollutant], week_filter)
    workspace = Workspace.fresh(spark, "week")
    weekly_df = exposure.expand_to_schools(*study.with_school_map(study.station_weeks))
    load_all_weeks = partial(weekly_exposure, spark, data_dir)
    return maps.publish_week(
        workspace, weekly_df, study.school_map, pollutant, week, load_all_weeks
    )


def station_map_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station map layer, with one named marker per station."""
    workspace = Workspace.fresh(spark, "station-layer")
    return maps.publish_station_layer(workspace, Study(spark, data_dir).stations)


def map_geojson_export(
    spark: SparkSession,
    data_dir: str,
    pollutant: str = DEFAULT_POLLUTANT,
    week: str = LATEST_WEEK,
) -> DataFrame:
    """Export the school and station markers as GeoJSON for a map viewer and read them back."""
    study = Study(spark, data_dir, [pollutant])
    workspace = Workspace.fresh(spark, "geojson")
    weekly_df = exposure.expand_to_schools(*study.with_school_map(study.station_weeks))
    layers = run_concurrently(
        spark,
        lambda: maps.publish_school_layer(
            workspace, weekly_df, study.school_map, pollutant, week
        ),
        lambda: maps.publish_station_layer(workspace, study.stations),
    )
    return maps.export_geojson(workspace, *layers).selectExpr(
        *(
            "properties.layer",
            "id",
            "geometry.coordinates[0] lon",
            "geometry.coordinates[1] lat",
        ),
        *(
            "properties.name",
            "properties.value_week",
            "properties.fill_color",
            "properties.radius",
        ),
    )


def exposure_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and return row counts and control totals for its thirteen tables."""
    workspace = run_all(spark, data_dir, new_temp_path(spark, "run"))
    return run_summary(workspace).drop("built_in_attempt")


def exposure_run_resume(
    spark: SparkSession, data_dir: str, stop_at: str = "school_station_map"
) -> DataFrame:
    """Test recovery: stop a run before it publishes ``stop_at``, resume, and return the summary."""
    run_dir = new_temp_path(spark, "resumed-run")
    with suppress(PublishHeld):
        run_all(spark, data_dir, run_dir, hold=stop_at)
    return run_summary(run_all(spark, data_dir, run_dir))


def stage_acceptance_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and return each stage's pre-publish checks and their violations."""
    return read_check_results(
        run_all(spark, data_dir, new_temp_path(spark, "checked-run"))
    )


def postfilter_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and return the cross-table acceptance checks and overall result."""
    return validate(run_all(spark, data_dir, new_temp_path(spark, "validated-run")))
