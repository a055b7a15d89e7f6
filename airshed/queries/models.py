"""Queries that fit estimation, forecasting and classification models to the readings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs import training
from airshed.jobs.workspace import Workspace
from airshed.models import drift, surface
from airshed.plans.quality import mask_out_of_bounds_hours_for_pollutant
from airshed.plans.readings import has_pollutant_code
from airshed.plans.study import Study
from airshed.rules import DEFAULT_POLLUTANT, NO2_CODE
from airshed.sources.inputs import read_input

# Default training cutoff: models train on earlier dates and predict from this date onwards.
FIRST_UNSEEN_DATE = date(2025, 3, 1)


def exposure_surface_smoothing(
    spark: SparkSession, data_dir: str, pollutant: str = DEFAULT_POLLUTANT
) -> DataFrame:
    """Interpolate a smooth weekly surface between the stations on a 500-metre grid."""
    study = Study(spark, data_dir, [pollutant])
    return surface.smooth_surface(*study.with_sites(study.station_weeks))


def neighbour_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing days by linear regression on the nearest station measuring the pollutant."""
    study = Study(spark, data_dir)
    workspace = Workspace.fresh(spark, "gap-fill")
    return training.impute_missing_days(workspace, *study.with_sites(study.usable_days))


def next_day_forecast(
    spark: SparkSession, data_dir: str, cutoff_date: date = FIRST_UNSEEN_DATE
) -> DataFrame:
    """Forecast each station's next-day no2, training on dates before ``cutoff_date``."""
    study = Study(spark, data_dir, ["no2"])
    workspace = Workspace.fresh(spark, "forecast")
    return training.forecast_next_day(workspace, study.usable_days, cutoff_date)


def validity_flag_model(
    spark: SparkSession, data_dir: str, cutoff_date: date = FIRST_UNSEEN_DATE
) -> DataFrame:
    """Score new hourly values for faults, training on validity flags before ``cutoff_date``."""
    wide_df = read_input(spark, data_dir, "air_readings_wide")
    return training.score_validity(
        Workspace.fresh(spark, "validity"), wide_df, cutoff_date
    )


def station_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each station's type from its no2 time profile, to fill in or check the listed one."""
    study = Study(spark, data_dir, ["no2"])
    workspace = Workspace.fresh(spark, "station-types")
    return training.classify_stations(workspace, study.supported_days, study.stations)


def day_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster complete no2 days into four typical diurnal profiles, such as a rush-hour peak."""
    study = Study(spark, data_dir, condition=has_pollutant_code(NO2_CODE))
    days_df = mask_out_of_bounds_hours_for_pollutant("no2", study.days, study.bounds)
    return training.label_day_shapes(Workspace.fresh(spark, "day-shapes"), days_df)


def kriged_school_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each school's weekly exposure, with a 90% interval, by kriging station means."""
    study = Study(spark, data_dir)
    workspace = Workspace.fresh(spark, "kriging")
    weekly_df, school_map_df = study.with_school_map(study.station_weeks)
    return training.krige_schools(workspace, weekly_df, school_map_df, study.sites)


def sensor_drift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the date and size of each instrument's level shifts relative to its neighbours."""
    study = Study(spark, data_dir)
    return drift.detect_level_shifts(
        drift.compute_residuals(*study.with_sites(study.usable_days))
    )
