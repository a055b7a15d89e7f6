"""Queries for school exposure, alternative exposure methods and station air quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs.maps import publish_weekly_layers
from airshed.jobs.workspace import Workspace
from airshed.operators.balance import fan_out_join
from airshed.plans import alternatives
from airshed.plans.exposure import (
    expand_to_schools,
    assign_nearest_station,
    with_school_count,
)
from airshed.plans.quality import filter_within_bounds
from airshed.plans.readings import has_pollutant_code
from airshed.plans.study import Study
from airshed.reports import air, schools
from airshed.rules import DAILY_LIMITS, DEFAULT_POLLUTANT, KEY_POLLUTANTS, OZONE_CODE
from airshed.session import materialize, run_concurrently


def coverage_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days with data and days meeting the coverage threshold per school and pollutant."""
    study = Study(spark, data_dir)
    return expand_to_schools(
        *study.with_school_map(schools.count_days_with_data(study.daily))
    )


def coverage_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much clean school exposure data each coverage threshold retains, and its mean."""
    study = Study(spark, data_dir)
    daily_df = filter_within_bounds(study.daily, study.bounds, "value_mean")
    return schools.compare_coverage_thresholds(*study.with_school_map(daily_df))


def available_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the mappable pollutants and ISO weeks with their completeness, marking the latest."""
    study = Study(spark, data_dir)
    return schools.list_available_weeks(*study.with_school_map(study.usable_days))


def map_features_all_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a styled school layer per pollutant and week, each with its own colour scale."""
    study = Study(spark, data_dir)
    workspace = Workspace.fresh(spark, "weekly-layers")
    markers_df = publish_weekly_layers(
        workspace, *study.with_school_map(study.station_weeks)
    )
    return markers_df.drop("lon", "lat")


def most_exposed_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most exposed schools per pollutant and week."""
    study = Study(spark, data_dir)
    return schools.rank_schools_by_exposure(*study.with_school_map(study.station_weeks))


def exposure_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly exposure to a 500-metre grid, for maps with too many schools to draw."""
    study = Study(spark, data_dir)
    return schools.aggregate_exposure_by_grid(
        *study.with_school_map(study.station_weeks)
    )


def district_exposure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly school exposure by the station's neighbourhood and district, and overall."""
    study = Study(spark, data_dir)
    monthly_df, school_map_df = study.with_school_map(
        schools.aggregate_station_months(study.usable_days)
    )
    return schools.roll_up_by_district(monthly_df, school_map_df, study.stations)


def place_weekly_exposure(
    spark: SparkSession, data_dir: str, pollutant: str = DEFAULT_POLLUTANT
) -> DataFrame:
    """Compute weekly nearest-station exposure for nurseries, playgrounds and other places."""
    study = Study(spark, data_dir, [pollutant])
    weekly_df, places_df = run_concurrently(
        spark,
        lambda: materialize(study.station_weeks),
        lambda: materialize(
            assign_nearest_station(study.places, study.sites, "feature_id")
        ),
    )
    return fan_out_join(weekly_df, places_df, ["station_id"]).select(
        "feature_id", "year_week", "layer_name", "station_id", "w_sum", "value_week"
    )


def school_hours_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each school's weekly exposure during school hours."""
    study = Study(spark, data_dir)
    weekly_df = schools.aggregate_school_hours_weekly(
        study.supported_days, study.bounds
    )
    return expand_to_schools(*study.with_school_map(weekly_df))


def school_exceedance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the days exceeding the daily health guideline values for each school."""
    study = Study(spark, data_dir, list(DAILY_LIMITS))
    return expand_to_schools(
        *study.with_school_map(schools.summarise_exceedances(study.usable_days))
    )


def qc_describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise clean daily school exposure per pollutant, with approximate percentiles."""
    study = Study(spark, data_dir)
    values_df = study.usable_days.select("station_id", "pollutant_name", "value_agg")
    return schools.describe_by_pollutant(
        expand_to_schools(*study.with_school_map(values_df))
    )


def exposure_buffer_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily school exposure from all stations within a 500-metre radius."""
    study = Study(spark, data_dir)
    return alternatives.exposure_within_radius(*study.with_points(study.daily))


def exposure_idw_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily school exposure from the three nearest stations using IDW (power 2)."""
    study = Study(spark, data_dir)
    return alternatives.exposure_by_inverse_distance(
        *study.with_points(study.usable_days)
    )


def exposure_fallback_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily school exposure, filling gaps from the nearest station with usable data."""
    study = Study(spark, data_dir, KEY_POLLUTANTS)
    return alternatives.exposure_with_fallback(
        *study.with_school_map(study.usable_days), study.sites
    )


def nearest_method_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the nearest-station method's error by predicting each station from its neighbour."""
    study = Study(spark, data_dir)
    return alternatives.compute_neighbour_error(*study.with_sites(study.usable_days))


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find multi-day episodes above the guideline values and count the affected schools."""
    study = Study(spark, data_dir, list(DAILY_LIMITS))
    return with_school_count(
        *study.with_school_map(air.find_pollution_episodes(study.usable_days))
    )


def ozone_max_8h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily maximum eight-hour rolling mean of ozone."""
    study = Study(spark, data_dir, condition=has_pollutant_code(OZONE_CODE))
    return air.compute_ozone_peaks(study.days, study.bounds)


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pollutant's diurnal profile by station type, for weekdays and weekends."""
    study = Study(spark, data_dir)
    return air.compute_diurnal_profile(
        study.supported_days, study.stations, study.bounds
    )


def hourly_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the median and upper percentiles of hourly values per station and pollutant."""
    return air.compute_hourly_percentiles(Study(spark, data_dir).supported_days)
