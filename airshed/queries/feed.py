"""Data quality and instrument health queries for the readings feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs.workspace import Workspace
from airshed.plans.exposure import with_school_count
from airshed.plans.quality import with_qc_flag
from airshed.plans.study import Study
from airshed.reports import feed, instruments
from airshed.rules import KEY_POLLUTANTS
from airshed.sources.inputs import read_input


def hourly_cells_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each hourly cell's raw text, value and validity, and why it was kept or dropped."""
    return feed.audit_cells(Study(spark, data_dir).wide)


def readings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise rows, valid cells, duplicates, stations, codes and date range per source file."""
    return feed.summarise_files(Study(spark, data_dir).wide)


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate hourly readings, whether their values conflict, and which was kept."""
    return feed.find_duplicate_readings(
        read_input(spark, data_dir, "air_readings_wide")
    )


def pollutant_code_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map source codes to pollutants, showing which are dropped or mislabelled as ozone."""
    study = Study(spark, data_dir)
    return feed.summarise_code_provenance(study.days, study.codes)


def distinct_hours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reading and station counts per file and overall from stored sketches."""
    workspace = Workspace.fresh(spark, "sketches")
    sketches_df = workspace.write(
        "file_sketches", feed.build_file_sketches(Study(spark, data_dir).wide)
    )
    return feed.estimate_distinct_counts(sketches_df)


def missing_key_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stations that never report no2, pm10 or o3, and the affected schools."""
    study = Study(spark, data_dir, KEY_POLLUTANTS)
    measured_df = study.supported_days.select("station_id", "pollutant_name").distinct()
    measured_df, school_map_df = study.with_school_map(measured_df)
    return instruments.find_unmeasured_pollutants(
        measured_df, study.sites, school_map_df
    )


def orphan_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station IDs that have readings but no coordinates, with a reason and a likely match."""
    study = Study(spark, data_dir)
    return instruments.find_unmatched_stations(
        study.supported_days, study.read("station_catalog")
    )


def station_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's listed and reported pollutants, with their data capture rates."""
    study = Study(spark, data_dir)
    return instruments.compute_data_capture(study.days, study.stations)


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps in each hourly series long enough for a day to fail the coverage threshold."""
    return instruments.detect_outages(Study(spark, data_dir).days)


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of at least 12 hours in which an instrument repeats the same valid value."""
    return instruments.detect_stuck_values(Study(spark, data_dir).days)


def suspect_unit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with suspected unit errors, with their QC result and affected school count."""
    study = Study(spark, data_dir)
    daily_df = study.daily.withColumnRenamed("value_mean", "value_agg")
    outliers_df = instruments.detect_outlier_days(with_qc_flag(daily_df, study.bounds))
    return with_school_count(*study.with_school_map(outliers_df))


def particle_size_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often a station's finer PM fraction exceeds the coarser one that includes it."""
    study = Study(spark, data_dir, instruments.PARTICLE_SIZES)
    return instruments.count_particle_size_conflicts(study.usable_days)


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise arrival delays per month, to show when its exposure can be considered final."""
    return feed.summarise_arrival_delays(
        read_input(spark, data_dir, "air_readings_wide")
    )
