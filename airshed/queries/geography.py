"""Spatial queries for station and school locations, distances and station siting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.models import siting
from airshed.operators.balance import repartition_if_small
from airshed.operators.nearest import knn_join
from airshed.plans.alternatives import nearest_measuring
from airshed.plans.exposure import filter_by_coverage
from airshed.plans.stations import deduplicate_stations
from airshed.plans.study import Study
from airshed.reports import geography
from airshed.session import run_concurrently
from airshed.sources.inputs import read_input


def station_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one site per station, with UTM coordinates, listed codes and position conflicts."""
    return geography.build_site_register(Study(spark, data_dir).stations)


def coord_source_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coordinate plausibility and the preferred coordinate source per school year."""
    return geography.summarise_sources_by_school_year(
        read_input(spark, data_dir, "school_directory")
    )


def school_coord_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each directory row's UTM and geographic coordinates agree."""
    return geography.check_coordinate_agreement(
        read_input(spark, data_dir, "school_directory")
    )


def distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, 95th percentile and maximum school-to-station distance."""
    return geography.summarise_distances(Study(spark, data_dir).school_map)


def schools_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stations with the most assigned schools."""
    return geography.rank_stations_by_school_count(Study(spark, data_dir).school_map)


def layer_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point layer's bounding box and check it against the map's envelope."""
    study = Study(spark, data_dir)
    stations_df = deduplicate_stations(study.stations, "lon", "lat")
    return geography.compute_extents(
        study.schools.selectExpr("'schools' AS layer", "lon", "lat")
        .union(stations_df.selectExpr("'stations'", "lon", "lat"))
        .union(study.places.selectExpr("'place:' || layer_name", "lon", "lat"))
    )


def nearest_three_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each school's three nearest stations, for fallback and interpolation."""
    study = Study(spark, data_dir)
    schools_df, sites_df = run_concurrently(
        spark, lambda: study.school_points, lambda: study.sites
    )
    neighbours_df = knn_join(
        repartition_if_small(schools_df), sites_df, "school_id", "station_id", k=3
    )
    return neighbours_df.dropna().select(
        "school_id", "position", "station_id", "distance_m"
    )


def nearest_station_per_pollutant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest station with sufficient coverage on any day, per school and pollutant."""
    study = Study(spark, data_dir)
    measured_df = (
        filter_by_coverage(study.daily)
        .select("station_id", "pollutant_name")
        .distinct()
    )
    return nearest_measuring(
        *study.with_school_map(measured_df), study.sites
    ).selectExpr(
        *("school_id", "pollutant_name", "station_id", "distance_m"),
        "station_id = own_station_id AS is_nearest_overall",
    )


def station_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of stations linked within 500 metres, to spot redundant sites."""
    return geography.cluster_stations(Study(spark, data_dir).sites)


def new_station_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose ten schools as new station sites using greedy farthest-point selection."""
    return siting.propose_sites(Study(spark, data_dir).school_map)


def station_relocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station positions after five iterations of moving each to its schools' centroid."""
    study = Study(spark, data_dir)
    return siting.relocate_stations(
        *run_concurrently(spark, lambda: study.sites, lambda: study.school_points)
    )
