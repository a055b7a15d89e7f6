"""Reports on station and school locations and the quality of their coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.projection import with_lon_lat, with_utm_coordinates
from airshed.functions.text import null_as_empty, pollutant_code, trimmed
from airshed.operators.balance import lookup_join
from airshed.operators.expectations import first_matching_case, count_violations
from airshed.operators.proximity import cluster_by_distance
from airshed.operators.ranking import describe_weighted, value_counts
from airshed.plans import schools
from airshed.plans.exposure import count_schools_per_station
from airshed.rules import MAP_ENVELOPE
from airshed.session import materialize

COORDINATE_TOLERANCE_M = 100.0
CLUSTER_LINK_M = 500.0


def build_site_register(stations: DataFrame) -> DataFrame:
    """Return each station's position, listed codes and number of distinct catalog positions."""
    # Pre-aggregate duplicate rows to keep the input to collect_set small.
    listings = stations.groupBy(
        "station_id", "lon", "lat", pollutant_code("codi_contaminant").alias("code")
    ).agg(F.expr("count(*) AS copies"), F.expr("min(row_id) AS row_id"))
    sites = listings.groupBy("station_id").agg(
        F.expr("min_by(lon, row_id) AS lon"),
        F.expr("min_by(lat, row_id) AS lat"),
        F.expr("sum(copies) AS catalog_rows"),
        F.expr("count(DISTINCT lon, lat) AS positions"),
        F.expr("concat_ws(',', sort_array(collect_set(code))) AS listed_codes"),
    )
    return with_utm_coordinates(sites).select(
        "station_id",
        "lon",
        "lat",
        "x_m",
        "y_m",
        "catalog_rows",
        "positions",
        "listed_codes",
    )


def summarise_sources_by_school_year(directory: DataFrame) -> DataFrame:
    """Report coordinate plausibility and the preferred source for each school year separately."""
    directory_with_year = directory.withColumn(
        "school_year", null_as_empty(trimmed("curs"))
    )
    return schools.choose_coordinate_sources(directory_with_year, ["school_year"])


def check_coordinate_agreement(
    directory: DataFrame, tolerance_m: float = COORDINATE_TOLERANCE_M
) -> DataFrame:
    """Compare each plausible UTM point with the row's lon/lat, reprojecting in both directions."""
    axis_order_rules = {
        "direct": schools.PLAUSIBILITY_RULES[schools.DIRECT],
        "swapped": schools.PLAUSIBILITY_RULES[schools.SWAPPED],
    }
    points = (
        schools.with_numeric_coordinates(directory)
        .filter(schools.PLAUSIBILITY_RULES[schools.METRIC])
        .withColumn("geo_order", first_matching_case(axis_order_rules, "none"))
        .selectExpr(
            "*",
            "CASE geo_order WHEN 'direct' THEN geo_x WHEN 'swapped' THEN geo_y END AS lon",
            "CASE geo_order WHEN 'direct' THEN geo_y WHEN 'swapped' THEN geo_x END AS lat",
        )
    )
    reprojected_points = with_utm_coordinates(
        with_lon_lat(points, "utm_x", "utm_y", "utm_lon", "utm_lat"),
        x="geo_x_m",
        y="geo_y_m",
    )
    return reprojected_points.selectExpr(
        *("row_id", "utm_lon", "utm_lat", "geo_order", "geo_x_m", "geo_y_m"),
        f"hypot(geo_x_m - utm_x, geo_y_m - utm_y) > {tolerance_m} AS disagrees",
    )


def summarise_distances(school_map: DataFrame) -> DataFrame:
    """Return one row with mapped school and station counts and the median, p95 and max distance."""
    distance_stats = describe_weighted(
        value_counts(school_map, "distance_m"), {"median_m": 0.5, "p95_m": 0.95}
    )
    return distance_stats.select(
        F.expr("value_count AS schools_mapped"),
        school_map.agg(F.count_distinct("station_id")).scalar().alias("stations_used"),
        "median_m",
        "p95_m",
        F.expr("value_max AS max_m"),
    )


def rank_stations_by_school_count(school_map: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` stations by school count, with their share of all mapped schools."""
    total_schools = school_map.agg(F.count("station_id")).scalar()
    return (
        count_schools_per_station(school_map)
        .orderBy(F.desc("schools"), "station_id")
        .limit(top_n)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(-schools AS rank, station_id))) AS ranking"
            )
        )
        .selectExpr("posexplode(ranking) AS (index, entry)")
        .selectExpr(
            "entry.station_id", "index + 1 AS position", "-entry.rank AS schools"
        )
        .withColumn("share_pct", F.col("schools") / total_schools * 100)
    )


def compute_extents(points: DataFrame) -> DataFrame:
    """Compute the bounding box of each ``layer`` and count its points outside the map envelope."""
    return (
        points.groupBy("layer")
        .agg(
            F.expr("count(*) AS points"),
            F.expr("min(lon) AS min_lon"),
            F.expr("max(lon) AS max_lon"),
            F.expr("min(lat) AS min_lat"),
            F.expr("max(lat) AS max_lat"),
            count_violations(MAP_ENVELOPE.contains()).alias("outside_points"),
        )
        .withColumn("inside", F.expr("outside_points = 0"))
    )


def cluster_stations(
    sites: DataFrame, link_distance_m: float = CLUSTER_LINK_M
) -> DataFrame:
    """Assign each station to a single-linkage cluster and add the cluster's size and centroid."""
    members = materialize(cluster_by_distance(sites, "station_id", link_distance_m))
    cluster_stats = members.groupBy("cluster_id").agg(
        F.expr("count(*) AS cluster_size"),
        F.expr("avg(lon) AS centre_lon"),
        F.expr("avg(lat) AS centre_lat"),
    )
    return lookup_join(members, cluster_stats, ["cluster_id"]).select(
        "station_id", *cluster_stats.columns
    )
