"""Station siting: propose new stations and relocate existing ones to improve school coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators.nearest import repartition_points, knn_join
from airshed.session import materialize, create_literal_df

SERVED_RADIUS_M = 1.0
# Positions of stations moved to the same centroid may differ by floating-point error.
TIE_TOLERANCE_M = 0.00001


def propose_sites(school_map: DataFrame, max_sites: int = 10) -> DataFrame:
    """Select up to ``max_sites`` schools as new sites, each the farthest from all stations so far.

    This is the greedy k-centre algorithm. Each iteration scans the materialized ``school_map``
    once and collects a single row.
    """
    schools = school_map.filter("station_id IS NOT NULL").select(
        "school_id", "x_m", "y_m", "distance_m"
    )
    proposals = []
    while len(proposals) < max_sites:
        farthest = schools.orderBy(F.desc("distance_m"), "school_id").first()
        if farthest is None or farthest.distance_m <= SERVED_RADIUS_M:
            break
        proposals.append((len(proposals) + 1, farthest.school_id, farthest.distance_m))
        new_distance_sql = (
            f"sqrt(pow(x_m - {farthest.x_m!r}D, 2) + pow(y_m - {farthest.y_m!r}D, 2))"
        )
        schools = schools.withColumn(
            "distance_m", F.expr(f"least(distance_m, {new_distance_sql})")
        )
    schema = "round_no int, school_id string, distance_m double"
    return create_literal_df(school_map.sparkSession, proposals, schema)


def relocate_stations(
    sites: DataFrame, schools: DataFrame, steps: int = 5
) -> DataFrame:
    """Move each station to the centroid of the schools nearest to it, for ``steps`` iterations.

    This is Lloyd's algorithm initialised with the current network. A station with no assigned
    schools keeps its position. Both inputs are read more than once and should be materialized.
    """
    points = repartition_points(schools.select("school_id", "x_m", "y_m"), "school_id")
    for _ in range(steps):
        assignments = knn_join(
            points,
            sites,
            "school_id",
            "station_id",
            tie_within_m=TIE_TOLERANCE_M,
            dealt=True,
        )
        school_positions = assignments.filter("station_id IS NOT NULL").selectExpr(
            "station_id", "x_m", "y_m", "true AS is_school"
        )
        centroid_sql = "coalesce(avg({0}) FILTER (WHERE is_school), max({0})) AS {0}"
        sites = materialize(
            school_positions.union(
                sites.selectExpr("station_id", "x_m", "y_m", "false")
            )
            .groupBy("station_id")
            .agg(
                F.expr(centroid_sql.format("x_m")),
                F.expr(centroid_sql.format("y_m")),
                F.expr("count_if(is_school) AS schools"),
            )
        )
    return sites
