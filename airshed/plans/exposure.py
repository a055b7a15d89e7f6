"""The nearest-station method: each place's exposure is the value measured at its nearest station.

All places assigned to a station share the same metrics, so these are filtered and aggregated per
station and joined to the places last. The large table is produced once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.calendar import iso_year, week_start, year_week
from airshed.functions.projection import with_utm_coordinates
from airshed.operators.balance import (
    MEMBERS_PER_SHARD,
    broadcast_if_small,
    ordered_fan_out_join,
    lookup_join,
)
from airshed.operators.dedup import count_duplicates
from airshed.operators.nearest import knn_join
from airshed.plans.quality import filter_within_bounds
from airshed.rules import HOURS_PER_DAY, MIN_COVERAGE_PCT, NEAREST_STATION_METHOD
from airshed.session import materialize

EXPOSURE_MEASURES = [
    "value_agg",
    "valid_hours",
    "coverage_pct",
    "station_count",
    "method",
]
EXPOSURE_KEY = ["school_id", "pollutant_name", "date"]
EXPOSURE_COLUMNS = [*EXPOSURE_KEY, *EXPOSURE_MEASURES]


def assign_nearest_station(
    places: DataFrame, sites: DataFrame, place_id: str = "school_id"
) -> DataFrame:
    """Add each place's UTM coordinates, nearest ``station_id`` and ``distance_m`` to it."""
    return knn_join(with_utm_coordinates(places), sites, place_id, "station_id").drop(
        "position"
    )


def count_schools_per_station(school_map: DataFrame) -> DataFrame:
    """Count the ``schools`` assigned to each station, omitting stations that have none."""
    mapped_schools = school_map.filter("station_id IS NOT NULL")
    return mapped_schools.groupBy("station_id").agg(F.expr("count(*) AS schools"))


def with_school_weights(station_rows: DataFrame, school_map: DataFrame) -> DataFrame:
    """Add each station's ``schools`` count as a row weight, dropping stations without schools."""
    return station_rows.join(
        broadcast_if_small(count_schools_per_station(school_map)), "station_id"
    )


def with_school_count(station_rows: DataFrame, school_map: DataFrame) -> DataFrame:
    """Add the number of ``schools`` assigned to each row's station, or 0 if there are none."""
    counts = broadcast_if_small(count_schools_per_station(school_map))
    return station_rows.join(counts, "station_id", "left").fillna(0, "schools")


def expand_to_schools(
    station_rows: DataFrame, school_map: DataFrame, *columns: str
) -> DataFrame:
    """Fan out each station's rows to its schools, appending ``columns`` from ``school_map``."""
    schools = school_map.select(*dict.fromkeys(["school_id", "station_id", *columns]))
    station_columns = [name for name in station_rows.columns if name != "station_id"]
    joined = ordered_fan_out_join(station_rows, schools, ["station_id"])
    return joined.select("school_id", *station_columns, *columns)


def collect_school_ids(school_map: DataFrame) -> DataFrame:
    """Collect each station's ``school_ids`` into arrays, sharded by hash to limit their length."""
    links = school_map.select("school_id", "station_id")
    shard_id = F.expr(
        f"pmod(xxhash64(school_id), ceil(schools / {MEMBERS_PER_SHARD})) AS _list"
    )
    return (
        lookup_join(
            links, materialize(count_schools_per_station(links)), ["station_id"]
        )
        .groupBy("station_id", shard_id)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(school_id))).school_id AS school_ids"
            )
        )
        .drop("_list")
    )


def meets_min_coverage(min_coverage_pct: float = MIN_COVERAGE_PCT) -> str:
    """Return a SQL predicate for station days with sufficient coverage and a non-negative mean."""
    return f"coverage_pct >= {float(min_coverage_pct)!r}D AND value_mean >= 0"


def filter_by_coverage(
    daily: DataFrame, min_coverage_pct: float = MIN_COVERAGE_PCT
) -> DataFrame:
    """Return the station days that meet the coverage threshold, as single-station exposure rows."""
    return daily.filter(meets_min_coverage(min_coverage_pct)).selectExpr(
        "station_id",
        "pollutant_name",
        "date",
        "value_mean AS value_agg",
        "valid_hours",
        "coverage_pct",
        "1L AS station_count",
        f"'{NEAREST_STATION_METHOD}' AS method",
    )


def split_by_station_count(school_map: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split the mapping into single-station and multi-station schools (``None`` if none repeats).

    A mapping built by this pipeline has one station per school, but a stored one may have been edited.
    """
    links = school_map.select("school_id", "station_id").dropna()
    if not count_duplicates(links, ["school_id"]):
        return school_map, None
    links = materialize(links.distinct())
    multi_station = materialize(links.groupBy("school_id").count().filter("count > 1"))
    return tuple(
        materialize(links.join(multi_station, "school_id", how))
        for how in ("anti", "semi")
    )


def pool_station_days(
    daily: DataFrame, links: DataFrame, min_coverage_pct: float = MIN_COVERAGE_PCT
) -> DataFrame:
    """Average each school's stations per day, weighted by valid hours, and drop low-coverage days."""
    coverage_sql = f"valid_hours / ({HOURS_PER_DAY} * station_count) * 100"
    return (
        expand_to_schools(daily.filter("value_mean >= 0"), links, "station_id")
        .groupBy(*EXPOSURE_KEY)
        .agg(
            F.expr(
                "try_divide(sum(valid_hours * value_mean), sum(valid_hours)) AS value_agg"
            ),
            F.expr("sum(valid_hours) AS valid_hours"),
            F.expr("count(DISTINCT station_id) AS station_count"),
        )
        .withColumn("coverage_pct", F.expr(coverage_sql))
        .filter(F.col("coverage_pct") >= min_coverage_pct)
        .withColumn("method", F.lit(NEAREST_STATION_METHOD))
        .select(*EXPOSURE_COLUMNS)
    )


def usable_days(
    daily: DataFrame, bounds: DataFrame, min_coverage_pct: float = MIN_COVERAGE_PCT
) -> DataFrame:
    """Return the station days that meet the coverage threshold and have a mean within bounds."""
    return filter_within_bounds(filter_by_coverage(daily, min_coverage_pct), bounds)


def weekly_means(days: DataFrame, id_col: str = "station_id") -> DataFrame:
    """Aggregate the daily exposure of stations or places to ISO weeks, weighted by valid hours.

    Negative hour counts get zero weight, and a week with zero total weight has a null value.
    """
    return (
        days.withColumns(
            {"_week": week_start("date"), "_w": F.expr("greatest(valid_hours, 0)")}
        )
        .groupBy(id_col, "pollutant_name", "_week")
        .agg(
            F.expr("sum(_w) AS w_sum"),
            F.expr("try_divide(sum(_w * value_agg), sum(_w)) AS value_week"),
            F.expr("max(station_count) AS station_count"),
        )
        .select(
            id_col,
            "pollutant_name",
            iso_year("_week").alias("iso_year"),
            F.expr("weekofyear(_week) AS iso_week"),
            year_week("_week").alias("year_week"),
            "w_sum",
            "value_week",
            "station_count",
        )
    )
