"""Alternatives to the nearest-station exposure method, and an estimate of that method's error."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators.balance import fan_out_join, lookup_join, repartition_if_small
from airshed.operators.blending import compute_weighted_sums
from airshed.operators.blocks import POINT_COLUMNS
from airshed.operators.nearest import repartition_points, knn_join, knn_self_join
from airshed.operators.proximity import find_sites_within_radius
from airshed.plans.readings import INSTRUMENT_KEY, STATION_DAY_KEY
from airshed.rules import HOURS_PER_DAY, KEY_POLLUTANTS, MIN_COVERAGE_PCT, WHITELIST
from airshed.session import materialize, run_concurrently

BUFFER_RADIUS_M = 500.0
BLENDED_STATIONS = 3
ERROR_BAND_M = 250
LAST_ERROR_BAND_M = 2_000

_POLLUTANT_DAY_KEY = ["pollutant_name", "date"]
_FALLBACK_RANKS = ["second", "third", "fourth"]


def nearest_measuring(
    days: DataFrame,
    school_map: DataFrame,
    sites: DataFrame,
    pollutants: Sequence[str] = WHITELIST,
    k: int = 1,
) -> DataFrame:
    """Return the ``k`` nearest stations with data in ``days`` for each school and pollutant."""
    active_stations = materialize(
        days.select(*INSTRUMENT_KEY).distinct().join(sites, "station_id")
    )
    schools = school_map.selectExpr(
        "school_id", *POINT_COLUMNS, "station_id AS own_station_id"
    )
    points = repartition_points(schools, "school_id")
    school_pollutants = points.withColumn(
        "pollutant_name", F.explode(F.lit(list(pollutants)))
    )
    matches = knn_join(
        school_pollutants,
        active_stations,
        "school_id",
        "station_id",
        k=k,
        by=["pollutant_name"],
        dealt=True,
    )
    return matches.filter("station_id IS NOT NULL")


def _pivot_ranked_stations(matches: DataFrame) -> DataFrame:
    """Pivot to one row per school and pollutant, with the nearest ``station_id`` and its fallbacks."""
    pivot_exprs = [
        F.expr(f"max(IF(position = {position}, station_id, NULL)) AS {name}")
        for position, name in enumerate(["station_id", *_FALLBACK_RANKS], start=1)
    ]
    return matches.groupBy(
        "school_id", *POINT_COLUMNS, "own_station_id", "pollutant_name"
    ).agg(*pivot_exprs)


def _fill_from_fallbacks(
    missing_days: DataFrame, ranked_stations: DataFrame, daily_values: DataFrame
) -> tuple[list[DataFrame], DataFrame]:
    """Return the school days filled at each fallback rank, and those that remain unfilled.

    Schools that share the same higher-ranked stations are missing the same days. Each fallback
    is therefore looked up once for all of them, and only for the days that are still missing.
    """
    join_keys, filled_dfs = list(INSTRUMENT_KEY), []
    for fallback_col in _FALLBACK_RANKS:
        lookups = fan_out_join(
            missing_days,
            materialize(ranked_stations.select(*join_keys, fallback_col).distinct()),
            join_keys,
        )
        fallback_values = daily_values.withColumnRenamed(
            "station_id", fallback_col
        ).withColumn("_found", F.lit(True))
        joined = materialize(
            lookup_join(
                lookups,
                fallback_values,
                [fallback_col, *_POLLUTANT_DAY_KEY],
                "left",
                costly=True,
            )
        )
        join_keys = [*join_keys, fallback_col]
        matched = fan_out_join(joined.filter("_found"), ranked_stations, join_keys)
        filled_dfs.append(matched.withColumn("station_id", F.col(fallback_col)))
        missing_days = joined.filter("_found IS NULL").select(*join_keys, "date")
    unmatched = fan_out_join(missing_days, ranked_stations, join_keys)
    return filled_dfs, unmatched.select(
        "school_id", *POINT_COLUMNS, "own_station_id", *_POLLUTANT_DAY_KEY
    )


def exposure_with_fallback(
    usable_days: DataFrame,
    school_map: DataFrame,
    sites: DataFrame,
    pollutants: Sequence[str] = KEY_POLLUTANTS,
) -> DataFrame:
    """Compute each school's daily exposure from the nearest station with usable data that day.

    On most days this is the nearest station that measures the pollutant, and on nearly all others
    one of the next few. Only days missing from all of these need a nearest-neighbour search over
    all stations. ``usable_days`` is read more than once, so pass a materialized DataFrame.
    """
    usable_days = usable_days.filter(F.col("pollutant_name").isin(*pollutants))
    daily_values = usable_days.select(*STATION_DAY_KEY, "value_agg", "valid_hours")
    find_nearest = partial(
        nearest_measuring,
        daily_values,
        school_map,
        sites,
        pollutants,
        1 + len(_FALLBACK_RANKS),
    )
    available_days, ranked_stations = run_concurrently(
        daily_values.sparkSession,
        lambda: materialize(
            daily_values.join(sites, "station_id").select(
                *STATION_DAY_KEY, *POINT_COLUMNS
            )
        ),
        lambda: materialize(_pivot_ranked_stations(find_nearest())),
    )
    calendar = available_days.select(*_POLLUTANT_DAY_KEY).distinct()
    expected_days = fan_out_join(
        calendar, ranked_stations.select(*INSTRUMENT_KEY).distinct(), ["pollutant_name"]
    )
    missing_days = materialize(
        expected_days.join(available_days, STATION_DAY_KEY, "left_anti")
    )
    filled_dfs, unmatched = _fill_from_fallbacks(
        missing_days, ranked_stations, daily_values
    )
    unmatched = repartition_if_small(materialize(unmatched))
    knn_matches = knn_join(
        unmatched, available_days, "school_id", "station_id", by=_POLLUTANT_DAY_KEY
    )
    columns = [
        *("school_id", *_POLLUTANT_DAY_KEY, "station_id", "value_agg", "valid_hours"),
        "station_id <> own_station_id AS is_fallback",
    ]
    primary_days = fan_out_join(daily_values, ranked_stations, INSTRUMENT_KEY)
    knn_days = lookup_join(knn_matches, daily_values, STATION_DAY_KEY, costly=True)
    return reduce(
        DataFrame.union,
        (df.selectExpr(*columns) for df in (primary_days, *filled_dfs, knn_days)),
    )


def _aggregate_bundle_days(daily: DataFrame, bundles: DataFrame) -> DataFrame:
    """Compute additive partial aggregates per station bundle, pollutant and date."""
    return (
        fan_out_join(daily, materialize(bundles), ["station_id"])
        .groupBy("bundle", *_POLLUTANT_DAY_KEY)
        .agg(
            F.expr("sum(valid_hours * value_mean) AS total"),
            F.expr("sum(valid_hours) AS hours"),
            F.expr("count(*) AS stations"),
        )
    )


def exposure_within_radius(
    daily: DataFrame,
    schools: DataFrame,
    sites: DataFrame,
    radius_m: float = BUFFER_RADIUS_M,
    min_coverage_pct: float = MIN_COVERAGE_PCT,
) -> DataFrame:
    """Compute each school's daily mean over all stations within the radius, weighted by valid hours.

    Values are pre-aggregated per station bundle, then summed over each school's bundles.
    """
    school_bundles, bundles = find_sites_within_radius(
        schools, sites, "station_id", radius_m
    )
    links = materialize(
        school_bundles.selectExpr("school_id", "bundle", "1D AS weight")
    )
    matched_bundles = bundles.join(links.select("bundle").distinct(), "bundle")
    bundle_days = materialize(_aggregate_bundle_days(daily, matched_bundles))
    measures = ["total", "hours", "stations"]
    exposure = compute_weighted_sums(
        schools, links, bundle_days, "school_id", "bundle", measures
    ).selectExpr(
        "school_id",
        *_POLLUTANT_DAY_KEY,
        "total / hours AS value_agg",
        "BIGINT(hours) AS valid_hours",
        f"hours / ({HOURS_PER_DAY} * stations) * 100 AS coverage_pct",
        "BIGINT(stations) AS station_count",
    )
    return exposure.filter(F.col("coverage_pct") >= min_coverage_pct)


def exposure_by_inverse_distance(
    usable_days: DataFrame,
    schools: DataFrame,
    sites: DataFrame,
    k: int = BLENDED_STATIONS,
) -> DataFrame:
    """Average each school's ``k`` nearest stations per day, weighted by inverse squared distance."""
    links = knn_join(
        schools.select("school_id", *POINT_COLUMNS),
        sites,
        "school_id",
        "station_id",
        k=k,
    )
    links = links.withColumn("weight", F.expr("pow(greatest(distance_m, 1D), -2)"))
    days = usable_days.selectExpr(
        *STATION_DAY_KEY, "value_agg AS total", "1D AS weights"
    )
    sums = compute_weighted_sums(
        schools, links, days, "school_id", "station_id", ["total", "weights"]
    )
    return sums.selectExpr(
        "school_id",
        *_POLLUTANT_DAY_KEY,
        "total / weights AS value_agg",
        "sources AS station_count",
    )


def compute_neighbour_error(usable_days: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute MAE and RMSE of each station's daily values against its nearest neighbour, by distance band."""
    band_sql = f"INT(least(floor(distance_m / {ERROR_BAND_M}) * {ERROR_BAND_M}, {LAST_ERROR_BAND_M}))"
    neighbours = knn_self_join(sites, "station_id", "neighbour_id").selectExpr(
        "station_id", "neighbour_id", f"{band_sql} AS band_m"
    )
    predictions = usable_days.selectExpr(
        "station_id AS neighbour_id", *_POLLUTANT_DAY_KEY, "value_agg AS predicted"
    )
    return (
        usable_days.join(materialize(neighbours), "station_id")
        .join(predictions, ["neighbour_id", *_POLLUTANT_DAY_KEY])
        .groupBy("pollutant_name", "band_m")
        .agg(
            F.expr("count(DISTINCT station_id) AS stations"),
            F.expr("count(*) AS days"),
            F.expr("avg(abs(value_agg - predicted)) AS mae"),
            F.expr("sqrt(avg(pow(value_agg - predicted, 2))) AS rmse"),
        )
    )
