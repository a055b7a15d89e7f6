"""Station air quality reports: episodes, ozone peaks, diurnal profiles and hourly percentiles."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.calendar import is_weekend
from airshed.functions.text import folded, null_as_empty
from airshed.operators.hourly import LAST_HOUR, hour_mask, explode_hours
from airshed.operators.ranking import (
    approximate_quantiles,
    describe_weighted,
    value_counts,
)
from airshed.operators.runs import merge_runs
from airshed.plans.quality import (
    mask_out_of_bounds_hours,
    mask_out_of_bounds_hours_for_pollutant,
    with_exceedance_flag,
)
from airshed.plans.readings import INSTRUMENT_KEY
from airshed.plans.stations import deduplicate_stations
from airshed.rules import DAILY_LIMITS, HOURS_PER_DAY, OZONE_CODE
from airshed.session import materialize

MIN_EPISODE_DAYS = 3
HOURLY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p98": 0.98}

# A rolling mean requires 75% of its hourly readings, and a day requires 75% of its rolling means.
OZONE_WINDOW_HOURS = 8
MIN_WINDOW_READINGS = 6
MIN_VALID_WINDOWS = 18


def find_pollution_episodes(
    usable_days: DataFrame,
    limits: Mapping[str, float] = DAILY_LIMITS,
    min_days: int = MIN_EPISODE_DAYS,
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days above the limit for each instrument."""
    exceedances = with_exceedance_flag(usable_days, limits).filter("over_limit")
    intervals = exceedances.withColumns(
        dict.fromkeys(("first", "last"), F.unix_date("date"))
    )
    return (
        merge_runs(
            intervals, INSTRUMENT_KEY, measures=[F.expr("max(value_agg) AS peak_value")]
        )
        .selectExpr(
            *INSTRUMENT_KEY,
            "date_from_unix_date(first) AS start_date",
            "date_from_unix_date(last) AS end_date",
            "BIGINT(last - first + 1) AS days",
            "peak_value",
        )
        .filter(f"days >= {min_days}")
    )


def compute_ozone_peaks(days: DataFrame, bounds: DataFrame) -> DataFrame:
    """Compute each station's daily maximum eight-hour rolling mean of in-bounds ozone values."""
    ozone_days = days.filter(f"pollutant_code = '{OZONE_CODE}'")
    station_window = Window.partitionBy("station_id").orderBy("date")
    has_previous_day = F.datediff("date", F.lag("date").over(station_window)) == 1
    value_exprs = [
        f"IF(hour >= {offset}, hourly[hour - {offset}], day_before[hour + {HOURS_PER_DAY - offset}])"
        for offset in reversed(range(OZONE_WINDOW_HOURS))
    ]
    count_expr = " + ".join(f"INT({value} IS NOT NULL)" for value in value_exprs)
    sum_expr = " + ".join(f"coalesce({value}, 0D)" for value in value_exprs)
    return (
        mask_out_of_bounds_hours_for_pollutant("o3", ozone_days, bounds)
        .withColumn(
            "day_before", F.when(has_previous_day, F.lag("hourly").over(station_window))
        )
        .selectExpr("*", f"explode(sequence(0, {LAST_HOUR})) AS hour")
        .selectExpr(
            "station_id", "date", f"{count_expr} AS readings", f"{sum_expr} AS total"
        )
        .filter(f"readings >= {MIN_WINDOW_READINGS}")
        .groupBy("station_id", "date")
        .agg(
            F.expr("count(*) AS valid_windows"),
            F.expr("max(total / readings) AS max_8h"),
        )
        .filter(f"valid_windows >= {MIN_VALID_WINDOWS}")
    )


def compute_diurnal_profile(
    days: DataFrame, stations: DataFrame, bounds: DataFrame
) -> DataFrame:
    """Compute the mean and exact median by station type, pollutant, weekend flag and hour."""
    group_cols = ["station_type", "pollutant_name", "weekend"]
    station_types = deduplicate_stations(stations, "clas_2").withColumn(
        "station_type", null_as_empty(folded("clas_2"))
    )
    enriched_days = materialize(
        mask_out_of_bounds_hours(days, bounds)
        .join(station_types, "station_id")
        .withColumn("weekend", is_weekend("date"))
        .select(*group_cols, "station_id", "hourly")
    )
    station_counts = (
        enriched_days.groupBy(*group_cols, "station_id")
        .agg(F.bit_or(hour_mask()).alias("hours"))
        .selectExpr("*", f"explode(sequence(0, {LAST_HOUR})) AS hour")
        .filter("getbit(hours, hour) = 1")
        .groupBy(*group_cols, "hour")
        .agg(F.expr("count(*) AS stations"))
    )
    key_cols = [*group_cols, "hour"]
    return (
        describe_weighted(
            value_counts(explode_hours(enriched_days), "value", key_cols),
            {"value_median": 0.5},
            key_cols,
        )
        .join(station_counts, key_cols)
        .selectExpr(
            *key_cols,
            "value_count AS readings",
            "stations",
            "value_mean",
            "value_median",
        )
    )


def compute_hourly_percentiles(days: DataFrame) -> DataFrame:
    """Compute the exact reading count and maximum, and approximate quantiles, per instrument."""
    return (
        explode_hours(days)
        .groupBy(*INSTRUMENT_KEY)
        .agg(
            F.expr("count(*) AS readings"),
            F.expr("max(value) AS value_max"),
            *approximate_quantiles("value", HOURLY_QUANTILES, rank_error=0.0005),
        )
    )
