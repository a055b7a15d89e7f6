"""School exposure reports: over time, by rank, by area and during school hours.

Each report uses station-level aggregates, either weighted by school count or joined to schools
as the last step, to avoid building the full daily table for all schools.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.calendar import is_weekend, week_start, year_month, year_week
from airshed.functions.text import null_as_empty, trimmed
from airshed.operators.balance import fan_out_join
from airshed.operators.expectations import first_matching_case
from airshed.operators.hourly import value_count, sum_hourly_values
from airshed.operators.proximity import CELL_KEY, grid_cell
from airshed.operators.ranking import approximate_quantiles, top_n_per_group
from airshed.plans.exposure import (
    expand_to_schools,
    meets_min_coverage,
    count_schools_per_station,
    with_school_weights,
)
from airshed.plans.layers import LAYER_KEY
from airshed.plans.quality import (
    REPORT_QUANTILES,
    mask_out_of_bounds_hours,
    with_exceedance_flag,
)
from airshed.plans.readings import INSTRUMENT_KEY, STATION_DAY_KEY
from airshed.plans.stations import deduplicate_stations
from airshed.rules import COMPARISON_DECIMALS, DAILY_LIMITS, HOURS_PER_DAY

SCHOOL_HOURS = range(9, 17)
MIN_SCHOOL_HOUR_READINGS = 6
GRID_SIDE_M = 500.0


def count_days_with_data(daily_df: DataFrame) -> DataFrame:
    """Count days with any readings and days with sufficient coverage, per station and pollutant."""
    return daily_df.groupBy(*INSTRUMENT_KEY).agg(
        F.expr("count(*) AS days_with_data"),
        F.expr(f"count_if({meets_min_coverage()}) AS days_covered"),
        F.expr("min(date) AS first_date"),
        F.expr("max(date) AS last_date"),
    )


def compare_coverage_thresholds(days: DataFrame, school_map: DataFrame) -> DataFrame:
    """Return the count and mean of retained school days per pollutant and minimum-hours threshold."""
    totals_by_hours = (
        with_school_weights(days, school_map)
        .groupBy(
            "pollutant_name",
            F.expr(f"INT(least(valid_hours, {HOURS_PER_DAY})) AS hours"),
        )
        .agg(
            F.expr("sum(schools) AS days"), F.expr("sum(schools * value_mean) AS total")
        )
    )
    retained_days_expr = "sum(IF(hours >= min_hours, days, 0))"
    return (
        totals_by_hours.selectExpr(
            "*", f"explode(sequence(1, {HOURS_PER_DAY})) AS min_hours"
        )
        .groupBy("pollutant_name", "min_hours")
        .agg(
            F.expr(f"{retained_days_expr} AS school_days"),
            F.expr(f"{retained_days_expr} / sum(days) * 100 AS kept_pct"),
            F.expr(
                f"try_divide(sum(IF(hours >= min_hours, total, 0)), {retained_days_expr}) AS value_mean"
            ),
        )
    )


def summarise_exceedances(
    usable_days: DataFrame, limits: Mapping[str, float] = DAILY_LIMITS
) -> DataFrame:
    """Report exceedance days and the earliest peak day per station and pollutant with a limit."""
    peak_sort_key = f"struct(round(value_agg, {COMPARISON_DECIMALS}), -unix_date(date))"
    return (
        with_exceedance_flag(usable_days, limits)
        .groupBy(*INSTRUMENT_KEY)
        .agg(
            F.expr("count(*) AS days"),
            F.expr("count_if(over_limit) AS days_over"),
            F.expr("count_if(over_limit) / count(*) * 100 AS over_pct"),
            F.expr("max(value_agg) AS worst_value"),
            F.expr(f"max_by(date, {peak_sort_key}) AS worst_date"),
        )
    )


def aggregate_school_hours_weekly(days: DataFrame, bounds: DataFrame) -> DataFrame:
    """Compute each station's weekly mean and peak of in-bounds readings in weekday school hours."""
    school_hour_values = F.slice("hourly", SCHOOL_HOURS.start + 1, len(SCHOOL_HOURS))
    school_days = days.filter(~is_weekend("date")).withColumn(
        "hourly", school_hour_values
    )
    return (
        mask_out_of_bounds_hours(school_days, bounds)
        .groupBy(*STATION_DAY_KEY)
        .agg(
            F.sum(value_count()).alias("readings"),
            F.sum(sum_hourly_values()).alias("total"),
            F.expr("max(array_max(hourly)) AS peak"),
        )
        .filter(f"readings >= {MIN_SCHOOL_HOUR_READINGS}")
        .groupBy(*INSTRUMENT_KEY, year_week("date").alias("year_week"))
        .agg(
            F.expr("count(*) AS days"),
            F.expr("sum(readings) AS readings"),
            F.expr("sum(total) / sum(readings) AS value_mean"),
            F.expr("max(peak) AS peak_value"),
        )
    )


def list_available_weeks(usable_days: DataFrame, school_map: DataFrame) -> DataFrame:
    """List the pollutants and weeks with data for at least one school, with completeness counts."""
    latest_week_start = F.max("week_start").over(Window.partitionBy("pollutant_name"))
    return (
        usable_days.groupBy(*INSTRUMENT_KEY, week_start("date").alias("week_start"))
        .agg(F.expr("bit_or(shiftleft(1, weekday(date))) AS weekdays"))
        .join(count_schools_per_station(school_map), "station_id")
        .groupBy(
            "pollutant_name", year_week("week_start").alias("year_week"), "week_start"
        )
        .agg(
            F.expr("sum(schools) AS schools"),
            F.expr("BIGINT(bit_count(bit_or(weekdays))) AS days"),
            F.expr("sum(schools * bit_count(weekdays)) AS school_days"),
        )
        .withColumn("is_latest", F.col("week_start") == latest_week_start)
    )


def rank_schools_by_exposure(
    station_weeks: DataFrame, school_map: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` most exposed schools per pollutant and week, with tie counts.

    Schools that share a station tie, so only each station's first ``top_n`` by id are candidates.
    """
    weekly_df = station_weeks.selectExpr(
        "station_id",
        *LAYER_KEY,
        "value_week",
        f"round(value_week, {COMPARISON_DECIMALS}) AS level",
    )
    tie_counts = (
        with_school_weights(weekly_df, school_map)
        .groupBy(*LAYER_KEY, "level")
        .agg(F.expr("sum(schools) AS tied_schools"))
    )
    candidate_schools = top_n_per_group(
        school_map, ["station_id"], ["school_id"], top_n
    )
    candidate_exposure = expand_to_schools(weekly_df, candidate_schools, "school_name")
    ranked_df = top_n_per_group(
        candidate_exposure, LAYER_KEY, [F.desc("level"), "school_id"], top_n
    )
    return ranked_df.join(tie_counts, [*LAYER_KEY, "level"]).select(
        *LAYER_KEY, "position", "school_id", "school_name", "value_week", "tied_schools"
    )


def aggregate_exposure_by_grid(
    station_weeks: DataFrame, school_map: DataFrame, cell_size_m: float = GRID_SIDE_M
) -> DataFrame:
    """Compute the school count and the mean and maximum weekly exposure per grid cell."""
    # Round to the millimetre so reprojection error cannot shift a boundary point to another cell.
    cell_cols = grid_cell(cell_size_m, "round(x_m, 3)", "round(y_m, 3)")
    school_counts = (
        school_map.withColumns(cell_cols).groupBy(*CELL_KEY, "station_id").count()
    )
    weekly_df = station_weeks.select("station_id", *LAYER_KEY, "value_week")
    return (
        fan_out_join(weekly_df, school_counts, ["station_id"])
        .groupBy(*CELL_KEY, *LAYER_KEY)
        .agg(
            F.expr("sum(count) AS schools"),
            F.expr("sum(count * value_week) / sum(count) AS mean_value"),
            F.expr("max(value_week) AS max_value"),
        )
    )


def aggregate_station_months(usable_days: DataFrame) -> DataFrame:
    """Aggregate days, hours and the hours-weighted total per station, pollutant and month."""
    return usable_days.groupBy(*INSTRUMENT_KEY, year_month("date").alias("month")).agg(
        F.expr("count(*) AS days"),
        F.expr("sum(valid_hours) AS hours"),
        F.expr("sum(valid_hours * value_agg) AS total"),
    )


def roll_up_by_district(
    station_months: DataFrame, school_map: DataFrame, stations: DataFrame
) -> DataFrame:
    """Roll up school exposure by neighbourhood, by district and overall.

    ``station_months`` is the output of ``aggregate_station_months``.
    """
    areas = deduplicate_stations(stations, "nom_districte", "nom_barri").select(
        "station_id",
        null_as_empty(trimmed("nom_districte")).alias("district"),
        null_as_empty(trimmed("nom_barri")).alias("neighbourhood"),
    )
    overall_cols = ["pollutant_name", "month"]
    detail_cols = ["district", "neighbourhood", *overall_cols]
    level_rules = {
        "all": "grouping(district) = 1",
        "district": "grouping(neighbourhood) = 1",
    }
    return (
        station_months.join(
            count_schools_per_station(school_map).join(areas, "station_id"),
            "station_id",
        )
        .groupingSets(
            [detail_cols, ["district", *overall_cols], overall_cols], *detail_cols
        )
        .agg(
            first_matching_case(level_rules, "neighbourhood").alias("level"),
            F.expr("sum(schools) AS schools"),
            F.expr("sum(schools * days) AS school_days"),
            F.expr("sum(schools * total) / sum(schools * hours) AS value_mean"),
        )
        .fillna("", ["district", "neighbourhood"])
        .select("level", *detail_cols, "schools", "school_days", "value_mean")
    )


def describe_by_pollutant(clean_exposure: DataFrame) -> DataFrame:
    """Summarise daily exposure per pollutant: exact count, mean, min, max and approximate quantiles."""
    return clean_exposure.groupBy("pollutant_name").agg(
        F.expr("count(*) AS kept_rows"),
        F.expr("avg(value_agg) AS value_mean"),
        F.expr("min(value_agg) AS value_min"),
        F.expr("max(value_agg) AS value_max"),
        *approximate_quantiles("value_agg", REPORT_QUANTILES, rank_error=0.0002),
    )
