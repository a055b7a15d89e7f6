"""Monitoring network health reports: missing data, unmatched stations, stuck values and outliers.

Window functions here run over one instrument's deduplicated day rows. There is at most one row
per date regardless of redeliveries, so partition size is bounded by the number of dates.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.calendar import from_hour_index, to_hour_index
from airshed.functions.text import identifier, pollutant_code
from airshed.operators.hourly import LAST_HOUR, value_count
from airshed.operators.runs import merge_runs
from airshed.plans.exposure import with_school_count
from airshed.plans.readings import INSTRUMENT_KEY, SERIES_KEY, STATION_DAY_KEY
from airshed.plans.stations import validate_stations
from airshed.rules import (
    COMPARISON_DECIMALS,
    HOURS_PER_DAY,
    KEY_POLLUTANTS,
    MIN_COVERAGE_PCT,
)
from airshed.session import materialize

MIN_COVERED_HOURS = int(HOURS_PER_DAY * MIN_COVERAGE_PCT / 100)
# The shortest gap that puts a day below the coverage threshold.
MIN_OUTAGE_HOURS = HOURS_PER_DAY - MIN_COVERED_HOURS + 1
MIN_STUCK_HOURS = 12
# Weather can change a daily mean severalfold; a unit error changes it by far more.
OUTLIER_FACTOR = 10.0
# Sizes from fine to coarse, and the relative difference allowed between two working instruments.
PARTICLE_SIZES = ["pm1", "pm25", "pm10"]
PARTICLE_TOLERANCE = 0.25


def find_unmeasured_pollutants(
    measured_pairs: DataFrame, sites: DataFrame, school_map: DataFrame
) -> DataFrame:
    """Find the key pollutants with no readings at each station and count the affected schools.

    ``measured_pairs`` lists the station-pollutant pairs with readings and should be materialized.
    """
    expected_pairs = sites.selectExpr(
        "station_id", f"explode(array{KEY_POLLUTANTS}) AS pollutant_name"
    )
    missing_pairs = expected_pairs.join(measured_pairs, INSTRUMENT_KEY, "left_anti")
    return (
        with_school_count(missing_pairs, school_map)
        .join(
            measured_pairs.groupBy("pollutant_name").count(), "pollutant_name", "left"
        )
        .selectExpr(
            "station_id",
            "pollutant_name",
            "schools AS schools_affected",
            "count IS NULL AS missing_everywhere",
        )
    )


def find_unmatched_stations(days: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find station ids that have readings but no valid coordinates.

    Each row gives the reason and, if one exists, a catalog id that differs only in leading zeros.
    """
    valid_ids = validate_stations(catalog)[0].select("station_id").distinct()
    unpadded_id = F.expr("trim(LEADING '0' FROM station_id)")
    suggested_ids = valid_ids.groupBy(unpadded_id.alias("unpadded")).agg(
        F.expr("min(station_id) AS likely_station_id")
    )
    catalog_counts = catalog.groupBy(identifier("estacio").alias("station_id")).count()
    return (
        days.groupBy("station_id")
        .agg(
            F.sum(value_count()).alias("readings"),
            F.expr("min(date) AS first_date"),
            F.expr("max(date) AS last_date"),
        )
        .join(catalog_counts, "station_id", "left")
        .join(valid_ids.withColumn("located", F.lit(True)), "station_id", "left")
        .filter("located IS NULL")
        .join(suggested_ids, unpadded_id == F.col("unpadded"), "left")
        .selectExpr(
            *("station_id", "readings", "first_date", "last_date"),
            "IF(count IS NULL, 'not_listed', 'bad_coordinates') AS reason",
            "likely_station_id",
        )
    )


def compute_data_capture(days: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute each cataloged or reporting instrument's capture rate over the feed's date range."""
    catalog_counts = (
        stations.select(
            "station_id", pollutant_code("codi_contaminant").alias("pollutant_code")
        )
        .dropna()
        .groupBy(*SERIES_KEY)
        .agg(F.expr("count(*) AS listings"))
    )
    series_stats = materialize(
        days.withColumn("hours", value_count())
        .groupBy(*SERIES_KEY)
        .agg(
            F.expr("sum(hours) AS hours"),
            F.expr(f"count_if(hours >= {MIN_COVERED_HOURS}) AS covered"),
            F.expr("min(date) AS first_date"),
            F.expr("max(date) AS last_date"),
        )
    )
    period_days = (
        series_stats.selectExpr(
            "datediff(max(last_date), min(first_date)) + 1"
        ).first()[0]
        or 1
    )
    return catalog_counts.join(series_stats, SERIES_KEY, "full").selectExpr(
        *SERIES_KEY,
        "IF(hours IS NULL, 'listed_only', IF(listings IS NULL, 'delivered_only', 'both')) status",
        "coalesce(hours, 0) AS valid_hours",
        "coalesce(covered, 0) AS covered_days",
        f"coalesce(hours, 0) / {HOURS_PER_DAY * period_days} * 100 AS capture_pct",
    )


def detect_outages(days: DataFrame, min_hours: int = MIN_OUTAGE_HOURS) -> DataFrame:
    """Detect gaps of at least ``min_hours`` between an instrument's consecutive readings."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("midnight")
    start_date, start_hour = from_hour_index("start")
    return (
        days.select(
            *SERIES_KEY,
            to_hour_index("date", "0").alias("midnight"),
            F.expr(
                f"filter(sequence(0, {LAST_HOUR}), h -> hourly[h] IS NOT NULL) AS hours"
            ),
        )
        .withColumn(
            "earlier", F.lag(F.expr("midnight + array_max(hours)")).over(series_window)
        )
        .selectExpr("*", "posexplode_outer(hours) AS (nth, hour)")
        .withColumn(
            "start", F.expr("coalesce(midnight + get(hours, nth - 1), earlier) + 1")
        )
        .select(
            *SERIES_KEY,
            start_date.alias("start_date"),
            start_hour.alias("start_hour"),
            F.expr("midnight + hour - start AS missing_hours"),
        )
        .filter(f"missing_hours >= {min_hours}")
    )


def detect_stuck_values(days: DataFrame, min_hours: int = MIN_STUCK_HOURS) -> DataFrame:
    """Detect runs of at least ``min_hours`` in which an instrument reports the same value."""
    change_points_expr = f"filter(sequence(1, {LAST_HOUR}), h -> hourly[h] IS DISTINCT FROM hourly[h - 1])"
    # Keep a short run only if it touches a day boundary, as it may extend into an adjacent day.
    runs = (
        days.withColumn("starts", F.expr(f"concat(array(0), {change_points_expr})"))
        .selectExpr("*", "posexplode_outer(starts) AS (nth, start)")
        .withColumn("stop", F.expr(f"coalesce(get(starts, nth + 1), {HOURS_PER_DAY})"))
        .filter(f"start = 0 OR stop = {HOURS_PER_DAY} OR stop - start >= {min_hours}")
        .select(
            *SERIES_KEY,
            F.expr("hourly[start] AS value"),
            to_hour_index("date", "start").alias("first"),
            to_hour_index("date", "stop - 1").alias("last"),
        )
        .filter("value IS NOT NULL")
    )
    start_date, start_hour = from_hour_index("first")
    return (
        merge_runs(runs, SERIES_KEY, alike=["value"])
        .select(
            *SERIES_KEY,
            start_date.alias("start_date"),
            start_hour.alias("start_hour"),
            F.expr("last - first + 1 AS hours"),
            "value",
        )
        .filter(f"hours >= {min_hours}")
    )


def detect_outlier_days(
    flagged_days: DataFrame, factor: float = OUTLIER_FACTOR
) -> DataFrame:
    """Detect days whose mean is at least ``factor`` times above or below the instrument's baseline.

    The baseline is the median of its positive daily means, so an all-zero day is an outlier.
    """
    baseline = F.median(F.expr("nullif(value_agg, 0)")).over(
        Window.partitionBy(*INSTRUMENT_KEY)
    )
    ratio_expr = f"round(ratio, {COMPARISON_DECIMALS})"
    return (
        flagged_days.withColumn("usual_value", baseline)
        .withColumn("ratio", F.expr("value_agg / usual_value"))
        .filter(f"{ratio_expr} >= {factor!r}D OR {ratio_expr} <= {1 / factor!r}D")
        .select(
            *STATION_DAY_KEY,
            "value_agg",
            "usual_value",
            "ratio",
            "coverage_pct",
            "qc_flag",
        )
    )


def count_particle_size_conflicts(
    usable_days: DataFrame, tolerance: float = PARTICLE_TOLERANCE
) -> DataFrame:
    """Count the days on which a finer PM fraction exceeds a coarser one, per station and size pair.

    A coarser fraction includes every finer one, so a conflict suggests a fault or swapped codes.
    """
    pair_structs = ", ".join(
        f"struct('{finer}' finer, '{coarser}' coarser, {finer} AS part, {coarser} AS whole)"
        for finer, coarser in combinations(PARTICLE_SIZES, 2)
    )
    conflict_expr = (
        f"round(part - whole * {1 + tolerance!r}D, {COMPARISON_DECIMALS}) > 0"
    )
    return (
        usable_days.groupBy("station_id", "date")
        .pivot("pollutant_name", PARTICLE_SIZES)
        .max("value_agg")
        .selectExpr("station_id", f"inline(array({pair_structs}))")
        .dropna()
        .groupBy("station_id", "finer", "coarser")
        .agg(
            F.expr("count(*) AS days_compared"),
            F.expr(f"count_if({conflict_expr}) AS days_in_conflict"),
            F.expr("try_divide(sum(part), sum(whole)) AS mass_ratio"),
        )
    )
