"""Data quality reports for the readings feed: volumes, rejects, duplicates and arrival delays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.calendar import (
    local_to_epoch,
    local_time,
    try_make_date,
    year_month,
)
from airshed.functions.text import identifier, is_valid_flag, number
from airshed.operators.balance import lookup_join, repartition_if_small
from airshed.operators.expectations import first_matching_case
from airshed.operators.hourly import (
    first_hour,
    hour_mask,
    explode_hours,
    last_hour,
    value_count,
)
from airshed.plans import readings
from airshed.plans.readings import DAY_KEY, SERIES_KEY
from airshed.rules import OZONE_CODE
from airshed.session import materialize

# 2^14 registers give a standard error of 0.8% in at most 16 KB per sketch.
SKETCH_PRECISION = 14

_CELL_REJECT_RULES = {
    **readings.ROW_REJECT_RULES,
    "no_value": "_blank",
    "not_number": "value IS NULL",
    "not_valid": "validity = 0",
    "negative": "value < 0",
    "duplicate": "getbit(coalesce(kept_hours, 0), hour) = 0",
}


def _retained_hour_masks(wide_df: DataFrame) -> DataFrame:
    """Return a bitmask of the hours retained from each wide row, keyed by ``row_id``.

    Unlike the day key, ``row_id`` is unique, so redelivered days cannot skew a join on it.
    """
    source_row_ids = readings.clean_days(wide_df).selectExpr("origins AS hourly")
    return (
        source_row_ids.withColumn("row_id", F.explode_outer(F.array_distinct("hourly")))
        .filter("row_id IS NOT NULL")
        .select("row_id", hour_mask("= row_id").alias("kept_hours"))
    )


def audit_cells(wide_df: DataFrame) -> DataFrame:
    """Return every hourly cell, raw and parsed, with ``fate`` set to ``kept`` or a reject reason."""
    # Spark underestimates this side because it is narrow, but it has one row per wide row. The
    # hint prevents a broadcast join and avoids sorting the wide rows.
    retained_masks = _retained_hour_masks(wide_df).hint("shuffle_hash")
    cells = (
        readings.with_day_key(wide_df.join(retained_masks, "row_id", "left"))
        .withColumns(
            {"texts": F.expr(readings.RAW_VALUES), "flags": F.expr(readings.RAW_FLAGS)}
        )
        .selectExpr("*", "posexplode_outer(texts) AS (hour, value_raw)")
        .withColumn("flag_raw", F.expr("flags[hour]"))
    )
    return (
        cells.withColumns(
            {
                "value": number("value_raw"),
                "validity": is_valid_flag("flag_raw").cast("tinyint"),
            }
        )
        .withColumn("_blank", F.isnull("value") & identifier("value_raw").isNull())
        .withColumn("fate", first_matching_case(_CELL_REJECT_RULES, "kept"))
        .select("row_id", "hour", "value_raw", "flag_raw", "value", "validity", "fate")
    )


def summarise_files(wide_df: DataFrame) -> DataFrame:
    """Summarise rows, valid cells, duplicates, stations, codes and time range within each file."""
    day_stats = (
        readings.parse_day_rows(wide_df)
        .withColumn("hours", hour_mask())
        .groupBy("source_file", *DAY_KEY)
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("sum(bit_count(hours)) AS cells"),
            F.expr("bit_or(hours) AS hours"),
        )
        .withColumns({"first": first_hour("hours"), "last": last_hour("hours")})
    )
    series_stats = day_stats.groupBy("source_file", *SERIES_KEY).agg(
        F.expr("sum(copies) AS copies"),
        F.expr("coalesce(sum(cells), 0) AS cells"),
        F.expr("coalesce(sum(bit_count(hours)), 0) AS hours"),
        F.min(local_to_epoch("date", "first")).alias("first"),
        F.max(local_to_epoch("date", "last")).alias("last"),
    )
    return series_stats.groupBy("source_file").agg(
        F.expr("sum(copies) AS wide_rows"),
        F.expr("sum(cells) AS passing_cells"),
        F.expr("sum(cells - hours) AS duplicates_removed"),
        F.expr("count(DISTINCT IF(cells > 0, station_id, NULL)) AS stations"),
        F.expr("count(DISTINCT IF(cells > 0, pollutant_code, NULL)) AS codes"),
        F.expr("min(first) AS first_epoch_s"),
        F.expr("max(last) AS last_epoch_s"),
    )


def find_duplicate_readings(wide_df: DataFrame) -> DataFrame:
    """Find hours with multiple valid readings, with their value range and the retained row.

    Duplicate days are detected from the keys alone, and only their rows are parsed.
    """
    keyed_df = readings.with_day_key(wide_df)
    duplicate_keys = materialize(
        keyed_df.groupBy(*DAY_KEY).count().filter("count > 1").drop("count")
    )
    duplicate_rows = repartition_if_small(
        lookup_join(keyed_df, duplicate_keys, DAY_KEY), ["row_id"], wide_df
    )
    parsed_df = readings.parse_day_rows(duplicate_rows).select(
        *DAY_KEY, "row_id", "hourly"
    )
    return (
        explode_hours(parsed_df)
        .groupBy(*DAY_KEY, "hour", "value")
        .agg(F.expr("count(*) AS copies"), F.expr("min(row_id) AS row_id"))
        .groupBy(*DAY_KEY, "hour")
        .agg(
            F.expr("sum(copies) - 1 AS surplus"),
            F.expr("count(*) AS distinct_values"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr("min(row_id) AS kept_row_id"),
            F.expr("min_by(value, row_id) AS kept_value"),
        )
        .filter("surplus > 0")
    )


def summarise_arrival_delays(wide_df: DataFrame) -> DataFrame:
    """Summarise arrival delays in days and the latest arrival date per calendar month."""
    arrival_date = local_time("unix_seconds(received_at)").cast("date")
    return (
        wide_df.select(
            try_make_date("any_num", "mes", "dia").alias("date"),
            arrival_date.alias("arrived"),
        )
        .filter("date IS NOT NULL")
        .withColumn("delay", F.datediff("arrived", "date"))
        .groupBy(year_month("date").alias("month"))
        .agg(
            F.expr("count(*) AS wide_rows"),
            F.expr("count_if(delay <= 1) AS by_next_day"),
            F.expr("count_if(delay BETWEEN 2 AND 7) AS within_week"),
            F.expr("count_if(delay > 7) AS later"),
            F.expr("max(delay) AS max_delay_days"),
            F.expr("max(arrived) AS last_arrival"),
        )
    )


def summarise_code_provenance(days: DataFrame, codes: DataFrame) -> DataFrame:
    """Report each code's name and volume, and whether it is known, whitelisted or mislabelled as ozone."""
    volumes = days.groupBy("pollutant_code").agg(
        F.sum(value_count()).alias("readings"),
        F.expr("count(DISTINCT station_id) AS stations"),
    )
    return (
        volumes.join(codes, "pollutant_code", "left")
        .selectExpr(
            "pollutant_code",
            "lower(coalesce(pollutant_name, pollutant_code)) AS pollutant_name",
            "readings",
            "stations",
            "pollutant_name IS NOT NULL AS in_code_book",
        )
        .selectExpr(
            "*",
            f"{readings.IS_WHITELISTED} AS whitelisted",
            f"pollutant_name = 'o3' AND pollutant_code <> '{OZONE_CODE}' AS unexpected_o3",
        )
    )


def build_file_sketches(wide_df: DataFrame) -> DataFrame:
    """Count valid cells and build HyperLogLog sketches of hours and stations per file and code."""
    hashed_days = readings.parse_day_rows(wide_df).selectExpr(
        "source_file",
        "pollutant_code",
        "xxhash64(station_id) AS station",
        "xxhash64(station_id, date) AS day",
        "hourly",
    )
    return (
        explode_hours(hashed_days)
        .groupBy("source_file", "pollutant_code")
        .agg(
            F.expr("count(*) AS passing_cells"),
            F.expr(f"hll_sketch_agg(xxhash64(day, hour), {SKETCH_PRECISION}) AS hours"),
            F.expr(f"hll_sketch_agg(station, {SKETCH_PRECISION}) AS stations"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct hours and stations per file and overall by merging the sketches."""
    levels_expr = "stack(2, 'file', source_file, 'all', '') AS (level, scope)"
    return (
        sketches.selectExpr("*", levels_expr)
        .groupBy("level", F.col("scope").alias("source_file"), "pollutant_code")
        .agg(
            F.expr("sum(passing_cells) AS passing_cells"),
            F.expr("hll_sketch_estimate(hll_union_agg(hours)) AS distinct_hours"),
            F.expr("hll_sketch_estimate(hll_union_agg(stations)) AS distinct_stations"),
        )
    )
