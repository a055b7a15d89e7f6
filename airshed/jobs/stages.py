"""Stages of the exposure pipeline. Each publishes one table with its metrics and check results.

Stages never modify their inputs: every version of an input stays published under its own name
for lineage. The hourly and daily school tables are partitioned by month, and the weekly table
by pollutant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from airshed.functions.text import identifier
from airshed.jobs.workspace import (
    StagedTable,
    Workspace,
    format_metrics,
    format_check_results,
)
from airshed.operators.balance import broadcast_if_small, repartition_if_small
from airshed.operators.dedup import count_duplicates
from airshed.operators.hourly import merge_duplicate_days, value_count
from airshed.plans import exposure, quality, readings, schools, stations
from airshed.plans.places import POINT_RULES, tag_crs
from airshed.rules import (
    DEFAULT_MUNICIPALITY,
    KEY_POLLUTANTS,
    MIN_COVERAGE_PCT,
    OZONE_CODE,
    LOW_SCHOOL_COUNT_THRESHOLD,
    VERIFIED_CODES,
)
from airshed.session import materialize, run_concurrently
from airshed.sources.inputs import require_columns
from airshed.sources.layouts import partition_by_column, partition_by_month_start
from airshed.sources.tables import csv_compression_options

MAX_UNMATCHED_IDS_SHOWN = 10
# A station's sequence of school ids repeats every day, so it compresses far better with plain
# encoding than as bit-packed dictionary indices.
PLAIN_ID_ENCODING_OPTIONS = {"parquet.enable.dictionary#school_id": "false"}
MISSING_KEY_POLLUTANTS_SQL = " + ".join(
    f"INT(count_if(pollutant_name = '{name}') = 0)" for name in KEY_POLLUTANTS
)


def publish_stations(out: Workspace, catalog_df: DataFrame) -> DataFrame:
    """Publish the catalog rows that have an id and valid coordinates; quarantine the rest."""
    name = "stations_clean"
    valid_df, rejected_df = stations.validate_stations(catalog_df)
    staged, quarantine = run_concurrently(
        out.spark,
        lambda: out.draft(name, tag_crs(valid_df), POINT_RULES),
        lambda: out.quarantine(name, rejected_df, stations.STATION_REJECT_RULES),
    )
    counts = {
        reason: quarantine.counts[reason] for reason in stations.STATION_REJECT_RULES
    }
    counts["input_rows"] = staged.counts["rows"] + quarantine.counts["rows"]
    return out.publish(staged, counts)


def quarantine_schools(
    out: Workspace, name: str, directory_df: DataFrame
) -> StagedTable:
    """Quarantine the directory rows that have no school id."""
    missing_id_df = directory_df.filter(identifier("codi_centre").isNull())
    return out.quarantine(
        name, missing_id_df.withColumn("reason", F.lit("no_school_id"))
    )


def publish_schools(
    out: Workspace, directory_df: DataFrame, municipality: str = DEFAULT_MUNICIPALITY
) -> DataFrame:
    """Publish one point per school in the municipality; quarantine rows without an id."""
    name = "schools_clean"
    municipality_count = F.count_if(schools.in_municipality(municipality)).alias(
        "municipality_rows"
    )
    stats, quarantine = run_concurrently(
        out.spark,
        schools.choose_coordinate_sources(
            directory_df, measures=[municipality_count]
        ).first,
        lambda: quarantine_schools(out, name, directory_df),
    )
    with_source_df = directory_df.withColumn("geo_source", F.lit(stats.geo_source))
    staged = out.draft(
        name, tag_crs(schools.locate_schools(with_source_df, municipality)), POINT_RULES
    )
    return out.publish(
        staged,
        {**stats.asDict(), "no_school_id": quarantine.counts["rows"]},
        {"enough_schools": int(staged.counts["rows"] <= LOW_SCHOOL_COUNT_THRESHOLD)},
    )


def publish_long_readings(out: Workspace, wide_df: DataFrame) -> DataFrame:
    """Publish the clean hourly readings; quarantine rows without a station, code or date."""
    name = "readings_long"
    parsed_df = readings.parse_day_rows(repartition_if_small(wide_df, ["row_id"]))
    merged_df = merge_duplicate_days(
        parsed_df, readings.DAY_KEY, F.sum(value_count()).alias("cells")
    )
    observation = Observation()
    rejected_df = readings.get_rejected_rows(
        wide_df.observe(observation, F.expr("count(*) AS input_rows"))
    )
    days_df, quarantine = run_concurrently(
        out.spark,
        lambda: materialize(merged_df.drop("origins"), "zstd"),
        lambda: out.quarantine(name, rejected_df, readings.ROW_REJECT_RULES),
    )
    rules = {"value_not_negative": "value >= 0", "flag_valid": "validity = 1"}
    period_metrics = {"first_epoch_s": "min(epoch_s)", "last_epoch_s": "max(epoch_s)"}
    # Each daily row holds each hour once, so unique daily keys imply unique hourly keys.
    stats_df = (
        days_df.groupBy(*readings.SERIES_KEY)
        .agg(
            F.expr("count(*) - size(collect_set(date)) repeats"),
            F.expr("sum(cells) cells"),
        )
        .selectExpr(
            "coalesce(sum(repeats), 0) AS repeats",
            "coalesce(sum(cells), 0) AS cells",
            "count(DISTINCT station_id) AS stations",
            "count(DISTINCT pollutant_code) AS codes",
        )
    )
    hourly_df = readings.to_long_format(days_df)
    staged, stats = run_concurrently(
        out.spark,
        lambda: out.draft(
            name, hourly_df, rules, period_metrics, layout=partition_by_month_start()
        ),
        stats_df.first,
    )
    counts = {
        **observation.get,
        **{reason: quarantine.counts[reason] for reason in readings.ROW_REJECT_RULES},
        "passing_cells": stats.cells,
        "duplicates_removed": stats.cells - staged.counts["rows"],
        "stations": stats.stations,
        "codes": stats.codes,
    }
    return out.publish(staged, counts, {"key_unique": stats.repeats})


def publish_named_readings(
    out: Workspace, long_df: DataFrame, codes: DataFrame
) -> DataFrame:
    """Publish the readings with pollutant names added, leaving the long table unchanged."""
    require_columns(long_df, readings.LONG_COLUMNS, "the long table")
    rules = {"name_present": "pollutant_name IS NOT NULL"}
    for code, name in VERIFIED_CODES.items():
        rules[f"code_{code}_is_{name}"] = (
            f"pollutant_code <> '{code}' OR pollutant_name = '{name}'"
        )
    named_df = readings.with_pollutant_names(long_df, codes)
    return out.publish(
        out.draft("readings_named", named_df, rules, layout=partition_by_month_start())
    )


def publish_supported_readings(out: Workspace, named: DataFrame) -> DataFrame:
    """Publish the readings of supported pollutants, leaving the named table unchanged."""
    require_columns(
        named, [*readings.LONG_COLUMNS, "pollutant_name"], "the named table"
    )
    rules = {
        "o3_only_code_9": f"pollutant_name <> 'o3' OR pollutant_code = '{OZONE_CODE}'",
        "names_whitelisted": readings.IS_WHITELISTED,
    }
    measures = {"absent_key_pollutants": MISSING_KEY_POLLUTANTS_SQL}
    supported_df = readings.filter_pollutants(named)
    staged, input_rows = run_concurrently(
        out.spark,
        lambda: out.draft(
            "readings_whitelisted",
            supported_df,
            rules,
            measures,
            layout=partition_by_month_start(),
        ),
        named.count,
    )
    return out.publish(
        staged,
        {"input_rows": input_rows, "removed_rows": input_rows - staged.counts["rows"]},
        {"key_pollutants_present": staged.counts["absent_key_pollutants"]},
    )


def publish_located_readings(
    out: Workspace, supported: DataFrame, stations_df: DataFrame
) -> DataFrame:
    """Publish the readings with station coordinates; quarantine those from unknown stations.

    In strict mode, an unknown station fails the job before anything is written.
    """
    name = "readings_with_coords"
    points_df = materialize(stations.deduplicate_stations(stations_df, "lon", "lat"))
    located_df = supported.join(broadcast_if_small(points_df), "station_id")
    unmatched_df = supported.join(
        broadcast_if_small(points_df), "station_id", "left_anti"
    )
    if out.strict:
        out.enforce(name, {"readings_have_station": unmatched_df.count()})
    staged, quarantine, station_count, duplicate_count = run_concurrently(
        out.spark,
        lambda: out.draft(
            name, tag_crs(located_df), POINT_RULES, layout=partition_by_month_start()
        ),
        lambda: out.quarantine(
            name, unmatched_df.withColumn("reason", F.lit("unknown_station"))
        ),
        points_df.count,
        lambda: count_duplicates(points_df, ["station_id"]),
    )
    unmatched_ids_df = (
        quarantine.rows.select("station_id").distinct().orderBy("station_id")
    )
    counts = {
        "input_rows": staged.counts["rows"] + quarantine.counts["rows"],
        "stations": station_count,
        "unmatched_ids": [
            row.station_id for row in unmatched_ids_df.take(MAX_UNMATCHED_IDS_SHOWN)
        ],
    }
    violations = {
        "station_unique": duplicate_count,
        "readings_have_station": quarantine.counts["rows"],
    }
    return out.publish(staged, counts, violations)


def publish_station_daily(out: Workspace, supported: DataFrame) -> DataFrame:
    """Publish each station's daily mean and coverage."""
    return out.write("station_daily", readings.daily_means(supported))


def publish_school_map(
    out: Workspace, schools_df: DataFrame, stations_df: DataFrame
) -> DataFrame:
    """Publish each school's nearest station and its distance."""
    school_columns = ["school_id", "lon", "lat"]
    require_columns(schools_df, school_columns, "the school table")
    require_columns(
        stations_df, ["station_id", "row_id", "lon", "lat"], "the station table"
    )
    school_points_df, station_points_df = run_concurrently(
        out.spark,
        lambda: materialize(schools_df.select(school_columns)),
        lambda: materialize(stations.station_points(stations_df)),
    )
    mapping_df = exposure.assign_nearest_station(
        repartition_if_small(school_points_df), station_points_df
    )
    staged, school_count = run_concurrently(
        out.spark,
        lambda: out.draft(
            "school_station_map",
            tag_crs(
                mapping_df.select("school_id", "station_id", "distance_m", "lon", "lat")
            ),
            {"schools_mapped": "station_id IS NOT NULL", **POINT_RULES},
        ),
        school_points_df.count,
    )
    stats = staged.rows.selectExpr(
        "count(DISTINCT school_id) AS schools",
        "count(station_id) AS schools_mapped",
        "count(DISTINCT station_id) AS stations_used",
    ).first()
    duplicate_or_missing_count = (
        max(staged.counts["rows"], school_count) - stats.schools
    )
    return out.publish(
        staged, stats.asDict(), {"each_school_once": duplicate_or_missing_count}
    )


def _compute_exposure_counts(
    daily: DataFrame,
    single_station_df: DataFrame,
    multi_station_df: DataFrame | None,
    min_coverage_pct: float,
) -> dict:
    """Compute daily exposure counts without scanning that table, per station where possible."""
    has_coverage = F.expr(
        f"bool_or({exposure.meets_min_coverage(min_coverage_pct)}) AS kept"
    )
    series_df = daily.groupBy("station_id", "pollutant_name").agg(
        F.expr("count(*) AS days"), has_coverage
    )
    series_df = exposure.with_school_weights(series_df, single_station_df).withColumn(
        "school_id", F.lit("")
    )
    if multi_station_df is not None:
        pooled_df = exposure.pool_station_days(daily, multi_station_df, 0).selectExpr(
            "*", "value_agg AS value_mean"
        )
        school_series_df = pooled_df.groupBy("school_id", "pollutant_name").agg(
            F.expr("count(*) AS days"), has_coverage
        )
        series_df = series_df.unionByName(
            school_series_df.withColumn("schools", F.lit(1)), allowMissingColumns=True
        )
    row_number_sql = (
        "row_number() OVER (PARTITION BY station_id, school_id ORDER BY kept DESC)"
    )
    stats_df = series_df.withColumn("nth", F.expr(row_number_sql)).selectExpr(
        "coalesce(sum(days * schools), 0) AS rows_before_filter",
        "coalesce(sum(IF(kept AND nth = 1, schools, 0)), 0) AS schools",
        "count(DISTINCT IF(kept, pollutant_name, NULL)) AS pollutants",
    )
    return stats_df.first().asDict()


def publish_daily_exposure(
    out: Workspace,
    daily: DataFrame,
    school_map_df: DataFrame,
    min_coverage_pct: float = MIN_COVERAGE_PCT,
) -> DataFrame:
    """Publish daily school exposure with enough coverage, as Parquet for later stages and as CSV.

    A school mapped to multiple stations gets their pooled daily values, which fail a check.
    """
    name = "school_exposure_daily"
    require_columns(daily, readings.DAILY_COLUMNS, "the daily table")
    require_columns(school_map_df, ["school_id", "station_id"], "the school map")
    single_station_df, multi_station_df = exposure.split_by_station_count(school_map_df)
    exposure_df = exposure.expand_to_schools(
        exposure.filter_by_coverage(daily, min_coverage_pct), single_station_df
    )
    if multi_station_df is not None:
        exposure_df = exposure_df.unionByName(
            exposure.pool_station_days(daily, multi_station_df, min_coverage_pct)
        )
    rules = quality.exposure_rules(min_coverage_pct)
    period_metrics = {
        "first_date": "STRING(min(date))",
        "last_date": "STRING(max(date))",
    }
    staged, counts = run_concurrently(
        out.spark,
        lambda: out.draft(
            name,
            exposure_df,
            rules,
            period_metrics,
            layout=partition_by_month_start(),
            **PLAIN_ID_ENCODING_OPTIONS,
        ),
        lambda: _compute_exposure_counts(
            daily, single_station_df, multi_station_df, min_coverage_pct
        ),
    )
    # Publish the table last, because a resumed run treats it as the stage's completion marker.
    out.enforce(name, staged.violations)
    compression = csv_compression_options(staged.counts["rows"])
    out.publish(out.draft(f"exports/{name}", staged.rows, format="csv", **compression))
    return out.publish(staged, counts)


def publish_clean_exposure(
    out: Workspace,
    exposure_df: DataFrame,
    bounds: DataFrame,
    min_coverage_pct: float = MIN_COVERAGE_PCT,
) -> DataFrame:
    """Publish the rows that pass QC and quarantine the rest, leaving the input table unchanged."""
    require_columns(exposure_df, exposure.EXPOSURE_COLUMNS, "the exposure table")
    return publish_by_flag(
        out, quality.with_qc_flag(exposure_df, bounds), min_coverage_pct
    )


def publish_by_flag(
    out: Workspace, flagged_df: DataFrame, min_coverage_pct: float = MIN_COVERAGE_PCT
) -> DataFrame:
    """Like ``publish_clean_exposure``, for rows that already carry their station's ``qc_flag``."""
    name = "school_exposure_qc"
    require_columns(
        flagged_df, [*exposure.EXPOSURE_COLUMNS, "qc_flag"], "the exposure table"
    )
    rules = quality.exposure_rules(min_coverage_pct)
    clean_df = flagged_df.filter(quality.IS_OK)
    staged, quarantine = run_concurrently(
        out.spark,
        lambda: out.draft(
            name,
            clean_df,
            rules,
            layout=partition_by_month_start(),
            **PLAIN_ID_ENCODING_OPTIONS,
        ),
        lambda: out.quarantine(name, flagged_df.filter(f"NOT {quality.IS_OK}")),
    )
    flagged_rows = quarantine.counts["rows"]
    counts = {
        "input_rows": staged.counts["rows"] + flagged_rows,
        "flagged_rows": flagged_rows,
    }
    return out.publish(staged, counts)


def publish_quality_report(
    out: Workspace,
    flagged_df: DataFrame,
    min_coverage_pct: float = MIN_COVERAGE_PCT,
    weight: str = "1",
) -> DataFrame:
    """Publish the counts, check results and statistics for QC-flagged daily exposure."""
    report_df, violations = quality.build_quality_report(
        flagged_df, min_coverage_pct, weight
    )
    return out.report(
        "qc_report",
        report_df,
        format_check_results(violations) + format_metrics(report_df.first()),
    )


def publish_weekly_exposure(
    out: Workspace,
    daily: DataFrame,
    school_map_df: DataFrame,
    bounds: DataFrame,
    min_coverage_pct: float = MIN_COVERAGE_PCT,
) -> DataFrame:
    """Publish each school's weekly means, computed from its station's daily values that pass QC."""
    weekly_df = exposure.weekly_means(
        exposure.usable_days(daily, bounds, min_coverage_pct)
    )
    weekly_df, (single_station_df, multi_station_df) = run_concurrently(
        out.spark,
        lambda: materialize(weekly_df),
        lambda: exposure.split_by_station_count(school_map_df),
    )
    exposure_df = exposure.expand_to_schools(weekly_df, single_station_df)
    if multi_station_df is not None:
        pooled_df = quality.filter_within_bounds(
            exposure.pool_station_days(daily, multi_station_df, min_coverage_pct),
            bounds,
        )
        exposure_df = exposure_df.unionByName(
            exposure.weekly_means(pooled_df, "school_id")
        )
    return out.write(
        "weekly_exposure", exposure_df, partition_by_column("pollutant_name")
    )
