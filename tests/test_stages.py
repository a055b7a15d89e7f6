"""Tests for each stage's published output, row counts, quality checks and quarantined rows."""

from __future__ import annotations

import gzip
import re
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest

from airshed.jobs import stages
from airshed.jobs.workspace import ChecksFailedError
from airshed.plans import readings
from airshed.plans.quality import with_qc_flag
from airshed.plans.stations import validate_stations
from airshed.session import create_literal_df
from airshed.sources.inputs import InputError
from tests.builders import (
    MONDAY,
    input_frame,
    collect_sorted,
    school_row,
    station_row,
    wide_frame,
    wide_row,
)


def counts(out, table):
    return out.table(table).notes()["counts"]


def get_failed_checks(out, table):
    return {
        check: count
        for check, count in out.table(table).notes()["violations"].items()
        if count
    }


def make_long_readings(spark, *rows):
    return readings.to_long_format(readings.clean_days(wide_frame(spark, *rows)))


def make_weekly_frame(spark, *rows):
    schema = (
        "school_id string, pollutant_name string, year_week string, value_week double"
    )
    return create_literal_df(spark, rows, schema).selectExpr("*", "24L AS w_sum")


def test_stations_are_published_or_quarantined_with_reason(spark, out):
    rows = [
        (" 07", "2,5", 41),
        ("", 2, 41),
        ("2", "1f", 41),
        ("3", 180.5, 41),
        ("4", -180, 90),
    ]
    catalog_df = input_frame(
        spark, "station_catalog", [station_row(*row) for row in rows]
    )
    stations_df = stages.publish_stations(out, catalog_df)
    assert collect_sorted(stations_df, "station_id", "lon") == [
        ("07", 2.5),
        ("4", -180.0),
    ]
    assert set(catalog_df.columns) < set(stations_df.columns)
    assert stations_df.schema["lon"].metadata == {"crs": "EPSG:4326"}
    reasons = ["no_station_id", "unreadable_coordinates", "out_of_range"]
    quarantine_df = out.read("quarantine/stations_clean")
    assert collect_sorted(quarantine_df, "row_id", "reason") == list(
        enumerate(reasons, start=2)
    )
    assert counts(out, "stations_clean") == {
        "rows": 2,
        "input_rows": 5,
        **dict.fromkeys(reasons, 1),
    }


@pytest.mark.parametrize(
    ("metric", "direct", "swapped", "source", "lon"),
    [
        (10_001, 0, 0, "utm_25831", 3.0),
        (10_000, 0, 0, "geo_direct", 2.0),
        (0, 2, 2, "geo_direct", 2.0),
        (0, 2, 3, "geo_swapped", 1.0),
    ],
)
def test_school_directory_uses_single_coordinate_source(
    spark, out, metric, direct, swapped, source, lon
):
    rows = (
        [school_row("01", 2, 41, utm_x="500000,0", utm_y="4580000")] * metric
        + [school_row("01", 2, 41)] * direct
        + [school_row("01", 41, 1)] * swapped
    )
    schools_df = stages.publish_schools(
        out, input_frame(spark, "school_directory", rows)
    )
    assert collect_sorted(schools_df, "geo_source", "lon") == [
        (source, pytest.approx(lon))
    ]


def test_schools_are_filtered_by_municipality(spark, out):
    rows = [
        school_row(school_id, nom_municipi=" GIRONA") for school_id in ("1", " 1", " ")
    ]
    rows.append(school_row())
    schools_df = stages.publish_schools(
        out, input_frame(spark, "school_directory", rows), "Girona"
    )
    assert collect_sorted(schools_df, "school_id", "row_id") == [("1", 1)]
    assert collect_sorted(out.read("quarantine/schools_clean"), "row_id") == [(3,)]
    assert (
        counts(out, "schools_clean").items()
        >= {"input_rows": 4, "municipality_rows": 3}.items()
    )
    assert get_failed_checks(out, "schools_clean") == {"enough_schools": 1}


def test_deduplication_keeps_first_valid_reading_per_hour(spark, out):
    wide_df = wide_frame(
        spark,
        wide_row(values=[1, -1, "2,5", 4], flags=["V", "V", "V", "N"]),
        wide_row(" 1", "8.0", values=[5, 6, 7, 8]),
        wide_row(station=" "),
        wide_row(day=(2025, 2, 30)),
    )
    published_df = stages.publish_long_readings(out, wide_df)
    assert collect_sorted(published_df, "hour", "value") == [
        (0, 1.0),
        (1, 6.0),
        (2, 7.0),
        (3, 8.0),
    ]
    quarantine_df = out.read("quarantine/readings_long")
    assert collect_sorted(quarantine_df, "row_id", "reason") == [
        (3, "no_key"),
        (4, "bad_date"),
    ]
    expected_counts = {
        "input_rows": 4,
        "passing_cells": 5,
        "duplicates_removed": 1,
        "stations": 1,
        "codes": 1,
    }
    assert counts(out, "readings_long").items() >= expected_counts.items()
    assert not get_failed_checks(out, "readings_long")


def test_extreme_dates_are_stored(spark, out):
    days = [date(1, 1, 1), date(24, 5, 1), date(1582, 10, 10), date(9999, 12, 31)]
    wide_df = wide_frame(spark, *(wide_row(day=day) for day in days))
    published_df = stages.publish_long_readings(out, wide_df)
    assert collect_sorted(published_df.groupBy("date").count()) == [
        (day, 24) for day in days
    ]


def test_pollutant_naming_is_idempotent_and_detects_wrong_code_mapping(
    spark, out, codes
):
    long_df = make_long_readings(
        spark, *(wide_row(code=code, values=[1]) for code in ("8", "08", "NO2"))
    )
    named_df = stages.publish_named_readings(out, long_df, codes)
    assert collect_sorted(named_df, "pollutant_name") == [("08",), ("NO2",), ("no2",)]
    assert collect_sorted(
        stages.publish_named_readings(out, named_df, codes)
    ) == collect_sorted(named_df)
    stages.publish_named_readings(out, long_df, codes.replace("no2", "nox"))
    assert get_failed_checks(out, "readings_named") == {"code_8_is_no2": 1}
    with pytest.raises(InputError, match="lacks the columns value"):
        stages.publish_named_readings(out, long_df.drop("value"), codes)


def test_stage_rerun_preserves_its_stored_input(spark, out, codes):
    original_df = out.write(
        "readings_long", make_long_readings(spark, wide_row(), wide_row(code="22"))
    )
    for _ in range(2):
        stages.publish_supported_readings(
            out, stages.publish_named_readings(out, original_df, codes)
        )
    assert out.read("readings_long").inputFiles() == original_df.inputFiles()
    named_table = out.table("readings_named")
    assert named_table.read(named_table.version(1)).count() == 48
    assert out.read("readings_whitelisted").count() == 24


def test_mislabelled_ozone_and_missing_key_pollutants_are_reported(spark, out, codes):
    long_df = make_long_readings(
        spark, *(wide_row(code=code, values=[1]) for code in ("O3", "22", "8"))
    )
    supported_df = stages.publish_supported_readings(
        out, readings.with_pollutant_names(long_df, codes)
    )
    assert collect_sorted(supported_df, "pollutant_name") == [("no2",), ("o3",)]
    assert counts(out, "readings_whitelisted")["removed_rows"] == 1
    assert get_failed_checks(out, "readings_whitelisted") == {
        "o3_only_code_9": 1,
        "key_pollutants_present": 1,
    }


def test_unknown_stations_are_quarantined_or_fail_strict_run(spark, out):
    long_df = make_long_readings(
        spark, *(wide_row(f"{n:02d}", values=[1]) for n in range(13))
    )
    stations_df, _ = validate_stations(
        input_frame(spark, "station_catalog", [station_row("00")] * 3)
    )
    with pytest.raises(ChecksFailedError, match="readings_have_station"):
        stages.publish_located_readings(replace(out, strict=True), long_df, stations_df)
    assert not Path(out.path).exists()
    assert stages.publish_located_readings(out, long_df, stations_df).count() == 1
    assert get_failed_checks(out, "readings_with_coords") == {
        "readings_have_station": 12
    }
    assert counts(out, "readings_with_coords")["unmatched_ids"] == [
        f"{n:02d}" for n in range(1, 11)
    ]


def test_readings_without_names_are_averaged_by_code(spark, out):
    daily_df = stages.publish_station_daily(
        out, make_long_readings(spark, wide_row(values=[1, 2, 6]))
    )
    assert collect_sorted(daily_df) == [("1", "8", MONDAY, 3, 3.0, 12.5)]


def test_daily_exposure_requires_eighteen_valid_hours(spark, out, codes):
    rows = [
        wide_row(values=[4] * 18),
        wide_row(day=MONDAY + timedelta(1), values=[4] * 17),
    ]
    daily_df = readings.supported_daily_means(make_long_readings(spark, *rows), codes)
    mappings = [("01", "1"), ("02", "1"), ("03", "2"), ("04", None)]
    school_map_df = create_literal_df(
        spark, mappings, "school_id string, station_id string"
    )
    stages.publish_daily_exposure(out, daily_df, school_map_df)
    lines = {
        line
        for file in Path(out.path).rglob("*.csv")
        for line in file.read_text().split()
    }
    assert lines == {
        "school_id,pollutant_name,date,value_agg,valid_hours,coverage_pct,station_count,method",
        "01,no2,2025-01-06,4.0,18,75.0,1,A",
        "02,no2,2025-01-06,4.0,18,75.0,1,A",
    }
    expected_counts = {
        "rows": 2,
        "rows_before_filter": 4,
        "schools": 2,
        "pollutants": 1,
    }
    assert counts(out, "school_exposure_daily").items() >= expected_counts.items()


def test_large_daily_exposure_export_is_compressed(spark, out, codes, monkeypatch):
    monkeypatch.setattr("airshed.sources.tables.MAX_PLAIN_CSV_ROWS", 1)
    daily_df = readings.supported_daily_means(
        make_long_readings(spark, wide_row(values=4)), codes
    )
    school_map_df = create_literal_df(
        spark, [("01", "1"), ("02", "1")], "school_id string, station_id string"
    )
    published_df = stages.publish_daily_exposure(out, daily_df, school_map_df)
    files = Path(out.path, "exports/school_exposure_daily").glob("part-*")
    assert {
        line for file in files for line in gzip.decompress(file.read_bytes()).split()
    } == {
        b"school_id,pollutant_name,date,value_agg,valid_hours,coverage_pct,station_count,method",
        b"01,no2,2025-01-06,4.0,24,100.0,1,A",
        b"02,no2,2025-01-06,4.0,24,100.0,1,A",
    }
    assert collect_sorted(out.read("exports/school_exposure_daily")) == collect_sorted(
        published_df
    )


def test_school_mapped_to_two_stations_gets_one_pooled_row_or_fails_strict_run(
    spark, out, codes, bounds
):
    rows = [wide_row("1", values=10), wide_row("2", values=[40] * 12)]
    daily_df = readings.supported_daily_means(make_long_readings(spark, *rows), codes)
    mappings = [("01", "1"), ("01", "2"), ("02", "1"), ("02", "1")]
    school_map_df = create_literal_df(
        spark, mappings, "school_id string, station_id string"
    )
    with pytest.raises(ChecksFailedError, match="single_station"):
        stages.publish_daily_exposure(
            replace(out, strict=True), daily_df, school_map_df
        )
    assert not out.table("school_exposure_daily").exists()
    assert collect_sorted(
        stages.publish_daily_exposure(out, daily_df, school_map_df)
    ) == [
        ("01", "no2", MONDAY, 20.0, 36, 75.0, 2, "A"),
        ("02", "no2", MONDAY, 10.0, 24, 100.0, 1, "A"),
    ]
    assert get_failed_checks(out, "school_exposure_daily") == {"single_station": 1}
    expected_counts = {"rows_before_filter": 2, "schools": 2}
    assert counts(out, "school_exposure_daily").items() >= expected_counts.items()
    weekly_df = stages.publish_weekly_exposure(out, daily_df, school_map_df, bounds)
    assert collect_sorted(weekly_df, "value_week", "station_count") == [
        (10, 1),
        (20, 2),
    ]


def test_date_range_read_prunes_month_partitions(spark, out, capsys):
    stages.publish_long_readings(
        out, wide_frame(spark, wide_row(), wide_row(day=date(2025, 3, 3)))
    )
    week_df = out.table("readings_long").read_dates(MONDAY, MONDAY + timedelta(6))
    assert week_df.count() == 24
    week_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*table_part#\d+ <= 2025-01", capsys.readouterr().out
    )


def test_quality_report_statistics_cover_only_valid_rows(spark, out, bounds):
    values = [[value] for value in (1.0, 2.0, 3.0, 10.0, 400.5, -1.0)]
    df = create_literal_df(spark, values, "value_agg double").selectExpr(
        "*",
        "' NO2' pollutant_name",
        "100D coverage_pct",
        "IF(value_agg > 5, 2, 1) station_count",
    )
    report = stages.publish_quality_report(out, with_qc_flag(df, bounds)).first()
    assert tuple(report) == pytest.approx(
        (6, 2, 4, False, 4, 4.0824829, 1, 2.5, 7.9, 8.95, 10)
    )
    text = next(Path(out.path).rglob("*.txt")).read_text()
    assert (
        "PASS coverage_sufficient" in text
        and "FAIL single_station (1 violations)" in text
    )
