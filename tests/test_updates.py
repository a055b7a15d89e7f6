"""Tests that jobs updating published tables are idempotent and safe to interrupt."""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from airshed.jobs import archive
from airshed.jobs.incremental import DAILY, HOURLY, ReadingStore
from airshed.plans import readings
from airshed.session import shared_folder
from tests.builders import (
    MONDAY,
    archive_row,
    input_frame,
    collect_sorted,
    wide_frame,
    wide_row,
)
from tests.comparison import assert_same_rows
from tests.faults import stopping_before

TUESDAY = MONDAY + timedelta(1)
FEBRUARY = date(2025, 2, 10)


def list_parquet_files(out) -> set[Path]:
    return set(Path(out.path).rglob("*.parquet"))


def list_written_partitions(out, files_before: set[Path]) -> list[tuple[str, str]]:
    """Return the table and partition of each data file that is not in ``files_before``."""
    new_paths = (
        file.relative_to(out.path).parts
        for file in list_parquet_files(out) - files_before
    )
    return sorted((path[0], path[2].removeprefix("table_part=")) for path in new_paths)


def test_late_file_updates_affected_days_and_interrupted_load_can_be_retried(
    spark, out, codes
):
    store = ReadingStore(out)
    initial_rows = [
        wide_row(values=[4, 4], row_id=5),
        wide_row(day=FEBRUARY, values=[9], row_id=6),
    ]
    store.load(wide_frame(spark, *initial_rows), codes)
    late_df = wide_frame(
        spark,
        wide_row(values=[None, 1, 7], row_id=2, source_file="late.csv"),
        wide_row(flags="N", source_file="void.csv"),
    )
    with stopping_before(DAILY):
        store.load_in_turn(late_df, codes)
    assert collect_sorted(store.loaded_files()) == [("air.csv",)]
    store.load_in_turn(late_df, codes)
    assert collect_sorted(store.loaded_files()) == [
        ("air.csv",),
        ("late.csv",),
        ("void.csv",),
    ]
    daily_rows = collect_sorted(store.daily(), "date", "valid_hours", "value_mean")
    assert daily_rows == [(MONDAY, 3, 4.0), (FEBRUARY, 1, 9.0)]


def test_late_row_rewrites_one_partition_and_duplicate_row_is_noop(spark, out, codes):
    rows = [
        wide_row(str(n), day=day, values=[1])
        for n in range(12)
        for day in (MONDAY, TUESDAY)
    ]
    ReadingStore(out, buckets=4).load(wide_frame(spark, *rows), codes)
    store = ReadingStore(out)
    files_before = list_parquet_files(out)
    temp_dirs_before = set(Path(shared_folder(spark), "airshed").iterdir())
    assert len(out.table(HOURLY).version().parts) == 8
    store.load(
        wide_frame(spark, *rows[:5], wide_row("3", values=[99], row_id=50)), codes
    )
    assert (
        list_written_partitions(out, files_before) == []
        and out.table(HOURLY).version().number == 1
    )
    store.load(wide_frame(spark, *rows, wide_row("3", values=[99, 5])), codes)
    (_, partition), *_ = written = list_written_partitions(out, files_before)
    assert written == [
        (HOURLY, partition),
        (DAILY, partition),
    ] and partition.startswith("2025-01-06_")
    assert collect_sorted(
        store.daily().filter("valid_hours > 1"), "station_id", "value_mean"
    ) == [("3", 3)]
    assert store.daily().count() == 24
    assert set(Path(shared_folder(spark), "airshed").iterdir()) == temp_dirs_before


def test_clean_in_place_recovers_from_interruption_and_keeps_original_backup(
    spark, out, bounds
):
    rows = [archive_row(value=value) for value in (1.0, 1.0, -1.0, -1.0, 500.0)]
    original_df = out.write(
        archive.ARCHIVE, input_frame(spark, "exposure_archive", rows)
    )
    with stopping_before(archive.ARCHIVE):
        archive.clean_in_place(out, bounds)
    assert out.read(archive.ARCHIVE).count() == 5
    for newly_flagged in (3, 0):
        flag_counts_df = archive.clean_in_place(out, bounds).groupBy("qc_flag").count()
        assert collect_sorted(flag_counts_df) == [
            ("above_max", 1),
            ("negative", 2),
            ("ok", 2),
        ]
        assert (
            out.table(archive.ARCHIVE).notes()["counts"]["flagged_rows"]
            == newly_flagged
        )
    assert_same_rows(out.read(f"backups/{archive.ARCHIVE}"), original_df)


def test_invalid_archive_does_not_overwrite_published_version(spark, out):
    valid_df = input_frame(spark, "exposure_archive", [archive_row()])
    assert archive.validate_and_publish(out, valid_df).filter("NOT passed").isEmpty()
    report_df = archive.validate_and_publish(out, valid_df.union(valid_df))
    assert collect_sorted(report_df.filter("NOT passed"), "check_name") == [
        ("key_unique",)
    ]
    assert out.read(archive.ARCHIVE).count() == 1


def test_archive_without_parseable_dates_fails_check(spark, out, bounds):
    df = input_frame(spark, "exposure_archive", [archive_row()])
    archive.publish_archive_weekly_means(
        out, df.withColumn("date_text", F.lit("4/1/2021")), bounds
    )
    assert out.table("archive_weekly_exposure").notes()["violations"] == {
        "some_date_parses": 1
    }
