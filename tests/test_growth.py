"""Scalability tests: jobs avoid unnecessary broadcasts, sorts and shuffles of large tables."""

from __future__ import annotations

from datetime import date, datetime
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from airshed.jobs import exchange, stages
from airshed.jobs.incremental import HOURLY, LOADED_FILES, ReadingStore
from airshed.jobs.workspace import Workspace
from airshed.models.siting import relocate_stations
from airshed.operators.balance import estimate_size_bytes
from airshed.operators.hourly import merge_duplicate_days
from airshed.operators.nearest import knn_join
from airshed.plans import alternatives, exposure, readings
from airshed.queries import get_query_registry
from airshed.reports.feed import audit_cells
from airshed.rules import TIME_ZONE
from airshed.session import MAX_OPEN_FILES_SETTING, materialize
from airshed.sources.layouts import partition_by_month_start
from tests.builders import (
    collect_sorted,
    station_row,
    wide_frame,
    wide_row,
    write_inputs,
)
from tests.effort import effort


def make_station_line(spark, count: int):
    """Build a line of stations 100 metres apart, running east from station 0."""
    return spark.range(count).selectExpr(
        "STRING(id) station_id", "id * 100D x_m", "0D y_m"
    )


def make_school_cluster(spark, count: int):
    """Build a cluster of schools just west of station 0."""
    return spark.range(count).selectExpr(
        "STRING(id) school_id", "-id / 100 x_m", "0D y_m", "'0' station_id"
    )


def make_station_days(sites, num_days: int):
    """Build full-coverage daily NO2 rows, indexed by ``day``, with the station ID as the value."""
    return sites.selectExpr(
        "station_id", f"explode(sequence(0, {num_days - 1})) AS day"
    ).selectExpr(
        *("*", "'no2' pollutant_name", "date_add(DATE '2024-12-20', day) date"),
        *(
            "DOUBLE(station_id) value_agg",
            "DOUBLE(station_id) value_mean",
            "24L valid_hours",
        ),
    )


def make_incompressible_days(spark, num_stations: int):
    """Build one daily row per station, with incompressible hourly values."""
    return spark.range(num_stations).selectExpr(
        *(
            "STRING(id) station_id",
            "'8' pollutant_code",
            "DATE '2025-01-06' date",
            "9L row_id",
        ),
        "transform(sequence(0, 23), hour -> abs(xxhash64(id, hour)) / 1e17) AS hourly",
    )


def make_scattered_points(spark, count: int, id_col: str):
    """Materialize points scattered over a 10 km by 10 km square, with IDs in ``id_col``."""
    coord_exprs = (
        f"pmod(xxhash64(id, '{id_col}{axis}'), 1e9) / 1e5 AS {axis}_m" for axis in "xy"
    )
    return materialize(
        spark.range(count).selectExpr(f"STRING(id) AS {id_col}", *coord_exprs)
    )


def make_shuffled_days_and_school_map(spark):
    """Materialize 10 days of unordered rows for 400 stations, and a mapping of 25 schools to each."""
    daily_df = make_station_days(make_station_line(spark, 400), 10).drop(
        "x_m", "y_m", "day"
    )
    unordered_df = daily_df.coalesce(1).sortWithinPartitions(
        F.xxhash64("station_id", "date")
    )
    school_map = spark.range(10_000).selectExpr(
        "STRING(id) school_id", "STRING(id % 400) station_id"
    )
    return materialize(unordered_df), materialize(school_map)


def test_audit_cells_avoids_broadcast(spark, capsys):
    wide_df = wide_frame(spark, wide_row(values=[1]), wide_row(values=[2, 3]))
    audit_df = audit_cells(materialize(wide_df))
    audit_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    outcomes = collect_sorted(audit_df.filter("value IS NOT NULL"), "value", "fate")
    assert outcomes == [(1, "kept"), (2, "duplicate"), (3, "kept")]


def test_month_partitioned_write_avoids_sort_with_default_config(spark, out):
    session = spark.newSession()
    session.conf.unset(MAX_OPEN_FILES_SETTING)
    df = session.range(9000).selectExpr(
        "date_add(DATE '2024-01-01', INT(id % 700)) AS date"
    )
    with effort(session) as metrics:
        written_df = Workspace(session, out.path).write(
            "t", df, partition_by_month_start()
        )
    assert metrics.memory == 0
    assert written_df.count() == 9000 and len(out.table("t").version().parts) == 23


def test_shared_fallback_station_is_evaluated_once_for_all_schools(spark):
    sites = make_station_line(spark, 6)
    first_usable_expr = "IF(day = 49, 5, day % 4)"
    daily_df = materialize(
        make_station_days(sites, 50).filter(f"INT(station_id) >= {first_usable_expr}")
    )
    with effort(spark) as metrics:
        filled_df = alternatives.exposure_with_fallback(
            daily_df, make_school_cluster(spark, 100), sites
        )
    assert metrics.written_rows <= 6 * 50
    assert collect_sorted(
        filled_df.groupBy("station_id", "value_agg", "is_fallback").count()
    ) == [
        ("0", 0, False, 1300),
        *((str(n), n, True, 1200) for n in (1, 2, 3)),
        ("5", 5, True, 100),
    ]


def test_knn_join_does_not_shuffle_block_candidate_lists(spark):
    def make_points(count: int, id_col: str):
        coord_exprs = (
            f"pmod(xxhash64(id, '{id_col}{axis}'), 1e9) / 1e5 AS {axis}_m"
            for axis in "xy"
        )
        return materialize(
            spark.range(count).selectExpr(f"id AS {id_col}", *coord_exprs)
        )

    points = make_points(4000, "point")
    sites = make_points(20_000, "site")
    with effort(spark) as metrics:
        assert (
            knn_join(points, sites, "point", "site").filter("site IS NOT NULL").count()
            == 4000
        )
    assert metrics.shuffled_bytes < 4000 * 600


def test_splitting_input_by_source_file_does_not_shuffle_rows(
    spark, out, codes, monkeypatch
):
    file_names = [None, "", "a/1.csv", "b.csv"]
    batches = []
    wide_df = wide_frame(
        spark, *(wide_row(source_file=name) for name in file_names * 50)
    ).coalesce(1)
    monkeypatch.setattr("airshed.operators.balance.SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(
        ReadingStore,
        "_load",
        lambda _store, df, _: batches.append(collect_sorted(df, "source_file")),
    )
    out.write(LOADED_FILES, wide_df.select("source_file").limit(0))
    with effort(spark) as metrics:
        ReadingStore(out).load_in_turn(wide_df, codes)
    assert metrics.shuffled_rows < 50
    assert batches == [[(name,)] * 50 for name in file_names]


def test_merging_late_row_shuffles_its_partition_once(spark, out):
    daily_df = spark.range(3000).selectExpr(
        *(
            "STRING(id) station_id",
            "'8' pollutant_code",
            "DATE '2025-01-06' date",
            "9L row_id",
        ),
        "transform(sequence(0, 23), hour -> abs(xxhash64(id, hour)) / 1e17) AS hourly",
    )
    store = ReadingStore(out, buckets=1)
    store.merge(daily_df)
    with effort(spark) as metrics:
        assert store.merge(daily_df.filter("station_id = '5'").replace(9, 1, "row_id"))
    assert metrics.all_shuffled_bytes < 2 * metrics.shuffled_bytes
    assert collect_sorted(store.readings().groupBy("row_id").count()) == [
        (1, 24),
        (9, 2999 * 24),
    ]


def test_radius_pooling_shuffles_station_days_not_school_days(spark, monkeypatch):
    monkeypatch.setattr("airshed.operators.blending.POINTS_PER_RUN", 20)
    sites = make_station_line(spark, 40)
    schools = sites.withColumnRenamed("station_id", "school_id")
    daily_df = make_station_days(sites, 30)
    with effort(spark) as metrics:
        pooled_df = alternatives.exposure_within_radius(
            materialize(daily_df), schools, sites
        )
        actual = collect_sorted(
            pooled_df, "school_id", "value_agg", "valid_hours", "station_count"
        )
    assert metrics.shuffled_rows < 2 * 40 * 30
    nearby_stations = {str(n): range(max(n - 5, 0), min(n + 6, 40)) for n in range(40)}
    expected_per_day = [
        (n, sum(ids) / len(ids), 24 * len(ids), len(ids))
        for n, ids in nearby_stations.items()
    ]
    assert actual == sorted(expected_per_day * 30)


def test_large_readings_export_is_compressed_and_preserves_timestamps(
    spark, out, monkeypatch
):
    monkeypatch.setattr("airshed.sources.tables.MAX_PLAIN_CSV_ROWS", 100)
    dst_transitions = [
        date(2024, 10, 27),
        date(2025, 3, 30),
        date(1974, 4, 13),
        date(1974, 10, 6),
    ]
    dates = [*dst_transitions, date(2025, 1, 6), date(2025, 7, 1), date(24, 5, 1)]
    daily_df = readings.clean_days(
        wide_frame(spark, *(wide_row(day=day) for day in dates))
    )
    exported_df = exchange.export_readings(
        out, daily_df.selectExpr("*", "'no2' AS pollutant_name")
    )
    assert all(file.endswith(".csv.gz") for file in exported_df.inputFiles())
    zone = ZoneInfo(TIME_ZONE)
    hours = (
        datetime(*day.timetuple()[:3], n, tzinfo=zone)
        for day in dates
        for n in range(24)
    )
    timestamps = sorted(int(hour.timestamp()) for hour in hours)
    expected = [(ts, str(datetime.fromtimestamp(ts, zone))) for ts in timestamps]
    assert collect_sorted(exported_df, "epoch_s", "datetime") == expected


def test_inverse_distance_weighting_shuffles_each_station_day_once(spark):
    sites = make_station_line(spark, 40)
    schools = sites.selectExpr("station_id AS school_id", "x_m + 20 AS x_m", "y_m")
    daily_df = materialize(
        make_station_days(sites, 90).filter("day % 3 = INT(station_id) % 3 OR day = 0")
    )
    with effort(spark) as metrics:
        interpolated_df = alternatives.exposure_by_inverse_distance(
            daily_df, schools, sites
        )
        actual = collect_sorted(
            interpolated_df, "school_id", "date", "value_agg", "station_count"
        )
    assert metrics.shuffled_rows <= daily_df.count() and len(actual) == 40 * 90
    weighted_mean = (1 / 80**2 + 2 / 180**2) / (1 / 20**2 + 1 / 80**2 + 1 / 180**2)
    assert [row[2:] for row in actual[:3]] == [
        (pytest.approx(weighted_mean), 3),
        (1, 1),
        (2, 1),
    ]


def test_published_table_is_smaller_than_default_write(spark, out):
    df = spark.range(0, 100_000, 1, 1).selectExpr(
        "STRING(abs(xxhash64(id))) AS school_id"
    )
    written_df = out.write("t", df)
    assert estimate_size_bytes(written_df) < 0.7 * estimate_size_bytes(materialize(df))
    assert written_df.count() == 100_000 and written_df.exceptAll(df).isEmpty()


@pytest.mark.parametrize("count", [3000, 12_000])
def test_merge_partition_size_stays_bounded_as_input_grows(spark, monkeypatch, count):
    monkeypatch.setattr("airshed.operators.balance.MAX_GROUPED_BYTES", 100_000)
    merged_df = merge_duplicate_days(
        materialize(make_incompressible_days(spark, count)), readings.DAY_KEY
    )
    partition_sizes = [
        size
        for (size,) in collect_sorted(
            merged_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]
    assert sum(partition_sizes) == count and max(partition_sizes) < 700


def test_each_school_is_shuffled_once_for_all_pollutants(spark):
    sites = make_scattered_points(spark, 1100, "station_id")
    pollutants = ["no2", "o3"]
    daily_df = sites.select(
        "station_id", F.explode(F.lit(pollutants)).alias("pollutant_name")
    )
    schools = make_scattered_points(spark, 5000, "school_id").withColumn(
        "station_id", F.lit("0")
    )
    with effort(spark) as metrics:
        school_map = materialize(
            alternatives.nearest_measuring(daily_df, schools, sites, pollutants)
        )
    assert metrics.shuffled_rows <= 5000
    assert collect_sorted(school_map.groupBy("pollutant_name").count()) == [
        ("no2", 5000),
        ("o3", 5000),
    ]


@pytest.mark.parametrize("stations", [50, 1100])
def test_station_relocation_step_shuffles_each_school_once(spark, stations):
    sites = make_scattered_points(spark, stations, "station_id")
    schools = make_scattered_points(spark, 40_000, "school_id")
    with effort(spark) as metrics:
        relocated_df = relocate_stations(sites, schools, steps=1)
    assert metrics.shuffled_rows <= 40_000 and metrics.all_shuffled_bytes < 40_000 * 50
    assert collect_sorted(relocated_df.selectExpr("count(*)", "sum(schools)")) == [
        (stations, 40_000)
    ]


@pytest.mark.parametrize("small_bytes", [1 << 30, 0], ids=["broadcast", "sharded"])
def test_expand_to_schools_sorts_by_station_within_partitions(
    spark, monkeypatch, small_bytes
):
    monkeypatch.setattr("airshed.operators.balance.SMALL_INPUT_BYTES", small_bytes)
    expanded_df = exposure.expand_to_schools(
        *make_shuffled_days_and_school_map(spark), "station_id"
    )
    actual = expanded_df.select(F.spark_partition_id(), "station_id").collect()
    assert len(actual) == 100_000 and all(a <= b for a, b in zip(actual, actual[1:]))


def test_late_rows_above_broadcast_limit_do_not_shuffle_unchanged_rows(
    spark, out, monkeypatch
):
    monkeypatch.setattr("airshed.sources.layouts.MAX_COMPACTED_BYTES", 0)
    monkeypatch.setattr("airshed.sources.tables.MAX_BROADCAST_KEYS", 1)
    daily_df = make_incompressible_days(spark, 3000).withColumn(
        "date", F.expr("date + INT(station_id) % 2")
    )
    late_df = daily_df.filter("station_id IN ('5', '6')").replace(9, 1, "row_id")
    store = ReadingStore(out, buckets=1)
    store.merge(daily_df)
    with effort(spark) as metrics:
        changed_partitions = store.merge(
            late_df.union(late_df.withColumn("date", F.expr("DATE '2025-01-09'")))
        )
    assert metrics.all_shuffled_bytes < 3000 * 50
    assert changed_partitions == ["2025-01-06_0", "2025-01-07_0", "2025-01-09_0"]
    assert store.merge(daily_df) == [] and out.table(HOURLY).version().number == 2
    assert collect_sorted(store.readings().groupBy("row_id").count()) == [
        (1, 4 * 24),
        (9, 2998 * 24),
    ]


@pytest.fixture
def months_per_file(spark, tmp_path, monkeypatch):
    """Return a helper that queries a year of readings and gets the max months per stage input file.

    A task that writes more month partitions than its open-file limit must sort its hourly rows.
    """
    wide_rows = [wide_row(day=date(2024, month, 5)) for month in range(1, 13)]
    data_dir = write_inputs(
        tmp_path, air_readings_wide=wide_rows, station_catalog=[station_row()]
    )

    def get_max_months_per_file(query: str, stage: str) -> int:
        publish, input_files = getattr(stages, stage), []

        def record_inputs_and_publish(out, df, *args):
            input_files.extend(df.inputFiles())
            return publish(out, df, *args)

        monkeypatch.setattr(stages, stage, record_inputs_and_publish)
        assert get_query_registry()[query](spark, data_dir).count() == 12 * 24
        grouped_by_file = spark.read.parquet(*input_files).groupBy(F.input_file_name())
        return max(
            collect_sorted(
                grouped_by_file.agg(F.expr("count(DISTINCT month(date)) n")), "n"
            )
        )[0]

    return get_max_months_per_file


def test_located_readings_stage_reads_single_month_files(months_per_file):
    assert months_per_file("readings_with_coords", "publish_located_readings") == 1


def test_named_readings_stage_reads_single_month_files(months_per_file):
    assert months_per_file("readings_named", "publish_named_readings") == 1


def test_supported_readings_stage_reads_single_month_files(months_per_file):
    assert months_per_file("readings_whitelisted", "publish_supported_readings") == 1


def test_clean_exposure_for_large_network_uses_under_one_byte_per_row(
    spark, out, no_broadcast
):
    daily_df, school_map = make_shuffled_days_and_school_map(spark)
    covered_df = exposure.filter_by_coverage(
        daily_df.withColumn("coverage_pct", F.lit(100.0))
    )
    flagged_df = exposure.expand_to_schools(
        covered_df.withColumn("qc_flag", F.lit("ok")), school_map
    )
    clean_df = stages.publish_by_flag(out, flagged_df)
    assert clean_df.count() == 100_000 and estimate_size_bytes(clean_df) < 100_000
