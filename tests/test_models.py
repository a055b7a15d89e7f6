"""Model tests: holdout accuracy, recovery of injected effects, and absence of target leakage."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed.models import day_shapes, drift, kriging, station_types, validity
from airshed.operators.nearest import knn_join
from airshed.plans.readings import RAW_FLAGS
from airshed.queries import models
from airshed.session import materialize, create_literal_df
from airshed.sources.inputs import read_input
from tests.builders import (
    MONDAY,
    collect_sorted,
    school_row,
    station_row,
    wide_frame,
    wide_row,
    write_inputs,
)
from tests.comparison import assert_same_rows

MARCH = date(2025, 3, 1)
SITES_SCHEMA = "station_id string, x_m double, y_m double"


def test_forecast_has_no_target_leakage_and_falls_back_to_previous_value(
    spark, tmp_path
):
    levels = np.random.default_rng(1).uniform(10, 60, 70)
    history = [
        wide_row(day=MARCH - timedelta(n), values=v)
        for n, v in enumerate(levels, start=1)
    ]

    def forecast(name, rows):
        input_dir = write_inputs(tmp_path / name, air_readings_wide=rows)
        return models.next_day_forecast(spark, input_dir).first()

    low = forecast("low", [*history, wide_row(day=MARCH, values=1)])
    high = forecast("high", [*history, wide_row(day=MARCH, values=300)])
    assert low.predicted == high.predicted != low.previous
    untrained = forecast("new", [history[0], wide_row(day=MARCH)])
    assert untrained.predicted == untrained.previous
    one_pair = forecast("one pair", [*history[:2], wide_row(day=MARCH)])
    assert one_pair.predicted != pytest.approx(one_pair.previous, abs=0.01)


def rank_based_auc(scores, is_invalid) -> float:
    n_invalid = is_invalid.sum()
    n_valid = (~is_invalid).sum()
    return (scores.rank()[is_invalid].sum() - n_invalid * (n_invalid + 1) / 2) / (
        n_invalid * n_valid
    )


def test_validity_model_scores_invalid_holdout_readings_higher(
    spark, plain, medium_dir
):
    scored_pdf = models.validity_flag_model(spark, medium_dir).toPandas()
    cells = (
        plain(medium_dir)
        .frame("delivered_cells")
        .query("origin == 'original' and has_key")
    )
    cells = cells[(cells.date >= MARCH) & cells.value.notna()]
    assert sorted(
        zip(scored_pdf.row_id, scored_pdf.hour, scored_pdf.value, scored_pdf.is_invalid)
    ) == sorted(zip(cells.row_id, cells.hour, cells.value, ~cells.is_valid))
    assert scored_pdf.score.between(0, 1).all()
    assert rank_based_auc(scored_pdf.score, scored_pdf.is_invalid) >= 0.8


def test_validity_model_is_robust_to_randomly_missing_flags(spark, odd_dir):
    scored = models.validity_flag_model(spark, odd_dir)
    wide_df = read_input(spark, odd_dir, "air_readings_wide")
    scored = scored.join(wide_df, "row_id").selectExpr(
        "score", "is_invalid", f"{RAW_FLAGS}[hour] flag"
    )
    scored = scored.toPandas()
    flagged = scored.dropna()
    assert rank_based_auc(flagged.score, flagged.is_invalid) >= 0.9
    # A missing flag counts as invalid but cannot be predicted from the value.
    assert rank_based_auc(scored.score, scored.is_invalid) >= 0.78


def test_validity_score_ignores_own_flag_and_reported_auc_is_exact(spark):
    values = [20, 21, 200, 22, 0, 20, -4, 1e308, 19]
    train_df = validity.assign_feature_bins(
        wide_frame(spark, wide_row(values=values, flags=list("VVNVNNVVV")))
    )
    model = materialize(validity.train(validity.count_by_bin(train_df)))
    scored_pdf = validity.score(train_df, model).toPandas()
    reflagged_df = validity.assign_feature_bins(
        wide_frame(spark, wide_row(values=values, flags="N"))
    )
    rescored = collect_sorted(validity.score(reflagged_df, model), "hour", "score")
    assert rescored == sorted(zip(scored_pdf.hour, scored_pdf.score))
    auc = validity.compute_roc_auc(validity.count_by_bin(train_df), model)
    assert auc == pytest.approx(rank_based_auc(scored_pdf.score, scored_pdf.is_invalid))


def test_station_type_model_halves_majority_class_error(spark, large_dir):
    predictions = models.station_type_model(spark, large_dir).toPandas()
    labelled = predictions.dropna(subset="listed_type")
    assert len(labelled) >= 100 and set(predictions.predicted_type) <= set(
        labelled.listed_type
    )
    baseline_error = 1 - labelled.listed_type.value_counts(normalize=True).max()
    assert (
        labelled.listed_type != labelled.predicted_type
    ).mean() <= baseline_error / 2


def test_station_type_prediction_excludes_own_label(spark):
    def predict(*stations):
        schema = "station_id string, listed_type string, rhythm array<double>"
        result_df = station_types.classify(create_literal_df(spark, stations, schema))
        return [
            predicted
            for _, predicted in collect_sorted(
                result_df, "station_id", "predicted_type"
            )
        ]

    assert predict(("a", "x", [1.0]), ("b", "y", [9.0]), ("c", None, [2.0])) == [
        "y",
        "x",
        "x",
    ]
    assert predict(("a", "x", [1.0]), ("c", None, [2.0])) == [None, "x"]


def test_shapes_with_same_peak_hour_form_four_deterministic_clusters(spark):
    shapes = np.random.default_rng(2).uniform(0.5, 1.5, (60, 24))
    shapes[:, 8] = 3
    df = create_literal_df(
        spark, enumerate(shapes.tolist() * 2), "id int, shape array<double>"
    )
    labelled_df, centroids_df = day_shapes.cluster_shapes(df)
    assert centroids_df.count() == 4
    assert labelled_df.select("shape", "cluster").distinct().count() == 60
    repartitioned_df, _ = day_shapes.cluster_shapes(df.repartition(5))
    assert_same_rows(repartitioned_df.drop("shape"), labelled_df.drop("shape"))
    with pytest.raises(RuntimeError, match="not settled"):
        day_shapes.cluster_shapes(df, max_passes=1)


def test_drift_detects_injected_shifts_and_ignores_network_wide_changes(spark):
    rng = np.random.default_rng(3)
    log_values = (
        rng.normal(3, 0.3, (12, 1))
        + rng.normal(0, 0.4, 150)
        + rng.normal(0, 0.1, (12, 150))
    )
    log_values[:, 90:] += 0.7
    log_values[4, 60:] += np.log(1.6)
    log_values[9, 30:110] += np.log(0.5)
    log_values[[2, 4], 70] += 5
    rows = [
        (str(station), "no2", MONDAY + timedelta(day), float(np.exp(value)))
        for (station, day), value in np.ndenumerate(log_values)
        if (station + day) % 11
    ]
    daily_df = create_literal_df(
        spark,
        rows,
        "station_id string, pollutant_name string, date date, value_agg double",
    )
    sites_df = create_literal_df(
        spark, [(str(n), 300.0 * n, 0.0) for n in range(12)], SITES_SCHEMA
    )
    shifts_df = drift.detect_level_shifts(
        drift.compute_residuals(daily_df, sites_df)
    ).where("status = 'shift'")
    shifts_df = shifts_df.withColumn("day", F.datediff("shift_date", F.lit(MONDAY)))
    assert collect_sorted(shifts_df, "station_id", "day", "level_ratio") == [
        (station, pytest.approx(day, abs=2), pytest.approx(ratio, rel=0.1))
        for station, day, ratio in (("4", 60, 1.6), ("9", 30, 0.5), ("9", 110, 2.0))
    ]


def test_drift_query_detects_close_shifts_with_three_stations_and_reports_all_series(
    spark, tmp_path
):
    rng = np.random.default_rng(5)
    values = rng.lognormal(3, 0.3, 100) * rng.lognormal(0, 0.05, (3, 100))
    values[1, 40:60] *= 3
    rows = [
        wide_row(str(n), "8", MONDAY + timedelta(d), v)
        for (n, d), v in np.ndenumerate(values)
    ]
    rows += [
        wide_row("0", "9"),
        wide_row("0", "10"),
        wide_row("1", "10"),
        wide_row("unlisted"),
    ]
    catalog = [station_row(str(n), 2.1 + n / 100) for n in range(3)]
    input_dir = write_inputs(tmp_path, air_readings_wide=rows, station_catalog=catalog)
    result_df = models.sensor_drift_detection(spark, input_dir)
    columns = ("station_id", "pollutant_name", "status", "shift_date", "level_ratio")
    assert collect_sorted(result_df, *columns) == [
        ("0", "no2", "steady", None, None),
        ("0", "o3", "no_neighbour", None, None),
        ("0", "pm10", "too_few", None, None),
        ("1", "no2", "shift", MONDAY + timedelta(40), pytest.approx(3, rel=0.1)),
        ("1", "no2", "shift", MONDAY + timedelta(60), pytest.approx(1 / 3, rel=0.1)),
        ("1", "pm10", "too_few", None, None),
        ("2", "no2", "steady", None, None),
        ("unlisted", "no2", "no_neighbour", None, None),
    ]


def test_kriging_query_averages_log_values_for_equidistant_school(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        air_readings_wide=[wide_row("west", values=9), wide_row("east", values=39)],
        station_catalog=[station_row("west", 2.99), station_row("east", 3.01)],
        school_directory=[school_row("01", 3.0)],
    )
    (row,) = models.kriged_school_exposure(spark, input_dir).collect()
    # The variogram is pure nugget (half the squared difference); the two-station mean adds 50% variance.
    log_std = np.log(4) * np.sqrt(0.75)
    interval = 20 * np.exp([-1.644854 * log_std, 1.644854 * log_std]) - 1
    assert row[:3] == ("01", "no2", "2025-W02")
    assert row[3:] == pytest.approx((19, 20 * log_std, *interval, 2), rel=1e-5)


def krige(spark, positions, values, targets):
    sites_df = create_literal_df(
        spark, [(str(n), *point) for n, point in enumerate(positions)], SITES_SCHEMA
    )
    weekly_df = create_literal_df(
        spark,
        [
            (str(n), "no2", f"{week:02d}", value)
            for (week, n), value in np.ndenumerate(values)
        ],
        "station_id string, pollutant_name string, year_week string, value_week double",
    )
    targets_df = create_literal_df(
        spark,
        [(n, "no2", *point) for n, point in enumerate(targets)],
        "school_id int, pollutant_name string, x_m double, y_m double",
    )
    samples_df = materialize(kriging.build_neighbourhoods(weekly_df, sites_df))
    nearest_df = materialize(knn_join(targets_df, sites_df, "school_id", "station_id"))
    estimates_df = kriging.estimate(
        nearest_df, samples_df, kriging.fit_variograms(samples_df)
    )
    return estimates_df.toPandas().sort_values(["year_week", "school_id"])


def test_kriging_beats_nearest_station_baseline_with_calibrated_intervals(spark):
    rng = np.random.default_rng(4)
    points = rng.uniform(0, 6000, (160, 2))
    points[1] = points[0]
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    covariance = 0.09 * np.exp(-distances / 1500) + 0.02 * np.eye(len(points))
    field = np.expm1(rng.multivariate_normal(np.full(len(points), 3.4), covariance, 12))
    measured = field[:, :100]
    truth = field[:, 100:].ravel()
    result = krige(spark, points[:100], measured, points[100:])
    baseline = measured[:, distances[100:, :100].argmin(axis=1)].ravel()
    assert (
        np.abs(result.estimate - truth).mean() < 0.9 * np.abs(baseline - truth).mean()
    )
    assert (
        0.85 <= ((result.lower_90 <= truth) & (truth <= result.upper_90)).mean() <= 0.95
    )


def test_kriging_with_single_station_returns_its_value_without_interval(spark):
    result = krige(spark, [(0.0, 0.0)], np.array([[25.0]]), [(900.0, 0.0)])
    assert list(result.estimate) == [pytest.approx(25)]
    assert result[["std_error", "lower_90", "upper_90"]].isna().all(axis=None)
