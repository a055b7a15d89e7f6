"""Jobs that train a model, publish it, apply the published copy and report evaluation metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.calendar import try_make_date
from airshed.jobs.workspace import Workspace, format_metrics
from airshed.models import (
    day_shapes,
    forecast,
    gap_fill,
    kriging,
    station_types,
    validity,
)
from airshed.operators.balance import repartition_if_small
from airshed.plans.alternatives import nearest_measuring
from airshed.session import materialize, create_literal_df, run_concurrently


def forecast_next_day(
    out: Workspace, usable_days_df: DataFrame, test_start: date
) -> DataFrame:
    """Train on one pollutant's daily values before ``test_start`` and forecast the rest."""
    features_df = materialize(forecast.build_lag_features(materialize(usable_days_df)))
    is_test = F.col("date") >= test_start
    model_df = out.write(
        "models/next_day", forecast.train(features_df.filter(~is_test))
    )
    forecasts_df = forecast.predict(features_df.filter(is_test), model_df)
    errors_df = forecast.compute_forecast_mae(forecasts_df)
    out.report("forecast_errors", errors_df, format_metrics(errors_df.first()))
    return forecasts_df


def score_validity(out: Workspace, wide_df: DataFrame, test_start: date) -> DataFrame:
    """Train on the validity flags before ``test_start`` and score readings from that date on."""
    reading_date = try_make_date("any_num", "mes", "dia")
    train_df, test_df = (
        validity.assign_feature_bins(
            repartition_if_small(wide_df.filter(date_filter), ["row_id"])
        )
        for date_filter in (reading_date < test_start, reading_date >= test_start)
    )
    train_counts_df, test_df = run_concurrently(
        out.spark,
        lambda: materialize(validity.count_by_bin(train_df)),
        lambda: materialize(test_df),
    )
    model_df = out.write("models/validity", validity.train(train_counts_df))
    roc_auc = validity.compute_roc_auc(validity.count_by_bin(test_df), model_df)
    metrics_df = create_literal_df(out.spark, [[roc_auc]], "roc_auc double")
    out.report("validity_quality", metrics_df, format_metrics(metrics_df.first()))
    return validity.score(test_df, model_df)


def classify_stations(
    out: Workspace, days_df: DataFrame, stations_df: DataFrame
) -> DataFrame:
    """Publish the station types predicted from one pollutant's daily rows, and their accuracy."""
    profiles_df = out.write(
        "models/station_rhythms",
        station_types.build_hourly_profiles(days_df, stations_df),
    )
    predictions_df = out.write("station_types", station_types.classify(profiles_df))
    out.write(
        "reports/held_out_accuracy", station_types.accuracy_by_type(predictions_df)
    )
    return predictions_df


def label_day_shapes(out: Workspace, days_df: DataFrame) -> DataFrame:
    """Cluster one pollutant's daily profiles, publish the centroids and label each complete day."""
    labelled_df, centroids_df = day_shapes.cluster_shapes(
        materialize(day_shapes.compute_day_shapes(days_df))
    )
    out.write("models/day_shape_centres", centroids_df)
    return labelled_df.drop("shape")


def impute_missing_days(
    out: Workspace, usable_days_df: DataFrame, station_points_df: DataFrame
) -> DataFrame:
    """Publish each instrument's linear regression on its donor, and use it to impute gaps."""
    regressions_df = out.write(
        "models/donor_lines",
        gap_fill.fit_donor_regressions(usable_days_df, station_points_df),
    )
    return gap_fill.fill_gaps(usable_days_df, regressions_df)


def krige_schools(
    out: Workspace,
    station_weeks_df: DataFrame,
    school_map_df: DataFrame,
    station_points_df: DataFrame,
) -> DataFrame:
    """Publish each pollutant's variogram and estimate weekly school exposure by kriging."""
    neighbourhoods_df, nearest_station_df = run_concurrently(
        out.spark,
        lambda: materialize(
            kriging.build_neighbourhoods(station_weeks_df, station_points_df)
        ),
        lambda: materialize(
            nearest_measuring(station_weeks_df, school_map_df, station_points_df)
        ),
    )
    variograms_df = out.write(
        "models/variograms",
        kriging.fit_variograms(repartition_if_small(neighbourhoods_df)),
    )
    return kriging.estimate(nearest_station_df, neighbourhoods_df, variograms_df)
