"""One-day-ahead forecasting of a station's daily mean.

On a log scale, tomorrow's deviation from the station's rolling baseline is a linear function of
today's deviation, the network-wide deviation (a proxy for weather), and weekend indicators for
both days. Least squares on log values targets the median, which minimises absolute error.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.operators.balance import lookup_join
from airshed.session import materialize, create_literal_df

FEATURES = ["departure", "network_departure", "was_weekend", "is_weekend"]
BASELINE_WINDOW_DAYS = 56
# Shrinks the weights towards a persistence forecast, with about the weight of this many samples.
_RIDGE_PENALTY = 1.0
# Round forecasts so that floating-point summation order across tasks does not affect them.
_DECIMALS = 4


def build_lag_features(usable_days: DataFrame) -> DataFrame:
    """Build previous-day features for each pair of consecutive usable days of one pollutant."""
    station_window = Window.partitionBy("station_id").orderBy(F.unix_date("date"))
    departures = (
        usable_days.withColumn("log_value", F.log1p("value_agg"))
        .withColumn(
            "level",
            F.avg("log_value").over(
                station_window.rangeBetween(1 - BASELINE_WINDOW_DAYS, 0)
            ),
        )
        .withColumn("departure", F.expr("log_value - level"))
    )
    network_departures = departures.groupBy("date").agg(
        F.expr("avg(departure) AS network_departure")
    )
    with_next_day = departures.withColumn(
        "next", F.lead(F.struct("date", "value_agg")).over(station_window)
    )
    return (
        lookup_join(with_next_day, materialize(network_departures), ["date"])
        .filter("datediff(next.date, date) = 1")
        .selectExpr(
            *(
                "station_id",
                "next.date",
                "next.value_agg AS actual",
                "value_agg AS previous",
            ),
            *("level", "departure", "network_departure"),
            "DOUBLE(weekday(date) >= 5) AS was_weekend",
            "DOUBLE(weekday(next.date) >= 5) AS is_weekend",
        )
    )


def train(features: DataFrame) -> DataFrame:
    """Fit a ridge regression and return (``term``, ``weight``) rows; empty only for empty input."""
    regressors = ["1D", *FEATURES]
    target = "log1p(actual) - log1p(previous)"
    cross_products = (
        f"sum({left} * ({right}))"
        for left in regressors
        for right in (*regressors, target)
    )
    sums = features.selectExpr(*cross_products).first()
    terms = []
    if sums[0]:
        normal_equations = np.reshape(sums, (len(regressors), -1))
        regularised_gram = normal_equations[:, :-1] + _RIDGE_PENALTY * np.eye(
            len(regressors)
        )
        weights = np.linalg.solve(regularised_gram, normal_equations[:, -1])
        weights[regressors.index("departure")] += 1
        terms = zip(["intercept", *FEATURES], weights.tolist())
    return create_literal_df(features.sparkSession, terms, "term string, weight double")


def predict(features: DataFrame, model: DataFrame) -> DataFrame:
    """Return each row's ``predicted`` value, or the previous day's value if the model is empty."""
    weights = dict(model.collect())
    predicted = F.col("previous")
    if weights:
        departure = sum(
            (weights[name] * F.col(name) for name in FEATURES), weights["intercept"]
        )
        predicted = F.round(
            F.greatest(F.expm1(F.col("level") + departure), F.lit(0.0)), _DECIMALS
        )
    return features.select(
        "station_id", "date", "actual", "previous", predicted.alias("predicted")
    )


def compute_forecast_mae(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecasts and of the previous-day baseline."""
    return forecasts.selectExpr(
        "count(*) AS forecasts",
        "avg(abs(predicted - actual)) AS model_mae",
        "avg(abs(previous - actual)) AS previous_day_mae",
    )
