"""Detect the dates on which an instrument's level shifts relative to its neighbours.

Weather affects all stations together, so each day's log value is compared with the median
deviation of the nearest stations that measure the same pollutant. Change point detection splits
the residuals into constant-mean segments (Jackson et al., "An Algorithm for Optimal Partitioning
of Data on an Interval", 2005). A shift is a significant change between adjacent segments.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.operators.balance import fan_out_join
from airshed.operators.expectations import first_matching_case
from airshed.operators.nearest import knn_self_join
from airshed.plans.readings import INSTRUMENT_KEY, STATION_DAY_KEY
from airshed.session import materialize

NUM_NEIGHBOURS = 6
# Minimum segment length. Shorter changes are transient episodes rather than level shifts.
MIN_LEVEL_DAYS = 10
MIN_T_SCORE = 6.0
MIN_RATIO = 1.2
# A day that differs from both adjacent days by this factor (e.g. a unit error) is an outlier. It
# carries no information about the level and would only inflate the variance.
SPIKE_RATIO = 4.0
# Keeps the t-score finite for a zero-variance series.
_MIN_VARIANCE = 1e-6
# Median absolute difference between two independent standard normal samples.
_MEDIAN_ABS_DIFF_SCALE = 0.9539


def compute_residuals(
    usable_days: DataFrame, sites: DataFrame, num_neighbours: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Compute each day's log value minus the median deviation of the nearest neighbours.

    A deviation is a log value minus that instrument's mean log value. Of the ``num_neighbours``
    nearest, only those with data for the day are used. ``residual`` is null if there are none, or
    if the day's value is 0.
    """
    log_values = usable_days.selectExpr(*STATION_DAY_KEY, "ln(value_agg) AS log_value")
    levels = materialize(
        log_values.groupBy(*INSTRUMENT_KEY)
        .agg(F.expr("avg(log_value) AS level"))
        .where("level IS NOT NULL")
        .join(sites.select("station_id", "x_m", "y_m"), "station_id")
    )
    neighbour_key = ["neighbour_id", "pollutant_name"]
    neighbour_pairs = materialize(
        knn_self_join(
            levels,
            "station_id",
            "neighbour_id",
            k=num_neighbours,
            by=["pollutant_name"],
        )
        .select("station_id", *neighbour_key)
        .join(
            levels.selectExpr("station_id AS neighbour_id", "pollutant_name", "level"),
            neighbour_key,
        )
    )
    deviations = (
        fan_out_join(
            log_values.withColumnRenamed("station_id", "neighbour_id"),
            neighbour_pairs,
            neighbour_key,
        )
        .groupBy(*STATION_DAY_KEY)
        .agg(F.expr("sort_array(collect_list(log_value - level)) AS around"))
    )
    median = "(get(around, INT((size(around) - 1) / 2)) + get(around, INT(size(around) / 2))) / 2"
    # With two neighbours, include the station's own deviation in the median so that a shift at
    # either neighbour is not attributed to the station.
    median_of_three = "greatest(around[0], least(around[1], log_value - level))"
    return (
        log_values.join(deviations, STATION_DAY_KEY, "left")
        .join(levels, INSTRUMENT_KEY, "left")
        .selectExpr(
            *STATION_DAY_KEY,
            f"log_value - IF(array_size(around) = 2, {median_of_three}, {median}) AS residual",
            "coalesce(array_size(around), 0) AS neighbours",
        )
    )


def detect_level_shifts(
    day_residuals: DataFrame,
    min_t_score: float = MIN_T_SCORE,
    min_ratio: float = MIN_RATIO,
    min_days: int = MIN_LEVEL_DAYS,
) -> DataFrame:
    """Detect significant level shifts in the output of ``compute_residuals``.

    Returns one row per shift with its start date, the ratio of the new level to the old, and a
    ``status`` of ``shift``. An instrument with no shifts gets a single row with status ``steady``,
    ``no_neighbour`` or ``too_few`` (not enough valid days for two segments). With only one
    neighbour, a shift is reported at both stations because its source cannot be determined.
    """

    # Nested functions are serialized with the task, so executors need numpy but not this package.
    def find_segment_bounds(values: np.ndarray) -> list[int]:
        noise_variance = (
            np.median(np.abs(np.diff(values))) / _MEDIAN_ABS_DIFF_SCALE
        ) ** 2 + _MIN_VARIANCE
        prefix_sums = np.append(0, values.cumsum())
        size = len(values)
        best_scores = np.append(0, np.full(size, -np.inf))
        backpointers = np.zeros(size + 1, int)
        for end in range(min_days, size + 1):
            starts = np.arange(end - min_days + 1)
            scores = best_scores[starts] + (
                prefix_sums[end] - prefix_sums[starts]
            ) ** 2 / (end - starts)
            backpointers[end], best_scores[end] = (
                scores.argmax(),
                scores.max() - min_t_score**2 / 2 * noise_variance,
            )
        bounds = [size]
        while bounds[0]:
            bounds.insert(0, int(backpointers[bounds[0]]))
        return bounds

    def find_change_points(values: np.ndarray) -> list[tuple]:
        bounds = find_segment_bounds(values) if len(values) >= 2 * min_days else []
        while len(bounds) > 2:
            segments, lengths = np.split(values, bounds[1:-1]), np.diff(bounds)
            mean_diffs = np.diff([segment.mean() for segment in segments])
            squared_std_errors = (
                np.array([segment.var(ddof=1) for segment in segments]) / lengths
            )
            t_scores = mean_diffs / np.sqrt(
                squared_std_errors[:-1] + squared_std_errors[1:] + _MIN_VARIANCE
            )
            threshold_ratios = np.minimum(
                np.abs(t_scores) / min_t_score, np.abs(mean_diffs) / math.log(min_ratio)
            )
            if threshold_ratios.min() >= 1:
                return list(
                    zip(bounds[1:-1], mean_diffs, t_scores, lengths[:-1], lengths[1:])
                )
            del bounds[threshold_ratios.argmin() + 1]
        return []

    @F.pandas_udf("array<array<double>>")
    def find_change_points_udf(series: pd.Series) -> pd.Series:
        return series.map(
            lambda values: np.array(find_change_points(values), float).tolist()
        )

    date_window = Window.partitionBy(*INSTRUMENT_KEY, F.isnull("residual")).orderBy(
        "date"
    )
    adjacent_diffs = (
        F.abs(F.col("residual") - F.lag("residual", n).over(date_window))
        for n in (1, -1)
    )
    is_valid_day = f"jump < {math.log(SPIKE_RATIO)!r}D"
    status_conditions = {
        "shift": "found IS NOT NULL",
        "no_neighbour": "neighbours = 0",
        "too_few": f"size(days) < {2 * min_days}",
    }
    # Each instrument has one row per date, so the collected array is bounded by the date range.
    return (
        day_residuals.withColumn("jump", F.least(*adjacent_diffs))
        .groupBy(*INSTRUMENT_KEY)
        .agg(
            F.expr(
                f"sort_array(collect_list(IF({is_valid_day}, struct(date, residual), NULL))) days"
            ),
            F.expr("max(neighbours) AS neighbours"),
        )
        .withColumn("found", F.explode_outer(find_change_points_udf("days.residual")))
        .withColumn("status", first_matching_case(status_conditions, "steady"))
        .selectExpr(
            *INSTRUMENT_KEY,
            "status",
            "neighbours",
            "get(days, INT(found[0])).date AS shift_date",
            "exp(found[1]) AS level_ratio",
            "expm1(found[1]) * 100 AS shift_pct",
            "found[2] AS t_score",
            "BIGINT(found[3]) AS days_before",
            "BIGINT(found[4]) AS days_after",
        )
    )
