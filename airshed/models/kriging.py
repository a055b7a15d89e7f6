"""Weekly exposure at any point, with its uncertainty, by local ordinary kriging of log values.

An exponential variogram is fitted per pollutant to model spatial correlation. Each point is then
estimated from the neighbourhood of its nearest measuring station. All points assigned to a
station share one small linear system per week, which is solved for a batch of points at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.operators.balance import broadcast_if_small, fan_out_join, lookup_join
from airshed.operators.dedup import keep_first
from airshed.operators.nearest import knn_join
from airshed.plans.readings import INSTRUMENT_KEY
from airshed.rules import COMPARISON_DECIMALS
from airshed.session import materialize

NEIGHBOURHOOD = 16
CANDIDATE_RANGES_M = tuple(125.0 * 2**exponent for exponent in range(9))
POINTS_PER_BATCH = 500
SYSTEMS_PER_STACK = 256
# Z-score for a two-sided 90% interval.
_Z_90 = 1.6448536269514722
# Keeps the kriging matrix non-singular when stations are co-located.
_MIN_NUGGET = 1e-6


def build_neighbourhoods(
    station_weeks: DataFrame, sites: DataFrame, num_neighbours: int = NEIGHBOURHOOD
) -> DataFrame:
    """Collect each station's own and its neighbours' ``samples`` per pollutant and week."""
    instrument_sites = (
        station_weeks.select(*INSTRUMENT_KEY).distinct().join(sites, "station_id")
    )
    instruments = materialize(instrument_sites.select(*INSTRUMENT_KEY, "x_m", "y_m"))
    neighbours = instruments.withColumnRenamed("station_id", "other_id")
    neighbour_key = ["other_id", "pollutant_name"]
    links = knn_join(
        instruments,
        neighbours,
        "station_id",
        "other_id",
        k=num_neighbours,
        by=["pollutant_name"],
    )
    log_values = station_weeks.selectExpr(
        "station_id AS other_id",
        "pollutant_name",
        "year_week",
        "log1p(value_week) AS value",
    )
    sample_sql = "struct(other_id, distance_m, x_m, y_m, value)"
    return (
        fan_out_join(
            log_values,
            materialize(links.drop("x_m", "y_m").join(neighbours, neighbour_key)),
            neighbour_key,
        )
        .groupBy(*INSTRUMENT_KEY, "year_week")
        .agg(F.expr(f"sort_array(collect_list({sample_sql})) AS samples"))
    )


def fit_variograms(samples: DataFrame) -> DataFrame:
    """Fit the variogram ``nugget``, ``sill`` and ``range_m`` per pollutant from neighbour pairs.

    For a fixed range the variogram is linear in its parameters, so each candidate range needs one
    regression. If semivariance does not increase with distance, all variance goes to the nugget.
    """
    pairs = (
        samples.withColumn(
            "own", F.expr("get(filter(samples, s -> s.other_id = station_id), 0)")
        )
        .selectExpr(*INSTRUMENT_KEY, "own.value AS own_value", "inline(samples)")
        .where("other_id <> station_id AND own_value IS NOT NULL")
        .selectExpr(
            "pollutant_name",
            "distance_m",
            "pow(value - own_value, 2) / 2 AS semivariance",
        )
    )
    candidate_fits = (
        pairs.withColumn("range_m", F.explode(F.lit(list(CANDIDATE_RANGES_M))))
        .withColumn("rise", F.expr("1 - exp(-distance_m / range_m)"))
        .groupBy("pollutant_name", "range_m")
        .agg(
            F.expr("count(*) AS pairs"),
            F.expr("avg(semivariance) AS mean"),
            F.expr("avg(rise) AS mean_rise"),
            F.expr("var_pop(rise) AS spread"),
            F.expr("covar_pop(rise, semivariance) AS covariance"),
        )
        .withColumn("slope", F.expr("IF(spread > 1e-12, covariance / spread, 0D)"))
        .withColumn(
            "sill", F.expr("greatest(least(slope, try_divide(mean, mean_rise)), 0D)")
        )
        .selectExpr(
            *("pollutant_name", "range_m", "sill", "pairs"),
            f"greatest(mean - sill * mean_rise, {_MIN_NUGGET}) AS nugget",
            f"round(sill * (sill * spread - 2 * covariance), {2 * COMPARISON_DECIMALS}) AS misfit",
        )
    )
    return keep_first(candidate_fits, ["pollutant_name"], ["misfit", "range_m"]).drop(
        "misfit"
    )


def _kriging_estimates(*input_columns: str) -> Column:
    """Compute the kriging ``mean`` and ``variance`` per target, given one neighbourhood per row."""

    # Both functions are nested so they are pickled by value and executors only need numpy.
    def solve_systems(x, y, values, target_x, target_y, nugget, sill, range_m):
        """Solve a stack of kriging systems. Each argument holds one row vector per system."""

        def covariance(to_x, to_y):
            return sill * np.exp(-np.hypot(x.mT - to_x, y.mT - to_y) / range_m)

        rhs_padding = ((0, 0), (0, 1), (0, 0))
        lhs_padding = ((0, 0), (0, 1), (0, 1))
        lhs = np.pad(
            covariance(x, y) + nugget * np.eye(x.shape[2]),
            lhs_padding,
            constant_values=1,
        )
        lhs[:, -1, -1] = 0.0
        rhs = np.pad(covariance(target_x, target_y), rhs_padding, constant_values=1)
        weights = np.linalg.solve(lhs, rhs)
        variance = nugget + sill - (weights * rhs).sum(axis=1, keepdims=True)
        return {
            "mean": list((values @ weights[:, :-1])[:, 0]),
            "variance": list(variance[:, 0]),
        }

    @F.pandas_udf("mean array<double>, variance array<double>")
    def kriging_udf(*columns: pd.Series) -> pd.DataFrame:
        sizes = [columns[0].map(len), columns[3].map(len)]
        results = [
            pd.DataFrame(
                solve_systems(
                    *(np.vstack(c.to_numpy()[rows])[:, None] for c in columns)
                ),
                rows,
            )
            for size_group in columns[0].groupby(sizes).indices.values()
            for rows in np.split(
                size_group, range(SYSTEMS_PER_STACK, len(size_group), SYSTEMS_PER_STACK)
            )
        ]
        return pd.concat(results).sort_index()

    return kriging_udf(*input_columns)


def _batch_targets(assigned_points: DataFrame, point_id: str) -> DataFrame:
    """Hash each station's points into ``targets`` batches of up to about ``POINTS_PER_BATCH``."""
    batch_counts = assigned_points.groupBy(*INSTRUMENT_KEY).agg(
        F.expr(f"ceil(count(*) / {POINTS_PER_BATCH}) batches")
    )
    return (
        lookup_join(assigned_points, materialize(batch_counts), INSTRUMENT_KEY)
        .groupBy(
            *INSTRUMENT_KEY, F.expr(f"pmod(xxhash64({point_id}), batches) AS batch")
        )
        .agg(F.expr(f"collect_list(struct({point_id} AS id, x_m, y_m)) AS targets"))
    )


def estimate(
    assigned_points: DataFrame,
    samples: DataFrame,
    variograms: DataFrame,
    point_id: str = "school_id",
) -> DataFrame:
    """Compute each point's weekly ``estimate``, standard error and 90% interval.

    ``assigned_points`` maps each point to its nearest measuring station per pollutant and should
    be materialized. A pollutant with a single station has no variogram, so that station's value
    is passed through with a null standard error and interval.
    """
    kriged = _kriging_estimates(
        *("samples.x_m", "samples.y_m", "samples.value", "targets.x_m", "targets.y_m"),
        *("nugget", "sill", "range_m"),
    )
    return (
        fan_out_join(
            samples,
            materialize(_batch_targets(assigned_points, point_id)),
            INSTRUMENT_KEY,
        )
        .join(broadcast_if_small(variograms), "pollutant_name", "left")
        .fillna({"nugget": 1.0, "sill": 0.0, "range_m": 1.0})
        .withColumn("kriged", kriged)
        .selectExpr(
            "*", "size(samples) AS stations", "posexplode(targets.id) AS (nth, id)"
        )
        .selectExpr(
            "*",
            "kriged.mean[nth] AS mean",
            "IF(pairs IS NULL, NULL, sqrt(greatest(kriged.variance[nth], 0D))) AS deviation",
        )
        .selectExpr(
            f"id AS {point_id}",
            "pollutant_name",
            "year_week",
            "greatest(expm1(mean), 0D) AS estimate",
            "exp(mean) * deviation AS std_error",
            f"IF(mean < {_Z_90}D * deviation, 0D, expm1(mean - {_Z_90}D * deviation)) AS lower_90",
            f"expm1(greatest(mean, 0D) + {_Z_90}D * deviation) AS upper_90",
            "stations",
        )
    )
