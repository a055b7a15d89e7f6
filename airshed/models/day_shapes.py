"""Find typical day shapes by k-means clustering of each complete day's normalized hourly values.

Clusters are initialized from the time of day at which each shape peaks. Random initialization, as
in Spark ML's k-means, would depend on partitioning and could change cluster ids between runs.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.operators.balance import repartition_if_small
from airshed.operators.columns import with_columns_no_pushdown
from airshed.operators.hourly import HOURS, value_count, sum_hourly_values
from airshed.rules import COMPARISON_DECIMALS, HOURS_PER_DAY
from airshed.session import create_literal_df

log = logging.getLogger(__name__)

Centres = Mapping[int, Sequence[float]]

# Start hours of the morning rush, midday, evening rush and night periods.
PERIOD_STARTS = (6, 11, 16, 20)
CONVERGENCE_FRACTION = 0.99
MAX_ITERATIONS = 1_000


def compute_day_shapes(days: DataFrame) -> DataFrame:
    """Compute ``shape`` (hourly values / ``day_mean``) for complete days with a positive mean."""
    daily_stats = {
        "hours": value_count(),
        "day_mean": sum_hourly_values() / HOURS_PER_DAY,
    }
    return (
        with_columns_no_pushdown(days, daily_stats)
        .filter(f"hours = {HOURS_PER_DAY} AND day_mean > 0")
        .selectExpr(
            "station_id",
            "date",
            "day_mean",
            "transform(hourly, v -> v / day_mean) AS shape",
        )
    )


def _peak_period() -> Column:
    peak_hour = "array_position(shape, array_max(shape)) - 1"
    periods_started = " + ".join(
        f"INT({peak_hour} >= {start})" for start in PERIOD_STARTS
    )
    return F.expr(f"pmod({periods_started} - 1, {len(PERIOD_STARTS)})")


def _nearest_centre(centres: Centres) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centre and its ``cluster`` id."""
    candidates = []
    for cluster, centre in centres.items():
        literals = ", ".join(f"{value!r}D" for value in centre)
        squared_diffs = (
            f"zip_with(shape, array({literals}), (a, b) -> (a - b) * (a - b))"
        )
        distance = f"aggregate({squared_diffs}, 0D, (total, square) -> total + square)"
        candidates.append(f"struct({distance} AS distance, {cluster} AS cluster)")
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _reseed_empty_clusters(day_shapes: DataFrame, centres: Centres) -> Centres:
    """Reseed each empty cluster with the shape farthest from its nearest centre."""
    new_centres = dict(centres)
    for cluster in sorted(set(range(len(PERIOD_STARTS))) - set(centres)):
        distances = day_shapes.select(
            _nearest_centre(new_centres)["distance"].alias("distance"), "shape"
        )
        farthest = distances.orderBy(F.desc("distance"), "shape").first()
        if farthest.distance > 10.0**-COMPARISON_DECIMALS:
            new_centres[cluster] = farthest.shape
    return new_centres


def cluster_shapes(
    day_shapes: DataFrame, max_passes: int = MAX_ITERATIONS
) -> tuple[DataFrame, DataFrame]:
    """Run k-means and return the days labelled with their ``cluster``, plus a cluster summary.

    The summary holds each cluster's size (``days``) and mean shape (``centre``). Iterates until at
    least ``CONVERGENCE_FRACTION`` of the days are assigned to their nearest centre, and raises
    ``RuntimeError`` if that takes more than ``max_passes`` iterations. ``day_shapes`` should
    already be materialized.
    """
    day_shapes = repartition_if_small(day_shapes)
    hourly_means = ", ".join(
        f"round(avg(shape[{hour}]), {COMPARISON_DECIMALS})" for hour in HOURS
    )

    def collect_cluster_stats(labels: Column, previous_labels: Column) -> list:
        labelled = day_shapes.withColumns(
            {"cluster": labels, "earlier": previous_labels}
        )
        agg_exprs = (
            "count(*) AS days",
            f"array({hourly_means}) AS centre",
            "count_if(cluster = earlier) kept",
        )
        return labelled.groupBy("cluster").agg(*map(F.expr, agg_exprs)).collect()

    labels = _peak_period()
    clusters = collect_cluster_stats(labels, labels)
    iteration = 0
    while clusters:
        if (iteration := iteration + 1) > max_passes:
            raise RuntimeError(
                f"the day shapes have not settled after {max_passes} passes"
            )
        centres = _reseed_empty_clusters(
            day_shapes, {row.cluster: row.centre for row in clusters}
        )
        new_labels = _nearest_centre(centres)["cluster"]
        new_clusters = collect_cluster_stats(new_labels, labels)
        converged = sum(row.kept for row in new_clusters) >= CONVERGENCE_FRACTION * sum(
            row.days for row in new_clusters
        )
        if converged and len(centres) == len(clusters):
            break
        labels, clusters = new_labels, new_clusters
    log.info("days per shape cluster: %s", {row.cluster: row.days for row in clusters})
    summary = create_literal_df(
        day_shapes.sparkSession,
        sorted((row.cluster, row.days, row.centre) for row in clusters),
        "cluster int, days bigint, centre array<double>",
    )
    return day_shapes.withColumn("cluster", labels), summary
