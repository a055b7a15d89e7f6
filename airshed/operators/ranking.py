"""Top-N rows, running totals and exact quantiles that never load a large group into one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.session import materialize

# Cardinality limit for Spark's built-in percentile, which holds a group's distinct values in one task.
MAX_VALUES_IN_MEMORY = 200_000


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``position``.

    Spark applies a window limit of this form in every task before the shuffle, so each task
    shuffles at most ``n`` rows per group, regardless of group size.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {n}")


def _with_range_offsets(
    partitioned: DataFrame, weight: str, by: Sequence[str]
) -> DataFrame:
    """Add ``_start``, the weight of the group's preceding range partitions, and its ``total``."""
    range_sums = partitioned.groupBy(*by, "_range").agg(F.sum(weight).alias("_weight"))
    if by:
        window = Window.partitionBy(*by)
        offset = F.sum("_weight").over(window.orderBy("_range")) - F.col("_weight")
        offsets = range_sums.withColumns(
            {"_start": offset, "total": F.sum("_weight").over(window)}
        )
        return partitioned.join(offsets.drop("_weight"), [*by, "_range"])
    # A single group has one sum per shuffle partition, few enough to collect and inline as literals.
    weights = dict(range_sums.collect())
    ordered_weights = (
        weights.get(range_id, 0) for range_id in range(max(weights, default=0) + 1)
    )
    *offsets, total = (
        f"{running_total}L" for running_total in accumulate(ordered_weights, initial=0)
    )
    return partitioned.selectExpr(
        "*", f"array({', '.join(offsets)})[_range] _start", f"{total} total"
    )


def with_running_total(
    df: DataFrame, weight: str, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``before``, the summed integer weight of the group's preceding rows, and its ``total``.

    Rows are range-partitioned on ``order_by`` into partitions of similar size. The running total
    is computed within each partition and offset by the weight of the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    window = Window.partitionBy(*by, "_range").orderBy(*order_by)
    running_total = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        _with_range_offsets(partitioned, weight, by)
        .withColumn("before", F.col("_start") + running_total - F.col(weight))
        .drop("_range", "_start")
    )


def value_counts(
    df: DataFrame, value: str, by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Sum ``weight`` per group and distinct non-null ``value``, and materialize the result."""
    return materialize(
        df.filter(f"{value} IS NOT NULL")
        .selectExpr(*by, f"{value} AS value", f"{weight} AS weight")
        .groupBy(*by, "value")
        .agg(F.expr("sum(weight) AS weight"))
    )


def _quantile_array_sql(quantiles: Mapping[str, float]) -> str:
    return f"array({', '.join(f'{float(fraction)!r}D' for fraction in quantiles.values())})"


def describe_weighted(
    counts: DataFrame,
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
    max_values_in_memory: int = MAX_VALUES_IN_MEMORY,
) -> DataFrame:
    """Compute exact statistics from ``value_counts`` output, treating ``weight`` as a frequency.

    Returns ``value_count``, ``value_mean``, ``value_std``, ``value_min``, ``value_max`` and one
    linearly interpolated column per entry of ``quantiles`` for each group. The ``by`` columns
    must not be null. Without them the result is a single row, even for empty input.
    """
    group_stats = counts.groupBy(*by).agg(
        F.count("*").alias("size"), F.avg("value").alias("centre")
    )
    max_group_size, centre = (
        stat or 0 for stat in group_stats.agg(F.max("size"), F.avg("centre")).first()
    )
    # Centre the values before squaring to avoid catastrophic cancellation when they are large.
    weight = F.col("weight")
    deviation = F.col("value") - centre
    sum_of_squares = F.sum(weight * deviation**2) - F.sum(
        weight * deviation
    ) ** 2 / F.sum(weight)
    summary_exprs = [
        F.expr("coalesce(sum(weight), 0) AS value_count"),
        F.expr("sum(value * weight) / sum(weight) AS value_mean"),
        F.sqrt(F.try_divide(F.abs(sum_of_squares), F.sum(weight) - 1)).alias(
            "value_std"
        ),
        F.expr("min(value) AS value_min"),
        F.expr("max(value) AS value_max"),
    ]
    if max_group_size <= max_values_in_memory:
        percentile_sql = f"percentile(value, {_quantile_array_sql(quantiles)}, weight)"
        quantile_exprs = [
            F.expr(f"{percentile_sql}[{i}] AS {name}")
            for i, name in enumerate(quantiles)
        ]
        return counts.groupBy(*by).agg(*summary_exprs, *quantile_exprs)

    def value_at_rank_sql(rank: str) -> str:
        return (
            f"max(value) FILTER (WHERE {rank} >= before AND {rank} < before + weight)"
        )

    quantile_exprs = []
    for name, fraction in quantiles.items():
        rank = f"(total - 1) * {float(fraction)!r}D"
        lower = value_at_rank_sql(f"floor({rank})")
        upper = value_at_rank_sql(f"ceil({rank})")
        quantile_exprs.append(
            F.expr(f"{lower} + ({upper} - {lower}) * max({rank} % 1) AS {name}")
        )
    return (
        with_running_total(counts, "weight", ["value"], by)
        .groupBy(*by)
        .agg(*summary_exprs, *quantile_exprs)
    )


def approximate_quantiles(
    value: str, quantiles: Mapping[str, float], rank_error: float
) -> list[Column]:
    """Return quantile aggregates that share one sketch, with relative rank error ``rank_error``."""
    percentile_sql = f"approx_percentile({value}, {_quantile_array_sql(quantiles)}, {round(1 / rank_error)})"
    return [
        F.expr(f"{percentile_sql}[{i}] AS {name}") for i, name in enumerate(quantiles)
    ]
