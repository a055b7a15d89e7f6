"""Merging of adjacent intervals into maximal runs (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_runs(
    intervals: DataFrame,
    by: Sequence[str],
    alike: Sequence[str] = (),
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Merge each series' adjacent intervals into runs when their ``alike`` columns are equal.

    An interval covers the integers ``first`` to ``last`` inclusive. Intervals in a series must not
    overlap, so its row count is bounded by its time span. The result has one row per run:
    ``by``, ``alike``, ``first``, ``last`` and the aggregates in ``measures``.
    """
    window = Window.partitionBy(*by).orderBy("first")
    continues_run = F.lag("last").over(window) + 1 == F.col("first")
    for name in alike:
        continues_run &= F.lag(name).over(window) == F.col(name)
    return (
        intervals.withColumn("_opens", ~continues_run.eqNullSafe(True))
        .withColumn("_run", F.count_if("_opens").over(window))
        .groupBy(*by, *alike, "_run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), *measures)
        .drop("_run")
    )
