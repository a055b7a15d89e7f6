"""Hourly time series stored as one row per day.

A *day row* has a ``date`` and ``hourly``, an array of 24 values in which a missing hour is null.
Series are deduplicated and aggregated in this packed form and exploded last, so that shuffles
move one key per day instead of one per hour.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.calendar import local_to_epoch
from airshed.operators.balance import repartition_by_size
from airshed.operators.columns import with_columns_no_pushdown
from airshed.rules import HOURS_PER_DAY

HOURS = range(HOURS_PER_DAY)
LAST_HOUR = HOURS[-1]
_SECONDS_PER_HOUR = 3600


def is_packed(readings: DataFrame) -> bool:
    """Return whether the DataFrame has one row per day rather than one row per hour."""
    return "hourly" in readings.columns


def merge_duplicate_days(
    days: DataFrame, keys: Sequence[str], *measures: Column
) -> DataFrame:
    """Deduplicate day rows, keeping each hour's non-null value with the smallest ``row_id``.

    The output ``origins`` array records the source row of each hour and replaces ``row_id`` when
    the result is merged again. The merge is idempotent and independent of row order. Days with
    only null values are dropped.
    """
    origin_template = "origins[{}]" if "origins" in days.columns else "row_id"
    ranks = [
        f"IF(hourly[{hour}] IS NULL, NULL, {origin_template.format(hour)})"
        for hour in HOURS
    ]
    values_sql = ", ".join(f"min_by(hourly[{hour}], {ranks[hour]})" for hour in HOURS)
    origins_sql = ", ".join(f"min({rank})" for rank in ranks)
    merge_exprs = F.expr(f"array({values_sql}) AS hourly"), F.expr(
        f"array({origins_sql}) AS origins"
    )
    # Drop all-null rows before the shuffle: many of them may share a null key and cause skew.
    non_empty = with_columns_no_pushdown(days, {"_peak": F.array_max("hourly")}).filter(
        "_peak IS NOT NULL"
    )
    return (
        repartition_by_size(non_empty, keys).groupBy(*keys).agg(*merge_exprs, *measures)
    )


def explode_hours(days: DataFrame) -> DataFrame:
    """Explode ``hourly`` into ``hour`` and ``value`` columns, with one row per non-null value."""
    # A plain posexplode would make Spark compute the array twice more to check that it is not empty.
    exploded = days.selectExpr("*", "posexplode_outer(hourly) AS (hour, value)")
    return exploded.filter("value IS NOT NULL").drop("hourly")


def explode_hours_with_epoch(days: DataFrame) -> DataFrame:
    """Apply ``explode_hours`` and add each hour's Unix timestamp as ``epoch_s``."""
    # Convert time zones once per day, and per hour only on daylight saving transition days.
    midnight = local_to_epoch("date", 0)
    has_fixed_offset = (
        local_to_epoch("date", LAST_HOUR) - midnight == LAST_HOUR * _SECONDS_PER_HOUR
    )
    epoch_from_midnight = F.expr(f"_midnight + hour * {_SECONDS_PER_HOUR}")
    return (
        explode_hours(
            with_columns_no_pushdown(
                days, {"_midnight": F.when(has_fixed_offset, midnight)}
            )
        )
        .withColumn(
            "epoch_s", F.coalesce(epoch_from_midnight, local_to_epoch("date", "hour"))
        )
        .drop("_midnight")
    )


def _sum_over_hours(build_term: Callable[[str, int], str]) -> Column:
    """Sum one SQL term per hour. The sum is unrolled so that Spark can use code generation."""
    return F.expr(
        " + ".join(build_term(f"get(hourly, {hour})", hour) for hour in HOURS)
    )


def value_count() -> Column:
    """Count a day's non-null hourly values."""
    return _sum_over_hours(lambda value, _: f"BIGINT({value} IS NOT NULL)")


def sum_hourly_values() -> Column:
    """Sum a day's non-null values in hour order."""
    return _sum_over_hours(lambda value, _: f"coalesce({value}, 0D)")


def hour_mask(predicate: str = "IS NOT NULL") -> Column:
    """Return a bitmask of the hours matching a predicate such as ``> 5``, mergeable with ``bit_or``."""
    return _sum_over_hours(
        lambda value, hour: f"IF({value} {predicate}, {1 << hour}, 0)"
    )


def first_hour(mask: str) -> Column:
    """Return the earliest hour in a bitmask, or null if no bit is set."""
    return F.expr(f"IF({mask} = 0, NULL, bit_count(({mask} & -{mask}) - 1))")


def last_hour(mask: str) -> Column:
    """Return the latest hour in a bitmask, or null if no bit is set."""
    return F.expr(f"IF({mask} = 0, NULL, length(bin({mask})) - 1)")


def count_duplicate_hours() -> Column:
    """Return an aggregate that counts duplicate hours among the exploded rows of one day."""
    return F.expr("count(*) - bit_count(bit_or(shiftleft(1L, hour)))")
