"""Station type classification (e.g. traffic or background) from weekday and weekend profiles.

A nearest-centroid classifier assigns the type with the closest mean hourly profile. A station's
own profile is excluded from its listed type's centroid, so every prediction is leave-one-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.calendar import is_weekend
from airshed.functions.text import identifier
from airshed.operators.balance import broadcast_if_small
from airshed.operators.hourly import explode_hours
from airshed.plans.stations import deduplicate_stations
from airshed.rules import COMPARISON_DECIMALS, HOURS_PER_DAY
from airshed.session import materialize

MIN_READINGS = 240
_PROFILE_LENGTH = 2 * HOURS_PER_DAY


def build_hourly_profiles(
    days: DataFrame, stations: DataFrame, min_readings: int = MIN_READINGS
) -> DataFrame:
    """Return each station's ``listed_type`` and hourly profile (``rhythm``) for one pollutant.

    The profile is the mean log value for each weekday and weekend hour, centred on zero.
    """
    slot = is_weekend("date").cast("int") * HOURS_PER_DAY + F.col("hour")
    profile_sql = f"transform(sequence(0, {_PROFILE_LENGTH - 1}), slot -> coalesce(means[slot] - level, 0D))"
    return (
        explode_hours(days)
        .groupBy("station_id", slot.alias("slot"))
        .agg(F.expr("count(*) AS readings"), F.expr("avg(log1p(value)) AS mean"))
        .groupBy("station_id")
        .agg(
            F.expr("sum(readings) AS readings"),
            F.expr("avg(mean) AS level"),
            F.expr("map_from_entries(collect_list(struct(slot, mean))) AS means"),
        )
        .filter(f"readings >= {min_readings}")
        .join(deduplicate_stations(stations, "clas_2"), "station_id")
        .select(
            "station_id",
            F.lower(identifier("clas_2")).alias("listed_type"),
            F.expr(f"{profile_sql} AS rhythm"),
        )
    )


def classify(profiles: DataFrame) -> DataFrame:
    """Return each station's leave-one-out ``predicted_type``. The input should be materialized."""
    slots = profiles.selectExpr(
        "station_id", "listed_type", "posexplode(rhythm) AS (slot, x)"
    )
    class_totals = materialize(
        slots.filter("listed_type IS NOT NULL")
        .groupBy(F.col("listed_type").alias("class"), "slot")
        .agg(F.expr("count(*) AS members"), F.expr("sum(x) AS total"))
    )
    centroid_sql = (
        "IF(class <=> listed_type, try_divide(total - x, members - 1), total / members)"
    )
    return (
        slots.join(broadcast_if_small(class_totals), "slot", "left")
        .groupBy("station_id", "listed_type", "class")
        .agg(
            F.expr(
                f"round(sum(pow(x - {centroid_sql}, 2)), {COMPARISON_DECIMALS}) AS distance"
            )
        )
        .groupBy("station_id", "listed_type")
        .agg(
            F.expr(
                "min(struct(distance, class)) FILTER (WHERE distance IS NOT NULL) AS closest"
            )
        )
        .selectExpr("station_id", "listed_type", "closest.class AS predicted_type")
    )


def accuracy_by_type(predictions: DataFrame) -> DataFrame:
    """Compute classification accuracy for each listed station type."""
    return (
        predictions.filter("listed_type IS NOT NULL")
        .groupBy("listed_type")
        .agg(
            F.expr("count(*) AS stations"),
            F.expr("avg(INT(predicted_type <=> listed_type)) AS accuracy"),
        )
    )
