"""The manually maintained daily exposure archive, which has string dates and unnormalized names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airshed.functions.calendar import iso_date
from airshed.functions.text import folded, nan_as_null, trimmed
from airshed.operators.columns import with_columns_no_pushdown
from airshed.operators.expectations import check_expectations
from airshed.plans.exposure import weekly_means
from airshed.plans.quality import exposure_rules, filter_within_bounds
from airshed.plans.readings import IS_WHITELISTED

_EXPOSURE_RULES = exposure_rules()
ARCHIVE_RULES = {
    "school_id_present": "school_id <> ''",
    "name_whitelisted": IS_WHITELISTED,
    "date_parses": "date IS NOT NULL",
    "value_present": "value_agg IS NOT NULL",
    "value_not_negative": _EXPOSURE_RULES["value_not_negative"],
    "coverage_at_least_75": _EXPOSURE_RULES["coverage_sufficient"],
    "single_station": _EXPOSURE_RULES["single_station"],
}


def normalize_archive(archive: DataFrame) -> DataFrame:
    """Trim strings, lowercase pollutant names, replace NaN with null and parse ``date``."""
    normalized_columns = {
        "school_id": trimmed("school_id"),
        "pollutant_name": folded("pollutant_name"),
        "date_text": trimmed("date_text"),
        "date": iso_date("date_text"),
        "value_agg": nan_as_null("value_agg"),
        "coverage_pct": nan_as_null("coverage_pct"),
    }
    return with_columns_no_pushdown(archive, normalized_columns)


def check_archive(archive: DataFrame) -> DataFrame:
    """Count the rows that violate each validation rule."""
    return check_expectations(
        normalize_archive(archive),
        ARCHIVE_RULES,
        ["school_id", "pollutant_name", "date_text"],
    )


def aggregate_archive_weekly(archive: DataFrame, bounds: DataFrame) -> DataFrame:
    """Compute each school's weekly means from the in-bounds rows that have all required fields."""
    complete_rows = (
        normalize_archive(archive)
        .filter("school_id <> '' AND pollutant_name <> ''")
        .dropna(subset=["date", "value_agg", "valid_hours"])
    )
    return weekly_means(filter_within_bounds(complete_rows, bounds), "school_id")
