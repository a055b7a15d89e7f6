"""Value range checks and the data quality report for daily exposure."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.text import folded, nan_as_null
from airshed.operators.balance import broadcast_if_small
from airshed.operators.expectations import Rules, first_matching_case
from airshed.operators.ranking import describe_weighted, value_counts
from airshed.plans.readings import IS_WHITELISTED
from airshed.rules import (
    COMPARISON_DECIMALS,
    DEFAULT_MAX_VALUE,
    DEFAULT_MIN_VALUE,
    MIN_COVERAGE_PCT,
)
from airshed.session import create_literal_df, run_concurrently

IS_OK = "qc_flag = 'ok'"
REPORT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p95": 0.95}
_REPORT_SCHEMA = {
    **dict.fromkeys(("input_rows", "flagged_rows", "kept_rows"), "bigint"),
    "checks_passed": "boolean",
    **dict.fromkeys(
        ("value_mean", "value_std", "value_min", *REPORT_QUANTILES, "value_max"),
        "double",
    ),
}


def exposure_rules(min_coverage_pct: float = MIN_COVERAGE_PCT) -> Rules:
    """Return the validation rules that every published daily exposure row must satisfy."""
    return {
        "coverage_sufficient": f"coverage_pct >= {float(min_coverage_pct)!r}D",
        "value_not_negative": "value_agg >= 0 OR value_agg IS NULL",
        "single_station": "station_count = 1",
    }


def with_bounds(df: DataFrame, bounds: DataFrame) -> DataFrame:
    """Add ``min_value`` and ``max_value`` for each row's pollutant, falling back to the defaults."""
    bounds_lookup = broadcast_if_small(
        bounds.selectExpr("pollutant_name _name", "min_value", "max_value")
    )
    defaults = {
        "min_value": F.expr(f"coalesce(min_value, {DEFAULT_MIN_VALUE}D)"),
        "max_value": F.expr(f"coalesce(max_value, {DEFAULT_MAX_VALUE}D)"),
    }
    # Nearly all names are already normalized, and a whitelist check is cheaper than trimming them.
    name = F.col("pollutant_name")
    join_key = F.when(F.expr(IS_WHITELISTED), name).otherwise(folded(name))
    return (
        df.join(bounds_lookup, join_key == F.col("_name"), "left")
        .withColumns(defaults)
        .drop("_name")
    )


def with_qc_flag(
    df: DataFrame, bounds: DataFrame, value_col: str = "value_agg"
) -> DataFrame:
    """Add ``qc_flag``: the first failed range check, or ``ok`` for valid and missing values."""
    failure_conditions = {
        "negative": f"{value_col} < 0",
        "below_min": f"{value_col} < min_value",
        "above_max": f"{value_col} > max_value",
    }
    return (
        with_bounds(df.withColumn(value_col, nan_as_null(value_col)), bounds)
        .withColumn("qc_flag", first_matching_case(failure_conditions, "ok"))
        .drop("min_value", "max_value")
    )


def filter_within_bounds(
    df: DataFrame, bounds: DataFrame, value_col: str = "value_agg"
) -> DataFrame:
    """Keep the rows whose value is missing or within the bounds of their pollutant."""
    return with_qc_flag(df, bounds, value_col).filter(IS_OK).drop("qc_flag")


def _mask_hours_outside(min_value: Column | float, max_value: Column | float) -> Column:
    return F.transform(
        "hourly", lambda value: F.when(value.between(min_value, max_value), value)
    )


def mask_out_of_bounds_hours(days: DataFrame, bounds: DataFrame) -> DataFrame:
    """Set out-of-bounds hourly values to null in cleaned day rows that have a ``pollutant_name``."""
    masked_hourly = _mask_hours_outside(F.col("min_value"), F.col("max_value"))
    return (
        with_bounds(days, bounds)
        .withColumn("hourly", masked_hourly)
        .drop("min_value", "max_value")
    )


def mask_out_of_bounds_hours_for_pollutant(
    pollutant: str, days: DataFrame, bounds: DataFrame
) -> DataFrame:
    """Like ``mask_out_of_bounds_hours``, for a single pollutant; ``days`` needs no name column."""
    pollutant_bounds = bounds.filter(F.col("pollutant_name") == pollutant).select(
        "min_value", "max_value"
    )
    min_value, max_value = pollutant_bounds.first() or (
        DEFAULT_MIN_VALUE,
        DEFAULT_MAX_VALUE,
    )
    return days.withColumn("hourly", _mask_hours_outside(min_value, max_value))


def with_exceedance_flag(days: DataFrame, limits: Mapping[str, float]) -> DataFrame:
    """Keep the pollutants that have a limit and flag daily means that exceed it as ``over_limit``."""
    limit_map = F.create_map(
        *(F.lit(item) for entry in limits.items() for item in entry)
    )
    exceeds_limit = (
        F.round("value_agg", COMPARISON_DECIMALS) > limit_map[F.col("pollutant_name")]
    )
    return days.filter(F.col("pollutant_name").isin(*limits)).withColumn(
        "over_limit", exceeds_limit
    )


def _compute_statistics(valid_rows: DataFrame, weight: str) -> dict[str, float | None]:
    counts = value_counts(valid_rows, "value_agg", weight=weight)
    return describe_weighted(counts, REPORT_QUANTILES).first().asDict()


def build_quality_report(
    flagged: DataFrame, min_coverage_pct: float = MIN_COVERAGE_PCT, weight: str = "1"
) -> tuple[DataFrame, dict[str, int]]:
    """Return a one-row report of counts, pass/fail status and statistics, and violations per rule.

    Each QC-flagged row counts ``weight`` times, so a station day can represent all of its schools.
    """
    rules = exposure_rules(min_coverage_pct)
    count_conditions = {
        "input_rows": "true",
        "flagged_rows": f"NOT {IS_OK}",
        "kept_rows": IS_OK,
    }
    count_conditions.update(
        {name: f"{IS_OK} AND NOT ({rule})" for name, rule in rules.items()}
    )
    counts_df = flagged.selectExpr(
        *(
            f"coalesce(sum({weight}) FILTER (WHERE {condition}), 0) AS {name}"
            for name, condition in count_conditions.items()
        )
    )
    spark = flagged.sparkSession
    counts, statistics = run_concurrently(
        spark,
        counts_df.first,
        lambda: _compute_statistics(flagged.filter(IS_OK), weight),
    )
    violations = {name: counts[name] for name in rules}
    metrics = {
        **counts.asDict(),
        **statistics,
        "checks_passed": not any(violations.values()),
    }
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _REPORT_SCHEMA.items()
    )
    return (
        create_literal_df(spark, [[metrics[name] for name in _REPORT_SCHEMA]], schema),
        violations,
    )
