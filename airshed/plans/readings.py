"""Transform raw wide-format rows into clean, named readings and daily means.

Readings stay packed as one row per day (see ``airshed.operators.hourly``) and are exploded only
when the output needs one row per hour. Name lookup, filtering and averaging accept either format.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.calendar import try_make_date
from airshed.functions.text import identifier, is_valid_flag, number, pollutant_code
from airshed.operators.balance import broadcast_if_small
from airshed.operators.expectations import split_valid_invalid
from airshed.operators.hourly import (
    is_packed,
    merge_duplicate_days,
    explode_hours_with_epoch,
    value_count,
    sum_hourly_values,
)
from airshed.rules import HOURS_PER_DAY, WHITELIST
from airshed.sources.inputs import FLAG_COLUMNS, VALUE_COLUMNS, require_columns

SERIES_KEY = ["station_id", "pollutant_code"]
DAY_KEY = [*SERIES_KEY, "date"]
INSTRUMENT_KEY = ["station_id", "pollutant_name"]
STATION_DAY_KEY = [*INSTRUMENT_KEY, "date"]
LONG_COLUMNS = [*DAY_KEY, "hour", "epoch_s", "value", "validity"]
DAILY_COLUMNS = [*STATION_DAY_KEY, "valid_hours", "value_mean", "coverage_pct"]

ROW_REJECT_RULES = {
    "no_key": "station_id IS NULL OR pollutant_code IS NULL",
    "bad_date": "date IS NULL",
}
HAS_DAY_KEY = " AND ".join(f"{name} IS NOT NULL" for name in DAY_KEY)
IS_WHITELISTED = f"pollutant_name IN {WHITELIST}"

RAW_VALUES = f"array({', '.join(VALUE_COLUMNS)})"
RAW_FLAGS = f"array({', '.join(FLAG_COLUMNS)})"


def with_day_key(wide_df: DataFrame) -> DataFrame:
    """Add normalised ``station_id``, ``pollutant_code`` and ``date`` columns, null if invalid."""
    return wide_df.withColumns(
        {
            "station_id": identifier("estacio"),
            "pollutant_code": pollutant_code("codi_contaminant"),
            "date": try_make_date("any_num", "mes", "dia"),
        }
    )


def get_rejected_rows(wide_df: DataFrame) -> DataFrame:
    """Return the raw rows missing a station, code or valid date, with a rejection ``reason``."""
    return split_valid_invalid(with_day_key(wide_df), ROW_REJECT_RULES)[1].drop(
        *DAY_KEY
    )


def _parse_valid_value(text: Column, flag: Column) -> Column:
    return F.when(is_valid_flag(flag), number(text, allow_negative=False))


def parse_day_rows(wide_df: DataFrame) -> DataFrame:
    """Parse wide rows into day rows of valid, non-negative values, without deduplicating.

    Rows with an incomplete key get a null ``hourly`` and are dropped later, during deduplication.
    Spark would push a filter here below the projection and normalise every key twice.
    """
    valid_values = F.zip_with(F.expr(RAW_VALUES), F.expr(RAW_FLAGS), _parse_valid_value)
    return (
        with_day_key(wide_df)
        .withColumn("hourly", F.when(F.expr(HAS_DAY_KEY), valid_values))
        .selectExpr(f"* EXCEPT ({', '.join(VALUE_COLUMNS + FLAG_COLUMNS)})")
    )


def clean_days(wide_df: DataFrame) -> DataFrame:
    """Parse and deduplicate by station, code and date, keeping each hour's first valid value."""
    return merge_duplicate_days(parse_day_rows(wide_df), DAY_KEY)


def to_long_format(days_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Explode day rows into one row per reading, appending the SQL ``extra_exprs`` as columns."""
    hourly_df = explode_hours_with_epoch(days_df).withColumn("validity", F.expr("1Y"))
    return hourly_df.selectExpr(*LONG_COLUMNS, *extra_exprs)


def with_pollutant_names(readings_df: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Set ``pollutant_name`` from the lookup table, falling back to the code if unmatched."""
    lookup_df = codes_df.selectExpr(
        "pollutant_code AS _code", "pollutant_name AS _name"
    )
    return (
        readings_df.join(
            broadcast_if_small(lookup_df), F.expr("pollutant_code = _code"), "left"
        )
        .withColumn("pollutant_name", F.coalesce("_name", "pollutant_code"))
        .drop("_code", "_name")
    )


def filter_pollutants(
    readings_df: DataFrame, pollutants: Sequence[str] = WHITELIST
) -> DataFrame:
    """Lowercase ``pollutant_name`` and filter to the given pollutants."""
    normalised_df = readings_df.withColumn("pollutant_name", F.lower("pollutant_name"))
    return normalised_df.filter(F.col("pollutant_name").isin(*pollutants))


def filter_wide_by_pollutant(
    wide_df: DataFrame, codes_df: DataFrame, pollutants: Sequence[str]
) -> DataFrame:
    """Filter wide rows to the given pollutants before their hourly values are parsed."""
    coded_df = wide_df.withColumn("pollutant_code", pollutant_code("codi_contaminant"))
    return filter_pollutants(with_pollutant_names(coded_df, codes_df), pollutants).drop(
        "pollutant_code", "pollutant_name"
    )


def has_pollutant_code(code: str) -> Column:
    """Return a predicate matching wide rows whose normalised pollutant code equals ``code``."""
    return pollutant_code("codi_contaminant") == code


def has_date_in(dates: Sequence[date]) -> Column:
    """Return a predicate matching wide rows on ``dates`` that supports Parquet filter pushdown."""
    predicates = (
        f"(any_num = {day.year} AND mes = {day.month} AND dia = {day.day})"
        for day in dates
    )
    return F.expr(" OR ".join(predicates) or "false")


def daily_means(readings_df: DataFrame) -> DataFrame:
    """Compute daily ``valid_hours``, ``value_mean`` and ``coverage_pct`` by station and pollutant.

    Codes that share a name are aggregated together. If there is no ``pollutant_name`` column,
    the code is used as the name.
    """
    if "pollutant_name" not in readings_df.columns:
        require_columns(readings_df, ["pollutant_code"], "the readings table")
        readings_df = readings_df.withColumn("pollutant_name", F.col("pollutant_code"))
    if is_packed(readings_df):
        value_column = "hourly"
        valid_hours = F.sum(value_count())
        total = F.sum(sum_hourly_values())
    else:
        value_column = "value"
        valid_hours = F.count("value")
        total = F.sum("value")
    return (
        require_columns(
            readings_df, [*STATION_DAY_KEY, value_column], "the readings table"
        )
        .groupBy(*STATION_DAY_KEY)
        .agg(valid_hours.alias("valid_hours"), total.alias("total"))
        .selectExpr(
            *STATION_DAY_KEY,
            "valid_hours",
            "try_divide(total, valid_hours) AS value_mean",
            f"valid_hours / {HOURS_PER_DAY} * 100 AS coverage_pct",
        )
    )


def supported_daily_means(readings_df: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Compute each station's daily means of the supported pollutants from clean readings."""
    return daily_means(filter_pollutants(with_pollutant_names(readings_df, codes_df)))
