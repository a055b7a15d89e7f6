"""Imputation of a station's missing days from the nearest station measuring the same pollutant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators.balance import fan_out_join
from airshed.operators.nearest import knn_self_join
from airshed.plans.readings import INSTRUMENT_KEY, STATION_DAY_KEY
from airshed.session import materialize

MIN_FIT_DAYS = 10
MIN_DONOR_SPAN = 0.000001


def _as_donor(usable_days: DataFrame) -> DataFrame:
    return usable_days.selectExpr(
        "station_id AS donor_id", "pollutant_name", "date", "value_agg AS donor_value"
    )


def fit_donor_regressions(usable_days: DataFrame, sites: DataFrame) -> DataFrame:
    """Fit a linear regression of each instrument's daily values on its donor station's."""
    instruments = materialize(
        usable_days.groupBy(*INSTRUMENT_KEY)
        .agg(F.expr("min(date) AS first_date"), F.expr("max(date) AS last_date"))
        .join(sites.select("station_id", "x_m", "y_m"), "station_id")
    )
    pair_columns = [*INSTRUMENT_KEY, "donor_id", "first_date", "last_date"]
    donor_pairs = knn_self_join(
        instruments, "station_id", "donor_id", by=["pollutant_name"]
    )
    return (
        usable_days.join(materialize(donor_pairs.select(*pair_columns)), INSTRUMENT_KEY)
        .join(_as_donor(usable_days), ["donor_id", "pollutant_name", "date"])
        .groupBy(*pair_columns)
        .agg(
            F.expr("count(*) AS fit_days"),
            F.expr("regr_slope(value_agg, donor_value) AS slope"),
            F.expr("regr_intercept(value_agg, donor_value) AS intercept"),
            F.expr("max(donor_value) - min(donor_value) AS donor_span"),
        )
        .filter(f"fit_days >= {MIN_FIT_DAYS} AND donor_span > {MIN_DONOR_SPAN}")
    )


def fill_gaps(usable_days: DataFrame, regressions: DataFrame) -> DataFrame:
    """Impute missing days in each instrument's date range from materialized donor regressions."""
    return (
        fan_out_join(
            _as_donor(usable_days), regressions, ["donor_id", "pollutant_name"]
        )
        .filter("date BETWEEN first_date AND last_date")
        .join(usable_days, STATION_DAY_KEY, "left_anti")
        .selectExpr(
            *STATION_DAY_KEY,
            "donor_id",
            "fit_days",
            "greatest(intercept + slope * donor_value, 0D) AS filled_value",
        )
    )
