"""Derive the exposure pipeline's tables from one input directory without publishing them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from airshed.functions.projection import with_utm_coordinates
from airshed.operators.balance import repartition_if_small
from airshed.plans import exposure, readings
from airshed.plans.places import decode_layer
from airshed.plans.schools import locate_schools, with_geo_source
from airshed.plans.stations import validate_stations, station_points
from airshed.session import materialize, run_concurrently
from airshed.sources.inputs import read_input


@dataclass(eq=False)
class Study:
    """Lazily derives each table from the raw inputs on first access.

    If ``pollutants`` or ``condition`` is set, the wide rows are filtered before parsing.
    Materialized tables are computed once and written to the shared directory, so they are cheap
    to read again.
    """

    spark: SparkSession
    data_dir: str
    pollutants: Sequence[str] | None = None
    condition: Column | None = None

    def read(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_input(self.spark, self.data_dir, name)

    @cached_property
    def codes(self) -> DataFrame:
        """The pollutant code lookup table."""
        return self.read("pollutant_codes")

    @cached_property
    def bounds(self) -> DataFrame:
        """The plausible range of each pollutant."""
        return self.read("pollutant_bounds")

    @cached_property
    def wide(self) -> DataFrame:
        """The raw wide rows that match the study's filters, partitioned for parallel parsing."""
        filtered_df = source_df = self.read("air_readings_wide")
        if self.condition is not None:
            filtered_df = filtered_df.filter(self.condition)
        if self.pollutants is not None:
            filtered_df = readings.filter_wide_by_pollutant(
                filtered_df, self.codes, self.pollutants
            )
        return repartition_if_small(filtered_df, ["row_id"], source_df)

    @cached_property
    def days(self) -> DataFrame:
        """The clean readings of every pollutant code, packed as day rows."""
        return readings.clean_days(self.wide).drop("origins")

    @cached_property
    def supported_days(self) -> DataFrame:
        """The day rows of the supported pollutants, with ``pollutant_name``."""
        return readings.filter_pollutants(
            readings.with_pollutant_names(self.days, self.codes)
        )

    @cached_property
    def daily(self) -> DataFrame:
        """Each station's daily mean and coverage."""
        return readings.daily_means(self.supported_days)

    @cached_property
    def usable_days(self) -> DataFrame:
        """The station days with sufficient coverage and a mean within bounds."""
        return exposure.usable_days(self.daily, self.bounds)

    @cached_property
    def station_weeks(self) -> DataFrame:
        """Each station's weekly means over its usable days."""
        return exposure.weekly_means(self.usable_days)

    @cached_property
    def stations(self) -> DataFrame:
        """The valid rows of the station catalog."""
        return validate_stations(self.read("station_catalog"))[0]

    @cached_property
    def sites(self) -> DataFrame:
        """One point per station (materialized)."""
        return materialize(station_points(self.stations))

    @cached_property
    def schools(self) -> DataFrame:
        """One point per school in the default municipality."""
        return locate_schools(with_geo_source(self.read("school_directory")))

    @cached_property
    def school_points(self) -> DataFrame:
        """Each school's UTM coordinates (materialized)."""
        return materialize(
            with_utm_coordinates(self.schools).select("school_id", "x_m", "y_m")
        )

    @cached_property
    def places(self) -> DataFrame:
        """The valid points from the external layers."""
        features_df = decode_layer(self.read("place_layers"))
        return features_df.filter("status = 'ok'").select(
            "feature_id", "layer_name", "lon", "lat"
        )

    @cached_property
    def school_map(self) -> DataFrame:
        """Each school's name, coordinates, nearest station and distance to it (materialized)."""
        schools_df, sites_df = run_concurrently(
            self.spark, lambda: self.schools, lambda: self.sites
        )
        points_df = schools_df.select("school_id", "school_name", "lon", "lat")
        return materialize(exposure.assign_nearest_station(points_df, sites_df))

    def with_school_map(self, station_metrics_df: DataFrame) -> list[DataFrame]:
        """Return the station metrics and ``school_map``, materialized concurrently."""
        return run_concurrently(
            self.spark, lambda: materialize(station_metrics_df), lambda: self.school_map
        )

    def with_sites(self, station_metrics_df: DataFrame) -> list[DataFrame]:
        """Return the station metrics and ``sites``, materialized concurrently."""
        return run_concurrently(
            self.spark, lambda: materialize(station_metrics_df), lambda: self.sites
        )

    def with_points(self, station_metrics_df: DataFrame) -> list[DataFrame]:
        """Return the station metrics, ``school_points`` and ``sites``, materialized concurrently."""
        return run_concurrently(
            self.spark,
            lambda: materialize(station_metrics_df),
            lambda: self.school_points,
            lambda: self.sites,
        )
