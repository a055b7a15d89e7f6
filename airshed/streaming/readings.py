"""Streaming jobs that maintain tables derived from wide-format readings.

Late data is always accepted, so no watermark could ever evict state. History is therefore kept in
the published tables, and each micro-batch rewrites only the partitions it changes. Each function
returns a writer; start it with a trigger, or pass it to ``inbox.run_available_now``. A table
supports only one writer at a time, so concurrent jobs need separate workspaces.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from airshed.functions.calendar import local_to_epoch
from airshed.jobs.incremental import DAILY, HOURLY, ReadingStore
from airshed.jobs.workspace import Workspace
from airshed.operators.columns import with_columns_no_pushdown
from airshed.operators.hourly import first_hour, hour_mask, last_hour
from airshed.plans import exposure, quality, readings
from airshed.rules import DEFAULT_POLLUTANT
from airshed.session import materialize, run_concurrently
from airshed.sources.layouts import partition_by_month
from airshed.streaming.inbox import for_each_batch

WEEKLY_EXPOSURE_TABLE = "live_weekly_exposure"
ALERTS_TABLE = "bound_alerts"
LATEST_READINGS_TABLE = "latest_readings"
INACTIVITY_TIMEOUT_S = 86_400


def _to_week_partition(day_part: str) -> str:
    day, bucket = day_part.split("_")
    year, week, _ = date.fromisoformat(day).isocalendar()
    return f"{year:04d}-W{week:02d}_{bucket}"


def stream_hourly(wide_df: DataFrame, store: ReadingStore) -> DataStreamWriter:
    """Upsert readings into the hourly table; quarantine rows without a station, code or date."""
    quarantine = store.out.table(f"quarantine/{HOURLY}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            store.out.spark,
            lambda: store.merge(readings.parse_day_rows(batch_df)),
            lambda: quarantine.append(readings.get_rejected_rows(batch_df), batch_id),
        )

    return for_each_batch(wide_df, store.out, HOURLY, process_batch)


def stream_daily(
    wide_df: DataFrame, store: ReadingStore, codes_df: DataFrame
) -> DataStreamWriter:
    """Update the hourly and daily tables, recomputing days that receive late data."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store.merge(readings.parse_day_rows(batch_df))
        store.refresh_daily(codes_df)

    return for_each_batch(wide_df, store.out, DAILY, process_batch)


def follow_weekly_exposure(
    wide_df: DataFrame,
    workspace: Workspace,
    school_map_df: DataFrame,
    codes_df: DataFrame,
    bounds_df: DataFrame,
    pollutant: str = DEFAULT_POLLUTANT,
) -> DataStreamWriter:
    """Incrementally update each school's weekly exposure to one pollutant.

    A changed week is overwritten for the whole bucket of stations, so a week with no usable days
    left is removed.
    """
    store = ReadingStore(workspace)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store.merge(
            readings.parse_day_rows(
                readings.filter_wide_by_pollutant(batch_df, codes_df, [pollutant])
            )
        )
        changed_parts, notes = store.backlog(WEEKLY_EXPOSURE_TABLE)
        if notes:
            week_parts = set(map(_to_week_partition, changed_parts))
            hourly_parts = workspace.table(HOURLY).version().parts
            source_parts = [
                part for part in hourly_parts if _to_week_partition(part) in week_parts
            ]
            readings_df = readings.with_pollutant_names(
                store.days(source_parts), codes_df
            )
            daily_df = readings.daily_means(
                readings.filter_pollutants(readings_df, [pollutant])
            )
            station_weeks_df = exposure.weekly_means(
                exposure.usable_days(daily_df, bounds_df)
            )
            exposure_df = exposure.expand_to_schools(
                station_weeks_df, school_map_df, "station_id"
            )
            workspace.table(WEEKLY_EXPOSURE_TABLE).write_parts(
                exposure_df, store.layout("year_week"), week_parts, **notes
            )

    return for_each_batch(wide_df, workspace, WEEKLY_EXPOSURE_TABLE, process_batch)


def stream_alerts(
    wide_df: DataFrame,
    workspace: Workspace,
    school_map_df: DataFrame,
    codes_df: DataFrame,
    bounds_df: DataFrame,
) -> DataStreamWriter:
    """Upsert one alert per station, pollutant and day with a valid hour above the QC maximum."""
    readings_df = readings.filter_pollutants(
        readings.with_pollutant_names(readings.parse_day_rows(wide_df), codes_df)
    )
    exceedances_df = (
        quality.with_bounds(readings_df, bounds_df)
        .withColumn("peak_value", F.array_max("hourly"))
        .filter("peak_value > max_value")
        .select(
            *readings.STATION_DAY_KEY,
            hour_mask("> max_value").alias("hours"),
            "peak_value",
        )
    )

    def aggregate_alerts(df: DataFrame) -> DataFrame:
        daily_df = df.groupBy(*readings.STATION_DAY_KEY).agg(
            F.expr("bit_or(hours) AS hours"), F.expr("max(peak_value) AS peak_value")
        )
        return exposure.with_school_count(daily_df, school_map_df).withColumns(
            {
                "first_hour": first_hour("hours"),
                "hours_over": F.expr("BIGINT(bit_count(hours))"),
            }
        )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        workspace.table(ALERTS_TABLE).merge(
            materialize(aggregate_alerts(batch_df)),
            partition_by_month(),
            aggregate_alerts,
        )

    return for_each_batch(exceedances_df, workspace, ALERTS_TABLE, process_batch)


def stream_latest_readings(
    wide_df: DataFrame, workspace: Workspace
) -> DataStreamWriter:
    """Maintain a snapshot of each instrument's latest reading and flag inactive instruments.

    This needs no history, only one row per instrument, which Spark's state store holds.
    """
    days_df = with_columns_no_pushdown(
        readings.parse_day_rows(wide_df), {"hours": hour_mask()}
    )
    latest_df = (
        days_df.filter("hours > 0")
        .withColumn("hour", last_hour("hours"))
        .groupBy(*readings.SERIES_KEY)
        .agg(
            F.expr(
                "max(struct(date, hour, ~row_id AS earliest, hourly[hour] AS value)) AS newest"
            )
        )
        .select(*readings.SERIES_KEY, "newest.date", "newest.hour", "newest.value")
        .withColumn("epoch_s", local_to_epoch("date", "hour"))
    )

    def publish_snapshot(batch_df: DataFrame, _batch_id: int) -> None:
        snapshot_df = batch_df.persist()
        try:
            inactivity_s = F.lit(snapshot_df.agg(F.max("epoch_s")).first()[0]) - F.col(
                "epoch_s"
            )
            workspace.table(LATEST_READINGS_TABLE).write(
                snapshot_df.withColumn("silent", inactivity_s > INACTIVITY_TIMEOUT_S)
            )
        finally:
            snapshot_df.unpersist()

    return for_each_batch(
        latest_df, workspace, LATEST_READINGS_TABLE, publish_snapshot
    ).outputMode("complete")
