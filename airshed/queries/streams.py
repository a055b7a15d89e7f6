"""Queries that backfill the streaming jobs from stored inputs in several micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs.incremental import ReadingStore
from airshed.jobs.workspace import Workspace
from airshed.plans.readings import SERIES_KEY, STATION_DAY_KEY
from airshed.plans.study import Study
from airshed.session import run_concurrently
from airshed.streaming import deliveries, readings
from airshed.streaming.inbox import run_available_now, replay

_WIDE_TABLE = "air_readings_wide"


def _prepare_stream_and_school_map(study: Study) -> list[DataFrame]:
    spark = study.spark
    return run_concurrently(
        spark,
        lambda: replay(spark, study.data_dir, _WIDE_TABLE),
        lambda: study.school_map,
    )


def stream_readings_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the wide rows and return the clean hourly table, including late-arriving data."""
    store = ReadingStore(Workspace.fresh(spark, "stream-hourly"))
    run_available_now(
        readings.stream_hourly(replay(spark, data_dir, _WIDE_TABLE), store)
    )
    return store.readings().drop("validity")


def stream_station_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the wide rows and return the daily means, updated as late readings arrive."""
    study = Study(spark, data_dir)
    store = ReadingStore(Workspace.fresh(spark, "stream-daily"))
    run_available_now(
        readings.stream_daily(replay(spark, data_dir, _WIDE_TABLE), store, study.codes)
    )
    return store.daily()


def stream_weekly_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the wide rows and return each school's incrementally updated weekly no2 exposure."""
    study = Study(spark, data_dir)
    workspace = Workspace.fresh(spark, "stream-weekly")
    wide_stream, school_map = _prepare_stream_and_school_map(study)
    run_available_now(
        readings.follow_weekly_exposure(
            wide_stream, workspace, school_map, study.codes, study.bounds
        )
    )
    return workspace.read(readings.WEEKLY_EXPOSURE_TABLE).select(
        "school_id", "year_week", "w_sum", "value_week"
    )


def stream_bound_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per station, pollutant and day with a streamed value above its upper bound."""
    study = Study(spark, data_dir)
    workspace = Workspace.fresh(spark, "stream-alerts")
    wide_stream, school_map = _prepare_stream_and_school_map(study)
    run_available_now(
        readings.stream_alerts(
            wide_stream, workspace, school_map, study.codes, study.bounds
        )
    )
    alerts = workspace.read(readings.ALERTS_TABLE)
    return alerts.select(
        *STATION_DAY_KEY, "first_hour", "hours_over", "peak_value", "schools"
    )


def stream_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's latest streamed reading and whether it has stopped reporting."""
    workspace = Workspace.fresh(spark, "stream-board")
    run_available_now(
        readings.stream_latest_readings(replay(spark, data_dir, _WIDE_TABLE), workspace)
    )
    return workspace.read(readings.LATEST_READINGS_TABLE).select(
        *SERIES_KEY, "date", "hour", "epoch_s", "value", "silent"
    )


def stream_csv_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each delivered file exactly once on arrival and return the ingestion ledger."""
    workspace = Workspace.fresh(spark, "stream-inbox")
    run_available_now(
        deliveries.stream_deliveries(
            replay(spark, data_dir, "csv_deliveries"), workspace
        )
    )
    return workspace.read(deliveries.LEDGER_TABLE)
