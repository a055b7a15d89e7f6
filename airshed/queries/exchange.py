"""Import and export queries for CSV files, point layers and the manually maintained archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs import archive, exchange, ingest
from airshed.jobs.workspace import Workspace
from airshed.plans.study import Study
from airshed.session import new_temp_path
from airshed.sources.deliveries import Deliveries, Records
from airshed.sources.inputs import read_input


def _ingest_deliveries(
    spark: SparkSession, data_dir: str, kind: str
) -> tuple[Workspace, Records]:
    workspace = Workspace.fresh(spark, f"csv-{kind}")
    return workspace, ingest.load_raw_records(
        workspace, Deliveries.read(spark, data_dir).of_kind(kind)
    )


def csv_input_precheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each input file's encoding and separator, and check for the required columns."""
    results_df = ingest.precheck_files(
        Workspace.fresh(spark, "precheck"), Deliveries.read(spark, data_dir)
    )
    return results_df.select(
        "file_id", "status", "encoding", "separator", "missing_columns"
    )


def csv_stations_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest station files in any CSV dialect and return one point per station."""
    return ingest.ingest_stations(
        *_ingest_deliveries(spark, data_dir, "stations")
    ).select(
        "station_id",
        *ingest.FILE_ORDER,
        "lon",
        "lat",
        "nom_cabina",
        "nom_districte",
        "nom_barri",
    )


def csv_schools_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest one point per school, using the best coordinate source of each directory file."""
    return ingest.ingest_schools(*_ingest_deliveries(spark, data_dir, "schools")).drop(
        "municipality"
    )


def csv_readings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all readings files and return clean hourly readings with their provenance."""
    return ingest.ingest_readings(
        *_ingest_deliveries(spark, data_dir, "readings")
    ).drop("validity")


def csv_exposure_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute clean daily school exposure end to end from the raw CSV files."""
    study = Study(spark, data_dir)
    output_dir = new_temp_path(spark, "csv-run")
    clean_df = ingest.run_from_csv(
        spark, data_dir, output_dir, codes=study.codes, bounds=study.bounds
    )
    return clean_df.select(
        *("school_id", "pollutant_name", "date", "station_id"),
        *("value_agg", "valid_hours", "coverage_pct"),
    )


def readings_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the supported readings as sorted CSV in local time and read them back."""
    workspace = Workspace.fresh(spark, "readings-export")
    return exchange.export_readings(
        workspace, Study(spark, data_dir).supported_days
    ).selectExpr(
        *("station_id", "pollutant_code", "pollutant_name"),
        *("datetime AS datetime_text", "epoch_s", "value", "validity"),
    )


def station_points_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the station points as a Parquet layer with WKB geometry and read them back."""
    workspace = Workspace.fresh(spark, "points-export")
    layer_df = exchange.export_points(
        workspace, "stations", Study(spark, data_dir).stations
    )
    return layer_df.selectExpr(
        "row_id", "station_id", "hex(geometry) AS wkb_hex", "lon", "lat", "crs"
    )


def place_layers_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the external point layers, returning each feature's lon/lat or rejection reason."""
    features_df = read_input(spark, data_dir, "place_layers")
    imported_df = exchange.import_places(Workspace.fresh(spark, "places"), features_df)
    return imported_df.select("feature_id", "layer_name", "status", "lon", "lat")


def archive_qc_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a copy of the archive in place twice and return every row with its QC flag."""
    study = Study(spark, data_dir)
    workspace = Workspace.fresh(spark, "archive")
    workspace.write(archive.ARCHIVE, study.read("exposure_archive"))
    archive.clean_in_place(workspace, study.bounds)
    return archive.clean_in_place(workspace, study.bounds).drop(
        "coverage_pct", "method_code"
    )


def archive_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archive rows that violate each data quality rule required for publishing."""
    archive_df = read_input(spark, data_dir, "exposure_archive")
    return archive.validate_and_publish(
        Workspace.fresh(spark, "archive-checks"), archive_df
    )


def archive_weekly_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each school's ISO-week means from the complete, in-bounds archive rows."""
    study = Study(spark, data_dir)
    workspace = Workspace.fresh(spark, "archive-weeks")
    return archive.publish_archive_weekly_means(
        workspace, study.read("exposure_archive"), study.bounds
    )
