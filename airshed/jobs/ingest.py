"""Ingest raw CSV files into clean station, school, reading and daily exposure tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.projection import with_utm_coordinates
from airshed.functions.text import whole_number
from airshed.jobs.stages import publish_quality_report, quarantine_schools
from airshed.jobs.workspace import Workspace
from airshed.operators.balance import lookup_join
from airshed.operators.dedup import keep_first
from airshed.plans import exposure, quality, readings
from airshed.plans.places import tag_crs
from airshed.plans.schools import locate_schools, with_axes_repaired, with_geo_source
from airshed.plans.stations import STATION_REJECT_RULES, validate_stations
from airshed.rules import DEFAULT_MUNICIPALITY, Settings
from airshed.session import materialize, run_concurrently
from airshed.sources.deliveries import KINDS, Deliveries, Records
from airshed.sources.files import Folder
from airshed.sources.inputs import InputError, load_standard_pollutants, write_input

FILE_ORDER = ["file_id", "record_no"]
_RECORDS_PER_FILE = 1 << 32


def precheck_files(workspace: Workspace, deliveries: Deliveries) -> DataFrame:
    """Publish each file's status, dialect and missing columns; check each kind has a valid file."""
    report_df = deliveries.inspect().withColumn(
        "missing_columns", F.array_size("missing_names")
    )
    valid_count_exprs = {
        kind: f"count_if(kind = '{kind}' AND status = 'ok')" for kind in KINDS
    }
    draft = workspace.draft("reports/precheck", report_df, measures=valid_count_exprs)
    violations = {f"{kind}_file_usable": int(draft.counts[kind] == 0) for kind in KINDS}
    return workspace.publish(draft, violations=violations)


def load_raw_records(workspace: Workspace, deliveries: Deliveries) -> Records:
    """Parse raw files into records; quarantine rejected files and malformed records."""
    records = deliveries.parse()
    run_concurrently(
        workspace.spark,
        lambda: workspace.quarantine("refused_files", records.refused_files()),
        lambda: workspace.quarantine("malformed_records", records.malformed()),
    )
    return records


def ingest_stations(workspace: Workspace, records: Records) -> DataFrame:
    """Publish each station's first valid record; quarantine those without an ID or coordinates."""
    valid_df, rejected_df = validate_stations(records.accepted("stations"))
    published_df, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.write(
            "stations", tag_crs(keep_first(valid_df, ["station_id"], FILE_ORDER))
        ),
        lambda: workspace.quarantine("stations", rejected_df, STATION_REJECT_RULES),
    )
    return published_df


def ingest_schools(
    workspace: Workspace, records: Records, municipality: str = DEFAULT_MUNICIPALITY
) -> DataFrame:
    """Publish each school's first valid record, choosing the coordinate source per file.

    Records without an ID are quarantined.
    """
    raw_df = records.accepted("schools")
    schools_df, _ = run_concurrently(
        workspace.spark,
        lambda: with_geo_source(raw_df, by=["file_id"]),
        lambda: quarantine_schools(workspace, "schools", raw_df),
    )
    return workspace.write(
        "schools", tag_crs(locate_schools(schools_df, municipality, FILE_ORDER))
    )


def _with_row_id(df: DataFrame) -> DataFrame:
    """Add a ``row_id`` ordered by file and record number, as a decimal if bigint could overflow."""
    fits_bigint = df.filter(
        f"abs(DOUBLE(file_id)) >= {(1 << 62) // _RECORDS_PER_FILE}"
    ).isEmpty()
    file_id = "file_id" if fits_bigint else "CAST(file_id AS DECIMAL(19))"
    return df.withColumn(
        "row_id", F.expr(f"{file_id} * {_RECORDS_PER_FILE} + record_no")
    )


def _parse_wide_rows(records: Records) -> DataFrame:
    df = _with_row_id(records.accepted("readings"))
    return df.withColumns(
        {name: whole_number(name) for name in ("any_num", "mes", "dia")}
    )


def _publish_readings(
    workspace: Workspace, name: str, df: DataFrame, wide_df: DataFrame
) -> DataFrame:
    """Publish a table derived from wide rows; quarantine those without a station, code or date."""
    published_df, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.write(name, df),
        lambda: workspace.quarantine(
            "readings", readings.get_rejected_rows(wide_df), readings.ROW_REJECT_RULES
        ),
    )
    return published_df


def ingest_readings(workspace: Workspace, records: Records) -> DataFrame:
    """Publish the clean hourly readings, each with its source file ID and record number."""
    wide_df = _parse_wide_rows(records)
    record_no = f"pmod(origins[hour], {_RECORDS_PER_FILE})"
    long_df = readings.to_long_format(
        readings.clean_days(wide_df),
        f"(origins[hour] - {record_no}) DIV {_RECORDS_PER_FILE} AS file_id",
        f"BIGINT({record_no}) AS record_no",
    )
    return _publish_readings(workspace, "readings_long", long_df, wide_df)


def import_inputs(spark: SparkSession, csv_dir: str, input_dir: str) -> None:
    """Import raw CSV files into a new input folder, with the standard pollutant codes and bounds.

    Records are stored uncleaned so that the full pipeline and the reports can process them. Only
    swapped school coordinates are fixed here, while each row's source file is still known. The
    year of a station list is extracted from its file name.
    """
    if Folder(spark, input_dir).names():
        raise InputError(f"{input_dir} is not empty; import into a new folder")
    records = load_raw_records(
        Workspace(spark, str(input_dir)), Deliveries.read(spark, csv_dir)
    )
    year_sql = (
        "coalesce(try_cast(regexp_extract(file_name, '(19|20)[0-9]{2}', 0) AS INT), 0)"
    )
    files_df = materialize(
        records.lines.filter("record_no = 0").selectExpr(
            "file_id",
            "file_name AS source_file",
            "received_at",
            f"{year_sql} AS list_year",
        )
    )
    schools_df = with_axes_repaired(records.accepted("schools"), ["file_id"])
    codes, bounds = load_standard_pollutants(spark)
    tables = {
        "station_catalog": lookup_join(
            _with_row_id(records.accepted("stations")), files_df, ["file_id"]
        ),
        "school_directory": _with_row_id(schools_df),
        "air_readings_wide": lookup_join(
            _parse_wide_rows(records), files_df, ["file_id"]
        ),
        "pollutant_codes": codes,
        "pollutant_bounds": bounds,
    }
    run_concurrently(
        spark,
        *(partial(write_input, df, input_dir, name) for name, df in tables.items()),
    )


def run_from_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: Settings = Settings(),
    codes: DataFrame | None = None,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Publish clean daily exposure as CSV from a folder holding CSV files or a table of them.

    ``codes`` and ``bounds`` default to the standard pollutant lookup tables.
    """
    standard_codes, standard_bounds = load_standard_pollutants(spark)
    codes = standard_codes if codes is None else codes
    bounds = standard_bounds if bounds is None else bounds
    workspace = Workspace(spark, str(output_dir))
    records = load_raw_records(workspace, Deliveries.read(spark, input_dir))

    def flag_station_days() -> DataFrame:
        wide_df = _parse_wide_rows(records)
        means_df = readings.supported_daily_means(readings.clean_days(wide_df), codes)
        daily_df = _publish_readings(workspace, "station_daily", means_df, wide_df)
        covered_df = exposure.filter_by_coverage(daily_df, settings.min_coverage_pct)
        return materialize(quality.with_qc_flag(covered_df, bounds))

    def map_schools_to_stations() -> DataFrame:
        stations_df, schools_df = run_concurrently(
            spark,
            lambda: ingest_stations(workspace, records),
            lambda: ingest_schools(workspace, records, settings.municipality),
        )
        points_df = schools_df.select("school_id", "lon", "lat")
        assignments_df = exposure.assign_nearest_station(
            points_df, with_utm_coordinates(stations_df)
        )
        return workspace.write("school_station_map", assignments_df.drop("x_m", "y_m"))

    flagged_df, school_map_df = run_concurrently(
        spark, flag_station_days, map_schools_to_stations
    )
    exposure_df = exposure.expand_to_schools(flagged_df, school_map_df, "station_id")
    weighted_df = exposure.with_school_weights(flagged_df, school_map_df)
    rules = quality.exposure_rules(settings.min_coverage_pct)
    draft, _, _ = run_concurrently(
        spark,
        lambda: workspace.draft(
            "exports/clean_exposure",
            exposure_df.filter(quality.IS_OK),
            rules,
            format="csv",
        ),
        lambda: workspace.quarantine(
            "school_exposure_qc", exposure_df.filter(f"NOT {quality.IS_OK}")
        ),
        lambda: publish_quality_report(
            workspace, weighted_df, settings.min_coverage_pct, "schools"
        ),
    )
    return workspace.publish(draft)
