"""Validate, clean and aggregate externally produced exposure tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.calendar import iso_date
from airshed.functions.text import folded, number
from airshed.jobs import stages
from airshed.jobs.workspace import Workspace, format_check_results
from airshed.plans.archive import (
    aggregate_archive_weekly,
    check_archive,
    normalize_archive,
)
from airshed.plans.exposure import EXPOSURE_COLUMNS
from airshed.plans.quality import IS_OK, with_qc_flag
from airshed.rules import MIN_COVERAGE_PCT
from airshed.session import create_literal_df, run_concurrently
from airshed.sources.inputs import SCHEMAS, InputError, require_columns

ARCHIVE = "exposure_archive"


def validate_and_publish(
    workspace: Workspace, archive_df: DataFrame, name: str = ARCHIVE
) -> DataFrame:
    """Run and report a table's acceptance checks, and publish it only if all of them pass."""
    checks_df = check_archive(require_columns(archive_df, SCHEMAS[ARCHIVE], name))
    check_results = checks_df.collect()
    violations = {row.check_name: row.violations for row in check_results}
    results_df = create_literal_df(
        workspace.spark, check_results, checks_df.schema.toDDL()
    )
    report_df = workspace.report(
        f"{name}_checks", results_df, format_check_results(violations)
    )
    workspace.enforce(name, violations)
    if not any(violations.values()):
        workspace.write(name, archive_df)
    return report_df


def clean_in_place(
    workspace: Workspace, bounds: DataFrame, name: str = ARCHIVE
) -> DataFrame:
    """Overwrite a published table with its valid rows; return them plus all quarantined rows.

    Only the first run backs up the original. Rows that fail QC are quarantined under their source
    version before that version is replaced, so an interrupted run is safe to retry.
    """
    table = workspace.table(name)
    backup = workspace.table(f"backups/{name}")
    quarantine = workspace.table(f"quarantine/{name}")
    version = table.version()
    original_df = require_columns(table.read(version), SCHEMAS[ARCHIVE], name)
    if not backup.exists():
        backup.write(original_df)
    flagged_df = with_qc_flag(
        original_df.withColumn("pollutant_name", folded("pollutant_name")), bounds
    )
    draft, _, input_count = run_concurrently(
        workspace.spark,
        lambda: workspace.draft(name, flagged_df.filter(IS_OK)),
        lambda: quarantine.write_part(
            flagged_df.filter(f"NOT {IS_OK}"), f"version-{version.number}"
        ),
        original_df.count,
    )
    valid_count = draft.counts["rows"]
    valid_df = workspace.publish(
        draft, {"input_rows": input_count, "flagged_rows": input_count - valid_count}
    )
    return valid_df.unionByName(quarantine.read())


def publish_archive_weekly_means(
    workspace: Workspace, archive_df: DataFrame, bounds: DataFrame
) -> DataFrame:
    """Publish the weekly means of an archive, checking that at least one date can be parsed."""
    draft, no_valid_dates = run_concurrently(
        workspace.spark,
        lambda: workspace.draft(
            "archive_weekly_exposure", aggregate_archive_weekly(archive_df, bounds)
        ),
        archive_df.filter(iso_date("date_text").isNotNull()).isEmpty,
    )
    return workspace.publish(
        draft, violations={"some_date_parses": int(no_valid_dates)}
    )


def check_exposure_csv(
    workspace: Workspace,
    path: str,
    bounds: DataFrame,
    min_coverage_pct: float = MIN_COVERAGE_PCT,
) -> DataFrame:
    """Read daily exposure CSV files and publish the clean rows, quality report and weekly means.

    The files must have the columns of the daily export. Unparseable numbers become null.
    """
    try:
        reader = workspace.spark.read.options(header=True, escape='"', multiLine=True)
        raw_df = reader.csv(path, enforceSchema=False)
    except AnalysisException as error:
        raise InputError(f"no exposure can be read at {path}") from error
    typed_cols = {
        "date_text": F.col("date"),
        **{name: number(name) for name in ("value_agg", "coverage_pct")},
        **{
            name: number(name).try_cast("bigint")
            for name in ("valid_hours", "station_count")
        },
    }
    normalized_df = normalize_archive(
        require_columns(raw_df, EXPOSURE_COLUMNS, path).withColumns(typed_cols)
    )
    flagged_df = workspace.write("checked_sheet", with_qc_flag(normalized_df, bounds))
    stages.publish_quality_report(workspace, flagged_df, min_coverage_pct)
    clean_df = stages.publish_by_flag(workspace, flagged_df, min_coverage_pct)
    return publish_archive_weekly_means(workspace, clean_df, bounds)
