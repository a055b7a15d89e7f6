"""Final acceptance checks, recomputed from the published tables of a run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.jobs.stages import MISSING_KEY_POLLUTANTS_SQL
from airshed.jobs.workspace import Workspace, format_check_results
from airshed.operators.expectations import evaluate_checks, count_violations
from airshed.operators.hourly import count_duplicate_hours
from airshed.plans.quality import exposure_rules
from airshed.plans.readings import DAY_KEY, IS_WHITELISTED
from airshed.rules import (
    MAP_ENVELOPE,
    MIN_COVERAGE_PCT,
    OZONE_CODE,
    LOW_SCHOOL_COUNT_THRESHOLD,
)
from airshed.session import create_literal_df


def _check_pollutant_names(supported_df: DataFrame) -> DataFrame:
    checks = {
        "o3_only_code_9": f"count_if(pollutant_name = 'o3' AND pollutant_code <> '{OZONE_CODE}')",
        "names_whitelisted": f"sum(IF({IS_WHITELISTED}, 0, count))",
        "key_pollutants_present": MISSING_KEY_POLLUTANTS_SQL,
    }
    code_counts_df = supported_df.groupBy("pollutant_name", "pollutant_code").count()
    return evaluate_checks(
        code_counts_df, {name: F.expr(sql) for name, sql in checks.items()}
    )


def _check_reading_keys(supported_df: DataFrame, located_df: DataFrame) -> DataFrame:
    """Count duplicate and unmatched readings, comparing each day's hours as a bitmask."""
    hour_mask = F.expr("bit_or(shiftleft(1L, hour))")
    supported_days_df = supported_df.groupBy(*DAY_KEY).agg(
        count_duplicate_hours().alias("repeats"), hour_mask.alias("hours")
    )
    located_days_df = located_df.groupBy(*DAY_KEY).agg(hour_mask.alias("found"))
    missing_count_sql = (
        "IF(found IS NULL, bit_count(hours) + repeats, bit_count(hours & ~found))"
    )
    return evaluate_checks(
        supported_days_df.join(located_days_df, DAY_KEY, "left"),
        {
            "readings_unique": F.sum("repeats"),
            "readings_have_station": F.expr(f"sum({missing_count_sql})"),
        },
    )


def validate(out: Workspace, min_coverage_pct: float = MIN_COVERAGE_PCT) -> DataFrame:
    """Publish and return violation counts per check; ``overall`` is the number of failed checks.

    Failures are logged or, in strict mode, raised after the report is written.
    """
    supported_df = out.read("readings_whitelisted")
    constraints = " AND ".join(
        f"({rule})" for rule in exposure_rules(min_coverage_pct).values()
    )
    table_checks = {
        "schools_clean": {
            "enough_schools": F.expr(f"INT(count(*) <= {LOW_SCHOOL_COUNT_THRESHOLD})")
        },
        "school_station_map": {
            "schools_mapped": count_violations("station_id IS NOT NULL")
        },
        "school_exposure_qc": {"exposure_constraints": count_violations(constraints)},
        "school_map_features": {
            "map_not_empty": F.expr("INT(count(*) = 0)"),
            "map_extent": count_violations(MAP_ENVELOPE.contains()),
        },
    }
    check_results = [
        _check_pollutant_names(supported_df),
        _check_reading_keys(supported_df, out.read("readings_with_coords")),
        *(
            evaluate_checks(out.read(table), checks)
            for table, checks in table_checks.items()
        ),
    ]
    violations = dict(reduce(DataFrame.union, check_results).collect())
    violations["overall"] = sum(count > 0 for count in violations.values())
    results_df = create_literal_df(
        out.spark,
        [(check, count, count == 0) for check, count in violations.items()],
        "check_name string, violations bigint, passed boolean",
    )
    report_df = out.report("validation", results_df, format_check_results(violations))
    out.enforce("the run", violations)
    return report_df
