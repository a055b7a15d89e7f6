"""Data quality checks: row-level rejection reasons and table-level violation counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps rule names to SQL conditions, in evaluation order.
Rules = Mapping[str, str]


def first_matching_case(cases: Rules, otherwise: str | None = None) -> Column:
    """Build a CASE expression that returns the name of the first true condition."""
    branches = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in cases.items()
    )
    return F.expr(
        f"CASE {branches} ELSE {repr(otherwise) if otherwise else 'NULL'} END"
    )


def split_valid_invalid(
    df: DataFrame, rejection_rules: Rules
) -> tuple[DataFrame, DataFrame]:
    """Split into valid and invalid rows; invalid rows get the first matching rule as ``reason``."""
    labelled_df = df.withColumn("reason", first_matching_case(rejection_rules))
    return labelled_df.filter("reason IS NULL").drop("reason"), labelled_df.filter(
        "reason IS NOT NULL"
    )


def count_violations(rule: str) -> Column:
    """Build an aggregate that counts the rows where ``rule`` is false or null."""
    return F.expr(f"count_if(({rule}) IS NOT TRUE)")


def evaluate_checks(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Evaluate aggregate ``checks`` in one pass, returning ``violations`` per ``check_name``."""
    counts = df.agg(*(count.alias(name) for name, count in checks.items()))
    return counts.unpivot([], list(checks), "check_name", "violations").selectExpr(
        "check_name", "BIGINT(coalesce(violations, 0)) AS violations"
    )


def check_expectations(
    df: DataFrame, rules: Rules, unique_key: Sequence[str]
) -> DataFrame:
    """Validate rows against ``rules`` and check ``unique_key`` for duplicates (``key_unique``).

    The result has one row per rule: ``check_name``, ``rows_checked``, ``violations`` and
    ``passed``. The table is read once.
    """
    counts_by_key = df.groupBy(*unique_key).agg(
        F.expr("count(*) AS rows_checked"),
        F.expr("count(*) - 1 AS key_unique"),
        *(count_violations(rule).alias(name) for name, rule in rules.items()),
    )
    check_names = [*rules, "key_unique"]
    totals = counts_by_key.selectExpr(
        *(
            f"coalesce(sum({name}), 0) AS {name}"
            for name in ("rows_checked", *check_names)
        )
    )
    return totals.unpivot(
        "rows_checked", check_names, "check_name", "violations"
    ).selectExpr("check_name", "rows_checked", "violations", "violations = 0 AS passed")
