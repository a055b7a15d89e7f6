"""Output directory whose tables follow the write-audit-publish pattern."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from airshed.operators.expectations import Rules, count_violations
from airshed.session import new_temp_path
from airshed.sources.layouts import PartitionLayout
from airshed.sources.tables import ExportTable, Table, TableVersion

log = logging.getLogger(__name__)


class ChecksFailedError(RuntimeError):
    """Raised when acceptance checks fail in strict mode."""

    def __init__(self, table: str, violations: Mapping[str, int]) -> None:
        super().__init__(f"{table} failed its checks: {dict(violations)}")
        self.table = table
        self.violations = violations


class PublishHeld(RuntimeError):
    """Raised to stop a job once the table named by ``hold`` is staged, before publishing it."""


@dataclass(frozen=True)
class StagedTable:
    """A written but unpublished table, with the metrics collected during the write."""

    name: str
    version: TableVersion
    rows: DataFrame
    counts: Mapping[str, Any]
    violations: Mapping[str, int]


def format_check_results(violations: Mapping[str, int]) -> list[str]:
    """Return one PASS or FAIL line per check."""
    return [
        f"FAIL {check} ({count} violations)" if count else f"PASS {check}"
        for check, count in violations.items()
    ]


def format_metrics(metrics: Row) -> list[str]:
    """Return one ``name: value`` line per metric."""
    return [f"{name}: {value}" for name, value in metrics.asDict().items()]


@dataclass(frozen=True)
class Workspace:
    """The tables under ``path``, with their ``quarantine/``, ``reports/`` and ``exports/``.

    A failed check is recorded with its table; if ``strict``, it fails the job instead and leaves
    the published table unchanged. ``labels`` are recorded with every table. The table named by
    ``hold`` is staged for inspection but not published, and the job stops there.
    """

    spark: SparkSession
    path: str
    strict: bool = False
    labels: Mapping[str, Any] = field(default_factory=dict)
    hold: str | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> Workspace:
        """Create a workspace in the session's shared temporary directory."""
        return cls(spark, new_temp_path(spark, label))

    def table(self, name: str) -> Table:
        """Return a handle to the named table, whether or not it has been published."""
        table_cls = ExportTable if name.startswith("exports/") else Table
        return table_cls(self.spark, f"{self.path}/{name}")

    def read(self, name: str) -> DataFrame:
        """Read the published version of a table."""
        return self.table(name).read()

    def draft(
        self,
        name: str,
        rows: DataFrame,
        rules: Rules | None = None,
        measures: Mapping[str, str] | None = None,
        format: str = "parquet",
        layout: PartitionLayout | None = None,
        **options: str,
    ) -> StagedTable:
        """Stage a table, computing row count, rule violations and SQL ``measures`` in one pass."""
        rules = rules or {}
        measures = {"rows": "count(*)", **(measures or {})}
        observation = Observation()
        observed_df = rows.observe(
            observation,
            *(
                F.expr(f"{aggregate} AS {metric}")
                for metric, aggregate in measures.items()
            ),
            *(count_violations(rule).alias(check) for check, rule in rules.items()),
        )
        table = self.table(name)
        version = table.draft(observed_df, layout, format, **options)
        metrics = observation.get
        counts = {metric: metrics[metric] for metric in measures}
        violations = {check: metrics[check] for check in rules}
        return StagedTable(name, version, table.read(version), counts, violations)

    def enforce(self, name: str, violations: Mapping[str, int]) -> None:
        """If any check has violations, raise in strict mode and log a warning otherwise."""
        failed = {check: count for check, count in violations.items() if count}
        if failed and self.strict:
            raise ChecksFailedError(name, failed)
        if failed:
            log.warning("%s failed its checks: %s", name, failed)

    def publish(
        self,
        staged: StagedTable,
        counts: Mapping[str, Any] | None = None,
        violations: Mapping[str, int] | None = None,
    ) -> DataFrame:
        """Publish a staged table, merging in extra counts and violations; return it as stored."""
        counts = {**staged.counts, **(counts or {})}
        violations = {**staged.violations, **(violations or {})}
        self.enforce(staged.name, violations)
        if staged.name == self.hold:
            raise PublishHeld(f"{staged.name} is written but not published")
        table = self.table(staged.name)
        table.publish(
            staged.version, counts=counts, violations=violations, **self.labels
        )
        log.info("published %s: %s", table.folder.path, counts)
        return (
            table.read(staged.version)
            if isinstance(table, ExportTable)
            else staged.rows
        )

    def write(
        self, name: str, rows: DataFrame, layout: PartitionLayout | None = None
    ) -> DataFrame:
        """Publish a table that has no checks; return it as stored."""
        return self.publish(self.draft(name, rows, layout=layout))

    def quarantine(
        self, name: str, rows: DataFrame, reasons: Iterable[str] = ()
    ) -> StagedTable:
        """Publish rejected rows to a table's quarantine, with a count for each given ``reason``."""
        measures = {reason: f"count_if(reason = '{reason}')" for reason in reasons}
        staged = self.draft(f"quarantine/{name}", rows, measures=measures)
        self.publish(staged)
        return staged

    def report(self, name: str, rows: DataFrame, lines: Iterable[str]) -> DataFrame:
        """Publish a report as a table, along with a human-readable text file."""
        staged = self.draft(f"reports/{name}", rows)
        published_df = self.publish(staged)
        text = "".join(f"{line}\n" for line in lines)
        self.table(staged.name).folder.create_text(
            f"{staged.version.number:08d}.txt", text
        )
        log.info("%s:\n%s", name, text)
        return published_df
