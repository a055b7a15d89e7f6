"""Incrementally merge new, late-arriving and duplicate rows into the hourly and daily tables.

The hourly table stores packed day rows that track the source row of each hour. Merges are therefore
order-independent and idempotent, so every load is safe to retry. Both tables are partitioned by
date and station bucket, and only partitions whose readings change are written.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.jobs.workspace import Workspace
from airshed.operators.balance import repartition_if_small
from airshed.operators.hourly import merge_duplicate_days
from airshed.plans.readings import (
    DAY_KEY,
    parse_day_rows,
    to_long_format,
    supported_daily_means,
)
from airshed.session import materialize, temporary_results
from airshed.sources.layouts import (
    PartitionLayout,
    estimate_bucket_count,
    parse_bucket_count,
    partition_by_bucket,
)

HOURLY = "live_hourly_readings"
DAILY = "live_station_daily"
LOADED_FILES = "loaded_files"


def _deduplicate_days(days_df: DataFrame) -> DataFrame:
    return merge_duplicate_days(days_df, DAY_KEY)


@dataclass(frozen=True)
class ReadingStore:
    """Manages the hourly and daily tables in a workspace.

    The bucket count is fixed on the first load: ``buckets`` if set, otherwise based on data size.
    """

    out: Workspace
    buckets: int | None = None

    def layout(self, period: str = "date") -> PartitionLayout:
        """Return a layout partitioned by ``period`` and the hourly table's station buckets."""
        return partition_by_bucket(
            period, parse_bucket_count(self.out.table(HOURLY).version().layout)
        )

    def merge(self, days_df: DataFrame) -> list[str]:
        """Upsert day rows into the hourly table and return the changed partitions."""
        table = self.out.table(HOURLY)
        with temporary_results(self.out.spark):
            days_df = materialize(_deduplicate_days(days_df), "zstd")
            if table.exists():
                return table.merge_keys(
                    days_df, DAY_KEY, self.layout(), _deduplicate_days
                )
            layout = partition_by_bucket(
                "date", self.buckets or estimate_bucket_count(days_df)
            )
            return table.merge_keys(days_df, DAY_KEY, layout, _deduplicate_days)

    def days(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the stored day rows, optionally limited to the given partitions."""
        return self.out.table(HOURLY).read(parts=partitions)

    def readings(self) -> DataFrame:
        """Read the hourly table in long format, with the source ``row_id`` of each reading."""
        return to_long_format(self.days(), "origins[hour] AS row_id")

    def backlog(self, derived_table: str) -> tuple[set[str], dict[str, int] | None]:
        """Return a derived table's unprocessed hourly partitions and the checkpoint to publish.

        The checkpoint is None if the table is up to date. It records the hourly table version, so
        a job interrupted between writing the two tables catches up on retry.
        """
        hourly_table = self.out.table(HOURLY)
        latest_version = hourly_table.version()
        processed_version = (
            self.out.table(derived_table).notes().get("hourly_version", 0)
        )
        checkpoint = (
            None
            if processed_version == latest_version.number
            else {"hourly_version": latest_version.number}
        )
        return hourly_table.parts_changed(processed_version, latest_version), checkpoint

    def refresh_daily(self, codes: DataFrame) -> None:
        """Recompute the daily partitions whose hourly data has changed."""
        partitions, checkpoint = self.backlog(DAILY)
        if checkpoint:
            daily_df = supported_daily_means(self.days(partitions), codes)
            self.out.table(DAILY).write_parts(
                daily_df, self.layout(), partitions, **checkpoint
            )

    def daily(self) -> DataFrame:
        """Read the daily table."""
        return self.out.read(DAILY)

    def loaded_files(self) -> DataFrame:
        """Return each ``source_file`` that has been fully loaded."""
        return self.out.read(LOADED_FILES)

    def _load(self, days_df: DataFrame, codes: DataFrame) -> None:
        self.merge(days_df)
        self.refresh_daily(codes)
        files_df = materialize(days_df.select("source_file").distinct())
        hash_layout = PartitionLayout(
            "digest of the name", F.expr("left(md5(concat_ws('', source_file)), 2)")
        )
        self.out.table(LOADED_FILES).merge(
            files_df, hash_layout, lambda df: df.distinct()
        )

    def load(self, wide_df: DataFrame, codes: DataFrame) -> None:
        """Load wide rows from any number of files in one batch, then mark the files as loaded."""
        with temporary_results(self.out.spark):
            self._load(parse_day_rows(repartition_if_small(wide_df, ["row_id"])), codes)

    def load_in_turn(self, wide_df: DataFrame, codes: DataFrame) -> None:
        """Load one ``source_file`` at a time, in name order, so each gets its own table versions.

        Rows are parsed once and partitioned by file, so each load reads only its own partition.
        """
        with temporary_results(self.out.spark):
            parsed_df = parse_day_rows(repartition_if_small(wide_df, ["row_id"]))
            days_df = materialize(
                parsed_df.withColumn("digest", F.xxhash64("source_file")), by="digest"
            )
            files_df = days_df.select("source_file").distinct().orderBy("source_file")
            for (file_name,) in files_df.toLocalIterator():
                partition_df = days_df.filter(
                    F.col("digest") == F.xxhash64(F.lit(file_name))
                )
                self._load(
                    partition_df.filter(F.col("source_file").eqNullSafe(file_name)),
                    codes,
                )
            if not self.out.table(LOADED_FILES).exists():
                # Initialize empty tables if the first load contains no files.
                self._load(days_df, codes)
