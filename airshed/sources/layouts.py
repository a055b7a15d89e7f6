"""Table partition layouts, allowing partitions to be read and replaced independently."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.calendar import year_month
from airshed.operators.balance import estimate_input_bytes
from airshed.session import materialize

PARTITION_COLUMN = "table_part"
# Target rows per daily partition; sets the station bucket count for incrementally updated tables.
ROWS_PER_PARTITION = 500_000
_SMALL_TABLE_BYTES = 64 << 20
# Cap compaction because rows can expand to twenty times their on-disk size in a shuffle.
MAX_COMPACTED_BYTES = 8 << 20


@dataclass(frozen=True, eq=False)
class PartitionLayout:
    """A partition key expression (``part``) and the layout ``name`` recorded in table metadata."""

    name: str
    part: Column

    def gather(self, df: DataFrame) -> DataFrame:
        """Shuffle rows for writing: a small partition goes to one task, a large one is split."""
        if estimate_input_bytes(df) < _SMALL_TABLE_BYTES:
            # Size-based rebalancing would leave a single task writing every partition's files.
            return df.repartition(
                df.sparkSession.sparkContext.defaultParallelism, self.part
            )
        return (
            df.withColumn(PARTITION_COLUMN, self.part)
            .hint("rebalance", PARTITION_COLUMN)
            .drop(PARTITION_COLUMN)
        )

    def add(self, new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Repartition new rows for writing and union them with existing rows in this layout.

        Existing rows are already partitioned, so they stay in separate files unless small enough
        to compact.
        """
        if estimate_input_bytes(existing_df) <= MAX_COMPACTED_BYTES:
            return self.gather(new_df.unionByName(existing_df))
        num_partitions = int(
            new_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return new_df.repartition(num_partitions, self.part).unionByName(existing_df)

    def groups_of(self, df: DataFrame, max_rows: int) -> Iterator[tuple[set[str], int]]:
        """Yield partition groups and their row counts, with up to ``max_rows`` rows per group.

        A partition that exceeds the limit forms its own group.
        """
        partitions, total_rows = set(), 0
        for name, count in sorted(
            df.groupBy(self.part.cast("string")).count().collect()
        ):
            if partitions and total_rows + count > max_rows:
                yield partitions, total_rows
                partitions, total_rows = set(), 0
            partitions.add(name)
            total_rows += count
        if partitions:
            yield partitions, total_rows

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in the DataFrame."""
        return {
            name for (name,) in df.select(self.part.cast("string")).distinct().collect()
        }

    def select(self, df: DataFrame, partitions: Collection[str]) -> DataFrame:
        """Filter the DataFrame to the given partitions."""
        return df.filter(self.part.isin(sorted(partitions)))

    def split(
        self, df: DataFrame, groups: Sequence[Collection[str]]
    ) -> list[DataFrame]:
        """Return one DataFrame per partition group, stored separately for partition pruning."""
        if len(groups) == 1:
            return [self.select(df, groups[0])]
        group_ids = (
            F.when(self.part.isin(sorted(group)), n) for n, group in enumerate(groups)
        )
        tagged_df = df.withColumn("part_group", F.coalesce(*group_ids))
        partitioned_df = materialize(tagged_df, "zstd", by="part_group")
        return [
            partitioned_df.filter(f"part_group = {n}").drop("part_group")
            for n in range(len(groups))
        ]


def partition_by_column(column: str) -> PartitionLayout:
    """Partition by the values of a string column."""
    return PartitionLayout(column, F.col(column))


def partition_by_month() -> PartitionLayout:
    """Partition by the calendar month of ``date``, such as ``2025-01``."""
    return PartitionLayout("month", year_month("date"))


def partition_by_month_start() -> PartitionLayout:
    """Partition by the first day of the month, such as ``2025-01-01``.

    Unlike ``partition_by_month``, this avoids per-row string formatting, so it suits large tables.
    """
    return PartitionLayout("first of the month", F.trunc("date", "month"))


def partition_by_bucket(period_col: str, num_buckets: int) -> PartitionLayout:
    """Partition by ``period_col`` and station hash bucket, such as ``2025-01-06_3``."""
    bucket = F.pmod(F.xxhash64("station_id"), num_buckets)
    return PartitionLayout(
        f"{period_col} and station bucket of {num_buckets}",
        F.concat_ws("_", period_col, bucket),
    )


def parse_bucket_count(layout_name: str) -> int:
    """Parse the bucket count from a layout name; return 1 if the layout is not bucketed."""
    count = layout_name.rpartition(" bucket of ")[2]
    return int(count) if count.isdigit() else 1


def estimate_bucket_count(df: DataFrame, weight: str = "1") -> int:
    """Estimate the bucket count from the peak rows per ``date``, weighting rows by ``weight``."""
    daily_counts_df = df.groupBy("date").agg(F.expr(f"sum({weight}) AS size"))
    max_daily_rows = daily_counts_df.agg(F.max("size")).first()[0] or 0
    return max_daily_rows // ROWS_PER_PARTITION + 1
