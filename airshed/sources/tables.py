"""Versioned Parquet, CSV or JSON tables with atomic commits.

Spark writes every result to a new directory. Publishing then adds a small numbered manifest that
lists the directories making up the table::

    station_daily/
        data-1f0c.../table_part=2024-12/
        data-1f0c.../table_part=2025-01/
        data-77ab.../table_part=2025-01/
        _versions/00000001.json
        _versions/00000002.json

As a result, readers never see partial output, a job can overwrite the table it is reading, and
earlier versions stay readable. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import reduce
from itertools import groupby
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airshed.session import materialize, enable_concurrent_writers
from airshed.sources.files import Folder
from airshed.sources.layouts import PARTITION_COLUMN, PartitionLayout

MergeFn = Callable[[DataFrame], DataFrame]

# Appended batches are compacted into larger partitions, this many at a time.
BATCHES_PER_FOLD = 16
# Multiline CSV files are not splittable, so a single task has to read each file.
MAX_CSV_RECORDS = 1_000_000
# Uncompressed CSV is about 20x the size of Parquet, so compress it above roughly 500 MB.
MAX_PLAIN_CSV_ROWS = 10_000_000
# Maximum number of keys per broadcast, about 20 MB.
MAX_BROADCAST_KEYS = 250_000

_UNPARTITIONED = ""
_NAMED_LAYOUT = "name"

# CSV follows RFC 4180 to preserve whitespace, quotes and line breaks inside fields.
_FORMAT_OPTIONS = {
    # Spark's default codec barely compresses dictionary values.
    "parquet": {"compression": "zstd"},
    "json": {},
    "csv": {
        "header": True,
        "escape": '"',
        "lineSep": "\n",
        "multiLine": True,
        "maxRecordsPerFile": MAX_CSV_RECORDS,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


def csv_compression_options(row_count: int) -> dict[str, str]:
    """Return gzip writer options for a large CSV table, or no options for a small one."""
    gzip_options = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
    return gzip_options if row_count > MAX_PLAIN_CSV_ROWS else {}


def _version_file(number: int) -> str:
    return f"_versions/{number:08d}.json"


def _symmetric_difference(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows whose occurrence counts differ between two DataFrames."""
    negated_df = old_df.select(new_df.columns).withColumn("_gain", F.lit(-1))
    combined_df = new_df.withColumn("_gain", F.lit(1)).union(negated_df)
    return (
        combined_df.groupBy(new_df.columns)
        .agg(F.expr("sum(_gain) AS _gain"))
        .filter("_gain <> 0")
    )


class TableNotPublishedError(LookupError):
    """Raised when the requested table has no published version."""


class LayoutMismatchError(ValueError):
    """Raised when the requested partition layout differs from the table's stored layout."""


@dataclass(frozen=True)
class TableVersion:
    """Manifest of a table version: its partition directories, layout and writer metadata."""

    number: int
    format: str
    schema: Mapping[str, Any]
    parts: Mapping[str, str]
    layout: str = _UNPARTITIONED
    notes: Mapping[str, Any] = field(default_factory=dict)


class Table:
    """A versioned table stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def _latest_number(self) -> int:
        """Find the latest version by exponential search; contiguous numbering avoids a listing."""

        def is_missing(number: int) -> bool:
            return not self.folder.has(_version_file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self._latest_number() > 0

    def version(self, number: int | None = None) -> TableVersion:
        """Return the published version with the given 1-based number, or the latest by default."""
        number = number or self._latest_number()
        if not number:
            raise TableNotPublishedError(f"no table is published at {self.folder.path}")
        return TableVersion(**json.loads(self.folder.read_text(_version_file(number))))

    def notes(self) -> Mapping[str, Any]:
        """Return the latest version's writer metadata, or an empty mapping if unpublished."""
        number = self._latest_number()
        return self.version(number).notes if number else {}

    def _path(self, folder: str) -> str:
        return f"{self.folder.path}/{folder}"

    def _reader(self, version: TableVersion, *extra_columns: str) -> DataFrameReader:
        schema = StructType.fromJson(version.schema)
        for name in extra_columns:
            schema.add(name, "string")
        reader = self.spark.read.format(version.format).schema(schema)
        return reader.options(**_FORMAT_OPTIONS[version.format])

    def read(
        self, version: TableVersion | None = None, parts: Collection[str] | None = None
    ) -> DataFrame:
        """Read a version (the latest by default), optionally limited to the given partitions."""
        version = version or self.version()
        selected_parts = (
            version.parts
            if parts is None
            else sorted(version.parts.keys() & set(parts))
        )
        return self._reader(version).load(
            [self._path(version.parts[part]) for part in selected_parts]
        )

    def read_with_part(self) -> DataFrame:
        """Read a partitioned table with its ``table_part`` column, for partition pruning."""
        version = self.version()
        paths = sorted(map(self._path, version.parts.values()))
        scans = (
            self._reader(version, PARTITION_COLUMN).load(
                list(part_paths), basePath=folder
            )
            for folder, part_paths in groupby(
                paths, key=lambda path: path.rpartition("/")[0]
            )
        )
        return (
            reduce(DataFrame.union, scans)
            if paths
            else self._reader(version, PARTITION_COLUMN).load([])
        )

    def read_dates(self, start_date: date, end_date: date) -> DataFrame:
        """Read an inclusive date range from a table partitioned by month or by date."""
        # A month's name sorts just before those of its days, and a day's buckets just after it.
        partition_filter = F.col(PARTITION_COLUMN).between(
            start_date.isoformat()[:7], f"{end_date}~"
        )
        return (
            self.read_with_part()
            .filter(partition_filter & F.col("date").between(start_date, end_date))
            .drop(PARTITION_COLUMN)
        )

    def parts_changed(self, since: int, until: TableVersion) -> set[str]:
        """Return the partitions written or removed after version ``since``; 0 returns all."""
        previous_parts = self.version(since).parts if since else {}
        return {part for part, _ in previous_parts.items() ^ until.parts.items()}

    def expired_folders(self, keep_versions: int) -> list[str]:
        """List data directories that no retained version references, for a retention job to delete.

        The result includes unpublished drafts, so call this only when no write is in progress.
        """
        latest = self._latest_number()
        retained = (
            self.version(n) for n in range(latest, max(0, latest - keep_versions), -1)
        )
        referenced = {
            folder.split("/")[0]
            for version in retained
            for folder in version.parts.values()
        }
        unreferenced = (name for name in self.folder.names() if name not in referenced)
        return [
            f"{self.folder.path}/{name}"
            for name in unreferenced
            if name.startswith("data-")
        ]

    def draft(
        self,
        df: DataFrame,
        layout: PartitionLayout | None = None,
        format: str = "parquet",
        **options: str,
    ) -> TableVersion:
        """Stage the next version without publishing it, partitioned by ``layout`` if given.

        Each task writes a file for every partition it holds rows for; use ``PartitionLayout.gather``
        to reduce the file count. ``options`` are passed to Spark's writer.
        """
        number = self._latest_number() + 1
        folder = f"data-{uuid.uuid4().hex}"
        writer = df.write
        if layout:
            enable_concurrent_writers(df.sparkSession)
            writer = df.withColumn(PARTITION_COLUMN, layout.part).write.partitionBy(
                PARTITION_COLUMN
            )
        writer.save(
            f"{self.folder.path}/{folder}",
            format,
            **(_FORMAT_OPTIONS[format] | options),
        )
        unpartitioned = TableVersion(
            number,
            format,
            df.drop(PARTITION_COLUMN).schema.jsonValue(),
            {_UNPARTITIONED: folder},
        )
        if not layout:
            return unpartitioned
        names = self.folder.names(folder)
        parts = {
            unquote(name.removeprefix(f"{PARTITION_COLUMN}=")): f"{folder}/{name}"
            for name in names
        }
        return replace(unpartitioned, parts=parts, layout=layout.name)

    def publish(self, draft: TableVersion, **notes: Any) -> TableVersion:
        """Commit a draft as the latest version; fail if another was published concurrently."""
        version = replace(draft, notes=notes)
        manifest = json.dumps(asdict(version), default=str)
        self.folder.create_text(_version_file(version.number), manifest)
        return version

    def write(
        self,
        df: DataFrame,
        layout: PartitionLayout | None = None,
        format: str = "parquet",
        **notes: Any,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return a DataFrame that reads the new version."""
        return self.read(self.publish(self.draft(df, layout, format), **notes))

    def parts(self, layout: str) -> Mapping[str, str]:
        """Return the published partitions. ``layout`` must match, as mixed layouts would overlap."""
        if not self.exists():
            return {}
        version = self.version()
        if version.layout != layout:
            stored_layout = f"by {version.layout}" if version.layout else "whole"
            raise LayoutMismatchError(
                f"{self.folder.path} is stored {stored_layout}, not by {layout}"
            )
        return version.parts

    def _publish_over(
        self, draft: TableVersion, replaced_parts: Collection[str], **notes: Any
    ) -> None:
        previous_parts = self.parts(draft.layout)
        retained_parts = {
            name: previous_parts[name]
            for name in sorted(previous_parts.keys() - set(replaced_parts))
        }
        self.publish(replace(draft, parts={**retained_parts, **draft.parts}), **notes)

    def _publish_together(
        self, drafts: list[TableVersion], replaced_parts: Collection[str]
    ) -> None:
        if drafts:
            staged_parts = {
                name: folder for draft in drafts for name, folder in draft.parts.items()
            }
            self._publish_over(replace(drafts[0], parts=staged_parts), replaced_parts)

    def write_part(
        self, df: DataFrame, name: str, replaced_parts: Collection[str] = ()
    ) -> None:
        """Create or overwrite partition ``name`` with ``df``, and drop ``replaced_parts``."""
        draft = self.draft(df)
        named_draft = replace(
            draft, parts={name: draft.parts[_UNPARTITIONED]}, layout=_NAMED_LAYOUT
        )
        self._publish_over(named_draft, replaced_parts)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently, replacing any rows from a previous attempt.

        Earlier batches are final and are compacted so the partition count grows logarithmically.
        """

        def format_part_name(start_id: int, count: int) -> str:
            return f"batches-{start_id}-{start_id + count - 1}"

        self.write_part(df, format_part_name(batch_id, 1))
        source_size, target_size = 1, BATCHES_PER_FOLD
        while batch_id and batch_id % target_size == 0:
            source_parts = {
                format_part_name(start_id, source_size)
                for start_id in range(batch_id - target_size, batch_id, source_size)
            }
            if source_parts & self.parts(_NAMED_LAYOUT).keys():
                self.write_part(
                    self.read(parts=source_parts),
                    format_part_name(batch_id - target_size, target_size),
                    source_parts,
                )
            source_size, target_size = target_size, target_size * BATCHES_PER_FOLD

    def write_parts(
        self,
        df: DataFrame,
        layout: PartitionLayout,
        part_names: Collection[str],
        **notes: Any,
    ) -> None:
        """Overwrite the given partitions with ``df``, dropping any that receive no rows."""
        self._publish_over(self.draft(layout.gather(df), layout), part_names, **notes)

    def merge(
        self, updates_df: DataFrame, layout: PartitionLayout, merge_fn: MergeFn
    ) -> list[str]:
        """Upsert rows, rewriting only the partitions that change, and return their names.

        Rows for a new partition are written as is. For existing partitions, ``merge_fn`` receives
        the union of the updates and the stored rows and returns one row per key. ``updates_df`` is
        read more than once, so pass a materialized DataFrame.
        """
        existing_parts = self.parts(layout.name).keys()
        df = updates_df
        incoming_parts = layout.parts_of(updates_df)
        changed_parts = incoming_parts - existing_parts
        if overlapping_parts := incoming_parts & existing_parts:
            existing_df = self.read(parts=overlapping_parts)
            merged_df = merge_fn(
                layout.select(df, overlapping_parts).unionByName(existing_df)
            )
            parts_to_write = layout.parts_of(
                merged_df.select(existing_df.columns).exceptAll(existing_df)
            )
            changed_parts |= parts_to_write
            df = merge_fn(
                layout.select(df, changed_parts).unionByName(
                    self.read(parts=parts_to_write)
                )
            )
        if changed_parts or not self.exists():
            self.write_parts(df, layout, changed_parts)
        return sorted(changed_parts)

    def merge_keys(
        self,
        updates_df: DataFrame,
        key_cols: list[str],
        layout: PartitionLayout,
        merge_fn: MergeFn,
    ) -> list[str]:
        """Upsert like ``merge``, when ``key_cols`` form a unique, non-null key on both sides.

        Matching keys are found first, and only their rows are merged and compared. Partitions are
        processed in groups small enough to broadcast those keys, which avoids shuffling unchanged
        rows. A row's key must determine its partition.
        """
        existing_parts = self.parts(layout.name).keys()
        incoming_parts = layout.parts_of(updates_df)
        if not (overlapping_parts := incoming_parts & existing_parts):
            if incoming_parts or not self.exists():
                self.write_parts(updates_df, layout, incoming_parts)
            return sorted(incoming_parts)
        existing_df = self.read(parts=overlapping_parts)
        incoming_df = layout.select(updates_df, overlapping_parts)
        matched_keys_df = materialize(
            incoming_df.select(key_cols).join(
                existing_df.select(key_cols).hint("merge"), key_cols
            )
        )
        groups, key_counts = zip(
            *(
                list(layout.groups_of(matched_keys_df, MAX_BROADCAST_KEYS))
                or [(set(), 0)]
            )
        )
        groups[0].update(incoming_parts.difference(*groups))
        changed_parts, drafts = set(), []
        for parts, key_count, group_df in zip(
            groups, key_counts, layout.split(updates_df, groups)
        ):
            # Keys are so small on disk that, without a hint, Spark would broadcast millions of them.
            join_hint = "broadcast" if key_count <= MAX_BROADCAST_KEYS else "merge"
            keys_df = layout.select(matched_keys_df, parts).hint(join_hint)
            old_df, new_df = (
                df.join(keys_df, key_cols, "semi")
                for df in (self.read(parts=parts), group_df)
            )
            merged_df = materialize(merge_fn(new_df.unionByName(old_df)))
            inserts_df = group_df.join(keys_df, key_cols, "left_anti")
            changed_keys_df = (
                _symmetric_difference(old_df, merged_df)
                .select(key_cols)
                .union(inserts_df.select(key_cols))
            )
            if parts_to_write := layout.parts_of(changed_keys_df):
                unchanged_df = self.read(parts=parts_to_write).join(
                    keys_df, key_cols, "left_anti"
                )
                upserts_df = inserts_df.unionByName(
                    layout.select(merged_df, parts_to_write)
                )
                drafts.append(self.draft(layout.add(upserts_df, unchanged_df), layout))
                changed_parts |= parts_to_write
        self._publish_together(drafts, changed_parts)
        return sorted(changed_parts)

    def replace_keys(
        self, keys_df: DataFrame, inserts_df: DataFrame, layout: PartitionLayout
    ) -> list[str]:
        """Atomically delete the rows matching ``keys_df`` and insert ``inserts_df``.

        Every inserted row must have one of the keys. Only partitions that change are rewritten, and
        their names are returned. Partitions are processed in groups small enough to broadcast their
        keys, which avoids shuffling unchanged rows. Both inputs are read more than once, so pass
        materialized DataFrames.
        """
        existing_parts = self.parts(layout.name).keys()
        changed_parts = set()
        drafts = []
        for parts, key_count in layout.groups_of(keys_df, MAX_BROADCAST_KEYS):
            delete_keys_df = layout.select(keys_df, parts)
            new_df = layout.select(inserts_df, parts)
            if key_count <= MAX_BROADCAST_KEYS:
                delete_keys_df = F.broadcast(delete_keys_df)
            old_df = self.read(parts=parts & existing_parts).join(
                delete_keys_df, keys_df.columns, "left_semi"
            )
            if parts_to_write := layout.parts_of(_symmetric_difference(old_df, new_df)):
                unchanged_df = self.read(parts=parts_to_write).join(
                    delete_keys_df, keys_df.columns, "left_anti"
                )
                drafts.append(
                    self.draft(
                        layout.add(layout.select(new_df, parts_to_write), unchanged_df),
                        layout,
                    )
                )
                changed_parts |= parts_to_write
        self._publish_together(drafts, changed_parts)
        return sorted(changed_parts)


class ExportTable(Table):
    """A table for external tools that exposes only its latest files directly under ``path``.

    Versions are kept in a sibling ``_history`` directory, and superseded files are moved back
    there. ``path`` briefly does not exist between moving the old files out and the new ones in.
    """

    _HOME = "_data_folder"

    def __init__(self, spark: SparkSession, path: str) -> None:
        parent, _, name = path.rpartition("/")
        super().__init__(spark, f"{parent}/_history/{name}")
        self.current = Folder(spark, path)

    def _path(self, folder: str) -> str:
        is_exported = (
            self.current.has(self._HOME)
            and self.current.read_text(self._HOME) == folder
        )
        return self.current.path if is_exported else super()._path(folder)

    def publish(self, draft: TableVersion, **notes: Any) -> TableVersion:
        """Publish a draft and move its files to the export path."""
        if self.folder.has(_version_file(draft.number)):
            raise FileExistsError(f"{self.current.path} was published meanwhile")
        folder = draft.parts[_UNPARTITIONED]
        staging_folder = Folder(self.spark, super()._path(folder))
        staging_folder.create_text(self._HOME, folder)
        if self.current.has(self._HOME):
            self.current.move_to(super()._path(self.current.read_text(self._HOME)))
        # Write the manifest last: a resumed run treats it as proof that the export completed.
        staging_folder.move_to(self.current.path)
        return super().publish(draft, **notes)
