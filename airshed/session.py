"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airshed.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# That setting cannot be changed in a running session, so the fallback path is stored in this one.
_LOCAL_FOLDER_SETTING = "airshed.local.folder"
MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# The most files (and thus table partitions) a task reads at the default split size and open cost.
MAX_OPEN_FILES = 32

# Performance tuning only; these settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let a task write several monthly partitions without sorting its rows by month first.
    MAX_OPEN_FILES_SETTING: str(MAX_OPEN_FILES),
    # Jobs share most of their generated code, so let them reuse the compiled classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}

_temporary_folders: ContextVar[list[str]] = ContextVar("temporary_folders")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("airshed")
    if master is not None:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent output file writers, unless the session already sets a limit.

    By default a task first sorts all its rows by partition, which fills its memory and spills many
    times the size of the table. Once the limit is exceeded, Spark still sorts the remaining rows.
    """
    if spark.conf.get(MAX_OPEN_FILES_SETTING, None) is None:
        spark.conf.set(MAX_OPEN_FILES_SETTING, str(MAX_OPEN_FILES))


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. On a cluster such a folder
    would be lost with its machine, so there the setting is required.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder on shared storage"
            )
        folder = spark.conf.get(_LOCAL_FOLDER_SETTING, None) or tempfile.mkdtemp(
            prefix="airshed-"
        )
        spark.conf.set(_LOCAL_FOLDER_SETTING, folder)
    return folder.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path in the shared folder."""
    return f"{shared_folder(spark)}/airshed/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, compression: str | None = None, by: str | None = None
) -> DataFrame:
    """Checkpoint a DataFrame by writing it to the shared folder as Parquet and reading it back.

    The checkpoint survives executor loss and gives Spark accurate size statistics, so later joins
    broadcast it below the broadcast threshold and shuffle it otherwise. If given, ``by`` must be
    the last column; the output is partitioned by it to allow partition pruning.
    """
    spark = df.sparkSession
    folder = new_temp_path(spark, "step")
    if by:
        enable_concurrent_writers(spark)
    df.write.parquet(folder, partitionBy=by, compression=compression)
    _temporary_folders.get([]).append(folder)
    reader = spark.read.schema(df.schema)
    if folder.startswith(("/", "file:")):
        # On a mounted disk, each thread of a vectored read keeps an off-heap copy of its range.
        reader = reader.option("parquet.hadoop.vectored.io.enabled", False)
    return reader.parquet(folder)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the checkpoints that ``materialize`` created within this context."""
    created_folders: list[str] = []
    token = _temporary_folders.set(created_folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in created_folders:
            Folder(spark, folder).remove()


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of a step and delete its intermediate checkpoints."""
    outer_context = copy_context()
    with temporary_results(spark):
        return outer_context.run(materialize, step())


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        wrap_target = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, wrap_target(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark can read it without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
