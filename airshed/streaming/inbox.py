"""Helpers for streaming Parquet files from landing directories."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from airshed.jobs.workspace import Workspace
from airshed.operators.balance import SMALL_INPUT_BYTES, estimate_size_bytes
from airshed.session import new_temp_path, temporary_results
from airshed.sources.inputs import input_path, read_input, get_schema_ddl

REPLAY_BATCHES = 3
_MIN_BYTES_PER_FILE = 128 << 10


def read_file_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using an input table's schema."""
    reader = spark.readStream.schema(get_schema_ddl(table)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default Spark ignores files more than a week older than the newest it has seen.
    return reader.option("maxFileAge", "36500d").parquet(str(folder))


def _split_into_files(df: DataFrame, num_batches: int) -> str:
    """Write rows, in order, to enough files for ``num_batches`` and return the directory."""
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    folder = new_temp_path(spark, "replay")
    files_per_batch = min(
        size_bytes // (num_batches * _MIN_BYTES_PER_FILE),
        spark.sparkContext.defaultParallelism,
    )
    num_files = num_batches * max(1, files_per_batch)
    if size_bytes < SMALL_INPUT_BYTES:
        order_col = df.columns[0]
        boundaries = df.approxQuantile(
            order_col, [n / num_files for n in range(1, num_files)], 0.01
        )
        partition_id_expr = " + ".join(
            ["0", *(f"INT({order_col} > {boundary!r}D)" for boundary in boundaries)]
        )
        df.repartitionById(num_files, F.expr(partition_id_expr)).write.parquet(folder)
    else:
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_files)).parquet(
            folder
        )
    return folder


def replay(
    spark: SparkSession, data_dir: str, table: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored input table as several micro-batches to backfill a streaming job.

    A table with enough files is streamed in place; otherwise it is first split into more files.
    """
    df = read_input(spark, data_dir, table)
    folder = input_path(data_dir, table)
    if (num_files := spark.read.load(folder, "binaryFile").count()) < num_batches:
        folder = _split_into_files(df, num_batches)
        num_files = spark.read.load(folder, "binaryFile").count()
    return read_file_stream(
        spark, folder, table, max(1, round(num_files / num_batches))
    )


def for_each_batch(
    stream_df: DataFrame,
    workspace: Workspace,
    job_name: str,
    batch_fn: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that calls ``batch_fn`` on each micro-batch and checkpoints to the workspace.

    After a restart, the last batch may be replayed with the same batch ID, so ``batch_fn`` must be
    idempotent. Its intermediate results are cleaned up when it finishes.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_results(workspace.spark):
            batch_fn(batch_df, batch_id)

    checkpoint_path = f"{workspace.path}/checkpoints/{job_name}"
    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data in micro-batches, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
