"""Helpers for reading corpus tables, defining held-out folds and sampling labelled documents."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.batches import sanitize_text
from airshed.operators.balance import repartition_if_small
from airshed.session import materialize

MAX_TRAINING_ROWS = 50_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's columns."""
    return repartition_if_small(docs.select("doc_id", "text"), source=docs)


class Fold(NamedTuple):
    """A hash-based fold: documents where ``crc32(string(doc_id)) % modulus == remainder``."""

    remainder: int
    modulus: int

    @property
    def held_out(self) -> Column:
        """Whether ``doc_id`` is in this fold. Null ids belong to no fold."""
        remainder = F.crc32(F.col("doc_id").cast("string")) % self.modulus
        return remainder.eqNullSafe(self.remainder).alias("held_out")


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Materialize a deterministic sample of ``max_rows`` rows, or all rows if there are fewer.

    Values of ``key`` must be unique.
    """
    df = materialize(df)
    uniform_hash = F.shiftrightunsigned(F.xxhash64(key), 11) / 2.0**53
    # Pre-filter so that few rows reach the global limit, regardless of the number of tasks.
    candidates = df.filter(uniform_hash < (2 * max_rows + 100) / max(df.count(), 1))
    return materialize(candidates.orderBy(uniform_hash, key).limit(max_rows))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for at most ``max_rows`` labelled documents.

    Null ids and labels other than 0 and 1 are ignored. Rows are deduplicated by id, taking the
    mean label and the first text in sort order.
    """
    label = F.col(label_col).cast("double")
    doc_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(bounded_sample(doc_labels, "doc_id", max_rows)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(sanitize_text(F.min("text")).alias("text"))
    )
