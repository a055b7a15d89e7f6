"""Deterministic deduplication and duplicate counting by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_columns = ", ".join(f"`{name}`" for name in df.columns if name not in keys)
    selected_row = F.expr(
        f"{agg_func}(struct({value_columns}), struct({', '.join(order_by)})) AS _chosen"
    )
    return df.groupBy(*keys).agg(selected_row).select(*keys, "_chosen.*")


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``, which must be unique within a key.

    Partial aggregation lets each task deduplicate before the shuffle, no matter how many
    duplicates a key has.
    """
    return _deduplicate(df, keys, order_by, "min_by")


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the last row per key, ordered by ``order_by``, which must be unique within a key."""
    return _deduplicate(df, keys, order_by, "max_by")


def count_duplicates(df: DataFrame, keys: Sequence[str]) -> int:
    """Count the rows that deduplicating on ``keys`` would remove, treating nulls as equal."""
    return (
        df.groupBy(*keys).count().agg(F.expr("coalesce(sum(count - 1), 0)")).first()[0]
    )
