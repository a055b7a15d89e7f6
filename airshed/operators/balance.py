"""Repartitioning and join helpers that balance tasks for small inputs and skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators.columns import with_columns_no_pushdown
from airshed.session import materialize

MAX_BROADCAST_BYTES = 8 << 20
# An input below this size is often one Parquet row group, which only one task can read.
SMALL_INPUT_BYTES = 16 << 20
MIN_BYTES_PER_TASK = 16 << 10
# The in-memory state of a wide aggregation is many times the stored size of its input rows.
MAX_GROUPED_BYTES = 8 << 20
# The optimizer's default size estimate for a source without statistics.
_UNKNOWN_BYTES = 2**63 - 1

MEMBERS_PER_SHARD = 1_000
SHARDS_PER_TASK = 4


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: file size if stored, an overestimate after joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total estimated size of the source tables in a DataFrame's plan."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup table is small enough; otherwise its join shuffles."""
    return F.broadcast(df) if estimate_size_bytes(df) <= MAX_BROADCAST_BYTES else df


def repartition_if_small(
    df: DataFrame, key: Sequence[str] = (), source: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input across the available cores, by a unique key or round-robin.

    A large input already has enough splits and is returned unchanged. Size is estimated from
    ``source``, the materialized DataFrame that ``df`` was selected from, or by default from ``df``.
    """
    size_bytes = estimate_size_bytes(df if source is None else source)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // MIN_BYTES_PER_TASK,
    )
    return (
        df.repartition(num_partitions, *key)
        if num_partitions > 1 and size_bytes < SMALL_INPUT_BYTES
        else df
    )


def repartition_by_size(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Hash-partition by ``key``, choosing the partition count from a fixed target size.

    Use this before an aggregation with nearly as many groups as rows. The aggregation then needs
    no further shuffle and holds state for one such partition instead of a whole input split.
    """
    size_bytes = estimate_input_bytes(df)
    if size_bytes >= _UNKNOWN_BYTES:
        return df.repartition(*key)
    num_partitions = math.ceil(size_bytes / MAX_GROUPED_BYTES)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(max(num_partitions, parallelism), *key)
        if num_partitions > 1
        else df
    )


def fan_out_join(df: DataFrame, members: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join ``df`` to ``members``, fanning each row out to all members with its join key.

    A side that is known to be small is broadcast; otherwise skewed keys are salted.
    ``members`` may be read twice and should be materialized.
    """
    on = list(on)
    if estimate_size_bytes(members) <= MAX_BROADCAST_BYTES:
        return repartition_if_small(df).join(F.broadcast(members), on)
    if estimate_size_bytes(df) <= MAX_BROADCAST_BYTES:
        return F.broadcast(df).join(repartition_if_small(members), on)
    return sharded_join(df, members, on)


def ordered_fan_out_join(
    df: DataFrame, members: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Like ``fan_out_join``, but with output clustered by join key within each partition.

    Each key's member list then repeats consecutively, which compresses very well on disk.
    Only the join inputs are sorted, never the result.
    """
    on = list(on)
    if (
        estimate_size_bytes(members) > MAX_BROADCAST_BYTES
        or estimate_input_bytes(df) >= SMALL_INPUT_BYTES
    ):
        return sharded_join(df, members, on, in_order=True)
    # Add an optimizer barrier, since Spark eliminates a sort that feeds a join directly.
    sorted_df = with_columns_no_pushdown(
        repartition_if_small(df).sortWithinPartitions(*on),
        {key: F.col(key) for key in on},
    )
    return sorted_df.join(F.broadcast(members), on)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    costly: bool = False,
) -> DataFrame:
    """Inner or left join to a lookup table with few rows per key, tolerating key skew in ``df``.

    ``lookup_df`` should be materialized so that its size is known. If it is too large to
    broadcast, ``df`` is read twice; set ``costly`` to materialize it first in that case.
    """
    if estimate_size_bytes(lookup_df) <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), list(on), how)
    return sharded_join(lookup_df, materialize(df) if costly else df, list(on), how=how)


def sharded_join(
    df: DataFrame,
    members: DataFrame,
    on: list[str],
    members_per_shard: int = MEMBERS_PER_SHARD,
    how: str = "inner",
    in_order: bool = False,
) -> DataFrame:
    """Join with salting to spread skewed keys across tasks; "left" keeps all ``members`` rows.

    Adaptive query execution splits join partitions by input size, so it misses skew that only
    appears in the output. Here the members of a skewed key are hashed into shards, and only
    that key's rows in ``df`` are replicated, once per shard.

    The shard size is a fixed fraction of the average member count per partition, but at least
    ``members_per_shard``. There are thus at most ``SHARDS_PER_TASK`` skewed keys per shuffle
    partition, which bounds the broadcast key list. With ``in_order``, output is clustered by join
    key within each partition.
    """
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = members.groupBy(*on).agg(F.count("*").alias("_size"))
    target_shard_size = key_counts.agg(F.sum("_size")).scalar() / (
        SHARDS_PER_TASK * num_partitions
    )
    required_shards = F.ceil(
        F.col("_size") / F.greatest(target_shard_size, F.lit(members_per_shard))
    ).cast("int")
    skewed_keys = F.broadcast(
        key_counts.select(*on, required_shards.alias("_shards")).filter("_shards > 1")
    )
    num_shards = F.expr("coalesce(_shards, 1)")
    hashable_columns = [name for name, dtype in members.dtypes if "map<" not in dtype]
    salted_df = members.join(skewed_keys, on, "left").withColumn(
        "_shard", F.pmod(F.xxhash64(*hashable_columns), num_shards).cast("int")
    )
    replicated_df = df.join(skewed_keys, on, "left").withColumn(
        "_shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
    )
    if in_order:
        replicated_df = replicated_df.hint("merge")
    join_type = {"inner": "inner", "left": "right"}[how]
    return (
        replicated_df.drop("_shards")
        .join(salted_df.drop("_shards"), [*on, "_shard"], join_type)
        .drop("_shard")
    )
