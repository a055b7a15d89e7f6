"""Best-fit packing of documents into training sequences with an island-model genetic algorithm.

Pieces are hash-partitioned into lots of bounded size, which are packed independently; rounding
wastes less than one sequence per lot. Each lot evolves on several islands, one Spark group each.
Between epochs, a shuffle migrates each island's best packing to the next island in a ring.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airshed.llm.corpus import select_id_and_text
from airshed.llm.genetic import Island
from airshed.llm.tokens import token_ids
from airshed.session import materialize

SEQUENCE_TOKENS = 2048

_PACKING_SCHEMA = (
    "lot long, island int, lengths array<int>, bins array<int>, cost array<long>"
)


@dataclass(frozen=True)
class SearchSettings:
    """Search budget for each lot. ``children`` is the number of offspring per island and epoch."""

    lot_size: int = 8192
    islands: int = 4
    epochs: int = 3
    children: int = 40
    seed: int = 0


DEFAULT_SEARCH_SETTINGS = SearchSettings()


def split_into_pieces(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the tokens into pieces.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (packed uint32). Only documents
    longer than ``capacity`` are split, and only the first piece may be shorter than ``capacity``.
    A null or empty text produces just ``end_id``. All input rows are kept, including duplicates
    and rows with a null id. Other columns are ignored.
    """
    end_sql = f"n_tokens - ((n_tokens - 1) DIV {capacity} - piece) * {capacity}"
    return (
        select_id_and_text(docs)
        .select("doc_id", token_ids("text", tokenizer, end_id).alias("ids"))
        .withColumn("n_tokens", F.expr("length(ids) DIV 4"))
        .withColumn(
            "piece", F.expr(f"explode(sequence(0, INT((n_tokens - 1) DIV {capacity})))")
        )
        .withColumn("start", F.expr(f"greatest({end_sql} - {capacity}, 0)"))
        .withColumn("length", F.expr(f"{end_sql} - start"))
        .withColumn("ids", F.expr("substring(ids, 4 * start + 1, 4 * length)"))
        .select("doc_id", "piece", "start", "length", "ids")
    )


def evolve_islands(
    packings: DataFrame,
    epoch: int,
    capacity: int,
    settings: SearchSettings,
    num_partitions: int,
) -> DataFrame:
    """Evolve each island for one epoch and migrate a copy of its best packing to the next island."""

    def evolve_island(table: pa.Table) -> pa.Table:
        lot_id = table["lot"][0].as_py()
        island_id = table["island"][0].as_py()
        lengths = table["lengths"][0].values.to_numpy()
        island = Island(
            lengths,
            capacity,
            np.random.default_rng([settings.seed, lot_id, island_id, epoch]),
        )
        population = [bins.values.to_numpy() for bins in table["bins"].drop_null()]
        # Row order after a shuffle is nondeterministic; sort so task retries give the same packings.
        population.sort(key=np.ndarray.tobytes)
        fittest = island.evolve(population or island.founders(), settings.children)
        solutions = [fittest[0], *fittest]
        return pa.table(
            {
                "lot": [lot_id] * len(solutions),
                "island": np.int32(
                    [(island_id + 1) % settings.islands] + [island_id] * len(fittest)
                ),
                "lengths": [lengths] * len(solutions),
                "bins": [bins.astype(np.int32) for bins in solutions],
                "cost": [island.cost(bins) for bins in solutions],
            }
        )

    islands = packings.repartition(num_partitions, "lot", "island").groupBy(
        "lot", "island"
    )
    return islands.applyInArrow(evolve_island, _PACKING_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    settings: SearchSettings = DEFAULT_SEARCH_SETTINGS,
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset``.

    Duplicate rows are packed separately, and empty input gives empty output. A length that is null
    or outside 1 to ``capacity`` raises an error. Input columns are preserved, except that existing
    ``sequence_id`` and ``offset`` columns are replaced. The result is deterministic for a given
    input and partitioning.
    """
    spark = pieces.sparkSession
    validated_length = F.when(
        F.col("length").between(1, capacity), F.col("length").cast("int")
    ).otherwise(F.raise_error(f"every length must be between 1 and {capacity}"))
    indexed_pieces = materialize(
        pieces.select(
            F.struct("*").alias("row"),
            validated_length.alias("length"),
            F.monotonically_increasing_id().alias("number"),
        )
    )
    num_lots = indexed_pieces.count() // settings.lot_size + 1
    # The search needs only the lengths; the other columns are joined back at the end.
    items = indexed_pieces.select(
        "number", "length", F.pmod(F.xxhash64("number"), num_lots).alias("lot")
    )
    length_window = Window.partitionBy("lot").orderBy("length", "number")
    items = items.withColumn("slot", F.row_number().over(length_window) - 1)
    packings = (
        items.groupBy("lot")
        .agg(F.expr("sort_array(collect_list(length)) AS lengths"))
        .withColumn("island", F.expr(f"explode(sequence(0, {settings.islands - 1}))"))
        .withColumn("bins", F.lit(None).cast("array<int>"))
    )
    # Islands are small but CPU-heavy, so set the partition count explicitly rather than by data size.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_lots * settings.islands // 16
    )
    for epoch in range(settings.epochs):
        packings = evolve_islands(packings, epoch, capacity, settings, num_partitions)
    bin_assignments = (
        packings.groupBy("lot")
        .agg(F.expr("min(struct(cost, bins)).bins AS bins"))
        .selectExpr("lot", "posexplode(bins) AS (slot, bin)")
    )
    running_length = F.sum("length").over(
        Window.partitionBy("lot", "bin").orderBy(F.desc("slot"))
    )
    placement = items.join(bin_assignments.hint("merge"), ["lot", "slot"]).select(
        "number",
        (F.col("bin").cast("long") * num_lots + F.col("lot")).alias("sequence_id"),
        (running_length - F.col("length")).alias("offset"),
    )
    new_cols = ("sequence_id", "offset")
    input_cols = (
        F.col("row")[name].alias(name)
        for name in pieces.columns
        if name.lower() not in new_cols
    )
    return indexed_pieces.join(
        materialize(placement).hint("shuffle_hash"), "number"
    ).select(*input_cols, *new_cols)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into each sequence's ``ids``, listing their documents and offsets."""
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
