"""Near-duplicate document detection using SimHash.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms", STOC 2002.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.batches import map_texts
from airshed.llm.corpus import select_id_and_text
from airshed.llm.pigeonhole import unpack_bits, find_spanning_edges
from airshed.operators.balance import lookup_join, repartition_if_small
from airshed.operators.components import connected_components
from airshed.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
HASH_BATCH_SIZE = 1 << 15


def shingle_hashes(text: bytes, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Return the XXH64 hash of every word shingle, including duplicates.

    The text is lowercased (A-Z only) and split on ASCII whitespace. A non-blank text with fewer
    than ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shifted_words = (words[i:] for i in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    return np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash fingerprint, or 0 if the text has no shingles.

    Each bit is set if it is set in more than half of the shingle hashes.
    """
    hashes = shingle_hashes(text, shingle_words)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASH_BATCH_SIZE):
        bit_counts += unpack_bits(hashes[start : start + HASH_BATCH_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


def _fingerprint(shingle_words: int) -> Column:
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = [
            simhash(text, shingle_words) for text in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(fingerprints, pa.int64())

    return map_texts("text", compute_fingerprints, "long").alias("fingerprint")


def _with_component_minimum(
    df: DataFrame, value_col: str, max_distance: int
) -> DataFrame:
    """Add ``minimum``, the smallest ``value_col`` in each connected component of fingerprints.

    ``df`` must already be materialized.
    """
    # Deduplicate first so the similarity search processes each fingerprint once.
    fingerprints = materialize(
        df.groupBy("fingerprint").agg(
            F.min(value_col).alias("own"), F.count("*").alias("copies")
        )
    )
    components = connected_components(find_spanning_edges(fingerprints, max_distance))
    duplicates = materialize(
        fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "own", "coalesce(component, fingerprint) AS component"
        )
    )
    minima = materialize(
        duplicates.groupBy("component").agg(F.min("own").alias("minimum"))
    )
    lookup = materialize(
        lookup_join(duplicates, minima, ["component"]).select("fingerprint", "minimum")
    )
    joined = lookup_join(df, lookup, ["fingerprint"], "left")
    return joined.withColumn("minimum", F.coalesce("minimum", value_col))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``; the search
    is exact. ``component_id`` is the smallest ``doc_id`` in the connected component.

    Null and empty texts have fingerprint 0 and are matched normally. Long texts are not truncated.
    Each input row produces one output row, including duplicates. Rows with a null id are still
    matched, but a component containing only null ids has a null ``component_id``. Empty input
    returns an empty result. Other columns are ignored.
    """
    fingerprinted = materialize(
        select_id_and_text(docs).select("doc_id", _fingerprint(shingle_words))
    )
    grouped = _with_component_minimum(fingerprinted, "doc_id", max_distance)
    return grouped.selectExpr("doc_id", "fingerprint", "minimum AS component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group, preserving all columns.

    The row with the smallest ``doc_id`` is kept (nulls last). Ties are broken by read order.
    """
    rank = F.expr(
        "struct(doc_id IS NULL, doc_id, monotonically_increasing_id()) AS rank"
    )
    fingerprinted = materialize(
        repartition_if_small(docs).select(
            F.struct("*").alias("row"), rank, _fingerprint(shingle_words)
        )
    )
    return (
        _with_component_minimum(fingerprinted, "rank", max_distance)
        .filter("rank = minimum")
        .select("row.*")
    )
