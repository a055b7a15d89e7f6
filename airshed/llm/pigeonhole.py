"""Hamming-distance similarity join of 64-bit fingerprints using the general pigeonhole principle.

See Qin et al., "GPH: Similarity Search in Hamming Space", ICDE 2018. Split the bits into m parts
and assign each a threshold of at least -1. If the thresholds sum to distance - m + 1, any two
fingerprints within the distance are within the threshold in at least one part. This holds for any
such allocation, so each fingerprint uses the one that minimizes its estimated candidate count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.batches import chunk_by_size, concat_ranges, sum_batch_counts
from airshed.operators.balance import lookup_join
from airshed.session import materialize

BITS = 64
# Candidate counts are estimated from exact histograms over cells this wide, assumed independent.
CELL_BITS = 11
# Shuffling a probe costs about as much as verifying this many candidates.
PROBE_COST = 20
TILE_ROWS = 2048
ROW_BATCH_SIZE = 1 << 20


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return bits @ (1 << np.arange(bits.shape[1]))


def _bit_flip_masks(width: int, num_flips: int) -> list[int]:
    return [
        sum(1 << bit for bit in positions)
        for positions in combinations(range(width), num_flips)
    ]


def _split_into_cells(part: np.ndarray) -> list[np.ndarray]:
    return np.array_split(part, -(-len(part) // CELL_BITS))


def choose_part_count(num_fingerprints: int, distance: int) -> int:
    """Choose a part count targeting log2(n) bits per part (16 to 32) and small thresholds."""
    width = min(max(math.log2(num_fingerprints + 1), 16), 32)
    return max(math.ceil(BITS / width), math.ceil((distance + 1) / 3))


def group_bits(
    cooccurrence: np.ndarray, num_fingerprints: int, num_parts: int
) -> list[np.ndarray]:
    """Greedily group the most correlated bits into parts of nearly equal width.

    ``cooccurrence[i, j]`` counts the fingerprints with both bits set. Concentrating the skew in a
    few parts keeps the others selective and lets threshold allocation avoid the skewed ones.
    """
    joint_probs = cooccurrence / max(num_fingerprints, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(covariance.diagonal()) + 1e-12
    abs_corr = np.abs(covariance) / np.outer(stddev, stddev)
    unassigned, groups = list(range(BITS)), []
    for remaining_parts in range(num_parts, 0, -1):
        group: list[int] = []
        for _ in range(len(unassigned) // remaining_parts):
            group.append(
                unassigned.pop(
                    abs_corr[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(np.array(group))
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return each row's minimum-cost valid thresholds, given ``costs[row, part, threshold + 1]``."""
    num_rows, num_parts, num_options = costs.shape
    min_costs = np.full((num_rows, num_options), np.inf)
    min_costs[:, 0] = 0
    choices = np.zeros((num_parts, num_rows, num_options), np.int64)
    for part in range(num_parts):
        for budget in reversed(range(num_options)):
            totals = min_costs[:, budget::-1] + costs[:, part, : budget + 1]
            choices[part, :, budget], min_costs[:, budget] = totals.argmin(
                axis=1
            ), totals.min(axis=1)
    remaining = np.full(num_rows, num_options - 1)
    allocation = np.zeros((num_rows, num_parts), np.int64)
    for part in reversed(range(num_parts)):
        allocation[:, part] = choices[part, np.arange(num_rows), remaining]
        remaining -= allocation[:, part]
    return allocation - 1


class IndexLayout:
    """The partitioning of bits into parts, and the statistics used to allocate thresholds."""

    def __init__(self, fingerprints: DataFrame, distance: int) -> None:
        self.distance = distance
        self.total = fingerprints.count()

        def count_bit_pairs(batch: pa.RecordBatch) -> np.ndarray:
            bits = unpack_bits(batch["fingerprint"].to_numpy()).astype(np.float64)
            return (bits.T @ bits).astype(np.int64)

        cooccurrence = sum_batch_counts(fingerprints, count_bit_pairs, (BITS, BITS))
        self.parts = group_bits(
            cooccurrence, self.total, choose_part_count(self.total, distance)
        )
        cells = [cell for part in self.parts for cell in _split_into_cells(part)]
        num_bins = 1 << CELL_BITS

        def build_histograms(batch: pa.RecordBatch) -> np.ndarray:
            bits = unpack_bits(batch["fingerprint"].to_numpy())
            return np.array(
                [np.bincount(_pack_bits(bits[:, c]), minlength=num_bins) for c in cells]
            )

        freqs = sum_batch_counts(
            fingerprints, build_histograms, (len(cells), num_bins)
        ) / max(self.total, 1)
        # Fraction of fingerprints at each exact Hamming distance from each value of each cell.
        self.shares = np.zeros((len(cells), num_bins, distance + 1))
        for num_flips in range(distance + 1):
            for flip_mask in _bit_flip_masks(CELL_BITS, num_flips):
                self.shares[:, :, num_flips] += freqs[
                    :, np.arange(num_bins) ^ flip_mask
                ]

    def thresholds(self, bits: np.ndarray) -> np.ndarray:
        """Return the maximum number of bits to flip per fingerprint and part; -1 skips the part."""
        num_radii = self.distance + 1
        cell_pmfs = iter(self.shares)
        costs = np.zeros((len(bits), len(self.parts), num_radii + 1))
        for part_index, part in enumerate(self.parts):
            pmf = np.eye(1, num_radii).repeat(len(bits), axis=0)
            for cell in _split_into_cells(part):
                cell_pmf = next(cell_pmfs)[_pack_bits(bits[:, cell])]
                pmf = np.stack(
                    [
                        (pmf[:, d::-1] * cell_pmf[:, : d + 1]).sum(1)
                        for d in range(num_radii)
                    ],
                    1,
                )
            probe_counts = np.array(
                [math.comb(len(part), num_flips) for num_flips in range(num_radii)]
            )
            costs[:, part_index, 1:] = np.cumsum(
                self.total * pmf + PROBE_COST * probe_counts, axis=1
            )
        return allocate_thresholds(costs)

    def postings(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield an index entry per fingerprint and part, plus a row for each bucket it probes."""

        def build_batch(
            buckets: np.ndarray, values: np.ndarray, is_probe: bool
        ) -> pa.RecordBatch:
            flags = np.full(len(values), is_probe)
            return pa.record_batch(
                {"bucket": buckets, "fingerprint": values, "probe": flags}
            )

        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            bits = unpack_bits(values)
            thresholds = self.thresholds(bits)
            for part_index, part in enumerate(self.parts):
                buckets = part_index << 32 | _pack_bits(bits[:, part])
                yield build_batch(buckets, values, False)
                for num_flips in range(thresholds[:, part_index].max(initial=-1) + 1):
                    flip_masks = np.array(
                        _bit_flip_masks(len(part), num_flips), np.int64
                    )
                    should_probe = thresholds[:, part_index] >= num_flips
                    probe_buckets = (buckets[should_probe, None] ^ flip_masks).ravel()
                    yield build_batch(
                        probe_buckets,
                        values[should_probe].repeat(len(flip_masks)),
                        True,
                    )


def _tile_skewed_buckets(postings: DataFrame, tile_rows: int) -> DataFrame:
    """Salt skewed buckets into tiles so that each entry-probe pair lands in exactly one tile."""
    skewed_buckets = materialize(
        postings.groupBy("bucket")
        .agg(
            F.expr(f"INT(count_if(NOT probe) DIV {tile_rows}) + 1 AS down"),
            F.expr(f"INT(count_if(probe) DIV {tile_rows}) + 1 AS across"),
        )
        .filter("down > 1 OR across > 1")
    )
    return (
        lookup_join(postings, skewed_buckets, ["bucket"], "left")
        .fillna(1, ["down", "across"])
        .withColumn(
            "own", F.expr("INT(pmod(xxhash64(fingerprint), IF(probe, across, down)))")
        )
        .withColumn(
            "other", F.expr("explode(sequence(0, IF(probe, down, across) - 1))")
        )
        .selectExpr(
            "xxhash64(bucket, IF(probe, other, own), IF(probe, own, other)) AS tile",
            "fingerprint",
            "probe",
        )
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``tile`` so that no tile spans a batch boundary."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        tiles = combined["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        pending = [combined[last_tile_start:]]
        yield combined[:last_tile_start]
    yield from pending


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place. ``roots`` is fully path-compressed on entry and on exit."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each probe with its tile's entries and emit a spanning forest instead of all edges."""
    for batch in _rebatch_by_tile(batches):
        tiles = batch["tile"].to_numpy()
        is_probe = batch["probe"].to_numpy(zero_copy_only=False)
        values, nodes = np.unique(batch["fingerprint"].to_numpy(), return_inverse=True)
        unsigned = values.view(np.uint64)
        entries = nodes[~is_probe]
        probes = nodes[is_probe]
        starts = np.searchsorted(tiles[~is_probe], tiles[is_probe])
        counts = (
            np.searchsorted(tiles[~is_probe], tiles[is_probe], side="right") - starts
        )
        roots = np.arange(len(values))
        for chunk in chunk_by_size(counts, ROW_BATCH_SIZE):
            left = probes[chunk].repeat(counts[chunk])
            right = entries[concat_ranges(starts[chunk], counts[chunk])]
            is_match = np.bitwise_count(unsigned[left] ^ unsigned[right]) <= distance
            _union_sets(roots, left[is_match], right[is_match])
        has_parent = roots != np.arange(len(values))
        yield pa.record_batch(
            {"node": values[has_parent], "other": values[roots[has_parent]]}
        )


def find_spanning_edges(
    fingerprints: DataFrame, distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges (``node``, ``other``) that span each cluster of similar fingerprints.

    The edges give the same connected components as the set of all pairs within ``distance``.
    ``fingerprints`` must be a materialized DataFrame with distinct ``fingerprint`` values.
    """
    if not 0 <= distance < BITS:
        raise ValueError(f"distance must be between 0 and {BITS - 1}")
    fingerprints = fingerprints.select("fingerprint")
    postings = fingerprints.mapInArrow(
        IndexLayout(fingerprints, distance).postings,
        "bucket long, fingerprint long, probe boolean",
    )
    return (
        _tile_skewed_buckets(postings, tile_rows)
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(_verify_candidates, distance=distance), "node long, other long"
        )
    )
