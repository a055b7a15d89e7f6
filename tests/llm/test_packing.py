"""Tests for sequence packing: completeness, capacity limits and genetic search quality."""

from __future__ import annotations

import zlib
from itertools import accumulate, groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from airshed.llm import queries
from airshed.llm.genetic import Island
from airshed.llm.packing import (
    SearchSettings,
    assemble_sequences,
    evolve_islands,
    split_into_pieces,
    pack_pieces,
)
from airshed.llm.tokens import load_tokenizer
from airshed.session import create_literal_df
from tests.builders import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    make_edge_case_documents,
)

TOKENIZER = load_tokenizer()
# Lengths for which best-fit decreasing is known to be suboptimal.
HARD_CASE_LENGTHS = np.random.default_rng(3).integers(20, 101, 250)
HARD_CASE_CAPACITY = 150


def reference_chunks(rows, capacity: int):
    for doc_id, text in rows:
        ids = [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(sorted(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def count_sequences(packed_df, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    rows = collect_sorted(packed_df, "sequence_id", "offset", "length")
    for _, pieces in groupby(rows, key=lambda row: row[0]):
        _, offsets, lengths = zip(*pieces, strict=True)
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len({row[0] for row in rows})


def make_lengths_frame(spark, lengths):
    return create_literal_df(spark, [[length] for length in lengths], "length long")


@given(st.lists(st.integers(1, 30), min_size=1), st.integers(0, 9))
@settings(deadline=None)
def test_initial_population_and_offspring_are_valid_packings(lengths, seed):
    island = Island(np.array(lengths), 30, np.random.default_rng(seed))
    parent_a, parent_b = island.founders()
    for bins in (
        parent_a,
        parent_b,
        island.cross(parent_a, parent_b),
        island.cross(parent_b, parent_a),
    ):
        bin_loads = np.bincount(bins, lengths)
        assert (
            bin_loads.min() > 0
            and bin_loads.max() <= 30
            and len(bin_loads) >= island.fewest_possible
        )


def test_crossover_injects_full_bin_and_repacks_displaced_items_with_best_fit():
    island = Island(np.array([5, 3, 2, 4, 4, 2]), 10, np.random.default_rng(0))
    child = island.cross(np.array([0, 1, 1, 0, 1, 2]), np.array([0, 0, 0, 1, 1, 1]))
    assert island.fills(child).tolist() == [10, 10]


def test_evolution_improves_on_initial_population():
    lengths = np.random.default_rng(1).integers(300, 900, 200)
    island = Island(lengths, 2048, np.random.default_rng(0))
    population = island.founders()
    assert (
        island.cost(island.evolve(population, 2_000)[0])[0]
        < min(map(island.cost, population))[0]
    )


def test_each_elite_migrates_to_next_island(spark):
    schema = "lot long, island int, lengths array<int>, bins array<int>"
    initial_df = create_literal_df(
        spark,
        [(0, island, HARD_CASE_LENGTHS.tolist(), None) for island in range(3)],
        schema,
    )
    rows_by_island = {}
    for island in range(3):
        island_df = initial_df.filter(f"island = {island}")
        evolved_df = evolve_islands(
            island_df, 0, HARD_CASE_CAPACITY, SearchSettings(islands=3), 1
        )
        rows_by_island[island] = collect_sorted(evolved_df, "cost", "island")
    for island, rows in rows_by_island.items():
        assert [row for row in rows if row[1] != island] == [
            (rows[0][0], (island + 1) % 3)
        ]


def test_island_search_outperforms_best_fit_and_is_deterministic(spark):
    island = Island(HARD_CASE_LENGTHS, HARD_CASE_CAPACITY, np.random.default_rng(0))
    first_df, second_df = (
        pack_pieces(
            make_lengths_frame(spark, HARD_CASE_LENGTHS.tolist()), HARD_CASE_CAPACITY
        )
        for _ in range(2)
    )
    assert (
        count_sequences(first_df, HARD_CASE_CAPACITY)
        < island.cost(island.founders()[0])[0]
    )
    assert collect_sorted(first_df) == collect_sorted(second_df)


def test_distributes_duplicate_rows_across_packing_groups(spark):
    pieces_df = make_lengths_frame(spark, [25] * 2_000).selectExpr(
        "*", "'mine' lot", "'old' offset", "1 `a.b`"
    )
    packed_df = pack_pieces(pieces_df, 100, SearchSettings(lot_size=200))
    assert packed_df.columns == ["length", "lot", "a.b", "sequence_id", "offset"]
    assert packed_df.filter("lot = 'mine'").count() == 2_000
    assert 500 < count_sequences(packed_df, 100) <= 511


def test_edge_case_rows_round_trip_through_sequences(spark):
    boundary_rows = [(8, " a" * 499), (9, " a" * 500)]
    packed_df = pack_pieces(
        split_into_pieces(
            make_edge_case_documents(spark, *boundary_rows), TOKENIZER, 0, 500
        ),
        500,
    )
    rows = packed_df.collect()
    actual = ((*row[:4], bytes(row.ids)) for row in rows)
    assert sort_rows(actual) == sort_rows(
        reference_chunks([*EDGE_CASE_ROWS, *boundary_rows], 500)
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_sequences(packed_df, 500)
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset :].startswith(row.ids)
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_length_raises(spark, length):
    with pytest.raises(SparkRuntimeException, match="between 1 and 10"):
        pack_pieces(make_lengths_frame(spark, [5, length]), 10)


def test_handles_empty_input(spark):
    assert pack_pieces(queries.sequence_pieces(make_documents(spark, []))).isEmpty()


def test_query_packs_all_tokens_within_one_sequence_of_lower_bound(spark, small_dir):
    rows = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    pieces = reference_chunks([(row["doc_id"], row["text"]) for row in rows], 2048)
    expected = sorted((*piece, zlib.crc32(ids)) for *piece, ids in pieces)
    packed_df = queries.packed_pieces(spark, small_dir)
    assert collect_sorted(packed_df.drop("sequence_id", "offset")) == expected
    assert (
        count_sequences(packed_df, 2048)
        < sum(piece[3] for piece in expected) / 2048 + 2
    )
