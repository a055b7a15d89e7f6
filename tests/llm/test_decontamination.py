"""Tests for winnowing-based decontamination against a brute-force sliding window search."""

from __future__ import annotations

import re
from random import Random

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airshed.llm import queries
from airshed.llm.decontamination import (
    BLOCK_WORDS,
    drop_contaminated,
    find_contamination,
    find_shared_windows,
    winnow,
)
from airshed.session import create_literal_df
from tests.builders import evaluate_column, collect_sorted
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    make_edge_case_documents,
)

PASSAGE = "one two three four five six seven eight nine ten eleven twelve"


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_overlaps_brute_force(rows, items, window=10):
    windows = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window, 0) + bool(words)):
            windows.setdefault(tuple(words[start : start + window]), set()).add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for start in range(len(words)):
            for end in range(start + 1, min(start + window, len(words)) + 1):
                if item_ids := windows.get(tuple(words[start:end])):
                    hit_positions.update(range(start, end))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids - {None})


def make_benchmark(spark, items):
    return create_literal_df(spark, items, "item_id long, text string")


def assert_matches_brute_force(docs, items, window=10):
    actual = find_contamination(
        docs, make_benchmark(docs.sparkSession, items), window
    ).drop("spans")
    expected = sort_rows(
        find_overlaps_brute_force(
            docs.select("doc_id", "text").collect(), items, window
        )
    )
    assert sort_rows(actual.collect()) == expected
    assert any(n_hit for _, _, n_hit, _ in expected)


def random_texts(seed: int, count: int, alphabet: str, sizes) -> list[tuple[int, str]]:
    rng = Random(seed)
    return [
        (n, " ".join(rng.choices(alphabet, k=rng.choice(sizes)))) for n in range(count)
    ]


@pytest.mark.parametrize("window", [10, 7])
def test_finds_all_windows_with_small_vocabulary_and_repeated_hashes(spark, window):
    docs = make_documents(
        spark, random_texts(1, 40, "abC", [9, 10, 60, 3 * BLOCK_WORDS])
    )
    assert_matches_brute_force(docs, random_texts(2, 60, "abc", range(6, 30)), window)


@pytest.mark.usefixtures("no_broadcast")
def test_handles_edge_case_rows_and_short_items_without_broadcast(spark):
    items = [
        *enumerate(
            ["TWICE", "w5 w6 w7", "größe", "Größe ÄÖ", "äö", "", None, "?!", PASSAGE]
        ),
        (8, PASSAGE),
        (8, "under the same id"),
        (None, "a text without an id"),
    ]
    assert_matches_brute_force(
        make_edge_case_documents(spark, (9, PASSAGE.upper())), items
    )


def test_matches_extend_to_full_spans_across_block_boundaries(spark):
    nine_words, ten_words = (" ".join(PASSAGE.split()[:count]) for count in (9, 10))
    texts = [
        nine_words,
        f"x {ten_words}, y {PASSAGE}!",
        "x " * (BLOCK_WORDS - 1) + PASSAGE,
    ]
    actual = find_contamination(
        make_documents(spark, texts), make_benchmark(spark, [(1, PASSAGE)])
    )
    assert collect_sorted(actual, "doc_id", "spans") == [
        (0, []),
        (1, [(1, 11), (12, 24)]),
        (2, [(BLOCK_WORDS - 1, BLOCK_WORDS + 11)]),
    ]


@pytest.mark.usefixtures("no_broadcast")
def test_deduplicates_texts_before_joins_and_reports_every_duplicate(spark):
    docs = make_documents(spark, [PASSAGE] * 3000)
    items = make_benchmark(spark, [(1, PASSAGE)])
    assert collect_sorted(find_shared_windows(docs, items, 10), "start") == [
        (0,),
        (1,),
        (2,),
    ]
    assert find_contamination(docs, items).where("n_hit = 12").count() == 3000


def test_winnowing_density_is_about_two_sevenths(spark):
    words = [str(number) for number in range(BLOCK_WORDS)]
    (n_fingerprints,) = evaluate_column(
        spark, F.size(winnow(F.col("words"), 10)), "words array<string>", words
    )
    assert n_fingerprints == pytest.approx(BLOCK_WORDS * 2 / 7, rel=0.1)


def test_drops_only_contaminated_rows_without_python_udfs(spark, capsys):
    docs = make_edge_case_documents(spark, (7, PASSAGE), (None, f"so {PASSAGE}"))
    clean_df = drop_contaminated(docs, make_benchmark(spark, [(1, PASSAGE)]))
    assert clean_df.columns == docs.columns
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == sort_rows(
        EDGE_CASE_ROWS
    )
    clean_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_handles_empty_input(spark):
    assert find_contamination(
        make_documents(spark, []), make_benchmark(spark, [(1, PASSAGE)])
    ).isEmpty()
    actual = find_contamination(
        make_documents(spark, [PASSAGE]), make_benchmark(spark, [])
    )
    assert collect_sorted(actual) == [(0, 12, 0, [], [])]


def test_benchmark_overlap_matches_reference_sql(spark, medium_dir):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{medium_dir}/{table}.parquet'"
        )
    expected = pa.table(connection.sql(queries.get_reference_sql("benchmark_overlap")))
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_overlap(spark, medium_dir), expected)
