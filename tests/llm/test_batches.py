"""Tests for the shared batch helpers and classifier training data sampling."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from airshed.llm.batches import chunk_by_size, tokenize_words, map_texts
from airshed.llm.corpus import Fold, labelled_sample
from airshed.session import create_literal_df
from tests.builders import collect_sorted
from tests.llm.corpora import make_documents


@given(st.lists(st.integers(0, 30)), st.integers(1, 40))
@settings(deadline=None)
def test_chunk_by_size_covers_input_with_bounded_chunks(sizes, limit):
    chunks = [
        sizes[chunk_slice]
        for chunk_slice in chunk_by_size(np.array(sizes, np.int64), limit)
    ]
    assert [size for chunk in chunks for size in chunk] == sizes
    assert all(chunk and sum(chunk[:-1]) < limit for chunk in chunks)


@given(st.lists(st.text("aBÄß北é \n.'1_😀"), min_size=1))
@settings(deadline=None)
def test_tokenize_words_matches_unicode_letter_regex(texts):
    words = tokenize_words(pa.array(texts))
    assert list(
        zip(words.row, words.distinct.take(words.code).to_pylist(), strict=True)
    ) == [
        (row, word)
        for row, text in enumerate(texts)
        for word in regex.findall(r"[\p{L}\p{M}]+", text.lower())
        if regex.search(r"\p{L}", word)
    ]


def test_map_texts_treats_null_as_empty_and_replaces_invalid_utf8(spark):
    # The second text is deliberately invalid UTF-8.
    texts = spark.sql("SELECT explode(array(NULL, STRING(X'61FF62'))) AS text")
    assert collect_sorted(
        texts.select(map_texts("text", pc.utf8_upper, "string").alias("seen"))
    ) == [
        ("",),
        ("A�B",),
    ]


def test_fold_is_assigned_by_crc32_of_doc_id(spark):
    ids = [*range(-3, 20), None]
    fold_df = make_documents(spark, [(n, "") for n in ids]).select(
        "doc_id", Fold(1, 3).held_out
    )
    expected = {n: n is not None and zlib.crc32(str(n).encode()) % 3 == 1 for n in ids}
    assert dict(fold_df.collect()) == expected


def test_labelled_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = spark.range(2_000).selectExpr("id DIV 2 AS doc_id", "STRING(id) AS text")
    labels = spark.range(5_000).selectExpr("id AS doc_id", "id % 2 AS good")
    first, second = (
        collect_sorted(labelled_sample(docs.repartition(n), labels, "good", 50))
        for n in (1, 5)
    )
    assert len(first) == 50 and first == second


def test_labelled_sample_deduplicates_ids_and_averages_labels(spark):
    docs = make_documents(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    rows = [(1, 0), (1, 1), (2, 1), (3, None), (4, 7), (None, 1), (9, 1)]
    labels = create_literal_df(spark, rows, "doc_id long, good int")
    assert collect_sorted(labelled_sample(docs, labels, "good", 10)) == [
        (1, 0.5, "a"),
        (2, 1.0, ""),
    ]
