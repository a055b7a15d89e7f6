"""Tests for encoder parity with full-text tokenization and for token file round trips."""

from __future__ import annotations

import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from airshed.llm import queries
from airshed.llm.token_files import decode, encode, read_token_files, write_token_files
from airshed.llm.tokens import Encoder, load_tokenizer
from tests.builders import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    make_edge_case_documents,
)

TOKENIZER = load_tokenizer()
ENCODER = Encoder(TOKENIZER, 2)
FRAGMENTS = [
    *" \n\t.,!'aZ1é北 \x85\x1c",
    "  ",
    "\n\n",
    "...",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def ids_of(text: str | None, tokenizer=TOKENIZER) -> bytes:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 2], "<u4").tobytes()


@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
@example(["a\n\n ", "b", "", ".", ".."])
@settings(deadline=None, max_examples=500)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert ENCODER.by_words
    assert ENCODER(pa.array(["skipped", *texts])[1:]).to_pylist() == list(
        map(ids_of, texts)
    )


def test_word_cache_resets_when_full(monkeypatch):
    monkeypatch.setattr("airshed.llm.tokens.MAX_REMEMBERED_BYTES", 2)
    for text in ("one two three", "four two"):
        assert ENCODER(pa.array([text])).to_pylist() == [ids_of(text)]
    assert len(ENCODER.words) == 2


def test_normalizing_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = load_tokenizer(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    encoder = Encoder(tokenizer, 2)
    texts = ["Mixed  CASE,\ntext.", ""]
    assert not encoder.by_words
    assert encoder(pa.array(texts)).to_pylist() == [
        ids_of(text, tokenizer) for text in texts
    ]


def test_encoding_starts_with_length_control_bytes():
    encoded = encode(np.array([1, 0x0302, 0x060504, 0x0A090807, 255]))
    assert encoded == bytes([0b11100100, 0, *range(1, 11), 255, 0, 0, 0])


@given(
    st.lists(
        st.integers(0, 2**32 - 1) | st.sampled_from([255, 256, 2**16, 2**24 - 1, 2**24])
    )
)
@settings(deadline=None)
def test_codec_round_trips_uint32_values(values):
    assert decode(encode(np.array(values, np.uint32)), len(values)).tolist() == values


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_in_order_across_files(spark, tmp_path, end_id):
    output_dir = str(tmp_path / "tokens")
    duplicates = [(8, "copy " * 50)] * 2_000
    write_token_files(
        make_edge_case_documents(spark, *duplicates),
        output_dir,
        TOKENIZER,
        end_id,
        60_000,
    )
    rows = read_token_files(spark, output_dir).orderBy("start").collect()
    assert sort_rows((row.doc_id, bytes(row.ids)) for row in rows) == sort_rows(
        (doc_id, ids_of(text)[:-4] + end_id.to_bytes(4, "little"))
        for doc_id, text in [*EDGE_CASE_ROWS, *duplicates]
    )
    assert [row.doc_id for row in rows][:13] == [
        None,
        None,
        -(2**63),
        *range(1, 8),
        7,
        7,
        8,
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    files = sorted((tmp_path / "tokens").glob("*.bin"))
    assert len(files) >= 4
    most_frequent_id = int.from_bytes(files[0].read_bytes()[8:12], "little")
    assert TOKENIZER.decode([most_frequent_id]) == " copy"
    assert sum(file.stat().st_size for file in files) < 1.6 * sum(
        row.n_tokens for row in rows
    )


def test_empty_input_writes_index_that_cannot_be_overwritten(spark, tmp_path):
    write_token_files(make_documents(spark, []), str(tmp_path), TOKENIZER, 2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(make_documents(spark, ["new"]), str(tmp_path), TOKENIZER, 2)


def test_token_file_digests_match_every_document(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id")
    expected, start = [], 0
    for row in table.to_pylist():
        ids = ids_of(row["text"])
        expected.append((row["doc_id"], start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert collect_sorted(queries.token_file_digests(spark, small_dir)) == expected
