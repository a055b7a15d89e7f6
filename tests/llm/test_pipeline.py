"""End-to-end pipeline tests on a fully synthetic corpus with injected defects."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from airshed.llm.packing import assemble_sequences
from airshed.llm.queries import sequence_pieces
from airshed.llm.tokens import load_tokenizer
from airshed.session import materialize, create_literal_df
from tests.builders import collect_sorted
from tests.llm.corpora import make_documents, make_edge_case_documents, generate_text

BENCHMARK_QUESTION = "which of these four rivers is the longest one in the whole world"
CLEAN_DOCS = [(n, generate_text(n, 300 + n)) for n in range(100, 160)]
LOW_QUALITY_DOCS = [(n, "CLICK!! " * n) for n in range(200, 240)]
INJECTED_DOCS = [
    (300, CLEAN_DOCS[0][1]),
    (301, f"{CLEAN_DOCS[1][1]} kalo"),
    (302, f"{generate_text(1, 200)} {BENCHMARK_QUESTION} {generate_text(2, 200)}"),
    (303, f"{generate_text(3, 200)} password: swordfish {generate_text(4, 200)}"),
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), labelled="doc_id < 230"
    )


@pytest.fixture(scope="module")
def unlabelled_dir(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("unlabelled"), labelled="false")


def write_corpus(spark, folder, labelled: str) -> str:
    docs = make_documents(spark, [*CLEAN_DOCS, *LOW_QUALITY_DOCS, *INJECTED_DOCS])
    tables = {
        "documents": docs.selectExpr(
            "*", "'xx' lang", "'web' source", "0L + len(text) n_chars"
        ),
        "labels": docs.filter(labelled).selectExpr(
            "doc_id", "INT(doc_id < 200) AS quality"
        ),
        "benchmark": create_literal_df(
            spark, [(1, BENCHMARK_QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_removes_only_its_injected_defects(spark, corpus_dir):
    docs, changed_ids = spark.read.parquet(f"{corpus_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, corpus_dir))
        assert output_df.dtypes == docs.dtypes
        changed_ids.append(
            [
                doc_id
                for (doc_id,) in collect_sorted(docs.exceptAll(output_df), "doc_id")
            ]
        )
        docs = output_df
    assert changed_ids == [[n for n, _ in LOW_QUALITY_DOCS], [300, 301], [302], [303]]
    assert (
        docs.filter(
            "text LIKE '%password: [REDACTED]%' AND n_chars = length(text)"
        ).count()
        == 1
    )
    piece_columns = ("doc_id", "piece", "length", "ids_crc32")
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    assert collect_sorted(packed_df, *piece_columns) == collect_sorted(
        sequence_pieces(docs), *piece_columns
    )
    sequences = [
        np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    ]
    training_text = "".join(load_tokenizer().decode_batch(sequences))
    assert (
        all(text in training_text for _, text in CLEAN_DOCS)
        and "swordfish" not in training_text
    )


def test_new_batch_is_scored_by_text_even_when_reusing_labelled_ids(spark, corpus_dir):
    batch = make_documents(
        spark,
        [
            (101, LOW_QUALITY_DOCS[5][1]),
            (201, CLEAN_DOCS[5][1]),
            (999, LOW_QUALITY_DOCS[6][1]),
        ],
    )
    assert collect_sorted(
        corpus_pipeline.keep_good(spark, batch, corpus_dir), "doc_id"
    ) == [(201,)]


def test_cli_writes_sequences_cleans_up_and_refuses_to_overwrite(
    spark, corpus_dir, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        "airshed.session.shared_folder", lambda _: str(tmp_path / "shared")
    )
    argv = [corpus_dir, str(tmp_path / "sequences")]
    corpus_pipeline.main(argv)
    with pytest.raises(SystemExit):
        corpus_pipeline.main(argv)
    packed_ids_df = spark.read.parquet(argv[1]).selectExpr("explode(doc_ids)")
    assert collect_sorted(packed_ids_df) == [
        (n,) for n, _ in [*CLEAN_DOCS, INJECTED_DOCS[-1]]
    ]
    assert not list(tmp_path.glob("shared/airshed/*"))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, unlabelled_dir, name, stage
):
    docs = make_edge_case_documents(spark)
    output_df = stage(spark, docs, unlabelled_dir)
    if name == "best_fit_packing":
        assert output_df.filter("piece = 0").count() == docs.count()
    else:
        assert output_df.dtypes == docs.dtypes
        assert output_df.count() == (
            8 if name == "simhash_near_dedup" else docs.count()
        )
    assert stage(spark, docs.limit(0), unlabelled_dir).isEmpty()
