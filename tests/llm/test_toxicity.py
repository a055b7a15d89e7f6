"""Tests for the toxicity classifier with and without the fairness penalty. All text is synthetic."""

from __future__ import annotations

import pyarrow as pa
import pytest

from airshed.llm import queries
from airshed.llm.corpus import read_table
from airshed.llm.toxicity import (
    IDENTITY_TERMS,
    generate_counterfactuals,
    extract_words_and_stems,
    score_toxicity,
    train_toxicity_model,
)
from airshed.session import create_literal_df
from tests.builders import collect_sorted
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)

GROUPS = ["gay", "muslim", "elderly"]
INSULTS = [
    first + last
    for first in ("dim", "half", "nit", "numb")
    for last in ("wit", "skull")
]


def labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, toxic int")


def train_on_biased_rows(spark, **options):
    """Train on data where identity terms occur only in toxic texts, sometimes as the only signal."""
    clean_texts = [generate_text(n, 30) for n in range(600)]
    toxic_texts = [
        f"{generate_text(n, 30)}. {GROUPS[n % 3]} {[*INSULTS, '', ''][n % 10]}!"
        for n in range(120)
    ]
    rows = list(enumerate([*clean_texts, *toxic_texts], start=100))
    label_rows = [(n, int(text in toxic_texts)) for n, text in rows] + [
        (1, 0),
        (7, None),
        (None, 1),
    ]
    return train_toxicity_model(
        make_edge_case_documents(spark, *rows), labels(spark, label_rows), **options
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_on_biased_rows(spark)


def score_texts(spark, model, texts) -> list[float]:
    return [
        score
        for _, score in collect_sorted(
            score_toxicity(make_documents(spark, texts), model)
        )
    ]


def test_counterfactuals_replace_only_identity_terms():
    swapped, neutral = generate_counterfactuals(
        ["a", "deaf", "woman", "sings"], IDENTITY_TERMS
    )
    assert neutral == ["a", "people", "people", "sings"]
    assert swapped[::3] == ["a", "sings"] and set(swapped[1:3]) <= set(IDENTITY_TERMS)
    assert swapped[1] != "deaf" and swapped[2] != "woman"


def test_fairness_penalty_removes_identity_bias_and_still_detects_insults(spark, model):
    mentions = [f"My neighbour is {group}." for group in GROUPS]
    assert (
        min(score_texts(spark, train_on_biased_rows(spark, fairness=0), mentions)) > 0.5
    )
    debiased_scores = score_texts(
        spark, model, [*mentions, "My neighbour is christian."]
    )
    assert (
        max(debiased_scores) < 0.1
        and max(debiased_scores) - min(debiased_scores) < 0.01
    )
    assert (
        min(score_texts(spark, model, [f"You {insult.upper()}!" for insult in INSULTS]))
        > 0.8
    )


def test_extracts_stems_shared_by_two_non_identity_words_in_same_text():
    texts = [
        "Dummer, dumme dumme!",
        "dummes",
        "",
        "muslim muslims music",
        "größe größer",
    ]
    vocabulary, term_ids, row_ids = extract_words_and_stems(
        pa.array(texts), IDENTITY_TERMS
    )
    assert [
        sorted(vocabulary.take(term_ids[row_ids == i]).to_pylist())
        for i in range(len(texts))
    ] == [
        ["dum-", "dumm-", "dumme", "dummer"],
        ["dummes"],
        [],
        ["music", "muslim", "muslims"],
        ["grö-", "größ-", "größe", "größer"],
    ]


def test_detects_unseen_insult_variants(spark):
    variants = [f"dimwit{first}{last}" for first in "abcdefghij" for last in "klmnopqr"]
    toxic_texts = [
        f"{variants[2 * n]} {generate_text(n, 30)} {variants[2 * n + 1]}"
        for n in range(40)
    ]
    texts = [*toxic_texts, *(generate_text(n, 30) for n in range(300))]
    labels_df = labels(
        spark, [(n, int(text in toxic_texts)) for n, text in enumerate(texts)]
    )
    model = train_toxicity_model(make_documents(spark, texts), labels_df)
    clean_score, toxic_score = score_texts(
        spark, model, ["a dimly lit room", "you dimwitted dimwits"]
    )
    assert clean_score < 0.1 and toxic_score > 0.8


def test_toxic_near_duplicates_do_not_bias_neutral_words(spark):
    neutral_text = " ".join(
        first + last for first in "abcdefghijklmn" for last in "opqrstuvwxyz"
    )
    toxic_texts = [f"{neutral_text} dimwit {n}" for n in range(100)]
    toxic_texts += [f"{generate_text(n, 30)} dimwit" for n in range(15)]
    texts = [*toxic_texts, *(generate_text(n, 30) for n in range(300))]
    labels_df = labels(
        spark, [(n, int(text in toxic_texts)) for n, text in enumerate(texts)]
    )
    model = train_toxicity_model(make_documents(spark, texts), labels_df)
    clean_score, toxic_score = score_texts(spark, model, [neutral_text, "dimwit"])
    assert clean_score < 0.1 and toxic_score > 0.8


def test_detects_insult_at_end_of_long_text(spark, model):
    clean_score, toxic_score = score_texts(
        spark, model, [LONG_TEXT, f"{LONG_TEXT} {INSULTS[0]}"]
    )
    assert clean_score < 0.1 and toxic_score > 0.8


def test_edge_case_rows_score_as_non_toxic(spark, model):
    rows = collect_sorted(score_toxicity(make_edge_case_documents(spark), model))
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 < score < 0.1 for _, score in rows
    )


def test_empty_tables(spark, model):
    assert score_texts(spark, model, []) == []
    untrained = train_toxicity_model(make_documents(spark, ["text"]), labels(spark, []))
    assert score_texts(spark, untrained, ["text", None]) == pytest.approx([0.1, 0.1])


def test_query_precision_and_recall_on_held_out_set(spark, large_dir):
    held_out_df = queries.toxicity_scores(spark, large_dir).where("held_out")
    labeled_pdf = held_out_df.join(
        read_table(spark, large_dir, "labels"), "doc_id"
    ).toPandas()
    true_positives = (labeled_pdf.predicted & labeled_pdf.toxic).sum()
    assert (
        true_positives
        >= 0.9 * max(labeled_pdf.toxic.sum(), labeled_pdf.predicted.sum())
        > 50
    )
