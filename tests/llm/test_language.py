"""Tests for language identification: n-gram backoff scoring and held-out accuracy."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from airshed.llm import queries
from airshed.llm.corpus import read_table
from airshed.llm.language import MIN_FREQUENCY, identify_languages, train_language_model
from airshed.session import create_literal_df
from tests.builders import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    with_conflicting_columns,
)

TRAINING_TEXTS = {
    "en": "the weather is nothing without the thinking and the singing of things",
    "de": "die zeitung und die ordnung der schönen größe",
    "ru": "погода сегодня хорошая",
}


def make_labelled_documents(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "lang string, text string")
    )


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "ignored words"), ("en", None), ("xx", "1234")]
    return train_language_model(
        make_labelled_documents(spark, [*TRAINING_TEXTS.items(), *invalid_rows])
    )


def reference_scores(word: str) -> list[float]:
    def extract_features(word: str, n: int) -> list[str]:
        return (
            [f" {word} "[i : i + n] for i in range(len(word) + 3 - n)] if n else [word]
        )

    for n in (0, 5, 4, 3, 2, 1):
        texts = map(str.split, TRAINING_TEXTS.values())
        counts = [
            Counter(f for w in words for f in extract_features(w, n)) for words in texts
        ]
        if known := [
            f for f in extract_features(word, n) if any(f in count for count in counts)
        ]:
            break
    frequencies = [
        [max(count[f] / count.total(), MIN_FREQUENCY / 2) for f in known]
        for count in counts
    ]
    return np.log(frequencies).mean(axis=1) - math.log(MIN_FREQUENCY / 2)


def test_word_scores_use_first_matching_backoff_level(model):
    words = ["the", "größe", "leitung", "thin", "ding", "qo", "погоды", "zqz", "北京"]
    assert model.languages.to_pylist() == list(TRAINING_TEXTS)
    expected = [reference_scores(word) for word in words]
    np.testing.assert_allclose(model.word_scores(pa.array(words)), expected, atol=1e-12)


def test_classifies_unseen_words_by_character_ngrams(spark, model):
    texts = [
        "THE Weather!",
        "Leitung, Schönheit",
        "bringing something",
        "годная",
        "42 ?!",
    ]
    actual = collect_sorted(
        identify_languages(make_documents(spark, texts), model), "doc_id", "lang_pred"
    )
    assert actual == list(enumerate(["en", "de", "en", "ru", "und"]))


def test_prediction_uses_full_text(spark, model):
    text = "the " * 20_000 + "die " * 30_000
    assert (
        identify_languages(make_documents(spark, [text]), model).first().lang_pred
        == "de"
    )


def test_handles_edge_case_rows(spark, model):
    rows = collect_sorted(identify_languages(make_edge_case_documents(spark), model))
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert [doc_id for doc_id, lang, _ in rows if lang == "und"] == [
        None,
        -(2**63),
        1,
        2,
        3,
    ]
    assert all(
        1 / 3 <= score <= 1 if lang in TRAINING_TEXTS else score == 0
        for _, lang, score in rows
    )


def test_handles_empty_input(spark, model):
    assert identify_languages(make_documents(spark, []), model).isEmpty()
    empty_model = train_language_model(make_labelled_documents(spark, []))
    assert collect_sorted(
        identify_languages(make_documents(spark, ["text"]), empty_model)
    ) == [(0, "und", 0.0)]


def test_document_languages_held_out_accuracy(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    predictions = (
        queries.document_languages(spark, medium_dir).join(docs, "doc_id").toPandas()
    )
    assert len(predictions) == docs.count() and 0.25 < predictions.held_out.mean() < 0.4
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() >= 0.98
