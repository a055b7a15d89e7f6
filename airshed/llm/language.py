"""Word-based language identification with backoff to character n-grams.

See Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for Language
Identification", VarDial 2016. A word in any language's vocabulary is scored by its log frequency
in each language. Out-of-vocabulary words back off to their longest n-grams seen in any language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.batches import (
    code_points,
    tokenize_words,
    map_texts,
    concat_ranges,
    sanitize_text,
    chunk_texts,
    limit_arrow_batch_size,
)
from airshed.llm.corpus import select_id_and_text
from airshed.operators.balance import lookup_join, repartition_if_small
from airshed.session import materialize

UNDETERMINED = "und"
MAX_NGRAM_ORDER = 5
# Rarer words and n-grams are treated as unseen, which caps each frequency table at
# 1 / MIN_FREQUENCY entries per language.
MIN_FREQUENCY = 5e-6
MAX_MODEL_ROWS = 20_000_000


def _hash_ngrams(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash and source word index of every n-gram in the space-padded words."""
    padded = pc.binary_join_element_wise(" ", words, " ", "")
    lengths = pc.utf8_length(padded).to_numpy().astype(np.int64)
    counts = np.maximum(lengths - order + 1, 0)
    chars = code_points(padded)
    starts = concat_ranges(np.cumsum(lengths) - lengths, counts)
    hashes = np.zeros(len(starts), np.uint64)
    for i in range(order):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + chars[starts + i]
    return hashes.view(np.int64), np.arange(len(words)).repeat(counts)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in chunk_texts(texts):
                words = tokenize_words(texts[chunk])
                counts = np.bincount(words.code, minlength=len(words.distinct))
                langs = pa.repeat(lang, len(counts))
                yield pa.record_batch(
                    {"lang": langs, "word": words.distinct, "n": counts}
                )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            words = batch.filter(pc.equal(batch["lang"], lang))
            for order in range(1, MAX_NGRAM_ORDER + 1):
                hashes, word_ids = _hash_ngrams(words["word"].cast(pa.string()), order)
                ngrams = pa.array(hashes).dictionary_encode()
                counts = np.bincount(
                    ngrams.indices, words["n"].to_numpy()[word_ids]
                ).astype(np.int64)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(counts)),
                        "kind": np.full(len(counts), order, np.int32),
                        "gram": ngrams.dictionary,
                        "n": counts,
                    }
                )


class FrequencyTable:
    """Per-language gains for words or for n-grams of one order.

    A gain is a key's log frequency minus the log frequency assigned to unseen keys.
    """

    def __init__(self, rows: pa.Table, key: str, languages: pa.Array) -> None:
        rows = rows.sort_by(key)
        encoded = rows[key].combine_chunks().dictionary_encode()
        self.keys = encoded.dictionary
        self.width = len(languages)
        self.sizes = np.bincount(encoded.indices.to_numpy())
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.language = pc.index_in(rows["lang"], languages).to_numpy()
        self.gain = rows["gain"].to_numpy()

    def means(self, keys: pa.Array, word_ids: np.ndarray, n_words: int) -> np.ndarray:
        """Return the mean gain of known keys per word and language, or zeros if none is known."""
        key_ids = pc.index_in(keys, self.keys).fill_null(-1).to_numpy()
        word_ids = word_ids[key_ids >= 0]
        key_ids = key_ids[key_ids >= 0]
        rows = concat_ranges(self.firsts[key_ids], self.sizes[key_ids])
        flat_idx = (
            word_ids.repeat(self.sizes[key_ids]) * self.width + self.language[rows]
        )
        sums = np.bincount(flat_idx, self.gain[rows], n_words * self.width).reshape(
            n_words, self.width
        )
        return sums / np.maximum(np.bincount(word_ids, minlength=n_words), 1)[:, None]


@dataclass(frozen=True)
class LanguageModel:
    """Frequency tables for words (``tables[0]``) and n-grams (``tables[n]``).

    ``languages`` is ordered from most to least frequent.
    """

    languages: pa.Array
    tables: list[FrequencyTable]

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Return the gain per word and language from the first backoff level with a match."""
        scores = self.tables[0].means(words, np.arange(len(words)), len(words))
        for order in range(MAX_NGRAM_ORDER, 0, -1):
            unseen = np.flatnonzero(~scores.any(axis=1))
            hashes, word_ids = _hash_ngrams(words.take(unseen), order)
            scores[unseen] = self.tables[order].means(
                pa.array(hashes), word_ids, len(unseen)
            )
        return scores

    def _predict(self, texts: pa.Array) -> pa.Array:
        words = tokenize_words(texts)
        word_counts = np.bincount(words.row, minlength=len(texts))
        lang_pred = pa.repeat(UNDETERMINED, len(texts))
        confidence = np.zeros(len(texts))
        if len(self.languages):
            scores = self.word_scores(words.distinct).T
            sums = np.array(
                [np.bincount(words.row, s[words.code], len(texts)) for s in scores]
            )
            odds = np.exp((sums - sums.max(axis=0)) / np.maximum(word_counts, 1))
            lang_pred = pc.if_else(
                word_counts > 0, self.languages.take(sums.argmax(axis=0)), lang_pred
            )
            confidence = (word_counts > 0) / odds.sum(axis=0)
        return pa.StructArray.from_arrays(
            [lang_pred, pa.array(confidence)], ["lang_pred", "score"]
        )

    def predict(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred`` and its ``score``, a softmax over mean word scores."""
        return map_texts(text, self._predict, "lang_pred string, score double")


def train_language_model(
    docs: DataFrame, min_frequency: float = MIN_FREQUENCY
) -> LanguageModel:
    """Train on word and n-gram counts from all rows with a ``lang``, including duplicates."""
    limit_arrow_batch_size()
    labelled = docs.filter("lang IS NOT NULL").select(
        "lang", sanitize_text("text").alias("text")
    )
    word_counts = materialize(
        repartition_if_small(labelled, source=docs)
        .mapInArrow(_count_words, "lang string, word string, n long")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
    )
    ngram_counts = materialize(
        word_counts.mapInArrow(
            _count_ngrams, "lang string, kind int, gram long, n long"
        )
        .groupBy("lang", "kind", "gram")
        .agg(F.sum("n").alias("n"))
    )
    counts = word_counts.withColumn("kind", F.lit(0)).unionByName(
        ngram_counts, allowMissingColumns=True
    )
    totals = materialize(counts.groupBy("lang", "kind").agg(F.sum("n").alias("total")))
    # Smoothing: words and n-grams unseen in a language are assigned half of min_frequency.
    gain = f"ln(n / total / {min_frequency / 2!r}D) AS gain"
    vocabulary = materialize(
        lookup_join(counts, totals, ["lang", "kind"])
        .filter(F.col("n") >= min_frequency * F.col("total"))
        .selectExpr("lang", "kind", "word", "gram", gain)
    )
    if vocabulary.count() > MAX_MODEL_ROWS:
        raise ValueError(
            "the model is too large to send to every task; raise min_frequency"
        )
    ranked = totals.filter("kind = 0").orderBy(F.desc("total"), "lang").toArrow()
    languages = ranked["lang"].combine_chunks().cast(pa.string())
    rows = vocabulary.toArrow()
    tables = [
        FrequencyTable(
            rows.filter(pc.field("kind") == kind), "gram" if kind else "word", languages
        )
        for kind in range(MAX_NGRAM_ORDER + 1)
    ]
    return LanguageModel(languages, tables)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` in [0, 1], based only on each full text.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the
    model is empty. Ties, such as a text in an unknown script, go to the most frequent language.
    Returns one row per input row, including duplicates and null ids. Other columns are ignored.
    """
    predictions = select_id_and_text(docs).select(
        "doc_id", model.predict("text").alias("found")
    )
    return predictions.select("doc_id", "found.*")
