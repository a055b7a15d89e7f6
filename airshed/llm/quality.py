"""A text quality classifier using boosted trees over language-agnostic features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from airshed.llm.batches import code_points, dictionary_encode, map_texts
from airshed.llm.boosting import BoostedTrees, fit_trees
from airshed.llm.corpus import MAX_TRAINING_ROWS, labelled_sample, select_id_and_text
from airshed.operators.balance import repartition_if_small

MIN_SCORE = 0.3
SHORT_WORD, LONG_WORD = 3, 20

# Order matters: each character is classified by the first pattern it matches.
CHARACTER_KINDS = {
    "upper_case": r"\p{Lu}",
    "other_letters": r"[\pL\pM]",
    "digits": r"\pN",
    "spaces": r"[\pZ\s]",
    "stops_and_commas": r"[.,;:。、，]",
    "exclamations": r"[!?]",
    "symbols": r"[\pP\pS]",
    "unprintable": r"(?s).",
}


def _character_ratios(texts: pa.Array) -> dict[str, np.ndarray]:
    char_codes = code_points(texts)
    lengths = pc.utf8_length(texts).to_numpy()
    distinct_codes = np.flatnonzero(np.bincount(char_codes))
    characters = pa.array(map(chr, distinct_codes), pa.string())
    matches = [
        pc.match_substring_regex(characters, pattern)
        for pattern in CHARACTER_KINDS.values()
    ]
    kind_lookup = np.zeros(distinct_codes.max(initial=0) + 1, np.uint8)
    num_kinds = len(CHARACTER_KINDS)
    kind_lookup[distinct_codes] = np.argmax(matches, axis=0)
    flat_indices = (np.arange(len(texts)) * num_kinds).repeat(lengths) + kind_lookup[
        char_codes
    ]
    counts = np.bincount(flat_indices, minlength=len(texts) * num_kinds).reshape(
        -1, num_kinds
    )
    return dict(zip(CHARACTER_KINDS, counts.T / np.maximum(lengths, 1), strict=True))


def _mean_per_row(values: np.ndarray, row_ids: np.ndarray, num_rows: int) -> np.ndarray:
    return np.bincount(row_ids, values, num_rows) / np.maximum(
        np.bincount(row_ids, minlength=num_rows), 1
    )


def _repetition_ratios(
    name: str, codes: np.ndarray, row_ids: np.ndarray, num_rows: int
) -> dict[str, np.ndarray]:
    """Return each text's fraction of duplicate items, overall and for its most frequent item."""
    num_codes = int(codes.max(initial=0)) + 1
    keys, counts = np.unique(row_ids * num_codes + codes, return_counts=True)
    max_repeats = np.zeros(num_rows, np.int64)
    sizes = np.maximum(np.bincount(row_ids, minlength=num_rows), 1)
    np.maximum.at(max_repeats, keys // num_codes, counts - 1)
    repeats = np.bincount(keys // num_codes, counts - 1, num_rows)
    return {
        f"repeated_{name}s": repeats / sizes,
        f"commonest_{name}": max_repeats / sizes,
    }


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the model features for a batch of full texts. All are 0 for an empty text."""
    num_rows = len(texts)
    words = dictionary_encode(pc.ascii_split_whitespace(texts))
    lengths = pc.utf8_length(words.distinct).to_numpy()[words.code]
    codes, row_ids, lengths = (
        values[lengths > 0] for values in (words.code, words.row, lengths)
    )
    is_same_row = row_ids[1:] == row_ids[:-1]
    bigrams = (codes[:-1].astype(np.int64) * len(words.distinct) + codes[1:])[
        is_same_row
    ]
    lines = dictionary_encode(pc.split_pattern(texts, "\n"))
    line_lengths = pc.utf8_length(lines.distinct).to_numpy()
    has_end_punct = pc.match_substring_regex(lines.distinct, r"""[.!?。"']\s*$""")
    return {
        "characters": pc.utf8_length(texts).to_numpy(),
        "words": np.bincount(row_ids, minlength=num_rows),
        "word_length": _mean_per_row(lengths, row_ids, num_rows),
        "short_words": _mean_per_row(lengths <= SHORT_WORD, row_ids, num_rows),
        "long_words": _mean_per_row(lengths >= LONG_WORD, row_ids, num_rows),
        "line_length": _mean_per_row(line_lengths[lines.code], lines.row, num_rows),
        "closed_lines": _mean_per_row(
            has_end_punct.to_numpy(zero_copy_only=False)[lines.code],
            lines.row,
            num_rows,
        ),
        **_character_ratios(texts),
        **_repetition_ratios("word", codes, row_ids, num_rows),
        **_repetition_ratios("pair", bigrams, row_ids[1:][is_same_row], num_rows),
        **_repetition_ratios("line", lines.code, lines.row, num_rows),
    }


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(texts).values())).astype(
        np.float64
    )


@dataclass(frozen=True)
class QualityModel:
    """Predicts the probability that a text is labelled high quality."""

    trees: BoostedTrees

    def _score(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.trees.probability(_build_feature_matrix(texts)))

    def score(self, text: Column | str) -> Column:
        """Return a score from 0 to 1. Null is treated as empty, and long texts are not truncated."""
        return map_texts(text, self._score, "double")


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Fit a model to ``labels.quality`` on a ``labelled_sample`` of at most ``max_rows`` documents.

    Without labels, every text scores 0.5.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(_build_feature_matrix(texts)), pa.list_(pa.float64()))

    sample = labelled_sample(docs, labels, "quality", max_rows)
    table = sample.select(
        map_texts("text", extract_features, "array<double>"), "label"
    ).toArrow()
    training_data = np.column_stack([list(table[0].to_numpy()), table[1].to_numpy()])
    # Sort rows so floating-point sums, and hence tie-breaking between splits, are deterministic.
    training_data = training_data[np.lexsort(training_data.T)]
    return QualityModel(fit_trees(training_data[:, :-1], training_data[:, -1]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every row, including duplicates and rows with a null id.

    The score depends only on the text; other columns are ignored. Empty input gives empty output.
    """
    return select_id_and_text(docs).select("doc_id", model.score("text").alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows that score at least ``min_score``, preserving all columns."""
    return repartition_if_small(docs).filter(model.score("text") >= min_score)
