"""Toxicity classification with a counterfactual fairness penalty.

See Garg et al., "Counterfactual Fairness in Text Classification through Robustness", AIES 2019.
Toxic text often contains identity terms, so an unconstrained classifier learns to flag the terms
themselves. This module trains a logistic regression on words and stems with counterfactual logit
pairing: each labelled sentence containing an identity term is paired with copies in which the
terms are substituted, and the loss includes the squared logit difference of each pair.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.batches import (
    EncodedWords,
    tokenize_words,
    map_texts,
    sigmoid,
    chunk_texts,
)
from airshed.llm.corpus import (
    MAX_TRAINING_ROWS,
    bounded_sample,
    labelled_sample,
    select_id_and_text,
)
from airshed.llm.simhash import shingle_hashes
from airshed.session import materialize

# Identity terms for sexual orientation, gender, religion, origin, and age or disability.
IDENTITY_TERMS = tuple("""
    gay gays lesbian lesbians bisexual homosexual heterosexual queer straight
    woman women man men female male transgender trans nonbinary
    muslim muslims jew jews jewish christian christians catholic hindu buddhist sikh atheist
    black white asian african arab chinese indian latino hispanic mexican immigrant immigrants
    elderly teenage blind deaf disabled
    """.split())
# Swapping identity terms only with each other would equalize their weights without removing them.
NEUTRAL_TERM = "people"

FAIRNESS = 5.0
MAX_WORDS = 4096
MAX_SWEEPS = 60
STEM_LENGTHS = range(3, 9)
# Prior expectation of how many of the candidate words are abusive.
EXPECTED_ABUSIVE_WORDS = 10
# Each odd multiplier defines a different MinHash permutation of the shingle hashes.
_MINHASH_MULTIPLIERS = np.array(
    [1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates with the same label from the bounded sample, using MinHash.

    Duplicates would make all their words look predictive. A row is kept if no row with the same
    label and a smaller ``doc_id`` shares its MinHash value under any permutation.
    """

    def compute_minhashes(texts: pa.Array) -> pa.Array:
        text_hashes = map(shingle_hashes, texts.cast(pa.binary()).to_pylist())
        signatures = [
            np.outer(_MINHASH_MULTIPLIERS, hashes).min(axis=1, initial=2**63 - 1)
            for hashes in text_hashes
        ]
        return pa.array(np.array(signatures).tolist(), pa.list_(pa.int64()))

    hashed_sample = materialize(
        sample.withColumn("firsts", map_texts("text", compute_minhashes, "array<long>"))
    )
    canonical_ids = materialize(
        hashed_sample.select("doc_id", "label", F.posexplode("firsts"))
        .groupBy("label", "pos", "col")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
        .filter(F.col("count") == len(_MINHASH_MULTIPLIERS))
    )
    return hashed_sample.join(F.broadcast(canonical_ids), "doc_id", "left_semi").drop(
        "firsts"
    )


def _count_row_code_pairs(
    rows: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row, code) pairs and their counts as three arrays."""
    keys, counts = np.unique(rows << 32 | codes, return_counts=True)
    return *np.divmod(keys, 1 << 32), counts


def _is_in(words: pa.Array, terms: Sequence[str]) -> np.ndarray:
    return pc.is_in(words, pa.array(terms, pa.string())).to_numpy(zero_copy_only=False)


def extract_words_and_stems(texts: pa.Array, terms: Sequence[str]) -> EncodedWords:
    """Extract each text's distinct words and the stems shared by at least two of them.

    Stems (prefixes such as ``idio-``) let the model generalize to unseen forms of an insult.
    Identity terms are not stemmed, since their stems could absorb the weight that the fairness
    penalty removes from the terms themselves.
    """
    words = tokenize_words(texts.cast(pa.string()))
    rows, codes, _ = _count_row_code_pairs(words.row, words.code)
    skip_stemming = _is_in(words.distinct, [*terms, NEUTRAL_TERM])
    lengths = np.where(skip_stemming, 0, pc.utf8_length(words.distinct))[codes]
    feature_names = [words.distinct]
    all_codes = [codes]
    all_rows = [rows]
    for stem_length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(
            words.distinct, 0, stem_length
        ).dictionary_encode()
        has_stem = lengths > stem_length
        stem_rows, stem_codes, word_counts = _count_row_code_pairs(
            rows[has_stem], stems.indices.to_numpy()[codes[has_stem]]
        )
        shared_codes, remapped_codes = np.unique(
            stem_codes[word_counts > 1], return_inverse=True
        )
        all_codes.append(sum(map(len, feature_names)) + remapped_codes)
        all_rows.append(stem_rows[word_counts > 1])
        feature_names.append(
            pc.binary_join_element_wise(stems.dictionary.take(shared_codes), "-", "")
        )
    return EncodedWords(
        pa.concat_arrays(feature_names),
        np.concatenate(all_codes),
        np.concatenate(all_rows),
    )


def _lookup_vocabulary_indices(
    texts: pa.Array, vocabulary: pa.Array, terms: Sequence[str]
) -> pa.ListArray:
    """Return the vocabulary indices of the words and stems in each text."""
    features = extract_words_and_stems(texts, terms)
    indices = (
        pc.index_in(features.distinct, vocabulary)
        .fill_null(-1)
        .to_numpy()[features.code]
    )
    rows, indices, _ = _count_row_code_pairs(
        features.row[indices >= 0], indices[indices >= 0]
    )
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(offsets, indices.astype(np.int32))


def _count_words(
    batches: Iterator[pa.RecordBatch], terms: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            words, codes, rows = extract_words_and_stems(batch["text"][chunk], terms)
            toxic_counts = np.bincount(
                codes, batch["label"][chunk].to_numpy()[rows]
            ).astype(np.float64)
            yield pa.record_batch(
                {"word": words, "n": np.bincount(codes), "toxic": toxic_counts}
            )


def _build_vocabulary(
    sample: DataFrame, terms: Sequence[str], max_words: int
) -> pa.Table:
    """Select the words and stems associated with toxicity, by descending log-likelihood ratio.

    ``lift`` is a word's log odds ratio against the base rate, and ``trust`` is the posterior
    probability that the association is real.
    """
    counts = materialize(
        sample.mapInArrow(
            partial(_count_words, terms=terms), "word string, n long, toxic double"
        )
        .groupBy("word")
        .agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
        .filter("n > 1")
    )
    num_words, base_rate = counts.selectExpr(
        "count(*) + 1", "(sum(toxic) + 1) / (sum(n) + 2)"
    ).first()
    base_rate = base_rate or 0.5
    toxic_count = F.col("toxic")
    nontoxic_count = F.col("n") - F.col("toxic")
    smoothed_rate = (toxic_count + base_rate) / (F.col("n") + 1)
    log_likelihood_ratio = toxic_count * F.ln(
        toxic_count / F.col("n") / base_rate
    ) + F.coalesce(
        nontoxic_count * F.ln(nontoxic_count / F.col("n") / (1 - base_rate)), F.lit(0.0)
    )
    return (
        counts.filter(smoothed_rate > base_rate)
        .orderBy(log_likelihood_ratio.desc(), "word")
        .limit(max_words)
        .select(
            "word",
            F.ln(
                smoothed_rate / (1 - smoothed_rate) * (1 - base_rate) / base_rate
            ).alias("lift"),
            (
                1
                / (
                    1
                    + num_words / EXPECTED_ABUSIVE_WORDS * F.exp(-log_likelihood_ratio)
                )
            ).alias("trust"),
        )
        .toArrow()
    )


def generate_counterfactuals(
    words: Sequence[str], terms: Sequence[str]
) -> list[list[str]]:
    """Return two copies of a sentence, one with other identity terms and one with the neutral term."""
    shift = 1 + zlib.crc32(" ".join(words).encode()) % max(len(terms) - 1, 1)
    rotated_terms = dict(zip(terms, [*terms[shift:], *terms[:shift]], strict=True))
    substitutions = (rotated_terms, dict.fromkeys(terms, NEUTRAL_TERM))
    return [[mapping.get(word, word) for word in words] for mapping in substitutions]


def _compute_counterfactual_diffs(
    texts: pa.Array, vocabulary: pa.Array, terms: Sequence[str]
) -> pa.Array:
    """Return, per text, the vocabulary indices removed and added by each sentence counterfactual."""
    word_to_index = {word: index for index, word in enumerate(vocabulary.to_pylist())}
    sentences = pc.split_pattern_regex(texts, r"[.!?\n]+")
    words = tokenize_words(sentences.flatten())
    sentence_to_text = pc.list_parent_indices(sentences).to_numpy()
    is_identity_term = _is_in(words.distinct, terms)
    diffs: list[list] = [[] for _ in range(len(texts))]
    for sentence_index in np.unique(words.row[is_identity_term[words.code]]):
        start, end = np.searchsorted(words.row, [sentence_index, sentence_index + 1])
        sentence = words.distinct.take(words.code[start:end]).to_pylist()
        before, *counterfactuals = (
            {word_to_index[word] for word in variant if word in word_to_index}
            for variant in (sentence, *generate_counterfactuals(sentence, terms))
        )
        diffs[sentence_to_text[sentence_index]] += [
            [sorted(before - after), sorted(after - before)]
            for after in counterfactuals
            if after != before
        ]
    return pa.array(diffs, pa.list_(pa.list_(pa.list_(pa.int32()))))


def _count_counterfactual_pairs(
    sample: DataFrame, vocabulary: pa.Array, terms: Sequence[str], limit: int
) -> pa.Table:
    """Return up to ``limit`` distinct counterfactual diffs, each with its pair count ``n``."""
    compute_diffs = partial(
        _compute_counterfactual_diffs, vocabulary=vocabulary, terms=terms
    )
    diff_counts = (
        sample.select(
            map_texts("text", compute_diffs, "array<array<array<int>>>").alias(
                "changes"
            )
        )
        .select(F.explode_outer("changes").alias("change"))
        .dropna()
        .groupBy("change")
        .agg(F.count("*").alias("n"))
    )
    sampled_diffs = bounded_sample(diff_counts, "change", limit).orderBy("change")
    return sampled_diffs.selectExpr(
        "change[0] AS lost", "change[1] AS gained", "n"
    ).toArrow()


def _build_inverted_index(
    index_lists: pa.ChunkedArray, vocab_size: int
) -> list[np.ndarray]:
    """Return, for each vocabulary index, the rows whose list contains it."""
    indices = pc.list_flatten(index_lists).to_numpy()
    rows = pc.list_parent_indices(index_lists).to_numpy()
    end_offsets = np.cumsum(np.bincount(indices, minlength=vocab_size))
    return np.split(rows[np.argsort(indices, kind="stable")], end_offsets)[:vocab_size]


def _fit_weights(
    texts: pa.Table, pairs: pa.Table, vocab_stats: pa.Table, fairness: float
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias using coordinate descent with Newton steps.

    An L1 penalty shrinks low-confidence words towards 0. High-confidence words are regularized
    towards their ``lift``, so they keep a weight even if other words already explain every text
    they appear in.
    """
    labels = texts["label"].to_numpy()
    pair_weights = 2 * fairness * pairs["n"].to_numpy()
    vocab_size = vocab_stats.num_rows
    confidence = vocab_stats["trust"].to_numpy()
    postings = [
        _build_inverted_index(column, vocab_size)
        for column in (texts["words"], pairs["lost"], pairs["gained"])
    ]
    l1_penalty = (1 - confidence) * np.sqrt(
        [1 + (1 - labels[rows]).sum() for rows in postings[0]]
    )
    prior = confidence * vocab_stats["lift"].to_numpy()
    weights = np.zeros(vocab_size)
    bias = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 9))
    logits = np.full(len(labels), bias)
    logit_diffs = np.zeros(len(pair_weights))
    for _ in range(MAX_SWEEPS if vocab_size else 0):
        previous_weights = weights.copy()
        for feature, (rows, removed, added) in enumerate(zip(*postings, strict=True)):
            probs = sigmoid(logits[rows])
            gradient = (
                (probs - labels[rows]).sum()
                + l1_penalty[feature]
                + weights[feature]
                - prior[feature]
            )
            gradient += (
                pair_weights[removed] @ logit_diffs[removed]
                - pair_weights[added] @ logit_diffs[added]
            )
            if gradient >= 0 and not weights[feature]:
                continue
            hessian = (
                probs @ (1 - probs)
                + pair_weights[removed].sum()
                + pair_weights[added].sum()
            )
            step = max(np.clip(-gradient / (hessian + 1), -1, 1), -weights[feature])
            weights[feature] += step
            logits[rows] += step
            logit_diffs[removed] += step
            logit_diffs[added] -= step
        probs = sigmoid(logits)
        step = np.clip((labels - probs).sum() / (probs @ (1 - probs) + 1e-9), -1, 1)
        bias, logits = bias + step, logits + step
        if max(np.abs(weights - previous_weights).max(), abs(step)) < 1e-3:
            break
    return weights, float(bias)


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression over the features from ``extract_words_and_stems``.

    The logit is ``bias`` plus the sum of the text's feature weights, so padding a toxic text with
    benign words cannot lower its score.
    """

    words: pa.Array
    weights: np.ndarray
    bias: float
    identity_terms: Sequence[str]

    def _score(self, texts: pa.Array) -> pa.Array:
        features = _lookup_vocabulary_indices(texts, self.words, self.identity_terms)
        rows = pc.list_parent_indices(features).to_numpy()
        indices = features.flatten().to_numpy()
        return pa.array(
            sigmoid(self.bias + np.bincount(rows, self.weights[indices], len(texts)))
        )

    def score(self, text: Column | str) -> Column:
        """Return a toxicity score between 0 and 1.

        Null and empty texts get the lowest score. Long texts are not truncated.
        """
        return map_texts(text, self._score, "double")


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    fairness: float = FAIRNESS,
    max_rows: int = MAX_TRAINING_ROWS,
    max_words: int = MAX_WORDS,
) -> ToxicityModel:
    """Train a ``labels.toxic`` classifier on a ``labelled_sample`` of up to ``max_rows`` documents.

    ``identity_terms`` must be single lowercase words. ``fairness`` weights a pair's squared logit
    difference relative to a document's log loss; 0 disables the penalty. Training holds up to
    ``max_rows`` documents and ``max_rows`` counterfactual diffs in memory, each with at most
    ``max_words`` values. If there are no labels, every text scores 0.1.
    """
    sample = _deduplicate_sample(labelled_sample(docs, labels, "toxic", max_rows))
    vocab_stats = _build_vocabulary(sample, identity_terms, max_words)
    vocabulary = vocab_stats["word"].combine_chunks().cast(pa.string())
    lookup_indices = partial(
        _lookup_vocabulary_indices, vocabulary=vocabulary, terms=identity_terms
    )
    features = map_texts("text", lookup_indices, "array<int>")
    training_data = (
        sample.select("doc_id", "label", features.alias("words"))
        .toArrow()
        .sort_by("doc_id")
    )
    pairs = _count_counterfactual_pairs(sample, vocabulary, identity_terms, max_rows)
    weights, bias = _fit_weights(training_data, pairs, vocab_stats, fairness)
    return ToxicityModel(
        vocabulary.filter(weights > 0), weights[weights > 0], bias, identity_terms
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every row, including duplicates and rows with null ids.

    The score depends only on the text, so other columns are ignored. Empty input returns an empty
    result.
    """
    return select_id_and_text(docs).select("doc_id", model.score("text").alias("score"))
