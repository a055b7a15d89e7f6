"""Tests for quality scoring: text statistics, boosted tree inference and held-out accuracy."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from airshed.llm import queries
from airshed.llm.boosting import fit_trees
from airshed.llm.corpus import read_table
from airshed.llm.quality import (
    drop_low_quality,
    score_quality,
    compute_text_statistics,
    train_quality_model,
)
from airshed.session import create_literal_df
from tests.builders import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


def labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, generate_text(n, n) if n % 2 else "BUY!! " * n) for n in range(20, 220)]
    label_rows = [(n, n % 2) for n, _ in rows] + [(1, 0), (2, 0), (7, None), (None, 1)]
    return train_quality_model(
        make_edge_case_documents(spark, *rows), labels(spark, label_rows)
    )


def test_text_statistics_match_hand_computed_values():
    stats = compute_text_statistics(pa.array(["", "Ab ab.\nAb ab.\n12 $ü!\0", "ab"]))
    assert not any(values[0] for values in stats.values())
    char_counts = {
        "upper_case": 2,
        "other_letters": 7,
        "digits": 2,
        "spaces": 5,
        "symbols": 1,
    }
    char_counts |= {"stops_and_commas": 2, "exclamations": 1, "unprintable": 1}
    assert {name: values[1] for name, values in stats.items()} == pytest.approx(
        {
            **{name: count / 21 for name, count in char_counts.items()},
            **{
                "characters": 21,
                "words": 6,
                "word_length": 16 / 6,
                "line_length": 19 / 3,
            },
            **{"short_words": 5 / 6, "long_words": 0, "closed_lines": 2 / 3},
            **{
                "repeated_words": 2 / 6,
                "repeated_pairs": 1 / 5,
                "repeated_lines": 1 / 3,
            },
            **{
                "commonest_word": 1 / 6,
                "commonest_pair": 1 / 5,
                "commonest_line": 1 / 3,
            },
        }
    )


def test_trees_learn_feature_interaction_and_match_reference_traversal():
    features = np.random.default_rng(0).standard_normal((4_000, 4))
    targets = (features[:, 0] > 0.5) ^ (features[:, 1] > -0.5)
    trees = fit_trees(features[:3_000], targets[:3_000].astype(float))
    assert (
        (trees.probability(features[3_000:]) > 0.5) == targets[3_000:]
    ).mean() > 0.97
    for row in features[:20]:
        logit = trees.base
        for feature, threshold, leaf in zip(trees.feature, trees.threshold, trees.leaf):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            logit += leaf[node - len(feature)]
        assert trees.probability(row[None]) == pytest.approx(1 / (1 + math.exp(-logit)))


def test_handles_edge_case_rows(spark, model):
    rows = collect_sorted(score_quality(make_edge_case_documents(spark), model))
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in rows
    )
    assert dict(rows)[1] == dict(rows)[2] < 0.3


def test_drops_low_quality_documents_and_preserves_columns(spark, model):
    docs = make_edge_case_documents(
        spark, (20, generate_text(999, 80)), (21, "SELL!! " * 80)
    )
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert collect_sorted(filtered_df.where("doc_id >= 20"), "doc_id", "score") == [
        (20, "extra")
    ]


def test_handles_empty_input_and_single_class_labels(spark, model):
    docs = make_documents(spark, ["text"])
    assert score_quality(make_documents(spark, []), model).isEmpty()
    assert collect_sorted(
        score_quality(docs, train_quality_model(docs, labels(spark, [])))
    ) == [(0, 0.5)]
    positive_only_model = train_quality_model(docs, labels(spark, [(0, 1)]))
    assert score_quality(docs, positive_only_model).first().score > 0.5


def test_quality_scores_held_out_accuracy_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels_df = read_table(spark, medium_dir, "labels").select(
        "*", queries.QUALITY_FOLD.held_out
    )
    scores_df = queries.quality_scores(spark, medium_dir)
    held_out = scores_df.where("held_out").join(labels_df, "doc_id").toPandas()
    assert (
        len(held_out) > 50 and (held_out.predicted == held_out.quality).mean() >= 0.97
    )
    flipped_df = labels_df.selectExpr(
        "doc_id", "IF(held_out, 1 - quality, quality) AS quality"
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    assert collect_sorted(
        queries.quality_scores(spark, str(tmp_path))
    ) == collect_sorted(scores_df)
