"""Queries that run each operator over a full corpus, given a SparkSession and a data directory."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.corpus import Fold, read_table
from airshed.llm.decontamination import find_contamination
from airshed.llm.language import identify_languages, train_language_model
from airshed.llm.licences import find_licences
from airshed.llm.neighbours import find_nearest_neighbours
from airshed.llm.packing import split_into_pieces, pack_pieces
from airshed.llm.quality import score_quality, train_quality_model
from airshed.llm.secret_scan import PLAIN_KINDS, find_secrets
from airshed.llm.simhash import near_duplicate_groups
from airshed.llm.token_files import read_token_files, write_token_files
from airshed.llm.tokens import load_tokenizer
from airshed.llm.toxicity import score_toxicity, train_toxicity_model
from airshed.session import new_temp_path

# Holdout folds: the documents excluded from each model's training and used for evaluation.
LANGUAGE_FOLD = Fold(1, 3)
TOXICITY_FOLD = Fold(2, 4)
QUALITY_FOLD = Fold(0, 5)

DECISION_THRESHOLD = 0.3
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20
FILE_END_ID = 2
PACKING_END_ID = 0


def get_reference_sql(name: str) -> str:
    """Return the reference DuckDB SQL that the tests validate the named query against."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _select_predictions(scores: DataFrame, fold: Fold) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", fold.held_out, "score", predicted)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_sql = "array_join(sort_array(CAST(item_ids AS array<string>)), ',')"
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "BIGINT(size(item_ids)) AS n_items",
        f"sha2({item_ids_sql}, 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~LANGUAGE_FOLD.held_out))
    )
    return predictions.select("doc_id", LANGUAGE_FOLD.held_out, "lang_pred", "score")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the plaintext matches."""

    def format_spans_sql(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    plain_spans_sql = f"filter(spans, s -> s.kind IN {tuple(PLAIN_KINDS)})"
    return find_secrets(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"BIGINT(size(filter(spans, s -> s.kind = '{kind}'))) n_{kind}"
            for kind in PLAIN_KINDS
        ),
        f"sha2({format_spans_sql(plain_spans_sql)}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every 20th vector's top 20 neighbours by inner product, searching all vectors."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(f"vec_id % {QUERY_STRIDE} = 0"), NUM_NEIGHBOURS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on three quarters of the labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = train_toxicity_model(docs, labels.filter(~TOXICITY_FOLD.held_out))
    return _select_predictions(score_toxicity(docs, model), TOXICITY_FOLD)


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences that each document names or quotes."""
    return find_licences(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "BIGINT(size(names)) AS n_base",
        "array_min(names.start) AS first_word",
        "array_max(names.start) AS last_word",
        "array_join(sort_array(array_distinct(names.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = new_temp_path(spark, "tokens")
    write_token_files(docs, output_dir, load_tokenizer(), FILE_END_ID)
    tokenized_docs = read_token_files(spark, output_dir)
    return tokenized_docs.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def sequence_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces with the default tokenizer and checksum each piece's token ids."""
    pieces = split_into_pieces(docs, load_tokenizer(), PACKING_END_ID)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into sequences of at most 2,048 tokens and return their positions."""
    return pack_pieces(
        sequence_pieces(read_table(spark, data_dir, "documents")).drop("ids")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on four fifths of the labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = train_quality_model(docs, labels.filter(~QUALITY_FOLD.held_out))
    return _select_predictions(score_quality(docs, model), QUALITY_FOLD)
