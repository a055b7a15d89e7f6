"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the corpus directory. All but the last
preserve the input columns, whatever their names. Empty input produces empty output.

    spark-submit corpus_pipeline.py CORPUS_FOLDER SEQUENCES_FOLDER
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airshed.llm.corpus import read_table
from airshed.llm.decontamination import drop_contaminated
from airshed.llm.packing import assemble_sequences, pack_pieces
from airshed.llm.quality import drop_low_quality, train_quality_model
from airshed.llm.queries import QUALITY_FOLD, sequence_pieces
from airshed.llm.secret_scan import mask_secrets
from airshed.llm.simhash import drop_near_duplicates
from airshed.session import build_session, materialize_step, temporary_results
from airshed.sources.files import Folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Null text is scored as empty text.

    The classifier is trained on the labelled documents in ``sf_dir``, so ``docs`` needs no labels.
    If the corpus has no labels, all documents are kept.
    """
    train_labels_df = read_table(spark, sf_dir, "labels").filter(~QUALITY_FOLD.held_out)
    model = train_quality_model(read_table(spark, sf_dir, "documents"), train_labels_df)
    return drop_low_quality(docs, model)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest ID per SimHash group.

    Null and empty texts form a single group.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in each text and update ``n_chars``. Rows without secrets are unchanged."""
    return mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token ``ids`` and its position in a packed sequence.

    Null or empty text yields only the end token. ``packing.assemble_sequences`` concatenates the
    chunks.
    """
    return pack_pieces(sequence_pieces(docs))


STAGES = [
    ("quality_classifier", keep_good),
    ("simhash_near_dedup", keep_one_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scans", hide_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result as Parquet for the next stage.

    A stage's intermediate data is deleted as soon as its result is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Write a corpus's training sequences as Parquet and clean up intermediate data."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("sequences", help="a new folder for the sequences")
    args = parser.parse_args(argv)
    spark = build_session()
    if Folder(spark, args.sequences).has(""):
        parser.error(f"{args.sequences} exists already")
    with temporary_results(spark):
        assemble_sequences(run(spark, args.corpus)).write.parquet(args.sequences)


if __name__ == "__main__":
    main()
