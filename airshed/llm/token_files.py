"""Read and write token files, which store frequency-ranked token ids using Stream VByte.

See Lemire, Kurz and Rupp, "Stream VByte", 2018. Each value takes one to four data bytes, and one
control byte holds the lengths of four values. Token ids are replaced by their corpus-wide
frequency rank, so the 256 most frequent tokens take one byte each.

All integers are little-endian. A file contains ``MAGIC``, the number of ranks (u32), the token id
of each rank (u32), and a sequence of frames. A frame contains the document count (u32), document
ids (i64), null flags for those ids (u8), token counts (u32), control bytes and data bytes. The
Parquet table ``index`` lists each frame with the global offset of its first token. It is written
last, so a missing index indicates an incomplete write.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airshed.llm.batches import chunk_by_size, sum_batch_counts
from airshed.llm.corpus import select_id_and_text
from airshed.llm.tokens import array_from_offsets, token_ids
from airshed.operators.ranking import with_running_total
from airshed.session import materialize
from airshed.sources.files import Folder

MAGIC = b"TOK1"
TOKENS_PER_FILE = 16 << 20
TOKENS_PER_FRAME = 1 << 20

# Lookup table from control byte to a mask of which of its four values' 16 bytes are stored.
_LENGTH_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
_EXTRA_BYTES = np.arange(256)[:, None] >> _LENGTH_SHIFTS & 3
_STORED_BYTES_MASK = (np.arange(4) <= _EXTRA_BYTES[..., None]).reshape(256, 16)


def encode(values: np.ndarray) -> bytes:
    """Encode 32-bit values as Stream VByte control bytes followed by data bytes.

    The input is zero-padded to a multiple of four values.
    """
    padded = np.zeros(-(-len(values) // 4) * 4, "<u4")
    padded[: len(values)] = values
    extra_bytes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(extra_bytes[i::4] << shift for i, shift in enumerate(_LENGTH_SHIFTS))
    return (
        control.tobytes()
        + padded.view(np.uint8).compress(_STORED_BYTES_MASK[control].ravel()).tobytes()
    )


def decode(encoded: bytes, count: int) -> np.ndarray:
    """Decode the output of ``encode``, where ``count`` is the original number of values."""
    control, data = np.split(np.frombuffer(encoded, np.uint8), [-(-count // 4)])
    values = np.zeros(16 * len(control), np.uint8)
    values[np.flatnonzero(_STORED_BYTES_MASK[control])] = data
    return values.view("<u4")[:count]


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    uri = path.replace("s3a://", "s3://", 1) if ":/" in path else os.path.abspath(path)
    return FileSystem.from_uri(uri)


def _split_into_frames(
    batch: pa.RecordBatch, dtype: str
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each frame's row slice, token counts and token ids, without splitting documents."""
    lengths = pc.binary_length(batch["ids"]).to_numpy() // np.dtype(dtype).itemsize
    for rows in chunk_by_size(lengths, TOKENS_PER_FRAME):
        yield rows, lengths[rows], np.frombuffer(
            b"".join(batch["ids"][rows].to_pylist()), dtype
        )


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, ranked: np.ndarray, dtype: str
) -> Iterator[pa.RecordBatch]:
    """Write a partition to one token file and yield its index entries.

    The write is idempotent: a retried task writes the same bytes to the same path.
    """
    id_to_rank = np.zeros(ranked.max(initial=0) + 1, "<u4")
    id_to_rank[ranked] = np.arange(len(ranked))
    filename = f"tokens-{TaskContext.get().partitionId():08d}.bin"
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(path)
    temp_path = f"{path}/.{uuid.uuid4().hex}"
    index_entries = []
    with fs.open_output_stream(temp_path) as out:
        out.write(MAGIC + np.append(len(ranked), ranked).astype("<u4").tobytes())
        for batch in batches:
            for rows, lengths, ids in _split_into_frames(batch, dtype):
                doc_ids, offset = batch["doc_id"][rows], out.tell()
                out.write(len(lengths).to_bytes(4, "little"))
                out.write(doc_ids.fill_null(0).to_numpy().astype("<i8"))
                out.write(doc_ids.is_null().cast(pa.uint8()).to_numpy())
                out.write(lengths.astype("<u4"))
                out.write(encode(id_to_rank[ids]))
                index_entries.append(
                    (
                        filename,
                        offset,
                        out.tell() - offset,
                        doc_ids[-1].as_py(),
                        len(ids),
                    )
                )
    fs.move(temp_path, f"{path}/{filename}")
    int_fields = dict.fromkeys(
        ("offset", "size", "last_doc_id", "n_tokens"), pa.int64()
    )
    entry_type = pa.struct({"file": pa.string(), **int_fields})
    yield pa.RecordBatch.from_struct_array(pa.array(index_entries, entry_type))


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    end_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize documents and write them to a new folder in ascending ``doc_id`` order.

    Each text is tokenized without truncation and terminated with ``end_id``, so a null or empty
    text produces only ``end_id``. Every input row is written, including duplicates. Null ids sort
    first, and ties are broken by a hash of the tokens. Empty input produces an empty index. Other
    columns are ignored.

    ``folder`` must be on storage that all executors can access through PyArrow.
    """
    spark = docs.sparkSession
    if Folder(spark, folder).names():
        raise FileExistsError(folder)
    id_limit = max(end_id, *tokenizer.get_vocab().values()) + 1
    dtype = "<u2" if id_limit <= 1 << 16 else "<u4"
    tokenized = select_id_and_text(docs).select(
        F.col("doc_id").cast("long"),
        token_ids("text", tokenizer, end_id, dtype).alias("ids"),
    )
    # The unique row id lets range partitioning split duplicate rows across partitions.
    tiebreakers = {"content": F.xxhash64("ids"), "row": F.monotonically_increasing_id()}
    materialized = materialize(tokenized.withColumns(tiebreakers), "zstd")

    def count_tokens(batch: pa.RecordBatch) -> np.ndarray:
        return sum(
            np.bincount(ids, minlength=id_limit)
            for *_, ids in _split_into_frames(batch, dtype)
        )

    counts = sum_batch_counts(materialized.select("ids"), count_tokens, (id_limit,))
    ranked = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    frames = materialize(
        materialized.repartitionByRange(
            int(counts.sum()) // tokens_per_file + 1, "doc_id", *tiebreakers
        )
        .sortWithinPartitions("doc_id", *tiebreakers)
        .select("doc_id", "ids")
        .mapInArrow(
            partial(_write_file, folder=folder, ranked=ranked, dtype=dtype),
            "file string, offset long, size long, last_doc_id long, n_tokens long",
        )
    )
    index = with_running_total(frames, "n_tokens", ["file", "offset"]).drop("total")
    index.withColumnRenamed("before", "start").write.parquet(f"{folder}/index")


def read_frame(
    folder: str, file: str, offset: int, size: int, start: int
) -> pa.RecordBatch:
    """Read the documents in the frame for one index entry. Does not require a Spark session."""
    fs, path = _resolve_filesystem(f"{folder}/{file}")
    with fs.open_input_file(path) as source:
        if source.read(len(MAGIC)) != MAGIC:
            raise ValueError(f"{path} is not a token file")
        ranked = np.frombuffer(
            source.read(4 * int.from_bytes(source.read(4), "little")), "<u4"
        )
        frame = pa.BufferReader(source.read_at(size, offset))
    num_docs = int.from_bytes(frame.read(4), "little")
    doc_ids = np.frombuffer(frame.read(8 * num_docs), "<i8")
    is_null = np.frombuffer(frame.read(num_docs), bool)
    lengths = np.frombuffer(frame.read(4 * num_docs), "<u4").astype(np.int64)
    token_offsets = np.append(0, np.cumsum(lengths))
    ids = ranked[decode(frame.read(), int(token_offsets[-1]))]
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, mask=is_null),
            "start": start + token_offsets[:-1],
            "n_tokens": lengths,
            "ids": array_from_offsets(token_offsets, ids, pa.binary()),
        }
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of token files into a DataFrame with one row per document.

    The columns are ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (packed
    u32 token ids).
    """
    index = spark.read.parquet(f"{folder}/index")
    total_tokens = index.agg(F.sum("n_tokens")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_tokens // TOKENS_PER_FILE
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield read_frame(folder, **entry)

    frames = index.select("file", "offset", "size", "start").repartition(num_partitions)
    return frames.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
