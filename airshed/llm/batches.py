"""Helpers for running NumPy and Arrow code in Spark tasks, on blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size() -> None:
    """Limit Arrow batches to about ``BLOCK_BYTES``, unless the session already sets a limit.

    The default is 64 MB, and the JVM and the Python worker each hold several copies of a batch.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, str(BLOCK_BYTES))


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices, each within ``limit`` excluding its last item."""
    block_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def chunk_texts(texts: pa.Array) -> Iterator[slice]:
    """Return slices of about ``BLOCK_BYTES`` each, without splitting any text."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), BLOCK_BYTES)


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and malformed UTF-8 with replacement characters."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def map_texts(
    text: Column | str, transform_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``transform_fn`` to one block of texts at a time, giving a ``return_type`` column."""

    @F.arrow_udf(return_type)
    def transform_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in chunk_texts(texts):
                yield transform_fn(texts[block].cast(pa.string()))

    limit_arrow_batch_size()
    return transform_blocks(sanitize_text(text))


def sum_batch_counts(
    df: DataFrame,
    count_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``count_fn`` over all batches. It must return an integer array of the given ``shape``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(map(count_fn, batches), np.zeros(shape, np.int64)).ravel()
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_indices, "n": counts[nonzero_indices]})

    sums = (
        df.mapInArrow(sum_partition, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    totals = np.zeros(shape, np.int64)
    totals.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return totals


def code_points(texts: pa.Array) -> np.ndarray:
    """Return the Unicode code points of all texts, concatenated in order."""
    concatenated = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "")[
        0
    ].as_py()
    return np.frombuffer(concatenated.encode("utf-32-le"), "<u4")


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a block: word ``i`` is ``distinct[code[i]]`` in text ``row[i]``."""

    distinct: pa.Array
    code: np.ndarray
    row: np.ndarray


def dictionary_encode(lists: pa.ListArray) -> EncodedWords:
    """Flatten and dictionary-encode lists of strings, keeping each string's row index."""
    encoded = lists.flatten().dictionary_encode()
    row_indices = pc.list_parent_indices(lists).to_numpy()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), row_indices)


def tokenize_words(texts: pa.Array) -> EncodedWords:
    """Tokenize texts into lowercase runs of Unicode letters and their combining marks."""
    # The regex is the bottleneck, so run it only once per distinct whitespace-delimited token.
    raw_tokens = dictionary_encode(pc.ascii_split_whitespace(texts))
    subtokens = dictionary_encode(
        pc.split_pattern_regex(pc.utf8_lower(raw_tokens.distinct), r"[^\pL\pM]+")
    )
    is_word = pc.match_substring_regex(subtokens.distinct, r"\pL").to_numpy(
        zero_copy_only=False
    )
    word_mask = is_word[subtokens.code]
    codes = (np.cumsum(is_word) - 1)[subtokens.code[word_mask]]
    words_per_token = np.bincount(
        subtokens.row[word_mask], minlength=len(raw_tokens.distinct)
    )
    offsets = (np.cumsum(words_per_token) - words_per_token)[raw_tokens.code]
    counts = words_per_token[raw_tokens.code]
    return EncodedWords(
        subtokens.distinct.filter(is_word),
        codes[concat_ranges(offsets, counts)],
        np.repeat(raw_tokens.row, counts),
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
