"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from airshed.llm.batches import map_texts

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_REMEMBERED_BYTES = 48 << 20
WORDS_PER_CALL = 256


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a tokenizer from a file, with truncation and padding disabled.

    Defaults to the byte-level tokenizer in the directory given by ``$TOKENIZER_DIR``.
    """
    tokenizer = Tokenizer.from_file(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def _mark_word_starts(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Return a mask of positions where the byte-level pre-tokenizer is guaranteed to split.

    The mask has one entry per byte, plus one for the end of the buffer.
    """
    is_letter = _between(data | 0x20, "a", "z")
    is_space = data == ord(" ")
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = (
        _between(data[:-1], "!", "~") & (is_space | (data == ord("\n")))[1:]
    )
    is_start[1:-1] |= is_letter[:-1] & _between(data[1:], "!", "/")
    # A space attaches to the following letter, unless that letter starts the next string.
    is_letter[offsets[offsets < len(data)]] = False
    is_start[:-2] |= is_space[:-1] & is_letter[1:]
    return is_start


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    """Check that per-word encoding gives the same ids and tokens map directly to input bytes."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
        )
        and all(
            token.content.isascii()
            and not (token.lstrip or token.rstrip or token.single_word)
            and not token.content[0].isalpha()
            and min(token.content) > "/"
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets (rebased to 0) and data bytes of an Arrow string array."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32)[strings.offset :][: len(strings) + 1]
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def array_from_offsets(
    offsets: np.ndarray, data: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """Build an Arrow string or binary array from ``data``; offsets are in elements, not bytes."""
    offset_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        kind, len(offsets) - 1, [None, offset_buffer, pa.py_buffer(data)]
    )


class _GrowableBinaryArray:
    """A string or binary array whose buffers grow in place to avoid large copies."""

    def __init__(self, kind: pa.DataType) -> None:
        self.kind = kind
        self.offsets = array("i", [0])
        self.data = bytearray()

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def extend(self, offsets: np.ndarray, data: np.ndarray) -> None:
        self.offsets.extend((len(self.data) + offsets[1:] * data.itemsize).tolist())
        self.data += data.tobytes()

    def view(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(self.kind, len(self), buffers)


class Encoder:
    """Encodes batches of texts, caching the token ids of each distinct word.

    About 90% of words are cache hits, which makes this several times faster than encoding whole
    texts while producing the same ids. Falls back to whole-text encoding for tokenizers where
    identical ids cannot be guaranteed.
    """

    def __init__(self, tokenizer: Tokenizer, end_id: int, dtype: str = "<u4") -> None:
        self.tokenizer = tokenizer
        self.end_id = end_id
        self.dtype = dtype
        self.by_words = _supports_per_word_encoding(tokenizer)
        vocabulary = tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids = _GrowableBinaryArray(pa.string()), _GrowableBinaryArray(
            pa.binary()
        )

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        token_offsets = np.cumsum([0, *map(len, ids)])
        return token_offsets, np.fromiter(
            chain.from_iterable(ids), self.dtype, token_offsets[-1]
        )

    def _remember(self, words: pa.Array) -> None:
        """Encode new words and add them to the cache.

        Words are concatenated into one call wherever the pre-tokenizer will split them again.
        """
        offsets, data = _get_string_buffers(words)
        is_chunk_start = ~_mark_word_starts(offsets, data)[offsets]
        is_chunk_start[::WORDS_PER_CALL] = True
        _, ids = self._encode(
            array_from_offsets(offsets[is_chunk_start], data, pa.string())
        )
        token_offsets = np.searchsorted(
            np.cumsum(self.token_bytes[ids]), offsets, side="right"
        )
        self.words.extend(offsets, data)
        self.ids.extend(token_offsets, ids)

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if len(self.words.data) + len(self.ids.data) > MAX_REMEMBERED_BYTES:
            self._forget()
        matches = (
            pc.index_in(self.words.view(), distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self.words) + np.arange(len(misses))
            self._remember(distinct_words.take(misses))
        return cache_indices

    def _encode_by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        offsets, data = _get_string_buffers(texts)
        is_start = _mark_word_starts(offsets, data)
        is_start[offsets] = True
        word_offsets = np.flatnonzero(is_start)
        words = array_from_offsets(word_offsets, data, pa.string()).dictionary_encode()
        cache_indices = self._entries(words.dictionary)
        id_byte_offsets, ids = _get_string_buffers(
            self.ids.view().take(cache_indices).take(words.indices)
        )
        ids = ids.view(self.dtype)
        return (
            id_byte_offsets[np.searchsorted(word_offsets, offsets)] // ids.itemsize,
            ids,
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        # Disable tokenizer parallelism by default; Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        token_offsets, ids = (
            self._encode_by_words(texts) if self.by_words else self._encode(texts)
        )
        terminated_ids = np.insert(ids, token_offsets[1:], self.end_id)
        return array_from_offsets(
            token_offsets + np.arange(len(token_offsets)), terminated_ids, pa.binary()
        )


def token_ids(
    text: Column | str, tokenizer: Tokenizer, end_id: int, dtype: str = "<u4"
) -> Column:
    """Return a binary column of each text's packed token ids, terminated with ``end_id``.

    Texts are not truncated, and null is treated as an empty string.
    """
    # Python workers reuse broadcast values across tasks, so the encoder's word cache persists too.
    broadcast_state = SparkSession.active().sparkContext.broadcast(
        {"tokenizer": tokenizer}
    )
    encode_special_tokens = tokenizer.encode_special_tokens

    def encode(texts: pa.Array) -> pa.Array:
        state = broadcast_state.value
        if "encoder" not in state:
            # Restore this setting, which is lost when the tokenizer is pickled.
            state["tokenizer"].encode_special_tokens = encode_special_tokens
            state["encoder"] = Encoder(state["tokenizer"], end_id, dtype)
        return state["encoder"](texts)

    return map_texts(text, encode, "binary")
