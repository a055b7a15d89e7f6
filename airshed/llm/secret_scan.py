"""Secret detection and masking, using regex patterns and decoding of encoded candidates.

Plaintext matches are reported as is. Base64, hex and token-like candidates are decoded, and are
reported under their own kind only if ``key_formats`` validates their structure.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.batches import map_texts
from airshed.llm.corpus import select_id_and_text
from airshed.llm.key_formats import decode_base64, is_signed_token, detect_private_key
from airshed.operators.balance import repartition_if_small

# Maps each kind to a regex whose last group captures the secret, and the minimum secret length.
PLAIN_KINDS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
MASK = "[REDACTED]"
# Maximum number of extra encoding layers to decode, since config stores re-encode key files.
MAX_DECODE_DEPTH = 2

# Prefilter: any text that contains a secret matches this pattern, so other texts can be skipped.
_CANDIDATE_PATTERN = (
    r"(?i:passw|secret|token|api_?key)|AKIA|[0-9a-f]{24}|[A-Za-z0-9+/_-]{40}"
)
_LINE_BREAK = r"(?:[ \t\r\n]|\\[rn])+"
_NOT_ESCAPED = r"(?!(?<=\\)[rn])"
_BASE64 = (
    re.compile(
        rf"{_NOT_ESCAPED}(?:[A-Za-z0-9+/]{{40,}}(?:{_LINE_BREAK})?)+[A-Za-z0-9+/]*=*"
    ),
    re.compile(rf"{_NOT_ESCAPED}[A-Za-z0-9_-]{{40,}}=*"),
)
_BASE64_LINE = re.compile(rf"{_NOT_ESCAPED}([A-Za-z0-9+/_-]+)=?=?")
_HEX = re.compile(r"[0-9a-fA-F]{64,}")
_TOKEN = re.compile(r"(?a)(?<![\w-])(?=((e[\w-]{15,})\.[\w-]*\.([\w-]{40,})))")

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class Span(NamedTuple):
    """A secret's location as code point offsets, with ``end`` exclusive."""

    kind: str
    start: int
    end: int


def _detect_decoded_secret(data: bytes, max_depth: int) -> tuple[str, int] | None:
    """Return the kind and byte length of a decoded private key or of text containing a secret."""
    if key := detect_private_key(data):
        return key
    if max_depth and (text := str(re.match(rb"[\t\n\r -~]*", data)[0], "ascii")):
        for span in _find_verified_spans(text, max_depth - 1):
            return span.kind, len(text)
    return None


def _scan_base64_lines(lines: list[re.Match], max_depth: int) -> Iterator[Span]:
    """Yield the secret spans in consecutive base64 lines. A secret may start on any line."""
    encoded = "".join(line[1] for line in lines)
    offsets = [0, *accumulate(len(line[1]) for line in lines)]
    # Base64 is byte-aligned every four characters, so decoding at four alignments covers all lines.
    decoded = [memoryview(decode_base64(encoded[alignment:])) for alignment in range(4)]
    index = 0
    while index < len(lines):
        num_blocks, alignment = divmod(offsets[index], 4)
        if finding := _detect_decoded_secret(
            decoded[alignment][3 * num_blocks :], 0 if index else max_depth
        ):
            start = lines[index].start()
            end = offsets[index] - (-4 * finding[1] // 3)
            index = bisect_left(offsets, end) - 1
            num_trailing = offsets[index + 1] - end
            last_line = lines[index]
            yield Span(
                finding[0],
                start,
                last_line.end(1) - num_trailing if num_trailing else last_line.end(),
            )
        index += 1


def _find_verified_spans(
    text: str, max_depth: int = MAX_DECODE_DEPTH
) -> Iterator[Span]:
    for pattern in _BASE64:
        for match in pattern.finditer(text):
            yield from _scan_base64_lines(
                list(_BASE64_LINE.finditer(text, *match.span())), max_depth
            )
    for match in _HEX.finditer(text):
        if finding := _detect_decoded_secret(
            bytes.fromhex(match[0][: len(match[0]) // 2 * 2]), max_depth
        ):
            yield Span(finding[0], match.start(), match.start() + 2 * finding[1])
    for match in _TOKEN.finditer(text):
        if is_signed_token(match[2], match[3]):
            yield Span("signed_token", *match.span(1))


def scan_text(text: str) -> list[Span]:
    """Return secret spans sorted by start. On ties, ``PLAIN_KINDS`` come first, in listed order."""
    plain_spans = [
        Span(kind, *match.span(match.lastindex))
        for kind, (pattern, min_length) in PLAIN_KINDS.items()
        for match in re.finditer(pattern, text)
        if len(match[match.lastindex]) >= min_length
    ]
    verified_spans: list[Span] = []
    for span in sorted(
        _find_verified_spans(text), key=lambda span: (span.start, -span.end)
    ):
        if not verified_spans or span.end > verified_spans[-1].end:
            verified_spans.append(span)
    return sorted(plain_spans + verified_spans, key=lambda span: span.start)


def mask_text(text: str) -> str:
    """Replace each group of overlapping secrets with ``MASK``, repeating until none remain."""
    while spans := scan_text(text):
        segments, end = [], 0
        for span in spans:
            if span.start >= end:
                segments.append(text[end : span.start])
            end = max(end, span.end)
        text = MASK.join([*segments, text[end:]])
    return text


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    # Avoid Arrow's if_else here: with a null branch, it corrupts the strings of a sliced array.
    flags = pc.match_substring_regex(texts, _CANDIDATE_PATTERN).to_pylist()
    return [
        texts[i].as_py() if is_candidate else None
        for i, is_candidate in enumerate(flags)
    ]


def secret_spans(text: Column | str) -> Column:
    """Return an array of the ``kind``, ``start`` and ``end`` of each secret in the full text."""

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scan_text(text) if text else [] for text in _prefilter_texts(texts)],
            _SPANS_TYPE,
        )

    return map_texts(
        text, scan_batch, "array<struct<kind: string, start: int, end: int>>"
    )


def find_secrets(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``spans`` in ``scan_text`` order. Spans of different kinds may overlap.

    Null and empty texts have no spans, and long texts are not truncated. There is one output row
    per input row, including duplicates and rows with a null id, so empty input gives empty output.
    Other columns are ignored.
    """
    return select_id_and_text(docs).select(
        "doc_id", secret_spans("text").alias("spans")
    )


def mask_secrets(docs: DataFrame) -> DataFrame:
    """Replace each secret in ``text`` with ``MASK``, preserving all rows and columns.

    If present, ``n_chars`` is recomputed for the texts that change. Null texts stay null.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        masked = pa.array(
            [text and mask_text(text) for text in _prefilter_texts(texts)], pa.string()
        )
        return pc.if_else(pc.equal(masked, texts), None, masked)

    masked_docs = repartition_if_small(docs).select(
        F.struct("*").alias("row"),
        map_texts("text", mask_batch, "string").alias("masked"),
    )
    updates = {"text": F.col("masked"), "n_chars": F.length("masked")}
    columns = {name: F.col("row")[name] for name in docs.columns}
    columns |= {
        name: F.coalesce(updated, columns[name])
        for name, updated in updates.items()
        if name in columns
    }
    return masked_docs.select(*(column.alias(name) for name, column in columns.items()))
