"""Tests for secret scanning. All keys, tokens and passwords here are fake and grant no access."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import textwrap
from random import Random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airshed.llm import queries
from airshed.llm.batches import BATCH_BYTES_SETTING, BLOCK_BYTES
from airshed.llm.key_formats import detect_private_key
from airshed.llm.secret_scan import (
    PLAIN_KINDS,
    find_secrets,
    mask_secrets,
    mask_text,
    scan_text,
)
from tests.builders import collect_sorted
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    make_edge_case_documents,
)

RANDOM_BYTES = Random(0).randbytes(600)
P, Q = 2**521 - 1, 2**607 - 1


def encode_der(tag: int, *parts: bytes) -> bytes:
    content = b"".join(parts)
    length_bytes = len(content).to_bytes(1 + (len(content) > 255))
    return (
        bytes([tag])
        + bytes([0x80 + len(length_bytes)]) * (len(content) > 127)
        + length_bytes
        + content
    )


def integers(*values: int) -> bytes:
    return b"".join(
        encode_der(2, value.to_bytes(value.bit_length() // 8 + 1)) for value in values
    )


def encode_algorithm_identifier(oid_hex: str) -> bytes:
    return encode_der(0x30, encode_der(6, bytes.fromhex(oid_hex)))


def encode_ssh_strings(*values: bytes) -> bytes:
    return b"".join(len(value).to_bytes(4) + value for value in values)


def encode_pgp_mpis(*values: int) -> bytes:
    return b"".join(
        value.bit_length().to_bytes(2) + value.to_bytes((value.bit_length() + 7) // 8)
        for value in values
    )


def encode_pgp_packet(tag: int, body: bytes) -> bytes:
    return bytes([0x81 | tag << 2]) + len(body).to_bytes(2) + body


def wrapped(data: bytes, line_break: str = "\n") -> str:
    return line_break.join(textwrap.wrap(base64.b64encode(data).decode(), 64))


def url_safe(data: bytes) -> str:
    return base64.urlsafe_b64encode(data).decode().rstrip("=")


def make_jwt(header, signature_length: int) -> str:
    parts = (
        json.dumps(header).encode(),
        b'{"sub": "nobody"}',
        RANDOM_BYTES[:signature_length],
    )
    return ".".join(map(url_safe, parts))


PGP_PUBLIC = b"\4time\1" + encode_pgp_mpis(P * Q, 65537)
PGP_SECRET = PGP_PUBLIC + b"\0" + encode_pgp_mpis(5, P, Q, 7) + b"ck"
KEYS = {
    "rsa_key": encode_der(0x30, integers(0, P * Q, 65537, 5, P, Q, 7, 11, 13)),
    "dsa_key": encode_der(0x30, integers(0, 2 * P + 1, P, 2, 3, 5)),
    "ec_key": encode_der(
        0x30,
        integers(1),
        encode_der(4, RANDOM_BYTES[:32]),
        encode_der(0xA0, encode_der(6, b"curve")),
    ),
    "pkcs8_key": encode_der(
        0x30,
        integers(0),
        encode_algorithm_identifier("2b6570"),
        encode_der(4, encode_der(4, RANDOM_BYTES[:32])),
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_algorithm_identifier("2a864886f70d01050d"),
        encode_der(4, RANDOM_BYTES),
    ),
    "key_store": encode_der(
        0x30,
        integers(3),
        encode_algorithm_identifier("2a864886f70d010701"),
        encode_der(0x30, RANDOM_BYTES),
    ),
    "openssh_key": b"".join(
        [
            b"openssh-key-v1\0",
            encode_ssh_strings(b"none", b"none", b""),
            b"\0\0\0\1",
            encode_ssh_strings(b"pub", RANDOM_BYTES),
        ]
    ),
    "pgp_key": encode_pgp_packet(5, PGP_SECRET),
}
NON_SECRETS = {
    "noise": RANDOM_BYTES,
    "public key": encode_der(
        0x30, encode_algorithm_identifier("2b6570"), encode_der(3, RANDOM_BYTES[:33])
    ),
    "certificate": encode_der(
        0x30,
        encode_der(0x30, integers(P)),
        encode_algorithm_identifier("2b6570"),
        encode_der(3, RANDOM_BYTES),
    ),
    "factors that do not fit": encode_der(
        0x30, integers(0, P * Q + 2, 65537, 5, P, Q, 7, 11, 13)
    ),
    "bad inner length": encode_der(
        0x30,
        integers(0),
        encode_algorithm_identifier("2b6570"),
        encode_der(4, b"\4\x21", RANDOM_BYTES[:32]),
    ),
    "public packet": encode_pgp_packet(6, PGP_PUBLIC),
    "packet without a secret part": encode_pgp_packet(5, PGP_PUBLIC),
    "wrong bit count": encode_pgp_packet(5, b"\4time\1\0\x09\xff\xff" + RANDOM_BYTES),
    **{f"cut {kind}": key[:-5] for kind, key in KEYS.items()},
}
# Ways a key can be embedded in text, as (prefix, encoder, suffix).
KEY_CONTEXTS = {
    "armoured": ("-----BEGIN KEY-----\n", wrapped, "\n-----END KEY-----"),
    "in JSON": ('{"k": "-----\\n', lambda key: wrapped(key, "\\n"), '\\n-----"}'),
    "indented": ("é😀 k: |\r\n  ", lambda key: wrapped(key, "\r\n  "), "\r\nnext line"),
    "after a digest": (f"{'G' * 41}\n", wrapped, " and so on"),
    "URL-safe": ("?k=", url_safe, "&x=1"),
    "hex": ("0x", lambda key: key.hex().upper(), "F;"),
    "encoded twice": (
        "data: ",
        lambda key: wrapped(f"--\n{wrapped(key)}\n--".encode(), ""),
        "\n",
    ),
}


def reference_plaintext_spans(text: str | None) -> list[tuple[str, int, int]]:
    names = "|".join(
        "".join(
            f"[{letter}{letter.upper()}]" if letter.isalpha() else letter
            for letter in name
        )
        for name in ("password", "passwd", "secret", "token", "api_?key")
    )
    rules = [
        ("assign", rf"""({names})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize("setting", KEY_CONTEXTS)
@pytest.mark.parametrize("kind", KEYS)
def test_detects_private_key_in_every_encoding(kind, setting):
    prefix, encode, suffix = KEY_CONTEXTS[setting]
    secret = encode(KEYS[kind])
    text = prefix + secret + suffix
    assert scan_text(text) == [
        (kind, len(prefix), len(prefix + secret)),
        *reference_plaintext_spans(text),
    ]


@pytest.mark.parametrize("name", NON_SECRETS)
def test_does_not_report_non_secrets_as_private_keys(name):
    data = NON_SECRETS[name]
    text = f"-----BEGIN KEY-----\n{wrapped(data)}\n----- {data.hex().upper()}"
    assert scan_text(text) == reference_plaintext_spans(text)


def test_detects_consecutive_keys():
    text = "\n".join(wrapped(key) for key in KEYS.values())
    assert [span.kind for span in scan_text(text)] == list(KEYS)


def test_pgp_keyring_span_includes_last_subkey_with_mixed_length_encodings():
    ecc_key_body = (
        b"\4time\x16\5curve"
        + encode_pgp_mpis(2**262)
        + b"\0"
        + encode_pgp_mpis(2**255)
        + b"ck"
    )
    keyring = b"".join(
        [
            bytes([0xC5, len(ecc_key_body)]) + ecc_key_body,
            b"\xb4\6nobody",
            b"\xc2\xc1\x98" + RANDOM_BYTES,
            b"\xc7\xff" + len(PGP_SECRET).to_bytes(4) + PGP_SECRET,
        ]
    )
    assert detect_private_key(keyring + b"and more") == ("pgp_key", len(keyring))


def test_jwt_requires_known_algorithm_and_matching_signature_length():
    for token in (
        make_jwt({"alg": "HS256"}, 32),
        make_jwt({"typ": "JWT", "alg": "RS256"}, 256),
    ):
        assert scan_text(f"Bearer {token}.") == [("signed_token", 7, 7 + len(token))]
    for header in (
        {"alg": "HS512"},
        {"alg": "none"},
        {"alg": ["HS256"]},
        ["alg", "HS256"],
    ):
        assert scan_text(make_jwt(header, 32)) == []


@given(st.sampled_from(list(KEYS.values())), st.integers(0, 60), st.binary(max_size=6))
@settings(deadline=None, max_examples=300)
def test_corrupted_keys_do_not_raise(key, offset, replacement):
    result = detect_private_key(
        key[:offset] + replacement + key[offset + len(replacement) :]
    )
    assert result is None or result[0] in KEYS


FRAGMENTS = [
    *"\"':= \né",
    "ToKeN",
    "toKen",
    "api_key",
    "apikey",
    "AKIA",
    "ABCD1234",
    "abc123",
]


@given(
    st.lists(st.sampled_from([*FRAGMENTS, "0123456789ab", "secret=", "12345"])).map(
        "".join
    )
)
@settings(deadline=None, max_examples=500)
def test_plaintext_secrets_match_reference_patterns_and_are_fully_masked(text):
    assert [
        span for span in scan_text(text) if span.kind in PLAIN_KINDS
    ] == reference_plaintext_spans(text)
    assert reference_plaintext_spans(mask_text(text)) == []


def test_plaintext_secrets_require_minimum_length():
    cases = [("assign", "Token: ", 6), ("access", "AKIA", 16), ("hex", "", 24)]
    for kind, prefix, min_length in cases:
        assert scan_text(prefix + "1" * (min_length - 1)) == []
        assert [span.kind for span in scan_text(prefix + "1" * min_length)] == [kind]


def test_find_secrets_handles_edge_case_rows_and_all_secret_categories(spark):
    texts = [
        prefix + encode(KEYS["pkcs8_key"])
        for prefix, encode, _ in KEY_CONTEXTS.values()
    ]
    texts += [
        make_jwt({"alg": "HS256"}, 32),
        f"{LONG_TEXT} PASSWD=hunter22",
        "AKIA" + "Z" * 16,
    ]
    extra_rows = list(enumerate(texts, start=100))
    actual = collect_sorted(find_secrets(make_edge_case_documents(spark, *extra_rows)))
    assert [row for row in actual if row[1]] == [
        (n, scan_text(text)) for n, text in extra_rows
    ]
    assert len(actual) == len(EDGE_CASE_ROWS) + len(extra_rows)


def test_masking_changes_only_secrets(spark):
    extra_rows = [(8, f"é token = '{'a1' * 20}' ok"), (9, "a token of thanks")]
    docs = make_edge_case_documents(spark, *extra_rows).selectExpr(
        "*", "-1L AS n_chars"
    )
    masked = mask_secrets(docs)
    assert masked.dtypes == docs.dtypes
    assert sort_rows(masked.select("doc_id", "text", "n_chars").collect()) == sort_rows(
        [
            *((*row, -1) for row in [*EDGE_CASE_ROWS, extra_rows[1]]),
            (8, "é token = '[REDACTED]' ok", 25),
        ]
    )


def test_scans_and_masks_every_block_of_large_batch(spark, setting, monkeypatch):
    setting(BATCH_BYTES_SETTING, "64MB")
    monkeypatch.setattr("airshed.operators.balance.SMALL_INPUT_BYTES", 0)
    rows = [(0, "so on " * (BLOCK_BYTES // 5))]
    rows += [(n, f"é{' ' * n}token={'ab' * 12} AKIA{'Z' * 16}") for n in range(1, 9)]
    docs = make_documents(spark, rows).coalesce(1)
    assert collect_sorted(find_secrets(docs)) == [
        (n, reference_plaintext_spans(text)) for n, text in rows
    ]
    masked = collect_sorted(mask_secrets(docs), "doc_id", "text")
    assert masked == [(n, mask_text(text)) for n, text in rows]


def test_handles_empty_input(spark):
    assert find_secrets(make_documents(spark, [])).isEmpty()


def test_secret_findings_match_reference_patterns(spark, medium_dir):
    expected = []
    for row in (
        pq.read_table(f"{medium_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        spans = reference_plaintext_spans(row["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (serialized_spans.count(kind) for kind in ("assign", "access", "hex"))
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append((row["doc_id"], *counts, digest, serialized_spans))
    assert any(row[-1] for row in expected)
    assert collect_sorted(queries.secret_findings(spark, medium_dir)) == expected
