"""Structural detection of private keys and signed tokens.

Each check validates the nested length fields in decoded bytes, so random data, hashes,
certificates and public keys are rejected.
"""

from __future__ import annotations

import base64
import json
from contextlib import suppress

# ASN.1 tags, and the encoded OIDs for password-based encryption (prefixes) and PKCS #7 data.
INTEGER = 0x02
OCTETS = 0x04
IDENTIFIER = 0x06
SEQUENCE = 0x30
PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
PKCS7_DATA = bytes.fromhex("2a864886f70d010701")

OPENSSH_MAGIC = b"openssh-key-v1\0"

# OpenPGP (RFC 9580) packet types: the secret key, and the signature, subkey, trust and user ID
# packets that may follow it.
PGP_SECRET_KEY = 5
PGP_TRAILING_PACKET_TYPES = (2, 5, 7, 12, 13, 14, 17)
# Per public-key algorithm (RSA, Elgamal, DSA, ECDH, ECDSA, EdDSA): whether the public key starts
# with a curve OID, and how many multiprecision integers (MPIs) it has.
PGP_ALGORITHMS = {
    **dict.fromkeys((1, 2, 3), (False, 2)),
    16: (False, 3),
    17: (False, 4),
    **dict.fromkeys((18, 19, 22), (True, 1)),
}

# Valid signature sizes in bytes for each algorithm in RFC 7518 and RFC 8037.
SIGNATURE_BYTES = {
    **{f"HS{bits}": (bits // 8,) for bits in (256, 384, 512)},
    **{
        f"{family}{bits}": range(128, 1025)
        for family in ("RS", "PS")
        for bits in (256, 384, 512)
    },
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
}


def decode_base64(encoded: str) -> bytes:
    """Decode unpadded standard or URL-safe base64, dropping any incomplete trailing byte."""
    return base64.urlsafe_b64decode(
        encoded[: len(encoded) - (len(encoded) % 4 == 1)] + "=="
    )


def _parse_der_element(data: bytes, offset: int = 0) -> tuple[int, bytes, int]:
    """Return the tag, content and end offset of the DER element at ``offset``."""
    tag, size = data[offset : offset + 2]
    offset += 2
    if size >= 0x80:
        offset, size = offset + size - 0x80, int.from_bytes(
            data[offset : offset + size - 0x80]
        )
        if size < 0x80:
            raise ValueError("a length is not in its shortest form")
    if offset + size > len(data):
        raise ValueError("an element is longer than what holds it")
    return tag, data[offset : offset + size], offset + size


def _parse_der_children(content: bytes) -> tuple[list[int], list[bytes]]:
    """Return the tags and contents of a DER sequence's children, which must fill it exactly."""
    tags, contents, offset = [], [], 0
    while offset < len(content):
        tag, child, offset = _parse_der_element(content, offset)
        tags.append(tag)
        contents.append(child)
    return tags, contents


def _parse_der_oid(sequence: bytes) -> bytes:
    tags, contents = _parse_der_children(sequence)
    return bytes(contents[0]) if tags[:1] == [IDENTIFIER] else b""


def _classify_der_key(tags: list[int], parts: list[bytes]) -> str | None:
    version = int.from_bytes(parts[0]) if tags[:1] == [INTEGER] else None
    if tags[:9] == [INTEGER] * 9 and version in (0, 1):
        modulus, _, _, p, q = map(int.from_bytes, parts[1:6])
        return "rsa_key" if min(modulus, p, q) > 1 and modulus % (p * q) == 0 else None
    if tags == [INTEGER] * 6 and version == 0:
        p, q = map(int.from_bytes, parts[1:3])
        return "dsa_key" if q > 1 and p % q == 1 else None
    if tags[:2] == [INTEGER, OCTETS] and version == 1 and set(tags[2:]) <= {0xA0, 0xA1}:
        return "ec_key" if 20 <= len(parts[1]) <= 72 else None
    if tags[:3] == [INTEGER, SEQUENCE, OCTETS] and version in (0, 1):
        wraps_one_element = _parse_der_element(parts[2])[2] == len(parts[2])
        return "pkcs8_key" if _parse_der_oid(parts[1]) and wraps_one_element else None
    if tags == [SEQUENCE, OCTETS] and _parse_der_oid(parts[0]).startswith(
        PASSWORD_SCHEMES
    ):
        return "encrypted_key"
    if (
        tags[:2] == [INTEGER, SEQUENCE]
        and version == 3
        and _parse_der_oid(parts[1]) == PKCS7_DATA
    ):
        return "key_store"
    return None


def _skip_strings(data: bytes, offset: int, count: int) -> int:
    """Return the offset after ``count`` strings, each with a 32-bit length prefix."""
    for _ in range(count):
        offset += 4 + int.from_bytes(data[offset : offset + 4])
        if offset > len(data):
            raise ValueError("a string is longer than what holds it")
    return offset


def _parse_pgp_packet(data: bytes, offset: int = 0) -> tuple[int, bytes, int]:
    """Return the type, body and end offset of an OpenPGP packet in current or legacy format."""
    header, length_byte = data[offset : offset + 2]
    if header < 0x80:
        raise ValueError("no packet begins here")
    if header < 0xC0:
        packet_type = header >> 2 & 15
        start = offset + 1 + (1 << (header & 3))
        size = int.from_bytes(data[offset + 1 : start])
    else:
        packet_type = header & 63
        start = offset + 2
        size = length_byte
        if length_byte == 255:
            start = offset + 6
            size = int.from_bytes(data[offset + 2 : offset + 6])
        elif length_byte >= 192:
            start = offset + 3
            size = int.from_bytes(data[offset + 1 : offset + 3]) - (192 << 8) + 192
    if start + size > len(data):
        raise ValueError("a packet is longer than what holds it")
    return packet_type, data[start : start + size], start + size


def _has_secret_part(body: bytes) -> bool:
    """Check whether a version 4 key packet has a well-formed public key followed by more data."""
    version, _, _, _, _, algorithm, oid_length = body[:7]
    if version != 4 or algorithm not in PGP_ALGORITHMS:
        return False
    has_curve_oid, n_mpis = PGP_ALGORITHMS[algorithm]
    offset = 7 + oid_length if has_curve_oid else 6
    for _ in range(n_mpis):
        bits = int.from_bytes(body[offset : offset + 2])
        start = offset + 2
        offset = start + (bits + 7) // 8
        if not bits or int.from_bytes(body[start:offset]).bit_length() != bits:
            return False
    return offset < len(body)


def _pgp_key_size(data: bytes) -> int:
    """Return the byte size of a secret key and its trailing packets, or 0 if there is no key."""
    packet_type, body, end = _parse_pgp_packet(data)
    if packet_type != PGP_SECRET_KEY or not _has_secret_part(body):
        return 0
    with suppress(ValueError):
        while (next_packet := _parse_pgp_packet(data, end))[
            0
        ] in PGP_TRAILING_PACKET_TYPES:
            end = next_packet[2]
    return end


def detect_private_key(data: bytes) -> tuple[str, int] | None:
    """Return the type and size of the private key at the start of ``data``, or ``None``."""
    with suppress(ValueError):
        if data[: len(OPENSSH_MAGIC)] == OPENSSH_MAGIC:
            # Layout: cipher, KDF name, KDF options, key count, public keys, private key section.
            offset = _skip_strings(data, len(OPENSSH_MAGIC), 3)
            n_keys = int.from_bytes(data[offset : offset + 4])
            return (
                ("openssh_key", _skip_strings(data, offset + 4, n_keys + 1))
                if n_keys
                else None
            )
        if len(data) and data[0] >= 0x80:
            return ("pgp_key", size) if (size := _pgp_key_size(data)) else None
        tag, content, size = _parse_der_element(data)
        if tag == SEQUENCE and (
            key_type := _classify_der_key(*_parse_der_children(content))
        ):
            return key_type, size
    return None


def is_signed_token(header: str, signature: str) -> bool:
    """Check whether a JWT's signature length is valid for the algorithm in its header."""
    with suppress(ValueError, RecursionError):
        fields = json.loads(decode_base64(header))
        if isinstance(fields, dict):
            return len(decode_base64(signature)) in SIGNATURE_BYTES.get(
                str(fields.get("alg")), ()
            )
    return False
