"""Validate that decoded bytes are a private key or a signed token.

Public keys, certificates and random bytes look the same when encoded as text, but fail these structural checks.
"""

import json
import math
import re

# DER tags.
_INTEGER = 0x02
_OCTETS = 0x04
_IDENTIFIER = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
# OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# A DER key is a sequence starting with a version or an algorithm. The matched group captures its declared length.
_DER_HEADER_PATTERN = re.compile(
    rb"\x30(?:([\x00-\x7f])|\x81(.)|\x82(..))(?:\x02\x01[\x00\x01]|\x30\x81?.\x06)",
    re.DOTALL,
)
# Matches the start of an OpenSSH key, a PEM file or a JSON object.
_FILE_HEADER_PATTERN = re.compile(rb'openssh-key|-----|\{\s*(?:"|\Z)')
# No key format nests deeper. The limit stops crafted input from overflowing the stack.
_MAX_DEPTH = 12

# Valid signature lengths in bytes for each algorithm in RFC 7518, RFC 8037 and RFC 8812.
_SIGNATURE_BYTES = {
    **{f"HS{bits}": [bits // 8] for bits in (256, 384, 512)},
    **{
        f"{scheme}{bits}": range(128, 2049, 64)
        for scheme in ("RS", "PS")
        for bits in (256, 384, 512)
    },
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
}


def max_key_length(prefix: bytes) -> float:
    """Return the maximum byte length of a key or key file given its first 12 bytes (0 for nearly all random data)."""
    if match := _DER_HEADER_PATTERN.match(prefix):
        return match.end(match.lastindex) + int.from_bytes(
            match[match.lastindex], "big"
        )
    return math.inf if _FILE_HEADER_PATTERN.match(prefix) else 0


def detect_private_key(data: bytes | memoryview) -> tuple[str, int] | None:
    """Return the kind and length of the private key at the start of ``data``, or None if there is none."""
    try:
        if data[: len(_OPENSSH_MAGIC)] == _OPENSSH_MAGIC:
            return "openssh_key", _openssh_length(data)
        tag, content, end = _read_der_element(data, 0)
        kind = (
            _der_key_kind(_parse_der_children(bytes(content)))
            if tag == _SEQUENCE
            else None
        )
    except ValueError:
        return None
    return (kind, end) if kind else None


def is_signed_token(header: bytes, signature: bytes) -> bool:
    """Check that a JWT header names a known signing algorithm and the signature length is valid for it."""
    try:
        fields = json.loads(header)
    except (ValueError, RecursionError):
        return False
    return isinstance(fields, dict) and len(signature) in _SIGNATURE_BYTES.get(
        str(fields.get("alg")), ()
    )


def _read_bytes(data: bytes, offset: int, length: int) -> tuple[bytes, int]:
    """Read ``length`` bytes at ``offset`` and return them with the end offset."""
    if offset + length > len(data):
        raise ValueError("A length runs past the end of what encloses it.")
    return data[offset : offset + length], offset + length


def _read_der_element(data: bytes, offset: int) -> tuple[int, bytes, int]:
    """Return the tag, content and end offset of the DER element at ``offset``."""
    (tag, length), offset = _read_bytes(data, offset, 2)
    if length >= 0x80:
        length_bytes, offset = _read_bytes(data, offset, length - 0x80)
        length = int.from_bytes(length_bytes, "big")
    return tag, *_read_bytes(data, offset, length)


def _parse_der_children(content: bytes, depth: int = 0) -> list[tuple[int, bytes]]:
    """Parse ``content`` into (tag, value) pairs, checking recursively that elements exactly fill their parent."""
    if depth > _MAX_DEPTH:
        raise ValueError("Too deeply nested for a key.")
    children, offset = [], 0
    while offset < len(content):
        tag, value, offset = _read_der_element(content, offset)
        if tag & _CONSTRUCTED:
            _parse_der_children(value, depth + 1)
        children.append((tag, value))
    return children


def _der_key_kind(fields: list[tuple[int, bytes]]) -> str | None:
    """Identify the key format: RFC 8017 (RSA), RFC 5915 (elliptic curve), RFC 5958 (PKCS #8) or OpenSSL DSA."""
    tags = [tag for tag, _ in fields]
    integers = [
        int.from_bytes(content, "big") for tag, content in fields if tag == _INTEGER
    ]
    if tags == [_SEQUENCE, _OCTETS]:
        return (
            "encrypted_key"
            if _read_algorithm_oid(fields[0][1]).startswith(_PBE_OID_PREFIXES)
            else None
        )
    if tags[:1] != [_INTEGER] or integers[0] > 1:
        return None
    if tags[:9] == [_INTEGER] * 9:
        modulus = integers[1]
        prime_product = integers[4] * integers[5]
        return (
            "rsa_key"
            if 1 < prime_product <= modulus and modulus % prime_product == 0
            else None
        )
    if tags == [_INTEGER] * 6:
        modulus, order = integers[1:3]
        return "dsa_key" if order > 1 and modulus % order == 1 else None
    if tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS]:
        return (
            "pkcs8_key"
            if _read_algorithm_oid(fields[1][1])
            and len(_parse_der_children(fields[2][1])) == 1
            else None
        )
    if (
        tags[:2] == [_INTEGER, _OCTETS]
        and integers == [1]
        and 20 <= len(fields[1][1]) <= 72
    ):
        return "ec_key"
    return None


def _read_algorithm_oid(content: bytes) -> bytes:
    """Return the leading OID of an AlgorithmIdentifier, or empty bytes if the first element is not an OID."""
    tag, oid, _ = _read_der_element(content, 0)
    return oid if tag == _IDENTIFIER else b""


def _read_ssh_string(data: bytes, offset: int) -> tuple[bytes, int]:
    length_bytes, offset = _read_bytes(data, offset, 4)
    return _read_bytes(data, offset, int.from_bytes(length_bytes, "big"))


def _openssh_length(data: bytes) -> int:
    """Validate an OpenSSH private key and return its length. If unencrypted, its two check integers must match."""
    cipher, offset = _read_ssh_string(data, len(_OPENSSH_MAGIC))
    for _ in ("key derivation", "its options"):
        _, offset = _read_ssh_string(data, offset)
    key_count, offset = _read_bytes(data, offset, 4)
    public_key, offset = _read_ssh_string(data, offset)
    private_section, end = _read_ssh_string(data, offset)
    key_type, _ = _read_ssh_string(public_key, 0)
    check_ints, _ = _read_bytes(private_section, 0, 8)
    if (
        int.from_bytes(key_count, "big") != 1
        or not key_type
        or cipher == b"none"
        and check_ints[:4] != check_ints[4:]
    ):
        raise ValueError("Not an OpenSSH private key.")
    return end
