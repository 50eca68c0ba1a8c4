"""Detect secrets in documents by pattern matching, and by decoding candidates and validating their structure.

Three regex patterns report unconfirmed matches. In addition, base64 and hex text is decoded and reported only if it
parses as a private key or a signed token. A single regex pass prefilters each batch, so Python only reads texts
that contain a candidate. No shuffle is required.
"""

import base64
import math
import re
from collections.abc import Callable, Iterator
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.batches import add_computed_columns, sanitize_text
from airledger.llm.key_formats import (
    is_signed_token,
    max_key_length,
    detect_private_key,
)
from airledger.llm.tables import read_corpus_table

# Maps each kind to a pattern that captures the secret value, and the minimum length of that value.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}

_BASE64_CHAR = "[A-Za-z0-9+/_-]"
_LINE_START = re.compile(rf"(?:\\[rn])?({_BASE64_CHAR}{{32,}})")
# Encoded text may be line-wrapped, including with escaped line breaks as in a JSON string.
_LINE_BREAK = r"[ \t]*(?:\r|\n|\\r|\\n){1,2}[ \t]*"
_WRAPPED_BASE64 = re.compile(rf"(?:{_BASE64_CHAR}{{32,}}{_LINE_BREAK})*{_BASE64_CHAR}*")
_ENCODED_CHAR_PATTERN = re.compile(rf"\\[rn]|({_BASE64_CHAR})")
_HEX_DIGITS = re.compile("[0-9a-fA-F]*")
_JWT_PATTERN = re.compile(
    r"(?<![\w-])(?=((e[wy][\w-]{10,})\.[\w-]*\.([\w-]{43,})))", re.ASCII
)
_ANY_CANDIDATE = "|".join(
    [*(pattern for pattern, _ in PATTERNS.values()), rf"{_BASE64_CHAR}{{32}}"]
)
# Two hex digits, plus headroom for line breaks with deep indentation.
_MAX_CHARS_PER_BYTE = 16

_FIELDS = "secrets array<struct<kind: string, start: bigint, end: bigint, confirmed: boolean>>"


class Secret(NamedTuple):
    """A finding at code points ``[start, end)`` of a text, ``confirmed`` if its structure was validated."""

    kind: str
    start: int
    end: int
    confirmed: bool


def find_secrets(text: str) -> list[Secret]:
    """Return all secrets in a text, sorted by start. Ties follow ``PATTERNS`` order, with confirmed secrets last."""
    regex_hits = (
        Secret(kind, *match.span(), False)
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    )
    return sorted(
        [*regex_hits, *_find_private_keys(text), *_find_signed_tokens(text)],
        key=lambda secret: secret.start,
    )


def _find_signed_tokens(text: str) -> Iterator[Secret]:
    for match in _JWT_PATTERN.finditer(text):
        if is_signed_token(
            header=_decode_base64(match[2]), signature=_decode_base64(match[3])
        ):
            yield Secret("signed_token", *match.span(1), True)


def _find_private_keys(text: str) -> Iterator[Secret]:
    """Try to parse a private key at every long run of encoded text. The key's length fields determine where it ends.

    An encoded file has no length field, so it is read to the end of the encoded text.
    """
    pos, file_block = 0, None
    while line := _LINE_START.search(text, pos):
        start, pos = line.span(1)
        start += 2 * text.startswith("0x", start)
        prefix = text[start : start + 24]
        if not (
            max_bytes := max(
                max_key_length(_decode_hex(prefix)),
                max_key_length(_decode_base64(prefix)),
            )
        ):
            continue
        if max_bytes < math.inf:
            block = _EncodedBlock(text, start, start + max_bytes * _MAX_CHARS_PER_BYTE)
        else:
            block = file_block = (
                file_block
                if file_block and start < file_block.end
                else _EncodedBlock(text, start, len(text))
            )
        if detected := block.key_at(start):
            kind, n_digits = detected
            digits = (
                digit
                for digit in _ENCODED_CHAR_PATTERN.finditer(text, start)
                if digit[1]
            )
            pos = next(islice(digits, n_digits - 1, None)).end()
            pos += len(text[pos : pos + 2]) - len(text[pos : pos + 2].lstrip("="))
            yield Secret(kind, start, pos, True)


class _EncodedBlock:
    """A block of possibly line-wrapped hex or base64 text, from ``start`` up to at most ``limit``.

    Many of its lines may look like the start of a file. Lines with the same byte alignment share one cached decoding
    and one search, which keeps the cost linear in the block size.
    """

    def __init__(self, text: str, start: int, limit: int):
        match = _WRAPPED_BASE64.match(text, start, limit)
        self.text = text
        self.at = start
        self.end = match.end()
        self.digits = re.sub(_LINE_BREAK, "", match[0])
        self.passed = 0
        self.decodings, self.searched = {}, set()

    def key_at(self, start: int) -> tuple[str, int] | None:
        """Return the kind and encoded length of the key at ``start``, if any. Must be called in offset order."""
        self.passed += len(re.sub(_LINE_BREAK, "", self.text[self.at : start]))
        self.at = start
        if detected := detect_private_key(self._rest(_decode_hex, 2, 1)):
            return detected[0], detected[1] * 2
        data = self._rest(_decode_base64, 4, 3)
        if detected := detect_private_key(data):
            return detected[0], (detected[1] * 4 + 2) // 3
        if self.passed % 4 not in self.searched:
            self.searched.add(self.passed % 4)
            decoded_text = str(data, "latin-1")
            if "PRIVATE KEY" in decoded_text and any(_find_private_keys(decoded_text)):
                return "encoded_key_file", len(self.digits) - self.passed
        return None

    def _rest(
        self, decode: Callable[[str, int], bytes], n_digits: int, n_bytes: int
    ) -> memoryview:
        """Decode from the current position onwards, for an encoding that uses ``n_digits`` per ``n_bytes``."""
        group, alignment = divmod(self.passed, n_digits)
        first_group, data = self.decodings.get((decode, alignment), (0, b""))
        if (group - first_group) * n_bytes >= len(data):
            first_group, data = self.decodings[decode, alignment] = group, decode(
                self.digits, self.passed
            )
        return memoryview(data)[(group - first_group) * n_bytes :]


def _decode_hex(digits: str, start: int = 0) -> bytes:
    digits = _HEX_DIGITS.match(digits, start)[0]
    return bytes.fromhex(digits[: len(digits) // 2 * 2])


def _decode_base64(digits: str, start: int = 0) -> bytes:
    """Decode unpadded standard or URL-safe base64, dropping a trailing digit that can't complete a byte."""
    return base64.urlsafe_b64decode(
        digits[start : len(digits) - ((len(digits) - start) % 4 == 1)] + "=="
    )


def _scan(texts: pa.Array) -> list[tuple]:
    mask = pc.match_substring_regex(texts, _ANY_CANDIDATE).to_pylist()
    return [
        (find_secrets(texts[row].as_py()) if has_candidate else [],)
        for row, has_candidate in enumerate(mask)
    ]


def scan_secrets(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a ``secrets`` column with the findings in each full text, replacing any existing column of that name.

    Each finding has a ``kind``, a ``[start, end)`` span of code points and ``confirmed``, but never the secret value.

    - Pattern matches, leftmost and non-overlapping within a kind: ``assign`` (a value assigned to a name such as
      ``password``, including that name), ``access`` (an access key id) and ``hex`` (16 or more hex digits).
    - Confirmed: ``rsa_key``, ``dsa_key``, ``ec_key``, ``pkcs8_key``, ``encrypted_key`` and ``openssh_key``, with or
      without PEM headers; ``encoded_key_file``, a base64-encoded PEM or JSON file of any size that contains such a
      key; and ``signed_token``.

    A null or empty text has no findings. Each input row produces one output row, including duplicates.
    """
    return add_computed_columns(documents, sanitize_text(text_col), _scan, _FIELDS)


def run_secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's match count per pattern, a digest of those spans, and the spans of all findings."""

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end)),
            ",",
        )

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda s: s.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scan_secrets(read_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *map(count_findings, PATTERNS),
        F.sha2(format_spans(F.filter("secrets", lambda s: ~s.confirmed)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )
