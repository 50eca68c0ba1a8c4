"""Normalise and pre-tokenise text for byte-pair encoding (BPE), as configured in a ``tokenizer.json``."""

import re
import unicodedata
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from airledger.llm.words import SPACE, utf8_bytes

# Default split pattern of the byte-level pre-tokeniser.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Matches anything except Latin, Greek, Cyrillic and common punctuation, which are stable across Unicode versions in use.
_UNICODE_FALLBACK_PATTERN = r"[^\x00-ԯ - ]"
# Delimits fragments during batch normalisation. No normaliser modifies it or matches across it.
_SEPARATOR = "\x00"
# Lookup table of the UTF-8 lead bytes that can start a whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)


def bytes_to_unicode() -> list[str]:
    """Map each byte to its byte-level vocabulary character: itself if visible, otherwise a code point from U+0100 up."""
    unused_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != SPACE
            else next(unused_code_points)
        )
        for byte in range(256)
    ]


def split_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space that ends a whitespace run. Return the fragments and each text's offset into them."""
    data, offsets = utf8_bytes(texts)
    spaces = np.flatnonzero(data[:-1] == SPACE)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[
        spaces[~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    fragments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return fragments, np.searchsorted(boundaries, offsets)


class SplitWords(NamedTuple):
    """A flattened batch of words: concatenated ``letters``, word ``lengths`` and word ``counts`` per fragment.

    Each value in ``letters`` is a byte, or ``256 + n`` for added token ``n``.
    """

    letters: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


class WordSplitter:
    """Normalises and pre-tokenises fragments in batches.

    The tokenizers library and Python use different Unicode versions. The rare fragments on which they could
    disagree fall back to the library's own implementation, which is much slower.
    """

    def __init__(self, spec: dict, tokenizer: Tokenizer):
        self.normalizer = tokenizer.normalizer
        self.pre_tokenizer = tokenizer.pre_tokenizer
        self.steps = _build_normalizers(spec["normalizer"])
        self.pattern = regex.compile(_get_pre_tokenizer_pattern(spec["pre_tokenizer"]))
        self.added = {
            token["content"]: chr(256 + index)
            for index, token in enumerate(spec["added_tokens"])
        }
        escaped_tokens = list(map(re.escape, sorted(self.added, key=len, reverse=True)))
        self.added_pattern = re.compile(f"({'|'.join(escaped_tokens) or '(?!)'})")
        self.needs_care = "|".join(
            [_UNICODE_FALLBACK_PATTERN, _SEPARATOR, *escaped_tokens]
        )
        self.letter_bytes = {
            ord(char): byte for byte, char in enumerate(bytes_to_unicode())
        }
        if self._words("a, b 1") != [
            word for fragment in ("a,", " b", " 1") for word in self._words(fragment)
        ]:
            raise ValueError("The pre-tokeniser must end a word before a space.")

    def split(self, fragments: pa.Array) -> tuple[SplitWords, np.ndarray]:
        """Return the fragments' words, with fallback fragments last, and each input fragment's index in that order."""
        needs_fallback = pc.match_substring_regex(fragments, self.needs_care).to_numpy(
            zero_copy_only=False
        )
        texts = fragments.to_numpy(zero_copy_only=False)
        results = self._split_together(texts[~needs_fallback]), self._split_singly(
            texts[needs_fallback]
        )
        return SplitWords(*map(np.concatenate, zip(*results))), np.argsort(
            np.argsort(needs_fallback, kind="stable")
        )

    def _split_together(self, texts: np.ndarray) -> SplitWords:
        joined = _SEPARATOR.join([*texts, ""])
        for step in self.steps:
            joined = step(joined)
        words = pa.array(
            list(map(self.pattern.findall, joined.split(_SEPARATOR)[:-1])),
            pa.list_(pa.string()),
        )
        word_bytes, offsets = utf8_bytes(words.flatten())
        return SplitWords(
            word_bytes, np.diff(offsets), words.value_lengths().to_numpy()
        )

    def _split_singly(self, texts: np.ndarray) -> SplitWords:
        words_by_fragment = list(map(self._words, texts))
        words = [word for fragment in words_by_fragment for word in fragment]
        lengths, counts = (
            np.fromiter(map(len, values), np.int64)
            for values in (words, words_by_fragment)
        )
        return SplitWords(
            np.frombuffer("".join(words).encode("utf-32-le"), "<u4"), lengths, counts
        )

    def _words(self, fragment: str) -> list[str]:
        """Split a fragment with the tokenizers library, encoding each byte or added token as one character."""
        return [
            word
            for segment in self.added_pattern.split(fragment)
            for word in self._careful_words(segment)
        ]

    def _careful_words(self, segment: str) -> list[str]:
        if segment in self.added:
            return [self.added[segment]]
        normalized = (
            segment
            if self.normalizer is None
            else self.normalizer.normalize_str(segment)
        )
        return [
            word.translate(self.letter_bytes)
            for word, _ in self.pre_tokenizer.pre_tokenize_str(normalized)
        ]


def _build_normalizers(spec: dict | None) -> list[Callable[[str], str]]:
    match spec:
        case None:
            return []
        case {"type": "Sequence", "normalizers": child_specs}:
            return [
                step
                for child_spec in child_specs
                for step in _build_normalizers(child_spec)
            ]
        case {"type": "NFC" | "NFD" as form}:
            return [partial(unicodedata.normalize, form)]
        case {"type": "Lowercase"}:
            return [_lower_each_character]
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return [partial(re.compile(r"[^\S\x1c-\x1f]+").sub, " ")]
    raise ValueError(f"The normaliser {spec} isn't supported.")


def _lower_each_character(text: str) -> str:
    """Lowercase text without the word-final sigma rule that ``str.lower`` applies."""
    return text.replace("Σ", "σ").lower()


def _get_pre_tokenizer_pattern(spec: dict | None) -> str:
    match spec:
        case {"type": "ByteLevel", "add_prefix_space": False} if spec.get(
            "use_regex", True
        ):
            return _BYTE_LEVEL_PATTERN
        case {
            "pretokenizers": [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        }:
            return pattern
    raise ValueError(f"The pre-tokeniser {spec} isn't supported.")
