"""Vectorized tokenization and shingling of text batches into 64-bit hashes, without a Python object per word."""

import string
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airledger.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    counts_to_offsets,
    concat_ranges,
    run_starts,
)

SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a translation table that lowercases A-Z and maps the separators to spaces."""
    separators = bytes(separators)
    uppercase = string.ascii_uppercase.encode()
    return bytes.maketrans(
        uppercase + separators, uppercase.lower() + b" " * len(separators)
    )


# Translation tables that define the word characters. Non-ASCII characters always count as word characters.
NON_BLANK = _build_translation_table(string.whitespace.encode())
ALPHANUMERIC = _build_translation_table(
    code for code in range(128) if not chr(code).isalnum()
)
ALPHABETIC = _build_translation_table(
    code for code in range(128) if not chr(code).isalpha()
)


class Words(NamedTuple):
    """A tokenized batch of texts: each word's byte range in the normalized UTF-8 ``data``, and word counts per text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def packed(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Pack up to the first eight bytes of each given range of ``data`` into a uint64."""
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return sliding_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Hash each word, using all of its bytes."""
        hashes = mix64(self.packed(self.starts, self.lengths)) + self.lengths.astype(
            np.uint64
        )
        long_words = np.flatnonzero(self.lengths > 8)
        n_extra_blocks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_blocks)
        block_offsets = concat_ranges(8, n_extra_blocks, step=8)
        block_hashes = mix64(
            self.packed(
                self.starts[word_indices] + block_offsets,
                self.lengths[word_indices] - block_offsets,
            )
        )
        hashes[long_words] += np.add.reduceat(
            mix64(block_hashes + block_offsets.astype(np.uint64) * GOLDEN_GAMMA),
            counts_to_offsets(n_extra_blocks)[:-1],
        )
        return mix64(hashes)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts, and their offsets."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_ascii_words(texts: pa.Array, folding: bytes) -> Words:
    """Tokenize on the ASCII separators of the ``folding`` translation table, lowercasing only A-Z."""
    data, offsets = utf8_bytes(texts)
    joined = b" ".join(
        [b"", *(data[start:end] for start, end in zip(offsets, offsets[1:])), b" " * 8]
    )
    normalized = np.frombuffer(joined.translate(folding), np.uint8)
    in_word = normalized != SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    counts = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    return Words(normalized, starts, boundaries[1::2] - starts, counts)


def natural_words(texts: pa.Array, folding: bytes = ALPHANUMERIC) -> Words:
    """Lowercase the texts and tokenize on whitespace, punctuation and symbols in any script.

    Chinese and Japanese are written without spaces, so each of their characters counts as a word.
    """
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\p{L}\p{M}\p{N}]+", " "
    )
    return split_ascii_words(
        pc.replace_substring_regex(
            texts, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
        ),
        folding,
    )


def hash_shingles(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width`` consecutive words beginning at each index in ``starts``."""
    shingles = hashes[starts]
    for offset in range(1, width):
        shingles *= GOLDEN_GAMMA
        shingles += hashes[offset:][starts]
    return mix64(shingles)


def build_shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated shingles in one flat array, and the shingle count per text.

    A text with fewer than ``width`` words has one shingle, and a text without words has none.
    """
    padded_offsets = counts_to_offsets(words.counts + width - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = hash_shingles(padded, concat_ranges(padded_offsets[:-1], counts), width)
    offsets = counts_to_offsets(counts)
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    is_first_occurrence = run_starts(shingles)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return shingles[is_first_occurrence], np.diff(
        counts_to_offsets(is_first_occurrence)[offsets]
    )
