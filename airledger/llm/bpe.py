"""Vectorised byte-pair encoding (BPE) and decoding with a byte-level ``tokenizer.json``.

Each task splits its texts before spaces and pre-tokenizes each distinct fragment into words once. The symbols of all
words are stored in one flat array, and each iteration merges the lowest-ranked pair in every word. No shuffle is needed.
"""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airledger.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    parent_indices,
    records,
    run_starts,
)
from airledger.llm.batches import add_computed_columns, iter_slices, sanitize_text
from airledger.llm.bpe_words import WordSplitter, bytes_to_unicode, split_fragments
from airledger.llm.tables import read_corpus_table

# Larger slices contain more duplicate words, which are encoded only once per slice.
_SLICE_SIZE = 6 << 20
_FRAGMENT_BATCH_SIZE = 1 << 14
_NO_RANK = np.iinfo(np.int32).max


class MergeTable:
    """BPE merge rules, stored as sorted pair keys for binary search."""

    def __init__(self, merges: np.ndarray):
        """Build the table from ``merges``, which has one row of (left, right, merged) token IDs per rank."""
        left, right, self.merged = merges.T
        creation_rank = np.full(merges.max(initial=0) + 1, -1)
        np.maximum.at(creation_rank, self.merged, np.arange(len(merges)))
        if np.any(
            np.maximum(creation_rank[left], creation_rank[right])
            >= np.arange(len(merges))
        ):
            raise ValueError(
                "Every merge must rank after the merges that make its two parts."
            )
        keys = self._keys(left, right)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.ranks = np.append(order, _NO_RANK).astype(np.int32)
        token_lengths = [1] * len(creation_rank)
        for left_id, right_id, merged_id in merges.tolist():
            token_lengths[merged_id] = token_lengths[left_id] + token_lengths[right_id]
        self.reach = max(token_lengths) + 1

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def _ranks_at(
        self, indices: np.ndarray, symbols: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each index. Pairs never cross a word boundary."""
        next_indices = np.minimum(indices + 1, len(symbols) - 1)
        pairs = pa.array(
            self._keys(symbols[indices], symbols[next_indices])
        ).dictionary_encode()
        keys = pairs.dictionary.to_numpy()
        key_indices = np.searchsorted(self.keys, keys)
        ranks = np.where(
            self.keys[key_indices] == keys, self.ranks[key_indices], _NO_RANK
        )[pairs.indices.to_numpy()]
        return np.where(
            (word_ids[indices] == word_ids[next_indices]) & (next_indices > indices),
            ranks,
            _NO_RANK,
        )

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges to words of the given lengths. Return the flat token IDs and the token count per word."""
        symbols = symbols.copy()
        word_ids = parent_indices(lengths)
        ranks = self._ranks_at(np.arange(len(symbols)), symbols, word_ids)
        tokens = [symbols[:0]]
        token_word_ids = [word_ids[:0]]
        while len(symbols):
            word_starts = np.flatnonzero(run_starts(word_ids))
            current_lengths = np.diff(word_starts, append=len(word_ids))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_starts), current_lengths
            )
            is_finished = min_ranks == _NO_RANK
            tokens.append(symbols[is_finished])
            token_word_ids.append(word_ids[is_finished])

            if current_lengths.max() > 2 * self.reach:
                min_ranks = self._lowest_nearby(ranks, word_ids)
            pair_indices = _drop_overlapping_pairs(
                np.flatnonzero((ranks == min_ranks) & (ranks != _NO_RANK)), ranks
            )
            symbols[pair_indices] = self.merged[ranks[pair_indices]]
            ranks[pair_indices] = -1
            is_finished[pair_indices + 1] = True
            active_indices = np.flatnonzero(~is_finished)
            symbols = symbols[active_indices]
            word_ids = word_ids[active_indices]
            ranks = ranks[active_indices]

            merged_indices = np.flatnonzero(ranks < 0)
            stale_indices = np.concatenate(
                [merged_indices, merged_indices[merged_indices > 0] - 1]
            )
            ranks[stale_indices] = self._ranks_at(stale_indices, symbols, word_ids)
        word_ids = np.concatenate(token_word_ids)
        return np.concatenate(tokens)[np.argsort(word_ids, kind="stable")], np.bincount(
            word_ids, minlength=len(lengths)
        )

    def _lowest_nearby(self, ranks: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the minimum rank over each symbol's block and the adjacent blocks of the same word.

        The block size (``self.reach``) exceeds the longest token, so a more distant merge cannot consume a symbol from
        a pair of that rank. All parts of a very long word can therefore merge in one iteration, with the same result.
        """
        block_starts = np.flatnonzero(
            run_starts(word_ids, np.arange(len(word_ids)) // self.reach)
        )
        block_min = np.minimum.reduceat(ranks, block_starts)
        is_continuation = ~run_starts(word_ids[block_starts])
        prev_min = np.where(is_continuation, np.roll(block_min, 1), _NO_RANK)
        next_min = np.roll(np.where(is_continuation, block_min, _NO_RANK), -1)
        return np.repeat(
            np.minimum.reduce([prev_min, block_min, next_min]),
            np.diff(block_starts, append=len(word_ids)),
        )


def _drop_overlapping_pairs(indices: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of identical pairs (``aaaa``), provided the run's first pair is in ``indices``."""
    ordinals = np.arange(len(indices))
    run_start = np.maximum.accumulate(ordinals * run_starts(indices - ordinals))
    return indices[
        ((ordinals - run_start) % 2 == 0)
        & (ranks[indices[run_start] - 1] != ranks[indices])
    ]


class BytePairCodec:
    """A byte-level BPE tokenizer, built from the contents of a ``tokenizer.json``.

    Pre-tokenized words may start with a space but must not span one. Truncation, padding and post-processing aren't
    applied. Unsupported tokenizers raise ``ValueError``.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        _check_supported(spec)
        self.splitter = WordSplitter(spec, Tokenizer.from_str(tokenizer_json))
        vocab = spec["model"]["vocab"]
        end_of_word_suffix = spec["model"].get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self.merges = MergeTable(np.array(merges, np.int32).reshape(-1, 3))

        added_vocab = {token["content"]: token["id"] for token in spec["added_tokens"]}
        if any(
            char + suffix not in vocab
            for char in bytes_to_unicode()
            for suffix in ("", end_of_word_suffix)
        ):
            raise ValueError("The vocabulary must have a token for every byte.")
        self.inner_ids, self.final_ids = (
            np.array(
                [
                    *(vocab[char + suffix] for char in bytes_to_unicode()),
                    *added_vocab.values(),
                ],
                np.int32,
            )
            for suffix in ("", end_of_word_suffix)
        )
        self.restores_bytes = spec["decoder"] is not None
        self.spellings = self._spellings(vocab, added_vocab)

    @classmethod
    def from_file(
        cls, filename: str = "word_bpe_49k.json", directory: str | None = None
    ) -> "BytePairCodec":
        """Load a tokenizer file from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
                encoding="utf-8"
            )
        )

    def _spellings(
        self, vocab: dict[str, int], added_vocab: dict[str, int]
    ) -> pa.Array:
        """Build the lookup table from token ID to decoded bytes."""
        char_to_byte = {char: byte for byte, char in enumerate(bytes_to_unicode())}
        bytes_by_id = {
            idx: (
                bytes(map(char_to_byte.get, token))
                if self.restores_bytes and token not in added_vocab
                else token.encode()
            )
            for token, idx in (vocab | added_vocab).items()
        }
        return pa.array(
            [bytes_by_id.get(idx) for idx in range(max(bytes_by_id) + 1)], pa.binary()
        )

    def _encode_fragments(self, fragments: pa.Array) -> pa.ListArray:
        (byte_codes, word_lengths, word_counts), indices = self.splitter.split(
            fragments
        )
        symbols = self.inner_ids[byte_codes]
        last_indices = np.cumsum(word_lengths) - 1
        symbols[last_indices] = self.final_ids[byte_codes[last_indices]]
        tokens, token_counts = self.merges.apply(symbols, word_lengths)
        return to_list_array(
            np.diff(counts_to_offsets(token_counts)[counts_to_offsets(word_counts)]),
            tokens,
        ).take(indices)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        fragments, text_offsets = split_fragments(texts)
        deduped = fragments.dictionary_encode()
        starts = range(0, max(len(deduped.dictionary), 1), _FRAGMENT_BATCH_SIZE)
        encoded = [
            self._encode_fragments(
                deduped.dictionary.slice(start, _FRAGMENT_BATCH_SIZE)
            )
            for start in starts
        ]
        fragment_tokens = pa.concat_arrays(encoded).take(deduped.indices)
        return pa.ListArray.from_arrays(
            fragment_tokens.offsets.take(text_offsets), fragment_tokens.values
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        counts = token_ids.value_lengths().fill_null(0).to_numpy()
        tokens = self.spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        )
        valid_offsets = counts_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        tokens_per_text = to_list_array(
            np.diff(valid_offsets[counts_to_offsets(counts)]), tokens.drop_null()
        )
        joined = pc.binary_join(tokens_per_text, b"" if self.restores_bytes else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    if model.get("type") != "BPE":
        raise ValueError("Only BPE tokenizers are supported.")
    unsupported = [
        option
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(option)
    ]
    for token in spec["added_tokens"]:
        unsupported += [
            option for option in ("single_word", "lstrip", "rstrip") if token[option]
        ]
        if token["normalized"] and spec["normalizer"] or " " in token["content"]:
            unsupported.append(f"added token {token['content']!r}")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"decoder {spec['decoder']['type']}")
    if unsupported:
        raise ValueError(
            f"The tokenizer uses what isn't supported: {', '.join(unsupported)}."
        )


def encode(df: DataFrame, codec: BytePairCodec, text_col: str = "text") -> DataFrame:
    """Tokenize each text, without truncation, into a ``token_ids`` column, replacing any column of that name.

    No special tokens are added, but any that appear literally in the text are mapped to their IDs. Null or empty text
    produces an empty list. Each input row produces one output row, including duplicates.
    """

    def encode_slice(texts: pa.Array) -> pa.StructArray:
        return records(token_ids=codec.encode(texts))

    return add_computed_columns(
        df, sanitize_text(text_col), encode_slice, "token_ids array<int>", _SLICE_SIZE
    )


def decode(
    df: DataFrame, codec: BytePairCodec, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token IDs, including special tokens, into a ``decoded`` column, replacing any column of that name.

    A tokenizer with a byte-level decoder reconstructs the text, replacing invalid UTF-8 with U+FFFD. Without a
    decoder, the raw vocabulary tokens are joined with spaces. Null and unknown IDs are skipped,
    and a null or empty list decodes to an empty string.
    """
    return add_computed_columns(
        df,
        F.col(ids_col),
        lambda ids: records(decoded=codec.decode(ids)),
        "decoded string",
    )


def round_trip(
    df: DataFrame, codec: BytePairCodec, text_col: str = "text"
) -> DataFrame:
    """Add the columns of both :func:`encode` and :func:`decode`, using one Python worker per task instead of two."""

    def encode_decode(texts: pa.Array) -> pa.StructArray:
        token_ids = codec.encode(texts)
        return records(
            token_ids=token_ids,
            decoded=pa.concat_arrays(list(map(codec.decode, iter_slices(token_ids)))),
        )

    return add_computed_columns(
        df,
        sanitize_text(text_col),
        encode_decode,
        "token_ids array<int>, decoded string",
        _SLICE_SIZE,
    )


def run_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 digests of the IDs and decoded text."""
    return round_trip(
        read_corpus_table(spark, sf_dir, "documents"), BytePairCodec.from_file()
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
