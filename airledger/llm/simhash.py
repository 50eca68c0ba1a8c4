"""SimHash fingerprints of word windows, and an index that finds all fingerprints within a Hamming radius."""

from collections.abc import Iterator, Mapping
from itertools import combinations

import numpy as np

from airledger.llm.arrays import bounded_slices, counts_to_offsets, concat_ranges

# Per-bit vote counts must fit in a single byte.
MAX_WINDOW_SIZE = 255
_WORD_BATCH_SIZE = 1 << 15
_BLOCKS, _BLOCK_BITS = 4, 16


def window_fingerprints(
    hashes: np.ndarray, starts_by_size: Mapping[int, np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Fingerprint windows of several sizes, given the sorted start offsets for each size.

    A fingerprint bit is set if it is set in the majority of the window's word hashes. All sizes share the prefix sums
    of the votes, so the cost per window is independent of its size. Yields (size, starts, fingerprints) in batches.
    """
    for offset in range(0, len(hashes), _WORD_BATCH_SIZE):
        batch = hashes[offset : offset + _WORD_BATCH_SIZE + MAX_WINDOW_SIZE]
        # Eight counters are packed into each uint64. They overflow into one another, but carries cancel on subtraction.
        prefix_sums = np.zeros((len(batch) + 1, 8), np.uint64)
        np.cumsum(
            np.unpackbits(batch.view(np.uint8)).view(np.uint64).reshape(-1, 8),
            axis=0,
            out=prefix_sums[1:],
        )
        for size, all_starts in starts_by_size.items():
            batch_starts = all_starts[
                slice(*np.searchsorted(all_starts, [offset, offset + _WORD_BATCH_SIZE]))
            ]
            counts = prefix_sums.take(batch_starts + (size - offset), axis=0)
            counts -= prefix_sums.take(batch_starts - offset, axis=0)
            yield size, batch_starts, np.packbits(
                counts.view(np.uint8) > size // 2
            ).view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Two fingerprints within Hamming distance ``radius`` are within ``radius // 4`` in at least one of their four blocks.
    Each block's lookup table indexes a fingerprint under every value within that distance, so no match is missed.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        bits = [1 << bit for bit in range(_BLOCK_BITS)]
        flip_masks = [
            sum(subset)
            for count in range(radius // _BLOCKS + 1)
            for subset in combinations(bits, count)
        ]
        self.tables = []
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ np.array(flip_masks, np.uint16)).ravel()
            counts = np.bincount(keys, minlength=1 << _BLOCK_BITS)
            entries = np.argsort(keys, kind="stable") // len(flip_masks)
            self.tables.append(
                (
                    counts > 0,
                    counts_to_offsets(counts).astype(np.int32),
                    entries.astype(np.int32),
                )
            )

    def near(self, probes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of all (probe, entry) pairs within the radius, in batches. Pairs may repeat per block."""
        for block, (is_occupied, offsets, entries) in zip(
            _split_into_blocks(probes), self.tables
        ):
            hits = np.flatnonzero(is_occupied.take(block))
            keys = block[hits].astype(np.int64)
            starts = offsets[keys]
            counts = offsets[keys + 1] - starts
            for chunk in bounded_slices(counts, 1 << 20):
                probe = np.repeat(hits[chunk], counts[chunk])
                entry = entries[concat_ranges(starts[chunk], counts[chunk])]
                matches = np.flatnonzero(
                    np.bitwise_count(probes[probe] ^ self.fingerprints[entry])
                    <= self.radius
                )
                if len(matches):
                    yield probe[matches], entry[matches]


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
