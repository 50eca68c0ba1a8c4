"""Prefix-filter signatures: two sets with high Jaccard similarity are guaranteed to share at least one.

Implements the partitioned k-wise scheme of Wang et al., "Local Similarity Search for Unstructured Text" (2016).
Tokens are processed rarest first. A rare token is a signature by itself. Frequent tokens would produce too many
candidate pairs, so they are partitioned into groups, and each pair (or triple, if very frequent) in a group is a signature.

Each token that completes a signature implies one more token missing from any set that has matched no signature so far.
The prefix is extended until more tokens are missing than the similarity threshold allows.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations

import numpy as np

# Maximum frequency levels for single-token signatures (32 documents) and token-pair signatures (1,024 documents).
CLASS_LIMITS = (5, 10)
_LOW_63_BITS = (1 << 63) - 1


def signatures(
    tokens: np.ndarray,
    levels: np.ndarray,
    threshold: Fraction,
    class_limits: tuple[int, ...] = CLASS_LIMITS,
) -> dict[int, int]:
    """Map each signature of a sorted hash set to the maximum overlap with a set that first matches on that signature.

    Level 0 tokens are unique to this set. A set with too many of them can't meet the threshold and gets no signatures.
    """
    shared_indices = np.flatnonzero(levels)
    min_overlap = math.ceil(threshold * len(tokens))
    if not len(tokens) or len(shared_indices) < min_overlap:
        return {}
    order = shared_indices[np.argsort(levels[shared_indices], kind="stable")]
    sorted_tokens = tokens[order].tolist()
    widths = (np.searchsorted(class_limits, levels[order]) + 1).tolist()

    # Both sets in a pair must use the same partitioning, so the group count depends on the smaller set's size.
    sizes = (
        1 << bits - 1
        for bits in range(min_overlap.bit_length(), len(tokens).bit_length() + 1)
    )
    overlap_bounds: dict[int, int] = {}
    for n_groups in {
        _group_count(size, threshold, len(class_limits)) for size in sizes
    }:
        for signature, max_overlap in _prefix_signatures(
            sorted_tokens, widths, n_groups, min_overlap
        ):
            overlap_bounds[signature] = max(
                max_overlap, overlap_bounds.get(signature, 0)
            )
    return overlap_bounds


def _group_count(size: int, threshold: Fraction, n_frequent_classes: int) -> int:
    """Choose a group count that keeps groups small while guaranteeing that the shared tokens form a signature.

    Returns 0 for sets too small to use combinations.
    """
    incomplete_per_group = max(sum(range(n_frequent_classes + 1)), 1)
    max_groups = (math.ceil(threshold * size) - 1) // incomplete_per_group
    return min(max_groups, max(1, int((1 - threshold) * size / 2)))


def _prefix_signatures(
    tokens: list[int], widths: list[int], n_groups: int, min_overlap: int
) -> Iterator[tuple[int, int]]:
    groups = defaultdict(list)
    max_overlap = len(tokens)
    for token, width in zip(tokens, widths):
        if max_overlap < min_overlap:
            return
        if width == 1 or not n_groups:
            yield token & _LOW_63_BITS, max_overlap
            max_overlap -= 1
            continue
        group = groups[width, token % n_groups]
        for other_tokens in combinations(group, width - 1):
            yield sum(other_tokens, token) & _LOW_63_BITS, max_overlap
        group.append(token)
        max_overlap -= len(group) >= width
