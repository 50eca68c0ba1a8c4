"""Forward-backward inference for a linear-chain conditional random field (CRF) over concatenated sequences.

Arrays have shape (labels, words). Words are split into short chunks that are processed in lockstep, so a batch
with one very long text costs no more than one with many short texts. Each chunk is recomputed until its incoming
message converges, so the result matches inference on the full chain.
"""

from typing import NamedTuple

import numpy as np

_CHUNK_LENGTH = 48
_TOLERANCE = 1e-5


class Beliefs(NamedTuple):
    """Unary potentials (``own``) and forward (``before``) and backward (``after``) messages per label and word."""

    own: np.ndarray
    before: np.ndarray
    after: np.ndarray
    transitions: np.ndarray
    is_first: np.ndarray

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each word, given the whole sequence."""
        joint = self.before * self.own * self.after
        return joint / joint.sum(0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        positions = np.flatnonzero(~self.is_first)
        left = (self.before * self.own)[:, positions - 1]
        right = (self.own * self.after)[:, positions]
        totals = (self.transitions.T @ left * right).sum(0)
        return left / totals @ right.T * self.transitions


def forward_backward(
    scores: np.ndarray, transition_scores: np.ndarray, is_first: np.ndarray
) -> Beliefs:
    """Run inference on unary and (previous, next) transition log potentials. ``is_first`` marks sequence starts."""
    unary = np.exp(scores - scores.max(0))
    transitions = np.exp(transition_scores - transition_scores.max())
    forward = _forward_messages(unary, transitions, is_first)
    backward = _forward_messages(
        unary[:, ::-1], transitions.T, np.roll(is_first, -1)[::-1]
    )[:, ::-1]
    return Beliefs(unary, forward, backward, transitions, is_first)


def _forward_messages(
    unary: np.ndarray, transitions: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Compute each word's normalised forward message from the preceding words in its sequence."""
    n_labels, n_words = unary.shape
    padding = -n_words % _CHUNK_LENGTH
    unary = (
        np.pad(unary, ((0, 0), (0, padding)), constant_values=1)
        .reshape(n_labels, -1, _CHUNK_LENGTH)
        .transpose(2, 0, 1)
        .copy()
    )
    is_first = np.pad(is_first, (0, padding)).reshape(-1, _CHUNK_LENGTH).T

    messages = np.full(unary.shape, 1 / n_labels, unary.dtype)
    stale_chunks = np.arange(unary.shape[2])
    while len(stale_chunks):
        message = messages[0].take(stale_chunks, axis=1)
        for step in range(_CHUNK_LENGTH):
            message[:, is_first[step, stale_chunks]] = 1 / n_labels
            messages[step][:, stale_chunks] = message
            message = transitions.T @ (message * unary[step].take(stale_chunks, axis=1))
            message /= message.sum(0)
        has_next = stale_chunks + 1 < unary.shape[2]
        stale_chunks = stale_chunks[has_next] + 1
        message = message[:, has_next]
        changed = (
            np.abs(messages[0][:, stale_chunks] - message) > _TOLERANCE * message
        ).any(0) & ~is_first[0, stale_chunks]
        stale_chunks = stale_chunks[changed]
        messages[0][:, stale_chunks] = message[:, changed]
    return messages.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_words]
