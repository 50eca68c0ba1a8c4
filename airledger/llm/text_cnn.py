"""A convolutional text classifier in NumPy (Kim, "Convolutional Neural Networks for Sentence Classification", 2014).

Each word is hashed to a learned embedding. Filters of one, two and three words are convolved over the text, max-pooled
and fed to a logistic output layer, so a single predictive phrase counts regardless of text length.

Max pooling only propagates gradients to the argmax windows, so a randomly initialized network would rarely find the
few predictive words among thousands. An extra input channel therefore holds a fixed attribution score for each word.
"""

from collections.abc import Iterable
from itertools import compress, repeat

import numpy as np
import pyarrow as pa

from airledger.llm.arrays import (
    distinct,
    counts_to_offsets,
    lookup_indices,
    concat_ranges,
)
from airledger.llm.batches import iter_slices
from airledger.llm.words import Words, natural_words

_BUCKETS, _CHANNELS = 1 << 17, 8
_KERNEL_WIDTHS = np.repeat([1, 2, 3], 6)
_MAX_KERNEL_WIDTH = int(_KERNEL_WIDTHS.max())
_PADDING_INDEX = _BUCKETS
_WORD_BATCH_SIZE = 1 << 13
_LEARNING_RATE = 0.02
_STEM_BYTES, _FOLDS, _BLAME_PASSES = 7, 8, 8
# Smoothing that prevents a word seen only once or twice from getting a high attribution score.
_NEGATIVE_PSEUDOCOUNT = 10


class TextCnn:
    """Binary text classifier. Until trained, it predicts the probability ``prior`` for every text."""

    def __init__(self, prior: float = 0.0, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.embeddings = np.zeros((_BUCKETS + 1, _CHANNELS - 1), np.float32)
        self.telling_forms = np.zeros(0, np.uint64)
        self.telling = np.zeros(1, np.float32)
        self.taps = (np.arange(_MAX_KERNEL_WIDTH) < _KERNEL_WIDTHS[:, None])[:, :, None]
        self.filters = rng.normal(
            0, 0.3, (len(_KERNEL_WIDTHS), _MAX_KERNEL_WIDTH, _CHANNELS)
        ).astype(np.float32)
        self.filters[:, :, 0] = 1 / _KERNEL_WIDTHS[:, None]
        self.filters *= self.taps
        self.filter_bias = rng.uniform(-0.5, 0, len(_KERNEL_WIDTHS)).astype(np.float32)
        self.output = np.zeros(len(_KERNEL_WIDTHS), np.float32)
        self.output_bias = np.array([_logit(prior)], np.float32)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the positive-class probability of each text, without truncation."""
        words = natural_words(texts)
        forms = _hash_word_forms(words)
        attributions = (
            self.telling[lookup_indices(forms.ravel(), self.telling_forms)]
            .reshape(forms.shape)
            .max(0)
        )
        return self.forward(forms[0], attributions, words.counts)

    def forward(
        self, hashes: np.ndarray, attributions: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Compute probabilities for texts of ``counts`` words. Long texts are pooled in chunks, with the same result."""
        buckets, attributions, offsets = _pad_sequences(hashes, attributions, counts)
        pooled = np.full((len(counts), len(_KERNEL_WIDTHS)), -np.inf, np.float32)
        for start in range(0, offsets[-1], _WORD_BATCH_SIZE):
            end = min(start + _WORD_BATCH_SIZE, offsets[-1])
            word_slice = slice(start, end + _MAX_KERNEL_WIDTH - 1)
            text_slice = slice(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets, end),
            )
            responses = self._responses(
                self._vectors(buckets[word_slice], attributions[word_slice])
            )
            chunk_max = np.maximum.reduceat(
                responses, np.maximum(offsets[text_slice] - start, 0), axis=1
            )
            np.maximum(pooled[text_slice], chunk_max.T, out=pooled[text_slice])
        return self._head(pooled)[1]

    def _vectors(self, buckets: np.ndarray, attributions: np.ndarray) -> np.ndarray:
        """Stack attribution scores and embeddings into an array of shape (channels, words)."""
        return np.vstack([attributions, self.embeddings.take(buckets, axis=0).T])

    def _responses(self, vectors: np.ndarray) -> np.ndarray:
        """Apply the convolution filters, returning an array of shape (filters, windows)."""
        n_windows = vectors.shape[1] - _MAX_KERNEL_WIDTH + 1
        stacked = np.vstack(
            [vectors[:, tap : tap + n_windows] for tap in range(_MAX_KERNEL_WIDTH)]
        )
        return self.filters.reshape(len(_KERNEL_WIDTHS), -1) @ stacked

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        return (
            features,
            (1 + np.tanh((features.astype(float) @ self.output + self.output_bias) / 2))
            / 2,
        )

    def gradients(
        self,
        hashes: np.ndarray,
        attributions: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Backpropagate the mean log loss. Return dense gradients, buckets (may repeat) and their embedding gradients."""
        buckets, attributions, offsets = _pad_sequences(hashes, attributions, counts)
        vectors = self._vectors(buckets, attributions)
        responses = self._responses(vectors)
        max_indices = np.array(
            [
                start + responses[:, start:end].argmax(1)
                for start, end in zip(offsets, offsets[1:])
            ]
        )
        features, predicted = self._head(
            responses[np.arange(len(_KERNEL_WIDTHS)), max_indices]
        )

        grad_logits = (predicted - labels) / len(labels)
        grad_pooled = grad_logits[:, None] * self.output * (features > 0)
        positions = max_indices[:, :, None] + np.arange(_MAX_KERNEL_WIDTH)
        grad_filters = (
            np.einsum("tf,ctfw->fwc", grad_pooled, vectors[:, positions]) * self.taps
        )
        grad_embeddings = grad_pooled[:, :, None, None] * self.filters[:, :, 1:]
        is_word = buckets[positions] != _PADDING_INDEX
        grad_dense = [
            grad_filters,
            grad_pooled.sum(0),
            grad_logits @ features,
            grad_logits.sum(keepdims=True),
        ]
        return grad_dense, buckets[positions][is_word], grad_embeddings[is_word]

    @property
    def dense_parameters(self) -> list[np.ndarray]:
        """All trainable parameters except the embeddings."""
        return [self.filters, self.filter_bias, self.output, self.output_bias]


def train(
    texts: pa.Array,
    labels: np.ndarray,
    prior: float,
    steps: int = 400,
    batch_size: int = 32,
) -> tuple[TextCnn, np.ndarray]:
    """Train a network on a sample with boolean ``labels``, drawn from a population with positive rate ``prior``.

    Batches are class-balanced. Dense parameters use Adam. Embeddings use plain SGD, so a word's embedding only moves
    far if it keeps receiving gradient. If the sample lacks either class, the network is returned untrained.

    Also returns the probabilities of the sample texts, using out-of-fold attributions to approximate unseen data.
    """
    if labels.all() or not labels.any():
        return TextCnn(prior), np.full(len(texts), prior)
    vocabulary, encoded_texts = _index_word_forms(texts)
    form_scores, oof_scores = _build_attribution_channel(
        encoded_texts, labels, len(vocabulary)
    )
    network = TextCnn(0.5)
    rng = np.random.default_rng(0)
    network.telling_forms, network.telling = vocabulary[form_scores > 0], np.append(
        form_scores[form_scores > 0], np.float32(0)
    )
    network.output += 0.5

    def build_batch(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        word_ids = [encoded_texts[i][0] for i in indices]
        attributions = [oof_scores[i] for i in indices]
        return (
            vocabulary[np.concatenate(word_ids)],
            np.concatenate(attributions),
            np.array(list(map(len, word_ids))),
        )

    moments = [
        (np.zeros(param.shape), np.zeros(param.shape))
        for param in network.dense_parameters
    ]
    for step in range(1, steps + 1):
        indices = np.concatenate(
            [
                rng.choice(np.flatnonzero(labels == label), batch_size // 2)
                for label in (True, False)
            ]
        )
        grad_dense, buckets, grad_embeddings = network.gradients(
            *build_batch(indices), labels[indices]
        )
        learning_rate = _LEARNING_RATE * (1 - step / (steps + 1))
        np.subtract.at(
            network.embeddings,
            buckets,
            (learning_rate * grad_embeddings).astype(np.float32),
        )
        for param, gradient, (first_moment, second_moment) in zip(
            network.dense_parameters, grad_dense, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= (
                learning_rate
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
    network.output_bias += _logit(prior)
    batches = np.split(np.arange(len(texts)), range(batch_size, len(texts), batch_size))
    return network, np.concatenate(
        [network.forward(*build_batch(indices)) for indices in batches]
    )


def _hash_word_forms(words: Words) -> np.ndarray:
    """Return two rows: each word's hash, and its prefix stem, which groups inflections of the same word."""
    return np.stack(
        [
            words.hashes(),
            words.packed(words.starts, np.minimum(words.lengths, _STEM_BYTES)),
        ]
    )


def _index_word_forms(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the vocabulary of word forms, and each text encoded as a (2, words) array of vocabulary indices."""
    slices = []
    for words in map(natural_words, iter_slices(texts)):
        dict_array = pa.array(_hash_word_forms(words).ravel()).dictionary_encode()
        slices.append(
            (
                np.array(dict_array.dictionary),
                np.array(dict_array.indices).reshape(2, -1),
                words.counts,
            )
        )
    vocabulary = distinct(np.concatenate([forms for forms, _, _ in slices]))
    encoded_texts = []
    for forms, form_ids, counts in slices:
        form_ids[:] = np.searchsorted(vocabulary, forms)[form_ids]
        encoded_texts += np.split(form_ids, np.cumsum(counts)[:-1], axis=1)
    return vocabulary, encoded_texts


def _build_attribution_channel(
    encoded_texts: list[np.ndarray], labels: np.ndarray, n_forms: int
) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Compute attribution scores for each word form, and for each word of every sample text.

    The per-text scores are estimated out of fold to avoid target leakage.
    """
    forms_per_text = [distinct(form_ids.ravel()) for form_ids in encoded_texts]
    fold_ids = np.arange(len(encoded_texts)) % _FOLDS

    def estimate(mask: np.ndarray) -> np.ndarray:
        return _estimate_attribution(
            [forms_per_text[i] for i in np.flatnonzero(mask)], labels[mask], n_forms
        )

    oof_scores = {}
    for fold in range(_FOLDS):
        form_scores = estimate(fold_ids != fold)
        oof_scores |= {
            i: form_scores[encoded_texts[i]].max(0)
            for i in np.flatnonzero(fold_ids == fold)
        }
    return estimate(fold_ids >= 0), oof_scores


def _estimate_attribution(
    forms_per_text: list[np.ndarray], labels: np.ndarray, n_forms: int
) -> np.ndarray:
    """Score each word form as the square root of the fraction of its texts whose positive label is attributed to it.

    Uses expectation-maximization: each positive text splits responsibility among its forms by their current rates.
    """
    positive_texts = list(compress(forms_per_text, labels))

    def sum_by_form(
        texts: list[np.ndarray], weights: Iterable[np.ndarray | float]
    ) -> np.ndarray:
        totals = np.zeros(n_forms)
        for form_ids, weight in zip(texts, weights):
            np.add.at(totals, form_ids, weight)
        return totals

    smoothed_counts = sum_by_form(forms_per_text, repeat(1.0)) + _NEGATIVE_PSEUDOCOUNT
    rates = sum_by_form(positive_texts, repeat(1.0)) / smoothed_counts
    for _ in range(_BLAME_PASSES):
        rates = (
            sum_by_form(
                positive_texts,
                (
                    text_rates / text_rates.sum()
                    for text_rates in map(rates.take, positive_texts)
                ),
            )
            / smoothed_counts
        )
    return np.where(rates > 1e-3, np.sqrt(rates), 0).astype(np.float32)


def _pad_sequences(
    hashes: np.ndarray, attributions: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pad each text so that no window spans two texts. Return the buckets, attribution scores and text offsets."""
    offsets = counts_to_offsets(counts + 2 * (_MAX_KERNEL_WIDTH - 1))
    positions = concat_ranges(offsets[:-1] + _MAX_KERNEL_WIDTH - 1, counts)
    size = offsets[-1] + _MAX_KERNEL_WIDTH - 1
    buckets = np.full(size, _PADDING_INDEX)
    padded_attributions = np.zeros(size, np.float32)
    buckets[positions], padded_attributions[positions] = (
        hashes % np.uint64(_BUCKETS),
        attributions,
    )
    return buckets, padded_attributions, offsets


def _logit(probability: float) -> float:
    probability = min(max(probability, 1e-6), 1 - 1e-6)
    return float(np.log(probability / (1 - probability)))
