"""Word- and document-level language identification with a linear-chain conditional random field (CRF).

A word's features are its affixes, its byte n-grams, the word itself, and its membership in frequent-word lexicons.
Documents have only one label each, so the CRF is trained on synthetic code-switched sequences built by concatenating
runs of their words, which also lets it learn the transition weights. Inference is a single pass with no shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    mix64,
    counts_to_offsets,
    parent_indices,
    lookup_indices,
    concat_ranges,
    records,
    run_starts,
)
from airledger.llm.batches import add_computed_columns, sanitize_text
from airledger.llm.chain_crf import forward_backward
from airledger.llm.sampling import SampleLimits, stratified_sample
from airledger.llm.tables import in_fold, read_corpus_table
from airledger.llm.words import ALPHABETIC, Words, natural_words

UNDETERMINED = "und"
TRAINING_SAMPLE = SampleLimits(rows=4_000, size=12 << 20)

_BUCKET_BITS = 17
_AFFIX_BYTES, _NGRAM_BYTES = (1, 2, 3, 4), (2, 4)
_LEXICON_WORDS = 500
_FIELDS = "lang_pred string, score double, lang_spans array<struct<lang: string, start: bigint, end: bigint>>"


class LanguageTagger:
    """A CRF over ``languages``. ``lexicon`` holds word hashes, and ``listed_in`` their lexicon membership codes."""

    def __init__(
        self, languages: list[str], lexicon: np.ndarray, listed_in: np.ndarray
    ):
        self.languages = languages
        self.lexicon = lexicon
        self.listed_in = np.append(listed_in, np.uint64(0))
        self.weights = np.zeros((len(languages), 1 << _BUCKET_BITS), np.float32)
        self.transitions = np.zeros((len(languages), len(languages)), np.float32)

    def features(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return dictionary-encoded word ids, and the hashed features as parallel arrays of word id and bucket."""
        encoded = pa.array(words.hashes()).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        hashes = encoded.dictionary.to_numpy()
        positions = np.zeros(len(hashes), np.int64)
        positions[word_ids] = np.arange(len(word_ids))
        starts = words.starts[positions]
        lengths = words.lengths[positions]
        vocab_ids = np.arange(len(hashes))

        feature_groups = [
            (vocab_ids, hashes),
            (vocab_ids, self.listed_in[lookup_indices(hashes, self.lexicon)]),
        ]
        for size in _AFFIX_BYTES:
            affix_lengths = np.minimum(lengths, size)
            feature_groups += [
                (vocab_ids, words.packed(starts, affix_lengths)),
                (
                    vocab_ids,
                    words.packed(starts + lengths - affix_lengths, affix_lengths),
                ),
            ]
        for size in _NGRAM_BYTES:
            counts = np.maximum(lengths - size + 1, 0)
            feature_groups.append(
                (
                    parent_indices(counts),
                    words.packed(concat_ranges(starts, counts), size),
                )
            )
        salts = mix64(np.arange(len(feature_groups), dtype=np.uint64))
        values = np.concatenate(
            [values ^ salt for (_, values), salt in zip(feature_groups, salts)]
        )
        buckets = (values * GOLDEN_GAMMA >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)
        return (
            word_ids,
            np.concatenate(
                [feature_word_ids for feature_word_ids, _ in feature_groups]
            ),
            buckets,
        )

    def scores(
        self, word_ids: np.ndarray, feature_word_ids: np.ndarray, buckets: np.ndarray
    ) -> np.ndarray:
        """Compute the log potential of each language at each word position."""
        vocab_scores = [
            np.bincount(feature_word_ids, weights[buckets]) for weights in self.weights
        ]
        return np.array(vocab_scores, np.float32).take(word_ids, axis=1)

    def tag(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's dominant language, its expected fraction of the words, and the single-language spans."""
        words = _words(texts)
        offsets = counts_to_offsets(words.counts)
        text_ids = parent_indices(words.counts)
        marginals = forward_backward(
            self.scores(*self.features(words)), self.transitions, run_starts(text_ids)
        ).marginals()
        lang_fractions = np.array(
            [np.bincount(text_ids, row, len(texts)) for row in marginals]
        ) / np.maximum(words.counts, 1)

        lang_names = pa.array([*self.languages, UNDETERMINED])
        label_ids = marginals.argmax(0)
        starts = np.flatnonzero(run_starts(text_ids, label_ids))
        ends = starts + np.diff(starts, append=len(text_ids))
        text_starts = offsets[text_ids[starts]]
        spans = records(
            lang=lang_names.take(label_ids[starts]),
            start=starts - text_starts,
            end=ends - text_starts,
        )
        return records(
            lang_pred=lang_names.take(
                np.where(
                    words.counts > 0, lang_fractions.argmax(0), len(self.languages)
                )
            ),
            score=np.minimum(lang_fractions.max(0), 1)
            * (self.languages != [UNDETERMINED]),
            lang_spans=to_list_array(
                np.bincount(text_ids[starts], minlength=len(texts)), spans
            ),
        )


def _words(texts: pa.Array) -> Words:
    return natural_words(
        pc.if_else(pc.match_substring_regex(texts, r"\p{L}"), texts, ""), ALPHABETIC
    )


def _build_lexicons(
    hashes: np.ndarray, lang_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the union of each language's most frequent words, and a lexicon membership code for each word."""
    lexicons = []
    for lang_id in range(lang_ids.max() + 1):
        words, counts = np.unique(hashes[lang_ids == lang_id], return_counts=True)
        lexicons.append(
            words[counts > 1][
                np.argsort(-counts[counts > 1], kind="stable")[:_LEXICON_WORDS]
            ]
        )
    vocabulary = np.unique(np.concatenate(lexicons))
    codes = mix64(np.arange(1, len(lexicons) + 1, dtype=np.uint64))
    return vocabulary, sum(
        np.isin(vocabulary, lexicon) * code for lexicon, code in zip(lexicons, codes)
    )


def fit_tagger(
    texts: pa.Array,
    labels: list[str],
    steps: int = 150,
    runs_per_step: int = 160,
    mean_run_length: int = 24,
) -> LanguageTagger:
    """Fit a tagger with AdaGrad by maximising the likelihood of synthetic code-switched sequences.

    Sampled runs average ``mean_run_length`` words, but are capped at the length of their source text.
    """
    words = _words(texts)
    non_empty = np.flatnonzero(words.counts)
    if not len(non_empty):
        return LanguageTagger(
            [UNDETERMINED], np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        )
    languages, lang_ids = np.unique(np.array(labels)[non_empty], return_inverse=True)
    offsets = counts_to_offsets(words.counts)[non_empty]
    counts = words.counts[non_empty]
    tagger = LanguageTagger(
        languages.tolist(),
        *_build_lexicons(words.hashes(), np.repeat(lang_ids, counts)),
    )

    rng = np.random.default_rng(0)
    sampling_probs = 1 / np.bincount(lang_ids)[lang_ids] / len(languages)
    accumulators = [
        np.full(params.shape, 10, np.float32)
        for params in (tagger.weights, tagger.transitions)
    ]
    for _ in range(steps):
        text_ids = rng.choice(len(non_empty), runs_per_step, p=sampling_probs)
        lengths = np.minimum(
            rng.geometric(1 / mean_run_length, runs_per_step), counts[text_ids]
        )
        positions = concat_ranges(
            offsets[text_ids] + rng.integers(0, counts[text_ids] - lengths + 1), lengths
        )
        sequence = words._replace(
            starts=words.starts[positions], lengths=words.lengths[positions]
        )
        gradients = _compute_gradients(
            tagger, sequence, np.repeat(lang_ids[text_ids], lengths)
        )
        for params, gradient, accumulator, learning_rate in zip(
            (tagger.weights, tagger.transitions), gradients, accumulators, (0.2, 0.5)
        ):
            accumulator += gradient**2
            params += learning_rate * gradient / np.sqrt(accumulator)
    return tagger


def _compute_gradients(
    tagger: LanguageTagger, sequence: Words, label_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood gradients (observed minus expected counts) for the features and transitions."""
    word_ids, feature_word_ids, buckets = features = tagger.features(sequence)
    posterior = forward_backward(
        tagger.scores(*features), tagger.transitions, np.arange(len(label_ids)) == 0
    )
    observed = (label_ids == np.arange(len(tagger.languages))[:, None]).astype(
        np.float32
    )
    errors = (np.bincount(word_ids, row) for row in observed - posterior.marginals())
    weight_gradients = np.array(
        [
            np.bincount(buckets, error[feature_word_ids], 1 << _BUCKET_BITS)
            for error in errors
        ],
        np.float32,
    )
    return (
        weight_gradients,
        observed[:, :-1] @ observed[:, 1:].T - posterior.expected_transitions(),
    )


def train_language_tagger(
    documents: DataFrame, sample_limits: SampleLimits = TRAINING_SAMPLE
) -> LanguageTagger:
    """Fit a tagger on a stratified sample of the documents (``doc_id``, ``text``) with a non-null ``lang``.

    If no sampled text contains a letter, the tagger always predicts ``und``.
    """
    sample = stratified_sample(
        documents,
        documents.select("doc_id", F.col("lang").alias("label")),
        sample_limits,
    )
    return fit_tagger(sample["text"].combine_chunks(), sample["label"].to_pylist())


def identify_languages(
    documents: DataFrame, tagger: LanguageTagger, text_col: str = "text"
) -> DataFrame:
    """Add language predictions based on each full text, replacing any columns with the same names.

    - ``lang_pred``: the language with the highest expected fraction of words. Ties are broken alphabetically.
    - ``score``: that expected fraction, from 0 to 1.
    - ``lang_spans``: runs of words with the same most probable ``lang``, from ``start`` to ``end`` (exclusive).

    Words are runs of letters, indexed from 0. Null texts and texts without letters get ``und``, score 0 and no
    spans. Each input row produces one output row, including duplicates.
    """
    return add_computed_columns(documents, sanitize_text(text_col), tagger.tag, _FIELDS)


def run_language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on four of five folds, then predict every document's language and count its language switches."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    held_out = in_fold(5, 0)
    return identify_languages(
        documents, train_language_tagger(documents.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.greatest(F.size("lang_spans") - 1, F.lit(0)).alias("n_switches"),
    )
