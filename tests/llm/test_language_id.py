"""Test forward-backward against brute force, and language identification on synthetic texts and the sample corpus."""

from itertools import product
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airledger.llm.chain_crf import forward_backward
from airledger.llm.language_id import fit_tagger, identify_languages, run_language_id
from airledger.llm.tables import read_corpus_table
from tests.comparing import get_test_data_dir
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    documents,
    random_text,
    with_conflicting_columns,
    write_corpus,
)


@pytest.fixture(scope="module")
def tagger():
    rng, labels = Random(1), [*SYLLABLES] * 30
    return fit_tagger(
        pa.array([random_text(rng, 80, language) for language in labels]),
        labels,
        steps=40,
    )


def test_marginals_and_transitions_match_brute_force():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(3, 6))
    transitions = rng.normal(size=(3, 3))
    is_first = np.array([True, False, False, False, True, False])
    marginals = np.zeros((3, 6))
    transition_counts = np.zeros((3, 3))
    for path in product(range(3), repeat=6):
        steps = [(path[i - 1], path[i]) for i in np.flatnonzero(~is_first)]
        weight = np.exp(
            scores[path, range(6)].sum() + sum(transitions[step] for step in steps)
        )
        marginals[path, range(6)] += weight
        np.add.at(transition_counts, tuple(zip(*steps)), weight)

    posterior = forward_backward(scores, transitions, is_first)
    normalizer = marginals[:, 0].sum()
    assert posterior.marginals() == pytest.approx(marginals / normalizer)
    assert posterior.expected_transitions() == pytest.approx(
        transition_counts / normalizer
    )


def test_evidence_propagates_through_long_sequence_and_stops_at_boundary():
    scores = np.zeros((2, 1000))
    scores[1, 300] = 2
    marginals = forward_backward(
        scores, 30 * np.eye(2), np.isin(np.arange(1000), [0, 900])
    ).marginals()
    assert marginals[1, :900] == pytest.approx(1 / (1 + np.exp(-2)), abs=1e-4)
    assert marginals[1, 900:] == pytest.approx(0.5)


def test_detects_language_switches_at_exact_word_offsets(tagger):
    rng = Random(2)
    text = f"{random_text(rng, 30, 'south')}, {random_text(rng, 8, 'north')} - {random_text(rng, 12, 'east').upper()}"
    (prediction,) = tagger.tag(pa.array([text])).to_pylist()
    spans = [tuple(span.values()) for span in prediction["lang_spans"]]
    assert spans == [("south", 0, 30), ("north", 30, 38), ("east", 38, 50)]
    assert (prediction["lang_pred"], round(prediction["score"], 1)) == ("south", 0.6)


def test_unknown_word_is_tagged_with_surrounding_language(tagger):
    texts = [
        f"{random_text(Random(3), 5, language)} qqq {random_text(Random(4), 5, language)}"
        for language in SYLLABLES
    ]
    predictions = tagger.tag(pa.array(texts)).to_pylist()
    assert [[span["lang"] for span in row["lang_spans"]] for row in predictions] == [
        [language] for language in SYLLABLES
    ]


def test_handles_edge_case_rows(spark, tagger):
    texts = [*EDGE_CASE_TEXTS, "́ ½", random_text(Random(5), 150_000, "east")]
    corpus_df = with_conflicting_columns(
        documents(spark, texts), "score lang_pred lang"
    )
    predictions = collect_sorted_by_id(
        identify_languages(corpus_df.union(corpus_df), tagger)
    )
    assert (
        predictions[::2] == predictions[1::2] and predictions[-1]["lang_pred"] == "east"
    )
    for row, text in zip(predictions[::2], texts, strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert (row["lang_pred"] != "und", row["score"] > 0, row["lang"]) == (
            has_letter,
            has_letter,
            "mine",
        )
    assert tagger.tag(pa.array([""])).to_pylist() == [
        {"lang_pred": "und", "score": 0.0, "lang_spans": []}
    ]


def test_training_excludes_held_out_and_null_labels(spark, tmp_path):
    held_out = [crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(30)]
    rows = [
        (doc_id, "kato", "north" if is_held_out else None, None, 4)
        for doc_id, is_held_out in enumerate(held_out)
    ]
    predictions = collect_sorted_by_id(
        run_language_id(spark, write_corpus(tmp_path, documents=rows))
    )
    assert [tuple(row.values())[1:4] for row in predictions] == [
        (is_held_out, "und", 0.0) for is_held_out in held_out
    ]
    assert run_language_id(spark, write_corpus(tmp_path)).count() == 0


def test_held_out_accuracy_on_sample_corpus(spark):
    data_dir = get_test_data_dir("sf0.01")
    ground_truth_df = read_corpus_table(spark, data_dir, "documents")
    eval_df = (
        run_language_id(spark, data_dir)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    assert (
        eval_df.select(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        > 0.95
    )
