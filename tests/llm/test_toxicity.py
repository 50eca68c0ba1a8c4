"""Test the toxicity model's gradients, held-out accuracy and thresholds. All toxic phrases are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airledger.llm import text_cnn
from airledger.llm.sampling import SampleLimits, stratified_sample
from airledger.llm.tables import read_corpus_table
from airledger.llm.toxicity import (
    ToxicityModel,
    apply_thresholds,
    calibrate_thresholds,
    remove_toxic,
    run_toxicity_scores,
    score_toxicity,
)
from tests.comparing import get_test_data_dir
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_arrow_table,
    make_document_rows,
    collect_sorted_by_id,
    documents,
    random_text,
    make_df,
    with_conflicting_columns,
    write_corpus,
)


def random_text_with_phrase(rng, phrase):
    return f"{random_text(rng, rng.randint(0, 60))} {phrase} {random_text(rng, rng.randint(0, 60))}"


def make_examples(seed, count):
    """Generate texts and labels where toxicity depends only on the order of two words."""
    rng = Random(seed)
    labels = np.arange(count) % 3 == 0
    return (
        pa.array(
            [
                random_text_with_phrase(rng, "vile gnarf" if is_toxic else "gnarf vile")
                for is_toxic in labels
            ]
        ),
        labels,
    )


def make_model(network, out_of_sample_scores=()):
    return ToxicityModel(
        network,
        make_arrow_table(
            "doc_id bigint, unseen_score double", list(enumerate(out_of_sample_scores))
        ),
    )


@pytest.fixture(scope="module")
def network():
    return text_cnn.train(*make_examples(1, 600), prior=1 / 3)[0]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = text_cnn.TextCnn(0.5)
    network.embeddings[:50] = rng.normal(0, 1, (50, network.embeddings.shape[1]))
    network.output[:] = rng.normal(0, 0.3, len(network.output))
    inputs = (
        rng.integers(0, 50, 30).astype(np.uint64),
        rng.random(30).astype(np.float32),
        np.array([20, 0, 10]),
    )
    labels = np.array([True, False, False])
    dense_grads, buckets, sparse_grads = network.gradients(*inputs, labels)
    embedding_grad = np.zeros(network.embeddings.shape)
    np.add.at(embedding_grad, buckets, sparse_grads)

    def compute_loss():
        return -np.log(
            np.where(labels, network.forward(*inputs), 1 - network.forward(*inputs))
        ).mean()

    for param, gradient in zip(
        [*network.dense_parameters, network.embeddings], [*dense_grads, embedding_grad]
    ):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        baseline_loss = compute_loss()
        param[index] += 1e-3
        assert (compute_loss() - baseline_loss) / 1e-3 == pytest.approx(
            gradient[index], rel=0.02
        )
        param[index] -= 1e-3


def test_wider_filters_learn_word_order(network):
    texts, labels = make_examples(2, 300)
    assert np.mean((network.probabilities(texts) >= 0.3) == labels) >= 0.97


def test_detects_phrase_in_long_text_and_scores_batch_rows_independently(network):
    texts = [
        f"{'ka ' * offset}vile gnarf{' ka' * 20_000}" for offset in range(8185, 8195)
    ] + ["vile", "gnarf", ""]
    batch_scores = network.probabilities(pa.array(texts))
    assert batch_scores == pytest.approx(
        [network.probabilities(pa.array([text]))[0] for text in texts], abs=1e-5
    )
    assert batch_scores[:10].min() > 0.5


def test_scores_edge_case_rows(spark, network):
    corpus_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "score lang"
    )
    scores = [
        row["score"]
        for row in collect_sorted_by_id(
            score_toxicity(corpus_df.union(corpus_df), make_model(network))
        )
    ]
    assert len(scores) == 2 * len(EDGE_CASE_TEXTS) and all(
        0 <= score < 0.3 for score in scores
    )
    assert len(set(scores[:4])) == 1


def test_thresholds_are_calibrated_per_language(spark):
    scores_by_lang = {
        "shy": (0.05, 0.15),
        "loud": (0.6, 0.9),
        None: (0.45, 0.9),
        "seen": (0.0, 1.0),
        "clean": (0.1,),
    }
    rows = [
        (lang, score, label)
        for lang, scores in scores_by_lang.items()
        for label, score in enumerate(scores)
    ] * 30
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate(sorted(rows, key=lambda row: row[0] != "seen"))
    ]
    labelled_df = make_df(
        spark,
        "doc_id bigint, lang string, score double, toxic int",
        [*rows, (None, "new", 0.3, None)],
    )
    model = make_model(text_cnn.TextCnn(), [0.7, 0.8] * 30)

    predictions = apply_thresholds(
        with_conflicting_columns(labelled_df, "threshold"),
        calibrate_thresholds(labelled_df, labelled_df, model),
    )
    predictions = predictions.collect()
    expected = {
        "shy": 0.15,
        "loud": 0.61,
        None: 0.46,
        "seen": 0.71,
        "clean": 0.3,
        "new": 0.3,
    }
    assert {row.lang: row.threshold for row in predictions} == expected
    assert all(row.rejected == (row.toxic != 0) for row in predictions)


def test_stratified_sample_is_bounded_and_balanced_without_truncating_texts(spark):
    texts = [f"{doc_id:09}" for doc_id in range(2000)] + ["x" * 5000]
    labels_df = make_df(
        spark,
        "doc_id bigint, label int",
        [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(2001)],
    )
    row_limited_sample = stratified_sample(
        documents(spark, texts), labels_df, SampleLimits(200, 16_000)
    )
    assert (
        195 <= len(row_limited_sample) <= 200
        and 75 < sum(row_limited_sample["label"].to_pylist()) < 125
    )
    assert set(row_limited_sample["text"].to_pylist()) <= set(texts[:-1])
    assert (
        len(
            stratified_sample(
                documents(spark, texts), labels_df, SampleLimits(200, 450)
            )
        )
        == 50
    )


def test_remove_toxic_filters_per_row_and_preserves_columns(spark):
    rng = Random(3)
    rows = [
        (doc_id, random_text_with_phrase(rng, "gnarf" * (doc_id % 4 == 0)), "north")
        for doc_id in range(200)
    ]
    rows += [
        (None, "gnarf", None),
        (1, "ka gnarf", "south"),
        (900, None, None),
        (901, "", "north"),
        (901, "", "north"),
    ]
    corpus_df = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string, lang string", rows),
        "score rejected document",
    )
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(2, 150)]
    labels = make_df(
        spark, "doc_id bigint, toxic int", [*labels, labels[0], (None, 1), (160, None)]
    )
    filtered_df = remove_toxic(
        corpus_df, with_conflicting_columns(labels, "label text")
    )
    assert filtered_df.columns == corpus_df.columns
    expected = [
        (*row, "mine", "mine", "mine") for row in rows if "gnarf" not in (row[1] or "")
    ]
    assert [
        tuple(row.values()) for row in collect_sorted_by_id(filtered_df)
    ] == expected


def test_handles_missing_labels_and_empty_input(spark, tmp_path):
    predictions = collect_sorted_by_id(
        run_toxicity_scores(
            spark, write_corpus(tmp_path, documents=make_document_rows(["gnarf", None]))
        )
    )
    assert [(row["predicted"], row["rejected"]) for row in predictions] == [
        (0, False)
    ] * 2
    assert run_toxicity_scores(spark, write_corpus(tmp_path)).count() == 0


def test_held_out_f1_on_sample_corpus(spark):
    data_dir = get_test_data_dir("sf0.1")
    ground_truth_df = read_corpus_table(spark, data_dir, "labels")
    eval_df = (
        run_toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    (f1,) = eval_df.select(
        2 * F.sum(F.expr("predicted * toxic")) / (F.sum("predicted") + F.sum("toxic"))
    ).first()
    assert f1 > 0.85
