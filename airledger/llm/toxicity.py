"""Score documents for toxicity with a convolutional network, and filter them using per-language thresholds.

The network is trained on a bounded sample, with the text as its only input. Scoring takes one pass and no shuffle.
Thresholds are calibrated from a histogram of the scores of all labelled documents.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.llm import text_cnn
from airledger.llm.arrays import records
from airledger.llm.batches import add_computed_columns, sanitize_text
from airledger.llm.sampling import SampleLimits, stratified_sample
from airledger.llm.tables import in_fold, read_corpus_table
from airledger.llm.text_cnn import TextCnn
from airledger.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.3
TRAINING_SAMPLE = SampleLimits(rows=6_000, size=24 << 20)
_BINS = 100


class ToxicityModel(NamedTuple):
    """A trained network, and an estimated out-of-sample score (``unseen_score``) for each training ``doc_id``."""

    network: TextCnn
    sample_scores: pa.Table


def _clean_labels(labels: DataFrame) -> DataFrame:
    """Drop nulls and return one boolean ``label`` per ``doc_id``. Conflicting labels resolve to toxic."""
    non_null = labels.select("doc_id", "toxic").dropna()
    return non_null.groupBy("doc_id").agg(F.bool_or(F.col("toxic") == 1).alias("label"))


def train_toxicity(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits = TRAINING_SAMPLE
) -> ToxicityModel:
    """Train a network on a stratified sample of the documents that have a ``toxic`` value of 0 or 1 in ``labels``.

    Null labels are ignored. With only one class, every text gets that label as its score; with none, about 0.
    """
    sample = stratified_sample(documents, _clean_labels(labels), limits)
    class_counts = dict(
        zip(sample["label"].to_pylist(), sample["population"].to_pylist())
    )
    prior = class_counts.get(True, 0) / max(sum(class_counts.values()), 1)
    network, scores = text_cnn.train(
        sample["text"].combine_chunks(), np.array(sample["label"], bool), prior
    )
    return ToxicityModel(
        network, pa.table({"doc_id": sample["doc_id"], "unseen_score": scores})
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``score``, the probability that the full text is toxic.

    Null texts are scored as empty strings. Each input row produces one output row, including duplicates.
    """
    network = model.network

    def score_batch(texts: pa.Array) -> pa.StructArray:
        return records(score=network.probabilities(texts))

    return add_computed_columns(
        documents, sanitize_text(text_col), score_batch, "score double"
    )


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, model: ToxicityModel
) -> DataFrame:
    """Choose a score ``threshold`` for each ``lang`` with labelled documents, based on F1 over all of them.

    Candidates are spaced 0.01 apart. Of those within one standard error of the best F1, the closest to the default
    (0.3) is chosen, so languages with few or no toxic examples keep the default. A null language is its own group.
    """
    sample_scores = F.broadcast(
        scored.sparkSession.createDataFrame(model.sample_scores)
    )
    labelled = scored.select("doc_id", "lang", "score").join(
        _clean_labels(labels), "doc_id"
    )
    labelled = labelled.join(sample_scores, "doc_id", "left")
    score_bin = F.least(
        F.floor(F.coalesce("unseen_score", "score") * _BINS), F.lit(_BINS - 1)
    ).alias("bin")
    histogram = labelled.groupBy("lang", score_bin).agg(
        F.count_if("label").alias("toxic"), F.count("*").alias("rows")
    )

    is_rejected = F.col("bin") >= F.col("cut")
    true_positives, predicted_positives = (
        F.sum(F.when(is_rejected, F.col(count_col)).otherwise(0))
        for count_col in ("toxic", "rows")
    )
    f1 = F.zeroifnull(
        F.try_divide(2 * true_positives, predicted_positives + F.sum("toxic"))
    ).alias("f1")
    std_error = (0.5 / F.sqrt(F.sum("toxic") + 1)).alias("error")
    candidates = histogram.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.lit(_BINS - 1)))
    )
    candidates = (
        candidates.groupBy("lang", "cut")
        .agg(f1, std_error)
        .withColumn("best", F.max("f1").over(Window.partitionBy("lang")))
    )
    nearest = F.min_by(
        "cut", F.struct(F.abs(F.col("cut") - round(DEFAULT_THRESHOLD * _BINS)), "cut")
    )
    return (
        candidates.filter("f1 >= best - error")
        .groupBy("lang")
        .agg((nearest / _BINS).alias("threshold"))
    )


def apply_thresholds(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the ``threshold`` for each row's ``lang`` (or the default), and ``rejected`` as ``score >= threshold``."""
    # Materializing tells Spark that the thresholds are small enough to broadcast, avoiding a shuffle by language.
    df = scored.drop("threshold", "rejected").alias("scored")
    calibrated = materialize(thresholds).alias("calibrated")
    threshold = F.coalesce("calibrated.threshold", F.lit(DEFAULT_THRESHOLD))
    joined = df.join(calibrated, F.expr("scored.lang <=> calibrated.lang"), "left")
    return joined.select(
        "scored.*",
        threshold.alias("threshold"),
        (F.col("score") >= threshold).alias("rejected"),
    )


def remove_toxic(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits = TRAINING_SAMPLE
) -> DataFrame:
    """Train a model, calibrate thresholds and filter out rejected documents, preserving all columns.

    Each row is classified by its own ``text`` and ``lang``. Scoring twice avoids shuffling the texts.
    """
    model = train_toxicity(documents, labels, limits)
    thresholds = calibrate_thresholds(score_toxicity(documents, model), labels, model)
    scored = score_toxicity(
        documents.select(F.struct("*").alias("document"), "lang"),
        model,
        "document.text",
    )
    return (
        apply_thresholds(scored, thresholds)
        .filter(~F.col("rejected"))
        .select("document.*")
    )


def read_training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the labels, excluding the 25% held out for evaluation."""
    return read_corpus_table(spark, sf_dir, "labels").filter(~in_fold(4, 2))


def run_toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's score and its predictions at the default and per-language thresholds."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    labels = read_training_labels(spark, sf_dir)
    model = train_toxicity(documents, labels)
    scored = materialize(
        score_toxicity(documents, model).select("doc_id", "lang", "score")
    )
    return apply_thresholds(scored, calibrate_thresholds(scored, labels, model)).select(
        "doc_id",
        in_fold(4, 2).alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )
