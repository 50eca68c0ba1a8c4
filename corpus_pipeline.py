"""Preprocess raw documents into token IDs for language model training.

Each stage takes the previous stage's output and a directory containing the ``labels`` and ``benchmark`` tables.
Stage outputs are materialized to shared storage, so losing an executor only recomputes part of one stage.
Null and empty texts pass through all stages and produce no tokens; empty input yields empty output. Extra columns
are preserved, and duplicate rows are removed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.bpe import BytePairCodec, encode
from airledger.llm.decontamination import decontaminate
from airledger.llm.jaccard_join import remove_near_duplicates
from airledger.llm.surrogates import get_secret_key, replace_personal_data
from airledger.llm.tables import read_corpus_table
from airledger.llm.toxicity import remove_toxic, read_training_labels
from airledger.sources.scratch import Scratch, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    return remove_toxic(docs, read_training_labels(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def replace_private_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars``."""
    pseudonymized = replace_personal_data(docs, get_secret_key(spark))
    return pseudonymized.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, replacing ``text`` with ``token_ids`` and ``n_tokens``."""
    encoded = encode(docs, BytePairCodec.from_file())
    return encoded.drop("text").withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", replace_private_data),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Only the final stage's output is retained."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with Scratch(spark) as scratch:
        for stage in intermediate_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
