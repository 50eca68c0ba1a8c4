"""Draw a bounded sample of labelled texts for fitting a classifier in a single process."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.batches import sanitize_text
from airledger.sources.scratch import Scratch


@dataclass(frozen=True)
class SampleLimits:
    """Limit a sample to ``rows`` untruncated texts and ``size`` total bytes. Texts over ``size / 16`` are excluded."""

    rows: int
    size: int


def stratified_sample(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits
) -> pa.Table:
    """Sample documents that have a row in ``labels`` (``doc_id``, ``label``), roughly balanced across labels.

    Returns ``doc_id``, ``text``, ``label`` and ``population``, the total row count for that label. Sampling uses a
    hash of the id, so it is deterministic. Texts are deduplicated per label, and null ids and labels are dropped.
    """
    labels = labels.select("doc_id", "label").dropna()
    with Scratch(documents.sparkSession) as scratch:
        label_counts = scratch.save(
            labels.groupBy("label").agg(F.count("*").alias("population"))
        )
        # Approximate each row's rank in a random permutation of the rows with its label.
        rank = (F.xxhash64("doc_id") / 2.0**64 + 0.5) * F.col("population")
        sampled = (
            labels.join(label_counts, "label")
            .withColumn("place", rank)
            .filter(F.col("place") <= limits.rows)
        )
        sampled = sampled.orderBy("place", "doc_id", "label").limit(limits.rows)

        texts = documents.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
        sort_key = F.min(
            F.struct("place", "doc_id", F.xxhash64("text", "label").alias("tie"))
        ).alias("order")
        texts = texts.groupBy(sanitize_text().alias("text"), "label", "population").agg(
            sort_key
        )
        texts = scratch.save(
            texts.withColumn("size", F.octet_length("text")).filter(
                F.col("size") <= limits.size // 16
            )
        )

        sizes = [
            row.size
            for row in texts.select("order", "size").orderBy("order").take(limits.rows)
        ]
        n_rows = int(np.searchsorted(np.cumsum(sizes), limits.size, "right"))
        return (
            texts.orderBy("order")
            .limit(n_rows)
            .select("order.doc_id", "text", "label", "population")
            .toArrow()
        )
