"""Test shingle frequency levels against document frequencies computed in pure Python."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa

from airledger.llm import shingle_levels
from airledger.llm.arrays import parent_indices
from tests.llm.corpora import collect_sorted_by_id, documents, random_text


def test_levels_match_document_frequencies_with_multiple_blocks_per_task(
    spark, monkeypatch
):
    def sum_levels_per_document(block):
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "total": np.bincount(parent_indices(block.sizes), block.levels),
            }
        )

    monkeypatch.setattr(shingle_levels, "_TASKS_PER_CORE", 1)
    texts = [random_text(Random(seed), 30) for seed in range(120)]
    doc_frequencies = Counter(word for text in texts for word in set(text.split()))
    result_df = shingle_levels.map_with_levels(
        documents(spark, texts),
        1,
        500,
        sum_levels_per_document,
        "doc_id long, total double",
    )
    expected = [
        sum((doc_frequencies[word] - 1).bit_length() for word in set(text.split()))
        for text in texts
    ]
    assert [row["total"] for row in collect_sorted_by_id(result_df)] == expected
