"""Detect benchmark items in documents and remove the contaminated documents.

Items are bucketed into size classes. For each class, a window slightly shorter than its items slides over every
document, and its SimHash fingerprints are looked up in an index of the items' windows. The stride is one word, so
verbatim copies are never missed, and edited copies are found if any window is within the Hamming radius. Each hit
gives a candidate start offset, which is verified exactly against the item's shingles.
An item shorter than a shingle is treated as a single shingle and matched exactly at every word offset.

The search never shuffles the corpus. The benchmark is sent to the tasks in blocks of bounded size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.arrays import (
    bounded_slices,
    distinct,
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
from airledger.llm.simhash import MAX_WINDOW_SIZE, HammingIndex, window_fingerprints
from airledger.llm.tables import read_corpus_table
from airledger.llm.words import natural_words, build_shingle_sets, hash_shingles
from airledger.operators.joins import look_up
from airledger.sources.scratch import Scratch, materialize

_LEAKS_SCHEMA = "leaks array<struct<item_id: bigint, start: bigint, end: bigint, similarity: double>>"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match criteria and search settings for benchmark leak detection.

    A window leaks an item if it covers at least ``threshold`` of the item's shingle weight, using shingles of
    ``shingle_words`` words. 64-bit fingerprints within Hamming distance ``radius`` are candidates; a radius of 3 is much
    faster for a huge benchmark but finds fewer edited copies. The corpus is scanned once per ``block_words`` benchmark words.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 7
    block_words: int = 1_000_000


def _build_size_classes() -> tuple[np.ndarray, np.ndarray]:
    """Return the window size (growing by about 25%) and minimum item length of each size class.

    Sizes are odd to avoid SimHash bit ties. Windows are shorter than their items so an edited copy has several chances to match.
    """
    sizes = [1]
    while (next_size := max(sizes[-1] + 2, sizes[-1] * 5 // 4 | 1)) <= MAX_WINDOW_SIZE:
        sizes.append(next_size)
    return np.array(sizes), np.array([size + max(size // 4 - 1, 0) for size in sizes])


class BenchmarkBlock:
    """A searchable block of benchmark items, built from ``item_id``, ``words``, ``shingles`` and ``weights`` columns."""

    def __init__(self, items: pa.Table, config: LeakSearchConfig):
        self.search = config
        self.item_ids = items["item_id"].combine_chunks()
        words, shingles, weights = (
            items[name].combine_chunks() for name in ("words", "shingles", "weights")
        )
        self.words = words.flatten().to_numpy().view(np.uint64)
        self.lengths = words.value_lengths().to_numpy()
        item_idx = parent_indices(shingles.value_lengths().to_numpy())
        weights = weights.flatten().to_numpy()
        keys = self._keys(item_idx, shingles.flatten().to_numpy().view(np.uint64))
        order = np.argsort(keys)
        self.keys = keys[order]
        self.weights = weights[order]
        self.total_weights = np.bincount(item_idx[order], self.weights)
        self.is_short = self.lengths < config.shingle_words

    @staticmethod
    def _keys(item_idx: np.ndarray, shingles: np.ndarray) -> np.ndarray:
        return shingles + mix64(item_idx.astype(np.uint64))

    @cached_property
    def classes(self) -> dict[int, tuple[HammingIndex, np.ndarray, np.ndarray]]:
        """Map each window size to a Hamming index of item windows, plus each window's item index and offset."""
        sizes, min_lengths = _build_size_classes()
        size_class = np.searchsorted(min_lengths, self.lengths, "right") - 1
        item_offsets = counts_to_offsets(self.lengths)
        classes = {}
        for class_idx in distinct(size_class[~self.is_short]):
            size = int(sizes[class_idx])
            items = np.flatnonzero((size_class == class_idx) & ~self.is_short)
            counts = self.lengths[items] - size + 1
            item_idx = np.repeat(items, counts)
            offset = concat_ranges(0, counts)
            batches = window_fingerprints(
                self.words, {size: item_offsets[item_idx] + offset}
            )
            index = HammingIndex(
                np.concatenate([fingerprints for _, _, fingerprints in batches]),
                self.search.radius,
            )
            classes[size] = index, item_idx, offset
        return classes

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return the best-matching window for each leaked item in each text, breaking ties by earliest start."""
        words = natural_words(texts)
        hashes = words.hashes()
        text_offsets = counts_to_offsets(words.counts)
        text_idx, item_idx, start = np.hstack(
            [
                self._candidates(hashes, text_offsets),
                *self._short_copies(hashes, text_offsets),
            ]
        )
        start, end = np.maximum(start, text_offsets[text_idx]), np.minimum(
            start + self.lengths[item_idx], text_offsets[text_idx + 1]
        )
        similarity = np.where(
            self.is_short[item_idx],
            1.0,
            self._similarities(hashes, item_idx, start, end),
        )

        best = np.lexsort((start, -similarity, item_idx, text_idx))
        best = best[
            run_starts(text_idx[best], item_idx[best])
            & (similarity[best] >= self.search.threshold)
        ]
        text_start = text_offsets[text_idx[best]]
        item_id = self.item_ids.take(item_idx[best])
        leaks = records(
            item_id=item_id,
            start=start[best] - text_start,
            end=end[best] - text_start,
            similarity=similarity[best],
        )
        return records(
            leaks=to_list_array(
                np.bincount(text_idx[best], minlength=len(texts)), leaks
            )
        )

    def _candidates(self, hashes: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return distinct (text, item, start offset) candidates from fingerprint matches within the Hamming radius."""
        windows = {
            size: concat_ranges(
                text_offsets[:-1], np.maximum(np.diff(text_offsets) - size + 1, 0)
            )
            for size in self.classes
        }
        candidates = [np.zeros((3, 0), np.int64)]
        for size, starts, fingerprints in window_fingerprints(hashes, windows):
            index, item_idx, offset = self.classes[size]
            for window, entry in index.near(fingerprints):
                text_idx = np.searchsorted(text_offsets, starts[window], "right") - 1
                candidates.append(
                    np.stack(
                        [text_idx, item_idx[entry], starts[window] - offset[entry]]
                    )
                )
        return np.unique(np.concatenate(candidates, axis=1), axis=1)

    def _short_copies(
        self, hashes: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield (text, item, start offset) arrays for exact matches of items shorter than a shingle."""
        for length in distinct(self.lengths[self.is_short]):
            items = np.flatnonzero(self.lengths == length)
            item_hashes = hash_shingles(
                self.words, counts_to_offsets(self.lengths)[items], length
            )
            starts = concat_ranges(
                text_offsets[:-1], np.maximum(np.diff(text_offsets) - length + 1, 0)
            )
            entry = lookup_indices(hash_shingles(hashes, starts, length), item_hashes)
            starts = starts[entry >= 0]
            entry = entry[entry >= 0]
            yield np.stack(
                [
                    np.searchsorted(text_offsets, starts, "right") - 1,
                    items[entry],
                    starts,
                ]
            )

    def _similarities(
        self,
        hashes: np.ndarray,
        item_idx: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
    ) -> np.ndarray:
        """Compute weighted containment: the fraction of each item's shingle weight in word range ``[start, end)``."""
        counts = np.maximum(end - start - self.search.shingle_words + 1, 0)
        matched_weights = np.zeros(len(item_idx))
        for batch in bounded_slices(counts, 1 << 19):
            candidate = parent_indices(counts[batch])
            shingles = hash_shingles(
                hashes,
                concat_ranges(start[batch], counts[batch]),
                self.search.shingle_words,
            )
            keys = self._keys(item_idx[batch][candidate], shingles)
            entry = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            matches = distinct(
                (candidate * len(self.keys) + entry)[self.keys[entry] == keys]
            )
            candidate, entry = np.divmod(matches, len(self.keys))
            matched_weights[batch] = np.bincount(
                candidate, self.weights[entry], batch.stop - batch.start
            )
        return matched_weights / self.total_weights[item_idx]


def _build_weighted_items(
    benchmark: DataFrame, shingle_words: int, scratch: Scratch
) -> DataFrame:
    """Deduplicate items by word sequence and return their hashed ``words``, ``shingles`` and shingle ``weights``."""

    def hash_texts(texts: pa.Array) -> pa.StructArray:
        words = natural_words(texts)
        shingles, counts = build_shingle_sets(words, shingle_words)
        hashes = words.hashes().view(np.int64)
        return records(
            words=to_list_array(words.counts, hashes),
            shingles=to_list_array(counts, shingles.view(np.int64)),
        )

    items = benchmark.select(F.col("item_id").cast("long"), "text")
    items = add_computed_columns(
        items,
        sanitize_text(),
        hash_texts,
        "words array<bigint>, shingles array<bigint>",
    )
    items = items.filter(F.size("words") > 0)
    items = items.groupBy("words", "shingles").agg(F.min("item_id").alias("item_id"))
    items = scratch.save(items.withColumn("row", F.monotonically_increasing_id()))
    item_shingles = items.select("row", F.explode("shingles").alias("shingle"))
    weighted = look_up(
        item_shingles,
        item_shingles.groupBy("shingle").agg((1 / F.count("*")).alias("weight")),
        ["shingle"],
    )
    per_item = weighted.groupBy("row").agg(
        F.collect_list(F.struct("shingle", "weight")).alias("own")
    )
    per_item = per_item.selectExpr(
        "row", "own.shingle AS shingles", "own.weight AS weights"
    )
    return items.drop("shingles").join(per_item, "row")


def _iter_benchmark_blocks(
    benchmark: DataFrame, config: LeakSearchConfig
) -> Iterator[tuple[BenchmarkBlock, bool]]:
    """Yield ``(block, is_last)`` for each benchmark block of about ``block_words`` words."""
    with Scratch(benchmark.sparkSession) as scratch:
        items = _build_weighted_items(benchmark, config.shingle_words, scratch)
        items, metrics = scratch.save_and_measure(items, words=F.sum(F.size("words")))
        n_blocks = math.ceil((metrics["words"] or 1) / config.block_words)
        for block_idx in range(n_blocks):
            block = items.filter(
                F.pmod(F.xxhash64("words"), F.lit(n_blocks)) == block_idx
            )
            yield BenchmarkBlock(
                block.toArrow().sort_by("item_id"), config
            ), block_idx == n_blocks - 1


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return one row per document (``doc_id``, ``text``) and benchmark item (``item_id``, ``text``) found in it.

    The output has ``doc_id``, ``item_id``, the best window's word range ``[start, end)``, and its ``similarity``: the
    fraction of the item's shingle weight it covers. Shingles are weighted by inverse item frequency, so instructions
    shared by many items contribute little. Case, punctuation and whitespace are ignored.

    Items with identical words are deduplicated to their minimum id. An item shorter than a shingle requires an exact
    match of its word sequence. Texts without words never match, and empty input returns no rows. Duplicate documents
    are each reported, null ids are passed through, and other columns are ignored.
    """
    block_results = [
        add_computed_columns(
            documents.select("doc_id", "text"),
            sanitize_text(),
            block.scan,
            _LEAKS_SCHEMA,
        )
        for block, _ in _iter_benchmark_blocks(benchmark, config)
    ]
    return reduce(DataFrame.union, block_results).select("doc_id", F.inline("leaks"))


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop documents that :func:`find_leaks` would flag, preserving all columns. Rows are evaluated independently."""
    df = documents.select(F.struct("*").alias("document"))
    for block, is_last in _iter_benchmark_blocks(benchmark, config):
        df = add_computed_columns(
            df, sanitize_text("document.text"), block.scan, _LEAKS_SCHEMA
        ).filter(F.size("leaks") == 0)
        # Materialise between blocks so that each task holds only one block in memory.
        df = df if is_last else materialize(df)
    return df.select("document.*")


def run_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's contamination status, leaked item count and best-matching item."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    leaks = find_leaks(documents, read_corpus_table(spark, sf_dir, "benchmark"))
    per_document = leaks.groupBy("doc_id").agg(
        F.count("*").alias("n_items"),
        F.max("similarity").alias("similarity"),
        F.min_by("item_id", F.struct(-F.col("similarity"), "item_id")).alias("item_id"),
    )
    return (
        documents.select("doc_id")
        .join(per_document, "doc_id", "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            F.zeroifnull("similarity").alias("similarity"),
            "item_id",
        )
    )
