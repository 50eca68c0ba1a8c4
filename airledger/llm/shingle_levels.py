"""Annotate each document's shingles with their corpus-wide document frequency.

One row per shingle and document would shuffle several times the corpus size, and common shingles would cause skew.
Instead, documents are hash-partitioned into blocks. Each block pre-aggregates its shingle counts and packs them into
one row per hash bucket (``cell``). Each bucket then returns a one-byte frequency level per shingle.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.arrays import counts_to_offsets, run_starts
from airledger.llm.batches import iter_slices, release_free_memory, sanitize_text
from airledger.llm.words import NON_BLANK, split_ascii_words, build_shingle_sets

_HALF_HASH_BITS = np.uint64(32)
_COUNTS_SCHEMA = "cell int, block int, keys binary, counts binary"
# With more than this many blocks per core, each task processes several blocks sequentially.
_TASKS_PER_CORE = 32


class ShingleBlock(NamedTuple):
    """A block of documents with their concatenated shingle sets and each shingle's frequency level.

    A shingle of level ``n`` occurs in more than ``2**(n - 1)`` and at most ``2**n`` documents. Counts are keyed by a
    truncated hash, so collisions occasionally inflate a level, but a level 0 shingle is always unique to its document.
    """

    doc_ids: pa.ChunkedArray
    sizes: np.ndarray
    shingles: np.ndarray
    levels: np.ndarray


def map_with_levels(
    documents: DataFrame,
    shingle_size: int,
    block_bytes: int,
    func: Callable[[ShingleBlock], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to all documents in blocks of about ``block_bytes``, with ``shingle_size`` words per shingle."""
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    total_bytes = texts.select(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    n_cores = documents.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(total_bytes / block_bytes), n_cores)
    shuffle_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_tasks = min(n_blocks, max(shuffle_partitions, n_cores * _TASKS_PER_CORE))

    def extract_shingles(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the set sizes, the shingles and their aggregation keys (a bucket id followed by 32 hash bits)."""
        chunks = iter_slices(block["text"].combine_chunks())
        shingle_sets = [
            build_shingle_sets(split_ascii_words(chunk, NON_BLANK), shingle_size)
            for chunk in chunks
        ]
        shingles, sizes = map(np.concatenate, zip(*shingle_sets))
        return (
            sizes,
            shingles,
            (shingles >> _HALF_HASH_BITS) % np.uint64(n_blocks) << _HALF_HASH_BITS
            | shingles.astype(np.uint32),
        )

    def count_shingles(block: pa.Table) -> pa.Table:
        keys, counts = np.unique(extract_shingles(block)[2], return_counts=True)
        buckets = (keys >> _HALF_HASH_BITS).astype(np.int32)
        starts = np.flatnonzero(run_starts(buckets))
        sizes = np.diff(starts, append=len(keys))
        counts = np.minimum(counts, np.iinfo(np.uint16).max)
        packed = {
            "keys": _pack(keys.astype("<u4"), sizes),
            "counts": _pack(counts.astype("<u2"), sizes),
        }
        return pa.table(
            {
                "cell": buckets[starts],
                "block": pa.repeat(block["block"][0], len(starts)),
                **packed,
            }
        )

    def compute_levels(bucket: pa.Table) -> pa.Table:
        (keys, sizes), (counts, _) = _unpack(bucket["keys"], "<u4"), _unpack(
            bucket["counts"], "<u2"
        )
        key_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
        levels = np.ceil(np.log2(np.bincount(key_ids, counts))).astype(np.uint8)
        return pa.table(
            {
                "block": bucket["block"],
                "cell": bucket["cell"],
                "levels": _pack(levels[key_ids], sizes),
            }
        )

    def process_block(block: pa.Table, packed_levels: pa.Table) -> pa.Table:
        sizes, shingles, keys = extract_shingles(block)
        levels, _ = _unpack(packed_levels.sort_by("cell")["levels"], "u1")
        return func(
            ShingleBlock(
                block["doc_id"],
                sizes,
                shingles,
                levels[np.unique(keys, return_inverse=True)[1]],
            )
        )

    def partition_and_group(df: DataFrame, key: str):
        return df.repartitionById(n_tasks, key).groupBy(key)

    # Both passes over the blocks read the same shuffle files.
    blocks = partition_and_group(
        texts.withColumn("block", F.pmod(F.hash("doc_id", "text"), n_blocks)), "block"
    )
    counts = blocks.applyInArrow(
        lambda block: _release_memory_and_return(count_shingles(block)), _COUNTS_SCHEMA
    )
    levels_df = partition_and_group(counts, "cell").applyInArrow(
        compute_levels, "block int, cell int, levels binary"
    )
    cogrouped = blocks.cogroup(partition_and_group(levels_df, "block"))
    return cogrouped.applyInArrow(
        lambda block, levels: _release_memory_and_return(process_block(block, levels)),
        schema,
    )


def _release_memory_and_return(result: pa.Table) -> pa.Table:
    """Return a block's result after releasing the much larger working memory used to compute it."""
    release_free_memory()
    return result


def _pack(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = counts_to_offsets(sizes)
    return pa.array(
        [values[start:end].tobytes() for start, end in zip(offsets, offsets[1:])],
        pa.binary(),
    )


def _unpack(packed: pa.ChunkedArray, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    chunks = packed.to_pylist()
    return (
        np.frombuffer(b"".join(chunks), dtype),
        np.fromiter(map(len, chunks), np.int64) // np.dtype(dtype).itemsize,
    )
