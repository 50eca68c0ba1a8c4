"""Deduplicate embeddings by cosine similarity, keeping one row per connected component.

1. Collapse identical vectors into one node and assign each node to overlapping clusters (shards). The overlap is
   increased until synthetic pairs at the threshold are co-located; more shards require more overlap.
2. Build a robust-pruned neighbour graph per shard, then merge each node's adjacency lists across its shards.
3. Search the merged graph for each node within its shards, and verify the candidates in double precision.
4. Audit recall by comparing a sample of nodes against all rows by brute force. If recall is too low, retry with
   more overlap and a wider search.

Shards too large for one task are split into pieces; see :mod:`airledger.llm.large_shards`.
"""

import math
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.arrays import to_list_array, records
from airledger.llm.batches import add_computed_columns
from airledger.llm.classes import with_component_ids
from airledger.llm.clustering import OverlappingClusters
from airledger.llm.large_shards import (
    compute_core_links,
    find_cores,
    split_shards,
    in_tiles,
    plan_shard_splits,
)
from airledger.llm.shard_tasks import (
    build_graph,
    count_exactly,
    search_graph,
    unit_vectors,
)
from airledger.llm.tables import read_corpus_table
from airledger.operators.joins import look_up
from airledger.sources.scratch import Scratch, materialize

_NUM_TRIAL_PAIRS = 4096


@dataclass(frozen=True)
class GraphSearch:
    """Graph search settings. Vectors are linked when their cosine similarity is at least ``threshold``.

    Shards target ``shard_rows`` nodes and are split above twice that size. Centroids are fitted on at most
    ``sample_rows`` vectors. Each node belongs to up to ``overlap`` shards (increased automatically if needed), has
    ``degree`` neighbours per shard, and is queried with beam width ``beam``. The audit covers every row whose id is a
    multiple of ``audit_every``, plus ``audit_rows`` nodes sampled by hash. It compares them against all other nodes in
    blocks of about ``audit_block_rows`` and requires a recall of at least ``min_recall``.
    """

    threshold: float = 0.9
    shard_rows: int = 768
    sample_rows: int = 20_000
    overlap: int = 3
    degree: int = 16
    beam: int = 16
    audit_rows: int = 4096
    min_recall: float = 0.9
    audit_every: int = 100
    audit_block_rows: int = 8192

    def widened(self) -> "GraphSearch":
        """Return a copy with larger overlap, degree and beam width, improving recall at a higher cost."""
        return replace(
            self,
            overlap=2 * self.overlap,
            degree=self.degree * 3 // 2 + 1,
            beam=2 * self.beam,
        )


def link_embeddings(
    embeddings: DataFrame, config: GraphSearch = GraphSearch()
) -> DataFrame:
    """Link near-duplicate embeddings, returning one row per input row (``vec_id``, ``embedding``) with its id and:

    - ``n_links``: the number of other rows it was linked to. Every link meets the threshold.
    - ``component_id``: the minimum id in its connected component, and ``kept``: whether that is the row's own id.
    - ``audited_recall``: constant across rows. Null (unknown) if the audited rows have no true links, unless every row
      was audited, in which case no links can have been missed and it is 1.

    Null, empty or zero vectors, and vectors with null or non-finite elements, are never linked, nor are vectors of
    different dimensions. Duplicate rows link to each other. Rows with a null id are linked as usual but are never
    kept. Other columns are ignored, and empty input returns no rows.
    """
    # Upcast floats only inside the tasks to halve the shuffle size. Adding zero normalises -0.0 to 0.0.
    element_type = (
        "float"
        if embeddings.select("embedding").dtypes[0][1] == "array<float>"
        else "double"
    )
    vector = F.transform(
        "embedding",
        lambda value: value.cast(element_type) + F.lit(0).cast(element_type),
    )
    df = embeddings.select(F.col("vec_id").cast("long"), vector.alias("vector"))
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = F.coalesce(
        is_finite & F.exists("vector", lambda value: value != 0), F.lit(False)
    )

    with Scratch(embeddings.sparkSession) as scratch:
        vector_groups = df.filter(is_valid).groupBy("vector")
        is_audited = F.bool_or((F.col("vec_id") % config.audit_every).eqNullSafe(0))
        nodes = vector_groups.agg(
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
            is_audited.alias("audited"),
        )
        nodes = nodes.withColumns(
            {"node": F.monotonically_increasing_id(), **_vector_hashes()}
        )
        nodes, metrics = scratch.save_and_measure(
            nodes, nodes=F.count("*"), length=F.mode(F.size("vector"), True)
        )
        audit_nodes, n_audited = _select_audit_nodes(
            nodes, metrics["nodes"], config, scratch
        )
        truth = _compute_exact_links(nodes, audit_nodes, n_audited, config, scratch)
        all_audited = n_audited == metrics["nodes"]
        while True:
            sharded, config = _assign_shards(
                nodes, metrics["nodes"], metrics["length"], config, all_audited
            )
            search_results = _build_and_search_graphs(sharded, config, scratch)
            counts = search_results.groupBy("node").agg(
                F.sum("n_links").alias("n_links"), F.bool_or("in_core").alias("in_core")
            )
            if (
                recall := _recall(truth, counts)
            ) is None or recall >= config.min_recall:
                break
            config = config.widened()
        if recall is None and all_audited:
            recall = 1.0

        edges = search_results.selectExpr("node AS source", "root AS target")
        components = with_component_ids(nodes.select("node", "first_id"), edges).join(
            counts, "node", "left"
        )
        per_vector = nodes.select("node", "copies", *_vector_hashes()).join(
            components, "node"
        )
        component_id = F.coalesce("component_id", "vec_id")
        join_keys = (
            F.when(is_valid, value).alias(name)
            for name, value in _vector_hashes().items()
        )
        result = look_up(
            df.select("vec_id", *join_keys), per_vector, list(_vector_hashes())
        ).select(
            "vec_id",
            (F.zeroifnull("n_links") + F.zeroifnull(F.col("copies") - 1)).alias(
                "n_links"
            ),
            component_id.alias("component_id"),
            F.coalesce(component_id == F.col("vec_id"), F.lit(False)).alias("kept"),
            F.lit(recall).cast("double").alias("audited_recall"),
        )
        return materialize(result)


def _vector_hashes() -> dict[str, Column]:
    """Return two independent hashes of ``vector``. Each gives a pseudorandom order; together they form its join key."""
    return {
        "draw": F.xxhash64("vector"),
        "audit_draw": F.xxhash64(F.lit("audit"), "vector"),
    }


def _sample_by_hash(nodes: DataFrame, n_nodes: int, draw: str, count: int) -> DataFrame:
    """Return the first ``count`` nodes by hash column ``draw``, prefiltering so tasks emit only likely candidates."""
    return (
        nodes.filter((F.col(draw) / 2.0**64 + 0.5) * n_nodes <= 2 * count + 20)
        .orderBy(draw)
        .limit(count)
    )


def _assign_shards(
    nodes: DataFrame,
    n_nodes: int,
    length: int | None,
    config: GraphSearch,
    all_audited: bool,
) -> tuple[DataFrame, GraphSearch]:
    """Return the nodes with a ``shards`` column, and the config updated with the required overlap.

    Vectors are truncated or padded to the most common ``length`` for shard assignment only. Trial pairs are skipped
    when all nodes are audited, since the audit then detects every missed link.
    """
    if not n_nodes:
        return nodes.withColumn("shards", F.array().cast("array<bigint>")), config
    resized_vector = F.slice(
        F.concat("vector", F.array_repeat(F.lit(0.0), length)), 1, length
    )

    def sample_vectors(draw: str, count: int) -> np.ndarray:
        return unit_vectors(
            _sample_by_hash(nodes, n_nodes, draw, count)
            .select(resized_vector)
            .toArrow()[0]
        ).astype(np.float32)

    trial_vectors = (
        None if all_audited else sample_vectors("audit_draw", _NUM_TRIAL_PAIRS)
    )
    clusters, config = _fit_shards(
        sample_vectors("draw", config.sample_rows), trial_vectors, n_nodes, config
    )

    def assign_batch(vectors: pa.Array) -> pa.StructArray:
        shards, counts = clusters.nearest(
            unit_vectors(vectors).astype(np.float32), config.overlap
        )
        return records(shards=to_list_array(counts, shards))

    return (
        add_computed_columns(
            nodes,
            resized_vector,
            assign_batch,
            "shards array<bigint>",
            slice_size=1024 * length,
        ),
        config,
    )


def _fit_shards(
    sample: np.ndarray,
    trial_vectors: np.ndarray | None,
    n_nodes: int,
    config: GraphSearch,
) -> tuple[OverlappingClusters, GraphSearch]:
    """Fit shards, increasing the overlap until at least half the allowed recall loss is left for the graph search.

    This is independent of the audit, which may sample no links when links are rare. ``trial_vectors`` are sampled
    separately from the training ``sample``, whose vectors are biased towards the centroids.
    """
    while True:
        n_shards = math.ceil(n_nodes * config.overlap / config.shard_rows)
        clusters = OverlappingClusters(sample, n_shards, config.threshold)
        if (
            trial_vectors is None
            or clusters.share_kept_together(trial_vectors, config.overlap)
            >= (1 + config.min_recall) / 2
        ):
            return clusters, config
        config = replace(config, overlap=config.overlap * 5 // 4 + 1)


def _build_and_search_graphs(
    nodes: DataFrame, config: GraphSearch, scratch: Scratch
) -> DataFrame:
    """Build, merge and search the per-shard neighbour graphs.

    Returns ``node``, ``n_links``, ``root`` and ``in_core`` for each tile or core that a node belongs to.
    """
    nodes, metrics = scratch.save_and_measure(nodes, members=F.sum(F.size("shards")))
    piece_rows = 2 * config.shard_rows
    cores = find_cores(nodes, config.threshold, piece_rows, scratch)
    nodes = nodes.join(cores.select("node", "core"), "node", "left")
    split_plan = scratch.save(plan_shard_splits(nodes, piece_rows))

    def repartition_and_group(df: DataFrame, *keys: str):
        """Group with an explicit partition count instead of relying on AQE, as these tasks are CPU-heavy for their size."""
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(
            (metrics["members"] or 0) // (8 * config.shard_rows), parallelism
        )
        return df.repartition(n_partitions, *keys).groupBy(*keys)

    pieces = (
        split_shards(nodes, split_plan)
        .filter("NOT in_core")
        .select("shard", "length", "piece", "node", "draw", "vector")
    )
    graphs = repartition_and_group(pieces, "shard", "length", "piece").applyInArrow(
        lambda piece: build_graph(piece, config.degree, config.beam),
        "node bigint, neighbours array<bigint>",
    )
    merged_graph = graphs.groupBy("node").agg(
        F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours")
    )

    tiles = in_tiles(split_shards(nodes.join(merged_graph, "node", "left"), split_plan))
    tiles = tiles.select(
        *pieces.columns, "copies", "shards", "core", "neighbours", "host", "guest"
    )
    search_results = repartition_and_group(
        tiles, "shard", "length", "host", "guest"
    ).applyInArrow(
        lambda tile: search_graph(tile, config.threshold, config.beam),
        "node bigint, n_links bigint, root bigint",
    )
    search_results = search_results.withColumn("in_core", F.lit(False))
    return scratch.save(
        search_results.unionByName(
            compute_core_links(cores).withColumn("in_core", F.lit(True))
        )
    )


def _select_audit_nodes(
    nodes: DataFrame, n_nodes: int, config: GraphSearch, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Return the audit nodes and their count. The hash sample covers tables that are small or lack the audited ids."""
    sampled_nodes = _sample_by_hash(
        nodes, n_nodes, "audit_draw", config.audit_rows
    ).filter("NOT audited")
    audit_nodes = (
        nodes.filter("audited").union(sampled_nodes).select("node", "draw", "vector")
    )
    audit_nodes, metrics = scratch.save_and_measure(audit_nodes, nodes=F.count("*"))
    return audit_nodes, metrics["nodes"]


def _compute_exact_links(
    nodes: DataFrame,
    audit_nodes: DataFrame,
    n_audited: int,
    config: GraphSearch,
    scratch: Scratch,
) -> DataFrame:
    """Count ``true_links`` for each audited ``node`` that has any. Each block scans all nodes without shuffling them."""
    n_blocks = math.ceil(max(n_audited, 1) / config.audit_block_rows)
    block_results = []
    for block_idx in range(n_blocks):
        block = (
            audit_nodes.filter(F.pmod("draw", F.lit(n_blocks)) == block_idx)
            .select("node", "vector")
            .toArrow()
        )
        count_links = partial(count_exactly, queries=block, least=config.threshold)
        counts = nodes.select("node", "copies", "vector").mapInArrow(
            count_links, "node bigint, true_links bigint"
        )
        block_results.append(
            scratch.save(
                counts.groupBy("node").agg(F.sum("true_links").alias("true_links"))
            )
        )
    return reduce(DataFrame.union, block_results)


def _recall(truth: DataFrame, counts: DataFrame) -> float | None:
    """Return the lower of overall link recall and mean per-node recall, since dense clusters dominate the former.

    Core nodes get most links without a search, so non-core nodes are measured separately and the lower value is used.
    Returns None if there are no true links.
    """
    found_links = F.zeroifnull("n_links")
    true_links = F.col("true_links")
    recall = F.least(
        F.sum(found_links) / F.sum(true_links), F.avg(found_links / true_links)
    )
    groups = (
        truth.join(counts, "node", "left").fillna({"in_core": False}).groupBy("in_core")
    )
    return groups.agg(recall.alias("recall")).select(F.min("recall")).first()[0]


def run_embedding_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link all embeddings at a cosine similarity threshold of 0.9, regardless of label."""
    return link_embeddings(read_corpus_table(spark, sf_dir, "embeddings"))
