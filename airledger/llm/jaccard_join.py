"""Exact Jaccard similarity self-join on word shingles, and the connected components of the resulting graph.

1. Count shingle frequencies across the corpus and build each document's signatures from its rarest shingles.
2. Collapse documents with identical shingle sets into one node, so exact duplicates add no further work.
3. Verify the node pairs that share a signature and pass the positional filter.

Finding components takes far fewer comparisons than finding all pairs. Each node is first compared with one leader per
signature. After that, only nodes still in different components are compared, so a large cluster of near-duplicates
takes linear time. Shingles are compared by their 64-bit hashes.
"""

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.arrays import to_list_array, counts_to_offsets, records
from airledger.llm.classes import with_component_ids
from airledger.llm.combination_prefixes import CLASS_LIMITS, signatures
from airledger.llm.shingle_levels import ShingleBlock, map_with_levels
from airledger.llm.tables import read_corpus_table
from airledger.operators.components import connected_components
from airledger.operators.joins import look_up
from airledger.sources.scratch import Scratch, materialize, release_shuffle_files

_PROFILE_SCHEMA = """
    doc_id bigint, size int, digest binary, shingles array<bigint>,
    signatures array<struct<signature: bigint, reach: int>>"""


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Settings for matching documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle has ``shingle_words`` words; a shorter text forms a single shingle. Words are split on ASCII whitespace,
    and ASCII letters are case-insensitive. The remaining settings only affect performance: ``class_limits`` sets the
    maximum frequency levels for single-shingle and pair signatures, ``block_bytes`` the bytes of text per batch (a
    task needs 15 times that in memory), and ``slice_nodes`` the size of the slices a posting list is split into.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    class_limits: tuple[int, ...] = CLASS_LIMITS
    block_bytes: int = 8 << 20
    slice_nodes: int = 256

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a shingle must have a word."
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, to avoid rounding errors when a similarity equals it exactly."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def is_enough(self, overlap: Column) -> Column:
        """Check whether sets of ``size`` and ``other_size`` with ``overlap`` common shingles meet the threshold."""
        union_size = F.col("size").cast("long") + F.col("other_size") - overlap
        return (
            overlap.cast("long") * self.ratio.denominator
            >= union_size * self.ratio.numerator
        )


def find_similarity_components(
    documents: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row (``doc_id``, ``text``).

    ``component_id`` is the smallest id in the row's connected component. Null or blank texts have no shingles or
    matches. Each row is matched on its own text, even if its id is duplicated or null. Other columns are ignored.
    """
    with Scratch(documents.sparkSession) as scratch:
        profiles, nodes, postings = _build_inverted_index(documents, join, scratch)
        non_leaders = postings.filter("node != other_node")
        leader_edges = _verified(
            non_leaders.filter(_positional_filter(join)), profiles, join, scratch
        )
        groups = connected_components(nodes, leader_edges).withColumnRenamed(
            "component", "group"
        )

        node_groups = groups.select("node", "group")
        remaining = non_leaders.filter("members > 2").join(node_groups, "node")
        cross_group_edges = _verified(
            _find_cross_group_candidates(remaining, join, scratch),
            profiles,
            join,
            scratch,
            "group",
            "other_group",
        )
        components = with_component_ids(
            groups.selectExpr("group AS node", "first_id", "digest"),
            cross_group_edges.selectExpr("group AS source", "other_group AS target"),
        )
        return materialize(_map_ids_to_documents(profiles, components, "component_id"))


def find_similar_pairs(
    documents: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    A set is identified by its smallest ``doc_id``. Pairs have ``left_id``, ``right_id`` (the larger) and
    ``similarity``. The mapping has ``doc_id``, ``n_shingles`` and the set's ``first_id``. Nulls, blank texts and
    duplicate ids are handled as in :func:`find_similarity_components`.
    """
    with Scratch(documents.sparkSession) as scratch:
        profiles, nodes, postings = _build_inverted_index(documents, join, scratch)
        candidates = _find_cross_group_candidates(
            postings.withColumn("group", F.col("node")), join, scratch
        )
        edges = _verified(candidates, profiles, join, scratch)
        for endpoint in ("source", "target"):
            edges = edges.join(
                nodes.selectExpr(f"node AS {endpoint}", f"first_id AS {endpoint}_id"),
                endpoint,
            )
        id_exprs = (
            "least(source_id, target_id) AS left_id",
            "greatest(source_id, target_id) AS right_id",
        )
        members = _map_ids_to_documents(profiles, nodes, "first_id")
        return materialize(edges.selectExpr(*id_exprs, "similarity")), materialize(
            members
        )


def remove_near_duplicates(
    documents: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep the documents with the smallest id in each component, preserving all columns.

    Blank texts form singleton components, so they are kept. Rows with the same id and text are deduplicated.
    Different texts that share an id are all kept if any of them would be, and texts with a null id are kept.
    """
    per_id = find_similarity_components(documents, join).groupBy(
        F.col("doc_id").alias("id")
    )
    per_id = per_id.agg(
        F.max("component_id").alias("component_id"), F.count("*").alias("rows")
    )
    per_id = per_id.selectExpr("id", "rows", "id IS NULL OR id = component_id AS stays")
    affected_ids = materialize(per_id.filter("rows > 1 OR NOT stays"))
    # Materialize so Spark knows the duplicate ids are few and can join them without shuffling all texts again.
    duplicate_ids = materialize(affected_ids.filter("stays"))

    unaffected_rows = documents.join(
        affected_ids, documents["doc_id"].eqNullSafe(affected_ids["id"]), "left_anti"
    )
    duplicate_id_rows = documents.join(
        duplicate_ids, documents["doc_id"].eqNullSafe(duplicate_ids["id"]), "left_semi"
    )
    return unaffected_rows.union(duplicate_id_rows.dropDuplicates(["doc_id", "text"]))


def _profile_block(join: JaccardJoinConfig, block: ShingleBlock) -> pa.Table:
    """Build one profile row per document. Shingles are stored only for the minority that have signatures."""
    offsets = counts_to_offsets(block.sizes)
    ratio = join.ratio
    digests = []
    counts = []
    signature_arrays = []
    for start, end in zip(offsets, offsets[1:]):
        doc_signatures = signatures(
            block.shingles[start:end], block.levels[start:end], ratio, join.class_limits
        )
        digests.append(hashlib.sha256(block.shingles[start:end]).digest()[:16])
        counts.append(len(doc_signatures))
        signature_arrays.append(
            np.array(list(doc_signatures.items()), np.int64).reshape(-1, 2)
        )
    counts, (signature, max_overlap) = (
        np.array(counts),
        np.concatenate(signature_arrays).T,
    )
    stored_shingles = block.shingles[np.repeat(counts > 0, block.sizes)].view(np.int64)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "size": block.sizes.astype(np.int32),
            "digest": digests,
            "shingles": to_list_array(block.sizes * (counts > 0), stored_shingles),
            "signatures": to_list_array(
                counts, records(signature=signature, reach=max_overlap.astype(np.int32))
            ),
        }
    )


def _build_inverted_index(
    documents: DataFrame, join: JaccardJoinConfig, scratch: Scratch
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the document profiles, one node per distinct shingle set, and the postings of shared signatures.

    Each posting carries its signature's node count in ``members`` and the leader node in the ``other_`` columns.
    The leader is the node with the lowest fraction of rarer shingles, as it is the most likely to match the others.
    """
    profiles = map_with_levels(
        documents,
        join.shingle_words,
        join.block_bytes,
        partial(_profile_block, join),
        _PROFILE_SCHEMA,
    )
    profiles = scratch.save(
        profiles.withColumn("node", F.monotonically_increasing_id())
    )
    release_shuffle_files(documents.sparkSession)
    by_digest = profiles.filter("size > 0").groupBy("digest")
    nodes = scratch.save(
        by_digest.agg(F.min("node").alias("node"), F.min("doc_id").alias("first_id"))
    )

    postings = profiles.filter(F.size("signatures") > 0).join(
        nodes, "node", "left_semi"
    )
    postings = postings.select("node", "size", F.inline("signatures"))
    leader = F.max(
        F.struct(
            F.expr("reach / size AS typical"), *_alias_as_other("node", "size", "reach")
        )
    )
    shared_signatures = postings.groupBy("signature").agg(
        F.count("*").alias("members"), leader.alias("leader")
    )
    shared_signatures = (
        shared_signatures.filter("members > 1")
        .select("signature", "members", "leader.*")
        .drop("typical")
    )
    return (
        profiles,
        nodes,
        scratch.save(look_up(postings, shared_signatures, ["signature"], "inner")),
    )


def _alias_as_other(*names: str) -> list[Column]:
    return [F.col(name).alias(f"other_{name}") for name in names]


def _positional_filter(join: JaccardJoinConfig) -> Column:
    """Check whether two postings' overlap bound meets the threshold. True at a matching pair's first signature."""
    return join.is_enough(F.least("reach", "other_reach"))


def _find_cross_group_candidates(
    postings: DataFrame, join: JaccardJoinConfig, scratch: Scratch
) -> DataFrame:
    """Return candidate pairs of nodes that share a signature but differ in ``group``.

    A signature's largest group is never self-joined. To handle skew, its nodes are salted into slices, which
    separate tasks join with the nodes of the other groups.
    """
    group_counts = postings.groupBy("signature", "group").count()
    signature_stats = group_counts.groupBy("signature").agg(
        F.max_by("group", F.struct("count", "group")).alias("largest"),
        F.ceil(F.sum("count") / join.slice_nodes).alias("slices"),
        F.count("*").alias("groups"),
    )
    node_cols = ("node", "size", "reach", "group")
    postings = postings.select("signature", *node_cols)
    postings = scratch.save(
        look_up(postings, signature_stats.filter("groups > 1"), ["signature"], "inner")
    )

    all_salts = F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")
    node_salt = F.pmod(F.xxhash64("node"), "slices").alias("slice")
    replicated = postings.filter("group != largest").select(
        "signature", all_salts, "largest", *node_cols
    )
    salted = postings.select("signature", node_salt, *_alias_as_other(*node_cols))
    pairs = replicated.join(salted, ["signature", "slice"])
    return pairs.filter("other_group = largest OR group < other_group").filter(
        _positional_filter(join)
    )


def _verified(
    candidates: DataFrame,
    profiles: DataFrame,
    join: JaccardJoinConfig,
    scratch: Scratch,
    *kept: str,
) -> DataFrame:
    """Return distinct pairs meeting the threshold: ``source``, ``target``, ``similarity`` and the ``kept`` columns."""
    pairs = scratch.save(candidates.select("node", "other_node", *kept).distinct())
    sets = profiles.filter(F.size("shingles") > 0).select("node", "size", "shingles")
    pairs = pairs.join(sets, "node").join(
        sets.toDF("other_node", "other_size", "other_shingles"), "other_node"
    )
    overlap = F.size(F.array_intersect("shingles", "other_shingles"))
    similarity = (overlap / (F.col("size") + F.col("other_size") - overlap)).alias(
        "similarity"
    )
    endpoints = F.col("node").alias("source"), F.col("other_node").alias("target")
    return pairs.filter(join.is_enough(overlap)).select(*endpoints, similarity, *kept)


def _map_ids_to_documents(
    profiles: DataFrame, set_ids: DataFrame, id_column: str
) -> DataFrame:
    """Look up each document's id in ``set_ids`` by ``digest``. Documents without shingles fall back to ``doc_id``."""
    joined = look_up(
        profiles.select("doc_id", "size", "digest"),
        set_ids.select("digest", id_column),
        ["digest"],
    )
    n_shingles = F.col("size").cast("long").alias("n_shingles")
    return joined.select(
        "doc_id", n_shingles, F.coalesce(id_column, "doc_id").alias(id_column)
    )


def run_jaccard_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a component, using three-word shingles and a similarity threshold of 0.9."""
    return find_similarity_components(
        read_corpus_table(spark, sf_dir, "documents"), JaccardJoinConfig(3, 0.9)
    )
