"""Split embedding search shards that are too large for one task, without losing any matches.

Shard skew is usually caused by a dense cluster of near-duplicates. The *core* is the set of nodes within half the
threshold angle of the cluster centre. By the triangle inequality all pairs of core nodes match, so their edges are
counted in linear time without a search. The shard's remaining nodes are its *rim*.

Core and rim are each split into sub-shards (*pieces*). Each rim piece has a graph index, which every piece queries;
such a pair of pieces is a *tile*. Vectors of different dimensions are never compared, so they get separate pieces.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.shard_tasks import find_largest_cluster_centre, core_members
from airledger.operators.joins import look_up
from airledger.sources.scratch import Scratch

_SHARD_KEY = ["shard", "length"]


def _explode_shards(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("shard", F.explode("shards")).withColumn(
        "length", F.size("vector")
    )


def find_cores(
    nodes: DataFrame, threshold: float, rows_per_piece: int, scratch: Scratch
) -> DataFrame:
    """Return each core ``node`` with its ``length``, ``copies`` and ``core`` (the id of the core's shard).

    Shards with more than ``rows_per_piece`` nodes pick a centre from a sample of about that size. A node close to
    several centres is assigned to the smallest shard id.
    """
    members = _explode_shards(nodes).select(
        *_SHARD_KEY, "node", "draw", "copies", "vector"
    )
    large_shards = scratch.save(
        members.groupBy(*_SHARD_KEY).count().filter(F.col("count") > rows_per_piece)
    )
    sample = members.join(large_shards, _SHARD_KEY).filter(
        F.pmod("draw", F.ceil(F.col("count") / rows_per_piece)) == 0
    )
    centres = sample.groupBy(*_SHARD_KEY).applyInArrow(
        lambda table: find_largest_cluster_centre(table, threshold),
        "shard bigint, length int, centre array<double>",
    )
    core_nodes = members.join(scratch.save(centres), _SHARD_KEY).mapInArrow(
        partial(core_members, least=threshold),
        "shard bigint, length int, node bigint, copies bigint",
    )
    return scratch.save(
        core_nodes.groupBy("node", "length", "copies").agg(F.min("shard").alias("core"))
    )


def compute_core_links(cores: DataFrame) -> DataFrame:
    """Return each core ``node`` with its ``n_links`` to the rest of the core, and the smallest node as ``root``."""
    totals = cores.groupBy("core", "length").agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    return look_up(cores, totals, ["core", "length"]).selectExpr(
        "node", "total - copies AS n_links", "root"
    )


def plan_shard_splits(nodes: DataFrame, rows_per_piece: int) -> DataFrame:
    """Return the largest core and the core and rim piece counts for each shard over ``rows_per_piece`` nodes."""
    largest_core = F.max(
        F.when(F.col("core").isNotNull(), F.struct("count", "core"))
    ).alias("largest")
    core_counts = _explode_shards(nodes).groupBy(*_SHARD_KEY, "core").count()
    shards = core_counts.groupBy(*_SHARD_KEY).agg(
        F.sum("count").alias("total"), largest_core
    )
    core_size = F.zeroifnull("largest.count")
    return shards.filter(F.col("total") > rows_per_piece).select(
        *_SHARD_KEY,
        F.col("largest.core").alias("largest_core"),
        F.ceil(core_size / rows_per_piece).alias("core_pieces"),
        F.ceil((F.col("total") - core_size) / rows_per_piece).alias("rim_pieces"),
    )


def split_shards(nodes: DataFrame, split_plan: DataFrame) -> DataFrame:
    """Return one row per node and ``shard``, with ``in_core`` and ``piece`` added. Rim pieces are numbered first."""
    members = (
        _explode_shards(nodes)
        .join(split_plan, _SHARD_KEY, "left")
        .fillna({"rim_pieces": 1, "core_pieces": 0})
    )
    members = members.withColumn(
        "in_core", F.expr("coalesce(core = largest_core, false)")
    )
    return members.withColumn(
        "piece",
        F.expr(
            "if(in_core, rim_pieces + pmod(draw, core_pieces), pmod(draw, rim_pieces))"
        ),
    )


def in_tiles(pieces: DataFrame) -> DataFrame:
    """Replicate each row to every tile of its piece. ``host`` is the indexed piece and ``guest`` the query piece."""
    other_pieces = F.expr(
        "explode(sequence(0, rim_pieces + if(in_core, 0, core_pieces) - 1))"
    )
    tiles = pieces.filter("rim_pieces > 0").withColumn("other", other_pieces)
    return tiles.withColumns(
        {"host": F.least("piece", "other"), "guest": F.greatest("piece", "other")}
    )
