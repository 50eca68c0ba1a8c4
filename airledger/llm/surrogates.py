"""Replace personal data with keyed surrogates, consistently across a corpus, using only DataFrame functions.

Mentions are deduplicated into entities. Each entity gets a candidate surrogate, and candidates that collide with a real
value or with each other are regenerated until no collisions remain. All mentions of an entity thus share a surrogate
(coreference), different entities get different ones (distinctness), and no generated value matches a real one.

First-attempt candidates are computed inline for each row, so only the collision overrides are joined to the texts.
"""

import itertools
import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.llm.entities import normalize_mention, classify_mention, mention_pattern
from airledger.llm.surrogate_forms import (
    build_given_name_mapping,
    generate_candidate,
    match_mention_format,
)
from airledger.llm.tables import read_corpus_table
from airledger.sources.scratch import Scratch, materialize

logger = logging.getLogger(__name__)

SECRET_CONFIG_KEY = "spark.airledger.surrogates.secret"


def get_secret_key(spark: SparkSession) -> str:
    """Read the key from the session config. Always set it: the fallback lets anyone test a guess against a surrogate."""
    if key := spark.conf.get(SECRET_CONFIG_KEY, None):
        return key
    logger.warning(
        "%s isn't set, so surrogates are made with a key that is no secret.",
        SECRET_CONFIG_KEY,
    )
    return "for trials only"


def resolve_collisions(entities: DataFrame, key: str, scratch: Scratch) -> DataFrame:
    """Given distinct ``kind`` and ``entity`` pairs, return a new ``surrogate`` for each whose first one is rejected.

    When entities share a candidate, the smallest keeps it. Given names are permuted, so they never collide.
    """
    kind, entity = F.col("kind"), F.col("entity")
    # Reserved values have a null entity, so they sort ahead of any candidate with the same value.
    is_first = (
        F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("entity"))
        == 1
    )
    is_accepted = (kind == "given_name") | is_first & ~F.col("surrogate").isin(
        list(build_given_name_mapping(key))
    )

    reserved = entities.select("kind", entity.alias("surrogate"))
    pending = entities
    accepted = []
    for attempt in itertools.count():
        candidates = pending.withColumn(
            "surrogate", generate_candidate(kind, entity, key, attempt)
        )
        candidates = (
            candidates.unionByName(reserved, allowMissingColumns=True)
            .withColumn("won", is_accepted)
            .filter(entity.isNotNull())
        )
        candidates, metrics = scratch.save_and_measure(
            candidates, lost=F.count_if(~F.col("won"))
        )
        accepted.append(candidates.filter("won").drop("won"))
        if not metrics["lost"]:
            return reduce(DataFrame.union, accepted[1:], accepted[0].limit(0))
        reserved = reserved.union(accepted[-1].drop("entity"))
        pending = candidates.filter("NOT won").select("kind", "entity")


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """Replace every mention in the full text of the documents (``doc_id``, ``text``) with a surrogate.

    Mentions are email and IPv4 addresses, phone, card and social security numbers, and personal names. A surrogate
    preserves the kind, format and script of its mention, and the gender of a name. The result is deterministic for a
    given ``key`` and corpus. Surrogates only get longer when a format's values are nearly exhausted.

    Texts without mentions, including null and empty ones, are unchanged, as are all other columns regardless of name.
    Each input row produces one output row, including duplicates and rows with a null id.
    """
    replaced = _replace_mentions(documents, key)
    return replaced.select(
        F.col("document").withField("text", F.col("text")).alias("document")
    ).select("document.*")


def _replace_mentions(documents: DataFrame, key: str) -> DataFrame:
    """Return each ``document`` as a struct, with its new ``text`` and its mention count, ``n_replaced``."""

    def build_replacement(match: Column, index: Column) -> Column:
        surrogate = F.coalesce(
            F.col("redrawn")[index],
            generate_candidate(match.kind, match.entity, key, attempt=0),
        )
        return match_mention_format(match.mention, match.kind, surrogate)

    text = F.col("document.text")
    df = documents.select(_row_key(), F.struct("*").alias("document")).join(
        _get_collision_overrides(documents, key), "row", "left"
    )
    df = df.select(
        "document",
        F.explode(
            F.array(F.transform(_extract_mentions(text), build_replacement))
        ).alias("surrogates"),
    )
    segments = F.zip_with(
        F.split(text, mention_pattern(text)),
        "surrogates",
        lambda prefix, replacement: F.concat_ws("", prefix, replacement),
    )
    n_replaced = F.zeroifnull(F.array_size("surrogates"))
    new_text = F.when(n_replaced > 0, F.array_join(segments, "")).otherwise(text)
    return df.select("document", new_text.alias("text"), n_replaced.alias("n_replaced"))


def _row_key() -> Column:
    """Build the join key. The id avoids skew from duplicate texts; the text hash distinguishes rows sharing an id."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row")


def _extract_mentions(text: Column) -> Column:
    """Extract each ``mention`` from the text, in order, with its ``kind`` and ``entity``."""
    matches = F.regexp_extract_all(text, mention_pattern(text), 0)
    classified = F.transform(
        matches,
        lambda mention: F.struct(
            mention.alias("mention"), classify_mention(mention).alias("kind")
        ),
    )
    return F.transform(
        classified,
        lambda match: match.withField(
            "entity", normalize_mention(match.mention, match.kind)
        ),
    )


def _get_collision_overrides(documents: DataFrame, key: str) -> DataFrame:
    """Return ``redrawn``, a map from mention index to regenerated surrogate, for each ``row`` with collisions.

    The scratch tables contain real personal data and are deleted before returning.
    """
    with Scratch(documents.sparkSession) as scratch:
        mentions = documents.select(_row_key(), "text").select(
            "row", F.posexplode(_extract_mentions(F.col("text")))
        )
        mentions = scratch.save(
            mentions.selectExpr("row", "pos AS place", "col.kind", "col.entity")
        )
        resolved = resolve_collisions(
            scratch.save(mentions.select("kind", "entity").distinct()), key, scratch
        )
        override_map = F.map_from_entries(
            F.collect_set(F.struct("place", "surrogate"))
        ).alias("redrawn")
        return materialize(
            mentions.join(resolved, ["kind", "entity"]).groupBy("row").agg(override_map)
        )


def run_surrogate_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and the number of mentions replaced."""
    replaced = _replace_mentions(
        read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text"),
        get_secret_key(spark),
    )
    return replaced.select("document.doc_id", "text", "n_replaced")
