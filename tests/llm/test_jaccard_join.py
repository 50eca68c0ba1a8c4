"""Test Jaccard join signatures, similar pairs and connected components against brute-force references."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from airledger.crosscheck import render_duckdb_sql
from airledger.llm import jaccard_join
from airledger.llm.combination_prefixes import signatures
from airledger.llm.jaccard_join import (
    JaccardJoinConfig,
    remove_near_duplicates,
    run_jaccard_classes,
    find_similar_pairs,
    find_similarity_components,
)
from tests.comparing import assert_matches_sql, get_test_data_dir
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    reference_components,
    random_text,
    make_df,
    with_conflicting_columns,
    words,
)

# Low enough for a small corpus to exercise token combinations, multiple blocks and sliced signatures.
SMALL_LIMITS = {"class_limits": (1, 3), "block_bytes": 4_000, "slice_nodes": 8}


def shingle_set(text, width):
    tokens = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def make_near_duplicate_chains(seed):
    """Generate clusters of texts in which each variant is a small edit of an earlier text."""
    rng, texts = Random(seed), []
    for size in (2, 3, 5, 9, 17, 33, 34, 66, 130, 260):
        cluster = [words(rng, size)]
        for _ in range(25):
            variant, position = list(rng.choice(cluster)), rng.choice(
                [0, size - 1, rng.randrange(size)]
            )
            variant[position : position + rng.randint(0, 2)] = words(
                rng, rng.randint(0, 2)
            )
            cluster.append(variant)
        texts += [rng.choice([" ", "\n", " \t"]).join(variant) for variant in cluster]
    return rng.sample(texts, len(texts))


def true_links(texts, config):
    sets = [shingle_set(text, config.shingle_words) for text in texts]
    pairs = combinations(
        [doc_id for doc_id, shingles in enumerate(sets) if shingles], 2
    )
    similarities = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return sets, {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= config.ratio
    }


@pytest.mark.parametrize(
    "threshold", [Fraction(3, 10), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
def test_sets_at_threshold_share_signature_with_sufficient_overlap_bound(threshold):
    rng = np.random.default_rng(threshold.denominator)
    for _ in range(1500):
        overlap = int(rng.integers(1, 140))
        tokens = rng.integers(0, 2**64, int(overlap / threshold), dtype=np.uint64)
        levels = rng.choice(rng.choice([1, 4, 7, 9, 12, 20], 3), len(tokens))
        # Worst case: the tokens that differ are the rarest.
        levels = np.sort(levels)[::-1] if rng.random() < 0.5 else levels
        side = np.where(
            np.arange(len(tokens)) < overlap, 2, rng.random(len(tokens)) < rng.random()
        )
        order = np.argsort(tokens)
        set_indices = order[side[order] != 0], order[side[order] != 1]
        left, right = (
            signatures(tokens[indices], levels[indices], threshold)
            for indices in set_indices
        )
        assert any(
            min(left[key], right[key]) >= overlap for key in left.keys() & right.keys()
        )


def test_frequent_tokens_are_only_indexed_in_combination():
    tokens = np.sort(np.random.default_rng(1).integers(0, 2**63, 200, dtype=np.uint64))
    rare, frequent, unique = (
        signatures(tokens, np.full(200, level), Fraction(9, 10)) for level in (2, 15, 0)
    )
    assert set(rare) == set(tokens[:21].tolist())
    assert frequent and not set(frequent) & set(tokens.tolist()) and not unique


@pytest.mark.parametrize(
    "join", [JaccardJoinConfig(3, 0.9, **SMALL_LIMITS), JaccardJoinConfig(5, 0.8)]
)
def test_components_match_brute_force(spark, join):
    long_doc = words(Random(1), 60_000)
    texts = [
        *make_near_duplicate_chains(join.shingle_words),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(long_doc),
        " ".join(long_doc[900:]),
    ]
    sets, edges = true_links(texts, join)
    rows = collect_sorted_by_id(
        find_similarity_components(documents(spark, texts), join)
    )
    assert [row["n_shingles"] for row in rows] == list(map(len, sets))
    assert [row["component_id"] for row in rows] == reference_components(
        len(texts), edges
    )


def test_similar_pairs_match_brute_force(spark):
    config = JaccardJoinConfig(2, 0.7, **SMALL_LIMITS)
    texts = [*make_near_duplicate_chains(7), *EDGE_CASE_TEXTS]
    sets, edges = true_links(texts, config)
    first_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    pairs_df, members_df = find_similar_pairs(documents(spark, texts), config)
    expected = [
        (*pair, float(similarity))
        for pair, similarity in edges.items()
        if all(first_ids[doc_id] == doc_id for doc_id in pair)
    ]
    assert sorted(map(tuple, pairs_df.collect())) == expected
    assert [row["first_id"] for row in collect_sorted_by_id(members_df)] == first_ids


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_verify = jaccard_join._verified

    def verify_spy(candidates_df, *args):
        candidate_counts.append(
            candidates_df.select("node", "other_node").distinct().count()
        )
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    tokens = words(Random(2), 300)
    texts = [
        " ".join([*tokens[: i % 300], f"own{i}", *tokens[i % 300 + 1 :]])
        for i in range(1500)
    ]
    assert {
        row.component_id
        for row in find_similarity_components(documents(spark, texts)).collect()
    } == {0}
    assert sum(candidate_counts) < 20 * len(texts)


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = random_text(Random(3), 100)
    other_text = random_text(Random(4), 100)
    rows = [
        (None, text),
        (1, other_text),
        (1, other_text),
        (2, f"{text} more"),
        (3, text.replace("k", "K")),
    ]
    rows += [(4, None), (5, ""), (6, "")]
    corpus_df = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows),
        "component_id block size node",
    )
    deduplicated_df = remove_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert [row["doc_id"] for row in collect_sorted_by_id(deduplicated_df)] == [
        None,
        1,
        2,
        4,
        5,
        6,
    ]


def test_deduplication_drops_duplicate_rows_and_keeps_distinct_texts_with_same_id(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    first, second, third, fourth = (random_text(Random(seed), 50) for seed in range(4))
    expected = [(None, first), (1, second), (2, third), (2, fourth), (3, None)]
    corpus_df = make_df(
        spark, "doc_id bigint, text string", [*expected, (4, second)] * 3
    )
    deduplicated_df = remove_near_duplicates(
        with_conflicting_columns(corpus_df, "id rows stays").withColumn(
            "tags", F.expr("map('a', 1)")
        )
    )
    assert deduplicated_df.columns == ["doc_id", "text", "id", "rows", "stays", "tags"]
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter(expected)


def test_empty_input_returns_no_components(spark):
    assert find_similarity_components(documents(spark, [])).count() == 0


def test_components_match_reference_sql_on_sample_corpus(spark):
    data_dir = get_test_data_dir("sf0.01")
    assert_matches_sql(
        run_jaccard_classes(spark, data_dir),
        render_duckdb_sql("jaccard_classes"),
        data_dir,
    )
