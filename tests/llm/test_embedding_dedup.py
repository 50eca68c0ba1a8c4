"""Test graph-based embedding deduplication against brute-force search."""

import numpy as np
import pyarrow as pa
import pytest

from airledger.llm import embedding_dedup, pruned_graph
from airledger.llm.clustering import OverlappingClusters
from airledger.llm.embedding_dedup import (
    GraphSearch,
    link_embeddings,
    run_embedding_dedup,
)
from airledger.llm.shard_tasks import core_members, count_exactly
from tests.llm.corpora import (
    collect_sorted_by_id,
    reference_components,
    make_df,
    with_conflicting_columns,
    write_corpus,
)


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def perturb_vectors(rng, centres, noise):
    return unit(centres + noise * unit(rng.normal(size=centres.shape)))


def corpus(seed, loners=800):
    """Generate isolated vectors, pairs around the threshold, a loose and a dense cluster, and exact duplicates."""
    rng = np.random.default_rng(seed)
    base = unit(rng.normal(size=(loners, 48)))
    clusters = [
        perturb_vectors(rng, np.tile(base[-size], (size, 1)), noise)
        for size, noise in ((60, 0.33), (300, 0.05))
    ]
    vectors = np.vstack(
        [base, perturb_vectors(rng, base[:150], 0.47), *clusters, base[140:160]]
    )
    return rng.permutation(
        vectors * rng.uniform(0.5, 2, (len(vectors), 1)).round()
    ).astype(np.float32)


def true_links(vectors):
    normalized = unit(vectors.astype(float))
    return (normalized @ normalized.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)


def table(spark, vectors):
    return make_df(
        spark,
        "vec_id bigint, embedding array<float>",
        list(enumerate(vectors.tolist())),
    )


def assert_high_recall_no_false_positives(rows, vectors):
    adjacency = true_links(vectors)
    expected = adjacency.sum(1)
    actual = np.array([row["n_links"] for row in rows])
    assert (actual <= expected).all()
    assert (
        actual.sum() >= 0.97 * expected.sum() and np.mean(actual[expected == 1]) >= 0.9
    )

    true_components = np.array(
        reference_components(len(vectors), np.argwhere(adjacency).tolist())
    )
    components = np.array([row["component_id"] for row in rows])
    assert (true_components[components] == true_components).all() and np.mean(
        components == true_components
    ) >= 0.98
    assert [row["kept"] for row in rows] == (
        components == np.arange(len(rows))
    ).tolist()
    assert ((np.bincount(components)[components] > 1) == (actual > 0)).all()


def test_graph_is_sparse_and_search_from_medoids_finds_neighbours():
    rng = np.random.default_rng(1)
    points = unit(rng.normal(size=(1500, 32))).astype(np.float32)
    graph = pruned_graph.build_pruned_graph(points, degree=16, beam=16)
    queries = perturb_vectors(rng, points, 0.3).astype(np.float32)
    matches = pruned_graph.range_search(
        points,
        graph,
        queries,
        np.full((1500, 1), pruned_graph.NO_NEIGHBOUR),
        0.9,
        beam=16,
    )
    assert graph.shape == (1500, 16) and not (graph == np.arange(1500)[:, None]).any()
    assert matches.diagonal().mean() > 0.9 and matches.sum() == matches.diagonal().sum()


def test_large_cluster_count_uses_multiple_codebooks_and_colocates_neighbours():
    rng = np.random.default_rng(2)
    points = unit(rng.normal(size=(6000, 16))).astype(np.float32)
    clusters = OverlappingClusters(points, 2000, 0.9)
    (labels, _), (perturbed_labels, _) = (
        clusters.nearest(batch, 3)
        for batch in (points, perturb_vectors(rng, points, 0.2))
    )
    assert len(clusters.codebooks) == 2 and len(set(labels)) > 1500
    assert (labels.reshape(-1, 3, 1) == perturbed_labels.reshape(-1, 1, 3)).any(
        (1, 2)
    ).mean() > 0.9


def test_dedup_against_brute_force(spark, tmp_path):
    vectors = corpus(3, loners=2500)
    rows = [
        (vec_id, vector, vec_id % 3) for vec_id, vector in enumerate(vectors.tolist())
    ]
    data_dir = write_corpus(tmp_path, embeddings=rows)
    assert_high_recall_no_false_positives(
        collect_sorted_by_id(run_embedding_dedup(spark, data_dir), "vec_id"), vectors
    )


def test_splitting_shards_preserves_recall(spark):
    vectors = corpus(4)
    rows = collect_sorted_by_id(
        link_embeddings(
            table(spark, vectors), GraphSearch(shard_rows=50, audit_rows=450)
        ),
        "vec_id",
    )
    assert_high_recall_no_false_positives(rows, vectors)


def test_near_duplicate_cluster_avoids_pairwise_search(spark, monkeypatch):
    row_counts = []
    in_tiles = embedding_dedup.in_tiles
    monkeypatch.setattr(
        embedding_dedup,
        "in_tiles",
        lambda df: row_counts.append(in_tiles(df).count()) or in_tiles(df),
    )
    rng = np.random.default_rng(7)
    base = unit(rng.normal(size=(600, 48)))
    cluster, border = (
        perturb_vectors(rng, np.tile(base[0], (size, 1)), noise)
        for size, noise in ((4000, 0.15), (30, 0.45))
    )
    vectors = np.vstack([cluster, cluster[:50], border, base]).astype(np.float32)
    rows = collect_sorted_by_id(
        link_embeddings(table(spark, vectors), GraphSearch(shard_rows=50)), "vec_id"
    )

    expected = true_links(vectors).sum(1)
    actual = np.array([row["n_links"] for row in rows])
    assert (actual <= expected).all() and actual[:4050].min() >= 4050
    assert actual[4050:4080].sum() >= 0.97 * expected[4050:4080].sum() > 0
    assert {row["component_id"] for row in rows if row["n_links"]} == {0}
    # An all-pairs search across its 40 chunks would produce 160,000 rows for the cluster alone.
    assert sum(row_counts) < 10 * len(vectors)


def test_core_radius_is_half_the_threshold_angle():
    angles = np.arccos(0.9) / 2 * np.array([0, 0.9999, -0.9999, 1, -1.0001])
    vectors = [
        *(1e300 * np.stack([np.cos(angles), np.sin(angles)], axis=1)).tolist(),
        [2.0, 0.0, 0.0],
    ]
    centres = [[3.0] + [0.0] * (len(vector) - 1) for vector in vectors]
    constant_columns = {
        name: [1] * len(vectors) for name in ("shard", "length", "copies")
    }
    batch = pa.record_batch(
        {
            "node": range(len(vectors)),
            "vector": vectors,
            "centre": centres,
            **constant_columns,
        }
    )
    assert pa.Table.from_batches(core_members([batch], 0.9))["node"].to_pylist() == [
        0,
        1,
        2,
        5,
    ]


def test_audit_counts_all_true_links_across_batches():
    vectors = corpus(6)
    copies = np.arange(len(vectors)) % 3 + 1
    nodes = pa.table(
        {"node": np.arange(len(vectors)), "copies": copies, "vector": list(vectors)}
    )
    (actual,) = count_exactly(
        nodes.to_batches(max_chunksize=500), nodes.slice(0, 200), 0.9
    )
    expected = (true_links(vectors) @ copies)[:200]
    assert actual.to_pydict() == {
        "node": np.flatnonzero(expected).tolist(),
        "true_links": expected[expected > 0].tolist(),
    }


def test_low_audited_recall_widens_search(spark, monkeypatch):
    recalls, recall_fn = [], embedding_dedup._recall
    monkeypatch.setattr(
        embedding_dedup,
        "_recall",
        lambda *dfs: recalls.append(recall_fn(*dfs)) or recalls[-1],
    )
    vectors = corpus(5)
    config = GraphSearch(
        shard_rows=60,
        overlap=1,
        degree=4,
        beam=4,
        audit_rows=len(vectors),
        min_recall=0.95,
    )
    rows = collect_sorted_by_id(
        link_embeddings(table(spark, vectors), config), "vec_id"
    )
    assert recalls[0] < 0.95 <= recalls[-1] == rows[0]["audited_recall"]
    assert sum(row["n_links"] for row in rows) >= 0.95 * true_links(vectors).sum()


def test_audit_samples_every_hundredth_id_across_blocks(spark, monkeypatch):
    audits, recall_fn = [], embedding_dedup._recall
    monkeypatch.setattr(
        embedding_dedup,
        "_recall",
        lambda *dfs: audits.append(dfs[0].collect()) or recall_fn(*dfs),
    )
    rng = np.random.default_rng(8)
    vectors = unit(rng.normal(size=(1000, 48)))
    vectors[1::100] = perturb_vectors(rng, vectors[::100], 0.3)
    # A sampled row is audited even if it has a duplicate with a smaller ID.
    vectors[50] = vectors[900]
    link_embeddings(
        table(spark, vectors), GraphSearch(audit_rows=0, audit_block_rows=4)
    )
    assert [row.true_links for row in audits[0]] == [1] * 10


def test_partial_audit_without_links_reports_null_recall(spark):
    vectors = unit(np.random.default_rng(9).normal(size=(300, 48)))
    rows = link_embeddings(table(spark, vectors), GraphSearch(audit_rows=10)).collect()
    assert {row.audited_recall for row in rows} == {None}


def test_core_does_not_mask_low_recall_of_non_core_nodes(spark):
    ground_truth = [*((node, 97) for node in range(98)), (98, 1), (99, 1)]
    counts = [*((node, 97, True) for node in range(98)), (98, 1, False)]
    ground_truth = make_df(spark, "node bigint, true_links bigint", ground_truth)
    assert (
        embedding_dedup._recall(
            ground_truth,
            make_df(spark, "node bigint, n_links bigint, in_core boolean", counts),
        )
        == 0.5
    )


@pytest.mark.parametrize("n_nodes", [1_000_000, 10_000_000])
def test_large_table_sharding_colocates_near_threshold_pairs(n_nodes):
    rng = np.random.default_rng(10)
    sample, holdout, points = (
        unit(rng.normal(size=(size, 64))).astype(np.float32)
        for size in (20_000, 2000, 1000)
    )
    clusters, config = embedding_dedup._fit_shards(
        sample, holdout, n_nodes, GraphSearch()
    )
    assignments = (
        clusters.nearest(batch, config.overlap)
        for batch in (points, perturb_vectors(rng, points, 0.47))
    )
    pairs = zip(
        *(np.split(shards, counts.cumsum()[:-1]) for shards, counts in assignments)
    )
    assert (
        np.mean(
            [
                np.isin(left_shards, right_shards).any()
                for left_shards, right_shards in pairs
            ]
        )
        >= 0.93
    )


def test_edge_case_vectors_and_ids(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [np.nan, 1.0], [np.inf, 1.0]]
    valid = [
        [1.0, 0.0],
        [1e300, -0.0],
        [1e-300, 0.0],
        [1.0, 0.4843],
        [1.0, -0.4844],
        [1.0, 0.0, 0.0],
        [2.0, 0.1, 0.0],
    ]
    embeddings = [
        (None, [0.0, 1.0]),
        *enumerate([*valid, *invalid, *invalid]),
        (50, [0.0, 2.0]),
        (50, [0.0, 2.0]),
    ]
    embeddings = with_conflicting_columns(
        make_df(spark, "vec_id bigint, embedding array<double>", embeddings),
        "vector node n_links kept",
    )
    actual = [
        tuple(row.values())[:4]
        for row in collect_sorted_by_id(link_embeddings(embeddings), "vec_id")
    ]
    assert actual == [
        (None, 2, 50, False),
        *[(vec_id, 3, 0, vec_id == 0) for vec_id in range(4)],
        (4, 0, 4, True),
        (5, 1, 5, True),
        (6, 1, 5, False),
        *[(vec_id, 0, vec_id, True) for vec_id in range(7, 19)],
        *[(50, 2, 50, True)] * 2,
    ]


@pytest.mark.parametrize("rows", [[], [(3, [1.0], None)]])
def test_empty_or_single_row_input(spark, tmp_path, rows):
    actual = run_embedding_dedup(
        spark, write_corpus(tmp_path, embeddings=rows)
    ).collect()
    assert list(map(tuple, actual)) == [(3, 0, 3, True, 1.0)] * len(rows)
