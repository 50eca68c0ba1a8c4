"""Test SimHash, the Hamming index and leak detection against brute force. Benchmark items are synthetic."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from airledger.llm.decontamination import (
    LeakSearchConfig,
    decontaminate,
    find_leaks,
    run_decontamination,
)
from airledger.llm.simhash import HammingIndex, window_fingerprints
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    collect_sorted_by_id,
    documents,
    random_text,
    make_df,
    with_conflicting_columns,
    write_corpus,
)

BENCHMARK_ITEMS = [
    random_text(Random(size), size, "south") for size in (*range(5, 70), 150, 400, 900)
]


def benchmark(spark, texts):
    return make_df(spark, "item_id bigint, text string", list(enumerate(texts)))


def shingles(words):
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def best_similarity(text, item, item_freq):
    words = re.findall(r"\w+", text.lower())
    item_words = item.split()
    item_shingles = shingles(item_words)
    windows = (
        words[max(start, 0) : start + len(item_words)]
        for start in range(-len(item_words) + 1, len(words))
    )
    max_overlap = max(
        sum(1 / item_freq[shingle] for shingle in shingles(window) & item_shingles)
        for window in windows
    )
    return max_overlap / sum(1 / item_freq[shingle] for shingle in item_shingles)


def test_fingerprints_match_bitwise_majority():
    hashes = np.random.default_rng(1).integers(0, 2**64, 70_000, dtype=np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    starts_by_size = {
        size: np.arange(0, len(hashes) - size, 211) for size in (1, 13, 255)
    }
    n_windows = 0
    for size, starts, fingerprints in window_fingerprints(hashes, starts_by_size):
        expected = [
            np.packbits(bits[start : start + size].sum(0) > size / 2).view(np.uint64)[0]
            for start in starts
        ]
        assert fingerprints.tolist() == expected
        n_windows += len(starts)
    assert n_windows == sum(map(len, starts_by_size.values()))


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    entries = rng.integers(0, 2**64, 200, dtype=np.uint64)
    noise = np.packbits(rng.random((3000, 64)) < (radius + 0.5) / 64).view(np.uint64)
    probes = rng.choice(entries, 3000) ^ noise
    actual = {
        pair
        for batch in HammingIndex(entries, radius).near(probes)
        for pair in zip(*batch)
    }
    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(probes[:, None] ^ entries) <= radius))
    )


@pytest.mark.parametrize("block_words", [1_000_000, 1_500])
def test_detects_verbatim_copies_at_any_offset(spark, block_words):
    rng, texts, expected = Random(2), [], set()
    for item_id, item in enumerate(BENCHMARK_ITEMS):
        for offset in (
            0,
            rng.randint(1, 9),
            rng.randint(10, 70),
            40_000 * (item_id == 30),
        ):
            expected.add((len(texts), item_id, offset, offset + len(item.split()), 1.0))
            reformatted = item.upper().replace(" ", ",\n")
            texts.append(
                f"{random_text(rng, offset)} “{reformatted}” {random_text(rng, rng.choice([0, 30]))}"
            )
    corpus_df = documents(spark, [*texts, *EDGE_CASE_TEXTS, random_text(rng, 5000)])
    leaks_df = find_leaks(
        corpus_df,
        benchmark(spark, BENCHMARK_ITEMS),
        LeakSearchConfig(block_words=block_words),
    )
    assert set(map(tuple, leaks_df.collect())) == expected


def test_edited_copies_against_brute_force(spark):
    rng = Random(3)
    items = BENCHMARK_ITEMS[25:65]
    texts = []
    for item in items * 5:
        words = item.split()
        for i in rng.sample(range(len(words)), rng.choice([1, 1, 2, 6])):
            words[i : i + rng.randint(0, 1)] = ["kato"] * rng.randint(0, 1)
        texts.append(
            f"{random_text(rng, rng.randint(0, 20))} {' '.join(words)} {random_text(rng, 10)}"
        )
    item_freq = Counter(shingle for item in items for shingle in shingles(item.split()))
    exact_scores = [
        best_similarity(text, item, item_freq) for text, item in zip(texts, items * 5)
    ]
    leaks = find_leaks(documents(spark, texts), benchmark(spark, items)).collect()

    assert all(leak.item_id == leak.doc_id % len(items) for leak in leaks)
    assert all(
        0.8 <= leak.similarity <= exact_scores[leak.doc_id] + 1e-9 for leak in leaks
    )
    assert len(leaks) >= 0.95 * sum(score >= 0.8 for score in exact_scores) > 50


def test_single_word_substitutions_in_short_items_match_brute_force(spark):
    rng, texts = Random(6), []
    items = [random_text(rng, size, "south") for size in (*range(15, 30), *[29] * 10)]
    for item_id, words in enumerate(map(str.split, items)):
        for i in range(len(words)):
            # These edits are synthetic.
            edited = " ".join([*words[:i], "kato", *words[i + 1 :]])
            texts.append(
                (
                    item_id,
                    f"{random_text(rng, rng.randint(0, 20))} {edited} {random_text(rng, 10)}",
                )
            )
    item_freq = Counter(shingle for item in items for shingle in shingles(item.split()))
    exact_scores = {
        (doc_id, i): best_similarity(text, items[i], item_freq)
        for doc_id, (i, text) in enumerate(texts)
    }
    leaks = find_leaks(
        documents(spark, [text for _, text in texts]), benchmark(spark, items)
    ).collect()
    actual = {(leak.doc_id, leak.item_id): leak.similarity for leak in leaks}
    assert actual == pytest.approx(
        {pair: score for pair, score in exact_scores.items() if score >= 0.8}
    )


def test_shared_instructions_are_downweighted(spark):
    instructions = random_text(Random(4), 80, "east")
    questions = BENCHMARK_ITEMS[5:15]
    benchmark_df = benchmark(
        spark, [f"{instructions} {question}" for question in questions]
    )
    corpus_df = documents(
        spark,
        [
            f"{instructions} {random_text(Random(5), 20)}",
            f"{instructions} {questions[3]}",
        ],
    )
    assert [
        (leak.doc_id, leak.item_id)
        for leak in find_leaks(corpus_df, benchmark_df).collect()
    ] == [(1, 3)]


def test_items_shorter_than_a_shingle_require_full_match(spark):
    benchmark_df = benchmark(
        spark, ["zebra", "red fox", "an old owl", "one two three four"]
    )
    matching_texts = [
        "A ZEBRA, a zebra",
        "red-fox and an old owl",
        "zero one two three four five",
    ]
    corpus_df = documents(
        spark,
        [
            *matching_texts,
            "fox red",
            "fox",
            "one two three",
            "an old grey owl",
            "zebras",
        ],
    )
    assert sorted(map(tuple, find_leaks(corpus_df, benchmark_df).collect())) == [
        (0, 0, 1, 2, 1.0),
        (1, 1, 0, 2, 1.0),
        (1, 2, 3, 6, 1.0),
        (2, 3, 1, 5, 1.0),
    ]


def test_edge_case_items_and_documents(spark, tmp_path):
    items = [
        (7, BENCHMARK_ITEMS[9]),
        (3, BENCHMARK_ITEMS[9].upper()),
        (None, BENCHMARK_ITEMS[20]),
        *enumerate(EDGE_CASE_TEXTS[:8], 10),
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=make_document_rows(
            [BENCHMARK_ITEMS[9], BENCHMARK_ITEMS[20], *EDGE_CASE_TEXTS]
        ),
        benchmark=items,
    )
    rows = [
        tuple(row.values())[1:]
        for row in collect_sorted_by_id(run_decontamination(spark, data_dir))
    ]
    edge_case_rows = [
        (True, 1, 1.0, 10 + i) if i in (4, 5, 6) else (False, 0, 0.0, None)
        for i in range(len(EDGE_CASE_TEXTS))
    ]
    assert rows == [(True, 1, 1.0, 3), (True, 1, 1.0, None), *edge_case_rows]


def test_decontaminate_filters_per_row_and_preserves_columns(spark):
    rows = [
        (1, BENCHMARK_ITEMS[9]),
        (1, "clean"),
        (1, "clean"),
        (None, BENCHMARK_ITEMS[40]),
        (None, None),
    ]
    corpus_df = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows), "leaks document item_id"
    )
    clean_df = decontaminate(
        corpus_df,
        with_conflicting_columns(benchmark(spark, BENCHMARK_ITEMS), "words row"),
        LeakSearchConfig(block_words=2_000),
    )
    assert clean_df.columns == corpus_df.columns
    assert [(row["text"], row["leaks"]) for row in collect_sorted_by_id(clean_df)] == [
        (None, "mine"),
        *[("clean", "mine")] * 2,
    ]


def test_empty_tables(spark):
    assert (
        decontaminate(
            documents(spark, BENCHMARK_ITEMS[:2]), benchmark(spark, [])
        ).count()
        == 2
    )
    assert (
        find_leaks(documents(spark, []), benchmark(spark, BENCHMARK_ITEMS[:2])).count()
        == 0
    )
