"""Test the suffix automaton against brute force, and license detection on synthetic files."""

import re
from random import Random

import pyarrow as pa
import pytest

from airledger.llm.license_texts import LICENSE_NAMES, TEMPLATES
from airledger.llm.licenses import LicenseMatcher, run_license_scan, scan_licenses
from airledger.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    collect_sorted_by_id,
    documents,
    random_text,
    with_conflicting_columns,
    write_corpus,
)

MATCHER = LicenseMatcher()
MIT = TEMPLATES["mit"][1].split()


def spans(text):
    ((_, _, matches),) = MATCHER.scan(pa.array([text]))
    return [
        (label, start, round(coverage, 2))
        for label, start, _, _, _, coverage in matches
    ]


@pytest.mark.parametrize("seed", range(20))
def test_matching_statistics_and_end_positions_match_brute_force(seed):
    rng = Random(seed)
    sequences = [rng.choices(range(3), k=rng.randint(1, 12)) for _ in range(4)]
    automaton = SuffixAutomaton(sequences)
    tokens = rng.choices(range(4), k=60)

    def find_end_positions(pattern):
        ends = (
            (seq_id, end)
            for seq_id, sequence in enumerate(sequences)
            for end in range(len(pattern), len(sequence) + 1)
        )
        return [
            (seq_id, end)
            for seq_id, end in ends
            if sequences[seq_id][end - len(pattern) : end] == pattern
        ]

    for end, (state, length) in enumerate(automaton.matching_statistics(tokens), 1):
        assert length == max(
            size
            for size in range(end + 1)
            if find_end_positions(tokens[end - size : end])
        )
        assert not length or sorted(automaton.ends[state]) == find_end_positions(
            tokens[end - length : end]
        )


@pytest.mark.parametrize(
    "label, text",
    [(label, text) for label, texts in TEMPLATES.items() for text in texts],
)
def test_distinguishes_each_template_from_similar_licenses(label, text):
    assert spans(f"kato kilv /* {text.upper()} */ stør") == [(label, 2, 1.0)]


def test_edited_license_matches_with_lower_coverage():
    edited = [*MIT[:15], "kato", "kilv", *MIT[18:40], "stør", *MIT[40:]]
    assert spans(" ".join(edited)) == [("mit", 0, 0.97)]


def test_scattered_or_reordered_fragments_do_not_match():
    thirds = MIT[60:], MIT[30:60], MIT[:30]
    assert spans(" kato ".join(" ".join(third) for third in thirds)) == []
    assert (
        spans(f" {'kato ' * 30}".join(" ".join(third) for third in reversed(thirds)))
        == []
    )


def test_detects_multiple_licenses_in_long_text():
    filler = random_text(Random(1), 100_000)
    matches = spans(" ".join([*MIT, *MIT, filler, TEMPLATES["isc"][0]]))
    assert [label for label, _, _ in matches] == ["mit", "mit", "isc"]


def test_supports_custom_single_word_license_names():
    matcher = LicenseMatcher({"WTFPL": "wtfpl"}, {})
    assert matcher.scan(pa.array(["a wtfpl b", "wtfpl"])) == [
        (3, [("wtfpl", 1)], []),
        (1, [("wtfpl", 0)], []),
    ]


def test_detects_license_names_as_consecutive_tokens(spark, tmp_path):
    rng = Random(2)
    vocabulary = (
        "MIT mit license License. apache general public GNU the under é -".split()
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "mit",
        "license",
        *(" ".join(rng.choices(vocabulary, k=40)) for _ in range(300)),
    ]
    rows = collect_sorted_by_id(
        run_license_scan(
            spark, write_corpus(tmp_path, documents=make_document_rows(texts))
        )
    )
    for row, text in zip(rows, texts, strict=True):
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
        expected = {
            start: label
            for name, label in LICENSE_NAMES.items()
            for start in range(len(words))
            if words[start : start + len(name.split())] == name.lower().split()
        }
        assert (row["n_words"], row["n_base"]) == (len(words), len(expected))
        assert (row["first_word"], row["last_word"]) == (
            min(expected, default=None),
            max(expected, default=None),
        )
        assert row["base_labels"] == ",".join(sorted(set(expected.values())))
        assert (
            set(expected.values()) <= set(row["labels"].split(","))
            and 0 <= row["score"] <= 1
        )


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    corpus_df = with_conflicting_columns(
        documents(spark, ["All rights reserved."]), "n_words license_spans label"
    )
    first, second = collect_sorted_by_id(scan_licenses(corpus_df.union(corpus_df)))
    assert first == second and (first["n_words"], first["label"]) == (3, "mine")
    assert [span["label"] for span in first["license_spans"]] == ["all-rights-reserved"]
    assert scan_licenses(documents(spark, [])).count() == 0
