"""Test vectorised tokenisation and shingling against a pure Python reference."""

import re
import string

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airledger.llm.arrays import bounded_slices, counts_to_offsets
from airledger.llm.batches import add_computed_columns, sanitize_text
from airledger.llm.words import (
    NON_BLANK,
    split_ascii_words,
    natural_words,
    build_shingle_sets,
)
from tests.llm.corpora import (
    collect_sorted_by_id,
    documents,
    physical_plan,
    make_df,
    with_conflicting_columns,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
TEXTS = st.lists(st.text("aAbÉé\x00\x1c  \n", max_size=40), min_size=1, max_size=6)


def decode_words(words):
    return [
        bytes(words.data[start : start + size]).decode()
        for start, size in zip(words.starts, words.lengths)
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS, st.integers(1, 4))
def test_shingle_set_sizes_and_overlaps_match_python_reference(texts, width):
    expected_tokens = [
        re.findall(r"[^ \t-\r]+", text.translate(ASCII_LOWERCASE_TABLE))
        for text in texts
    ]
    expected = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in expected_tokens
    ]
    words = split_ascii_words(pa.array(["skipped", *texts])[1:], NON_BLANK)
    shingles, counts = build_shingle_sets(words, width)
    actual = [set(part) for part in np.split(shingles, counts_to_offsets(counts)[1:-1])]

    assert decode_words(words) == sum(expected_tokens, [])
    assert counts.tolist() == list(map(len, expected))
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_long_word_hash_depends_on_every_byte_and_its_position():
    long_words = ["a" * i + "b" + "a" * (40 - i) for i in range(41)] + [
        "a" * 41,
        "a" * 41 + "\x00",
    ]
    assert len(set(split_ascii_words(pa.array(long_words), NON_BLANK).hashes())) == len(
        long_words
    )


def test_natural_words_ignores_case_and_punctuation_across_scripts():
    assert decode_words(natural_words(pa.array(["«ÉTÉ»—Привет, a1 x 漢字"]))) == [
        "été",
        "привет",
        "a1",
        "x",
        "漢",
        "字",
    ]


def test_slices_are_bounded_and_complete():
    assert list(bounded_slices(np.array([2, 2, 9, 0, 4]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_add_computed_columns_preserves_rows_and_columns_and_evaluates_udf_once(spark):
    corpus_df = with_conflicting_columns(
        documents(spark, ["abc", None, "abc", "x" * 20]), "Size other.name"
    )
    result_df = add_computed_columns(
        corpus_df,
        sanitize_text(),
        lambda texts: [(len(text),) for text in texts.to_pylist()],
        "size int",
        5,
    )
    assert result_df.columns == ["doc_id", "text", "other.name", "size"]
    assert [row["size"] for row in collect_sorted_by_id(result_df)] == [3, 0, 3, 20]
    plan = physical_plan(result_df.filter("size > 1"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_sanitize_text_replaces_invalid_utf8(spark):
    invalid_df = make_df(spark, "text binary", [(b"a\xffb",)]).select(
        F.col("text").cast("string")
    )
    assert invalid_df.select(sanitize_text()).first()[0] == "a�b"
