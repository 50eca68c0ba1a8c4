"""Test BPE encoding and decoding against the tokenizers library."""

import json
import os
import string
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from airledger.llm.bpe import (
    BytePairCodec,
    MergeTable,
    decode,
    encode,
    round_trip,
    run_bpe_round_trip,
)
from tests.comparing import get_test_data_dir
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_text,
    sha256,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"aaab.,'!1  \n\t\x1c\x85 　́﻿ΣİßÅ漢🙂\U0001e944Ɤ",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|",
]


def load_tokenizer_pair(file_name):
    return BytePairCodec.from_file(file_name), Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], file_name))
    )


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizers(request):
    return load_tokenizer_pair(request.param)


def assert_tokenizers_agree(tokenizers, texts):
    codec, reference = tokenizers
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = codec.encode(pa.array(texts))
    assert encoded.to_pylist() == expected
    assert codec.decode(encoded).to_pylist() == [
        reference.decode(ids, skip_special_tokens=False) for ids in expected
    ]


def test_random_edge_case_strings_match_reference(tokenizers):
    rng = Random(1)
    assert_tokenizers_agree(
        tokenizers,
        [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 14)))
            for _ in range(4000)
        ],
    )


def test_characters_pretokenized_without_library_match_reference(tokenizers):
    characters = map(chr, [*range(0x530), *range(0x2000, 0x2060)])
    assert_tokenizers_agree(
        tokenizers,
        [f"{char} a{char}b 1{char}2 .{char}{char}. e{char}́" for char in characters],
    )


def test_long_words_and_repeated_characters_match_reference(tokenizers):
    letters = "".join(Random(2).choices("etaoinshr", k=5000))
    assert_tokenizers_agree(
        tokenizers,
        [letters, "ab" * 3000, *("a" * count for count in range(40)), "!" * 100_001],
    )


def test_parallel_merges_in_long_words_match_reference(tokenizers):
    rng = Random(4)

    def make_runs(units):
        return "".join(
            rng.choice(units) * rng.choice([1, 1, 2, 3, 64, 333]) for _ in range(150)
        )

    texts = [
        make_runs(units)
        for units in (["a", "o", "z", "ha", "the", "漢"], [*"!.-=*"])
        for _ in range(8)
    ]
    assert_tokenizers_agree(
        tokenizers, [*texts, "".join(rng.choices(string.ascii_lowercase, k=50_000))]
    )


def test_batch_normalization_preserves_fragment_boundaries(tokenizers):
    assert_tokenizers_agree(
        tokenizers,
        ["e", "\u0301a", "a ", " ", "\n", "x\x00y \x00", "it", "'s", "漢", "plain"],
    )
    assert_tokenizers_agree(tokenizers, ["漢", "\x00"])


def test_blank_texts_match_reference(tokenizers):
    assert_tokenizers_agree(tokenizers, [""])
    assert_tokenizers_agree(tokenizers, [" ", ""])


def test_byte_level_round_trip_handles_edge_cases(spark):
    codec = BytePairCodec.from_file("byte_bpe_50k.json")
    texts = [*EDGE_CASE_TEXTS, "one", random_text(Random(3), 200_000)]
    input_df = with_conflicting_columns(
        documents(spark, texts), "token_ids decoded kept"
    )
    rows = collect_sorted_by_id(decode(encode(input_df, codec), codec))
    assert collect_sorted_by_id(round_trip(input_df, codec)) == rows
    assert [(row["decoded"], row["kept"]) for row in rows] == [
        (text or "", "mine") for text in texts
    ]
    assert encode(documents(spark, []), codec).count() == 0


def test_unknown_and_null_ids_are_skipped(tokenizers):
    codec, reference = tokenizers
    ids = pa.array([[64, -1, None, 10**6, 65], None, [], [160]], pa.list_(pa.int32()))
    assert codec.decode(ids).to_pylist() == [
        reference.decode([64, 65]),
        "",
        "",
        reference.decode([160]),
    ]


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="rank after"):
        MergeTable(np.array([[2, 0, 3], [0, 1, 2]]))
    spec = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(
            encoding="utf-8"
        )
    )
    spec["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="pre-tokeniser"):
        BytePairCodec(json.dumps(spec))


def test_document_digests_match_reference(spark):
    data_dir, (_, reference) = get_test_data_dir("sf0.001"), load_tokenizer_pair(
        "word_bpe_49k.json"
    )
    texts = (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    for row, text in zip(
        collect_sorted_by_id(run_bpe_round_trip(spark, data_dir)), texts, strict=True
    ):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        expected = (
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(reference.decode(ids, skip_special_tokens=False)),
        )
        assert (row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]) == expected
