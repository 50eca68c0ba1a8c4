"""Test the effect of each pipeline stage. The toxic term, email address and benchmark item are synthetic."""

from random import Random

import pyarrow as pa
import pytest

import corpus_pipeline
from airledger.llm.bpe import BytePairCodec
from airledger.llm.tables import read_corpus_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    collect_sorted_by_id,
    random_text,
    with_conflicting_columns,
    write_corpus,
)

ADDRESS = "kato@mail.example.org"
ITEM = random_text(Random(0), 30, "south")
TOXIC_IDS = set(range(0, 160, 4))
COPY, NEAR_COPY, CLEANED_COPY, LEAK, PRIVATE = range(160, 165)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rng = Random(1)
    texts = [
        f"{random_text(rng, 80)}{' gnarf' * (doc_id in TOXIC_IDS)}"
        for doc_id in range(160)
    ]
    texts += [
        texts[1],
        f"{texts[2]} more",
        texts[4].removesuffix(" gnarf"),
        f"{random_text(rng, 40)} {ITEM}",
    ]
    texts += [f"Write to {ADDRESS}", *EDGE_CASE_TEXTS, random_text(rng, 60_000)]
    rows = [
        *make_document_rows(texts),
        (None, "no id", None, None, None),
        (900, "twice", None, None, 5),
    ]
    labels = [(doc_id, None, int(doc_id in TOXIC_IDS)) for doc_id in range(120)]
    tables = {
        "documents": [*rows, rows[-1]],
        "labels": labels,
        "benchmark": [(1, ITEM), (None, None)],
    }
    return write_corpus(tmp_path_factory.mktemp("corpus"), **tables)


def test_each_stage_makes_only_expected_changes(spark, folder, tmp_path):
    docs_df = with_conflicting_columns(
        read_corpus_table(spark, folder, "documents"),
        "score document leaks component_id token_ids",
    )
    columns = docs_df.columns
    snapshots = [{row["doc_id"]: row for row in collect_sorted_by_id(docs_df)}]
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, folder).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        snapshots.append({row["doc_id"]: row for row in collect_sorted_by_id(docs_df)})

    dropped_ids = [
        before.keys() - after.keys() for before, after in zip(snapshots, snapshots[1:])
    ]
    assert dropped_ids == [TOXIC_IDS, {COPY, NEAR_COPY}, {LEAK}, set(), set()]
    raw, *_, cleaned, encoded = snapshots
    assert [
        doc_id for doc_id, row in cleaned.items() if row["text"] != raw[doc_id]["text"]
    ] == [PRIVATE]
    assert ADDRESS not in cleaned[PRIVATE]["text"] and cleaned[PRIVATE][
        "n_chars"
    ] == len(cleaned[PRIVATE]["text"])

    expected = (
        BytePairCodec.from_file()
        .encode(pa.array([row["text"] or "" for row in cleaned.values()]))
        .to_pylist()
    )
    assert [(row["token_ids"], row["n_tokens"]) for row in encoded.values()] == [
        (ids, len(ids)) for ids in expected
    ]
    assert docs_df.count() == len(encoded) and {
        row["leaks"] for row in encoded.values()
    } == {"mine"}


def test_empty_input_returns_no_rows(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert (
        result_df.columns
        == ["doc_id", "lang", "source", "n_chars", "token_ids", "n_tokens"]
        and result_df.isEmpty()
    )
