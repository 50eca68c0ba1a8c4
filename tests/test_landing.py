"""Tests for reading landing files from disk. Corrupt archives and invalid bytes are synthetic."""

import gzip
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from airledger.sources import landing
from airledger.sources.landing import GZIP_CSV, LandingFolder, csv_scan, gzip_csv_scan
from airledger.sources.scratch import Scratch
from tests.comparing import to_sorted_tuples
from tests.making import HEADER, write_upload, line


def fetch_uploads(folder):
    scratch = Scratch(folder.spark)
    return folder.fetch(scratch.save(folder.uploads()), scratch)


def fetch_raw_rows(folder):
    scratch = Scratch(folder.spark)
    return folder.fetch_raw(scratch.save(folder.uploads()), scratch)[0]


def test_scan_is_recursive_and_filters_by_extension(spark, inbox):
    for key in (
        "a.csv",
        "día=1/deep/a+b 100% [x].csv",
        "c.CSV",
        "d.txt",
        "e.csv.gz",
        "f.csv.tmp",
        "other/part-1",
    ):
        write_upload(inbox, key, line())
    assert to_sorted_tuples(csv_scan(spark, inbox).select("object_key")) == [
        ("a.csv",),
        ("día=1/deep/a+b 100% [x].csv",),
    ]
    assert to_sorted_tuples(gzip_csv_scan(spark, inbox).select("object_key")) == [
        ("e.csv.gz",)
    ]


def test_first_line_is_always_skipped_as_header(spark, inbox):
    for key, header in {
        "named.csv": HEADER,
        "blank.csv": "",
        "data.csv": line(),
        "marked.csv": "﻿x",
    }.items():
        write_upload(inbox, key, line(), line(), header=header)
    assert csv_scan(spark, inbox).count() == 8
    assert to_sorted_tuples(
        fetch_raw_rows(LandingFolder(spark, inbox)).groupBy("line_no").count()
    ) == [(2, 4), (3, 4)]


def test_scan_distinguishes_blank_from_null_and_drops_rows_with_wrong_field_count(
    spark, inbox
):
    text = (
        line(
            callsign='"A""B,C"',
            number="",
            icao24="\\N",
            registration='"NULL"',
            altitude_2="junk",
        )
        + "\r"
    )
    write_upload(inbox, "a.csv", "", "short,line", text, line() + ",long")
    df = csv_scan(spark, inbox).select(
        "callsign", "number", "icao24", "registration", "altitude_2"
    )
    assert to_sorted_tuples(df) == [('A"B,C', "", None, None, "junk")]
    assert to_sorted_tuples(
        fetch_raw_rows(LandingFolder(spark, inbox)).select("line_no")
    ) == [(4,)]


@pytest.mark.parametrize(("block_bytes", "lines"), [(1, 4), (97, 6), (4000, 40)])
def test_line_numbers_are_continuous_across_file_blocks(
    spark, inbox, block_bytes, lines
):
    for key in ("a.csv", "b.csv"):
        write_upload(inbox, key, *(line(number=line_no) for line_no in range(2, lines)))
    df = fetch_raw_rows(LandingFolder(spark, inbox, block_bytes=block_bytes))
    df = df.selectExpr("line_no", "CAST(number AS long)")
    assert to_sorted_tuples(df) == sorted(
        2 * [(line_no, line_no) for line_no in range(2, lines)]
    )


def test_large_archive_preserves_line_numbers_when_parsed_in_parallel(
    spark, inbox, monkeypatch
):
    monkeypatch.setattr(landing, "_LARGE_ARCHIVE_BYTES", 1000)
    for key, last_line_no in {"small.csv.gz": 3, "large.csv.gz": 10_000}.items():
        write_upload(
            inbox,
            key,
            *(line(number=line_no) for line_no in range(2, last_line_no + 1)),
        )
    raw_df = fetch_raw_rows(LandingFolder(spark, inbox, GZIP_CSV))
    comparison_df = raw_df.selectExpr("object_key", "line_no = number AS in_place")
    counts = to_sorted_tuples(comparison_df.groupBy("object_key", "in_place").count())
    assert counts == [("large.csv.gz", True, 9_999), ("small.csv.gz", True, 2)]


@pytest.mark.parametrize("codec", ["", ".gz"])
def test_directory_of_part_files_is_one_upload(spark, inbox, codec):
    write_upload(
        inbox,
        f"big.csv{codec}/part-01{codec}",
        line(number=2),
        at=datetime(2024, 3, 10, 2, 10),
    )
    write_upload(
        inbox,
        f"big.csv{codec}/part-02{codec}",
        line(number=3),
        header=None,
        at=datetime(2024, 3, 10, 2, 30),
    )
    folder = LandingFolder(spark, inbox, f".csv{codec}", bucket="inbox")
    ((file_id, *metadata),) = to_sorted_tuples(
        folder.uploads().select(*landing.UPLOAD_COLUMNS)
    )
    assert metadata == ["inbox", f"big.csv{codec}", datetime(2024, 3, 10, 2, 30), False]
    df = fetch_raw_rows(folder).select("file_id", "line_no", "number")
    assert to_sorted_tuples(df) == [(file_id, 2, "2"), (file_id, 3, "3")]


def test_invalid_utf8_is_flagged_as_bad_encoding(spark, inbox):
    (inbox / "a.csv").write_bytes(f"{HEADER}\n{line(callsign='Ø1')}".encode("latin-1"))
    assert to_sorted_tuples(
        fetch_uploads(LandingFolder(spark, inbox)).select("problems")
    ) == [("line: bad_encoding",)]


def test_fetch_reads_only_requested_files_for_large_file_lists(spark, inbox):
    write_upload(inbox, "straggler.csv.gz", line(), at=datetime(2020, 1, 1))
    (inbox / "unwanted.csv.gz").write_text("reading this would show as a problem")
    for i in range(1100):
        write_upload(inbox, f"{i}.csv.gz", line())
    folder = LandingFolder(spark, inbox, GZIP_CSV)
    scratch = Scratch(spark)
    lines_df = folder.fetch(
        scratch.save(folder.uploads().filter("object_key < 'u'")), scratch
    )
    assert to_sorted_tuples(lines_df.groupBy("problems").count()) == [(None, 1101)]


def test_lists_all_files_in_large_directory_tree(spark, inbox):
    keys = [f"_{i % 300}/deeper/{i}.csv" for i in range(600)] + ["top.csv"]
    for key in keys:
        write_upload(inbox, key)
    assert to_sorted_tuples(
        LandingFolder(spark, inbox).uploads().select("object_key")
    ) == sorted(zip(keys))


def test_upload_overwritten_after_listing_is_flagged_as_replaced_not_empty(
    spark, inbox
):
    write_upload(inbox, "a.csv.gz", line(), at=datetime(2024, 1, 1))
    write_upload(inbox, "empty.csv.gz", header=None)
    folder = LandingFolder(spark, inbox, GZIP_CSV)
    scratch = Scratch(spark)
    uploads_df = scratch.save(folder.uploads())
    assert folder.fetch(uploads_df, scratch).count() == 1
    write_upload(inbox, "a.csv.gz", line(), at=datetime(2024, 1, 2))
    invalid_df = (
        folder.fetch(uploads_df, scratch)
        .filter("problems IS NOT NULL")
        .join(uploads_df, "file_id")
    )
    assert to_sorted_tuples(invalid_df.select("object_key", "problems")) == [
        ("a.csv.gz", "file: replaced")
    ]


def test_scan_reads_files_directly_and_raises_on_corrupt_archive(spark, inbox, capsys):
    (inbox / "a.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{line()}\n".encode())[:-1]
    )
    df = gzip_csv_scan(spark, inbox)
    df.explain()
    downstream_plan = capsys.readouterr().out.partition("MapInArrow")[0]
    assert not any(
        operator in downstream_plan for operator in ("Exchange", "Join", "FileScan")
    )
    with pytest.raises(
        SparkRuntimeException, match="a.csv.gz can't be read: bad_archive"
    ):
        df.count()
