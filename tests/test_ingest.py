"""Tests for ingestion and the summary refresh. Malformed lines and corrupt archives are intentional."""

from datetime import datetime, timedelta

import pytest

from airledger.functions.times import resolve_as_of
from airledger.plans.bootstrap import bootstrap_first_load
from airledger.plans.events import EVENT_LOG, notification_ingest
from airledger.plans.ingest import atomic_load_refresh, salvage_rolled_back
from airledger.plans.portions import CommitBound
from airledger.plans.reconcile import stored_files
from airledger.plans.serve import summary_lookup
from airledger.plans.setup import import_tables
from airledger.schema import METRIC_COLUMNS
from airledger.sources.database import TOTALS, table_scan
from airledger.sources.landing import LandingFolder, LandingTables
from airledger.sources.store import Store, Transaction
from tests.awkward_data import EXPECTED_EDGE_CASE_LOADS, write_edge_case_files
from tests.comparing import parallel_map, to_sorted_tuples
from tests.making import (
    AS_OF,
    HEADER,
    NOON,
    make_s3_event,
    flight,
    write_upload,
    line,
    table,
    write_tables,
)

FIRST_UPLOAD_LINES = [
    line(),
    line(origin="KLAX", destination="KJFK", altitude_1=""),
    line(callsign='"BB,B7"', icao24="b00002"),
    line(icao24="B00002", destination="", lastseen="2024-01-02 23:30:00+05:00"),
]
SECOND_UPLOAD_LINES = [
    line(icao24="c00003", destination="", lastseen="2024-01-03 07:00:00"),
    line(icao24="", destination=""),
]
EXPECTED_AFTER_FIRST_UPLOAD = (4, datetime(2024, 1, 2, 23, 30), 2, "KLAX")
EXPECTED_AFTER_BOTH_UPLOADS = (6, datetime(2024, 1, 3, 7), 4, "")


def load(store, inbox, **options):
    atomic_load_refresh(store, LandingFolder(store.spark, inbox), AS_OF, **options)


def summary(store):
    return to_sorted_tuples(
        summary_lookup(store.snapshot().read("flight_metrics")).select(*METRIC_COLUMNS)
    )


def read_load_log(store, *columns):
    return [
        row[1:]
        for row in to_sorted_tuples(
            store.snapshot().read("load_log").select("load_id", "object_key", *columns)
        )
    ]


def spy_on_method(monkeypatch, target, method_name):
    """Patch a method to record the arguments of each call, and return the list of recorded calls."""
    calls, original = [], getattr(target, method_name)
    monkeypatch.setattr(
        target, method_name, lambda *args: calls.append(args) or original(*args)
    )
    return calls


def test_loads_are_incremental_and_idempotent(store, inbox):
    write_upload(inbox, "first.csv", *FIRST_UPLOAD_LINES)
    load(store, inbox)
    assert summary(store) == [EXPECTED_AFTER_FIRST_UPLOAD]

    write_upload(inbox, "second.csv", *SECOND_UPLOAD_LINES)
    load(store, inbox)
    load(store, inbox)
    assert summary(store) == [EXPECTED_AFTER_BOTH_UPLOADS]
    assert store.snapshot().version == 2
    assert store.snapshot().folders("flights")[:1] == store.snapshot(1).folders(
        "flights"
    )
    assert to_sorted_tuples(table_scan(store.snapshot(), "flight_loads")) == [
        (1, "first.csv", AS_OF),
        (2, "second.csv", AS_OF),
    ]


def test_uploading_to_the_same_key_appends_again(store, inbox):
    for minute in (1, 2):
        write_upload(
            inbox, "first.csv", *FIRST_UPLOAD_LINES, at=NOON + timedelta(minutes=minute)
        )
        load(store, inbox)
    assert summary(store) == [(8, *EXPECTED_AFTER_FIRST_UPLOAD[1:])]


def test_summary_is_written_for_empty_file_but_not_for_rolled_back_file(store, inbox):
    write_upload(inbox, "bad.csv", line(), line(origin="KJFKX", day=""), "")
    load(store, inbox)
    assert summary(store) == []
    assert read_load_log(store, "status", "bad_lines", "error") == [
        ("bad.csv", "rolled_back", 2, "line 3 (origin: too_long; day: missing)")
    ]

    write_upload(inbox, "header only.csv")
    started_at = resolve_as_of()
    atomic_load_refresh(store, LandingFolder(store.spark, inbox))
    ((*metrics, updated_at),) = to_sorted_tuples(
        store.snapshot().read("flight_metrics")
    )
    assert metrics == [1, 0, None, 0, None]
    assert started_at <= updated_at <= resolve_as_of()


def test_quarantine_mode_reprocesses_rolled_back_file_once(store, inbox):
    write_upload(inbox, "bad.csv", *FIRST_UPLOAD_LINES, "not,a,flight\r")
    load(store, inbox)
    load(store, inbox, quarantine=True)
    load(store, inbox, quarantine=True)
    assert summary(store) == [EXPECTED_AFTER_FIRST_UPLOAD]
    assert read_load_log(store, "status", "rows_loaded") == [
        ("bad.csv", "rolled_back", 0),
        ("bad.csv", "loaded", 4),
    ]
    quarantined_df = store.snapshot().read("quarantine").drop("file_id")
    assert to_sorted_tuples(quarantined_df) == [
        (2, 6, "not,a,flight\r", "line: field_count")
    ]


def test_load_ids_continue_from_imported_ids_in_landing_order(store, inbox, tmp_path):
    import_tables(
        store,
        write_tables(tmp_path / "tables", {"flights": [flight(load_id=40)]}),
        ["flights"],
    )
    for days, key in enumerate(("c.csv", "a.csv", "b.txt")):
        write_upload(inbox, key, line(), at=NOON + timedelta(days=days))
    load(store, inbox, bound=CommitBound(files=2))
    expected = [
        ("c.csv", 41, "loaded"),
        ("a.csv", 42, "loaded"),
        ("b.txt", 43, "ignored"),
    ]
    assert read_load_log(store, "load_id", "status") == expected
    assert (store.snapshot().version, summary(store)[0][0]) == (3, 3)


def test_bootstrap_loads_previously_ignored_archives_and_rolls_back_corrupt_ones(
    store, inbox
):
    archive_bytes = write_upload(
        inbox, "sound.csv.gz", *FIRST_UPLOAD_LINES
    ).read_bytes()
    (inbox / "cut off.csv.gz").write_bytes(archive_bytes[:-30])
    (inbox / "plain.csv.gz").write_text(f"{HEADER}\n")
    load(store, inbox)
    summary_df = bootstrap_first_load(store, inbox, AS_OF)
    assert to_sorted_tuples(summary_df) == [
        (4, "2024-01-02 23:30:00", 2, "KLAX", "2024-02-01 00:00:00")
    ]
    assert sorted(read_load_log(store, "status", "reason")[3:]) == [
        ("cut off.csv.gz", "rolled_back", "bad_archive"),
        ("plain.csv.gz", "rolled_back", "bad_archive"),
        ("sound.csv.gz", "loaded", None),
    ]


def test_corrupt_archives_are_listed_and_read_once_and_never_reloaded(
    store, inbox, monkeypatch
):
    archive_bytes = write_upload(
        inbox, "sound.csv.gz", *FIRST_UPLOAD_LINES
    ).read_bytes()
    for i in range(10):
        (inbox / f"{i}.csv.gz").write_bytes(
            archive_bytes + b"junk" if i % 2 else archive_bytes[: -1 - i]
        )
    list_calls = spy_on_method(monkeypatch, LandingFolder, "uploads")
    read_calls = spy_on_method(monkeypatch, LandingFolder, "_text")
    folder = LandingFolder(store.spark, inbox, ".csv.gz")
    atomic_load_refresh(store, folder, quarantine=True)
    assert (len(list_calls), len(read_calls)) == (1, 1)
    salvage_rolled_back(store, folder)
    assert summary(store) == [EXPECTED_AFTER_FIRST_UPLOAD]
    assert [reason for _, reason in sorted(read_load_log(store, "reason"))] == [
        "bad_archive"
    ] * 10 + [None]


def test_load_log_records_every_file_regardless_of_name(store, inbox):
    load(store, write_edge_case_files(inbox))
    assert (
        sorted(read_load_log(store, "status", "rows_loaded"))
        == EXPECTED_EDGE_CASE_LOADS
    )
    assert summary(store)[0][0] == 5


def test_backlog_is_listed_once_and_committed_in_size_limited_batches(
    store, inbox, monkeypatch
):
    sizes = [
        write_upload(inbox, f"{i}.csv", *FIRST_UPLOAD_LINES, at=NOON).stat().st_size
        for i in range(5)
    ]
    list_calls = spy_on_method(monkeypatch, LandingFolder, "uploads")
    load(store, inbox, bound=CommitBound(size=2 * sizes[0]))
    assert [commit for _, commit in read_load_log(store, "commit_no")] == [
        1,
        1,
        2,
        2,
        3,
    ]
    assert (len(list_calls), summary(store)[0][0]) == (1, 20)


def test_load_retries_after_commit_conflict_and_skips_committed_files(
    spark, store, inbox
):
    class ConflictingStore(Store):
        def publish(self, transaction):
            if transaction.version == 1:
                atomic_load_refresh(
                    store,
                    folder,
                    uploads=folder.uploads().filter("object_key = 'second.csv'"),
                )
            super().publish(transaction)

    write_upload(inbox, "first.csv", *FIRST_UPLOAD_LINES)
    write_upload(inbox, "second.csv", *SECOND_UPLOAD_LINES)
    folder = LandingFolder(spark, inbox)
    atomic_load_refresh(ConflictingStore(spark, store.root.location), folder)
    assert read_load_log(store, "load_id", "commit_no") == [
        ("second.csv", 1, 1),
        ("first.csv", 2, 2),
    ]
    assert summary(store) == [EXPECTED_AFTER_BOTH_UPLOADS]


def test_salvage_reprocesses_only_rolled_back_files(store, inbox):
    write_upload(inbox, "bad.csv", *FIRST_UPLOAD_LINES, "short")
    load(store, inbox)
    write_upload(inbox, "not tried yet.csv", *SECOND_UPLOAD_LINES)
    salvage_rolled_back(store, LandingFolder(store.spark, inbox))
    assert read_load_log(store, "status", "reason") == [
        ("bad.csv", "rolled_back", "bad_line"),
        ("bad.csv", "loaded", None),
    ]
    assert summary(store) == [EXPECTED_AFTER_FIRST_UPLOAD]


def test_load_appends_only_new_transponders_to_totals(store, inbox):
    for key, lines in {
        "first.csv": FIRST_UPLOAD_LINES,
        "second.csv": [*FIRST_UPLOAD_LINES, *SECOND_UPLOAD_LINES],
    }.items():
        write_upload(inbox, key, *lines)
        load(store, inbox)
    v1_folders, v2_folders = (
        store.snapshot(version).folders(TOTALS, ["transponder"]) for version in (1, 2)
    )
    assert v2_folders[:-1] == v1_folders
    assert to_sorted_tuples(
        store.spark.read.parquet(v2_folders[-1]).select("code")
    ) == [("",), ("c00003",)]


def test_crash_after_any_write_exposes_no_partial_data_and_retry_loads_once(
    spark, tmp_path, monkeypatch
):
    lines = [
        (file_id, line_no, text)
        for file_id, texts in enumerate([FIRST_UPLOAD_LINES, SECOND_UPLOAD_LINES])
        for line_no, text in enumerate(texts, start=2)
    ]
    files_df = table(
        spark,
        "landing_files",
        [(0, "inbox", "a.csv", NOON), (1, "inbox", "a.csv", NOON)],
    )
    source = LandingTables(files_df, table(spark, "landing_lines", lines))
    crash_prefixes = set()
    original_append = Transaction.append

    def append_then_crash(transaction, table_name, *args):
        result = original_append(transaction, table_name, *args)
        if any(
            folder.startswith(tuple(crash_prefixes))
            for folder in transaction.folders(table_name)
        ):
            raise ConnectionError
        return result

    def check_recovery(table_name):
        store = Store(spark, str(tmp_path / table_name))
        crash_prefix = store.root.child(f"{table_name}/00000002-")
        crash_prefixes.add(crash_prefix)
        with pytest.raises(ConnectionError):
            atomic_load_refresh(store, source, bound=CommitBound(files=1))
        assert (summary(store), store.snapshot().read("flights").count()) == (
            [EXPECTED_AFTER_FIRST_UPLOAD],
            4,
        )

        crash_prefixes.remove(crash_prefix)
        atomic_load_refresh(Store(spark, store.root.location), source)
        assert summary(store) == [EXPECTED_AFTER_BOTH_UPLOADS]
        stored_df = stored_files(store.snapshot()).drop("object_key", "last_seen")
        assert to_sorted_tuples(stored_df) == [("0", 4, 1, 6), ("1", 2, 1, 6)]

    monkeypatch.setattr(Transaction, "append", append_then_crash)
    parallel_map(
        check_recovery, ["load_log", "flights", "summary_totals", "flight_metrics"]
    )


def test_events_load_only_referenced_files_exactly_once(spark, store, inbox):
    special_char_key = "in/a+b '; --%.csv"
    write_upload(inbox, special_char_key, *FIRST_UPLOAD_LINES, at=NOON)
    write_upload(inbox, "unannounced.csv", *SECOND_UPLOAD_LINES, at=NOON)
    folder = LandingFolder(spark, inbox, bucket="inbox")
    initial_events = [
        (1, NOON, make_s3_event(special_char_key, "missing.csv", special_char_key)),
        (2, NOON, "ping"),
    ]
    notification_ingest(store, folder, table(spark, "notifications", initial_events))
    notification_ingest(
        store,
        folder,
        table(
            spark,
            "notifications",
            [*initial_events, (3, NOON, make_s3_event(special_char_key))],
        ),
    )
    assert summary(store) == [EXPECTED_AFTER_FIRST_UPLOAD]
    event_log_rows = to_sorted_tuples(store.snapshot().read(EVENT_LOG).drop("file_id"))
    assert event_log_rows == [
        (1, 0, 200, 4),
        (1, 1, 500, 0),
        (1, 2, 200, 0),
        (2, 0, 400, 0),
        (3, 0, 200, 0),
    ]
