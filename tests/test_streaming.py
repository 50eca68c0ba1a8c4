"""Tests that streams process each row exactly once, regardless of arrival order, batching and restarts."""

import time
from datetime import datetime, timedelta
from itertools import pairwise
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from airledger.crosscheck import render_duckdb_sql
from airledger.plans import DEFAULT_AS_OF
from airledger.plans.ingest import atomic_load_refresh
from airledger.plans.portions import CommitBound
from airledger.plans.retract import retract_loads
from airledger.sources.landing import GZIP_CSV, LandingFolder
from airledger.sources.store import Store
from airledger.sources.tables import stream_table, table_path
from airledger.streaming import (
    hourly_arrivals,
    sink,
    transponder_sessions,
    transponder_state,
    unannounced_uploads,
    work_queue,
)
from airledger.streaming.arrivals import (
    STAGING_TABLE,
    file_arrival_stream,
    refresh_on_arrival,
)
from airledger.streaming.backfill import backfill
from tests.awkward_data import (
    EDGE_CASE_FILE_NAMES,
    EXPECTED_EDGE_CASE_LOADS,
    write_edge_case_files,
)
from tests.comparing import assert_matches_sql, parallel_map, to_sorted_tuples
from tests.making import (
    NOON,
    make_arrow_table,
    make_s3_event,
    flight,
    make_dataframe,
    write_upload,
    line,
    line_of,
    table,
)


class IncrementalTableSource:
    """A directory of Parquet tables that tests append to in batches and read as streams."""

    def __init__(self, spark, folder, *names):
        self.spark = spark
        self.folder = folder
        self.names = names
        for name in names:
            (folder / f"{name}.parquet").mkdir()

    def add(self, name, *rows):
        table_dir = self.folder / f"{name}.parquet"
        pq.write_table(
            make_arrow_table(name, list(rows)),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )

    def run(self, job, store):
        job(
            store,
            *(stream_table(self.spark, str(self.folder), name) for name in self.names),
        ).awaitTermination()


def wait_for_complete_batch(query):
    """Wait until a micro-batch that started after this call has completed.

    A file watcher always has another listing pending, so processAllAvailable() would never return.
    """
    target_progress_count = len(query.recentProgress) + 2
    while len(query.recentProgress) < target_progress_count:
        assert query.isActive, query.exception()
        time.sleep(0.1)


def run_watcher(store, inbox, **options):
    refresh_on_arrival(
        store, LandingFolder(store.spark, inbox), **options
    ).awaitTermination()
    return store.snapshot()


def test_watchers_ingest_edge_case_file_names_and_split_backlog_by_commit_limit(
    spark, store, inbox
):
    snapshot = run_watcher(
        store, write_edge_case_files(inbox), bound=CommitBound(files=4)
    )
    assert (
        to_sorted_tuples(
            snapshot.read("load_log").select("object_key", "status", "rows_loaded")
        )
        == EXPECTED_EDGE_CASE_LOADS
    )
    assert to_sorted_tuples(snapshot.read("load_log").groupBy("commit_no").count()) == [
        (1, 4),
        (2, 2),
    ]
    assert snapshot.read("flight_metrics").first()["row_count"] == 5

    file_arrival_stream(
        store, LandingFolder(spark, inbox), bound=CommitBound(files=4)
    ).awaitTermination()
    assert to_sorted_tuples(
        store.snapshot().read(STAGING_TABLE).select("object_key")
    ) == list(zip(EDGE_CASE_FILE_NAMES))


def test_corrected_file_loads_once_after_rollback_across_restarts(store, inbox):
    write_upload(inbox, "a.csv", line(), "short")
    run_watcher(store, inbox)
    write_upload(inbox, "a.csv", line(), line())
    assert run_watcher(store, inbox).version == run_watcher(store, inbox).version
    load_log_df = (
        store.snapshot().read("load_log").select("load_id", "status", "rows_loaded")
    )
    assert to_sorted_tuples(load_log_df) == [(1, "rolled_back", 0), (2, "loaded", 2)]


def test_watcher_recovers_from_concurrent_retraction(spark, store, inbox):
    class ConflictingStore(Store):
        def publish(self, transaction):
            retract_loads(
                store, make_dataframe(spark, "load_id reason", [(1, "wrong file")])
            )
            super().publish(transaction)

    write_upload(inbox, "a.csv", line())
    run_watcher(store, inbox)
    write_upload(inbox, "b.csv", line(), line())
    assert (
        run_watcher(ConflictingStore(spark, store.root.location), inbox)
        .read("flight_metrics")
        .first()["row_count"]
        == 2
    )


def test_stateful_stream_counts_batch_once_despite_concurrent_commit(
    spark, store, tmp_path
):
    class ConcurrentCommitStore(Store):
        def publish(self, transaction):
            with store.transaction() as concurrent_transaction:
                concurrent_transaction.marks["another job"] = 1
            super().publish(transaction)

    source = IncrementalTableSource(spark, tmp_path, "flights")
    for _ in range(2):
        source.add("flights", flight())
        source.run(
            transponder_state.transponder_state,
            ConcurrentCommitStore(spark, store.root.location),
        )
    assert to_sorted_tuples(
        store.snapshot().read(transponder_state.TABLE).select("n")
    ) == [(2,)]


@pytest.mark.parametrize(
    "job",
    [
        hourly_arrivals.hourly_arrivals,
        transponder_sessions.transponder_sessions,
        transponder_state.transponder_state,
    ],
)
def test_one_late_row_rewrites_one_file(spark, store, tmp_path, job):
    start_times = [NOON + timedelta(weeks=week) for week in range(12)]
    flights = [
        flight(icao24=f"{start:%j}", firstseen=start, lastseen=start)
        for start in start_times
    ]
    source = IncrementalTableSource(spark, tmp_path, "flights")
    files_by_run = []
    for batch in (flights, flights[:1]):
        source.add("flights", *batch)
        source.run(job, store)
        files_by_run.append(set(store.snapshot().read(job.__name__).inputFiles()))
    assert (
        len(files_by_run[0]),
        len(files_by_run[0] - files_by_run[1]),
        len(files_by_run[1] - files_by_run[0]),
    ) == (12, 1, 1)


def test_each_csv_file_is_staged_once_across_restarts_regardless_of_age(
    spark, store, inbox
):
    for key in ("a.csv", "sub/b.csv", "c.CSV", "d.txt", "e.csv.gz"):
        write_upload(inbox, key, line(), "short")
    file_arrival_stream(store, LandingFolder(spark, inbox)).awaitTermination()
    write_upload(inbox, "restored.csv", line(day="not valid"), at=datetime(2019, 1, 1))
    file_arrival_stream(store, LandingFolder(spark, inbox)).awaitTermination()
    staged_df = store.snapshot().read(STAGING_TABLE).select("object_key", "line_no")
    assert to_sorted_tuples(staged_df) == [
        ("a.csv", 2),
        ("restored.csv", 2),
        ("sub/b.csv", 2),
    ]


def test_flights_and_summary_are_independent_of_file_and_run_boundaries(
    spark, awkward_tables, tmp_path
):
    flights = pq.read_table(table_path(awkward_tables, "flights")).to_pylist()
    jobs = {
        "batch": lambda store, folder: atomic_load_refresh(
            store, folder, DEFAULT_AS_OF
        ),
        "stream": lambda store, folder: refresh_on_arrival(
            store, folder, as_of=DEFAULT_AS_OF
        ).awaitTermination(),
    }

    def ingest_and_verify(mode):
        rng = Random(mode)
        inbox = tmp_path / mode
        store = Store(spark, str(tmp_path / f"{mode} store"))
        lines = [line_of(row) for row in rng.sample(flights, len(flights))]
        file_ranges = list(
            pairwise([0, *sorted(rng.sample(range(1, len(lines)), 7)), len(lines)])
        )
        for run_ranges in (file_ranges[:3], file_ranges[3:]):
            for start, end in run_ranges:
                write_upload(inbox, f"{start}.csv", *lines[start:end])
            jobs[mode](store, LandingFolder(spark, inbox))
        flights_df = store.snapshot().read("flights")
        metrics_df = store.snapshot().read("flight_metrics")
        assert_matches_sql(
            flights_df.drop("load_id"),
            "SELECT * EXCLUDE (load_id) FROM flights",
            awkward_tables,
        )
        assert_matches_sql(
            metrics_df, render_duckdb_sql("flight_summary"), awkward_tables
        )

    parallel_map(ingest_and_verify, jobs)


def test_watcher_stages_gzip_files(spark, store, inbox):
    for key in ("a.csv", "b.csv.gz"):
        write_upload(inbox, key, line())
    file_arrival_stream(store, LandingFolder(spark, inbox, GZIP_CSV)).awaitTermination()
    assert to_sorted_tuples(
        store.snapshot().read(STAGING_TABLE).select("object_key", "line_no")
    ) == [("b.csv.gz", 2)]


def test_corrupt_gzip_file_does_not_stop_stream(spark, store, inbox):
    write_upload(inbox, "sound.csv.gz", line())
    (inbox / "damaged.csv.gz").write_text("made up for the test, and no archive")
    refresh_on_arrival(store, LandingFolder(spark, inbox, GZIP_CSV)).awaitTermination()
    load_log_df = (
        store.snapshot().read("load_log").select("object_key", "status", "rows_loaded")
    )
    assert to_sorted_tuples(load_log_df) == [
        ("damaged.csv.gz", "rolled_back", 0),
        ("sound.csv.gz", "loaded", 1),
    ]


def test_running_stream_resumes_from_backfill_and_tolerates_malformed_file(
    spark, store, inbox, tmp_path
):
    folder = LandingFolder(spark, inbox)
    write_upload(inbox, "backfilled.csv", line())
    atomic_load_refresh(store, folder)
    write_upload(inbox, "bad.csv", line(), "short")
    write_upload(inbox, "good.csv", line(), line())
    query = refresh_on_arrival(store, folder, every="1 second")
    try:
        wait_for_complete_batch(query)
        assert store.snapshot().read("flight_metrics").first()["row_count"] == 3
        write_upload(tmp_path, "later.csv", line()).rename(inbox / "later.csv")
        wait_for_complete_batch(query)
    finally:
        query.stop()
    assert store.snapshot().read("flight_metrics").first()["row_count"] == 4
    assert to_sorted_tuples(
        store.snapshot().read("load_log").groupBy("status").count()
    ) == [("loaded", 3), ("rolled_back", 1)]


@pytest.mark.parametrize("committed", [False, True])
@pytest.mark.parametrize(
    ("job", "count"),
    [
        (hourly_arrivals.hourly_arrivals, "arrivals"),
        (transponder_state.transponder_state, "n"),
    ],
)
def test_batch_is_applied_exactly_once_despite_crash_before_or_after_commit(
    spark, store, tmp_path, job, count, committed
):
    class CrashingStore(Store):
        def publish(self, transaction):
            if committed:
                super().publish(transaction)
            raise ConnectionError

    source = IncrementalTableSource(spark, tmp_path, "flights")
    source.add("flights", flight(), flight())
    with pytest.raises(StreamingQueryException):
        source.run(job, CrashingStore(spark, store.root.location))
    source.add("flights", flight(load_id=2))
    source.run(job, store)
    assert to_sorted_tuples(store.snapshot().read(job.__name__).select(count)) == [(3,)]


def test_stateful_stream_resumes_from_backfilled_state(spark, store, tmp_path):
    job = transponder_state.transponder_state
    backfill(
        store, job, (table(spark, "flights", [flight(), flight(load_id=2)]), "load_id")
    )
    source = IncrementalTableSource(spark, tmp_path, "flights")
    source.add("flights", flight(load_id=3, lastseen=NOON, destination="LATE"))
    source.run(job, store)
    assert to_sorted_tuples(
        store.snapshot().read(transponder_state.TABLE).select("n", "destination")
    ) == [(3, "KLAX")]


def test_lost_checkpoint_raises_instead_of_skipping_batch(spark, store):
    sink.commit_batch(store, "job", lambda *_: None, spark.range(1), 5)
    with pytest.raises(RuntimeError, match="checkpoint"):
        sink.commit_batch(store, "job", lambda *_: None, spark.range(1), 0)


def test_long_running_stream_compacts_small_writes(spark, store, monkeypatch):
    def append_batch(transaction, batch_df, scratch):
        transaction.append("numbers", batch_df)

    monkeypatch.setattr(sink, "BATCHES_BETWEEN_FOLDS", 2)
    folder_counts = []
    for batch_id in range(5):
        sink.commit_batch(
            store, "job", append_batch, spark.range(batch_id, batch_id + 1), batch_id
        )
        folder_counts.append(len(store.snapshot().folders("numbers")))
    assert folder_counts == [1, 2, 1, 2, 1]
    assert to_sorted_tuples(store.snapshot().read("numbers")) == list(zip(range(5)))


def test_late_flight_merges_sessions_across_week_boundary(spark, store, tmp_path):
    def make_one_hour_flight(start):
        return flight(firstseen=start, lastseen=start + timedelta(hours=1))

    sunday = datetime(2024, 1, 7, 20)
    source = IncrementalTableSource(spark, tmp_path, "flights")
    source.add(
        "flights",
        make_one_hour_flight(sunday),
        make_one_hour_flight(sunday + timedelta(hours=10)),
    )
    source.run(transponder_sessions.transponder_sessions, store)
    assert store.snapshot().read(transponder_sessions.TABLE).count() == 2
    source.add("flights", make_one_hour_flight(sunday + timedelta(hours=5)))
    source.run(transponder_sessions.transponder_sessions, store)
    merged_session = ("a00001", sunday, sunday + timedelta(hours=11), 3)
    assert to_sorted_tuples(store.snapshot().read(transponder_sessions.TABLE)) == [
        merged_session
    ]


def test_work_queue_deduplicates_uploads_and_records_each_malformed_event(
    spark, store, tmp_path
):
    source = IncrementalTableSource(spark, tmp_path, "notifications")
    source.add(
        "notifications", (1, NOON, make_s3_event("a.csv", "a.csv")), (2, NOON, "ping")
    )
    source.run(work_queue.work_queue, store)
    years_later = NOON + timedelta(days=1000)
    new_upload = make_s3_event("a.csv", sequencer="02")
    source.add(
        "notifications",
        (3, years_later, make_s3_event("a.csv")),
        (4, NOON, new_upload),
        (5, NOON, "ping"),
    )
    source.run(work_queue.work_queue, store)
    assert to_sorted_tuples(
        store.snapshot().read(work_queue.TABLE).select("sequencer")
    ) == [("01",), ("02",)]
    assert to_sorted_tuples(
        store.snapshot().read(work_queue.MALFORMED_EVENTS_TABLE)
    ) == [(2, 0, NOON), (5, 0, NOON)]


@pytest.mark.parametrize(
    "order", [("landing_files", "notifications"), ("notifications", "landing_files")]
)
def test_upload_joins_notification_across_week_boundary_in_either_arrival_order(
    spark, store, tmp_path, order
):
    landed_at = datetime(2024, 1, 7, 23, 55)
    row_by_table = {
        "landing_files": (1, "inbox", "a.csv", landed_at),
        "notifications": (1, landed_at + timedelta(minutes=15), make_s3_event("a.csv")),
    }
    source = IncrementalTableSource(spark, tmp_path, *row_by_table)
    for table_name in order:
        source.add(table_name, row_by_table[table_name])
        source.run(unannounced_uploads.unannounced_uploads, store)
    matches_df = (
        store.snapshot()
        .read(unannounced_uploads.TABLE)
        .select("deliveries", "delay_seconds", "unannounced")
    )
    assert to_sorted_tuples(matches_df) == [(1, 900, False)]
