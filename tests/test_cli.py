"""End-to-end CLI tests, from bootstrap to reports and streams."""

import json

import pytest

from airledger.catalog import REPORTS, STREAMS, get_required_tables
from airledger.cli import main
from airledger.reports.estimates.transponders import SKETCHES
from airledger.sources.tables import SCHEMAS
from tests.comparing import to_sorted_tuples
from tests.making import NOON, make_s3_event, flight, write_upload, line, write_tables


@pytest.fixture
def run(store, capsys):
    """Provide a function that runs a CLI command against the store and returns its exit status and stdout."""

    def run_command(*args):
        return main([store.root.location, *map(str, args)]), capsys.readouterr().out

    return run_command


def test_bootstrap_to_streaming_end_to_end(run, store, inbox, tmp_path):
    assert run("summary")[0] == 1
    write_upload(inbox, "january.csv.gz", line(), at=NOON)
    exit_status, stdout = run("bootstrap", inbox, "--as-of", "2024-02-01")
    assert (exit_status, json.loads(stdout)["last_updated"]) == (
        0,
        "2024-02-01 00:00:00",
    )

    run("feed", tmp_path / "feed")
    run("upsert")
    write_upload(inbox, "february.csv", line(), line())
    assert "loaded" in run("load", inbox)[1]
    run("feed", tmp_path / "feed")
    run("feed", tmp_path / "feed")
    run("follow", "hourly_arrivals", tmp_path / "feed")
    assert to_sorted_tuples(
        store.snapshot().read("hourly_arrivals").select("arrivals")
    ) == [(3,)]
    assert json.loads(run("summary")[1])["row_count"] == 3
    run("upsert")
    assert to_sorted_tuples(
        store.snapshot().read("current_flights").select("load_id")
    ) == [(3,)]

    run("retract", 1, 1, 99, "--reason", "wrong month")
    assert to_sorted_tuples(
        store.snapshot().read("retracted_loads").drop("retracted_at")
    ) == [(1, "wrong month", 1)]
    assert json.loads(run("summary")[1])["row_count"] == 2


def test_import_to_reports_end_to_end(run, spark, inbox, tmp_path):
    rows_by_table = {
        "flights": [flight(), flight()],
        "notifications": [(1, NOON, make_s3_event("a.csv"))],
    }
    tables_dir = write_tables(tmp_path / "tables", rows_by_table)
    write_upload(inbox, "a.csv", line(destination="EGLL"), at=NOON)
    run("setup")
    run("import", tables_dir)
    run("events", inbox, tables_dir, "--bucket", "inbox")
    for command in (
        "refresh",
        "reconcile",
        "retract-superseded",
        "compact",
        "dedupe",
        "sketch",
    ):
        assert run(command)[0] == 0
    run("export", tmp_path / "export")
    assert (tmp_path / "export" / "month=2024-01").is_dir()

    run("report", "destination_counts", "--output", tmp_path / "counts")
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "counts"))) == [
        ("EGLL", 1),
        ("KLAX", 2),
    ]
    assert (
        "s3://inbox/a.csv"
        in run("report", "parse_notifications", "--tables", tables_dir)[1]
    )
    assert (
        "KLAX"
        in run("sql", "SELECT destination FROM distinct_flights WHERE copies = 2")[1]
    )
    with pytest.raises(SystemExit, match="summary_requests"):
        run("report", "summary_at_request")


def test_reports_and_streams_require_only_known_tables():
    for func in (*REPORTS.values(), *STREAMS.values()):
        assert set(get_required_tables(func)) <= {*SCHEMAS, SKETCHES}
