"""The command line: ``airledger STORE COMMAND ...``."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger import status
from airledger.catalog import REPORTS, STREAMS, get_required_tables
from airledger.plans import (
    bootstrap,
    compact,
    events,
    export,
    ingest,
    reconcile,
    refresh,
    retract,
    serve,
    setup,
)
from airledger.plans.checked_import import checked_import, import_report
from airledger.plans.current_flights import apply_new_loads
from airledger.plans.portions import CommitBound
from airledger.reports.estimates.transponders import store_sketches
from airledger.session import session_builder
from airledger.sources.database import last_load_id, register_views, table_scan
from airledger.sources.folder import Folder
from airledger.sources.landing import CSV, LandingFolder
from airledger.sources.store import Store
from airledger.sources.tables import SCHEMAS, read_table, stream_table, table_path
from airledger.streaming.arrivals import refresh_on_arrival

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("airledger").setLevel(logging.INFO)
    return (
        arguments.command(
            Store(session_builder().getOrCreate(), arguments.store), arguments
        )
        or 0
    )


def _setup(store: Store, arguments: Namespace) -> None:
    """Create the database and its tables if they are missing."""
    setup.set_up(store)


def _import(store: Store, arguments: Namespace) -> None:
    """Start the store from the flights, flight_loads and flight_metrics tables that a folder holds."""
    folder = Folder(store.spark, arguments.folder)
    tables = [
        name
        for name in ("flights", "flight_loads", "flight_metrics")
        if folder.holds(f"{name}.parquet")
    ]
    setup.import_tables(store, arguments.folder, tables, arguments.copy)


def _bootstrap(store: Store, arguments: Namespace) -> int:
    """Create the tables, load the .csv.gz archives of a folder and print the summary."""
    bootstrap.bootstrap_first_load(store, arguments.folder, arguments.as_of)
    return _summary(store, arguments)


def _load(store: Store, arguments: Namespace) -> None:
    """Load the new files of a folder, refresh the summary and print how the loads ended."""
    setup.set_up(store)
    last_before = last_load_id(store.snapshot())
    landing = LandingFolder(store.spark, arguments.folder, arguments.suffix)
    ingest.atomic_load_refresh(
        store,
        landing,
        arguments.as_of,
        arguments.quarantine,
        _get_commit_limits(arguments),
    )
    reconcile.count_outcomes(store.snapshot(), after_load=last_before).show()


def _watch(store: Store, arguments: Namespace) -> None:
    """Load the files of a folder as they arrive."""
    landing = LandingFolder(store.spark, arguments.folder, arguments.suffix)
    options = (
        arguments.every,
        arguments.as_of,
        arguments.quarantine,
        _get_commit_limits(arguments),
    )
    refresh_on_arrival(store, landing, *options).awaitTermination()


def _salvage(store: Store, arguments: Namespace) -> None:
    """Load the sound rows of the files of a folder that were rolled back, and quarantine their other lines."""
    ingest.salvage_rolled_back(
        store,
        LandingFolder(store.spark, arguments.folder, arguments.suffix),
        arguments.as_of,
    )


def _append(store: Store, arguments: Namespace) -> None:
    """Add the typed flights of a Parquet folder, each file whole or not at all, and print the verdicts."""
    flights = store.spark.read.parquet(arguments.folder).withColumn(
        "batch", F.col("_metadata.file_path")
    )
    checked_import(store, flights, arguments.as_of)
    _write_or_show(import_report(store.snapshot()), arguments)


def _get_commit_limits(arguments: Namespace) -> CommitBound:
    return CommitBound(arguments.files_per_commit, arguments.bytes_per_commit)


def _events(store: Store, arguments: Namespace) -> None:
    """Load the files of a folder that new rows of the notifications table name."""
    landing = LandingFolder(
        store.spark, arguments.folder, arguments.suffix, arguments.bucket
    )
    notifications = read_table(store.spark, arguments.tables, "notifications")
    events.notification_ingest(store, landing, notifications, arguments.as_of)


def _refresh(store: Store, arguments: Namespace) -> None:
    """Recompute the summary from all flights."""
    refresh.refresh_summary(store, arguments.as_of)


def _summary(store: Store, arguments: Namespace) -> int:
    """Print the stored summary as JSON. The exit status is 1 if there is none."""
    answer = serve.serve_summary(store.snapshot())
    print(answer["body"])
    return int(answer["status_code"] != status.OK)


def _reconcile(store: Store, arguments: Namespace) -> None:
    """Count the stored rows and the commits of every loaded file."""
    _write_or_show(reconcile.stored_files(store.snapshot()), arguments)


def _retract(store: Store, arguments: Namespace) -> None:
    """Take back the loads with the given numbers."""
    load_id = F.explode(F.lit(arguments.load_id)).alias("load_id")
    reason = F.lit(arguments.reason).alias("reason")
    retract.retract_loads(
        store, store.spark.range(1).select(load_id, reason), arguments.as_of
    )


def _retract_superseded(store: Store, arguments: Namespace) -> None:
    """Take back the loads whose file was later loaded again."""
    retract.retract_superseded_loads(store, arguments.as_of)


def _compact(store: Store, arguments: Namespace) -> None:
    """Fold small files into large ones, and print the folders that the latest snapshot doesn't need."""
    compact.compact(store)
    print(*store.unused_folders(), sep="\n")


def _dedupe(store: Store, arguments: Namespace) -> None:
    """Write the table distinct_flights."""
    compact.dedupe_flights(store, table_scan(store.snapshot(), "flights"))


def _upsert(store: Store, arguments: Namespace) -> None:
    """Merge the new loads into the table current_flights."""
    apply_new_loads(store)


def _sketch(store: Store, arguments: Namespace) -> None:
    """Write the daily sketches that the report approx_unique_transponders reads."""
    store_sketches(store, table_scan(store.snapshot(), "flights"))


def _export(store: Store, arguments: Namespace) -> None:
    """Write the flights to a folder as monthly .csv.gz files."""
    export.monthly_csv_export(table_scan(store.snapshot(), "flights"), arguments.folder)


def _feed(store: Store, arguments: Namespace) -> None:
    """Add the new loads to the flights table of a folder, for streams to follow."""
    export.export_new_loads(store, table_path(arguments.folder, "flights"))


def _follow(store: Store, arguments: Namespace) -> None:
    """Run a streaming job on the tables of a folder, and keep its result in the store."""
    job = STREAMS[arguments.name]
    streams = (
        stream_table(store.spark, arguments.folder, name)
        for name in get_required_tables(job)
    )
    job(store, *streams, every=arguments.every).awaitTermination()


def _report(store: Store, arguments: Namespace) -> None:
    """Run a report on the store. Tables that the store lacks are read from --tables."""
    report = REPORTS[arguments.name]
    snapshot = store.snapshot(arguments.version)

    def table(name: str) -> DataFrame:
        if name in snapshot or (name == "flight_loads" and "load_log" in snapshot):
            return table_scan(snapshot, name)
        if arguments.tables and name in SCHEMAS:
            return read_table(store.spark, arguments.tables, name)
        raise SystemExit(
            f"{arguments.name} reads the table {name}, which the store doesn't have."
        )

    _write_or_show(report(*map(table, get_required_tables(report))), arguments)


def _sql(store: Store, arguments: Namespace) -> None:
    """Run a Spark SQL query on the tables of the store."""
    register_views(store.snapshot(arguments.version))
    _write_or_show(store.spark.sql(arguments.query), arguments)


def _write_or_show(result: DataFrame, arguments: Namespace) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


_ARGUMENTS = {
    "folder": {},
    "load_id": {"type": int, "nargs": "+"},
    "query": {},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the time to stamp; by default the current UTC time",
    },
    "--bucket": {
        "required": True,
        "help": "the name by which the notifications know the folder",
    },
    "--bytes-per-commit": {
        "type": int,
        "default": CommitBound.size,
        "help": "commit after so many bytes",
    },
    "--copy": {
        "action": "store_true",
        "help": "copy the flights instead of using them where they lie",
    },
    "--every": {"help": "keep running, with this trigger interval, such as '1 minute'"},
    "--files-per-commit": {
        "type": int,
        "default": CommitBound.files,
        "help": "commit after so many files",
    },
    "--output": {
        "help": "a new folder for the whole result as Parquet; otherwise the first rows are printed"
    },
    "--quarantine": {
        "action": "store_true",
        "help": "set bad lines aside instead of rolling back their file",
    },
    "--reason": {"help": "why, for the record"},
    "--suffix": {
        "default": CSV,
        "nargs": "+",
        "help": "the endings of the files to load, such as .csv.gz",
    },
    "--tables": {"help": "a folder of <table>.parquet input tables"},
    "--version": {"type": int, "help": "read this commit instead of the latest"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="airledger", description="Load flight records and report on them."
    )
    parser.add_argument("store", help="the folder of the database")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *arguments: str, names: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        word = command.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(
            word, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        if names:
            subparser.add_argument(
                "name", choices=names, metavar="name", help=", ".join(names)
            )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        return subparser

    add(_setup)
    add(_import, "folder", "--copy")
    add(_bootstrap, "folder", "--as-of")
    loading = (
        "folder",
        "--suffix",
        "--quarantine",
        "--files-per-commit",
        "--bytes-per-commit",
        "--as-of",
    )
    add(_load, *loading)
    add(_watch, *loading, "--every")
    add(_salvage, "folder", "--suffix", "--as-of")
    add(_append, "folder", "--as-of", "--output")
    add(_events, "folder", "--suffix", "--bucket", "--as-of").add_argument(
        "tables", **_ARGUMENTS["--tables"]
    )
    add(_refresh, "--as-of")
    add(_summary)
    add(_reconcile, "--output")
    add(_retract, "load_id", "--reason", "--as-of")
    add(_retract_superseded, "--as-of")
    add(_compact)
    add(_dedupe)
    add(_upsert)
    add(_sketch)
    add(_export, "folder")
    add(_feed, "folder")
    add(_follow, "folder", "--every", names=sorted(STREAMS))
    add(_report, "--tables", "--version", "--output", names=sorted(REPORTS))
    add(_sql, "query", "--version", "--output")
    return parser
