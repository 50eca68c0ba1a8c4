"""Tests for load retraction, compaction, upserts and CSV export."""

import gzip
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from airledger.plans.checked_import import checked_import, import_report
from airledger.plans.compact import compact
from airledger.plans.current_flights import (
    CURRENT_FLIGHTS,
    UNKEYED_FLIGHTS,
    apply_loads,
    apply_new_loads,
)
from airledger.plans.export import monthly_csv_export, read_export
from airledger.plans.incremental import incremental_summary, take_loads
from airledger.plans.ingest import atomic_load_refresh
from airledger.plans.retract import (
    retract_loads,
    retract_superseded_loads,
    retraction_report,
)
from airledger.plans.setup import import_tables
from airledger.schema import POSITION_COLUMNS, TEXT_COLUMNS
from airledger.sources.database import table_scan
from airledger.sources.folder import Folder
from airledger.sources.landing import LandingFolder
from tests.comparing import to_sorted_tuples
from tests.making import (
    AS_OF,
    HEADER,
    NOON,
    flight,
    make_dataframe,
    write_upload,
    line,
    table,
    write_tables,
)


def import_reloaded_key(store, base_dir):
    tables = {
        "flights": [
            flight(load_id=1, icao24="old"),
            flight(load_id=1),
            flight(load_id=2),
            flight(load_id=3),
        ],
        "flight_loads": [(1, "a.csv", NOON), (2, "b.csv", NOON), (3, "a.csv", NOON)],
    }
    import_tables(store, write_tables(base_dir / "tables", tables), list(tables))


def test_retraction_does_not_rewrite_flights_and_persists_across_loads(
    spark, store, inbox, tmp_path
):
    import_reloaded_key(store, tmp_path)
    retract_superseded_loads(store, AS_OF)
    retract_superseded_loads(store)
    assert store.snapshot().version == 2
    assert store.snapshot().folders("flights") == store.snapshot(1).folders("flights")
    assert to_sorted_tuples(store.snapshot().read("retracted_loads")) == [
        (1, "superseded by load 3", 2, AS_OF)
    ]

    write_upload(inbox, "c.csv", line())
    atomic_load_refresh(store, LandingFolder(spark, inbox))
    visible_rows = to_sorted_tuples(table_scan(store.snapshot(), "flights"))
    compact(store)
    assert to_sorted_tuples(store.snapshot().read("flights")) == visible_rows
    assert len(store.snapshot().folders("flights")) == 1
    assert to_sorted_tuples(retraction_report(store.snapshot())) == [
        (1, 2, 3, flight()["lastseen"], 1, "KLAX")
    ]


def test_compaction_skips_large_writes_without_retracted_rows(spark, store):
    with store.transaction() as transaction:
        for load_ids in ([1, 2], [3]):
            transaction.append(
                "flights",
                table(
                    spark, "flights", [flight(load_id=load_id) for load_id in load_ids]
                ),
            )
    retract_loads(store, make_dataframe(spark, "load_id reason", [(1, "wrong file")]))
    before = store.snapshot()
    compact(store, small_bytes=0)
    compact(store, small_bytes=0)
    assert store.snapshot().version == before.version + 1
    assert to_sorted_tuples(store.snapshot().read("flights").select("load_id")) == [
        (2,),
        (3,),
    ]
    assert (
        len(set(store.snapshot().folders("flights")) & set(before.folders("flights")))
        == 1
    )


def test_compaction_rewrites_only_files_with_retracted_rows(spark, store):
    with store.transaction() as transaction:
        flights = table(
            spark, "flights", [flight(load_id=load_id) for load_id in range(1, 7)]
        )
        original_files = set(
            transaction.append(
                "flights", flights.repartitionByRange(3, "load_id")
            ).inputFiles()
        )
    retract_loads(store, make_dataframe(spark, "load_id reason", [(3, "wrong file")]))
    compact(store, small_bytes=0)
    compacted_df = store.snapshot().read("flights")
    assert to_sorted_tuples(compacted_df.select("load_id")) == list(
        zip([1, 2, 4, 5, 6])
    )
    assert (
        len(original_files),
        len(original_files & set(compacted_df.inputFiles())),
    ) == (3, 2)
    assert not any("/flights/" in folder for folder in store.unused_folders())


def test_retraction_restores_previous_version_in_current_flights(
    spark, store, tmp_path
):
    flights = [
        flight(callsign="OLD"),
        *(flight(icao24=address, load_id=2) for address in ("a00001", "new", "")),
    ]
    import_tables(
        store, write_tables(tmp_path / "tables", {"flights": flights}), ["flights"]
    )
    apply_new_loads(store)
    retract_loads(store, make_dataframe(spark, "load_id reason", [(2, "wrong file")]))
    assert to_sorted_tuples(
        store.snapshot().read(CURRENT_FLIGHTS).select("callsign", "load_id")
    ) == [("OLD", 1)]
    assert store.snapshot().read(UNKEYED_FLIGHTS).isEmpty()


def test_prunes_partitions_with_over_a_thousand_new_loads_and_a_late_load(
    spark, store, tmp_path
):
    folder = tmp_path / "flights"
    table(
        spark, "flights", [flight(load_id=1), flight(load_id=5000)]
    ).write.partitionBy("load_id").parquet(str(folder))
    write_upload(
        folder, "load_id=2/unreadable.parquet", "made up for the test, and no Parquet"
    )
    load_ids_df = make_dataframe(spark, "load_id", list(zip([1, *range(4000, 5200)])))
    take_loads(
        store,
        spark.read.schema(table(spark, "flights", []).schema).parquet(str(folder)),
        load_ids_df,
    )
    assert to_sorted_tuples(
        incremental_summary(store.snapshot()).select("row_count", "loads_taken")
    ) == [(2, 1201)]


def test_import_rejects_constraint_violations(spark, store, tmp_path):
    flights = table(
        spark,
        "flights",
        [flight(), flight(number="never seen"), flight(origin="TOOLONG")],
    )
    flights = flights.withColumn(
        "lastseen", F.expr("if(number = 'never seen', NULL, lastseen)")
    )
    flights.write.parquet(str(tmp_path / "flights.parquet"))
    with pytest.raises(
        ValueError, match="2 flights break the limits on lastseen, origin"
    ):
        import_tables(store, str(tmp_path), ["flights"])
    assert store.snapshot().version == 0


def test_batch_import_is_idempotent_and_accepts_corrected_batches(spark, store):
    flights = table(
        spark,
        "flights",
        [flight(number=None), flight(number="b"), flight(number="b", load_id=2)],
    )
    valid_df = flights.withColumn("batch", F.col("number"))
    for input_df in (
        valid_df.withColumn("day", F.expr("if(load_id = 2, NULL, day)")),
        valid_df,
    ):
        checked_import(store, input_df)
    assert to_sorted_tuples(import_report(store.snapshot())) == [
        ("", "imported", 1, 0, [], 1, 3),
        ("b", "imported", 2, 0, [], 2, 3),
        ("b", "refused", 2, 1, ["day"], 0, 3),
    ]


def test_retracted_load_does_not_supersede_earlier_loads(spark, store, tmp_path):
    import_reloaded_key(store, tmp_path)
    retract_loads(store, make_dataframe(spark, "load_id reason", [(3, "wrong file")]))
    retract_superseded_loads(store)
    assert to_sorted_tuples(
        table_scan(store.snapshot(), "flights").select("load_id")
    ) == [(1,), (1,), (2,)]


def test_upsert_is_idempotent_and_rewrites_only_affected_weeks(spark, store):
    later = NOON + timedelta(weeks=2)
    first_df = table(
        spark,
        "flights",
        [flight(), flight(firstseen=later), flight(icao24=""), flight(icao24=None)],
    )
    second_df = table(
        spark,
        "flights",
        [flight(icao24="A00001", firstseen=later, callsign=None, load_id=2)],
    )
    for batch_df in (first_df, second_df, second_df, first_df):
        apply_loads(store, batch_df)
    current_df = (
        store.snapshot().read(CURRENT_FLIGHTS).select("firstseen", "icao24", "callsign")
    )
    assert to_sorted_tuples(current_df) == [
        (NOON, "a00001", "AAA101"),
        (later, "A00001", None),
    ]
    assert store.snapshot().read(UNKEYED_FLIGHTS).count() == 2
    unaffected_folders = [
        store.snapshot(version).folders(CURRENT_FLIGHTS, ["2024-01-01"])
        for version in (1, 2)
    ]
    assert unaffected_folders[0] == unaffected_folders[1] != []


def test_upsert_preserves_unmatched_rows_and_handles_edge_case_batches(spark, store):
    def make_batch(*flights):
        df = table(spark, "flights", list(flights))
        return df.withColumn(
            "firstseen", F.expr("if(icao24 = 'timeless', NULL, firstseen)")
        )

    apply_loads(store, make_batch())
    assert not store.root.holds(CURRENT_FLIGHTS)
    unrelated = flight(icao24="B00002", callsign=None, altitude_1=None)
    apply_loads(
        store, make_batch(flight(), unrelated, unrelated, flight(icao24="timeless"))
    )
    corrected = flight(callsign="", load_id=2)
    next_week = NOON + timedelta(weeks=1)
    apply_loads(
        store, make_batch(corrected, corrected, flight(icao24="timeless", load_id=2))
    )
    apply_loads(store, make_batch(flight(firstseen=next_week, load_id=3)))
    current_df = (
        store.snapshot()
        .read(CURRENT_FLIGHTS)
        .select("icao24", "load_id", "firstseen", "callsign", "altitude_1")
    )
    assert to_sorted_tuples(current_df) == [
        ("B00002", 1, NOON, None, None),
        ("a00001", 2, NOON, "", 0.0),
        ("a00001", 3, next_week, "AAA101", 0.0),
        ("timeless", 1, None, "AAA101", 0.0),
        ("timeless", 2, None, "AAA101", 0.0),
    ]


def test_export_uses_landing_format_and_overwrites_only_affected_months(
    spark, tmp_path
):
    folder = tmp_path / "export"
    february = date(2024, 2, 1)
    monthly_csv_export(
        table(spark, "flights", [flight(), flight(day=february), flight(day=february)]),
        str(folder),
    )
    edge_case = flight(
        day=february, callsign=' A,"B', number="", icao24=None, altitude_2=None
    )
    monthly_csv_export(table(spark, "flights", [edge_case]), str(folder))

    assert to_sorted_tuples(
        read_export(spark, str(folder)).groupBy("month").count()
    ) == [("2024-01", 1), ("2024-02", 1)]
    (gzip_path,) = (folder / "month=2024-02").glob("*.csv.gz")
    expected_line = line(
        day=february, callsign='" A,""B"', number="", icao24="\\N", altitude_2=""
    )
    assert (
        gzip.decompress(gzip_path.read_bytes()).decode()
        == f"{HEADER}\n{expected_line}\n"
    )


def test_next_export_restores_month_partition_missing_after_crash(
    spark, tmp_path, monkeypatch
):
    def fail_on_partition_publish(source, name, *args, **kwargs):
        if "/" in name:
            raise ConnectionError
        original_rename(source, name, *args, **kwargs)

    folder = str(tmp_path / "export")
    original_rename = Folder.rename
    monthly_csv_export(table(spark, "flights", [flight()]), folder)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "rename", fail_on_partition_publish)
        monthly_csv_export(table(spark, "flights", [flight(), flight()]), folder)
    monthly_csv_export(table(spark, "flights", [flight(day=date(2024, 2, 1))]), folder)
    assert to_sorted_tuples(read_export(spark, folder).groupBy("month").count()) == [
        ("2024-01", 1),
        ("2024-02", 1),
    ]


def test_read_export_raises_on_invalid_line(spark, tmp_path):
    monthly_csv_export(
        table(spark, "flights", [flight(), flight(origin="TOOLONG")]),
        str(tmp_path / "export"),
    )
    with pytest.raises(SparkRuntimeException, match="origin: too_long"):
        read_export(spark, str(tmp_path / "export")).count()


def test_export_round_trips_random_strings_and_numbers(spark, tmp_path):
    rng, characters = Random(0), " \t\",\\#'N\0\x1a\xa0\ufeffé🛫"

    def make_random_flight():
        strings = {
            name: "".join(rng.choices(characters, k=rng.randrange(5)))
            for name in TEXT_COLUMNS
        }
        numbers = {
            name: rng.uniform(-1, 1) * 10.0 ** rng.randint(-320, 308)
            for name in POSITION_COLUMNS
        }
        return flight(
            **{name: value for name, value in strings.items() if value != "\\N"},
            **numbers,
        )

    flights = table(spark, "flights", [make_random_flight() for _ in range(3000)])
    monthly_csv_export(flights, str(tmp_path))
    assert to_sorted_tuples(
        read_export(spark, str(tmp_path)).drop("month")
    ) == to_sorted_tuples(flights.drop("load_id"))
