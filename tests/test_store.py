"""Tests for atomic commits and for the location and cleanup of shared scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from airledger.plans.setup import import_tables, set_up
from airledger.schema import DATABASE_SCHEMAS
from airledger.sources.scratch import Scratch, get_checkpoint_dir
from airledger.sources.store import rerun_if_overtaken
from tests.comparing import parallel_map, to_sorted_tuples
from tests.making import make_dataframe


def numbers(spark, *values):
    return make_dataframe(spark, "number", list(zip(values)))


def test_multi_table_commit_is_atomic(spark, store):
    with store.transaction() as transaction:
        transaction.append("one", numbers(spark, 1))
        transaction.replace("other", numbers(spark, 2))
        assert to_sorted_tuples(transaction.read("one")) == [(1,)]
        assert store.snapshot().tables() == []
    assert store.snapshot().tables() == ["one", "other"]


def test_failed_transaction_rolls_back_and_old_snapshots_remain_readable(spark, store):
    with store.transaction() as transaction:
        transaction.append("table", numbers(spark, 1))
    with pytest.raises(ZeroDivisionError), store.transaction() as transaction:
        transaction.append("table", numbers(spark, 2))
        raise ZeroDivisionError
    assert to_sorted_tuples(store.snapshot().read("table")) == [(1,)]
    assert store.unused_folders() == []

    with store.transaction() as transaction:
        transaction.replace("table", numbers(spark, 3))
    assert to_sorted_tuples(store.snapshot().read("table")) == [(3,)]
    assert to_sorted_tuples(store.snapshot(1).read("table")) == [(1,)]
    assert len(store.unused_folders()) == 2
    assert not set(store.unused_folders()) & set(store.snapshot().folders("table"))


def test_conflicting_commit_fails_without_modifying_table(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as stale_transaction:
        stale_transaction.append("table", numbers(spark, 1))
        with store.transaction() as concurrent_transaction:
            concurrent_transaction.append("table", numbers(spark, 2))
    assert to_sorted_tuples(store.snapshot().read("table")) == [(2,)]


def test_concurrent_writers_commit_without_lost_updates(store):
    @rerun_if_overtaken
    def increment_count(_):
        with store.transaction() as transaction:
            transaction.marks["count"] = transaction.marks.get("count", 0) + 1

    parallel_map(increment_count, range(40))
    assert (store.snapshot().version, store.snapshot().marks) == (40, {"count": 40})


def test_partition_overwrite_preserves_files_in_other_partitions(spark, store):
    partition_expr = F.expr("number div 10")
    with store.transaction() as transaction:
        transaction.append("table", numbers(spark, 1, 11, 21), partition_expr)
    with store.transaction() as transaction:
        transaction.replace(
            "table", numbers(spark, 12), partition_expr, parts=["1", "2"]
        )
    assert to_sorted_tuples(store.snapshot().read("table")) == [(1,), (12,)]
    assert to_sorted_tuples(store.snapshot().read("table", ["1", "7"])) == [(12,)]
    assert store.snapshot(1).folders("table", ["0"]) == store.snapshot(2).folders(
        "table", ["0"]
    )
    assert store.unused_folders() == []


def test_snapshot_defaults_to_latest_version(store):
    for version in range(1, 20):
        with store.transaction() as transaction:
            transaction.marks["count"] = version
        assert (store.snapshot().version, store.snapshot().marks) == (
            version,
            {"count": version},
        )


def test_setup_is_idempotent(store):
    set_up(store)
    set_up(store)
    assert (store.snapshot().version, store.snapshot().tables()) == (
        1,
        sorted(DATABASE_SCHEMAS),
    )
    assert store.snapshot().schema("flights") == DATABASE_SCHEMAS["flights"]


def test_second_import_is_rejected(store, awkward_tables):
    import_tables(store, awkward_tables, ["flights"])
    with pytest.raises(ValueError, match="already has loads"):
        import_tables(store, awkward_tables, ["flights"])


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(
    spark, configure, tmp_path
):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    configure("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "someone else's").touch()
    with Scratch(spark) as scratch:
        saved_df, metrics = scratch.save_and_measure(
            numbers(spark, 1, 2), total=F.sum("number")
        )
        assert (to_sorted_tuples(saved_df), metrics) == ([(1,), (2,)], {"total": 3})
        assert Path(scratch.location.removeprefix("file:")).parent == tmp_path
    assert [path.name for path in tmp_path.iterdir()] == ["someone else's"]


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
