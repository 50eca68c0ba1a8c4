"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from datetime import datetime
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from airledger.functions.times import from_epoch_seconds
from airledger.operators.joins import look_up, salted_join
from airledger.operators.lines import constraint_check, typed_projection
from airledger.operators.summary import compute_metrics, compute_totals
from airledger.operators.timeline import apply_over_timelines, running_sum
from airledger.plans.serve import run_summary_json
from airledger.plans.upsert import upsert_by_week
from airledger.reports.estimates.one_pass import (
    approx_duration_quantiles,
    approx_popular_routes,
)
from airledger.reports.fleet.sequences import stitch_split_tracks
from airledger.reports.summary.history import table_scan_as_of
from airledger.sources.tables import read_table, read_tables
from tests.comparing import to_sorted_tuples
from tests.making import NOON, make_dataframe

JVM_HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def explain(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)

    def get_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


def test_summary_scans_three_columns_once_and_shuffles_only_partial_aggregates(
    spark, awkward_tables, explain
):
    plan = explain(
        compute_metrics(compute_totals(read_table(spark, awkward_tables, "flights")))
    )
    scanned_columns = re.findall(
        r"(\w+):", ",".join(re.findall("ReadSchema: struct<(.*)>", plan))
    )
    assert sorted(scanned_columns) == ["destination", "icao24", "lastseen"]
    assert (
        len(re.findall("Exchange .*\n.*partial_", plan)) == plan.count("Exchange") == 2
    )


def test_serving_reads_only_the_summary_row(spark, awkward_tables, explain):
    plan = explain(run_summary_json(spark, awkward_tables))
    assert plan.count("FileScan") == 1
    assert "EqualTo(id,1)" in plan


@pytest.mark.parametrize("operator", [typed_projection, constraint_check])
def test_line_validation_uses_single_codegen_stage(
    spark, awkward_tables, explain, operator
):
    code = explain(
        operator(read_table(spark, awkward_tables, "landing_lines")), "codegen"
    )
    (max_method_size,) = re.findall(r"maxMethodCodeSize:(\d+)", code)
    assert int(max_method_size) < JVM_HUGE_METHOD_LIMIT
    assert code.count("Double.valueOf") == 6


def test_as_of_scan_pushes_down_load_id_filter(spark, awkward_tables, explain):
    df = table_scan_as_of(
        *read_tables(spark, awkward_tables, "flights", "flight_loads"),
        datetime(2024, 3, 15),
    )
    assert "LessThanOrEqual(load_id," in explain(df)


@pytest.mark.parametrize("report", [approx_popular_routes, approx_duration_quantiles])
def test_sketches_preserve_scan_parallelism(spark, awkward_tables, explain, report):
    plan = explain(report(read_table(spark, awkward_tables, "flights")))
    assert "Coalesce " not in plan and (
        plan.count("FileScan"),
        plan.count("Exchange"),
    ) == (1, 2)


def test_upsert_reads_updates_twice_and_rewrites_files_without_join(
    spark, store, explain
):
    read_count = spark.sparkContext.accumulator(0)
    count_reads = F.udf(
        lambda: read_count.add(1) or True, "boolean"
    ).asNondeterministic()
    updates_df = make_dataframe(spark, "key at n", [("a", NOON, 1)]).filter(
        count_reads()
    )

    def sum_by_key(df):
        return df.groupBy("key", "at").agg(F.sum("n").alias("n"))

    with store.transaction() as transaction:
        transaction.append = Mock(wraps=transaction.append)
        for batch_df in (
            make_dataframe(spark, "key at n", [("a", NOON, 2), ("b", NOON, 5)]),
            updates_df,
        ):
            upsert_by_week(
                transaction, "totals", batch_df, ["key", "at"], "at", sum_by_key
            )
    assert to_sorted_tuples(store.snapshot().read("totals")) == [
        ("a", NOON, 3),
        ("b", NOON, 5),
    ]
    assert read_count.value == 2
    plan = explain(transaction.append.call_args.args[1])
    assert "Join" not in plan and (plan.count("FileScan"), plan.count("Exchange")) == (
        1,
        1,
    )


def test_non_skewed_transponders_are_shuffled_once(spark, awkward_tables, explain):
    assert (
        explain(
            stitch_split_tracks(read_table(spark, awkward_tables, "flights"))
        ).count("Exchange")
        == 1
    )


def test_skewed_transponder_is_distributed_across_partitions(spark, configure):
    def add_row_number_and_partition_id(df, timeline):
        return timeline.running(df, place=running_sum(F.lit(1))).withColumn(
            "task", F.spark_partition_id()
        )

    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(30_000).withColumns(
        {"key": F.lit("000000"), "at": from_epoch_seconds(F.expr("id * 60"))}
    )
    partition_counts = (
        apply_over_timelines(df, "key", ["at"], add_row_number_and_partition_id)
        .filter("place = id + 1")
        .groupBy("task")
        .count()
    )
    total_rows, max_partition_rows = partition_counts.select(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 30_000
    assert max_partition_rows < total_rows / 5


@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_salted_join_distributes_hot_key_regardless_of_session_config(
    spark, configure, hot
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(30_000).selectExpr("id", f"if(id < 28000, {hot}, id) AS key")
    joined_df = salted_join(
        df, df.dropna().groupBy("key").count(), ["key"], "count", "left"
    )
    partition_counts = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.count("count").alias("met")
    )
    total_rows, matched_rows, max_partition_rows = partition_counts.select(
        F.sum("rows"), F.sum("met"), F.max("rows")
    ).first()
    assert (total_rows, matched_rows) == (30_000, 2_000 if hot == "NULL" else 30_000)
    assert max_partition_rows < total_rows / 5


def test_lookup_uses_skew_join_when_too_large_to_broadcast(spark, configure, explain):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "id", "greatest(id - 28000, 0) AS key"
    )
    joined_df = look_up(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in explain(joined_df)
