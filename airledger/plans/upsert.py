"""Copy-on-write upserts and deletes that rewrite only the files containing matched rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from airledger.functions.times import week_of
from airledger.session import get_shuffle_partitions
from airledger.sources.scratch import Scratch
from airledger.sources.store import Transaction

MergeFn = Callable[[DataFrame], DataFrame]


def get_week_partitions(df: DataFrame, time_column: str) -> list[str]:
    """Collect the distinct week partition values. Their number is bounded by the date range, not the row count."""
    return [
        week
        for (week,) in df.select(week_of(time_column).cast("string"))
        .distinct()
        .collect()
    ]


def replace_matches(
    transaction: Transaction,
    table: str,
    source_keys: DataFrame,
    on: list[str] | Column,
    merge_fn: MergeFn,
    partition_by: Column | None = None,
    partitions: Sequence[str] | None = None,
    whole_files: bool = False,
) -> None:
    """Replace the stored rows that match ``source_keys`` with the result of applying ``merge_fn`` to them.

    The search scans only the join columns of the given ``partitions``. Unmatched rows in an affected file are copied
    unchanged. If ``merge_fn`` itself preserves unmatched rows, set ``whole_files`` to pass it the entire files, which
    are then read once and without a join.
    """
    files = transaction.files_with(
        table, lambda df: df.join(source_keys, on, "semi"), partitions
    )
    existing = transaction.take_out(table, files)
    if whole_files:
        merged = merge_fn(existing)
    else:
        merged = merge_fn(existing.join(source_keys, on, "semi")).unionByName(
            existing.join(source_keys, on, "anti")
        )
    transaction.append(table, merged, partition_by)


def upsert_by_week(
    transaction: Transaction,
    table: str,
    changes: DataFrame,
    key_columns: Sequence[str],
    time_column: str,
    merge_fn: MergeFn,
) -> None:
    """Upsert changes into a table partitioned by the week of ``time_column``, which must be in ``key_columns``.

    ``merge_fn`` receives the changes plus all rows of the files containing any changed key. It must return one row per
    key and leave keys with a single row unchanged. The other key columns must not be null.

    Only changes in an existing week partition can match, so only their keys are materialized and looked up.
    """

    def merge_changes(existing: DataFrame) -> DataFrame:
        return merge_fn(changes.unionByName(existing))

    transaction.create(table, changes.schema)
    in_existing_partition = (
        week_of(time_column).cast("string").isin(transaction.parts(table))
    )
    with Scratch(transaction.spark) as scratch:
        source_keys = scratch.save(
            changes.filter(in_existing_partition).select(*key_columns)
        )
        weeks = get_week_partitions(source_keys, time_column)
        # With so few source keys, AQE would coalesce shuffle partitions until a task sorts too many target keys.
        source_keys = source_keys.repartition(
            get_shuffle_partitions(transaction.spark), *key_columns
        )
        if weeks or not changes.isEmpty():
            replace_matches(
                transaction,
                table,
                source_keys,
                list(key_columns),
                merge_changes,
                week_of(time_column),
                weeks,
                whole_files=True,
            )


def delete_rows(
    transaction: Transaction,
    table: str,
    condition: Column,
    partition_by: Column | None = None,
) -> DataFrame:
    """Delete and return the rows matching ``condition``, which must never evaluate to null."""
    files = transaction.files_with(table, lambda df: df.filter(condition))
    existing = transaction.take_out(table, files)
    if files:
        transaction.append(table, existing.filter(~condition), partition_by)
    return existing.filter(condition)
