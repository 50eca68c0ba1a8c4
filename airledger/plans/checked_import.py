"""Import already typed flights, such as another system's tables, under the same constraints as a regular load."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger import status
from airledger.functions.times import time_literal, resolve_as_of
from airledger.operators.constraints import count_violations
from airledger.operators.joins import salted_join
from airledger.operators.timeline import SLICE, SlicedTimeline, running_sum
from airledger.plans.reconcile import summary_row_count, with_stored_rows
from airledger.plans.refresh import append_load
from airledger.schema import FLIGHT_SCHEMA, IMPORT_LOG_SCHEMA
from airledger.sources.database import LAST_LOAD_ID, create_tables, last_load_id
from airledger.sources.store import Snapshot, Store, rerun_if_overtaken


@rerun_if_overtaken
def checked_import(
    store: Store, flights: DataFrame, as_of: datetime | None = None
) -> None:
    """Append each ``batch`` of flights, rejecting the entire batch if any row violates a constraint.

    Values are never truncated or filled in. Each batch gets a load ID and an ``import_log`` entry, committed
    atomically with the rows and the updated summary. Batches are identified by name, with null treated as the empty
    string. Previously imported batches are skipped, so the job is safe to rerun; rejected batches are revalidated.
    """
    typed_columns = (F.col(field.name).cast(field.dataType) for field in FLIGHT_SCHEMA)
    flights = flights.select(
        F.expr("coalesce(CAST(batch AS string), '') AS batch"), *typed_columns
    )
    as_of = resolve_as_of(as_of)
    is_imported = F.col("status") == status.IMPORTED
    with store.transaction() as transaction:
        create_tables(transaction)
        transaction.create("import_log", IMPORT_LOG_SCHEMA)
        previous_imports = transaction.read("import_log").filter(is_imported)
        previous_load_id = last_load_id(transaction)
        violation_counts = count_violations(flights, "batch").join(
            previous_imports, "batch", "left_anti"
        )
        sliced_batches = violation_counts.withColumn(
            SLICE, F.pmod(F.hash("batch"), 4096)
        )
        numbered_batches = SlicedTimeline([], [SLICE, "batch"]).running(
            sliced_batches, number=running_sum(F.lit(1))
        )
        log_columns = {
            "load_id": F.col("number") + previous_load_id,
            "status": F.when(F.col("bad_rows") > 0, status.REFUSED).otherwise(
                status.IMPORTED
            ),
            "imported_at": time_literal(as_of),
        }
        log_entries = transaction.append(
            "import_log", numbered_batches.withColumns(log_columns)
        )
        batch_count, imported_count = log_entries.select(
            F.count("*"), F.count_if(is_imported)
        ).first()
        transaction.marks[LAST_LOAD_ID] = previous_load_id + batch_count
        if imported_count:
            accepted_batches = log_entries.filter(is_imported).select(
                "batch", "load_id", "rows_offered"
            )
            append_load(
                transaction,
                salted_join(flights, accepted_batches, ["batch"], "rows_offered"),
                as_of,
            )


def import_report(snapshot: Snapshot) -> DataFrame:
    """Return each ``import_log`` entry with its actual stored row count and the summary's row count."""
    log_entries = with_stored_rows(snapshot, snapshot.read("import_log"))
    validation_columns = "batch", "status", "rows_offered", "bad_rows", "bad_columns"
    return log_entries.select(
        *validation_columns, "rows_stored", summary_row_count(snapshot)
    )
