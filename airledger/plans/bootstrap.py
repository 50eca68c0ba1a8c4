"""Initial setup and load for a new installation."""

from datetime import datetime

from pyspark.sql import DataFrame

from airledger.plans.ingest import atomic_load_refresh
from airledger.plans.serve import summary_lookup, summary_response
from airledger.plans.setup import set_up
from airledger.sources.landing import GZIP_CSV, LandingFolder
from airledger.sources.store import Store


def bootstrap_first_load(
    store: Store, archive_folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Create the tables, load the ``.csv.gz`` archives and return the resulting summary response, if any."""
    set_up(store)
    atomic_load_refresh(
        store, LandingFolder(store.spark, archive_folder, GZIP_CSV), as_of
    )
    return summary_response(summary_lookup(store.snapshot().read("flight_metrics")))
