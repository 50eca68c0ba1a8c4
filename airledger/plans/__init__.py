"""Batch jobs that modify a store or write files.

The ``run_*`` functions are trial runs. Each runs its job on a directory of input tables, using its own temporary
store in scratch space, and returns the resulting data.
"""

from datetime import datetime

from pyspark.sql import SparkSession

from airledger.sources.scratch import Scratch
from airledger.sources.store import Store

DEFAULT_AS_OF = datetime(2024, 6, 1)
"""Default timestamp for trial runs, fixed so that their output is deterministic."""


def create_temp_store(spark: SparkSession) -> Store:
    """Create an empty store that lasts until the application ends."""
    return Store(spark, Scratch(spark).child("store"))
