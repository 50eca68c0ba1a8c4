"""Temporary tables in the cluster's shared checkpoint directory.

Writing a table and reading it back truncates its lineage, protects it against executor loss, and gives Spark accurate
size statistics, so it is only broadcast in a join when it is small.
"""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession

from airledger.sources.folder import Folder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a session on a single machine may do without one."""
    location = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if location:
        return location
    if spark.sparkContext.master.partition("[")[0] == "local":
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that all executors can read and write."
    )


class Scratch(Folder):
    """A unique temporary folder under the checkpoint directory.

    It is deleted on exit from a ``with`` block, or otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{get_checkpoint_dir(spark)}/airledger-{uuid.uuid4().hex}"
        )
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and return a DataFrame that reads it back."""
        location = self.child(uuid.uuid4().hex)
        df.write.parquet(location)
        return self.spark.read.schema(df.schema).parquet(location)

    def save_and_measure(
        self, df: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict]:
        """Materialize ``df`` with :meth:`save` and return it along with the named aggregates.

        An ``Observation`` would avoid a small job, but hangs if a busy cluster drops the listener event it needs.
        """
        saved_df = self.save(df)
        return (
            saved_df,
            saved_df.select(*(expr.alias(name) for name, expr in aggregates.items()))
            .first()
            .asDict(),
        )


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep the result in scratch storage until the application ends."""
    return Scratch(df.sparkSession).save(df)


def release_shuffle_files(spark: SparkSession) -> None:
    """Trigger a driver GC to remove the shuffle files of materialized tables from executor disks.

    Spark only deletes shuffle files once a GC shows that no plan references them, which may take half an hour.
    """
    spark._jvm.System.gc()
