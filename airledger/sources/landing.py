"""Landing sources for pending uploads: files in a folder, or their raw text in tables.

Both sources list uploads with ``file_id``, ``bucket``, ``object_key``, ``landed_at``, ``size`` in bytes (0 if
unknown) and ``ignored``, which is true if the key lacks the expected suffix.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.times import from_epoch_seconds
from airledger.operators.lines import (
    validate_lines,
    data_lines,
    format_file_error,
    select_raw_rows,
    split_lines,
)
from airledger.operators.pruning import build_in_filter
from airledger.sources.file_tree import FileTree
from airledger.sources.folder import Folder
from airledger.sources.scratch import Scratch, materialize
from airledger.sources.tables import read_tables

CSV = ".csv"
GZIP_CSV = ".csv.gz"

UPLOAD_COLUMNS = ("file_id", "bucket", "object_key", "landed_at", "ignored")

_LARGE_ARCHIVE_BYTES = 16 * 2**20
_LINES_PER_CHUNK = 4096


class LandingSource(Protocol):
    """Source interface required by the load jobs."""

    def uploads(self) -> DataFrame:
        """Return one row per upload."""

    def fetch(self, uploads: DataFrame, scratch: Scratch) -> DataFrame:
        """Return the validated data lines of one commit's uploads, materialized so they are parsed only once.

        Every line has a ``file_id``. ``line_no`` is only guaranteed for invalid lines.
        """


@dataclass(frozen=True)
class LandingTables:
    """Landing source backed by the ``landing_files`` and ``landing_lines`` tables, which a collector populates."""

    files: DataFrame
    lines: DataFrame
    suffix: str = CSV

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, suffix: str = CSV
    ) -> "LandingTables":
        """Read both landing tables from ``data_dir``."""
        return cls(
            *read_tables(spark, data_dir, "landing_files", "landing_lines"), suffix
        )

    def uploads(self) -> DataFrame:
        return self.files.withColumns(
            {"size": F.lit(0), "ignored": ~F.col("object_key").endswith(self.suffix)}
        )

    def fetch(self, uploads: DataFrame, scratch: Scratch) -> DataFrame:
        file_filter = build_in_filter(uploads.filter("NOT ignored").select("file_id"))
        return scratch.save(validate_lines(data_lines(self.lines).filter(file_filter)))


class LandingFolder:
    """Landing source backed by a directory tree. All files are listed regardless of name, including empty ones.

    An upload is a single file, or a folder named like a file that contains sequential parts (``big.csv/part-0001``,
    ``big.csv.gz/part-0001.gz``) with the header in the first. Parts allow parallel decompression. Uploads must be
    moved into place atomically. An upload is identified by its location, modification time and size, so overwriting
    a key creates a new upload.

    Lines are split by :mod:`airledger.operators.lines` because Spark's CSV reader drops empty lines, reads blank
    fields as null and can't report the line number of an error.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        suffix: str | Sequence[str] = CSV,
        bucket: str = "",
        block_bytes: int = 32 * 2**20,
    ):
        """``bucket`` identifies this folder in notifications. Each task reads about ``block_bytes``."""
        self.spark = spark
        self.bucket = bucket
        self.block_bytes = block_bytes
        self.folder = Folder(spark, location)
        self.tree = FileTree.at(self.folder.resolved())
        self._endings = "|".join(
            rf"\Q{ext}\E" for ext in ([suffix] if isinstance(suffix, str) else suffix)
        )

    def stream(self) -> DataFrame:
        """Return a stream that lists the folder's current files in each micro-batch. Pass it to :meth:`uploads`."""
        return self.tree.files(
            self.spark.readStream.load(
                format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
            )
        )

    def uploads(self, files: DataFrame | None = None) -> DataFrame:
        """Return one row per upload with its ``files``. Materialize it to avoid relisting the folder on each action."""
        files = (
            self.tree.files(self.spark.range(1, numPartitions=1))
            if files is None
            else files
        )
        part_pattern = rf"(?<={self._endings})(?:(?<=\.gz)/part-[^/]*\d\.gz|(?<!\.gz)/part-[^/]*\d)\z"
        uploads = files.groupBy(
            F.regexp_replace("path", part_pattern, "").alias("object_key")
        ).agg(
            F.max("modified").alias("modified"),
            F.sum("size").alias("size"),
            F.sort_array(F.collect_list(F.struct(*files.columns))).alias("files"),
        )
        file_id = F.format_string(
            "%s%s@%d+%d", F.lit(self.folder.child("")), "object_key", "modified", "size"
        )
        return uploads.select(
            file_id.alias("file_id"),
            F.lit(self.bucket).alias("bucket"),
            "object_key",
            from_epoch_seconds(F.expr("modified div 1000")).alias("landed_at"),
            "size",
            (~F.col("object_key").rlike(rf"(?:{self._endings})\z")).alias("ignored"),
            "files",
        )

    def fetch(self, uploads: DataFrame, scratch: Scratch) -> DataFrame:
        """Read and validate data lines. A corrupt archive or a file replaced since listing adds an invalid line."""
        validated = validate_lines(self._text(uploads, "file_id"))
        validated = scratch.save(
            validated.withColumn(
                "problems", F.coalesce(format_file_error("fault"), "problems")
            )
        )
        invalid_lines = _with_line_numbers(
            validated.filter("problems IS NOT NULL"), _compute_block_offsets(validated)
        )
        lines = invalid_lines.unionByName(
            validated.filter("problems IS NULL"), allowMissingColumns=True
        )
        return lines.drop("block", "row", "fault")

    def fetch_raw(
        self, uploads: DataFrame, scratch: Scratch
    ) -> tuple[DataFrame, DataFrame]:
        """Return line-numbered raw rows for readable uploads, and the ``fault`` of each unreadable ``file_id``."""
        lines = scratch.save(split_lines(self._text(uploads, "file_id", "object_key")))
        faults = (
            lines.filter("fault IS NOT NULL")
            .groupBy("file_id")
            .agg(F.max("fault").alias("fault"))
        )
        return (
            _with_line_numbers(
                select_raw_rows(lines),
                _compute_block_offsets(lines).join(faults, "file_id", "left_anti"),
            ),
            faults,
        )

    def scan(self) -> DataFrame:
        """Lazily read every data ``line`` with its ``object_key``. An unreadable file fails the query."""
        read_error = F.raise_error(
            F.format_string("%s can't be read: %s", "object_key", "fault")
        )
        line = F.when(F.col("fault").isNull(), F.col("line")).otherwise(read_error)
        return self._text(materialize(self.uploads()), "object_key").select(
            "object_key", line.alias("line")
        )

    def _text(self, uploads: DataFrame, *carried: str) -> DataFrame:
        """Read the data lines and non-UTF-8 headers of materialized uploads, numbered by ``row`` per ``block``."""
        blocks = self._cut(uploads.filter("NOT ignored"), carried)
        is_large = F.col("path").endswith(".gz") & (
            F.col("size") > _LARGE_ARCHIVE_BYTES
        )
        n_total, n_large, size = blocks.select(
            F.count("*"), F.count_if(is_large), F.expr("sum(end - start)")
        ).first()
        n_tasks = max(
            self.spark.sparkContext.defaultParallelism,
            math.ceil((size or 0) / self.block_bytes),
        )

        def read_blocks(cond: Column, n_blocks: int) -> DataFrame:
            return self.tree.lines(
                blocks.filter(cond).repartition(max(1, min(n_tasks, n_blocks))),
                [*carried, "block"],
            )

        lines = read_blocks(~is_large, n_total - n_large)
        if n_large:
            # Gzip isn't splittable, so repartition after decompression to parallelize parsing, the dominant cost.
            chunk_id = F.floor(F.col("row") / _LINES_PER_CHUNK)
            lines = lines.union(
                read_blocks(is_large, n_large).repartition(*carried, "block", chunk_id)
            )
        lines = lines.withColumn(
            "row", F.expr("row - if(block = 0 AND fault IS NULL, 1, 0)")
        )
        return lines.filter((F.col("row") > 0) | ~F.is_valid_utf8("line"))

    def _cut(self, uploads: DataFrame, carried: Sequence[str]) -> DataFrame:
        """Split uploads into byte ranges. ``block`` IDs start at 0 and increase monotonically within each upload."""
        files = uploads.select(
            *carried, F.posexplode("files").alias("piece", "file")
        ).select("*", "file.*")
        block_size = F.when(F.col("path").endswith(".gz"), F.col("size") + 1).otherwise(
            self.block_bytes
        )
        start_offsets = F.sequence(
            F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), block_size
        )
        return files.select(
            "*", F.posexplode(start_offsets).alias("number", "start")
        ).select(
            *carried,
            "file.*",
            "start",
            F.least(F.col("start") + block_size, "size").alias("end"),
            F.expr("shiftleft(CAST(piece AS bigint), 32) + number AS block"),
        )


def _compute_block_offsets(lines: DataFrame) -> DataFrame:
    """Compute each block's line offset within its upload as ``before``, counting the header."""
    running_total = F.sum("rows").over(Window.partitionBy("file_id").orderBy("block"))
    block_counts = lines.groupBy("file_id", "block").agg(F.max("row").alias("rows"))
    return block_counts.select(
        "file_id", "block", (running_total - F.col("rows") + 1).alias("before")
    )


def _with_line_numbers(lines: DataFrame, offsets: DataFrame) -> DataFrame:
    """Add ``line_no`` from the block offsets, without sorting a file or moving it to a single partition."""
    return (
        lines.join(offsets, ["file_id", "block"])
        .withColumn("line_no", F.expr("before + row"))
        .drop("before")
    )


def csv_scan(spark: SparkSession, location: str) -> DataFrame:
    """Read the 16-field lines of all ``.csv`` files under a folder as string columns, with their ``object_key``."""
    return select_raw_rows(split_lines(LandingFolder(spark, location, CSV).scan()))


def gzip_csv_scan(spark: SparkSession, location: str) -> DataFrame:
    """Read ``.csv.gz`` archives like :func:`csv_scan`, decompressing them on the executors."""
    return select_raw_rows(split_lines(LandingFolder(spark, location, GZIP_CSV).scan()))
