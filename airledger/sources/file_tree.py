"""List and read a directory tree on the executors, with no restrictions on file names.

Spark's file sources list on a single node, skip empty files and names starting with ``_`` or ``.``, fail on colons,
never revisit a path, and fail the whole job on one corrupt archive. Here, tasks use PyArrow file systems to list
directories and split files into lines. Parsing the lines is left to Spark.
"""

import gzip
import io
import math
import sys
import zlib
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BAD_ARCHIVE = "bad_archive"
REPLACED = "replaced"

_LISTING_SCHEMA = "path string, size bigint, modified bigint"
_FOLDERS_PER_TASK = 16
_READ_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class FileTree:
    """All files under ``root`` on a file system accessible to every executor."""

    file_system: fs.FileSystem
    root: str

    @classmethod
    def at(cls, location: str) -> "FileTree":
        """Create a tree from a qualified Hadoop URI: a mounted folder, HDFS, S3, Google Cloud Storage or Azure."""
        if location.startswith("file:"):
            return cls(fs.LocalFileSystem(), location.removeprefix("file:").rstrip("/"))
        file_system, root = fs.FileSystem.from_uri(
            location.replace("s3a://", "s3://", 1)
        )
        return cls(file_system, root.rstrip("/"))

    def files(self, trigger_df: DataFrame) -> DataFrame:
        """List each file's relative ``path``, ``size`` and ``modified`` time in epoch milliseconds.

        ``trigger_df`` is a single row, or a stream with one row per micro-batch. One task traverses the tree until it
        has found enough folders for all cores, then the rest is listed in parallel.
        """
        n_tasks = trigger_df.sparkSession.sparkContext.defaultParallelism
        root = trigger_df.selectExpr(
            "'' AS path", "CAST(NULL AS bigint) AS size", "0L AS modified"
        )
        entries = root.mapInArrow(
            partial(self._expand, enough=n_tasks * _FOLDERS_PER_TASK), _LISTING_SCHEMA
        )
        return entries.repartition(n_tasks, "path").mapInArrow(
            partial(self._expand, enough=math.inf), _LISTING_SCHEMA
        )

    def lines(self, blocks: DataFrame, carried: Sequence[str]) -> DataFrame:
        """Read the lines in each block, a byte range from ``start`` to ``end`` of a listed file.

        A block contains the lines starting in ``(start, end]``, plus the first line if ``start`` is 0. A ``.gz`` file
        is decompressed and must be a single block. Returns the ``carried`` passthrough columns, the 1-based ``row``
        within the block, and the ``line``. If an archive is corrupt or a file has changed since it was listed, a final
        row reports the error in ``fault``.
        """
        schema = (
            blocks.select(*carried)
            .schema.add("row", "long")
            .add("line", "binary")
            .add("fault", "string")
        )
        lines = blocks.mapInArrow(partial(self._read, carried=list(carried)), schema)
        return lines.withColumn("line", F.col("line").cast("string"))

    def _expand(
        self, batches: Iterable[pa.RecordBatch], enough: float
    ) -> Iterator[pa.RecordBatch]:
        """Expand folders (entries with a null size) breadth-first until none remain or ``enough`` are queued."""
        for batch in batches:
            yield batch.filter(batch["size"].is_valid())
            folders = deque(batch.filter(batch["size"].is_null()).to_pylist())
            while 0 < len(folders) < enough:
                parent = folders.popleft()["path"]
                # The root must exist, but subfolders may be deleted concurrently.
                selector = fs.FileSelector(
                    f"{self.root}/{parent}", allow_not_found=bool(parent)
                )
                entries = [
                    self._entry(info)
                    for info in self.file_system.get_file_info(selector)
                ]
                folders += (entry for entry in entries if entry["size"] is None)
                if files := [entry for entry in entries if entry["size"] is not None]:
                    yield pa.RecordBatch.from_pylist(files, batch.schema)
            yield pa.RecordBatch.from_pylist(list(folders), batch.schema)

    def _entry(self, info: fs.FileInfo) -> dict:
        size = None if info.type == fs.FileType.Directory else info.size or 0
        return {
            "path": info.path[len(self.root) + 1 :],
            "size": size,
            "modified": (info.mtime_ns or 0) // 10**6,
        }

    def _read(
        self, batches: Iterable[pa.RecordBatch], carried: list[str]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_index, block in enumerate(batch.to_pylist()):
                row_offset = 0
                for chunk, fault in self._texts(block):
                    lines = pc.split_pattern(
                        pa.array([chunk.removesuffix(b"\n")], pa.binary()), b"\n"
                    ).values
                    passthrough_cols = {
                        name: pa.repeat(batch[name][block_index], len(lines))
                        for name in carried
                    }
                    row_numbers = np.arange(len(lines)) + row_offset + 1
                    row_offset = row_offset + len(lines)
                    faults = pa.repeat(pa.scalar(fault, pa.string()), len(lines))
                    yield pa.record_batch(
                        passthrough_cols
                        | {"row": row_numbers, "line": lines, "fault": faults}
                    )

    def _texts(self, block: dict) -> Iterator[tuple[bytes, str | None]]:
        """Yield ``(chunk, fault)`` pairs, with chunks aligned to line boundaries. Retryable errors are raised."""
        path, fault = f"{self.root}/{block['path']}", None
        try:
            with io.BufferedReader(self.file_system.open_input_file(path)) as file:
                if not path.endswith(".gz"):
                    yield from _read_chunks(file, block["start"], block["end"])
                elif block["size"]:
                    yield from _read_chunks(
                        gzip.GzipFile(fileobj=file, mode="rb"), 0, math.inf
                    )
                else:
                    fault = BAD_ARCHIVE
        except (gzip.BadGzipFile, EOFError, zlib.error):
            fault = BAD_ARCHIVE
        except FileNotFoundError:
            fault = REPLACED
        if (
            not self._entry(self.file_system.get_file_info(path)).items()
            <= block.items()
        ):
            fault = REPLACED
        if fault:
            yield b"", fault


def _read_chunks(
    file: io.BufferedIOBase, start: int, end: float
) -> Iterator[tuple[bytes, None]]:
    if start:
        file.seek(start)
        file.readline()
    while file.tell() <= end and (
        chunk := file.read(min(_READ_CHUNK_BYTES, end - file.tell())) + file.readline()
    ):
        yield chunk, None
