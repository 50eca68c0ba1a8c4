"""Parquet tables that change together or not at all.

Every write is an ordinary Spark write into a new folder, which no reader knows of. A commit then adds one small
JSON file that lists the folders of every table. Readers go by the latest such file, so they see whole commits, and
whatever a failed run left behind stays invisible. Nothing is overwritten or deleted.

Jobs may overlap. One that finds its commit overtaken does its step again, on the new snapshot.
"""

import functools
import json
import logging
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airledger.sources.folder import Folder

logger = logging.getLogger(__name__)

_PARTITION_COLUMN = "part"
_ATTACHED = ""
_WRITE_ID_PATTERN = r"\d{8}-[0-9a-f]{32}"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """An empty table. The limit shows the optimizer that it is empty, so joins and unions with it are dropped."""
    return spark.createDataFrame([], schema).limit(0)


class Overtaken(FileExistsError):
    """Another job has committed since a transaction began, so nothing of that transaction was published."""


def rerun_if_overtaken(step: Callable) -> Callable:
    """Run a function with one transaction until that commits. Each rerun means that another job got its work done."""

    @functools.wraps(step)
    def persistently(*arguments, **options):
        while True:
            try:
                return step(*arguments, **options)
            except Overtaken as error:
                logger.info("%s Running %s again.", error, step.__name__)

    return persistently


class Snapshot:
    """The tables as one commit left them.

    ``marks`` holds the few numbers that must move in step with the tables, such as a stream's last batch.
    """

    def __init__(self, root: Folder, version: int, record: dict):
        self.spark = root.spark
        self.version = version
        self.marks: dict[str, int] = record["marks"]
        self._tables: dict[str, dict] = record["tables"]
        self._root = root

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def tables(self) -> list[str]:
        """The names of all tables."""
        return sorted(self._tables)

    def schema(self, table: str) -> StructType:
        """The schema that the table was created with."""
        return StructType.fromJson(self._tables[table]["schema"])

    def parts(self, table: str) -> list[str]:
        """The labels of the table's parts, which can be read and replaced one by one."""
        return sorted(self._tables[table]["parts"])

    def writes(self, table: str) -> dict[str | None, list[list[str]]]:
        """The folders of each write, by the part in which writes can be merged. An undivided table's part is None."""
        by_part: dict[str | None, dict[str, list[str]]] = {}
        for label in filter(None, self.parts(table)):
            writes = by_part.setdefault(
                None if re.fullmatch(_WRITE_ID_PATTERN, label) else label, {}
            )
            for name in self._tables[table]["parts"][label]:
                writes.setdefault(re.search(_WRITE_ID_PATTERN, name)[0], []).append(
                    self._location(name)
                )
        return {part: list(writes.values()) for part, writes in by_part.items()}

    def folders(self, table: str, parts: Iterable[str] | None = None) -> list[str]:
        """Where the rows of the table, or of some of its parts, lie: folders, or the files that are left of one."""
        stored = self._tables[table]["parts"]
        names = [
            name
            for part in (stored if parts is None else parts)
            for name in stored.get(part, [])
        ]
        return list(map(self._location, names))

    def read(self, table: str, parts: Iterable[str] | None = None) -> DataFrame:
        """The rows of the table, or of some of its parts."""
        return self._scan(table, self.folders(table, parts))

    def files_with(
        self,
        table: str,
        choose: Callable[[DataFrame], DataFrame],
        parts: Iterable[str] | None = None,
    ) -> list[str]:
        """The files that hold any of the rows which ``choose`` keeps of the table, or of some of its parts."""
        if not (folders := self.folders(table, parts)):
            return []
        chosen = choose(
            self._scan(table, folders).withColumn("_file", F.col("_metadata.file_path"))
        )
        return [_plain(uri) for (uri,) in chosen.select("_file").distinct().collect()]

    def to_json(self) -> str:
        """The commit record."""
        return json.dumps({"tables": self._tables, "marks": self.marks}, sort_keys=True)

    def _location(self, name: str) -> str:
        return name if ":" in name else self._root.child(name)

    def _scan(self, table: str, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema(table))
        return self.spark.read.schema(self.schema(table)).parquet(
            *folders, recursiveFileLookup=True
        )


class Transaction(Snapshot):
    """The next snapshot in the making. It reads its own writes; nobody else does until it is published."""

    def create(self, table: str, schema: StructType) -> None:
        """Add an empty table, unless there is one of that name."""
        self._tables.setdefault(table, {"schema": schema.jsonValue(), "parts": {}})

    def drop(self, table: str) -> None:
        """Forget a table, if there is one of that name."""
        self._tables.pop(table, None)

    def attach(self, table: str, location: str) -> None:
        """Count existing Parquet files as rows of the table, without copying them. They must not change."""
        self._tables[table]["parts"].setdefault(_ATTACHED, []).append(
            Folder(self.spark, location).location
        )

    def append(
        self, table: str, rows: DataFrame, part: Column | None = None
    ) -> DataFrame:
        """Add rows to a table, created if need be, and return them as read back.

        ``part`` is a date or a number that divides the table into parts. Without it each write is a part of its own.
        """
        self.create(table, rows.schema)
        rows = rows.selectExpr(
            *(
                f"CAST(`{f.name}` AS {f.dataType.simpleString()})"
                for f in self.schema(table)
            )
        )
        write = f"{self.version:08d}-{uuid.uuid4().hex}"
        folder = f"{table}/{write}"
        location = self._root.child(folder)
        if part is None:
            rows.write.parquet(location)
            written = {write: folder}
        else:
            rows.withColumn(_PARTITION_COLUMN, part).write.partitionBy(
                _PARTITION_COLUMN
            ).parquet(location)
            names = Folder(self.spark, location).names(f"{_PARTITION_COLUMN}=")
            written = {
                name.removeprefix(f"{_PARTITION_COLUMN}="): f"{folder}/{name}"
                for name in names
            }
        for label, name in written.items():
            self._tables[table]["parts"].setdefault(label, []).append(name)
        return self._scan(table, [self._root.child(name) for name in written.values()])

    def replace(
        self,
        table: str,
        rows: DataFrame,
        part: Column | None = None,
        parts: Iterable[str] | None = None,
    ) -> DataFrame:
        """Put ``rows`` in place of the whole table, or of the given parts only."""
        self.create(table, rows.schema)
        for label in self.parts(table) if parts is None else parts:
            self._tables[table]["parts"].pop(label, None)
        return self.append(table, rows, part)

    def take_out(self, table: str, locations: list[str]) -> DataFrame:
        """Stop counting some files or folders as part of the table, and return their rows. They stay where they are."""
        gone = set(locations)
        parts = self._tables[table]["parts"]
        above = {
            location[: slash.start()]
            for location in gone
            for slash in re.finditer("/", location)
        }
        for label in list(parts):
            left = []
            for folder in self.folders(table, [label]):
                left += (
                    sorted(map(_plain, self._scan(table, [folder]).inputFiles()))
                    if folder in above
                    else [folder]
                )
            parts[label] = [
                location.removeprefix(self._root.child(""))
                for location in left
                if location not in gone
            ]
            if not parts[label]:
                del parts[label]
        return self._scan(table, locations)


class Store:
    """A database in a folder."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = Folder(spark, location)
        self._commits = Folder(spark, self.root.child("commits"))

    def snapshot(self, version: int | None = None) -> Snapshot:
        """The latest commit, or an earlier one. Version 0 is the store without tables."""
        version = self._latest_version() if version is None else version
        return Snapshot(self.root, version, self._record(version))

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Publish all changes of the ``with`` block at its end, or none if it raises."""
        version = self._latest_version()
        transaction = Transaction(self.root, version + 1, self._record(version))
        before = transaction.to_json()
        yield transaction
        if transaction.to_json() != before:
            self.publish(transaction)

    def publish(self, transaction: Transaction) -> None:
        """The commit point. Raises :class:`Overtaken` if another job has committed in the meantime."""
        try:
            self._commits.write_new(
                _commit_file_name(transaction.version), transaction.to_json()
            )
        except FileExistsError as error:
            raise Overtaken(
                f"Another job has committed version {transaction.version}."
            ) from error
        logger.info(
            "Committed version %d of %s", transaction.version, self.root.location
        )

    def unused_folders(self) -> list[str]:
        """Folders of replaced tables and failed runs, which only readers of earlier snapshots can still need.

        Removing them is left to the store's owner. Folders of a commit that may be under way aren't listed.
        """
        snapshot = self.snapshot()
        unused = []
        for table in snapshot.tables():
            folder = Folder(self.spark, self.root.child(table))
            used = {
                path.removeprefix(folder.child("")).split("/")[0]
                for path in snapshot.folders(table)
            }
            settled = (
                name for name in folder.names() if name < f"{snapshot.version + 1:08d}"
            )
            unused += [folder.child(name) for name in settled if name not in used]
        return sorted(unused)

    def _record(self, version: int) -> dict:
        return (
            json.loads(self._commits.read_text(_commit_file_name(version)))
            if version
            else {"tables": {}, "marks": {}}
        )

    def _latest_version(self) -> int:
        """Versions have no gaps, so a few probes find the last one without listing them all."""
        version, step = 0, 1
        while step:
            if self._commits.holds(_commit_file_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def _plain(uri: str) -> str:
    """A file's location as a folder spells it, from the URI by which a scan knows it."""
    return unquote(uri).replace(":///", ":/", 1)


def _commit_file_name(version: int) -> str:
    return f"{version:08d}.json"
