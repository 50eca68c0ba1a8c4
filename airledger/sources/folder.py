"""File operations missing from the DataFrame API, for any file system that Spark can access."""

import os
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._new_path(str(location))
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._fs.makeQualified(path)
        self.location: str = self._path.toString()

    def resolved(self) -> str:
        """Return the folder's physical location, resolving symlinks and mount tables."""
        return (
            self._fs.resolvePath(self._path).toString()
            if self._fs.exists(self._path)
            else self.location
        )

    def child(self, name: str) -> str:
        """Return the full path of a child entry."""
        return f"{self.location.rstrip('/')}/{name}"

    def holds(self, name: str) -> bool:
        """Return whether the named entry exists."""
        return self._fs.exists(self._entry(name))

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self, prefix: str = "") -> list[str]:
        """List entry names, optionally filtered by ``prefix``."""
        entries = self._fs.listStatus(self._path) if self._fs.exists(self._path) else ()
        return [
            name
            for entry in entries
            if (name := entry.getPath().getName()).startswith(prefix)
        ]

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        with closing(self._fs.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_new(self, name: str, text: str) -> None:
        """Create a small file atomically. If concurrent jobs write the same name, only one succeeds."""
        with self.draft() as temp_name:
            with closing(self._fs.create(self._entry(temp_name), False)) as stream:
                stream.write(text.encode())
            if self.location.startswith("file:"):
                # Use a hard link because a rename would overwrite a concurrently created file.
                os.link(
                    *(
                        self.child(entry).removeprefix("file:")
                        for entry in (temp_name, name)
                    )
                )
            else:
                self.rename(temp_name, name)

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a unique name for a hidden temporary entry. Anything left at that path is deleted on exit."""
        name = f"_draft-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._fs.delete(self._entry(name), True)

    def rename(self, name: str, new_name: str, into: "Folder | None" = None) -> None:
        """Rename an entry, or move it ``into`` another folder. An existing entry is never overwritten."""
        into = into or self
        self._fs.mkdirs(into._path)
        if into.holds(new_name) or not self._fs.rename(
            self._entry(name), into._entry(new_name)
        ):
            raise FileExistsError(into.child(new_name))

    def _entry(self, name: str):
        return self._new_path(self._path, name)
