"""Metadata operations on local, HDFS and object store paths."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Location:
    """A path, resolved through the session's Hadoop configuration exactly as Spark's readers resolve it."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, child: str) -> "Location":
        return Location(self._spark, f"{str(self).rstrip('/')}/{child}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> "Location":
        return Location(self._spark, self._path.getParent().toString())

    @property
    def uri(self) -> str:
        """The URL-encoded path, as it appears in Spark's ``_metadata.file_path`` column."""
        return self._new_path(str(self)).toUri().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def has_matches(self) -> bool:
        return bool(self._fs.globStatus(self._path))

    def matches(self) -> list[str]:
        """Expand this path as a glob and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path) or []
        ]

    def walk(self) -> Iterator[str]:
        """Recursively yield the files under this directory. This calls the JVM for each file, so prefer globs."""
        pending = [self._path]
        while pending:
            for status in self._fs.listStatus(pending.pop()):
                if status.isDirectory():
                    pending.append(status.getPath())
                else:
                    yield status.getPath().toString()

    def last_match(self) -> str | None:
        """Return the base name of the last glob match in sort order, or ``None`` if nothing matches."""
        statuses = self._fs.globStatus(self._path)
        return statuses[-1].getPath().getName() if statuses else None

    def make_folder(self) -> None:
        if not self._fs.mkdirs(self._path):
            raise OSError(f"could not create {self}")

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, failing if ``target`` already exists."""
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")


class TempPath(Location):
    """A unique temporary path generated by this process. Only these paths support deletion."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent._spark, str(parent / f"{prefix}{uuid.uuid4().hex}"))

    def discard(self) -> None:
        self._fs.delete(self._path, True)

    def discard_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
