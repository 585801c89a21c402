"""Path utilities for any Hadoop-compatible file system available to the Spark session."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopPath:
    """Wrapper around Hadoop's FileSystem API for file operations that the DataFrame API lacks.

    A path reuses the file system of its ``parent``, which saves three JVM calls.
    """

    def __init__(
        self, spark: SparkSession, location: str, parent: HadoopPath | None = None
    ) -> None:
        self._spark = spark
        if parent:
            self._parse, self._fs = parent._parse, parent._fs
            self._path = self._parse(location)
        else:
            self._parse = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
            self._path = self._parse(location)
            self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = location.rstrip("/")

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self.location}/{name}", self)

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._fs.isFile(self._path)

    def names(self, pattern: str | None = None) -> list[str]:
        """List the non-hidden entry names in this directory, optionally filtered by a glob."""
        return sorted(self._entries(pattern))

    def file_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each entry in :meth:`names`."""
        return {name: status.getLen() for name, status in self._entries().items()}

    def _entries(self, pattern: str | None = None) -> dict:
        if not self.exists():
            return {}
        jvm = self._spark._jvm
        filters = (
            [getattr(jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)]
            if pattern
            else []
        )
        statuses = {
            status.getPath().getName(): status
            for status in self._fs.listStatus(self._path, *filters)
        }
        return {
            name: status
            for name, status in statuses.items()
            if not name.startswith(("_", "."))
        }

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        directory, _, filename = self.location.rpartition("/")
        temp_path = HadoopPath(self._spark, f"{directory}/_{uuid4().hex}-{filename}")
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_path.move_to(self)

    def move_to(self, target: HadoopPath) -> None:
        """Rename this file, creating the target's parent directory if needed. Never overwrites."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.location} to {target.location}")


class TemporaryFolder(HadoopPath):
    """A directory created by this process. The library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        if self.exists():
            raise FileExistsError(location)
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)

    def remove_on_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._fs.deleteOnExit(self._path)
