"""File utilities built on the Hadoop FileSystem API."""

import fnmatch
import hashlib
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Location:
    """A path resolved through the session's Hadoop configuration, as in Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self}/{name}")

    def __str__(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def signature(self) -> str | None:
        """Hash the name, size and modification time of every file under this path, for change detection."""
        if not self.exists():
            return None
        return hashlib.sha256(
            repr(sorted(self._files(self._path, ""))).encode()
        ).hexdigest()

    def _files(self, path, prefix: str) -> Iterator[tuple[str, int, int]]:
        for entry in self._fs.listStatus(path):
            name = f"{prefix}/{entry.getPath().getName()}"
            if entry.isDirectory():
                yield from self._files(entry.getPath(), name)
            else:
                yield name, entry.getLen(), entry.getModificationTime()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob pattern, or an empty list if the directory does not exist."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        return sorted(
            fnmatch.filter((entry.getPath().getName() for entry in entries), pattern)
        )

    def has_subfolder(self) -> bool:
        return any(entry.isDirectory() for entry in self._fs.listStatus(self._path))

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write text to a new file. Fails if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Rename this path to `target`, which must not exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self} to {target}")

    def remove(self) -> None:
        """Delete a directory recursively. Only use on a uniquely named directory that the caller just created."""
        self._fs.delete(self._path, True)
