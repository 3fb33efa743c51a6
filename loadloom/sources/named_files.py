"""Access to files by name from within tasks, which Spark's built-in readers and writers do not support."""

import re
import shutil
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import SparkSession

from loadloom.sources.files import Location

_COPY_BUFFER_BYTES = 8 << 20


class NamedFiles:
    """A serializable directory handle that tasks use to access files through PyArrow."""

    def __init__(self, spark: SparkSession, folder: str, create: bool = False):
        location = Location(spark, folder)
        if create:
            location.make_folder()
        self._uri = re.sub("^s3[an]:", "s3:", location.uri())

    def __getstate__(self) -> dict:
        return {"_uri": self._uri}

    @cached_property
    def _opened(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(self._uri)

    @property
    def _system(self) -> FileSystem:
        return self._opened[0]

    def names(self) -> list[str]:
        entries = self._system.get_file_info(FileSelector(self._opened[1]))
        return sorted(entry.base_name for entry in entries if entry.is_file)

    def has(self, name: str) -> bool:
        return self._system.get_file_info(self._path(name)).is_file

    def read(self, name: str) -> pa.NativeFile:
        return self._system.open_input_stream(self._path(name))

    @contextmanager
    def write(
        self, name: str, compression: str | None = None
    ) -> Iterator[pa.NativeFile]:
        """Write to a hidden temporary file and rename it on success, so a failed task exposes no partial output."""
        fs = self._system
        temp_path = self._path(f".{uuid.uuid4().hex}.pending")
        with fs.open_output_stream(temp_path, compression) as stream:
            yield stream
        fs.move(temp_path, self._path(name))

    def concatenate(self, source: "NamedFiles", parts: Sequence[str]) -> str:
        """Concatenate part files from `source` into a new file in this directory and return its name."""
        name = uuid.uuid4().hex
        with self.write(name) as output_stream:
            for part in parts:
                with source.read(part) as input_stream:
                    shutil.copyfileobj(input_stream, output_stream, _COPY_BUFFER_BYTES)
        return name

    def hand_over(
        self, name: str, target: "NamedFiles", new_name: str | None = None
    ) -> None:
        """Move a file, if it still exists, to another directory on the same file system."""
        if self.has(name):
            self._system.move(self._path(name), target._path(new_name or name))

    def discard(self, name: str) -> None:
        """Delete a file. Only use on files that the caller wrote."""
        self._system.delete_file(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self._opened[1]}/{name}"
