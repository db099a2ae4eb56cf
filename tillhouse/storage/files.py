"""Directory listing and small JSON file I/O through the Hadoop FileSystem API."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._make_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def create(self) -> None:
        self._file_system.mkdirs(self._make_path(self.path))

    def touch(self, name: str) -> None:
        self._file_system.create(self._make_path(self / name)).close()

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._make_path(self / name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        matches = self._file_system.globStatus(self._make_path(self / pattern)) or []
        paths = (match.getPath().toString().split("/") for match in matches)
        return sorted("/".join(parts[-depth:]) for parts in paths)

    def read_json(self, name: str) -> Any:
        stream = self._file_system.open(self._make_path(self / name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add_json(self, name: str, content: Any) -> None:
        """Atomically write a single-line JSON file, failing if it already exists."""
        if self.has(name):
            raise FileExistsError(f"Another writer has already added {self / name}")
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._file_system.create(self._make_path(self / temp_name), False)
        try:
            stream.write(json.dumps(content, default=str).encode() + b"\n")
        finally:
            stream.close()
        self._rename(temp_name, name)

    def replace(self, name: str, write: Callable[[str], None]) -> None:
        """Overwrite a subdirectory with the output of ``write``, which is passed a new path.

        Existing data stays in place until the write succeeds, and is then archived under
        ``_replaced``, which Spark readers ignore.
        """
        self.prepare(name, write)()

    def prepare(self, name: str, write: Callable[[str], None]) -> Callable[[], None]:
        """Stage the write for ``replace`` and return a callback that commits it.

        If the target does not exist, write to it directly and return a no-op.
        """
        if not self.has(name):
            write(self / name)
            return lambda: None
        write_id = uuid.uuid4().hex
        write(self / f"_incoming/{write_id}")

        def commit() -> None:
            self._rename(name, f"_replaced/{name}/{write_id}")
            self._rename(f"_incoming/{write_id}", name)

        return commit

    def _rename(self, name: str, new_name: str) -> None:
        target = self._make_path(self / new_name)
        self._file_system.mkdirs(target.getParent())
        if not self._file_system.rename(self._make_path(self / name), target):
            raise OSError(f"Could not rename {self / name} to {new_name}")


class Journal:
    """An append-only log of JSON entries numbered from 1, for one writer and multiple readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)
        self._known = 0

    def __len__(self) -> int:
        """Count entries by exponential search. Numbers are contiguous, so no listing is needed."""
        length, step = self._known, 1
        while step:
            if self.folder.has(self._name(length + step)):
                length += step
                step *= 2
            else:
                step //= 2
        self._known = length
        return length

    def read(self, sequence_number: int) -> dict:
        return self.folder.read_json(self._name(sequence_number))

    def add(self, sequence_number: int, entry: dict) -> None:
        """Append an entry at the caller's expected next sequence number, failing if it is taken."""
        self.folder.add_json(self._name(sequence_number), entry)

    @staticmethod
    def _name(sequence_number: int) -> str:
        return f"{sequence_number:012d}.json"
