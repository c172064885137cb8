"""Path utilities for any file system Spark can access, using the session's credentials."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`. Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def file_count(df: DataFrame) -> int:
    """Count the input files of `df`. `DataFrame.inputFiles` would transfer each name from the JVM separately."""
    return len(df._jdf.inputFiles())


class StoragePath:
    """A `pathlib`-style file or folder path backed by Hadoop's `FileSystem`."""

    def __init__(self, file_system, path_class, uri: str):
        self._file_system = file_system
        self._path_class = path_class
        self.uri = uri

    @classmethod
    def of(cls, spark: SparkSession, location: str) -> StoragePath:
        path_class = spark._jvm.org.apache.hadoop.fs.Path
        path = path_class(str(location))
        file_system = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        return cls(file_system, path_class, file_system.makeQualified(path).toString())

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(
            self._file_system, self._path_class, f"{self.uri.rstrip('/')}/{name}"
        )

    def __repr__(self) -> str:
        return f"StoragePath({self.uri!r})"

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def _path(self):
        return self._path_class(self.uri)

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def children(self, pattern: str = "*") -> list[StoragePath]:
        """List the entries matching a glob, sorted by name. Return an empty list if the folder does not exist."""
        entries = (
            self._file_system.globStatus(
                self._path_class(f"{escape_glob(self.uri)}/{pattern}")
            )
            or []
        )
        return [
            self / name
            for name in sorted(entry.getPath().getName() for entry in entries)
        ]

    def usage(self) -> tuple[int, int]:
        """Return the folder's total size in bytes and its file count."""
        summary = self._file_system.getContentSummary(self._path)
        return summary.getLength(), summary.getFileCount()

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: str | bytes = "") -> None:
        """Write a new file. Raise `FileExistsError` if another writer has already created it."""
        try:
            stream = self._file_system.create(self._path, False)
        except Py4JJavaError as error:
            if self.exists():
                raise FileExistsError(self.uri) from error
            raise
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()

    def mkdir(self) -> None:
        if not self._file_system.mkdirs(self._path):
            raise OSError(f"could not create {self.uri}")

    def rename(self, target: StoragePath) -> None:
        """Move to `target`, which must not exist, creating its parent folder if needed."""
        if target.exists():
            raise FileExistsError(target.uri)
        parent = target._path.getParent()
        if not (
            self._file_system.mkdirs(parent)
            and self._file_system.rename(self._path, target._path)
        ):
            raise OSError(f"could not rename {self.uri} to {target.uri}")

    def new_folder(self, name: str) -> OwnedFolder:
        """Return an `OwnedFolder` for a child path that does not exist yet, without creating it."""
        child = self / name
        if child.exists():
            raise FileExistsError(child.uri)
        return OwnedFolder(self._file_system, self._path_class, child.uri)


class OwnedFolder(StoragePath):
    """A folder created by this process. This is the only path type that supports deletion."""

    def remove(self) -> None:
        self._file_system.delete(self._path, True)

    @contextmanager
    def removed_on_error(self) -> Iterator[OwnedFolder]:
        """Delete the folder, including any partial output, if the block raises an exception."""
        try:
            yield self
        except Exception:
            self.remove()
            raise
