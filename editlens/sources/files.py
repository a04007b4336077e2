"""File listing, renaming and small text file I/O on any Hadoop-compatible file system."""

import posixpath
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Fully qualified paths created by this process. Only these may be deleted.
_MADE_IN_THIS_RUN: set[str] = set()

_OPERATIONS_AT_ONCE = 8


def map_concurrently(operation: Callable[..., None], *paths: Iterable[str]) -> None:
    """Map a file operation over paths in a thread pool, since the work is I/O-bound.

    Any failure is raised after all running operations have finished.
    """
    with ThreadPoolExecutor(_OPERATIONS_AT_ONCE) as pool:
        list(pool.map(operation, *paths))


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Methods use paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._java = spark._jvm
        self._hadoop_path = getattr(self._java, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)

    @cached_property
    def address(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._system.makeQualified(self._root).toString()

    def exists(self, name: str = ".") -> bool:
        return self._system.exists(self._child(name))

    def is_file(self) -> bool:
        return self._system.isFile(self._root)

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        return sorted(
            self._names(pattern, self._system.globStatus(self._child(pattern)))
        )

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file that matches a glob pattern."""
        statuses = self._system.globStatus(self._child(pattern))
        return {
            name: statuses[i].getLen()
            for i, name in enumerate(self._names(pattern, statuses))
        }

    def _names(self, pattern: str, statuses) -> list[str]:
        if not statuses:
            return []
        paths = getattr(self._java, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        # Concatenate in the JVM to avoid a Py4J round trip per path.
        joined = (
            getattr(self._java, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        depth = pattern.count("/") + 1
        return ["/".join(path.split("/")[-depth:]) for path in joined.split("\0")]

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small text file, or ``None`` if it does not exist."""
        if not self.exists(name):
            return None
        try:
            stream = self._system.open(self._child(name))
        except Py4JJavaError:
            if self.exists(name):
                raise
            return None
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write ``text`` to a new file, failing if the file already exists."""
        stream = self._system.create(self._child(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.note_made([name])

    def publish_text(self, name: str, text: str) -> None:
        """Like ``write_text``, but atomic: readers never see a partially written file."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        self.write_text(temp_name, text)
        if self.exists(name):
            self.delete_own(temp_name)
            raise FileExistsError(f"{self.address}/{name}")
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Does not fail if it has already been moved."""
        if not self.exists(parent := posixpath.dirname(target) or "."):
            self._system.mkdirs(self._child(parent))
        try:
            moved = self._system.rename(self._child(source), self._child(target))
        except Py4JJavaError:
            if self.exists(source):
                raise
            return
        if not moved and self.exists(source):
            raise OSError(f"cannot move {source} to {target} in {self.address}")
        if self.is_own(source):
            _MADE_IN_THIS_RUN.discard(f"{self.address}/{source}")
            self.note_made([target])

    def note_made(self, names: Iterable[str]) -> None:
        """Register files or directories that this process has created or is about to create."""
        _MADE_IN_THIS_RUN.update(f"{self.address}/{name}" for name in names)

    def is_own(self, name: str) -> bool:
        """Return whether this process created the file or directory."""
        return f"{self.address}/{name}" in _MADE_IN_THIS_RUN

    def delete_own(self, name: str, with_content: bool = False) -> None:
        """Delete a file or directory created by this process, recursively if ``with_content``."""
        if not self.is_own(name):
            raise PermissionError(f"{self.address}/{name} was not made in this run")
        self._system.delete(self._child(name), with_content)
        _MADE_IN_THIS_RUN.discard(f"{self.address}/{name}")
