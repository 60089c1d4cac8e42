"""Access folders and small text files on any file system that Spark can write to."""

import re
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession


def escape_wildcards(path: str) -> str:
    """Return a Hadoop glob pattern that matches ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def for_tasks(self) -> "TaskFolder":
        """Return a handle for use in executor tasks. Hadoop qualifies paths without a scheme."""
        return TaskFolder(self._system.makeQualified(self._root).toString())

    def create(self) -> None:
        """Create the folder, raising ``FileExistsError`` if it already exists."""
        if self._system.exists(self._root):
            raise FileExistsError(self._root.toString())
        self._system.mkdirs(self._root)

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subfolders."""
        entries = self._system.listStatus(self._root)
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def hidden(self) -> list[str]:
        """Return the sorted names of entries that start with a dot or an underscore."""
        pattern = self._path_class(f"{escape_wildcards(self._root.toString())}/[._]*")
        return sorted(
            entry.getPath().getName()
            for entry in self._system.globStatus(pattern) or []
        )

    def size(self) -> int:
        """Return the total size of all files in the folder, in bytes."""
        return self._system.getContentSummary(self._root).getLength()

    def has(self, name: str) -> bool:
        """Return whether the named file exists in the folder."""
        return self._system.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read an entire file as UTF-8 text."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, self._child(name)):
            raise FileExistsError(self._child(name).toString())

    def _child(self, name: str):
        return self._path_class(self._root, name)


class TaskFolder:
    """A folder accessed from Python tasks via PyArrow. Get one from :meth:`Folder.for_tasks`."""

    def __init__(self, uri: str) -> None:
        if not re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", uri):
            raise ValueError(
                f"{uri!r} names no file system, and a task cannot guess it"
            )
        self.uri = uri

    def write(self, name: str, content: bytes | pa.Buffer) -> None:
        """Write to a hidden temporary file and rename it, so task failures and retries are safe."""
        filesystem, root = self._locate()
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as stream:
            stream.write(content)
        filesystem.move(temp_path, f"{root}/{name}")

    def read(self, name: str) -> bytes:
        """Read an entire file as bytes."""
        filesystem, root = self._locate()
        with filesystem.open_input_file(f"{root}/{name}") as stream:
            return stream.read()

    def _locate(self) -> tuple[fs.FileSystem, str]:
        """Resolve the Hadoop URI to a PyArrow file system and path, mapping ``s3a:`` to ``s3:``."""
        if self.uri.startswith("file:"):
            return fs.LocalFileSystem(), "/" + self.uri.removeprefix("file:").lstrip(
                "/"
            )
        return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", self.uri))
