"""File and folder operations on any file system that Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path, accessed through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _open(self) -> tuple[JavaObject, JavaObject]:
        """Return Hadoop's ``FileSystem`` and ``Path`` for this folder."""
        hadoop_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def exists(self) -> bool:
        fs, hadoop_path = self._open()
        return fs.exists(hadoop_path)

    def is_file(self) -> bool:
        fs, hadoop_path = self._open()
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        fs, hadoop_path = self._open()
        return fs.makeQualified(hadoop_path).toString()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        fs, hadoop_path = (self / pattern)._open()
        depth = pattern.count("/") + 1
        paths = (
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        )
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def read_text(self, name: str) -> str:
        """Return the content of a small file."""
        fs, hadoop_path = (self / name)._open()
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def last_byte(self) -> bytes:
        """Return the last byte of the file at this path, or empty bytes if the file is empty."""
        fs, hadoop_path = self._open()
        stream = fs.open(hadoop_path)
        try:
            stream.seek(max(fs.getFileStatus(hadoop_path).getLen() - 1, 0))
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_file = self / f".{uuid.uuid4().hex}.draft"
        fs, hadoop_path = temp_file._open()
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def move_to(self, target: Folder) -> None:
        """Rename this path to ``target``, which must not already exist."""
        fs, source_path = self._open()
        _, target_path = target._open()
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path):
            raise FileExistsError(target.path)
        if not fs.rename(source_path, target_path):
            raise OSError(f"Could not rename {self.path} to {target.path}")

    def make_temporary(self) -> Folder:
        """Create a temporary subfolder that is deleted when the application exits."""
        folder = self / f"walletlake-{uuid.uuid4().hex}"
        fs, hadoop_path = folder._open()
        if fs.exists(hadoop_path):
            raise FileExistsError(folder.path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return folder

    @contextmanager
    def temporary(self) -> Iterator[Folder]:
        """Yield a temporary subfolder that is deleted when the context exits."""
        folder = self.make_temporary()
        try:
            yield folder
        finally:
            fs, hadoop_path = folder._open()
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)
