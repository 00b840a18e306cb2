"""Folder and small-file operations using the Hadoop FileSystem API."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on shared storage, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped so that Spark readers don't expand them."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)

    def qualified(self) -> str:
        """Return the fully qualified path, with its scheme, as shown in Spark's file listings."""
        fs, path = self._hadoop()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._hadoop()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the folder is missing."""
        fs, path = self._hadoop()
        if not fs.exists(path):
            return []
        names = (entry.getPath().getName() for entry in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def is_empty(self) -> bool:
        """Return whether this folder is missing or contains only hidden files."""
        return self.last_name("[^_.]*") is None

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        fs, path = self._hadoop()
        return fs.getContentSummary(path).getLength()

    def last_name(self, glob: str) -> str | None:
        """Return the lexicographically last name in this folder that matches ``glob``, if any."""
        fs, pattern = HadoopPath(self.spark, f"{self.pattern}/{glob}")._hadoop()
        matches = fs.globStatus(pattern)
        return matches[-1].getPath().getName() if matches else None

    def make_folder(self) -> None:
        fs, path = self._hadoop()
        fs.mkdirs(path)

    def move_to(self, target: HadoopPath) -> None:
        """Rename this file or folder. An existing target is never overwritten."""
        fs, source = self._hadoop()
        _, destination = target._hadoop()
        if fs.exists(destination):
            raise FileExistsError(target.path)
        fs.mkdirs(destination.getParent())
        if not fs.rename(source, destination):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_text(self) -> str:
        fs, path = self._hadoop()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_line(self, predicate: Callable[[str], object]) -> str | None:
        """Return the first matching line of a plain or compressed text file, reading no further."""
        fs, path = self._hadoop()
        codec_factory = self._class(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(fs.getConf()).getCodec(path)
        stream = codec.createInputStream(fs.open(path)) if codec else fs.open(path)
        scanner = self._class("java.util.Scanner")(stream, "UTF-8")
        try:
            scanner.useDelimiter("\n").skip("\ufeff?")
            while scanner.hasNext():
                if predicate(line := scanner.next()) and scanner.ioException() is None:
                    return line
            if error := scanner.ioException():
                raise OSError(f"cannot read {self.path}: {error}")
            return None
        finally:
            scanner.close()

    def write_new(self, content: str | bytes) -> None:
        """Create this file atomically, raising ``FileExistsError`` if it already exists."""
        temp_file = HadoopPath(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        fs, path = temp_file._hadoop()
        stream = fs.create(path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def _hadoop(self):
        path = self._class("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _class(self, name: str):
        return getattr(self.spark._jvm, name)


class ManagedFolder(HadoopPath):
    """A newly created folder with a random name. It is the only path type that can be deleted."""

    def __init__(self, parent: HadoopPath, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()

    def remove_at_exit(self) -> None:
        fs, path = self._hadoop()
        fs.deleteOnExit(path)

    def remove(self) -> None:
        fs, path = self._hadoop()
        fs.cancelDeleteOnExit(path)
        fs.delete(path, True)
