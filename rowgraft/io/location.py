"""Paths on any file system that Spark can access: local disks, HDFS or object stores."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable
from contextlib import closing
from functools import cached_property
from typing import Self

from pyspark.sql import SparkSession

from rowgraft.errors import InputError, OutputError


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as glob patterns."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


def _visible_names(entries: Iterable) -> list[str]:
    names = (entry.getPath().getName() for entry in entries)
    return sorted(name for name in names if not name.startswith((".", "_")))


class Location:
    """A file or folder, accessed through a Spark session's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self.spark = spark
        self.path = str(path)

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._hadoop_path.getName()

    @property
    def parent(self) -> Location:
        """The parent folder."""
        return Location(self.spark, self._qualified.getParent().toString())

    @property
    def uri(self) -> str:
        """The fully qualified path, independent of the working directory."""
        return self._qualified.toString()

    @property
    def absolute_path(self) -> str:
        """The absolute path, without scheme or host."""
        return self._qualified.toUri().getPath()

    @property
    def literal(self) -> str:
        """The path with glob characters escaped, for passing to a Spark reader."""
        return escape_glob(self.path)

    def exists(self) -> bool:
        """Return whether the file or folder exists."""
        return self._file_system.exists(self._hadoop_path)

    def require(self) -> Self:
        """Return this location, raising ``InputError`` if it does not exist."""
        if not self.exists():
            raise InputError(f"The input {self} does not exist")
        return self

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def children(self) -> list[str]:
        """List the sorted names in the folder, excluding those that Spark treats as hidden."""
        return _visible_names(self._entries())

    def folders(self) -> list[str]:
        """List the :meth:`children` that are folders."""
        return _visible_names(entry for entry in self._entries() if entry.isDirectory())

    def read_text(self) -> str:
        """Read a small metadata file as text."""
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        """Read a small binary file."""
        with closing(self._file_system.open(self._hadoop_path)) as file:
            return bytes(file.readAllBytes())

    def first_line(self) -> bytes | None:
        """Return the first line of a possibly compressed file, or ``None`` if the file is empty."""
        hadoop = self.spark._jvm.org.apache.hadoop
        codec_factory = hadoop.io.compress.CompressionCodecFactory(
            self.spark._jsc.hadoopConfiguration()
        )
        codec = codec_factory.getCodec(self._hadoop_path)
        line = hadoop.io.Text()
        with closing(self._file_system.open(self._hadoop_path)) as file:
            reader = hadoop.util.LineReader(
                codec.createInputStream(file) if codec else file
            )
            return bytes(line.copyBytes()) if reader.readLine(line) else None

    def write_text(self, text: str) -> None:
        """Write a small metadata file."""
        self.write_bytes(text.encode())

    def commit_text(self, text: str) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_file = self.parent / f".{self.name}.incoming-{uuid.uuid4().hex}"
        temp_file.write_text(text)
        temp_file.move_to(self)

    def write_bytes(self, content: bytes) -> None:
        """Write a small binary file."""
        with closing(self._file_system.create(self._hadoop_path)) as file:
            file.write(content)

    def make_folder(self) -> Self:
        """Create the folder and any missing parents."""
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, which must not already exist."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OutputError(f"Could not move {self} to {target}")

    def set_aside(self) -> None:
        """Move any existing file or folder to a hidden sibling path, which readers ignore."""
        if self.exists():
            self.move_to(self.parent / f".{self.name}.set-aside-{uuid.uuid4().hex}")

    def _entries(self) -> Iterable:
        return self._file_system.listStatus(self._hadoop_path) if self.exists() else []

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @cached_property
    def _qualified(self):
        return self._file_system.makeQualified(self._hadoop_path)


class OwnedFolder(Location):
    """A new folder owned by this run. This is the only kind of location that can be deleted."""

    def __init__(self, location: Location):
        super().__init__(location.spark, location)
        if self.exists():
            raise OutputError(f"The folder {self} already exists")

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._file_system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Delete the folder when the application exits."""
        self._file_system.deleteOnExit(self._hadoop_path)


PathLike = str | os.PathLike | Location
