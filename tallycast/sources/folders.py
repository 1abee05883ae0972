"""List folders and read or write small text files on any Hadoop file system. This module never deletes files."""

import re
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A folder on HDFS, an object store or a local disk. It need not exist yet."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists, even as an empty folder."""
        file_system, path = self._locate()
        return file_system.exists(path)

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder called ``name``."""
        return (self / name).exists()

    def has_match(self, pattern: str) -> bool:
        """Return whether any path under the folder matches the glob pattern."""
        file_system, path = (
            Folder(self.spark, re.sub(r"[][*?{}]", r"\\\g<0>", self.uri)) / pattern
        )._locate()
        return bool(file_system.globStatus(path))

    def is_file(self) -> bool:
        """Return whether the URI points to a regular file."""
        file_system, path = self._locate()
        return file_system.exists(path) and file_system.getFileStatus(path).isFile()

    def data_names(self) -> Iterator[str]:
        """Return the names of direct children, excluding those that Spark ignores (leading underscore or dot)."""
        names = (status.getPath().getName() for status in self._listing())
        return (name for name in names if not name.startswith(("_", ".")))

    def count(self) -> int:
        """Return the number of files and subfolders directly inside the folder."""
        return len(self._listing())

    def write_note(self, name: str, text: str = "") -> None:
        """Create or overwrite a small text file."""
        file_system, path = (self / name)._locate()
        with closing(file_system.create(path, True)) as stream:
            stream.write(bytearray(text, "utf-8"))

    def read_note(self, name: str) -> str:
        """Read a small text file, returning an empty string if it doesn't exist."""
        file_system, path = (self / name)._locate()
        if not file_system.exists(path):
            return ""
        with closing(file_system.open(path)) as stream:
            return stream.readAllBytes().decode("utf-8")

    def _locate(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _listing(self):
        file_system, path = self._locate()
        return file_system.listStatus(path) if file_system.exists(path) else []
