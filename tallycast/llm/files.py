"""Direct binary file I/O from Spark tasks, on any storage shared by all executors.

Each task attempt writes to a unique file name and returns that name in a row. Readers only open files referenced by
committed rows, so the output of a failed or duplicate attempt is never read.
"""

import uuid
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, directory: str) -> str:
    """Return Spark's fully qualified URI for a directory, so that tasks resolve it to the same location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(directory)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )


def attempt_file_name(part_number: int, suffix: str) -> str:
    """Return a part file name that is unique to this task attempt."""
    return f"{part_number:06d}-{uuid.uuid4().hex}{suffix}"


def create(uri: str) -> pa.NativeFile:
    """Open a new file for buffered writing."""
    file_system, path = _locate(uri)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(path, compression=None, buffer_size=2**20)


def open_random_access(uri: str) -> pa.NativeFile:
    """Open a file for random access. Locally mounted files are memory-mapped; other storage uses range reads."""
    file_system, path = _locate(uri)
    return (
        pa.memory_map(path)
        if isinstance(file_system, fs.LocalFileSystem)
        else file_system.open_input_file(path)
    )


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    scheme = urlsplit(uri).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(
        "s3" + uri.removeprefix("s3a") if scheme == "s3a" else uri
    )
