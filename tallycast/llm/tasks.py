"""Helpers for running NumPy and Arrow code inside Spark tasks, on batches of bounded size."""

import ctypes
import io
import platform
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import tallycast
from tallycast.llm.arrays import lengths_to_offsets
from tallycast.sources.scratch import new_scratch_dir

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 2**20

# Added to each row's text size, so that a batch of empty texts is bounded too.
_ROW_OVERHEAD_BYTES = 32

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_package = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors, and set a small Arrow batch size unless one is already configured."""
    _distribute_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 2 * SLICE_BYTES)


def _distribute_package(spark: SparkSession) -> None:
    """Ship this package's sources once per application, so executors can import it without having it installed."""
    sc = spark.sparkContext
    package_dir = Path(tallycast.__file__).parent
    if sc in _contexts_with_package or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    uri = new_scratch_dir(spark, "tallycast") + ".zip"
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    with closing(
        path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, False)
    ) as stream:
        stream.write(zip_buffer.getvalue())
    sc.addPyFile(uri)
    _contexts_with_package.add(sc)


def _release_memory() -> None:
    """Return unused memory to the OS. Workers are reused, and their allocators would retain a task's peak memory."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def map_batches(
    df: DataFrame, task: Callable[..., Batches], schema: str, **kwargs
) -> DataFrame:
    """Run ``task(batches, **kwargs)`` on each partition."""

    def run_task(batches: Batches) -> Batches:
        yield from task(batches, **kwargs)
        _release_memory()

    prepare_workers(df.sparkSession)
    return df.mapInArrow(run_task, schema)


def select_texts(docs: DataFrame, *extra_columns) -> DataFrame:
    """Select ``doc_id``, ``text`` and any ``extra_columns``, replacing null texts with empty strings."""
    return docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        *extra_columns
    )


def spans(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total size exceeds ``limit`` by less than one item."""
    bounds = [
        0,
        *(np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit)) + 1).tolist(),
        len(sizes),
    ]
    return (
        slice(start, stop) for start, stop in zip(bounds, bounds[1:]) if stop > start
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Batches:
    """Regroup rows into batches with about ``target_bytes`` of ``text`` each, to bound a task's working memory."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        start = 0
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD_BYTES
        )
        while start < len(batch):
            stop = min(
                np.searchsorted(offsets, offsets[start] + remaining_bytes), len(batch)
            )
            pending.append(batch[start:stop])
            start, remaining_bytes = stop, remaining_bytes - (
                offsets[stop] - offsets[start]
            )
            if remaining_bytes <= 0:
                full_batch = pa.concat_batches(pending)
                pending = []
                remaining_bytes = target_bytes
                yield full_batch
    if pending:
        yield pa.concat_batches(pending)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dictionaries, converting a few at a time because they may be large."""
    for batch in batches:
        for start in range(0, len(batch), 16):
            yield from batch.slice(start, 16).to_pylist()
