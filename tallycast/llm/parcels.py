"""Compact encoding for shuffling one entry per word of a corpus, at a few bytes per entry.

Stored as Spark rows, the n-grams of a corpus would be many times larger than its text. Instead, each task partitions
the entries of a block of documents and packs them into one row per partition. An entry's partition depends only on its
content, never on its block, so partitioning is deterministic across task retries.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.llm.arrays import (
    group_indices,
    lengths_to_offsets,
    pack,
    run_start_mask,
    mix64,
    unpack_ints,
)
from tallycast.llm.tables import shuffle_partitions
from tallycast.llm.tasks import Batches, map_batches, iter_rows, select_texts

PACKED_SCHEMA = (
    "part int, kind string, entries long, owners binary, columns array<binary>"
)

_PACKED_ARROW_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "kind": pa.string(),
        "entries": pa.int64(),
        "owners": pa.binary(),
        "columns": pa.list_(pa.binary()),
    }
)

_NULL_ID_SENTINEL = 2**63 - 1
_MIN_BLOCK_BYTES = 4 * 2**20
_TEXT_BYTES_PER_PACKED_ROW = 2048


@dataclass(frozen=True)
class Layout:
    """Shuffle sizing: the bytes of text a task processes per block, and the number of similarly sized partitions."""

    block_bytes: int
    parts: int

    @classmethod
    def for_size(cls, spark: SparkSession, text_bytes: int) -> "Layout":
        """Scale both values with the square root of a large corpus's size, so that packing stays efficient."""
        block_bytes = max(
            _MIN_BLOCK_BYTES, math.isqrt(text_bytes * _TEXT_BYTES_PER_PACKED_ROW)
        )
        return cls(
            block_bytes,
            max(shuffle_partitions(spark), math.ceil(text_bytes / block_bytes)),
        )

    @classmethod
    def of(cls, docs: DataFrame) -> "Layout":
        """Compute the layout from the total text size of ``docs``."""
        return cls.for_size(
            docs.sparkSession,
            docs.select(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0],
        )


class ShardPartitioner:
    """Assigns partitions to the shards of a table joined with a corpus, salting hot shards across several partitions.

    Shard ``i`` is replicated to every partition from ``firsts[i]`` up to, but excluding, ``firsts[i + 1]``.
    """

    def __init__(self, loads: np.ndarray, parts: int = 0):
        """Allocate about ``parts`` partitions in proportion to the shard ``loads``, with at least one per shard."""
        self._counts = np.maximum(
            np.rint(loads / max(loads.sum(), 1) * parts), 1
        ).astype(np.int64)
        self.firsts = lengths_to_offsets(self._counts)
        self.total = int(self.firsts[-1])

    def choose(self, shards: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Assign each entry to one of its shard's partitions by hashing its key."""
        partition_ids = self.firsts[shards]
        salted_indices = np.flatnonzero(self._counts[shards] > 1)
        partition_ids[salted_indices] += hash_partition(
            ~keys[salted_indices], self._counts[shards[salted_indices]]
        )
        return partition_ids


def select_texts_with_filled_ids(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Like :func:`~tallycast.llm.tasks.select_texts`, but replace a null ``doc_id`` with the maximum long value."""
    return select_texts(docs, *extra_cols).withColumn(
        "doc_id", F.coalesce("doc_id", F.lit(_NULL_ID_SENTINEL))
    )


def restore_null_id(col_name: str) -> Column:
    """Convert the null sentinel in an id column back to null."""
    return F.nullif(F.col(col_name), F.lit(_NULL_ID_SENTINEL)).alias(col_name)


def hash_partition(keys: np.ndarray, parts: int | np.ndarray) -> np.ndarray:
    """Hash each key to a deterministic, uniformly distributed partition id in ``[0, parts)``."""
    return (mix64(keys) >> np.uint64(32)).astype(np.int64) * parts >> 32


def pack_entries(
    kind: str, parts: np.ndarray, keys: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    """Pack entries into one row per partition. Each has a key, usually its ``doc_id``, and non-negative ``columns``.

    Keys are delta- and zigzag-encoded, so slowly increasing keys take about one bit each.
    """
    rows = []
    for partition_id, indices in group_indices(parts):
        deltas = np.diff(keys[indices].astype(np.int64), prepend=0)
        zigzag = (deltas << 1 ^ deltas >> 63).view(np.uint64)
        rows.append(
            (
                partition_id,
                kind,
                len(indices),
                pack(zigzag),
                [pack(column[indices]) for column in columns],
            )
        )
    return pa.RecordBatch.from_struct_array(
        pa.array(rows, pa.struct(_PACKED_ARROW_SCHEMA))
    )


def unpack_entries(rows: Iterable[dict], num_columns: int) -> list[np.ndarray]:
    """Decode packed rows into their keys and ``num_columns`` value columns, as signed 64-bit integers."""
    chunks = [[np.zeros(0, np.int64)] for _ in range(1 + num_columns)]
    for row in rows:
        zigzag = unpack_ints(row["owners"], np.uint64)
        chunks[0].append(
            np.cumsum(
                (zigzag >> np.uint64(1)).view(np.int64) ^ -(zigzag.view(np.int64) & 1)
            )
        )
        for column_chunks, packed in zip(chunks[1:], row["columns"]):
            column_chunks.append(unpack_ints(packed))
    return [np.concatenate(chunks.pop(0)) for _ in range(1 + num_columns)]


def unpack_entries_in_batches(
    rows: Iterable[dict], num_columns: int, batch_size: int = 2**18
) -> Iterator[list[np.ndarray]]:
    """Like :func:`unpack_entries`, but yield batches of about ``batch_size`` entries."""
    buffered_rows, num_entries = [], 0
    for row in rows:
        buffered_rows.append(row)
        num_entries += row["entries"]
        if num_entries >= batch_size:
            yield unpack_entries(buffered_rows, num_columns)
            buffered_rows, num_entries = [], 0
    if buffered_rows:
        yield unpack_entries(buffered_rows, num_columns)


def _sum_adjacent_by_key(
    keys: np.ndarray, columns: Sequence[np.ndarray]
) -> list[np.ndarray]:
    run_starts = np.flatnonzero(run_start_mask(keys))
    return [
        keys[run_starts],
        *(np.add.reduceat(column, run_starts, dtype=np.int64) for column in columns),
    ]


def pack_partial_sums(
    parts: int, keys: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    """Sum integer columns over runs of equal keys, then partition and pack the sums for :func:`merge_partial_sums`."""
    keys, *sums = _sum_adjacent_by_key(keys, columns)
    return pack_entries(
        "subtotals",
        hash_partition(keys, parts),
        keys,
        *(column.view(np.uint64) for column in sums),
    )


def _merge_partial_sums_task(batches: Batches, names: Sequence[str]) -> Batches:
    totals = unpack_entries([], len(names))
    for partial_sums in unpack_entries_in_batches(
        iter_rows(batches), len(names), 2**20
    ):
        keys, *columns = map(np.concatenate, zip(totals, partial_sums))
        order = np.argsort(keys)
        totals = _sum_adjacent_by_key(
            keys[order], [column[order] for column in columns]
        )
    yield pa.record_batch(totals, names=["doc_id", *names])


def merge_partial_sums(partial_sums: DataFrame, parts: int, *names: str) -> DataFrame:
    """Aggregate the output of :func:`pack_partial_sums` to one row per ``doc_id``, with sum columns named ``names``."""
    schema = ", ".join(f"{name} long" for name in ("doc_id", *names))
    return map_batches(
        partial_sums.repartitionById(parts, "part"),
        _merge_partial_sums_task,
        schema,
        names=names,
    )
