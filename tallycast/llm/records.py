"""Token ids stored as length-delimited binary records, with a separate offset index for random access.

``<folder>/data`` holds the record files and ``<folder>/index`` a Parquet table. All numbers are little-endian::

    record   = uint64 length of payload | uint32 checksum of length | payload | uint32 checksum of payload
    payload  = int64 doc_id | uint8 doc_id non-null flag | uint8 bytes per id, 2 or 4 | unsigned ids
    checksum = CRC-32, rotated right by 15 bits, plus 0xA282EAD8

Masking the CRC keeps it effective when the data it covers contains embedded checksums.
"""

import os
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallycast.llm import files
from tallycast.llm.arrays import group_indices, to_list_array, lengths_to_offsets
from tallycast.llm.fragments import SAFE_STARTS, FragmentEncoder, read_tokenizer_json
from tallycast.llm.tables import shuffle_partitions, materialise, write_table
from tallycast.llm.tasks import (
    SLICE_BYTES,
    Batches,
    map_batches,
    spans,
    rebatch_by_text_size,
    select_texts,
)
from tallycast.operators.ranking import add_running_sums
from tallycast.operators.skew import join_lookup
from tallycast.sources.folders import Folder

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEADER = struct.Struct("<q?B")
_HEADER_BYTES = _LENGTH.size + _CHECKSUM.size
_CRC_MASK_DELTA = 0xA282EAD8

_REMEMBERED_FRAGMENTS = 650_000

_INDEX_SCHEMA = "doc_id long, shard long, file string, offset long, length long, start long, n_tokens long"

Collate = Callable[[pa.RecordBatch], pa.RecordBatch]


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def _checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + _CRC_MASK_DELTA) & 0xFFFFFFFF)


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Serialise one document's token ids as a record."""
    bytes_per_id = 2 if ids.max(initial=0) < 2**16 else 4
    payload = (
        _HEADER.pack(doc_id or 0, doc_id is not None, bytes_per_id)
        + ids.astype(f"<u{bytes_per_id}").tobytes()
    )
    length = _LENGTH.pack(len(payload))
    return b"".join([length, _checksum(length), payload, _checksum(payload)])


def _record_length(header: bytes) -> int:
    if (
        len(header) < _HEADER_BYTES
        or _checksum(header[: _LENGTH.size]) != header[_LENGTH.size : _HEADER_BYTES]
    ):
        raise CorruptRecordError("the length of a record is damaged")
    return _HEADER_BYTES + _LENGTH.unpack_from(header)[0] + _CHECKSUM.size


def decode_record(record: bytes) -> tuple[int | None, np.ndarray]:
    """Decode a record into its ``doc_id`` and token ids. Raises :class:`CorruptRecordError` if it is corrupt."""
    payload = record[_HEADER_BYTES : -_CHECKSUM.size]
    if (
        _record_length(record) != len(record)
        or _checksum(payload) != record[-_CHECKSUM.size :]
    ):
        raise CorruptRecordError("the payload of a record is damaged")
    doc_id, has_id, bytes_per_id = _HEADER.unpack_from(payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{bytes_per_id}", offset=_HEADER.size
    )


def scan_file(uri: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """Stream the records of one file sequentially, without the index or Spark, as a training job would."""
    with files.open_random_access(uri) as file:
        while header := file.read(_HEADER_BYTES):
            yield decode_record(
                header + file.read(_record_length(header) - _HEADER_BYTES)
            )


@lru_cache(maxsize=1)
def _library_encoder(definition: str) -> FragmentEncoder:
    # Disable tokenizer parallelism: a task has one core, and each extra thread would use more memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    sizes |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    token_bytes = np.array(
        [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
    )

    def encode_fragments(fragments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode fragments in joined chunks, then split the ids. This is twice as fast as encoding single words."""
        starts = [
            i
            for i, fragment in enumerate(fragments)
            if i % 64 == 0 or fragment[:2] not in SAFE_STARTS
        ]
        chunks = [
            b"".join(fragments[start:stop]).decode()
            for start, stop in zip(starts, [*starts[1:], None])
        ]
        encodings = tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int64
        )
        return ids, np.searchsorted(
            lengths_to_offsets(token_bytes[ids]),
            lengths_to_offsets(list(map(len, fragments))),
        )

    return FragmentEncoder(encode_fragments, _REMEMBERED_FRAGMENTS)


def _write_task(batches: Batches, folder: str, definition, end_id: int) -> Batches:
    """Write a partition as one file, and yield its index entries with ``start`` relative to that file."""
    text_batches = rebatch_by_text_size(batches, 4 * SLICE_BYTES)
    shard = TaskContext.get().partitionId()
    if (first_batch := next(text_batches, None)) is None:
        return
    file_name = files.attempt_file_name(shard, ".records")
    byte_offset = 0
    token_offset = 0
    with files.create(f"{folder}/data/{file_name}") as file:
        for batch in chain([first_batch], text_batches):
            encoded = _library_encoder(definition.value).encode(batch["text"])
            offsets = encoded.offsets.to_numpy()
            ids, bounds = np.insert(
                encoded.values.to_numpy(), offsets[1:], end_id
            ), offsets + np.arange(len(offsets))
            records = list(
                map(frame, batch["doc_id"].to_pylist(), np.split(ids, bounds[1:-1]))
            )
            file.write(b"".join(records))
            record_offsets = byte_offset + lengths_to_offsets(list(map(len, records)))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(records), shard),
                    "file": [file_name] * len(records),
                    "offset": record_offsets[:-1],
                    "length": np.diff(record_offsets),
                    "start": token_offset + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                }
            )
            byte_offset, token_offset = record_offsets[-1], token_offset + len(ids)


def write_records(
    docs: DataFrame, folder: str, end_id: int, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode every row with the ``tokenizers`` library, append ``end_id``, and write records by ascending ``doc_id``.

    Returns the index: each record's ``doc_id``, ``shard``, ``file``, byte ``offset`` and ``length``, ``n_tokens``, and
    ``start``, its global token offset. Records for null and empty texts contain only ``end_id``. Null ids sort last,
    and rows with duplicate ids are all written, ordered by text. The folder must be new. The index is written last, so
    its presence marks the output as complete.
    """
    spark = docs.sparkSession
    if Folder(spark, folder).count():
        raise FileExistsError(f"{folder} is not empty")
    folder = files.qualify_path(spark, folder)
    sort_key = F.asc_nulls_last("doc_id")
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange(sort_key)
        .sortWithinPartitions(sort_key, "text")
    )
    definition = spark.sparkContext.broadcast(read_tokenizer_json(tokenizer_file))
    local_index = map_batches(
        sorted_docs,
        _write_task,
        _INDEX_SCHEMA,
        folder=folder,
        definition=definition,
        end_id=end_id,
    )
    local_index = materialise(local_index, "record-offsets")

    shard_totals = local_index.groupBy("shard").agg(
        F.sum("n_tokens").alias("ids"), F.lit(0).alias("everything")
    )
    shard_totals = add_running_sums(
        shard_totals, ["everything"], ["shard"], so_far=F.col("ids")
    )
    index = join_lookup(
        local_index,
        shard_totals.selectExpr("shard", "so_far - ids AS before"),
        ["shard"],
    )
    index = index.withColumn("start", F.col("before") + F.col("start")).select(
        *local_index.columns
    )
    return write_table(index, f"{folder}/index")


def _read_task(batches: Batches, folder: str, collate: Collate | None) -> Batches:
    for batch in batches:
        for span in spans(batch["length"].to_numpy(), 4 * SLICE_BYTES):
            entries = batch[span]
            file_names = entries["file"].dictionary_encode()
            records = [None] * len(entries)
            offsets = entries["offset"].to_pylist()
            lengths = entries["length"].to_pylist()
            for file_index, row_indices in group_indices(file_names.indices.to_numpy()):
                with files.open_random_access(
                    f"{folder}/data/{file_names.dictionary[file_index].as_py()}"
                ) as file:
                    for i in row_indices.tolist():
                        records[i] = decode_record(file.read_at(lengths[i], offsets[i]))
            doc_ids, sequences = zip(*records)
            ids = to_list_array(
                lengths_to_offsets(list(map(len, sequences))),
                np.concatenate(sequences).astype(np.int32),
            )
            decoded = pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "start": entries["start"],
                    "ids": ids,
                }
            )
            yield collate(decoded) if collate else decoded


def read_records(
    spark: SparkSession,
    folder: str,
    shuffle_seed: int | None = None,
    collate: Collate | None = None,
    schema: str = "doc_id long, start long, ids array<int>",
) -> DataFrame:
    """Read ``doc_id``, ``start`` and ``ids`` for every record, in write order or shuffled using ``shuffle_seed``.

    Only the index is reordered; each record is then fetched from its offset. A corrupt record fails the job.
    ``collate`` converts each batch of records to the output ``schema`` inside the read task.
    """
    folder = files.qualify_path(spark, folder)
    start = F.col("start")
    sort_keys = (
        [start]
        if shuffle_seed is None
        else [F.xxhash64(F.lit(shuffle_seed), start), start]
    )
    index = (
        spark.read.schema(_INDEX_SCHEMA)
        .parquet(f"{folder}/index")
        .select("file", "offset", "length", "start")
    )
    sorted_index = index.repartitionByRange(
        shuffle_partitions(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return map_batches(sorted_index, _read_task, schema, folder=folder, collate=collate)
