"""Word n-gram (shingle) sets, and each set's overlap with the rest of the corpus.

Each shingle is identified by a 64-bit fingerprint, which also defines a global ordering of all shingles. Partitioning
the fingerprints into equal-width ranges gives balanced partitions regardless of the input texts.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.llm import parcels
from tallycast.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    run_start_mask,
)
from tallycast.llm.tables import shuffle_partitions
from tallycast.llm.tasks import Batches, map_batches, iter_rows, rebatch_by_text_size
from tallycast.llm.words import Words


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles and their offsets. A text under ``width`` words is one shingle."""
    words = Words.of(texts, lower=True)
    fingerprints, is_valid = words.window_fingerprints(width)
    is_valid[words.offsets[:-1][words.lengths > 0]] = True
    shingles = fingerprints[is_valid]
    offsets = lengths_to_offsets(is_valid)[words.offsets]
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    distinct_mask = run_start_mask(shingles) | run_start_mask(words.owners[is_valid])
    return shingles[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]


def _occurrence_masks(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask selecting one entry per distinct value, and a mask of the values that occur exactly once."""
    order = np.argsort(shingles)
    is_run_start = run_start_mask(shingles[order])
    distinct_mask, singleton_mask = np.empty((2, len(shingles)), bool)
    distinct_mask[order], singleton_mask[order] = is_run_start, is_run_start & np.roll(
        is_run_start, -1
    )
    return distinct_mask, singleton_mask


def _partition_shingles_task(
    batches: Batches, width: int, layout: parcels.Layout
) -> Batches:
    """Deduplicate the shingles within each block and range-partition them by fingerprint."""
    for batch in rebatch_by_text_size(batches, layout.block_bytes):
        shingles, offsets = zip(
            *(
                shingle_sets(chunk["text"], width)
                for chunk in rebatch_by_text_size([batch])
            )
        )
        shingles = np.concatenate(shingles)
        sizes = np.concatenate(list(map(np.diff, offsets)))
        doc_ids = batch["doc_id"].to_numpy()
        distinct_mask, singleton_mask = _occurrence_masks(shingles)
        shingles = shingles[distinct_mask]
        shingle_doc_ids = doc_ids[lengths_to_segment_ids(sizes)[distinct_mask]]
        partition_ids = (shingles >> np.uint64(32)).astype(
            np.int64
        ) * layout.parts >> 32
        yield parcels.pack_entries(
            "shingles",
            partition_ids,
            shingle_doc_ids,
            shingles,
            singleton_mask[distinct_mask],
        )
        yield parcels.pack_entries(
            "sizes", parcels.hash_partition(doc_ids, layout.parts), doc_ids, sizes
        )


def _count_unshared_task(batches: Batches, parts: int) -> Batches:
    """Count the shingles unique to each document within one partition, and pass through the set sizes."""
    rows = list(iter_rows(batches))
    doc_ids, shingles, unique_in_block = parcels.unpack_entries(
        (row for row in rows if row["kind"] == "shingles"), 2
    )
    unshared_ids, counts = np.unique(
        doc_ids[_occurrence_masks(shingles)[1] & (unique_in_block == 1)],
        return_counts=True,
    )
    size_ids, sizes = parcels.unpack_entries(
        (row for row in rows if row["kind"] == "sizes"), 1
    )
    values = np.zeros((3, len(unshared_ids) + len(size_ids)), np.int64)
    (
        values[0, : len(unshared_ids)],
        values[1, len(unshared_ids) :],
        values[2, len(unshared_ids) :],
    ) = (counts, sizes, 1)
    yield parcels.pack_partial_sums(
        parts, np.concatenate([unshared_ids, size_ids]), *values
    )


def compute_corpus_overlap(texts: DataFrame, width: int) -> DataFrame:
    """Return the shingle set ``size`` and number of ``shared`` shingles per ``doc_id``, summed over its ``n_rows``.

    ``shared`` is an upper bound on the overlap with any single document, so it prunes most documents before a join.
    """
    layout = parcels.Layout.of(texts)
    parts = shuffle_partitions(texts.sparkSession)
    packed = map_batches(
        texts,
        _partition_shingles_task,
        parcels.PACKED_SCHEMA,
        width=width,
        layout=layout,
    )
    partial_sums = map_batches(
        packed.repartitionById(layout.parts, "part"),
        _count_unshared_task,
        parcels.PACKED_SCHEMA,
        parts=parts,
    )
    totals = parcels.merge_partial_sums(
        partial_sums, parts, "private", "size", "n_rows"
    )
    return totals.select(
        "doc_id", "n_rows", "size", (F.col("size") - F.col("private")).alias("shared")
    )


def _shingle_sets_task(batches: Batches, width: int) -> Batches:
    for batch in rebatch_by_text_size(batches):
        shingles, offsets = shingle_sets(batch["text"], width)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": np.diff(offsets),
                "digest": [
                    xxhash.xxh3_128_digest(shingle_set)
                    for shingle_set in np.split(shingles, offsets[1:-1])
                ],
                "shingles": to_list_array(offsets, shingles.view(np.int64)),
            }
        )


def build_shingle_table(texts: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id``, ``shingles``, the set ``size`` and a 128-bit ``digest`` of the set per input row."""
    return map_batches(
        texts,
        _shingle_sets_task,
        "doc_id long, size long, digest binary, shingles array<long>",
        width=width,
    )
