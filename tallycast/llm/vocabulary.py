"""Frequency-ranked word ids for a corpus, with the vocabulary kept as a distributed table.

Texts are grouped into blocks, each with its own dictionary. Only the dictionaries are aggregated and joined with the
vocabulary, so even the most frequent word contributes just one row per block.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.llm.arrays import to_list_array, lengths_to_offsets, pack, unpack_ints
from tallycast.llm.tables import stored_briefly, write_table
from tallycast.llm.tasks import Batches, map_batches, rebatch_by_text_size
from tallycast.llm.words import Words

# Token id that marks both the start and the end of a text. Word ids start at 1.
BOUNDARY_ID = 0

# The low bits of ``monotonically_increasing_id`` that hold the row number within a partition.
_ROW_BITS = 33

# A word's id and its position in a block's dictionary are packed into one integer, with the position in the low bits.
_POSITION_BITS = 27


def with_boundaries(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Insert a boundary token after each text in a flat array of word ids."""
    return np.insert(ids, offsets[1:], BOUNDARY_ID)


def trigrams(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the tokens at lags 0, 1 and 2. Contexts never cross a text boundary."""
    previous = np.roll(tokens, 1)
    return (
        tokens,
        previous,
        np.where(previous == BOUNDARY_ID, BOUNDARY_ID, np.roll(tokens, 2)),
    )


def _single_row_batch(**columns) -> pa.RecordBatch:
    return pa.record_batch(
        {
            name: (
                [value]
                if isinstance(value, bytes)
                else to_list_array([0, len(value)], value)
            )
            for name, value in columns.items()
        }
    )


def _tokenize_blocks_task(batches: Batches, block_bytes: int) -> Batches:
    # Larger blocks mean fewer dictionary entries duplicated across blocks.
    for batch in rebatch_by_text_size(batches, 2 * block_bytes):
        words = Words.of(batch["text"], lower=True)
        train_mask = np.repeat(
            batch["learn"].to_numpy(zero_copy_only=False), words.lengths
        )
        # Give frequent words small codes, which pack more compactly.
        order = np.argsort(-np.bincount(words.codes))
        yield _single_row_batch(
            doc_ids=batch["doc_id"],
            learn=batch["learn"],
            words=words.dictionary.take(order),
            counts=np.bincount(words.codes[train_mask], minlength=len(order))[order],
            tokens=pack(
                with_boundaries((np.argsort(order) + 1)[words.codes], words.offsets)
            ),
        )


def split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Tokenize rows with ``doc_id``, ``text`` and ``learn`` into blocks.

    Materialise the result, because block boundaries may change if it is recomputed.
    """
    schema = "doc_ids array<long>, learn array<boolean>, words array<string>, counts array<long>, tokens binary"
    blocks = map_batches(texts, _tokenize_blocks_task, schema, block_bytes=block_bytes)
    return blocks.withColumn("block", F.monotonically_increasing_id())


def write_vocabulary(blocks: DataFrame, output_dir: str) -> DataFrame:
    """Write ``word``, ``id`` and ``count`` for each word in the training texts, assigning ids by descending count."""
    entries = blocks.select(F.inline(F.arrays_zip("words", "counts"))).filter(
        "counts > 0"
    )
    counts = entries.groupBy(F.col("words").alias("word")).agg(
        F.sum("counts").alias("count")
    )
    sort_keys = [F.desc("count"), "word"]
    sorted_df = counts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with stored_briefly(
        sorted_df.withColumn("serial", F.monotonically_increasing_id()), "ordered-words"
    ) as indexed_df:
        partition_id = F.shiftright("serial", _ROW_BITS).cast("int")
        sizes = dict(indexed_df.groupBy(partition_id).count().collect())
        start_ids = (
            lengths_to_offsets([sizes.get(i, 0) for i in range(max(sizes, default=0))])
            + BOUNDARY_ID
            + 1
        )
        word_id = F.lit(start_ids)[partition_id] + F.col("serial") % 2**_ROW_BITS
        return write_table(
            indexed_df.select("word", word_id.alias("id"), "count"), output_dir
        )


def _encode_blocks_task(batches: Batches, unknown: int) -> Batches:
    for batch in batches:
        for row in range(len(batch)):
            codes = unpack_ints(batch["tokens"][row].as_py())
            ids = np.full(codes.max() + 1, unknown)
            ids[BOUNDARY_ID] = BOUNDARY_ID
            if batch["answers"][row].is_valid:
                vocab_ids, positions = np.divmod(
                    batch["answers"][row].values.to_numpy(), 2**_POSITION_BITS
                )
                ids[positions + 1] = vocab_ids
            yield _single_row_batch(
                **{name: batch[name][row].values for name in ("doc_ids", "learn")},
                tokens=pack(ids[codes])
            )


def encode_blocks(blocks: DataFrame, vocabulary: DataFrame, unknown: int) -> DataFrame:
    """Return each block's ``doc_ids`` and ``learn``, with its ``tokens`` re-encoded as packed vocabulary ids."""
    entries = blocks.select("block", F.posexplode("words").alias("position", "word"))
    packed_mapping = (F.col("id") * 2**_POSITION_BITS + F.col("position")).alias(
        "answer"
    )
    mappings = entries.join(vocabulary.hint("shuffle_hash"), "word").select(
        "block", packed_mapping
    )
    mappings = (
        mappings.repartition("block")
        .groupBy("block")
        .agg(F.collect_list("answer").alias("answers"))
    )
    joined = blocks.select("block", "doc_ids", "learn", "tokens").join(
        mappings.hint("merge"), "block", "left"
    )
    schema = "doc_ids array<long>, learn array<boolean>, tokens binary"
    return map_batches(joined, _encode_blocks_task, schema, unknown=unknown)
