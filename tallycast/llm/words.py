"""Whitespace tokenization of text batches, with words dictionary-encoded per batch."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallycast.llm.arrays import (
    get_string_buffers,
    lengths_to_offsets,
    lengths_to_segment_ids,
    mix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def count_words(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` consists of ``dictionary[codes[offsets[i]:offsets[i + 1]]]``."""

    dictionary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Words":
        """Split non-null texts on ASCII whitespace. ``lower`` lowercases ASCII letters only."""
        data, byte_offsets = get_string_buffers(
            pc.ascii_lower(texts) if lower else texts
        )
        in_word = (data != 32) & (data - np.uint8(9) > 4)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[byte_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
        words = pa.LargeStringArray.from_buffers(
            len(starts),
            *map(pa.py_buffer, (lengths_to_offsets(lengths), data[in_word]))
        )
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary.cast(pa.string()),
            encoded.indices.to_numpy(),
            np.searchsorted(starts, byte_offsets),
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return lengths_to_segment_ids(self.lengths)

    def window_fingerprints(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of the ``width``-word window starting at each word, and a mask of complete windows.

        Windows are truncated at the end of their text. Hashes depend only on the words, not on the batch.
        """
        word_bytes = self.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]
        remaining = np.repeat(self.offsets[1:], self.lengths) - np.arange(len(hashes))
        last_word_indices = np.flatnonzero(remaining == 1)
        fingerprints = np.zeros(len(hashes), np.uint64)
        for _ in range(width):
            next_fingerprints = np.roll(fingerprints, -1)
            next_fingerprints[last_word_indices] = 0
            fingerprints = mix64(hashes + next_fingerprints)
        return fingerprints, remaining >= width
