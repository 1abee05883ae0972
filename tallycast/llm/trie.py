"""An n-gram trie whose levels are Elias-Fano sequences (after Pibiri and Venturini, 2017).

A level lists the children of each node in the level above, sorted by word id. ``pointers`` holds the start offset of
each node's children. Each list of ids is offset by the last value of the previous list, so the whole level is one
monotonically increasing sequence and a child lookup is a single successor search.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tallycast.llm.arrays import factorise_keys, lengths_to_offsets, run_start_mask
from tallycast.llm.elias_fano import (
    EliasFano,
    BitPackedArray,
    join_sections,
    split_sections,
)

# Logarithms from -16 to 16 are stored as 12-bit multiples of this step, so the quantisation error is below 0.004.
QUANTISATION_STEP = 1 / 128
_VALUE_BITS = 12
_ZERO_POINT = 2 ** (_VALUE_BITS - 1)


def quantise(values: np.ndarray) -> np.ndarray:
    """Quantise the base-10 logarithms of positive values to integer units of :data:`QUANTISATION_STEP`."""
    return np.clip(
        np.rint(np.log10(values) / QUANTISATION_STEP), -_ZERO_POINT, _ZERO_POINT - 1
    ).astype(np.int64)


@dataclass(frozen=True)
class Paths:
    """The distinct n-gram prefixes of one length, in trie order, and the prefix index of each n-gram."""

    parents: np.ndarray
    words: np.ndarray
    of_ngram: np.ndarray


def distinct_paths(columns: Sequence[np.ndarray]) -> Iterator[Paths]:
    """Yield the distinct prefixes at each level, for n-grams given as one column of word ids per level."""
    nodes = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        keys, nodes = factorise_keys(nodes * radix + column)
        yield Paths(*np.divmod(keys, radix), nodes)


class Level:
    """One level of a trie, with any number of quantised values per node."""

    def __init__(self, data: np.ndarray):
        pointers, words, *values = split_sections(data)
        self._pointers = EliasFano(pointers)
        self._words = EliasFano(words)
        self._values = list(map(BitPackedArray, values))

    @staticmethod
    def encode(paths: Paths, parent_count: int, *values: np.ndarray) -> np.ndarray:
        """Serialise a level with ``parent_count`` parent nodes to bytes. ``values`` come from :func:`quantise`."""
        pointers = lengths_to_offsets(
            np.bincount(paths.parents, minlength=parent_count)
        )
        gaps = np.where(
            run_start_mask(paths.parents),
            paths.words + 1,
            np.diff(paths.words, prepend=0),
        )
        packed_values = [
            BitPackedArray.encode(quantised + _ZERO_POINT, _VALUE_BITS)
            for quantised in values
        ]
        return join_sections(
            [
                EliasFano.encode(pointers),
                EliasFano.encode(lengths_to_offsets(gaps)),
                *packed_values,
            ]
        )

    def find(self, parents: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Look up the child node for each parent and word id. Return -1 if there is none or the parent is -1."""
        nodes = np.full(len(word_ids), -1)
        valid_indices = np.flatnonzero(parents >= 0)
        is_run_start = run_start_mask(parents[valid_indices])
        run_parents = parents[valid_indices][is_run_start]
        run_ids = np.cumsum(is_run_start) - 1
        bases = self._words[self._pointers[run_parents]][run_ids]
        ends = self._pointers[run_parents + 1][run_ids]
        targets = bases + word_ids[valid_indices] + 1
        positions = np.minimum(self._words.successor(targets), ends)
        nodes[valid_indices] = np.where(
            self._words[positions] == targets, positions - 1, -1
        )
        return nodes

    def values(
        self, value_index: int, nodes: np.ndarray, default: np.ndarray | int
    ) -> np.ndarray:
        """Return each node's quantised value at ``value_index``, or ``default`` where the node is -1."""
        return np.where(
            nodes >= 0,
            self._values[value_index][np.maximum(nodes, 0)] - _ZERO_POINT,
            default,
        )
