"""Compressed integer sequences that support vectorised lookups without full decoding.

Each class wraps a byte array produced by its ``encode`` method, typically a slice of a memory-mapped file.
"""

from collections.abc import Sequence

import numpy as np

from tallycast.llm.arrays import lengths_to_offsets


def _int64_to_bytes(*values: int) -> np.ndarray:
    return np.array(values, "<i8").view(np.uint8)


def join_sections(sections: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate byte arrays, prefixed with an offset table."""
    return np.concatenate(
        [
            _int64_to_bytes(
                len(sections), *lengths_to_offsets(list(map(len, sections)))
            ),
            *sections,
        ]
    )


def split_sections(data: np.ndarray) -> list[np.ndarray]:
    """Return zero-copy views of the arrays concatenated by :func:`join_sections`."""
    header_size = 8 * (int(data[:8].view("<i8")[0]) + 2)
    offsets = (data[8:header_size].view("<i8") + header_size).tolist()
    return [data[start:stop] for start, stop in zip(offsets, offsets[1:])]


class BitPackedArray:
    """An array of non-negative integers of up to 56 bits each, packed without padding."""

    def __init__(self, data: np.ndarray):
        self.count, self.width = data[:16].view("<i8").tolist()
        self._words = np.ndarray(len(data) - 16 - 7, "<i8", data, offset=16, strides=1)

    @staticmethod
    def encode(values: np.ndarray, width: int) -> np.ndarray:
        """Pack the lowest ``width`` bits of each value."""
        value_bytes = np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
        return np.concatenate(
            [
                _int64_to_bytes(len(values), width),
                np.packbits(bits, bitorder="little"),
                _int64_to_bytes(0),
            ]
        )

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self.width
        return (
            self._words[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self.width) - 1
        )


class EliasFano:
    """An Elias-Fano encoded non-decreasing sequence, using about 2 + log2(mean gap) bits per value.

    The low bits of each value are stored verbatim. For the high bits, value ``i`` sets bit ``i + (value >> width)``
    of a bit vector, so ones mark values and zeros terminate buckets of equal high bits. The constructor indexes
    those ones and zeros. The low bits, which make up most of the data, are read only on demand.
    """

    def __init__(self, data: np.ndarray):
        low, high = split_sections(data)
        bits = np.unpackbits(high, bitorder="little").view(bool)
        self._low = BitPackedArray(low)
        self._ones = np.flatnonzero(bits)
        self._zeros = np.flatnonzero(~bits)
        self.count = self._low.count
        self._last = int(self[np.array([self.count - 1])][0])

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode a non-empty, non-decreasing sequence."""
        width = min(56, max(0, (int(values[-1]) // len(values)).bit_length() - 1))
        high = np.zeros(len(values) + (int(values[-1]) >> width) + 2, bool)
        high[(values >> width) + np.arange(len(values))] = True
        return join_sections(
            [BitPackedArray.encode(values, width), np.packbits(high, bitorder="little")]
        )

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._ones[positions] - positions << self._low.width | self._low[positions]
        )

    def successor(self, targets: np.ndarray) -> np.ndarray:
        """Return the position of the first value >= each target, or ``count`` if there is none."""
        targets = np.minimum(targets, self._last + 1)
        buckets = targets >> self._low.width
        low = targets & (1 << self._low.width) - 1
        starts = np.where(buckets > 0, self._zeros[buckets - 1] - buckets + 1, 0)
        stops = self._zeros[buckets] - buckets
        pending = np.flatnonzero(starts < stops)
        while len(pending):
            start, stop = starts[pending], stops[pending]
            mid = start + stop >> 1
            below_target = self._low[mid] < low[pending]
            start = np.where(below_target, mid + 1, start)
            stop = np.where(below_target, stop, mid)
            starts[pending], stops[pending] = start, stop
            pending = pending[start < stop]
        return starts
