"""Deterministic, hash-based random sampling.

``rand(seed)`` depends on the number of partitions. These expressions hash the seed, field name and row number
instead, so results are reproducible across clusters and task retries.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class UniformSampler:
    """Generates an independent uniform sample per field name for the row identified by ``row_number``."""

    seed: int
    row_number: Column

    def _bits(self, field: str) -> Column:
        return F.xxhash64(F.lit(f"{self.seed}/{field}"), self.row_number)

    def integer(self, field: str, low: int, high: int) -> Column:
        """Sample an integer from ``low`` to ``high``, inclusive."""
        return F.pmod(self._bits(field), F.lit(high - low + 1)) + low

    def real(self, field: str, low: float, high: float) -> Column:
        """Sample a double between ``low`` and ``high``."""
        return (
            F.shiftrightunsigned(self._bits(field), 11) / float(2**53) * (high - low)
            + low
        )

    def uuid(self, field: str) -> Column:
        """Generate a string in UUIDv4 format. Its last 60 bits are the XOR-masked row number, ensuring uniqueness."""
        mask = F.xxhash64(F.lit(f"{self.seed}/{field}"))
        head = _hex60(self._bits(field))
        tail = _hex60(self.row_number.bitwiseXOR(mask))
        return F.concat_ws(
            "-",
            head.substr(1, 8),
            head.substr(9, 4),
            F.concat(F.lit("4"), head.substr(13, 3)),
            F.concat(F.lit("8"), tail.substr(1, 3)),
            tail.substr(4, 12),
        )


def _hex60(bits: Column) -> Column:
    return F.lower(F.lpad(F.hex(bits.bitwiseAND(F.lit(2**60 - 1))), 15, "0"))
