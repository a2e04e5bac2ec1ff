"""A bitmap that tells most hashes which a table lacks, for use inside tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BITS = 1 << 27  # 16 MB, the most that is ever sent to the driver and the executors
_BLOCK = 15  # log2 of the bits that one aggregated bitmap holds


@dataclass
class HashFilter:
    """Bits set for the low ends of the hashes that the table holds."""

    bits: np.ndarray

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """False where the table surely lacks a hash."""
        place = hashes & np.uint64(8 * len(self.bits) - 1)
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def hash_filter(table: DataFrame, column: str) -> HashFilter:
    """Build the filter from a stored table's column of well-mixed 64-bit hashes.

    About one hash in 32 that the table lacks passes. The bitmap stops growing
    at ``MOST_BITS``; beyond it more of them pass, so the filter only saves work
    and results must not depend on it. An empty table lets nothing pass."""
    bits = 1 << min(max((32 * table.count()).bit_length(), _BLOCK), MOST_BITS.bit_length() - 1)
    place = F.col(column).bitwiseAND(F.lit(bits - 1))
    blocks = table.groupBy(F.shiftright(place, _BLOCK).alias("block")).agg(
        F.bitmap_construct_agg(place.bitwiseAND(F.lit((1 << _BLOCK) - 1))).alias("bits")
    )
    out = np.zeros((bits >> _BLOCK, 1 << (_BLOCK - 3)), dtype=np.uint8)
    for row in blocks.where("block IS NOT NULL").collect():
        out[row.block] = np.frombuffer(row.bits, dtype=np.uint8)
    return HashFilter(out.reshape(-1))
