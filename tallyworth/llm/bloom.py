"""A size-bounded Bloom filter, built with Spark and broadcast for lookups on the executors."""

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr

# Caps the filter at 32 MB. Exceeding its capacity raises the false positive rate but never causes false negatives.
MAX_CELLS = 1 << 22

# Each key sets three bits in one 64-bit cell. Its low bits select the cell, and six bits at each shift select a bit.
_SHIFTS = (40, 46, 52)


@dataclass(frozen=True)
class BloomFilter:
    cells: Broadcast

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        cells = self.cells.value
        probed_cells = cells[hashes.view(np.int64) & (len(cells) - 1)]
        hit = np.uint64(1)
        for shift in _SHIFTS:
            hit = hit & (probed_cells >> ((hashes >> np.uint64(shift)) & np.uint64(63)))
        return hit.astype(bool)


def build_bloom_filter(materialized_df: DataFrame, hash_col: str) -> BloomFilter:
    """Build a Bloom filter from a column of 64-bit hashes. The input is scanned twice."""
    cells = np.zeros(
        min(1 << (4 * materialized_df.count()).bit_length(), MAX_CELLS), np.int64
    )
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_col}, {shift}) & 63))"
            for shift in _SHIFTS
        )
    )
    cell_masks = (
        materialized_df.groupBy(col(hash_col).bitwiseAND(len(cells) - 1))
        .agg(bit_or(bitmask))
        .toArrow()
    )
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    return BloomFilter(
        materialized_df.sparkSession.sparkContext.broadcast(cells.view(np.uint64))
    )
