"""A size-limited Bloom filter that drops most non-matching rows before the shuffle when joining on hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, shiftright, shiftrightunsigned

_N_PROBES = 4
_BITS_PER_KEY = 64
_MIN_BITS = 1 << 21
_MAX_BITS = 1 << 28


@dataclass(frozen=True)
class BloomFilter:
    """A broadcast Bloom filter capped at 32 MB. Exceeding its capacity only raises the false positive rate."""

    cells: Broadcast

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> BloomFilter:
        """Build a filter from a column of 64-bit hashes."""
        n_bits = min(
            max(1 << (rows.count() * _BITS_PER_KEY).bit_length(), _MIN_BITS), _MAX_BITS
        )
        start, step = (
            shiftrightunsigned(column, shift).bitwiseAND(n_bits - 1)
            for shift in (36, 8)
        )
        probes = array(*((start + probe * step) % n_bits for probe in range(_N_PROBES)))
        bits_by_cell = rows.select(explode(probes).alias("bit")).groupBy(
            shiftright("bit", 6).alias("cell")
        )
        cell_masks = bits_by_cell.agg(
            expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
        ).toArrow()
        cells = np.zeros(n_bits // 64, "<i8")
        cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        return cls(rows.sparkSession.sparkContext.broadcast(cells.view(np.uint8)))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of all hashes in the filter, possibly including false positives."""
        cells = self.cells.value
        indices = np.arange(len(hashes))
        mask = 8 * len(cells) - 1
        hashes = hashes.view(np.int64)
        for probe in range(_N_PROBES):
            bits = ((hashes >> 36) + probe * (hashes >> 8)) & mask
            matches = np.flatnonzero(
                cells.take(bits >> 3) >> (bits & 7).astype(np.uint8) & 1
            )
            indices = indices[matches]
            hashes = hashes[matches]
        return indices
