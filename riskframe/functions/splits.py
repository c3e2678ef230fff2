"""Assign rows to train/test splits and cross-validation folds."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    lit,
    md5,
    rand,
    shiftright,
    substring,
    when,
)


def split_name(is_training: Column) -> Column:
    """Return ``'train'`` where the condition is true, otherwise ``'test'``."""
    return when(is_training, "train").otherwise("test")


def random_split(train_share: float = 0.75, seed: int = 42) -> Column:
    """Assign each row to ``'train'`` or ``'test'`` by seeded random sampling, for tables without a key.

    Assigning rows in one pass avoids a sort and guarantees disjoint splits. The result is reproducible
    for the same files and settings; apply it directly after a scan, where row order is deterministic.
    """
    return split_name(rand(seed) < train_share)


@dataclass(frozen=True)
class KeyedSplit:
    """Hash-based train/test split and folds that depend only on the seed and each row's key.

    Assignments are stable when the table is repartitioned, grows or is recomputed after a failure.
    """

    key: str
    train_share: float = 0.75
    n_folds: int = 3
    seed: int = 42

    def is_training(self) -> Column:
        """Return true for training rows and false for held-out rows."""
        return self._digest("split") < _hex_bound(self.train_share)

    def fold(self) -> Column:
        """Return the zero-based cross-validation fold, assigned independently of the split."""
        hash_value = conv(substring(self._digest("fold"), 1, 8), 16, 10).cast("bigint")
        return shiftright(hash_value * self.n_folds, 32).cast("int")

    def _digest(self, salt: str) -> Column:
        """Return the key's salted MD5 hex digest, whose first eight digits are uniform over [0, 2**32)."""
        return md5(concat(lit(f"{self.seed}:{salt}:"), col(self.key).cast("string")))


def _hex_bound(fraction: float) -> str:
    """Return the hex string that ``fraction`` of all digests sort below, to avoid parsing the digests."""
    bound = math.ceil(fraction * 2**32)
    return f"{bound:08x}" if bound < 2**32 else "g"
