"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from riskframe.llm.arrays import sizes_to_offsets, run_start_mask, mix64

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 256 * 1024

_SPACE = 0x20
_BYTE_UNITS = np.array(
    [0 if bytes([byte]).isspace() else byte + 1 for byte in range(256)], np.uint16
)


def utf8_text() -> Column:
    """Return the ``text`` column as UTF-8 bytes, replacing null with an empty value."""
    return coalesce(col("text"), lit("")).cast("binary").alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select the ``doc_id`` and ``text`` columns that text operators expect."""
    return docs.select(col("doc_id").cast("long"), utf8_text())


def text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches into chunks with less than ``max_bytes`` of text, excluding each chunk's last row."""
    for batch in batches:
        offsets = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy() + 1)[:-1]
        chunk_starts = np.flatnonzero(run_start_mask(offsets // max_bytes))
        for start, end in zip(chunk_starts, [*chunk_starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into words and stored as flat arrays.

    ``units`` holds an integer code per byte or character, with 0 between words and after each text.
    Word ``i`` is ``units[starts[i]:ends[i]]``. Text ``t`` starts at offset ``origins[t]`` in ``units`` and
    spans word indices ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    units: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray

    @classmethod
    def verbatim(cls, texts: Sequence[bytes]) -> Words:
        """Tokenize on ASCII whitespace without normalization."""
        return cls._split(
            _BYTE_UNITS.take(np.frombuffer(b" ".join([*texts, b""]), np.uint8)), texts
        )

    @classmethod
    def folded(cls, texts: Sequence[bytes], categories: str = "LMN") -> Words:
        """Tokenize into lowercased runs of the given Unicode categories (default: letters, marks and numbers)."""
        decoded = [text.decode(errors="replace") for text in texts]
        code_points = np.frombuffer(
            " ".join([*decoded, ""]).encode("utf-32-le"), np.uint32
        )
        lookup_table = np.zeros(code_points.max(initial=127) + 1, np.uint32)
        for code_point in [
            *range(128),
            *np.unique(code_points[code_points > 127]).tolist(),
        ]:
            if unicodedata.category(chr(code_point))[0] in categories:
                lookup_table[code_point] = ord(chr(code_point).lower()[0])
        return cls._split(lookup_table.take(code_points), decoded)

    @classmethod
    def _split(cls, units: np.ndarray, texts: Sequence[bytes | str]) -> Words:
        word_boundaries = np.flatnonzero(np.diff(units != 0, prepend=False))
        starts = np.ascontiguousarray(word_boundaries[::2])
        ends = word_boundaries[1::2]
        text_offsets = sizes_to_offsets([len(text) + 1 for text in texts])
        return cls(
            units, starts, ends, text_offsets, np.searchsorted(starts, text_offsets)
        )

    def hashes(self, seed: int = 0, first_units: int | None = None) -> np.ndarray:
        """Compute a 64-bit multilinear hash of each word or its prefix. Different seeds give independent hashes."""
        if not len(self.starts):
            return np.empty(0, np.uint64)
        strides = np.diff(self.starts, append=len(self.units))
        coefficients = mix64(np.arange(strides.max()) + (seed << 40))
        if first_units is not None:
            coefficients[first_units:] = 0
        positions = np.arange(self.starts[0], len(self.units)) - np.repeat(
            self.starts, strides
        )
        terms = coefficients.take(positions)
        terms *= self.units[self.starts[0] :]
        return np.add.reduceat(terms, self.starts - self.starts[0])

    def spelled(self) -> list[str]:
        """Decode the words to strings. Only valid for instances created by ``folded``."""
        return np.maximum(self.units, _SPACE).tobytes().decode("utf-32-le").split()
