"""Order MinHash sketches (Marçais et al. 2019) of word shingles, and verification of small candidate sets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

from riskframe.llm.alignment import is_within_edit_distance
from riskframe.llm.arrays import (
    sizes_to_offsets,
    owners,
    run_start_mask,
    mix64,
    window_hashes,
    window_starts,
)
from riskframe.llm.words import Words

# Prevents floating-point error from rounding a product such as 0.8 * 35 up to the next integer.
ROUNDING_TOLERANCE = 1e-9

_SELECTED_SENTINEL = np.iinfo(np.uint64).max
_COLUMNS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class OrderMinHash:
    """Near-duplicate text detection with Order MinHash.

    Each text is split into shingles of ``shingle_words`` words, ignoring case and punctuation.
    A shorter text becomes a single shingle; a text without words is hashed from its raw bytes. The
    similarity of two shingle sequences is ``1 - edit_distance / max_length``.

    Each of the ``n_sketches`` sketches takes the ``sketch_size`` shingles with the lowest hashes, in
    text order. Texts that share a sketch are candidate pairs. With the defaults, the false negative
    rate is about 1 in 4,000 at the threshold, and 1 in 100 million at a similarity of 0.9.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    sketch_size: int = 3
    n_sketches: int = 24

    def shingles(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened shingle hashes and per-text offsets. Every text has at least one shingle."""
        words = Words.folded(texts)
        hashes = words.hashes()
        starts, offsets = window_starts(words.bounds, self.shingle_words)
        short_indices = np.flatnonzero(np.diff(offsets) == 0)
        contents = (
            hashes[words.bounds[i] : words.bounds[i + 1]].tobytes() or texts[i]
            for i in short_indices
        )
        short_hashes = np.array(
            [xxhash.xxh3_64_intdigest(content) for content in contents], np.uint64
        )
        values = np.insert(
            window_hashes(hashes, self.shingle_words)[starts],
            offsets[short_indices],
            short_hashes,
        )
        return values, sizes_to_offsets(np.maximum(np.diff(offsets), 1))

    def sketches(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a matrix of sketch hashes with one row per text."""
        labelled = label_occurrences(shingles, offsets)
        starts = offsets[:-1]
        sizes = np.diff(offsets)
        columns = []
        for multiplier in mix64(np.arange(self.n_sketches)) | np.uint64(1):
            hashes, selected = labelled * multiplier, []
            for _ in range(self.sketch_size):
                min_positions = np.flatnonzero(
                    hashes == np.repeat(np.minimum.reduceat(hashes, starts), sizes)
                )
                selected.append(min_positions[np.searchsorted(min_positions, starts)])
                hashes[selected[-1]] = _SELECTED_SENTINEL
            sketch = np.full(len(starts), multiplier)
            for positions in np.sort(selected, axis=0):
                sketch = mix64(sketch + shingles[positions])
            columns.append(sketch)
        return np.column_stack(columns)

    def links(
        self, labels: Sequence[int], sequences: Sequence[np.ndarray]
    ) -> Iterator[tuple[int, int]]:
        """Yield label pairs that form a spanning forest over the near-duplicate shingle sequences.

        Sequences with equal labels are already in the same connected component. Edit distance is
        checked only for pairs that are still in different components and share enough shingles.
        """
        labels = np.array(labels)
        sizes = np.array([len(sequence) for sequence in sequences])
        min_overlap = np.ceil(self.similarity * sizes - ROUNDING_TOLERANCE).astype(
            np.int64
        )
        is_candidate = _count_shared_shingles(
            sequences, min_overlap
        ) >= np.maximum.outer(min_overlap, min_overlap)
        for i in range(len(sequences)):
            for j in np.flatnonzero(
                is_candidate[i, :i] & (labels[:i] != labels[i])
            ).tolist():
                if labels[i] == labels[j]:
                    continue
                longer = i if sizes[i] >= sizes[j] else j
                if is_within_edit_distance(
                    sequences[i], sequences[j], int(sizes[longer] - min_overlap[longer])
                ):
                    low, high = sorted((int(labels[i]), int(labels[j])))
                    labels[labels == high] = low
                    yield high, low


def label_occurrences(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence index within its text, so that repeats get distinct hashes."""
    keys = shingles + np.repeat(mix64(np.arange(len(offsets) - 1)), np.diff(offsets))
    order = np.argsort(keys, kind="stable")
    positions = np.arange(len(shingles))
    occurrence_index = np.empty(len(shingles), np.uint64)
    occurrence_index[order] = positions - np.maximum.accumulate(
        np.where(run_start_mask(keys[order]), positions, 0)
    )
    return mix64(shingles + occurrence_index)


def _count_shared_shingles(
    sequences: Sequence[np.ndarray], min_overlap: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of sequences.

    A sequence whose overlap with all others combined is below its ``min_overlap`` is pruned and gets zeros.
    """
    offsets = sizes_to_offsets([len(sequence) for sequence in sequences])
    labelled = label_occurrences(np.concatenate(sequences), offsets)
    rows = owners(offsets)
    order = np.argsort(labelled)
    rows = rows[order]
    columns = np.cumsum(run_start_mask(labelled[order]))
    keep_mask = np.bincount(columns)[columns] > 1
    keep_mask &= (
        np.bincount(rows[keep_mask], minlength=len(sequences)) >= min_overlap
    )[rows]
    rows = rows[keep_mask]
    columns = np.cumsum(run_start_mask(columns[keep_mask])) - 1

    shared_counts = np.zeros((len(sequences), len(sequences)))
    block_starts = np.flatnonzero(run_start_mask(columns // _COLUMNS_PER_PRODUCT))
    for start, end in zip(block_starts, [*block_starts[1:], len(rows)]):
        incidence = np.zeros(
            (len(sequences), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        shared_counts += incidence @ incidence.T
    return shared_counts
