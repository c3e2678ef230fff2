"""Per-task cache that maps words to their token IDs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskframe.llm.arrays import sizes_to_offsets, mix64, to_list_array

_WORD_BYTES = 16
_IDS_PER_WORD = 8


class WordCache:
    """Two-way set-associative cache of token IDs for short words. Full keys are stored, so there are no false hits.

    The first slot of a set is never evicted, since words seen early tend to be frequent; the second holds the
    latest insert. Slots are allocated lazily and take 32 bytes each for vocabularies under 65,536 tokens.
    """

    def __init__(self, vocabulary_size: int, n_pairs: int = 1 << 20) -> None:
        self._id_type = np.min_scalar_type(vocabulary_size)
        self._n_pairs = n_pairs
        self._words = self._ids = None

    def find(self, words: pa.StringArray) -> tuple[np.ndarray, pa.ListArray]:
        """Return a cache hit mask and the token IDs of the hits. Words must not contain spaces."""
        keys, first_slots, key_fits = self._locate(words)
        slots = first_slots + (self._words[first_slots] != keys)
        is_hit = key_fits & (self._words[slots] == keys) & (self._ids[slots, 0] > 0)
        padded_ids = self._ids[slots[is_hit]]
        token_ids = padded_ids[padded_ids > 0].astype(np.uint32) - 1
        return is_hit, to_list_array(
            token_ids, sizes_to_offsets(np.count_nonzero(padded_ids, axis=1))
        )

    def remember(self, words: pa.StringArray, token_ids: pa.ListArray) -> None:
        """Cache the words' token IDs, skipping entries that are too large for a slot."""
        keys, first_slots, key_fits = self._locate(words)
        counts = token_ids.value_lengths().to_numpy()
        cacheable = np.flatnonzero(key_fits & (counts <= _IDS_PER_WORD))
        target_slots = first_slots + (self._ids[first_slots, 0] > 0)
        slots, first_indices = np.unique(target_slots[cacheable], return_index=True)
        selected = cacheable[first_indices]

        # Offset IDs by one to reserve zero for padding and empty slots.
        padded_ids = np.zeros((len(selected), _IDS_PER_WORD), self._id_type)
        padded_ids[np.arange(_IDS_PER_WORD) < counts[selected, None]] = (
            token_ids.take(selected).flatten().to_numpy() + 1
        )
        self._words[slots], self._ids[slots] = keys[selected], padded_ids

    def _locate(
        self, words: pa.StringArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's space-padded key, the first slot of its set, and whether it fits the key width."""
        if self._words is None:
            self._words = np.zeros(2 * self._n_pairs, f"S{_WORD_BYTES}")
            self._ids = np.zeros((2 * self._n_pairs, _IDS_PER_WORD), self._id_type)
        padded_words = pc.binary_slice(
            pc.ascii_rpad(words, _WORD_BYTES).view(pa.binary()), 0, _WORD_BYTES
        )
        keys = np.frombuffer(padded_words.buffers()[2], self._words.dtype, len(words))
        first_half, second_half = keys.view(np.uint64).reshape(-1, 2).T
        set_indices = (
            mix64(mix64(first_half) + second_half) % np.uint64(self._n_pairs)
        ).view(np.int64)
        return keys, 2 * set_indices, pc.binary_length(words).to_numpy() <= _WORD_BYTES
