"""Tokenize documents and split them into pieces that fit in a training sequence."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from riskframe.llm.arrays import (
    sizes_to_offsets,
    from_list_array,
    owners,
    to_list_array,
)
from riskframe.llm.word_cache import WordCache
from riskframe.llm.words import select_id_and_text, text_chunks

ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 64
# Long texts are split into words one segment at a time.
_TEXT_SEGMENT_PATTERN = re.compile(rb"(?s).{1,200000}\S*")


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    eos_token_id: int,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and split into pieces of ``max_length``; the last may be shorter.

    Output columns are ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian unsigned 32-bit integers). Each input row is split independently, even with
    a null id. A null or empty text produces one piece containing only ``eos_token_id``.

    ``tokenizer_file`` is loaded on the driver and broadcast. Set ``word_by_word`` if the tokenizer
    drops whitespace and never merges tokens across it. Each worker then caches token ids per word
    in a 64 MB cache, which produces the same ids several times faster.
    """
    driver_tokenizer = Tokenizer.from_file(tokenizer_file)
    # Workers reuse their copy of a broadcast value, so the word cache persists across tasks.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (driver_tokenizer, WordCache(max(driver_tokenizer.get_vocab().values()) + 1))
    )
    eos_bytes = np.array([eos_token_id], ID_TYPE).tobytes()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, cache = broadcast_state.value
        for chunk in text_chunks(batches):
            texts = chunk["text"].to_pylist()
            encoded = (
                _encode_by_word(tokenizer, cache, texts)
                if word_by_word
                else _encode_whole(tokenizer, texts)
            )
            yield _build_pieces_batch(
                chunk["doc_id"], [ids + eos_bytes for ids in encoded], max_length
            )

    return select_id_and_text(docs).mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _encode_whole(tokenizer: Tokenizer, texts: list[bytes]) -> list[bytes]:
    encodings = (
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False)
        for text in texts
    )
    return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]


def _encode_by_word(
    tokenizer: Tokenizer, cache: WordCache, texts: list[bytes]
) -> list[bytes]:
    """Encode a chunk's texts word by word. Only the last text can be long, so only that one is segmented."""
    first_segment, *other_segments = _TEXT_SEGMENT_PATTERN.findall(texts[-1]) or [b""]
    *encoded, first_segment_ids = _encode_with_cache(
        tokenizer, cache, [*texts[:-1], first_segment]
    )
    return [
        *encoded,
        b"".join(
            [
                first_segment_ids,
                *(
                    _encode_with_cache(tokenizer, cache, [segment])[0]
                    for segment in other_segments
                ),
            ]
        ),
    ]


def _encode_with_cache(
    tokenizer: Tokenizer, cache: WordCache, texts: list[bytes]
) -> list[bytes]:
    """Return the token ids of each text, tokenizing only the distinct words missing from the cache."""
    word_lists = pc.ascii_split_whitespace(
        pa.array(texts, pa.binary()).view(pa.string())
    )
    words = word_lists.flatten().dictionary_encode()
    is_cached, cached_ids = cache.find(words.dictionary)
    new_words = words.dictionary.filter(~is_cached)
    new_ids = _encode_words(tokenizer, new_words)
    cache.remember(new_words, new_ids)

    lookup_indices = (
        np.where(
            is_cached, np.cumsum(is_cached), len(cached_ids) + np.cumsum(~is_cached)
        )
        - 1
    )
    ids, offsets = from_list_array(
        pa.concat_arrays([cached_ids, new_ids]).take(
            lookup_indices[words.indices.to_numpy()]
        )
    )
    return [
        text_ids.tobytes()
        for text_ids in np.split(
            ids.astype(ID_TYPE), offsets[word_lists.offsets.to_numpy()[1:-1]]
        )
    ]


def _encode_words(tokenizer: Tokenizer, words: pa.StringArray) -> pa.ListArray:
    """Return the token ids of each word.

    For speed, each batch of words is encoded as one string, and tokens are mapped back by character offset.
    """
    decoded_words = [
        word.decode(errors="replace")
        for word in words.view(pa.binary()).to_numpy(zero_copy_only=False)
    ]
    word_offsets = sizes_to_offsets([len(word) + 1 for word in decoded_words])
    ids, token_offsets = [], []
    for batch_start in range(0, len(decoded_words), _WORDS_PER_CALL):
        encoding = tokenizer.encode(
            " ".join(decoded_words[batch_start : batch_start + _WORDS_PER_CALL]),
            add_special_tokens=False,
        )
        base_offset = int(word_offsets[batch_start])
        ids += encoding.ids
        token_offsets += [base_offset + start for start, _ in encoding.offsets]
    return to_list_array(
        np.array(ids, np.uint32), np.searchsorted(token_offsets, word_offsets)
    )


def _build_pieces_batch(
    doc_ids: pa.Array, encoded: list[bytes], max_length: int
) -> pa.RecordBatch:
    bytes_per_piece = max_length * ID_TYPE.itemsize
    pieces = [
        ids[start : start + bytes_per_piece]
        for ids in encoded
        for start in range(0, len(ids), bytes_per_piece)
    ]
    offsets = sizes_to_offsets([-(-len(ids) // bytes_per_piece) for ids in encoded])
    doc_indices = owners(offsets)
    piece_indices = np.arange(len(pieces)) - offsets[doc_indices]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": [len(piece) // ID_TYPE.itemsize for piece in pieces],
            "ids": pa.array(pieces, pa.binary()),
        }
    )
