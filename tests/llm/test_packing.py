"""Test token IDs against the reference tokenizer, and packing efficiency against sequential best-fit decreasing."""

import bisect
import os
import random
from functools import partial
from itertools import accumulate, groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskframe.llm import tokens
from riskframe.llm.jobs import TOKENIZER_FILE
from riskframe.llm.packing import assemble_sequences, pack_best_fit
from riskframe.llm.tokens import ID_TYPE, tokenize_into_pieces
from riskframe.llm.word_cache import WordCache
from tests.llm.corpus import generate_words, table, with_edge_case_rows
from tests.support import assert_same_rows


def tokenizer_path(filename=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def expected_pieces(rows, path, max_length):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), max_length)):
            chunk = np.array(token_ids[start : start + max_length], ID_TYPE)
            yield doc_id, piece_index, start, len(chunk), chunk.tobytes()


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def count_valid_sequences(rows, capacity):
    """Return the number of sequences, asserting that each is contiguous from offset 0 and within capacity."""
    placements = sorted((row.sequence_id, row.offset, row.length) for row in rows)
    for _, pieces in groupby(placements, lambda piece: piece[0]):
        _, offsets, lengths = zip(*pieces)
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len({piece[0] for piece in placements})


@pytest.mark.parametrize(
    "name, word_by_word", [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_pieces_match_full_text_tokenization(spark, name, word_by_word):
    texts = [
        " ".join(generate_words(1, 40_000)),
        "It's <|endoftext|>x ΟΔΟΣ ́a  1,23 's\x85b c",
        "a " * 63,
        "a " * 64,
    ]
    rows = with_edge_case_rows(texts)
    path = tokenizer_path(name)
    pieces_df = tokenize_into_pieces(table(spark, rows), path, 64, 0, word_by_word)
    assert_same_rows(pieces_df.collect(), expected_pieces(rows, path, 64))


@pytest.mark.parametrize("n_pairs", [1, 64])
def test_word_cache_collisions_do_not_change_token_ids(spark, monkeypatch, n_pairs):
    # Synthetic words that differ only in trailing null bytes or past the slot width, or have too many tokens or none.
    edge_case_words = [
        "a",
        "a\0",
        "\0" * 16,
        "!",
        "\xa0",
        "123456789",
        "thethethethethet",
        "thethethethethethe",
        "é" * 8,
    ]
    rng = random.Random(n_pairs)
    filler_words = generate_words(2, 300)
    texts = [
        " ".join(rng.choices(edge_case_words * 20 + filler_words, k=20_000))
        for _ in range(8)
    ]
    rows = list(enumerate([*texts, "\xa0", " ", ""]))
    monkeypatch.setattr(tokens, "WordCache", partial(WordCache, n_pairs=n_pairs))
    pieces_df = tokenize_into_pieces(
        table(spark, rows).coalesce(1), tokenizer_path(), 2048, 0, word_by_word=True
    )
    assert_same_rows(pieces_df.collect(), expected_pieces(rows, tokenizer_path(), 2048))


def test_token_ids_are_correct_when_normalization_changes_word_length(spark):
    # Build random text from characters that compose, decompose, reorder, expand when lowercased or count as whitespace.
    chars = [
        *"ae'sİẞΣ각😀   \t\x1c\x85",
        *map(chr, (0x301, 0x323, 0x344, 0x958, 0xF73, 0x1100, 0x1161, 0x2000, 0xFB2C)),
    ]
    rng = random.Random(3)
    rows = [
        (i, "".join(rng.choices([*chars, "<|endoftext|>"], k=i))) for i in range(300)
    ]
    pieces_df = tokenize_into_pieces(
        table(spark, rows), tokenizer_path(), 2048, 0, word_by_word=True
    )
    assert_same_rows(pieces_df.collect(), expected_pieces(rows, tokenizer_path(), 2048))


@pytest.mark.parametrize("hot_length, stripe_rows", [(1, 1_000_000), (170, 100)])
def test_packing_is_within_one_percent_of_best_fit_decreasing(
    spark, hot_length, stripe_rows
):
    rng = random.Random(hot_length)
    lengths = [min(int(rng.lognormvariate(5, 0.9)) + 1, 512) for _ in range(3000)] + [
        hot_length
    ] * 1500
    packed_rows = pack_best_fit(
        table(spark, enumerate(lengths), "number long, length int"), 512, stripe_rows
    ).collect()
    assert sorted((row.number, row.length) for row in packed_rows) == list(
        enumerate(lengths)
    )
    assert count_valid_sequences(packed_rows, 512) <= 1.01 * best_fit_decreasing(
        lengths, 512
    )


def test_packing_selects_best_fit_and_leaves_invalid_lengths_unassigned(spark):
    pieces_df = table(
        spark, [(length,) for length in (6, 7, 8, 10, 10, 3, None, 0, 11)], "length int"
    )
    packed_df = pack_best_fit(pieces_df, 10)
    assert sorted(packed_df.columns) == sorted(pieces_df.columns)
    rows = packed_df.collect()
    placements = {row.length: (row.sequence_id, row.offset) for row in rows}
    assert placements[3] == (placements[7][0], 7) and placements[None] == placements[
        0
    ] == placements[11] == (None, None)
    assert (
        count_valid_sequences([row for row in rows if row.offset is not None], 10) == 5
    )


def test_documents_round_trip_through_assembled_sequences(spark):
    rows = [(i, " ".join(generate_words(i, i))) for i in range(1, 9)]
    pieces_df = tokenize_into_pieces(
        table(spark, rows), tokenizer_path(), 64, 0, word_by_word=True
    )
    actual = {
        doc_id: token_ids.tobytes()
        for sequence in assemble_sequences(pack_best_fit(pieces_df, 64)).collect()
        for doc_id, token_ids in zip(
            sequence.doc_ids,
            np.split(np.frombuffer(sequence.ids, ID_TYPE), sequence.offsets[1:]),
        )
    }
    assert actual == {
        piece[0]: piece[-1] for piece in expected_pieces(rows, tokenizer_path(), 64)
    }


def test_empty_table(spark):
    assert (
        pack_best_fit(
            tokenize_into_pieces(table(spark, []), tokenizer_path(), 64, 0), 64
        ).collect()
        == []
    )
