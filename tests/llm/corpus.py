"""Small synthetic corpora for the tests."""

import os
import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from riskframe.sources.records import from_records

# Column names that the operators use internally.
CLASHING_NAMES = (
    "base block candidate cell class_id count digest flags fold group id ids item language leader node offset payload "
    "piece place rank record root row score sequence_id shard size sketches spans square start terms tile unit words"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "...",
    "42",
    "one",
    "﻿Über 😀 İstanbul é \x00 \x1c 中文",
    "x" * 70_000,
]


def generate_words(
    seed, n_words, syllables="ka lo mi nu pe ra si to vu we xi zo".split()
):
    """Generate a list of synthetic words. Different seeds share almost no word trigrams."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def apply_random_edits(words, n_edits, seed):
    """Return a copy of ``words`` with ``n_edits`` random substitutions, deletions or insertions."""
    rng, words = random.Random(seed), list(words)
    for edit in range(n_edits):
        position = rng.randrange(len(words))
        new_word = f"new{seed}x{edit}"
        words[position : position + 1] = rng.choice(
            [[new_word], [], [new_word, words[position]]]
        )
    return words


def table(spark, rows, schema="doc_id long, text string"):
    """Create a three-partition DataFrame with a column for each of ``CLASHING_NAMES``, to expose name collisions."""
    df = from_records(spark, rows, schema).repartition(3)
    return df.select(
        "*",
        *(lit(name).alias(name) for name in CLASHING_NAMES if name not in df.columns),
    )


def with_edge_case_rows(texts):
    """Numbered rows of the texts and the odd texts, then a repeat of the first row and a row without an id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, "a row without an id")]


def read_rows(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()
