"""Identify the language of texts by their words, backing off to character n-grams.

A word that some language has is scored by its log frequency in each language. Any other word is
scored by the mean over those of its longest n-grams that some language has, or failing these its
next shorter ones. A text's score in a language is the sum over its words.

The model keeps every word and n-gram. A small one is broadcast whole. Of a large one only the most
frequent words are. They settle a text if one language leads by so much that the text's other words,
whatever they are, can change neither the winner nor a bit of its score. For every text that is left
open, these words are scored by joins against the rest of the model. The result is the same either way.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    greatest,
    isnotnull,
    lit,
    log,
    map_from_entries,
    map_values,
    monotonically_increasing_id,
    size,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from riskframe.llm.arrays import (
    sizes_to_offsets,
    find_matching_indices,
    owners,
    concat_ranges,
    mix64,
    to_list_array,
    window_hashes,
    window_starts,
)
from riskframe.llm.staging import working_space
from riskframe.llm.words import CHUNK_BYTES, Words, text_chunks, utf8_text
from riskframe.workspace import materialize

UNDETERMINED = "und"

_WORD_UNICODE_CATEGORIES = "LM"
_WHOLE_WORD = 0
# A language that lacks an entry counts as having it at this share of the lowest frequency in the model.
_UNSEEN_SHARE = 0.1
_MAX_COUNTED_WORDS = 500_000
_MAX_SCORES_PER_CHUNK = 1 << 23
# Added to 1, a share below this is lost in double precision.
_NEGLIGIBLE_SHARE = 2.0**-54

_PARTIAL_SCORES_SCHEMA = "n_words long, sums array<double>, rare array<binary>"

# Sorted hashes of words or n-grams, the number of a language for each, and its log frequency above "unseen".
Table = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """The languages in alphabetical order, the table of words, and a table of n-grams for each n from 1.

    If that is too much to broadcast, ``tables`` has only the most frequent words, and ``entries`` has all the rest.
    No other word then adds more than ``max_gain`` to a language's sum.
    """

    languages: list[str]
    tables: list[Table]
    entries: DataFrame | None = None
    max_gain: float = 0.0


def learn_languages(
    docs: DataFrame, longest_ngram: int = 4, max_entries: int = 1_000_000
) -> LanguageModel:
    """Count the words and n-grams of all rows that have a ``lang``; repeated rows each count.

    Words are runs of letters, in lower case. At most ``max_entries`` entries of 16 bytes are held in
    memory, which changes no prediction: a larger model is stored as a table in the shared folder, and
    lasts as long as the enclosing ``scratch_scope``.
    """
    labelled = docs.filter(isnotnull("lang")).select(
        col("lang").cast("string"), utf8_text()
    )
    with working_space(docs.sparkSession) as keep:
        counted = labelled.mapInArrow(
            _count_words, "lang string, text binary, count long"
        )
        vocabulary = counted.groupBy("lang", "text").agg(F.sum("count").alias("count"))
        parts = vocabulary.mapInArrow(
            lambda batches: _count_word_and_ngram_hashes(batches, longest_ngram),
            "lang string, n long, key long, count long",
        )
        counts = materialize(
            parts.groupBy("lang", "n", "key").agg(F.sum("count").alias("count"))
        )
        languages, n_entries, entries = _build_model_entries(counts)
        held, rest, max_gain = entries, None, 0.0
        if n_entries > max_entries:
            held, rest = _split_off_frequent_words(keep(entries), max_entries)
            max_gain = rest.agg(F.max(array_max(map_values("gains")))).first()[0]
        flat = held.select(
            "n", "key", explode("gains").alias("number", "gain")
        ).toArrow()

    tables = [_table(flat.filter(pc.field("n") == n)) for n in range(longest_ngram + 1)]
    return LanguageModel(languages, tables, rest, max_gain)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    name: str = "language",
    keep_text: bool = True,
) -> DataFrame:
    """Add, or replace, the column ``name``: a struct of the predicted ``lang`` and a ``score`` from 0 to 1.

    Only ``text`` is read, and every row is judged on its own. The score is the winner's share in a
    softmax of the languages' sums, divided by the root of the number of words. Ties go to the first
    language in the alphabet. A text that is null or has no letter gets ``und`` and 0, as do all texts
    if the model knows no language. Without ``keep_text`` the result lacks ``text``, which spares a
    large model a second pass over the texts.
    """
    undetermined = struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
    is_decidable = col("text").rlike(r"\p{L}") & lit(bool(model.languages))
    if model.entries is not None:
        row = struct("*").withField(f"`{name}`", undetermined)
        carried = struct(
            (row if keep_text else row.dropFields("text")).alias("row"),
            is_decidable.alias("decidable"),
        )
        summed = _sum_word_scores(
            docs.select(carried.alias("carried"), utf8_text()), model, is_wide=keep_text
        )
        verdict = when(col("carried.decidable"), col("verdict")).otherwise(undetermined)
        judged_row = col("carried.row").withField(f"`{name}`", verdict).alias("row")
        return (
            _with_prediction(summed, model.languages).select(judged_row).select("row.*")
        )

    shared = docs.sparkSession.sparkContext.broadcast(model.tables)
    names = [*model.languages, UNDETERMINED]
    n_languages = max(len(model.languages), 1)

    @arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        chunks = text_chunks(
            [pa.record_batch({"text": texts})], _chunk_bytes(n_languages)
        )
        judged = [
            _predict_languages(chunk["text"].to_pylist(), shared.value, n_languages)
            for chunk in chunks
        ]
        winners, scores = map(np.concatenate, zip(*judged))
        return pa.StructArray.from_arrays(
            [pa.array(names).take(winners), scores], ["lang", "score"]
        )

    # Marked like this, the prediction is not computed a second time for a filter on it.
    prediction = predict.asNondeterministic()(utf8_text())
    predicted = docs.withColumn(
        name, when(is_decidable, prediction).otherwise(undetermined)
    )
    return predicted if keep_text else predicted.drop("text")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts per language and word."""
    counters: dict[str, Counter] = defaultdict(Counter)

    def drain() -> Iterator[pa.RecordBatch]:
        while counters:
            lang, counter = counters.popitem()
            words = pa.array(list(counter), pa.binary())
            counts = pa.array(list(counter.values()), pa.int64())
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(words)), "text": words, "count": counts}
            )

    for lang, chunk in _chunks_by_language(batches):
        counters[lang].update(
            Words.folded(chunk["text"].to_pylist(), _WORD_UNICODE_CATEGORIES).spelled()
        )
        if sum(map(len, counters.values())) > _MAX_COUNTED_WORDS:
            yield from drain()
    yield from drain()


def _count_word_and_ngram_hashes(
    batches: Iterator[pa.RecordBatch], longest_ngram: int
) -> Iterator[pa.RecordBatch]:
    """From counts of words, partial counts of their hashes and of those of their n-grams."""
    for lang, chunk in _chunks_by_language(batches):
        words = Words.folded(chunk["text"].to_pylist(), _WORD_UNICODE_CATEGORIES)
        counts = chunk["count"].to_numpy()[owners(words.bounds)]
        every_word = np.arange(len(words.starts))
        for n in range(longest_ngram + 1):
            hashes, sources = (
                (words.hashes(), every_word)
                if n == _WHOLE_WORD
                else _hash_ngrams(words, every_word, n)
            )
            keys, groups = np.unique(hashes.view(np.int64), return_inverse=True)
            sums = np.bincount(groups, counts[sources]).astype(np.int64)
            labels = {"lang": pa.repeat(lang, len(keys)), "n": pa.repeat(n, len(keys))}
            yield pa.record_batch(labels | {"key": keys, "count": sums})


def _chunks_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for chunk in text_chunks([batch.filter(pc.equal(batch["lang"], lang))]):
                yield lang.as_py(), chunk


def _hash_ngrams(
    words: Words, chosen: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of the chosen words, and the place in ``chosen`` of each one's word.

    Beyond single letters, a word's beginning and end count as characters.
    """
    margin = int(n > 1)
    sizes = words.ends[chosen] - words.starts[chosen] + 2 * margin
    letters = words.units[concat_ranges(words.starts[chosen] - margin, sizes)]
    starts, bounds = window_starts(sizes_to_offsets(sizes), n)
    return window_hashes(mix64(letters), n)[starts], owners(bounds)


def _build_model_entries(counts: DataFrame) -> tuple[list[str], int, DataFrame]:
    """The languages, the number of entries, and for each ``n`` and ``key`` its ``count`` and its languages' gains."""
    total = F.sum("count")
    figures = (
        total.alias("total"),
        (F.min("count") / total).alias("lowest"),
        count("*").alias("size"),
    )
    totals = counts.groupBy("lang", "n").agg(*figures).toArrow()
    languages = sorted(totals["lang"].unique().to_pylist())
    totals = totals.append_column(
        "number", pc.index_in(totals["lang"], pa.array(languages, pa.string()))
    )
    floors = totals.group_by("n").aggregate([("lowest", "min")])
    totals = totals.append_column(
        "floor", floors["lowest_min"].take(pc.index_in(totals["n"], floors["n"]))
    )

    gain = (
        log(col("count") / col("total") / (_UNSEEN_SHARE * col("floor")))
        .cast("float")
        .alias("gain")
    )
    by_key = counts.join(
        broadcast(counts.sparkSession.createDataFrame(totals)), ["lang", "n"]
    ).groupBy("n", "key")
    gains = map_from_entries(collect_list(struct("number", gain))).alias("gains")
    return (
        languages,
        sum(totals["size"].to_pylist()),
        by_key.agg(total.alias("count"), gains),
    )


def _split_off_frequent_words(
    entries: DataFrame, max_entries: int
) -> tuple[DataFrame, DataFrame]:
    """The words that fit in ``max_entries``, each with all its languages, and the rest. A histogram spares a sort."""
    words = entries.filter(col("n") == _WHOLE_WORD)
    histogram = words.groupBy("count").agg(F.sum(size("gains")).alias("size")).toArrow()
    falling = histogram.sort_by([("count", "descending")])
    too_rare = falling["count"].to_numpy()[
        np.cumsum(falling["size"].to_numpy()) > max_entries
    ]
    is_frequent = (col("n") == _WHOLE_WORD) & (
        col("count") > int(too_rare.max(initial=0))
    )
    return entries.filter(is_frequent), entries.filter(~is_frequent)


def _table(entries: pa.Table) -> Table:
    keys = entries["key"].to_numpy().view(np.uint64)
    numbers = entries["number"].to_numpy()
    order = np.lexsort((numbers, keys))
    return keys[order], numbers[order], entries["gain"].to_numpy()[order]


def _chunk_bytes(n_languages: int) -> int:
    return max(min(CHUNK_BYTES, _MAX_SCORES_PER_CHUNK // n_languages), 1)


def _sum_word_scores(
    texts: DataFrame, model: LanguageModel, is_wide: bool
) -> DataFrame:
    """Each text's ``n_words`` and languages' ``sums``, beside what it has ``carried``. Only open rows are shuffled."""
    shared = texts.sparkSession.sparkContext.broadcast(model.tables[_WHOLE_WORD])
    n_languages = len(model.languages)
    max_gain = model.max_gain

    @arrow_udf(_PARTIAL_SCORES_SCHEMA)
    def tally(batch: pa.Array) -> pa.Array:
        chunks = text_chunks(
            [pa.record_batch({"text": batch})], _chunk_bytes(n_languages)
        )
        parts = [
            _score_frequent_words(
                chunk["text"].to_pylist(), shared.value, n_languages, max_gain
            )
            for chunk in chunks
        ]
        return pa.concat_arrays(parts)

    tallies = texts.select(
        "carried", tally.asNondeterministic()("text").alias("tally")
    ).select("carried", "tally.*")
    is_open = size("rare") > 0
    with working_space(texts.sparkSession) as keep:
        # Wide rows that are settled are tallied a second time, so that no copy of them is stored.
        to_store = tallies.filter(is_open) if is_wide else tallies
        stored = keep(to_store.withColumn("id", monotonically_increasing_id()))
        additions = keep(_score_rare_words(stored, model))
    sums = coalesce(zip_with("sums", "added", lambda one, other: one + other), "sums")
    completed = (
        stored.filter(is_open)
        .join(additions, "id", "left")
        .select("carried", "n_words", sums)
    )
    return (
        (tallies if is_wide else stored)
        .filter(~is_open)
        .select("carried", "n_words", "sums")
        .union(completed)
    )


def _score_frequent_words(
    texts: list[bytes], frequent: Table, n_languages: int, max_gain: float
) -> pa.StructArray:
    """For each text, the languages' sums over its frequent words, and its other words if it is left open."""
    words = Words.folded(texts, _WORD_UNICODE_CATEGORIES)
    keys, kinds = np.unique(words.hashes(), return_inverse=True)
    gains = _mean_gains(frequent, keys, np.arange(len(keys)), (n_languages, len(keys)))
    n_words = np.diff(words.bounds)
    sums = _sum_gains_by_text(words, gains, kinds)

    rare = np.flatnonzero(~gains.any(axis=0)[kinds])
    n_rare = np.diff(np.searchsorted(rare, words.bounds))
    rare = rare[
        np.repeat(~_is_prediction_final(sums, n_rare * max_gain, n_words), n_rare)
    ]
    units = words.units[
        concat_ranges(words.starts[rare], words.ends[rare] - words.starts[rare] + 1)
    ]
    spelled = pa.array(
        units.tobytes().decode("utf-32-le").split("\0")[:-1], pa.binary()
    )
    fields = {
        "n_words": n_words,
        "sums": to_list_array(sums.T.ravel(), np.arange(len(texts) + 1) * n_languages),
        "rare": to_list_array(spelled, np.searchsorted(rare, words.bounds)),
    }
    return pa.record_batch(fields).to_struct_array()


def _is_prediction_final(
    sums: np.ndarray, most_added: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    """Whether each text's leader scores exactly 1 even if it gains nothing, and every rival gains ``most_added``."""
    safe_lead = most_added + np.sqrt(n_words) * np.log(len(sums) / _NEGLIGIBLE_SHARE)
    return (sums >= sums.max(axis=0) - safe_lead).sum(axis=0) == 1


def _score_rare_words(tallies: DataFrame, model: LanguageModel) -> DataFrame:
    """For each ``id``, what its ``rare`` words have ``added`` to the languages' sums."""
    rare = tallies.select("id", explode("rare").alias("text"))
    word = xxhash64("text").alias("word")
    gains = _word_gains(rare.select("text").distinct().select(word, "text"), model)
    added = array(
        *(F.sum(col("gains")[number]) for number in range(len(model.languages)))
    ).alias("added")
    return rare.select("id", word).join(gains, "word").groupBy("id").agg(added)


def _with_prediction(summed: DataFrame, languages: list[str]) -> DataFrame:
    """Add the ``verdict`` that follows from ``sums`` and ``n_words``."""
    weighed = summed.withColumn(
        "evidence", transform("sums", lambda x: x / sqrt(greatest("n_words", lit(1))))
    )
    best = array_max("evidence")
    lang = lit(languages)[array_position("evidence", best).cast("int") - 1]
    score = 1 / aggregate(
        "evidence", lit(0.0), lambda so_far, x: so_far + exp(x - best)
    )
    return weighed.withColumn(
        "verdict", struct(lang.alias("lang"), score.alias("score"))
    )


def _word_gains(words: DataFrame, model: LanguageModel) -> DataFrame:
    """Each ``word`` with its ``gains`` in all languages: its own, or else the means over its longest known n-grams."""
    of_language = [
        try_element_at("gains", lit(number)) for number in range(len(model.languages))
    ]
    means = array(
        *(avg(coalesce(gain, lit(0.0))).cast("float") for gain in of_language)
    ).alias("gains")
    gains = words.select("word", array().cast("array<float>").alias("gains")).limit(0)
    for n in _backoff_order(model.tables):
        words = materialize(words)
        if words.isEmpty():
            break
        parts = words.mapInArrow(
            partial(_extract_feature_hashes, n=n), "word long, key long"
        )
        scored = materialize(
            parts.join(model.entries.filter(col("n") == n), "key")
            .groupBy("word")
            .agg(means)
        )
        gains = gains.union(scored)
        words = words.join(scored, "word", "left_anti")
    return gains


def _extract_feature_hashes(
    batches: Iterator[pa.RecordBatch], n: int
) -> Iterator[pa.RecordBatch]:
    """The hash of each word, or those of its n-grams."""
    for chunk in text_chunks(batches):
        words = Words.folded(chunk["text"].to_pylist(), _WORD_UNICODE_CATEGORIES)
        every_word = np.arange(len(words.starts))
        hashes, sources = (
            (words.hashes(), every_word)
            if n == _WHOLE_WORD
            else _hash_ngrams(words, every_word, n)
        )
        yield pa.record_batch(
            {
                "word": chunk["word"].take(owners(words.bounds)[sources]),
                "key": hashes.view(np.int64),
            }
        )


def _backoff_order(tables: list[Table]) -> list[int]:
    return [_WHOLE_WORD, *range(len(tables) - 1, 0, -1)]


def _predict_languages(
    texts: list[bytes], tables: list[Table], n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """The number of each text's best language, and its score."""
    words = Words.folded(texts, _WORD_UNICODE_CATEGORIES)
    keys, kinds = np.unique(words.hashes(), return_inverse=True)
    examples = np.empty(len(keys), np.int64)
    examples[kinds] = np.arange(len(kinds))

    gains = np.zeros((n_languages, len(keys)))
    unscored = np.arange(len(keys))
    for n in _backoff_order(tables):
        hashes, sources = (
            (keys, unscored)
            if n == _WHOLE_WORD
            else _hash_ngrams(words, examples[unscored], n)
        )
        means = _mean_gains(tables[n], hashes, sources, (n_languages, len(unscored)))
        gains[:, unscored] = means
        unscored = unscored[~means.any(axis=0)]

    evidence = _sum_gains_by_text(words, gains, kinds) / np.sqrt(
        np.maximum(np.diff(words.bounds), 1)
    )
    return evidence.argmax(axis=0), 1 / np.exp(evidence - evidence.max(axis=0)).sum(
        axis=0
    )


def _sum_gains_by_text(
    words: Words, gains: np.ndarray, kinds: np.ndarray
) -> np.ndarray:
    """Per language and text, the sum of its words' gains. ``kinds`` has each word's column in ``gains``."""
    text_of_word = owners(words.bounds)
    n_texts = len(words.bounds) - 1
    return np.stack(
        [np.bincount(text_of_word, row.take(kinds), n_texts) for row in gains],
        dtype=np.float64,
    )


def _mean_gains(
    table: Table, hashes: np.ndarray, sources: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Per language and word, the mean gain of those of the word's hashes that the table has; else 0."""
    keys, numbers, gains = table
    found, entries = find_matching_indices(keys, hashes)
    cells = numbers[entries].astype(np.int64) * shape[1] + sources[found]
    sums = np.bincount(cells, gains[entries], shape[0] * shape[1]).reshape(shape)
    return sums / np.maximum(
        np.bincount(sources[found[np.diff(found, prepend=-1) > 0]], minlength=shape[1]),
        1,
    )
