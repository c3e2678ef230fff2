"""Predict toxicity categories with a classifier chain.

Each category has a logistic regression model whose features are a text's terms and the predicted
probabilities of earlier categories. Training uses out-of-fold probabilities: the row is held out from
both term selection and fitting. This prevents leakage that would make later models overweight earlier
ones. Term features are binary indicators, so toxic terms are not diluted in long texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    desc,
    explode,
    expr,
    getbit,
    isnotnull,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sqrt,
    try_divide,
    xxhash64,
)

from riskframe.llm.arrays import from_list_array, owners, run_start_mask, to_list_array
from riskframe.llm.logistic import SparseRows, fit_logistic, sigmoid
from riskframe.llm.sampling import bounded_sample
from riskframe.llm.staging import working_space
from riskframe.llm.words import Words, select_id_and_text, text_chunks, utf8_text
from riskframe.workspace import materialize

# English keywords used to categorize texts that a human annotator has already labelled toxic.
CATEGORY_WORDS = {
    "insult": "clown dumb fool idiot imbecile jerk loser moron stupid",
    "degradation": "disgusting filth garbage parasite pathetic scum subhuman trash vermin worthless",
    "profanity": "asshole bastard bitch crap damn fuck fucking shit",
    "threat": "hurt kill murder shoot stab strangle",
}

_STEM_LETTERS = 5
_MIN_Z_SCORE = 2.0
_MIN_ODDS_RATIO = 2.0
_RIDGE, _LASSO = 0.01, 0.2


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain. Each category's weights cover the sorted ``terms``, the intercept, then each earlier category."""

    categories: list[str]
    terms: np.ndarray
    weights: list[np.ndarray]


def build_category_targets(
    category_words: Mapping[str, str] = CATEGORY_WORDS,
) -> dict[str, Column]:
    """Derive targets from a binary ``toxic`` label: one per keyword list, followed by the label itself."""
    is_toxic = col("toxic") == 1
    patterns = {
        name: rf"(?i)\b(?:{'|'.join(keywords.split())})s?\b"
        for name, keywords in category_words.items()
    }
    return {
        name: is_toxic & col("text").rlike(pattern)
        for name, pattern in patterns.items()
    } | {"toxic": is_toxic}


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    targets: Mapping[str, Column],
    max_rows: int = 20_000,
    max_terms: int = 1_000,
    n_folds: int = 3,
) -> ClassifierChain:
    """Fit one model per target, in order, on a deterministic sample of at most ``max_rows`` label rows.

    A target is a boolean expression over the columns of ``labels`` and the ``text`` joined on ``doc_id``.
    Rows with a null id, text or target are dropped. Texts are deduplicated and count as positive if
    any duplicate is. Each model uses the ``max_terms`` words and stems most strongly associated with
    its category. A category with no positive rows is never predicted.
    """
    with working_space(docs.sparkSession):
        examples = materialize(
            _sample_training_examples(
                docs, labels, list(targets.values()), max_rows, n_folds
            )
        )
        selected_terms = _select_discriminative_terms(
            examples, len(targets), n_folds, max_terms
        ).toArrow()
        vocabulary = np.unique(selected_terms["term"].to_numpy())
        indexed_examples = examples.mapInArrow(
            lambda batches: _restrict_to_vocabulary(batches, vocabulary),
            examples.schema,
        )
        sample = (
            indexed_examples.groupBy(examples.columns)
            .count()
            .orderBy(examples.columns)
            .toArrow()
        )

    folds, flags, counts = (
        sample[name].to_numpy() for name in ("fold", "flags", "count")
    )
    term_categories = selected_terms["category"].to_numpy()
    term_held_out_folds = selected_terms["held_out"].to_numpy()
    term_indices = np.searchsorted(vocabulary, selected_terms["term"].to_numpy())

    def fit_category(features: SparseRows, category: int, held_out: int) -> np.ndarray:
        is_positive = flags >> category & 1
        is_train = folds != held_out
        if not is_positive[is_train].any():
            return np.where(
                np.arange(features.shape[1]) == len(vocabulary), -np.inf, 0.0
            )
        feature_mask = np.arange(features.shape[1]) >= len(vocabulary)
        feature_mask[
            term_indices[
                (term_categories == category) & (term_held_out_folds == held_out)
            ]
        ] = True
        train_features = features.keeping(
            feature_mask[features.columns] & is_train[features.rows]
        )
        return fit_logistic(train_features, is_positive, counts, _RIDGE, _LASSO)

    features, weights = (
        SparseRows.of_indicators(
            *from_list_array(sample["terms"]), len(vocabulary)
        ).with_column(1.0),
        [],
    )
    for category in range(len(targets)):
        weights.append(fit_category(features, category, held_out=n_folds))
        if category + 1 < len(targets):
            fold_probabilities = [
                sigmoid(features.times(fit_category(features, category, fold)))
                for fold in range(n_folds)
            ]
            features = features.with_column(np.choose(folds, fold_probabilities))
    return ClassifierChain(list(targets), vocabulary, weights)


def predict_categories(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Return each row's ``doc_id`` and a ``p_<category>`` probability for every category in the chain.

    A null or empty text is scored like a text with no in-vocabulary terms.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (chain.terms, chain.weights)
    )
    probability_cols = [f"p_{category}" for category in chain.categories]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights = broadcast_model.value
        for chunk in text_chunks(batches):
            indexed_terms = _lookup_term_indices(
                *_hash_terms(chunk["text"].to_pylist()), vocabulary
            )
            features = SparseRows.of_indicators(
                *indexed_terms, len(vocabulary)
            ).with_column(1.0)
            probabilities = []
            for category_weights in weights:
                probabilities.append(sigmoid(features.times(category_weights)))
                features = features.with_column(probabilities[-1])
            yield pa.record_batch(
                [chunk["doc_id"], *probabilities], ["doc_id", *probability_cols]
            )

    return select_id_and_text(docs).mapInArrow(
        predict,
        ", ".join(["doc_id long", *(f"`{name}` double" for name in probability_cols)]),
    )


def _hash_terms(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's words and prefix stems, including duplicates, and the row offsets."""
    words = Words.folded(texts)
    term_hashes = np.column_stack(
        (words.hashes(), words.hashes(first_units=_STEM_LETTERS))
    )
    return term_hashes.ravel().view(np.int64), 2 * words.bounds


def _deduplicate_per_row(
    values: np.ndarray, row_indices: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sorted distinct values, and the row offsets."""
    order = np.lexsort((values, row_indices))
    order = order[run_start_mask(values[order], row_indices[order])]
    return values[order], np.searchsorted(row_indices[order], np.arange(n_rows + 1))


def _lookup_term_indices(
    hashes: np.ndarray, offsets: np.ndarray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct ``vocabulary`` indices and the row offsets, dropping out-of-vocabulary terms."""
    term_indices = np.searchsorted(vocabulary, hashes)
    match_positions = np.flatnonzero(
        (term_indices < len(vocabulary))
        & (np.append(vocabulary, 0)[term_indices] == hashes)
    )
    return _deduplicate_per_row(
        term_indices[match_positions],
        np.searchsorted(offsets, match_positions, "right") - 1,
        len(offsets) - 1,
    )


def _restrict_to_vocabulary(
    batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        term_indices = to_list_array(
            *_lookup_term_indices(*from_list_array(batch["terms"]), vocabulary)
        )
        yield batch.drop_columns("terms").append_column("terms", term_indices)


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    targets: list[Column],
    max_rows: int,
    n_folds: int,
) -> DataFrame:
    """Sample labelled texts and return each one's ``fold``, target bitmask ``flags`` and distinct ``terms``."""

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            hashes, offsets = _hash_terms(chunk["text"].to_pylist())
            term_lists = to_list_array(
                *_deduplicate_per_row(hashes, owners(offsets), len(chunk))
            )
            yield chunk.drop_columns("text").append_column("terms", term_lists)

    sample = bounded_sample(
        labels.drop("text").filter(isnotnull("doc_id")), max_rows, "doc_id"
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    flags = sum(target.cast("long") * (1 << bit) for bit, target in enumerate(targets))
    non_null = labelled.select("text", flags.alias("flags")).dropna()
    deduplicated = non_null.groupBy("text").agg(bit_or("flags").alias("flags"))
    with_folds = deduplicated.select(
        pmod(xxhash64("text"), lit(n_folds)).alias("fold"), "flags", utf8_text()
    )
    return with_folds.mapInArrow(
        extract_terms, "fold long, flags long, terms array<long>"
    )


def _select_discriminative_terms(
    examples: DataFrame, n_categories: int, n_folds: int, max_terms: int
) -> DataFrame:
    """Select the top terms per ``category`` and ``held_out`` fold; ``held_out == n_folds`` means none is held out.

    Terms are ranked by the z-score of their positive row count against the category's base rate.
    They must also meet a minimum odds ratio, which excludes common words that only reflect text length.
    """

    def aggregate_per_model(counts: DataFrame, *group_cols: str) -> DataFrame:
        counts = counts.withColumn("held_out", explode(sequence(lit(0), lit(n_folds))))
        positive_sums = (
            F.sum(col("count") * getbit("flags", lit(bit)))
            for bit in range(n_categories)
        )
        train_counts = counts.filter(col("fold") != col("held_out")).groupBy(
            *group_cols, "held_out"
        )
        train_counts = train_counts.agg(
            F.sum("count").alias("n"), array(*positive_sums).alias("sums")
        )
        return train_counts.select(
            *group_cols,
            "held_out",
            "n",
            posexplode("sums").alias("category", "positives"),
        )

    total_counts = aggregate_per_model(examples.groupBy("fold", "flags").count())
    base_rates = total_counts.select(
        "held_out", "category", (col("positives") / col("n")).alias("rate")
    )
    occurrences = examples.select("fold", "flags", explode("terms").alias("term"))
    term_counts = aggregate_per_model(
        occurrences.groupBy("term", "fold", "flags").count(), "term"
    ).filter(col("positives") > 1)

    expected = col("n") * col("rate")
    z_score = try_divide(
        col("positives") - expected, sqrt(expected * (1 - col("rate")))
    )
    scored = term_counts.join(
        broadcast(base_rates), ["held_out", "category"]
    ).withColumn("evidence", z_score)
    rank = row_number().over(
        Window.partitionBy("held_out", "category").orderBy(desc("evidence"), "term")
    )
    meets_min_odds_ratio = expr(
        f"positives * (1 - rate) >= {_MIN_ODDS_RATIO} * (n - positives) * rate"
    )
    ranked = scored.filter(
        meets_min_odds_ratio & (col("evidence") >= _MIN_Z_SCORE)
    ).withColumn("rank", rank)
    return ranked.filter(col("rank") <= max_terms).select(
        "held_out", "category", "term"
    )
