"""Detect and mask personal data (PII) with weak supervision, using only native column expressions.

Regex, gazetteer and context labelers vote on candidate spans. Expectation-maximisation over the vote
patterns of the whole corpus estimates each labeler's reliability, which turns votes into soft
labels. A logistic regression classifier is trained on those labels, using the votes and each span's
shape, words and context as features. Examples are augmented by dropping one labeler family at a time,
so that the classifier generalises to cues and names that no labeler covers.

Texts are never shuffled, and no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    exp,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from riskframe.llm.expressions import double_array, let, prefix_scan
from riskframe.llm.logistic import SparseRows, fit_logistic, sigmoid
from riskframe.llm.personal_data_rules import (
    RECOGNIZERS,
    KINDS,
    LABELERS,
    PatternRecognizer,
    is_valid_base,
    is_worth_a_vote,
)
from riskframe.llm.sampling import bounded_sample
from riskframe.llm.staging import working_space
from riskframe.workspace import materialize

_CONTEXT_CHARACTERS = 40
_SLOTS_PER_KIND = 1024
_FEATURE_SLOTS = 1 + _SLOTS_PER_KIND * len(KINDS)
_RIDGE, _RIGID = 3.0, 1e12

# Prior on each labeler's reliability, and the prior's strength as a pseudo-count of votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.8, 20
_RELIABILITY_RANGE = (0.55, 0.99)
_EM_STEPS = 200

_UTF32_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class SpanModel:
    """Labeler reliabilities (fraction of correct votes) and span classifier weights.

    The hashed feature weights come first, followed by three per labeler: negative, abstain, positive.
    """

    reliabilities: dict[str, float]
    weights: np.ndarray


def fit_span_model(
    docs: DataFrame, pii_prior: float = 0.3, max_examples: int = 20_000
) -> SpanModel:
    """Fit a span model on the unlabelled ``text`` column, falling back to the prior if there are no candidates.

    ``pii_prior`` is the probability that a candidate without votes is personal data. Reliabilities
    are estimated from all candidates. The classifier is fitted on a deterministic sample of at most
    ``max_examples`` distinct examples.
    """
    candidate = col("candidate")
    candidates = docs.select(
        explode(_extract_candidates(col("text"))).alias("candidate")
    )
    featurized = candidates.select(
        _apply_labelers(candidate).alias("votes"),
        _hash_features(candidate).alias("features"),
    )
    with working_space(docs.sparkSession):
        examples = materialize(featurized.groupBy("votes", "features").count())
        patterns = (
            examples.groupBy("votes")
            .agg(F.sum("count").alias("n"))
            .orderBy("votes")
            .collect()
        )
        sample = bounded_sample(examples, max_examples, "votes", "features").collect()

    reliabilities = estimate_reliabilities(
        _vote_matrix(patterns), np.array([row.n for row in patterns])
    )
    features = [row.features for row in sample]
    weights = _fit_classifier(
        _vote_matrix(sample), features, reliabilities, _log_odds(pii_prior)
    )
    return SpanModel(
        {labeler.name: float(value) for labeler, value in zip(LABELERS, reliabilities)},
        weights,
    )


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's fraction of correct votes by expectation-maximisation.

    Each row of ``votes`` is a pattern of -1, 0 (abstain) and 1, weighted by ``counts``. The positive
    rate among candidates with at least one vote is estimated jointly.
    """
    counts = counts * votes.any(axis=1)
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    positive_rate = 0.5
    for _ in range(_EM_STEPS):
        posterior = sigmoid(_log_odds(positive_rate) + votes @ _log_odds(reliabilities))
        positive_rate = (counts @ posterior + 0.5 * _PRIOR_VOTES) / (
            counts.sum() + _PRIOR_VOTES
        )
        n_correct = (counts * posterior) @ (votes > 0) + (counts * (1 - posterior)) @ (
            votes < 0
        )
        estimates = (n_correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        reliabilities = np.clip(estimates, *_RELIABILITY_RANGE)
    return reliabilities


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return the ``doc_id`` and detected ``spans`` of each row. Null or empty texts have no spans.

    A span has a ``start`` and an exclusive ``end`` in code points, a ``kind``, the classifier's
    ``probability``, and ``is_base``. Base spans are valid e-mail and IP addresses, card numbers and
    international phone numbers; they are always kept, even if they overlap. Other candidates are kept
    if their probability exceeds 0.5 and they are not nested in another span. Spans are sorted by start,
    then by kind in ``KINDS`` order.
    """
    return docs.select("doc_id", _detect_spans(col("text"), model).alias("spans"))


def mask_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each detected span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null texts, texts without spans
    and all other columns are unchanged.
    """
    text = col("text")
    masked = let(
        _detect_spans(text, model),
        lambda spans: when(size(spans) > 0, _mask_spans(text, spans)).otherwise(text),
    )
    return docs.withColumn("text", masked)


def _log_odds(p: np.ndarray | float) -> np.ndarray:
    return np.log(p / (1 - p))


def _vote_matrix(rows: list) -> np.ndarray:
    return np.array([row.votes for row in rows], np.int64).reshape(-1, len(LABELERS))


def _fit_classifier(
    votes: np.ndarray, features: list[list[int]], reliabilities: np.ndarray, bias: float
) -> np.ndarray:
    """Fit the classifier weights, initialised from and regularised towards the label model."""
    vote_weights = np.outer(_log_odds(reliabilities), (-1, 0, 1))
    prior = np.concatenate(([bias], np.zeros(_FEATURE_SLOTS - 1), vote_weights.ravel()))
    if not features:
        return prior
    families = np.array([labeler.family for labeler in LABELERS])
    views = np.stack(
        [votes, *(votes * (families != family) for family in np.unique(families))]
    )
    # Each original example has weight 1, and its augmented views that drop votes split a further weight of 1.
    has_dropped_votes = (views != votes).any(axis=2)
    sample_weights = has_dropped_votes / np.maximum(has_dropped_votes.sum(axis=0), 1)
    sample_weights[0] = 1
    view_idx, example_idx = np.nonzero(sample_weights)

    abstain_slots = _FEATURE_SLOTS + 3 * np.arange(len(LABELERS)) + 1
    slots = np.hstack(
        (np.array(features)[example_idx], abstain_slots + views[view_idx, example_idx])
    )
    rows = SparseRows.of_indicators(
        slots.ravel(), np.arange(len(slots) + 1) * slots.shape[1], len(prior)
    )
    # Freeze the intercept and abstain weights; otherwise a mostly positive kind would bias all other kinds.
    ridge = np.where(
        np.isin(np.arange(len(prior)), [0, *abstain_slots]), _RIGID, _RIDGE
    )
    targets = sigmoid(bias + votes @ _log_odds(reliabilities))
    return fit_logistic(
        rows,
        targets[example_idx],
        sample_weights[view_idx, example_idx],
        ridge,
        prior=prior,
        steps=150,
    )


def _extract_candidates(text: Column) -> Column:
    """Extract candidate spans from all recognizers, with their offsets and surrounding context."""
    hints = list(dict.fromkeys(recognizer.hint for recognizer in RECOGNIZERS))

    def search(recognizer: PatternRecognizer, has_hint: Column) -> Column:
        def with_gaps(matches: Column) -> Column:
            labels = lit(recognizer.kind).alias("kind"), lit(recognizer.is_base).alias(
                "is_base"
            )
            gaps = split(text, recognizer.pattern).alias("gaps")
            return when(
                size(matches) > 0, struct(*labels, matches.alias("matches"), gaps)
            )

        matches = regexp_extract_all(text, lit(recognizer.pattern), 0)
        return when(has_hint[hints.index(recognizer.hint)], let(matches, with_gaps))

    def to_spans(result: Column) -> Column:
        """Convert matches to spans. Gaps and matches alternate, so their cumulative lengths give the offsets."""
        matches, gaps = result["matches"], result["gaps"]
        strides = transform(matches, lambda match, i: length(gaps[i]) + length(match))
        return transform(
            prefix_scan(strides, lambda acc, x: acc + x),
            lambda end, i: struct(
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                result["kind"].alias("kind"),
                result["is_base"].alias("is_base"),
                matches[i].alias("text"),
                substring(gaps[i], -_CONTEXT_CHARACTERS, _CONTEXT_CHARACTERS).alias(
                    "before"
                ),
                substring(gaps[i + 1], 1, _CONTEXT_CHARACTERS).alias("after"),
            ),
        )

    hint_flags = array(*(text.rlike(hint) for hint in hints))
    results = let(
        hint_flags,
        lambda has_hint: array(
            *(search(recognizer, has_hint) for recognizer in RECOGNIZERS)
        ),
    )
    candidates = flatten(
        transform(F.filter(results, lambda result: result.isNotNull()), to_spans)
    )
    return F.filter(candidates, is_worth_a_vote)


def _apply_labelers(candidate: Column) -> Column:
    return array(
        *(
            coalesce(2 * labeler.verdict(candidate).cast("int") - 1, lit(0))
            for labeler in LABELERS
        )
    )


def _hash_features(candidate: Column) -> Column:
    """Return the intercept slot and per-kind hashed slots for a span's shape, first and last words, and context."""
    text = candidate["text"]
    shape = regexp_replace(regexp_replace(text, r"\p{L}++", "a"), "[0-9]", "9")
    first_word = r"^\P{L}*+(\p{L}++)"
    last_word = r"(?<!\p{L})(\p{L}++)\P{L}*+$"
    sources = (
        (text, first_word),
        (text, last_word),
        (candidate["before"], last_word),
        (candidate["after"], first_word),
    )
    features = [
        lit(""),
        shape,
        *(lower(regexp_extract(source, pattern, 1)) for source, pattern in sources),
    ]
    last_slot = _SLOTS_PER_KIND * array_position(
        lit(list(KINDS)), candidate["kind"]
    ).cast("int")
    hashes = (F.hash(lit(i), feature) for i, feature in enumerate(features))
    return array(
        lit(0), *(last_slot - pmod(hashed, lit(_SLOTS_PER_KIND)) for hashed in hashes)
    )


def _detect_spans(text: Column, model: SpanModel) -> Column:
    weights = double_array(model.weights)
    kinds = lit(list(KINDS))

    def score_candidate(candidate: Column) -> Column:
        vote_slots = transform(
            _apply_labelers(candidate),
            lambda vote, i: _FEATURE_SLOTS + 3 * i + 1 + vote,
        )
        slots = concat(_hash_features(candidate), vote_slots)
        margin = aggregate(slots, lit(0.0), lambda acc, slot: acc + weights[slot])
        return struct(
            *(candidate[name].alias(name) for name in ("start", "end", "kind")),
            (1 / (1 + exp(-margin))).alias("probability"),
            is_valid_base(candidate).alias("is_base"),
        )

    def drop_nested(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, i: span["is_base"]
                | (i == 0)
                | (span["end"] > get(max_ends, i - 1)),
            )

        return let(prefix_scan(spans["end"], greatest), filter_spans)

    scored = transform(_extract_candidates(text), score_candidate)
    accepted = F.filter(
        scored, lambda span: span["is_base"] | (span["probability"] > 0.5)
    )
    pruned = let(
        _sort_by(
            accepted, lambda span: (span["start"], -span["end"], ~span["is_base"])
        ),
        drop_nested,
    )
    return _sort_by(
        pruned, lambda span: (span["start"], array_position(kinds, span["kind"]))
    )


def _sort_by(spans: Column, key_fn: Callable[[Column], tuple[Column, ...]]) -> Column:
    keyed = transform(
        spans,
        lambda span: struct(struct(*key_fn(span)).alias("key"), span.alias("span")),
    )
    return sort_array(keyed)["span"]


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders.

    The text is sliced as fixed-width UTF-32, because every UTF-8 slice would rescan it from the start.
    """

    def build_masked_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Prepend a byte order mark so that the decoder does not strip a leading U+FEFF from the slice.
            return decode(
                concat(
                    lit(_UTF32_MARK), substring(utf32, 4 * start + 1, 4 * (end - start))
                ),
                "UTF-32",
            )

        def mask_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            segment = concat(
                slice_text(prev_end, span["start"]),
                lit("["),
                upper(span["kind"]),
                lit("]"),
            )
            return when(span["start"] >= prev_end, segment)

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, mask_segment), ""), suffix)

    max_ends = prefix_scan(spans["end"], greatest)
    return let(
        encode(text, "UTF-32"),
        lambda utf32: let(max_ends, lambda ends: build_masked_text(utf32, ends)),
    )
