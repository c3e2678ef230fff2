"""Detect licenses by hashing normalized text, using only column expressions.

Normalization removes differences that do not affect a license: case, copyright lines, list markers,
spelling variants, punctuation and whitespace. The whole document and each of its paragraphs and lines
are looked up, because notices usually appear alongside other content. Only exact matches count: a
license that is reworded, or only mentioned within a sentence, is not reported.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    array_position,
    array_remove,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    from_json,
    isnotnull,
    lit,
    lower,
    nullif,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from riskframe.llm import license_texts
from riskframe.llm.expressions import let
from riskframe.workspace import materialize

MAX_BROADCAST_BYTES = 32 << 20

# Maps spelling variants that are equivalent in license text to their canonical form.
_CANONICAL_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "utilis": "utiliz",
    "whilst": "while",
}

_LINE_START = r"^[^\p{L}\p{N}\n(©]*+"
_COPYRIGHT_YEAR = r"[ :]*+(?:[0-9]{4}|[\[<{]y)"
# A copyright statement ends at the end of the line, or earlier at "all rights reserved" or a license notice.
_COPYRIGHT = (
    rf"(?:copyright *+(?:\(c\)|©)|©|(?:copyright|\(c\)){_COPYRIGHT_YEAR})"
    r"[^\n]*?(?=all rights reserved|(?:licen[cs]ed|released) under|$)"
)
_LIST_MARKER = r"\(?[0-9a-z][.)](?= ++\p{L})"


def canonical_lines(text: Column) -> Column:
    """Normalize text for license matching, preserving line breaks."""
    lowercased = lower(replace(coalesce(text, lit("")), lit("\r\n"), lit("\n")))
    normalized = regexp_replace(
        lowercased, f"(?md){_LINE_START}(?:{_COPYRIGHT}|{_LIST_MARKER})", ""
    )
    for variant, canonical in _CANONICAL_SPELLINGS.items():
        normalized = replace(normalized, lit(variant), lit(canonical))
    return regexp_replace(normalized, r"[^\p{L}\p{N}\n](?:(?<=[0-9]\.)0(?![0-9]))?", "")


def _flatten_lines(lines: Column) -> Column:
    """Join all lines into one.

    An "all rights reserved" at the start of a longer text is dropped as part of the copyright line.
    """
    return regexp_replace(
        replace(lines, lit("\n")), "^((?:.{0,40}license)?)allrightsreserved(?=.)", "$1"
    )


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue, with one row per ``text`` variant and its ``license`` identifier and ``terms``."""

    def to_dataframe(rows: Iterable[tuple[str, str, str]]) -> DataFrame:
        row_col = explode(
            from_json(lit(json.dumps(list(rows))), "array<array<string>>")
        ).alias("row")
        fields = (
            col("row")[index].alias(name)
            for index, name in enumerate(("license", "terms", "text"))
        )
        return spark.range(0, 1, 1, 1).select(row_col).select(*fields)

    def explode_phrases(phrases: Iterable[str]) -> Column:
        return explode(split(lit("\n".join(phrases)), "\n"))

    prefixes = product(
        license_texts.NOTICE_OPENINGS,
        license_texts.NOTICE_VERBS,
        license_texts.NOTICE_ARTICLES,
    )
    notices = to_dataframe(license_texts.license_names()).withColumn(
        "ending", explode_phrases(license_texts.NOTICE_ENDINGS)
    )
    notices = notices.withColumn(
        "lead", explode_phrases([*map(" ".join, prefixes), *license_texts.NOTICE_TAGS])
    )
    notices = notices.select(
        "license", "terms", concat_ws(" ", "lead", "text", "ending").alias("text")
    )
    return to_dataframe(license_texts.license_wordings()).union(notices)


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return one row per ``doc_id`` with the licenses matching its whole text, falling back to paragraphs and lines.

    The output columns are ``text_sha256`` (of the normalized text), ``whole_text_license`` (null unless
    the whole text matches a license), the sorted ``licenses``, and their most restrictive ``terms`` (null
    if there are none; unknown terms rank lowest). Null and empty texts match no license. Rows with the
    same id, including a null id, are aggregated into one row with the minimum digest.

    ``catalogue`` defaults to ``known_licenses`` and must have the same columns. If several licenses share
    a text, all of them are reported, and ``whole_text_license`` is the first in alphabetical order.
    """
    catalogue = known_licenses(docs.sparkSession) if catalogue is None else catalogue
    normalized = catalogue.select(
        "license", "terms", _flatten_lines(canonical_lines(col("text"))).alias("unit")
    )
    license_digests = normalized.select(
        "license", "terms", sha2(nullif("unit", lit("")), 256).alias("digest")
    )
    license_lookup = materialize(license_digests.distinct())
    lookup_bytes = (
        license_lookup.agg(
            F.sum(octet_length(concat_ws("", *license_lookup.columns)))
        ).first()[0]
        or 0
    )
    if lookup_bytes <= MAX_BROADCAST_BYTES:
        license_lookup = broadcast(license_lookup)

    candidates = docs.select(
        "doc_id",
        posexplode(let(canonical_lines(col("text")), _extract_match_candidates)).alias(
            "place", "unit"
        ),
    )
    candidate_digests = candidates.select(
        "doc_id",
        (col("place") == 0).alias("is_whole"),
        sha2("unit", 256).alias("digest"),
    )
    is_whole_text = col("is_whole")
    matched = candidate_digests.join(license_lookup, "digest", "left").filter(
        is_whole_text | isnotnull("license")
    )
    hit = when(isnotnull("license"), struct("license", "terms", "is_whole"))
    hits_by_doc = matched.groupBy("doc_id").agg(
        F.min(when(is_whole_text, col("digest"))).alias("text_sha256"),
        collect_set(hit).alias("hits"),
    )

    whole_text_hits = F.filter("hits", lambda hit: hit.is_whole)
    terms_order = lit(list(license_texts.TERMS))
    hits = when(size(whole_text_hits) > 0, whole_text_hits).otherwise(col("hits"))
    ranked_terms = transform(
        hits,
        lambda hit: struct(
            array_position(terms_order, hit.terms), hit.terms.alias("terms")
        ),
    )
    return hits_by_doc.select(
        "doc_id",
        "text_sha256",
        array_min(whole_text_hits["license"]).alias("whole_text_license"),
        sort_array(array_distinct(hits["license"])).alias("licenses"),
        array_max(ranked_terms)["terms"].alias("terms"),
    )


def _extract_match_candidates(lines: Column) -> Column:
    """Return an array of the whole text followed by its distinct paragraphs and lines."""
    paragraphs = transform(
        split(lines, "\n\n"), lambda paragraph: replace(paragraph, lit("\n"))
    )
    segments = array_union(
        split(lines, "\n"), when(lines.contains("\n\n"), paragraphs).otherwise(array())
    )
    return concat(array(_flatten_lines(lines)), array_remove(segments, ""))
