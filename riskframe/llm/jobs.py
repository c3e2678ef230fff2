"""Corpus jobs, each of which applies one operator to a full table in ``data_dir``.

The input tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``benchmark`` (item_id,
text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    crc32,
    isnotnull,
    min_by,
    sha2,
    size,
    struct,
    transform,
)

from riskframe.llm.archive import Archive
from riskframe.llm.decontamination import find_leaks
from riskframe.llm.language import identify_languages, learn_languages
from riskframe.llm.licenses import scan_licenses
from riskframe.llm.near_duplicates import near_duplicate_classes
from riskframe.llm.nearest import quantize, top_k_join
from riskframe.llm.packing import pack_best_fit
from riskframe.llm.personal_data import find_personal_data, fit_span_model
from riskframe.llm.personal_data_rules import BASE_KINDS
from riskframe.llm.repeated_passages import remove_repeated_passages
from riskframe.llm.tokens import tokenize_into_pieces
from riskframe.llm.toxicity import build_category_targets, fit_chain, predict_categories
from riskframe.llm.warc import describe_pages, page_records
from riskframe.sources.outputs import OutputFolder
from riskframe.sources.tables import read_with_inferred_schema

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT_ID = 0
TOKENIZER_FILE = "word_bpe_49k.json"


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for each embedding whose id is divisible by 100."""
    embeddings = read_with_inferred_schema(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 1024).alias("vector"))
    return top_k_join(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, with counts and a digest of its base spans."""

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter("base", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_with_inferred_schema(spark, data_dir, "documents")
    detections = find_personal_data(docs, fit_span_model(docs))
    detections = detections.withColumn(
        "base", F.filter("spans", lambda span: span.is_base)
    )
    digest = sha2(format_spans("base"), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        digest,
        format_spans("spans").alias("spans"),
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated passages of 35 or more words, and hash the remaining text."""
    cleaned = remove_repeated_passages(
        read_with_inferred_schema(spark, data_dir, "documents"), window=35
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents, then predict a toxicity flag and category probabilities for all documents."""
    docs = read_with_inferred_schema(spark, data_dir, "documents")
    chain = fit_chain(
        docs,
        read_with_inferred_schema(spark, data_dir, "labels"),
        build_category_targets(),
    )
    predictions = predict_categories(docs, chain)
    return predictions.select(
        "doc_id",
        (col("p_toxic") > 0.5).alias("toxic"),
        *reversed(predictions.columns[1:]),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, with the span of the most similar match."""
    docs = read_with_inferred_schema(spark, data_dir, "documents")
    leaks = find_leaks(docs, read_with_inferred_schema(spark, data_dir, "benchmark"))
    closest = min_by(
        struct("similarity", "item_id", "start", "end"),
        struct(-col("similarity"), "item_id"),
    )
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        count("*").alias("n_items"), closest.alias("closest")
    )
    joined = docs.select("doc_id").join(leaks_by_doc, "doc_id", "left")
    report = joined.select(
        "doc_id", isnotnull("n_items").alias("contaminated"), "n_items", "closest.*"
    )
    return report.fillna(0, ["n_items", "similarity"])


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences, keeping each piece's checksum instead of its token ids."""
    return pack_best_fit(
        tokenize_documents(
            read_with_inferred_schema(spark, data_dir, "documents")
        ).drop("ids"),
        SEQUENCE_LENGTH,
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces that fit a training sequence, with a CRC-32 of each piece's token ids.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(
        docs, tokenizer_file, SEQUENCE_LENGTH, END_OF_DOCUMENT_ID, word_by_word=True
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the known licenses detected in each document and their most restrictive terms."""
    detections = scan_licenses(read_with_inferred_schema(spark, data_dir, "documents"))
    return detections.withColumn("licenses", array_join("licenses", ","))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents under their lowest id, and flag the other members as duplicates."""
    classes = near_duplicate_classes(
        read_with_inferred_schema(spark, data_dir, "documents")
    )
    return classes.withColumn("is_duplicate", col("doc_id") != col("class_id"))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict the language of every document."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 4 == 2).alias("held_out")
    docs = read_with_inferred_schema(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", is_held_out
    )
    predictions = identify_languages(
        docs, learn_languages(docs.filter(~col("held_out"))), keep_text=False
    )
    return predictions.select(
        "doc_id", "held_out", col("language.lang").alias("lang_pred"), "language.score"
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each page as a WARC record to the ``archive`` output, then read the records back and summarize them."""
    archive = Archive(spark, OutputFolder(spark, output_dir).path("archive"))
    archive.add(
        "pages", page_records(read_with_inferred_schema(spark, data_dir, "pages"))
    )
    return describe_pages(archive.records())
