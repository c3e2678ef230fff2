"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last return the ``documents`` columns and pass through any extra columns.
Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct

from riskframe.llm.decontamination import drop_contaminated
from riskframe.llm.jobs import SEQUENCE_LENGTH, tokenize_documents
from riskframe.llm.language import UNDETERMINED, identify_languages, learn_languages
from riskframe.llm.near_duplicates import drop_near_duplicates
from riskframe.llm.packing import pack_best_fit
from riskframe.llm.personal_data import fit_span_model, mask_personal_data
from riskframe.llm.staging import working_space
from riskframe.sources.tables import read_with_inferred_schema

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as one of the labelled languages, and fill in missing ``lang`` values.

    Documents whose text is null or has no letters are dropped. If no document is labelled, all are dropped.
    """
    identified_df = identify_languages(
        docs.select(struct("*").alias("row"), "text"), learn_languages(docs)
    )
    lang = col("language.lang")
    score = col("language.score")
    valid_df = identified_df.filter(
        (lang != UNDETERMINED) & (score >= MIN_LANGUAGE_SCORE)
    )
    return valid_df.select(
        col("row").withField("lang", coalesce("row.lang", lang)).alias("row")
    ).select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id in each group. Rows with a null id are dropped."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match for an item in the ``benchmark`` table."""
    return drop_contaminated(
        docs, read_with_inferred_schema(spark, sf_dir, "benchmark")
    )


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII with its entity type and recompute ``n_chars``. No rows are dropped."""
    return mask_personal_data(docs, fit_span_model(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk of ``ids`` a training sequence and offset."""
    packed_df = pack_best_fit(tokenize_documents(docs), SEQUENCE_LENGTH)
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", keep_uncontaminated),
    ("pii", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table.

    Each stage's output is written to Parquet, read by the next stage, and deleted once that stage completes.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if n_stages == 0:
            return read_with_inferred_schema(spark, sf_dir, "documents")
        _, stage = STAGES[n_stages - 1]
        with working_space(spark) as materialize_output:
            return materialize_output(stage(spark, run_stages(n_stages - 1), sf_dir))

    return run_stages(len(STAGES))
