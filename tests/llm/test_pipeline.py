"""Test that each pipeline stage applies its filter or transformation and leaves clean documents unchanged."""

from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id

import corpus_pipeline
from riskframe.llm.language import learn_languages
from riskframe.workspace import materialize
from tests.llm.corpus import apply_random_edits, generate_words, table
from tests.llm.test_packing import (
    count_valid_sequences,
    expected_pieces,
    tokenizer_path,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = " ".join(generate_words(99, 30))


def write_benchmark(data_dir):
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean_texts = {
        doc_id: " ".join(generate_words(doc_id, 20_000 if doc_id == 5 else 200))
        for doc_id in range(6)
    }
    # The email address is synthetic test data.
    texts = clean_texts | {
        10: None,
        11: "",
        12: "12 34",
        20: clean_texts[0],
        21: " ".join(apply_random_edits(clean_texts[1].split(), 2, 0)),
    }
    texts |= {
        30: f"{' '.join(generate_words(30, 100))} {BENCHMARK_ITEM}",
        40: "kalo minu jo@example.com pera",
        None: "kalo lomi",
    }
    rows = [
        (doc_id, text, None if doc_id == 3 else "aa", None, text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    docs_df = table(spark, [*rows, rows[2]], SCHEMA)
    data_dir = write_benchmark(tmp_path)
    expected_ids = set(texts)

    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{10, 11, 12}, {20, 21, None}, {30}, set()]
    ):
        result_df = materialize(stage(spark, docs_df, data_dir))
        expected_ids -= dropped_ids
        assert (
            result_df.dtypes == docs_df.dtypes
            and {row.doc_id for row in result_df.collect()} == expected_ids
        )
        docs_df = result_df
    expected_texts = clean_texts | {40: "kalo minu [EMAIL] pera"}
    assert sorted(row[:5] for row in docs_df.collect()) == [
        (doc_id, text, "aa", None, len(text)) for doc_id, text in expected_texts.items()
    ]

    plan = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    pieces = expected_pieces(expected_texts.items(), tokenizer_path(), 2048)
    assert sorted(row[:4] for row in plan) == [
        piece[:4] for piece in pieces
    ] and count_valid_sequences(plan, 2048)


def test_large_language_id_model_does_not_shuffle_unambiguous_documents(
    spark, monkeypatch, nothing_is_small, session_settings
):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(
        corpus_pipeline, "learn_languages", partial(learn_languages, max_entries=2)
    )
    frequent_words = {"aa": "kalo ", "bb": "schung "}
    unambiguous_rows = [
        (i, frequent_words[lang] * 300 + generate_words(i, 1)[0], lang)
        for i, lang in enumerate(["aa", "bb"] * 10)
    ]
    edge_case_rows = [(20, "schung keit", None), (21, "12 34", "aa"), (22, None, None)]
    docs_df = materialize(
        table(
            spark,
            unambiguous_rows + edge_case_rows,
            "doc_id long, text string, lang string",
        ).coalesce(1)
    )

    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, "")
    rows = filtered_df.withColumn("task", spark_partition_id()).collect()
    assert filtered_df.dtypes == docs_df.dtypes and sorted(row[:3] for row in rows) == [
        *unambiguous_rows,
        (20, "schung keit", "bb"),
    ]
    assert len({row.task for row in rows if row.doc_id < len(unambiguous_rows)}) == 1


def test_pipeline_handles_empty_table(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, write_benchmark(tmp_path)).collect() == []
