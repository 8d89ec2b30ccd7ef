"""End-to-end pipeline tests on a synthetic corpus with one targeted case per stage."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from roadloom.llm.tables import read_table
from roadloom.sources.storage import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    edited,
    frame,
    collect_ordered,
    generate_text,
    words,
    write_corpus,
)
from tests.side_by_side import run_checks_concurrently

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_handles_target_case_and_preserves_clean_documents(spark, tmp_path):
    benchmark_item = generate_text("item", 30)
    clean_texts = {doc_id: generate_text(doc_id, 150) for doc_id in range(20)}
    texts = {
        doc_id: f"{text}\nAll rights reserved" for doc_id, text in clean_texts.items()
    }
    texts |= {
        20: "spam " * 100,
        21: None,
        22: edited(clean_texts[3], 0, 2),
        23: clean_texts[4],
        24: f"{generate_text('host', 100)} {benchmark_item}",
    }
    rows = [
        (doc_id, text, "en", "ab"[doc_id % 2], len(text or ""))
        for doc_id, text in texts.items()
    ]
    corpus_dir = write_corpus(tmp_path, documents=rows, benchmark=[(0, benchmark_item)])

    expected = {
        "quality_rules": {
            doc_id: text for doc_id, text in texts.items() if doc_id not in (20, 21)
        }
    }
    expected["line_dedup"] = expected["quality_rules"] | clean_texts
    expected["near_dedup"] = clean_texts | {24: texts[24]}
    expected["decontamination"] = clean_texts | {24: f"{generate_text('host', 100)} "}
    docs = source_df = read_table(spark, corpus_dir, "documents")
    for stage, expected_texts in expected.items():
        docs = materialize(STAGES[stage](spark, docs, corpus_dir), stage)
        assert docs.dtypes == source_df.dtypes
        assert collect_ordered(docs, "doc_id", "text", "n_chars") == [
            (i, expected_texts[i], len(expected_texts[i]))
            for i in sorted(expected_texts)
        ]

    words_per_source = Counter()
    for row in STAGES["mixing"](spark, docs, corpus_dir).collect():
        assert expected["decontamination"][row.doc_id].startswith(row.text)
        words_per_source[row.source] += len(words(row.text))
    assert words_per_source == {"a": 1033, "b": 2067}


def test_empty_corpus_produces_empty_mixture(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()


def test_each_stage_handles_edge_cases_and_preserves_extra_columns(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, benchmark=[(0, generate_text("item", 30))])
    long_text = generate_text("long", 100_000)
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    extra_columns = ["kept", "n_words", "n_lines", "n_hit", "spans", "component_id"]
    docs = frame(spark, "documents", rows).withColumns(
        {name: F.lit("mine") for name in extra_columns}
    )

    def check_stage(stage):
        result = STAGES[stage](spark, docs, corpus_dir).collect()
        assert long_text in [row.text for row in result] and {
            row[name] for row in result for name in extra_columns
        } == {"mine"}

    for future in run_checks_concurrently(check_stage, list(STAGES)).values():
        future.result()


def test_pipeline_preserves_input_columns_with_special_names(spark, tmp_path):
    extra_columns = ["meta.url", "back`tick", "with blank", "doc", "plan", "first"]
    docs = frame(
        spark, "documents", [(doc_id, generate_text(doc_id, 50)) for doc_id in range(3)]
    )
    docs.select(
        "*", *(F.lit("mine").alias(name) for name in extra_columns)
    ).write.parquet(f"{tmp_path}/documents.parquet")
    frame(spark, "benchmark", [(0, generate_text("item", 30))]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in result) == [0, 1, 2] and {
        row[name] for row in result for name in extra_columns
    } == {"mine"}
