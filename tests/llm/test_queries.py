"""Tests common to all corpus operators: SQL parity, edge-case and empty tables, column collisions and query plans."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from roadloom import catalog
from roadloom.llm import queries, sql
from roadloom.llm.decontamination import Benchmark
from roadloom.llm.frames import literal_table
from roadloom.llm.line_dedup import remove_frequent_lines
from roadloom.llm.mixing import plan_mixture, assign_round_robin_weights
from roadloom.llm.near_duplicates import drop_near_duplicates
from roadloom.llm.quality_classifier import TrainingConfig, train_quality_model
from roadloom.llm.quality_rules import assess_quality
from roadloom.llm.token_counts import count_tokens
from roadloom.llm.url_filter import RULE_COLUMNS, classify_urls
from roadloom.llm.vocabularies import read_vocabulary
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    edited,
    frame,
    generate_text,
    write_corpus,
)
from tests.side_by_side import run_checks_concurrently, get_selected_param_values

QUERIES = catalog.get_area_queries("llm")


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            f"{edited(generate_text('base', 200), seed, seed % 5)}\n Footer"
            for seed in range(12)
        ),
    ]
    urls = [
        None,
        "",
        "http://a.com",
        "http://WWW.example.com/en/x",
        "http://m.example.com/en/",
        "ftp://x.net/fr/?q",
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=[
            (3 - index, text, None, [None, "a", ""][index % 3])
            for index, text in enumerate(texts)
        ],
        pages=[(index, urls[index % 6], text) for index, text in enumerate(texts)],
        benchmark=[
            (10, generate_text("base", 30)),
            (9, "two WORDS"),
            (2, generate_text("base", 12)),
            (3, None),
        ],
        labels=[(3, 0), (2, 1), (1, None), (-1, 1), (-2, 0)],
    )


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="module", params=["odd_corpus", "sample_dir", "empty_corpus"])
def query_checks(request, spark):
    data_dir = request.getfixturevalue(request.param)

    def check(name):
        result = QUERIES[name](spark, data_dir)
        connection = duckdb.connect()
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        if hasattr(sql, name.upper()):
            assert_matches_sql(result, connection, getattr(sql, name.upper()))
        else:
            assert_matches_sql(
                result.dropna().select("doc_id"),
                connection,
                "SELECT doc_id FROM documents",
            )

    return run_checks_concurrently(
        check,
        get_selected_param_values(
            request, test_a_query_matches_its_sql_or_reports_on_every_row, "name"
        ),
    )


@pytest.mark.parametrize("name", QUERIES)
def test_a_query_matches_its_sql_or_reports_on_every_row(query_checks, name):
    query_checks[name].result()


def judge(docs):
    return classify_urls(
        docs,
        literal_table(docs.sparkSession, RULE_COLUMNS, queries.URL_RULES),
        url="text",
    )


def classify(docs):
    labels = frame(docs.sparkSession, "labels", [(1, 1)])
    return train_quality_model(docs, labels, TrainingConfig(epochs=1)).score(docs)


# Operators, keyed by one of the columns they add.
OPERATORS = {
    "n_tokens": lambda docs: count_tokens(
        docs, read_vocabulary(queries.TOKENIZER_FILE)
    ),
    "verdict": judge,
    "n_hit": lambda docs: Benchmark(
        frame(docs.sparkSession, "benchmark", [(0, "a")])
    ).find_in(docs),
    "score": classify,
    "kept": assess_quality,
    "n_lines": lambda docs: remove_frequent_lines(docs, 2, batches=1),
    "taken": lambda docs: plan_mixture(
        docs, assign_round_robin_weights(docs), size="n_chars"
    ),
    None: drop_near_duplicates,
}
INTERNAL_COLUMN_NAMES = "id count hash row_key node group range page address _fields _FINDINGS _quality _cuts _keeper _outcome _salt a.b"


@pytest.fixture(scope="module")
def clash_checks(request, spark):
    rows = [
        (1, "a b", "en", "s", 3),
        (1, "a b", "en", "s", 3),
        (None, "c", None, None, None),
        (2, None, None, "s", 0),
    ]

    def check(added):
        extra_columns = {
            name: F.lit("mine")
            for name in [*INTERNAL_COLUMN_NAMES.split(), added]
            if name
        }
        docs = frame(spark, "documents", rows).withColumns(
            extra_columns | {"notes": F.create_map(F.lit(1), F.lit(2))}
        )
        result = OPERATORS[added](docs)
        actual_rows = [row.asDict() for row in result.collect()]
        assert result.columns[: len(docs.columns)] == docs.columns and len(
            set(result.columns)
        ) == len(result.columns)
        assert Counter(row["doc_id"] for row in actual_rows) == {
            1: 2 if added else 1,
            None: 1,
            2: 1,
        }
        assert all(
            (row[name] == "mine") == (name != added)
            for row in actual_rows
            for name in extra_columns
        )

    return run_checks_concurrently(
        check,
        get_selected_param_values(
            request, test_extra_columns_pass_through_or_give_way_to_results, "added"
        ),
    )


@pytest.mark.parametrize("added", OPERATORS)
def test_extra_columns_pass_through_or_give_way_to_results(clash_checks, added):
    clash_checks[added].result()


def capture_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "name", ["token_counts", "benchmark_contamination", "quality_verdicts"]
)
def test_per_document_query_runs_in_single_pass_without_shuffle(
    spark, sample_dir, capsys, name
):
    plan = capture_plan(QUERIES[name](spark, sample_dir), capsys)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
