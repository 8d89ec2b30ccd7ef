"""Build a training mix from raw documents: quality filtering, line dedup, near-dedup, decontamination and mixing.

Each stage consumes the previous stage's output. All but the last preserve their input columns, keeping
`n_chars` in sync with the text. The first stage drops null and empty texts; later stages pass them through.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadloom.llm.decontamination import Benchmark
from roadloom.llm.line_dedup import remove_frequent_lines
from roadloom.llm.mixing import (
    expand_epochs,
    plan_mixture,
    assign_round_robin_weights,
    word_count,
)
from roadloom.llm.near_duplicates import drop_near_duplicates
from roadloom.llm.quality_rules import drop_low_quality
from roadloom.llm.tables import read_table
from roadloom.session import build_session
from roadloom.sources.storage import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or symbol-heavy."""
    return drop_low_quality(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents."""
    return _recompute_n_chars(remove_frequent_lines(docs, with_counts=False))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents that consist mostly of them."""
    return _recompute_n_chars(
        Benchmark(read_table(spark, sf_dir, "benchmark")).remove_from(docs)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources with round-robin weights 1, 2, 3, returning one row per sampled document and `epoch`."""
    return _recompute_n_chars(
        expand_epochs(
            plan_mixture(
                docs.withColumn("size", word_count()), assign_round_robin_weights(docs)
            )
        )
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into a training mix."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mix")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.tables).write.parquet(options.output)
