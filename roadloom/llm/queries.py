"""Table-level queries over the corpus operators, each returning one row per document or page."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadloom.llm.decontamination import Benchmark, MatchThresholds
from roadloom.llm.frames import literal_table, text_or_empty
from roadloom.llm.line_dedup import remove_frequent_lines
from roadloom.llm.mixing import plan_mixture, assign_round_robin_weights, word_count
from roadloom.llm.near_duplicates import find_near_duplicates
from roadloom.llm.quality_classifier import train_quality_model
from roadloom.llm.quality_rules import assess_quality
from roadloom.llm.secret_samples import generate_labelled_samples
from roadloom.llm.sketches import SimilarityConfig
from roadloom.llm.tables import read_table
from roadloom.llm.token_counts import count_tokens
from roadloom.llm.url_filter import ALLOW, BLOCK, RULE_COLUMNS, classify_urls
from roadloom.llm.vocabularies import read_vocabulary
from roadloom.llm.warc_reader import index_pages, read_warc
from roadloom.llm.warc_writer import write_warc
from roadloom.sources.storage import materialize, create_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
GOOD_SCORE = 0.7

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    counts_df = count_tokens(
        _read_document_texts(spark, data_dir), read_vocabulary(TOKENIZER_FILE)
    )
    return counts_df.drop("text").withColumn(
        "over_limit", F.col("n_tokens") > CONTEXT_TOKENS
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% similarity and flag the one to keep in each cluster."""
    return find_near_duplicates(
        _read_document_texts(spark, data_dir), SimilarityConfig(percent=85)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and the matching rule for each page's URL."""
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages_df, literal_table(spark, RULE_COLUMNS, URL_RULES)).drop(
        "url"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and hash the IDs of the matched items."""
    benchmark = Benchmark(
        read_table(spark, data_dir, "benchmark"), MatchThresholds(words=10)
    )
    return benchmark.find_in(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier with a quarter of the labels held out, then score every document."""
    docs_df = _read_document_texts(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_quality_model(
        docs_df, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= GOOD_SCORE).cast("int")
    return model.score(docs_df).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back and return the page index."""
    warc_dir = create_scratch_folder(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    return index_pages(read_warc(spark, warc_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length, symbol and repetition metrics, and the quality rules it fails."""
    base_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return assess_quality(_read_document_texts(spark, data_dir)).select(
        *base_cols, "kept", failed_rules
    )


def frequent_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in at least ten documents; return line counts and a hash of each cleaned text."""
    cleaned_df = remove_frequent_lines(
        _read_document_texts(spark, data_dir), min_documents=10
    )
    return cleaned_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty("text"), 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mixture with round-robin source weights 1, 2, 3."""
    docs_df = read_table(spark, data_dir, "documents")
    sizes_df = materialize(
        docs_df.select("doc_id", "source", word_count().alias("size")), "sizes"
    )
    return plan_mixture(sizes_df, assign_round_robin_weights(sizes_df)).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
