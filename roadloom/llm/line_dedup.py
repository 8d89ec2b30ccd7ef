"""Remove boilerplate lines shared by many documents, such as menus, footers and licence notices.

Texts are split on line feeds. Lines are normalized by trimming ASCII whitespace and lowercasing A-Z,
then compared by 128-bit hash. Lines that are empty after normalization are never removed.
"""

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadloom.llm.frames import (
    join_skewed_groups,
    join_annotations,
    row_key,
    unique_column_name,
    text_or_empty,
)
from roadloom.llm.line_index import LineIndex
from roadloom.llm.tasks import make_text_udf
from roadloom.llm.text import as_bytes
from roadloom.sources.storage import materialize, create_scratch_folder

_LINE_HASHES_TYPE = pa.list_(
    pa.struct({"hash": pa.binary(), "numbers": pa.list_(pa.int32())})
)


def remove_frequent_lines(
    docs_df: DataFrame,
    min_documents: int = 10,
    batches: int = 3,
    fanout: int = 2,
    with_counts: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove all occurrences of lines that appear in at least `min_documents` rows.

    `with_counts` adds `n_lines` (before removal) and `n_dropped`. The corpus is fully indexed, in `batches`
    batches, before any line is removed, so batching does not affect the result. Null or empty text counts as one
    empty line and is unchanged; text with all lines removed becomes empty. Every row counts as a
    document, even if its ID is null or duplicated.
    """
    spark = docs_df.sparkSession
    lines_df = _materialize_line_hashes(docs_df, id_column, text_column)
    index = LineIndex(
        spark, create_scratch_folder(spark, "line-index"), min_documents, fanout
    )
    for batch_id in range(batches):
        index.add(
            _document_frequencies(
                lines_df.filter(
                    F.pmod(F.xxhash64("row_key"), F.lit(batches)) == batch_id
                )
            ),
            batch_id,
        )
    return _remove_lines(
        docs_df, lines_df, index.frequent(), with_counts, id_column, text_column
    )


def clean_batch(
    docs_df: DataFrame,
    index: LineIndex,
    batch_id: int,
    with_counts: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add an incremental batch to the index, then remove the lines that are now frequent from that batch.

    Equivalent to running `remove_frequent_lines` on all batches so far and selecting this batch's rows.
    """
    lines_df = _materialize_line_hashes(docs_df, id_column, text_column)
    index.add(_document_frequencies(lines_df), batch_id)
    return _remove_lines(
        docs_df, lines_df, index.frequent(), with_counts, id_column, text_column
    )


def _line_hashes(column: pa.Array) -> list[list[tuple[bytes, list[int]]]]:
    """Return (hash, line numbers) pairs for the distinct, non-empty normalized lines of each text."""
    results = []
    for text_bytes in as_bytes(column):
        line_numbers_by_key = {}
        for line_number, line in enumerate(text_bytes.lower().split(b"\n")):
            line_numbers_by_key.setdefault(line.strip(), []).append(line_number)
        results.append(
            [
                (xxhash.xxh3_128_digest(key), line_numbers)
                for key, line_numbers in line_numbers_by_key.items()
                if key
            ]
        )
    return results


def _materialize_line_hashes(
    docs_df: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    line_hashes = F.inline(
        make_text_udf(_line_hashes, _LINE_HASHES_TYPE)(text_or_empty(text_column))
    )
    return materialize(
        docs_df.select(row_key(id_column, text_column).alias("row_key"), line_hashes),
        "lines",
    )


def _document_frequencies(lines_df: DataFrame) -> DataFrame:
    return lines_df.groupBy("hash").agg(F.count("*").alias("documents"))


def _remove_lines(
    docs_df: DataFrame,
    lines_df: DataFrame,
    frequent_df: DataFrame,
    with_counts: bool,
    id_column: str,
    text_column: str,
) -> DataFrame:
    frequent_counts_df = materialize(
        lines_df.groupBy("hash").count().join(frequent_df, "hash", "left_semi"),
        "frequent-lines",
    )
    # Duplicate rows produce the same line numbers, so deduplicate them with collect_set.
    line_numbers = F.flatten(F.collect_set("numbers")).alias("numbers")
    removals_df = materialize(
        join_skewed_groups(lines_df, frequent_counts_df, "hash")
        .groupBy("row_key")
        .agg(line_numbers),
        "line-cuts",
    )

    removals_column = unique_column_name(docs_df, "cuts")
    lines_column = unique_column_name(docs_df, "lines")
    dropped_indices = F.sort_array(F.col(removals_column)["numbers"])
    # Keep the lines between each pair of consecutive dropped lines.
    retained_slices = F.zip_with(
        F.array_prepend(dropped_indices, -1),
        F.array_append(dropped_indices, F.size(lines_column)),
        lambda prev_idx, next_idx: F.slice(
            lines_column, prev_idx + 2, next_idx - prev_idx - 1
        ),
    )
    output_columns = {
        text_column: F.when(dropped_indices.isNull(), F.col(text_column)).otherwise(
            F.array_join(F.flatten(retained_slices), "\n")
        )
    }
    if with_counts:
        output_columns["n_lines"] = F.size(lines_column).cast("bigint")
        output_columns["n_dropped"] = F.coalesce(
            F.array_size(dropped_indices), F.lit(0)
        ).cast("bigint")
    annotated_df = join_annotations(
        docs_df, row_key(id_column, text_column), removals_df, removals_column, "left"
    )
    return (
        annotated_df.withColumn(lines_column, F.split(text_or_empty(text_column), "\n"))
        .withColumns(output_columns)
        .drop(removals_column, lines_column)
    )
