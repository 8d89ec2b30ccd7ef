"""Read WARC archives in parallel byte-range splits, ignoring records embedded in payloads.

A task that starts mid-file cannot distinguish a real record from one embedded in a page, so tasks only
emit candidates, each pointing to the next record's offset. The real records form the chain that starts
at offset 0. Pointer jumping resolves this chain, first within each split and then across splits.
"""

import math
from collections.abc import Iterator
from contextlib import closing

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from roadloom.llm.warc_records import Archive, find_chain_exits
from roadloom.llm.warc_writer import PAGE_ID_FIELD, RESPONSE, REVISIT
from roadloom.operators.joins import join_lookup
from roadloom.sources.storage import materialize

SPLIT_BYTES = 2**24

_BATCH_BYTES = 2**22
_BATCH_RECORDS = 2000

_RECORD = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when the record chain ends before the end of the file."""


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES, strict: bool = True
) -> DataFrame:
    """Read all records from the uncompressed or `.gz` archives at `path`.

    Each row has `file`, `offset`, header `fields` keyed by lowercase name, `http_head` (HTTP messages only)
    and `payload`. Empty directories and files produce no rows. A corrupt file raises `CorruptArchiveError`
    if `strict` is set; otherwise the records before the corruption are returned. Tasks read their splits
    through pyarrow, so the filesystem must be accessible to it.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("path AS file", "length")
        .where("length > 0")
    )
    num_splits = F.ceil(F.col("length") / split_bytes)
    total_splits, max_splits = (
        count or 1 for count in files.agg(F.sum(num_splits), F.max(num_splits)).first()
    )
    splits = files.select(
        "file", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes)))
    )

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, start in _iter_rows(batches):
            with closing(Archive(file)) as archive:
                offsets, next_offsets = archive.candidates(start, start + split_bytes)
            exits = find_chain_exits(offsets, next_offsets)
            yield pa.record_batch(
                {
                    "file": pa.repeat(file, len(offsets)),
                    "offset": offsets,
                    "exit": exits,
                }
            )

    candidates = splits.repartition(total_splits).mapInArrow(
        find_candidates, "file string, offset bigint, exit bigint"
    )
    record_ranges = _resolve_record_ranges(
        materialize(candidates, "warc-candidates"), max_splits
    )
    if strict:
        _validate_archives_complete(files, record_ranges)
    return record_ranges.repartition(total_splits).mapInArrow(
        _read_records, from_arrow_schema(_RECORD)
    )


def index_pages(records: DataFrame) -> DataFrame:
    """Return the `page_id`, `record_type`, and full payload size and SHA-1 of each response and revisit.

    A revisit takes its size and digest from the response it `refers_to`. Both are null if that response
    is missing from `records`.
    """
    fields = F.col("fields")
    record_type = F.col("fields")["warc-type"]
    captures = records.where(record_type.isin(RESPONSE, REVISIT)).select(
        fields[PAGE_ID_FIELD.lower()].try_cast("bigint").alias("page_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        record_type.alias("record_type"),
        F.when(record_type == REVISIT, fields["warc-refers-to"])
        .otherwise(fields["warc-record-id"])
        .alias("holder"),
    )
    captures = materialize(captures, "warc-captures")
    responses, revisits = (
        captures.where(F.col("record_type") == warc_type)
        for warc_type in (RESPONSE, REVISIT)
    )
    originals = responses.join(
        revisits.select("holder").distinct(), "holder", "left_semi"
    ).dropDuplicates(["holder"])
    originals = materialize(
        originals.withColumnRenamed("page_id", "refers_to").drop("record_type"),
        "warc-originals",
    )
    resolved_revisits = join_lookup(
        revisits.select("page_id", "record_type", "holder"), originals, "holder"
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "holder"
    )


def _resolve_record_ranges(candidates: DataFrame, max_splits: int) -> DataFrame:
    """Return the byte range of real records in each split, from the chain's entry `offset` to its `exit`."""
    key_columns = ["file", "offset"]
    entries = candidates.select(
        "file", F.explode(F.array(F.lit(0), "exit")).alias("offset")
    ).distinct()
    nodes = candidates.join(entries, key_columns, "left_semi").selectExpr(
        "*", "exit AS jump", "offset = 0 AS is_reached"
    )
    nodes = materialize(nodes, "warc-chain")
    # Each iteration doubles both the jump distance and the length of the resolved chain.
    for _ in range(math.ceil(math.log2(max_splits))):
        jump_targets = nodes.where("is_reached").selectExpr(
            "file", "jump AS offset", "true AS is_landing"
        )
        next_jumps = nodes.selectExpr("file", "offset AS jump", "jump AS onward")
        joined = nodes.join(jump_targets, key_columns, "left").join(
            next_jumps, ["file", "jump"], "left"
        )
        updated = joined.selectExpr(
            *key_columns,
            "exit",
            "onward AS jump",
            "is_reached OR is_landing IS TRUE AS is_reached",
        )
        nodes = materialize(updated, "warc-chain")
    return nodes.where("is_reached").select(*key_columns, "exit")


def _validate_archives_complete(files: DataFrame, record_ranges: DataFrame) -> None:
    ends = files.join(
        record_ranges.groupBy("file").agg(F.max("exit").alias("end")), "file", "left"
    ).fillna({"end": 0})
    if corrupt_archive := ends.where("end < length").first():
        raise CorruptArchiveError(
            f"{corrupt_archive.file} has no whole record at offset {corrupt_archive.end}"
        )


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for file, start, end in _iter_rows(batches):
        with closing(Archive(file)) as archive:
            for record in archive.records(start, end):
                buffer.append({"file": file} | record)
                buffered_bytes += len(record["payload"])
                if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_RECORDS:
                    yield pa.RecordBatch.from_pylist(buffer, _RECORD)
                    buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (tuple(row.values()) for batch in batches for row in batch.to_pylist())
