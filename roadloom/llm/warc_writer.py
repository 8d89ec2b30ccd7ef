"""Write pages as WARC 1.1 archives (ISO 28500), deduplicating large payloads."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadloom.llm.frames import text_or_empty
from roadloom.operators.joins import join_lookup
from roadloom.sources.storage import materialize

RESPONSE, REVISIT = "response", "revisit"
PAGE_ID_FIELD = "WARC-Page-ID"
MAX_URI_LENGTH = 2**16

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LINE_END = "\r\n"


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> None:
    """Append one record per (`page_id`, `url`, `html`) row to `path`, writing one uncompressed archive per task.

    The payload is the UTF-8 encoded HTML, or empty if `html` is null. Among duplicate payloads of at least
    `min_revisit_bytes`, the row with the highest ID is written as a response and the rest as revisits. A null
    ID sorts lowest and is omitted from the record. Duplicate rows produce identical records. The target URI is
    truncated to `MAX_URI_LENGTH`, its control characters and spaces become `%20`, and null becomes `about:blank`.

    Files are written by Spark's text sink, so they end in `.txt` and failed tasks leave no partial output.
    """
    html = F.col("html")
    uri = F.regexp_replace(
        F.left(F.nullif("url", F.lit("")), F.lit(MAX_URI_LENGTH)),
        r"[\x00-\x20\x7F]",
        "%20",
    )
    page = F.struct(
        F.col("page_id").alias("id"), F.coalesce(uri, F.lit("about:blank")).alias("uri")
    )
    captures = pages.select(
        page.alias("page"), text_or_empty("html").alias("html")
    ).withColumn("sha1", F.sha1(html))
    # Add a second hash because SHA-1 alone is vulnerable to collision attacks.
    captures = captures.withColumn("content", F.concat("sha1", F.hex(F.xxhash64(html))))

    groups = captures.filter(F.octet_length(html) >= min_revisit_bytes).groupBy(
        "content"
    )
    duplicates = (
        groups.agg(F.max("page").alias("original"), F.count("*").alias("count"))
        .filter("count > 1")
        .drop("count")
    )
    joined = join_lookup(
        captures, materialize(duplicates, "repeated-payloads"), "content"
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    joined.select(_record(warc_date)).write.mode("append").text(
        path, compression="none", lineSep=_LINE_END * 2
    )


def _record(warc_date: str) -> Column:
    page = F.col("page")
    original = F.col("original")
    size = F.octet_length("html")
    is_revisit = F.coalesce(page != original, F.lit(False))
    http_head = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": size},
    )
    payload = F.when(is_revisit, "").otherwise(F.col("html"))
    fields = {
        "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": _record_id(page, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": page["uri"],
        PAGE_ID_FIELD: F.url_encode(page["id"].cast("string")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(original, warc_date)),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, original["uri"]),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_head) + F.octet_length(payload),
    }
    return F.concat(_format_header("WARC/1.1", fields), http_head, payload)


def _format_header(start_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header block terminated by a blank line, omitting null fields."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws(_LINE_END, F.lit(start_line), *lines, F.lit(_LINE_END))


def _record_id(page: Column, warc_date: str) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's record ID without a lookup."""
    digest = F.md5(
        F.concat_ws(
            " ", page["id"].cast("string"), page["uri"], "sha1", F.lit(warc_date)
        )
    )
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
