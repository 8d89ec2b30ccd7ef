"""Test WARC round trips, synthetic payloads that resemble WARC records, and deliberately corrupted files."""

import gzip
import hashlib
import re

import pytest

from roadloom.llm.warc_reader import CorruptArchiveError, index_pages, read_warc
from roadloom.llm.warc_writer import write_warc
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, frame, generate_text


def record(block: bytes, declared_length: int | None = None) -> bytes:
    length = len(block) if declared_length is None else declared_length
    header = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nNote: folded\r\n  line\r\ncontent-length: %d"
        % length
    )
    return b"\r\n\r\n".join([header, block, b""])


def collect_payloads(records_df) -> list[bytes]:
    return [
        bytes(row.payload) for row in records_df.orderBy("file", "offset").collect()
    ]


# The second payload ends where its enclosing record does, so its false record chain merges with the real one.
WARC_LIKE_PAYLOADS = [
    record(b"inner") * 40,
    record(b"last")[:-4],
    record(b"", 10**9),
    b"WARC/1.1\r\n" * 500,
    b"",
]


@pytest.mark.parametrize("split_bytes", [1500, 2**24])
def test_round_trip_preserves_payload_bytes(spark, tmp_path, split_bytes):
    htmls = [*EDGE_CASE_TEXTS, *(payload.decode() for payload in WARC_LIKE_PAYLOADS)]
    urls = [
        None,
        "",
        "http://a/\r\nContent-Length: 0\r\n\r\n",
        "http://é/" + "x" * 9000,
    ]
    pages_df = frame(
        spark,
        "pages",
        [(page_id, urls[page_id % 7 % 4], html) for page_id, html in enumerate(htmls)],
    )
    output_dir = str(tmp_path / "with blank")
    write_warc(pages_df.repartition(4), output_dir)
    records = read_warc(spark, output_dir, split_bytes).collect()
    actual = sorted(
        (int(row.fields["warc-page-id"]), bytes(row.payload)) for row in records
    )
    assert actual == [
        (page_id, (html or "").encode()) for page_id, html in enumerate(htmls)
    ]


def test_output_is_readable_by_sequential_parser(spark, tmp_path):
    long_text = generate_text("long", 300_000)
    write_warc(
        frame(
            spark, "pages", [(1, "http://a/", long_text), (2, "http://b/", long_text)]
        ).coalesce(1),
        str(tmp_path),
    )
    content = b"".join(file.read_bytes() for file in tmp_path.glob("part-*"))
    headers_by_type = {}
    while content:
        header, _, rest = content.partition(b"\r\n\r\n")
        fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
        end = int(fields["Content-Length"])
        assert header.startswith(b"WARC/1.1\r\n") and rest[end : end + 4] == b"\r\n\r\n"
        headers_by_type[fields["WARC-Type"]], content = fields, rest[end + 4 :]
    response = headers_by_type["response"]
    revisit = headers_by_type["revisit"]
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert (
        int(revisit["Content-Length"])
        < 200
        < len(long_text)
        < int(response["Content-Length"])
    )


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_large_duplicate_payloads_become_revisits_of_max_page_id(
    spark, configure, tmp_path, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    large_html, small_html = "é" * 500, "x" * 999
    expected = [
        (page_id, large_html, "revisit", 900) for page_id in [None, 3, *range(600)]
    ]
    expected += [(900, large_html, "response", None)] * 2 + [
        (page_id, small_html, "response", None) for page_id in (901, 902)
    ]
    write_warc(
        frame(
            spark,
            "pages",
            [(page_id, "http://a/", html) for page_id, html, *_ in expected],
        ),
        str(tmp_path),
    )
    digests = {
        html: (len(html.encode()), hashlib.sha1(html.encode()).hexdigest())
        for html in (large_html, small_html)
    }
    index_rows = index_pages(read_warc(spark, str(tmp_path))).collect()
    assert_same_rows(
        index_rows,
        [(page_id, *digests[html], *rest) for page_id, html, *rest in expected],
    )


def test_gzip_members_inside_payloads_are_not_parsed_as_records(spark, tmp_path):
    blocks = [
        b"first",
        gzip.compress(record(b"archive in an archive")) * 30,
        b"\x1f\x8b\x08" * 50,
        b"last",
    ]
    members = [gzip.compress(record(block), compresslevel=0) for block in blocks]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(members))
    assert collect_payloads(read_warc(spark, str(tmp_path), split_bytes=1000)) == blocks


def test_corrupt_record_raises_if_strict_and_skips_rest_of_file_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut.warc").write_bytes(
        record(b"sound") + record(record(b"decoy") + b"x" * 50)[:-30]
    )
    (tmp_path / "empty.warc").write_bytes(b"")
    with pytest.raises(CorruptArchiveError, match=f"offset {len(record(b'sound'))}"):
        read_warc(spark, str(tmp_path))
    (row,) = read_warc(spark, str(tmp_path), strict=False).collect()
    assert (row.payload, row.fields["note"], row.http_head) == (
        b"sound",
        "folded line",
        None,
    )
