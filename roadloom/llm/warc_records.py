"""Executor-side WARC reading: find candidate records in a byte range and parse verified records."""

import io
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
from pyarrow import fs

_HEADER = re.compile(
    rb"WARC/1\.[01]\r\n((?:[^\r\n:]++:[^\r\n]*+\r\n(?:[ \t][^\r\n]*+\r\n)*+)++)\r\n"
)
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})[ \t]*\r$", re.IGNORECASE | re.MULTILINE
)
_LINE_CONTINUATION = re.compile(r"\r\n[ \t]+")
_BLANK_LINE = b"\r\n\r\n"

_MAGIC, _GZIP_MAGIC = b"WARC/1.", b"\x1f\x8b\x08"
_GZIP_WBITS = 31

_TYPICAL_HEADER_BYTES = 2**12
_MAX_HEADER_BYTES = 2**20
_BUFFER_BYTES = 2**20


class Archive:
    """Random-access reader for a WARC file. Records are read from gzip members if the path ends in `.gz`."""

    def __init__(self, path: str):
        filesystem, file_path = fs.FileSystem.from_uri(
            quote(re.sub("^s3[an]:", "s3:", path), safe="/:@")
        )
        self._file = io.BufferedReader(
            filesystem.open_input_file(file_path), _BUFFER_BYTES
        )
        self._size = self._file.raw.size()
        self._is_compressed = path.endswith(".gz")

    def close(self) -> None:
        """Close the underlying file."""
        self._file.close()

    def candidates(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets of candidate records in a byte range, and the next record offset for each."""
        magic = _GZIP_MAGIC if self._is_compressed else _MAGIC
        matches = re.finditer(
            re.escape(magic), self._read(start, end - start + len(magic) - 1)
        )
        pairs = [
            (offset, self._successor(offset))
            for offset in [start + match.start() for match in matches]
        ]
        return tuple(
            np.array([pair for pair in pairs if pair[1] is not None], np.int64)
            .reshape(-1, 2)
            .T.copy()
        )

    def records(self, start: int, end: int) -> Iterator[dict]:
        """Yield the records between two verified record boundaries."""
        offset = start
        while offset < end:
            if self._is_compressed:
                content, next_offset = self._member(offset)
            else:
                next_offset = self._successor(offset)
                content = self._read(offset, next_offset - offset)
            yield from (
                {"offset": offset} | record for record in _parse_records(content)
            )
            offset = next_offset

    def _read(self, offset: int, num_bytes: int) -> bytes:
        self._file.seek(offset)
        return self._file.read(num_bytes)

    def _successor(self, offset: int) -> int | None:
        if self._is_compressed:
            content, next_offset = self._member(offset)
            return next_offset if _block_range(content, 0) else None
        header = self._read(offset, _TYPICAL_HEADER_BYTES)
        if _BLANK_LINE not in header and _HEADER.match(
            header.rstrip(b"\r\n") + b":" + _BLANK_LINE
        ):
            header = self._read(offset, _MAX_HEADER_BYTES)
        block = _block_range(header, 0)
        return (
            next_offset
            if block
            and (next_offset := offset + block.stop + len(_BLANK_LINE)) <= self._size
            else None
        )

    def _member(self, offset: int) -> tuple[bytes, int | None]:
        """Return a gzip member's decompressed content and end offset, or `(b"", None)` if it is invalid."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        self._file.seek(offset)
        try:
            while not decompressor.eof and (
                compressed := self._file.read(_TYPICAL_HEADER_BYTES)
            ):
                chunks.append(decompressor.decompress(compressed))
        except zlib.error:
            return b"", None
        return (
            (b"".join(chunks), self._file.tell() - len(decompressor.unused_data))
            if decompressor.eof
            else (b"", None)
        )


def find_chain_exits(offsets: np.ndarray, next_offsets: np.ndarray) -> np.ndarray:
    """Use pointer jumping to find the first offset outside `offsets` in each candidate's chain.

    `offsets` must be sorted in ascending order.
    """
    next_indices = np.searchsorted(offsets, next_offsets, "right") - 1
    tail_indices = np.where(
        offsets[next_indices] == next_offsets, next_indices, np.arange(len(offsets))
    )
    while not np.array_equal(
        jumped_indices := tail_indices[tail_indices], tail_indices
    ):
        tail_indices = jumped_indices
    return next_offsets[tail_indices]


def _block_range(content: bytes, offset: int) -> slice | None:
    header_match = _HEADER.match(content, offset)
    length_match = header_match and _CONTENT_LENGTH.search(header_match[1])
    return length_match and slice(
        header_match.end(), header_match.end() + int(length_match[1])
    )


def _parse_records(content: bytes) -> Iterator[dict]:
    offset = 0
    while offset < len(content):
        block = _block_range(content, offset)
        if not block or block.stop > len(content):
            raise ValueError(
                "a gzip member holds something else than whole WARC records"
            )
        lines = _LINE_CONTINUATION.sub(
            " ", content[offset : block.start].decode(errors="replace")
        ).split("\r\n")[1:-2]
        fields = {
            name.lower(): value.strip(" \t")
            for name, _, value in (line.partition(":") for line in lines)
        }
        http_head, payload = None, content[block]
        if fields.get("content-type", "").startswith("application/http"):
            http_head, _, payload = payload.partition(_BLANK_LINE)
        yield {
            "fields": list(fields.items()),
            "http_head": http_head,
            "payload": payload,
        }
        offset = block.stop + len(_BLANK_LINE)
