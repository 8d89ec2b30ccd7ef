"""Vectorised numpy helpers for finding and hashing words and lines in a batch of texts within a task."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

WHITESPACE = b" \t\n\x0b\x0c\r"

# Must be odd to be invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15

# Spans up to this many bytes use a vectorised hash, eight bytes per step; longer spans are hashed individually.
_SHORT_SPAN_BYTES = 32
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Spans:
    """Byte ranges within a batch. The spans of text `i` have indices `firsts[i]` to `firsts[i + 1]`, end exclusive."""

    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of spans in each text."""
        return np.diff(self.firsts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each span."""
        return np.repeat(np.arange(len(self.firsts) - 1), self.counts())

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-span integer values by text."""
        return np.diff(counts_to_offsets(values)[self.firsts])


class TextBuffer:
    """Texts packed into one UTF-8 buffer, each surrounded by line feeds. Text `i` starts at `bounds[i]`."""

    def __init__(self, column: pa.Array, lower: bool = False):
        """Pack `column`, treating nulls as empty strings. `lower` lowercases ASCII letters only."""
        values = as_bytes(column)
        joined = b"\n".join([b"", *values, b"\n" * 8])
        self.buffer = joined.lower() if lower else joined
        self.bounds = counts_to_offsets([len(value) + 1 for value in values]) + 1

    def among(self, byte_set: bytes) -> np.ndarray:
        """Return a boolean mask of the buffer's bytes that are in `byte_set`."""
        return np.frombuffer(
            self.buffer.translate(bytes(byte in byte_set for byte in range(256))), bool
        )

    def count(self, byte_set: bytes) -> np.ndarray:
        """Count each text's bytes that are in `byte_set`, which must not include the line feed."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.among(byte_set)), self.bounds)
        )

    def words(self, separators: bytes = WHITESPACE) -> Spans:
        """Split the texts into non-empty word spans on `separators`, which must include the line feed."""
        is_separator = self.among(separators)
        boundaries = np.flatnonzero(is_separator[1:] != is_separator[:-1]) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def characters(self, words: Spans) -> np.ndarray:
        """Count the code points in each word. The words must have been split on ASCII separators."""
        continuation_offsets = np.flatnonzero(self.among(bytes(range(0x80, 0xC0))))
        word_indices = np.searchsorted(words.starts, continuation_offsets, "right") - 1
        return (
            words.ends
            - words.starts
            - np.bincount(word_indices, minlength=len(words.starts))
        )

    def hashes(self, spans: Spans) -> np.ndarray:
        """Return a 64-bit hash of each span's bytes, stable across batches."""
        starts = spans.starts
        lengths = spans.ends - spans.starts
        uint64_view = np.ndarray(len(self.buffer) - 7, "<u8", self.buffer, strides=(1,))
        hashes = lengths.astype(np.uint64) * np.uint64(_HASH_BASE)
        pending = slice(None)
        for offset in range(0, _SHORT_SPAN_BYTES, 8):
            chunk = (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = np.flatnonzero(lengths > offset + 8)
        hashes[pending] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.cut(spans, pending)), np.uint64
        )
        return hashes + lengths.astype(np.uint64)

    def cut(self, spans: Spans, indices: np.ndarray) -> list[bytes]:
        """Extract the bytes of the selected spans."""
        ranges = zip(spans.starts[indices].tolist(), spans.ends[indices].tolist())
        return [self.buffer[start:end] for start, end in ranges]


class RollingHash:
    """A polynomial rolling hash that hashes any contiguous range of values in constant time."""

    def __init__(self, values: np.ndarray):
        self._prefixes = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_HASH_BASE, len(values)), out=self._prefixes[1:])
        self._inverses = _powers(pow(_HASH_BASE, -1, 2**64), len(values))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each range `[start, end)`."""
        return (self._prefixes[ends] - self._prefixes[starts]) * self._inverses[starts]


def as_bytes(column: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, with empty bytes for null."""
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert the lengths of consecutive segments to their start offsets, followed by the final end offset."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, dtype=np.int64, out=offsets[1:])
    return offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
