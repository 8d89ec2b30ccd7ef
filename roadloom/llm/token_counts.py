"""Count tokens using a two-tier cache, so that most of the text is never tokenized.

A BPE tokenizer never merges across pre-tokens, so a text's token count is the sum over its pre-tokens. Each task
looks them up in a broadcast table of frequent pre-tokens, then in its worker's cache, and tokenizes only the
misses. Pre-tokens are never shuffled. Both tiers are purely an optimization and never affect the counts.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadloom.llm.frames import bounded_sample, text_or_empty, with_struct_fields
from roadloom.llm.tasks import PerWorker, slice_by_bytes, make_text_udf
from roadloom.llm.text import Spans, TextBuffer
from roadloom.llm.vocabularies import Vocabulary

# At 12 bytes per slot, the broadcast table takes 6 MB and each worker's cache takes 25 MB.
TABLE_BITS = 19
CACHE_BITS = 21

SAMPLE_DOCUMENTS = 5000
_SAMPLE_TASKS = 4

_COUNTS = pa.struct({"n_bytes": pa.int64(), "n_tokens": pa.int64()})


class TokenCountCache:
    """A direct-mapped cache of token counts keyed by 64-bit pre-token hash. A new entry evicts the one in its slot."""

    def __init__(self, bits: int):
        self._shift = 64 - bits
        self._hashes = np.zeros(2**bits, np.uint64)
        self._lengths = np.full(2**bits, -1, np.int32)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the cached token count for each hash, or -1 on a miss."""
        slots = (hashes >> self._shift).view(np.int64)
        return np.where(self._hashes[slots] == hashes, self._lengths[slots], -1)

    def put(self, hashes: np.ndarray, lengths: np.ndarray) -> None:
        """Store token counts. If several of the hashes map to the same slot, only the first is stored."""
        slots, first_indices = np.unique(hashes >> self._shift, return_index=True)
        self._hashes[slots], self._lengths[slots] = (
            hashes[first_indices],
            lengths[first_indices],
        )


def count_tokens(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    frequent_cache: TokenCountCache | None = None,
    text: str = "text",
) -> DataFrame:
    """Add `n_bytes` (UTF-8 length) and `n_tokens` for each full text; both are 0 for null or empty text.

    No special tokens are added; special-token strings inside a text are counted as the tokenizer encodes them.
    `frequent_cache` must come from `build_frequent_token_cache` with the same vocabulary. By default it is
    built from `docs_df`.
    """
    frequent_cache = frequent_cache or build_frequent_token_cache(
        docs_df, vocabulary, text=text
    )
    counter = PerWorker(
        docs_df.sparkSession, lambda: _TwoTierCounter(vocabulary, frequent_cache)
    )

    def token_counts(column: pa.Array) -> dict:
        texts = TextBuffer(column)
        spans = vocabulary.pre_tokens(texts)
        lengths = counter.get().lengths(texts, spans, texts.hashes(spans))
        return {"n_bytes": np.diff(texts.bounds) - 1, "n_tokens": spans.totals(lengths)}

    return with_struct_fields(
        docs_df, make_text_udf(token_counts, _COUNTS)(text_or_empty(text))
    )


def build_frequent_token_cache(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    max_documents: int = SAMPLE_DOCUMENTS,
    text: str = "text",
) -> TokenCountCache:
    """Cache the token counts of the most frequent pre-tokens in a sample of at most `max_documents` texts."""

    def count_frequent_pre_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter, frequencies = (
            _TwoTierCounter(vocabulary, TokenCountCache(1)),
            Counter(),
        )
        for texts in (
            TextBuffer(batch[0][row_slice])
            for batch in batches
            for row_slice in slice_by_bytes(batch[0])
        ):
            spans = vocabulary.pre_tokens(texts)
            hashes = texts.hashes(spans)
            unique_hashes, first_indices, counts = np.unique(
                hashes.view(np.int64), return_index=True, return_counts=True
            )
            entries = zip(
                unique_hashes.tolist(),
                counter.lengths(texts, spans, hashes)[first_indices].tolist(),
            )
            frequencies.update(dict(zip(entries, counts.tolist())))
            if len(frequencies) > 2**TABLE_BITS:
                frequencies = Counter(
                    dict(frequencies.most_common(2 ** (TABLE_BITS - 1)))
                )
        columns = (
            np.array(
                [(*entry, count) for entry, count in frequencies.items()], np.int64
            )
            .reshape(-1, 3)
            .T
        )
        yield pa.record_batch(list(columns.copy()), names=["hash", "length", "count"])

    sample_df = bounded_sample(
        docs_df.select(text_or_empty(text).alias("text")), max_documents
    ).repartition(_SAMPLE_TASKS)
    partial_counts = sample_df.mapInArrow(
        count_frequent_pre_tokens, "hash bigint, length bigint, count bigint"
    ).toArrow()
    ranked = (
        partial_counts.group_by(["hash", "length"])
        .aggregate([("count", "sum")])
        .sort_by([("count_sum", "descending")])
    )
    cache = TokenCountCache(TABLE_BITS)
    cache.put(ranked["hash"].to_numpy().view(np.uint64), ranked["length"].to_numpy())
    return cache


class _TwoTierCounter:
    def __init__(self, vocabulary: Vocabulary, frequent_cache: TokenCountCache):
        self._encode = vocabulary.encoder()
        self._frequent = frequent_cache
        self._cache = TokenCountCache(CACHE_BITS)

    def lengths(
        self, texts: TextBuffer, spans: Spans, hashes: np.ndarray
    ) -> np.ndarray:
        """Return the number of tokens in each pre-token."""
        lengths = self._frequent.get(hashes)
        infrequent = np.flatnonzero(lengths < 0)
        lengths[infrequent] = self._cache.get(hashes[infrequent])
        misses = infrequent[lengths[infrequent] < 0]
        if misses.size:
            unique_hashes, first_indices, inverse = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            new_lengths = self._encode(
                [
                    word.decode(errors="replace")
                    for word in texts.cut(spans, misses[first_indices])
                ]
            )
            self._cache.put(unique_hashes, new_lengths)
            lengths[misses] = new_lengths[inverse]
        return lengths
