"""Detect and remove benchmark contamination in training documents.

Benchmark items are tokenized into words and indexed in a broadcast generalised suffix automaton. Each task
scans its documents with it and tracks the longest match, which requires no shuffle. Benchmarks too large
for one automaton are sharded across several. Words are runs of ASCII letters, digits and non-ASCII characters,
with A-Z lowercased.
"""

import functools
import itertools
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from roadloom.functions.common import evaluate_once
from roadloom.llm.frames import unique_column_name, text_or_empty, flatten_struct
from roadloom.llm.suffix_automaton import SuffixAutomaton
from roadloom.llm.tasks import PerWorker, make_text_udf
from roadloom.llm.text import Spans, TextBuffer, mix64
from roadloom.operators.joins import join_lookup
from roadloom.sources.storage import materialize

# Bytes of item text per automaton, which uses about 12x that in memory. Each automaton requires one corpus scan.
AUTOMATON_BYTES = 2**22

_SEPARATORS = bytes(byte for byte in range(0x80) if not chr(byte).isalnum())
_UNKNOWN = -1

_SPAN = pa.struct(
    {name: pa.int32() for name in ("first_word", "end_word", "start", "end")}
)
_FINDINGS = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "longest_match": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN),
    }
)
_CUT = pa.struct({"remainder": pa.string(), "is_kept": pa.bool_()})


@dataclass(frozen=True)
class MatchThresholds:
    """A match counts as a hit if it spans at least `words` words or a `coverage` fraction of an item."""

    words: int = 10
    coverage: float = 1.0

    def window(self, item_word_count: int) -> int:
        """Return the minimum hit length, in words, for an item of the given length."""
        return max(1, min(self.words, math.ceil(self.coverage * item_word_count)))


class Benchmark:
    """A searchable index of benchmark items (`item_id`, `text`).

    Items with no words never match. Rows that share an ID are treated as one item. Items with a null ID
    still produce hits but are omitted from `item_ids`.
    """

    def __init__(
        self,
        items_df: DataFrame,
        thresholds: MatchThresholds = MatchThresholds(),
        automaton_bytes: int = AUTOMATON_BYTES,
    ):
        items_df = items_df.select(
            F.col("item_id").cast("string"), text_or_empty("text").alias("text")
        ).distinct()
        total_bytes = items_df.agg(
            F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
        ).first()[0]
        num_shards = math.ceil((total_bytes or 1) / automaton_bytes)
        shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
        self._matchers = [
            _shared_matcher(items_df.where(shard_id == i), thresholds)
            for i in range(num_shards)
        ]

    def find_in(self, docs_df: DataFrame, text: str = "text") -> DataFrame:
        """Annotate each document with the benchmark hits in its full text. Null text has no words.

        `n_words` and `n_hit` are the total and matched word counts, `longest_match` is the longest hit on a single
        item, and `item_ids` lists the matched items, sorted as strings. `spans` holds runs of matched words as
        zero-based, half-open ranges: [`first_word`, `end_word`) in words and [`start`, `end`) in UTF-8 bytes.
        """
        temp_column = unique_column_name(docs_df, "findings")
        findings = evaluate_once(
            _search(self._matchers[-1], text_or_empty(text), F.col(temp_column))
        )
        return flatten_struct(
            self._before_last_pass(docs_df, text, temp_column).withColumn(
                temp_column, findings
            ),
            temp_column,
        )

    def remove_from(
        self, docs_df: DataFrame, max_hit_ratio: float = 0.5, text: str = "text"
    ) -> DataFrame:
        """Remove all matched spans. Documents without hits, including those with null text, are unchanged.

        A document is dropped if its fraction of matched words exceeds `max_hit_ratio`, or if removing
        a span joins the surrounding words into a new hit.
        """
        *prior_matchers, last_matcher = self._matchers
        temp_column = unique_column_name(docs_df, "findings")

        def remove_benchmark_hits(
            column: pa.Array, prior_findings: pa.Array
        ) -> dict[str, list]:
            return last_matcher.get().cuts(
                column, prior_findings.to_pylist(), max_hit_ratio
            )

        removal_result = evaluate_once(
            make_text_udf(remove_benchmark_hits, _CUT)(
                text_or_empty(text), F.col(temp_column)
            )
        )
        retained_df = (
            self._before_last_pass(docs_df, text, temp_column)
            .withColumn(temp_column, removal_result)
            .where(F.col(temp_column)["is_kept"])
        )
        cleaned_text = F.col(temp_column)["remainder"]
        if prior_matchers:
            retained_df = materialize(retained_df, "cuts")
            modified_df = retained_df.where(cleaned_text.isNotNull())
            for matcher in prior_matchers:
                modified_df = materialize(
                    modified_df.where(~_has_hit(matcher, cleaned_text)), "remainders"
                )
            retained_df = retained_df.where(cleaned_text.isNull()).union(modified_df)
        return retained_df.withColumn(text, F.coalesce(cleaned_text, F.col(text))).drop(
            temp_column
        )

    def _before_last_pass(self, docs_df: DataFrame, text: str, name: str) -> DataFrame:
        """Add the findings of all automata except the last as column `name`, which is null for texts with no hits.

        Each pass is a separate job, so a task loads only one automaton. Only texts with hits are materialized.
        """
        prior_matchers = self._matchers[:-1]
        text_expr = F.col("text")
        if not prior_matchers:
            return docs_df.withColumn(name, _null_findings())
        texts_df = docs_df.select(text_or_empty(text).alias("text"))
        matched_dfs = [
            materialize(texts_df.where(_has_hit(matcher, text_expr)), "hit-texts")
            for matcher in prior_matchers
        ]
        findings_df = (
            functools.reduce(DataFrame.union, matched_dfs)
            .distinct()
            .withColumn(name, _null_findings())
        )
        for matcher in prior_matchers:
            findings_df = materialize(
                findings_df.withColumn(name, _search(matcher, text_expr, F.col(name))),
                "findings",
            )
        lookup_df = materialize(
            findings_df.select(F.sha2(text_expr, 256).alias("digest"), name), "findings"
        )
        keyed_df = docs_df.select(
            F.struct("*").alias("doc"), F.sha2(text_or_empty(text), 256).alias("digest")
        )
        return join_lookup(keyed_df, lookup_df, "digest").select("doc.*", name)


def _shared_matcher(
    items_df: DataFrame, thresholds: MatchThresholds
) -> PerWorker["_Matcher"]:
    matcher = _Matcher(items_df.toArrow(), thresholds)
    return PerWorker(items_df.sparkSession, lambda: matcher)


def _null_findings() -> Column:
    return F.lit(None).cast(from_arrow_type(_FINDINGS))


def _search(matcher: PerWorker["_Matcher"], text: Column, findings: Column) -> Column:
    """Search the text for the matcher's items and merge the hits into the existing findings."""

    def find_benchmark_hits(column: pa.Array, prior_findings: pa.Array) -> list[dict]:
        return matcher.get().findings(column, prior_findings.to_pylist())

    return make_text_udf(find_benchmark_hits, _FINDINGS)(text, findings)


def _has_hit(matcher: PerWorker["_Matcher"], text: Column) -> Column:
    return _search(matcher, text, _null_findings())["n_hit"] > 0


class _Matcher:
    def __init__(self, items: pa.Table, thresholds: MatchThresholds):
        texts = TextBuffer(items["text"], lower=True)
        words = texts.words(_SEPARATORS)
        hashes = texts.hashes(words)
        self._item_ids = items["item_id"].to_pylist()
        self._vocabulary, tokens = np.unique(hashes, return_inverse=True)
        sequences = [
            tokens[start:end].tolist()
            for start, end in itertools.pairwise(words.firsts)
        ]
        self._automaton = SuffixAutomaton(
            sequences, [thresholds.window(len(sequence)) for sequence in sequences]
        )
        self._shortest_hit = min(self._automaton.widths, default=math.inf)
        self._is_known_pair = np.zeros(2 ** (len(hashes).bit_length() + 4), bool)
        self._is_known_pair[self._pair_slots(hashes)] = True

    def findings(
        self, column: pa.Array, prior_findings: list[dict | None]
    ) -> list[dict]:
        texts = TextBuffer(column, lower=True)
        words = texts.words(_SEPARATORS)
        results = [
            prior
            or {
                "n_words": count,
                "n_hit": 0,
                "longest_match": 0,
                "item_ids": [],
                "spans": [],
            }
            for prior, count in zip(prior_findings, words.counts().tolist())
        ]
        hits_by_doc = defaultdict(list)
        for doc_idx, first_word, tokens in self._stretches(texts, words):
            hits_by_doc[doc_idx].extend(
                (first_word + last_idx + 1, *match)
                for last_idx, *match in self._automaton.scan(tokens)
            )
        for doc_idx, hits in hits_by_doc.items():
            word_slice = slice(words.firsts[doc_idx], words.firsts[doc_idx + 1])
            starts = words.starts[word_slice] - texts.bounds[doc_idx]
            ends = words.ends[word_slice] - texts.bounds[doc_idx]
            self._record(results[doc_idx], hits, starts, ends)
        return results

    def cuts(
        self, column: pa.Array, prior_findings: list[dict | None], max_hit_ratio: float
    ) -> dict[str, list]:
        """Return each text's `remainder` (null if unchanged) and `is_kept` (within `max_hit_ratio`, no hits left)."""
        findings_before = self.findings(column, prior_findings)
        cleaned_texts = [
            _remove_spans(text, result["spans"]) if result["n_hit"] else None
            for text, result in zip(column, findings_before)
        ]
        findings_after = self.findings(
            pa.array(cleaned_texts, pa.large_string()), [None] * len(cleaned_texts)
        )
        keep_mask = [
            before["n_hit"] <= max_hit_ratio * before["n_words"] and not after["n_hit"]
            for before, after in zip(findings_before, findings_after)
        ]
        return {"remainder": cleaned_texts, "is_kept": keep_mask}

    def _stretches(
        self, texts: TextBuffer, words: Spans
    ) -> Iterator[tuple[int, int, list[int]]]:
        """Yield candidate segments as (document index, word offset in the document, tokens).

        A match cannot span a bigram that appears in no benchmark item. The token stream is split at those
        bigrams, and segments shorter than the minimum hit length are skipped.
        """
        hashes = texts.hashes(words)
        is_boundary = np.ones(len(hashes) + 1, bool)
        is_boundary[1:-1] = ~self._is_known_pair[self._pair_slots(hashes)]
        is_boundary[words.firsts] = True
        boundaries = np.flatnonzero(is_boundary)
        lengths = np.diff(boundaries)
        is_candidate = lengths >= self._shortest_hit
        candidate_hashes = hashes[np.repeat(is_candidate, lengths)]
        vocab_indices = np.searchsorted(self._vocabulary, candidate_hashes, "right") - 1
        tokens = iter(
            np.where(
                self._vocabulary[vocab_indices] == candidate_hashes,
                vocab_indices,
                _UNKNOWN,
            ).tolist()
        )
        starts = boundaries[:-1][is_candidate]
        doc_indices = np.searchsorted(words.firsts, starts, "right") - 1
        for doc_idx, first_word, length in zip(
            doc_indices.tolist(),
            (starts - words.firsts[doc_indices]).tolist(),
            lengths[is_candidate].tolist(),
        ):
            yield doc_idx, first_word, list(itertools.islice(tokens, length))

    def _record(
        self, findings: dict, hits: list[tuple], starts: np.ndarray, ends: np.ndarray
    ) -> None:
        """Merge hits (end word, window, match length) into `findings` in place, given each word's byte offsets."""
        is_hit = np.zeros(len(starts), bool)
        for span in findings["spans"]:
            is_hit[span["first_word"] : span["end_word"]] = True
        for end, window, match_length in hits:
            is_hit[end - self._automaton.widths[window] : end] = True
            findings["longest_match"] = max(findings["longest_match"], match_length)
        hit_ranges = (
            np.flatnonzero(np.diff(is_hit, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        windows = {window for _, window, _ in hits}
        item_ids = {
            self._item_ids[item_idx]
            for window in windows
            for item_idx in self._automaton.owners(window)
        }
        findings["n_hit"] = int(is_hit.sum())
        findings["spans"] = [
            dict(zip(_SPAN.names, (first, end, starts[first], ends[end - 1])))
            for first, end in hit_ranges
        ]
        findings["item_ids"] = sorted(item_ids.union(findings["item_ids"]) - {None})

    def _pair_slots(self, hashes: np.ndarray) -> np.ndarray:
        return (
            (mix64(hashes[:-1]) + hashes[1:]) & (len(self._is_known_pair) - 1)
        ).view(np.int64)


def _remove_spans(text: pa.Scalar, spans: list[dict]) -> str:
    """Return the text with the given byte spans removed."""
    encoded = text.as_buffer().to_pybytes()
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(encoded)]
    return b"".join(encoded[start:end] for start, end in zip(starts, ends)).decode()
