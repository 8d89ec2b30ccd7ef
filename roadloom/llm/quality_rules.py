"""Rule-based quality filtering using within-document repetition metrics.

Line hashes and rolling hashes of word n-grams of several lengths identify the characters that duplicate
earlier content in the same document. Each task processes its documents independently, with no shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadloom.functions.common import evaluate_once
from roadloom.llm.frames import unique_column_name, text_or_empty, flatten_struct
from roadloom.llm.tasks import make_text_udf
from roadloom.llm.text import RollingHash, Spans, TextBuffer, counts_to_offsets, mix64

SYMBOLS = b"#*$%&|<>"

_COUNT_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "dup_line_chars",
)
_BASE_RULES = ("too_short", "repeated_words")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must satisfy to pass the quality filter.

    The base rules are `min_words` and `repeat_word_percent`, which caps the percentage of words covered by
    `repeat_window`-grams that occur more than once. `ngram_percents` (keyed by n-gram length) and `line_percent`
    cap the characters in second and later occurrences, as a percentage of all word characters.
    """

    min_words: int = 10
    repeat_window: int = 5
    repeat_word_percent: int = 20
    ngram_percents: Mapping[int, int] = field(
        default_factory=lambda: {3: 40, 5: 15, 7: 13, 10: 10}
    )
    line_percent: int = 20
    symbols_per_100_words: int = 25


def assess_quality(
    docs: DataFrame, limits: QualityThresholds = QualityThresholds(), text: str = "text"
) -> DataFrame:
    """Add full-text quality metrics, `failed_rules`, `base_failed` (whether a base rule failed) and a `kept` flag.

    Words are split on ASCII whitespace and compared without normalization. The metrics are `n_words`,
    `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier line), `n_repeat_words`,
    and the duplicate character counts `dup_line_chars` and `dup_Ngram_chars`. All metrics are 0 for null or
    empty text, so it fails the `too_short` rule.
    """
    temp_column = unique_column_name(docs, "quality")
    metrics = F.col(temp_column)
    failed_rules = _failed_rules(metrics, limits)
    assessment = (
        metrics.withField(
            "base_failed", F.arrays_overlap(failed_rules, F.lit(list(_BASE_RULES)))
        )
        .withField("kept", F.size(failed_rules) == 0)
        .withField("failed_rules", failed_rules)
    )
    return flatten_struct(
        docs.withColumn(temp_column, _compute_metrics(text, limits)).withColumn(
            temp_column, assessment
        ),
        temp_column,
    )


def drop_low_quality(
    docs: DataFrame, limits: QualityThresholds = QualityThresholds(), text: str = "text"
) -> DataFrame:
    """Return the rows that pass every `assess_quality` rule, unchanged."""
    temp_column = unique_column_name(docs, "quality")
    with_metrics = docs.withColumn(temp_column, _compute_metrics(text, limits))
    return with_metrics.filter(
        F.size(_failed_rules(F.col(temp_column), limits)) == 0
    ).drop(temp_column)


def _failed_rules(metrics: Column, limits: QualityThresholds) -> Column:
    num_words = metrics["n_words"]
    word_chars = metrics["word_chars"]
    rules = {
        "too_short": num_words < limits.min_words,
        "repeated_words": 100 * metrics["n_repeat_words"]
        > limits.repeat_word_percent * num_words,
        "symbols": 100 * metrics["n_symbols"]
        > limits.symbols_per_100_words * num_words,
        "repeated_lines": 100 * metrics["dup_line_chars"]
        > limits.line_percent * word_chars,
    }
    for length, max_percent in limits.ngram_percents.items():
        rules[f"repeated_{length}grams"] = (
            100 * metrics[_ngram_metric_name(length)] > max_percent * word_chars
        )
    return F.array_compact(
        F.array(*(F.when(is_violated, rule) for rule, is_violated in rules.items()))
    )


def _ngram_metric_name(length: int) -> str:
    return f"dup_{length}gram_chars"


def _compute_metrics(text: str, limits: QualityThresholds) -> Column:
    ngram_lengths = sorted({*limits.ngram_percents, limits.repeat_window})
    repeat_window = limits.repeat_window

    def measure_repetition(column: pa.Array) -> dict:
        texts = TextBuffer(column)
        words = texts.words()
        word_lengths = texts.characters(words)
        counts = {
            "n_words": words.counts(),
            "word_chars": words.totals(word_lengths),
            "n_symbols": texts.count(SYMBOLS),
        }
        ngram_metrics = _ngram_repetition_metrics(
            texts, words, word_lengths, ngram_lengths, repeat_window
        )
        return (
            counts
            | ngram_metrics
            | _line_repetition_metrics(texts, words, word_lengths)
        )

    return_type = pa.struct(
        {
            name: pa.int64()
            for name in (*_COUNT_METRICS, *map(_ngram_metric_name, ngram_lengths))
        }
    )
    return evaluate_once(
        make_text_udf(measure_repetition, return_type)(text_or_empty(text))
    )


def _line_repetition_metrics(
    texts: TextBuffer, words: Spans, word_lengths: np.ndarray
) -> dict:
    lines = texts.words(b"\n")
    offsets = counts_to_offsets(word_lengths)
    line_chars = (
        offsets[np.searchsorted(words.starts, lines.ends)]
        - offsets[np.searchsorted(words.starts, lines.starts)]
    )
    _, seen_before = _flag_duplicates(texts.hashes(lines), lines.owners())
    return {
        "n_dup_lines": lines.totals(seen_before & (line_chars > 0)),
        "dup_line_chars": lines.totals(line_chars * seen_before),
    }


def _ngram_repetition_metrics(
    texts: TextBuffer,
    words: Spans,
    word_lengths: np.ndarray,
    ngram_lengths: Sequence[int],
    repeat_window: int,
) -> dict:
    rolling_hash = RollingHash(texts.hashes(words))
    doc_indices = words.owners()
    metrics = {}
    starts = np.arange(len(doc_indices))
    for length in ngram_lengths:
        starts = starts[starts + length <= words.firsts[doc_indices[starts] + 1]]
        is_repeated, seen_before = _flag_duplicates(
            rolling_hash.of(starts, starts + length), doc_indices[starts]
        )
        metrics[_ngram_metric_name(length)] = words.totals(
            word_lengths * _coverage_mask(starts[seen_before], length, len(doc_indices))
        )
        # A longer n-gram can only repeat if its prefix does.
        starts = starts[is_repeated]
        if length == repeat_window:
            metrics["n_repeat_words"] = words.totals(
                _coverage_mask(starts, length, len(doc_indices))
            )
    return metrics


def _flag_duplicates(
    hashes: np.ndarray, doc_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: hashes that occur more than once in their document, and occurrences after the first."""
    keys = hashes + mix64(doc_indices.astype(np.uint64))
    order = np.argsort(keys)
    adjacent_matches = np.flatnonzero(np.diff(keys[order]) == 0)
    is_repeated = np.zeros(len(keys), bool)
    is_repeated[order[adjacent_matches]] = is_repeated[order[adjacent_matches + 1]] = (
        True
    )
    repeated_indices = np.flatnonzero(is_repeated)
    seen_before = is_repeated.copy()
    seen_before[
        repeated_indices[np.unique(keys[repeated_indices], return_index=True)[1]]
    ] = False
    return is_repeated, seen_before


def _coverage_mask(starts: np.ndarray, length: int, num_words: int) -> np.ndarray:
    is_covered = np.zeros(num_words, bool)
    for offset in range(length):
        is_covered[starts + offset] = True
    return is_covered
