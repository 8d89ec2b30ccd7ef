"""Compare benchmark contamination detection with a brute-force sliding-window reference."""

import random
import re

import pytest
from pyspark.sql import functions as F

from roadloom.llm import decontamination
from roadloom.llm.decontamination import Benchmark, MatchThresholds
from roadloom.llm.suffix_automaton import SuffixAutomaton
from roadloom.sources.storage import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    frame,
    collect_ordered,
    lower,
    generate_text,
    windows,
)


def extract_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def findings(text, items, thresholds):
    words = extract_normalized_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        width = thresholds.window(len(extract_normalized_words(item)))
        item_ngrams = set(windows(extract_normalized_words(item), width))
        for start in (
            start
            for start, ngram in enumerate(windows(words, width))
            if ngram in item_ngrams
        ):
            matched_positions.update(range(start, start + width))
            matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("seed", range(40))
def test_automaton_reports_all_matching_windows_with_longest_match(seed):
    rng = random.Random(seed)
    sequences = [rng.choices(range(3), k=rng.randint(0, 15)) for _ in range(6)]
    widths = [rng.randint(1, 6) for _ in sequences]
    stream = rng.choices(range(4), k=300)
    automaton = SuffixAutomaton(sequences, widths)
    ngrams = {
        ngram
        for sequence in sequences
        for width in range(1, 16)
        for ngram in windows(sequence, width)
    }
    expected = {
        (
            end - 1,
            seq_id,
            max(
                size
                for size in range(1, min(end, 15) + 1)
                if tuple(stream[end - size : end]) in ngrams
            ),
        )
        for seq_id, (sequence, width) in enumerate(zip(sequences, widths))
        for end, ngram in enumerate(windows(stream, width), width)
        if ngram in windows(sequence, width)
    }
    matches = automaton.scan(stream)
    actual = {
        (position, seq_id, length)
        for position, window, length in matches
        for seq_id in automaton.owners(window)
    }
    assert actual == expected


@pytest.mark.parametrize(
    "limits, short_items, automaton_bytes",
    [
        (MatchThresholds(), False, 10**6),
        (MatchThresholds(), True, 10**6),
        (MatchThresholds(12, 0.5), True, 600),
    ],
)
def test_contamination_matches_sliding_window_reference(
    spark, limits, short_items, automaton_bytes
):
    rng = random.Random(1)
    items = [(item_id, " ".join(rng.choices("ab", k=20))) for item_id in range(12)]
    items += [
        (20, generate_text("item", 40)),
        (20, generate_text("same id", 12)),
        (None, generate_text("no id", 15)),
        (21, None),
        (22, "?!"),
    ]
    items += [(100, "ONE"), (9, "two, words"), (101, "Straße ǅ")] if short_items else []
    texts = [
        *EDGE_CASE_TEXTS,
        *(", ".join(rng.choices("aAb", k=60)) for _ in range(100)),
        *(
            f"{generate_text(length, 5)} {' '.join(generate_text('item', 40).split()[:length])}"
            for length in (9, 10, 11, 40)
        ),
        " ".join(generate_text("item", 40).split()[11:19]),
        f"{generate_text('long', 90_000)}\n{generate_text('same id', 12)}_{generate_text('no id', 15)}",
    ]
    result_df = Benchmark(
        frame(spark, "benchmark", items), limits, automaton_bytes
    ).find_in(documents(spark, texts))
    assert collect_ordered(result_df, "n_words", "n_hit", "item_ids") == [
        findings(text, items, limits) for text in texts
    ]


@pytest.mark.parametrize("automaton_bytes", [10**6, 150, 70])
def test_removes_matched_spans_and_drops_unrecoverable_documents(
    spark, automaton_bytes
):
    item = generate_text("item", 20)
    other_words = generate_text("other", 12).split()
    filler = generate_text("filler", 50)
    texts = [
        f"é {filler} «: {item}. {filler} ({item})",
        f"{item} and little else",
        f"{filler} {' '.join(other_words[:6])} {item} {' '.join(other_words[6:])}",
        filler,
        None,
    ]
    items_df = frame(spark, "benchmark", [(0, item), (1, " ".join(other_words))])
    benchmark = Benchmark(items_df, automaton_bytes=automaton_bytes)
    cleaned_df = benchmark.remove_from(documents(spark, texts))
    assert collect_ordered(cleaned_df, "doc_id", "text") == [
        (0, f"é {filler} «: . {filler} ()"),
        (3, filler),
        (4, None),
    ]
    assert collect_ordered(
        benchmark.find_in(documents(spark, texts)), "longest_match"
    ) == [20, 20, 20, 0, 0]


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_multi_pass_scan_does_not_materialize_clean_documents(
    spark, configure, monkeypatch, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    items = [(item_id, generate_text(item_id, 12)) for item_id in range(8)]
    materialized_dfs = []
    contaminated = [" | ".join(text for _, text in items)] * 3
    texts = [*contaminated, None, *(generate_text(f"clean {i}", 30) for i in range(50))]
    docs = documents(spark, texts).withColumns(
        {name: F.lit("mine") for name in ("doc", "digest", "_findings", "a.b")}
    )

    def materialize_spy(df, label):
        materialized_dfs.append(materialize(df, label))
        return materialized_dfs[-1]

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    result_df = Benchmark(
        frame(spark, "benchmark", items), automaton_bytes=300
    ).find_in(docs)
    assert collect_ordered(result_df, "n_words", "n_hit", "item_ids") == [
        findings(text, items, MatchThresholds()) for text in texts
    ]
    assert result_df.columns[: len(docs.columns)] == docs.columns
    assert max(df.count() for df in materialized_dfs) == len(contaminated)


def test_empty_benchmark_has_no_matches(spark):
    result_df = Benchmark(frame(spark, "benchmark", [])).find_in(
        documents(spark, ["some words", None])
    )
    assert collect_ordered(result_df, "n_words", "n_hit", "spans") == [
        (2, 0, []),
        (0, 0, []),
    ]
