"""Compare full and incremental line deduplication with a reference that counts lines as strings."""

import random

import pytest

from roadloom.llm.line_dedup import clean_batch, remove_frequent_lines
from roadloom.llm.line_index import LineIndex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    frame,
    collect_ordered,
    without_frequent_lines,
)


def generate_pages(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    templates = [
        "line {}",
        "LINE {}\r",
        " \tLine {} ",
        "line  {}",
        "É {}",
        "é {}",
        "\u00a0line {}",
        " ",
    ]
    return [
        "\n".join(rng.choice(templates).format(rng.randrange(40)) for _ in range(8))
        for _ in range(count)
    ]


def test_removes_frequent_lines_from_all_documents(spark):
    long_text = "\n".join(f"line {i % 30_000}" for i in range(60_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_pages(0, 140),
        long_text,
        "often\n" * 50,
        *["nine"] * 9,
        *["ten"] * 10,
        *["hot\nx"] * 600,
    ]
    cleaned_df = remove_frequent_lines(documents(spark, texts))
    rows = collect_ordered(cleaned_df, "text", "n_lines", "n_dropped")
    assert [text for text, _, _ in rows] == without_frequent_lines(texts, 10)
    assert [n_lines for _, n_lines, _ in rows] == [
        (text or "").count("\n") + 1 for text in texts
    ]
    assert all(
        n_lines - n_dropped == text.count("\n") + 1
        for text, n_lines, n_dropped in rows
        if text
    )
    assert rows[-1] == ("", 2, 2) and rows[0] == (None, 1, 0)


def test_duplicate_rows_and_null_ids_count_as_documents(spark):
    docs = frame(spark, "documents", [(1, "a\nb"), (1, "a\nb"), (None, "c\na")])
    assert collect_ordered(
        remove_frequent_lines(docs, 3, batches=1), "text", "n_dropped"
    ) == [("c", 1), ("b", 1), ("b", 1)]


def test_index_updates_incrementally_compacts_and_ignores_replays(spark, tmp_path):
    (tmp_path / "run-0-1-4-3-interrupted").mkdir()
    seen_texts, run_ranges = [], []
    for batch_id in range(4):
        texts, index = generate_pages(batch_id, 12), LineIndex(
            spark, str(tmp_path), min_documents=3, fanout=2
        )
        seen_texts += texts
        for _ in range(2 if batch_id == 2 else 1):
            cleaned_df = clean_batch(documents(spark, texts), index, batch_id)
            assert (
                collect_ordered(cleaned_df, "text")
                == without_frequent_lines(seen_texts, 3)[-12:]
            )
        run_ranges.append([(run.first, run.end) for run in index.runs()])
    assert run_ranges == [[(0, 1)], [(0, 2)], [(0, 2), (2, 3)], [(0, 4)]]

    with pytest.raises(ValueError, match="batch 4 must come before"):
        clean_batch(documents(spark, ["early"]), index, 5)
    with pytest.raises(ValueError, match="another threshold"):
        LineIndex(spark, str(tmp_path), min_documents=4)
