"""Small synthetic corpora and pure Python reference implementations of the operators."""

import itertools
import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
}

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

EDGE_CASE_TEXTS = [
    None,
    "",
    ASCII_WHITESPACE,
    "\n\n",
    "one",
    "ONE",
    "Two words",
    "no\u00a0break\u2003spaces\u0085here\x1c\x1fthen \u00a0 more\u00a0  and\u3000",
    "İstanbul ΣΟΦΟΣ Straße ǅ \u212a",
    "cafe\u0301 café \u0301alone <\u0338",
    "😀 emoji😀😀 日本語のテキスト مرحبا",
    "nul\x00inside nul\x00 \x00 \x00\x00",
    "it's we'LL 'd''ve 1234,5 !'s",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> <|endof text|>",
    "  padded  \r\n\r\nwindows lines\r\n  ",
    "x" * 33 + " " + "x" * 32 + "y " + "x" * 8 + " " + "x" * 9 + " " + "long" * 3000,
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba ko ri ten mu sha le ö qui dor fa né".split()
_VOCABULARY = [
    "".join(syllables)
    for size in (1, 2, 3)
    for syllables in itertools.product(_SYLLABLES, repeat=size)
]


def generate_text(seed: object, num_words: int) -> str:
    return " ".join(random.Random(str(seed)).choices(_VOCABULARY, k=num_words))


def edited(
    text: str, seed: object, num_edits: int, replacements: Sequence[str] = _VOCABULARY
) -> str:
    rng = random.Random(str(seed))
    tokens = text.split(" ")
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = rng.choice(replacements)
    return " ".join(tokens)


def arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def frame(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return frame(spark, "documents", enumerate(texts)).select("doc_id", "text")


def write_corpus(data_dir: Path, **tables: Iterable[tuple]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_ordered(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as tuples (scalars for a single column), ordered by the first column of `df`."""
    rows = df.orderBy(df.columns[0]).select(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(tokens: Sequence[str], window_size: int) -> list[tuple]:
    return [
        tuple(tokens[start : start + window_size])
        for start in range(len(tokens) - window_size + 1)
    ]


def shingles(text: str | None) -> set[tuple]:
    tokens = words(lower(text))
    return set(windows(tokens, min(5, len(tokens)))) if tokens else set()


def components(texts: Sequence[str | None], min_jaccard_percent: int) -> list[int]:
    shingle_sets, labels = [shingles(text) for text in texts], list(range(len(texts)))
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if (
            left
            and labels[i] != labels[j]
            and 100 * len(left & right) >= min_jaccard_percent * len(left | right)
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def without_frequent_lines(
    texts: Sequence[str | None], min_documents: int
) -> list[str | None]:
    lines_by_doc = [
        [
            (line, lower(line).strip(ASCII_WHITESPACE))
            for line in (text or "").split("\n")
        ]
        for text in texts
    ]
    doc_frequencies = Counter(
        key for lines in lines_by_doc for key in {key for _, key in lines if key}
    )
    filtered_texts = [
        "\n".join(line for line, key in lines if doc_frequencies[key] < min_documents)
        for lines in lines_by_doc
    ]
    return [
        text and filtered_text for text, filtered_text in zip(texts, filtered_texts)
    ]
