"""Compare token counts with the tokenizer's output on unchunked texts."""

import itertools
import json
import os
import random
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roadloom.llm.token_counts import TokenCountCache, count_tokens
from roadloom.llm.vocabularies import read_vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_ordered, generate_text

TEXT_FRAGMENTS = [
    *" \n\t\r'sStT1.<|>é\u00a0\u2003\u0085\u0301Σ😀",
    "  ",
    "'ll",
    "word",
    "<|endoftext|>",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text("long", 100_000),
    *(
        "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=30))
        for seed in range(2000)
    ),
    *(
        "".join(chars)
        for length in range(1, 6)
        for chars in itertools.product(" \u2581aÁ\n", repeat=length)
    ),
    "<s> a</s> <unk> <0x0A>",
]


def tokenizer_path(filename: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], filename)


def encode_without_chunking(filename: str, texts: list[str]) -> list:
    if filename.endswith(".model"):
        return SentencePieceProcessor(model_file=str(tokenizer_path(filename))).encode(
            texts
        )
    return Tokenizer.from_file(str(tokenizer_path(filename))).encode_batch(
        texts, add_special_tokens=False
    )


@pytest.mark.parametrize(
    "file", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
@pytest.mark.parametrize(
    "frequent", [None, TokenCountCache(1)], ids=["sampled table", "empty table"]
)
def test_counts_match_reference_tokenizer(spark, file, frequent):
    texts = [text or "" for text in TEXTS]
    encodings = encode_without_chunking(file, texts)
    counts_df = count_tokens(documents(spark, TEXTS), read_vocabulary(file), frequent)
    expected = [
        (len(text.encode()), len(tokens)) for text, tokens in zip(texts, encodings)
    ]
    assert collect_ordered(counts_df, "n_bytes", "n_tokens") == expected


def test_evicted_entry_returns_cache_miss():
    cache = TokenCountCache(1)
    hashes = np.array([1, 2, 2**63], np.uint64)
    cache.put(hashes, np.array([5, 6, 0]))
    assert cache.get(hashes).tolist() == [5, -1, 0]


def test_rejects_tokenizer_that_can_merge_across_whitespace(tmp_path):
    tokenizer_config = json.loads(tokenizer_path("word_bpe_49k.json").read_text()) | {
        "pre_tokenizer": None
    }
    (tmp_path / "unsplit.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="across white space"):
        read_vocabulary("unsplit.json", str(tmp_path))


def test_rejects_sentencepiece_model_with_whitespace_inside_piece(tmp_path):
    # Deliberately replace one piece with a synthetic piece of the same length.
    model_bytes = tokenizer_path("piece_bpe_32k.model").read_bytes()
    (tmp_path / "phrases.model").write_bytes(
        model_bytes.replace("\u2581without".encode(), "with\u2581out".encode())
    )
    with pytest.raises(ValueError, match="across white space"):
        read_vocabulary("phrases.model", str(tmp_path))
