"""Load tokenizer files and split text into pre-tokens without changing its tokenization.

Text is split on whitespace only, so a word and its attached punctuation form a single pre-token.
Tokenizers for which this split is not known to be safe are rejected.
"""

import json
import os
from collections.abc import Callable
from pathlib import Path
from typing import Protocol

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roadloom.llm.text import WHITESPACE, Spans, TextBuffer

# Split patterns that drop whitespace and never match across it.
_WORD_PATTERNS = {r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
_CHARACTERWISE_NORMALIZERS = {"NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents"}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}

# The symbol SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"

Encoder = Callable[[list[str]], np.ndarray]


class Vocabulary(Protocol):
    """A serializable tokenizer definition that can be sent to executors."""

    def can_be_cut(self) -> bool:
        """Return whether a text's token count always equals the sum over its `pre_tokens`."""

    def pre_tokens(self, texts: TextBuffer) -> Spans:
        """Split the texts into spans that can be encoded independently."""

    def encoder(self) -> Encoder:
        """Load the tokenizer and return a function that counts the tokens in each pre-token."""


def read_vocabulary(filename: str, directory: str | None = None) -> Vocabulary:
    """Load a SentencePiece `.model` or `tokenizers` JSON file from `directory` (default: `$TOKENIZER_DIR`).

    The file is read on the driver only.
    """
    path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), filename)
    vocabulary = (
        _SentencePieceVocabulary(path.read_bytes())
        if path.suffix == ".model"
        else _JsonVocabulary(path.read_text("utf-8"))
    )
    if not vocabulary.can_be_cut():
        raise ValueError(
            f"the tokens of {filename} may reach across white space, so words cannot be counted alone"
        )
    return vocabulary


class _JsonVocabulary:
    def __init__(self, definition: str):
        config = json.loads(definition)
        self._definition = definition
        self._drops_whitespace = _drops_whitespace(config)
        self._can_be_cut = (
            self._drops_whitespace or _is_byte_level(config)
        ) and _has_plain_tokens(config)

    def can_be_cut(self) -> bool:
        return self._can_be_cut

    def pre_tokens(self, texts: TextBuffer) -> Spans:
        """Return word spans, including leading whitespace if the tokenizer encodes it."""
        words = texts.words()
        if self._drops_whitespace:
            return words
        # Split only after ASCII characters, since a trailing non-ASCII character may be Unicode whitespace.
        return _split_into_spans(
            texts,
            words.ends[np.frombuffer(texts.buffer, np.uint8)[words.ends - 1] < 0x80],
        )

    def encoder(self) -> Encoder:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def count_tokens(words: list[str]) -> np.ndarray:
            encoding = tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            return np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(words)
            )

        return count_tokens


class _SentencePieceVocabulary:
    def __init__(self, model: bytes):
        self._model = model

    def can_be_cut(self) -> bool:
        """Check that the model prepends a space, preserves whitespace, and has only leading spaces in its pieces."""
        processor = SentencePieceProcessor(model_proto=self._model)
        probe = " a  b\t\n\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE} "
        pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
        preserves_whitespace = processor.normalize(probe) == f" {probe}".replace(
            " ", _SPACE_MARKER
        )
        return preserves_whitespace and not any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces
        )

    def pre_tokens(self, texts: TextBuffer) -> Spans:
        """Split on the first space of each run of spaces, dropping it because the model adds it back."""
        space_offsets = np.flatnonzero(texts.among(b" "))
        may_continue_run = texts.among(b" " + _SPACE_MARKER.encode()[-1:])[
            space_offsets - 1
        ]
        is_at_boundary = np.isin(
            space_offsets, np.append(texts.bounds, texts.bounds - 2)
        )
        return _split_into_spans(
            texts, space_offsets[~may_continue_run & ~is_at_boundary], skipped_bytes=1
        )

    def encoder(self) -> Encoder:
        processor = SentencePieceProcessor(model_proto=self._model)
        return lambda words: np.array(
            [len(tokens) for tokens in processor.encode(words, num_threads=1)], np.int64
        )


def _split_into_spans(
    texts: TextBuffer, split_offsets: np.ndarray, skipped_bytes: int = 0
) -> Spans:
    starts = np.sort(np.append(split_offsets + skipped_bytes, texts.bounds[:-1]))
    ends = np.sort(np.append(split_offsets, texts.bounds[1:] - 1))
    return Spans(starts, ends, np.searchsorted(starts, texts.bounds))


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _drops_whitespace(config: dict) -> bool:
    first_step, *other_steps = _get_component_steps(
        config["pre_tokenizer"], "pretokenizers"
    ) or [{"type": None}]
    keeps_matches = (
        first_step["type"] == "Split"
        and first_step["invert"]
        and first_step["behavior"] == "Removed"
    )
    splits_words = first_step["type"] in ("Whitespace", "WhitespaceSplit") or (
        keeps_matches and first_step["pattern"].get("Regex") in _WORD_PATTERNS
    )
    normalizers = _get_component_steps(config["normalizer"], "normalizers")
    return (
        splits_words
        and all(step["type"] == "ByteLevel" for step in other_steps)
        and all(
            step["type"] in _CHARACTERWISE_NORMALIZERS or step == _COLLAPSE_WHITESPACE
            for step in normalizers
        )
    )


def _is_byte_level(config: dict) -> bool:
    step = config["pre_tokenizer"] or {}
    splits_words = (
        step.get("type") == "ByteLevel"
        and step.get("use_regex", True)
        and not step["add_prefix_space"]
    )
    return splits_words and not config["normalizer"]


def _has_plain_tokens(config: dict) -> bool:
    return not config["model"].get("dropout") and not any(
        token["lstrip"]
        or token["rstrip"]
        or set(token["content"].encode()) & set(WHITESPACE)
        for token in config["added_tokens"]
    )
