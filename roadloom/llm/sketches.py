"""Task-local steps of near-duplicate detection: shingling, and clustering within a bounded block of shingle sets."""

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from roadloom.llm.text import RollingHash, TextBuffer, counts_to_offsets, mix64

_PADDING = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: two texts match if their word shingles have a Jaccard similarity of at least `percent`.

    A bottom-k MinHash sketch holds a set's `sketch_size` smallest hashes. Sketches only select candidate pairs
    for exact verification; a pair exactly at the threshold is missed with probability at most `miss_rate`.
    """

    percent: int = 80
    shingle_words: int = 5
    sketch_size: int = 64
    miss_rate: float = 1e-9

    def __post_init__(self):
        if not (
            0 < self.percent <= 100
            and self.shingle_words > 0
            and self.least_shared() > 0
        ):
            raise ValueError(
                f"{self} cannot be met: low thresholds need larger sketches"
            )

    def least_shared(self) -> int:
        """Return the minimum overlap of a matching pair within a full union sketch, allowing for `miss_rate`."""
        size = self.sketch_size
        threshold = self.percent / 100
        binomial_pmf = (
            math.comb(size, k) * threshold**k * (1 - threshold) ** (size - k)
            for k in range(size)
        )
        return sum(cdf <= self.miss_rate for cdf in itertools.accumulate(binomial_pmf))


def shingle_sets(column: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct shingle hashes. A non-empty text shorter than a shingle counts as one."""
    texts = TextBuffer(column, lower=True)
    words = texts.words()
    starts = np.arange(len(words.starts))
    ends = np.minimum(
        starts + shingle_words, np.repeat(words.firsts[1:], words.counts())
    )
    hashes = mix64(RollingHash(texts.hashes(words)).of(starts, ends)).view(np.int64)
    for offset, count in zip(words.firsts.tolist(), words.counts().tolist()):
        sorted_hashes = np.sort(
            hashes[offset : offset + max(count - shingle_words + 1, min(count, 1))]
        )
        yield sorted_hashes[_differs_from_previous(sorted_hashes, 1)]


class SketchBlock:
    """A block of non-empty shingle sets, with their sketches and an inverted index of the sketch values."""

    def __init__(
        self, sets: Sequence[np.ndarray], config: SimilarityConfig, min_overlap: int
    ):
        self._similarity = config
        self._least_shared = min_overlap
        self._sizes = np.array([len(shingles) for shingles in sets])
        self._offsets = counts_to_offsets(self._sizes)
        self._shingles = np.concatenate(sets)
        self._order = np.argsort(self._shingles)
        self._codes = np.empty_like(self._order)
        self._codes[self._order] = (
            np.cumsum(_differs_from_previous(self._shingles[self._order], 1)) - 1
        )

        self._sketches = np.full((len(sets), config.sketch_size), _PADDING)
        for sketch, shingles in zip(self._sketches, sets):
            sketch[: len(shingles)] = shingles[: config.sketch_size]
        sort_order = np.argsort(self._sketches, axis=None)
        self._listed_values = self._sketches.ravel()[sort_order]
        self._listed_sets = sort_order // config.sketch_size

    def merge_linked(self, labels: Sequence[int]) -> list[int]:
        """Assign one label to each connected component of matching sets. The first set keeps its label.

        Sets that already share a label are never compared, so a block of near duplicates takes one pass.
        """
        labels = np.array(labels)
        percent = self._similarity.percent
        for index, size in enumerate(self._sizes[:-1]):
            is_candidate = (labels != labels[index]) & (
                100 * np.minimum(self._sizes, size)
                >= percent * np.maximum(self._sizes, size)
            )
            candidates = np.flatnonzero(is_candidate[index:]) + index
            for predicate in (
                self._sketches_overlap,
                self._estimate_suffices,
                self._is_linked,
            ):
                if candidates.size:
                    candidates = candidates[predicate(index, candidates)]
            if candidates.size:
                labels[np.isin(labels, labels[candidates])] = labels[index]
        return labels.tolist()

    def witnesses(self) -> list[np.ndarray]:
        """Return each set's shingles, keeping a shingle in at most two sets: enough to tell if it is unique to one."""
        keep_mask = np.empty(len(self._shingles), bool)
        keep_mask[self._order] = _differs_from_previous(self._shingles[self._order], 2)
        return [
            self._shingles[start:end][keep_mask[start:end]]
            for start, end in itertools.pairwise(self._offsets)
        ]

    def _sketches_overlap(self, index: int, candidates: np.ndarray) -> np.ndarray:
        sketch = self._sketches[index, : self._sizes[index]]
        starts, ends = (
            np.searchsorted(self._listed_values, sketch, side)
            for side in ("left", "right")
        )
        overlaps = np.bincount(
            self._listed_sets[_concat_ranges(starts, ends - starts)],
            minlength=len(self._sizes),
        )
        return overlaps[
            candidates
        ] * self._similarity.sketch_size >= self._least_shared * len(sketch)

    def _estimate_suffices(self, index: int, candidates: np.ndarray) -> np.ndarray:
        """Check each candidate's Jaccard estimate, using the two sketches' smallest values as a sample of the union."""
        size = self._similarity.sketch_size
        candidate_sketches = self._sketches[candidates]
        merged = np.sort(
            np.hstack(
                [
                    candidate_sketches,
                    np.broadcast_to(self._sketches[index], candidate_sketches.shape),
                ]
            )
        )
        is_valid = merged[:, 1:] != _PADDING
        is_duplicate = merged[:, 1:] == merged[:, :-1]
        ranks = 1 + np.cumsum(is_valid & ~is_duplicate, axis=1)
        overlaps = (is_valid & is_duplicate & (ranks <= size)).sum(axis=1)
        return overlaps * size >= self._least_shared * np.minimum(ranks[:, -1], size)

    def _is_linked(self, index: int, candidates: np.ndarray) -> np.ndarray:
        is_member = np.zeros(len(self._codes), bool)
        is_member[self._codes[self._offsets[index] : self._offsets[index + 1]]] = True
        sizes = self._sizes[candidates]
        is_shared = is_member[
            self._codes[_concat_ranges(self._offsets[candidates], sizes)]
        ]
        overlaps = np.add.reduceat(
            is_shared, counts_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return 100 * overlaps >= self._similarity.percent * (
            self._sizes[index] + sizes - overlaps
        )


def _differs_from_previous(sorted_values: np.ndarray, lag: int) -> np.ndarray:
    differs = np.ones(len(sorted_values), bool)
    differs[lag:] = sorted_values[lag:] != sorted_values[:-lag]
    return differs


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)
