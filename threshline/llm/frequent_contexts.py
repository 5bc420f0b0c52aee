"""The top levels of an n-gram trie: frequent contexts whose successors span multiple shards.

No single shard has the full count or backoff weight of such a context, so every task receives this
size-bounded lookup table.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from threshline.llm.arrays import find_sorted, mix64, take_or_default
from threshline.llm.ngram_trie import quantize_probabilities

WORD_BITS = 40


class ContextLevel(NamedTuple):
    """The contexts of one length, as parallel lists sorted by key.

    A key packs the parent context's index in the previous level with the id of the last word.
    """

    keys: list[int]
    counts: list[int]
    share_codes: list[int]
    backoff_codes: list[int]


class FrequentContexts:
    """Context levels from unigrams up. Every prefix of a frequent context is also frequent."""

    def __init__(self, levels: Sequence[Sequence[list]]) -> None:
        self._levels = [ContextLevel(*map(np.array, level)) for level in levels]
        word_ids = self._levels[0].keys if levels else np.zeros(0, np.int64)
        self._word_places = np.full(word_ids.max(initial=0) + 2, -1, np.int32)
        self._word_places[word_ids] = np.arange(len(word_ids))

    def locate(self, windows: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return the index of each window's prefix per level, or -1 if it is not frequent."""
        indices = [self._word_places.take(windows[0].astype(np.intp), mode="clip")]
        for level, word_ids in zip(self._levels[1:], windows[1:]):
            indices.append(find_sorted(level.keys, _pack_keys(indices[-1], word_ids)))
        return indices[: len(self._levels)]

    def longer_candidates(self, windows: Sequence[np.ndarray]) -> np.ndarray:
        """Return the keys of window prefixes that could be frequent at the next level."""
        parents = self.locate(windows)[-1]
        word_ids = windows[len(self._levels)]
        return _pack_keys(parents, word_ids)[
            (parents >= 0) & (self.locate([word_ids])[0] >= 0)
        ]

    def shard_hashes(self, windows: Sequence[np.ndarray]) -> np.ndarray:
        """Hash the shortest infrequent prefix of each window."""
        hashes = mix64(windows[0].astype(np.uint64))
        for indices, word_ids in zip(self.locate(windows), windows[1:]):
            hashes = mix64(hashes + word_ids * (indices >= 0))
        return hashes

    def whole_counts(self, windows: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return the global count of each window's prefix per level, or 0 if it is not frequent."""
        level_indices = zip(self._levels, self.locate(windows))
        return [
            take_or_default(level.counts, indices, 0)
            for level, indices in level_indices
        ]

    def corrected(
        self, codes: list[np.ndarray], windows: Sequence[np.ndarray]
    ) -> list[np.ndarray]:
        """Update a shard's codes in place with those of frequent contexts, and return them."""
        for depth, (level, indices) in enumerate(
            zip(self._levels, self.locate(windows))
        ):
            rows = np.flatnonzero(indices >= 0)
            codes[2 * depth][rows] = level.backoff_codes[indices[rows]]
            if depth:
                codes[2 * depth - 1][rows] = level.share_codes[indices[rows]]
        return codes


def _pack_keys(parents: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    return parents.astype(np.int64) << WORD_BITS | word_ids.astype(np.int64)


def with_probabilities(
    levels: Sequence[ContextLevel], assigned_mass: list[np.ndarray], discount: float
) -> list[ContextLevel]:
    """Add quantized probabilities and backoffs, given the mass shards assigned to successors."""
    probs = [np.ones(len(level.keys)) for level in levels]
    backoffs = [1 - mass for mass in assigned_mass]
    for depth in range(1, len(levels)):
        parents = np.array(levels[depth].keys) >> WORD_BITS
        parent_counts = np.array(levels[depth - 1].counts)[parents]
        probs[depth] = (np.array(levels[depth].counts) - discount) / parent_counts
        np.subtract.at(backoffs[depth - 1], parents, probs[depth])
    return [
        ContextLevel(
            level.keys,
            level.counts,
            quantize_probabilities(prob).tolist(),
            quantize_probabilities(backoff).tolist(),
        )
        for level, prob, backoff in zip(levels, probs, backoffs)
    ]
