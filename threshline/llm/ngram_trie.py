"""An n-gram trie with Elias-Fano encoded levels and quantized probabilities.

Each level stores the children of the previous level, grouped by parent. The pointers to each
parent's first child are already monotonic. Word ids are made monotonic by offsetting each group by
the last value of the previous group. A child lookup is then a single successor search, relative to
its context.

Smoothing is interpolated absolute discounting, where ``share`` is the discounted probability::

    P(word | context) = share(context, word) + backoff(context) * P(word | shorter context)
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from threshline.llm.arrays import lengths_to_offsets, row_sums, run_offsets
from threshline.llm.elias_fano import EliasFano, PackedIntegers

NO_WORD = 0

_CODE_BITS = 12
_CODES_PER_DECADE = 256
_ZERO, _ONE = 2**_CODE_BITS - 1, 0

PROBABILITIES = np.append(10 ** (-np.arange(_ZERO) / _CODES_PER_DECADE), 0)


def quantize_probabilities(probabilities: np.ndarray) -> np.ndarray:
    """Quantize probabilities to indices into ``PROBABILITIES``, within 0.5% relative error."""
    codes = np.rint(-np.log10(probabilities) * _CODES_PER_DECADE)
    return np.clip(codes, _ONE, _ZERO - 1).astype(np.uint16)


class _TrieLevel:
    N_PARTS = 2 * EliasFano.N_PARTS + 2

    def __init__(self, arrays: Sequence[np.ndarray]) -> None:
        self._pointers = EliasFano(*arrays[: EliasFano.N_PARTS])
        self._words = EliasFano(*arrays[EliasFano.N_PARTS : -2])
        self.shares, self.backoffs = (
            PackedIntegers(array, _CODE_BITS) for array in arrays[-2:]
        )

    @staticmethod
    def encode(
        n_children: np.ndarray,
        word_ids: np.ndarray,
        probs: np.ndarray,
        backoffs: np.ndarray,
    ) -> list[np.ndarray]:
        """Encode a level as the constructor's arrays. The word sequence has an extra leading 0."""
        pointers = lengths_to_offsets(n_children)
        deltas = np.diff(word_ids, prepend=0)
        first_children = pointers[:-1][n_children > 0]
        deltas[first_children] = word_ids[first_children]
        sequences = EliasFano.encode(pointers) + EliasFano.encode(
            lengths_to_offsets(deltas)
        )
        codes = [
            PackedIntegers.encode(quantize_probabilities(values), _CODE_BITS)
            for values in (probs, backoffs)
        ]
        return sequences + codes

    def children(self, parents: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the child node of each (parent, word), or -1 if absent. Parents must be sorted."""
        runs = run_offsets(parents)
        contexts = parents[runs[:-1]]
        n_queries = np.diff(runs)
        bases = self._words[self._pointers[contexts]].repeat(n_queries)
        ends = self._pointers[contexts + 1].repeat(n_queries)
        positions, is_equal = self._words.successor(bases + word_ids)
        return np.where(
            is_equal & (positions <= ends) & (word_ids != NO_WORD), positions - 1, -1
        )


class NgramTrie:
    """An n-gram trie backed by arrays that may be memory-mapped."""

    def __init__(self, arrays: Sequence[np.ndarray]) -> None:
        starts = range(0, len(arrays), _TrieLevel.N_PARTS)
        self._levels = [
            _TrieLevel(arrays[start : start + _TrieLevel.N_PARTS]) for start in starts
        ]

    @staticmethod
    def encode(
        windows: Sequence[np.ndarray],
        counts: np.ndarray,
        global_counts: Sequence[np.ndarray],
        discount: float,
        min_count: int,
    ) -> tuple[list[np.ndarray], list[tuple[np.ndarray, np.ndarray]]]:
        """Build a trie from sorted distinct windows of word ids, one array per position.

        N-grams seen fewer than ``min_count`` times are pruned, and their probability mass goes to
        the backoff. If a window's prefix also occurs in other tries, ``global_counts`` holds its
        total count at that depth (otherwise 0), and the node's local codes are only partial.

        Returns the constructor's arrays and, per depth, each node's first window index and the
        total discounted probability of its children that occur only in this trie.
        """
        levels, contexts = [], []
        parent_starts = np.zeros(1, np.int64)
        totals = counts.sum(keepdims=True)
        for depth, column in enumerate(windows):
            runs = run_offsets(*windows[: depth + 1])
            ngram_counts = row_sums(counts, runs)
            keep_mask = (ngram_counts >= min_count) & (column[runs[:-1]] != NO_WORD)
            starts = runs[:-1][keep_mask]
            ngram_counts = ngram_counts[keep_mask]
            global_count = (
                global_counts[depth][starts] if depth < len(global_counts) else 0
            )
            parents = np.searchsorted(parent_starts, starts, "right") - 1
            probs = (ngram_counts - discount) / totals[parents]
            n_children = np.bincount(parents, minlength=len(totals))
            levels.append((n_children, column[starts].astype(np.int64), probs))
            local_mass = np.bincount(parents, probs * (global_count == 0), len(totals))
            contexts.append((parent_starts, local_mass))
            parent_starts = starts
            totals = np.maximum(ngram_counts, global_count)

        # Highest-order n-grams are never contexts, so they have no backoff weights.
        backoffs = [1 - local_mass for _, local_mass in contexts[1:]] + [np.ones(0)]
        encoded = [
            _TrieLevel.encode(*level, backoff)
            for level, backoff in zip(levels, backoffs)
        ]
        return sum(encoded, []), contexts[1:]

    def look_up(self, windows: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return alternating backoff and discounted probability codes for each window:
        ``backoff(w1)``, ``share(w1, w2)``, ``backoff(w1 w2)``, ``share(w1 w2, w3)``, and so on.
        """
        n_windows = len(windows[0])
        active = np.arange(n_windows)
        parents = np.zeros(n_windows, np.int64)
        codes = []
        for level, column in zip(self._levels, windows):
            word_ids = column[active].astype(np.int64)
            word_bits = int(word_ids.max(initial=0)).bit_length()
            unique_keys, inverse = np.unique(
                parents << word_bits | word_ids, return_inverse=True
            )
            nodes = level.children(
                unique_keys >> word_bits, unique_keys & (2**word_bits - 1)
            )[inverse]
            active = active[nodes >= 0]
            parents = nodes[nodes >= 0]
            for level_codes, default in ((level.shares, _ZERO), (level.backoffs, _ONE)):
                codes.append(np.full(n_windows, default, np.uint16))
                if level_codes is not self._levels[-1].backoffs:
                    codes[-1][active] = level_codes[parents]
        return codes[1:-1]
