"""SimHash over sliding word windows, and Hamming distance search.

Fingerprints are indexed in four 16-bit blocks. Two fingerprints that differ in at most r bits
differ in at most r // 4 bits of some block. Each block is indexed under every value within that
distance, so no fingerprint within the radius is missed. Similar texts are likely, but not
guaranteed, to have close fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np

from threshline.llm.arrays import lengths_to_offsets, concat_ranges
from threshline.llm.words import Words

_N_BLOCKS, _BLOCK_BITS = 4, 16
_MAX_WORD_WEIGHT = 4
_PAIR_BATCH_SIZE = 2**15


class SimHashPrefixSums:
    """Prefix sums of weighted votes for each of the 64 SimHash bits, over a range of words.

    Longer words are rarer and get more weight. A vote is stored as ``_MAX_WORD_WEIGHT`` plus or
    minus the weight, so a window's majority threshold depends only on its size. Overflow is safe:
    the difference of two prefix sums is correct as long as one window's sum fits in the dtype.
    """

    def __init__(
        self, words: Words, start: int, end: int, max_window_size: int
    ) -> None:
        self._lane = np.min_scalar_type(2 * _MAX_WORD_WEIGHT * max_window_size)
        n_bytes = words.ends[start:end] - words.starts[start:end]
        weights = np.clip(n_bytes // 2, 1, _MAX_WORD_WEIGHT).astype(self._lane)[:, None]
        bits = np.unpackbits(words.hashes[start:end].view(np.uint8)).reshape(-1, 64)
        votes = np.zeros((len(bits) + 1, 64), self._lane)
        np.multiply(bits, 2 * weights, out=votes[1:])
        votes[1:] += _MAX_WORD_WEIGHT - weights
        self._sums = np.cumsum(votes.view(np.uint64), axis=0)

    def fingerprints(self, window_size: int) -> np.ndarray:
        """Return the SimHash of each window of ``window_size`` words, indexed by start position."""
        votes = (
            (self._sums[window_size:] - self._sums[:-window_size])
            .reshape(-1)
            .view(self._lane)
        )
        return np.packbits(votes > _MAX_WORD_WEIGHT * window_size).view(np.uint64)


class HammingIndex:
    """An index for finding all fingerprints within a Hamming radius of each query."""

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = np.array(
            [
                sum(1 << bit for bit in bits)
                for n_bits in range(radius // _N_BLOCKS + 1)
                for bits in combinations(range(_BLOCK_BITS), n_bits)
            ],
            np.uint16,
        )
        self._step = (
            _PAIR_BATCH_SIZE
            // (len(fingerprints) * len(flip_masks) // 2**_BLOCK_BITS + 1)
            + 1
        )
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=2**_BLOCK_BITS)
            postings = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (counts > 0, lengths_to_offsets(counts).astype(np.int32), postings)
            )

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query indices and the indices of their matches. Pairs may be duplicated."""
        for batch_start in range(0, len(queries), self._step):
            batch = queries[batch_start : batch_start + self._step]
            for block, (is_occupied, offsets, postings) in zip(
                _split_into_blocks(batch), self._tables
            ):
                hits = is_occupied.take(block).nonzero()[0]
                keys = block[hits].astype(np.intp)
                starts = offsets.take(keys)
                counts = offsets[1:].take(keys) - starts
                query_indices = hits.repeat(counts)
                candidate_indices = postings.take(concat_ranges(starts, counts))
                distances = np.bitwise_count(
                    batch.take(query_indices)
                    ^ self._fingerprints.take(candidate_indices)
                )
                if (is_match := distances <= self._radius).any():
                    yield batch_start + query_indices[is_match], candidate_indices[
                        is_match
                    ]


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _N_BLOCKS).T
