"""Compressed integer sequences that support vectorized random access without decompression."""

from __future__ import annotations

import numpy as np

# Lookup table from (byte value, rank) to the position of the set bit with that rank.
_SELECT_IN_BYTE = np.argsort(
    ~np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"),
    axis=1,
    kind="stable",
).astype(np.uint8)


class PackedIntegers:
    """A bit-packed array of ``width``-bit integers, with no padding between them."""

    def __init__(self, words: np.ndarray, width: int) -> None:
        self._words = words
        self._next_words = words[1:]
        self._width = width

    @staticmethod
    def encode(values: np.ndarray, width: int) -> np.ndarray:
        """Pack the low ``width`` bits of each value into 64-bit words."""
        as_bytes = values.astype("<i8").view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(as_bytes, axis=1, count=width, bitorder="little")
        data = np.packbits(bits, bitorder="little")
        return np.pad(data, (0, 16 - len(data) % 8)).view("<u8")

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        word_idx = bit_offsets >> 6
        shift = (bit_offsets & 63).view(np.uint64)
        bits = self._words.take(word_idx) >> shift | self._next_words.take(
            word_idx
        ) << (64 - shift)
        return bits.view(np.int64) & (2**self._width - 1)


class EliasFano:
    """Elias-Fano encoding of n sorted values below u, using about 2 + log2(u / n) bits each.

    Low bits are bit-packed. High bits are unary-coded: each possible high-bit value has a bucket,
    written as a 0 followed by a 1 for each element in it.
    """

    N_PARTS = 3

    def __init__(self, header: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        self._width, self._largest = header.tolist()
        self._low = PackedIntegers(low, self._width)
        self._high = high
        popcounts = np.bitwise_count(high)
        self._ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self._zeros_before = 64 * np.arange(len(high)) - self._ones_before

    @staticmethod
    def encode(values: np.ndarray) -> list[np.ndarray]:
        """Encode a non-empty sorted sequence and return the constructor arguments."""
        max_value = int(values[-1])
        width = max((max_value // len(values)).bit_length() - 1, 0)
        bits = np.zeros(((max_value >> width) + len(values)) // 64 * 64 + 128, bool)
        bits[(values >> width) + np.arange(len(values)) + 1] = True
        high = np.packbits(bits, bitorder="little").view("<u8")
        return [
            np.array([width, max_value]),
            PackedIntegers.encode(values, width),
            high,
        ]

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        high = self._select(indices, ones=True) - indices - 1
        return high << self._width | self._low[indices]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each target, and an exact-match mask."""
        targets = np.minimum(targets, self._largest + 1)
        high = targets >> self._width
        low = targets & (2**self._width - 1)
        start, end = (
            self._select(bucket, ones=False) - bucket for bucket in (high, high + 1)
        )
        # Sort the largest buckets first so that each binary search step works on a prefix slice.
        n_steps = np.frexp(end - start)[1].astype(np.int8)
        order = np.argsort(-n_steps, kind="stable")[: np.count_nonzero(n_steps)]
        left = start[order]
        right = end[order] - 1
        low = low[order]
        for step in reversed(range(n_steps.max(initial=0))):
            active = slice(np.count_nonzero(n_steps > step))
            probes = np.minimum(left[active] + (2**step - 1), right[active])
            left[active] = np.where(
                self._low[probes] < low[active], probes + 1, left[active]
            )
        is_equal = np.zeros(len(targets), bool)
        start[order], is_equal[order] = left, self._low[np.minimum(left, right)] == low
        return start, is_equal

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the position in the high bits of the 1 (or 0, if not ``ones``) with each rank."""
        prefix_counts = self._ones_before if ones else self._zeros_before
        word_idx = np.searchsorted(prefix_counts, ranks, "right") - 1
        words = self._high.take(word_idx) if ones else ~self._high.take(word_idx)
        ranks = (ranks - prefix_counts.take(word_idx)).astype(np.uint8)
        bit_offsets = np.zeros(len(word_idx), np.uint8)
        for half_width in (32, 16, 8):
            low_popcounts = np.bitwise_count(words & (2**half_width - 1))
            in_upper_half = ranks >= low_popcounts
            ranks -= low_popcounts * in_upper_half
            bit_offsets += np.uint8(half_width) * in_upper_half
            words >>= np.uint8(half_width) * in_upper_half
        return 64 * word_idx + (
            bit_offsets + _SELECT_IN_BYTE.take((words.view(np.int64) & 255) * 8 + ranks)
        )
