"""Split batches of text into words and word shingles, represented as 64-bit hashes.

Operators compare words by hash. The collision probability for any two distinct words is 2**-64.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threshline.llm.arrays import lengths_to_offsets, mix64, concat_ranges, row_sums
from threshline.llm.tasks import to_ragged_bytes

LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pN\pM]"


class Words(NamedTuple):
    """Word hashes for a batch of texts, with their byte offsets in the normalized text."""

    hashes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def characters_before(
        self, text_indices: np.ndarray, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets from the start of each text."""
        continuation_offsets = np.flatnonzero((self.data & 0xC0) == 0x80)
        starts = self.text_starts[text_indices]
        n_continuation = np.searchsorted(
            continuation_offsets, byte_offsets
        ) - np.searchsorted(continuation_offsets, starts)
        return byte_offsets - starts - n_continuation


def split_on_whitespace(texts: pa.Array) -> Words:
    """Lowercase A-Z and split on ASCII whitespace. A null text produces no words."""
    data, offsets = to_ragged_bytes(pc.ascii_lower(texts))
    return _runs(data, offsets, (data != 0x20) & ~in_char_range(data, "\t", "\r"))


def extract_alphanumeric_words(texts: pa.Array) -> Words:
    """Extract lowercased alphanumeric words, ignoring punctuation and whitespace."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    data, offsets = to_ragged_bytes(normalized)
    return _runs(
        data,
        offsets,
        in_char_range(data, "a", "z") | in_char_range(data, "0", "9") | (data >= 0x80),
    )


def in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a boolean mask of the bytes within an inclusive character range."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def _runs(data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray) -> Words:
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask > continues_word[:-1])
    ends = np.flatnonzero(word_mask > continues_word[1:]) + 1
    hashes = hash_spans(data, starts, ends - starts)
    return Words(hashes, np.searchsorted(starts, offsets), data, offsets, starts, ends)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight-byte window at each offset as a little-endian uint64, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the full contents of each non-empty span in eight-byte chunks."""
    chunks = sliding_uint64(data)
    hashes = mix64(chunks[starts] & LOW_BYTE_MASKS.take(lengths, mode="clip"))
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_tail_chunks)
    offsets = 8 * concat_ranges(1, n_tail_chunks)
    tail_chunks = chunks[starts[span_idx] + offsets] & LOW_BYTE_MASKS.take(
        lengths[span_idx] - offsets, mode="clip"
    )
    hashes[long_spans] += row_sums(
        mix64(mix64(tail_chunks) + offsets.view(np.uint64)),
        lengths_to_offsets(n_tail_chunks),
    )
    return hashes + lengths.astype(np.uint64) * _GOLDEN_RATIO


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a hash of each n-gram of ``size`` values, indexed by its start position."""
    count = max(len(hashes) - size + 1, 0)
    combined = hashes[:count].copy()
    for shift in range(1, size):
        combined *= _GOLDEN_RATIO
        combined += hashes[shift : shift + count]
    return mix64(combined)


def build_shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, with their row offsets.

    A text with fewer than ``size`` words produces one shingle, or none if it has no words.
    """
    n_words = np.diff(words.bounds)
    padded_offsets = lengths_to_offsets(n_words + size - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = words.hashes
    n_shingles = np.maximum(n_words - size + 1, np.minimum(n_words, 1))
    shingles = hash_ngrams(padded, size)[concat_ranges(padded_offsets[:-1], n_shingles)]

    offsets = lengths_to_offsets(n_shingles)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(row_sums(is_first[:-1], offsets))
