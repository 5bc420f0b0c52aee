"""Word splitting and counting on the UTF-8 buffers of Arrow string arrays."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Unicode White_Space plus U+001C-001F: the 29 characters that Python's str.split() splits on.
UNICODE_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_UTF8_WHITESPACE_CODES = [
    int.from_bytes(character.encode(), "big") for character in UNICODE_WHITESPACE
]
_LOWEST_LEAD_BYTE = 0xC2

# Limit the slice size, since text processing uses over ten times the input size in off-heap memory.
_SLICE_BYTES = 8 * 2**20

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)


def slice_batches(
    batches: Iterable[Batch], target_bytes: int = _SLICE_BYTES
) -> Iterator[Batch]:
    """Slice batches on row boundaries into chunks of about ``target_bytes``, preserving order."""
    for batch in batches:
        n_rows = max(len(batch) * target_bytes // max(batch.nbytes, 1), 1)
        for start in range(0, len(batch), n_rows):
            yield batch.slice(start, n_rows)


def _whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to whitespace characters."""
    mask = ((data >= 0x09) & (data <= 0x0D)) | ((data >= 0x1C) & (data <= 0x20))
    lead_idx = np.flatnonzero(data >= _LOWEST_LEAD_BYTE)
    sequences = data[lead_idx].astype(np.int32)
    for width in (2, 3):
        sequences = sequences << 8 | data.take(lead_idx + width - 1, mode="clip")
        mask[
            lead_idx[np.isin(sequences, _UTF8_WHITESPACE_CODES), None]
            + np.arange(width)
        ] = True
    return mask


def split_words(texts: pa.Array) -> pa.LargeListArray:
    """Split each text into words. Null input returns an empty list.

    Each word keeps its trailing whitespace, so the words are zero-copy views of the text buffer.
    """
    trimmed = pc.utf8_ltrim_whitespace(texts.cast(pa.large_string()))
    _, offsets_buffer, data_buffer = trimmed.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
    is_whitespace = _whitespace_mask(np.frombuffer(data_buffer, np.uint8, offsets[-1]))

    is_start = np.zeros(len(is_whitespace) + 1, bool)
    np.greater(is_whitespace[:-1], is_whitespace[1:], out=is_start[1:-1])
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    words = pa.LargeStringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), data_buffer
    )
    return pa.LargeListArray.from_arrays(np.searchsorted(starts, offsets), words)


def count_words(texts: pa.Array) -> pa.Array:
    """Count the words in each text. Null input returns null."""
    return pc.if_else(
        texts.is_valid(), split_words(texts).value_lengths().cast(pa.int32()), None
    )


def count_words_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Apply :func:`count_words` to a task's batches, slicing them to limit memory use."""
    return map(count_words, slice_batches(batches))


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
