"""Encode texts to token ids, tokenizing each distinct word only once.

Most tokenizers split on whitespace and punctuation before the vocabulary lookup, so a text's token
ids are the concatenation of its words' ids. Each worker caches the ids per word, which is several
times faster than encoding every text. Other tokenizers fall back to encoding whole texts.
"""

from __future__ import annotations

import os
from itertools import chain, product
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from threshline.config import MIB
from threshline.llm.arrays import lengths_to_offsets, find_sorted, take_or_default
from threshline.llm.tasks import to_binary_column, to_ragged_bytes
from threshline.llm.words import hash_spans, in_char_range

SLICE_BYTES = 4 * MIB

_REMEMBERED_BYTES = 96 * MIB
_ENCODE_BATCH_SIZE = 2_000
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
# ASCII whitespace and control characters, plus the UTF-8 lead bytes of all other whitespace.
_WHITESPACE_LEAD_BYTE_MASK = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """The content of a ``tokenizer.json`` file in ``folder``, by default ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before the space or newline preceding a word, and between a-z and a comma or period.

    Returns the pieces, which concatenate to the original texts, and each text's offsets into them.
    """
    data, offsets = to_ragged_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    whitespace_indices = np.flatnonzero(
        (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
    )
    is_boundary[whitespace_indices] = ~_WHITESPACE_LEAD_BYTE_MASK.take(
        data.take(whitespace_indices + 1)
    )
    is_punctuation = (data[1:] == ord(",")) | (data[1:] == ord("."))
    is_boundary[1:-1] |= is_punctuation & in_char_range(data[:-1], "a", "z")
    is_boundary[offsets] = True
    splits = np.flatnonzero(is_boundary)
    return to_binary_column(data, splits).view(pa.large_string()), np.searchsorted(
        splits, offsets
    )


def supports_pretokenization(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer itself splits wherever :func:`pretokenize` does."""
    if tokenizer.pre_tokenizer is None or getattr(tokenizer.model, "dropout", None):
        return False
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    contents = pa.array([token.content for token in added_tokens], pa.string())
    if len(pretokenize(contents)[0]) > len(added_tokens) or any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or set(token.content) & set(" \n,.")
        for token in added_tokens
    ):
        return False

    def split(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    probe = "".join(chain.from_iterable(product("sÉ1.' \n\u0301", repeat=4)))
    words = pretokenize(pa.array([probe]))[0].to_pylist()
    return split(probe) == [piece for word in words for piece in split(word)]


class TextEncoder:
    """Encodes texts without special tokens, truncation or padding. Loads the tokenizer lazily."""

    def __init__(
        self, tokenizer_json: str, remembered_bytes: int = _REMEMBERED_BYTES
    ) -> None:
        self._json = tokenizer_json
        self._remembered_bytes = remembered_bytes
        self._tokenizer: Tokenizer | None = None
        self._by_word = False
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. A null text has no tokens."""
        id_lists, indices, offsets = self._look_up(texts)
        piece_ids = id_lists.take(indices)
        return piece_ids.values.to_numpy(), piece_ids.offsets.to_numpy()[offsets]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        id_lists, indices, offsets = self._look_up(texts)
        return np.diff(
            lengths_to_offsets(id_lists.value_lengths().take(indices).to_numpy())[
                offsets
            ]
        )

    def _look_up(self, texts: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
        """Return token id lists, each piece's index into them, and per-text piece offsets."""
        if self._tokenizer is None:
            self._load()
        if not self._by_word:
            row_offsets = np.arange(len(texts) + 1)
            return (
                self._tokenize(texts.fill_null("")),
                pa.array(row_offsets[:-1]),
                row_offsets,
            )
        words, offsets = pretokenize(texts)
        encoded = words.dictionary_encode()
        return self._recall(encoded.dictionary), encoded.indices, offsets

    def _load(self) -> None:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(self._json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = supports_pretokenization(self._tokenizer)

    def _forget(self) -> None:
        self._hashes, self._rows = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, tokenizing and storing any cache misses."""
        if (
            self._ids.nbytes + self._hashes.nbytes + self._rows.nbytes
            > self._remembered_bytes
        ):
            self._forget()
        data, offsets = to_ragged_bytes(words)
        hashes = hash_spans(data, offsets[:-1], np.diff(offsets))
        order = np.argsort(hashes)
        rows = np.empty(len(words), np.int32)
        rows[order] = take_or_default(
            self._rows, find_sorted(self._hashes, hashes[order]), -1
        )

        misses = order[rows[order] < 0]
        rows[misses] = len(self._ids) + np.arange(len(misses))
        ids = pa.concat_arrays([self._ids, self._tokenize(words.take(misses))])
        insert_positions = np.searchsorted(self._hashes, hashes[misses])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[misses])
        self._rows, self._ids = (
            np.insert(self._rows, insert_positions, rows[misses]),
            ids,
        )
        return ids.take(rows)

    def _tokenize(self, strings: pa.Array) -> pa.Array:
        chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for start in range(0, len(strings), _ENCODE_BATCH_SIZE):
            batch = strings[start : start + _ENCODE_BATCH_SIZE].to_numpy(
                zero_copy_only=False
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch.tolist(), add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(chunks)
