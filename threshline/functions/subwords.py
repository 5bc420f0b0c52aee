"""Subword tokenization for Arrow batches of texts."""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from tokenizers import Tokenizer, models

from threshline.functions.words import count_words, slice_batches, split_words

UNKNOWN_ID = 0

# Words never contain whitespace, so these sentinels cannot collide or merge with real subwords.
_UNKNOWN_PIECE = "\t"
_WORD_END = " "

# Tokenizer overhead is mostly per string, so this many words are joined into each input.
_WORDS_PER_RUN = 32

# The encoder's word cache is cleared once it exceeds this size (about half a million words).
_REMEMBERED_BYTES = 8 * 2**20

# Limit the input per call, since tokenizer output is about fifty times the size of the text.
_ENCODED_AT_ONCE_BYTES = 2**18

# Schema of the encoder output for each text.
_ENCODED = pa.struct(
    {"n_words": pa.int64(), "n_pieces": pa.int64(), "input_ids": pa.list_(pa.int64())}
)


def _offsets(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


class _DictionaryEncodedBatch(NamedTuple):
    """Texts stored as indices into the batch's distinct words, with each word's subword pieces."""

    word_bounds: np.ndarray
    piece_bounds: np.ndarray
    words: np.ndarray
    pieces: pa.ListArray

    def list_per_text(self, piece_values: np.ndarray) -> pa.ListArray:
        """Expand values aligned with the dictionary's pieces into one list per text."""
        by_word = pa.ListArray.from_arrays(self.pieces.offsets, piece_values)
        return pa.ListArray.from_arrays(
            self.piece_bounds, by_word.take(self.words).flatten()
        )


class BatchEncoder:
    """Applies BPE merges in rank order within each whitespace-separated word."""

    def __init__(
        self, merges: Sequence[tuple[str, str]], vocabulary: Mapping[str, int]
    ) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Drop pairs with whitespace, which never match, and deduplicate keeping the best rank.
        merges = [pair for pair in merges if not any(map(str.isspace, "".join(pair)))]
        merges = list(dict.fromkeys(merges))
        # Assign internal piece ids, since merges also apply to out-of-vocabulary pieces.
        bpe_pieces = (
            piece for left, right in merges for piece in (left, right, left + right)
        )
        self._pieces = list(
            dict.fromkeys([_UNKNOWN_PIECE, _WORD_END, *vocabulary, *bpe_pieces])
        )
        piece_to_id = {piece: piece_id for piece_id, piece in enumerate(self._pieces)}
        self._model = Tokenizer(
            models.BPE(piece_to_id, merges, unk_token=_UNKNOWN_PIECE)
        )
        self._word_end = piece_to_id[_WORD_END]
        vocabulary_ids = [
            vocabulary.get(piece, UNKNOWN_ID) for piece in self._pieces[1:]
        ]
        self._token_ids = np.array([UNKNOWN_ID, *vocabulary_ids], np.int64)
        self._forget()

    def _forget(self) -> None:
        self._known_words = pa.array([], pa.string())
        self._known_pieces = pa.array([], pa.list_(pa.int32()))

    def _apply_merges(self, words: pa.Array) -> pa.ListArray:
        """Return the internal piece ids for each word."""
        offsets = np.append(np.arange(0, len(words), _WORDS_PER_RUN), len(words))
        chunks = pc.binary_join(pa.ListArray.from_arrays(offsets, words), _WORD_END)
        encoded = self._model.encode_batch_fast(
            [chunk + _WORD_END for chunk in chunks.to_pylist()]
        )
        piece_ids = np.fromiter(
            chain.from_iterable(chunk.ids for chunk in encoded), np.int32
        )
        is_word_end = piece_ids == self._word_end
        sizes = np.diff(np.flatnonzero(is_word_end), prepend=-1) - 1
        return pa.ListArray.from_arrays(_offsets(sizes), piece_ids[~is_word_end])

    def _pieces_of(self, words: pa.Array) -> pa.ListArray:
        """Look up each word's piece ids, applying :meth:`_apply_merges` only to cache misses."""
        if self._known_words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        n_cached = len(self._known_words)
        # Dictionary encoding preserves first-seen order, so new words follow the cached ones.
        encoded = pa.concat_arrays(
            [self._known_words, words.cast(pa.string())]
        ).dictionary_encode()
        new_pieces = self._apply_merges(encoded.dictionary[n_cached:])
        self._known_words = encoded.dictionary
        self._known_pieces = pa.concat_arrays([self._known_pieces, new_pieces])
        return self._known_pieces.take(encoded.indices[n_cached:])

    def _code(self, texts: pa.Array) -> _DictionaryEncodedBatch:
        """Dictionary-encode the batch so that each distinct word is looked up only once."""
        word_lists = split_words(texts)
        encoded = word_lists.values.dictionary_encode()
        pieces = self._pieces_of(pc.utf8_rtrim_whitespace(encoded.dictionary))
        word_offsets = word_lists.offsets.to_numpy()
        word_indices = encoded.indices.to_numpy()
        piece_offsets = _offsets(pieces.value_lengths().to_numpy().take(word_indices))[
            word_offsets
        ]
        return _DictionaryEncodedBatch(
            word_offsets, piece_offsets, word_indices, pieces
        )

    def encode(self, texts: pa.Array, max_length: int) -> pa.StructArray:
        """Return the word count, piece count and first ``max_length`` token ids of each text."""
        batch = self._code(texts)
        if max_length:
            all_ids = batch.list_per_text(
                self._token_ids[batch.pieces.values.to_numpy()]
            )
            input_ids = pc.list_slice(all_ids, 0, max_length)
        else:
            input_ids = pa.repeat(pa.scalar([], pa.list_(pa.int64())), len(texts))
        counts = [np.diff(batch.word_bounds), np.diff(batch.piece_bounds)]
        return pa.StructArray.from_arrays([*counts, input_ids], fields=_ENCODED)


class PretrainedEncoder:
    """Applies a pretrained tokenizer, including its normalizer and special tokens."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = Tokenizer.from_str(tokenizer_json)
        self._model.no_padding()
        self._model.no_truncation()
        self._n_special = self._model.num_special_tokens_to_add(is_pair=False)

    def _pieces_and_ids(
        self, texts: pa.Array, max_length: int
    ) -> Iterator[tuple[int, list[int]]]:
        for chunk in slice_batches([texts], _ENCODED_AT_ONCE_BYTES):
            encodings = self._model.encode_batch_fast(
                chunk.to_pylist(), add_special_tokens=False
            )
            for encoding in encodings:
                n_pieces = len(encoding) + self._n_special
                encoding.truncate(max(max_length - self._n_special, 0))
                yield n_pieces, self._model.post_process(encoding).ids[:max_length]

    def encode(self, texts: pa.Array, max_length: int) -> pa.StructArray:
        """Encode texts with the same output schema as :meth:`BatchEncoder.encode`.

        Special tokens count as pieces, and truncation reserves room for them.
        """
        texts = texts.fill_null("")
        encoded = zip(
            count_words(texts).to_pylist(), self._pieces_and_ids(texts, max_length)
        )
        return pa.array(
            [(n_words, *count_and_ids) for n_words, count_and_ids in encoded], _ENCODED
        )


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
