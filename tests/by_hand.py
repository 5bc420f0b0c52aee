"""Unoptimized pure-Python reference implementations for verifying the Spark operators."""

from __future__ import annotations

import json
from functools import cache
from itertools import pairwise

from tests.comparing import read_table_rows

PREFIX = (
    "Below is a tech support question. Write a helpful response.\n\n### Question:\n"
)
SUFFIX = "\n\n### Answer:\n"


def tokens(text: str | None) -> int | None:
    """Estimate the token count from space-delimited words; return None for null or blank text."""
    trimmed = (text or "").strip(" ")
    return (trimmed.count(" ") + 1) * 13 // 10 if trimmed else None


def in_range(text: str | None) -> bool:
    return 10 <= (tokens(text) or 0) <= 512


def first_text_by_id(posts: list[dict]) -> dict[str | None, str]:
    """Map each id to the trimmed text of its first non-blank post."""
    latest_first = sorted(posts, key=lambda post: -post["seq"])
    return {
        post["id"]: post["text"].strip(" ")
        for post in latest_first
        if tokens(post["text"])
    }


def json_object(line: str) -> dict | None:
    try:
        value = json.loads(line)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


class ReferenceTokenizer:
    """BPE tokenizer that merges a word's best-ranked pair, leftmost first, until none remain."""

    def __init__(
        self, merges: list[tuple[str, str]], vocabulary: dict[str, int]
    ) -> None:
        self.ranks = {pair: merges.index(pair) for pair in merges}
        self.vocabulary = vocabulary
        self.pieces = cache(self._pieces)

    @classmethod
    def of(cls, data_dir: str) -> ReferenceTokenizer:
        merges = sorted(
            tuple(row.values()) for row in read_table_rows(data_dir, "tokenizer_merges")
        )
        vocabulary = {
            row["token"]: row["token_id"]
            for row in read_table_rows(data_dir, "tokenizer_vocab")
        }
        return cls([(left, right) for _, left, right in merges], vocabulary)

    def _pieces(self, word: str) -> list[str]:
        pieces = list(word)
        while True:
            pairs = enumerate(pairwise(pieces))
            candidates = [
                (self.ranks[pair], pos) for pos, pair in pairs if pair in self.ranks
            ]
            if not candidates:
                return pieces
            _, pos = min(candidates)
            pieces[pos : pos + 2] = [pieces[pos] + pieces[pos + 1]]

    def ids(self, text: str) -> list[int]:
        pieces = (piece for word in text.split() for piece in self.pieces(word))
        return [self.vocabulary.get(piece, 0) for piece in pieces]
