"""Synthetic text data for the curation operator tests."""

from __future__ import annotations

import random
import re
from string import ascii_lowercase, ascii_uppercase

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "Two WORDS",
    "12 34 ... !!!",
    "no\u00a0break \u3000wide\u2028line \x1funit\x00nul",
    "ÉCOLE école e\u0301cole İstanbul ΟΔΟΣ 🎉🎉 日本語のテキスト",
    "it's  we'll\n\nthey're, done.Next <|endoftext|> a,b .. x \u00a0y  ",
    "unbroken" * 3000,
]

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def random_text(seed: object, n_words: int, alphabet: str = ascii_lowercase) -> str:
    """Generate seeded random text in which repeated words are rare."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split()
    for pos in random.Random(str(seed)).sample(range(len(words)), n_edits):
        words[pos] = random_text((seed, pos), 1)
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
