"""Detect licence texts and notices in documents.

Winnowed template fingerprints are stored in an inverted index. Each matching document fingerprint
votes for a template and a diagonal (document position minus template position). When enough votes
fall on nearby diagonals, a banded local alignment determines the template's coverage and location.
Word comparison ignores case, punctuation and layout.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from threshline.config import MIB
from threshline.llm.arrays import parent_indices, concat_ranges, run_offsets
from threshline.llm.license_templates import LicenseTemplate, get_common_templates
from threshline.llm.tasks import Columns, CachedBroadcast, make_text_udf
from threshline.llm.words import Words, hash_ngrams, extract_alphanumeric_words

MAX_TEMPLATE_BYTES = 32 * MIB

# (n-gram size, window size): a match of 3 or 7 consecutive words guarantees a shared fingerprint.
_NOTICE_SCALE, _TEXT_SCALE = (2, 2), (4, 4)
_MAX_NOTICE_WORDS = 20
_BAND_WORDS = 32
_MIN_VOTE_FRACTION = 0.1
_MATCH, _MISMATCH, _GAP = 2, -1, 1
_FILTER_MASK = 2**18 - 1
_MATCHES_SCHEMA = "matches array<struct<license: string, coverage: double, start: bigint, end: bigint>>"


class Alignment(NamedTuple):
    """A local alignment's score, number of matched words, and word range in the document."""

    score: int
    n_matched: int
    start: int
    end: int


def winnow(words: Words, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return fingerprint positions and hashes: the rightmost minimum n-gram hash of each window."""
    hashes = hash_ngrams(words.hashes, gram)
    n_windows = max(len(hashes) - window + 1, 0)
    min_hashes = hashes[:n_windows].copy()
    min_offsets = np.zeros(n_windows, np.uint8)
    for shift in range(1, window):
        shifted_hashes = hashes[shift : shift + n_windows]
        np.maximum(
            min_offsets,
            (shifted_hashes <= min_hashes) * np.uint8(shift),
            out=min_offsets,
        )
        np.minimum(min_hashes, shifted_hashes, out=min_hashes)
    valid_starts = concat_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - gram - window + 2, 0)
    )
    is_selected = np.zeros(len(hashes), bool)
    is_selected[valid_starts + min_offsets[valid_starts]] = True
    positions = np.flatnonzero(is_selected)
    return positions, hashes[positions].view(np.int64)


def align(
    template: np.ndarray, document: np.ndarray, min_diag: int, max_diag: int
) -> Alignment:
    """Return the best local alignment within a band of diagonals (banded Smith-Waterman)."""
    width = max_diag - min_diag + 1
    positions = np.arange(len(template))[:, None] + np.arange(min_diag, max_diag + 1)
    is_match = document.take(positions, mode="clip") == template[:, None]
    match_scores = np.where(
        is_match & (positions >= 0) & (positions < len(document)), _MATCH, _MISMATCH
    )
    gap_penalties = _GAP * np.arange(width)
    scores = np.zeros((len(template) + 1, width + 1), np.int64)
    for prev_row, row, match_row in zip(scores, scores[1:], match_scores):
        best = np.maximum(np.maximum(prev_row[:-1] + match_row, prev_row[1:] - _GAP), 0)
        row[:-1] = np.maximum.accumulate(best + gap_penalties) - gap_penalties

    row, column = divmod(int(scores.argmax()), width + 1)
    score = int(scores[row, column])
    end = min_diag + row + column
    n_matched = 0
    while scores[row, column]:
        if (
            scores[row, column]
            == scores[row - 1, column] + match_scores[row - 1, column]
        ):
            row -= 1
            n_matched += int(match_scores[row, column] == _MATCH)
        elif scores[row, column] == scores[row - 1, column + 1] - _GAP:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return Alignment(score, n_matched, min_diag + row + column, end)


class _FingerprintIndex:
    """A sorted inverted index from fingerprint to template and offset, at one winnowing scale."""

    def __init__(
        self, templates: Words, template_mask: np.ndarray, scale: tuple[int, int]
    ) -> None:
        positions, hashes = winnow(templates, *scale)
        template_ids = parent_indices(np.diff(templates.bounds))[positions]
        order = np.argsort(hashes)
        order = order[template_mask[template_ids[order]]]
        self._scale = scale
        self._hashes = hashes[order]
        self.templates = template_ids[order]
        self._offsets = positions[order] - templates.bounds[self.templates]
        self._may_hold = np.zeros(_FILTER_MASK + 1, bool)
        self._may_hold[self._hashes & _FILTER_MASK] = True

    def votes(self, words: Words) -> np.ndarray:
        """Return the text index, template index and diagonal of each fingerprint match."""
        positions, hashes = winnow(words, *self._scale)
        passes_filter = self._may_hold[hashes & _FILTER_MASK]
        starts, ends = (
            np.searchsorted(self._hashes, hashes[passes_filter], side)
            for side in ("left", "right")
        )
        positions = positions[passes_filter].repeat(ends - starts)
        postings = concat_ranges(starts, ends - starts)
        text_ids = np.searchsorted(words.bounds, positions, "right") - 1
        diagonals = positions - words.bounds[text_ids] - self._offsets[postings]
        return np.array([text_ids, self.templates[postings], diagonals])


class LicenseScanner:
    """Matches texts against a set of licence templates."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float
    ) -> None:
        texts = pa.array([template.text for template in templates], pa.string())
        if texts.nbytes > MAX_TEMPLATE_BYTES:
            raise ValueError(
                f"templates of over {MAX_TEMPLATE_BYTES} bytes cannot be broadcast"
            )
        self._licenses = [template.license for template in templates]
        words = extract_alphanumeric_words(texts)
        self._templates = np.split(words.hashes, words.bounds[1:-1])
        self._lengths = np.diff(words.bounds)
        if (self._lengths < sum(_NOTICE_SCALE) - 1).any():
            raise ValueError("a template needs at least three words")

        is_notice = self._lengths <= _MAX_NOTICE_WORDS
        self._indexes = [
            _FingerprintIndex(words, is_notice, _NOTICE_SCALE),
            _FingerprintIndex(words, ~is_notice, _TEXT_SCALE),
        ]
        n_fingerprints = sum(
            np.bincount(index.templates, minlength=len(texts))
            for index in self._indexes
        )
        self._least_votes = np.where(
            is_notice, n_fingerprints, np.ceil(_MIN_VOTE_FRACTION * n_fingerprints)
        )
        self._least_coverage = np.where(is_notice, 1, min_coverage)
        self._bands = np.where(
            is_notice, 0, np.minimum(_BAND_WORDS, self._lengths // 4)
        )

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Return the text, template and diagonal range of each cluster with enough votes."""
        votes = np.hstack([index.votes(words) for index in self._indexes])
        text_ids, template_ids, diagonals = votes[:, np.lexsort(votes[::-1])]
        chain_ids = np.cumsum(np.diff(diagonals, prepend=0) > self._bands[template_ids])
        chain_offsets = run_offsets(text_ids, template_ids, chain_ids)
        # Repeated fragments can chain indefinitely, but one copy drifts by less than its length.
        drift = diagonals - diagonals[chain_offsets[:-1]].repeat(np.diff(chain_offsets))
        offsets = run_offsets(
            text_ids,
            template_ids,
            chain_ids,
            drift // (4 * self._lengths[template_ids]),
        )
        has_min_votes = (
            np.diff(offsets) >= self._least_votes[template_ids[offsets[:-1]]]
        )
        first = offsets[:-1][has_min_votes]
        last = offsets[1:][has_min_votes] - 1
        margin = self._bands[template_ids[first]]
        columns = (
            text_ids[first],
            template_ids[first],
            diagonals[first] - margin,
            diagonals[last] + margin,
        )
        return zip(*(column.tolist() for column in columns))

    def scan(self, texts: pa.Array) -> Columns:
        """Return the non-overlapping licence matches in each text, ordered by position."""
        words = extract_alphanumeric_words(texts)
        scored_matches = []
        for text_id, template_id, min_diag, max_diag in self._candidates(words):
            start, end = words.bounds[text_id : text_id + 2]
            alignment = align(
                self._templates[template_id],
                words.hashes[start:end],
                min_diag,
                max_diag,
            )
            coverage = alignment.n_matched / self._lengths[template_id]
            if coverage >= self._least_coverage[template_id]:
                span = slice(start + alignment.start, start + alignment.end)
                scored_matches.append(
                    (alignment.score, coverage, template_id, text_id, span)
                )

        is_covered = np.zeros(len(words.hashes), bool)
        selected = []
        for _, coverage, template_id, text_id, span in sorted(
            scored_matches, key=lambda m: (-m[0], -m[1])
        ):
            if not is_covered[span].any():
                is_covered[span] = True
                selected.append(
                    (
                        words.starts[span][0],
                        words.ends[span][-1],
                        text_id,
                        template_id,
                        coverage,
                    )
                )
        selected.sort()
        locations = (
            np.array([match[:3] for match in selected], np.int64).reshape(-1, 3).T
        )
        char_spans = words.characters_before(locations[2], locations[:2]).T.tolist()
        matches = [[] for _ in range(len(texts))]
        for (_, _, text_id, template_id, coverage), span in zip(selected, char_spans):
            matches[text_id].append((self._licenses[template_id], coverage, *span))
        return [matches]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Return ``doc_id`` and licence ``matches`` for each ``doc_id, text`` row, without a shuffle.

    Each match has a ``license``, a ``coverage`` (the fraction of template words matched), and a
    code point span ``[start, end)``. Notices of up to 20 words must match in full, since a single
    word can change the licence. Overlapping matches are resolved by alignment score, then coverage,
    then template order. Null or empty text has no matches. Null and duplicate ids pass through, and
    other columns are ignored.
    """
    templates = get_common_templates() if templates is None else templates
    scanner = CachedBroadcast(
        docs.sparkSession, LicenseScanner(templates, min_coverage)
    )
    scan_udf = make_text_udf(lambda texts: scanner.value.scan(texts), _MATCHES_SCHEMA)
    return docs.select("doc_id", scan_udf("text")["matches"].alias("matches"))
