"""Test license scanning with license texts embedded in synthetic documents."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_sorted_rows, read_table_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, replace_random_words, random_text
from threshline.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    BSD_3,
    MIT,
    LicenseTemplate,
    get_common_templates,
)
from threshline.llm.licenses import LicenseScanner, align, scan_licenses, winnow
from threshline.llm.queries import document_licenses
from threshline.llm.words import extract_alphanumeric_words

SCANNER = LicenseScanner(get_common_templates(), 0.6)
SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=12)


def scan(*texts):
    return SCANNER.scan(pa.array(texts, pa.string()))[0]


def best_local_alignment_score(template, document):
    scores = np.zeros((len(template) + 1, len(document) + 1), int)
    for i, x in enumerate(template):
        for j, y in enumerate(document):
            diagonal = scores[i, j] + (2 if x == y else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    return scores.max()


@given(SEQUENCES, SEQUENCES)
@settings(deadline=None, max_examples=300)
def test_wide_band_finds_optimal_local_alignment(template, document):
    alignment = align(np.array(template), np.array(document), -12, 12)
    assert alignment.score == best_local_alignment_score(template, document)
    assert alignment.score == best_local_alignment_score(
        template, document[alignment.start : alignment.end]
    )
    assert (
        alignment.score
        <= 2 * alignment.n_matched
        <= 2 * (alignment.end - alignment.start)
    )


def test_winnowing_covers_every_window_and_drops_most_ngrams():
    positions, _ = winnow(
        extract_alphanumeric_words(pa.array([random_text(1, 3000)])), gram=4, window=4
    )
    assert np.diff(positions, prepend=-1, append=2997).max() <= 4
    assert len(positions) < 0.45 * 3000


def test_detects_every_template_with_correct_span():
    templates = get_common_templates()
    prefix = f"é🎉 {random_text(1, 40)}\n"
    results = scan(
        *(f"{prefix}{template.text} {random_text(2, 40)}" for template in templates)
    )
    for template, matches in zip(templates, results):
        assert matches == [
            (template.license, 1, len(prefix), len(prefix + template.text.rstrip("./")))
        ]


def test_edited_commented_and_partial_texts():
    commented = "\n".join(f" * {line}" for line in BSD_3.lower().splitlines())
    with_insertion = MIT.replace("THE AUTHORS", f"THE AUTHORS {random_text(1, 15)}")
    results = scan(
        commented,
        replace_random_words(MIT, 1, 12),
        with_insertion,
        MIT[:800],
        MIT[:300],
    )
    assert [[match[0] for match in matches] for matches in results] == [
        ["BSD-3-Clause"],
        *[["MIT"]] * 3,
        [],
    ]
    assert [matches[0][1] for matches in results[:4]] == pytest.approx(
        [1, 0.92, 1, 0.75], abs=0.03
    )


def test_notices_require_exact_match_and_are_reported_per_occurrence():
    assert (
        scan("under the MIT dog license", "CC BY-NC 9.0", "All rights", "reserved")
        == [[]] * 4
    )
    (matches,) = scan("All rights reserved. " * 50 + MIT * 2)
    assert [match[0] for match in matches] == [ALL_RIGHTS_RESERVED] * 50 + ["MIT"] * 2


def test_edge_cases_and_custom_templates(docs):
    duplicate_templates = [
        LicenseTemplate(name, "For our eyes only") for name in ("first", "second")
    ]
    long_text = random_text(1, 400_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, f"{long_text} FOR OUR EYES ONLY")] * 2,
    ]
    results = collect_sorted_rows(scan_licenses(docs(rows), duplicate_templates))
    assert (
        results[:2]
        == [(None, [("first", 1, len(long_text) + 1, len(long_text) + 18)])] * 2
    )
    assert results[2:] == [(n, []) for n in range(len(EDGE_CASE_TEXTS))]
    assert collect_sorted_rows(scan_licenses(docs([]))) == []
    with pytest.raises(ValueError, match="three words"):
        scan_licenses(docs([]), [LicenseTemplate("short", "MIT")])


def test_document_licenses_on_sample_corpus(spark, sample_dir):
    notices = {
        "GPL-3.0": "gnu general public license, version 3",
        "MIT": "under the mit license",
        "Apache-2.0": "apache license, version 2.0",
        "CC-BY-NC-4.0": "cc by-nc 4.0",
        ALL_RIGHTS_RESERVED: "all rights reserved",
    }
    texts = {
        row["doc_id"]: row["text"].lower()
        for row in read_table_rows(sample_dir, "documents")
    }
    results = document_licenses(spark, sample_dir).collect()
    assert {row.doc_id for row in results} == set(texts)
    expected = {
        (doc_id, name)
        for doc_id in texts
        for name in notices
        if notices[name] in texts[doc_id]
    }
    assert expected and expected <= {(row.doc_id, row.license) for row in results}
    for row in filter(lambda row: row.license, results):
        matched_text = texts[row.doc_id][row.start : row.end]
        notice = notices[row.license]
        assert list(filter(str.isalnum, matched_text)) == list(
            filter(str.isalnum, notice)
        )
