"""Tests for main text extraction, using synthetic HTML pages."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_sorted_rows, read_table_rows
from tests.llm.made_up import random_text
from threshline.llm.html_text import (
    extract_main_text,
    main_text,
    smooth,
    upper_cluster_mask,
)
from threshline.llm.queries import page_texts

ONE, TWO, THREE = (random_text(n, 60) for n in range(3))
BODY = f"<p>{ONE}</p><h2>Part</h2><p>Short.</p><ul><li>first<li>second</ul><p>{TWO}</p><p>End.</p>"
EXPECTED_TEXT = f"Title {ONE} Part Short. first second {TWO} End."
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{random_text(n, 2)}</a></li>' for n in range(8))
    + "</ul>"
)
COMMENTS = "".join(
    f"<div><div>name</div><p>{random_text(-n, 70)}</p></div>" for n in range(1, 6)
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{LINKS}</header><main><article><header><h1>Title</h1>
        <p>By someone</p></header>{BODY}<aside>{THREE}</aside><footer>Tags</footer></article>
        <section id="comments"><article>{COMMENTS}</article></section></main>
        <footer>{THREE}</footer>""",
    "named": f"""<div class="cookie-banner">{THREE}</div><div id="mainNav">{LINKS}</div>
        <div class="page has-sidebar"><div class="post"><h1>Title</h1><div class="ad">{THREE}</div>
        {BODY}<form><p>{THREE}</p></form></div><div class="sidebar">{THREE}</div></div>""",
    "nameless": f"""<div>{LINKS}</div><div>We use cookies.</div><div class="a"><h1>Title</h1>{BODY}
        {LINKS}</div><div class="b">{COMMENTS}</div><div>{LINKS}<p>All rights reserved.</p></div>""",
    "table": f"""<table><tr><td>{LINKS}<td><h1>Title</h1>{BODY}<td>Buy now<br>Cheap
        <tr><td>Copyright</table>""",
    "title above": f"""<div>{LINKS}</div><div><h1>Title</h1><div class="a">{BODY}</div></div>
        <div>Contact</div>""",
    "in parts": f"""<div><h1>Title</h1><div class="a"><p>{ONE}<h2>Part</h2><p>Short.</div>
        <div class="b">Buy now</div><div class="a"><ul><li>first<li>second</ul>
        <p>{TWO}<p>End.</div>""",
    "all in a form": f"""<form><div class="content-sidebar-wrap">{LINKS}<div><h1>Title</h1>{BODY}
        </div></div></form>""",
    "bare": f"{LINKS}<h1>Title</h1>{BODY}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = (
        '<head><title>Site</title><style>p {}</style><script>x = "</p>"</script></head>'
    )
    assert (
        main_text(f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>")
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("plain\n text & more", "plain text & more"),
        ("<p>a&amp;b &lt;p&gt; &#233;&#x1F389;&nbsp;&eacute</p>", "a&b <p> é🎉 é"),
        ("<p>un<b>bro</b>ken<br>next<p>block</p>", "unbroken next block"),
        (
            "<p>kept<span hidden>no</span><!-- no --><button>no</button> too</p>",
            "kept too",
        ),
        ('<pre><span class="comment"># kept</span></pre>', "# kept"),
        ('<p>see <a href="x">this</a> for more</p>', "see this for more"),
        ("<p>cut off<a href=", "cut off"),
        ("<![odd]><p>text</p></div></div><![", "text"),
        ("<p>&#" + "9" * 5000 + ";</p>", "�"),
        (f"<form>{LINKS}<div><p>all</p><p>there is</p></div></form>", "all there is"),
        (
            f'<article><p>Hi</p></article><div id="comments"><article><p>{ONE}</p></div>',
            "Hi",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        (f"<nav>{LINKS}</nav><footer>only furniture</footer>", ""),
    ],
    ids=lambda value: value[:20],
)
def test_handles_markup_and_character_references(page, expected):
    assert main_text(page) == expected


TAGS = "p div h1 h2 li td tr a span article main nav header form button svg b br body".split()
HTML_FRAGMENTS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]
HTML_FRAGMENTS += ["<p hidden>", "<a href=x>", "<br/>"]


@given(
    st.lists(
        st.sampled_from([*HTML_FRAGMENTS, "text ", "more words", "<", "&", "<!--"]),
        max_size=40,
    )
)
@settings(deadline=None, max_examples=1000)
def test_malformed_html_yields_whitespace_normalized_text(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_smoothing_assigns_short_line_between_long_lines_to_upper_cluster():
    ratios = np.array([0, 1, 0, 0, 0, 6, 6, 1, 6, 6, 0, 0, 0, 1, 0.0])
    assert np.flatnonzero(upper_cluster_mask(smooth(ratios))).tolist() == [
        5,
        6,
        7,
        8,
        9,
    ]
    assert upper_cluster_mask(smooth(np.array([5, 6, 5.0]))).all()


def test_handles_edge_case_rows(docs):
    schema = "page_id bigint, url string, html string, text string"
    rows = [
        (None, None, None, "mine"),
        (1, "u", "", None),
        *[(2, "u", BODY * 3000, None)] * 2,
    ]
    long_text = " ".join([EXPECTED_TEXT.removeprefix("Title ")] * 3000)
    expected = [
        (None, None, ""),
        (1, "u", ""),
        (2, "u", long_text),
        (2, "u", long_text),
    ]
    assert collect_sorted_rows(extract_main_text(docs(rows, schema))) == expected
    assert collect_sorted_rows(extract_main_text(docs([], schema))) == []


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_table_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(page_texts(spark, sample_dir)) == sorted(expected)
