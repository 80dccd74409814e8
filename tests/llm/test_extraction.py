"""Test main content extraction across HTML layouts. All pages are synthetic."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import prose, with_conflicting_columns
from tests.samples import make_df, values
from tributary.llm.extraction import extract
from tributary.llm.queries import page_texts
from tributary.sources.tables import read_table

FIRST = prose(1, 90)
SECOND = prose(2, 60)
ASIDE = prose(3, 25)
REMARK = prose(4, 200)
ARTICLE = f"The title\n{FIRST}\nOf.\n{SECOND}"
TITLE = "<h1>The title</h1>"
BODY = f"<p>{FIRST}</p><p>Of.</p><p>{SECOND}</p>"
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(30))

LAYOUTS = {
    "landmarks": f"""<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><main><article>
        <header>{TITLE}<p>By someone</p></header>{BODY}<footer>Tags</footer></article>
        <section id="comments"><article><p>{REMARK}</p></article></section></main>
        <aside><p>{ASIDE}</p></aside><footer>{ASIDE}</footer>""",
    "named divisions": f"""<div class="page with-sidebar"><div id="cookieNotice">{ASIDE}</div>
        <div class="post">{TITLE}<div class="entry">{BODY}</div></div><div class="sidebar">{ASIDE}
        </div><div class="comment-list"><p>{REMARK}</p></div></div>""",
    "a title in the post's header": f"""<div class="site-header">{ASIDE}</div><div class="post">
        <div class="post-header">{TITLE}<span>Monday</span></div><div>{BODY}</div></div>""",
    "nameless divisions": f"""<div><ul>{LINKS}</ul></div><div>We use cookies.</div>
        <div>{TITLE}{BODY}</div><div><p>{ASIDE}</p></div><div>All rights reserved.</div>""",
    "nameless comments": f"""<div class="a">{TITLE}{BODY}</div><div class="b"><h3>Responses</h3>
        <div class="c"><p>{REMARK}</p></div><div class="c"><p>{REMARK}</p></div></div>""",
    "table cells": f"""<table><tr><td colspan=3>Welcome</td></tr><tr><td><ul>{LINKS}</ul></td>
        <td>{TITLE}{FIRST}<br>Of.<br><br>{SECOND}</td><td>{ASIDE}</td></tr></table>""",
    "a form around everything": f"""<form><div class="menu">Home</div><div>{TITLE}{BODY}
        <form><label>Mail</label><input><button>Send</button> Subscribe now</form></div></form>""",
    "interruptions": f"""<div>{TITLE}<p>{FIRST}<div class="ad-slot"><p>{ASIDE}</p></div><p>Of.
        <script>let end = "</p></div>";</script><!-- <p>{ASIDE}</p> --><div hidden>{ASIDE}</div>
        <p style="display: none">{ASIDE}</p><STYLE>p > a {{}}</STYLE><P>{SECOND}</div>""",
    "no containers": f"<ul>{LINKS}</ul>{TITLE}{BODY}<p><a>Next</a> | <a>Previous</a></p>",
    "sections": f"""<div>{TITLE}<section id="a"><p>{FIRST}</p></section><section id="b"><h2>Of.</h2>
        <ul><li>{SECOND}</ul></section></div>""",
    "nameless notices in an article": f"""<article><div><div>We use cookies.</div></div>
        {TITLE}{BODY}<div class="x"><div>Sign in to read more.</div></div></article>""",
    "teasers": f"<article><p>{ASIDE}</p></article><article>{TITLE}{BODY}</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert (
        extract(f"<!DOCTYPE html><title>Site</title><body>{LAYOUTS[layout]}") == ARTICLE
    )


@pytest.mark.parametrize(
    "around", ['<div class="post">', "<div>", "<main>", "<article>", ""]
)
@pytest.mark.parametrize(
    "opening", [f'{TITLE}<div class="lead">', f'<div class="lead">{TITLE}']
)
@pytest.mark.parametrize(
    ("lead_words", "body_words"), [(70, 210), (70, 1200), (10, 60)]
)
def test_extracts_both_lead_and_body(around, opening, lead_words, body_words):
    lead = prose(5, lead_words)
    body = prose(6, body_words)
    page = f'{around}{opening}<p>{lead}</p></div><div class="body"><p>{body}</p></div>'
    assert extract(page) == f"The title\n{lead}\n{body}"


@pytest.mark.parametrize("tag", ["div", "main", "article"])
@pytest.mark.parametrize("ending", [SECOND, "The end."], ids=["long", "short"])
def test_extraction_continues_after_nested_figure(tag, ending):
    figure = '<div class="figure"><div class="caption">A caption</div></div>'
    page = f"<{tag}>{TITLE}<p>{FIRST}</p>{figure}<p>{ending}</p></{tag}><div><p>{ASIDE}</p></div>"
    assert extract(page) == f"The title\n{FIRST}\nA caption\n{ending}"


@pytest.mark.parametrize(
    "ending", ["<p>The end.</p>", "<table><tr><td>The end.</table>"]
)
def test_keeps_short_trailing_block_in_sibling_container(ending):
    page = f'<article><div class="a">{TITLE}{BODY}</div><div class="b">{ending}</div></article>'
    assert extract(page) == f"{ARTICLE}\nThe end."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a\n\t b&nbsp;&amp;lt; &#x1D538;&eacute; </p>", "a b &lt; 𝔸é"),
        (
            '<p>un<b>bro</b>ken <a title="a > b">link</a> and 1 < 2',
            "unbroken link and 1 < 2",
        ),
        ("<p>a</p><table><tr><td>b<td>c<tr><td>d</table><p>e</p>", "a\nb\nc\nd\ne"),
        ("<p>cut off <a href=", "cut off"),
        ("plain text", "plain text"),
        ("<nav>Home</nav><footer>Imprint</footer>", ""),
        ("<p>&#" + "9" * 5000 + ";</p>", "�"),
    ],
    ids=range(7),
)
def test_decodes_entities_and_normalizes_whitespace(page, text):
    assert extract(page) == text


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*'<>/&"= x', "<p>", "</div>", "<div>", "<a>", "<h1>", "<!--"])
    )
)
def test_arbitrary_markup_yields_trimmed_lines(fragments):
    text = extract("".join(fragments))
    assert text == "\n".join(
        " ".join(line.split()) for line in text.splitlines() if line
    )


@pytest.mark.parametrize(
    "part", ["<div>x ", "<b>x ", "</i>", '<a b="', "<!--", "<script ", "<"]
)
def test_parses_malformed_markup_in_linear_time(part):
    start_time = time.process_time()
    extract(part * 20_000)
    assert time.process_time() - start_time < 20


def test_extracts_exact_article_from_every_sample_page(spark, data_root):
    pages = read_table(spark, data_root / "sf0.01", "pages")
    rows = (
        page_texts(spark, data_root / "sf0.01")
        .join(pages, ["page_id", "url"])
        .collect()
    )
    assert len(rows) == pages.count()
    for row in rows:
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        )
        assert row.text == "\n".join(filter(None, blocks))


def test_handles_null_duplicate_and_very_long_pages(spark, folder):
    pages = [
        {},
        *[{"page_id": 1, "html": "𝔸"}] * 2,
        {"page_id": 2, "html": "<p>ab" * 30_000},
    ]
    df = with_conflicting_columns(
        make_df(spark, "page_id bigint, url string, html string, text int", pages)
    )
    (folder / "pages.parquet").write(df)
    (folder / "none/pages.parquet").write(df.limit(0))
    char_counts = values(page_texts(spark, folder.path), "page_id", "n_chars")
    assert char_counts == [(None, 0), (1, 1), (1, 1), (2, 89_999)]
    assert page_texts(spark, (folder / "none").path).isEmpty()
