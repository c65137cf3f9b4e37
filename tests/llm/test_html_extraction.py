"""Test main text extraction on synthetic pages with various layouts."""

import re
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallylake.llm.html_extraction import extract_main_text, main_text
from tests.llm.corpus import create_df, random_text
from tests.support import get_dataset_path, read_raw_rows

RNG = Random(3)
FIRST, SECOND, THIRD, NOISE = (random_text(RNG, count) for count in (60, 90, 40, 300))
BODY_HTML = f"<p>{FIRST}</p><h2>Part</h2><p>{SECOND}</p><p>{THIRD}</p>"
EXPECTED_TEXT = f"Title\n{FIRST}\nPart\n{SECOND}\n{THIRD}"
NAV_LINKS = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(12))

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav><ul>{NAV_LINKS}</ul></nav><main><article>
        <header><h1>Title</h1></header>{BODY_HTML}<aside>{NOISE}</aside><footer>By us</footer></article>
        <section id="comments"><article><p>{NOISE}</p></article></section></main><footer>{NOISE}</footer>""",
    "named classes": f"""<div class="siteHeader"><h1>Site</h1></div><div class="cookie-bar">{NOISE}</div>
        <div class="page has-sidebar"><div class="post tag-social"><div class="entry-header"><h1>Title</h1></div>
        <div class="ad">{NOISE}</div>{BODY_HTML}</div><div id=sidebar><p>{NOISE}</p></div></div>""",
    "no hints": f"""<div><ul>{NAV_LINKS}</ul></div><div><div><h1>Title</h1><div>{BODY_HTML}</div>
        <div><a href=a>Mail</a> <a href=b>Print</a></div></div><div><b>Popular</b><ul>{NAV_LINKS}</ul></div></div>
        <div><a href=c>Imprint</a> | <a href=d>Terms</a> | 2024</div>""",
    "unnamed notice and replies": f"""<div><p>{NOISE}</p></div><article><h1>Title</h1>{BODY_HTML}</article>
        <div><div><a href=u>Kim</a><p>{NOISE}</p></div></div>""",
    "thin side column": f"""<main><h1>Title</h1><p>{FIRST}</p><div><h2>Part</h2><p>{SECOND}</p></div><p>{THIRD}</p>
        </main><div><h3>About</h3><p>We write.</p></div>""",
    "linked site name": f"""<div><h1><a href="/">Site</a></h1>Our motto</div><ul>{NAV_LINKS}</ul>
        <div><h2 id="social-search">Title</h2>{BODY_HTML}</div>""",
    "nested replies": f"<article><h1>Title</h1>{BODY_HTML}<section><article>{NOISE}</article></section></article>",
    "introduction outside": f"""<ul>{NAV_LINKS}</ul><main><h1>Title</h1><p>{FIRST}</p><section><h2>Part</h2>
        <p>{SECOND}</p></section><section><p>{"<i></i>" * 50}{THIRD}</p></section></main>""",
    "table": f"<table><tr><td><ul>{NAV_LINKS}</ul><td><h1>Title</h1>{BODY_HTML}<tr><td><a href=x>Top</a> of page</table>",
    "sections": f"""<ul>{NAV_LINKS}</ul><div><h1>Title</h1><div><p>{FIRST}</p></div>
        <div><h2>Part</h2><p>{SECOND}</p><p>{THIRD}</p></div></div>""",
    "line breaks": f"<ul>{NAV_LINKS}</ul><div>Title<br>{FIRST}<br><br><b>Part</b><br>{SECOND}<hr>{THIRD}</div>",
    "page in a form": f"<form><ul>{NAV_LINKS}</ul><div><h1>Title</h1>{BODY_HTML}</div></form><form>Your name</form>",
    "bare body": f"<title>Other</title><h1>Title</h1>{BODY_HTML}<p hidden>{NOISE}</p><svg><text>1</text></svg>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>")
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize("tag", ["article", "main"])
@pytest.mark.parametrize(
    "summary", ["<p>Read on next week.</p>", f"<p>{SECOND}</p><p>{FIRST}</p>"], ids=len
)
def test_prefers_denser_article_over_teaser_in_semantic_tag(tag, summary):
    article = f"<div><h1>Title</h1>{BODY_HTML}</div>"
    teaser = f"<{tag}><h1>Next</h1>{summary}</{tag}>"
    assert main_text(article + teaser) == main_text(teaser + article) == EXPECTED_TEXT


def test_prefers_h2_article_over_short_h1_teaser():
    page = f"<div><h2>Title</h2>{BODY_HTML}</div><article><h1>Next</h1><p>Soon.</p></article>"
    assert main_text(f"<ul>{NAV_LINKS}</ul>{page}") == EXPECTED_TEXT
    # On a page with no links, even short blocks meet the threshold and appear after the article.
    assert main_text(page).startswith(EXPECTED_TEXT)


def test_text_density_finds_nearly_all_articles_without_markup_hints():
    pages = [page["html"] for page in read_raw_rows("pages", get_dataset_path("sf0.1"))]
    stripped_pages = (
        re.sub(r"<(/?)(?:nav|article|footer|div)[^>]*>", r"<\1div>", html)
        for html in pages
    )
    assert sum(
        main_text(a) == main_text(b) for a, b in zip(pages, stripped_pages, strict=True)
    ) >= 0.98 * len(pages)


def test_keeps_dense_regions_outside_main_block():
    page = f"<div><p>{FIRST}</p><p>{SECOND}</p></div><ul>{NAV_LINKS}</ul><div><p>{THIRD}</p></div><div>Hi</div>"
    assert main_text(page) == f"{FIRST}\n{SECOND}\n{THIRD}"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a<b>b</b> <a href='x>y'>c</a>\n\t d&nbsp;e</p>", "ab c d e"),
        (
            "<p>&lt;b&gt; &amp;amp; &#x1F600;&#233; &copy &nosuch; 1 < 2</p>",
            "<b> &amp; 😀é © &nosuch; 1 < 2",
        ),
        ("<p><b>one<br><P>two</b></i><li>three<li>four</div>", "one\ntwo\nthree\nfour"),
        (
            '<p>a<script>x="</p><!--"</script><style>p{}</style><!-- <p>no</p> -->b</p>',
            "ab",
        ),
        (
            '<pre><span class="comment"># kept</span></pre><p class="comment">gone</p>',
            "# kept",
        ),
        (
            "<table><tr><th>a<th>b<tr><td>1<td>2</table><blockquote>c</blockquote>",
            "a\nb\n1\n2\nc",
        ),
        ('<p>cut off <a href="x', "cut off"),
        ("<p>&#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;", "\ufffd A"),
    ],
)
def test_extracted_text_matches_browser_rendering(html, text):
    assert main_text(f"<article>{html}") == text


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' a&;",
                "<p>",
                "</p>",
                "<div",
                "<a>",
                "<td>",
                "<!--",
                "<nav>",
                "<h1>",
            ]
        )
    )
)
def test_malformed_html_yields_trimmed_lines(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_null_empty_deeply_nested_and_long_pages_on_spark(spark):
    pages = [
        None,
        "",
        f"<nav>{NAV_LINKS}</nav>",
        "<div><b>" * 30_000 + "deep",
        "<article>" + "<p>x y" * 50_000,
    ]
    extracted_df = extract_main_text(
        create_df(spark, enumerate(pages), "page_id bigint, html string")
    )
    expected = ["", "", "", "deep", "\n".join(["x y"] * 50_000)]
    assert dict(extracted_df.drop("html").collect()) == dict(enumerate(expected))
