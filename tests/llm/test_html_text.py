"""Tests for HTML text extraction. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from roomair.llm.corpus import read_table
from roomair.llm.html_text import extract_main_text, extract_page_text
from roomair.llm.queries import page_texts
from tests.llm.samples import random_text, table, sorted_rows

PAGE_COLUMNS = ("page_id", "url", "html")
BLOCKS = [
    "A title",
    "Short.",
    random_text(1, 60),
    "Yes.",
    "No.",
    "So.",
    random_text(2, 25),
    "The end.",
]
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>" + "".join(
    f"<p>{block}</p>" for block in BLOCKS[1:]
)
LINKS_HTML = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{random_text(n, 9)}</a>" for n in range(8))
    + "</ul>"
)
BOILERPLATE_HTML = f"<p>{random_text(3, 200)}</p><p>{random_text(4, 200)}</p>"

LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><aside>{BOILERPLATE_HTML}</aside><footer>c",
    "class names": f"<div class='cookie-notice'>{BOILERPLATE_HTML}</div><div>{ARTICLE_HTML}</div><div id=userComments>{BOILERPLATE_HTML}</div>",
    "no hints": f"<div>{LINKS_HTML}</div><div>{random_text(5, 9)}</div><div>{ARTICLE_HTML}</div><div>{random_text(6, 12)}</div>",
    "title above the body": ARTICLE_HTML.replace("</h1>", "</h1><div>")
    + f"</div><div>{random_text(6, 12)}</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td><p>{random_text(5, 5)}<p>{random_text(6, 5)}</table>",
    "comments as articles": f"<main><article>{ARTICLE_HTML}</article><div class=comments><article>{BOILERPLATE_HTML}</article></div>",
    "teasers": f"<article><h2>Older</h2><p>{random_text(5, 8)}</p></article><article>{ARTICLE_HTML}</article>",
    "unmarked notice": f"<div>{random_text(5, 70)}</div><main>{ARTICLE_HTML}</main>",
    "wrapped in a form": f"<body class=sidebar><form><main><div class=has-sidebar>{ARTICLE_HTML}</div></main></form>",
    "misleading wrappers": f"<form><div class=sidebar-layout><div id=side>{BOILERPLATE_HTML}</div><div>{ARTICLE_HTML}</div></div>",
    "masthead": f"<div class=masthead><h1>Site</h1><p>{random_text(5, 70)}</div><div>{ARTICLE_HTML}</div>",
    "advert inside": "<article>"
    + ARTICLE_HTML.replace(
        "<p>Yes.", f"<div class=ad>{BOILERPLATE_HTML}</div>{LINKS_HTML}<p>Yes."
    ),
    "sections": "<article><section>"
    + ARTICLE_HTML.replace("<p>So.", "</section><section><p>So.")
    + "</section></article>",
    "a div per block": "<div>"
    + "".join(f"<div><div>{block}</div></div>" for block in BLOCKS)
    + "</div><div>c</div>",
    "indented": f"<ARTICLE>{ARTICLE_HTML}</ARTICLE>".replace("><", ">\n\n\n\n   <"),
    "hidden": f"{ARTICLE_HTML}<div hidden>{BOILERPLATE_HTML}</div><p style='display: none'>{random_text(5, 99)}<form>{BOILERPLATE_HTML}</form>",
    "code": f"<title>t</title><script>a='</p><p>{random_text(5, 99)}'</script><style>p{{}}</style>{ARTICLE_HTML}<!-- {BOILERPLATE_HTML}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_page_text(LAYOUTS[layout]).split("\n") == BLOCKS


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp;amp; &lt;b&gt; &#233;&#x1F600; &nosuch;</p>",
            "a &amp; <b> é😀 &nosuch;",
        ),
        (
            "<p>  un<b>bro</b>ken \n\t line&nbsp;here <br>next",
            "unbroken line here\nnext",
        ),
        (
            "<p title='a > b'>1 < 2, see <a href=x>this</a> one</p>",
            "1 < 2, see this one",
        ),
        ("<p><b>open<p>stray</i></div> end<a href='", "open\nstray\nend"),
        (f"<nav>{LINKS_HTML}</nav><footer>all rights</footer>", ""),
        ("no markup", "no markup"),
        ("<p>big &#" + "9" * 5000 + "; number", "big \ufffd number"),
    ],
)
def test_decodes_entities_and_normalizes_whitespace(page, text):
    assert extract_page_text(page) == text


@given(
    st.lists(
        st.sampled_from(
            "<|>|</|<p>|<div|</div>|<article>|<!--|='|<h1>|<form>|<script>|&#|x| ".split(
                "|"
            )
        )
    )
)
def test_malformed_html_yields_normalized_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert text == "\n".join(
        " ".join(line.split()) for line in text.split("\n") if line.strip()
    )


@pytest.mark.parametrize(
    "unit", ["<div>", "<a b='", "<!--", "<script ", "<b></i>", "< "]
)
def test_pathological_pages_parse_in_linear_time(unit):
    assert extract_page_text("<p>text</p>" + unit * 100_000).startswith("text")


def test_preserves_edge_case_rows(spark):
    paragraphs = [random_text(n, 30) for n in range(3000)]
    expected_texts = {
        None: "",
        "": "",
        ARTICLE_HTML: "\n".join(BLOCKS),
        "<p>".join(paragraphs): "\n".join(paragraphs),
    }
    rows = [
        (page_id, None, page) for page in expected_texts for page_id in (None, 1, 1)
    ]
    result = extract_main_text(table(spark, rows, PAGE_COLUMNS))
    assert sorted_rows(result) == sorted_rows(
        (page_id, url, expected_texts[page]) for page_id, url, page in rows
    )
    assert extract_main_text(table(spark, [], PAGE_COLUMNS)).collect() == []


def test_extracts_article_blocks_from_sample_pages(spark, test_data):
    def extract_article(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        return text, len(text)

    pages = read_table(spark, test_data / "sf0.1", "pages").collect()
    expected = [(page.page_id, page.url, *extract_article(page.html)) for page in pages]
    assert sorted_rows(page_texts(spark, test_data / "sf0.1")) == sorted_rows(expected)
