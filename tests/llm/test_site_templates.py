"""Tests for main text extraction on synthetic pages and against sample `<article>` elements."""

import html
import re

import pytest

from hourline.llm import queries
from hourline.llm.html_article import Page
from hourline.llm.html_tree import parse_html
from hourline.llm.site_templates import extract_main_text
from hourline.operators.frames import create_local_dataframe
from tests.llm.support import generate_text, with_conflicting_columns

SCHEMA = "page_id long, url string, html string"
LEGAL_BOILERPLATE = generate_text(1000, 200)


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("", ""),
        ("a < b &amp; c&#233;&nbsp;&#x1F600; &#99999999999;", "a < b & cé 😀 �"),
        (
            "<p>un<b>bro</b>ken<br>line<p>next\n\t one</P><li>x<li>y",
            "unbroken line next one x y",
        ),
        (
            '<title>t</title><script>"</p><p>"</script><!-- <p>c --><p title="a>b">kept',
            "kept",
        ),
        (
            "<nav>n</nav><header>h</header><form>f</form><p>kept<aside>s</aside><footer>f",
            "kept",
        ),
        (
            '<div class="cookieNotice">c</div><p hidden>h<p class="lead has-sidebar">kept',
            "kept",
        ),
        ('<div><a href="/">Home</a> | <a>News</a></div><p><a>kept</a></p>', "kept"),
        (
            "x<article><header><h1>T</h1></header><p>a<div id=comments>c</div></article>y",
            "T a",
        ),
        (
            '<div class="comments"><article>long remark</article></div><article>a</article>',
            "a",
        ),
        ('<form class="sidebar-layout"><main><p>kept</main><p>other</form>', "kept"),
        (
            "<div>x</div><div><div><h1>T</h1></div><p>story</div><div><p>remark</div>",
            "T story",
        ),
        (
            '<h2 id="related-work">R</h2><pre><span class="comment"># c</span></pre>',
            "R # c",
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table></div></span><p", "a b c"),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep"),
    ],
)
def test_extracts_text_from_single_page(markup, text):
    assert Page(parse_html(markup)).text() == text


def make_unmarked_page(page_id, body):
    """Build a page whose markup does not distinguish boilerplate from content."""
    return (
        f'<div class="k{page_id}">Welcome  to <b>the</b> site</div><div>Offer number {page_id % 3}</div>'
        f"<div><h1>Title {page_id}</h1><p>{body}</p><p>Tell a friend</p></div><div><p>{LEGAL_BOILERPLATE}</p></div>"
    )


def test_removes_subtrees_only_when_repeated_within_host(spark):
    bodies = [generate_text(min(n, 8), 30) for n in range(12)]
    rows = [
        (n, f"https://u@A.example:8{n}/{n}", make_unmarked_page(n, body))
        for n, body in enumerate(bodies)
    ]
    mirror_rows = [
        (n, f"//mirror.example/{n}", f"<!--{n}--><p>a<p>b</p>") for n in range(20, 30)
    ]
    edge_cases = [
        (30, "http://b.example", rows[0][2]),
        (None, None, rows[0][2]),
        (31, "a.example", None),
    ]
    pages_df = with_conflicting_columns(
        create_local_dataframe(
            spark, [*rows, rows[0], *mirror_rows, *edge_cases], SCHEMA
        )
    )
    actual = extract_main_text(pages_df).collect()

    full_text = f"Welcome to the site Offer number 0 Title 0 {bodies[0]} Tell a friend {LEGAL_BOILERPLATE}"
    expected = {n: (f"Title {n} {body}", 4) for n, body in enumerate(bodies)}
    expected |= {n: ("a b", 0) for n in range(20, 30)} | {
        30: (full_text, 0),
        None: (full_text, 0),
    }
    assert {row.page_id: row[2:] for row in actual} == expected | {31: ("", 0)}
    assert len(actual) == pages_df.count()


def test_removes_boilerplate_from_each_layout_of_large_host(spark):
    layouts = (
        "<main><h1>Title {}</h1>{}<p>Tell a friend</p></main>",
        "<article><div>Try our shop</div><h1>Title {}</h1>{}</article>",
    )
    articles = [
        (n, [generate_text(n, 30), *["A much quoted line"] * (n < 20)])
        for n in range(240)
    ]
    articles += [articles[-1]] * 120
    pages = (
        layouts[n % 2].format(n, "".join(f"<p>{p}</p>" for p in paragraphs))
        for n, paragraphs in articles
    )
    rows = [
        (page_id, f"//a.example/{page_id}", page) for page_id, page in enumerate(pages)
    ]
    actual = sorted(
        extract_main_text(create_local_dataframe(spark, rows, SCHEMA)).collect()
    )
    assert [row.text for row in actual] == [
        " ".join([f"Title {n}", *paragraphs]) for n, paragraphs in articles
    ]


def test_main_text_matches_article_element_on_sample_data(spark, larger_sample):
    def extract_article(markup):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = spark.read.parquet(f"{larger_sample}/pages.parquet").collect()
    actual = queries.main_text(spark, larger_sample).collect()
    expected = [
        (n, url, extract_article(markup), len(extract_article(markup)))
        for n, url, markup in pages
    ]
    assert sorted(row[:4] for row in actual) == sorted(expected)
    assert any(row.n_template_subtrees for row in actual)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_local_dataframe(spark, [], SCHEMA)).isEmpty()
