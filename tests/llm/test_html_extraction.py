"""Tests for HTML text extraction. All pages, sites and reader comments are synthetic."""

import html
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.html_article import extract_article_text
from tallyhouse.llm.html_extraction import extract_main_text
from tallyhouse.llm.html_tree import Page
from tallyhouse.llm.queries import page_texts
from tallyhouse.sources.memory import from_rows
from tests.helpers import collect_multiset, collect_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)

HTML_FRAGMENTS = (
    "< > </ <!-- = ' <p> <li> </div> <div> <a> </a> <svg> </svg> <h1> x &".split()
)


def create_pages_df(spark, rows):
    return from_rows(spark, rows, "url string, html string").repartition(3)


def extract_texts_by_url(spark, rows):
    return dict(
        collect_tuples(
            extract_main_text(create_pages_df(spark, rows)).select("url", "text")
        )
    )


def build_unlabelled_page(*paragraphs):
    """Build a page whose boilerplate can only be detected by its repetition across pages."""
    article = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"<body><div>{generate_text('top', 60)}</div>{article}<p>{generate_text('bottom', 40)}</p></body>"


@pytest.mark.parametrize(
    "source, expected",
    [
        ("plain  text", "plain text"),
        ("<p>a <b>b</b>c\n\td</p><p>e<br>f", "a bc d\ne\nf"),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#x1F600;&nbsp;&am 1 < 2",
            "<p> &amp; é😀 &am 1 < 2",
        ),
        (
            '<title>t</title><script>"</p><p>x"</script><style>p{}</style><p>a<!-- <p>b -->',
            "a",
        ),
        ("<p title='a>b' data-x=\"<\">c</p><script>never closed<p>d", "c"),
        ("<article><h1>T</h1><p><b>a<br><p>b</article><div>after</div>", "T\na\nb"),
        (
            "<article><header><h1>T</h1></header><p>a<footer>tags</footer></article>",
            "T\na",
        ),
        (
            "<header><h1><a href=/>Site</a></h1></header><nav>n</nav><p>a<aside>s</aside>",
            "a",
        ),
        (
            "<main><p>a<div class='top-ad'>buy</div><form>mail<input></form><p>b</main>",
            "a\nb",
        ),
        (
            "<p>a<span hidden>x</span>b<button>go</button><div style='display: none'>y</div>",
            "ab",
        ),
        ("<form><div class=has-sidebar><h1>T</h1><p>a</div></form>", "T\na"),
        ("<body class='with-sidebar'><p>a<p>b", "a\nb"),
        (
            "<article><p>a</article><div id=comments><article><p>long comment</article></div>",
            "a",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></article>",
            "a\nb\nc\nd",
        ),
        ("<div><a>Home</a></div><div><h1>T</h1><p>story</div><div>x</div>", "T\nstory"),
        (
            "<main><div class=adSlot>buy</div><div class='text no-ads'><p>a</div></main>",
            "a",
        ),
        (
            "<div><div><h1>T</h1><p>lead</div><div><div><p>the story</div>",
            "T\nlead\nthe story",
        ),
        (
            "<div><h1>T</h1><p>story</div><div><div><p>nice</div><div><p>poor</div>",
            "T\nstory",
        ),
        (
            "<section><h1>T</h1><p>the story</section><section><p>b</section>",
            "T\nthe story\nb",
        ),
        (
            "<div class=a><p>one</div><div class=b><p>x</div><div class=a><p>two",
            "one\nx\ntwo",
        ),
        ("<table><tr><td>side<td>the story<br>goes on</table>", "the story\ngoes on"),
        ("<b><p>a</b>b</p></div></p>c", "ab\nc"),
        pytest.param("<div>" * 20_000 + "deep", "deep", id="deep"),
        pytest.param("&#" + "9" * 5000 + ";", "\ufffd", id="endless reference"),
    ],
)
def test_extracts_article_from_single_page(source, expected):
    assert extract_article_text(Page(source)) == expected


@settings(max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_non_empty_blocks(fragments):
    text = extract_article_text(Page("".join(fragments)))
    assert not text or all(
        block and block == block.strip() for block in text.split("\n")
    )


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = Counter()
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        parts = re.split("<[^>]*>", article)
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected[page["page_id"], page["url"], text, len(text)] += 1
    assert collect_multiset(page_texts(spark, sample_dir)) == expected


def test_detects_and_removes_boilerplate_per_host(spark, without_broadcasts):
    articles = {
        f"https://News.example:80/{n}": [generate_text(n, 9), generate_text(-n, 8)]
        for n in range(1, 40)
    }
    for url in list(articles)[:10]:
        articles[url].append("A sentence that several articles have.")
    rows = [
        (url, build_unlabelled_page(*paragraphs))
        for url, paragraphs in articles.items()
    ]
    texts = extract_texts_by_url(
        spark, [*rows, ("http://alone.example/", build_unlabelled_page("own"))]
    )
    assert (
        texts.pop("http://alone.example/")
        == f"{generate_text('top', 60)}\nown\n{generate_text('bottom', 40)}"
    )
    assert texts == {url: "\n".join(paragraphs) for url, paragraphs in articles.items()}


def test_removes_rotating_boilerplate_inside_articles(spark):
    rows = [
        (
            f"//a.example/{n}",
            f"<article><p>{generate_text(n, 9)}<div class=x7>Offer {n % 4}</div><p>{n}",
        )
        for n in range(20)
    ]
    expected = {f"//a.example/{n}": f"{generate_text(n, 9)}\n{n}" for n in range(20)}
    assert extract_texts_by_url(spark, rows) == expected


@pytest.mark.parametrize("joined", [False, True])
def test_removes_low_frequency_boilerplate_on_large_host(spark, request, joined):
    def build_page(n, widget_text):
        return f"<article><p>{generate_text(n, 9)}<div class=x7>{widget_text}</div><p>Saying {n % 120}"

    if joined:
        request.getfixturevalue("without_broadcasts")
    # Each offer appears on 10 pages, under 1% of the host's pages. The "Saying" paragraphs
    # repeat just as often, but are kept because they are prose.
    rows = [
        (f"//a.example/{n}", build_page(n, f"Offer {n % 120}")) for n in range(1200)
    ]
    expected = {
        f"//a.example/{n}": f"{generate_text(n, 9)}\nSaying {n % 120}"
        for n in range(1200)
    }
    rows.append(("//a.example/copy", f"<nav>Home</nav>{build_page(0, 'Offer 0')}"))
    expected["//a.example/copy"] = expected["//a.example/0"]
    for url, widget_text in [
        ("//a.example/own", "A box of its own"),
        ("//b.example/0", "Offer 0"),
    ]:
        rows.append((url, build_page(0, widget_text)))
        expected[url] = f"{generate_text(0, 9)}\n{widget_text}\nSaying 0"
    assert extract_texts_by_url(spark, rows) == expected


def test_removes_container_with_boilerplate_heading(spark):
    def build_page(n):
        comments = f"<div><h3>Readers say</h3><p>{generate_text(-n, 5)}</div>"
        return f"<div><h1>{n}</h1><p>{generate_text(n, 30)}</p>{comments}</div>"

    texts = extract_texts_by_url(
        spark, [(f"//a.example/{n}", build_page(n)) for n in range(1, 6)]
    )
    assert texts == {
        f"//a.example/{n}": f"{n}\n{generate_text(n, 30)}" for n in range(1, 6)
    }


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    articles = [generate_text(min(n, 3), 20) for n in range(50)]
    rows = [
        (f"http://a.example/{n}", build_unlabelled_page(article))
        for n, article in enumerate(articles)
    ]
    assert Counter(extract_texts_by_url(spark, rows).values()) == Counter(articles)


def test_handles_edge_cases_and_preserves_extra_columns(spark):
    long_page = "<p>" + LONG_TEXT.replace("\n", "<p>")
    rows = [
        (None, None),
        ("http://a.example", None),
        ("", ""),
        (None, "<p>a"),
        ("no url", "<p>b"),
    ]
    rows += [("http://a.example", long_page)] * 3
    extracted_df = extract_main_text(
        with_conflicting_columns(create_pages_df(spark, rows), "text", "recurring")
    )
    assert collect_multiset(extracted_df.select("text")) == {
        ("",): 3,
        ("a",): 1,
        ("b",): 1,
        (LONG_TEXT,): 3,
    }
    assert_conflicting_columns_preserved(extracted_df)


def test_empty_input_returns_empty_result(spark):
    assert extract_main_text(create_pages_df(spark, [])).isEmpty()
