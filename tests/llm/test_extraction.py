"""Tests for article extraction on synthetic sites with known ground-truth text."""

import re
from html import escape, unescape
from random import Random
from unittest.mock import Mock

import pytest

from tests.building import create_dataframe
from tests.comparison import assert_same_rows
from tests.llm.corpus import random_text, read_sample_rows, with_conflicting_columns
from tillhouse.llm import queries, wrapper
from tillhouse.llm.extraction import COHORT_CHARS, extract_main_text
from tillhouse.llm.html_tree import parse
from tillhouse.llm.tables import TABLE_SCHEMAS
from tillhouse.llm.wrapper import extract_articles

# {fixed} is constant across a site, {other} varies per page and {maybe} appears on only some pages.
LAYOUTS = {
    "semantic": """<header><h1>{fixed}</h1></header><nav>{menu}</nav>{maybe}<main><article>
        <header><h1>{title}</h1>{other}</header>{first}<aside>{other}</aside>{rest}</article>
        <section id=comments><article><p>{long}</article></section></main>
        <footer>{other}</footer>""",
    "named": """<form><div class="page has-sidebar"><div id="topMenu">{menu}</div>{maybe}
        <div class=post><h1>{title}</h1>{first}<div class='ad-box'>{other}</div>{rest}</div>
        <div class=sidebar>{long}</div><div style="display: none">{other}</div></div></form>""",
    "nameless": """<div>{fixed}</div>{maybe}<div>{menu}</div><div><div><h1>{title}</h1>{first}
        <div>{fixed}</div>{rest}<p>{fixed}</p></div><div><div>{other}</div></div></div>
        <div>{fixed} {other}</div>""",
    "obscure": """<div class=k1>{menu}</div>{maybe}<div class=k2><h1>{title}</h1></div>
        <div class=k3>{first}{rest}</div><div class=k4>{other}</div><div class=k5>{fixed}</div>""",
    "discussed": """<div class=a>{menu}</div><div class=b><h1>{title}</h1>{first}{rest}</div>
        <div class=c><h3>{fixed}</h3><div class=d><p>{long}</p></div></div>{maybe}""",
    "table": """<table><tr><td colspan=2>{fixed}<tr><td>{menu}<td><h1>{title}</h1>{first}{rest}
        <tr><td>{other}</table>{maybe}""",
}


def generate_site(layout, n_pages, seed=0):
    """Yield (HTML, expected article text) pairs for a synthetic site."""
    rng = Random(seed)
    boilerplate = random_text(rng, 30)
    notice = f"<div><p>{random_text(rng, 200)}</p></div>"
    for page_index in range(n_pages):
        title, *paragraphs = (
            random_text(rng, n) + " <&>" for n in [5, *[40] * rng.randint(2, 6)]
        )
        first, *rest = (f"<p>{escape(text)}</p>" for text in paragraphs)
        html = LAYOUTS[layout].format(
            fixed=boilerplate,
            other=random_text(rng, 8),
            long=random_text(rng, 250),
            maybe=notice * (page_index % 3 > 0),
            menu="".join(
                f"<a href='/{n}'>{random_text(rng, 2)}</a> "
                for n in range(rng.randint(3, 9))
            ),
            title=escape(title),
            first=first,
            rest="".join(rest),
        )
        yield html, " ".join([title, *paragraphs])


def extract(*htmls):
    return extract_articles([parse(html) for html in htmls])


def generate_near_duplicate_pages(layout, n_copies):
    """Yield (HTML, expected article text) pairs that each add a unique line to the same article."""
    html, article = next(generate_site(layout, 1))
    for copy_index in range(n_copies):
        unique_line = f"Ref {copy_index}"
        head, title_end, body = html.rpartition("</h1>")
        page = head + title_end + body.replace("<p>", f"<p>{unique_line}</p><p>", 1)
        yield page, article.replace("<&>", f"<&> {unique_line}", 1)


def assert_host_is_extracted(spark, pages, **options):
    rows = [(page_id, "//host.example", *page) for page_id, page in enumerate(pages)]
    extracted_df = extract_main_text(
        create_dataframe(spark, TABLE_SCHEMAS["pages"], [row[:3] for row in rows]),
        **options,
    )
    assert_same_rows(
        extracted_df, [(page_id, url, text) for page_id, url, _, text in rows]
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    htmls, articles = zip(*generate_site(layout, 12))
    assert extract(*htmls) == list(articles)


def test_detecting_unmarked_boilerplate_requires_multiple_pages():
    htmls, articles = zip(*generate_site("nameless", 6))
    assert extract(htmls[1]) != [articles[1]]
    assert extract(*htmls)[1] == articles[1]


def test_duplicate_articles_are_not_treated_as_boilerplate():
    (html, article), (other_html, other_article) = generate_site("semantic", 2)
    assert extract(*[html] * 9) == [article] * 9
    assert extract(*[html] * 9, other_html) == [article] * 9 + [other_article]
    word = article.split()[20]
    assert extract(html, html.replace(word, "new")) == [
        article,
        article.replace(word, "new"),
    ]


@pytest.mark.parametrize("layout", ["semantic", "named"])
@pytest.mark.parametrize("copies", [3, 48])
def test_preserves_article_in_near_duplicate_pages(layout, copies):
    htmls, articles = zip(*generate_near_duplicate_pages(layout, copies))
    assert extract(*htmls) == list(articles)


def test_short_articles_with_long_boilerplate_are_not_treated_as_duplicates():
    rng = Random(2)
    notice = random_text(rng, 900)
    articles = [(random_text(rng, 4), random_text(rng, 25)) for _ in range(6)]
    htmls = [f"<h1>{title}</h1><p>{text}<p>{notice}" for title, text in articles]
    assert extract(*htmls) == list(map(" ".join, articles))


def test_handles_hot_host_with_only_near_duplicate_pages(spark):
    assert_host_is_extracted(spark, generate_near_duplicate_pages("semantic", 200))


def test_host_level_check_preserves_quote_shared_by_entire_cohort(spark, split_joins):
    rng = Random(3)
    quote = random_text(rng, 40)
    page_paragraphs = [
        [random_text(rng, 60), quote if n % 10 else random_text(rng, 40)]
        for n in range(200)
    ]
    pages = [
        ("<article><p>" + "<p>".join(texts), " ".join(texts))
        for texts in page_paragraphs
    ]
    assert_host_is_extracted(spark, pages, cohort_pages=12)


@pytest.mark.parametrize(
    "tag, lengths",
    [
        ("div", [32] * 6),
        ("div", [40, 90]),
        ("div", [40, 2, 3, 4, 5, 6]),
        ("p", [40, 2, 33, 70, 31, 100]),
    ],
)
def test_removes_unmarked_trailing_notice_regardless_of_section_count(tag, lengths):
    rng = Random(4)
    notice = random_text(rng, 30)
    htmls = []
    articles = []
    for n_sections in lengths:
        title, sections = random_text(rng, 5), [
            (random_text(rng, 3), random_text(rng, 25)) for _ in range(n_sections)
        ]
        body = "".join(f"<h2>{heading}</h2><p>{text}</p>" for heading, text in sections)
        htmls.append(f"<div><h1>{title}</h1>{body}<{tag}>{notice}</{tag}></div>")
        articles.append(" ".join([title, *map(" ".join, sections)]))
    assert extract(*htmls) == articles


@pytest.mark.parametrize("n_pages", [7, 13])
def test_removes_boilerplate_from_last_pages_of_oversized_cohort(spark, n_pages):
    padding = f"<!--{'x' * (COHORT_CHARS // 6)}-->"
    pages = [
        (html + padding, article)
        for html, article in generate_site("nameless", n_pages)
    ]
    assert_host_is_extracted(spark, pages)


def test_aligns_deeply_nested_pages_without_comparing_all_node_pairs(monkeypatch):
    def build_nested_divs(depth):
        return (
            f"<div>{build_nested_divs(depth - 1)}</div>" * 2
            if depth
            else "always the same"
        )

    score_spy = Mock(wraps=wrapper._score)
    monkeypatch.setattr(wrapper, "_score", score_spy)
    assert extract(
        f"{build_nested_divs(8)}<p>one", f"{build_nested_divs(8)}<p>two"
    ) == ["one", "two"]
    assert score_spy.call_count < 100 * 2**9


# The malformed HTML below is synthetic test data.
@pytest.mark.parametrize(
    "html, text",
    [
        ("<p>un<b>bro</i>ken<br>line<p> two\n\t words</P>", "unbroken line two words"),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#x41; &amp &am <b>&l</b>t;",
            "<p> &amp; éA & &am &lt;",
        ),
        ("<title>t</title><script>x='</p>'</script><!-- <p>c --><p>a<style>p{}", "a"),
        ("<p title='1 > 0' x=y'z>1 < 2 <3</p><p", "1 < 2 <3"),
        (
            "<p>see <a href=x>this</a> and that<p><a href=y>end</a>",
            "see this and that end",
        ),
        ("<p>a <span class=ad>b <span>c</span> d</span> e<svg/> f", "a e f"),
        ("<p>a <span class=ad>never closed<p>b", "a b"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<h2>a</h2><p>b</p>" * 5000, " ".join("ab" * 5000)),
        ("<p>a" + "<x y='" * 20_000, "a"),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=range(12),
)
def test_parses_html_like_a_browser(html, text):
    assert extract(html) == [text]


def test_handles_host_skew_and_edge_case_rows(spark, split_joins, many_partitions):
    hot_host_pages = [
        ("https://u@Hot.example:8/", *page) for page in generate_site("nameless", 120)
    ]
    small_host_pages = [
        ("http://small.example/x?y", *page)
        for page in generate_site("table", 8, seed=1)
    ]
    edge_cases = [
        (None, "<p>a", "a"),
        ("no url", "<p>b", "b"),
        ("//c", None, ""),
        ("//c", "", ""),
    ]
    rows = [
        (page_id, *page)
        for page_id, page in enumerate(hot_host_pages + small_host_pages + edge_cases)
    ]
    rows += [rows[0], (None, *rows[1][1:])]
    pages_df = with_conflicting_columns(
        create_dataframe(spark, TABLE_SCHEMAS["pages"], [row[:3] for row in rows])
    )
    expected = [(page_id, url, text) for page_id, url, _, text in rows]
    assert_same_rows(extract_main_text(pages_df, cohort_pages=20), expected)
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_page_texts_matches_reference_on_sample_pages(spark, larger_folder):
    expected = []
    for page_id, url, html in read_sample_rows(
        larger_folder, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, larger_folder), expected)
