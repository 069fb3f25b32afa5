"""Tests for wrapper induction and article extraction. All pages are synthetic; some are deliberately malformed."""

import random
import re
from functools import reduce
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastegrid.llm.kernels.articles import extract_article_text
from tastegrid.llm.kernels.markup import read_page
from tastegrid.llm.kernels.wrappers import (
    serialise_wrapper,
    expression,
    generalise,
    load,
)
from tastegrid.llm.queries import html_main_text
from tastegrid.llm.web_pages import extract_main_text, infer_wrappers
from tests.comparing import rows_of
from tests.llm.corpus import generate_text, table, add_conflicting_columns

LAYOUTS = {
    "semantic": "<header><h1>Site</h1></header><nav>{menu}</nav><main><article>{article}<div class='ad'>{aside}</div>"
    "</article><section id=comments>{comments}</section></main><aside>{aside}</aside><footer>{aside}</footer>",
    "classes": "<div class=cookie-notice>We use cookies</div><div class='page has-sidebar'><div class=menu>{menu}</div>"
    "<div class='post post-{seed}'>{article}<form><p>Subscribe</p></form></div><div class=sidebar>{aside}</div></div>",
    "bare": "<div>{menu}</div>{notice}<div><div>{article}<div>Printed on our own paper</div></div>"
    "<div><h3>More</h3>{aside}</div></div><div>" + generate_text(0, 600) + "</div>",
    "tables": "<form><table><tr><td>{menu}<td>{article}<td>{aside}</table></form>",
}


def page(layout: str, seed: int) -> tuple[str, str]:
    """Generate a page and return its HTML and expected article text."""
    rng = random.Random(seed)
    tags = [
        "h1",
        "p",
        *rng.choices(
            ["p", "p", "h2", "blockquote"], k=rng.randint(1, 70 if seed == 5 else 8)
        ),
    ]
    blocks = [
        (tag, generate_text(rng.random(), 4 if tag[0] == "h" else 40)) for tag in tags
    ]
    links = "".join(
        f"<li><a href=/{n}>{generate_text(seed + n, 1)}</a>"
        for n in range(rng.randint(2, 6))
    )
    html = LAYOUTS[layout].format(
        seed=seed,
        menu=f"<ul>{links}</ul>",
        article="".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks),
        aside=generate_text(-seed, 12),
        comments="".join(
            f"<article><p>{generate_text(seed * n, 90)}</p></article>"
            for n in range(rng.randint(0, 9))
        ),
        notice="<div>Closed on Mondays</div>" * (seed % 2),
    )
    return f"<html><head><title>T</title></head><body>{html}</body></html>", " ".join(
        text for _, text in blocks
    )


def induce_page_wrapper(*pages: str):
    return reduce(generalise, map(read_page, pages))


@pytest.mark.parametrize(
    "pages, expected",
    [
        (
            ["<h1>Shop</h1><p>a</p>", "<h1>Shop</h1><p>b</p>"],
            "<h1>#fixed</h1><p>#text</p>",
        ),
        (
            ["<h1>a</h1><p>b</p>", "<h1>c</h1><h2>x</h2><p>d</p>"],
            "<h1>#text</h1>(<h2>#fixed</h2>)?<p>#text</p>",
        ),
        (["<ul><li>a</ul>", "<ul><li>b<li>c<li>d</ul>"], "<ul>(<li>#text</li>)+</ul>"),
        (
            ["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f"],
            "((<dt>#text</dt>)?(<dd>#text</dd>)?)+",
        ),
        (["<h1>a</h1>", "<h1>b</h1><p>c<p>d"], "<h1>#text</h1>(<p>#text</p>)*"),
        (
            ["<div>x</div><div>a</div>", "<div>x</div><div>b</div>"],
            "<div>#fixed</div><div>#text</div>",
        ),
    ],
)
def test_mismatches_generalise_to_text_slots_optionals_and_repetitions(pages, expected):
    assert (
        expression(induce_page_wrapper(*pages))
        == expression(induce_page_wrapper(*reversed(pages)))
        == f"<page>{expected}</page>"
    )


@pytest.mark.parametrize(
    "html, expected",
    [
        ("plain  text\n", "plain text"),
        ("<P>a&amp;lt;<B>b</b>c<br>d&nbsp;&#233;<p>1 < 2", "a&lt;bc d é 1 < 2"),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes</p><p hidden>no',
            "yes",
        ),
        (
            "<article><p><a href=x>all link</a></p><p>same</p><p>same</p></article>",
            "all link same same",
        ),
        ("</div><nav>menu</nav><p>cut <a href='", "cut"),
        ("<nav>menu</nav><article></article><footer>end</footer>", ""),
        ("<div>" * 5000 + "deep" + "</div>" * 5000, "deep"),
        (f"&#{'9' * 5000};&#xD800;", "\N{REPLACEMENT CHARACTER}" * 2),
    ],
    ids=range(8),
)
def test_extracts_text_using_page_as_its_own_wrapper(html, expected):
    assert extract_article_text(read_page(html), read_page(html)) == expected


def test_extracts_articles_from_all_layouts_and_preserves_edge_case_rows(spark):
    site_rows = [
        (f"https://{layout}.example/{seed}", *page(layout, seed))
        for layout in LAYOUTS
        for seed in range(30)
    ]
    paragraphs = [generate_text(seed, 20) for seed in range(3000)]
    edge_cases = [
        *[
            (None, *page("semantic", 40)),
            ("not a url", "", ""),
            ("http://bare.example", None, ""),
        ],
        *[("http://copies.example", *page("classes", 41))] * 9,
        ("//huge.example:80", "<p>" + "<p>".join(paragraphs), " ".join(paragraphs)),
    ]
    pages = add_conflicting_columns(
        table(spark, site_rows + edge_cases, "url string, html string, article string"),
        "site",
        "wrapper",
    )
    result = extract_main_text(pages).collect()
    assert len(result) == len(site_rows + edge_cases) and {
        (row.site, row.wrapper) for row in result
    } == {("site", "wrapper")}
    assert [row.url for row in result if row.text != row.article] == []
    assert extract_main_text(pages.limit(0)).collect() == []


def test_main_text_matches_article_element_on_sample_pages(spark, medium_dir):
    expected = []
    for page_id, html in rows_of(
        spark.read.parquet(f"{medium_dir}/pages.parquet"), "page_id", "html"
    ):
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        expected.append(
            (page_id, " ".join(unescape(re.sub("<[^>]*>", " ", article)).split()))
        )
    assert rows_of(html_main_text(spark, medium_dir), "page_id", "text") == expected


def test_boilerplate_removal_requires_site_wrapper_without_semantic_markup():
    html, article = page("bare", 1)
    assert extract_article_text(read_page(html), read_page(html)) != article
    assert (
        extract_article_text(
            read_page(html),
            induce_page_wrapper(*(page("bare", seed)[0] for seed in range(2, 9))),
        )
        == article
    )


def test_multilevel_wrapper_induction_is_independent_of_partitioning(spark):
    pages = table(
        spark,
        [("http://Bare.example/", page("bare", n)[0]) for n in range(40)],
        "url string, html string",
    )
    [(host, wrapper)] = rows_of(infer_wrappers(pages, fan_in=4))
    assert host == "bare.example" and load(wrapper).n_seen == 40
    assert rows_of(infer_wrappers(pages.repartition(3), fan_in=4)) == [(host, wrapper)]


def test_wrapper_size_limit_prunes_rare_nodes():
    pages = [
        f"<article><p>{i}</p><div class={'x' * i}>rare</div></article>"
        for i in range(1, 200)
    ]
    wrapper = load(serialise_wrapper(induce_page_wrapper(*pages), max_parts=20))
    assert expression(wrapper).count("</") <= 20
    assert extract_article_text(read_page(pages[6]), wrapper) == "7 rare"


TAG_SOUP_STRATEGY = st.lists(
    st.sampled_from(
        "<p> </p> <div> </div> <li> <nav> <a\thref> </a> <table> <td> x y < &".split(
            " "
        )
    )
)


@settings(deadline=None)
@given(st.lists(TAG_SOUP_STRATEGY.map("".join), min_size=1, max_size=5))
def test_malformed_html_yields_normalised_text_without_tags(pages):
    wrapper = load(serialise_wrapper(induce_page_wrapper(*pages), 4000))
    for text in (extract_article_text(read_page(html), wrapper) for html in pages):
        assert text == " ".join(text.split()) and ">" not in text
