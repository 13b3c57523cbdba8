"""HTML extraction tests. All hosts, pages (even malformed ones) and user comments are synthetic."""

import re
from collections import Counter
from functools import reduce
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adrank.llm import wrappers
from adrank.llm.html_extraction import extract_main_text, learn_wrappers
from adrank.llm.html_tokens import tokenize
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.rows import row_multiset, table

PAGES_SCHEMA = "page_id bigint, url string, html string"
LAYOUTS = {
    "semantic": """<!DOCTYPE html><title>{other}</title><header><h1>Site</h1></header>
        <nav>{links}</nav><main><article><header><h1>{title}</h1></header>{lead}
        <div class="ad-slot">{other}</div>{body}<footer>{other}</footer></article>
        <section id="comments"><article><p>{comment}</p></article></section></main>
        <aside><p>{other}</aside><form><p>{other}<button>Send</button></form>""",
    "named": """<body class="has-sidebar"><form><div class="page with-sidebar">
        <div class="cookieNotice">{other}</div><div class="story"><h1>{title}</h1>
        <div class="part">{lead}</div><div class="promo">{other}</div><div class="part">{body}</div>
        </div><div id="sidebar"><p>{comment}</div></div></form>""",
    "unnamed": """<div>{links}</div><div><p>{terms}</p></div>
        <div><h1>{title}</h1>{lead}{body}<div>Tell your friends.</div><ul>{items}</ul></div>
        <div>{comments}</div><div>{other}</div>""",
    "shifting": """<div>{links}</div>{notice}<div><p>{title}</p>{lead}{body}</div>
        <div>{comments}</div><div><p>{other}</div>""",
    "flat": "<div>{links}</div><h1>{title}</h1>{lead}{body}<div><p>{other}</div><div>{comments}",
    "tabular": """<table><tr><td>{links}<td><h1>{title}</h1>{lead}{body}<td>{other}
        <tr><td colspan=3>{terms}</table>""",
    "numbered": """<div class=b1><h1>Site</h1>{links}</div><div class=b2><h2>{title}</h2>{lead}
        {body}</div><div class=b3>{comments}</div><div class=b4><p>{other}</div><p>{other}""",
    "grid": """<div class=row><p>{other}</div><div class=row><div class=entry-header>
        <h1>{title}</h1></div>{lead}<div class="post with-ads post-{number}000">{body}</div></div>
        <div class=row><p>{other}</div>""",
    "nested": """<article id=post-{number}><h1>{title}</h1><div>{lead}{body}</div>
        <article><p>{other}</article></article><article><h3>{other}</h3></article>""",
}


def make_page(layout, page_number):
    """Generate a page with the given layout and return its HTML and expected article text."""
    rng = Random(f"{layout}{page_number}")

    def random_text(min_words, max_words):
        return generate_text(rng.random(), rng.randint(min_words, max_words))

    tags = rng.choices(["p", "p", "p", "h2", "blockquote"], k=rng.randint(1, 7))
    title = random_text(3, 6)
    lead = random_text(20, 30)
    blocks = [random_text(5, 60) for _ in tags]
    html = LAYOUTS[layout].format(
        number=page_number,
        title=title,
        lead=f"<p>{lead}</p>",
        body="".join(f"<{tag}>{block}</{tag}>" for tag, block in zip(tags, blocks)),
        links=" ".join(
            f'<a href="/{word}">{word}</a>' for word in random_text(3, 9).split()
        ),
        items="".join(
            f'<li><a href="/">{random_text(4, 8)}</a>' for _ in range(rng.randint(1, 4))
        ),
        comments="".join(
            f"<div><h4>{random_text(1, 2)}</h4><p>{random_text(10, 90)}</p></div>"
            for _ in range(page_number % 5)
        ),
        comment=random_text(100, 200),
        other=random_text(5, 15),
        notice="" if page_number % 3 else f"<div><p>{random_text(5, 15)}</div>",
        terms=generate_text("terms", 500),
    )
    return html, " ".join([title, lead, *blocks])


def infer_wrapper(*pages):
    return reduce(wrappers.generalise, (tokenize(html)[0] for html in pages), None)


def extract_texts_by_page(pages, host_wrappers=None):
    return {
        row.page_id: row.text
        for row in extract_main_text(pages, host_wrappers).collect()
    }


@pytest.mark.parametrize(
    ("pages", "expression"),
    [
        (["<h1>a</h1><p>b", "<p>c"], "(<h1>#text</h1>)?<p>#text</p>"),
        (["<ul><li>a<li>b</ul>", "<ul><li>c</ul>"], "<ul>(<li>#text</li>)*</ul>"),
        (["<p>a<p>b", "<p>c<p>d"], "<p>#text</p><p>#text</p>"),
        (
            ["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f"],
            "((<dt>#text</dt>)?(<dd>#text</dd>)?)*",
        ),
    ],
)
def test_mismatches_become_optional_or_repeated_groups(pages, expression):
    assert wrappers.expression(infer_wrapper(*pages)) == expression


HTML_FRAGMENTS_STRATEGY = st.lists(
    st.sampled_from("<div> </div> <p>a <p>b <h2>c</h2> <ul> <li>d </ul> e".split())
)


@given(st.lists(HTML_FRAGMENTS_STRATEGY.map("".join), min_size=2, max_size=6))
@settings(max_examples=300, deadline=None)
def test_merged_partial_wrappers_match_all_training_pages(pages):
    partial_wrappers = (
        wrappers.to_json(infer_wrapper(*subset)) for subset in (pages[::2], pages[1::2])
    )
    wrapper = wrappers.generalise(*map(wrappers.from_json, partial_wrappers))
    assert wrapper.count == len(pages)
    for html in pages:
        assert re.fullmatch(
            wrappers.expression(wrapper), wrappers.expression(tokenize(html)[0])
        )


def test_wrapper_size_is_bounded_for_dissimilar_pages():
    pages = [
        "".join(f'<div class="{name}">x</div>' for name in generate_text(n, 40).split())
        for n in "ab"
    ]
    pages += [
        f'<div class="{generate_text(n, 1)}">{pages[n % 2]}</div>' for n in range(40)
    ]
    assert infer_wrapper(*pages).size <= wrappers.MAX_NODES


def test_wrappers_extract_articles_from_unseen_pages(spark):
    cases = [
        (layout, *make_page(layout, page_number))
        for page_number in range(24)
        for layout in LAYOUTS
    ]
    rows = [
        (n, f"https://{case[0]}.example/{n}", case[1]) for n, case in enumerate(cases)
    ]
    pages = table(spark, PAGES_SCHEMA, rows).repartition(3)
    host_wrappers = learn_wrappers(pages.filter(f"page_id < {12 * len(LAYOUTS)}"))
    assert row_multiset(host_wrappers, "host", "pages") == {
        (f"{layout}.example", 12): 1 for layout in LAYOUTS
    }
    assert extract_texts_by_page(pages, host_wrappers) == {
        n: case[2] for n, case in enumerate(cases)
    }
    # With no wrapper or class/id hints, the site's long terms can be mistaken for the article.
    fallback_texts = extract_texts_by_page(
        pages.filter("url LIKE '%unnamed%'"), host_wrappers.limit(0)
    )
    assert any(text != cases[page_id][2] for page_id, text in fallback_texts.items())


def test_extracts_expected_text_from_edge_case_pages(spark):
    paragraphs = [generate_text(seed, 10) for seed in range(8000)]
    expected_by_html = {
        None: "",
        "": "",
        "just text": "just text",
        "<nav>menu</nav><article></article><div class=ad>advert</div>": "",
        "<P>a &amp;lt; b&#33;\n\t c<BR>d<b>e</b>f &copy 1 < 2<p>g": "a &lt; b! c def © 1 < 2 g",
        '<script>x = "</p>"</script><!-- <p>no --><p title="a>b">yes<style>no': "yes",
        "<p>seen<span hidden>no</span><svg><text>no</text></svg></p></div><p>cut <a": "seen cut",
        "<div>" * 3000 + "deep": "deep",
        "<article><p>" + "<p>".join(paragraphs): " ".join(paragraphs),
    }
    rows = [
        (n, f"http://host{n}.example", html) for n, html in enumerate(expected_by_html)
    ]
    rows += [
        (None, url, "just text")
        for url in (None, "", "not a url", *["//copies.example"] * 5)
    ]
    result = extract_main_text(
        with_conflicting_columns(table(spark, PAGES_SCHEMA, rows))
    )
    assert row_multiset(result) == Counter(
        (page_id, url, expected_by_html[html]) for page_id, url, html in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, PAGES_SCHEMA, [])).isEmpty()
