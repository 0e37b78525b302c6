import html
import random
import re
from itertools import combinations, product

import pytest

from aerolake.llm.html_blocks import parse_blocks
from aerolake.llm.html_extraction import (
    PRIOR_SHAPE_MODEL,
    extract_main_text,
    fit_shape_model,
    extract_page_text,
)
from aerolake.llm.min_cut import minimum_cut
from aerolake.llm.queries import page_main_texts
from aerolake.llm.tables import read_corpus_table
from tests.llm.corpora import make_df, generate_text, with_colliding_columns
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id long, url string, html string"

# The pages, notices and reader comments are synthetic test data.
ARTICLE = [
    "The title",
    f"{generate_text(1, 60)}.",
    "Short.",
    "Only a link",
    f"{generate_text(2, 45)}.",
]
BODY = "<h1>{}</h1><p>{}<p>{}<p><a href=x>{}</a></p><p>{}</p>".format(*ARTICLE)
MENU = "<ul>" + "<li><a href='/a>b'>Some place</a>" * 5 + "</ul>"
BOILERPLATE_HTML = f"<p>{generate_text(3, 70)}.</p>"
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{BODY}
        <div class="ad-slot">Buy this now.</div>{MENU}<footer>Posted today</footer></article>
        <section id="comments"><article>{BOILERPLATE_HTML * 3}</article></section></main>
        <aside>{BOILERPLATE_HTML}</aside><form><label>Mail</label><button>Go</button></form>""",
    "classes": f"""<body class="sidebar"><div class="cookieNotice">We use cookies.</div>
        <div class="wrap has-sidebar"><div class=post-content>{BODY}</div>
        <div class="sidebar">{BOILERPLATE_HTML}</div></div>
        <div class="comment"><div class="content">{BOILERPLATE_HTML}""",
    "bare": f"<div>{MENU}</div><div><div>{BODY}</div></div><div><div>Made by us, 2020</div></div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<tr><td>Imprint | <a href=y>Contact us</a></table>",
    "one_form": f"""<form id=page><nav>{MENU}</nav><div class=content>{BODY}</div>
        <div class=footer>Made by us, 2020</div></form>""",
    "misnamed_wrappers": f"""<div class=header><h1>Site</h1></div><div class=content-sidebar-wrap>
        <article class="post comments-open">{BODY}</article><div class=sidebar>{BOILERPLATE_HTML}""",
    "anchored_heading": f"<article>{BODY.replace('<h1>', '<h1 id=related-work>')}</article>",
    "inline_advert": f"<article>{BODY.replace('<p>', '<p><span class=ad>Buy now.</span>', 1)}",
}


@pytest.fixture(scope="module")
def fitted(spark, sample_dir):
    return fit_shape_model(read_corpus_table(spark, sample_dir, "pages"))


def test_minimum_cut_matches_brute_force():
    rng = random.Random(7)
    for _ in range(100):
        gains = [rng.randint(-9, 9) for _ in range(7)]
        pairs = rng.sample(list(combinations(range(7), 2)), 9)
        edges = [(*pair, rng.randint(0, 6)) for pair in pairs]

        def score_labels(labels):
            cut_weight = sum(
                weight for src, dst, weight in edges if labels[src] != labels[dst]
            )
            return sum(
                gain * label for gain, label in zip(gains, labels)
            ) - cut_weight, -sum(labels)

        assert tuple(minimum_cut(gains, edges)) == max(
            product([False, True], repeat=7), key=score_labels
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(fitted, layout):
    assert fitted is not PRIOR_SHAPE_MODEL
    for model in (PRIOR_SHAPE_MODEL, fitted):
        assert extract_page_text(LAYOUTS[layout], model).split("\n") == ARTICLE


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (f"<div class=comments>{BOILERPLATE_HTML * 3}</div>", []),
        (f"<div class=header><h1>Site</h1>{MENU}</div>", []),
        (f"<footer><h1>About us</h1>{BOILERPLATE_HTML}</footer>", []),
        ("<form><h1>Sign in</h1><p>Enter the code that we sent you.</p></form>", []),
        (
            f"<article>{BODY}</article><div class=comments><h1>Replies</h1>{BOILERPLATE_HTML * 9}",
            ARTICLE,
        ),
    ],
    ids=["comments", "header", "footer", "form", "long_thread"],
)
def test_drops_boilerplate_even_when_it_dominates_page(page, blocks):
    assert extract_page_text(page).splitlines() == blocks


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<title>t</title><script>a='</p>'</script><style>b{}</style><!-- <p>c -->d",
            ["d"],
        ),
        (
            "<P>a<B>b</b>\n c<br>d<p>&lt;e&gt; &amp;amp; &#233;&nbsp;f",
            ["ab c d", "<e> &amp; é f"],
        ),
        (
            "1 < 2</i><div>x<p hidden>y</p>z</div><svg/>w<select><option>v",
            ["1 < 2", "x", "z", "w"],
        ),
        ("a<img alt='>'>b<a href='cut", ["ab"]),
    ],
)
def test_parses_blocks_from_malformed_html(markup, blocks):
    assert [block.text for block in parse_blocks(markup)] == blocks


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_corpus_table(spark, sample_dir, "pages").collect():
        blocks = re.search("(?s)<article>(.*)</article>", page.html)[1].split("<p>")
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, texts))
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(page_main_texts(spark, sample_dir), expected)


def test_edge_case_rows(spark):
    cases = [
        (1, None, None, ""),
        (None, "u", "", ""),
        (2, "u", f"<nav>{MENU}</nav>", ""),
        (3, "u", "Plain 🙂", "Plain 🙂"),
        (3, "u", "Plain 🙂", "Plain 🙂"),
        (4, "u", "<article>" + "<p>Line." * 20_000, "\n".join(["Line."] * 20_000)),
        (5, "u", "<article>" + "<div>" * 5_000 + "Deep.", "Deep."),
    ]
    pages_df = with_colliding_columns(make_df(spark, cases, PAGES_SCHEMA))
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert_same_rows(extract_main_text(pages_df, fit_shape_model(pages_df)), expected)


def test_empty_table(spark):
    pages_df = make_df(spark, [], PAGES_SCHEMA)
    assert extract_main_text(pages_df, fit_shape_model(pages_df)).collect() == []
