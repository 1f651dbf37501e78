"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stowline.llm import html_extraction, queries
from stowline.llm.html_extraction import find_best_region, main_text
from stowline.llm.html_tokens import PROSE
from stowline.llm.inputs import read_corpus_table
from tests.llm.support import make_numbered_text, with_conflicting_columns
from tests.support import collect_by_key, create_df, collect_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
LABELLED_SCHEMA = "html string, text string"


@pytest.fixture(scope="module")
def weights(spark, data_dir):
    pages = read_corpus_table(spark, data_dir, "pages")
    return html_extraction.learn_weights(html_extraction.label_from_markup(pages))


def extract_article_text(page):
    """Extract the expected text with a regex; the sample pages contain one simple article."""
    article = re.search("<article>(.*)</article>", page or "", re.DOTALL)
    blocks = (
        re.split("</?(?:p|h1|br)>", article[1].replace("<b>", "")) if article else []
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


@settings(database=None)
@given(st.lists(st.integers(-5, 5)))
def test_best_region_is_maximum_subarray(scores):
    start, end = find_best_region(scores)
    sums = [
        sum(scores[a:b]) for a in range(len(scores)) for b in range(a, len(scores) + 1)
    ]
    assert sum(scores[start:end]) == max(sums, default=0)


def test_best_region_returns_first_on_tie():
    assert find_best_region([-1, 3, -9, 3]) == (1, 2)


def test_query_extracts_article_text(spark, data_dir, sample):
    rows = collect_by_key(queries.page_texts(spark, data_dir), "page_id")
    expected = {
        page["page_id"]: extract_article_text(page["html"]) for page in sample("pages")
    }
    assert {page_id: row["text"] for page_id, row in rows.items()} == expected
    assert all(row["n_chars"] == len(row["text"]) for row in rows.values())


def test_learns_layout_without_semantic_markup_from_labelled_pages(spark):
    rng = Random(3)

    def make_page():
        lines = [
            make_numbered_text(f"line{i}w", rng.randrange(2, 40)) for i in range(8)
        ]
        body = "".join(f"<div><div>{line}</div></div>" for line in lines)
        aside = f"<h4>{make_numbered_text('teaser', 9)}</h4>"
        return f"{aside}<blockquote>{body}</blockquote>{aside}", "\n".join(lines)

    trained = html_extraction.learn_weights(
        create_df(spark, LABELLED_SCHEMA, [make_page() for _ in range(300)])
    )
    untrained = html_extraction.learn_weights(
        create_df(spark, LABELLED_SCHEMA, [(None, None)])
    )
    assert trained[PROSE] > 0 > trained["div"] > trained["blockquote"]
    held_out = [make_page() for _ in range(20)]
    assert all(main_text(page, trained) == text for page, text in held_out)
    assert not all(main_text(page, untrained) == text for page, text in held_out)


@pytest.mark.parametrize("container", ["article", "main", "div"])
def test_removes_boilerplate_in_unseen_layouts(weights, container):
    first = make_numbered_text("a", 40)
    second = make_numbered_text("b", 40)
    boilerplate = make_numbered_text("chatter", 300)
    page = f"""<title>T</title><script>x = "</p><p>hidden"</script>
        <header><h1>Site</h1></header><div id="cookie-notice"><p>{boilerplate}</div>
        <ul><li><a href="/">Home</a><li><a href="/x">News</a></ul>
        <{container} class="post has-sidebar"><h1>A &amp;amp; B&#33;</h1>
          <p title="a > b">{first} in<b>li</b>ne\n <a href=x>link</a></p><!-- <p>unseen -->
          <div class="ad-slot"><p>{boilerplate}</p></div><form><label>Mail</label></form>
          <p>{second} 1 < 2<br>end</p></{container}>
        <section class="comments"><article><p>{boilerplate}</p></article></section>
        <aside>{boilerplate}</aside><footer>{boilerplate}"""
    assert (
        main_text(page, weights)
        == f"A &amp; B!\n{first} inline link\n{second} 1 < 2\nend"
    )


@pytest.mark.parametrize(
    "wrapper", ["<form>", '<form><div class="content-sidebar-wrap">']
)
@pytest.mark.parametrize("end", ["</form>", ""])
def test_extracts_article_inside_boilerplate_like_wrapper(weights, wrapper, end):
    article_text = make_numbered_text("a", 40)
    boilerplate = make_numbered_text("chatter", 300)
    page = f"""{wrapper}<div class="header"><h1>Site</h1><p>Its motto</p></div>
        <article><h1>Headline</h1><p>{article_text}</p></article>
        <div class="comments"><p>{boilerplate}</p></div>{end}"""
    assert main_text(page, weights) == f"Headline\n{article_text}"


@pytest.mark.parametrize(
    "name", ["cookieBanner", "AdSlot", "sideBar", "userComments", "NOTICE"]
)
def test_matches_boilerplate_class_names_in_any_casing(weights, name):
    first = make_numbered_text("a", 40)
    second = make_numbered_text("b", 40)
    page = f"""<div class="storyBody hasSidebar css-kAdXyz"><p>{first}</p>
        <div CLASS="{name}"><p>{make_numbered_text("chatter", 300)}</p></div><p>{second}</p></div>"""
    assert main_text(page, weights) == f"{first}\n{second}"


def test_large_boilerplate_is_not_treated_as_wrapper(weights):
    boilerplate = make_numbered_text("chatter", 300)
    modal = f'<div class="modal"><h1>Subscribe</h1><p>{boilerplate}</p></div>'
    assert (
        main_text(f"{modal}<article><p>Short news</p></article>", weights)
        == "Short news"
    )
    assert main_text(f"<form><p>{boilerplate}</p></form>", weights) == ""


def test_extract_handles_edge_cases(spark, weights):
    long_text = make_numbered_text("w", 200_000)
    cases = [
        (None, ""),
        ("", ""),
        ("plain  text", "plain text"),
        ("<p>cut off<a href='", "cut off"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        ("<div>" * 50_000 + long_text + "</span>" * 50_000, long_text),
    ]
    rows = [(i, "url", page) for i, (page, _) in enumerate(cases)] + [
        (None, None, "<p>x")
    ] * 2
    expected = [(i, "url", text) for i, (_, text) in enumerate(cases)] + [
        (None, None, "x")
    ] * 2
    result = html_extraction.extract(
        with_conflicting_columns(create_df(spark, PAGES_SCHEMA, rows)), weights
    )
    assert collect_tuples(result) == collect_tuples(
        create_df(spark, PAGES_SCHEMA, expected)
    )
    empty_df = html_extraction.sample_pages(create_df(spark, PAGES_SCHEMA))
    assert html_extraction.extract(empty_df, weights).isEmpty()
