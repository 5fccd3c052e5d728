"""Test main text extraction across HTML layouts. All pages, including malformed ones, are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from repcadence.llm import html_extraction
from repcadence.llm.html_extraction import (
    TokenWeights,
    best_stretch,
    extract_main_text,
    label_by_landmarks,
    fit_token_weights,
    extract_page_text,
)
from repcadence.session import create_local_df
from tests.comparing import to_sorted_tuples
from tests.llm.samples import add_conflicting_columns, generate_text

ONE, TWO, NOISE, LONG = (
    generate_text(words, words, per_line=words) for words in (60, 40, 90, 100_000)
)
MENU_HTML = "<ul>" + '<li><a href="/x?a>b">Other page</a></li>' * 6 + "</ul>"
EXPECTED_TEXT_BY_HTML = {
    None: "",
    "": "",
    "just text": "just text",
    f"<html><head><title>Title</title></head><body><nav>{NOISE}</nav></body>": "",
    f"<article><p>{LONG}</article>": LONG,
    f"""<header><h1>Site</h1>{MENU_HTML}</header><div id=cookie-notice>{NOISE}</div><div>{NOISE}</div>
    <main><article><header><h1>Hi</h1></header><p>{ONE}</p><div class="ad slot"><p>{NOISE}</div>
    <form><label>Mail<input></label></form><p><b>{TWO}<br><p>End</p><footer>Tags</footer></article>
    <section id="comments"><article><p>{NOISE}</p></article></section></main><aside>{NOISE}""": (
        f"Hi {ONE} {TWO} End"
    ),
    f"""<body class="sidebar"><div>{MENU_HTML}</div><div class="has-sidebar"><div><h2>Hi</h2><p>{ONE}
    <a href=x>see</a></p><p>{TWO}</p></div><div class=sidebar>{NOISE}</div></div>
    <div><div>{MENU_HTML}</div><div>Small print</div></div>""": f"Hi {ONE} see {TWO}",
    """<ARTICLE><script>var x = "</p><p>no";</script><style>p {}</style><!-- <p>no</p> -->
    <p>a &amp;lt; b&#233;&#x20AC; 1 < 2\n\t un<i>bro</i>ken</p>
    <p hidden>no</p><p>next</ARTICLE>""": (
        "a &lt; bé€ 1 < 2 unbroken next"
    ),
    "<p>kept &#" + "9" * 5_000 + ";</p></div></b>" + "<a " * 30_000: "kept �",
    "<p>kept<![odd]><!-- never closed" + "<!-- x" * 30_000: "kept",
    f"""<a href="#top">Skip</a><form id=page><header><h1>Site</h1>{MENU_HTML}</header>
    <div><p>{ONE}</p></div><div class=sidebar>{NOISE}</div></form>""": ONE,
    f"<div class=content-sidebar-wrap><article><p>{ONE}</article><aside>{NOISE}</aside></div>": ONE,
    f'<article class="post comments-open"><p>{ONE}<div id=comments>{NOISE}</div></article>': ONE,
    f"""<div><h1>Hi</h1><p>{ONE}</p></div><div><h2>Next</h2><p>{TWO}</p></div>
    <div><h2>Last</h2><p>{TWO}</p></div><div>Imprint</div>""": f"Hi {ONE} Next {TWO} Last {TWO}",
    f"<div><h1>Site</h1><p>Its motto</p></div><form><article><p>{ONE}</article></form>": ONE,
    f"<article><p>Short story</article><form><p>{ONE}<input></form>": "Short story",
    f"<div>{MENU_HTML}</div><div><p>Lead<p>{ONE}<h2>Next</h2><p>{TWO}</div>": f"Lead {ONE} Next {TWO}",
    "<div class=header><h1>Site</h1></div><article></article>": "",
    f"<article></article><section id=comments><article><p>{NOISE}</article></section>": "",
}
# Layouts where a heuristic could mistake the article for boilerplate; {} is the article placeholder.
LAYOUT_TEMPLATES = (
    "<form id=page><article>{}</article></form>",
    "Loading<form id=page><nav>" + MENU_HTML + "</nav><article>{}</article></form>",
    "<div>Loading</div><form><div class=content-sidebar-wrap><main>{}</main></div></form>",
    "Loading<form id=page><div>" + MENU_HTML + "</div><div>{}</div></form>",
    '<article><section id="related-work">{}</section></article><div class=relatedPosts>More</div>',
    "<article><section id=cookies>{}</section></article>",
    "<div>"
    + MENU_HTML
    + '</div><div class="post social-policy">{}</div><div>© Invented Press</div>',
    '<div class="social-policy">{}</div><div class="comment-list"><article>' + NOISE,
    "<table><tr><td>"
    + MENU_HTML
    + "</td><td>{}</td></tr></table><div class=cookie-law-info>We bake",
)


def make_pages_df(spark, html_pages):
    df = create_local_df(spark, enumerate(html_pages), "page_id long, html string")
    return add_conflicting_columns(df).withColumn("text", F.lit(1))


@settings(deadline=None)
@given(st.lists(st.integers(-5, 5)))
def test_best_stretch_finds_maximum_subarray(scores):
    sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[best_stretch(scores)]) == max(sums)


def test_best_stretch_returns_first_subarray_on_tie():
    assert best_stretch([2, -9, 1, 1]) == slice(0, 1)


@pytest.mark.parametrize("weights", [TokenWeights(), None], ids=["prior", "learned"])
def test_extracts_article_text(spark, weights):
    actual = to_sorted_tuples(
        extract_main_text(make_pages_df(spark, [*EXPECTED_TEXT_BY_HTML] * 2), weights),
        "page_id",
        "text",
    )
    assert [text for _, text in actual] == [*EXPECTED_TEXT_BY_HTML.values()] * 2


def test_fitting_on_labelled_pages_changes_extracted_text(spark):
    table = "<table>" + "<tr><td>cell</td></tr>" * 5 + "</table>"
    content = f"<p>{ONE}</p>{table}"
    quote = f"<blockquote>{'x ' * 2}</blockquote>"
    labelled_rows = [(content + quote, 0, len(content))] * 2_000 + [(None, None, None)]
    weights = fit_token_weights(
        create_local_df(
            spark, labelled_rows, "html string, content_start long, content_end long"
        )
    )
    page_df = make_pages_df(spark, [quote + content])
    assert extract_main_text(page_df, TokenWeights()).first().text == f"x x {ONE}"
    assert extract_main_text(page_df, weights).first().text == ONE + " cell" * 5


@pytest.fixture(scope="module")
def given_pages(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")


@pytest.fixture(scope="module")
def learned(given_pages):
    """Return token probabilities fitted on the generated pages with even IDs."""
    return fit_token_weights(
        label_by_landmarks(given_pages.where("page_id % 2 = 0"))
    ).chance


@pytest.mark.parametrize("words", [2, 8, 49, 50, 301])
def test_extracts_articles_of_any_length_from_unseen_layouts(learned, words):
    lines = generate_text(words, words, per_line=45).split("\n")
    article_text = " ".join(lines)
    paragraphs = "".join(f"<p>{line}</p>" for line in lines)
    teaser_layout = "<main>{}</main><article><p>Next</p></article>"
    for token_probs in (TokenWeights().chance, learned):
        for layout in (*LAYOUT_TEMPLATES, teaser_layout):
            for markup in (paragraphs, "<br><br>".join(lines)):
                assert (
                    extract_page_text(layout.format(markup), token_probs)
                    == article_text
                ), layout
        section = f"<article><p>{NOISE}<section id=related-work>{paragraphs}</section></article>"
        assert extract_page_text(section, token_probs) == f"{NOISE} {article_text}"
        assert {
            page: extract_page_text(page, token_probs) for page in EXPECTED_TEXT_BY_HTML
        } == EXPECTED_TEXT_BY_HTML


def test_fitted_weights_drop_unmarked_notices_and_comments_kept_by_prior(learned):
    reply = f"<div><a href=/u>Reader</a><p>{generate_text(7, 12)}</p><a href=/r>Answer</a></div>"
    article = f"<div><h1>Hi</h1><p>{ONE}</p><p>{TWO}</p></div>"
    page = f"<div><p>{generate_text(8, 12)}</p></div>{article}<div><h3>Said of this</h3>{reply * 4}</div>"
    assert (
        extract_page_text(page, learned)
        == f"Hi {ONE} {TWO}"
        != extract_page_text(page, TokenWeights().chance)
    )


def test_maximum_subarray_finds_articles_in_held_out_div_only_pages(
    given_pages, learned, monkeypatch
):
    def is_extracted_correctly(markup):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        expected = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        section_pattern = r"<(/?)(article|main|nav|header|footer|aside|div)\b[^>]*>"
        return (
            extract_page_text(re.sub(section_pattern, r"<\1div>", markup), learned)
            == expected
        )

    held_out = [row.html for row in given_pages.where("page_id % 2 = 1").collect()]
    assert sum(map(is_extracted_correctly, held_out)) >= 0.98 * len(held_out) > 100
    monkeypatch.setattr(html_extraction, "best_stretch", lambda _: slice(None))
    assert not any(map(is_extracted_correctly, held_out))


def test_empty_input(spark):
    assert extract_main_text(make_pages_df(spark, [])).isEmpty()
