"""Tests for main text extraction. All pages are synthetic, and some are deliberately malformed."""

import html
import re
import time
from itertools import product

import pyarrow.parquet as pq
import pytest
from hypothesis import given, strategies

from amberline.llm import queries
from amberline.llm.html_blocks import Block, split_blocks
from amberline.llm.main_text import (
    BlockRules,
    Label,
    classify_block,
    extract_main_text,
    extract_page_text,
)
from tests.llm.corpus import make_documents
from tests.support.rows import sorted_rows

SENTENCE = (
    "The keeper of the light was sure that a storm would come in from the sea by night."
)
PROSE = f"{SENTENCE} {SENTENCE}"
MORE_PROSE = f"{SENTENCE} It did not. {SENTENCE}"
KEYWORDS = (
    "cheap flights hotels insurance rental cars cruises weekend deals discount vouchers"
)
LINKS = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(4)) + "</ul>"
)

STORY = [
    "A calm night",
    "Dusk.",
    PROSE,
    "Later",
    KEYWORDS,
    "one",
    "two",
    MORE_PROSE,
    "The end.",
]
STORY_HTML = (
    "<h1>{}</h1><p>{}<p>{}</p><div class='inlineAd'>Buy it now and be the first of all</div>"
    "<h2>{}</h2><pre>{}</pre><ul><li>{}<li>{}</ul><p>{}</p>"
    f"<div><h3>See also</h3>{LINKS}</div><p>{{}}</p>"
).format(*STORY)


def blocks(source):
    return [block.text for block in split_blocks(source).blocks]


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("<p>a\n\t b&nbsp;<b>c</b>d </p>e", ["a b cd", "e"]),
        ("a<br>b<br> <BR/>c<hr>d", ["a b", "c", "d"]),
        (
            "&amp;lt; &#233;&#xE9;&eacute; &copy 1 < 2 &none;",
            ["&lt; ééé © 1 < 2 &none;"],
        ),
        (f"&#{'9' * 5000}; &#{'0' * 5000}65;", ["\ufffd A"]),
        (
            'a<script>x = "</p><p>"</SCRIPT >b<style>p {}</style><!-- <p>c --><!-->d',
            ["abd"],
        ),
        ("<title>a</title><p title='1 > 0' class=x>b<img alt=\"c > d\">", ["b"]),
        (
            "<p>a<span hidden><span>b</span>c</span><i style='display: none'>d</i>e",
            ["ae"],
        ),
        (
            "<p hidden>a<p>b<button><div>c</div></button><svg/>d<select><option>e",
            ["bd"],
        ),
        (
            "<p>a <ins class='x ad'>Buy</ins>b<span class=sr-only> (new tab)</span>",
            ["a b"],
        ),
        ("<p>a <share-price>12</share-price> b</p><x-y>c</x-y>d", ["a 12 b", "cd"]),
        ("<b><p>a</b>b</p></div></p>c", ["ab", "c"]),
        ("<table><tr><td>a<td>b<tr><th>c</table>d<p unfinished", ["a", "b", "c", "d"]),
    ],
)
def test_html_parsing_matches_browser_behaviour(source, expected):
    assert blocks(source) == expected


def test_unclosed_link_ends_at_block_boundary():
    page = split_blocks("<p><a name=top>ab</a> <a href=/x>cde<p>fg")
    assert [block.link_chars for block in page.blocks] == [3, 0]


@pytest.mark.parametrize(
    ("text", "link_chars", "label"),
    [
        (PROSE, 20, Label.GOOD),
        (PROSE, 80, Label.BAD),
        (SENTENCE, 0, Label.NEAR_GOOD),
        (f"{KEYWORDS} {KEYWORDS}", 0, Label.BAD),
        ("It was the end.", 0, Label.SHORT),
        ("© The publisher", 0, Label.BAD),
    ],
)
def test_classifies_block_by_link_density_length_and_stop_words(
    text, link_chars, label
):
    assert classify_block(Block(text, link_chars, 0), "div", in_article=False) is label


@pytest.mark.parametrize(
    ("labels", "kept"),
    [
        ("gsg", "gsg"),
        ("bsbg", "g"),
        ("gsb", "g"),
        ("gnb", "gn"),
        ("bnsg", "ng"),
        ("sgss", "sgss"),
    ],
)
def test_ambiguous_blocks_inherit_labels_from_nearest_classified_neighbours(
    labels, kept
):
    texts = {"g": PROSE, "n": SENTENCE, "s": "Quite so.", "b": "<a href=/>Home</a>"}
    page = "".join(f"<p>{texts[label]}</p>" for label in labels)
    assert extract_page_text(page).split("\n") == [texts[label] for label in kept]


PAGE_TEMPLATES = [
    "{}",
    f"<header><h1>Site</h1></header><nav>{LINKS}</nav>{{}}<aside><p>{PROSE}</aside>"
    f"<form><p>{PROSE}</form><footer>{PROSE}</footer>",
    f"<div id=cookie-notice>{PROSE}</div><div class='page has-sidebar'>{{}}</div>"
    f"<div role=complementary>Tips</div><section id=comments><article><p>{SENTENCE}</section>",
    f"<div>Welcome{LINKS}</div><div>{SENTENCE}</div>{{}}<div>{KEYWORDS}</div><div>Imprint</div>",
    f"<app-root><cookie-banner><p>{PROSE}</cookie-banner><ad-slot/>{{}}"
    f"<x-box role=contentinfo>{PROSE}</x-box><user-comments><p>{PROSE}</app-root>",
    f"<div id=cookiebar>{PROSE}</div><div class=werbung>{PROSE}</div>{{}}"
    f"<ol class=commentlist><li>{PROSE}</ol><div id=sitefooter>{PROSE}</div>",
    f"{{}}<div><div><h2>2 comments</h2></div><article><h3>A reader</h3><p>{PROSE}</article>"
    f"<article><p>{MORE_PROSE}</article></div>",
]
CONTAINERS = [
    "<article>{}</article>",
    "<main><div>{}</div></main>",
    "<div class=post-content>{}</div>",
    "<div>{}</div>",
    "<story-body>{}</story-body>",
    "<table><tr><td>Search<td>{}</table>",
]


@pytest.mark.parametrize(
    ("surroundings", "container"), [*product(PAGE_TEMPLATES, CONTAINERS)]
)
def test_extracts_article_with_and_without_semantic_markup(surroundings, container):
    assert (
        extract_page_text(surroundings.format(container.format(STORY_HTML))).split("\n")
        == STORY
    )


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("<p>Hello", "Hello"),
        (f"<article class='tag-cookies category-social'><p>{PROSE}</article>", PROSE),
        (
            f"<main><h2 id=related-work>Related work</h2><p>{PROSE}",
            f"Related work\n{PROSE}",
        ),
        ("<p>漢字かな。<p>漢字かな漢字かな。", "漢字かな。\n漢字かな漢字かな。"),
        (f"{LINKS}<article></article><footer>{PROSE}</footer>", ""),
        (
            f"<div>{PROSE}</div><article><h1>Brief</h1><p>1 | 2 | 3</article>",
            "Brief\n1 | 2 | 3",
        ),
        (
            "<article><header><h1>Title</h1>By someone</header><p>Text</article>",
            "Title\nText",
        ),
        (f"<article><p>{PROSE}<article><p>{MORE_PROSE}</article></article>", PROSE),
        (
            f"<div><p>{PROSE}</div><article><h1><a href=/>Next</a></h1>Teaser</article>",
            PROSE,
        ),
    ],
)
def test_extracts_text_from_edge_case_pages(source, expected):
    assert extract_page_text(source) == expected


@pytest.mark.parametrize(
    "heading",
    [
        "Comments (12)",
        "Readers’ comments",
        "3 thoughts on “Dusk”",
        "Commentaires :",
        "1 Kommentar",
    ],
)
def test_comment_section_ends_with_container_or_at_next_same_level_heading(heading):
    comments = f"<h2>{heading}</h2><h3>A reader</h3><p>{PROSE} I agree.</p>"
    nested = f"<p>{PROSE}<div>{comments}</div><p>{MORE_PROSE}"
    assert extract_page_text(nested).split("\n") == [PROSE, MORE_PROSE]
    inline = f"<p>{PROSE}{comments}<h2>Later</h2><p>{MORE_PROSE}<h2>{heading}</h2>"
    assert extract_page_text(inline).split("\n") == [PROSE, "Later", MORE_PROSE]


@pytest.mark.parametrize(
    "source",
    [
        f"<h1>Dusk</h1><h4>3 comments</h4><p>{PROSE}",
        f"<p>{PROSE}<h1>Comments</h1><p>{MORE_PROSE}",
        f"<p>{PROSE}<h2>Comments on the weather</h2><p>{MORE_PROSE}",
        f"<p>{PROSE}<h2>5 thoughts on storms</h2><p>{MORE_PROSE}",
        f"<p>{PROSE}<p>Comments<p>{MORE_PROSE}",
    ],
)
def test_article_mentioning_comments_is_not_truncated(source):
    assert extract_page_text(source).split("\n") == blocks(source)


def test_supports_custom_stop_words():
    first = ("kissa ja koira tai talo " * 8).strip()
    second = ("meri ja maa tai puu " * 9).strip()
    page = f"<div>{first}</div>{LINKS}<div>{second}</div>"
    assert extract_page_text(page) == ""
    assert (
        extract_page_text(page, BlockRules(frozenset(["ja", "tai"])))
        == f"{first}\n{second}"
    )


@pytest.mark.parametrize(
    "unit", ["<div>x", "<b>x</i>", "<a b='", '<p a=">', "<!--", "<", "&#0"]
)
def test_extraction_takes_linear_time_on_adversarial_html(unit):
    def time_extraction(repeats):
        start = time.process_time()
        extract_page_text(unit * repeats)
        return time.process_time() - start

    assert time_extraction(32_000) < 64 * time_extraction(2_000) + 0.1


HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <h1> <a\thref> </a> <b> </b> <br> <article> <nav> <label>"


@given(
    strategies.lists(
        strategies.sampled_from([*HTML_FRAGMENTS.split(" "), "x", " ", "<", PROSE])
    )
)
def test_extracts_whole_blocks_in_order_from_generated_html(fragments):
    source = "".join(fragments)
    remaining = iter(blocks(source))
    assert all(line in remaining for line in extract_page_text(source).splitlines())


def test_handles_null_empty_and_long_pages(spark):
    sources = [None, "", "<p>😀 é", f"<p>{PROSE}" * 8_000]
    extracted_df = extract_main_text(
        make_documents(spark, sources).toDF("doc_id", "html")
    )
    expected = ["", "", "😀 é", "\n".join([PROSE] * 8_000)]
    assert sorted_rows(extracted_df.drop("html")) == [
        (n, t, len(t)) for n, t in enumerate(expected)
    ]


def test_main_texts_query_extracts_articles_from_sample_pages(spark, folder_of):
    def extract_article(source):
        parts = re.split(
            "<p>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        return "\n".join(filter(None, texts))

    pages = pq.read_table(f"{folder_of('sf0.01')}/pages.parquet").to_pylist()
    expected = [
        (p["page_id"], p["url"], text := extract_article(p["html"]), len(text))
        for p in pages
    ]
    assert sorted_rows(queries.main_texts(spark, folder_of("sf0.01"))) == sorted(
        expected
    )
