"""Tests for HTML text extraction. The pages are synthetic, and some are deliberately malformed."""

import pytest
from hypothesis import given, settings, strategies

from shelfcast.llm.html_extraction import extract_main_text, main_text
from tests.building import create_df
from tests.llm.corpus import LONG_TEXT, sort_rows, collect_tuples

FIRST_PARAGRAPH = "The harvest came early this year, and the growers, who had feared frost, were glad of it."
SECOND_PARAGRAPH = "Prices fell in the markets, as they always do, but the crop was large enough to make up for that."
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
COMMENT_TEXT = "I disagree, strongly, and so do my neighbours, my friends, my family, and everyone else, really."
LINKS = "".join(
    f'<li><a href="/{number}">Another story, well worth reading, no. {number}</a>'
    for number in range(9)
)
BOILERPLATE = [
    f"<nav><ul>{LINKS}</ul></nav>",
    f"<div><ul>{LINKS}</ul></div>",
    f"<footer><p>{COMMENT_TEXT}</p></footer>",
    f"<aside>{f'<p>{COMMENT_TEXT}</p>' * 9}</aside>",
    f'<div id="sidebar"><p>{COMMENT_TEXT}</p></div>',
    f'<div class="cookieNotice">{COMMENT_TEXT}</div>',
    f'<div class="ad">{COMMENT_TEXT}</div>',
    f'<p class="promo-text">{COMMENT_TEXT}</p>',
    f'<div role="dialog"><p>{COMMENT_TEXT}</p></div>',
    f'<div style="display: none"><p>{COMMENT_TEXT}</p></div>',
    f"<form><p>{COMMENT_TEXT}</p><label>Name</label><input><button>Send</button></form>",
    f'<section class="comments">{f"<article><div class=text><p>{COMMENT_TEXT * 3}</p></div></article>" * 60}</section>',
    f'<div id="comments"><div>{f"<p>{COMMENT_TEXT}</p>" * 900}</div></div>',
    '<script>var end = "</p></div>";</script><style>p { margin: 0 }</style><!-- <p>old</p> --><![odd]>',
]


@pytest.mark.parametrize("furniture", BOILERPLATE, ids=range(len(BOILERPLATE)))
@pytest.mark.parametrize("tag", ["article", "main", "div", 'div class="post-body"'])
def test_removes_boilerplate_around_and_inside_article(tag, furniture):
    article = f"<{tag}><h1>Harvest</h1><p>{FIRST_PARAGRAPH}</p>{furniture}<p>{SECOND_PARAGRAPH}</p></{tag.split()[0]}>"
    page = f"<head><title>Site</title><body><header><h1>Site</h1></header>{furniture}{article}{furniture}"
    assert main_text(page) == f"Harvest\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>A &amp;amp; b&nbsp;&#233;&#x1F600; <i>c</i>d\n\t e </p>",
            "A &amp; b é😀 cd e",
        ),
        (
            "<article><h1>T</h1><p><b>one<br><p>two</p><p>two</p></article><footer>f",
            "T\none\ntwo\ntwo",
        ),
        (
            "<article>lead<ul><li>a<li>b<ol><li>c</ol></ul><table><tr><td>d<td>e</table>end",
            "lead\na\nb\nc\nd\ne\nend",
        ),
        (
            '<article><p>See <a href="/">this</a> now<span class="ad">Buy</span>.</p></article>',
            "See this now.",
        ),
        (f'<div class="ad">{COMMENT_TEXT}</div><article><p>Hi.</p></article>', "Hi."),
        (
            f'<form><div class="has-sidebar"><div>{BODY}</div></div></form>',
            f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
        ),
        (
            f'<article class="post comments-open tag-social">{BODY}</article>',
            f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
        ),
        (
            f"<div><p>{FIRST_PARAGRAPH}</p></div><div><p>{SECOND_PARAGRAPH}</p></div><div>Top</div>",
            f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
        ),
        (
            f"<article><section>{BODY * 9}</section><section><p>Fin</p></section>",
            f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}\n" * 9 + "Fin",
        ),
        ("<b><p>bold</b> plain</p></div></p>", "bold plain"),
        ('<p>cut off <a href="/somewh', "cut off"),
        (f"<p>&#{'9' * 5000};&#{'0' * 5000}65;", "\N{REPLACEMENT CHARACTER}A"),
        ("<font>x<br>" * 30_000, "\n".join("x" * 30_000)),
        ("just text, 1 < 2", "just text, 1 < 2"),
        (
            f"<nav>{COMMENT_TEXT}</nav><div class=ad>{COMMENT_TEXT}</div><ul>{LINKS}</ul>",
            "",
        ),
    ],
    ids=lambda value: value[:30],
)
def test_extracts_main_text_from_varied_markup(html, text):
    assert main_text(html) == text


def test_ranks_containers_by_comma_count_and_link_density():
    def extract_best_candidate(first: str, second: str) -> str:
        return main_text(
            "".join(
                f"<div><p>x</p><div><p>{text}</p></div></div>"
                for text in (first, second)
            )
        )

    assert (
        extract_best_candidate(FIRST_PARAGRAPH.replace(",", " so"), FIRST_PARAGRAPH)
        == FIRST_PARAGRAPH
    )
    assert (
        extract_best_candidate(
            f"{FIRST_PARAGRAPH[:30]}<a>{FIRST_PARAGRAPH[30:]}</a>, yes", FIRST_PARAGRAPH
        )
        == FIRST_PARAGRAPH
    )
    assert (
        extract_best_candidate(FIRST_PARAGRAPH, FIRST_PARAGRAPH.upper())
        == FIRST_PARAGRAPH
    )


@settings(deadline=None, derandomize=True)
@given(
    strategies.lists(
        strategies.sampled_from(
            BOILERPLATE[2:4] + "<p> </p> <div> </div> <a> </a> <li> < & x".split()
        )
    )
)
def test_malformed_html_produces_trimmed_lines(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_extracts_full_text_for_every_row(spark):
    nested_html = "<div>" * 20_000 + "deep 😀"
    rows = [
        (1, "u", None),
        (2, None, ""),
        (None, "u", nested_html),
        (4, "u", f"<p>{LONG_TEXT}"),
        *[(5, "u", "<p>twice")] * 2,
    ]
    pages_df = create_df(
        spark, "page_id bigint, url string, html string, text int, n_chars string", rows
    )
    texts = ["", "", "deep 😀", LONG_TEXT, "twice", "twice"]
    expected = sort_rows((*row[:2], text, len(text)) for row, text in zip(rows, texts))
    assert collect_tuples(extract_main_text(pages_df), "*") == expected
    assert extract_main_text(pages_df.filter("false")).collect() == []
