"""Test that main text extraction returns the full article without boilerplate. All pages are synthetic."""

import pytest

from latewatch.llm.main_text import BlockRules, main_text
from tests.compare import assert_same_rows

ENGLISH_PARAGRAPH = (
    "The river rose in the night, and by the morning it was over the bridge that the town had built. "
    * 3
    + "Gone."
)
GERMAN_PARAGRAPH = (
    "Die Feuerwehr war mit den Booten in der Stadt, und sie hat die Leute aus dem Wasser geholt. "
    * 3
    + "Alle."
)
COMMENT = (
    "I was there on the day and I have to say that it was not as bad as all that, to be fair to them. "
    * 3
)
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a></ul>'
ARTICLE_HTML = f"<h1>High water</h1><p>{ENGLISH_PARAGRAPH}</p><p>Rain.</p><p>{GERMAN_PARAGRAPH}</p>"
ARTICLE_BLOCKS = ["High water", ENGLISH_PARAGRAPH, "Rain.", GERMAN_PARAGRAPH]

main_blocks = BlockRules().main_blocks


def test_classifies_blocks_by_text_without_semantic_markup():
    tags = "flood bridge weather river town boats rescue night morning news local report photos video"
    page = f"""<div>{MENU}</div><div>Sign in</div><div>{MENU}</div>
        <h2>High water</h2><p>{ENGLISH_PARAGRAPH}<p>A short line<p>{GERMAN_PARAGRAPH}
        <p>It is over.</p><div>{tags}</div><div>Back to top</div><div>&copy; The Town Paper.</div>"""
    assert main_blocks(page) == [
        "High water",
        ENGLISH_PARAGRAPH,
        "A short line",
        GERMAN_PARAGRAPH,
        "It is over.",
    ]


@pytest.mark.parametrize("container", ["article", "main", "div"])
def test_removes_boilerplate_elements_regardless_of_text(container):
    page = f"""<html><head><title>Tab</title><style>p {{}}</style></head><body class="has-sidebar">
        <header><h1>The Town Paper</h1></header><div class="cookieBanner">{COMMENT}</div><nav>{MENU}</nav>
        <{container} class="post tag-cookies"><h1>High water</h1><p>{ENGLISH_PARAGRAPH}</p><div class="ad-slot">{COMMENT}</div>
        <script>document.write("<p>{COMMENT}</p>")</script><p hidden>{COMMENT}</p><!-- {COMMENT} --><p>{GERMAN_PARAGRAPH}</p>
        <p><a href="/more">More on the flood</a></p><form><label>{COMMENT}</label><button>Send</button></form>
        <section id="comments"><article><p>{COMMENT}</p></article></section></{container}>
        <aside>{COMMENT}</aside><footer>{COMMENT}</footer>"""
    assert main_blocks(page) == ["High water", ENGLISH_PARAGRAPH, GERMAN_PARAGRAPH]


def test_article_element_keeps_header_and_blocks_without_stop_words():
    table = " | ".join(["12.5", "Zürich"] * 20)
    assert main_blocks(
        f"<p>Outside.<article><header><h1>Hi</h1></header><p>{table}</article>"
    ) == ["Hi", table]


def test_classifies_short_blocks_by_siblings_not_adjacent_containers():
    notice = "We use cookies on this site, and by going on you agree to all of the terms that we have."
    article = f'<p>{ENGLISH_PARAGRAPH}<div><a href="/buy">Buy</a></div><p>Rain.<ul><li>One<li>Two</ul>'
    page = f"<div><p>{notice}</div><h1>High water</h1><div>{article}</div><div><p>Great piece!</div>"
    assert main_blocks(page) == ["High water", ENGLISH_PARAGRAPH, "Rain.", "One", "Two"]
    assert main_blocks(
        f"{MENU}<div><h1>Hi</h1><p>Just this.</div><div>Sign in here</div>"
    ) == ["Hi", "Just this."]


def test_teaser_is_not_selected_as_main_article():
    assert (
        main_blocks(
            f"<article><h3>Also new</h3></article>{MENU}"
            + f"<p>{ENGLISH_PARAGRAPH}" * 5
        )
        == [ENGLISH_PARAGRAPH] * 5
    )


@pytest.mark.parametrize(
    "page",
    [
        f'<form id="page">{MENU}<div>{ARTICLE_HTML}</div></form>',
        f'<div class="sidebar-right">{MENU}<article>{ARTICLE_HTML}</article><div class="sidebar">{COMMENT}</div></div>',
        f'<article class="post comments-open">{ARTICLE_HTML}<div class="comments"><p>{COMMENT * 30}</div></article>',
        f'<div aria-hidden="true">{ARTICLE_HTML}</div><dialog>{COMMENT}</dialog>',
    ],
    ids=["form", "layout class", "state class", "behind a dialog"],
)
def test_article_wrapper_is_not_treated_as_boilerplate(page):
    assert main_blocks(page) == ARTICLE_BLOCKS


def test_removes_site_header_even_when_article_is_short():
    header = '<div class="header"><h1>The Town Paper</h1><p>All the news of the town, and of the river too</p></div>'
    assert main_blocks(f"{header}<div><p>Hi.</div>") == ["Hi."]
    assert main_blocks(f"{header}<article><h1>Hi</h1></article>") == ["Hi"]
    assert main_blocks(header) == []


@pytest.mark.parametrize(
    "page",
    [
        f"<article>{ARTICLE_HTML}</article><section><h2>More</h2><article><h3>Other</h3><p>{COMMENT}</article></section>",
        f"<div>{ARTICLE_HTML}</div><div><h3>3 comments</h3>{f'<div><b>kim</b><p>{COMMENT}</div>' * 9}</div>",
        f'<div class="a">{ARTICLE_HTML}</div><div class="b"><h3>About us</h3><p>{COMMENT}</p>{MENU}</div>',
        f'<main><div class="a">{ARTICLE_HTML}</div><div class="b"><p>{COMMENT}</div></main>',
        f"<div><p>{COMMENT}</p><button>OK</button></div>{MENU}<div>{ARTICLE_HTML}</div>",
        f'<article>{ARTICLE_HTML}<div aria-hidden="true">{COMMENT}</div><ins class="adsbygoogle">Buy now</ins></article>',
        f'<div>{ARTICLE_HTML}<ol class="commentlist"><li>{COMMENT}</ol></div>',
    ],
    ids=[
        "teaser",
        "headed comments",
        "side column",
        "column in main",
        "notice",
        "advert",
        "comment list",
    ],
)
def test_removes_non_article_prose(page):
    assert main_blocks(page) == ARTICLE_BLOCKS


@pytest.mark.parametrize(
    "page",
    [
        f"<main><header><h1>High water</h1></header><p>{ENGLISH_PARAGRAPH}<p>{GERMAN_PARAGRAPH}</main>",
        f"<main><h1>High water</h1><article><p>{ENGLISH_PARAGRAPH}<p>{GERMAN_PARAGRAPH}</article></main>",
        f'<div><div class="entry-header"><h1>High water</h1></div><div class="text"><p>{ENGLISH_PARAGRAPH}<p>{GERMAN_PARAGRAPH}</div></div>',
        f'<div class="part"><h1>High water</h1><p>{ENGLISH_PARAGRAPH}</div>{MENU}<div class="part"><p>{GERMAN_PARAGRAPH}</div>',
    ],
    ids=["header in main", "headline before article", "header by class", "parts"],
)
def test_extracts_article_split_across_elements(page):
    assert main_blocks(page) == ["High water", ENGLISH_PARAGRAPH, GERMAN_PARAGRAPH]


def test_keeps_inline_links_and_article_section_titled_comments():
    page = f'<div>{ARTICLE_HTML}<p>See <a href="/x">the full report</a> for more.<h2>Comments</h2><p>{ENGLISH_PARAGRAPH}</div>'
    assert main_blocks(page) == [
        *ARTICLE_BLOCKS,
        "See the full report for more.",
        "Comments",
        ENGLISH_PARAGRAPH,
    ]


def test_handles_html_entities_whitespace_and_line_breaks():
    page = "<article><p> a&amp;lt;b&nbsp;\n&#x1F642; <b>in</b>line<br>same<br> <br>next</i></p>"
    page += "<p><b>open<p>last</b> one"
    assert main_blocks(page) == ["a&lt;b 🙂 inline same", "next", "open", "last one"]


def test_main_text_handles_empty_malformed_and_large_pages(docs_of):
    # The markup is intentionally malformed.
    expected_by_page = {
        None: "",
        "": "",
        MENU: "",
        "</div></p><![what[ ]]><a <b": "",
        f"<article>&#{'9' * 5000};": "\N{REPLACEMENT CHARACTER}",
        "<div>" * 5000 + ENGLISH_PARAGRAPH: ENGLISH_PARAGRAPH,
        f"<p>{ENGLISH_PARAGRAPH}" * 3000: "\n".join([ENGLISH_PARAGRAPH] * 3000),
    }
    rows = [(None, page) for page in expected_by_page] * 2
    assert_same_rows(
        docs_of(rows).select("text", main_text("text")), [*expected_by_page.items()] * 2
    )
    assert docs_of([]).select(main_text("text")).isEmpty()
