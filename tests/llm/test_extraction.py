import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import queries
from starloom.llm.extraction import extract_main_text, main_text
from tests.llm.support import collect_by_id, column, get_physical_plan, table
from tests.support import collect_sorted_rows

TITLE = "A harbour reopens"
PARAGRAPHS = [
    "The old harbour, closed for nine years, took in its first ship on Monday. "
    "Crowds lined the quay.",
    "Nobody cheered.",
    "Dredging cost twice what was planned, the council said, "
    "and took three winters instead of one.",
    "Fishing boats return in spring; ferries, if the new ramp is ready, will follow in the autumn.",
]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
ARTICLE_HTML = f"<h1>{TITLE}</h1>{BODY}"
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section number {n}</a>' for n in range(12))
    + "</ul>"
)
COOKIE_NOTICE = "We use cookies, like everyone. By reading on, you agree."
COMMENT_TEXT = "I was there, and frankly, it was cold. Still, a fine day for the town, I would say!"
COMMENTS = f"<div><b>reader</b><p>{COMMENT_TEXT}</p></div>" * 9

LAYOUTS = {
    "semantic tags": f"""<header><h1>The Gazette</h1></header><nav>{MENU}</nav><main><article>
        <header><h1>{TITLE}</h1></header>{BODY}<aside>{COOKIE_NOTICE}</aside><footer>{COOKIE_NOTICE}</footer>
        <section id="comments">{COMMENTS}</section></article></main><footer>{COOKIE_NOTICE}</footer>""",
    "telling classes": f"""<div class="page has-sidebar"><div class="cookie-bar">{COOKIE_NOTICE}</div>
        <div class="story">{ARTICLE_HTML}<div class="ad-slot"><p>{COOKIE_NOTICE}</div></div>
        <div class="comments"><p>{COMMENT_TEXT * 30}</div><div id="sidebar"><p>{COOKIE_NOTICE}</div></div>""",
    "meaningless classes": f"""<div class="q1">{MENU}</div><div class="q2"><p>{COOKIE_NOTICE}</div>
        <div class="q3"><h1>{TITLE}</h1><div class="q4">{BODY}</div></div>
        <div class="q5">{COMMENTS}</div><div class="q6"><p>{COOKIE_NOTICE}</div>""",
    "bare divisions": f"""<div>{MENU}</div><div><p>{COOKIE_NOTICE}</div><div>{ARTICLE_HTML}{MENU}</div>
        <div>{COMMENTS}</div><div><p>{COOKIE_NOTICE}</div>""",
    "unmarked comments inside": f"<article>{ARTICLE_HTML}<div>{COMMENTS}</div></article>",
    "table": f"""<table><tr><td>{MENU}<td>{ARTICLE_HTML}<td><p>{COOKIE_NOTICE}<tr><td>{COOKIE_NOTICE}</table>""",
    "line breaks": f"""<div>{MENU}</div><div><h1>{TITLE}</h1>{"<br> <br>".join(PARAGRAPHS)}</div>
        <div>{COOKIE_NOTICE}</div>""",
    "divisions as paragraphs": f"""<div class="a">{COOKIE_NOTICE}</div><div class="b">
        {ARTICLE_HTML.replace("p>", "div>")}</div>""",
    "sections": f"""<div>{COOKIE_NOTICE}</div><div><h1>{TITLE}</h1>
        {"".join(f"<section><p>{paragraph}</section>" for paragraph in PARAGRAPHS)}</div>""",
    "misleading wrapper": f"""<div class="layout sidebar-right"><div>{ARTICLE_HTML}</div></div>
        <div>{COOKIE_NOTICE}</div>""",
    "longer comment": f"<div>{MENU}</div><div>{ARTICLE_HTML}</div><div><p>{COMMENT_TEXT * 5}</div>",
    "teasers as articles": f"<div>{ARTICLE_HTML}</div><div>"
    + f"<article><p>{COOKIE_NOTICE}</article>" * 5,
    "split by an advert": f"""<div>{MENU}</div><div><h1>{TITLE}</h1><div><p>{PARAGRAPHS[0]}</div>
        <div><a href="/buy">{COOKIE_NOTICE}</a></div><div><p>{"<p>".join(PARAGRAPHS[1:])}</div></div>""",
    "lead in its own box": f"""<article><h1>{TITLE}</h1><div class="k"><p>{PARAGRAPHS[0]}</div>
        <div class="z">{COOKIE_NOTICE}</div><p class="u">{"<p class=v>".join(PARAGRAPHS[1:])}</article>""",
    "no container": f"<header><h1>Gazette</h1></header>{MENU}{ARTICLE_HTML}<div>{COOKIE_NOTICE}</div>",
    "whole page in a form": f"""<form><div class="menu">{MENU}</div><div>{ARTICLE_HTML}
        <button>Send</button><p hidden>{COOKIE_NOTICE}</p></div></form>""",
    "classes in camel case": f"""<div class="hasSidebar">{ARTICLE_HTML}<p class="cookieNotice">{COOKIE_NOTICE}
        <ul class="userComments"><li>{COMMENT_TEXT}<li>{COMMENT_TEXT}</ul></div><div>{MENU}</div>""",
    "classes in one word": f"""<article>{ARTICLE_HTML}<ins class="adsbygoogle">{COOKIE_NOTICE}</ins>
        <ol class="commentlist"><li><p>{COMMENT_TEXT}<li><p>{COMMENT_TEXT}</ol></article>""",
    "comments as nested articles": f"""<article>{ARTICLE_HTML}<section><h2>3 responses</h2>
        {f"<article><p>{COMMENT_TEXT}</article>" * 3}</section></article>""",
    "story as a nested article": f"<article><article>{ARTICLE_HTML}</article></article><div>{COOKIE_NOTICE}",
    "role instead of a tag": f"""<div>{f"<p>{COMMENT_TEXT}" * 30}</div><div role="main">{ARTICLE_HTML}</div>""",
    "site name as a headline": f"""<div><h1>Gazette</h1><p>News, daily.</div><div>{ARTICLE_HTML}</div>
        <div>{f"<p>{COMMENT_TEXT}" * 6}</div>""",
    "heading of a link list": f"<article>{ARTICLE_HTML}<h3>Read more</h3>{MENU}</article>",
    "heading of the comments": f"""<div>{MENU}</div><div>{ARTICLE_HTML}<h3>Comments</h3>
        <div class="comment"><p>{COMMENT_TEXT}</div></div>""",
    "hidden from readers": f"""<article>{ARTICLE_HTML}<p aria-hidden="true">{COOKIE_NOTICE}</p>
        <noembed>{COOKIE_NOTICE}</noembed><noframes>{COOKIE_NOTICE}</noframes></article>""",
    "empty comment": f"<!--><article>{ARTICLE_HTML}</article>",
    "oddly closed comment": f"<!-- <p>{COOKIE_NOTICE} --!><article>{ARTICLE_HTML}</article>",
    "oddly closed script": f"<script>'</scripts>'</script defer><article>{ARTICLE_HTML}</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f"<html><head><title>Gazette</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert main_text(page).split("\n\n") == [TITLE, *PARAGRAPHS]


def test_keeps_headings_before_ads_and_at_end_of_article():
    page = f"<article>{ARTICLE_HTML}<h2>Next</h2><div class=ad>{COOKIE_NOTICE}</div>{BODY}<h2>End</h2></article>"
    assert main_text(page + MENU).split("\n\n") == [
        TITLE,
        *PARAGRAPHS,
        "Next",
        *PARAGRAPHS,
        "End",
    ]


def test_strips_markup_decodes_entities_and_normalizes_whitespace():
    page = """<script>var end = "</p>";</script><STYLE>p {}</STYLE><article><!-- <p>no</p> -->
        <p title="a > b">Fish &amp;\n chips,&nbsp; <a href="/x">ca</a>f&#233; &lt;b&gt; 1 < 2<br>ok
        <h2>Menu</h2><ul><li>cod<li>hake<ul><li>small</ul></ul><blockquote><p>Good.</blockquote>"""
    expected = [
        "Fish & chips, café <b> 1 < 2 ok",
        "Menu",
        "cod",
        "hake",
        "small",
        "Good.",
    ]
    assert main_text(page).split("\n\n") == expected


def test_extracted_text_matches_article_for_all_sample_pages(spark, sample):
    actual = collect_by_id(queries.page_texts(spark, sample.folder), "page_id")
    pages = column(sample.folder, "pages", "page_id", "html")
    assert actual.keys() == pages.keys()
    for page_id, page in pages.items():
        parts = re.search("<article>(.*)</article>", page, re.DOTALL)[1].split("<p>")
        blocks = [
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        ]
        assert actual[page_id].text == "\n\n".join(filter(None, blocks))


TAGS = "a article aside b body br div h1 li p pre section svg table td tr ul".split()
HTML_FRAGMENTS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")] + [
    *'<>&="x.',
    "<div class=a>",
]


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(
    st.lists(
        st.sampled_from(HTML_FRAGMENTS) | st.just("Some words, then more."), max_size=40
    )
)
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    text = main_text("".join(fragments))
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert main_text(f"<article>{BODY * 5000}</article>") == "\n\n".join(
        PARAGRAPHS * 5000
    )
    adversarial_html = (
        "<div>" * 30_000 + "Deep &#" + "9" * 5000 + ";" + '<a b="' * 20_000
    )
    assert main_text(adversarial_html) == "Deep \N{REPLACEMENT CHARACTER}"


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"{MENU}<p class=ad>{COOKIE_NOTICE}<footer>{BODY}"),
    ]
    rows += [(None, "u", "𝒳 y")] * 2
    pages_df = table(spark, rows, "page_id long, url string, html string")
    expected = [(None, "u", "𝒳 y", 3)] * 2 + [
        (1, None, "", 0),
        (2, "u", "", 0),
        (3, "u", "", 0),
    ]
    assert collect_sorted_rows(extract_main_text(pages_df)) == expected
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_extraction_does_not_shuffle(spark, sample):
    assert "Exchange" not in get_physical_plan(queries.page_texts(spark, sample.folder))
