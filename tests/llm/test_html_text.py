"""Main text of small made-up pages."""

from __future__ import annotations

import time

import pytest

from ledgerline.llm.html_text import extract_main_text, main_text


def test_article_without_its_surroundings():
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=/>Home</a></nav>"
        "<div class='ad'>Buy, now, please</div><article><h1>Head &amp; line</h1><p><b>One,\n two<br><p>Three</p></article>"
        "<div id=comments><p>First, comment</p></div><footer>&copy; x</footer>"
    )
    assert main_text(page) == "Head & line\nOne, two\nThree"


def test_pages_without_text():
    assert [main_text(p) for p in ("", "<p>", "<nav>menu</nav>", "<!-- x")] == [""] * 4


def test_short_sections_beside_a_long_one():
    long = "<section>" + "<p>One, two, three, four</p>" * 40 + "</section>"
    for tag in ("article", "main", "div"):
        page = f"<body><nav>Menu</nav><{tag}>{long}<section><p>The end.</p></section></{tag}><footer>x</footer>"
        assert main_text(page).split("\n") == ["One, two, three, four"] * 40 + ["The end."]


def test_unwanted_names_around_the_main_text():
    comments = "<div id=comments>" + "<article class=comment><p>Me too</p></article>" * 9 + "</div>"
    for name in ("site-content has-sidebar", "content-area no-sidebar", "post comments-open", "social widget"):
        for text in ("<article><p>One, two<p>Three</article>", "<main><section><p>One, two<p>Three</section></main>"):
            assert main_text(f"<body><div class='{name}'>{text}</div>{comments}") == "One, two\nThree"
        assert main_text(f"<div class=ad>Buy</div><div class='{name}'><p>One, two<p>Three</div>") == "One, two\nThree"


def test_unwanted_names_inside_an_article():
    body = "<div class='social-post'>" + "<p>One, two</p>" * 5 + "</div>"
    assert main_text(f"<article><h1>Head</h1>{body}<div class=share>Share</div></article>") == "\n".join(["Head"] + ["One, two"] * 5)


ARTICLE = "<h1>Head</h1>" + "<p>One, two, three and four</p>" * 6
TEXT = "\n".join(["Head"] + ["One, two, three and four"] * 6)


def test_plain_elements_around_an_article():
    teasers = "<div><h3>More</h3><p>A teaser, short</p></div>" * 3
    page = f"<body><div>We use biscuits, accept?</div><div>{teasers}<article>{ARTICLE}</article>{teasers}</div><div>© 2024 Someone</div></body>"
    assert main_text(page) == TEXT


def test_a_form_around_the_whole_page():
    controls = "<select><option>A<option>B</select><button>Send</button><textarea>x</textarea>"
    for tag in ("article", "div"):
        assert main_text(f"<body><form action=/><nav>Menu</nav><{tag}>{ARTICLE}</{tag}>{controls}</form></body>") == TEXT
    assert main_text(f"<body><article>{ARTICLE}</article><form>Your mail address <input></form></body>") == TEXT


def test_linked_lists_and_tables_inside_an_article():
    more = "<h2>See</h2><ul><li><a href=/a>Source A</a><li><a href=/b>Source B</a></ul><table><tr><td><a href=/c>Ann</a><td>5</table>"
    for tag in ("article", "main", "div"):
        assert main_text(f"<body><ul><li><a href=/>Home</a></ul><{tag}>{ARTICLE}{more}</{tag}></body>") == TEXT + "\nSee\nSource A\nSource B\nAnn\n5"


def test_text_in_several_nested_parts():
    part = "<div><div><p>One, two, three and four</p><p>Five</p></div></div>"
    assert main_text(f"<body><div>{part * 3}</div><div><a href=/>Next, page</a></div></body>").count("Five") == 3


@pytest.mark.parametrize(
    "page",
    ["<p " * 50_000, "<p>x</p>" + "<p '" * 50_000, "<div>" * 20_000 + "<p>x, y</p>" * 20_000, "<span hidden>" * 20_000, "<b>" * 50_000 + "x</i>" * 50_000, "<h3>x</td>" * 20_000],
    ids=["cut off", "open quotes", "deep", "hidden", "inline", "unmatched"],
)
def test_time_grows_with_the_page_only(page):
    begin = time.process_time()
    main_text(page)
    assert time.process_time() - begin < 4


def test_tables_of_pages(spark):
    rows = [(1, None, "u"), (2, "", None), (3, f"<article>{ARTICLE}</article>", "u"), (3, f"<article>{ARTICLE}</article>", "u")]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, html string, url string, n_chars int")
    got = sorted((r.page_id, r.text, r.n_chars) for r in extract_main_text(pages).collect())
    assert got == [(1, "", 0), (2, "", 0), (3, TEXT, len(TEXT)), (3, TEXT, len(TEXT))]
    assert extract_main_text(pages.limit(0)).count() == 0
