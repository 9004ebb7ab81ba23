"""Article text of made-up pages with menus, adverts, comments, broken markup and odd values."""

from __future__ import annotations

import pytest

from tierwise.llm.page_text import extract_pages, main_text

LONG = "Some words of the article that go on for quite a while, with commas and all. " * 3


def test_stated_article_is_kept_whole():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>"</p>"</script></head><body>
    <header><h2>Site</h2></header><nav><ul><li><a href=x>Menu</a></ul></nav><div class="cookie-notice">We use cookies</div>
    <article><h1>Title &amp; more</h1><p>Short.<p>{LONG}<b>bold</b> &eacute;&nbsp;x<br>next<!-- no -->
    <div class="ad">Buy</div><aside>Related</aside><form><input><p>Mail</form><ul><li>one<li>two</ul></article>
    <section id="comments"><p>{LONG * 5}</p></section><footer>&copy; 2020</footer></body></html>"""
    want = ["Title & more", "Short.", " ".join(LONG.split()) + " bold é x next", "one", "two"]
    assert main_text(page) == "\n\n".join(want)


def test_region_found_by_ratio_without_an_article_element():
    links = "".join(f"<li><a href={n}>link {n}</a></li>" for n in range(30))
    page = f"<body><div><ul>{links}</ul></div><div id=x><h1>Head</h1><p>{LONG}</p><p>Tiny.</p><p>{LONG}</p></div><div><ul>{links}</ul></div>"
    assert main_text(page) == "\n\n".join(["Head", LONG.strip(), "Tiny.", LONG.strip()])


@pytest.mark.parametrize("name", ["content has-sidebar", "no-sidebar", "post comments-open", "theme-widget", "sidebar layout"])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_names_of_wrappers_hide_no_article(name, tag):
    comments = f'<div id="comments"><article><p>{LONG * 5}</p></article></div>'
    related = '<section class="related"><article><h3><a href=x>Other</a></h3><p>Teaser</p></article></section>'
    page = f'<body class="{name}"><div class="{name}"><{tag}><h1>Head</h1><p>{LONG}</p></{tag}>{related}</div>{comments}</body>'
    assert main_text(page) == "\n\n".join(["Head", LONG.strip()])


def test_names_inside_an_article():
    page = f'<article class="post comments-open"><h1>Head</h1><div class="widget"><p>{LONG}</p></div><div class="ad">Buy</div></article>'
    assert main_text(page) == "\n\n".join(["Head", LONG.strip()])


@pytest.mark.parametrize("times", [1, 40])
def test_text_beside_the_region_stays_however_long_the_region_is(times):
    links = "".join(f"<li>\n    <a href={n}>link {n}</a>\n    </li>" for n in range(9))
    article = f"<h2>Part</h2><p>{LONG}</p>" * times
    page = f"""<body><div><h3>Topics</h3><ul>{links}</ul></div><div><h1>Head</h1><p><a href=x>Ann</a></div>
    <div><p>A short opening.</p></div><div>{article}</div><div><p>{LONG}</p></div><div><h3>More</h3><ul>{links}</ul></div></body>"""
    found = main_text(page).split("\n\n")
    want = ["Head", "A short opening.", *["Part", LONG.strip()] * times, LONG.strip()]
    assert [x for x in found if x in want] == want
    assert times == 1 or found == want


def test_all_stated_articles_stay_but_teasers_go():
    first, second = f"<article><h2>One</h2><p>{LONG * 9}</p></article>", "<article><h2>Two</h2><p>Short.</p></article>"
    teaser = "<article><h3><a href=x>Other</a></h3><p>Its first words.</p></article><article class=teaser><h3>Third</h3></article>"
    want = ["One", (LONG * 9).strip(), "Two", "Short."]
    assert main_text(f"<body>{first}{second}<div><h2>More</h2>{teaser}</div></body>").split("\n\n") == want
    assert main_text(f"<main>{first}{second}{teaser}</main>").split("\n\n") == want
    assert main_text("<main><article class=teaser><h3>Third</h3><p>Words.</article></main>") == "Third\n\nWords."


def test_odd_pages(spark):
    html = [None, "", " ", "plain text", "<p>", "<b>a<i>b</b>c</i>", "<article></article>", "<p>" * 3000 + "deep", "a" * 300_000]
    rows = [(n, None if n % 2 else "u", h, 1) for n, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    found = {r.page_id: r.text for r in extract_pages(pages).collect()}
    assert found == {0: "", 1: "", 2: "", 3: "plain text", 4: "", 5: "abc", 6: "", 7: "deep", 8: "a" * 300_000}
    assert extract_pages(pages.where("false")).count() == 0
