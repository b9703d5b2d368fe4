"""Main texts of pages written for these tests."""

import pytest

from weft.llm.htmltext import extract_text, main_text

LONG = "A sentence, with some words in it, that goes on for a while. " * 4
TEXT = LONG.strip()
MENU = "<nav><ul><li><a href='/a'>Home</a><li><a href='/b'>News, sport, weather and more news</a></ul></nav>"

PAGES = {
    "headings and short lines stay": (
        f"<html><head><title>T</title></head><body>{MENU}<article><h1>Title</h1><p>{LONG}<p>Yes.<p>{LONG}</article><footer>{LONG}</footer>",
        f"Title\n{TEXT}\nYes.\n{TEXT}",
    ),
    "references, white space and inline tags": (
        "<article><p>Fish &amp; <b>chi</b>ps&nbsp;&lt;5 \n\n &#8364;<br>now</article>",
        "Fish & chips <5 € now",
    ),
    "nothing but the article": (
        f"<div class='cookie-notice'>{LONG}</div><header><p>{LONG}</p></header><main><header><h1>Title</h1></header><p>{LONG}</p>"
        f"<div class='ad'>{LONG}</div><form><p>{LONG}</p></form><script>if (a < b) '</p>'</script><section id='comments'><article><p>{LONG}</p>"
        f"</article></section></main><aside>{LONG}</aside>",
        f"Title\n{TEXT}",
    ),
    "no marked article": (
        f"<body><div id='top'><a href='/'>Shop</a> <a href='/x'>Sign in</a></div><div id='text'><h2>Part</h2><p>{LONG}</p><p>{LONG}</p></div>"
        "<div id='end'><ul><li><a href='/1'>One</a></li><li><a href='/2'>Two</a></li></ul></div>",
        f"Part\n{TEXT}\n{TEXT}",
    ),
    "an article within a form": (f"<form id='page'><p>Find</p><article><p>{LONG}</p></article></form>", TEXT),
    "a short article beside a longer advert": (f"<div class='ad'>{LONG}</div><article><h1>Be</h1><p>Be.</article>", "Be\nBe."),
    "no tags": ("Only words", "Only words"),
    "no text": ("<p><br></p><!-- x -->", ""),
    "unfinished": (f"<article><p>{LONG}</p><p>More <b>and", f"{TEXT}\nMore and"),
    "nested lists and tables": (
        f"<article><p>{LONG}</p><ul><li>a<ul><li>b<li>c</ul><li>d</ul><table><tr><td>1<td>2<tr><td>3</table></article>",
        f"{TEXT}\na\nb\nc\nd\n1\n2\n3",
    ),
}


@pytest.mark.parametrize("name", PAGES)
def test_pages(name):
    html, text = PAGES[name]
    assert main_text(html) == text


def test_long_and_deep_pages():
    deep = "<div>" * 3000 + "<p>" + LONG + "</div>" * 3000
    assert main_text(deep) == TEXT
    assert main_text("<article>" + f"<p>{LONG}</p>" * 5000 + "</article>") == "\n".join([TEXT] * 5000)


def test_every_row_returns(spark):
    rows = [(1, "u", "<p>one", "old"), (2, None, None, "old"), (None, "v", "", None), (1, "u", "<p>one", "old")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(((r.page_id or 0, r.url, r.text, r.n_chars) for r in extract_text(table).collect()))
    assert got == [(0, "v", "", 0), (1, "u", "one", 3), (1, "u", "one", 3), (2, None, "", 0)]
    assert extract_text(table.limit(0)).count() == 0
