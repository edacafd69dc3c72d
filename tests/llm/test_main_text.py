"""Main text of pages built from known articles and what usually surrounds them."""

import pytest

from realtyflow.llm.main_text import extract_main_texts, main_text

SENTENCE = "The quick brown fox jumps over the lazy dog while nobody in the village looks. "
ARTICLE = ["A title &amp; more", SENTENCE * 3, "Short.", SENTENCE * 2 + "<b>bold</b><br>x  <i>y</i>\n\tz", SENTENCE]
WANT = ["A title & more", (SENTENCE * 3).strip(), "Short.", SENTENCE * 2 + "bold x y z", SENTENCE.strip()]


def links(n):
    return "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(n))


def page(before="", after="", wrap=("<article>", "</article>")):
    title, *paragraphs = ARTICLE
    body = f"<h1>{title}</h1>" + "".join(f"<p>{p}</p>" for p in paragraphs)
    return f"<!DOCTYPE html><html><head><title>T</title><style>p {{}}</style><script>'</p>'</script></head><body>{before}{wrap[0]}{body}{wrap[1]}{after}</body></html>"


@pytest.mark.parametrize("wrap", [("<article>", "</article>"), ("<main><article>", "</article></main>"), ("<div><div class=text>", "</div></div>")])
@pytest.mark.parametrize("noise", [
    f"<nav><ul>{links(40)}</ul></nav>", f"<div id='main-menu'><ul>{links(40)}</ul></div>", f"<header><div>{SENTENCE}</div></header>", f"<footer><p>{SENTENCE * 9}</p></footer>",
    f"<aside><p>{SENTENCE * 9}</p></aside>", f'<div class="cookie-notice"><p>{SENTENCE * 9}</p><button>OK</button></div>', f'<div class="ad"><p>{SENTENCE * 9}</div>',
    f'<form action="/"><label>{SENTENCE}</label><select><option>a</select></form>', f'<section id="comments"><article><p>{SENTENCE * 9}</p></article></section>',
    f"<!-- {SENTENCE} <p> -->", f'<script>var t = "<p>{SENTENCE}</p>";</script>', f'<div role="banner">{SENTENCE}</div>', f"<div>{links(30)}</div>"])
def test_only_the_article_is_left(noise, wrap):
    assert main_text(page(before=noise, wrap=wrap)).split("\n") == WANT
    assert main_text(page(after=noise, wrap=wrap)).split("\n") == WANT


def test_noise_within_an_article_goes_and_its_own_header_stays():
    html = f"<article><header class='post-header'><h1>Title</h1></header><p>{SENTENCE}<div class='share'>Share!</div><p>End<div class=comments>{SENTENCE * 5}</div></article>"
    assert main_text(html) == f"Title\n{SENTENCE.strip()}\nEnd"


def test_unclosed_elements_and_odd_markup():
    assert main_text("<article><p>a < b &lt; c<p>d &#233;&nbsp;e</article") == "a < b < c\nd é e"
    assert main_text('<article><div class="ad">buy<p>now</article><p>') == ""
    assert main_text("<table><tr><td>a<td>b<tr><td>c</table>") == "a\nb\nc"
    assert main_text("<article><ul><li>a<ul><li>b</ul>c<li>d</ul></article>") == "a\nb\nc\nd"
    assert main_text("plain text") == "plain text"


@pytest.mark.parametrize("part", ["<", "<a ", "<p ='", "<!--", "<b>x", "<div>", "</div>", "<li>x", "&"])
def test_long_runs_of_broken_markup_end(part):
    main_text("<article>" + part * 50_000)


def test_every_page_has_a_row(spark):
    rows = [(1, "u", page(), "clash"), (1, "u", page(), "clash"), (2, None, None, None), (None, "v", "", None)]
    got = extract_main_texts(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(1, "u", "\n".join(WANT), len("\n".join(WANT)))] * 2 + [(2, None, "", 0), (None, "v", "", 0)], key=str)
    assert extract_main_texts(got.selectExpr("page_id", "url", "text html").limit(0)).count() == 0
