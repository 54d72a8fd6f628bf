"""Main texts of pages made up here, and of the sample pages against their article elements."""

import re
from html import unescape

import pytest

from rota.llm import jobs
from rota.llm.main_text import main_texts
from rota.llm.page_blocks import read_blocks

PAGES = "page_id long, url string, html string, host string, main string, text string"

STORY = ["Rain fell on the town all night, and the river rose.", "By noon the bridge was closed; two vans stood on it.",
         "The mayor thanked everyone who had carried sand bags."]


def texts(spark, pages):
    rows = [(i, url, html, "x", "y", "z") for i, (url, html) in enumerate(pages)]
    got = main_texts(spark.createDataFrame(rows, PAGES).repartition(3))
    assert got.columns == ["page_id", "url", "text"]
    return [r.text for r in sorted(got.collect())]


def plain_page(i, words):
    """A page of a site without article elements, whose repeated lines have no telling names."""
    story = "".join(f"<p>{s} {w}.</p>" for s, w in zip(STORY, words))
    return f"""<!doctype html><html><head><title>t{i}</title><style>p>a{{}}</style></head><body class="home">
      <div class="top"><a href=/>Home</a> <a href=/n>News {i}</a></div><div class="c1"><h1>Flood {i}</h1>{story}
      <p>Call our desk with your own news.</p></div><div class="c2"><p>All rights kept since 1999</p></div></body></html>"""


def test_template_texts_of_a_site_are_left_out(spark):
    words = [(f"one{i}", f"two{i}", f"three{i}") for i in range(12)]
    pages = [("https://a.example/x", plain_page(i, w)) for i, w in enumerate(words)]
    # Many copies of one page do not turn its story into a template.
    pages += [("https://a.example/x", pages[0][1])] * 30
    expected = [" ".join([f"Flood {i}", *(f"{s} {x}." for s, x in zip(STORY, w))]) for i, w in enumerate(words)]
    assert texts(spark, pages) == expected + expected[:1] * 30


def test_parts_around_an_article(spark):
    page = """<html><body><header><h2>The Paper</h2></header><nav><ul><li><a href=/>Home</a></ul></nav>
      <div id="cookie-notice">We use cookies</div><main><article><header><h1>Flood &amp; rain</h1></header>
      <p>It <b>rai</b>ned&nbsp;all\n night.<p>Then<br>it <i>stopped</i>. 1 < 2 &lt; 3<div class="adBox ad">Buy boats</div>
      <form><label>Mail</label><button>Go</button></form><script>var t="</p><p>no";</script><!-- <p>not this --><ul><li>one<li>two</ul>
      <table><tr><td>a<td>b</table></article><section class="reader-comments"><article><p>First!</p></article></section></main>
      <aside>More news</aside><footer>&copy; Paper</footer>"""
    assert texts(spark, [("https://b.example", page)]) == ["Flood & rain It rained all night. Then it stopped. 1 < 2 < 3 one two a b"]


def test_odd_pages(spark):
    odd = [(None, None), ("", ""), ("no address", "just text"), (None, "<p>a<p>b"), ("http://u:p@C.example:80/", "<nav>menu"),
           ("http://c.example", '<p title="a>b">c</p'), ("http://c.example", "<<>></div></p>x"), ("http://c.example", "<p 'x>y</p>z")]
    assert texts(spark, odd) == ["", "", "just text", "a b", "", "c", "<<>> x", "y z"]
    assert texts(spark, [(None, None)] * 2) == ["", ""]


def test_empty_table(spark):
    assert main_texts(spark.createDataFrame([], PAGES)).collect() == []


def test_long_and_deep_pages():
    blocks, _ = read_blocks("<div>" * 300 + "x " * 200_000)
    assert len(blocks) == 1 and len(blocks[0].text) == 399_999
    assert read_blocks("<p a=\"" * 3000)[0] is not None


@pytest.mark.parametrize("folder", ["sf001", "sf01"])
def test_job_gives_the_sample_articles(spark, folder, request):
    root = request.getfixturevalue(folder)
    expected = {}
    for r in jobs.table(spark, root, "pages").collect():
        article = re.search("<article>(.*?)</article>", r.html, re.S)[1]
        expected[r.page_id] = " ".join(unescape(re.sub("</?b>", "", re.sub("</?(?:p|h1|br)>", " ", article))).split())
    got = jobs.page_texts(spark, root)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    assert {r.page_id: (r.text, r.n_chars) for r in got.collect()} == {i: (t, len(t)) for i, t in expected.items()}
