"""WARC archives and main text of made-up pages."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import pages, warc

PAGES = "page_id long, url string, html string, digest string"


def test_chunked_framing():
    for payload in (b"", b"x", b"a\r\n0\r\n\r\nb" * 3000):
        assert warc.unchunked(warc.chunked(payload, 1000)) == payload
    assert warc.unchunked(b"3;name=value\r\nabc\r\n0\r\nTrailer: x\r\n\r\n") == b"abc"
    with pytest.raises(ValueError):
        warc.unchunked(b"2\r\nabc\r\n0\r\n\r\n")


def test_archives_give_back_every_page(spark, scratch):
    rng = np.random.default_rng(8)
    texts = [None, "", "é\r\n\r\nWARC/1.1\r\n" * 50, "same " * 300, "same " * 300, "same " * 300, "short", "short"]
    texts += ["".join(rng.choice(list("ab世\r\n"), 4000)) for _ in range(20)]
    rows = [(i - 3, None if i == 4 else f"http://a.example/{i} x", t, "own") for i, t in enumerate(texts)]
    rows += [(90, None, texts[2], "own")] * 2 + [(None, None, "without an id", "own")]
    warc.write_archives(spark.createDataFrame(rows, PAGES), f"{scratch}/a", segment_bytes=700, records_per_file=7)
    records = warc.read_records(spark, f"{scratch}/a")
    assert records.where("type = 'continuation'").count() > 50
    found = warc.page_inventory(spark, f"{scratch}/a").collect()
    payloads = [(i, (t or "").encode()) for i, _, t, _ in rows]
    keeper = {p: max(i for i, q in payloads if q == p and i is not None) for i, p in payloads if len(p) >= 1000}
    expected = Counter()
    for i, p in payloads:
        revisits = keeper.get(p, i) != i
        expected[i, len(p), hashlib.sha1(p).hexdigest(), "revisit" if revisits else "response", keeper[p] if revisits else None] += 1
    assert Counter(map(tuple, found)) == expected


def test_missing_segments_are_an_error(spark, scratch):
    records = list(warc.page_records(1, None, b"x" * 5000, "d", None, "2026-01-01T00:00:00Z", 1000))
    archive = spark.createDataFrame([(r.decode(),) for r in records[:-1]], "record string")
    archive.write.option("lineSep", "\r\n\r\n").text(f"{scratch}/b")
    with pytest.raises(Exception, match="segments are missing"):
        warc.read_pages(spark, f"{scratch}/b").collect()


def test_archives_of_no_pages(spark, scratch):
    warc.write_archives(spark.createDataFrame([], PAGES), f"{scratch}/c")
    assert warc.page_inventory(spark, f"{scratch}/c").count() == 0


ARTICLE = """<!doctype html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header class="site"><h1>Site name</h1></header><nav><ul><li><a href="/a">Menu<li>More</ul></nav><!-- <p>no</p> -->
<div class="cookie-notice">We use cookies</div><div>Share this page with friends</div>
<article><h1>Title &amp; more %d</h1><p>First <b>pa</b>ra&shy;<br>line&nbsp;two &lt;3 &eacute; %d<p>Second\n  %d</p>
<aside>Related</aside><div id="comments"><p>I disagree</p></div></article>
<form><label>Mail</label></form><div class="ad">Buy %d</div><footer>&copy; 2026</footer></body></html>"""


def test_main_text(spark):
    rows = [(i, "https://a.example/x", ARTICLE % (i, i, i, i), "own") for i in range(8)]
    found = pages.with_main_text(spark.createDataFrame(rows, PAGES))
    assert found.columns == ["page_id", "url", "html", "digest", "text"]
    for r in found.collect():
        assert r.text == f"Title & more {r.page_id} First para­ line two <3 é {r.page_id} Second {r.page_id}"


def test_constant_blocks_are_template_without_any_hint(spark):
    page = "<div><p>Welcome to our site</p></div><div class=x><div class=y>Text number %d</div><p>And %d</p></div><div class=z>All rights reserved</div>"
    rows = [(i, "https://b.example/", page % (i, i * i), "own") for i in range(10)]
    rows += [(100 + i, "https://c.example/", page % (1, 1), "own") for i in range(10)]  # copies only: nothing varies, so all stays
    found = {r.page_id: r.text for r in pages.with_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert found[3] == "Text number 3 And 9"
    assert found[100] == "Welcome to our site Text number 1 And 1 All rights reserved"


def test_names_around_the_article_dont_drop_it():
    for around in ('<body class="single has-sidebar comments-open">%s', '<div class="layout no-sidebar">%s</div>', '<div class="widget"><main>%s</main></div>',
                   '<article class="share">%s</article>', '<body id="search">%s<div class="site-footer">Contact</div>'):
        assert pages.main_text(around % "<p>The text", None, None) == "The text"


def test_comments_stay_out_whatever_their_element():
    story = "<article><header class='entry-header'><h1>Title</h1></header><p>The story</p></article>"
    for comments in ('<div id="comments"><article class="comment-body"><p>I disagree</p></article></div>', '<article class="comment"><p>No</p></article>',
                     '<section class="comments-area"><ol class="comment-list"><li><article>Yes</article></ol></section>'):
        assert pages.main_text(f"<body>{story}{comments}", None, None) == "Title The story"
        assert pages.main_text(f"<main>{story}{comments}</main>", None, None) == "Title The story"
    assert pages.main_text("<main><header class='site-header'>Site</header><p>Text</p></main>", None, None) == "Text"


def test_a_teaser_is_not_the_article():
    story = "A story that lies in plain blocks. " * 20
    page = f"<div class='story'><h1>Title</h1><p>{story}</p></div><article class='card'>Read more</article>"
    assert pages.main_text(page, None, None) == f"Title {story.strip()} Read more"


def test_only_text_equal_to_the_constant_one_is_template(spark):
    page = "<h1>%s</h1><p>%s</p><ul><li>%s</ul>"
    copied = "A story that many pages of this host copy word for word, " * 5
    rows = [(i, "https://d.example/", page % ("Copied", copied, f"Day {i}"), "own") for i in range(95)]
    rows += [(100 + i, "https://d.example/", page % (f"Own {i}", f"Another story {i}", "Day 1"), "own") for i in range(5)]
    rows += [(200 + i, "https://e.example/", page % ("Copied", copied, "Day 1"), "own") for i in range(95)]
    rows += [(300 + i, "https://e.example/", page % ("Copied", f"Another story {i}", "Day 1"), "own") for i in range(4)]
    found = {r.page_id: r.text for r in pages.with_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert found[3] == f"Copied {copied.strip()} Day 3"
    assert found[102] == "Own 2 Another story 2 Day 1"
    assert found[203] == copied.strip() and found[302] == "Another story 2"


def test_deep_blocks_close_only_themselves():
    page = "<article><div><p>Before</p>" + "<div>" * 3000 + "deep" + "</div>" * 3000 + "<p>after</p></div><p>end</p></article><p>beside</p>"
    assert pages.main_text(page, None, None) == "Before deep after end"


def test_formulas_stay_in_their_sentence():
    assert pages.main_text("<p>As <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds</p>", None, None) == "As x=2 holds"


def test_alignment_matches_slots_in_order():
    ours = pages.fold(pages.parse("<div class=new></div><ul><li>a</ul><section><p>x</section>"))
    wrapper = pages.fold(pages.parse("<ul><li>a<li>b</ul><section class=s><h2></h2><p>x</section>"))
    assert pages.align(wrapper, wrapper) == (0, 1, 2, 3, 4, 5)
    assert pages.align(ours, wrapper) == (0, -1, 1, 2, 3, 5)


def test_odd_pages(spark):
    html = [None, "", "plain < text > &amp;", "<p>open <b>ended", "<" * 5000, "<div>" * 5000 + "deep", "</p></div>stray", '<a href="x>y</a> <p>z</p>', "<script>never closed"]
    rows = [(i, None if i % 2 else "no url", h, "own") for i, h in enumerate(html)] + [(1, None, "", "own")]
    found = pages.with_main_text(spark.createDataFrame(rows, PAGES)).collect()
    assert len(found) == len(rows)
    texts = {r.page_id: r.text for r in found}
    assert (texts[0], texts[1], texts[2], texts[3], texts[5], texts[6], texts[8]) == ("", "", "plain < text > &", "open ended", "deep", "stray", "")
    assert pages.with_main_text(spark.createDataFrame([], PAGES)).count() == 0
