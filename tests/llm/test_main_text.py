from __future__ import annotations

import itertools
import random

from atrium.llm import main_text as M

# A made-up page with every kind of boilerplate around and inside its article.
PAGE = """<!DOCTYPE html><html><head><title>Tides | The Shore</title><style>p > a {color: red}</style></head>
<body class="has-sidebar"><!-- <p>old</p> --><div class="cookie-notice"><p>We store cookies to make this page better for every
reader who comes here. Read on to agree with that.</p></div>
<header><h2>The Shore</h2><p>News from the coast since 1901, every day of the year</p></header>
<ul class="topMenu"><li><a href="/a">Home</a><li><a href="/b">Weather</a><li><a href='/c>d'>Boats</a></ul>
<article><header><h1>Tides &amp; moons</h1></header>
<p>The sea   rises twice a day,<br>since the moon pulls at it &mdash; and so does the sun, less so.
<p>It&#39;s <b>highest</b> when both <a href="/sun">pull together</a>.</p>
<div class="advert">Buy new rubber boots now, only this week and only in our shop by the harbour!</div>
<script>document.write("<p>not this</p>");</script>
<p>Short.</p><blockquote>Time and tide wait for none.</blockquote>
<form action="/poll"><p>Do you like the sea? Tell us what you like best about it</p><select><option>yes</select><textarea>Dear <p>all</textarea></form>
<p hidden>Draft of a paragraph that was never shown to anyone at all.</p>
<section id="comments"><h3>What readers say</h3><p>I have lived by the sea for sixty years and have never read anything as true as
this. Thank you very much for writing it down for all of us!</p></section></article>
<aside><p>Ten facts on boats that will surprise everyone who has never been on one before.</p></aside>
<footer><p>&copy; The Shore. All rights reserved, and all tides too, wherever they may go.</p></footer></body>"""


def test_article_without_boilerplate():
    assert M.main_text(PAGE).split("\n\n") == [
        "Tides & moons", "The sea rises twice a day, since the moon pulls at it — and so does the sun, less so.",
        "It's highest when both pull together.", "Short.", "Time and tide wait for none."]


def test_page_without_semantic_elements():
    text = "A plain old page tells its story in many words, one after the other, until it is all told."
    links = "".join(f'<td><a href="/{i}">Page {i}</a></td>' for i in range(9))
    page = f"<table><tr>{links}</tr></table><div>{text}</div><div>Yes.</div><div>{text} Twice.</div><div id=share_box>{text}</div>"
    assert M.main_text(page) == f"{text}\n\nYes.\n\n{text} Twice."


def test_minimum_cut_costs_least():
    rng = random.Random(2)
    for _ in range(150):
        n = rng.randint(1, 8)
        scores = [rng.randint(-9, 9) for _ in range(n)]
        edges = [(*rng.sample(range(n), 2), rng.randint(0, 9)) for _ in range(rng.randint(0, 12))] if n > 1 else []

        def cost(labels):
            return (sum(abs(s) for s, x in zip(scores, labels) if s and x != (s > 0))
                    + sum(w for a, b, w in edges if labels[a] != labels[b]))

        assert cost(M.minimum_cut(scores, edges)) == min(map(cost, itertools.product([False, True], repeat=n)))


def test_odd_and_long_pages():
    assert [M.main_text(x) for x in (None, "", " \n ", "<", "<p", "<!--", "<!-->", "</p></b>", "<script>x", "&nbsp;")] == [""] * 10
    words = "many words stand here in a row so that this is a text of its own"
    for odd in ('<p title=it\'s>{}</p>', '<P CLASS = "a>b">{}', "<![CDATA[x]]>{}", "<!---->{}<!-- end", '{}<p title="never closed', "<b><i>{}</b></i></p>"):
        assert M.main_text("<article>" + odd.format(words)) == words
    assert M.main_text("<article>" + "<div><b>" * 20_000 + words) == words
    long = "<article>" + f"<p>{words}</p><p>a</p>" * 20_000 + "</article>" + "<div>and</div>" * 20_000
    assert M.main_text(long).count(words) == 20_000


def test_table(spark):
    rows = [(1, PAGE, "u"), (1, PAGE, "u"), (None, None, None), (2, "", "v")]
    pages = spark.createDataFrame(rows, "page_id bigint, html string, text string").withColumnRenamed("text", "url")
    got = M.extract_main_text(pages)
    assert got.columns == ["page_id", "url", "text"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(i, u, M.main_text(h)) for i, h, u in rows], key=str)
    assert M.extract_main_text(pages.limit(0)).count() == 0
