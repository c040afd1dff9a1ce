import random

import numpy as np

from roadwatch.llm.page_text import blocks, page_texts, repeated_tokens


def test_runs_match_every_substring_compared():
    rng = random.Random(2)
    for _ in range(100):
        pages = np.sort([rng.randrange(6) for _ in range(rng.randrange(60))]).astype(np.int64)
        tokens = np.array([rng.randrange(2) for _ in pages], dtype=np.int64)
        run, least = rng.choice([(3, 2), (6, 3), (5, 2)])
        holders = {}
        starts = [i for i in range(len(pages) - run + 1) if pages[i] == pages[i + run - 1]]
        for i in starts:
            holders.setdefault(tuple(tokens[i : i + run]), set()).add(pages[i])
        covered = {i + k for i in starts if len(holders[tuple(tokens[i : i + run])]) >= least for k in range(run)}
        assert set(np.flatnonzero(repeated_tokens(tokens, pages, run, least))) == covered


def found(spark, rows):
    frame = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    return {r.page_id: r.text for r in page_texts(frame).collect()}


def test_articles_are_taken_by_structure(spark):
    article = "<article class=post><h1>A &amp; B</h1><p><b>One</b>,\n two<br>three<p>x &lt; y<div class='ad box'>buy</div><section id=comments><p>me too</section><p>End&#33;</article>"
    page = f"<html><head><title>T</title><script>var a='<p>no</p>';</script></head><body><nav><ul><li>Home</ul></nav>intro{article}<aside>more</aside><footer>(c)</footer></body></html>"
    got = found(spark, [(1, "http://h/1", page), (2, None, "<p>lone text"), (3, "http://h/3", None), (4, "http://h/4", ""), (5, "http://h/5", "<article>cut off <b")])
    assert got == {1: "A & B\nOne, two three\nx < y\nEnd!", 2: "lone text", 3: "", 4: "", 5: "cut off <b"}


def test_frames_around_the_main_text_are_not_skipped():
    side = "<div class=sidebar><article>a longer teaser of another story</article></div>"
    article = "<article>the story<div class=comments><article>a much longer comment on it</article></div></article>"
    for page in (
        f"<div class='content-sidebar-wrap'>{article}{side}</div>",
        f"<html class=has-sidebar><body><form id=all><div class=with-header><main>{article}</main></div>{side}</form>",
        f"<main><div class=sidebar-wrap>{article}</div></main>",
        f"{article}{side}",
    ):
        assert [text for text, _ in blocks(page)] == ["the story"], page
    assert blocks("<body><form><p>A page without articles<div class=menu>Home</div></form>") == [("A page without articles", 0)]
    assert blocks("<p>Sign up for more<form>Your name</form>") == [("Sign up for more", 0)]


def test_odd_names_and_formulas_within_an_article_stay():
    page = (
        "<article><p class='social-history'>a history</p><div class=notice-board>on the board</div><div class='ad-box top'>buy</div>"
        "<p>let <math><mi>x</mi><mo>=</mo><mn>1</mn></math> be</p><object data=a>a picture</object><div id=comments-list>me too</div></article>"
    )
    assert [text for text, _ in blocks(page)] == ["a history", "on the board", "let x=1 be", "a picture"]


def test_host_boilerplate_without_markup_is_found_by_repetition(spark):
    notice = "all rights reserved by the owners of this site since always"
    rows = [(i, f"http://h/{i}", f"<div>story {i} about item{i} and thing{i} told by person{i}</div><div>{notice}</div>") for i in range(9)]
    rows.append((50, "http://other/1", f"<div>{notice}</div>"))
    got = found(spark, rows)
    assert all(got[i] == f"story {i} about item{i} and thing{i} told by person{i}" for i in range(9))
    assert got[50] == notice


def test_boilerplate_of_a_large_host_is_found_on_its_few_pages(spark):
    notice = "this offer is closed for good since the first of may"
    pages = {i: f"story {i} about item{i} and thing{i} told by person{i}" for i in range(4000)}
    rows = [(i, f"http://h/{i}", f"<div>{text}</div>" + f"<div>{notice}</div>" * (i in (5, 1700, 3100))) for i, text in pages.items()]
    rows += [(i, f"http://small/{i}", f"<div>{notice}</div>") for i in (5000, 5001)]
    assert found(spark, rows) == pages | {5000: notice, 5001: notice}
