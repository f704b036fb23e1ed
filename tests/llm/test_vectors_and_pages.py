"""Vector searches against brute force, and page texts against written-out expectations."""

from __future__ import annotations

import numpy as np
import pytest

from campaign_lens.llm.components import connected_components
from campaign_lens.llm.graph_index import build_index, search_index
from campaign_lens.llm.page_text import extract_pages, infer_wrappers
from campaign_lens.llm.top_scores import top_inner_products
from campaign_lens.llm.vectors import usable_vectors


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors with many equal ones, ties, a short one, and unusable ones."""
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.integers(-9, 9, 6)]) for i in range(900)] + [(i, [1.0] * 6) for i in range(900, 1400)]
    rows += [(2000, None), (2001, []), (2002, [1.0, None]), (2003, [float("nan")] * 6), (2004, [float("inf")] * 6), (2005, [1.0, 2.0])]
    return usable_vectors(spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, score string"))


def expected(rows, queries, value, k):
    out = {}
    for q in queries:
        found = sorted((value(rows[q], v), i) for i, v in rows.items() if i != q and len(v) == len(rows[q]))
        out[q] = found[:k]
    return out


def test_top_scores_equal_brute_force(vectors):
    rows = {r["vec_id"]: np.array(r["vector"]) for r in vectors.collect()}
    assert len(rows) == 1401
    want = expected(rows, [i for i in rows if i % 50 == 0 or i == 2005], lambda a, b: -int(a @ b), 5)
    got = {q: [] for q in want}
    for r in top_inner_products(vectors, vectors.where("vec_id % 50 = 0 or vec_id = 2005")).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((-r["score"], r["vec_id"]))
    assert got == want


def test_graph_search_finds_the_nearest(vectors):
    rows = {r["vec_id"]: np.array(r["vector"]) for r in vectors.collect()}
    want = expected(rows, [i for i in rows if i % 100 == 0], lambda a, b: float(np.sqrt(((a - b) ** 2).sum())), 10)
    got = search_index(build_index(vectors), vectors.where("vec_id % 100 = 0")).collect()
    hits = sum((r["score"], r["vec_id"]) in want[r["query_id"]] for r in got)
    assert len(got) == 10 * len(want) and hits >= 0.9 * len(got)


def test_empty_searches(vectors):
    none = vectors.limit(0)
    assert top_inner_products(none, none).count() == 0 and search_index(build_index(none), none).count() == 0
    assert top_inner_products(vectors, none).count() == 0


def test_page_texts(spark):
    page = ("<html><head><title>T</title><script>var a='<p>no</p>';</script></head><body><div class='top-menu'>Home</div><div id=story><h1>Big &amp; small</h1>"
            "<p>One <b>two</b>\n three<br>four<p>Five{}</div><aside>Side</aside><form>Name</form><div class=comments><p>Nice one, I say, nice one indeed</div>")
    pages = [(i, f"https://Site.example/{i}", page.format(" six" * i), "x") for i in range(4)]
    pages += [(10, None, "<p>Alone", "x"), (11, "https://site.example/x", None, "x"), (12, "https://site.example/y", "", "x"), (13, "nowhere", "plain &lt;text", "x")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, text string")
    got = {r["page_id"]: r["text"] for r in extract_pages(table).collect()}
    assert got == {i: "Big & small\n\nOne two three four\n\nFive" + " six" * i for i in range(4)} | {10: "Alone", 11: "", 12: "", 13: "plain <text"}
    assert "(<p>#</p>)+" in infer_wrappers(table).where("host = 'site.example'").first()["wrapper"]
    assert extract_pages(table.limit(0)).count() == 0


def texts_of(spark, pages):
    table = spark.createDataFrame([(i, f"http://host.example/{i}", page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    return [r["text"] for r in extract_pages(table).orderBy("page_id").collect()]


def test_text_that_every_page_repeats_is_left_out(spark):
    page = "<body><article><h1>Story {0}</h1><div class=x7><h3>Hello</h3><p>We moved house.</div><h2>Method</h2><p>Only {0} here.</article>"
    assert texts_of(spark, [page.format(i) for i in range(5)]) == [f"Story {i}\n\nMethod\n\nOnly {i} here." for i in range(5)]


def test_title_and_lead_beside_the_body_are_kept(spark):
    page = "<body><div class=menu>Home</div><div class=content><h1>Title {0}</h1><p class=lead>Lead {0}</p><div class=body><p>Long text number {0}, " + "and on " * 30
    texts = texts_of(spark, [page.format(i) for i in range(4)])
    assert [t.split("\n\n")[:2] for t in texts] == [[f"Title {i}", f"Lead {i}"] for i in range(4)] and all("Long text" in t and "Home" not in t for t in texts)


def test_a_name_alone_removes_nothing_from_the_main_part(spark):
    page = ("<article><p>Start {0}<section id=discussion><p>We discuss {0}.</section><div class='social-policy'>Policy {0}</div><div class=related>See <a href=x>another story {0}</a></div>"
            "<div class=comments><div class=comment>Made-up remark {0}</div></div></article>")
    assert texts_of(spark, [page.format(i) for i in range(4)]) == [f"Start {i}\n\nWe discuss {i}.\n\nPolicy {i}" for i in range(4)]
    assert texts_of(spark, [page.replace("article", "div").format(7)]) == ["Start 7\n\nWe discuss 7.\n\nPolicy 7"]
    paper = "<body><section id=aims><p>Aims {0}</section><section id=methods><p>Methods {0}</section><section id=discussion><p>Findings {0}"
    assert texts_of(spark, [paper.format(i) for i in range(3)]) == [f"Aims {i}\n\nMethods {i}\n\nFindings {i}" for i in range(3)]


@pytest.mark.parametrize("extra", ["<div id=comments>A made-up remark, {0}</div>", "<div class='advert'>Buy {0} now</div>", "<div class='right sidebar'>More {0}</div>",
                                   "<div class=cookie-notice>We use cookies.</div>", "<section class='comment-list'>One remark on {0}</section>"])
@pytest.mark.parametrize("pages", [1, 2, 4])
def test_plainly_named_elements_go_from_the_main_part(spark, extra, pages):
    page = "<body><article><h1>Title {0}</h1><p>Text of {0}.</p>" + extra + "<p>End {0}.</p></article>"
    assert texts_of(spark, [page.format(i) for i in range(pages)]) == [f"Title {i}\n\nText of {i}.\n\nEnd {i}." for i in range(pages)]


def test_long_chains_are_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    assert {r["node"]: r["component"] for r in connected_components(edges).collect()} == {i: 0 for i in range(61)} | {100: 100, 101: 100}
