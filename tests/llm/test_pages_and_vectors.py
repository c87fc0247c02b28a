"""URL rules, page texts and vector search on small made-up rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm import projection_forest, site_templates, url_filter


def test_longest_rule_decides(spark):
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("example.com/en/a/b", "allow"),
             ("twice.org/", "allow"), ("twice.org/", "block")]
    cases = {
        "http://www.Example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/1?x=/fr": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "http://m.example.com/en/a/bc": ("m.example.com", "/en/a/bc", "example.com/en/a/b", "allow"),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://notexample.org/en/": ("notexample.org", "/en/", None, "allow"),
        "http://twice.org/#a": ("twice.org", "/", "twice.org/", "block"),
        "mailto:a@example.com": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(url,) for url in cases], "url string")
    rows = pages.select("url", url_filter.judge_url(spark, F.col("url"), rules).alias("f")).collect()
    assert {row.url: tuple(row.f) for row in rows} == cases


@pytest.mark.parametrize("sent", [1000, 0])
def test_templates_and_labelled_elements_are_removed(spark, monkeypatch, sent):
    monkeypatch.setattr(site_templates, "MAX_SENT", sent)
    menu, notice = "<div><a href=/>Home</a> <a href=/b>News</a></div>", "<p>We use small files.</p>"
    rows = [(k, f"http://site.example/{k}", f"<body>{menu}<p>Text {k} &amp; more<p>Second\n  block {k}{notice}</body>") for k in range(12)]
    rows += [(20, "http://other.example/", f"<html>{menu}<p>Only here"), (21, "http://x.example/", None), (22, None, ""),
             (23, "http://x.example/", "<nav>Menu</nav>Out<article><h1>Head</h1><p>A<br>b <b>c</b></p><div class='user comments'>No"
                                       "</div><script>var a='</p>'</script><!-- no --><ul><li>x<li>y</ul></article><footer>End</footer>")]
    found = {row.page_id: row for row in site_templates.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(found) == len(rows)
    assert all(found[k].text == f"Text {k} & more\nSecond block {k}" for k in range(12))
    assert found[20].text == "Home News\nOnly here"
    assert (found[21].text, found[21].n_chars, found[22].text) == ("", 0, "")
    assert found[23].text == "Head\nA b c\nx\ny"


@pytest.mark.parametrize("html", [
    "<div class='content-sidebar-wrap'>Menu<article><p>Text</p></article></div>",
    "<body><div class='has-sidebar'><main><p>Text</p><div class=share>Share</div></main></div>",
    "<main><div class='has-sidebar'><article>Text</article><div class=comments><article>No</article></div></div></main>",
    "<aside><article>Teaser</article></aside><article>Text<div class=comments><article>No</article></div></article>"])
def test_labels_around_the_article_do_not_drop_it(html):
    assert [text for text, main, dropped, _ in site_templates.page_blocks(html) if main and not dropped] == ["Text"]


def test_repeated_texts_are_no_templates(spark):
    menu = "<div>Home News</div>"
    rows = [(k, f"http://a.example/{k}", f"{menu}<p>One text<p>on many pages") for k in range(15)]
    rows += [(100 + k, f"http://a.example/n{k}", f"{menu}<p>Text {k}" + "<p>Quoted now and then" * (k < 12)) for k in range(150)]
    found = {row.page_id: row.text for row in site_templates.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {found[k] for k in range(15)} == {"One text\non many pages"}
    assert (found[100], found[249]) == ("Text 0\nQuoted now and then", "Text 149")


def test_recurring_boxes_in_main_are_removed(spark):
    box, quote = "<div class=c7>Read our new app</div>", "<p>A quoted line</p>"
    rows = [(k, f"http://a.example/{k}", f"<main>{box}<p>Text {k}</p></main>") for k in range(12)]
    rows += [(k, f"http://b.example/{k}", f"<main>{box}<article>{quote}Text {k}</article></main>") for k in range(12, 24)]
    found = {row.page_id: row.text for row in site_templates.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {k: f"Text {k}" if k < 12 else f"A quoted line\nText {k}" for k in range(24)}


def test_recurring_boxes_in_articles_are_removed(spark):
    box, notes = "<div class=c7><p>Get our app</p></div>", "<ul><li>See also</ul>"
    rows = [(k, f"http://a.example/{k}", f"<article><p>Text {k}</p>{box}{notes * (k < 12)}<p>One line</p></article>") for k in range(30)]
    # one article under many menus is one page
    rows += [(k, f"http://b.example/{k}", f"<p>Menu {k}</p><article><div>Same text</div></article>") for k in range(30, 60)]
    found = {row.page_id: row.text for row in site_templates.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {k: "Same text" if k >= 30 else f"Text {k}\n" + "See also\n" * (k < 12) + "One line" for k in range(60)}


@pytest.mark.parametrize("html,text", [
    ("<article><header><h1>Title</h1><p>By me</p></header>Text<footer><h2>More</h2></footer></article>", "Title Text"),
    ("<article><div class=entry-header>By me</div><div class='post-header'><h1><a>Title</a></h1>Date</div></article>", "Title"),
    ("<article><div class='related-work'>Work</div><div id='search-engines'>Engines</div><math><mi>x</mi></math></article>",
     "Work Engines x"),
    ("<article>Text<div class='cookie-notice'>1</div><div class='related-posts x'>2</div><ul id=share-buttons><li>3</ul></article>",
     "Text"),
    ("<header><h1>Site</h1></header><article>Text<nav><h2>Menu</h2></nav></article>", "Text")])
def test_titles_and_named_blocks_of_an_article(html, text):
    assert " ".join(words for words, main, dropped, _ in site_templates.page_blocks(html) if main and not dropped) == text


def test_long_and_repeated_pages_and_none(spark):
    body = "".join(f"<p>Paragraph {k} of a long page</p>" for k in range(50_000))
    pages = spark.createDataFrame([(1, "http://a.example/", f"<article>{body}</article>")] * 2,
                                  "page_id long, url string, html string")
    found = site_templates.extract_main_text(pages).collect()
    assert len(found) == 2 and {len(row.text.split("\n")) for row in found} == {50_000}
    assert site_templates.extract_main_text(pages.limit(0)).collect() == []


def test_nearest_vectors_against_brute_force(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(3000, 12))
    vectors[100:160] = vectors[50]  # equal vectors: the smaller ids come first
    rows = [(k, vector.tolist()) for k, vector in enumerate(vectors)]
    rows += [(5000, None), (5050, [0.0] * 12), (5100, [math.nan] * 12), (5150, [None] * 12), (5200, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    found = {}
    for row in projection_forest.nearest_neighbours(spark, table, F.col("vec_id") % 50 == 0, block_rows=200).collect():
        found.setdefault(row.query_id, {})[row["rank"]] = row.vec_id
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for query, ranked in found.items():
        close = (unit * unit[query]).sum(axis=1).round(12)
        close[query] = -2
        hits += len(set(np.lexsort((np.arange(3000), -close))[:5]) & set(ranked.values()))
        assert sorted(ranked) == [1, 2, 3, 4, 5]
    assert len(found) == 60 and hits >= 0.9 * 5 * 60
    assert list(found[50].values()) and sorted(found[50].values()) == [100, 101, 102, 103, 104]


def test_few_or_no_vectors(spark):
    def search(rows):
        table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
        return projection_forest.nearest_neighbours(spark, table, F.col("vec_id") % 50 == 0).collect()
    assert search([]) == [] and search([(0, [1.0, 0.0])]) == []
    assert [(r.query_id, r["rank"], r.vec_id) for r in search([(0, [1.0, 0.0]), (1, [1.0, 1.0])])] == [(0, 1, 1)]


def test_repeated_rows_do_not_crowd_out_neighbours(spark):
    draw = np.random.default_rng(9)
    near = [1.0, 0.01, 0.0]
    rows = [(0, [1.0, 0.0, 0.0])] * 2 + [(1, near)] * 40 + [(1, [0.0, 1.0, 0.0])]
    rows += [(k, [1.0, 0.1 * k, float(draw.random())]) for k in range(2, 9)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = sorted(projection_forest.nearest_neighbours(spark, table, F.col("vec_id") == 0).collect(), key=lambda r: r["rank"])
    unit = {k: np.dot([1, 0, 0], v) / np.linalg.norm(v) for k, v in rows[::-1] if v != [0.0, 1.0, 0.0] and k}
    assert [r.vec_id for r in found] == sorted(unit, key=lambda k: -unit[k])[:5]
