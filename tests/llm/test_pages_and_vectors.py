"""Pages, urls and vectors: extraction, exact blocklists and exact search."""

import numpy as np
from pyspark.sql import functions as F

from usagelens.llm import main_text, url_filter, vector_search

PAGE = """<html><head><title>T</title><script>var a="</p><p>no";</script></head><body><nav><a href=x>Home</a></nav>
<article><header><h1>Title</h1></header><p>First &amp; <b>bold<br>line</b><p>Second</p><div class="ad">Buy</div>
<form>Send</form><p>Third</p><section id="comments"><p>A reader's long comment, longer than all the rest of it</p>
</section></article><footer>Foot</footer>"""


def test_article_is_kept_without_what_surrounds_it():
    assert main_text.main_text(PAGE) == "Title\n\nFirst & bold line\n\nSecond\n\nThird"


def test_names_that_only_contain_a_listed_word_drop_nothing():
    article = "<article class='post comments-open'><h2 id='search'>Search</h2><section id='related-work'><p>Work</p></section></article>"
    for around in ("site no-sidebar", "sidebar", "widget"):
        page = f"<div class='{around}'><div class='banner'>{article}</div></div><div class='comments-area'>No</div>"
        assert main_text.main_text(page) == "Search\n\nWork"
    assert main_text.main_text("<div class='site no-sidebar'><p>Text</p><div class='cookie-banner'>No</div></div>") == "Text"


def test_dense_lines_are_found_on_pages_without_an_article_element():
    text = "A sentence that goes on for quite a while, as those of articles do. " * 2
    page = f"<div><a href=a>One link</a></div><div><p>{text}</p><p>{text}</p></div><div class='sidebar'>x</div>"
    assert main_text.main_text(page) == f"{text.strip()}\n\n{text.strip()}"


def test_inner_articles_are_part_of_the_one_around_them():
    assert main_text.main_text("<main><h1>Title</h1><article><p>Text</p></article></main>") == "Title\n\nText"
    body = "<div itemprop='articleBody'><p>Text</p></div>"
    assert main_text.main_text(f"<article><h1>Title</h1>{body}<p>More</p>{body}</article>") == "Title\n\nText\n\nMore\n\nText"
    several = "<main><h1>News</h1><article><p>Short</p></article><article><p>Longer text</p></article></main>"
    assert main_text.main_text(several) == "Longer text"


def test_links_inside_an_article_cut_nothing_off():
    text = ("A sentence that goes on for quite a while, as those of articles do. " * 2).strip()
    links = "<p><a href=a>Read this too</a></p>" * 4
    page = f"<div>{links}<p>{text}</p>{links}<p>{text} {text}</p>{links}</div>"
    assert main_text.main_text(page) == f"{text}\n\n{text} {text}"


def test_a_head_that_is_never_closed_ends_at_the_first_block():
    assert main_text.main_text("<html><head><title>T</title><meta x><body><article><p>Text</p></article>") == "Text"
    assert main_text.main_text("<head><title>T</title><article><p>Text</p></article>") == "Text"


def test_only_the_attribute_named_hidden_hides():
    for attributes in ("data-title='The hidden cost'", 'style="overflow: hidden ;"', "title='hidden'", "data-url=http://x/", "hiddenx"):
        assert main_text.main_text(f"<article {attributes}><p>A <a title='A hidden gem'>link</a></p></article>") == "A link"
    for attributes in ("hidden", "class=x hidden=''", "aria-hidden=true", "style='color: red; display : none'"):
        assert main_text.main_text(f"<article><p>Text</p><div {attributes}><p>No</p></div></article>") == "Text"


def test_ids_of_pages_stay_as_they_are(spark):
    large = 2**60 + 1  # no float holds it
    pages = spark.createDataFrame([(None, "u", "a"), (large, "u", "b")], "page_id bigint, url string, html string").coalesce(1)
    assert {(r.page_id, r.text) for r in main_text.extract_main_text(pages).collect()} == {(None, "a"), (large, "b")}


def test_vectors_without_an_id_take_no_part(spark):
    large = 2**60 + 1
    rows = [(None, [9.0]), (large, [1.0]), (5, [2.0]), (6, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").coalesce(1)
    got = vector_search.top_products(vectors, F.col("vec_id") == 5, k=3).collect()
    assert [(r.rank, r.vec_id) for r in sorted(got, key=lambda r: r.rank)] == [(1, 6), (2, large)]


def test_odd_pages(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<article><p>cut off <a hre"), (4, "u", "plain words"), (5, "u", "<" * 5000)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn("text", F.lit("clash"))
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.extract_main_text(pages).collect()}
    assert got[1] == got[2] == ("", 0)
    assert got[3] == ("cut off", 7) and got[4] == ("plain words", 11) and len(got) == 5
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_rules_and_blocklist(spark):
    rules = (
        url_filter.Rule("allow", "org", "/"),
        url_filter.Rule("block", "a.org", "/x/"),
    )
    urls = [None, "no host", "http://A.org/x/1?q", "http://b.a.org/y#x", "https://xa.org/x/", "ftp://bad.net", "u://good.net?/x/"]
    urls += [f"http://{'bad' if k % 7 == 0 else 'ok'}-{k}.net/" for k in range(700)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string").withColumn("host", F.lit("clash"))
    got = {r.page_id: r for r in url_filter.judge_urls(pages, rules, F.col("host").startswith("bad")).collect()}
    assert [(got[k].host, got[k].path, got[k].rule, got[k].verdict) for k in range(7)] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("a.org", "/x/1", "a.org/x/", "block"),
        ("b.a.org", "/y", "org/", "allow"), ("xa.org", "/x/", "org/", "allow"), ("bad.net", "", None, "block"),
        ("good.net", "", None, "allow"),
    ]
    assert all((got[k + 7].verdict == "block") == (k % 7 == 0) for k in range(700))
    assert url_filter.judge_urls(pages.limit(0), rules, F.lit(True)).count() == 0


def test_search_equals_brute_force(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(300, 9)).astype("float32")
    vectors[50:80] = vectors[49]  # ties
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(1000, None), (1010, [1.0, None]), (1020, [float("nan")] * 9), (1030, [float("inf")] * 9), (1040, [])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = {}
    for r in vector_search.top_products(table, F.col("vec_id") % 10 == 0, 5).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    whole = np.floor(256 * vectors.astype(float)).astype(int)
    for query in range(0, 300, 10):
        scores = whole @ whole[query]
        best = sorted((k for k in range(300) if k != query), key=lambda k: (-scores[k], k))[:5]
        assert [got[query][rank] for rank in range(1, 6)] == [(k, scores[k]) for k in best]
    assert len(got) == 30
    alone = vector_search.top_products(table.where("vec_id in (0, 1)"), F.col("vec_id") == 0, 5).collect()
    assert [(r.query_id, r.vec_id) for r in alone] == [(0, 1)]
    assert vector_search.top_products(table.limit(0), F.lit(True), 5).count() == 0
