"""URL filter, exact top-k search and page texts on small made-up rows."""

import numpy as np

from popcover.llm import html_text, topk, urls

RULES = (("allow", "com/"), ("block", "spam.example.com/en/"), ("block", "net/es/"), ("allow", "good.net/es/"))


def test_rules_and_blocks_spread_over_aliases(spark):
    link = '<link href="{}" rel="canonical">'
    pages = [
        (1, "HTTP://WWW.Spam.example.com/en/a?x#y", ""), (2, "http://notspam.example.com/en/a", ""), (3, "https://a.org/1", link.format("http://bad.net/es/1#top")),
        (4, "https://b.org/2#part", '<META http-equiv=refresh content="0; url=https://a.org/1">'), (5, "https://c.com/3", link.format("https://a.org/1")),
        (6, "https://d.org/4", link.format("/5")), (7, "https://good.net/es/", None), (8, None, None), (9, "no scheme", link.format("http://bad.net/es/1")),
        (10, "http://x.com", ""), (11, "https://b.org/2", ""), (11, "https://b.org/2", ""),
    ]
    docs = spark.createDataFrame([(*p, "old") for p in pages], "page_id long, url string, html string, verdict string")
    rows = urls.judge_urls(docs, RULES).collect()
    assert len(rows) == len(pages)
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows}
    assert got == {
        1: ("www.spam.example.com", "/en/a", "spam.example.com/en/", "block"), 2: ("notspam.example.com", "/en/a", "com/", "allow"),
        3: ("a.org", "/1", None, "block"), 4: ("b.org", "/2", None, "block"), 5: ("c.com", "/3", "com/", "allow"), 6: ("d.org", "/4", None, "allow"),
        7: ("good.net", "/es/", "good.net/es/", "allow"), 8: ("", "", None, "allow"), 9: ("", "", None, "allow"), 10: ("x.com", "", None, "allow"),
        11: ("b.org", "/2", None, "block")}
    assert urls.judge_urls(docs.limit(0), RULES).collect() == []


def test_links_are_resolved_against_the_page(spark):
    rows = [("https://a.org/x/y?q", "z"), ("https://a.org", "z"), ("https://a.org/x", "//b.org/z"), ("https://a.org/x/", "/z"), ("https://a.org/x", "http://c.org/z?a=1&amp;b=2")]
    pages = spark.createDataFrame([(u, f"<p><link rel='canonical' href='{h}'>") for u, h in rows], "url string, html string")
    got = dict(map(tuple, urls.page_aliases(pages).collect()))
    assert got == {"https://a.org/x/y?q": "https://a.org/x/z", "https://a.org": "https://a.org/z", "https://a.org/x": got["https://a.org/x"], "https://a.org/x/": "https://a.org/z"}
    assert got["https://a.org/x"] in ("https://b.org/z", "http://c.org/z?a=1&b=2")


def test_top_k_equals_all_products(spark):
    r = np.random.default_rng(5)
    centers = r.normal(size=(6, 12))
    vectors = np.floor(256 * (centers[r.integers(0, 6, 700)] + 0.2 * r.normal(size=(700, 12))) * r.lognormal(size=(700, 1))).astype(int)
    vectors[100:400] = vectors[100]  # a vector that a good part of the rows share
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + [(900, None), (901, [1, None] + [0] * 10), (None, [1] * 12), (902, [5, 5])], "id long, vector array<long>")
    got = sorted(map(tuple, topk.top_k(table.where("id % 7 = 0"), table, k=5, bucket_rows=37).collect()))
    want = []
    for q in range(0, 700, 7):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        want += [(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)]
    assert got == want


def test_top_k_with_few_or_no_candidates(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [-3, 0]), (3, [0, 0])], "id long, vector array<long>")
    assert sorted(map(tuple, topk.top_k(table.where("id = 1"), table).collect())) == [(1, 1, 3, 0), (1, 2, 2, -3)]
    assert topk.top_k(table.limit(0), table).collect() == topk.top_k(table, table.limit(0)).collect() == []


def page(body: str) -> str:
    return f"<html><head><title>t</title><script>var a='</p><p>no';</script></head><body>{body}"


def test_page_texts(spark):
    shared = "<div><p>Join our club today</p></div>"
    pages = [(i, "http://a.org/x", page(f"{shared}<p>Story  {i} &amp; more<br>here</p><p>Same words</p>")) for i in range(1, 4)]
    pages += [
        (10, "http://b.org/1", page("<nav>menu</nav><div class='ad'>buy</div><article><header><h1>Big <b>day</b></h1></header><p>One<p>Two &lt;2&gt;&nbsp;x"
                                    "<div id=comments>nice</div></article><footer>f</footer>")),
        (11, "http://b.org/2", page(f"{shared}<p>Only here</p>")), (12, None, None), (13, "http://b.org/3", ""), (14, "http://c.org/", "just text < 5"),
    ]
    docs = spark.createDataFrame([(*p, "old") for p in pages], "page_id long, url string, html string, text string")
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(docs).collect()}
    # "Same words" stands in a recurring paragraph outside any article, so it is part of the site's template.
    assert got == {**{i: f"Story {i} & more here" for i in range(1, 4)}, 10: "Big day\nOne\nTwo <2> x", 11: "Join our club today\nOnly here",
                   12: "", 13: "", 14: "just text < 5"}


def test_article_prose_and_copied_pages_stay(spark):
    body = "<article><p>A passage that many articles share.</p><div><p>Part {}</p></div></article>"
    pages = [(i, "http://a.org/x", page(body.format(i % 2))) for i in range(8)] + [(8 + i, "http://a.org/y", page(body.format(f"n{i}"))) for i in range(4)]
    docs = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert all(r["text"].startswith("A passage that many articles share.\nPart ") for r in html_text.extract_text(docs).collect())


def test_lists_tables_and_wrappers_that_articles_share_stay(spark):
    body = "<div><{0}><ul><li>1 egg</ul><table><tr><td>Yes</table><div><p>Shared</p></div><p>Own {1}</p></{0}></div><div><p>Join us</p></div>"
    pages = [(i, f"http://{tag}.org/", page(body.format(tag, i))) for tag, at in (("article", 0), ("main", 9)) for i in range(at, at + 5)]
    docs = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in html_text.extract_text(docs).collect()} == {i: f"1 egg\nYes\nShared\nOwn {i}" for i, _, _ in pages}


def test_a_template_stands_on_a_share_of_the_pages(spark):
    pages = [(i, "http://a.org/", page(f"<div>Join us</div><p>Own {i}</p>" + "<p>Rare</p>" * (i < 4))) for i in range(60)]
    docs = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in html_text.extract_text(docs).collect()} == {i: f"Own {i}" + "\nRare" * (i < 4) for i in range(60)}


def test_names_and_forms_around_the_article_do_not_hide_it():
    def text(body: str) -> str:
        return html_text.main_text(html_text.parse(page(body)), set())

    assert text("<div class='has-sidebar'><p>Story</p></div>") == "Story"
    assert text("<article class='post no-comments'><p>Story</p><div class='wide comments'>nice</div></article>") == "Story"
    assert text("<div class=sidebar><article class=related><p>Long story</p></article></div><div class=related><article>Other</article></div>") == "Long story"
    assert text("<nav>menu</nav><form><p>Story</p><div class=ad>buy</div><button>Go</button></form><footer>f</footer>") == "Story"
    assert text("<form><main><p>Story</p><form>Your mail</form></main></form>") == "Story"
    assert text("<p>Story</p><form>Your mail</form><div class='ad'>buy</div>") == "Story"
