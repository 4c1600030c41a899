"""Main text of web pages, by removing what a site repeats on its pages.

Every page is parsed into text blocks and the element subtrees around them.
Spark counts, per host, on how many different pages each subtree (tags and
text) occurs; subtrees that recur on a good part of the host's pages are the
site's template and are deleted with all their blocks.  What is left is limited to the article, and elements
whose markup names them as menus, adverts and the like are left out too,
which covers hosts with too few pages to count.  Nothing inside an article or
main element is a template: a passage, list item or table cell that many
articles share stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from popcover.session import cut_lineage

#: A subtree on this many different pages of one host, and on this share of them, belongs to its template.
TEMPLATE_PAGES, TEMPLATE_SHARE = 3, 0.1
PAGES_AT_ONCE = 64

#: Elements that never hold article text.
OUTSIDE = frozenset("head nav footer aside script style noscript template iframe object svg canvas "
                    "button select textarea dialog menu".split())
#: Elements whose start ends the block before them.
BLOCKS = frozenset("html body head main article section header footer nav aside div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd "
                   "table caption thead tbody tfoot tr td th pre blockquote figure figcaption form fieldset address hr "
                   "details summary dialog menu title button select textarea".split())
ARTICLE = frozenset(("article", "main"))
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An open element of the key's kind ends where one of these starts.
ENDED_BY = {"p": BLOCKS - {"html", "body", "head", "title", "button", "select", "textarea"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
            "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
#: Whole names in class, id or role that mark an element as no part of the article.
NAMES = frozenset("ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice popup "
                  "modal sidebar menu nav navbar navigation breadcrumb breadcrumbs comment comments disqus share sharing "
                  "social related newsletter subscribe footer masthead search complementary contentinfo alert "
                  "ad-banner cookie-banner cookie-notice main-nav site-nav nav-menu site-header site-footer related-posts "
                  "share-buttons social-share comment-list comments-area".split())


class _Element:
    __slots__ = ("tag", "outside", "named", "first", "digest", "holds_article")

    def __init__(self, tag: str, outside: bool, named: bool, first: int):
        self.tag, self.outside, self.named, self.first = tag, outside, named, first
        self.digest = blake2b(tag.encode(), digest_size=8)
        self.holds_article = tag in ARTICLE


class PageBlocks(HTMLParser):
    """Collects ``blocks``, which of them lie in an article and outside any
    element named as boilerplate, and ``subtrees`` as (hash, first, end)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[str] = []
        self.scopes: list[int] = []  # per block: -1 boilerplate, 0 page, 1 main, 2 article
        self.subtrees: list[tuple[int, int, int]] = []
        self._open = [_Element("", False, False, 0)]
        self._articles: list[tuple[str, int, int]] = []
        self._named: list[tuple[str, int, int]] = []  # forms and elements with one of NAMES
        self._text: list[str] = []

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text.clear()
        if text:
            tags = {e.tag for e in self._open}
            self.blocks.append(text)
            self.scopes.append(-1 if self._open[-1].outside else 2 if "article" in tags else 1 if "main" in tags else 0)
            self._open[-1].digest.update(text.encode("utf-8", "surrogatepass"))

    def _close(self) -> None:
        if self._open[-1].tag in BLOCKS:
            self._end_block()
        element = self._open.pop()
        if element.tag in ARTICLE:
            self._articles.append((element.tag, element.first, len(self.blocks)))
        if element.named:
            self._named.append((element.tag, element.first, len(self.blocks)))
        value = element.digest.digest()
        self._open[-1].digest.update(value)
        self._open[-1].holds_article |= element.holds_article
        in_article = element.holds_article or any(e.tag in ARTICLE for e in self._open)
        if element.tag in BLOCKS and element.first < len(self.blocks) and element.tag not in ("html", "body") and not in_article:
            self.subtrees.append((int.from_bytes(value, "big", signed=True), element.first, len(self.blocks)))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()
            for depth in range(len(self._open) - 1, 0, -1):
                if tag in ENDED_BY.get(self._open[depth].tag, ()):
                    while len(self._open) > depth:
                        self._close()
                    break
                if self._open[depth].tag in BLOCKS:
                    break
        if tag in VOID:
            self._text.append(" " if tag in ("br", "hr") else "")
            return
        names = {w for k, v in attrs if k in ("class", "id", "role") and v for w in v.lower().split()}
        page_header = tag == "header" and not any(e.tag == "article" for e in self._open)
        outside = self._open[-1].outside or tag in OUTSIDE or page_header
        named = tag == "form" or (not NAMES.isdisjoint(names) and tag not in ("html", "body", *ARTICLE))
        self._open.append(_Element(tag, outside, named, len(self.blocks)))

    def handle_endtag(self, tag: str) -> None:
        if any(e.tag == tag for e in self._open[1:]):
            while self._open[-1].tag != tag:
                self._close()
            self._close()

    def handle_data(self, data: str) -> None:
        if self._open[-1].tag not in ("script", "style"):
            self._text.append(data)

    def finish(self) -> PageBlocks:
        self.close()
        while len(self._open) > 1:
            self._close()
        self._end_block()
        self._leave_out_named()
        return self

    def _leave_out_named(self) -> None:
        """Marks forms and named elements as boilerplate, but none around the
        page's longest article or main element, and no form around all its text."""
        longest: dict[str, tuple[int, int, int]] = {}
        for tag, first, end in self._articles:
            longest[tag] = max(longest.get(tag, (0, 0, 0)), (sum(map(len, self.blocks[first:end])), first, end))
        for tag, first, end in sorted(self._named, key=lambda n: n[0] == "form"):
            around = any(size and first <= a and b <= end for size, a, b in longest.values())
            rest = self.scopes[:first] + self.scopes[end:] if tag == "form" else [0]
            if not around and max(rest, default=-1) >= 0:
                self.scopes[first:end] = [-1] * (end - first)


def parse(html: str | None) -> PageBlocks:
    page = PageBlocks()
    page.feed(html or "")
    return page.finish()


def main_text(page: PageBlocks, template: set[int]) -> str:
    """The page's article blocks outside every template subtree."""
    widest = max(page.scopes, default=0)
    gone = [False] * len(page.blocks)
    for value, first, end in page.subtrees:
        if value in template:
            gone[first:end] = [True] * (end - first)
    return "\n".join(b for b, s, g in zip(page.blocks, page.scopes, gone) if s == max(0, widest) and not g)


def url_host(url: Column) -> Column:
    """Host part of a url in lower case; empty without one."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")))


def _per_page(pages: DataFrame, read: Callable[..., object], column: str, kind: str, arrow_kind: pa.DataType) -> DataFrame:
    """``pages`` with ``read(_html, _template)`` in place of these two columns.

    A few pages at a time are held as Python objects, whatever a batch holds.
    """
    kept = [c for c in pages.columns if c not in ("_html", "_template")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, PAGES_AT_ONCE) for i in range(0, batch.num_rows, PAGES_AT_ONCE)):
                values = [read(*x) for x in zip(part.column("_html").to_pylist(), part.column("_template").to_pylist())]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(values, arrow_kind)], [*kept, column])

    return pages.mapInArrow(rows, f"{pages.select(*kept)._jdf.schema().toDDL()}, `{column}` {kind}")


def page_subtrees(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(id, host, page, subtree)``: the subtrees of each page, once each.

    ``page`` is a hash of the page's article text, so that copies of a page
    can be counted as one.
    """
    def hashed(html: str | None, _: None) -> dict[str, object]:
        page = parse(html)
        own = blake2b(main_text(page, set()).encode("utf-8", "surrogatepass"), digest_size=8).digest()
        return {"page": int.from_bytes(own, "big", signed=True), "subtrees": sorted({s[0] for s in page.subtrees})}

    keyed = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), F.col(html_col).alias("_html"),
                         F.lit(None).cast("array<long>").alias("_template"))
    found = _per_page(keyed, hashed, "_found", "struct<page:bigint,subtrees:array<bigint>>",
                      pa.struct([("page", pa.int64()), ("subtrees", pa.list_(pa.int64()))]))
    return found.select("id", "host", "_found.page", "_found.subtrees")


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                 text_col: str = "text", min_pages: int = TEMPLATE_PAGES, min_share: float = TEMPLATE_SHARE) -> DataFrame:
    """``pages`` with ``text_col``, the main text of each whole page, in place of ``html_col``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by a line break.  A null or empty page gives
    an empty text; pages without a host are counted together.  Pages that
    share an id share the templates found for either.
    """
    subtrees = cut_lineage(page_subtrees(pages, id_col, url_col, html_col))
    each = subtrees.select("id", "host", "page", F.explode("subtrees").alias("subtree"))
    # Only on larger hosts does the share ask for more pages than the fixed count.
    large = (subtrees.groupBy("host").agg((F.count_distinct("page") * min_share).alias("least"))
             .where(F.col("least") > min_pages))
    templates = (each.groupBy("host", "subtree").agg(F.count_distinct("page").alias("pages")).where(F.col("pages") >= min_pages)
                 .join(large, "host", "left").where(F.col("pages") >= F.coalesce("least", F.lit(0.0))).select("host", "subtree"))
    gone = each.join(templates, ["host", "subtree"]).groupBy("id").agg(F.collect_set("subtree").alias("_template"))

    kept = [c for c in pages.columns if c not in (html_col, text_col)]
    joined = pages.select(*kept, F.col(html_col).alias("_html")).join(
        gone.withColumnRenamed("id", "_id"), F.col(id_col).eqNullSafe(F.col("_id")), "left").drop("_id")
    return _per_page(joined, lambda html, template: main_text(parse(html), set(template or ())), text_col, "string", pa.string())
