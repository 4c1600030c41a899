"""URL filters: host and path rules, spread over redirect equivalence.

The rules decide the urls they fit.  A page's redirects and canonical links
name other addresses of the same content; connected components over these
links carry a block decision to every alias that no rule of its own allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from popcover.llm.components import connected_components

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TAGS = r"(?is)<(?:link|meta)\b[^>]*>"


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and ``/``, ``?`` or ``#``, with A-Z in lower case."""
    return F.translate(_part(url, 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return _part(url, 2)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct ``(rule, verdict)`` of the longest rule that fits, else null.

    A rule is ``(verdict, "host/path")``.  It fits its host and all
    subdomains where the path starts with the rule's.
    """
    choices = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        at = rule.index("/")
        fits = ((host == rule[:at]) | F.endswith(host, F.lit("." + rule[:at]))) & F.startswith(path, F.lit(rule[at:]))
        choices.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    none = F.lit(None).cast("struct<rule:string,verdict:string>")
    return F.coalesce(*choices, none)


def _address(url: Column) -> Column:
    """A url without its fragment, which never reaches a server, host in lower case."""
    bare = F.regexp_replace(url, "(?s)#.*", "")
    return F.concat(F.regexp_extract(bare, r"(?s)^(.*?://)", 1), url_host(bare),
                    F.regexp_replace(bare, r"(?s)^.*?://[^/?#]*", ""))


def _resolved(link: Column, page: Column) -> Column:
    """An absolute form of a link found on a page."""
    scheme, site = F.regexp_extract(page, r"(?s)^(.*?:)//", 1), F.regexp_extract(page, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(page, r"(?s)^(.*?://[^/?#]*(?:/[^?#]*/|/)?)", 1)
    return (F.when(link.rlike("(?i)^[a-z][a-z0-9+.-]*://"), link).when(F.startswith(link, F.lit("//")), F.concat(scheme, link))
            .when(F.startswith(link, F.lit("/")), F.concat(site, link))
            .otherwise(F.concat(F.when(F.endswith(folder, F.lit("/")) & (folder != F.concat(scheme, F.lit("//"))), folder)
                                .otherwise(F.concat(folder, F.lit("/"))), link)))


def page_aliases(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(url, alias)``: addresses that a page's canonical link or refresh redirect names."""
    tag = F.col("tag")
    canonical = F.when(tag.rlike(r"""(?is)^<link\b.*\brel\s*=\s*["']?canonical\b"""), F.regexp_extract(
        tag, r"""(?is)\bhref\s*=\s*["']?\s*([^"'\s>]+)""", 1))
    redirect = F.when(tag.rlike(r"""(?is)^<meta\b.*\bhttp-equiv\s*=\s*["']?refresh\b"""), F.regexp_extract(
        tag, r"""(?is)\burl\s*=\s*["']?\s*([^"'\s>]+)""", 1))
    return (pages.where(F.col(html_col).rlike("(?i)canonical|refresh") & F.contains(F.col(url_col), F.lit("://")))
            .select(F.col(url_col).alias("url"), F.explode(F.regexp_extract_all(F.col(html_col), F.lit(_TAGS), 0)).alias("tag"))
            .select("url", F.replace(F.coalesce(canonical, redirect), F.lit("&amp;"), F.lit("&")).alias("link"))
            .where(F.col("link") != "").select("url", _resolved(F.col("link"), F.col("url")).alias("alias")))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], aliases: DataFrame | None = None, url_col: str = "url",
               html_col: str = "html") -> DataFrame:
    """``pages`` plus ``host``, ``path``, ``rule`` and ``verdict``.

    The longest fitting rule decides.  Where none fits, a url is blocked if
    any address equivalent to it is blocked by a rule, else allowed; a url
    that a rule allows stays allowed whatever its aliases are.  ``aliases``
    adds known redirects, as ``(url, alias)``.  A null url, or one without
    ``://``, has an empty host and path, no alias, and is allowed.  Columns
    of these four names are replaced; others pass through, but for the html.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    links = page_aliases(pages, url_col, html_col)
    links = links.unionByName(aliases.select("url", "alias")) if aliases is not None else links
    classes = connected_components(links.select(_address(F.col("url")).alias("url"), _address(F.col("alias")).alias("alias")),
                                   "url", "alias")
    verdict = longest_rule(url_host(F.col("node")), url_path(F.col("node")), rules)["verdict"]
    blocked = classes.where(verdict == "block").select("component").distinct()
    tainted = classes.join(blocked, "component").select(F.col("node").alias("_node"), F.lit("block").alias("_spread"))
    decided = longest_rule(F.col("host"), F.col("path"), rules)
    judged = (pages.withColumn("host", url_host(F.col(url_col))).withColumn("path", url_path(F.col(url_col)))
              .withColumn("_own", decided))
    return (judged.select(*[c for c in judged.columns if c != html_col], _address(F.col(url_col)).alias("_address"))
            .join(tainted, F.col("_address") == F.col("_node"), "left")
            .withColumn("rule", F.col("_own.rule"))
            .withColumn("verdict", F.coalesce("_own.verdict", "_spread", F.lit("allow")))
            .drop("_own", "_address", "_node", "_spread"))
