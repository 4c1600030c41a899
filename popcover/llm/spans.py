"""Spans found in texts: how operators return them, and digests over them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Places count code points; ``base`` marks spans of the fixed patterns.
SPANS = "array<struct<kind:string,start:int,end:int,base:boolean>>"
Span = tuple[str, int, int, bool]


def with_spans(docs: DataFrame, find: Callable[[str], list[Span]], text_col: str, spans_col: str) -> DataFrame:
    """``docs`` plus ``spans_col``: what ``find`` returns for each whole text."""

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end", "base"), s)) for s in find(t or "")] for t in texts], dtype=object)

    return docs.withColumn(spans_col, spans(F.col(text_col)))


def in_order(spans: list[Span], kinds: Sequence[str]) -> list[Span]:
    """Spans by start, then by the place of their kind in ``kinds``."""
    return sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))


def add_free(base: list[Span], more: list[Span]) -> list[Span]:
    """``base`` plus those of ``more``, best first, that overlap nothing taken."""
    taken = list(base)
    for span in more:
        if all(span[2] <= s[1] or s[2] <= span[1] for s in taken):
            taken.append(span)
    return taken


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def base_count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["base"] & (s["kind"] == kind))).cast("long")


def redact(text: str, spans: Sequence[tuple[str, int, int]]) -> str:
    """``text`` with every span replaced by its kind in angle brackets; spans
    that overlap are replaced as one, under the first one's kind."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def with_redacted(docs: DataFrame, text_col: str, spans_col: str) -> DataFrame:
    """``docs`` with its spans replaced in ``text_col`` and ``spans_col`` dropped."""

    @F.pandas_udf("string")
    def redacted(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if t is None or not len(s) else redact(t, [(x["kind"], x["start"], x["end"]) for x in s])
                          for t, s in zip(texts, spans)], dtype=object)

    return docs.withColumn(text_col, redacted(F.col(text_col), F.col(spans_col))).drop(spans_col)
