"""Quality rules: text statistics and a log-likelihood ratio of n-grams.

The ratio compares how often documents labelled as good and the whole corpus
use each single word and word pair.  A document's score is the mean over all
its n-grams; text made of n-grams that good documents lack scores lowest.
N-grams are told apart however many there are, so a score means the same in a
small and in a large corpus, and the score from which on a document is kept is
set on labelled documents that were left out of the counts.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from popcover.llm.words import WHITE, words
from popcover.session import cut_lineage

#: Documents labelled as good that are counted or held out, and one in how many is held out.
TRUSTED_ROWS, HELD_OUT = 20_000, 5
#: Weights are whole multiples of this, so that sums do not depend on their order.
STEP = 1e-6
#: Shorter texts, and texts with a larger share of words in repeated windows, fail outright.
MIN_WORDS, MAX_REPEAT_PERCENT, WINDOW = 20, 30, 8


class Ratio(NamedTuple):
    """What ``judge`` needs to score documents."""

    weights: DataFrame  #: ``(gram, weight)``: by how many steps an n-gram scores above an unseen one
    unseen: float  #: score of an n-gram without a weight
    min_score: float  #: documents below it are rejected


def _pairs(hashes: str, step: int) -> Column:
    """Hash of each element with the one ``step`` later (the last ``step`` are void)."""
    later = F.slice(hashes, step + 1, F.greatest(F.size(hashes) - step, F.lit(0)))
    return F.zip_with(hashes, later, lambda a, b: F.xxhash64(a, b))


def with_ngrams(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` plus ``_words`` and the hashes of all single words and word pairs."""
    return (docs.withColumn("_words", words(F.col(text_col)))
            .withColumn("_one", F.transform("_words", lambda w: F.xxhash64(w)))
            .withColumn("_two", _pairs("_one", 1)))


def _grams() -> list[Column]:
    return [F.col("_one"), F.slice("_two", 1, F.greatest(F.size("_one") - 1, F.lit(0)))]


def _gram_rows(docs: DataFrame, text_col: str, *kept: str) -> DataFrame:
    return with_ngrams(docs, text_col).select(*kept, F.explode(F.concat(*_grams())).alias("gram"))


def _scores(docs: DataFrame, text_col: str, ratio: Ratio, *by: str) -> DataFrame:
    """``by`` and the mean ``score`` of its n-grams; equal texts may share a ``by``."""
    rows = _gram_rows(docs, text_col, *by).join(F.broadcast(ratio.weights), "gram", "left")
    mean = F.sum(F.coalesce("weight", F.lit(0).cast("long"))) / F.count("*")
    return rows.groupBy(*by).agg((mean * STEP + ratio.unseen).alias("score"))


def best_cut(good: list[float], bad: list[float]) -> float:
    """The score that most of ``good`` reach and most of ``bad`` do not, both
    counted as shares; minus infinity without any ``good``."""
    good, bad = sorted(good), sorted(bad)
    return max(good, key=lambda cut: bisect_left(bad, cut) / max(1, len(bad)) - bisect_left(good, cut) / len(good), default=-math.inf)


def learn_ratio(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", good_col: str = "good",
                trusted_rows: int = TRUSTED_ROWS) -> Ratio:
    """Weights of n-grams and the lowest score to keep, from ``labels`` ``(id, good)``.

    ``trusted_rows`` good documents, chosen by hash, are used; one in five of
    them, and as many bad ones, only set the lowest score.  An n-gram counts
    as seen when two good documents hold it: one that a single document holds
    says nothing about others.  So the table of weights is bounded by
    ``trusted_rows``, while corpus shares come from all documents.  Without
    good documents every score is 0 and nothing is rejected by it.
    """
    order = F.xxhash64("_id")
    known = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(F.min(good_col).alias("_good"))
    good = known.where("_good").orderBy(order, "_id").limit(trusted_rows)
    bad = known.where("not _good").orderBy(order, "_id").limit(trusted_rows // HELD_OUT)
    chosen = cut_lineage(good.union(bad).withColumn("_held", ~F.col("_good") | (F.pmod(F.xxhash64("_id", F.lit(1)), F.lit(HELD_OUT)) == 0)))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    labelled = texts.join(F.broadcast(chosen), "_id")

    counted = (_gram_rows(labelled.where("not _held").withColumn("_doc", F.hash("_id")), "_text", "_doc")
               .groupBy("gram").agg(F.count("*").alias("n"), (F.min("_doc") < F.max("_doc")).alias("shared")))
    # The row without an n-gram sums up all that are not told apart, here and in the corpus.
    trusted = cut_lineage(counted.groupBy(F.when(F.col("shared"), F.col("gram")).alias("gram")).agg(F.sum("n").alias("n_good")))
    corpus = cut_lineage(_gram_rows(texts, "_text").join(F.broadcast(trusted.where("gram is not null").withColumn("seen", F.col("gram"))), "gram", "left")
                         .groupBy("seen", "n_good").agg(F.count("*").alias("n")))
    n_good, n = trusted.agg(F.sum("n_good")).first()[0], corpus.agg(F.sum("n")).first()[0]
    # Half of each expected share comes from the corpus, so an unseen n-gram has a ratio of 1/2.
    times = F.col("n_good") / F.col("n") * F.lit((n or 1) / (n_good or 1))
    weights = corpus.where("seen is not null").select(F.col("seen").alias("gram"), F.round(F.log1p(times) / STEP).cast("long").alias("weight"))
    ratio = Ratio(weights, math.log(0.5) if n_good else 0.0, -math.inf)
    held = labelled.where(F.col("_held") & (F.size(words(F.col("_text"))) >= MIN_WORDS))
    scores = _scores(held, "_text", ratio, "_id", "_good").select("_good", "score").collect()  # bounded by trusted_rows
    return ratio._replace(min_score=best_cut([s for g, s in scores if g], [s for g, s in scores if not g]))


def _repeated_words() -> Column:
    """Words inside a window that the text holds twice, from ``_twice``, the
    sorted positions where such windows start."""
    nexts = F.slice("_twice", 2, F.greatest(F.size("_twice") - 1, F.lit(1)))
    covered = F.zip_with("_twice", nexts, lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))))
    return F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda s, x: s + x), F.lit(0).cast("long"))


def judge(docs: DataFrame, ratio: Ratio, text_col: str = "text") -> DataFrame:
    """``docs`` plus statistics of each whole text, its score and ``kept``.

    Added columns: ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word equal
    to an earlier one), ``n_repeat_words`` (words in 8-word windows found
    twice or more), ``base_failed`` (too short or too repetitive), ``score``
    and ``kept``.  A null text counts as an empty one: it has no words and
    fails.  Columns of these names are replaced; all others pass through, and
    repeated rows stay repeated.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    # A window of 8 words can only recur where its first 4 do.
    fours = F.slice("_four", 1, F.greatest(F.size("_one") - 3, F.lit(0)))
    eights = F.slice(_pairs("_four", 4), 1, F.greatest(F.size("_one") - (WINDOW - 1), F.lit(0)))

    def same(i: Column) -> Column:
        return F.get("_sorted", i)["hash"]

    key = F.xxhash64(text)
    scores = _scores(docs.select(key.alias("_key"), text.alias("_text")), "_text", ratio, "_key")
    return (with_ngrams(docs.drop("score"), text_col)
            .withColumn("_key", key)
            .withColumn("_lines", lines)
            .withColumn("_four", _pairs("_two", 2))
            .withColumn("_sorted", F.when(F.size(F.array_distinct(fours)) < F.size(fours), F.array_sort(
                F.transform(eights, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
            .withColumn("_twice", F.array_sort(F.transform(
                F.filter("_sorted", lambda w, i: (w["hash"] == same(i + 1)) | ((i > 0) & (w["hash"] == same(i - 1)))),
                lambda w: w["at"])))
            .withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
            .withColumn("n_symbols", F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"))
            .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
            .withColumn("n_repeat_words", _repeated_words())
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
            .drop("_words", "_one", "_two", "_four", "_lines", "_sorted", "_twice")
            .join(scores, "_key", "left").drop("_key")
            .withColumn("score", F.coalesce("score", F.lit(0.0)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= ratio.min_score)))


def only_kept(judged: DataFrame) -> DataFrame:
    """The rows that ``judge`` keeps.

    A row number that the filter reads stops the optimiser from moving the
    filter below the statistics, where it would compute each of them again
    for every use.
    """
    numbered = judged.withColumn("_row", F.monotonically_increasing_id())
    return numbered.where(F.col("kept") & (F.col("_row") >= 0)).drop("_row")
