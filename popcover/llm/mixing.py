"""Mixing sources to target weights, by temperature and block permutations.

A source's weight is its share of all tokens raised to an exponent between 0
(all sources alike) and 1 (as they are).  The exponent is found by bisection:
the flattest mixture in which no source is read more than ``max_repeats``
times, or the least flattened one that reaches a target entropy.  The weights
then become whole passes over each source plus one partial pass.  A pass is a
pseudo-random permutation of the source's blocks of documents, and of the
documents in each block; the partial one ends where its token budget does,
which takes sums over blocks and one look into the block where they cross it.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from popcover.session import cut_lineage

MAX_REPEATS = 2.0
BLOCK_DOCS = 1000
#: More sources than this are not mixture components; group them first.
MAX_SOURCES = 10_000


def _weights(tokens: list[int], exponent: float) -> list[float]:
    total = sum(tokens)
    raised = [(n / total) ** exponent for n in tokens]
    return [x / sum(raised) for x in raised]


def _smallest(holds: Callable[[float], bool]) -> float:
    """The smallest exponent for which ``holds``, which is true at 1."""
    low, high = 0.0, 1.0
    if holds(low):
        return low
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high


def source_repeats(tokens: list[int], max_repeats: float | None = MAX_REPEATS, entropy: float | None = None,
                   budget: int | None = None) -> list[float]:
    """How often each source is read, from its token count (all above 0).

    Give ``max_repeats`` or, in nats, ``entropy``.  Without ``budget`` the
    mixture is as large as it must be to read every source at least once.
    """
    if not tokens:
        return []

    def spread(weights: list[float]) -> list[float]:
        each = [w / n for w, n in zip(weights, tokens)]
        return [x / min(each) for x in each]

    if entropy is not None:
        def flat_enough(kept: float) -> bool:
            return -sum(w * math.log(w) for w in _weights(tokens, kept)) < entropy

        exponent = 1.0 if not flat_enough(1.0) else max(0.0, _smallest(flat_enough) - 1e-12)
    else:
        exponent = _smallest(lambda e: e == 1 or max(spread(_weights(tokens, e))) <= (max_repeats or math.inf))
    weights = _weights(tokens, exponent)
    return [w * budget / n for w, n in zip(weights, tokens)] if budget else spread(weights)


def mix(docs: DataFrame, size: Column, source_col: str = "source", id_col: str = "doc_id", max_repeats: float = MAX_REPEATS,
        entropy: float | None = None, budget: int | None = None, seed: int = 0, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """``docs`` in the proportions of the mixture, with ``epoch`` and ``position``.

    A row occurs once per pass that takes it: ``epoch`` counts the passes
    from 1, and reading in order of ``position`` (0 to 1) interleaves all
    sources evenly.  ``size`` is a row's number of tokens.  Without a budget
    every row occurs at least once.  Null is a source of its own, as is the
    empty name; a null size counts as 0; a source without tokens is read
    once.  Rows with equal ids are taken or left together.  Columns named
    ``epoch`` and ``position`` are replaced, others pass through.
    """
    docs = docs.drop("epoch", "position")
    spark = docs.sparkSession
    sized = cut_lineage(docs.select(F.col(source_col).alias("source"), F.xxhash64(F.col(id_col), F.lit(seed)).alias("key"),
                                    F.coalesce(size, F.lit(0)).cast("long").alias("tokens")))
    totals = sized.groupBy("source").agg(F.count("*").alias("docs"), F.sum("tokens").alias("tokens")).orderBy("source").limit(
        MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    full = [t for t in totals if t["tokens"]]
    repeats = {t["source"]: r for t, r in zip(full, source_repeats([t["tokens"] for t in full], max_repeats, entropy, budget))}
    plan = []
    for t in totals:
        passes = repeats.get(t["source"], 1.0)
        whole = math.floor(passes + 1e-9)
        plan.append((t["source"], -(-t["docs"] // block_docs), whole, round(max(0.0, passes - whole) * t["tokens"]), passes))
    plan = spark.createDataFrame(plan, "_source string, _blocks long, _whole long, _budget long, _passes double")

    def placed(rows: DataFrame, source: str, key: Column, by: DataFrame) -> DataFrame:
        """Each row's place in its source's permutation: first by block, then inside it."""
        return (rows.join(F.broadcast(by), F.col(source).eqNullSafe(F.col("_source")))  # a row per source
                .withColumn("_block", F.xxhash64(F.pmod(key, F.col("_blocks")), F.lit(seed)))
                .withColumn("_place", F.xxhash64(key, F.lit(seed + 1))))

    blocks = placed(sized, "source", F.col("key"), plan)
    summed = blocks.groupBy("_source", "_block", "_budget").agg(F.sum("tokens").alias("tokens"))
    upto = Window.partitionBy("_source").orderBy("_block")
    crossing = (summed.withColumn("_left", F.col("_budget") - F.sum("tokens").over(upto) + F.col("tokens"))
                .where((F.col("_left") >= 0) & (F.col("_left") < F.col("tokens"))))
    crossing = crossing.groupBy("_source").agg(F.min_by(F.struct("_block", "_left"), "_block").alias("cut")).select(
        F.col("_source").alias("_name"), F.col("cut._block").alias("_last"), "cut._left")
    inside = blocks.join(F.broadcast(crossing), F.col("_source").eqNullSafe(F.col("_name")) & (F.col("_block") == F.col("_last")))
    order = Window.partitionBy("_source").orderBy("_place")
    ends = (inside.withColumn("_used", F.sum("tokens").over(order)).groupBy("_name", "_last")
            .agg(F.max(F.when(F.col("_used") <= F.col("_left"), F.col("_place"))).alias("_end")))
    plan = plan.join(ends, F.col("_source").eqNullSafe(F.col("_name")), "left").drop("_name")
    plan = spark.createDataFrame(plan.collect(), plan.schema)  # a row per source

    rows = placed(docs, source_col, F.xxhash64(F.col(id_col), F.lit(seed)), plan)
    partial = (F.col("_block") < F.col("_last")) | ((F.col("_block") == F.col("_last")) & (F.col("_place") <= F.col("_end")))
    copies = F.col("_whole") + F.when(F.col("_budget") > 0, F.coalesce(partial, F.lit(False)).cast("long")).otherwise(0)
    spot = F.pmod(F.col("_block"), F.lit(1 << 30)) / float(1 << 30)
    return (rows.where(copies > 0).withColumn("epoch", F.explode(F.sequence(F.lit(1).cast("long"), copies)))
            .withColumn("position", (F.col("epoch") - 1 + spot) / F.greatest(F.ceil("_passes"), F.lit(1)))
            .select(*docs.columns, F.col("epoch").cast("int").alias("epoch"), "position"))
