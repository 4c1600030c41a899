"""Source mixtures: how often sources are read, and that nothing is lost."""

import math

import pytest
from pyspark.sql import functions as F

from popcover.llm import mixing


def test_repetition_limit_is_met_by_the_flattest_mixture():
    repeats = mixing.source_repeats([1000, 100, 10], max_repeats=3)
    assert min(repeats) == pytest.approx(1) and max(repeats) == pytest.approx(3)
    assert repeats[0] < repeats[1] < repeats[2]
    assert mixing.source_repeats([50, 50], max_repeats=2) == pytest.approx([1, 1])
    assert mixing.source_repeats([8, 4], max_repeats=5) == pytest.approx([1, 2])
    assert mixing.source_repeats([]) == []


def test_entropy_and_budget():
    tokens = [900, 90, 10]
    repeats = mixing.source_repeats(tokens, entropy=0.8, budget=500)
    read = [r * n for r, n in zip(repeats, tokens)]
    assert sum(read) == pytest.approx(500)
    assert -sum(x / 500 * math.log(x / 500) for x in read) == pytest.approx(0.8, abs=1e-6)


def test_every_row_is_read_and_partial_passes_keep_their_budget(spark):
    rows = [(i, "big" if i % 10 else "small" if i % 20 else None, 5 + i % 7) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n int").withColumn("position", F.lit("old"))
    mixed = mixing.mix(docs, F.col("n"), max_repeats=2.5, block_docs=16)
    got = mixed.groupBy("source").agg(F.count_distinct("doc_id"), F.sum("n"), F.max("epoch"), F.min("position"), F.max("position")).collect()
    totals = {s: sum(n for _, t, n in rows if t == s) for s in ("big", "small", None)}
    want = dict(zip(totals, mixing.source_repeats(list(totals.values()), 2.5)))
    assert len(got) == 3
    for source, ids, tokens, epochs, first, last in got:
        assert ids == sum(s == source for _, s, _ in rows)
        assert 0 <= want[source] * totals[source] - tokens < 12
        assert epochs == math.ceil(want[source] - 1e-9) and 0 <= first < last < 1


def test_a_small_budget_takes_part_of_each_source(spark):
    docs = spark.range(1000).selectExpr("id AS doc_id", "if(id < 700, 'a', 'b') AS source")
    counts = dict(map(tuple, mixing.mix(docs, F.lit(1), budget=100, max_repeats=1.0, block_docs=10).groupBy("source").count().collect()))
    assert counts == {"a": 70, "b": 30}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a", 0), (1, "a", 0), (None, None, None), (2, "", 3)], "doc_id long, source string, n int")
    assert mixing.mix(docs, F.col("n")).count() == 4
    assert mixing.mix(docs.limit(0), F.col("n")).collect() == []
