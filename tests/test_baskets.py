"""Shared buyers counted one product pair at a time."""

import numpy as np
import pytest

from popcover.operators import baskets


@pytest.mark.parametrize("min_shared, part", [(1, 3), (3, 4), (5, 512)])
def test_partners(spark, monkeypatch, min_shared, part):
    """Two made-up customers buy everything; small parts split them over many groups."""
    monkeypatch.setattr(baskets, "PART", part)
    r = np.random.default_rng(min_shared)
    buyers = {f"P{p:02d}": {0, 1, *r.integers(2, 30, int(r.integers(0, 12))).tolist()} for p in range(25)} | {"p01": {0}}
    rows = [(p, c) for p, own in buyers.items() for c in own]
    want = []
    for p, own in buyers.items():
        found = [(-len(own & other) / len(own | other), q, len(own & other)) for q, other in buyers.items() if q != p]
        found = sorted(f for f in found if f[2] >= min_shared)[:4]
        want += [(p, rank, q, shared, pytest.approx(-s)) for rank, (s, q, shared) in enumerate(found, 1)]
    pairs = spark.createDataFrame(rows, "product_id string, customer_id long")
    assert sorted(map(tuple, baskets.bought_together(pairs, 4, min_shared).collect())) == sorted(want, key=lambda w: w[:2])
    assert baskets.bought_together(pairs.limit(0), 4, min_shared).collect() == []


def test_large_baskets_cost_no_row_per_pair(spark, monkeypatch):
    """40 made-up customers who buy all of 300 products meet as rows of tiles, also when counted in groups."""
    monkeypatch.setattr(baskets, "PART", 100)
    monkeypatch.setattr(baskets, "CUSTOMERS", 16)
    bought = spark.range(40 * 300).selectExpr("id % 40 AS customer_id", "id DIV 40 AS id")
    rows = spark.sparkContext.accumulator(0)
    add = baskets._add

    def counted(counts, a, b):
        rows.add(len(a))
        add(counts, a, b)

    monkeypatch.setattr(baskets, "_add", counted)
    met = baskets._meetings(bought, 40).collect()
    assert len(met) == 300 * 299 // 2 and {r["n"] for r in met} == {40} and all(r["a"] < r["b"] for r in met)
    assert 0 < rows.value <= 40 * 6
