"""Popularity operators on small made-up invoice rows with the odd cases."""

import pytest

from popcover.operators import popularity as pop

SCHEMA = "product_id string, customer_id long, quantity long, country string"
ROWS = [
    ("9", 7, 2, "Italy"), ("9", 7, -2, "Italy"), ("9", 8, 0, "Italy"),     # a return does not cancel
    ("10", 7, 1, "Italy"), ("10", 7, 1, "Italy"), ("10", 8, 5, "italy"),    # repeats count once
    ("10", None, 3, "Italy"), ("11", 9, -1, "Italy"),                      # guest row, only a return
]


def lines(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_popularity_and_listing(spark):
    p = {r["product_id"]: r["popularity"] for r in pop.product_popularity(lines(spark)).collect()}
    assert p == {"9": 1, "10": 2}
    listed = [(r["position"], r["product_id"]) for r in pop.product_listing(pop.product_popularity(lines(spark))).collect()]
    assert sorted(listed) == [(1, "10"), (2, "9")]


def test_country_is_exact_text(spark):
    assert pop.pair_count(lines(spark), "Italy").collect()[0]["pairs"] == 2
    assert pop.pair_count(lines(spark), "ITALY").collect()[0]["pairs"] == 0


def test_top_h_bounds(spark):
    pp = pop.product_popularity(lines(spark))
    assert [r["product_id"] for r in pop.top_products(pp, 10).collect()] == ["10", "9"]
    assert pop.top_products(pp, 0).count() == 2
    with pytest.raises(ValueError):
        pop.top_products(pp, -1)


def test_cross_check_law(spark):
    rows = pop.cross_check(lines(spark)).collect()
    assert all(r["pairs"] == r["popularity_sum"] for r in rows)
    assert {r["country"] for r in rows} == {"Italy", "italy", "all"}
