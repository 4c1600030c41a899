"""Sketch-based popularity against exact counts, within the promised error."""

from popcover.plans import shop
from tests.compare import duck


def exact_popularity(data_dir):
    return dict(duck(data_dir).execute(shop.PRODUCT_POPULARITY_SQL).fetchall())


def test_estimates_per_product(spark, sf001):
    exact = exact_popularity(sf001)
    est = {r["product_id"]: r["estimate"] for r in shop.approx_product_popularity(spark, sf001).collect()}
    assert set(est) == set(exact)
    rel = []
    for p, e in exact.items():
        assert abs(est[p] - e) <= max(2, 0.15 * e), (p, est[p], e)
        rel.append(abs(est[p] - e) / e)
    assert sum(rel) / len(rel) <= 0.06


def test_top_products_by_estimate(spark, sf001):
    exact = exact_popularity(sf001)
    p10 = sorted(exact.values(), reverse=True)[9]
    rows = shop.approx_top_products(spark, sf001).collect()
    assert len(rows) == min(10, len(exact)) and len({r["product_id"] for r in rows}) == len(rows)
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    for r in rows:
        e = exact[r["product_id"]]
        assert e >= 0.85 * p10
        assert abs(r["estimate"] - e) <= max(2, 0.15 * e)


def test_pair_count_estimate(spark, sf001):
    exact = duck(sf001).execute(
        "SELECT count(*) FROM (SELECT DISTINCT product_id, customer_id FROM invoice_lines "
        "WHERE quantity > 0 AND customer_id IS NOT NULL)").fetchone()[0]
    est = shop.approx_buyer_pair_count(spark, sf001).collect()[0]["estimate"]
    assert abs(est - exact) <= 0.05 * exact
