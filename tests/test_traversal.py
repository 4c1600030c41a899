"""Farthest-first traversal: a hand-traced order, and one step at a time with NumPy."""

import numpy as np
import pyarrow as pa
import pytest

from popcover.operators import traversal
from tests.test_kcenter import LINE, frame, random_points


def one_at_a_time(points, count):
    """``(index, weight)`` of each choice among ``points``, which are in order of ``seq``."""
    at = np.array(points)
    to = [np.sqrt(((at - at[0]) ** 2).sum(axis=1))]
    chosen = [0]
    while len(chosen) < count and np.min(to, axis=0).max() > 0:
        chosen.append(int(np.min(to, axis=0).argmax()))
        to.append(np.sqrt(((at - at[chosen[-1]]) ** 2).sum(axis=1)))
    return list(zip(chosen, np.bincount(np.argmin(to, axis=0), minlength=len(chosen)).tolist()))


def test_order_and_weights(spark):
    pts = frame(spark, LINE).drop("weight")
    rows = sorted(traversal.farthest_first(pts, 5).collect(), key=lambda r: r["rank"])
    assert [r["seq"] for r in rows] == [0, 6, 7, 4, 2]
    assert [r["weight"] for r in rows] == [2, 1, 1, 3, 1]
    assert rows[0]["distance"] is None
    assert rows[1]["distance"] == pytest.approx(40.0)


def test_stops_when_every_point_is_chosen(spark):
    pts = spark.createDataFrame([(0, 1.0, 1.0), (1, 1.0, 1.0), (2, 2.0, 2.0)], "seq long, x double, y double")
    rows = traversal.farthest_first(pts, 10).collect()
    assert sorted(r["seq"] for r in rows) == [0, 2]
    assert sum(r["weight"] for r in rows) == 3


def test_no_points_and_one_location(spark):
    pts = spark.createDataFrame([(3, 1.0, 1.0), (2, 1.0, 1.0)], "seq long, x double, y double")
    assert traversal.farthest_first(pts.where("seq > 9"), 4).collect() == []
    assert [(r["seq"], r["weight"]) for r in traversal.farthest_first(pts, 4).collect()] == [(2, 2)]


@pytest.mark.parametrize("seed, decimals, count", [(4, 6, 7), (5, 1, 40), (6, 3, 60)])
def test_groups_equal_one_step_at_a_time(spark, seed, decimals, count):
    """Few decimals give many repeated points and equal distances; one point lies far away."""
    rng = np.random.default_rng(seed)
    pts = [(round(float(x), decimals), round(float(y), decimals)) for x, y in rng.normal(0, 1, (600, 2))] + [(400.0, -3.0)]
    df = spark.createDataFrame([(i, x, y, i % 3) for i, (x, y) in enumerate(pts)], "seq long, x double, y double, g int")
    got = sorted((r["grp"], r["rank"], r["seq"], r["weight"]) for r in traversal.farthest_first(df, count, group_col="g").collect())
    assert got == [(g, rank, i * 3 + g, weight) for g in range(3)
                   for rank, (i, weight) in enumerate(one_at_a_time(pts[g::3], count), start=1)]


def test_prefixes_equal_separate_traversals(spark):
    pts = random_points(9, 300)
    df = spark.createDataFrame([(i, x, y, i % 2) for i, (x, y) in enumerate(pts)],
                               "seq long, x double, y double, g int")
    both = traversal.farthest_first_prefixes(df, [3, 8], group_col="g").collect()
    for size in (3, 8):
        want = sorted(tuple(r) for r in traversal.farthest_first(df, size, group_col="g").collect())
        got = sorted(tuple(r)[1:] for r in both if r["size"] == size)
        assert got == want


def test_a_task_hands_on_one_row_per_choice():
    """However many points a task holds, and however spread they are."""
    rng = np.random.default_rng(8)
    at = rng.uniform(0, 1, (40_000, 2))
    points = pa.RecordBatch.from_pydict({"grp": np.arange(len(at)) % 2, "seq": np.arange(len(at)), "point": list(at), "weight": np.ones(len(at), dtype=np.int64)})
    packed = list(traversal._pack(iter([points])))
    assert len(packed) == 2
    guess = {g: at[g:40:2] for g in (0, 1)}
    found = pa.Table.from_batches(traversal._search(guess, 20)(iter(packed))).to_pylist()
    assert len(found) == 2 * 19
    for r in found:
        own = at[r["grp"]::2]
        d = np.min([np.sqrt(((own - c) ** 2).sum(axis=1)) for c in guess[r["grp"]][:r["place"]]], axis=0)
        assert (r["d"], r["seq"]) == (d.max(), d.argmax() * 2 + r["grp"])
