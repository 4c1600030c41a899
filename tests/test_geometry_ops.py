"""Radius joins, nearest centers and objectives against brute force on small rows."""

import math

import numpy as np
import pytest

from popcover.operators import balls, centers as ctr
from popcover.operators.indexing import with_position
from pyspark.sql import functions as F


def brute_ball(pts, w, r):
    a = np.array(pts)
    d = np.sqrt(((a[:, None, :] - a[None, :, :]) ** 2).sum(-1))
    return ((d <= r) * np.array(w)[None, :]).sum(1)


@pytest.mark.parametrize("radius", [0.0, 0.05, 0.3, 2.0])
def test_ball_weights_match_brute_force(spark, radius):
    rng = np.random.default_rng(3)
    pts = [tuple(map(float, p)) for p in np.round(rng.normal(0, 0.2, size=(250, 2)), 2)]
    pts += [(0.0, 0.0), (0.3, 0.0), (0.0, 0.3)]  # exactly on the radius of the origin
    w = [int(i % 5) for i in range(len(pts))]
    cand = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(pts)], "cid long, x double, y double")
    wt = spark.createDataFrame([(x, y, v) for (x, y), v in zip(pts, w)], "x double, y double, weight long")
    got = {r["cid"]: r["ball_weight"] for r in balls.ball_weights(cand, wt, radius).collect()}
    want = brute_ball(pts, w, radius)
    assert [got[i] for i in range(len(pts))] == [int(v) for v in want]


def test_ball_weights_of_a_crowded_cell_measure_few_pairs(spark):
    rng = np.random.default_rng(12)
    pts = [tuple(map(float, p)) for p in rng.uniform(0.1, 0.9, size=(1500, 2))] + [(3.0, 3.0), (-0.5, 0.2)]
    df = spark.createDataFrame([(i, x, y, 1) for i, (x, y) in enumerate(pts)], "cid long, x double, y double, weight long")
    got = {r["cid"]: r["ball_weight"] for r in balls.ball_weights(df, df, 1.0 / 3).collect()}
    assert [got[i] for i in range(len(pts))] == brute_ball(pts, [1] * len(pts), 1.0 / 3).tolist()
    assert balls._ball_parts(df, df, 1.0 / 3)[1].count() < 0.05 * len(pts) ** 2


def test_radius_pairs_match_filtered_cross_product(spark):
    rng = np.random.default_rng(5)
    pts = [tuple(map(float, p)) for p in np.round(rng.uniform(0, 1, size=(120, 2)), 2)]
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(pts)], "id long, x double, y double")
    l = df.withColumnRenamed("id", "lid")
    r = df.withColumnRenamed("id", "rid")
    got = {(a, b) for a, b, _ in balls.radius_pairs(l, r, 0.1).collect()}
    a = np.array(pts)
    d = np.sqrt(((a[:, None, :] - a[None, :, :]) ** 2).sum(-1))
    want = {(i, j) for i in range(len(pts)) for j in range(len(pts)) if d[i, j] <= 0.1}
    assert got == want


def pickups(spark, pts):
    return spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(pts)], "point_id long, x double, y double")


def test_midway_point_goes_to_the_earlier_center(spark):
    cs = [(1, 0.0, 0.0), (2, 2.0, 0.0), (3, 0.0, 0.0)]
    near = ctr.nearest_centers(pickups(spark, [(1.0, 0.0), (0.0, 0.0), (1.9, 0.0)]), cs).collect()
    assert sorted((r["point_id"], r["center_rank"]) for r in near) == [(0, 1), (1, 1), (2, 2)]
    w = {r["center_rank"]: r["weight"] for r in ctr.center_weights(pickups(spark, [(1.0, 0.0), (1.9, 0.0)]), cs).collect()}
    assert w == {1: 1, 2: 1, 3: 0}


def test_radius_is_inclusive(spark):
    cs = [(1, 0.0, 0.0)]
    pts = pickups(spark, [(0.5, 0.0), (0.5000001, 0.0)])
    assert [r["point_id"] for r in ctr.radius_members(pts, cs, 0.5).collect()] == [0]
    assert [r["point_id"] for r in ctr.uncovered(pts, cs, 0.5).collect()] == [1]


def test_objective_limits(spark):
    cs = [(1, 0.0, 0.0)]
    pts = pickups(spark, [(1.0, 0.0), (2.0, 0.0), (3.0, 0.0)])
    assert ctr.objective(pts, cs, 2).collect()[0]["objective"] == 1.0
    assert ctr.objective(pts, cs, 0).collect()[0]["objective"] == 3.0
    with pytest.raises(ValueError):
        ctr.objective(pts, cs, 3)


def test_center_sets_are_validated(spark):
    sets = spark.createDataFrame([(1, 1, "a", [1.0, 2.0]), (9, 1, "b", [1.0, 2.0, 3.0])],
                                 "set_id int, rank int, label string, point array<double>")
    assert ctr.load_center_set(sets, 1) == [(1, 1.0, 2.0)]
    with pytest.raises(ValueError):
        ctr.load_center_set(sets, 9)
    with pytest.raises(ValueError):
        ctr.load_center_set(sets, 4)


def test_positions_match_a_sort(spark):
    df = spark.range(0, 1000).select(F.format_string("%d", (F.col("id") * 7919) % 1000).alias("k"))
    got = [r["k"] for r in with_position(df, [F.col("k")], "pos", partitions=5).orderBy("pos").collect()]
    pos = [r["pos"] for r in with_position(df, [F.col("k")], "pos", partitions=5).orderBy("pos").collect()]
    assert got == sorted(got) and pos == list(range(1, 1001))
    assert math.isclose(len(set(got)), 1000)


def test_nearest_of_five_thousand_centers(spark):
    rng = np.random.default_rng(8)
    centers = [(i + 1, float(x), float(y)) for i, (x, y) in enumerate(rng.uniform(0, 9, (5000, 2)).round(2))]
    points = rng.uniform(0, 9, (60, 2)).round(2)
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(points)], "point_id long, x double, y double")
    got = {r["point_id"]: r["center_rank"] for r in ctr.nearest_centers(df, centers).collect()}
    at = np.array([c[1:] for c in centers])
    assert got == {i: int(np.sqrt(((at - p) ** 2).sum(axis=1)).argmin()) + 1 for i, p in enumerate(points)}


def test_distance_beyond_the_farthest_points(spark):
    pts = spark.createDataFrame([(float(x), 0.0) for x in (0, 1, 5, 5, 9, 30)], "x double, y double")
    assert [ctr.distance_beyond(pts, [(1, 0.0, 0.0), (2, 10.0, 0.0)], z) for z in range(4)] == [20.0, 5.0, 5.0, 1.0]
