"""The k-center solver: hand-traced cases, edge cases, and agreement of the
distributed and in-memory executions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from popcover.operators import kcenter
from popcover.plans.rides import coreset_kcenter, coreset_solve

def made_up_stops(seed: int) -> list[tuple[float, float]]:
    """Made-up delivery stops at street corners: crowds of different sizes around random places."""
    r = np.random.default_rng(seed)
    corners = [np.round(r.normal(r.uniform(0, 60, 2), 1.5, (size, 2))) for size in (9, 2, 5, 7, 1, 1)]
    stops = np.unique(np.concatenate(corners), axis=0)
    return [tuple(p) for p in stops[r.permutation(len(stops))].tolist()]


STOPS = made_up_stops(11)
# Made-up stops along a line, with two far stops and a repeated one.
LINE = [(0.0, 0.0), (1.0, 0.0), (2.0, 0.0), (8.0, 0.0), (9.0, 0.0), (9.0, 0.0), (40.0, 0.0), (-30.0, 0.0)]


def naive_solve(pts, weights, k, z, alpha):
    """The solver's rule, point by point: first and final radius, guesses and centers."""
    def first_radius(some):
        return min(math.dist(p, q) for i, p in enumerate(some) for q in some[:i]) / 2

    start = radius = first_radius(pts[:k + z + 1])
    guesses = 0
    while True:
        guesses += 1
        left, centers = set(range(len(pts))), []
        while len(centers) < k and sum(weights[i] for i in left) > 0:
            ball = [sum(weights[j] for j in left if math.dist(p, pts[j]) <= (1 + 2 * alpha) * radius) for p in pts]
            best = ball.index(max(ball))
            centers.append(best)
            left = {j for j in left if math.dist(pts[best], pts[j]) > (3 + 4 * alpha) * radius}
        if sum(weights[i] for i in left) <= z:
            return start, radius, guesses, centers
        radius = 2 * radius or first_radius(list(dict.fromkeys(pts))[:k + z + 1])


def frame(spark, pts, weights=None):
    rows = [(i, x, y, 1 if weights is None else weights[i]) for i, (x, y) in enumerate(pts)]
    return spark.createDataFrame(rows, "seq long, x double, y double, weight long")


def arrays(pts, weights=None):
    a = np.array(pts, dtype=np.float64)
    w = np.ones(len(pts), dtype=np.int64) if weights is None else np.array(weights, dtype=np.int64)
    return np.arange(len(pts)), a[:, 0], a[:, 1], w


DIRECT_CASES = [(z, *naive_solve(STOPS, [1] * len(STOPS), 3, z, 0.0)) for z in (3, 1, 0)]


@pytest.mark.parametrize("z,r0,rf,guesses,ids", DIRECT_CASES)
def test_direct_solver_in_memory(z, r0, rf, guesses, ids):
    sol = kcenter.solve_arrays(*arrays(STOPS), 3, z, 0.0)
    assert [c[0] for c in sol.centers] == ids
    assert sol.initial_radius == pytest.approx(r0, abs=1e-12)
    assert sol.final_radius == pytest.approx(rf, rel=1e-9)
    assert sol.guesses == guesses


SPARK_CASES = [(10_000, 10_000, c) for c in DIRECT_CASES] + [(0, 10_000, DIRECT_CASES[1]), (0, 0, DIRECT_CASES[2])]


@pytest.mark.parametrize("dense_limit,in_task_limit,case", SPARK_CASES)
def test_direct_solver_on_spark(spark, dense_limit, in_task_limit, case):
    z, r0, rf, guesses, ids = case
    sol = kcenter.solve(frame(spark, STOPS), 3, z, 0.0, dense_limit=dense_limit, in_task_limit=in_task_limit)
    assert [c[0] for c in sol.centers] == ids
    assert sol.final_radius == pytest.approx(rf, rel=1e-9)
    assert sol.guesses == guesses


def test_zero_first_radius_terminates(spark):
    # Repeated point among the first k+z+1: the zero guess is tried once.
    pts = [(0.0, 0.0), (0.0, 0.0), (10.0, 0.0), (20.0, 0.0)]
    sol = kcenter.solve_arrays(*arrays(pts), 1, 0, 0.0)
    assert sol.initial_radius == 0.0
    assert sol.guesses >= 2
    dist = kcenter.solve(frame(spark, pts), 1, 0, 0.0, dense_limit=0)
    assert (dist.centers, dist.guesses, dist.final_radius) == (sol.centers, sol.guesses, sol.final_radius)


def test_unequal_weights_follow_the_weighted_rule():
    # Points 0, 1 and 100 with weights 1, 5 and 2: the heavy point is the center.
    pts = [(0.0, 0.0), (1.0, 0.0), (100.0, 0.0)]
    sol = kcenter.solve_arrays(*arrays(pts, [1, 5, 2]), 1, 2, 0.0)
    assert [c[0] for c in sol.centers] == [1]
    assert sol.guesses == 1
    assert sol.final_radius == pytest.approx(0.5)
    assert sol.uncovered == 2


def test_parameters_are_checked():
    with pytest.raises(ValueError):
        kcenter.check_parameters(0, 1, 0.0)
    with pytest.raises(ValueError):
        kcenter.check_parameters(1, -1, 0.0)
    with pytest.raises(ValueError):
        kcenter.check_parameters(1, 1, -0.5)


def test_two_round_solver_on_hand_traced_points(spark):
    # From stop 0 the farthest is 40, then -30, then the earlier 9, then 2 and at last 8 (ties: first).
    centers, core = coreset_solve(frame(spark, LINE).drop("weight"), 2, 2, 1)
    core_rows = sorted(core.collect(), key=lambda r: r["rank"])
    assert [r["seq"] for r in core_rows] == [0, 6, 7, 4, 2]
    assert [r["weight"] for r in core_rows] == [2, 1, 1, 3, 1]
    picked = [LINE[r["seq"]] for r in core_rows]
    r0, rf, guesses, ids = naive_solve(picked, [2, 1, 1, 3, 1], 2, 2, 2.0)
    rows = sorted(centers.collect(), key=lambda r: r["rank"])
    assert [r["seq"] for r in rows] == [core_rows[i]["seq"] for i in ids]
    assert [rows[0][c] for c in ("initial_radius", "final_radius", "guesses")] == [r0, rf, guesses]


def test_cached_points_stay_cached(spark):
    """Jobs go on with the points after the solver has scored them."""
    points = frame(spark, LINE).drop("weight").persist()
    coreset_kcenter(points, 2, 2, 1)
    assert points.storageLevel.useMemory
    points.unpersist()


def random_points(seed, n=300):
    rng = np.random.default_rng(seed)
    hot = rng.normal([0.0, 0.0], 0.05, size=(n // 2, 2))
    rest = rng.uniform(-1, 1, size=(n - n // 2 - 10, 2))
    far = rng.uniform(5, 9, size=(10, 2))
    pts = np.round(np.vstack([hot, rest, far]), 2)  # rounding makes repeated locations
    return [tuple(map(float, p)) for p in pts]


@pytest.mark.parametrize("seed,k,z,alpha", [(1, 4, 8, 0.0), (2, 5, 3, 2.0)])
def test_distributed_solver_matches_in_memory(spark, seed, k, z, alpha):
    pts = random_points(seed)
    weights = [1 + (i % 4) * (i % 3 == 0) for i in range(len(pts))]
    want = kcenter.solve_arrays(*arrays(pts, weights), k, z, alpha)
    df = frame(spark, pts, weights)
    for dense, in_task in [(0, 10 ** 7), (0, 0)]:
        got = kcenter.solve(df, k, z, alpha, dense_limit=dense, in_task_limit=in_task)
        assert got.centers == want.centers
        assert got.steps == want.steps
        assert (got.initial_radius, got.final_radius, got.guesses) == (
            want.initial_radius, want.final_radius, want.guesses)


def test_pruning_does_not_change_the_answer(spark):
    pts = random_points(7)
    df = frame(spark, pts)
    a = kcenter.solve(df, 4, 5, 0.0, prune=True, dense_limit=0)
    b = kcenter.solve(df, 4, 5, 0.0, prune=False, dense_limit=0)
    assert (a.centers, a.guesses, a.final_radius) == (b.centers, b.guesses, b.final_radius)


def test_greedy_cover_steps_report_gains(spark):
    locs = kcenter.locations(frame(spark, STOPS))
    centers, steps, left = kcenter.greedy_cover(locs, 3, 2.0, 0.0)
    open_stops, want = list(STOPS), []
    for _ in range(3):
        balls = [sum(math.dist(p, q) <= 2.0 for q in open_stops) for p in STOPS]
        best = balls.index(max(balls))
        open_stops = [q for q in open_stops if math.dist(STOPS[best], q) > 3 * 2.0]
        want.append((best, max(balls), len(open_stops)))
    assert steps == want and [c[0] for c in centers] == [w[0] for w in want] and left == len(open_stops)
