"""Weighted k-center with outliers: radius doubling around a greedy cover.

For a radius guess ``r`` the greedy cover starts with nothing covered and,
while it has fewer than ``k`` centers and some weight is uncovered, takes
the point (covered or not) whose ball of radius ``(1 + 2*alpha) * r`` holds
the most uncovered weight -- the earliest point on ties -- and covers every
point within ``(3 + 4*alpha) * r`` of it; both radii are inclusive.  The
first guess leaving at most ``z`` weight uncovered wins; otherwise ``r``
doubles.  The first guess is half the smallest distance among the first
``k + z + 1`` points; when that is 0 it is tried once and the next guess is
half the smallest positive distance among the first ``k + z + 1`` distinct
locations.  (Charikar, Khuller, Mount and Narasimhan, SODA 2001; the
coreset form is from Ceccarello, Pietracaprina and Pucci, PVLDB 2019.)

Points are ``(seq, x, y, weight)``, where ``seq`` is a unique order key
that defines "first" and "earliest".

:func:`solve` keeps the points on the cluster.  Points at the same location
always share ball weight and coverage, so the work runs over distinct
locations, each carrying its total weight and its earliest ``seq``.  Each
greedy step finds the heaviest ball with :mod:`popcover.operators.heaviest`,
which bounds many candidates at once and measures only those that can win.
A guess is skipped without its greedy steps when even the ``k`` heaviest
balls of the removal radius cannot bring the uncovered weight down to
``z``; that bound is exact, so the guess count and answer do not change.

:func:`solve_arrays` is the same algorithm on NumPy arrays, for point sets
whose size is bounded by parameters (a coreset of ``L * (k + z + 1)`` rows).
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popcover.functions import geometry as geo
from popcover.operators import balls, heaviest
from popcover.session import cut_lineage

# Largest set of distinct locations solved inside one task, over a
# bit-packed within-radius matrix built in blocks (32,000 locations is 128 MB).
LOCAL_SOLVER_LIMIT = 32_000
# Fewest candidates for a center that are worth a pass of their own.
FEWEST = 64


@dataclass
class Solution:
    centers: list[tuple[int, float, float]]  # (seq, x, y) in selection order
    initial_radius: float
    final_radius: float
    guesses: int
    steps: list[tuple[int, int, int]] = field(default_factory=list)  # (seq, gained, uncovered_after)
    uncovered: int = 0


def check_parameters(k: int, z: int, alpha: float) -> None:
    if k < 1:
        raise ValueError("k must be at least 1")
    if z < 0:
        raise ValueError("z must be at least 0")
    if alpha < 0:
        raise ValueError("alpha must be at least 0")


def _half_min_distance(xy: np.ndarray) -> float:
    if len(xy) < 2:
        return 0.0
    dx = xy[:, 0][:, None] - xy[:, 0][None, :]
    dy = xy[:, 1][:, None] - xy[:, 1][None, :]
    d = np.sqrt(dx * dx + dy * dy)
    iu = np.triu_indices(len(xy), 1)
    return float(d[iu].min()) / 2.0


def initial_radii(points: DataFrame, k: int, z: int) -> tuple[float, float]:
    """``(radius, positive_radius)`` from the first ``k + z + 1`` points.

    Only ``k + z + 1`` rows reach the driver (bounded top-k scans).
    """
    m = k + z + 1
    first = points.orderBy("seq").limit(m).select("x", "y").collect()
    r0 = _half_min_distance(np.array([(r["x"], r["y"]) for r in first], dtype=np.float64).reshape(-1, 2))
    locs = (
        points.groupBy("x", "y").agg(F.min("seq").alias("seq"))
        .orderBy("seq").limit(m).select("x", "y").collect()
    )
    rpos = _half_min_distance(np.array([(r["x"], r["y"]) for r in locs], dtype=np.float64).reshape(-1, 2))
    return r0, rpos


def radius_sequence(r0: float, rpos: float):
    """Guesses in order: r0, then (if r0 is 0) rpos, then doublings."""
    r = r0
    yield r
    if r == 0.0:
        if rpos == 0.0:
            return
        r = rpos
        yield r
    while True:
        r = r * 2.0
        yield r


def locations(points: DataFrame) -> DataFrame:
    """Distinct locations ``(cid, x, y, weight)``; ``cid`` is the earliest ``seq``."""
    return points.groupBy("x", "y").agg(
        F.min("seq").alias("cid"), F.sum("weight").cast("bigint").alias("weight")
    )


def _uncovered(centers: list[tuple[int, float, float]], radius: float, x="x", y="y"):
    if not centers:
        return F.lit(True)
    return ~geo.within_any(F.col(x), F.col(y), [(i, cx, cy) for i, (_, cx, cy) in enumerate(centers)], radius)


def _uncovered_weight(locs: DataFrame, centers, removal: float) -> int:
    return int(
        locs.filter(_uncovered(centers, removal)).agg(F.coalesce(F.sum("weight"), F.lit(0))).collect()[0][0]
    )


def greedy_cover(locs: DataFrame, k: int, r: float, alpha: float, total: int | None = None,
                 in_task_limit: int = heaviest.FEW, n_locs: int | None = None,
                 dense_limit: int = LOCAL_SOLVER_LIMIT, packed: DataFrame | None = None, z: int | None = None):
    """One greedy cover at radius ``r`` over distinct locations.

    Returns ``(centers, steps, uncovered)`` where ``centers`` is
    ``[(cid, x, y)]`` in selection order and ``steps`` is
    ``[(cid, gained, uncovered_after)]``.  With ``n_locs`` (the number of
    rows of ``locs``) at most ``dense_limit``, the cover runs in one task
    over the locations.  Otherwise each step searches the heaviest ball over
    ``packed`` (the locations as :func:`heaviest.pack` holds them) and measures
    about ``in_task_limit`` candidates exactly at a time.  With ``z`` it stops as
    soon as no further centers can bring the uncovered weight down to ``z``.
    """
    sel = (1.0 + 2.0 * alpha) * r
    rem = (3.0 + 4.0 * alpha) * r
    if n_locs is not None and n_locs <= dense_limit:
        return _greedy_locations_in_task(locs, k, sel, rem)
    held = heaviest.pack(locs).persist() if packed is None else packed
    try:
        centers, steps = [], []
        left = _uncovered_weight(locs, [], rem) if total is None else total
        while len(centers) < k and left > 0:
            cid, x, y, gained = heaviest.heaviest(held, sel, centers, rem, max(in_task_limit, FEWEST))
            centers.append((cid, x, y))
            left = _uncovered_weight(locs, centers, rem)
            steps.append((cid, gained, left))
            more = k - len(centers)
            if z is not None and rem > 0 and more and left > z and left - more * heaviest.most_weight(held, rem, centers, rem) > z:
                break
    finally:
        if packed is None:
            held.unpersist()
    return centers, steps, left


def _hopeless(locs: DataFrame, k: int, z: int, r: float, alpha: float, total: int) -> bool:
    """True when no greedy cover at ``r`` can leave weight ``<= z`` uncovered.

    Each step removes at most the weight within the removal radius of its
    center, and the centers are distinct locations.  That weight is at most
    the weight of the 3 x 3 cells around the center's cell (cells as wide
    as the removal radius), so the ``k`` largest such neighbourhood sums,
    one per location, bound the total removed.  The test is exact -- it
    never rejects a guess that could succeed -- and costs one aggregate
    over cells instead of the greedy steps.
    """
    rem = (3.0 + 4.0 * alpha) * r
    if rem == 0.0:
        top = locs.orderBy(F.desc("weight")).limit(k).agg(F.sum("weight")).collect()[0][0]
        return total - int(top or 0) > z
    side = balls.cell_side(rem)
    cells = balls.with_cell(locs, side).groupBy("gx", "gy").agg(
        F.sum("weight").alias("cw"), F.count(F.lit(1)).alias("n")
    )
    around = (
        balls.neighbour_cells(cells.select("gx", "gy", "cw"))
        .groupBy(F.col("nx").alias("gx"), F.col("ny").alias("gy")).agg(F.sum("cw").alias("ub"))
    )
    best = around.join(cells.select("gx", "gy", "n"), ["gx", "gy"]).orderBy(F.desc("ub")).limit(k).collect()
    bound, slots = 0, k
    for row in best:
        take = min(slots, int(row["n"]))
        bound += take * int(row["ub"])
        slots -= take
        if slots == 0:
            break
    return total - bound > z


def solve(points: DataFrame, k: int, z: int, alpha: float, prune: bool = True,
          in_task_limit: int = heaviest.FEW, dense_limit: int = LOCAL_SOLVER_LIMIT) -> Solution:
    """Weighted k-center with ``z`` outlier weight, points kept on the cluster.

    ``prune`` first tests each guess with the exact, cheap bound of
    :func:`_hopeless` and skips the greedy steps of guesses that cannot
    succeed (they still count as guesses).  When there are at most
    ``dense_limit`` distinct locations (checked with one aggregate), each
    remaining guess runs as one task over a bit-packed within-radius matrix
    of the locations, several guesses side by side; above the limit the
    locations stay spread and :mod:`popcover.operators.heaviest` finds each center.
    """
    check_parameters(k, z, alpha)
    locs = cut_lineage(locations(points))
    stats = locs.agg(F.coalesce(F.sum("weight"), F.lit(0)).alias("w"), F.count(F.lit(1)).alias("n")).collect()[0]
    total, n_locs = int(stats["w"]), int(stats["n"])
    r0, rpos = initial_radii(points, k, z)
    if n_locs <= dense_limit:
        skip = 0
        if prune:
            for r in radius_sequence(r0, rpos):
                if total <= z or not _hopeless(locs, k, z, r, alpha, total):
                    break
                skip += 1
        return _solve_locations_in_task(locs, k, z, alpha, r0, rpos, skip)
    guesses = 0
    packed = heaviest.pack(locs).persist()
    try:
        for r in radius_sequence(r0, rpos):
            guesses += 1
            if prune and total > z and _hopeless(locs, k, z, r, alpha, total):
                continue
            centers, steps, left = greedy_cover(locs, k, r, alpha, total, in_task_limit, packed=packed, z=z if prune else None)
            if left <= z:
                return Solution(centers, r0, r, guesses, steps, left)
    finally:
        packed.unpersist()
    raise ValueError("the radius cannot grow: every point shares one location")


_BLOCK = 256


def _inside_matrix(x: np.ndarray, y: np.ndarray, radius: float) -> np.ndarray:
    """Pairs within ``radius`` as an ``n x ceil(n/8)`` bit-packed matrix,
    built in row blocks."""
    n = len(x)
    out = np.empty((n, (n + 7) // 8), dtype=np.uint8)
    for s in range(0, n, _BLOCK):
        dx = x[s:s + _BLOCK, None] - x[None, :]
        dy = y[s:s + _BLOCK, None] - y[None, :]
        out[s:s + _BLOCK] = np.packbits(np.sqrt(dx * dx + dy * dy) <= radius, axis=1)
    return out


def _rows_times(inside: np.ndarray, rows: np.ndarray, w: np.ndarray) -> np.ndarray:
    """``w[rows] @ inside[rows, :]`` in blocks (exact for integer weights)."""
    n = len(w)
    acc = np.zeros(n, dtype=np.float64)
    for s in range(0, len(rows), _BLOCK):
        r = rows[s:s + _BLOCK]
        acc += w[r] @ np.unpackbits(inside[r], axis=1, count=n).astype(np.float64)
    return acc


def greedy_arrays(seq, x, y, w, k: int, sel: float, rem: float):
    """One greedy cover on arrays in ``seq`` order.

    Ball weights are computed once from the bit-packed selection matrix and
    then lowered as points are covered, so a cover costs about two passes
    over the matrix whatever ``k`` is.  Returns ``(centers, steps, left)``
    like :func:`greedy_cover`.
    """
    n = len(seq)
    wf = w.astype(np.float64)
    inside = _inside_matrix(x, y, sel)
    ball = _rows_times(inside, np.arange(n), wf)
    covered = np.zeros(n, dtype=bool)
    left = int(w.sum())
    centers, steps = [], []
    while len(centers) < k and left > 0:
        i = int(np.argmax(ball))
        gained = int(round(ball[i]))
        dx, dy = x - x[i], y - y[i]
        newly = np.nonzero((np.sqrt(dx * dx + dy * dy) <= rem) & ~covered)[0]
        covered[newly] = True
        ball -= _rows_times(inside, newly, wf)
        left -= int(w[newly].sum())
        centers.append((int(seq[i]), float(x[i]), float(y[i])))
        steps.append((int(seq[i]), gained, left))
    return centers, steps, left


def solve_arrays(seq: np.ndarray, x: np.ndarray, y: np.ndarray, w: np.ndarray,
                 k: int, z: int, alpha: float, radii: tuple[float, float] | None = None,
                 skip: int = 0) -> Solution:
    """The same solver on in-memory arrays (already in ``seq`` order).

    ``radii`` gives ``(r0, positive r0)`` when the arrays are collapsed
    locations rather than the original points; the first ``skip`` guesses
    are known to fail and are only counted.
    """
    check_parameters(k, z, alpha)
    n = len(seq)
    if n == 0:
        raise ValueError("no points")
    m = k + z + 1
    x = np.asarray(x, dtype=np.float64)
    y = np.asarray(y, dtype=np.float64)
    w = np.asarray(w, dtype=np.int64)
    if radii is None:
        r0 = _half_min_distance(np.stack([x[:m], y[:m]], axis=1))
        _, first_idx = np.unique(np.stack([x, y], axis=1), axis=0, return_index=True)
        distinct = np.sort(first_idx)[:m]
        rpos = _half_min_distance(np.stack([x[distinct], y[distinct]], axis=1))
    else:
        r0, rpos = radii
    guesses = 0
    for r in radius_sequence(r0, rpos):
        guesses += 1
        if guesses <= skip:
            continue
        centers, steps, left = greedy_arrays(seq, x, y, w, k, (1.0 + 2.0 * alpha) * r, (3.0 + 4.0 * alpha) * r)
        if left <= z:
            return Solution(centers, r0, r, guesses, steps, left)
    raise ValueError("the radius cannot grow: every point shares one location")


def _greedy_locations_in_task(locs: DataFrame, k: int, sel: float, rem: float):
    """One greedy cover in one task over the (few, checked) distinct locations."""
    schema = "step int, cid long, x double, y double, gained long, uncovered_after long"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("cid", kind="stable")
        centers, steps, _ = greedy_arrays(pdf["cid"].to_numpy(np.int64), pdf["x"].to_numpy(np.float64),
                                          pdf["y"].to_numpy(np.float64), pdf["weight"].to_numpy(np.int64),
                                          k, sel, rem)
        return pd.DataFrame([(i, c, cx, cy, g, u) for i, ((c, cx, cy), (_, g, u)) in
                             enumerate(zip(centers, steps), start=1)],
                            columns=["step", "cid", "x", "y", "gained", "uncovered_after"])

    rows = sorted(locs.select(F.lit(0).alias("_g"), "cid", "x", "y", "weight").groupBy("_g")
                  .applyInPandas(run, schema).collect(), key=lambda r: r["step"])
    centers = [(int(r["cid"]), float(r["x"]), float(r["y"])) for r in rows]
    steps = [(int(r["cid"]), int(r["gained"]), int(r["uncovered_after"])) for r in rows]
    left = steps[-1][2] if steps else int(locs.agg(F.coalesce(F.sum("weight"), F.lit(0))).collect()[0][0])
    return centers, steps, left


def _guess_runner(plan: dict[int, float], k: int, alpha: float):
    """Grouped function running the greedy cover of guess ``g`` at ``plan[g]``."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        g = int(pdf["g"].iloc[0])
        r = plan[g]
        pdf = pdf.sort_values("cid", kind="stable")
        centers, steps, _ = greedy_arrays(
            pdf["cid"].to_numpy(np.int64), pdf["x"].to_numpy(np.float64), pdf["y"].to_numpy(np.float64),
            pdf["weight"].to_numpy(np.int64), k, (1.0 + 2.0 * alpha) * r, (3.0 + 4.0 * alpha) * r)
        return pd.DataFrame([(g, i, c, cx, cy, gn, u) for i, ((c, cx, cy), (_, gn, u)) in
                             enumerate(zip(centers, steps), start=1)],
                            columns=["g", "step", "cid", "x", "y", "gained", "uncovered_after"])

    return run


# Radius guesses tried side by side, one task each, by the in-task solver.
PARALLEL_GUESSES = 8


def _solve_locations_in_task(locs: DataFrame, k: int, z: int, alpha: float,
                             r0: float, rpos: float, skip: int = 0) -> Solution:
    """Run the guesses over the (few, checked) distinct locations.

    Every guess starts afresh, so the next few guesses run side by side as
    one task each (the locations are repeated once per guess); the answer
    is the first guess, in order, that leaves at most ``z`` uncovered --
    the same answer and guess count as trying them one after another.  The
    first ``skip`` guesses are known to fail and are only counted.
    """
    spark = locs.sparkSession
    width = max(1, min(PARALLEL_GUESSES, spark.sparkContext.defaultParallelism))
    schema = "g int, step int, cid long, x double, y double, gained long, uncovered_after long"
    radii = radius_sequence(r0, rpos)
    index = 0
    while True:
        batch = []
        while len(batch) < width:
            r = next(radii, None)
            if r is None:
                break
            index += 1
            if index > skip:
                batch.append((index, r))
        if not batch:
            raise ValueError("the radius cannot grow: every point shares one location")
        run = _guess_runner(dict(batch), k, alpha)

        ids = F.array(*[F.lit(g) for g, _ in batch])
        rows = (
            locs.select(F.explode(ids).alias("g"), "cid", "x", "y", "weight")
            .repartition(len(batch), "g").groupBy("g").applyInPandas(run, schema).collect()
        )
        by_g: dict[int, list] = {}
        for r in rows:
            by_g.setdefault(int(r["g"]), []).append(r)
        for g, r in batch:
            steps = sorted(by_g.get(g, []), key=lambda row: row["step"])
            left = steps[-1]["uncovered_after"] if steps else 0
            if left <= z:
                centers = [(int(s["cid"]), float(s["x"]), float(s["y"])) for s in steps]
                gains = [(int(s["cid"]), int(s["gained"]), int(s["uncovered_after"])) for s in steps]
                return Solution(centers, r0, r, g, gains, int(left))


SOLUTION_SCHEMA = (
    "rank int, seq long, x double, y double, gained long, uncovered_after long, "
    "initial_radius double, final_radius double, guesses int"
)


def _solution_frame(sol: Solution) -> pd.DataFrame:
    rows = [
        (i, s, cx, cy, g, u, sol.initial_radius, sol.final_radius, sol.guesses)
        for i, ((s, cx, cy), (_, g, u)) in enumerate(zip(sol.centers, sol.steps), start=1)
    ]
    return pd.DataFrame(rows, columns=[c.split()[0] for c in SOLUTION_SCHEMA.split(", ")])


def solve_bounded(points: DataFrame, k: int, z: int, alpha: float,
                  limit: int = LOCAL_SOLVER_LIMIT) -> DataFrame:
    """Solve a point set whose size is bounded by parameters (a coreset).

    Up to ``limit`` rows the whole solve runs as one ``applyInPandas`` task;
    above it the distributed :func:`solve` runs instead.  Returns one row
    per center with the run figures (schema :data:`SOLUTION_SCHEMA`).
    """
    check_parameters(k, z, alpha)
    n = points.count()
    if n > limit:
        return solution_frame(points.sparkSession, solve(points, k, z, alpha))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("seq", kind="stable")
        sol = solve_arrays(pdf["seq"].to_numpy(), pdf["x"].to_numpy(np.float64),
                           pdf["y"].to_numpy(np.float64), pdf["weight"].to_numpy(), k, z, alpha)
        return _solution_frame(sol)

    return (
        points.select(F.lit(0).alias("_g"), "seq", "x", "y", F.col("weight").cast("long").alias("weight"))
        .groupBy("_g").applyInPandas(run, SOLUTION_SCHEMA)
    )


def solution_frame(spark, sol: Solution) -> DataFrame:
    return spark.createDataFrame(_solution_frame(sol), SOLUTION_SCHEMA)
