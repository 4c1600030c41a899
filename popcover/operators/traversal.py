"""Farthest-first traversal of points of any dimension, per group or as a whole.

Starting from the group's first point (lowest ``seq``), each step adds the
point farthest from its nearest chosen point, the lowest ``seq`` on ties,
until ``count`` points are chosen or the farthest distance is 0.  Every
point belongs to its nearest chosen point (the earlier choice on ties),
which gives the coreset weights.

The points stay spread over the cluster.  A traversal of a few candidate points
guesses all choices of a group at once.  One pass over the points then finds the
true farthest point after every part of the guess.  The guess holds up to the
first choice that differs, and what the pass has found joins the candidates, so
each pass settles one more choice at least, and most settle many.  Only
candidates reach the driver, a few for each point to choose.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Points that a task packs at a time, one row for each group among them.
LOT = 1 << 18
#: Points measured at a time, few enough for a processor's cache.
BLOCK = 1 << 14
#: Candidates kept for each place in a group's order.
KEPT = 8
#: From this dimension on, NumPy adds squares in an order of its own.
_WIDE = 8

_PACKED = "grp long, seq binary, point binary, weight binary"
_FOUND = "grp long, place int, seq long, point array<double>, d double"
CHOSEN_SCHEMA = "size int, grp long, rank int, seq long, point array<double>, distance double, weight long, radius double"

Tasks = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _squares(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    if points.shape[1] >= _WIDE:
        apart = points - to
        return (apart * apart).sum(axis=1)
    total = 0.0
    for column, at in zip(points.T, to):
        apart = column - at
        apart *= apart
        total = apart + total
    return total


def distances(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row of ``points`` to the point ``to``."""
    return np.sqrt(_squares(points, to))


def _nearest(points: np.ndarray, centers: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distance to, and number of, the nearest of the first 1, 2, ... centers."""
    d, owner = np.full(len(points), np.inf), np.zeros(len(points), dtype=np.int32)
    for i, center in enumerate(centers):
        to = distances(points, center)
        closer = to < d
        d, owner = np.where(closer, to, d), np.where(closer, i, owner)
        yield d, owner


def _matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _lists(matrix: np.ndarray) -> pa.Array:
    n, dim = matrix.shape
    return pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * dim, np.ascontiguousarray(matrix).reshape(-1))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that each hold many points of one group, as arrays."""

    def packed(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        grp, seq, weight = (table[c].to_numpy() for c in ("grp", "seq", "weight"))
        at = _matrix(table["point"])
        order = np.argsort(grp, kind="stable")
        starts = np.flatnonzero(np.diff(grp[order], prepend=grp[order[0]] - 1))
        for rows in np.split(order, starts[1:]):
            yield pa.RecordBatch.from_pydict({"grp": grp[rows[:1]], "seq": [seq[rows].tobytes()], "point": [at[rows].tobytes("F" if at.shape[1] < _WIDE else "C")],
                                              "weight": [weight[rows].tobytes()]})

    held, size = [], 0
    for batch in batches:
        if len(batch):
            held.append(batch)
            size += len(batch)
        if size >= LOT:
            yield from packed(held)
            held, size = [], 0
    if held:
        yield from packed(held)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """``(group, seq, points, weights)`` of packed rows, some points at a time."""
    for batch in batches:
        for g, *columns in zip(*(batch.column(c) for c in ("grp", "seq", "point", "weight"))):
            seq, at, weight = (np.frombuffer(c.as_buffer(), dtype=t) for c, t in zip(columns, (np.int64, np.float64, np.int64)))
            dim = len(at) // len(seq)
            at = at.reshape(dim, -1).T if dim < _WIDE else at.reshape(-1, dim)
            for i in range(0, len(seq), BLOCK):
                yield g.as_py(), seq[i:i + BLOCK], at[i:i + BLOCK], weight[i:i + BLOCK]


def _farthest(squares: np.ndarray, seq: np.ndarray) -> tuple[float, int]:
    """The largest distance and the row that has it, the lowest ``seq`` on ties."""
    top = squares.max()
    ties = np.flatnonzero(squares >= top * (1 - 1e-12))  # different squares may have equal roots
    ties = ties[np.sqrt(squares[ties]) == np.sqrt(top)]
    return float(np.sqrt(top)), int(ties[seq[ties].argmin()])


def _choose(seq: np.ndarray, at: np.ndarray, count: int) -> list[tuple[int, float]]:
    """``(row, distance)`` of every choice among a few points."""
    chosen, left = [(int(seq.argmin()), 0.0)], np.full(len(seq), np.inf)
    while len(chosen) < count:
        left = np.minimum(left, _squares(at, at[chosen[-1][0]]))
        d, i = _farthest(left, seq)
        if d == 0:
            break
        chosen.append((i, d))
    return chosen


def _search(guess: dict[int, np.ndarray] | None, count: int) -> Tasks:
    """A task's farthest point of every group after the first 1, 2, ... guessed ones.

    Without a guess, the choices among the first points of the task and, at
    place 0, its point with the lowest ``seq``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[int, int], tuple[float, int, np.ndarray]] = {}

        def offer(g: int, place: int, d: float, seq: int, at: np.ndarray) -> None:
            known = best.get((g, place))
            if known is None or (-d, seq) < (-known[0], known[1]):
                best[g, place] = d, seq, at.copy()

        for g, seq, at, _ in _blocks(batches):
            if guess is None:
                chosen = _choose(seq, at, 1 if (g, 0) in best else count)
                for place, (i, d) in enumerate(chosen):
                    offer(g, place, d, int(seq[i]), at[i])
            elif g in guess:
                left = np.full(len(seq), np.inf)
                for place, center in enumerate(guess[g][:count - 1], start=1):
                    np.minimum(left, _squares(at, center), out=left)
                    known = best.get((g, place))
                    if known is None or left.max() >= known[0] * known[0] * (1 - 1e-12):
                        d, i = _farthest(left, seq)
                        offer(g, place, d, int(seq[i]), at[i])
        if best:
            d, seq, at = zip(*best.values())
            grp, place = zip(*best)
            yield pa.RecordBatch.from_pydict({"grp": np.array(grp, dtype=np.int64), "place": np.array(place, dtype=np.int32), "seq": np.array(seq, dtype=np.int64),
                                              "point": _lists(np.stack(at)), "d": np.array(d, dtype=np.float64)})

    return run


def _traverse(packed: DataFrame, count: int) -> dict[int, list[tuple[int, np.ndarray, float | None]]]:
    """``(seq, point, distance when chosen)`` of every choice, by group."""
    best = Window.partitionBy("grp", "place").orderBy(F.desc("d"), "seq")
    candidates: dict[int, dict[int, np.ndarray]] = {}

    def search(guess: dict[int, np.ndarray] | None) -> dict[tuple[int, int], tuple[int, np.ndarray, float]]:
        found = packed.mapInArrow(_search(guess, count), _FOUND).withColumn("nth", F.row_number().over(best))
        farthest = {}
        for r in found.where(F.col("nth") <= KEPT).collect():
            point = candidates.setdefault(r["grp"], {})[r["seq"]] = np.array(r["point"])
            if r["nth"] == 1:
                farthest[r["grp"], r["place"]] = r["seq"], point, r["d"]
        return farthest

    chosen = {g: [(seq, point, None)] for (g, place), (seq, point, _) in search(None).items() if place == 0}
    growing = set(chosen) if count > 1 else set()
    while growing:
        guess = {}
        for g in growing:
            seq, at = np.array(list(candidates[g])), np.stack(list(candidates[g].values()))
            guess[g] = at[[i for i, _ in _choose(seq, at, count)]]
        farthest = search(guess)
        for g, centers in guess.items():
            del chosen[g][1:]
            for place in range(1, count):  # what comes after a wrong guess is not known yet
                seq, point, d = farthest[g, place]
                if d > 0:
                    chosen[g].append((seq, point, d))
                if d == 0 or len(chosen[g]) == count:
                    growing.remove(g)
                    break
                if place == len(centers) or (point != centers[place]).any():
                    break
    return chosen


def _members(chosen: dict[int, np.ndarray], sizes: list[int]) -> Tasks:
    """Adds up, per task, what belongs to each of the first ``size`` chosen points."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for g, _, at, weight in _blocks(batches):
            for size, (d, owner) in enumerate(_nearest(at, chosen[g]), start=1):
                for wanted in sizes if size == len(chosen[g]) else [size]:
                    if wanted in sizes and wanted >= size:
                        total, reach = sums.setdefault((g, wanted), (np.zeros(size, dtype=np.int64), np.full(size, -1.0)))
                        np.add.at(total, owner, weight)
                        np.maximum.at(reach, owner, d)
        for (g, size), (total, reach) in sums.items():
            held = np.flatnonzero(reach >= 0)
            yield pa.RecordBatch.from_pydict({"grp": np.full(len(held), g), "size": np.full(len(held), size, dtype=np.int32),
                                              "i": held.astype(np.int32), "weight": total[held], "radius": reach[held]})

    return run


def spread_points(points: DataFrame, sizes: list[int], group: Column | None = None, weight: Column | None = None,
                  seq_col: str = "seq", point_col: str = "point") -> DataFrame:
    """Chosen points of every group for several traversal lengths at once.

    ``points`` has a unique order key and points as arrays, all of one
    length, without nulls or non-finite values.  A traversal of ``c`` points
    is the first ``c`` choices of any longer one, so one serves every size.

    Rows are ``(size, grp, rank, seq, point, distance, weight, radius)``:
    ``distance`` from the earlier choices when chosen (null for the first),
    the total weight of the points that belong to it among the first
    ``size``, and the largest distance of one of them.
    """
    sizes = sorted(set(int(s) for s in sizes))
    if not sizes or sizes[0] < 1:
        raise ValueError("sizes must be at least 1")
    one = F.lit(0) if group is None else group
    pts = points.select(one.cast("long").alias("grp"), F.col(seq_col).cast("long").alias("seq"), F.col(point_col).alias("point"),
                        (F.lit(1) if weight is None else weight).cast("long").alias("weight"))
    packed = pts.mapInArrow(_pack, _PACKED).persist()
    try:
        groups = _traverse(packed, sizes[-1])
        chosen = {g: np.stack([point for _, point, _ in group]) for g, group in groups.items()}
        sums = (packed.mapInArrow(_members(chosen, sizes), "grp long, size int, i int, weight long, radius double")
                .groupBy("grp", "size", "i").agg(F.sum("weight").alias("weight"), F.max("radius").alias("radius")).collect() if groups else [])
        held = {(r["grp"], r["size"], r["i"]): (r["weight"], r["radius"]) for r in sums}
    finally:
        packed.unpersist()
    rows = [(size, g, i + 1, seq, point.tolist(), distance, *held[g, size, i])
            for g, group in groups.items() for size in sizes for i, (seq, point, distance) in enumerate(group[:size])]
    return points.sparkSession.createDataFrame(rows, CHOSEN_SCHEMA)


def farthest_first_prefixes(points: DataFrame, sizes: list[int], group_col: str | None = None,
                            weight_col: str | None = None) -> DataFrame:
    """:func:`spread_points` for points in two columns: ``x`` and ``y`` for ``point``."""
    found = spread_points(points.withColumn("_point", F.array("x", "y")), sizes, F.col(group_col) if group_col else None,
                          F.col(weight_col) if weight_col else None, point_col="_point")
    return found.select("size", "grp", "rank", "seq", F.col("point")[0].alias("x"), F.col("point")[1].alias("y"), "distance", "weight")


def farthest_first(points: DataFrame, count: int, group_col: str | None = None,
                   weight_col: str | None = None) -> DataFrame:
    """Chosen points ``(grp, rank, seq, x, y, distance, weight)`` of one traversal length."""
    return farthest_first_prefixes(points, [count], group_col, weight_col).drop("size")
