"""The location whose ball holds the most weight, without measuring all pairs.

Candidates are taken together by square cells.  The weight within the radius less
half a cell's diagonal of its middle is in the ball of each of its candidates, and
no ball holds more than the weight within the radius plus that half.  Cells whose
upper bound is below another's lower bound are left out, and the rest is divided
until few candidates remain; these are measured exactly.

The locations stay where they are: a task adds up its own part of every ball, from
rows of locations in order of ``x`` with running totals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Locations that a task holds at a time.
LOT = 1 << 17
#: Candidates measured exactly in one pass.
FEW = 4096
#: Parts of a cell's side in the next round, and rounds at most.
SPLIT, ROUNDS = 4, 4
#: Spans of locations looked up at a time.
_SPANS = 1 << 20

_PACKED = "cid binary, x binary, y binary, weight binary"
Centers = list[tuple[int, float, float]]


def pack(locs: DataFrame) -> DataFrame:
    """Locations ``(cid, x, y, weight)`` as rows that each hold many, for :func:`heaviest`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def row() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            return pa.RecordBatch.from_pydict({c: [table[c].to_numpy().tobytes()] for c in table.column_names})

        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= LOT:
                yield row()
                held, size = [], 0
        if size:
            yield row()

    return locs.select("cid", "x", "y", F.col("weight").cast("long").alias("weight")).mapInArrow(run, _PACKED)


def _lots(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        for row in zip(*(batch.column(c) for c in ("cid", "x", "y", "weight"))):
            yield [np.frombuffer(c.as_buffer(), dtype=t) for c, t in zip(row, (np.int64, np.float64, np.float64, np.int64))]


def _uncovered(x: np.ndarray, y: np.ndarray, centers: Centers, removal: float) -> np.ndarray:
    left = np.ones(len(x), dtype=bool)
    for _, cx, cy in centers:
        dx, dy = x - cx, y - cy
        left &= np.sqrt(dx * dx + dy * dy) > removal
    return left


class _Rows:
    """Weighted locations in rows of one height, each in order of ``x``."""

    def __init__(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray, height: float):
        self.height, self.x0, self.y0 = height, x.min(), y.min()
        self.width = max(x.max() - self.x0, height)
        key = np.floor((y - self.y0) / height) * 2 * self.width + (x - self.x0)
        order = np.argsort(key)
        self.x, self.y, self.weight, self.key = x[order], y[order], weight[order], key[order]
        self.total = np.concatenate([[0], np.cumsum(self.weight)])
        self.slack = 8 * np.spacing(max(self.key[-1], abs(self.x0), abs(self.y0), np.abs(self.x).max(), np.abs(self.y).max()) + 2 * self.width)

    def spans(self, cx: np.ndarray, cy: np.ndarray, radius: float, inside: bool) -> tuple[np.ndarray, np.ndarray]:
        """First and last place, by row, of what surely lies in a circle, or of all that may."""
        rows = np.arange(-int(radius / self.height) - 2, int(radius / self.height) + 3)
        row = np.floor((cy - self.y0) / self.height)[:, None] + rows
        below = row * self.height + self.y0 - cy[:, None]
        above = below + self.height
        far = np.maximum(np.abs(below), np.abs(above)) + self.slack
        near = np.maximum(np.maximum(below, -above) - self.slack, 0)
        square = radius * radius - (far * far if inside else near * near)
        half = np.sqrt(np.maximum(square, 0)) + (-self.slack if inside else self.slack)
        edge = self.width / 4
        at = (cx - self.x0)[:, None]
        first = np.searchsorted(self.key, row * 2 * self.width + np.clip(at - half, -edge, self.width + edge), "left")
        last = np.searchsorted(self.key, row * 2 * self.width + np.clip(at + half, -edge, self.width + edge), "right")
        return first, np.where((square >= 0) & (half >= 0), np.maximum(first, last), first)

    def bounds(self, cx: np.ndarray, cy: np.ndarray, radius: float, apart: float) -> tuple[np.ndarray, np.ndarray]:
        """Weight within ``radius`` less and plus ``apart``: at most the first and at least the second."""
        sums = []
        for reach, inside in ((radius - apart, True), (radius + apart, False)):
            first, last = self.spans(cx, cy, max(reach, 0), inside)
            sums.append((self.total[last] - self.total[first]).sum(axis=1) * (reach >= 0))
        return sums[0], sums[1]

    def exact(self, cx: np.ndarray, cy: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """The weight within ``radius``, twice, as :meth:`bounds` gives two."""
        first, last = self.spans(cx, cy, radius, False)
        sure, until = self.spans(cx, cy, radius, True)
        sure, until = (np.where(until > sure, a, first) for a in (sure, until))
        weight = (self.total[until] - self.total[sure]).sum(axis=1)
        of = np.repeat(np.arange(len(cx)), first.shape[1])
        for a, b in ((first, sure), (until, last)):  # at the edge each location is measured
            n = (b - a).ravel()
            place = np.repeat(a.ravel() - np.cumsum(n) + n, n) + np.arange(n.sum())
            ball = np.repeat(of, n)
            dx, dy = self.x[place] - cx[ball], self.y[place] - cy[ball]
            held = np.sqrt(dx * dx + dy * dy) <= radius
            np.add.at(weight, ball[held], self.weight[place[held]])
        return weight, weight


def _weigh(packed: DataFrame, cx: np.ndarray, cy: np.ndarray, radius: float, apart: float | None,
           centers: Centers, removal: float) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the uncovered weight in balls around cells, or the weight itself without ``apart``."""
    height = max(apart or 0, radius / 128)
    step = max(1, _SPANS // (2 * int((radius + (apart or 0)) / height) + 5)) if apart is not None else 64

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = np.zeros(len(cx), dtype=np.int64), np.zeros(len(cx), dtype=np.int64)
        for _, x, y, weight in _lots(batches):
            left = _uncovered(x, y, centers, removal)
            if left.any():
                rows = _Rows(x[left], y[left], weight[left], height)
                for i in range(0, len(cx), step):
                    some = cx[i:i + step], cy[i:i + step]
                    a, b = rows.exact(*some, radius) if apart is None else rows.bounds(*some, radius, apart)
                    low[i:i + step] += a
                    high[i:i + step] += b
        yield pa.RecordBatch.from_pydict({"i": np.arange(len(cx)), "low": low, "high": high})

    low, high = np.zeros(len(cx), dtype=np.int64), np.zeros(len(cx), dtype=np.int64)
    for i, a, b in packed.mapInArrow(run, "i long, low long, high long").groupBy("i").agg(F.sum("low"), F.sum("high")).collect():
        low[i], high[i] = a, b
    return low, high


def _places(x: np.ndarray, y: np.ndarray, side: float, cells: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """The cell of every location, and which of them are among ``cells`` (all without)."""
    at = np.floor(x / side) + 1j * np.floor(y / side)
    return at, np.ones(len(x), dtype=bool) if cells is None else np.isin(at, cells)


def _occupied(packed: DataFrame, side: float, parents: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Cells of ``side`` within ``parents`` that hold locations, and how many."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, x, y, _ in _lots(batches):
            _, some = _places(x, y, side * SPLIT, parents)
            cells, n = np.unique(_places(x[some], y[some], side, None)[0], return_counts=True)
            yield pa.RecordBatch.from_pydict({"gx": cells.real.copy(), "gy": cells.imag.copy(), "n": n.astype(np.int64)})

    rows = packed.mapInArrow(run, "gx double, gy double, n long").groupBy("gx", "gy").agg(F.sum("n")).collect()
    return np.array([complex(r[0], r[1]) for r in rows]), np.array([r[2] for r in rows], dtype=np.int64)


def _within(packed: DataFrame, side: float, cells: np.ndarray) -> list[tuple[int, float, float]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cid, x, y, _ in _lots(batches):
            _, some = _places(x, y, side, cells)
            yield pa.RecordBatch.from_pydict({"cid": cid[some], "x": x[some], "y": y[some]})

    return [tuple(r) for r in packed.mapInArrow(run, "cid long, x double, y double").collect()]


def _heaviest_alone(packed: DataFrame, centers: Centers, removal: float) -> tuple[int, float, float, int]:
    """:func:`heaviest` for balls that hold one location each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cid, x, y, weight in _lots(batches):
            weight = np.where(_uncovered(x, y, centers, removal), weight, 0)
            i = np.lexsort([cid, -weight])[:1]
            yield pa.RecordBatch.from_pydict({"cid": cid[i], "x": x[i], "y": y[i], "weight": weight[i]})

    return tuple(packed.mapInArrow(run, "cid long, x double, y double, weight long").orderBy(F.desc("weight"), "cid").first())


def heaviest(packed: DataFrame, radius: float, centers: Centers, removal: float, few: int = FEW) -> tuple[int, float, float, int]:
    """``(cid, x, y, weight)`` of the location with most weight within ``radius``, the lowest ``cid`` on ties.

    Weight within ``removal`` of one of ``centers`` does not count.  At most about
    ``few`` candidates are measured exactly at a time.
    """
    if radius == 0:
        return _heaviest_alone(packed, centers, removal)
    side, cells = radius / 4, None
    for _ in range(ROUNDS):
        cells, n = _occupied(packed, side, cells)
        low, high = _weigh(packed, (cells.real + 0.5) * side, (cells.imag + 0.5) * side, radius, side * 0.7072, centers, removal)
        left = high >= low.max()
        cells, n, high = cells[left], n[left], high[left]
        if n.sum() <= few:
            break
        side /= SPLIT
    else:
        side *= SPLIT
    best = None
    order = np.argsort(-high, kind="stable")
    while len(order) and (best is None or high[order[0]] >= best[3]):
        some = max(1, int(np.searchsorted(np.cumsum(n[order]), few, "right")))
        found = _within(packed, side, cells[order[:some]])
        weight, _ = _weigh(packed, *(np.array([f[i] for f in found]) for i in (1, 2)), radius, None, centers, removal)
        top = min(zip((-weight).tolist(), found))
        if best is None or (top[0], top[1][0]) < (-best[3], best[0]):
            best = *top[1], -top[0]
        order = order[some:]
    return best


def most_weight(packed: DataFrame, radius: float, centers: Centers, removal: float) -> int:
    """At least the uncovered weight within ``radius`` of any location, from one pass over cells."""
    side = radius / 8
    cells, _ = _occupied(packed, side, None)
    return int(_weigh(packed, (cells.real + 0.5) * side, (cells.imag + 0.5) * side, radius, side * 0.7072, centers, removal)[1].max())
