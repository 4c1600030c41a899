"""Column expressions for points stored as ``array<double>``, most of them 2-D.

Distances are Euclidean and computed as ``sqrt(dx*dx + dy*dy)`` with the
squares summed left to right, so the same value comes out of every path
(Spark expressions, NumPy inside tasks and SQL checks).  Center sets that
are small by construction (a handful of depots, the ``k`` centers of a
solution) are compiled into the expression itself: the distance to each
center is unrolled into plain arithmetic and the nearest one is found with
``array_min`` over ``struct(distance, rank)``, which breaks ties on the
lower rank without any shuffle of the points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to this many centers, each is an expression of its own, which compiles to
# fast code; longer sets are held in literal arrays that one expression walks.
MAX_INLINE_CENTERS = 256


def coord(point: Column, i: int) -> Column:
    return point.getItem(i)


def distance_2d(x1: Column, y1: Column, x2, y2) -> Column:
    """Euclidean distance between (x1, y1) and (x2, y2)."""
    dx = x1 - x2
    dy = y1 - y2
    return F.sqrt(dx * dx + dy * dy)


def is_finite(v: Column) -> Column:
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))


def is_usable_point(point: Column, dimension: int = 2) -> Column:
    """True for a non-null point of exactly ``dimension`` finite values."""
    return (
        point.isNotNull()
        & (F.size(point) == dimension)
        & F.forall(point, is_finite)
    )


def point_problem(point: Column) -> Column:
    """Why a point is unusable: 'null', 'dimension', 'non_finite'; null if usable."""
    return (
        F.when(point.isNull(), F.lit("null"))
        .when(F.size(point) != 2, F.lit("dimension"))
        .when(~F.forall(point, is_finite), F.lit("non_finite"))
    )


def _check_centers(centers: Sequence[tuple]) -> None:
    if len(centers) == 0:
        raise ValueError("the center set is empty")


def center_distances(x: Column, y: Column, centers: Sequence[tuple]) -> Column:
    """``array<struct<distance, rank>>``: distance to each ``(rank, cx, cy)``."""
    _check_centers(centers)
    if len(centers) > MAX_INLINE_CENTERS:
        ranks, xs, ys = (F.split(F.lit(",".join(map(repr, map(kind, column)))), ",").cast(f"array<{name}>")
                         for column, kind, name in zip(zip(*centers), (int, float, float), ("int", "double", "double")))
        return F.transform(ranks, lambda rank, i: F.struct(
            distance_2d(x, y, F.get(xs, i), F.get(ys, i)).alias("distance"), rank.alias("rank")))
    return F.array(*[
        F.struct(
            distance_2d(x, y, F.lit(float(cx)), F.lit(float(cy))).alias("distance"),
            F.lit(int(rank)).alias("rank"),
        )
        for rank, cx, cy in centers
    ])


def nearest_center(x: Column, y: Column, centers: Sequence[tuple]) -> Column:
    """``struct<distance, rank>`` of the nearest center, lowest rank on ties."""
    return F.array_min(center_distances(x, y, centers))


def min_center_distance(x: Column, y: Column, centers: Sequence[tuple]) -> Column:
    """Distance to the nearest center of ``centers``."""
    _check_centers(centers)
    if len(centers) == 1:
        (_, cx, cy), = centers
        return distance_2d(x, y, F.lit(float(cx)), F.lit(float(cy)))
    if len(centers) > MAX_INLINE_CENTERS:
        return nearest_center(x, y, centers)["distance"]
    return F.least(*[
        distance_2d(x, y, F.lit(float(cx)), F.lit(float(cy))) for _, cx, cy in centers
    ])


def within_any(x: Column, y: Column, centers: Sequence[tuple], radius: float) -> Column:
    """True when (x, y) lies within ``radius`` (inclusive) of some center."""
    if len(centers) == 0:
        return F.lit(False)
    return min_center_distance(x, y, centers) <= F.lit(float(radius))
