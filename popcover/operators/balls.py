"""Exact radius joins on 2-D points without a nested loop.

A bare distance predicate plans as a nested-loop join.  Instead both sides
are bucketed into square cells slightly wider than the radius, so every
partner of a point lies in its own or one of the eight neighbouring cells,
and the join becomes an equi-join on the cell key.

For ball weights (the total weight within a radius of each candidate) the
neighbour side is first collapsed to one row per cell holding the cell's
weight and the bounding box of its points.  A cell whose bounding box lies
entirely inside the ball adds its whole weight; one entirely outside adds
nothing; only cells the ball's boundary crosses are joined point by point.
So dense clusters and large radii cost one row per (candidate, cell), not
one per pair of points.  The box tests are exact in floating point: the
distance to any point of the box is bounded by the distance to its nearest
and farthest corner computed with the same monotone operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from popcover.functions import geometry as geo

# Cells are this much wider than the radius so that rounding in x / side
# can never put two points within the radius two cells apart.
CELL_SLACK = 1e-6

_NEIGHBOURS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]

# A cell of one level holds REFINE x REFINE cells of the next.
REFINE = 8
# Levels of cells that single ball weights are summed over.
LEVELS = 3


def cell_side(radius: float) -> float:
    return float(radius) * (1.0 + CELL_SLACK)


def cell_of(v: Column, side: float) -> Column:
    return F.floor(v / F.lit(side)).cast("bigint")


def with_cell(df: DataFrame, side: float, x: str = "x", y: str = "y") -> DataFrame:
    return df.withColumn("gx", cell_of(F.col(x), side)).withColumn("gy", cell_of(F.col(y), side))


def neighbour_cells(df: DataFrame) -> DataFrame:
    """Each row once per cell of its 3 x 3 neighbourhood, as ``nx, ny``."""
    offs = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in _NEIGHBOURS])
    return (
        df.withColumn("_o", F.explode(offs))
        .withColumn("nx", F.col("gx") + F.col("_o.a"))
        .withColumn("ny", F.col("gy") + F.col("_o.b"))
        .drop("_o")
    )


def cell_summary(weighted: DataFrame) -> DataFrame:
    """Per cell: total weight and bounding box of the points (``gx, gy`` set)."""
    return weighted.groupBy("gx", "gy").agg(
        F.sum("weight").alias("cell_weight"),
        F.min("x").alias("x0"), F.max("x").alias("x1"),
        F.min("y").alias("y0"), F.max("y").alias("y1"),
    )


def _box_distances(cx: Column, cy: Column) -> tuple[Column, Column]:
    """(nearest, farthest) distance from (cx, cy) to the box x0..x1, y0..y1."""
    x0, x1, y0, y1 = F.col("x0"), F.col("x1"), F.col("y0"), F.col("y1")
    zero = F.lit(0.0)
    gapx = F.greatest(x0 - cx, zero, cx - x1)
    gapy = F.greatest(y0 - cy, zero, cy - y1)
    farx = F.greatest(F.abs(cx - x0), F.abs(cx - x1))
    fary = F.greatest(F.abs(cy - y0), F.abs(cy - y1))
    return F.sqrt(gapx * gapx + gapy * gapy), F.sqrt(farx * farx + fary * fary)


def classify_cells(candidates: DataFrame, cells: DataFrame, radius: float) -> DataFrame:
    """``(cid, cx, cy, gx, gy, cell_weight, full)`` for every neighbour cell the
    ball around a candidate touches; ``full`` when the cell lies inside it."""
    r = F.lit(float(radius))
    cand = neighbour_cells(candidates.select("cid", F.col("x").alias("cx"), F.col("y").alias("cy"), "gx", "gy")) \
        .drop("gx", "gy")
    joined = cand.join(cells, (cand["nx"] == cells["gx"]) & (cand["ny"] == cells["gy"]))
    near, far = _box_distances(F.col("cx"), F.col("cy"))
    return (
        joined.withColumn("_near", near).withColumn("_far", far)
        .filter(F.col("_near") <= r)
        .select("cid", "cx", "cy", "gx", "gy", "cell_weight", (F.col("_far") <= r).alias("full"))
    )


def _ball_parts(candidates: DataFrame, weighted: DataFrame, radius: float) -> tuple[list[DataFrame], DataFrame]:
    """Whole cells ``(cid, w)`` of every ball, level by level, and the pairs
    ``(cid, cx, cy, x, y, weight)`` left to measure.

    A cell that a ball's boundary crosses is replaced by the cells of the next
    level inside it, so only points in a thin ring around the boundary are
    paired with the candidate, however crowded the cell is.
    """
    side = cell_side(radius)
    finest = side / REFINE ** (LEVELS - 1)
    pts = weighted.select("x", "y", "weight", cell_of(F.col("x"), finest).alias("fx"), cell_of(F.col("y"), finest).alias("fy"))

    def cell(name: str, level: int) -> Column:
        return F.floor(F.col(name) / F.lit(float(REFINE ** (LEVELS - 1 - level)))).cast("bigint")

    crossed = neighbour_cells(with_cell(candidates.select("cid", F.col("x").alias("cx"), F.col("y").alias("cy")), side, "cx", "cy"))
    crossed = crossed.select("cid", "cx", "cy", F.col("nx").alias("px"), F.col("ny").alias("py"))
    near, far = _box_distances(F.col("cx"), F.col("cy"))
    parts = []
    for level in range(LEVELS):
        cells = cell_summary(pts.select("x", "y", "weight", cell("fx", level).alias("gx"), cell("fy", level).alias("gy")))
        parent = 1 if level == 0 else REFINE
        cells = (cells.withColumn("px", F.floor(F.col("gx") / F.lit(float(parent))).cast("bigint"))
                 .withColumn("py", F.floor(F.col("gy") / F.lit(float(parent))).cast("bigint")))
        touched = crossed.join(cells, ["px", "py"]).filter(near <= F.lit(float(radius)))
        whole = far <= F.lit(float(radius))
        parts.append(touched.filter(whole).select("cid", F.col("cell_weight").alias("w")))
        crossed = touched.filter(~whole).select("cid", "cx", "cy", F.col("gx").alias("px"), F.col("gy").alias("py"))
    return parts, crossed.join(pts.withColumnsRenamed({"fx": "px", "fy": "py"}), ["px", "py"]).drop("px", "py")


def ball_weights(candidates: DataFrame, weighted: DataFrame, radius: float) -> DataFrame:
    """``(cid, ball_weight)``: total weight of ``weighted`` within ``radius``
    (inclusive) of each candidate.

    ``candidates`` has ``cid, x, y``; ``weighted`` has ``x, y, weight``.
    Collapse ``weighted`` to one row per location first when locations
    repeat (see :func:`popcover.sources.pickups.collapse_locations`).
    """
    if radius < 0:
        raise ValueError("the radius must be at least 0")
    ids = candidates.select("cid")
    if radius == 0:
        same = candidates.select("cid", "x", "y").join(
            weighted.groupBy("x", "y").agg(F.sum("weight").alias("w")), ["x", "y"]
        )
        sums = same.groupBy("cid").agg(F.sum("w").alias("ball_weight"))
    else:
        parts, pairs = _ball_parts(candidates, weighted, radius)
        d = geo.distance_2d(F.col("x"), F.col("y"), F.col("cx"), F.col("cy"))
        total = pairs.filter(d <= F.lit(float(radius))).select("cid", F.col("weight").alias("w"))
        for part in parts:
            total = total.unionByName(part)
        sums = total.groupBy("cid").agg(F.sum("w").alias("ball_weight"))
    return ids.join(sums, "cid", "left").select(
        "cid", F.coalesce(F.col("ball_weight"), F.lit(0)).cast("bigint").alias("ball_weight")
    )


def radius_pairs(left: DataFrame, right: DataFrame, radius: float) -> DataFrame:
    """``(lid, rid, distance)`` for every pair within ``radius`` (inclusive).

    ``left`` has ``lid, x, y`` and ``right`` has ``rid, x, y``.  The output
    is the pairs themselves, so its size is what the caller asked for.
    """
    if radius < 0:
        raise ValueError("the radius must be at least 0")
    if radius == 0:
        l = left.select("lid", "x", "y")
        r = right.select("rid", "x", "y")
        return l.join(r, ["x", "y"]).select("lid", "rid", F.lit(0.0).alias("distance"))
    side = cell_side(radius)
    l = neighbour_cells(with_cell(left.select("lid", F.col("x").alias("lx"), F.col("y").alias("ly")), side,
                                  "lx", "ly")).drop("gx", "gy")
    r = with_cell(right.select("rid", "x", "y"), side)
    j = l.join(r, (l["nx"] == r["gx"]) & (l["ny"] == r["gy"]))
    d = geo.distance_2d(F.col("lx"), F.col("ly"), F.col("x"), F.col("y"))
    return j.withColumn("distance", d).filter(F.col("distance") <= F.lit(float(radius))) \
        .select("lid", "rid", "distance")


def with_two_level_cells(df: DataFrame, side: float, refine: int = REFINE,
                         x: str = "x", y: str = "y") -> DataFrame:
    """Add fine cells ``fx, fy`` of side ``side / refine`` and the coarse
    cells ``gx, gy`` that contain them.

    Coarse indices are derived from the fine ones by exact integer
    division, so every fine cell lies in exactly one coarse cell.
    """
    fine = side / refine
    out = df.withColumn("fx", cell_of(F.col(x), fine)).withColumn("fy", cell_of(F.col(y), fine))
    s = F.lit(refine).cast("bigint")
    return (
        out.withColumn("gx", ((F.col("fx") - F.pmod(F.col("fx"), s)) / s).cast("bigint"))
        .withColumn("gy", ((F.col("fy") - F.pmod(F.col("fy"), s)) / s).cast("bigint"))
    )


def fine_summary(weighted: DataFrame) -> DataFrame:
    return weighted.groupBy("gx", "gy", "fx", "fy").agg(
        F.sum("weight").alias("cell_weight"),
        F.min("x").alias("x0"), F.max("x").alias("x1"),
        F.min("y").alias("y0"), F.max("y").alias("y1"),
    )


def two_level_structure(cells: DataFrame, radius: float):
    """Ball structure of every location in ``cells`` at ``radius``.

    ``cells`` holds ``cid, x, y, weight`` with two-level cells.  Returns
    ``(coarse_full, fine_full, partners)``: candidate/coarse-cell pairs
    wholly inside the ball, candidate/fine-cell pairs wholly inside it (in
    coarse cells the boundary crosses), and exact candidate/partner pairs
    in fine cells the boundary crosses.
    """
    r = F.lit(float(radius))
    touched = classify_cells(cells, cell_summary(cells), radius)
    coarse_full = touched.filter(F.col("full")).select("cid", "gx", "gy")
    crossed = touched.filter(~F.col("full")).select("cid", "cx", "cy", "gx", "gy")
    fine = fine_summary(cells)
    near, far = _box_distances(F.col("cx"), F.col("cy"))
    t2 = (
        crossed.join(fine, ["gx", "gy"])
        .withColumn("_near", near).withColumn("_far", far)
        .filter(F.col("_near") <= r)
    )
    fine_full = t2.filter(F.col("_far") <= r).select("cid", "fx", "fy")
    part = t2.filter(F.col("_far") > r).select("cid", "cx", "cy", "fx", "fy")
    pts = cells.select("fx", "fy", F.col("cid").alias("pid"), "x", "y", "weight")
    d = geo.distance_2d(F.col("x"), F.col("y"), F.col("cx"), F.col("cy"))
    partners = part.join(pts, ["fx", "fy"]).filter(d <= r).select("cid", "pid", "x", "y", "weight")
    return coarse_full, fine_full, partners
