"""Points against a small, fixed set of centers (depots, a solution's k centers).

A center set is read once on the driver -- it is small by construction and
its size is checked against :data:`popcover.functions.geometry.MAX_INLINE_CENTERS`
-- and compiled into the per-row expression.  Every operator here is then a
narrow map over the points (no shuffle of the points, no join), followed by
at most one aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from popcover.functions import geometry as geo

#: A center set is sent to every task, so its size is checked.
MAX_CENTERS = 100_000


def load_center_set(center_sets: DataFrame, set_id: int) -> list[tuple[int, float, float]]:
    """``[(rank, x, y), ...]`` of one center set, in rank order.

    Raises ``ValueError`` for an empty set, a set above ``MAX_CENTERS``, or
    a point that is not two finite values.
    """
    rows = (
        center_sets.filter(F.col("set_id") == set_id)
        .select("rank", "point", geo.is_usable_point(F.col("point")).alias("ok"))
        .dropDuplicates(["rank"])
        .limit(MAX_CENTERS + 1)
        .collect()
    )
    if not rows:
        raise ValueError(f"center set {set_id} is empty")
    if len(rows) > MAX_CENTERS:
        raise ValueError(f"center set {set_id} has more than {MAX_CENTERS} centers")
    bad = [r["rank"] for r in rows if not r["ok"]]
    if bad:
        raise ValueError(f"center set {set_id} has unusable points at ranks {bad}")
    return sorted((int(r["rank"]), float(r["point"][0]), float(r["point"][1])) for r in rows)


def _xy(points: DataFrame) -> DataFrame:
    if "x" in points.columns and "y" in points.columns:
        return points
    return points.withColumn("x", F.col("point").getItem(0)).withColumn("y", F.col("point").getItem(1))


def point_center_distances(points: DataFrame, centers, id_col: str = "point_id") -> DataFrame:
    """``(id, center_rank, distance)`` for every point and every center."""
    p = _xy(points)
    d = F.explode(geo.center_distances(F.col("x"), F.col("y"), centers)).alias("c")
    return p.select(id_col, d).select(
        id_col, F.col("c.rank").alias("center_rank"), F.col("c.distance").alias("distance")
    )


def nearest_centers(points: DataFrame, centers, keep: list[str] | None = None,
                    id_col: str = "point_id") -> DataFrame:
    """``(id, *keep, center_rank, distance)``: nearest center, lowest rank on ties."""
    p = _xy(points)
    near = geo.nearest_center(F.col("x"), F.col("y"), centers)
    return p.select(id_col, *(keep or []), near.alias("n")).select(
        id_col, *(keep or []), F.col("n.rank").alias("center_rank"), F.col("n.distance").alias("distance")
    )


def center_weights(points: DataFrame, centers, id_col: str = "point_id") -> DataFrame:
    """``(center_rank, weight)``: points per nearest center, 0 for a center none choose."""
    spark = points.sparkSession
    counts = nearest_centers(points, centers, id_col=id_col).groupBy("center_rank").agg(
        F.count(F.lit(1)).alias("weight")
    )
    ranks = spark.createDataFrame([(r,) for r, _, _ in centers], "center_rank int")
    return (
        ranks.join(counts, "center_rank", "left")
        .select("center_rank", F.coalesce(F.col("weight"), F.lit(0)).cast("bigint").alias("weight"))
    )


def radius_members(points: DataFrame, centers, radius: float, id_col: str = "point_id") -> DataFrame:
    """``(center_rank, id, distance)`` for each center and point within ``radius`` (inclusive)."""
    return (
        point_center_distances(points, centers, id_col)
        .filter(F.col("distance") <= F.lit(float(radius)))
        .select("center_rank", id_col, "distance")
    )


def uncovered(points: DataFrame, centers, radius: float) -> DataFrame:
    """Points farther than ``radius`` from every center."""
    p = _xy(points)
    return p.filter(~geo.within_any(F.col("x"), F.col("y"), centers, radius))


def distance_beyond(points: DataFrame, centers, z: int) -> float:
    """The (z+1)-th largest nearest-center distance of more than ``z`` points.

    Only the ``z + 1`` largest distances leave the tasks, in one pass over the points.
    """
    near = geo.min_center_distance(F.col("x"), F.col("y"), centers).alias("distance")
    return float(_xy(points).select(near).orderBy(F.desc("distance")).limit(z + 1).collect()[-1]["distance"])


def objective(points: DataFrame, centers, z: int) -> DataFrame:
    """One row ``(objective, n)``: the (z+1)-th largest nearest-center distance.

    Equal distances count separately.  Only the ``z + 1`` largest distances
    leave the tasks (a bounded top-k), so the cost is one pass over the points.
    """
    if z < 0:
        raise ValueError("z must be at least 0")
    p = _xy(points)
    dist = p.select(geo.min_center_distance(F.col("x"), F.col("y"), centers).alias("distance")).persist()
    try:
        n = dist.count()
        if z >= n:
            raise ValueError(f"z = {z} must be below the number of points ({n})")
        top = dist.orderBy(F.desc("distance")).limit(z + 1).collect()
    finally:
        dist.unpersist()
    value = float(top[-1]["distance"])
    return points.sparkSession.createDataFrame([(value, n)], "objective double, n bigint")


def outliers(points: DataFrame, centers, z: int, id_col: str = "point_id") -> DataFrame:
    """The ``z`` points farthest from their nearest center, ties by id.

    ``position`` is the 1-based place; only ``z`` rows reach the final
    single-partition numbering.
    """
    if z < 0:
        raise ValueError("z must be at least 0")
    near = nearest_centers(points, centers, id_col=id_col)
    top = near.orderBy(F.desc("distance"), F.asc(id_col)).limit(z)
    w = Window.orderBy(F.desc("distance"), F.asc(id_col))
    return top.select(F.row_number().over(w).cast("int").alias("position"), id_col, "distance")


def utc_day(ts) -> "F.Column":
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts) -> "F.Column":
    """A timestamp truncated to the hour in UTC."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour) * hour)


def daily_coverage(points: DataFrame, centers, radius: float, ts_col: str = "recorded_at", by: tuple[str, ...] = ()) -> DataFrame:
    """Per UTC day, and per value of ``by``: pickups, those within ``radius`` of a center, and the share."""
    p = _xy(points)
    cov = geo.within_any(F.col("x"), F.col("y"), centers, radius)
    return (
        p.groupBy(*by, utc_day(F.col(ts_col)).alias("day"))
        .agg(F.count(F.lit(1)).alias("pickups"), F.sum(F.when(cov, 1).otherwise(0)).cast("bigint").alias("covered"))
        .withColumn("share", F.col("covered") / F.col("pickups"))
    )


def distance_quantiles(points: DataFrame, centers, qs: list[float], accuracy: int = 10_000) -> DataFrame:
    """``(q, value)``: approximate quantiles of the nearest-center distance.

    ``percentile_approx`` keeps a mergeable summary with rank error about
    ``n / accuracy``, so memory does not grow with the points.
    """
    p = _xy(points)
    d = geo.min_center_distance(F.col("x"), F.col("y"), centers)
    vals = p.agg(F.percentile_approx(d, list(qs), accuracy).alias("v"))
    return vals.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("value"))).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def pairwise_center_distances(center_sets: DataFrame) -> DataFrame:
    """``(set_id, rank_a, rank_b, distance)`` within each set, ``rank_a < rank_b``.

    A set with any point that is not two finite values is left out whole.
    Sets are small, so the self-join on ``set_id`` stays small.
    """
    usable = geo.is_usable_point(F.col("point"))
    bad_sets = center_sets.filter(~usable).select("set_id").distinct()
    good = center_sets.join(bad_sets, "set_id", "left_anti").select(
        "set_id", "rank", F.col("point").getItem(0).alias("x"), F.col("point").getItem(1).alias("y")
    ).dropDuplicates(["set_id", "rank"])
    a = good.select("set_id", F.col("rank").alias("rank_a"), F.col("x").alias("xa"), F.col("y").alias("ya"))
    b = good.select("set_id", F.col("rank").alias("rank_b"), F.col("x").alias("xb"), F.col("y").alias("yb"))
    return (
        a.join(b, "set_id")
        .filter(F.col("rank_a") < F.col("rank_b"))
        .select("set_id", "rank_a", "rank_b",
                geo.distance_2d(F.col("xa"), F.col("ya"), F.col("xb"), F.col("yb")).alias("distance"))
    )
