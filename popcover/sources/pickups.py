"""Recorded ride pickups: removing repeated deliveries and unusable points.

A pickup delivered twice is an exact copy with the same ``point_id``, so one
row per id is kept.  A point is usable for distance work when it holds
exactly two finite values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popcover.functions import geometry


def distinct_pickups(pickups: DataFrame) -> DataFrame:
    """One row per ``point_id``; invalid points are kept."""
    return pickups.dropDuplicates(["point_id"])


def pickup_problems(pickups: DataFrame) -> DataFrame:
    """``(point_id, reason)`` for every pickup whose point is unusable."""
    return (
        pickups.select("point_id", geometry.point_problem(F.col("point")).alias("reason"))
        .filter(F.col("reason").isNotNull())
        .dropDuplicates(["point_id"])
    )


def usable_pickups(pickups: DataFrame) -> DataFrame:
    """Pickups with a usable point, repeated deliveries included."""
    return pickups.filter(geometry.is_usable_point(F.col("point")))


def clean_pickups(pickups: DataFrame) -> DataFrame:
    """Usable pickups, one row per ``point_id``.

    The point filter runs before the de-duplication, so invalid rows never
    reach the shuffle.
    """
    return distinct_pickups(usable_pickups(pickups))


def with_xy(points: DataFrame, point_col: str = "point") -> DataFrame:
    """Add ``x`` and ``y`` columns holding the two coordinates."""
    p = F.col(point_col)
    return points.withColumn("x", p.getItem(0)).withColumn("y", p.getItem(1))


def unit_weights(points: DataFrame) -> DataFrame:
    """Give every point weight 1."""
    return points.withColumn("weight", F.lit(1).cast("bigint"))


def shard_by_id(points: DataFrame, shards: int, id_col: str = "point_id") -> DataFrame:
    """Shard = id modulo ``shards`` (always non-negative), independent of how
    the rows happen to be partitioned."""
    if shards < 1:
        raise ValueError("the number of shards must be at least 1")
    return points.withColumn("shard", F.pmod(F.col(id_col), F.lit(shards)).cast("int"))


def collapse_locations(points: DataFrame, id_col: str = "point_id",
                       weight_col: str | None = None) -> DataFrame:
    """One row per distinct location: total weight and the smallest id there.

    Partial aggregation combines the rows of a crowded location before the
    shuffle, so a location shared by many ids costs one row per task.
    """
    w = F.count(F.lit(1)) if weight_col is None else F.sum(weight_col)
    return points.groupBy("point").agg(
        w.cast("bigint").alias("weight"), F.min(id_col).alias("first_id")
    )
