"""Weekly depot plans from stored daily summaries.

Every Monday gets ``k`` depots for the pickups of the 28 days before it.  Each
day is summarised once, by a weighted coreset kept in a table, and a plan is
solved on the coresets of its days: old pickups are never clustered again.

A day's coreset is stored with a mark of the pickups it was made from.  A later
run compares marks and summarises only days that are new or have changed, so
late and corrected pickups find their way into every plan they concern.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from popcover.operators import kcenter, traversal
from popcover.operators.centers import utc_day
from popcover.session import cut_lineage, lasting_path, list_subdirs, path_exists
from popcover.sources.pickups import clean_pickups, with_xy
from popcover.sources.tables import read_table

#: Depots of a plan and pickups that it may leave out.
K, Z = 8, 20
#: Weeks of pickups that a plan looks back on.
WEEKS = 4
#: Slack of the solver's radii on coresets.
ALPHA = 2.0
#: Raise it when the way of choosing coresets changes, so that stored ones are made anew.
FORMAT = 1

CORESETS = "day date, pickups long, mark long, rank int, point_id long, x double, y double, weight long"
_PLAN = "plan_date date, rank int, point_id long, x double, y double"


def daily_points(pickups: DataFrame) -> DataFrame:
    """``(day, point_id, x, y)`` of the usable pickups, each once, by UTC day.

    Pickups without an id or a time belong to no day.  The rows are ranged by day
    and id: a task holds few days, and a crowded day is spread over many tasks.
    """
    known = pickups.where(F.col("point_id").isNotNull() & F.col("recorded_at").isNotNull())
    points = with_xy(clean_pickups(known)).select(utc_day(F.col("recorded_at")).alias("day"), "point_id", "x", "y")
    return points.repartitionByRange("day", "point_id")


def stored_coresets(spark: SparkSession, path: str) -> DataFrame:
    """Every coreset under ``path`` that was written to its end, of all versions of a day."""
    runs = [f"{path}/{run}" for run in list_subdirs(spark, path) if path_exists(spark, f"{path}/{run}/_SUCCESS")]
    return spark.read.schema(CORESETS).parquet(*runs) if runs else spark.createDataFrame([], CORESETS)


def refresh_coresets(points: DataFrame, size: int, path: str) -> DataFrame:
    """The coreset of every day of ``points``, from the table under ``path``.

    Days whose pickups are not those of a stored coreset are summarised by
    ``size`` points first and added as one more folder; nothing is rewritten, and a
    run that fails on the way leaves nothing that a later one would read.
    """
    spark = points.sparkSession
    version = ["day", "pickups", "mark"]
    marks = cut_lineage(points.groupBy("day").agg(F.count("*").alias("pickups"),
                                                  F.bit_xor(F.xxhash64("point_id", "x", "y")).alias("mark")))
    changed = marks.join(stored_coresets(spark, path), version, "left_anti")
    if not changed.isEmpty():
        # One row a day, so no pickup has to move to meet it.
        grouped = (points.join(F.broadcast(changed), "day", "left_semi")
                   .select(F.unix_date("day").alias("day"), F.col("point_id").alias("seq"), "x", "y"))
        chosen = traversal.farthest_first(grouped, size, group_col="day").select(
            F.date_from_unix_date(F.col("grp").cast("int")).alias("day"), "rank", F.col("seq").alias("point_id"), "x", "y", "weight")
        marks.join(chosen, "day").coalesce(1).write.parquet(f"{path}/{uuid.uuid4().hex}")
    # Two runs at a time may both have stored a day; their rows are the same.
    return stored_coresets(spark, path).join(marks, version, "left_semi").dropDuplicates(["day", "rank"])


def _plan_dates() -> Column:
    """The Mondays whose plans look back on ``day``."""
    return F.explode(F.array(*[F.date_add(F.next_day("day", "Mon"), 7 * week) for week in range(WEEKS)]))


def solve_plans(coresets: DataFrame, k: int, z: int) -> DataFrame:
    """``(plan_date, rank, point_id, x, y)``: the depots of every Monday with more than ``z`` pickups.

    One task solves a Monday; it holds at most 28 coresets, whatever the number of pickups.
    """

    def solve(key: tuple, core: pd.DataFrame) -> pd.DataFrame:
        core = core.sort_values(["day", "rank"])
        if core["weight"].sum() <= z:
            return pd.DataFrame(columns=["plan_date", "rank", "point_id", "x", "y"])
        found = kcenter.solve_arrays(np.arange(len(core)), *(core[c].to_numpy() for c in ("x", "y", "weight")), k, z, ALPHA)
        depots = core.iloc[[place for place, _, _ in found.centers]]
        return pd.DataFrame({"plan_date": key[0], "rank": range(1, len(depots) + 1), **{c: depots[c].to_numpy() for c in ("point_id", "x", "y")}})

    return coresets.select(_plan_dates().alias("plan_date"), "*").groupBy("plan_date").applyInPandas(solve, _PLAN)


def plan_objectives(points: DataFrame, plans: DataFrame, z: int) -> DataFrame:
    """``(plan_date, objective)``: the distance from a plan's nearest depot within
    which all but ``z`` of its pickups lie.

    A task measures its pickups against every plan that looks back on them, and hands
    on only the ``z + 1`` largest distances of a plan.
    """
    depots: dict[int, list[tuple[float, float]]] = {}
    for date, x, y in plans.select(F.unix_date("plan_date"), "x", "y").collect():  # a few a week
        depots.setdefault(date, []).append((x, y))

    def farthest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        largest: dict[int, np.ndarray] = {}
        for batch in batches:
            monday, x, y = (batch.column(c).to_numpy() for c in ("monday", "x", "y"))
            for first in np.unique(monday).tolist():
                at = np.stack([x[monday == first], y[monday == first]], axis=1)
                for date in range(first, first + 7 * WEEKS, 7):
                    if date in depots:
                        d = np.min([traversal.distances(at, depot) for depot in depots[date]], axis=0)
                        largest[date] = np.sort(np.append(largest.get(date, []), d))[-z - 1:]
        for date, d in largest.items():
            yield pa.RecordBatch.from_pydict({"date": np.full(len(d), date, dtype=np.int32), "distance": d})

    measured = points.select(F.unix_date(F.next_day("day", "Mon")).alias("monday"), "x", "y").mapInArrow(farthest, "date int, distance double")
    order = Window.partitionBy("date").orderBy(F.desc("distance"))
    return (measured.withColumn("place", F.row_number().over(order)).where(F.col("place") <= z + 1)
            .groupBy(F.date_from_unix_date("date").alias("plan_date")).agg(F.min("distance").alias("objective")))


def roll_plans(pickups: DataFrame, path: str, k: int = K, z: int = Z) -> DataFrame:
    """Depots ``(plan_date, rank, point_id, objective)`` of every Monday.

    The daily coresets are kept under ``path``.  A Monday with ``z`` pickups or
    fewer in the 28 days before it has no plan.
    """
    kcenter.check_parameters(k, z, ALPHA)
    points = cut_lineage(daily_points(pickups))
    coresets = refresh_coresets(points, k + z + 1, f"{path}/{FORMAT}-{k + z + 1}")
    plans = cut_lineage(solve_plans(coresets, k, z))
    return plans.join(plan_objectives(points, plans, z), "plan_date").select("plan_date", "rank", "point_id", "objective")


def rolling_depot_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight depots for every Monday, leaving out 20 pickups of the 28 days before it."""
    return roll_plans(read_table(spark, data_dir, "pickups"), lasting_path(spark, "daily_coresets"))
