"""Ready-made jobs over ride pickups, demand cells and depot center sets.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.  "Clean
pickups" are the pickups with a usable point (two finite values), each
``point_id`` once.  ``*_SQL`` constants state results in plain SQL for
checks in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from popcover.operators import balls, centers as ctr, kcenter, traversal
from popcover.sources import pickups as pk
from popcover.session import cut_lineage
from popcover.sources.tables import read_table

# Parameters of the standard jobs.
SHARDS = 16
K, Z = 8, 50
DISTANCE_SET = 3
RADIUS_SET = 4
OBJECTIVE_SET = 5
DUPLICATE_RANK_SET = 7
MEMBER_RADIUS = 0.01
UNCOVERED_RADIUS = 0.03
COVERAGE_RADIUS = 0.02
OBJECTIVE_Z = 100
QUANTILES = [0.5, 0.9, 0.99]
BALL_RADIUS = 0.003
FFT_COUNT = 20
SHARD_FFT_COUNT = 10
COVER_K, COVER_R = 10, 0.003
DEMAND_K, DEMAND_Z, DEMAND_ALPHA = 10, 20, 2.0


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean pickups with ``x`` and ``y`` columns.

    The columns are set before the de-duplication, so that it moves two numbers
    instead of an array for jobs that need no more.
    """
    return pk.distinct_pickups(pk.with_xy(pk.usable_pickups(read_table(spark, data_dir, "pickups"))))


def center_set(spark: SparkSession, data_dir: str, set_id: int):
    return ctr.load_center_set(read_table(spark, data_dir, "center_sets"), set_id)


def demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand cells as weighted points ``(cell_id, x, y, weight, point)``."""
    return pk.with_xy(read_table(spark, data_dir, "demand_cells"))


# SQL building block: clean pickups with x, y.
CLEAN_PICKUPS_SQL = """
SELECT point_id, any_value(recorded_at) AS recorded_at, any_value(fleet) AS fleet,
       any_value(point) AS point, any_value(point[1]) AS x, any_value(point[2]) AS y
FROM pickups
WHERE point IS NOT NULL AND len(point) = 2
  AND list_bool_and(list_transform(point, lambda v: v IS NOT NULL AND NOT isnan(v) AND NOT isinf(v)))
GROUP BY point_id
"""


def _centers_sql(set_id: int) -> str:
    return (f"SELECT rank AS center_rank, point[1] AS cx, point[2] AS cy FROM center_sets "
            f"WHERE set_id = {set_id} GROUP BY ALL")


_DIST = "sqrt((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy))"

# -- pickups -------------------------------------------------------------------

VALIDATE_PICKUPS_SQL = """
SELECT point_id, any_value(reason) AS reason FROM (
  SELECT point_id, CASE WHEN point IS NULL THEN 'null'
                        WHEN len(point) <> 2 THEN 'dimension'
                        WHEN NOT list_bool_and(list_transform(point, lambda v: v IS NOT NULL AND NOT isnan(v)
                                                                    AND NOT isinf(v))) THEN 'non_finite'
                   END AS reason
  FROM pickups) WHERE reason IS NOT NULL GROUP BY point_id
"""


def validate_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups whose point is unusable for distance work, with the reason."""
    return pk.pickup_problems(read_table(spark, data_dir, "pickups"))


DISTINCT_PICKUPS_SQL = """
SELECT point_id, any_value(recorded_at) AS recorded_at, any_value(fleet) AS fleet, any_value(point) AS point
FROM pickups GROUP BY point_id
"""


def distinct_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups with repeated deliveries removed."""
    return pk.distinct_pickups(read_table(spark, data_dir, "pickups"))


COLLAPSE_DUPLICATE_POINTS_SQL = f"""
SELECT point, count(*) AS weight, min(point_id) AS first_id FROM ({CLEAN_PICKUPS_SQL}) GROUP BY point
"""


def collapse_duplicate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weighted row per distinct pickup location."""
    return pk.collapse_locations(clean(spark, data_dir)).select("point", "weight", "first_id")


SHARD_ASSIGNMENT_SQL = f"""
SELECT point_id, CAST(point_id % {SHARDS} AS INTEGER) AS shard FROM ({CLEAN_PICKUPS_SQL})
"""


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every clean pickup, by id."""
    return pk.shard_by_id(clean(spark, data_dir), SHARDS).select("point_id", "shard")


UNIT_WEIGHTS_SQL = f"SELECT point_id, point, CAST(1 AS BIGINT) AS weight FROM ({CLEAN_PICKUPS_SQL})"


def unit_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean pickup with weight 1."""
    return pk.unit_weights(clean(spark, data_dir)).select("point_id", "point", "weight")


# -- against a center set ------------------------------------------------------

POINT_CENTER_DISTANCES_SQL = f"""
SELECT p.point_id, c.center_rank, {_DIST} AS distance
FROM ({CLEAN_PICKUPS_SQL}) p, ({_centers_sql(DISTANCE_SET)}) c
"""


def point_center_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from every clean pickup to every center of set 3."""
    return ctr.point_center_distances(clean(spark, data_dir), center_set(spark, data_dir, DISTANCE_SET))


CENTER_SEPARATION_SQL = """
WITH good AS (
  SELECT set_id, rank, any_value(point) AS point FROM center_sets
  WHERE set_id NOT IN (SELECT set_id FROM center_sets
                       WHERE point IS NULL OR len(point) <> 2
                          OR NOT list_bool_and(list_transform(point, lambda v: v IS NOT NULL AND NOT isnan(v)
                                                                     AND NOT isinf(v))))
  GROUP BY set_id, rank)
SELECT a.set_id, a.rank AS rank_a, b.rank AS rank_b,
       sqrt((a.point[1] - b.point[1]) * (a.point[1] - b.point[1])
          + (a.point[2] - b.point[2]) * (a.point[2] - b.point[2])) AS distance
FROM good a JOIN good b ON a.set_id = b.set_id AND a.rank < b.rank
"""


def center_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise distances between the centers of each well-formed set."""
    return ctr.pairwise_center_distances(read_table(spark, data_dir, "center_sets"))


CENTER_RADIUS_MEMBERS_SQL = f"""
SELECT c.center_rank, p.point_id, {_DIST} AS distance
FROM ({CLEAN_PICKUPS_SQL}) p, ({_centers_sql(RADIUS_SET)}) c
WHERE {_DIST} <= {MEMBER_RADIUS}
"""


def center_radius_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each center of set 4 with the pickups within 0.01 of it."""
    return ctr.radius_members(clean(spark, data_dir), center_set(spark, data_dir, RADIUS_SET), MEMBER_RADIUS)


def _nearest_sql(set_id: int) -> str:
    return f"""
SELECT p.point_id, arg_min(c.center_rank, ({_DIST}, c.center_rank)) AS center_rank,
       min({_DIST}) AS distance, any_value(p.recorded_at) AS recorded_at
FROM ({CLEAN_PICKUPS_SQL}) p, ({_centers_sql(set_id)}) c GROUP BY p.point_id
"""


UNCOVERED_PICKUPS_SQL = f"""
SELECT point_id FROM ({_nearest_sql(RADIUS_SET)}) WHERE distance > {UNCOVERED_RADIUS}
"""


def uncovered_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups farther than 0.03 from every center of set 4."""
    return ctr.uncovered(clean(spark, data_dir), center_set(spark, data_dir, RADIUS_SET),
                         UNCOVERED_RADIUS).select("point_id")


NEAREST_CENTER_SQL = f"SELECT point_id, center_rank, distance FROM ({_nearest_sql(DUPLICATE_RANK_SET)})"


def nearest_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest center of set 7 for every clean pickup (lowest rank on ties)."""
    return ctr.nearest_centers(clean(spark, data_dir), center_set(spark, data_dir, DUPLICATE_RANK_SET))


CENTER_WEIGHTS_SQL = f"""
SELECT c.center_rank, count(n.point_id) AS weight
FROM ({_centers_sql(DUPLICATE_RANK_SET)}) c LEFT JOIN ({_nearest_sql(DUPLICATE_RANK_SET)}) n
  ON n.center_rank = c.center_rank
GROUP BY c.center_rank
"""


def center_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per nearest center of set 7, including centers with none."""
    return ctr.center_weights(clean(spark, data_dir), center_set(spark, data_dir, DUPLICATE_RANK_SET))


KCENTER_OBJECTIVE_SQL = f"""
SELECT (SELECT distance FROM ({_nearest_sql(OBJECTIVE_SET)}) ORDER BY distance DESC
        LIMIT 1 OFFSET {OBJECTIVE_Z}) AS objective,
       (SELECT count(*) FROM ({CLEAN_PICKUPS_SQL})) AS n
"""


def kcenter_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k-center objective of set 5 with 100 outliers."""
    return ctr.objective(clean(spark, data_dir), center_set(spark, data_dir, OBJECTIVE_SET), OBJECTIVE_Z)


OUTLIER_PICKUPS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY distance DESC, point_id) AS INTEGER) AS position, point_id, distance
FROM ({_nearest_sql(OBJECTIVE_SET)}) ORDER BY position LIMIT {OBJECTIVE_Z}
"""


def outlier_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 pickups set 5 discards as outliers."""
    return ctr.outliers(clean(spark, data_dir), center_set(spark, data_dir, OBJECTIVE_SET), OBJECTIVE_Z)


DAILY_CENTER_COVERAGE_SQL = f"""
SELECT CAST(recorded_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS pickups,
       count(*) FILTER (WHERE distance <= {COVERAGE_RADIUS}) AS covered,
       count(*) FILTER (WHERE distance <= {COVERAGE_RADIUS}) / count(*) AS share
FROM ({_nearest_sql(RADIUS_SET)}) GROUP BY 1
"""


def daily_center_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: pickups, those within 0.02 of a depot of set 4, share."""
    return ctr.daily_coverage(clean(spark, data_dir), center_set(spark, data_dir, RADIUS_SET), COVERAGE_RADIUS)


FLEET_DAILY_COVERAGE_SQL = (DAILY_CENTER_COVERAGE_SQL.replace("SELECT CAST", "SELECT fleet, CAST", 1)
                            .replace(
    "GROUP BY 1", "JOIN (SELECT DISTINCT point_id, fleet FROM pickups WHERE fleet IS NOT NULL) USING (point_id) GROUP BY 1, 2"))


def fleet_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``daily_center_coverage``, for each fleet's own pickups."""
    pickups = clean(spark, data_dir).where(F.col("fleet").isNotNull())
    return ctr.daily_coverage(pickups, center_set(spark, data_dir, RADIUS_SET), COVERAGE_RADIUS, by=("fleet",))


def approx_nearest_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of the distance to the nearest depot of set 5."""
    return ctr.distance_quantiles(clean(spark, data_dir), center_set(spark, data_dir, OBJECTIVE_SET), QUANTILES)


# -- demand cells --------------------------------------------------------------

BALL_WEIGHTS_SQL = f"""
SELECT a.cell_id, sum(b.weight) AS ball_weight
FROM demand_cells a JOIN demand_cells b
  ON abs(a.point[1] - b.point[1]) <= {BALL_RADIUS} AND abs(a.point[2] - b.point[2]) <= {BALL_RADIUS}
 AND sqrt((a.point[1] - b.point[1]) * (a.point[1] - b.point[1])
        + (a.point[2] - b.point[2]) * (a.point[2] - b.point[2])) <= {BALL_RADIUS}
GROUP BY a.cell_id
"""


def demand_ball_weights(cells: DataFrame, radius: float) -> DataFrame:
    """``(cell_id, ball_weight)``: demand within ``radius`` of each cell.

    Cells sharing a point share a ball, so balls are computed once per
    distinct point and joined back to the cells.
    """
    locs = cells.groupBy("x", "y").agg(F.sum("weight").alias("weight"), F.min("cell_id").alias("cid"))
    bw = balls.ball_weights(locs.select("cid", "x", "y"), locs.select("x", "y", "weight"), radius)
    per_point = locs.select("cid", "x", "y").join(bw, "cid").select("x", "y", "ball_weight")
    return cells.select("cell_id", "x", "y").join(per_point, ["x", "y"]).select("cell_id", "ball_weight")


def ball_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand weight within 0.003 of every demand cell."""
    return demand_ball_weights(demand(spark, data_dir), BALL_RADIUS)


HEAVIEST_BALL_SQL = f"SELECT cell_id, ball_weight FROM ({BALL_WEIGHTS_SQL}) ORDER BY ball_weight DESC, cell_id LIMIT 1"


def heaviest_ball(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demand cell whose 0.003 ball holds the most demand."""
    return ball_weights(spark, data_dir).orderBy(F.desc("ball_weight"), F.asc("cell_id")).limit(1)


UNCOVERED_WEIGHT_SQL = f"""
WITH c AS ({_centers_sql(RADIUS_SET)}),
d AS (SELECT cell_id, weight, point[1] AS x, point[2] AS y FROM demand_cells),
far AS (SELECT d.cell_id, any_value(d.weight) AS weight FROM d, c
        GROUP BY d.cell_id HAVING min(sqrt((d.x - c.cx) * (d.x - c.cx) + (d.y - c.cy) * (d.y - c.cy))) > {COVERAGE_RADIUS})
SELECT CAST(coalesce(sum(weight), 0) AS BIGINT) AS uncovered_weight, count(*) AS uncovered_cells FROM far
"""


def uncovered_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand weight and cells farther than 0.02 from every center of set 4."""
    far = ctr.uncovered(demand(spark, data_dir), center_set(spark, data_dir, RADIUS_SET), COVERAGE_RADIUS)
    return far.agg(
        F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint").alias("uncovered_weight"),
        F.count(F.lit(1)).alias("uncovered_cells"),
    )


def _demand_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand(spark, data_dir).select(F.col("cell_id").alias("seq"), "x", "y", "weight")


def greedy_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """One greedy cover of the demand cells at r = 0.003 with 10 centers."""
    locs = cut_lineage(kcenter.locations(_demand_points(spark, data_dir)))
    _, steps, _ = kcenter.greedy_cover(locs, COVER_K, COVER_R, 0.0, n_locs=locs.count())
    rows = [(i, c, g, u) for i, (c, g, u) in enumerate(steps, start=1)]
    return spark.createDataFrame(rows, "rank int, cell_id long, gained long, uncovered_after long")


def weighted_kcenter_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """k = 10 centers of the demand cells with 20 outlier weight (alpha 2)."""
    sol = kcenter.solve(_demand_points(spark, data_dir), DEMAND_K, DEMAND_Z, DEMAND_ALPHA)
    rows = [(i, c, sol.initial_radius, sol.final_radius, sol.guesses)
            for i, (c, _, _) in enumerate(sol.centers, start=1)]
    return spark.createDataFrame(rows, "rank int, cell_id long, initial_radius double, final_radius double, guesses int")


# -- traversal, coresets and solvers on pickups ---------------------------------

def _pickup_points(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return clean(spark, data_dir).select("point_id", F.col("point_id").alias("seq"), "x", "y", *more)


def initial_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """First radius guess of the solver (k = 8, z = 50) on the clean pickups."""
    r0, rpos = kcenter.initial_radii(_pickup_points(spark, data_dir), K, Z)
    return spark.createDataFrame([(r0, rpos)], "radius double, positive_radius double")


def farthest_first_traversal(spark: SparkSession, data_dir: str) -> DataFrame:
    """20 well-spread pickups by farthest-first traversal of the whole table."""
    chosen = traversal.farthest_first(_pickup_points(spark, data_dir), FFT_COUNT)
    return chosen.select("rank", F.col("seq").alias("point_id"), "distance")


def farthest_first_per_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Farthest-first traversal (10 points) inside each of 16 shards."""
    pts = pk.shard_by_id(_pickup_points(spark, data_dir), SHARDS)
    chosen = traversal.farthest_first(pts, SHARD_FFT_COUNT, group_col="shard")
    return chosen.select(F.col("grp").cast("int").alias("shard"), "rank", F.col("seq").alias("point_id"))


def weighted_coreset(points: DataFrame, size: int, shards: int) -> DataFrame:
    """``(shard, rank, seq, x, y, weight)``: per shard, ``size`` points by
    farthest-first traversal, each weighted by the points it is nearest to.

    ``points`` has ``seq`` and ``x, y`` and, optionally, ``weight``; the
    shard is ``seq`` modulo ``shards``.
    """
    pts = pk.shard_by_id(points, shards, "seq")
    wcol = "weight" if "weight" in points.columns else None
    chosen = traversal.farthest_first(pts, size, group_col="shard", weight_col=wcol)
    return chosen.select(F.col("grp").cast("int").alias("shard"), "rank", "seq", "x", "y", "weight")


def pickup_coreset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted coreset of the clean pickups: 59 points per shard of 16."""
    core = weighted_coreset(_pickup_points(spark, data_dir), K + Z + 1, SHARDS)
    return core.select("shard", "rank", F.col("seq").alias("point_id"),
                       F.array("x", "y").alias("point"), "weight")


def coreset_solve(points: DataFrame, k: int, z: int, shards: int, alpha: float = 2.0):
    """Two-round k-center: coreset per shard, then one weighted solve on it.

    Returns ``(centers frame, coreset frame)``; the centers frame has
    :data:`popcover.operators.kcenter.SOLUTION_SCHEMA` with ``seq`` the
    original point's ``seq``.  The coreset has ``L * (k + z + 1)`` rows at
    most whatever the input size, so round 2 runs as one bounded task.
    """
    kcenter.check_parameters(k, z, alpha)
    if shards < 1:
        raise ValueError("L must be at least 1")
    core = weighted_coreset(points, k + z + 1, shards).persist()
    ordered = core.select(
        (F.col("shard").cast("long") * F.lit(k + z + 1) + F.col("rank") - 1).alias("seq"),
        F.col("seq").alias("orig"), "x", "y", "weight",
    )
    sol = kcenter.solve_bounded(ordered.drop("orig"), k, z, alpha)
    back = ordered.select(F.col("seq").alias("cseq"), "orig")
    centers = sol.join(F.broadcast(back), sol["seq"] == back["cseq"]).drop("seq", "cseq") \
        .withColumnRenamed("orig", "seq")
    return centers, core


def coreset_kcenter(points: DataFrame, k: int, z: int, shards: int, alpha: float = 2.0):
    """Centers rows (in selection order) and the objective over all points.

    ``points`` that the caller has cached stay so.
    """
    cached = points.is_cached
    points = points.persist()
    try:
        n = points.count()
        if z >= n:
            raise ValueError(f"z = {z} must be below the number of points ({n})")
        centers, core = coreset_solve(points, k, z, shards, alpha)
        rows = sorted(centers.collect(), key=lambda r: r["rank"])
        core.unpersist()
        return rows, ctr.distance_beyond(points, [(r["rank"], r["x"], r["y"]) for r in rows], z), n
    finally:
        if not cached:
            points.unpersist()


def coreset_kcenter_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-round k-center (k = 8, z = 50, L = 16) of the clean pickups."""
    rows, obj, _ = coreset_kcenter(_pickup_points(spark, data_dir), K, Z, SHARDS)
    out = [(r["rank"], r["seq"], r["initial_radius"], r["final_radius"], r["guesses"], obj) for r in rows]
    return spark.createDataFrame(
        out, "rank int, point_id long, initial_radius double, final_radius double, guesses int, objective double"
    )


def direct_kcenter(points: DataFrame, k: int, z: int):
    """Direct k-center with weight 1 per point and alpha 0, scored on the points."""
    n = points.count()
    if z >= n:
        raise ValueError(f"z = {z} must be below the number of points ({n})")
    sol = kcenter.solve(points.withColumn("weight", F.lit(1).cast("long")), k, z, 0.0)
    cs = [(i, x, y) for i, (_, x, y) in enumerate(sol.centers, start=1)]
    obj = float(ctr.objective(points, cs, z).collect()[0]["objective"])
    return sol, obj


def direct_kcenter_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct k-center (k = 8, z = 50) on all clean pickups, scored."""
    sol, obj = direct_kcenter(_pickup_points(spark, data_dir), K, Z)
    out = [(i, c, sol.initial_radius, sol.final_radius, sol.guesses, obj)
           for i, (c, _, _) in enumerate(sol.centers, start=1)]
    return spark.createDataFrame(
        out, "rank int, point_id long, initial_radius double, final_radius double, guesses int, objective double"
    )


def pickup_cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members and farthest member of each two-round center."""
    points = _pickup_points(spark, data_dir).persist()
    try:
        rows, _, _ = coreset_kcenter(points, K, Z, SHARDS)
        near = ctr.nearest_centers(points, [(r["rank"], r["x"], r["y"]) for r in rows])
        stats = near.groupBy("center_rank").agg(F.count(F.lit(1)), F.max("distance")).collect()  # a row for each center
    finally:
        points.unpersist()
    served = {rank: (members, farthest) for rank, members, farthest in stats}
    return spark.createDataFrame([(r["rank"], r["seq"], *served.get(r["rank"], (0, None))) for r in rows],
                                 "rank int, point_id long, members long, max_distance double")


def coreset_outlier_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 pickups the two-round solution treats as outliers."""
    points = _pickup_points(spark, data_dir).persist()
    try:
        rows, _, _ = coreset_kcenter(points, K, Z, SHARDS)
        far = ctr.outliers(points, [(r["rank"], r["x"], r["y"]) for r in rows], Z)
        return spark.createDataFrame(far.collect(), far.schema)  # Z rows
    finally:
        points.unpersist()


def objective_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-round objective for k = 1..10 (z = 50, L = 16)."""
    return objectives_for_ks(_pickup_points(spark, data_dir), list(range(1, 11)), Z, SHARDS)


def objectives_for_ks(points: DataFrame, ks: list[int], z: int, shards: int, alpha: float = 2.0) -> DataFrame:
    """``(k, n_centers, objective)`` of the two-round solver for several k.

    One traversal per shard serves every k (see
    :func:`popcover.operators.traversal.farthest_first_prefixes`); the
    round-2 solves run as one bounded task per k; each objective is one pass
    over the points, which only their farthest ones leave.
    """
    spark = points.sparkSession
    for k in ks:
        kcenter.check_parameters(k, z, alpha)
    pts = pk.shard_by_id(points, shards, "seq").persist()
    try:
        n = pts.count()
        if z >= n:
            raise ValueError(f"z = {z} must be below the number of points ({n})")
        sizes = {k + z + 1: k for k in ks}
        core = traversal.farthest_first_prefixes(pts, list(sizes), group_col="shard")
        kmap = F.create_map(*sum(([F.lit(s), F.lit(k)] for s, k in sizes.items()), []))
        rows = core.select(
            F.element_at(kmap, F.col("size")).alias("k"),
            (F.col("grp") * F.col("size") + F.col("rank") - 1).alias("seq"), "x", "y", "weight",
        )
        schema = kcenter.SOLUTION_SCHEMA + ", k int"

        def solve_k(pdf):
            import numpy as np
            k = int(pdf["k"].iloc[0])
            pdf = pdf.sort_values("seq", kind="stable")
            sol = kcenter.solve_arrays(pdf["seq"].to_numpy(np.int64), pdf["x"].to_numpy(np.float64),
                                       pdf["y"].to_numpy(np.float64), pdf["weight"].to_numpy(np.int64),
                                       k, z, alpha)
            out = kcenter._solution_frame(sol)
            out["k"] = k
            return out

        sols = rows.groupBy("k").applyInPandas(solve_k, schema).collect()
        by_k: dict[int, list] = {}
        for r in sols:
            by_k.setdefault(int(r["k"]), []).append((int(r["rank"]), float(r["x"]), float(r["y"])))
        found = [(k, len(cs), ctr.distance_beyond(pts, cs, z)) for k, cs in sorted(by_k.items())]
        return spark.createDataFrame(found, "k int, n_centers int, objective double")
    finally:
        pts.unpersist()


FLEET_K, FLEET_Z, FLEET_SHARDS = 3, 10, 4


def kcenter_per_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-round k-center (k = 3, z = 10, L = 4) for each fleet separately.

    All fleets run together: the coreset groups are (fleet, shard), round 2
    is one bounded task per fleet, and the objective is one pass over the
    points with each fleet's centers looked up from a small map.
    """
    k, z, L = FLEET_K, FLEET_Z, FLEET_SHARDS
    pts = _pickup_points(spark, data_dir, "fleet").filter(F.col("fleet").isNotNull())
    fleets = pts.groupBy("fleet").count().filter(F.col("count") > z).select("fleet")
    pts = pts.join(F.broadcast(fleets), "fleet", "left_semi")
    fleet_ids = sorted(r["fleet"] for r in fleets.collect())
    code = {f: i for i, f in enumerate(fleet_ids)}
    if not code:
        return spark.createDataFrame([], "fleet string, rank int, point_id long, objective double")
    fmap = F.create_map(*sum(([F.lit(f), F.lit(i).cast("long")] for f, i in code.items()), []))
    coded = pts.withColumn("fcode", F.element_at(fmap, F.col("fleet"))) \
        .withColumn("grp", F.col("fcode") * F.lit(L) + F.pmod(F.col("seq"), F.lit(L)))
    chosen = traversal.farthest_first(coded, k + z + 1, group_col="grp")
    m = k + z + 1
    core = chosen.select(
        (F.col("grp") / F.lit(L)).cast("long").alias("fcode"),
        (F.pmod(F.col("grp"), F.lit(L)) * F.lit(m) + F.col("rank") - 1).alias("cseq"),
        F.col("seq").alias("orig"), "x", "y", "weight",
    ).persist()
    schema = kcenter.SOLUTION_SCHEMA + ", fcode long"

    def solve_fleet(pdf):
        import numpy as np
        pdf = pdf.sort_values("cseq", kind="stable")
        sol = kcenter.solve_arrays(pdf["cseq"].to_numpy(np.int64), pdf["x"].to_numpy(np.float64),
                                   pdf["y"].to_numpy(np.float64), pdf["weight"].to_numpy(np.int64), k, z, 2.0)
        back = dict(zip(pdf["cseq"].to_numpy(np.int64), pdf["orig"].to_numpy(np.int64)))
        out = kcenter._solution_frame(sol)
        out["seq"] = out["seq"].map(back)
        out["fcode"] = int(pdf["fcode"].iloc[0])
        return out

    sols = core.groupBy("fcode").applyInPandas(solve_fleet, schema).collect()
    core.unpersist()
    by_fleet: dict[int, list] = {}
    for r in sols:
        by_fleet.setdefault(int(r["fcode"]), []).append(r)
    arr = F.create_map(*sum((
        [F.lit(c).cast("long"), F.array(*[F.struct(F.lit(float(r["x"])).alias("x"), F.lit(float(r["y"])).alias("y"))
                                          for r in rs])]
        for c, rs in by_fleet.items()), []))
    cent = F.element_at(arr, F.col("fcode"))
    dist = F.array_min(F.transform(cent, lambda c: F.sqrt((F.col("x") - c["x"]) * (F.col("x") - c["x"])
                                                          + (F.col("y") - c["y"]) * (F.col("y") - c["y"]))))
    w = Window.partitionBy("fcode").orderBy(F.desc("d"))
    obj = (
        coded.select("fcode", dist.alias("d"))
        .withColumn("pos", F.row_number().over(w)).filter(F.col("pos") <= z + 1)
        .groupBy("fcode").agg(F.min("d").alias("objective"))
    )
    rows = [(fleet_ids[c], int(r["rank"]), int(r["seq"])) for c, rs in by_fleet.items() for r in rs]
    centers = spark.createDataFrame(rows, "fleet string, rank int, point_id long")
    names = spark.createDataFrame([(f, i) for f, i in code.items()], "fleet string, fcode long")
    return centers.join(names, "fleet").join(obj, "fcode").select("fleet", "rank", "point_id", "objective")


DEMAND_SHARDS = 16


def demand_coreset_kcenter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-round k-center (k = 10, z = 20 weight, L = 16) of the demand cells.

    Round 1 summarises each shard (cell_id modulo 16) by farthest-first
    traversal with the cells' own demand as weights, so coreset weights sum
    to the total demand; round 2 solves the coreset with alpha 2.
    ``uncovered_weight`` is the demand farther than the final removal radius
    ``(3 + 4 * alpha) * final_radius`` from every center.
    """
    k, z, alpha = DEMAND_K, DEMAND_Z, DEMAND_ALPHA
    pts = _demand_points(spark, data_dir).persist()
    try:
        centers, core = coreset_solve(pts, k, z, DEMAND_SHARDS, alpha)
        rows = sorted(centers.collect(), key=lambda r: r["rank"])
        core.unpersist()
        cs = [(r["rank"], r["x"], r["y"]) for r in rows]
        removal = (3.0 + 4.0 * alpha) * rows[0]["final_radius"]
        left = ctr.uncovered(pts, cs, removal).agg(F.coalesce(F.sum("weight"), F.lit(0))).collect()[0][0]
    finally:
        pts.unpersist()
    out = [(r["rank"], r["seq"], r["initial_radius"], r["final_radius"], r["guesses"], int(left)) for r in rows]
    return spark.createDataFrame(
        out, "rank int, cell_id long, initial_radius double, final_radius double, guesses int, uncovered_weight long"
    )
