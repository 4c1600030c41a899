"""Pickup, center-set, demand and trace jobs against their SQL statements."""

import pytest

from popcover.plans import rides, traces
from tests.compare import assert_same_rows

CASES = [
    (rides.validate_pickups, rides.VALIDATE_PICKUPS_SQL),
    (rides.distinct_pickups, rides.DISTINCT_PICKUPS_SQL),
    (rides.collapse_duplicate_points, rides.COLLAPSE_DUPLICATE_POINTS_SQL),
    (rides.shard_assignment, rides.SHARD_ASSIGNMENT_SQL),
    (rides.unit_weights, rides.UNIT_WEIGHTS_SQL),
    (rides.point_center_distances, rides.POINT_CENTER_DISTANCES_SQL),
    (rides.center_separation, rides.CENTER_SEPARATION_SQL),
    (rides.center_radius_members, rides.CENTER_RADIUS_MEMBERS_SQL),
    (rides.uncovered_pickups, rides.UNCOVERED_PICKUPS_SQL),
    (rides.nearest_center, rides.NEAREST_CENTER_SQL),
    (rides.center_weights, rides.CENTER_WEIGHTS_SQL),
    (rides.kcenter_objective, rides.KCENTER_OBJECTIVE_SQL),
    (rides.outlier_pickups, rides.OUTLIER_PICKUPS_SQL),
    (rides.ball_weights, rides.BALL_WEIGHTS_SQL),
    (rides.uncovered_weight, rides.UNCOVERED_WEIGHT_SQL),
    (rides.heaviest_ball, rides.HEAVIEST_BALL_SQL),
    (rides.daily_center_coverage, rides.DAILY_CENTER_COVERAGE_SQL),
    (rides.fleet_daily_coverage, rides.FLEET_DAILY_COVERAGE_SQL),
    (traces.parse_pickup_files, traces.PARSE_PICKUP_FILES_SQL),
    (traces.pickup_line_rejects, traces.PICKUP_LINE_REJECTS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_job_matches_sql_on_odd_tables(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


def test_quantiles_are_within_rank_error(spark, sf001):
    from tests.compare import duck
    got = {r["q"]: r["value"] for r in rides.approx_nearest_distance_quantiles(spark, sf001).collect()}
    con = duck(sf001)
    nearest = [r[0] for r in con.execute(
        f"SELECT distance FROM ({rides._nearest_sql(rides.OBJECTIVE_SET)}) ORDER BY distance").fetchall()]
    n = len(nearest)
    import bisect
    import math
    for q, v in got.items():
        lo, hi = bisect.bisect_left(nearest, v) + 1, bisect.bisect_right(nearest, v)
        target = math.ceil(q * n)
        assert lo - 0.001 * n <= target <= hi + 0.001 * n


def test_initial_radius_matches_brute_force(spark, sf001):
    import numpy as np
    pts = rides.clean(spark, sf001).orderBy("point_id").select("point_id", "x", "y").toPandas()
    first = pts.head(59)[["x", "y"]].to_numpy()
    d = np.sqrt(((first[:, None, :] - first[None, :, :]) ** 2).sum(-1))
    want = d[np.triu_indices(59, 1)].min() / 2
    distinct = pts.drop_duplicates(["x", "y"]).head(59)[["x", "y"]].to_numpy()
    dd = np.sqrt(((distinct[:, None, :] - distinct[None, :, :]) ** 2).sum(-1))
    want_pos = dd[np.triu_indices(59, 1)].min() / 2
    row = rides.initial_radius(spark, sf001).collect()[0]
    assert row["radius"] == pytest.approx(want)
    assert row["positive_radius"] == pytest.approx(want_pos)


def test_demand_coreset_weights_and_centers(spark, sf001):
    from pyspark.sql import functions as F
    cells = rides._demand_points(spark, sf001)
    core = rides.weighted_coreset(cells, rides.DEMAND_K + rides.DEMAND_Z + 1, rides.DEMAND_SHARDS)
    assert core.agg(F.sum("weight")).collect()[0][0] == cells.agg(F.sum("weight")).collect()[0][0]
    out = rides.demand_coreset_kcenter(spark, sf001).collect()
    ids = {r["cell_id"] for r in cells.select(F.col("seq").alias("cell_id")).collect()}
    assert 1 <= len(out) <= rides.DEMAND_K and all(r["cell_id"] in ids for r in out)
    assert [r["rank"] for r in sorted(out, key=lambda r: r["rank"])] == list(range(1, len(out) + 1))
    assert len({(r["initial_radius"], r["final_radius"], r["guesses"], r["uncovered_weight"]) for r in out}) == 1


def test_per_fleet_run_matches_separate_runs(spark, sf0001):
    from pyspark.sql import functions as F
    got = {(r["fleet"], r["rank"]): (r["point_id"], r["objective"]) for r in rides.kcenter_per_fleet(spark, sf0001).collect()}
    pts = rides._pickup_points(spark, sf0001, "fleet").filter(F.col("fleet").isNotNull())
    fleets = [r["fleet"] for r in pts.groupBy("fleet").count().filter(F.col("count") > rides.FLEET_Z).collect()]
    want = {}
    for f in fleets:
        rows, obj, _ = rides.coreset_kcenter(pts.filter(F.col("fleet") == f), rides.FLEET_K, rides.FLEET_Z,
                                             rides.FLEET_SHARDS)
        for r in rows:
            want[(f, r["rank"])] = (r["seq"], obj)
    assert got.keys() == want.keys()
    for key in want:
        assert got[key][0] == want[key][0]
        assert got[key][1] == pytest.approx(want[key][1], rel=1e-12)
