"""Weekly depot plans against a plain version, and what a second run rebuilds."""

import math
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pytest

from popcover.plans import rolling
from tests.test_kcenter import naive_solve

START = datetime(2025, 3, 6, tzinfo=UTC)
SCHEMA = "point_id long, recorded_at timestamp, fleet string, point array<double>"


def made_up_pickups(days: int, most: int) -> list[tuple]:
    """Made-up pickups on a coarse grid, so that distances tie and places repeat; some days have none."""
    r = np.random.default_rng(days)
    rows = []
    for day in range(days):
        for _ in range(int(r.integers(0, most)) if day % 5 else 0):
            at = START + timedelta(days=day, seconds=int(r.integers(0, 86400)))
            rows.append((int(r.integers(0, 10)) + 10 * len(rows), at, "a", np.round(r.normal(0, 4, 2)).tolist()))
    return rows


def naive_coreset(own: list[tuple], size: int) -> list[tuple]:
    own = sorted(own)
    chosen = [own[0]]
    while len(chosen) < size:
        gaps = [min(math.dist(p, c) for _, c in chosen) for _, p in own]
        if max(gaps) == 0:
            break
        chosen.append(own[gaps.index(max(gaps))])
    weights = [0] * len(chosen)
    for _, p in own:
        gaps = [math.dist(p, c) for _, c in chosen]
        weights[gaps.index(min(gaps))] += 1
    return [(i, p, w) for (i, p), w in zip(chosen, weights)]


def naive_plans(rows: list[tuple], k: int, z: int) -> list[tuple]:
    days: dict[date, list] = {}
    for i, at, _, p in set((i, at, f, tuple(p)) for i, at, f, p in rows):
        days.setdefault(at.date(), []).append((i, p))
    cores = {day: naive_coreset(own, k + z + 1) for day, own in days.items()}
    found = []
    for monday in (min(days) + timedelta(days=n) for n in range((max(days) - min(days)).days + 30)):
        window = [monday - timedelta(days=n) for n in range(28, 0, -1) if monday - timedelta(days=n) in days]
        pickups = [p for day in window for _, p in days[day]]
        if monday.weekday() or len(pickups) <= z:
            continue
        core = [c for day in window for c in cores[day]]
        *_, centers = naive_solve([p for _, p, _ in core], [w for *_, w in core], k, z, 2.0)
        gaps = sorted((min(math.dist(p, core[c][1]) for c in centers) for p in pickups), reverse=True)
        found += [(monday, rank, core[c][0], pytest.approx(gaps[z])) for rank, c in enumerate(centers, 1)]
    return found


def stored_days(spark, path, k, z) -> list[date]:
    table = rolling.stored_coresets(spark, f"{path}/{rolling.FORMAT}-{k + z + 1}")
    return sorted(r["day"] for r in table.select("day", "mark").distinct().collect())


def test_plans_and_reruns(spark, tmp_path):
    k, z, path = 2, 3, str(tmp_path)
    rows = made_up_pickups(47, 9)
    odd = [(90001, START, "a", None), (90002, START, "a", [1.0]), (90003, START, "a", [math.nan, 1.0]), (90004, None, "a", [1.0, 1.0]),
           (None, START, "a", [1.0, 1.0])]

    def plans(some):
        df = spark.createDataFrame(some, SCHEMA).repartition(3)
        return sorted(map(tuple, rolling.roll_plans(df, path, k, z).collect()))

    want = naive_plans(rows, k, z)
    assert len({r[0] for r in want}) > 8
    assert plans(rows + rows[:20] + odd) == want
    days = stored_days(spark, path, k, z)
    assert days == sorted({at.date() for _, at, _, _ in rows})

    assert plans(rows[::-1]) == want
    assert stored_days(spark, path, k, z) == days

    late = (-7, START + timedelta(days=11, hours=23), "a", [30.0, 30.0])
    assert plans([*rows, late]) == naive_plans([*rows, late], k, z)
    assert stored_days(spark, path, k, z) == sorted([*days, late[1].date()])


def test_few_pickups_have_no_plan(spark, tmp_path):
    rows = [(i, START, "a", [float(i), 0.0]) for i in range(3)]
    for some in (rows, []):
        assert rolling.roll_plans(spark.createDataFrame(some, SCHEMA), str(tmp_path), 2, 3).collect() == []


def test_objectives_hand_on_few_distances(spark):
    # Made-up pickups on a line, all on one Tuesday, and a depot at its start in two of their plans.
    points = spark.range(500).selectExpr("DATE'2025-03-04' AS day", "id AS point_id", "CAST(id AS DOUBLE) AS x", "0D AS y").repartition(3)
    plans = spark.sql("SELECT explode(array(DATE'2025-03-10', DATE'2025-03-31')) AS plan_date, 1 AS rank, 0L AS point_id, 0D AS x, 0D AS y")
    found = rolling.plan_objectives(points, plans, z=4)
    assert {(str(r["plan_date"]), r["objective"]) for r in found.collect()} == {("2025-03-10", 495.0), ("2025-03-31", 495.0)}
    assert "Generate" not in found._jdf.queryExecution().executedPlan().toString()  # no copy of a pickup for each plan
