"""Whole clustering jobs over GPS trace files.

Trace lines are parsed into points (invalid lines are quarantined), each
point is numbered ``n = 0, 1, ...`` in ``(file_name, line_no)`` order --
without a one-task window, see :mod:`popcover.operators.indexing` -- and
the number defines "first", "earliest" and the shard ``n mod L``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popcover.operators import centers as ctr, kcenter
from popcover.operators.indexing import with_row_index
from popcover.plans.rides import weighted_coreset
from popcover.session import checkpoint_root, list_subdirs, path_exists, scratch_path
from popcover.sources.tables import read_table
from popcover.sources.traces import (
    classify_trace_lines, trace_file_rejects, trace_points, trace_rejects, write_trace_tables,
)

REPORT_K, REPORT_Z, REPORT_SHARDS = 8, 50, 16
SHARDS_AT_ONCE = 8

_TRACE_SPLIT = r"""
WITH split AS (
  SELECT file_name, line_no, line,
         list_transform(string_split(regexp_replace(regexp_replace(line, '\r$', ''), ',+$', ''), ','),
                        lambda v: trim(v)) AS f
  FROM pickup_files),
classified AS (
  SELECT *, list_transform(f, lambda v: CASE WHEN regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                                        THEN try_cast(v AS DOUBLE) END) AS v,
         CASE WHEN len(f) <> 2 THEN 'field_count'
              WHEN NOT list_bool_and(list_transform(f, lambda v: regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')))
                THEN 'number' END AS reason
  FROM split)
"""

PARSE_PICKUP_FILES_SQL = _TRACE_SPLIT + "SELECT file_name, line_no, v AS point FROM classified WHERE reason IS NULL"
PICKUP_LINE_REJECTS_SQL = _TRACE_SPLIT + (
    "SELECT file_name, line_no, line, reason FROM classified WHERE reason IS NOT NULL"
)


def parse_pickup_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of the well-formed GPS trace lines, read back from the stored
    point table; the other lines go to a reject table beside it."""
    folder = scratch_path(spark, "parse_pickup_files")
    write_trace_tables(read_table(spark, data_dir, "pickup_files"), f"{folder}/points", f"{folder}/rejects")
    return spark.read.parquet(f"{folder}/points")


def pickup_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """GPS trace lines that are not a finite two-value point, with the reason."""
    return trace_file_rejects(read_table(spark, data_dir, "pickup_files"))


def numbered_points(lines: DataFrame, reject_path: str) -> DataFrame:
    """Parse trace lines, store the rejects, and number the points.

    Returns ``(file_name, line_no, point, seq, x, y)`` with ``seq`` the
    0-based position in ``(file_name, line_no)`` order, materialised in the
    checkpoint folder so every later pass sees the same numbering.
    """
    staged = classify_trace_lines(lines).persist()
    try:
        trace_rejects(staged).write.mode("overwrite").parquet(reject_path)
        pts = trace_points(staged)
        numbered = with_row_index(pts, [F.col("file_name"), F.col("line_no")], "seq")
    finally:
        staged.unpersist()
    return numbered.withColumn("x", F.col("point").getItem(0)).withColumn("y", F.col("point").getItem(1))


def _check(k: int, z: int, n: int) -> None:
    kcenter.check_parameters(k, z, 0.0)
    if z >= n:
        raise ValueError(f"z = {z} must be below the number of points ({n})")


def direct_report_from_lines(lines: DataFrame, out_dir: str, k: int = REPORT_K, z: int = REPORT_Z) -> DataFrame:
    """Direct k-center (weight 1, alpha 0) over all valid trace points.

    Stores rejects under ``out_dir/rejects`` and the centers with the run
    figures under ``out_dir/centers``.
    """
    spark = lines.sparkSession
    pts = numbered_points(lines, os.path.join(out_dir, "rejects"))
    n = pts.count()
    _check(k, z, n)
    sol = kcenter.solve(pts.select("seq", "x", "y", F.lit(1).cast("long").alias("weight")), k, z, 0.0)
    cs = [(i, x, y) for i, (_, x, y) in enumerate(sol.centers, start=1)]
    obj = float(ctr.objective(pts, cs, z).collect()[0]["objective"])
    picked = spark.createDataFrame([(i, s) for i, (s, _, _) in enumerate(sol.centers, start=1)], "rank int, seq long")
    out = (
        F.broadcast(picked).join(pts, "seq")
        .select("rank", "file_name", "line_no", "point",
                F.lit(sol.initial_radius).alias("initial_radius"), F.lit(sol.final_radius).alias("final_radius"),
                F.lit(sol.guesses).alias("guesses"), F.lit(obj).alias("objective"))
    )
    path = os.path.join(out_dir, "centers")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def direct_kcenter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct k-center report (k = 8, z = 50) from the GPS trace files."""
    return direct_report_from_lines(read_table(spark, data_dir, "pickup_files"),
                                    scratch_path(spark, "direct_kcenter_report"))


def finished_shards(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder of each shard's coreset that was written to its end."""
    tries = [f"{path}/{shard}/{run}" for shard in list_subdirs(spark, path) for run in list_subdirs(spark, f"{path}/{shard}")]
    return {int(t.split("/")[-2]): t for t in sorted(tries) if path_exists(spark, f"{t}/_SUCCESS")}


def stored_coreset(points: DataFrame, size: int, shards: int, path: str) -> DataFrame:
    """Per-shard coresets kept under ``path``, one folder per shard and try.

    Shards are traversed a few at a time and each is stored on its own.  Those
    finished by an earlier, interrupted run of the same job are read back;
    only the missing ones are traversed.
    """
    spark = points.sparkSession
    run = uuid.uuid4().hex

    missing = sorted(set(range(shards)) - set(finished_shards(spark, path)))
    for at in range(0, len(missing), SHARDS_AT_ONCE):
        some = missing[at:at + SHARDS_AT_ONCE]
        core = weighted_coreset(points.filter(F.pmod(F.col("seq"), F.lit(shards)).isin(some)), size, shards)
        for shard in some:
            core.filter(F.col("shard") == shard).write.parquet(f"{path}/{shard}/{run}")
    return spark.read.schema("rank int, seq long, x double, y double, weight long, shard int").parquet(
        *finished_shards(spark, path).values())


def coreset_folder(lines: DataFrame, size: int, shards: int) -> str:
    """Where the coreset of exactly these lines is kept between runs."""
    count, mark = lines.agg(F.count("*"), F.bit_xor(F.xxhash64("file_name", "line_no", "line"))).first()
    return os.path.join(checkpoint_root(lines.sparkSession), "coresets", f"{count}-{(mark or 0) % (1 << 64):016x}-{size}-{shards}")


def coreset_report_from_lines(lines: DataFrame, out_dir: str, k: int = REPORT_K, z: int = REPORT_Z,
                              shards: int = REPORT_SHARDS) -> DataFrame:
    """Two-round k-center over all valid trace points.

    Round 1 keeps each shard's weighted coreset in the checkpoint folder,
    where a restarted run over the same lines finds it; round 2 solves the coreset (ordered by shard, then choice) with
    alpha 2; the centers are scored on every valid point.
    """
    spark = lines.sparkSession
    if shards < 1:
        raise ValueError("L must be at least 1")
    pts = numbered_points(lines, os.path.join(out_dir, "rejects"))
    n = pts.count()
    _check(k, z, n)
    core = stored_coreset(pts.select("seq", "x", "y"), k + z + 1, shards, coreset_folder(lines, k + z + 1, shards))
    total = core.agg(F.sum("weight")).collect()[0][0]
    if int(total or 0) != n:
        raise RuntimeError(f"coreset weights sum to {total}, not to the {n} points")
    m = k + z + 1
    ordered = core.select((F.col("shard").cast("long") * F.lit(m) + F.col("rank") - 1).alias("seq"),
                          F.col("seq").alias("orig"), "x", "y", "weight")
    sol = sorted(kcenter.solve_bounded(ordered.drop("orig"), k, z, 2.0).collect(), key=lambda r: r["rank"])
    back = {int(r["seq"]): int(r["orig"]) for r in ordered.select("seq", "orig").collect()}
    cs = [(r["rank"], r["x"], r["y"]) for r in sol]
    obj = float(ctr.objective(pts, cs, z).collect()[0]["objective"])
    picked = spark.createDataFrame([(r["rank"], back[int(r["seq"])]) for r in sol], "rank int, seq long")
    first = sol[0]
    out = (
        F.broadcast(picked).join(pts, "seq")
        .select("rank", "file_name", "line_no", "point", F.lit(n).cast("bigint").alias("n_points"),
                F.lit(float(first["initial_radius"])).alias("initial_radius"),
                F.lit(float(first["final_radius"])).alias("final_radius"),
                F.lit(int(first["guesses"])).alias("guesses"), F.lit(obj).alias("objective"))
    )
    path = os.path.join(out_dir, "centers")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def coreset_kcenter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-round k-center report (k = 8, z = 50, L = 16) from the GPS trace files."""
    return coreset_report_from_lines(read_table(spark, data_dir, "pickup_files"),
                                     scratch_path(spark, "coreset_kcenter_report"))
