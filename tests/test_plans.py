"""Physical plans: pushdown, bounded top-k, no Python and no nested loops."""

import os

from pyspark.sql import functions as F

from popcover.operators import balls, centers as ctr, popularity as pop


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_popularity_plan_is_jvm_only_with_pushdown_and_top_k(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "invoice_lines.parquet"))
    p = plan(pop.top_products(pop.product_popularity(lines, "Arvenia"), 10))
    assert "TakeOrderedAndProject" in p
    assert "Python" not in p
    assert "EqualTo(country,Arvenia)" in p and "GreaterThan(quantity,0)" in p
    assert "description" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_radius_join_is_an_equi_join(spark):
    pts = spark.range(0, 200).select(F.col("id"), (F.col("id") % 17 / 10).alias("x"), (F.col("id") % 13 / 10).alias("y"))
    p = plan(balls.radius_pairs(pts.withColumnRenamed("id", "lid"), pts.withColumnRenamed("id", "rid"), 0.2))
    assert "CartesianProduct" not in p and "NestedLoopJoin" not in p


def test_nearest_center_is_a_narrow_map(spark):
    pts = spark.range(0, 100).select(F.col("id").alias("point_id"), (F.col("id") / 7).alias("x"),
                                     (F.col("id") / 11).alias("y"))
    p = plan(ctr.nearest_centers(pts, [(1, 0.0, 0.0), (2, 5.0, 5.0)]))
    assert "Exchange" not in p and "Join" not in p and "Python" not in p
