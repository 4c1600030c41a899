"""Whole clustering reports from trace files: restart of the coreset step."""

import glob
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from popcover.plans import traces
from tests.test_kcenter import random_points


def test_stored_coreset_redoes_only_missing_shards(spark):
    pts = random_points(11, 400)
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(pts)], "seq long, x double, y double")
    fresh_path = os.path.join(tempfile.mkdtemp(prefix="coreset-"), "fresh")
    fresh = sorted(tuple(r) for r in traces.stored_coreset(df, 9, 4, fresh_path).collect())
    # An interrupted run finished shards 0 and 2 and broke off while it wrote shard 1.
    part_path = os.path.join(tempfile.mkdtemp(prefix="coreset-"), "part")
    for shard in (0, 1, 2):
        shutil.copytree(os.path.join(fresh_path, str(shard)), os.path.join(part_path, str(shard)))
    for mark in glob.glob(os.path.join(part_path, "1", "*", "_SUCCESS")):
        os.remove(mark)
    resumed = sorted(tuple(r) for r in traces.stored_coreset(df, 9, 4, part_path).collect())
    assert resumed == fresh
    assert [len(os.listdir(os.path.join(part_path, str(s)))) for s in range(4)] == [1, 2, 1, 1]
    assert sum(r[4] for r in fresh) == 400
