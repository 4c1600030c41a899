"""Representatives of vectors of any dimension, against NumPy one step at a time."""

import math

import duckdb
import numpy as np
import pytest

from popcover.plans import vectors


def naive(rows, size, shards, dimension):
    found = []
    usable = sorted((i, v) for i, v in rows if v is not None and len(v) == dimension and all(x is not None and math.isfinite(x) for x in v))
    for shard in range(shards):
        own = [(i, v) for i, v in usable if i % shards == shard]
        if not own:
            continue
        at = np.array([v for _, v in own], dtype=np.float64)
        chosen, to = [0], [np.sqrt(((at - at[0]) ** 2).sum(axis=1))]
        while len(chosen) < size and np.min(to, axis=0).max() > 0:
            chosen.append(int(np.min(to, axis=0).argmax()))
            to.append(np.sqrt(((at - at[chosen[-1]]) ** 2).sum(axis=1)))
        owner, d = np.argmin(to, axis=0), np.min(to, axis=0)
        found += [(shard, k + 1, own[i][0], int((owner == k).sum()), float(d[owner == k].max())) for k, i in enumerate(chosen)]
    return found


def check(got, want):
    got = sorted(map(tuple, got))
    assert [r[:4] for r in got] == [r[:4] for r in want]
    assert [r[4] for r in got] == pytest.approx([r[4] for r in want])


@pytest.mark.parametrize("dimension, decimals, size", [(1, 0, 9), (3, 1, 25), (20, 6, 12)])
def test_any_dimension(spark, dimension, decimals, size):
    """Few decimals give ties and repeated vectors; some vectors cannot be used."""
    r = np.random.default_rng(dimension)
    rows = [(i, np.round(v, decimals).tolist()) for i, v in enumerate(r.normal(0, 2, (400, dimension)))]
    rows += [(900, None), (901, []), (902, [math.nan] * dimension), (903, [1.0] * (dimension + 1)), (904, [None] * dimension), (905, [math.inf] * dimension)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    check(vectors.vector_coreset(df, size, 3, dimension).collect(), naive(rows, size, 3, dimension))
    assert vectors.vector_coreset(df.limit(0), size, 3, dimension).collect() == []


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_embeddings(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = duckdb.sql(f"SELECT DISTINCT vec_id, embedding FROM '{path}/embeddings.parquet'").fetchall()
    check(vectors.embedding_coreset(spark, path).collect(), naive(rows, 31, 4, 64))
