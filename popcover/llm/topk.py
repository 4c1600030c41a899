"""Exact top-k inner products by norm-bucketed retrieval.

Vectors are ordered by length and cut into buckets of similar length.  The
longest vectors give every query a first lower bound on its k-th best score.
Against each other bucket the bound becomes a cosine threshold that only
holds there.  Above 1, the bucket is skipped; high thresholds leave a narrow
interval for the coordinate in which the query is strongest, so candidates
outside it are dropped; low ones only drop candidates that are too short.
The products of what remains are computed exactly in integers.

Queries and candidates meet as packed blocks, a few buckets per block of
queries and task, so no row pairs are ever shuffled and what a task holds
does not grow with the tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from popcover.session import cut_lineage

BUCKET_ROWS = 2048
#: From this cosine on, a coordinate interval is narrow enough to pay off.
COORDINATE_COSINE = 0.5
#: Bounds are loosened by this share, so that rounding never drops a tie.
SLACK = 1e-9

#: Candidate buckets that meet a block of queries in one task.
BUCKETS_PER_TASK = 8

_BLOCK = "dims int, longest double, ids binary, vectors binary"


def usable(vector: Column) -> Column:
    """True where a vector and all its components are there and finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~bad, F.lit(False))


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """The ``(id, v)`` rows packed into blocks of equal dimension and similar length."""
    norm = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    keyed = vectors.select("id", "v", F.size("v").alias("dims"), norm.alias("norm"))
    order = [F.col("dims"), F.col("norm").desc(), F.col("id")]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, same in batch.groupby("dims", sort=False):
                for i in range(0, len(same), rows):
                    part = same.iloc[i:i + rows]
                    values = np.array(part["v"].to_list(), dtype=np.int64).reshape(len(part), dims)
                    yield pd.DataFrame({"dims": [dims], "longest": [float(part["norm"].max()) ** 0.5],
                                        "ids": [part["id"].to_numpy(dtype=np.int64).tobytes()], "vectors": [values.tobytes()]})

    return (keyed.repartitionByRange(*order).sortWithinPartitions(*order)
            .select("id", "v", "dims", "norm").mapInPandas(pack, _BLOCK))


def _unpack(block: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(block["ids"], dtype=np.int64)
    return ids, np.frombuffer(block["vectors"], dtype=np.int64).reshape(len(ids), block["dims"])


def _fits_floats(a: np.ndarray, b: np.ndarray) -> bool:
    """True if every product of two rows is exact in floats (53 bits)."""
    return float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1]) < 2.0 ** 53


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        kth = np.partition(scores, len(scores) - k)[len(scores) - k]
        held = np.flatnonzero(scores >= kth)
        return held[np.lexsort((ids[held], -scores[held]))[:k]]
    return np.lexsort((ids, -scores))


def within_reach(x: np.ndarray, strongest: float, cosine: float) -> np.ndarray:
    """Which unit vectors, given one coordinate ``x`` of each, can reach the
    cosine with a unit query whose coordinate there is ``strongest``."""
    rest = np.sqrt(np.maximum(0.0, 1 - x ** 2) * max(0.0, 1 - strongest ** 2))
    return x * strongest + rest >= cosine - SLACK


class Bucket:
    """Candidate vectors of similar length, searched one query at a time."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.norms = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        self.longest = self.norms.max(initial=0.0)
        self.units = vectors / np.where(self.norms, self.norms, 1.0)[:, None]

    def search(self, own: int, query: np.ndarray, length: float, bound: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best candidates that can reach ``bound``."""
        keep = self.ids != own
        if bound > 0:
            if length * self.longest < bound * (1 - SLACK):
                return self.ids[:0], self.ids[:0]
            cosine = bound / (length * self.longest)
            if cosine >= COORDINATE_COSINE:
                at = np.abs(query).argmax()
                keep &= within_reach(self.units[:, at], query[at] / length, cosine)
            else:
                keep &= self.norms * length >= bound * (1 - SLACK)
        held = np.flatnonzero(keep)
        scores = (self.vectors[held] @ query).astype(np.int64)
        best = _best(self.ids[held], scores, k)
        return self.ids[held][best], scores[best]


def search_block(queries: pd.Series, buckets: pd.DataFrame, bounds: np.ndarray, k: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Per query position, ids and scores of its k best in the buckets.

    ``bounds`` holds a score that each query's k-th best overall reaches;
    candidates below it may be left out.
    """
    query_ids, vectors = _unpack(queries)
    lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
    found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in query_ids]
    bounds = bounds.copy()
    for _, block in buckets.sort_values("longest", ascending=False).iterrows():
        ids, rows = _unpack(block)
        exact = np.float64 if _fits_floats(vectors, rows) else np.int64
        bucket, asked = Bucket(ids, rows.astype(exact)), vectors.astype(exact)
        for i, own in enumerate(query_ids):
            new_ids, new_scores = bucket.search(own, asked[i], lengths[i], bounds[i], k)
            if len(new_ids):
                all_ids, scores = np.append(found[i][0], new_ids), np.append(found[i][1], new_scores)
                best = _best(all_ids, scores, k)
                found[i] = all_ids[best], scores[best]
                if len(best) == k:
                    bounds[i] = max(bounds[i], scores[best[-1]])
    return [(i, *f) for i, f in enumerate(found)]


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5, id_col: str = "id", vector_col: str = "vector",
          bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``(query_id, rank, id, score)``: each query's k highest inner products.

    Both tables hold a long id and an array of whole numbers.  A candidate
    with the query's own id is left out; ties go to the smaller id.  Rows
    with a null id, and vectors that are null or hold a null or non-finite
    component, take no part; only vectors of one dimension are compared.  A
    row that is there twice counts twice.  With fewer than k candidates a
    query returns them all; other columns are not read.
    """
    def clean(df: DataFrame) -> DataFrame:
        return df.where(F.col(id_col).isNotNull() & usable(F.col(vector_col))).select(
            F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("v"))

    asked = cut_lineage(_blocks(clean(queries), bucket_rows).withColumn("block", F.monotonically_increasing_id()))
    held = cut_lineage(_blocks(clean(candidates), bucket_rows).withColumn("bucket", F.monotonically_increasing_id()))
    # One bucket per dimension, that of the longest vectors, bounds every query's k-th best from below.
    first = held.groupBy("dims").agg(F.max_by(F.struct("longest", "ids", "vectors"), F.struct("longest", "bucket")).alias("top"))

    def bounded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bounds = []
            for _, row in batch.iterrows():
                top = pd.DataFrame([{"dims": row["dims"], **(row["top"] or {})}]) if row["top"] else pd.DataFrame({"longest": []})
                best = search_block(row, top, np.full(len(row["ids"]) // 8, -np.inf), k)
                bounds.append(np.array([s[-1] if len(s) == k else -np.inf for _, _, s in best]).tobytes())
            yield batch.drop(columns="top").assign(bounds=bounds)

    asked = asked.join(F.broadcast(first), "dims", "left").select(*asked.columns, "top").mapInPandas(
        bounded, f"{_BLOCK}, block long, bounds binary")

    # Every block of queries meets every bucket once: lane by lane, in tasks of a few blocks.
    lanes, shares = max(1, asked.count()), max(1, -(-held.count() // BUCKETS_PER_TASK))
    left = (asked.withColumn("lane", F.pmod(F.xxhash64("block"), F.lit(lanes)))
            .withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))))
    right = (held.withColumn("share", F.pmod(F.xxhash64("bucket"), F.lit(shares)).cast("int"))
             .withColumn("lane", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long")))))

    def meet(asking: pd.DataFrame, buckets: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for _, block in asking.iterrows():
            own = np.frombuffer(block["ids"], dtype=np.int64)
            for i, ids, scores in search_block(block, buckets[buckets["dims"] == block["dims"]],
                                               np.frombuffer(block["bounds"], dtype=np.float64), k):
                rows += [(block["block"], i, own[i], a, b) for a, b in zip(ids, scores)]
        return pd.DataFrame(rows, columns=["block", "place", "query_id", "id", "score"])

    found = left.groupBy("lane", "share").cogroup(right.groupBy("lane", "share")).applyInPandas(
        meet, "block long, place int, query_id long, id long, score long")
    best_first = Window.partitionBy("block", "place").orderBy(F.col("score").desc(), "id")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
