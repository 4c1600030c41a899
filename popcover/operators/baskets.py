"""Products that share buyers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from popcover.operators.indexing import with_row_index
from popcover.session import cut_lineage

#: Products in one tile; two tiles' products are counted against each other in one table.
PART = 512
#: About how many customers are counted in one table.
CUSTOMERS = 1 << 18
#: Products of a customer that meet one by one at most; more are multiplied as rows of a matrix.
_FEW = 1024


def _add(counts: np.ndarray, a: pa.ListArray, b: pa.ListArray) -> None:
    """Count, for each place in ``a`` and each in ``b``, the rows that hold both."""
    (left, n_left), (right, n_right) = ((x.flatten().to_numpy().astype(np.int64), x.value_lengths().to_numpy().astype(np.int64)) for x in (a, b))
    many = n_left * n_right > _FEW
    if many.any():
        rows = np.cumsum(many) - 1
        ones = []
        for places, sizes in ((left, n_left), (right, n_right)):
            matrix = np.zeros((int(many.sum()), len(counts)), dtype=np.float32)
            inside = np.repeat(many, sizes)
            matrix[np.repeat(rows, sizes)[inside], places[inside]] = 1
            ones.append(matrix)
        counts += (ones[0].T @ ones[1]).astype(np.int64)
    # Each place on the left meets the row's places on the right, one after another.
    meets = np.repeat(np.where(many, 0, n_right), n_left)
    first = np.repeat(np.cumsum(n_right) - n_right, n_left)
    nth = np.arange(meets.sum()) - np.repeat(np.cumsum(meets) - meets, meets)
    pairs = np.repeat(left, meets) * len(counts) + right[np.repeat(first, meets) + nth]
    if len(pairs):
        counts += np.bincount(pairs, minlength=counts.size).reshape(counts.shape)


def _meetings(bought: DataFrame, customers: int) -> DataFrame:
    """``(a, b, n)``: the customers who bought both products, for ``a < b``.

    ``bought`` holds distinct ``(customer_id, id)`` with ids from 0 without gaps.
    A customer's products are noted by tile, and every two tiles have a table of
    counts of their own.  So customers who buy nearly everything cost a row for
    two tiles, not one for two products.
    """
    part, groups = PART, customers // CUSTOMERS + 1
    tiles = (bought.groupBy("customer_id", F.floor(F.col("id") / part).alias("tile"))
             .agg(F.collect_list((F.col("id") % part).cast("int")).alias("places")))
    left, right = (tiles.select("customer_id", F.col("tile").alias(t), F.col("places").alias(p)) for t, p in ("ia", "jb"))
    key = ["i", "j", "g"]
    both = left.join(right, "customer_id").where("i <= j").select("i", "j", F.pmod(F.hash("customer_id"), F.lit(groups)).alias("g"), "a", "b")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, counts = None, np.zeros((part, part), dtype=np.int64)

        def found() -> pa.RecordBatch:
            i, j, _ = now
            a, b = np.nonzero(np.triu(counts, 1) if i == j else counts)
            return pa.RecordBatch.from_arrays([pa.array(i * part + a), pa.array(j * part + b), pa.array(counts[a, b])], ["a", "b", "n"])

        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in key], axis=1)
            starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)])) if len(keys) else []
            for start, end in zip(starts, [*starts[1:], len(keys)]):
                if now != tuple(keys[start].tolist()):
                    if now is not None:
                        yield found()
                    now = tuple(keys[start].tolist())
                    counts[:] = 0
                _add(counts, batch.column("a")[start:end], batch.column("b")[start:end])
        if now is not None:
            yield found()

    # A set number of tasks, since few bytes make much work here.
    tasks = int(bought.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = both.repartition(tasks, *key).sortWithinPartitions(*key).mapInArrow(count, "a long, b long, n long")
    return counted.groupBy("a", "b").agg(F.sum("n").alias("n")) if groups > 1 else counted


def bought_together(pairs: DataFrame, partners: int, min_shared: int) -> DataFrame:
    """``(product_id, rank, partner_id, shared, similarity)``: each product's
    partners with the most similar buyers.

    ``pairs`` holds distinct ``(product_id, customer_id)``.  ``similarity`` is the
    number of customers who bought both products divided by those who bought
    either; partners sharing fewer than ``min_shared`` are left out, and ties go
    to the first ``partner_id``.
    """
    if partners < 1 or min_shared < 1:
        raise ValueError("partners and min_shared must be at least 1")
    pairs = cut_lineage(pairs)
    products = cut_lineage(with_row_index(pairs.groupBy("product_id").agg(F.count("*").alias("buyers"))
                                          .where(F.col("buyers") >= min_shared), [F.col("product_id")], "id"))
    bought = pairs.join(products, "product_id").select("customer_id", "id")
    found = _meetings(bought, pairs.select("customer_id").distinct().count()).withColumnRenamed("n", "shared")
    found = found.where(F.col("shared") >= min_shared)
    for side in "ab":
        found = found.join(products.select(F.col("id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in ("product_id", "buyers")]), side)
    both = found.withColumn("similarity", F.col("shared") / (F.col("buyers_a") + F.col("buyers_b") - F.col("shared")))
    ways = F.inline(F.array(*[F.struct(F.col(f"product_id_{a}").alias("product_id"), F.col(f"product_id_{b}").alias("partner_id"))
                              for a, b in ("ab", "ba")]))
    best = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "partner_id")
    return (both.select(ways, "shared", "similarity").withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= partners).select("product_id", "rank", "partner_id", "shared", "similarity"))
