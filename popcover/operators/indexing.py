"""Dense 1-based positions in a global order without a one-task window.

``row_number()`` over a window with no partition moves every row into one
task.  Instead the rows are range-partitioned on the order, sorted inside
each partition and checkpointed so the split is fixed; each row's position
is then the number of rows in earlier partitions (a small list collected
per partition, not per row) plus its place inside its own partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from popcover.session import cut_lineage

_POS_BITS = 33  # monotonically_increasing_id keeps the partition above bit 33


def _numbered(df: DataFrame, order: list[Column], position_col: str,
              partitions: int | None = None) -> DataFrame:
    """``df`` plus ``position_col``, the 1-based place of each row as ``bigint``.

    ``order`` must be a total order (no two rows equal on it), so that the
    numbering is the same however the rows are split.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = cut_lineage(df.repartitionByRange(n, *order).sortWithinPartitions(*order))
    tagged = staged.withColumn("_mid", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_mid"), _POS_BITS)
    counts = dict(
        (int(r[0]), int(r[1]))
        for r in tagged.groupBy(part.alias("p")).count().collect()
    )
    offsets, running = [], 0
    for p in range(max(counts) + 1 if counts else 0):
        offsets.append(running)
        running += counts.get(p, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets] or [F.lit(0).cast("bigint")]),
                          (part + 1).cast("int"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    return tagged.withColumn(position_col, offset + local + 1).drop("_mid")


def with_position(df: DataFrame, order: list[Column], position_col: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """``df`` plus ``position_col``: the 1-based ``int`` place in ``order``, for
    listings of at most 2,147,483,647 rows."""
    return _numbered(df, order, position_col, partitions).withColumn(position_col, F.col(position_col).cast("int"))


def with_row_index(df: DataFrame, order: list[Column], index_col: str = "n",
                   partitions: int | None = None) -> DataFrame:
    """``df`` plus a 0-based ``bigint`` index in ``order``."""
    out = _numbered(df, order, "_pos1", partitions)
    return out.withColumn(index_col, F.col("_pos1") - 1).drop("_pos1")
