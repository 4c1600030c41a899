"""Jobs on embedding vectors: points of any dimension.

Each job takes ``(spark, data_dir)`` and reads ``<data_dir>/embeddings.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popcover.functions import geometry
from popcover.operators import traversal
from popcover.sources.tables import read_table

DIMENSION, SHARDS = 64, 4
#: Clusters and outliers that a later clustering of the representatives may ask for.
K, Z = 20, 10


def vector_coreset(vectors: DataFrame, size: int, shards: int, dimension: int, id_col: str = "vec_id",
                   vector_col: str = "embedding") -> DataFrame:
    """``(shard, rank, id_col, weight, radius)``: up to ``size`` representatives
    of every shard, by farthest-first traversal.

    The shard is the id modulo ``shards``.  ``weight`` counts the vectors that
    are nearest to the representative, and ``radius`` is the largest distance
    of one of them.  Vectors that are null, of another length or not finite
    throughout are left out.
    """
    if shards < 1:
        raise ValueError("the number of shards must be at least 1")
    usable = vectors.where(geometry.is_usable_point(F.col(vector_col), dimension)).select(
        F.col(id_col).alias("seq"), F.col(vector_col).cast("array<double>").alias("point"))
    chosen = traversal.spread_points(usable, [size], F.pmod("seq", F.lit(shards)))
    return chosen.select(F.col("grp").cast("int").alias("shard"), "rank", F.col("seq").alias(id_col), "weight", "radius")


def embedding_coreset(spark: SparkSession, data_dir: str) -> DataFrame:
    """31 weighted representatives of the embeddings in each of 4 shards."""
    return vector_coreset(read_table(spark, data_dir, "embeddings"), K + Z + 1, SHARDS, DIMENSION)
