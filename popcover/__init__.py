"""popcover: product popularity and outlier-tolerant k-center clustering on Spark.

Two families of DataFrame operators live here:

* product popularity over invoice logs -- purchases, distinct buyer pairs,
  distinct-customer popularity, rankings, approximate sketches, and the
  parsing of landed invoice text files;
* k-center clustering with outliers over 2-D point sets -- point cleaning,
  distances to center sets, radius joins, farthest-first traversal,
  weighted coresets and the radius-doubling greedy solver.

Every operator takes and returns DataFrames; ready-made jobs that read a
folder of Parquet tables live in :mod:`popcover.plans`, and streaming
versions in :mod:`popcover.streaming`.
"""

__version__ = "0.1.0"
