"""Reading the Parquet tables a job works on.

Each table is one Parquet dataset ``<folder>/<name>.parquet``.  Reads are
lazy, so filters and column choices made later reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
