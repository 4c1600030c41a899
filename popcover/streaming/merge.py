"""A who-bought-what table kept current by merging daily batches.

The stored table is keyed by ``(country, product_id, customer_id)`` with the
first and last purchase time of each key.  A batch is folded in with
``min``/``max`` per key, so merging the same batch twice, or a batch with
repeated rows, leaves the table unchanged, and a late row can move
``first_bought`` earlier.  Batches are merged step by step, in runs per batch id
(see :func:`popcover.streaming.sinks.merge_run`), so a day's merge doesn't write
the whole table again and a replay rebuilds the same run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from popcover.operators import popularity as pop
from popcover.streaming.sinks import merge_run, read_runs

BUYER_KEYS = ["country", "product_id", "customer_id"]
BUYER_SCHEMA = (
    "country string, product_id string, customer_id bigint, first_bought timestamp_ntz, last_bought timestamp_ntz"
)


def _purchases(lines: DataFrame) -> DataFrame:
    """The batch's purchase rows, each as a key bought once."""
    return pop.purchase_rows(lines).select(
        *BUYER_KEYS, F.col("invoice_date").alias("first_bought"), F.col("invoice_date").alias("last_bought"))


def _fold(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*BUYER_KEYS).agg(
        F.min("first_bought").alias("first_bought"), F.max("last_bought").alias("last_bought")
    )


def merge_batch(lines: DataFrame, table: str, batch_id: int) -> None:
    """Merge batch ``batch_id`` of invoice lines into ``table``."""
    merge_run(_purchases(lines), table, batch_id, BUYER_SCHEMA, _fold)


def run_merge(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge every micro-batch of a stream of invoice lines into ``table``."""
    w = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, i: merge_batch(df, table, i)
    )
    return (w.trigger(availableNow=True) if available_now else w).start()


def current_buyers(spark: SparkSession, table: str) -> DataFrame:
    return read_runs(spark, table, BUYER_SCHEMA, _fold)


# SQL statement of the merged table after every batch, for checks in DuckDB.
BUYER_PAIRS_BY_COUNTRY_SQL = """
SELECT country, product_id, customer_id, min(invoice_date) AS first_bought, max(invoice_date) AS last_bought
FROM invoice_lines WHERE quantity > 0 AND customer_id IS NOT NULL
GROUP BY country, product_id, customer_id
"""
