"""Distinct-customer popularity maintained continuously from an invoice stream.

Exact distinct counting is kept in Spark's state store: the stream is
reduced to distinct ``(product, customer)`` pairs (stateful
de-duplication, so a repeated delivery or a restart never counts twice),
then counted per product in update mode.  Each micro-batch's changed
counts are merged into a versioned table (see
:func:`popcover.streaming.sinks.merge_snapshot`), whose newest version is
the current answer.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from popcover.operators import popularity as pop
from popcover.streaming.sinks import merge_snapshot, read_batches, read_version, write_batch, write_version

POPULARITY_SCHEMA = "product_id string, popularity bigint"
RANKING_SCHEMA = "rank int, product_id string, popularity bigint"
WEEKLY_SCHEMA = "week_start date, product_id string, popularity bigint"
BUYERS_SCHEMA = "week_start date, product_id string, customer_id bigint"


def _start(df: DataFrame, batch, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(batch)
    return (w.trigger(availableNow=True) if available_now else w).start()


def popularity_counts(lines: DataFrame) -> DataFrame:
    """Streaming ``(product_id, popularity)`` from a stream of invoice lines."""
    pairs = pop.purchase_rows(lines).select("product_id", "customer_id").dropDuplicates(["product_id", "customer_id"])
    return pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("popularity"))


def run_popularity(lines: DataFrame, out_dir: str, checkpoint: str, top_h: int | None = None,
                   available_now: bool = True) -> StreamingQuery:
    """Keep ``out_dir/popularity`` (and, with ``top_h``, ``out_dir/ranking``) current."""
    pop_t, rank_t = os.path.join(out_dir, "popularity"), os.path.join(out_dir, "ranking")

    def batch(changes: DataFrame, batch_id: int) -> None:
        merge_snapshot(changes, pop_t, batch_id, ["product_id"], POPULARITY_SCHEMA)
        if top_h is not None:
            current = read_version(changes.sparkSession, pop_t, POPULARITY_SCHEMA)
            ranked = pop.top_products(current, top_h).select(
                "rank", "product_id", F.col("popularity").cast("bigint").alias("popularity"))
            write_version(ranked, rank_t, batch_id)

    return _start(popularity_counts(lines), batch, checkpoint, available_now)


def current_popularity(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_version(spark, os.path.join(out_dir, "popularity"), POPULARITY_SCHEMA)


def current_ranking(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_version(spark, os.path.join(out_dir, "ranking"), RANKING_SCHEMA)


# Rows count only when they reach the store at most this long after their
# invoice time.
LATE_CUT_DAYS = 7


def invoice_instant(ts_ntz) -> "F.Column":
    """An invoice time without zone read as UTC, as an instant."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), ts_ntz).cast("timestamp")


def run_weekly_late_cut(lines: DataFrame, out_dir: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Weekly popularity from a stream, ignoring rows loaded too late.

    A purchase row counts when ``loaded_at`` is at most seven days after
    its invoice time; the others are appended to ``out_dir/too_late``.  The
    cut depends on each row alone, so the answer does not depend on how
    rows are batched.

    Each batch's buyers are kept in ``out_dir/buyers``.  A batch counts its own
    weeks anew from them, so its cost follows those weeks and not the whole log.
    """
    weekly_t, late_t, buyers_t = (os.path.join(out_dir, n) for n in ("weekly", "too_late", "buyers"))
    rows = pop.purchase_rows(lines).withColumn(
        "_late", F.col("loaded_at") > invoice_instant(F.col("invoice_date")) + F.expr(f"INTERVAL {LATE_CUT_DAYS} DAYS")
    )
    kept = pop.with_week_start(rows.filter(~F.col("_late")))

    def batch(rows: DataFrame, batch_id: int) -> None:
        buyers = rows.distinct().persist()
        try:
            write_batch(buyers, buyers_t, batch_id)
            weeks = buyers.agg(F.min("week_start").alias("first"), F.max("week_start").alias("last")).first()
            earlier = (read_batches(rows.sparkSession, buyers_t, BUYERS_SCHEMA, before=batch_id)
                       .where(F.col("week_start").between(F.lit(weeks["first"]), F.lit(weeks["last"]))))
            counts = (earlier.unionByName(buyers).distinct()
                      .groupBy("week_start", "product_id").agg(F.count(F.lit(1)).alias("popularity")))
            merge_snapshot(counts, weekly_t, batch_id, ["week_start", "product_id"], WEEKLY_SCHEMA)
        finally:
            buyers.unpersist()

    late_q = (
        rows.filter(F.col("_late")).drop("_late").writeStream
        .option("checkpointLocation", checkpoint + "-late")
        .foreachBatch(lambda df, i: write_batch(df, late_t, i))
    )
    late_q = (late_q.trigger(availableNow=True) if available_now else late_q).start()
    main_q = _start(kept.select("week_start", "product_id", "customer_id"), batch, checkpoint, available_now)
    if available_now:
        late_q.awaitTermination()
    return main_q


def current_weekly(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_version(spark, os.path.join(out_dir, "weekly"), WEEKLY_SCHEMA)


# SQL statement of the final weekly table, for checks in DuckDB.
WEEKLY_LATE_CUT_SQL = f"""
SELECT CAST(date_trunc('week', invoice_date) AS DATE) AS week_start, product_id,
       count(DISTINCT customer_id) AS popularity
FROM invoice_lines
WHERE quantity > 0 AND customer_id IS NOT NULL
  AND loaded_at <= (invoice_date AT TIME ZONE 'UTC') + INTERVAL {LATE_CUT_DAYS} DAY
GROUP BY 1, 2
"""
