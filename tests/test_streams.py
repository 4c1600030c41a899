"""Streams over made-up rows that arrive again in later batches and after a restart."""

import os

from popcover.streaming import popularity


def arrive(spark, folder, rows, schema):
    """Add ``rows`` as one file; the stream takes one file at a time."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def no_state(query):
    """Nothing that grows with the stream is held in memory."""
    query.awaitTermination()
    return query.recentProgress and not any(p.stateOperators for p in query.recentProgress)


def test_weekly_buyers_count_once(spark, tmp_path):
    schema = "product_id string, customer_id bigint, quantity bigint, invoiced string, loaded string"
    landed, out, progress = (str(tmp_path / n) for n in ("landed", "out", "progress"))
    a = [("p", 1, 1, "2024-01-02", "2024-01-03"), ("p", 2, 1, "2024-01-09", "2024-01-16"), ("q", 1, 1, "2024-01-02", "2024-01-10")]
    b = [("p", 3, 2, "2024-01-07", "2024-01-08"), ("p", 1, 5, "2024-01-04", "2024-01-08"), ("p", 4, -1, "2024-01-04", "2024-01-08")]
    for rows in (a, b + a[:1], b):
        arrive(spark, landed, rows, schema)
        source = stream(spark, landed, schema).selectExpr(
            "product_id", "customer_id", "quantity", "CAST(invoiced AS TIMESTAMP_NTZ) AS invoice_date", "CAST(loaded AS TIMESTAMP) AS loaded_at")
        assert no_state(popularity.run_weekly_late_cut(source, out, progress))
    found = [(str(r["week_start"]), r["product_id"], r["popularity"]) for r in popularity.current_weekly(spark, out).collect()]
    assert sorted(found) == [("2024-01-01", "p", 2), ("2024-01-08", "p", 1)]
