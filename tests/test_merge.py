"""The buyer table merged from many batches."""

import os
import tempfile

from popcover.streaming import merge


def test_batches_are_merged_in_runs(spark):
    """Early batches aren't written again with every later one, and replays change nothing."""
    table = os.path.join(tempfile.mkdtemp(prefix="merge-runs-"), "buyers")
    rows = [("Arvenia", f"P{i}", i % 3, 1, f"2025-01-{i + 1:02d} 10:00:00") for i in range(18)]
    rows += [("Arvenia", "P0", 0, 1, "2025-02-01 10:00:00"), ("Arvenia", "P9", 0, 1, "2024-12-01 10:00:00")]
    schema = "country string, product_id string, customer_id long, quantity long, day string"
    lines = spark.createDataFrame(rows, schema).selectExpr("*", "CAST(day AS timestamp_ntz) AS invoice_date")
    for i, day in [*enumerate(r[4] for r in rows), (19, rows[19][4])]:
        merge.merge_batch(lines.where(lines.day == day), table, i)
    want = {(f"P{i}", i % 3): [f"2025-01-{i + 1:02d}"] * 2 for i in range(18)}
    want["P0", 0][1], want["P9", 0][0] = "2025-02-01", "2024-12-01"
    found = merge.current_buyers(spark, table).collect()
    assert sorted((r["product_id"], r["customer_id"], [str(r[c])[:10] for c in ("first_bought", "last_bought")]) for r in found) == sorted(
        (*key, days) for key, days in want.items())
    sizes = [spark.read.parquet(f"{table}/v={i}").count() for i in range(20)]
    assert sizes == [8 if i in (7, 15) else 1 for i in range(20)]
