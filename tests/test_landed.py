"""Reading landed text files, then parsing them."""

import os
import tempfile

from popcover.sources.invoices import parse_invoice_files
from popcover.sources.landed import read_landed_invoice_files, read_landed_lines
from popcover.sources.traces import parse_trace_files


def write(folder, name, text):
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write(text)


def test_lines_are_numbered_exactly(spark):
    d = tempfile.mkdtemp(prefix="landed-")
    # Made-up trace files: a header, CRLF endings, a blank line, no final break.
    write(d, "a.txt", "lat,lon\r\n44.5,11.3\r\n\r\n44.6,11.4\r\n")
    write(d, "b.txt", "44.7,11.5\n44.8,11.6")
    rows = sorted((os.path.basename(r["file_name"]), r["line_no"], r["line"])
                  for r in read_landed_lines(spark, d).collect())
    assert rows == [("a.txt", 1, "lat,lon\r"), ("a.txt", 2, "44.5,11.3\r"), ("a.txt", 3, "\r"),
                    ("a.txt", 4, "44.6,11.4\r"), ("b.txt", 1, "44.7,11.5"), ("b.txt", 2, "44.8,11.6")]
    pts = sorted((os.path.basename(r["file_name"]), r["line_no"], list(r["point"]))
                 for r in parse_trace_files(read_landed_lines(spark, d)).collect())
    assert pts == [("a.txt", 2, [44.5, 11.3]), ("a.txt", 4, [44.6, 11.4]),
                   ("b.txt", 1, [44.7, 11.5]), ("b.txt", 2, [44.8, 11.6])]


def test_invoice_files_read_and_parse(spark):
    d = tempfile.mkdtemp(prefix="landed-")
    # A made-up invoice file with a header line.
    write(d, "inv.csv", "transaction,product,description,qty,date,price,customer,country\n"
                        "5001,K-77,OAK STOOL,11,2025-01-03 07:28:00,24.80,4096,Arvenia\n")
    typed = parse_invoice_files(read_landed_invoice_files(spark, d)).collect()
    assert [(r["line_no"], r["product_id"], r["quantity"], r["customer_id"]) for r in typed] == [
        (2, "K-77", 11, 4096)]


def test_text_file_stream_matches_batch_read(spark):
    from popcover.streaming import files
    d = tempfile.mkdtemp(prefix="landed-stream-")
    land = os.path.join(d, "landing")
    os.makedirs(land)
    # Made-up invoice files, one with a bad line.
    write(land, "a.csv", "5001,1,A,2,2025-01-03 07:28:00,1.00,7,Arvenia\n5002,2,B,six,2025-01-03 07:28:00,1.00,7,Arvenia\n")
    write(land, "b.csv", "5003,3,C,1,2025-01-04 07:28:00,2.00,,Faroda\r\n")
    out = os.path.join(d, "out")
    files.ingest_invoice_text_files(spark, land, out, os.path.join(d, "ck")).awaitTermination()
    got = sorted((os.path.basename(r["file_name"]), r["line_no"], r["quantity"]) for r in files.read_typed(spark, out).collect())
    want = sorted((os.path.basename(r["file_name"]), r["line_no"], r["quantity"])
                  for r in parse_invoice_files(read_landed_invoice_files(spark, land)).collect())
    assert got == want == [("a.csv", 1, 2), ("b.csv", 1, 1)]


def test_many_small_files_make_few_batches(spark):
    """The first copy of every file is read, without a micro-batch for each file."""
    from popcover.streaming import files
    d = tempfile.mkdtemp(prefix="landed-small-")
    land, out = os.path.join(d, "landing"), os.path.join(d, "out")
    # Made-up invoice files; the first one lands again at last, with another quantity.
    rows = [(f"f{i % 19}.csv", 1, i, f"5001,1,A,{i + 1},2025-01-03 07:28:00,1.00,7,Arvenia") for i in range(20)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, at long, line string")
    lines.selectExpr("file_name", "line_no", "timestamp_seconds(at) AS received_at", "line").repartition(20, "received_at").write.parquet(land)
    files.ingest_invoice_files(spark, land, out, os.path.join(d, "ck")).awaitTermination()
    got = sorted((r["file_name"], r["quantity"]) for r in files.read_typed(spark, out).collect())
    assert got == sorted((f"f{i}.csv", i + 1) for i in range(19))
    assert len([n for n in os.listdir(os.path.join(out, "typed")) if n.startswith("batch=")]) == 1
