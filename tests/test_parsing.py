"""Parsing of landed invoice lines and GPS trace lines, on small made-up files."""

import datetime as dt

from popcover.sources.invoices import invoice_file_rejects, parse_invoice_files, write_invoice_tables
from popcover.sources.traces import parse_trace_files, trace_file_rejects, write_trace_tables

T0 = dt.datetime(2025, 3, 1, 8, 0, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2025, 3, 9, 8, 0, tzinfo=dt.timezone.utc)

# Made-up landed lines covering the dirt the parser must handle.
LINES = [
    "transaction,product,description,qty,date,price,customer,country",
    "5001,K-77,OAK STOOL,11,2025-01-03 07:28:00,24.80,4096,Norrland",
    "5002,10,  SPACED  , 2,2025-01-03 07:28:00,1.00,007,Arvenia",
    "5003,9,CR LINE,+3,2025-01-03 07:28:00,1.00,,Arvenia\r",
    "5004,9,TRAILING,1,2025-01-03 07:28:00,1.00,12,Arvenia,",
    "5005,9,BAD DATE,1,03/01/2025 07:28,abc,12,Arvenia",
    "5006,9,BASKET, MIXED,1,2025-01-03 07:28:00,1.00,12,Arvenia",
    "5007,9,SHORT,1,2025-01-03 07:28:00,1.00,12",
    "5008,9,WORDS,six,2025-01-03 07:28:00,1.00,12,Arvenia",
    "5009,9,FLOAT,3.0,2025-01-03 07:28:00,1.00,12,Arvenia",
    "5010,9,DOUBLE SIGN,--2,2025-01-03 07:28:00,1.00,12,Arvenia",
    "5011,9,CODE,1,2025-01-03 07:28:00,1.00,CU-12,Arvenia",
    "",
    "5012,9,RETURN,-4,2025-02-30 07:28:00,1.00,0012,arvenia ",
]


def files(spark, copies=((T0, "a.csv"), (T1, "a.csv"))):
    rows = []
    for received, name in copies:
        for i, line in enumerate(LINES, start=1):
            rows.append((name, i, received, line))
    return spark.createDataFrame(rows, "file_name string, line_no long, received_at timestamp, line string")


def test_typed_rows_and_rejects_partition_the_lines(spark):
    f = files(spark)
    typed = {r["line_no"]: r for r in parse_invoice_files(f).collect()}
    rejects = {r["line_no"]: r["reason"] for r in invoice_file_rejects(f).collect()}
    assert set(typed) | set(rejects) == set(range(1, len(LINES) + 1))
    assert not set(typed) & set(rejects)
    assert rejects == {1: "quantity", 7: "field_count", 8: "field_count", 9: "quantity", 10: "quantity",
                       11: "quantity", 12: "customer", 13: "field_count"}
    assert typed[2]["description"] == "OAK STOOL" and typed[2]["customer_id"] == 4096
    assert typed[2]["invoice_date"] == dt.datetime(2025, 1, 3, 7, 28) and typed[2]["unit_price"] == 24.80
    assert typed[3]["description"] == "  SPACED  " and typed[3]["quantity"] == 2 and typed[3]["customer_id"] == 7
    assert typed[4]["quantity"] == 3 and typed[4]["customer_id"] is None and typed[4]["country"] == "Arvenia"
    assert typed[5]["country"] == "Arvenia"
    assert typed[6]["invoice_date"] is None and typed[6]["unit_price"] is None
    last = typed[14]
    assert last["invoice_date"] is None and last["quantity"] == -4 and last["country"] == "arvenia "
    assert last["customer_id"] == 12


def test_second_copy_of_a_file_is_ignored(spark):
    assert parse_invoice_files(files(spark)).count() == parse_invoice_files(files(spark, ((T0, "a.csv"),))).count()


# Made-up trace lines.
TRACE = ["lat,lon", "44.5071,11.3604", "44.5692, 11.3995", "44.5732,11.3972,", "44.49,", "NaN,11.3",
         "44.5O12,11.30", "44.51;11.33", "", "0,0", "44.5,11.3,120", "n/a,n/a", "44.1,11.2\r", "1" + "0" * 400 + ",11.3"]


def test_trace_lines(spark):
    df = spark.createDataFrame([("t.txt", i, line) for i, line in enumerate(TRACE, start=1)],
                               "file_name string, line_no long, line string")
    pts = {r["line_no"]: list(r["point"]) for r in parse_trace_files(df).collect()}
    rej = {r["line_no"]: r["reason"] for r in trace_file_rejects(df).collect()}
    assert pts == {2: [44.5071, 11.3604], 3: [44.5692, 11.3995], 4: [44.5732, 11.3972], 10: [0.0, 0.0],
                   13: [44.1, 11.2]}
    assert rej == {1: "number", 5: "field_count", 6: "number", 7: "number", 8: "field_count", 9: "field_count",
                   11: "field_count", 12: "number", 14: "number"}


def test_stored_tables_account_for_every_line(spark, tmp_path):
    write_invoice_tables(files(spark), f"{tmp_path}/typed", f"{tmp_path}/invoice_rejects")
    stored = [r["line_no"] for t in ("typed", "invoice_rejects") for r in spark.read.parquet(f"{tmp_path}/{t}").collect()]
    assert sorted(stored) == list(range(1, len(LINES) + 1))
    df = spark.createDataFrame([("t.txt", i, line) for i, line in enumerate(TRACE, start=1)], "file_name string, line_no long, line string")
    write_trace_tables(df, f"{tmp_path}/points", f"{tmp_path}/trace_rejects")
    stored = [r["line_no"] for t in ("points", "trace_rejects") for r in spark.read.parquet(f"{tmp_path}/{t}").collect()]
    assert sorted(stored) == list(range(1, len(TRACE) + 1))
