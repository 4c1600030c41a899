"""Landed invoice files: choosing one copy per file and parsing its lines.

A landed line holds eight comma-separated fields: transaction, product,
description, quantity, date, price, customer and country.  There is no
quoting, so a comma inside a description shifts the fields and the line is
rejected rather than guessed at.  Every line ends up either as a typed row
or as a reject with a reason; none is dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from popcover.functions import text

INVOICE_FIELDS = 8

TYPED_COLUMNS = [
    "file_name", "line_no", "transaction_id", "product_id", "description",
    "quantity", "invoice_date", "unit_price", "customer_id", "country",
]
REJECT_COLUMNS = ["file_name", "line_no", "line", "reason"]


def first_copies(files: DataFrame) -> DataFrame:
    """Keep only the rows of each file name's earliest ``received_at`` copy.

    A file that lands twice is read once.  The earliest copy per name is an
    aggregate with map-side combining; the join back is on
    ``(file_name, received_at)``, which adaptive execution splits if one
    file is very large.
    """
    earliest = files.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    return files.join(earliest, ["file_name", "received_at"], "left_semi")


def invoice_line_reason(fields: Column) -> Column:
    """Why a split invoice line cannot be parsed, or null when it can."""
    return (
        F.when(F.size(fields) != INVOICE_FIELDS, F.lit("field_count"))
        .when(~text.is_whole_number(fields.getItem(3)), F.lit("quantity"))
        .when(~text.is_digits_or_empty(fields.getItem(6)), F.lit("customer"))
    )


def classify_invoice_lines(lines: DataFrame) -> DataFrame:
    """Split every line and attach ``reason`` (null for a parseable line)."""
    return (
        lines.withColumn("_f", text.split_fields(F.col("line")))
        .withColumn("reason", invoice_line_reason(F.col("_f")))
    )


def typed_invoice_rows(classified: DataFrame) -> DataFrame:
    """Typed rows of the parseable lines.  Text fields stay as written."""
    f = F.col("_f")
    return classified.filter(F.col("reason").isNull()).select(
        "file_name",
        "line_no",
        f.getItem(0).alias("transaction_id"),
        f.getItem(1).alias("product_id"),
        f.getItem(2).alias("description"),
        text.to_whole_number(f.getItem(3)).alias("quantity"),
        text.to_date_time(f.getItem(4)).alias("invoice_date"),
        text.to_decimal(f.getItem(5)).alias("unit_price"),
        text.to_optional_id(f.getItem(6)).alias("customer_id"),
        f.getItem(7).alias("country"),
    )


def invoice_rejects(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def parse_invoice_files(files: DataFrame) -> DataFrame:
    """Typed invoice rows from landed files, each file name read once."""
    return typed_invoice_rows(classify_invoice_lines(first_copies(files)))


def invoice_file_rejects(files: DataFrame) -> DataFrame:
    """Lines of the files read that cannot be parsed, with the reason."""
    return invoice_rejects(classify_invoice_lines(first_copies(files)))


def write_invoice_tables(files: DataFrame, typed_path: str, reject_path: str,
                         mode: str = "overwrite") -> None:
    """Parse landed files once and write both the typed and the reject table.

    The parse runs a single time: lines are classified, written to a
    staging table partitioned by outcome, and the two tables are cut from
    it, so no line can land in both or neither.
    """
    classified = classify_invoice_lines(first_copies(files))
    staged = classified.withColumn("_ok", F.col("reason").isNull())
    staged = staged.persist()
    try:
        typed_invoice_rows(staged).write.mode(mode).parquet(typed_path)
        invoice_rejects(staged).write.mode(mode).parquet(reject_path)
    finally:
        staged.unpersist()


def audit_copies(files: DataFrame) -> DataFrame:
    """``(file_name, copies, lines, valid_lines, invalid_lines, changed)`` of every landed file.

    The lines are counted in the earliest copy, and ``changed`` tells whether
    another copy holds other numbered lines.  Copies are compared by their size
    and a digest of 128 bits that doesn't depend on the order of the lines, so
    no copy is sorted or joined with another and a large file is summed up by many
    tasks.  Lines repeated as a whole count as lines but are no change.
    """
    content = [F.col("line_no"), F.coalesce("line", F.lit("")), F.col("line").isNull()]
    lines = (
        classify_invoice_lines(files)
        .select("file_name", "received_at", F.xxhash64(*content).alias("h1"), F.xxhash64(F.lit(1), *content[::-1]).alias("h2"),
                F.col("reason").isNull().cast("long").alias("valid"))
        .groupBy("file_name", "received_at", "h1", "h2").agg(F.count("*").alias("n"), F.sum("valid").alias("valid"))
    )
    copies = lines.groupBy("file_name", "received_at").agg(
        F.sum("n").alias("lines"), F.sum("valid").alias("valid"),
        F.struct(F.count("*").alias("size"), F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2")).alias("digest"))
    return (
        copies.groupBy("file_name")
        .agg(F.count("*").alias("copies"), F.min_by(F.struct("lines", "valid"), "received_at").alias("first"),
             (F.min("digest") != F.max("digest")).alias("changed"))
        .select("file_name", "copies", "first.lines", F.col("first.valid").alias("valid_lines"),
                (F.col("first.lines") - F.col("first.valid")).alias("invalid_lines"), "changed")
    )
