"""Reading landed text files into ``(file_name, line_no, line)`` rows.

Each file is read whole (``wholetext``) and cut into lines with their
1-based numbers, so line numbers are exact whatever the file splits would
have been.  A final line break does not start an extra empty line; a
carriage return before a line break stays on the line (the parsers remove
it).  Landed files are small (thousands of lines), so one file per task is
the unit of parallelism.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, wholetext=True).select(*whole_file_columns())


def split_file_lines(files: DataFrame, keep: list[str]) -> DataFrame:
    """Rows of whole files ``(file_name, *keep, value)`` cut into numbered lines.

    Works on batch and streaming frames alike (it is a stateless explode).
    """
    return _lines(files, keep)


def whole_file_columns():
    """Columns of a whole-text read: file path, modification time, content."""
    return [
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value"),
    ]


def _lines(files: DataFrame, keep: list[str]) -> DataFrame:
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    return (
        files.filter(F.length("value") > 0)
        .select("file_name", *keep, F.posexplode(F.split(body, "\n", -1)).alias("pos", "line"))
        .select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), *keep, "line")
    )


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line_no, line)`` for every line of the text files at ``path``."""
    return _lines(_files(spark, path), [])


def read_landed_invoice_files(spark: SparkSession, path: str, received_at=None) -> DataFrame:
    """Landed invoice files in the shape the invoice parser takes.

    ``received_at`` defaults to each file's modification time.
    """
    lines = _lines(_files(spark, path), ["modified_at"])
    stamp = F.col("modified_at") if received_at is None else F.lit(received_at).cast("timestamp")
    return lines.select("file_name", "line_no", stamp.alias("received_at"), "line")
