"""GPS trace files: text lines ``latitude,longitude`` turned into points.

Fields are trimmed; a line is a point only when it has exactly two fields
that are finite decimal numbers.  Header lines, blanks, three-value lines
and junk become rejects with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from popcover.functions import text

POINT_COLUMNS = ["file_name", "line_no", "point"]
REJECT_COLUMNS = ["file_name", "line_no", "line", "reason"]


def trace_line_reason(fields: Column, values: Column) -> Column:
    return (
        F.when(F.size(fields) != 2, F.lit("field_count"))
        .when(F.exists(values, lambda v: v.isNull()), F.lit("number"))
    )


def classify_trace_lines(lines: DataFrame) -> DataFrame:
    """Split and convert each line; attach ``reason`` (null for a point)."""
    fields = text.split_fields(F.col("line"))
    # Only finite numbers survive: NaN, infinity and numbers too large for a double give null.
    values = F.transform(F.col("_f"), lambda v: text.to_decimal(v))
    return (
        lines.withColumn("_f", fields)
        .withColumn("_v", values)
        .withColumn("reason", trace_line_reason(F.col("_f"), F.col("_v")))
    )


def trace_points(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).select(
        "file_name", "line_no", F.col("_v").alias("point")
    )


def trace_rejects(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def parse_trace_files(lines: DataFrame) -> DataFrame:
    """Points of the well-formed trace lines; equal coordinates stay separate."""
    return trace_points(classify_trace_lines(lines))


def trace_file_rejects(lines: DataFrame) -> DataFrame:
    return trace_rejects(classify_trace_lines(lines))


def write_trace_tables(lines: DataFrame, point_path: str, reject_path: str,
                       mode: str = "overwrite") -> None:
    """Parse trace lines once and write the point and the reject table."""
    staged = classify_trace_lines(lines).persist()
    try:
        trace_points(staged).write.mode(mode).parquet(point_path)
        trace_rejects(staged).write.mode(mode).parquet(reject_path)
    finally:
        staged.unpersist()
