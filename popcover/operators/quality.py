"""Data-quality checks on the invoice log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INVOICE_COLUMNS = [
    "transaction_id", "product_id", "description", "quantity", "invoice_date",
    "unit_price", "customer_id", "country", "loaded_at",
]


def dedupe_rows(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per distinct row, with ``copies``; nulls compare equal."""
    cols = columns or INVOICE_COLUMNS
    return lines.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def conflicting_descriptions(lines: DataFrame) -> DataFrame:
    """Products with two or more distinct descriptions (trimmed, case kept)."""
    return (
        lines.filter(F.col("description").isNotNull())
        .groupBy("product_id")
        .agg(F.count_distinct(F.trim("description")).alias("descriptions"))
        .filter(F.col("descriptions") >= 2)
    )


def multi_country_customers(lines: DataFrame) -> DataFrame:
    """Customers whose rows name two or more countries (trimmed, any case)."""
    return (
        lines.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_distinct(F.lower(F.trim("country"))).alias("countries"))
        .filter(F.col("countries") >= 2)
    )
