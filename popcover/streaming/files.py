"""Continuous ingestion of landed text files.

The landing folder is read as a file stream, oldest file first.  Every
micro-batch is parsed with the batch parsers and written through the
idempotent sinks, and the file names it ingested are recorded in a
registry, so a file name that lands again later is skipped and a restart
from the checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from pyspark.sql import functions as F

from popcover.sources.invoices import classify_invoice_lines, first_copies, invoice_rejects, typed_invoice_rows
from popcover.sources.landed import split_file_lines, whole_file_columns
from popcover.sources.traces import classify_trace_lines, trace_points, trace_rejects
from popcover.streaming.sinks import read_batches, write_batch

INVOICE_FILE_SCHEMA = "file_name string, line_no bigint, received_at timestamp, line string"
TRACE_FILE_SCHEMA = "file_name string, line_no bigint, line string"
REGISTRY_SCHEMA = "file_name string"


#: Landed files are ingested together up to about this many bytes, so that the
#: number of micro-batches follows the amount of data and not the number of files.
BATCH_BYTES = 256 << 20


def _reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    if files_per_batch is None:
        return spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch)


def _file_stream(spark: SparkSession, landing: str, schema: str, files_per_batch: int | None) -> DataFrame:
    return _reader(spark, files_per_batch).schema(schema).option("recursiveFileLookup", "true").parquet(landing)


def _invoice_batch(out_dir: str):
    typed_t, rej_t, reg_t = (os.path.join(out_dir, n) for n in ("typed", "rejects", "registry"))

    def batch(lines: DataFrame, batch_id: int) -> None:
        seen = read_batches(lines.sparkSession, reg_t, REGISTRY_SCHEMA, before=batch_id)
        fresh = first_copies(lines).join(seen, "file_name", "left_anti")
        staged = classify_invoice_lines(fresh).persist()
        try:
            write_batch(typed_invoice_rows(staged), typed_t, batch_id)
            write_batch(invoice_rejects(staged), rej_t, batch_id)
            write_batch(staged.select("file_name").distinct(), reg_t, batch_id)
        finally:
            staged.unpersist()

    return batch


def _start(stream: DataFrame, batch, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(batch)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def ingest_invoice_files(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                         files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start ingesting landed invoice line rows into ``out_dir/{typed,rejects,registry}``.

    The landing folder holds Parquet files of ``(file_name, line_no,
    received_at, line)``.  Each file name is read once, from its earliest
    copy: copies inside a batch are reduced to the earliest ``received_at``,
    and names already in the registry of earlier batches are skipped.  A batch
    takes ``files_per_batch`` files, or by default about ``BATCH_BYTES``.
    """
    stream = _file_stream(spark, landing, INVOICE_FILE_SCHEMA, files_per_batch)
    return _start(stream, _invoice_batch(out_dir), checkpoint, available_now)


def ingest_invoice_text_files(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                              files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """The same ingestion from landed CSV text files.

    Each file is read whole and cut into numbered lines; its modification
    time stands for ``received_at``.
    """
    files = (_reader(spark, files_per_batch)
             .text(landing, wholetext=True).select(*whole_file_columns()))
    lines = split_file_lines(files, ["modified_at"]).select(
        "file_name", "line_no", F.col("modified_at").alias("received_at"), "line")
    return _start(lines, _invoice_batch(out_dir), checkpoint, available_now)


def _trace_batch(out_dir: str):
    pts_t, rej_t = (os.path.join(out_dir, n) for n in ("points", "rejects"))

    def batch(lines: DataFrame, batch_id: int) -> None:
        staged = classify_trace_lines(lines).persist()
        try:
            write_batch(trace_points(staged), pts_t, batch_id)
            write_batch(trace_rejects(staged), rej_t, batch_id)
        finally:
            staged.unpersist()

    return batch


def ingest_trace_files(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                       files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start ingesting GPS trace line rows into ``out_dir/{points,rejects}``."""
    stream = _file_stream(spark, landing, TRACE_FILE_SCHEMA, files_per_batch)
    return _start(stream, _trace_batch(out_dir), checkpoint, available_now)


def ingest_trace_text_files(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                            files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """The same ingestion from landed GPS trace text files."""
    files = (_reader(spark, files_per_batch)
             .text(landing, wholetext=True).select(*whole_file_columns()))
    return _start(split_file_lines(files, []), _trace_batch(out_dir), checkpoint, available_now)


TYPED_SCHEMA = (
    "file_name string, line_no bigint, transaction_id string, product_id string, description string, "
    "quantity bigint, invoice_date timestamp_ntz, unit_price double, customer_id bigint, country string"
)
POINT_SCHEMA = "file_name string, line_no bigint, point array<double>"


def read_typed(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, os.path.join(out_dir, "typed"), TYPED_SCHEMA)


def read_points(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, os.path.join(out_dir, "points"), POINT_SCHEMA)
