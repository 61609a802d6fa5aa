"""Streaming ingest of CSV upload lines, bound by each file's own header.

A file's header and data lines may arrive in different micro-batches and in
any order. Each batch adds its distinct lines in a folder of its own. Lines
are bound to their header on reading, since only then is it known whether it
has arrived; until it has, they count as malformed with ``no_header``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formcast.sources.csv_lines import malformed, parse_upload_lines, upload_row_columns, well_formed
from formcast.streaming.buckets import write_batch

LINE_COLUMNS = ["upload_id", "line_no", "line", "file_name", "uploaded_at"]


class UploadLinesWriter:
    """``foreachBatch`` function adding each batch's distinct lines to the table."""

    def __init__(self, out_dir: str):
        self.lines_path = f"{out_dir}/lines"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*LINE_COLUMNS).dropDuplicates(["upload_id", "line_no"]), self.lines_path, batch_id)


def start(spark: SparkSession, source: str, schema, out_dir: str, checkpoint: str,
          available_now: bool = True, max_files_per_trigger: int | None = None):
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source).writeStream.foreachBatch(UploadLinesWriter(out_dir)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _parsed(spark: SparkSession, out_dir: str) -> DataFrame:
    return parse_upload_lines(spark.read.parquet(f"{out_dir}/lines").select(*LINE_COLUMNS))


def read_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Typed rows of all lines that have arrived and are well formed."""
    return well_formed(_parsed(spark, out_dir)).select(*upload_row_columns())


def read_malformed(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines that cannot be read as rows (yet), with the reason."""
    return malformed(_parsed(spark, out_dir))
