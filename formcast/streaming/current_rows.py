"""Streaming maintenance of the current rows and of every team's latest form.

Scraped rows arrive as an append-only stream. Each micro-batch resolves its
own rows and adds them in a folder of its own, so its cost follows its size
and no stored row is ever rewritten. Readers resolve the versions that the
batches hold (latest stamp wins, whatever the order of arrival) and derive
the latest form from the result. Once the whole log has arrived, both equal
the batch computations over the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formcast.operators.current import current_rows, current_rows_of_files, latest_of_files, played_rows
from formcast.operators.features import feature_table, unusable_kickoffs
from formcast.operators.form import latest_form
from formcast.sources.tables import CURRENT_COLUMNS
from formcast.streaming.buckets import write_batch


class CurrentRowsWriter:
    """``foreachBatch`` function adding each batch's resolved rows to the table.

    A batch with the ``_metadata`` of its files is resolved without a shuffle of all its rows.
    """

    def __init__(self, current_path: str):
        self.current_path = current_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        resolve = current_rows_of_files if "_metadata" in batch.columns else current_rows
        write_batch(resolve(batch), self.current_path, batch_id)


def start(
    spark: SparkSession,
    source: str,
    schema,
    current_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the stream from parquet files at ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source).select("*", "_metadata")
    writer = stream.writeStream.foreachBatch(CurrentRowsWriter(current_path)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """One row per team and day: the version scraped last, of all batches so far."""
    return latest_of_files(spark.read.parquet(path)).select(*CURRENT_COLUMNS)


def read_form(spark: SparkSession, path: str) -> DataFrame:
    """Every team's latest form, from the current rows at ``path``."""
    return latest_form(played_rows(read_current(spark, path)))


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """The feature table over the current rows at ``path``.

    Venue and opponent codes are ranks among all values present, so one new
    value shifts the codes of rows that arrived long before. They are taken on
    reading; no stored row has to be rewritten for them.
    """
    return feature_table(played_rows(read_current(spark, path)))


def read_unusable(spark: SparkSession, path: str) -> DataFrame:
    """Played rows left out of the features because their kick-off time cannot be read."""
    return unusable_kickoffs(played_rows(read_current(spark, path)))


def compact(spark: SparkSession, path: str, target: str) -> None:
    """Write the resolved rows to ``target``, as the first batch of a new table.

    Do this between runs of the stream, which then goes on with ``target`` as
    its table and the same checkpoint.
    """
    write_batch(read_current(spark, path), target, -1)
