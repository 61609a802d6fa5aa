"""Streaming jobs over scoring requests: hourly monitor and continuous scoring."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from formcast.plans.common import complete_versions, remove_folder
from formcast.sources import requests as req

KEPT_VERSIONS = 10


def hourly_counts(parsed: DataFrame) -> DataFrame:
    """Lines and rejected lines per whole hour of arrival.

    A streaming aggregation without a watermark: the state is one row per
    hour that has seen a line, so late lines still count in their hour.
    """
    return parsed.groupBy(F.window("received_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("reason").isNotNull()).alias("rejected")
    ).select(F.col("w.start").alias("window_start"), "lines", "rejected")


class CompleteTableWriter:
    """``foreachBatch`` for complete-mode results: each batch adds the whole table as a new version.

    Readers take the last version whose write completed, so there is a table
    to read at any moment. A long-running writer removes the versions that it
    wrote itself once ``KEPT_VERSIONS`` newer ones exist.
    """

    def __init__(self, path: str):
        self.path = path
        self.own: list[str] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        folder = f"{self.path}/version={batch_id}-{uuid.uuid4().hex}"
        batch.write.parquet(folder)
        self.own.append(folder)
        while len(self.own) > KEPT_VERSIONS:
            remove_folder(batch.sparkSession, self.own.pop(0))


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """The last complete version of the hourly counts; no rows before the first batch."""
    versions = complete_versions(spark, path)
    if not versions:
        return spark.createDataFrame([], "window_start timestamp_ntz, lines bigint, rejected bigint")
    return spark.read.parquet(versions[max(versions)])


def _run(writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def _parsed_stream(spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return req.parse_requests(reader.parquet(source))


def start_counts(spark: SparkSession, source: str, schema: StructType, out_path: str, checkpoint: str,
                 available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the hourly counts at ``out_path`` current; read them with :func:`read_counts`."""
    counts = hourly_counts(_parsed_stream(spark, source, schema, max_files_per_trigger))
    return _run(counts.writeStream.outputMode("complete").foreachBatch(CompleteTableWriter(out_path)), checkpoint, available_now)


def first_seen(parsed: DataFrame) -> DataFrame:
    """Accepted requests of a stream, each in the one batch where its id first occurs, from its earliest line there.

    The ids live in the stream's state store, one row each, and retries are
    combined before the shuffle. Within a batch, Spark fixes the current time
    and restores it when the batch is replayed. An id whose lines all carry the
    time of this batch is therefore new; a retry of an answered one is not.
    """
    timed = parsed.where(F.col("reason").isNull()).withColumn("_batch_time", F.current_timestamp())
    line = F.struct("received_at", *req.TEXT_FIELDS)
    seen = timed.groupBy("request_id").agg(
        F.min_by(line, "received_at").alias("_line"),
        F.min("_batch_time").alias("_first_batch"), F.max("_batch_time").alias("_last_batch"),
    )
    return seen.where(F.col("_first_batch") == F.col("_last_batch")).select("request_id", "_line.*")


class ScoringWriter:
    """``foreachBatch`` answering the new requests of a batch as JSON lines in a folder of its own.

    A replayed batch rewrites its own answers instead of adding to them.
    """

    def __init__(self, model, aliases: DataFrame, out_dir: str, score: Callable[..., DataFrame]):
        self.model = model
        self.aliases = aliases
        self.out_dir = out_dir
        self.score = score

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        answers = self.score(batch, self.aliases, self.model)
        answers.select("request_id", "prediction").write.mode("overwrite").json(
            f"{self.out_dir}/predictions/batch_id={batch_id}"
        )


def start_scoring(spark: SparkSession, source: str, schema: StructType, model, aliases: DataFrame, out_dir: str,
                  checkpoint: str, score: Callable[..., DataFrame], available_now: bool = True,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Answer each accepted request once. ``score(accepted, aliases, model)`` gives ``request_id`` and ``prediction``."""
    accepted = first_seen(_parsed_stream(spark, source, schema, max_files_per_trigger))
    writer = accepted.writeStream.outputMode("update").foreachBatch(ScoringWriter(model, aliases, out_dir, score))
    return _run(writer, checkpoint, available_now)


def start_rejections(spark: SparkSession, source: str, schema: StructType, out_dir: str, checkpoint: str,
                     available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the lines that cannot be answered, with their reason, as the table ``rejected`` below ``out_dir``."""
    lines = req.rejected(_parsed_stream(spark, source, schema, max_files_per_trigger))
    return _run(lines.writeStream.format("parquet").option("path", f"{out_dir}/rejected"), checkpoint, available_now)


def read_predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    preds = spark.read.schema("request_id bigint, prediction int").json(f"{out_dir}/predictions")
    return preds.select("request_id", "prediction")
