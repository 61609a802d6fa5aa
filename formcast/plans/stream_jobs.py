"""Streaming jobs run over the input tables as file streams.

Each job reads its table as a stream of parquet files, processes every file
available (``availableNow``), and returns the table it maintains.  The same
functions run continuously with a processing-time trigger in production;
progress is checkpointed below the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formcast.plans.common import aliases, table, written
from formcast.plans.model_jobs import saved_model, score_accepted
from formcast.session import run_folder
from formcast.sources.tables import table_path
from formcast.streaming import current_rows as current_stream
from formcast.streaming import requests as request_stream
from formcast.streaming import uploads as upload_stream
from formcast.plans.log_jobs import MATCH_LOG_CURRENT_SQL
from formcast.plans.feature_jobs import FEATURE_TABLE_BUILD_SQL, LATEST_FORM_PER_TEAM_SQL
from formcast.plans.upload_jobs import CSV_UPLOAD_INGEST_SQL
from formcast.plans.sql_parts import REQUESTS_CTE


def stream_source(data_dir: str, name: str) -> str:
    """A glob matching the stored files of table ``name`` (a file or a folder of parts)."""
    return table_path(data_dir, name) + "*"


def _run(query) -> None:
    query.awaitTermination()


def stream_match_log_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows kept up to date from the log read as a stream."""
    out = run_folder(spark, "stream_match_log_current")
    schema = table(spark, data_dir, "match_log").schema
    _run(current_stream.start(spark, stream_source(data_dir, "match_log"), schema, f"{out}/current",
                              f"{out}/_checkpoint"))
    return current_stream.read_current(spark, f"{out}/current")


def stream_latest_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team's latest form kept up to date from the log read as a stream."""
    out = run_folder(spark, "stream_latest_form")
    schema = table(spark, data_dir, "match_log").schema
    _run(current_stream.start(spark, stream_source(data_dir, "match_log"), schema, f"{out}/current",
                              f"{out}/_checkpoint"))
    return current_stream.read_form(spark, f"{out}/current")


def stream_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs kept up to date from the log read as a stream, unusable kick-off times written apart."""
    out = run_folder(spark, "stream_feature_table")
    schema = table(spark, data_dir, "match_log").schema
    _run(current_stream.start(spark, stream_source(data_dir, "match_log"), schema, f"{out}/current",
                              f"{out}/_checkpoint"))
    written(current_stream.read_unusable(spark, f"{out}/current"), f"{out}/unusable_kickoffs")
    return current_stream.read_features(spark, f"{out}/current")


def stream_upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload lines parsed as they arrive, bound by their file's header, malformed ones written apart."""
    out = run_folder(spark, "stream_upload_ingest")
    schema = table(spark, data_dir, "csv_uploads").schema
    _run(upload_stream.start(spark, stream_source(data_dir, "csv_uploads"), schema, out, f"{out}/_checkpoint"))
    written(upload_stream.read_malformed(spark, out), f"{out}/malformed")
    return upload_stream.read_rows(spark, out)


def stream_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request lines and rejections per hour of arrival, as a running monitor."""
    out = run_folder(spark, "stream_request_counts")
    schema = table(spark, data_dir, "score_requests").schema
    _run(request_stream.start_counts(spark, stream_source(data_dir, "score_requests"), schema,
                                     f"{out}/counts", f"{out}/_checkpoint"))
    return request_stream.read_counts(spark, f"{out}/counts")


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests scored as they arrive with the saved base model, each answered once."""
    out = run_folder(spark, "stream_score_requests")
    schema = table(spark, data_dir, "score_requests").schema
    model = saved_model(spark, data_dir, "base")
    source = stream_source(data_dir, "score_requests")
    rejections = request_stream.start_rejections(spark, source, schema, out, f"{out}/_rejections_checkpoint")
    _run(request_stream.start_scoring(spark, source, schema, model, aliases(spark, data_dir), out,
                                      f"{out}/_checkpoint", score_accepted))
    _run(rejections)
    return request_stream.read_predictions(spark, out)


# Result SQL (DuckDB, input tables as views): once the whole table has
# arrived, each maintained table equals the batch result.

STREAM_MATCH_LOG_CURRENT_SQL = MATCH_LOG_CURRENT_SQL
STREAM_LATEST_FORM_SQL = LATEST_FORM_PER_TEAM_SQL
STREAM_FEATURE_TABLE_SQL = FEATURE_TABLE_BUILD_SQL
STREAM_UPLOAD_INGEST_SQL = CSV_UPLOAD_INGEST_SQL
STREAM_REQUEST_COUNTS_SQL = f"""
WITH {REQUESTS_CTE}
SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS window_start, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
FROM req_checked GROUP BY 1
"""
