"""Parquet table access and the match log's column layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The scraped match log, in stored order, with its Spark SQL types.
MATCH_LOG_COLUMNS = [
    ("row_label", "bigint"),
    ("date", "string"),
    ("time", "string"),
    ("comp", "string"),
    ("round", "string"),
    ("venue", "string"),
    ("result", "string"),
    ("gf", "double"),
    ("ga", "double"),
    ("opponent", "string"),
    ("attendance", "double"),
    ("notes", "string"),
    ("sh", "double"),
    ("sot", "double"),
    ("dist", "double"),
    ("fk", "double"),
    ("pk", "double"),
    ("pkatt", "double"),
    ("xg", "double"),
    ("xga", "double"),
    ("poss", "double"),
    ("formation", "string"),
    ("match_report", "string"),
    ("season", "int"),
    ("team", "string"),
    ("ingested_at", "timestamp_ntz"),
]
MATCH_LOG_TYPES = dict(MATCH_LOG_COLUMNS)
MATCH_LOG_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in MATCH_LOG_COLUMNS)

# Column order of the current-rows table: key first, then the log's columns.
CURRENT_COLUMNS = ["team", "date"] + [
    name for name, _ in MATCH_LOG_COLUMNS if name not in ("team", "date")
]

# The eight per-match statistics averaged into form.
FORM_STATS = ["gf", "ga", "sh", "sot", "dist", "fk", "pk", "pkatt"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the input tables stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))
