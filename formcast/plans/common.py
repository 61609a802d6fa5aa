"""Shared inputs of the jobs: raw tables, current rows, played rows, aliases.

Current rows are the first stage of every analysis.  They are resolved once
per version of the input log and stored as a parquet table below the
checkpoint folder; later jobs read that table, so their scans are pruned to
the columns they use and their filters are pushed into the parquet reader,
instead of re-resolving every column of the raw log.
"""

from __future__ import annotations

import hashlib
import uuid

import formcast
from pyspark.sql import DataFrame, SparkSession

from formcast.operators.current import current_rows_of_files, played_rows
from formcast.session import job_folder, run_folder
from formcast.sources.tables import CURRENT_COLUMNS, read_table, table_path

CUTOFF = "2022-01-01"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The input table ``name`` stored in ``data_dir``."""
    return read_table(spark, data_dir, name)


def log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scraped match log as stored, every row."""
    return table(spark, data_dir, "match_log")


def input_version(spark: SparkSession, path: str) -> str:
    """A fingerprint of the files under ``path``: names, sizes and modification times.

    Uses Hadoop's file system through the JVM gateway; where there is none
    (a Spark Connect session), falls back to the file names Spark resolves
    for the path.
    """
    entries = []
    try:
        jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        files = fs.listFiles(jvm_path, True)
        while files.hasNext():
            status = files.next()
            entries.append(f"{status.getPath().toString()}:{status.getLen()}:{status.getModificationTime()}")
    except AttributeError:
        entries = list(spark.read.parquet(path).inputFiles())
    return hashlib.sha1("\n".join(sorted(entries)).encode()).hexdigest()[:20]


def folders(spark: SparkSession, parent: str) -> dict[str, bool]:
    """The folders under ``parent`` by name, and whether the write of each completed."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(parent)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return {}
    success = lambda path: fs.exists(spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"))
    return {s.getPath().getName(): success(s.getPath()) for s in fs.listStatus(jvm_path) if s.isDirectory()}


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Put the marker of a completed write in a folder whose writer sets none."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    marker.getFileSystem(spark._jsc.hadoopConfiguration()).create(marker, True).close()


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder; only for those that the caller wrote itself in this run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def complete_attempt(spark: SparkSession, parent: str) -> str | None:
    """The first completed folder under ``parent``, where each attempt at a write has its own."""
    done = sorted(name for name, complete in folders(spark, parent).items() if complete)
    return f"{parent}/{done[0]}" if done else None


def new_attempt(parent: str) -> str:
    """A new folder under ``parent``, so that an aborted write never stands in the way."""
    return f"{parent}/{uuid.uuid4().hex}"


def _version(name: str) -> int | None:
    """N, where a folder is named ``version=N`` or ``version=N-`` and something unique to its write."""
    return int(name.split("=", 1)[1].split("-", 1)[0]) if name.startswith("version=") else None


def complete_versions(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """The completed versions under ``table_dir`` and their folders, oldest first."""
    done = sorted((_version(n), n) for n, complete in folders(spark, table_dir).items() if complete and _version(n) is not None)
    return {number: f"{table_dir}/{name}" for number, name in done}


def next_version(spark: SparkSession, table_dir: str) -> str:
    """A new folder for the version after all others, complete or not; writes that run at once never share one."""
    last = max((v for n in folders(spark, table_dir) if (v := _version(n)) is not None), default=0)
    return f"{table_dir}/version={last + 1}-{uuid.uuid4().hex}"


def current_path(spark: SparkSession, data_dir: str) -> str:
    """Where the attempts to store the current rows of this version of the log lie."""
    source = table_path(data_dir, "match_log")
    return job_folder(spark, "current_rows", f"{input_version(spark, source)}-{formcast.__version__}")


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows of the log in ``data_dir``, resolved once per input version.

    Only a completed write is ever read; jobs that start meanwhile write their own.
    """
    attempts = current_path(spark, data_dir)
    if stored := complete_attempt(spark, attempts):
        return spark.read.parquet(stored)
    path = new_attempt(attempts)
    # Rows are written in the order they come: sorting them whole would spill far more than they take.
    current_rows_of_files(log(spark, data_dir)).select(*CURRENT_COLUMNS).write.parquet(path)
    return spark.read.parquet(path)


def played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows whose result is known."""
    return played_rows(current(spark, data_dir))


def aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full club names mapped to the short spellings used for opponents."""
    return table(spark, data_dir, "team_aliases")


def written(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new parquet table at ``path`` and return it.

    The write fails if ``path`` already exists: jobs write into folders they
    create, and never remove what is already there.
    """
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as a table of its own, for jobs that read it several times.

    A table is compressed and read by column, so it takes far less disk than a checkpoint of the same rows.
    """
    return written(df, run_folder(df.sparkSession, "stored_rows"))
