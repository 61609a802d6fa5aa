"""Current rows: one version per team and match day, the latest scrape wins.

The scraper re-reads pages, so a team-day can appear many times (identical
reloads, earlier copies with fewer played rows).  Resolution is an
aggregation keyed by ``(team, date)`` with ``max_by`` over the scrape stamp:
Spark combines copies map-side before the shuffle, so even a page loaded a
million times costs one row per map task on the wire, and no task ever holds
a whole group.  ``max_by`` is also idempotent and order-free, which is what
lets streaming and upsert jobs re-apply a batch safely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formcast.functions.scalars import parse_match_date
from formcast.sources.tables import CURRENT_COLUMNS, MATCH_LOG_TYPES

_VALUE_COLUMNS = [c for c in CURRENT_COLUMNS if c not in ("team", "date")]
_ROW_BITS = 40  # A row's place in the log is its file's number, then this many bits for its number in the file.


def with_match_date(log: DataFrame, date_col: str = "date", out: str = "match_date") -> DataFrame:
    """Add the parsed match day (NULL when the text does not parse)."""
    return log.withColumn(out, parse_match_date(date_col))


def unparseable_dates(log: DataFrame) -> DataFrame:
    """Raw rows whose match day cannot be read; they never reach current rows."""
    return log.where(parse_match_date("date").isNull())


def latest_per_key(
    rows: DataFrame,
    key: list[str],
    values: list[str],
    order: list[Column],
) -> DataFrame:
    """For each ``key``, the ``values`` of the row with the greatest ``order``.

    Equal rows collapse into one.  Among differing rows with the same
    greatest ``order``, the greatest row (comparing ``values`` in turn, NULL
    lowest) wins, so the result never depends on partitioning or arrival
    order.  ``max`` over a struct is an ordinary aggregate, combined
    map-side before the shuffle.
    """
    ranked = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(v) for v in values])
    picked = rows.groupBy(*key).agg(F.max(ranked).alias("_latest"))
    return picked.select(*key, *[F.col(f"_latest.{v}").alias(v) for v in values])


def current_rows(log: DataFrame) -> DataFrame:
    """One row per team and parsed match day: the version scraped last.

    ``date`` becomes a DATE; every other column is carried unchanged (NaN
    included).  Rows whose date does not parse are left out.
    """
    dated = with_match_date(log).where(F.col("match_date").isNotNull())
    dated = dated.drop("date").withColumnRenamed("match_date", "date")
    return latest_per_key(dated, ["team", "date"], _VALUE_COLUMNS, [F.col("ingested_at")])


def with_alone(rows: DataFrame, key: list[Column]) -> DataFrame:
    """``rows`` with ``_alone``, which is true only where no other row has the same ``key``.

    ``rows`` are read from parquet files (they may be filtered) or have the
    ``_metadata`` of such files as a column. One number per row is shuffled, the hash
    of its key; the rows themselves stay where they are. Of different keys with the same
    hash, none counts as alone.

    The marks take one bit per row, and every task gets them.
    """
    # One row per file, so that a single task can number them.
    files = rows.select(F.col("_metadata.file_path").alias("_path")).distinct()
    numbers = files.withColumn("_file", F.row_number().over(Window.orderBy("_path")).cast("long"))
    placed = rows.select("*", F.col("_metadata.file_path").alias("_in"), F.col("_metadata.row_index").alias("_row"))
    placed = placed.join(F.broadcast(numbers), F.col("_in") == F.col("_path"))
    placed = placed.withColumn("_place", F.shiftleft("_file", _ROW_BITS) + F.col("_row")).drop("_in", "_path", "_file", "_row")

    single = placed.groupBy(F.xxhash64(*key).alias("_key")).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_place").alias("_single")
    ).where("_rows = 1").select("_single", F.bitmap_bucket_number("_single").alias("_block"))
    # Dealt by block first, so that no task holds a part of every block's bits.
    marks = single.repartition("_block").groupBy("_block").agg(F.bitmap_construct_agg(F.bitmap_bit_position("_single")).alias("_bits"))

    bit = F.bitmap_bit_position("_place")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    alone = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    marked = placed.join(F.broadcast(marks), F.bitmap_bucket_number("_place") == F.col("_block"), "left")
    return marked.withColumn("_alone", alone).drop("_place", "_block", "_bits")


def latest_of_files(rows: DataFrame) -> DataFrame:
    """One row per team and day: the version scraped last.

    ``rows`` come from files, as :func:`with_alone` takes them, and have a DATE. Most team-days are
    stored once, and such a row is the latest as it stands. Only the others are
    shuffled and compared with each other as whole rows.
    """
    rows = with_alone(rows, [F.col("team"), F.col("date")]).select(*CURRENT_COLUMNS, "_alone")
    compared = latest_per_key(rows.where(~F.col("_alone")), ["team", "date"], _VALUE_COLUMNS, [F.col("ingested_at")])
    return rows.where("_alone").drop("_alone").unionByName(compared)


def current_rows_of_files(log: DataFrame) -> DataFrame:
    """What :func:`current_rows` gives, for a log read from parquet files (it may be filtered)."""
    days = log.withColumn("date", parse_match_date("date")).where(F.col("date").isNotNull())
    return latest_of_files(days)


def played_rows(current: DataFrame) -> DataFrame:
    """Current rows whose result is known."""
    return current.where(F.col("result").isNotNull())


def unplayed_rows(current: DataFrame) -> DataFrame:
    """Current rows not yet played when scraped."""
    return current.where(F.col("result").isNull())


def _as_versions(df: DataFrame, source: str, stamp: str) -> DataFrame:
    """Rows in current-row layout with a parsed date, a stamp and a source."""
    cols = []
    for name in CURRENT_COLUMNS:
        if name == "date":
            continue
        if name == "ingested_at":
            cols.append(F.col(stamp).cast("timestamp_ntz").alias(name))
        elif name in df.columns:
            cols.append(F.col(name).cast(MATCH_LOG_TYPES[name]).alias(name))
        else:
            cols.append(F.lit(None).cast(MATCH_LOG_TYPES[name]).alias(name))
    date = F.col("date") if dict(df.dtypes)["date"] == "date" else parse_match_date("date")
    src = F.col("source") if "source" in df.columns else F.lit(source)
    return df.select(date.alias("date"), *cols, src.alias("source")).where(F.col("date").isNotNull())


def merge_versions(log_rows: DataFrame, upload_rows: DataFrame) -> DataFrame:
    """Merge scraped rows and re-downloaded upload rows; the latest stamp wins.

    ``log_rows`` are stamped with ``ingested_at`` and ``upload_rows`` with
    ``uploaded_at``, which becomes their ``ingested_at``.  On an equal stamp
    an upload row beats a log row; columns an upload lacks stay NULL.
    """
    both = _as_versions(log_rows, "log", "ingested_at").unionByName(_as_versions(upload_rows, "upload", "uploaded_at"))
    order = [F.col("ingested_at"), F.col("source") == F.lit("upload")]
    return latest_per_key(both, ["team", "date"], _VALUE_COLUMNS + ["source"], order)


def merge_into_resolved(resolved: DataFrame, upload_rows: DataFrame) -> DataFrame:
    """Merge upload rows into a table that already holds one row per team and day.

    Only keys present in the uploads can change, so only those are
    re-resolved: the resolved rows are split by a semi/anti join on the
    upload keys (a small side that adaptive execution can broadcast), and
    the untouched rows pass through without an aggregation.  The result
    equals :func:`merge_versions` of the same inputs.
    """
    base = _as_versions(resolved, "log", "ingested_at")
    updates = _as_versions(upload_rows, "upload", "uploaded_at")
    keys = updates.select("team", "date").distinct()
    untouched = base.join(keys, ["team", "date"], "left_anti")
    touched = base.join(keys, ["team", "date"], "left_semi").unionByName(updates)
    order = [F.col("ingested_at"), F.col("source") == F.lit("upload")]
    merged = latest_per_key(touched, ["team", "date"], _VALUE_COLUMNS + ["source"], order)
    return untouched.select(*merged.columns).unionByName(merged)
