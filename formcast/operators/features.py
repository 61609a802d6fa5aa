"""Model inputs: win label, category codes, kick-off hour and weekday."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.functions.scalars import canonical_team, day_code, hour_from_time, win_label
from formcast.operators.sequence import dense_sequence

CODED_COLUMNS = ("venue", "opponent")
CODE_NAMES = {"venue": "venue_code", "opponent": "opp_code"}

# The largest dictionary of one column that is sent to every task, and what a code adds to its text.
BROADCAST_BYTES = 32 << 20
BYTES_PER_CODE = 32

FEATURE_COLUMNS = [
    "team", "date", "season", "venue", "opponent", "result",
    "gf", "ga", "sh", "sot", "dist", "fk", "pk", "pkatt",
    "target", "venue_code", "opp_code", "hour", "day_code",
]


def with_time_features(rows: DataFrame) -> DataFrame:
    """Add ``hour`` (NULL when unreadable) and ``day_code`` (Monday 0)."""
    return rows.withColumn("hour", hour_from_time("time")).withColumn("day_code", day_code("date"))


def category_dictionary(rows: DataFrame, columns=CODED_COLUMNS) -> DataFrame:
    """``(column_name, value, code)``: 0-based rank of each distinct value.

    Values are compared exactly and sorted by code point (Spark compares
    strings by their UTF-8 bytes, which orders them by code point).  NULL
    never gets a code.  Ranks come from a parallel dense sequence, so the
    dictionary may be as large as the data allows.
    """
    parts = [
        rows.select(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns
    ]
    distinct = parts[0]
    for p in parts[1:]:
        distinct = distinct.unionByName(p)
    distinct = distinct.where(F.col("value").isNotNull()).distinct()
    ranked = dense_sequence(distinct, ["column_name", "value"], out="_seq")
    # Codes restart at 0 for each column: subtract the column's first number.
    # The per-column minimum has one row per coded column.
    first = ranked.groupBy("column_name").agg(F.min("_seq").alias("_first"))
    return ranked.join(F.broadcast(first), "column_name").select(
        "column_name", "value", (F.col("_seq") - F.col("_first")).cast("int").alias("code")
    )


def apply_codes(rows: DataFrame, dictionary: DataFrame, names: dict[str, str] = CODE_NAMES) -> DataFrame:
    """Add a code for each column in ``names``, under the name given there; -1 where the dictionary lacks the value.

    Each column's part of the dictionary is measured first. A part of at most
    ``BROADCAST_BYTES`` is sent to the rows, which then stay where they are,
    however few values the column has. A larger one is joined by a shuffle; with so
    many values, adaptive execution can split those that are frequent.
    """
    size = F.sum(F.octet_length("value") + BYTES_PER_CODE).alias("size")
    sizes = {r.column_name: r["size"] for r in dictionary.groupBy("column_name").agg(size).collect()}
    out = rows
    for c, name in names.items():
        codes = dictionary.where(F.col("column_name") == c).select(
            F.col("value").alias("_value"), F.col("code").alias("_code")
        )
        if sizes.get(c, 0) <= BROADCAST_BYTES:
            codes = F.broadcast(codes)
        out = out.join(codes, out[c] == codes["_value"], "left")
        out = out.withColumn(name, F.coalesce(F.col("_code"), F.lit(-1))).drop("_value", "_code")
    return out


def usable_rows(played: DataFrame) -> DataFrame:
    """Played rows with a readable kick-off hour, label and weekday added."""
    timed = with_time_features(played)
    return timed.where(F.col("hour").isNotNull()).withColumn("target", win_label("result"))


def unusable_kickoffs(played: DataFrame) -> DataFrame:
    """Played rows set aside because their kick-off hour cannot be read."""
    return played.where(hour_from_time("time").isNull())


def feature_table(played: DataFrame) -> DataFrame:
    """Model inputs for every played row with a readable hour.

    Venue and opponent codes rank the distinct values of the output rows
    themselves.
    """
    rows = usable_rows(played)
    coded = apply_codes(rows, category_dictionary(rows))
    return coded.select(*FEATURE_COLUMNS)


def training_dictionary(features: DataFrame, cutoff: str = "2022-01-01") -> DataFrame:
    """The dictionary over training rows (before ``cutoff``), as models use."""
    train = features.where(F.col("date") < F.lit(cutoff).cast("date"))
    return category_dictionary(train)


def with_new_team(df: DataFrame, aliases: DataFrame, team_col: str = "team", out: str = "new_team") -> DataFrame:
    """Add the club's short spelling: the alias canonical by exact name, else the name."""
    a = aliases.select(F.col("name").alias("_alias_name"), F.col("canonical").alias("_alias_canonical"))
    joined = df.join(a, df[team_col] == a["_alias_name"], "left")
    return joined.withColumn(out, canonical_team(F.col(team_col), F.col("_alias_canonical"))).drop(
        "_alias_name", "_alias_canonical"
    )


def temporal_split(rows: DataFrame, cutoff: str = "2022-01-01") -> DataFrame:
    """Label rows 'train'/'test' under the inclusive and strict cutoff-day rules."""
    day = F.lit(cutoff).cast("date")
    inclusive = F.when(F.col("date") < day, "train").when(F.col("date") >= day, "test")
    strict = F.when(F.col("date") < day, "train").when(F.col("date") > day, "test").when(
        F.col("date") == day, "none"
    )
    return rows.withColumn("side_inclusive", inclusive).withColumn("side_strict", strict)
