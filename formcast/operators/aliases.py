"""Short club names, learned from the log itself.

Both sides of a match link to the same report. On each side, the opponent
column holds the short name of the club whose row is the other one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def discovered_aliases(played: DataFrame, listed: DataFrame) -> DataFrame:
    """``team``, its ``short_name`` by most of its matches, and how the alias in ``listed`` compares.

    Only reports that exactly two rows of different teams share count, as
    others do not tell which rows belong together. Ties go to the smallest
    name by code point. ``status`` is ``missing`` where a team that needs an
    alias has none, ``wrong`` where the listed one differs, else ``ok``. Rows
    of one report are counted before they are shuffled, so a link that fills
    the log by mistake costs one row per task.
    """
    side = F.struct("team", "opponent")
    reports = played.where("match_report is not null").groupBy("match_report").agg(F.count("*").alias("n"), F.min(side).alias("a"), F.max(side).alias("b"))
    pairs = reports.where("n = 2 and a.team != b.team")
    names = F.array(*(F.struct(F.col(f"{x}.team").alias("team"), F.col(f"{y}.opponent").alias("short_name")) for x, y in ("ab", "ba")))
    counted = pairs.select(F.inline(names)).groupBy("team", "short_name").agg(F.count("*").alias("links"))
    best = counted.groupBy("team").agg(F.min(F.struct((-F.col("links")).alias("fewer"), "short_name")).alias("best"))
    chosen = best.select("team", "best.short_name", (-F.col("best.fewer")).alias("links"))
    known = listed.select(F.col("name").alias("team"), F.col("canonical").alias("listed_name"))
    differs = F.col("short_name") != F.coalesce("listed_name", "team")
    status = F.when(differs, F.when(F.col("listed_name").isNull(), "missing").otherwise("wrong")).otherwise("ok")
    return chosen.join(known, "team", "left").select("team", "short_name", "links", "listed_name", status.alias("status"))
