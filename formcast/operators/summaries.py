"""Descriptive summaries: win shares, season tables, cheap sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formcast.functions.scalars import is_missing, missing_to_null


def win_rate(rows: DataFrame, keys: list[str], win: F.Column) -> DataFrame:
    """``matches``, ``wins`` and ``win_rate`` per group of ``keys``."""
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(win).alias("wins")
    ).withColumn("win_rate", F.col("wins") / F.col("matches"))


def team_season_summary(played: DataFrame) -> DataFrame:
    """Played, won, drawn, lost and goals per team, competition and season."""
    return played.groupBy("team", "comp", "season").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("result") == "W").alias("wins"),
        F.count_if(F.col("result") == "D").alias("draws"),
        F.count_if(F.col("result") == "L").alias("losses"),
        F.coalesce(F.sum(missing_to_null("gf")), F.lit(0.0)).alias("goals_for"),
        F.coalesce(F.sum(missing_to_null("ga")), F.lit(0.0)).alias("goals_against"),
    )


def result_counts(current: DataFrame) -> DataFrame:
    """Rows per non-null result, largest first, ties by result text."""
    return (
        current.where(F.col("result").isNotNull())
        .groupBy("result").count()
        .orderBy(F.col("count").desc(), F.col("result"))
    )


def value_counts(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name``, ``value``, ``count``: rows per value of each column, nulls left out.

    Columns come in the order given; within each, the largest count comes
    first, ties by value.
    """
    pairs = F.array(*(F.struct(F.lit(i).alias("place"), F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for i, c in enumerate(columns)))
    counted = rows.select(F.inline(pairs)).where("value is not null").groupBy("place", "column_name", "value").count()
    return counted.orderBy("place", F.col("count").desc(), "value").drop("place")


def approx_distinct_teams(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct clubs per competition and season."""
    return log.groupBy("comp", "season").agg(
        F.approx_count_distinct("team", rsd=rsd).alias("approx_teams")
    )


def approx_stat_quantiles(played: DataFrame, stats=("sh", "dist"), accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile per competition (NULL and NaN skipped).

    ``percentile_approx`` keeps a mergeable sketch per group, so a competition
    holding a large share of the rows is summarised map-side before the
    shuffle.  ``accuracy`` 10000 bounds the rank error at 0.01% of the count.
    """
    aggs = []
    for s in stats:
        v = F.when(~is_missing(s), F.col(s))
        q = F.percentile_approx(v, [0.5, 0.9], accuracy)
        aggs.append(q.alias(f"_{s}"))
    out = played.groupBy("comp").agg(*aggs)
    cols = ["comp"]
    for s in stats:
        cols += [F.col(f"_{s}")[0].alias(f"{s}_p50"), F.col(f"_{s}")[1].alias(f"{s}_p90")]
    return out.select(*cols)


def league_table(played: DataFrame, rosters: DataFrame) -> DataFrame:
    """Standings per division and season: points (3 a win, 1 a draw) and position.

    Position ranks the clubs of one division by points, goal difference, goals
    for, then name.  Clubs that no roster lists are ranked among themselves,
    with a null division.
    """
    divisions = rosters.groupBy("comp", "season", "team").agg(F.min("division").alias("division"))
    gf, ga = missing_to_null("gf"), missing_to_null("ga")
    totals = played.groupBy("comp", "season", "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("result") == "W").alias("wins"),
        F.count_if(F.col("result") == "D").alias("draws"),
        F.count_if(F.col("result") == "L").alias("losses"),
        F.coalesce(F.sum(gf), F.lit(0.0)).alias("goals_for"),
        F.coalesce(F.sum(ga), F.lit(0.0)).alias("goals_against"),
    )
    totals = totals.withColumn("goal_difference", F.col("goals_for") - F.col("goals_against")).withColumn(
        "points", (3 * F.col("wins") + F.col("draws")).cast("bigint")
    )
    totals = totals.join(divisions, ["comp", "season", "team"], "left")
    w = Window.partitionBy("comp", "season", "division").orderBy(
        F.col("points").desc(), F.col("goal_difference").desc(), F.col("goals_for").desc(), F.col("team")
    )
    return totals.withColumn("position", F.row_number().over(w).cast("int"))


def result_streaks(played: DataFrame) -> DataFrame:
    """Each team's longest runs of wins and of matches without defeat.

    Gaps and islands: a run is a maximal stretch of consecutive played
    matches (in date order) with the property; its length comes from the
    difference of two row numbers.  Windows are per team, bounded by the
    club's history.
    """
    by_date = Window.partitionBy("team").orderBy("date")
    rows = played.select("team", "date", "result").withColumn("_n", F.row_number().over(by_date))
    out = None
    for name, cond in (("longest_win_run", F.col("result") == "W"),
                       ("longest_unbeaten_run", F.col("result").isin("W", "D"))):
        hits = rows.where(cond)
        runs = hits.withColumn(
            "_island", F.col("_n") - F.row_number().over(Window.partitionBy("team").orderBy("date"))
        ).groupBy("team", "_island").agg(F.count(F.lit(1)).alias("_len"))
        best = runs.groupBy("team").agg(F.max("_len").alias(name))
        out = best if out is None else out.join(best, "team", "full_outer")
    teams = played.select("team").distinct()
    return teams.join(out, "team", "left").select(
        "team",
        F.coalesce("longest_win_run", F.lit(0)).cast("bigint").alias("longest_win_run"),
        F.coalesce("longest_unbeaten_run", F.lit(0)).cast("bigint").alias("longest_unbeaten_run"),
    )
