"""Form: means of per-match statistics over a team's previous played matches.

A team's history is ordered by match day.  Because current rows hold at most
one row per team and day, a window partition is bounded by the number of
calendar days a club has played, whatever the size of the log; every
statistic shares one window specification, so Spark plans a single exchange,
one sort and one Window node for all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formcast.functions.scalars import missing_to_null
from formcast.sources.tables import FORM_STATS


def _rolled(stat: str) -> str:
    return f"{stat}_rolling"


def _keys(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def rolling_mean_prior(
    played: DataFrame,
    stats: list[str] = FORM_STATS,
    window: int = 3,
    key: str | list[str] = "team",
    order: str = "date",
) -> DataFrame:
    """Each ``<stat>_rolling``: the mean over the ``window`` previous rows of the same ``key``.

    A statistic's mean is NULL unless all ``window`` values are present (NULL
    and NaN count as missing); each statistic is judged on its own.  Every
    input row is returned with the extra columns and ``_complete``, true when
    all statistics have full windows.
    """
    w = Window.partitionBy(*_keys(key)).orderBy(order).rowsBetween(-window, -1)
    # All window expressions sit in one projection so Spark plans a single
    # Window operator over one exchange and one sort.
    rolled = []
    for s in stats:
        v = missing_to_null(F.col(s))
        rolled.append(F.when(F.count(v).over(w) == window, F.avg(v).over(w)).alias(_rolled(s)))
    out = played.select("*", *rolled)
    complete = F.lit(True)
    for s in stats:
        complete = complete & F.col(_rolled(s)).isNotNull()
    return out.withColumn("_complete", complete)


def form_table(
    played: DataFrame,
    stats: list[str] = FORM_STATS,
    window: int = 3,
    key: str | list[str] = "team",
    order: str = "date",
) -> DataFrame:
    """Rows whose previous ``window`` matches all have every statistic present.

    A team's first ``window`` rows never appear, and one missing value removes
    the next ``window`` rows, not its own.
    """
    rolled = rolling_mean_prior(played, stats, window, key, order)
    return rolled.where("_complete").drop("_complete")


def latest_form(
    played: DataFrame,
    stats: list[str] = FORM_STATS,
    window: int = 3,
    key: str = "team",
    order: str = "date",
) -> DataFrame:
    """Each team's form over its ``window`` latest played rows.

    The rank filter lets Spark cut each team to ``window`` rows before the
    exchange (a partial window group limit), so only those rows are shuffled.
    Teams with fewer rows or a missing value in the window are left out.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    top = played.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= window)
    aggs = [F.max(order).alias("last_date"), F.count(F.lit(1)).alias("_rows")]
    for s in stats:
        v = missing_to_null(F.col(s))
        aggs += [F.count(v).alias(f"_n_{s}"), F.avg(v).alias(_rolled(s))]
    grouped = top.groupBy(key).agg(*aggs)
    keep = F.col("_rows") == window
    for s in stats:
        keep = keep & (F.col(f"_n_{s}") == window)
    return grouped.where(keep).select(key, "last_date", *[_rolled(s) for s in stats])


def form_before(
    played: DataFrame,
    fixtures: DataFrame,
    stats: list[str] = FORM_STATS,
    window: int = 3,
    key: str = "team",
    order: str = "date",
) -> DataFrame:
    """Attach to each fixture the form over the ``window`` played rows before it.

    This is an as-of lookup done inside one partitioning: played rows and
    fixtures are unioned and exchanged once by team; a running count numbers
    the played rows, and each fixture shares the number of the last played
    row before it.  A range frame over that number then covers exactly the
    ``window`` latest played rows (fixtures carry no statistics, so they never
    count).  Fixtures whose window is incomplete or holds a missing value are
    left out.
    """
    fx_cols = [c for c in fixtures.columns if c not in (key, order)]
    values = played.select(key, order, *[missing_to_null(F.col(s)).alias(f"_v_{s}") for s in stats])
    both = values.withColumn("_played", F.lit(1)).unionByName(
        fixtures.withColumn("_played", F.lit(0)), allowMissingColumns=True
    )
    running = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    both = both.withColumn("_ord", F.sum("_played").over(running))
    frame = Window.partitionBy(key).orderBy("_ord").rangeBetween(-(window - 1), 0)
    rolled = []
    complete = F.lit(True)
    for s in stats:
        v = F.col(f"_v_{s}")
        rolled.append(F.avg(v).over(frame).alias(_rolled(s)))
        complete = complete & (F.count(v).over(frame) == window)
    out = both.select(key, order, "_played", *fx_cols, *rolled, complete.alias("_complete"))
    return out.where((F.col("_played") == 0) & F.col("_complete")).select(
        key, order, *fx_cols, *[_rolled(s) for s in stats]
    )
