"""Current rows, the upsert merge, and dense sequences."""

import datetime as dt

from pyspark.sql import functions as F

from formcast.operators.current import current_rows, current_rows_of_files, with_alone
from formcast.operators.sequence import dense_sequence
from formcast.plans.common import current
from formcast.sources.tables import MATCH_LOG_SCHEMA

T0 = dt.datetime(2022, 1, 3, 8, 0)
T1 = dt.datetime(2022, 1, 10, 8, 0)


def _log(spark, rows):
    full = []
    for team, date, result, stamp in rows:
        values = {"team": team, "date": date, "result": result, "ingested_at": stamp, "comp": "League",
                  "opponent": "Beta", "round": "Matchweek 1", "row_label": 0, "season": 2022, "venue": "Home"}
        full.append(tuple(values.get(f.split()[0]) for f in MATCH_LOG_SCHEMA.split(", ")))
    return spark.createDataFrame(full, MATCH_LOG_SCHEMA)


def test_latest_version_wins_and_bad_dates_drop(spark):
    log = _log(spark, [
        ("Alpha", "2022-01-01", None, T0), ("Alpha", "2022-1-1 00:00:00", "W", T1),
        ("Alpha", "2022-01-01", "L", T0), ("Alpha", "2022-02-30", "W", T1), ("Alpha", None, "W", T1),
    ])
    rows = current_rows(log).collect()
    assert [(r.date, r.result, r.ingested_at) for r in rows] == [(dt.date(2022, 1, 1), "W", T1)]


def test_log_in_files_gives_the_same_current_rows(spark, tmp_path):
    path = str(tmp_path / "match_log.parquet")
    days = [f"2022-{m}-{d}" for m in range(1, 6) for d in range(1, 28)]
    once = [(f"Club {i}", day, "W", T0) for i in range(9) for day in days]
    again = [("Club 1", day, "L", T1) for day in days[::3]] + [("Club 2", day, r, T0) for day in days[::5] for r in ("D", None)]
    for rows in (once, again, [("Club 3", "no day", "W", T1), ("New", "2022-01-01", None, T0)]):
        _log(spark, rows).repartition(2).write.mode("append").parquet(path)
    log = spark.read.parquet(path)
    for part in (log, log.where("result is null or result != 'W'"), log.where("false")):
        wanted = current_rows(part)
        found = current_rows_of_files(part).select(*wanted.columns)
        assert sorted(map(str, found.collect())) == sorted(map(str, wanted.collect()))


def test_rows_scraped_once_are_stored_without_a_shuffle_of_whole_rows(spark, tmp_path):
    teams = [f"Club {i}" for i in (5, 3, 8, 1, 9, 2)]
    _log(spark, [(t, "2022-01-01", "W", T0) for t in teams]).coalesce(1).write.parquet(str(tmp_path / "match_log.parquet"))
    assert [r.team for r in current(spark, str(tmp_path)).collect()] == teams


def test_only_rows_that_share_their_values_are_compared(spark, tmp_path):
    rows = [("a", 0.0), ("a", -0.0), ("b", float("nan")), ("b", float("nan")), ("c", None), ("c", None), ("c", 1.0), (None, 1.0), ("d", 2.0)]
    spark.createDataFrame(rows, "name string, value double").repartition(3).write.parquet(str(tmp_path / "rows"))
    marked = with_alone(spark.read.parquet(str(tmp_path / "rows")), [F.col("name"), F.col("value")])
    # Nulls do not count in a hash, so the last two values of 1.0 may be compared, or not.
    assert sorted(r.name for r in marked.where("not _alone and name is not null and (value is null or value != 1)").collect()) == list("aabbcc")
    assert [r.name for r in marked.where("_alone and value = 2").collect()] == ["d"]


def test_dense_sequence_is_gap_free_and_partition_independent(spark):
    rows = [(f"t{i % 7}", dt.date(2022, 1, 1) + dt.timedelta(days=i)) for i in range(200)]
    df = spark.createDataFrame(rows, "team string, date date")
    expected = sorted(rows)
    for parts in (1, 3, 8):
        got = dense_sequence(df.repartition(parts), ["team", "date"], partitions=parts).orderBy("seq").collect()
        assert [r.seq for r in got] == list(range(200))
        assert [(r.team, r.date) for r in got] == expected


def test_sequence_of_empty_input(spark):
    empty = spark.createDataFrame([], "team string, date date")
    assert dense_sequence(empty, ["team", "date"]).count() == 0
    assert "seq" in dense_sequence(empty.where(F.lit(False)), ["team"]).columns
