"""Scalar rules: match days, kick-off hours, weekdays, labels, codes, split."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from formcast.functions.scalars import day_code, hour_from_time, parse_match_date, win_label
from formcast.operators.features import category_dictionary, temporal_split


def _one(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_match_date(spark):
    values = ["2022-01-01", "2022-1-5", "2022-01-01 00:00:00", "2022-13-01", "2022-02-30",
              "01/05/2022", "12022-01-01", "2022-01-01 25:00:00", "2022-01-01T00:00:00", None, ""]
    expected = [dt.date(2022, 1, 1), dt.date(2022, 1, 5), dt.date(2022, 1, 1)] + [None] * 8
    assert _one(spark, values, parse_match_date) == expected


def test_hour_from_time(spark):
    values = ["15:00", "09:30", "20:00 (21:00)", "15", "15:", "TBD", None, " 15:00", "7::"]
    assert _one(spark, values, hour_from_time) == [15, 9, 20, 15, None, None, None, None, 7]


def test_day_code_monday_is_zero(spark):
    values = [dt.date(2022, 1, 1), dt.date(2022, 1, 2), dt.date(2022, 1, 3), dt.date(2022, 1, 4)]
    assert _one(spark, values, day_code, "date") == [5, 6, 0, 1]


def test_win_label(spark):
    assert _one(spark, ["W", "D", "L", "w", None], win_label) == [1, 0, 0, 0, 0]


def test_category_codes_skip_null_and_sort_by_code_point(spark):
    rows = spark.createDataFrame([("b",), ("B",), ("a",), ("b",), (None,), ("é",)], "opponent string")
    rows = rows.withColumn("venue", F.lit("Home"))
    d = {(r.column_name, r.value): r.code for r in category_dictionary(rows).collect()}
    assert d == {("opponent", "B"): 0, ("opponent", "a"): 1, ("opponent", "b"): 2, ("opponent", "é"): 3,
                 ("venue", "Home"): 0}


@pytest.mark.parametrize("day,inclusive,strict", [
    (dt.date(2021, 12, 31), "train", "train"),
    (dt.date(2022, 1, 1), "test", "none"),
    (dt.date(2022, 1, 2), "test", "test"),
])
def test_temporal_split(spark, day, inclusive, strict):
    df = spark.createDataFrame([(day,)], "date date")
    row = temporal_split(df).collect()[0]
    assert (row.side_inclusive, row.side_strict) == (inclusive, strict)
