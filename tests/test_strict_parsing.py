"""Texts that look almost right: long fields, odd numbers, joined objects, stray line ends."""

import pytest
from pyspark.sql import functions as F

from formcast.functions.scalars import hour_from_time, parse_match_date
from formcast.sources.requests import parse_requests


def test_exactly_one_json_object(spark):
    # Bodies made up for the test.
    good = '{"request_id": 1, "venue": "Home", "opponent": "A", "time": "15:00", "date": "2024-04-01"}'
    bodies = {good: None, good + "\n": None, "\t" + good: None, good + good: "invalid_json", good + "}": "invalid_json",
              good + ", " + good: "invalid_json", "[" + good + "]": "invalid_json", "": "invalid_json", "3": "invalid_json", good[:-1]: "invalid_json"}
    parsed = parse_requests(spark.createDataFrame([(b,) for b in bodies], "body string"))
    assert {r.body: r.reason for r in parsed.collect()} == bodies


def test_line_end_after_date_or_time(spark):
    row = spark.range(1).select(parse_match_date(F.lit("2022-01-01\n")).alias("d"), hour_from_time(F.lit("15\n")).alias("h")).first()
    assert row.d is None and row.h is None
