"""Audits and request checks on hand-worked cases."""

import datetime as dt
from formcast.sources.requests import parse_requests

DAY = dt.date(2022, 1, 1)


def test_bodies_that_are_and_are_not_one_object(spark):
    fields = '"venue": "Home", "opponent": "B", "time": "15:00", "date": "2024-04-01"'
    bodies = {
        f'{{"request_id": 1, {fields}}}': (None, 1),
        f'{{"request_id": 1, "request_id": 2, {fields}}}': (None, 2),  # a repeated field
        f'{{"request_id": 1, {fields}, "client": {{"a": 1, "a": 2}}}}': (None, 1),
        f'{{"request_id": 1, "request_id": "2", {fields}}}': ("missing_field", None),
        f'{{"request_id": 1, "request_id": 2, {fields}}} x': ("invalid_json", None),
        f'{{"request_id": 1, "request_id": 2, {fields}}}],[5': ("invalid_json", None),
        f'{{"request_id": 1, "request_id": 2, {fields}}}}}': ("invalid_json", None),
        f'{{"request_id": 1, {fields}}}, {{"a": 1, "a": 1}}': ("invalid_json", None),
        "[1]": ("invalid_json", None), "": ("invalid_json", None), "null": ("invalid_json", None),
    }
    raw = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r.body: (r.reason, r.request_id) for r in parse_requests(raw).collect()} == bodies
