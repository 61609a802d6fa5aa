"""CSV upload lines bound by header, and JSON request validation."""

import datetime as dt
from formcast.sources.requests import accepted_once, parse_requests, request_retries

T = dt.datetime(2023, 1, 1, 12, 0)


def _uploads(spark, lines, upload_id=1):
    rows = [(upload_id, i, line, "made-up-club-2022.csv", T) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "upload_id long, line_no int, line string, file_name string, uploaded_at timestamp_ntz")


def _requests(spark, bodies):
    rows = [(T + dt.timedelta(seconds=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "received_at timestamp_ntz, body string")


def test_request_reasons(spark):
    # Made-up scoring requests for the test, several deliberately invalid.
    bodies = [
        '{"request_id": 1, "venue": "Home", "opponent": "Beta", "time": "15:00", "date": "2023-08-01"}',
        '{"request_id": 2, "venue": "Away", "opponent": "Never Seen", "time": "20:00", "date": "2023-8-5", "client": "x"}',
        '{"request_id": 3, "venue": "Home", "opponent": "Wolves", "time": "TBD", "date": "2023-08-06"}',
        '{"request_id": 4, "venue": ',
        '{"request_id": 5, "venue": "Home", "opponent": "B", "time": "15:00", "date": "01/08/2023"}',
        '{"request_id": 6.5, "venue": "Home", "opponent": "B", "time": "15:00", "date": "2023-08-01"}',
        '{"request_id": 7, "venue": 1, "opponent": "B", "time": "15:00", "date": "2023-08-01"}',
        '{"request_id": 8, "opponent": "B", "time": "15:00", "date": "2023-08-01"}',
        '[1, 2]',
        '{"request_id": 9, "venue": "Home", "opponent": "B\\u00e9", "time": "15:00", "date": "2023-08-01"} x',
        '{"request_id": 1, "venue": "Home", "opponent": "Beta", "time": "15:00", "date": "2023-08-01"}',
    ]
    parsed = parse_requests(_requests(spark, bodies))
    reasons = [r.reason for r in parsed.orderBy("received_at").collect()]
    assert reasons == [None, None, "bad_time", "invalid_json", "bad_date", "missing_field", "missing_field",
                       "missing_field", "invalid_json", "invalid_json", None]
    accepted = {r.request_id: r.received_at for r in accepted_once(parsed).collect()}
    assert accepted == {1: T, 2: T + dt.timedelta(seconds=1)}
    retries = request_retries(parsed).collect()
    assert [(r.request_id, r.copies, r.same_body) for r in retries] == [(1, 2, True)]


def test_request_files_are_read_line_by_line(spark, tmp_path):
    # Made-up request file for the test; the third line is deliberately cut off.
    path = tmp_path / "requests.jsonl"
    path.write_text(
        '{"request_id": 1, "venue": "Home", "opponent": "Beta", "time": "15:00", "date": "2023-08-01"}\n'
        '{"request_id": 2, "venue": "Away", "opponent": "Gamma", "time": "TBD", "date": "2023-08-02"}\n'
        '{"request_id": 3, "venue": \n'
    )
    from formcast.sources.requests import read_request_files

    parsed = parse_requests(read_request_files(spark, str(path)))
    reasons = sorted((r.request_id or 0, r.reason) for r in parsed.collect())
    assert reasons == [(0, "invalid_json"), (1, None), (2, "bad_time")]
    assert parsed.where("received_at is null").count() == 0
