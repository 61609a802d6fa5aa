"""Streaming jobs equal their batch results across batch splits, restarts and replays."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from formcast.operators.current import current_rows, played_rows
from formcast.operators.features import feature_table
from formcast.operators.form import latest_form
from formcast.plans import model_jobs
from formcast.plans.common import aliases
from formcast.session import RECOMMENDED_CONF, apply_recommended_conf
from formcast.sources.requests import parse_requests, rejected
from formcast.sources.tables import read_table
from formcast.streaming import current_rows as current_stream
from formcast.streaming import requests as request_stream
from tests.frames import normalised


def _split(df, order, pieces, out):
    """Write ``df`` as ``pieces`` parquet files of consecutive rows in ``order``."""
    ranked = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(*order)))
    paths = []
    for i in range(1, pieces + 1):
        path = f"{out}/piece-{i:02d}"
        ranked.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(spark, piece_paths, source_dir):
    """Move the next pieces into the stream's source folder (as new files)."""
    for p in piece_paths:
        for f in spark.read.parquet(p).inputFiles():
            name = f.split("/")[-1]
            target = f"{source_dir}/{p.split('/')[-1]}-{name}"
            with open(f.replace("file://", ""), "rb") as src, open(target, "wb") as dst:
                dst.write(src.read())


def _rows(df):
    return normalised([tuple(r) for r in df.collect()])


def test_current_rows_and_form_survive_restart(spark, small_dir, tmp_path):
    log = read_table(spark, small_dir, "match_log")
    # Late pages first: ordering by descending stamp makes older versions arrive last.
    pieces = _split(log, [F.col("ingested_at").desc(), "team"], 4, str(tmp_path / "pieces"))
    source = tmp_path / "source"
    source.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _feed(spark, pieces[:2], str(source))
    current_stream.start(spark, str(source), log.schema, f"{out}/current", ckpt,
                         max_files_per_trigger=1).awaitTermination()
    _feed(spark, pieces[2:], str(source))
    current_stream.start(spark, str(source), log.schema, f"{out}/current", ckpt,
                         max_files_per_trigger=1).awaitTermination()
    got = current_stream.read_current(spark, f"{out}/current")
    assert _rows(got) == _rows(current_rows(log))
    form = current_stream.read_form(spark, f"{out}/current")
    assert _rows(form) == _rows(latest_form(played_rows(current_rows(log))))
    features = current_stream.read_features(spark, f"{out}/current")
    assert _rows(features) == _rows(feature_table(played_rows(current_rows(log))))


def test_streamed_rows_without_a_later_version_stay_in_place(spark, small_dir, tmp_path):
    log = read_table(spark, small_dir, "match_log").dropDuplicates(["team"]).limit(50)
    log.orderBy(F.xxhash64("team")).coalesce(1).write.parquet(str(tmp_path / "source"))
    current_stream.start(spark, str(tmp_path / "source"), log.schema, str(tmp_path / "current"), str(tmp_path / "ckpt")).awaitTermination()
    came = [r.team for r in spark.read.parquet(str(tmp_path / "source")).collect()]
    assert len(came) == 50
    assert [r.team for r in current_stream.read_current(spark, str(tmp_path / "current")).collect()] == came


def test_replayed_batch_changes_nothing(spark, small_dir, tmp_path):
    log = read_table(spark, small_dir, "match_log")
    writer = current_stream.CurrentRowsWriter(str(tmp_path / "current"))
    writer(log, 0)
    once = _rows(current_stream.read_current(spark, str(tmp_path / "current")))
    writer(log, 0)
    assert _rows(current_stream.read_current(spark, str(tmp_path / "current"))) == once


def test_a_batch_that_stops_halfway_loses_nothing(spark, small_dir, tmp_path):
    log = read_table(spark, small_dir, "match_log")
    early, late = log.where("season < 2022"), log.where("season >= 2022")
    path = tmp_path / "current"
    writer = current_stream.CurrentRowsWriter(str(path))
    writer(early, 0)
    writer(late, 1)
    for part in sorted((path / "batch_id=1").glob("part-*"))[1:]:
        part.unlink()  # made for the test: only a part of the batch was stored
    assert {tuple(r) for r in current_rows(early).select("team", "date").collect()} <= {(r.team, r.date) for r in current_stream.read_current(spark, str(path)).collect()}
    writer(late, 1)
    assert _rows(current_stream.read_current(spark, str(path))) == _rows(current_rows(log))
    current_stream.compact(spark, str(path), str(tmp_path / "compacted"))
    assert _rows(current_stream.read_current(spark, str(tmp_path / "compacted"))) == _rows(current_rows(log))


def test_request_monitor_and_scoring_survive_restart(spark, small_dir, tmp_path):
    raw = read_table(spark, small_dir, "score_requests")
    pieces = _split(raw, ["received_at"], 3, str(tmp_path / "pieces"))
    source = tmp_path / "source"
    source.mkdir()
    model = model_jobs.saved_model(spark, small_dir, "base")
    counts, scores = str(tmp_path / "counts"), str(tmp_path / "scores")
    for chunk in (pieces[:2], pieces[2:]):
        _feed(spark, chunk, str(source))
        request_stream.start_counts(spark, str(source), raw.schema, counts, str(tmp_path / "c1"),
                                    max_files_per_trigger=1).awaitTermination()
        request_stream.start_scoring(spark, str(source), raw.schema, model, aliases(spark, small_dir), scores,
                                     str(tmp_path / "c2"), model_jobs.score_accepted,
                                     max_files_per_trigger=1).awaitTermination()
        request_stream.start_rejections(spark, str(source), raw.schema, scores, str(tmp_path / "c3"),
                                        max_files_per_trigger=1).awaitTermination()
    parsed = parse_requests(raw)
    expected_counts = request_stream.hourly_counts(parsed)
    assert _rows(request_stream.read_counts(spark, counts)) == _rows(expected_counts)
    assert _rows(spark.read.parquet(f"{scores}/rejected")) == _rows(rejected(parsed))
    batch = model_jobs.score_requests(parsed, aliases(spark, small_dir), model)
    got = request_stream.read_predictions(spark, scores)
    assert got.count() == got.select("request_id").distinct().count()
    assert _rows(got) == _rows(batch)


@pytest.fixture
def recommended(spark):
    before = {key: spark.conf.get(key, None) for key in RECOMMENDED_CONF}
    apply_recommended_conf(spark)
    yield
    for key, value in before.items():
        spark.conf.set(key, value) if value is not None else spark.conf.unset(key)


def test_a_retry_in_a_later_batch_is_not_answered_again(spark, recommended, tmp_path):
    # Requests made up for the test: 7 is retried within a batch and across batches.
    body = '{{"request_id": {}, "venue": "Home", "opponent": "{}", "time": "15:00", "date": "2024-04-02"}}'
    schema = "received_at timestamp_ntz, body string"
    batches = [[(2, 7, "late"), (1, 7, "first"), (3, 8, "only")], [(4, 7, "retry"), (5, 9, "new")], [(6, 8, "retry")]]
    source, out = str(tmp_path / "source"), str(tmp_path / "out")

    def echo(accepted, aliases, model):
        return accepted.select("request_id", F.length("opponent").alias("prediction"))

    for lines in batches:
        rows = [(dt.datetime(2024, 1, 1, minute), body.format(rid, opponent)) for minute, rid, opponent in lines]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        request_stream.start_scoring(spark, source, spark.read.parquet(source).schema, None, None, out,
                                     str(tmp_path / "progress"), echo).awaitTermination()
    got = sorted(tuple(r) for r in request_stream.read_predictions(spark, out).collect())
    assert got == [(7, len("first")), (8, len("only")), (9, len("new"))]


def test_counts_keep_a_readable_table_and_few_versions(spark, tmp_path):
    path = tmp_path / "counts"
    assert request_stream.read_counts(spark, str(path)).count() == 0
    writer = request_stream.CompleteTableWriter(str(path))
    for batch_id in range(request_stream.KEPT_VERSIONS + 2):
        writer(spark.range(batch_id).toDF("lines"), batch_id)
    (path / "version=99-unfinished").mkdir()  # made for the test: a write that never completed
    assert request_stream.read_counts(spark, str(path)).count() == batch_id
    assert len(list(path.glob("version=*"))) == request_stream.KEPT_VERSIONS + 1
