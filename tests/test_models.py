"""The forest pipeline: saved encoders, reload, repeatability, request scoring."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from formcast.ml import forest
from formcast.operators import features
from formcast.plans import model_jobs
from formcast.plans.common import aliases, complete_attempt, played
from formcast.plans.request_jobs import request_inputs


@pytest.fixture(scope="module")
def base_fit(spark, small_dir):
    return model_jobs.train_and_save(spark, small_dir, "base")


def _probs(model, rows):
    return [(r.team, r.date, round(r.probability_win, 12)) for r in
            forest.predict(model, rows).orderBy("team", "date").collect()]


def test_reloaded_model_gives_the_same_probabilities(spark, small_dir, base_fit):
    model, train = base_fit
    reloaded = forest.load(complete_attempt(spark, model_jobs.model_path(spark, small_dir, "base")))
    test = model_jobs.modelling_rows(played(spark, small_dir), False).where("date >= '2022-01-01'")
    assert _probs(model, test) == _probs(reloaded, test)
    assert forest.num_trees(reloaded) == 50 and forest.num_features(reloaded) == 4


def test_fixed_layout_repeats_the_fit(spark, small_dir, base_fit):
    model, train = base_fit
    again = forest.fit(train.repartition(3), False)
    test = model_jobs.modelling_rows(played(spark, small_dir), False).where("date >= '2022-01-01'")
    assert _probs(model, test) == _probs(again, test)


def test_encoders_come_from_training_rows(spark, base_fit):
    model, train = base_fit
    for column in ("venue", "opponent"):
        learned = {r.value: r.code for r in model.codes.where(F.col("column_name") == column).collect()}
        values = sorted({r[0] for r in train.select(column).distinct().collect()})
        assert learned == {value: code for code, value in enumerate(values)}


def test_partitions_grow_once_there_are_many():
    rows = (0, 50_000, 157_000, 20_000_000, 1_000_000_000, 10_000_000_000)
    assert [forest.layout_partitions(n) for n in rows] == [4, 5, 16, 24, 500, 5_000]


def test_node_ids_are_cached_only_while_they_are_few():
    cached = [forest.forest_pipeline(["hour"], n_rows=n).getStages()[-1].getCacheNodeIds() for n in (5_000_000, 15_000_000)]
    assert cached == [True, False]


def test_the_forest_is_the_same_without_cached_node_ids(spark, small_dir, base_fit, monkeypatch):
    model, train = base_fit
    monkeypatch.setattr(forest, "CACHED_NODE_ID_BYTES", 0)
    test = model_jobs.modelling_rows(played(spark, small_dir), False).where("date >= '2022-01-01'")
    assert _probs(model, test) == _probs(forest.fit(train, False), test)


@pytest.mark.parametrize("limit", [0, features.BROADCAST_BYTES])
def test_codes_are_the_same_however_the_dictionary_travels(spark, monkeypatch, limit):
    monkeypatch.setattr(features, "BROADCAST_BYTES", limit)
    rows = spark.createDataFrame([("Home", "Alpha"), ("Away", "Beta"), ("Home", None)], "venue string, opponent string")
    codes = features.category_dictionary(rows.limit(1))
    coded = features.apply_codes(rows, codes)
    assert sorted(tuple(r)[2:] for r in coded.collect()) == [(-1, -1), (0, -1), (0, 0)]
    if limit:
        assert "hashpartitioning(venue" not in coded._jdf.queryExecution().executedPlan().toString()


def test_request_scores_the_same_alone_and_in_a_batch(spark, small_dir, base_fit):
    model, _ = base_fit
    # Made-up accepted requests for the test; one names a club the model never saw.
    requests = spark.createDataFrame(
        [(1, "Home", "  Never Seen  ", "15:00", "2024-04-02"), (2, "Away", "Beta", "20:00 (21:00)", "2024-4-6"),
         (3, "home", "X", "12:30", "2024-05-01")],
        "request_id long, venue string, opponent string, time string, date string",
    )
    inputs = request_inputs(requests, aliases(spark, small_dir))
    together = {r.request_id: r.probability_win for r in forest.predict(model, inputs).collect()}
    for rid in (1, 2, 3):
        alone = forest.predict(model, inputs.where(F.col("request_id") == rid)).first()
        assert alone.probability_win == together[rid]


def test_form_model_beats_the_win_rate(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    model, _ = model_jobs.train_and_save(spark, data_dir, "form")
    preds = model_jobs.test_predictions(spark, data_dir, "form", model)
    row = preds.agg(
        F.avg("actual").alias("rate"),
        (F.sum(F.when(F.col("predicted") == 1, F.col("actual"))) / F.sum("predicted")).alias("precision"),
    ).first()
    assert row.precision > row.rate


def test_backtest_reports_both_feature_sets(spark, small_dir):
    report = {r.feature_set: r for r in model_jobs.backtest_evaluation_run(spark, small_dir).collect()}
    assert set(report) == {"base", "form"}
    for r in report.values():
        assert 0.0 <= r.precision <= 1.0 and r.n_test > 0 and r.predicted_wins <= r.n_test


def test_score_batch_answers_each_request_once(spark, small_dir):
    preds = model_jobs.batch_score_requests(spark, small_dir)
    ids = [r.request_id for r in preds.collect()]
    assert len(ids) == len(set(ids)) > 0
    assert set(r.prediction for r in preds.collect()) <= {0, 1}


def test_walk_forward_months_are_in_range(spark, small_dir):
    rows = model_jobs.walk_forward_backtest(spark, small_dir).collect()
    assert rows and all(r.month >= dt.date(2022, 1, 1) and r.month.day == 1 for r in rows)
    assert all(r.n_test > 0 and r.n_train > 0 for r in rows)
