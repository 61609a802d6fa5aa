"""Model-based jobs checked against brute-force Python over the same predictions."""

import json
from collections import defaultdict

import pytest

from formcast.plans import model_jobs
from formcast.plans.common import aliases, table
from formcast.plans.request_jobs import parsed_requests
from formcast.sources.requests import rejected as rejected_lines


@pytest.fixture(scope="module")
def predictions(spark, small_dir):
    rows = model_jobs.test_predictions(spark, small_dir, "form").collect()
    assert rows
    return rows


def _alias_map(spark, small_dir):
    return {r.name: r.canonical for r in aliases(spark, small_dir).collect()}


def _pairs(rows, alias):
    by_day_opponent = defaultdict(list)
    for y in rows:
        by_day_opponent[(y.date, y.opponent)].append(y)
    for x in rows:
        for y in by_day_opponent.get((x.date, alias.get(x.team, x.team)), []):
            yield x, y


def test_consensus_picks_match_brute_force(spark, small_dir, predictions):
    alias = _alias_map(spark, small_dir)
    expected = sorted(
        (x.date, x.team, x.opponent, y.team, x.actual, x.predicted, y.predicted)
        for x, y in _pairs(predictions, alias) if x.predicted == 1 and y.predicted == 0
    )
    got = sorted(tuple(r) for r in model_jobs.consensus_picks_run(spark, small_dir).collect())
    assert got == expected


def test_prediction_agreement_matches_brute_force(spark, small_dir, predictions):
    pairs = list(_pairs(predictions, _alias_map(spark, small_dir)))
    row = model_jobs.prediction_agreement(spark, small_dir).first()
    assert row.pairs == len(pairs)
    assert row.both_win == sum(1 for x, y in pairs if x.predicted == 1 and y.predicted == 1)
    assert row.neither_win == sum(1 for x, y in pairs if x.predicted == 0 and y.predicted == 0)
    assert row.both_win + row.neither_win + row.one_win == row.pairs


def test_backtest_by_comp_matches_brute_force(spark, small_dir, predictions):
    groups = defaultdict(list)
    for p in predictions:
        groups[p.comp].append(p)
    got = {r.comp: r for r in model_jobs.backtest_by_comp(spark, small_dir).collect()}
    assert set(got) == set(groups)
    for comp, rows in groups.items():
        wins = [p for p in rows if p.predicted == 1]
        assert got[comp].n_test == len(rows)
        assert got[comp].predicted_wins == len(wins)
        assert abs(got[comp].test_win_rate - sum(p.actual for p in rows) / len(rows)) < 1e-12
        expected_precision = sum(p.actual for p in wins) / len(wins) if wins else 0.0
        assert abs(got[comp].precision - expected_precision) < 1e-12


def test_batch_answers_exactly_the_accepted_requests(spark, small_dir):
    rejected = {(r.received_at, r.body) for r in rejected_lines(parsed_requests(spark, small_dir)).collect()}
    earliest = {}
    for r in table(spark, small_dir, "score_requests").orderBy("received_at").collect():
        if (r.received_at, r.body) in rejected:
            continue
        request_id = json.loads(r.body)["request_id"]
        earliest.setdefault(request_id, r.received_at)
    answered = {r.request_id for r in model_jobs.batch_score_requests(spark, small_dir).collect()}
    assert answered == set(earliest)
