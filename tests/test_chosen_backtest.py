"""Backtests with chosen predictors, cutoff and cutoff-day rule."""

import pytest

from formcast.plans import model_jobs
from formcast.plans.common import played


def test_row_counts_follow_the_cutoff_rule(spark, small_dir):
    rows = played(spark, small_dir)
    days = [str(r.date) for r in model_jobs.modelling_rows(rows, False).select("date").collect()]
    for include in (False, True):
        report = model_jobs.backtest(rows, ["venue", "hour"], "2022-01-01", include).first()
        assert report.n_train == sum(d < "2022-01-01" for d in days)
        assert report.n_test == sum(d > "2022-01-01" or (include and d == "2022-01-01") for d in days)


def test_no_training_rows_and_unknown_predictors(spark, small_dir):
    report = model_jobs.backtest(played(spark, small_dir), ["hour"], "1900-01-01", True).first()
    assert (report.n_train, report.predicted_wins, report.precision) == (0, 0, 0.0)
    with pytest.raises(ValueError):
        model_jobs.backtest(played(spark, small_dir), ["goals"], "2022-01-01", True)
