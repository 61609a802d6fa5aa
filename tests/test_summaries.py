"""Approximate summaries stay within their error bounds; upcoming fixtures are scored."""

import math

from pyspark.sql import functions as F

from formcast.functions.scalars import is_missing
from formcast.plans import log_jobs
from formcast.plans.common import log, played


def test_approx_distinct_teams_within_bound(spark, odd_dir):
    approx = {(r.comp, r.season): r.approx_teams for r in log_jobs.approx_distinct_teams(spark, odd_dir).collect()}
    exact = {(r.comp, r.season): r.n for r in
             log(spark, odd_dir).groupBy("comp", "season").agg(F.count_distinct("team").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(1, 0.05 * n), k


def test_approx_quantiles_are_values_with_nearby_ranks(spark, small_dir):
    got = {r.comp: r for r in log_jobs.approx_stat_quantiles(spark, small_dir).collect()}
    rows = played(spark, small_dir)
    for stat in ("sh", "dist"):
        values = {}
        for r in rows.where(~is_missing(stat)).select("comp", stat).collect():
            values.setdefault(r.comp, []).append(r[stat])
        for comp, vals in values.items():
            vals.sort()
            for q, col in ((0.5, f"{stat}_p50"), (0.9, f"{stat}_p90")):
                v = got[comp][col]
                target = math.ceil(q * len(vals))
                ranks = [i + 1 for i, x in enumerate(vals) if x == v]
                assert ranks, (comp, col)
                assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * len(vals)), (comp, col)


def test_result_streaks_and_league_table(spark):
    import datetime as dt

    from formcast.operators.summaries import league_table, result_streaks

    results = ["W", "W", "D", "W", "W", "W", "L", "D"]
    rows = [("Alpha", "League", 2022, dt.date(2022, 1, 1) + dt.timedelta(days=7 * i), r, 1.0, 0.0)
            for i, r in enumerate(results)]
    rows += [("Beta", "League", 2022, dt.date(2022, 1, 1), "L", 0.0, 1.0)]
    played = spark.createDataFrame(rows, "team string, comp string, season int, date date, result string, gf double, ga double")
    streaks = {r.team: (r.longest_win_run, r.longest_unbeaten_run) for r in result_streaks(played).collect()}
    assert streaks == {"Alpha": (3, 6), "Beta": (0, 0)}
    def standings(*divisions):
        rosters = spark.createDataFrame([("League", 2022, d, t) for t, d in divisions], "comp string, season int, division int, team string")
        return {r.team: (r.division, r.position, r.points) for r in league_table(played, rosters).collect()}

    assert standings(("Alpha", 1), ("Beta", 1)) == {"Alpha": (1, 1, 17), "Beta": (1, 2, 0)}
    assert standings(("Alpha", 1), ("Beta", 2)) == {"Alpha": (1, 1, 17), "Beta": (2, 1, 0)}
    assert standings(("Alpha", 1)) == {"Alpha": (1, 1, 17), "Beta": (None, 1, 0)}


def test_team_history_for_a_named_club(spark, small_dir):
    from formcast.plans.common import current

    team = current(spark, small_dir).orderBy("team").first().team
    rows = log_jobs.team_history(spark, small_dir, team).orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
    assert [r.date for r in rows] == sorted(r.date for r in rows)
    assert all(r.team == team for r in rows)
    assert log_jobs.team_history(spark, small_dir, "No Such Club").count() == 0
