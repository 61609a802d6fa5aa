"""Form windows: completeness, missing values, order independence, as-of form."""

import datetime as dt
import math
import random

from formcast.operators.form import form_before, form_table, latest_form, rolling_mean_prior

STATS = ["gf"]


def _rows(spark, values, team="Alpha", start=dt.date(2022, 1, 1)):
    data = [(team, start + dt.timedelta(days=7 * i), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(data, "team string, date date, gf double")


def _by_date(df, col):
    return [r[col] for r in df.orderBy("date").collect()]


def test_rolling_needs_three_present_values(spark):
    df = _rows(spark, [1, 2, 3, 4, None, 6, 7, 8, 9])
    got = _by_date(rolling_mean_prior(df, STATS), "gf_rolling")
    assert got == [None, None, None, 2.0, 3.0, None, None, None, 7.0]


def test_form_table_keeps_complete_rows_only(spark):
    df = _rows(spark, [1, 2, 3, 4, None, 6, 7, 8, 9])
    kept = form_table(df, STATS).orderBy("date").collect()
    assert [r.gf_rolling for r in kept] == [2.0, 3.0, 7.0]


def test_nan_counts_as_missing(spark):
    with_null = _rows(spark, [1, 2, 3, 4, None, 6, 7, 8, 9])
    with_nan = _rows(spark, [1, 2, 3, 4, math.nan, 6, 7, 8, 9])
    assert _by_date(rolling_mean_prior(with_null, STATS), "gf_rolling") == _by_date(
        rolling_mean_prior(with_nan, STATS), "gf_rolling"
    )


def test_order_and_interleaving_do_not_matter(spark):
    a = [(("Alpha", dt.date(2022, 1, 1) + dt.timedelta(days=i), float(i)) ) for i in range(8)]
    b = [(("Beta", dt.date(2022, 1, 1) + dt.timedelta(days=i), float(10 * i))) for i in range(8)]
    rows = a + b
    random.Random(7).shuffle(rows)
    mixed = spark.createDataFrame(rows, "team string, date date, gf double").repartition(5)
    alone = spark.createDataFrame(a, "team string, date date, gf double")
    got = {(r.team, r.date): r.gf_rolling for r in form_table(mixed, STATS).collect()}
    want = {(r.team, r.date): r.gf_rolling for r in form_table(alone, STATS).collect()}
    assert {k: v for k, v in got.items() if k[0] == "Alpha"} == want


def test_changing_a_match_never_changes_its_own_or_earlier_form(spark):
    base = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]
    changed = base[:3] + [40.0] + base[4:]
    f1 = _by_date(rolling_mean_prior(_rows(spark, base), STATS), "gf_rolling")
    f2 = _by_date(rolling_mean_prior(_rows(spark, changed), STATS), "gf_rolling")
    assert f1[:4] == f2[:4]
    assert f1[4] != f2[4]


def test_team_with_three_matches_yields_no_form(spark):
    assert form_table(_rows(spark, [1, 2, 3]), STATS).count() == 0


def test_latest_form(spark):
    df = _rows(spark, [1, 2, 3, 4, 5]).unionByName(_rows(spark, [1, None, 3, 4], team="Beta"))
    got = {r.team: (r.last_date, r.gf_rolling) for r in latest_form(df, STATS).collect()}
    assert got == {"Alpha": (dt.date(2022, 1, 29), 4.0)}


def test_form_before_fixture_uses_played_rows_before_its_date(spark):
    played = _rows(spark, [1, 2, 3, 5])
    fixtures = spark.createDataFrame(
        [("Alpha", dt.date(2022, 1, 20), "Home"), ("Alpha", dt.date(2022, 2, 10), "Away"),
         ("Alpha", dt.date(2022, 1, 10), "Away")],
        "team string, date date, venue string",
    )
    got = {r.date: r.gf_rolling for r in form_before(played, fixtures, STATS).collect()}
    # Before Jan 20 three matches have been played (1, 2, 3); before Feb 10 four.
    assert got == {dt.date(2022, 1, 20): 2.0, dt.date(2022, 2, 10): 10 / 3}


def test_form_by_venue_keeps_home_and_away_apart(spark):
    rows = [("Alpha", dt.date(2022, 1, 1) + dt.timedelta(days=i), "Home" if i % 2 == 0 else "Away", float(i))
            for i in range(10)]
    df = spark.createDataFrame(rows, "team string, date date, venue string, gf double")
    got = {(r.date.day, r.venue): r.gf_rolling for r in form_table(df, STATS, 3, key=["team", "venue"]).collect()}
    # Home matches fall on even offsets 0, 2, 4, 6, 8: the fourth home match sees 0, 2 and 4.
    assert got == {(7, "Home"): 2.0, (9, "Home"): 4.0, (8, "Away"): 3.0, (10, "Away"): 5.0}
