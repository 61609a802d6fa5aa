"""Ratings and discovered names against direct solutions and hand-worked cases."""

import datetime as dt

import numpy as np

from formcast.operators.aliases import discovered_aliases

FIXTURES = "comp string, season int, date date, club_a string, club_b string, goals_a double, goals_b double"


def solved(matches):
    """The same equations as a dense system."""
    clubs = sorted({m[0] for m in matches} | {m[1] for m in matches})
    a, b = 2 * np.eye(len(clubs)), np.ones(len(clubs))
    for x, y, gx, gy in matches:
        i, j = clubs.index(x), clubs.index(y)
        a[i, i] += 1
        a[j, j] += 1
        a[i, j] -= 1
        a[j, i] -= 1
        b[i] += np.sign(gx - gy) / 2
        b[j] -= np.sign(gx - gy) / 2
    return dict(zip(clubs, np.linalg.solve(a, b), strict=True))


def test_names_of_clubs(spark):
    rows = [
        ("Alpha City", "Beta", "r1"), ("Beta", "Alpha", "r1"),
        ("Alpha City", "Beta", "r2"), ("Beta", "Alfa", "r2"),
        ("Alpha City", "Gamma", "r3"), ("Gamma Town", "Alpha", "r3"),
        ("Delta", "Epsilon", "r4"), ("Epsilon", "delta", "r4"), ("Delta", "Epsilon", "r5"), ("Epsilon", "Delta", "r5"),  # a tie
        ("Zeta", "Eta", "r6"), ("Zeta", "Eta", "r6"),  # one team twice
        ("Zeta", "Eta", "r7"), ("Eta", "Z", "r7"), ("Theta", "Eta", "r7"),  # three rows
        ("Zeta", "Eta", None), ("Eta", "Z", None), ("Zeta", "Eta", "r8"),
    ]
    listed = spark.createDataFrame([("Alpha City", "Alpha"), ("Beta", "Beta United"), ("Nobody", "N")], "name string, canonical string")
    found = {tuple(r) for r in discovered_aliases(spark.createDataFrame(rows, "team string, opponent string, match_report string"), listed).collect()}
    assert found == {
        ("Alpha City", "Alpha", 2, "Alpha", "ok"),
        ("Beta", "Beta", 2, "Beta United", "wrong"),
        ("Gamma Town", "Gamma", 1, None, "missing"),
        ("Delta", "Delta", 1, None, "ok"),
        ("Epsilon", "Epsilon", 2, None, "ok"),
    }
