"""The nearest known name of a text, against a comparison with every name."""

import random

from pyspark.sql import functions as F

from formcast.operators.names import nearest_names
from formcast.plans.common import aliases, current
from formcast.plans.request_jobs import parsed_requests, request_name_suggestions


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
    return row[-1]


def _nearest(text, names, most=2):
    distance, name = min((_edits(text.lower(), n.lower()), n) for n in names)
    return (name, distance) if distance <= most else (None, None)


def test_nearest_names_equal_a_full_comparison(spark):
    rng = random.Random(5)

    def word(longest):
        return "".join(rng.choice("abé C") for _ in range(rng.randrange(longest)))

    names = sorted({word(9) for _ in range(150)})
    texts = sorted({word(11) for _ in range(300)} | {"", "x" * 2_000})
    found = nearest_names(spark.createDataFrame([(t,) for t in texts], "text string"),
                          spark.createDataFrame([(n,) for n in [*names, *names[:9], None]], "name string"))
    assert {r.text: (r.suggestion, r.distance) for r in found.collect()} == {t: _nearest(t, names) for t in texts}


def test_no_names_give_no_suggestion(spark):
    found = nearest_names(spark.createDataFrame([("Alpha",)], "text string"), spark.createDataFrame([], "name string"))
    assert [tuple(r) for r in found.collect()] == [("Alpha", None, None)]


def test_unknown_opponents_of_requests(spark, small_dir):
    names = {r[0] for r in current(spark, small_dir).select("opponent").union(aliases(spark, small_dir).select("name")).collect()} - {None}
    asked = {}
    for r in parsed_requests(spark, small_dir).where(F.col("reason").isNull()).select("opponent").collect():
        asked[r.opponent.strip(" ")] = asked.get(r.opponent.strip(" "), 0) + 1
    expected = {t: (n, *_nearest(t, names)) for t, n in asked.items() if t not in names}
    found = request_name_suggestions(spark, small_dir).collect()
    assert {r.opponent: (r.lines, r.suggestion, r.distance) for r in found} == expected and len(found) == len(expected)
