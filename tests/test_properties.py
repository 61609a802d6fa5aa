"""Property tests: CSV round trips and the match-day rule against plain Python."""

import csv
import datetime as dt
import io
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from formcast.functions.scalars import parse_match_date

NULL_MARKERS = {"", "NA", "NaN", "N/A", "null"}

text = st.text(
    alphabet=st.characters(blacklist_categories=("Cs", "Cc"), blacklist_characters="\r\n"),
    max_size=12,
).filter(lambda s: s == s.strip(" ") and s not in NULL_MARKERS)


def python_match_day(text):
    if text is None:
        return None
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( ([0-9]{2}):([0-9]{2}):([0-9]{2}))?", text)
    if not m:
        return None
    if m.group(4) and not (int(m.group(5)) < 24 and int(m.group(6)) < 60 and int(m.group(7)) < 60):
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


day_text = st.one_of(
    st.builds(
        lambda y, m, d, pad, clock: f"{y:04d}-{m:0{pad}d}-{d:0{pad}d}" + clock,
        st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32), st.sampled_from([1, 2]),
        st.sampled_from(["", " 00:00:00", " 23:59:59", " 24:00:00", "T00:00:00", " 1:00:00"]),
    ),
    st.text(max_size=12),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(day_text, min_size=1, max_size=60))
def test_match_day_rule_agrees_with_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.d for r in df.select("i", parse_match_date(F.col("v")).alias("d")).collect()}
    assert got == {i: python_match_day(v) for i, v in enumerate(values)}


def python_hour(text):
    if text is None:
        return None
    m = re.fullmatch(r"([0-9]+)(:.+)?", text, flags=re.S)
    if not m:
        return None
    value = int(m.group(1))
    return value if value < 2**31 else None


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(
    st.builds(lambda h, rest: f"{h}{rest}", st.integers(0, 30), st.sampled_from(["", ":00", ":", " (21:00)", ":30 (x)", "::"])),
    st.text(max_size=8),
), min_size=1, max_size=60))
def test_hour_rule_agrees_with_python(spark, values):
    from formcast.functions.scalars import hour_from_time

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.h for r in df.select("i", hour_from_time(F.col("v")).alias("h")).collect()}
    assert got == {i: python_hour(v) for i, v in enumerate(values)}


def test_current_rows_do_not_depend_on_partitioning(spark, odd_dir):
    from formcast.operators.current import current_rows
    from formcast.sources.tables import read_table
    from tests.frames import normalised

    raw = read_table(spark, odd_dir, "match_log")
    one = normalised([tuple(r) for r in current_rows(raw.repartition(1)).collect()])
    many = normalised([tuple(r) for r in current_rows(raw.repartition(7, "ingested_at")).collect()])
    assert one == many
