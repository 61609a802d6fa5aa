"""Scalar rules of the match log, as built-in Spark column expressions.

Each rule is written once here and reused by batch jobs, streaming jobs and
request scoring, so that every path reads a date or a kick-off time the same
way.  All of them stay inside whole-stage code generation (no Python UDFs).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A match day is y-M-d (four-digit year, one- or two-digit month and day),
# optionally followed by one space and a clock time HH:mm:ss.
DATE_TEXT_PATTERN = r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"

# A kick-off text has an hour when it is all digits, or digits followed by a
# colon and at least one more character ("15:00", "20:00 (21:00)", "15").
HOUR_TEXT_PATTERN = r"(?s)^[0-9]+(:.+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_match_date(c: Column | str) -> Column:
    """Date of a match-day text, or NULL when it is malformed or not a real day.

    The regular expression fixes the shape first, because a cast alone would
    accept other years and texts; the cast then rejects impossible days such as
    2022-02-30. It is several times as fast as a parse by a format.
    """
    return F.regexp_extract(_col(c), DATE_TEXT_PATTERN, 1).try_cast("date")


def hour_from_time(c: Column | str) -> Column:
    """Kick-off hour: the digits before the first colon, or NULL if unreadable."""
    col = _col(c)
    digits = F.regexp_extract(col, r"^([0-9]+)", 1)
    return F.when(col.rlike(HOUR_TEXT_PATTERN), digits.try_cast("int"))


def day_code(c: Column | str) -> Column:
    """Weekday of a date, Monday 0 to Sunday 6."""
    return F.weekday(_col(c))


def win_label(c: Column | str) -> Column:
    """1 when the result text is exactly ``W``, else 0 (NULL included)."""
    return F.coalesce((_col(c) == F.lit("W")).cast("int"), F.lit(0))


def missing_to_null(c: Column | str) -> Column:
    """A double with NaN turned into NULL, so that both count as missing."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def is_missing(c: Column | str) -> Column:
    """True when a double is NULL or NaN."""
    col = _col(c)
    return col.isNull() | F.isnan(col)


def canonical_team(team: Column, alias_canonical: Column) -> Column:
    """The short spelling of a club: its alias when one exists, else itself."""
    return F.coalesce(alias_canonical, team)
