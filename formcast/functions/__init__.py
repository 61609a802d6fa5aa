"""Column expressions shared by the operators (all JVM-side built-ins)."""

from formcast.functions.scalars import (
    day_code,
    hour_from_time,
    missing_to_null,
    parse_match_date,
    win_label,
)

__all__ = ["day_code", "hour_from_time", "missing_to_null", "parse_match_date", "win_label"]
